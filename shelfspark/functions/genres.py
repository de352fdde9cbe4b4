"""Page classification and the genre-path clean-up, as JVM regular expressions.

The rules were written for Python's ``re``; Java's engine differs in two ways
that matter here, handled explicitly:

* Python's ``\\s`` on text is Unicode whitespace (29 code points, including the
  information separators U+001C..U+001F). ``PY_SPACE`` spells that class out.
* Python's ``.`` stops only at ``\\n``; Java's also stops at ``\\r``, U+0085,
  U+2028 and U+2029 unless UNIX_LINES mode ``(?d)`` is on, so every pattern
  with ``.`` or ``$`` uses ``(?d)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's whitespace class for str patterns, as a Java character class.
PY_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

# The same class in the syntax of RE2-style engines (used by SQL checks).
PY_SPACE_RE2 = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# A found page: the home-icon header followed by a breadcrumb with a link.
FOUND_PATTERN = r"(?d)red/home.gif.+?<li>.+?<li>" + PY_SPACE + r"+?<a.+?>(.+?)</a>"
FOUND_PREFIX = "red/home"
# Text of the bookseller's throttle page.
THROTTLE_PHRASE = "due to the high volume of visitors"

FOUND, THROTTLED, NOT_FOUND = "found", "throttled", "not_found"

# Genre clean-up, applied in this order; each replaces every match.
GENRE_STEPS: list[tuple[str, str]] = [
    # 1. newline/whitespace runs, an ISBN line, comma/whitespace runs and the word Books
    (r"(?d)(?:\n" + PY_SPACE + r")+|(?:" + PY_SPACE + r"\n)+|\n+|ISBN.*|(?:," + PY_SPACE
     + r")+|(?:" + PY_SPACE + r",)+|Books", ","),
    # 2. leading and trailing commas
    (r"(?d)^,+|,+$", ""),
    # 3. comma runs
    (r",+", ","),
    # 4. subject label
    (r"Subject:,", ""),
    # 5. path separator
    (r" > ", ","),
    # 6. upper-case fiction
    (r"FICTION", "Fiction"),
    # 7. a final segment of three or more name characters (a title); single
    #    characters are repeated instead of runs, which matches the same text
    #    without exponential backtracking, and the possessive repetition runs as
    #    a loop, so a segment of any length fits the stack
    (r"(?d),(?:[A-Za-z0-9:()']" + PY_SPACE + r"?){3,}+$", ""),
    # 8. everything from the first spaced dash
    (r"(?d) - .*$", ""),
    # 9. slashes separate segments too
    (r"/", ","),
]

NO_GENRE = "NA"


def classify_page(html: str | Column, found_pattern: str = FOUND_PATTERN,
                  found_prefix: str = FOUND_PREFIX,
                  throttle_phrase: str = THROTTLE_PHRASE) -> Column:
    """``found`` if the breadcrumb gate matches, else ``throttled`` if the
    throttle phrase occurs, else ``not_found``. The literal prefix is tested
    first so the lazy pattern only runs on candidate pages."""
    html = F.col(html) if isinstance(html, str) else html
    gate = F.coalesce(html.contains(found_prefix) & html.rlike(found_pattern), F.lit(False))
    return (F.when(gate, F.lit(FOUND))
            .when(F.coalesce(html.contains(throttle_phrase), F.lit(False)), F.lit(THROTTLED))
            .otherwise(F.lit(NOT_FOUND)))


def join_nodes(nodes: str | Column) -> Column:
    """Each text node followed by a newline; no nodes gives ''."""
    nodes = F.col(nodes) if isinstance(nodes, str) else nodes
    return F.coalesce(F.array_join(F.transform(nodes, lambda n: F.concat(n, F.lit("\n"))), ""),
                      F.lit(""))


def clean_genre(text: Column) -> Column:
    """Apply the clean-up steps to joined breadcrumb text; empty gives ``NA``."""
    for pattern, replacement in GENRE_STEPS:
        text = F.regexp_replace(text, pattern, replacement)
    return F.when(text == "", F.lit(NO_GENRE)).otherwise(text)


def genre_from_nodes(nodes: str | Column) -> Column:
    return clean_genre(join_nodes(nodes))
