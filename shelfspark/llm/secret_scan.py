"""Finding and removing credentials in text, with Spark SQL functions alone.

Known shapes (assignments to a name like ``password``, access keys, long hex
strings) are found by patterns. Other strings are judged by two Markov models of
characters, one of random strings and one of ordinary identifiers: a string
counts as secret if the first explains it much better than the second. The
models are learned from labelled samples: random strings are drawn from digests,
and identifiers are made as people make them, by joining words of the texts. What
the models need is one weight for each pair of the characters of such strings.

Spans are character offsets, end exclusive. Null and empty texts hold no spans;
repeated rows are scanned alike. Strings found by a pattern keep the pattern's
name and are not reported again by the models.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
STRING = r"[A-Za-z0-9+/_=-]{16,}"
KINDS = ("assign", "access", "hex", "random")

CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SAMPLE_DOCUMENTS = 5000      # bounds what the models are fitted on
THRESHOLD = 1.5              # mean log-likelihood ratio of a string's pairs, in nats
MOST_OF_A_PAIR = 4.0         # so that one pair which ordinary samples lack proves nothing

SPAN = "struct<start:int,rank:int,end:int>"


def _matches(text: Column, pattern: str, rank: int, accept: Callable[[Column], Column]) -> Column:
    """Spans of a pattern's accepted matches, leftmost first and without overlap.

    The matches and the parts between them alternate, so their lengths add up
    to the offsets.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        found = F.when(piece["match"].isNotNull() & accept(piece["match"]),
                       F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    nothing = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), nothing.alias("found"))
    return F.when(F.size(matches) > 0, F.aggregate(pieces, start, add, lambda done: done["found"])).otherwise(nothing)


def _pairs(string: Column) -> Column:
    """Numbers of the pairs of neighbouring characters of a string."""
    place = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(CHARACTERS), c))
    count = F.greatest(F.length(string) - 1, F.lit(0))
    return F.zip_with(F.slice(place, 1, count), F.slice(place, 2, count), lambda a, b: a * (len(CHARACTERS) + 1) + b)


def fit_markov_weights(samples: DataFrame, prior: float = 5.0) -> list[float]:
    """Log-likelihood ratio of each pair of characters, from ``samples(string, secret)``.

    What follows a rare character is guessed from how common each character is;
    ``prior`` is the weight of that guess. The result has one number for each
    pair, whatever the size of the samples, and is all zeros without any.
    """
    size = len(CHARACTERS) + 1
    counts = {secret: [0] * size * size for secret in (True, False)}
    for row in (samples.where("string is not null and secret is not null")
                .select("secret", F.explode(_pairs(F.col("string"))).alias("pair"))
                .groupBy("secret", "pair").count().collect()):
        counts[row["secret"]][row["pair"]] += row["count"]

    def log_shares(seen: list[int]) -> list[float]:
        common = [(sum(seen[c::size]) + 1) / (sum(seen) + size) for c in range(size)]
        after = [sum(seen[c * size:(c + 1) * size]) for c in range(size)]
        return [math.log((n + prior * common[i % size]) / (after[i // size] + prior)) for i, n in enumerate(seen)]

    return [min(a - b, MOST_OF_A_PAIR) for a, b in zip(log_shares(counts[True]), log_shares(counts[False]), strict=True)]


def _identifiers(words: Column) -> Column:
    """Some words in a row as identifiers: joined by each usual character, and by capitals alone."""
    joined = [F.regexp_replace(words, " ", joint) for joint in ("_", "-", "/")]
    return F.array(*joined, F.upper(joined[0]), F.regexp_replace(F.initcap(words), " ", ""))


def labelled_strings(documents: DataFrame, key: str = "doc_id", text: str = "text",
                     most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Samples for the models from about ``most`` documents, chosen by a hash of their key.

    Digests of the keys, written with letters and digits as keys are, are labelled
    secret; up to four neighbouring words or numbers, joined to identifiers, are not.
    Words in which a pattern finds a credential are left out.
    """
    share = min(1.0, most / max(documents.count(), 1))
    chosen = documents.where((F.pmod(F.xxhash64(key), F.lit(1_000_000)) < math.ceil(share * 1_000_000)))
    content = F.coalesce(F.col(text), F.lit(""))
    for pattern in (ASSIGNMENT, ACCESS_KEY, HEX):
        content = F.regexp_replace(content, pattern, "\n")
    digest = lambda i: F.base64(F.unhex(F.sha2(F.concat_ws(":", F.lit(i), F.col(key).cast("string")), 256)))
    words = F.explode(F.regexp_extract_all(content, F.lit(r"[A-Za-z0-9]+(?: [A-Za-z0-9]+){1,3}"), F.lit(0)))
    return (chosen.select(F.explode(F.array(*map(digest, range(8)))).alias("string"), F.lit(True).alias("secret"))
            .unionByName(chosen.select(words.alias("words"))
                         .select(F.explode(_identifiers(F.col("words"))).alias("string"), F.lit(False).alias("secret"))))


def secret_spans(text: Column, weights: list[float], threshold: float = THRESHOLD) -> tuple[Column, Column]:
    """Spans that patterns find, and those that the models find: start, rank of the kind in ``KINDS``, end."""
    text = F.coalesce(text, F.lit(""))
    always = lambda match: F.lit(True)
    known = F.concat(
        _matches(text, ASSIGNMENT, 0, lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 2)) >= 6),
        _matches(text, ACCESS_KEY, 1, always), _matches(text, HEX, 2, always))
    table = F.split(F.lit(",".join(f"{w:.2f}" for w in weights)), ",").cast("array<double>")
    ratio = lambda m: F.aggregate(_pairs(m), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
    random = _matches(text, STRING, 3, lambda m: m.rlike("[A-Za-z]") & (ratio(m) > threshold * (F.length(m) - 1)))
    return known, random


def all_spans(text: str, weights: list[float], threshold: float = THRESHOLD) -> Column:
    """All spans of a text, by start and then kind."""
    known, random = secret_spans(F.col(text), weights, threshold)
    apart = lambda known: lambda span: ~F.exists(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
    both = F.transform(F.array(F.struct(known.alias("known"), random.alias("random"))), lambda found: F.array_sort(
        F.concat(found["known"], F.filter(found["random"], apart(found["known"])))))
    return both[0]


def scan(documents: DataFrame, weights: list[float], text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The input with a column ``secrets`` of all spans, in place of any of that name."""
    return documents.withColumn("secrets", all_spans(text, weights, threshold))


def clean_text(text: str, weights: list[float]) -> Column:
    """The text with its secrets replaced by a mark."""
    return F.transform(F.array(all_spans(text, weights)), lambda spans: redacted(text, spans))[0]


def redacted(text: str = "text", spans: str | Column = "secrets", mark: str = "[secret]") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by a mark."""
    def add(done: Column, span: Column) -> Column:
        gap = F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] >= done["at"],
                      F.struct(span["end"].alias("at"), F.concat(done["out"], gap, F.lit(mark)).alias("out"))).otherwise(
            F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, rest)).otherwise(F.col(text))


def _written(spans: Column) -> Column:
    kind = lambda rank: reduce(lambda other, i: F.when(rank == i, KINDS[i]).otherwise(other),
                               range(len(KINDS) - 1), F.lit(KINDS[-1]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s["rank"]), s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds credentials: counts by kind and all spans."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = scan(documents, fit_markov_weights(labelled_strings(documents))).select("doc_id", "secrets")
    count = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_written(F.filter("secrets", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
        _written(F.col("secrets")).alias("spans"))
