"""ISBN text normalisation and check-digit validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _isbn13_number(col: Column) -> Column:
    return F.trim(col).try_cast("decimal(38,6)")


def isbn13_digits(col: str | Column) -> Column:
    """Read an ISBN-13 cell as a number and print it as plain digits.

    Exports store it as ``9780460759560``, ``9780460759560.0`` or in exponent
    notation such as ``9.78046075956e+12``; all become ``9780460759560``.
    Null or non-numeric text gives null. Going through DECIMAL avoids the
    exponent form Spark prints for large doubles.
    """
    col = F.col(col) if isinstance(col, str) else col
    return _isbn13_number(col).cast("decimal(38,0)").cast("string")


def isbn13_loader_text(col: str | Column) -> Column:
    """The text a float-typed loader prints: digits and ``.0``, or ``nan``."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.concat(isbn13_digits(col), F.lit(".0")), F.lit("nan"))


def _digit(s: Column, pos: int) -> Column:
    return F.substring(s, pos, 1).try_cast("int")


def isbn10_valid(isbn: str | Column) -> Column:
    """Nine digits plus a digit or upper-case X (worth 10), weighted 10..1, sum % 11 == 0."""
    isbn = F.col(isbn) if isinstance(isbn, str) else isbn
    last = F.substring(isbn, 10, 1)
    last_value = F.when(last == "X", F.lit(10)).otherwise(last.try_cast("int"))
    total = sum((_digit(isbn, i) * (11 - i) for i in range(1, 10)), F.lit(0)) + last_value
    return F.coalesce(isbn.rlike(r"^[0-9]{9}[0-9X]\z") & ((total % 11) == 0), F.lit(False))


def isbn13_valid(isbn13: str | Column) -> Column:
    """Thirteen digits, weighted 1,3,1,3,..., sum % 10 == 0."""
    isbn13 = F.col(isbn13) if isinstance(isbn13, str) else isbn13
    total = sum((_digit(isbn13, i) * (1 if i % 2 == 1 else 3) for i in range(1, 14)), F.lit(0))
    return F.coalesce(isbn13.rlike(r"^[0-9]{13}\z") & ((total % 10) == 0), F.lit(False))


def isbn_pair_consistent(isbn: str | Column, isbn13: str | Column) -> Column:
    """Both valid, and the ISBN-13 is 978 + the first nine ISBN-10 characters + its check digit."""
    isbn = F.col(isbn) if isinstance(isbn, str) else isbn
    isbn13 = F.col(isbn13) if isinstance(isbn13, str) else isbn13
    same_stem = F.substring(isbn13, 1, 12) == F.concat(F.lit("978"), F.substring(isbn, 1, 9))
    return F.coalesce(isbn10_valid(isbn) & isbn13_valid(isbn13) & same_stem, F.lit(False))


def repaired_isbn10(isbn: str | Column) -> Column:
    """The text without white space and hyphens, in upper case, with lost leading zeros put back."""
    isbn = F.col(isbn) if isinstance(isbn, str) else isbn
    bare = F.upper(F.regexp_replace(isbn, r"(?U)[\s\-]", ""))
    return F.when((bare != "") & (F.length(bare) < 10), F.lpad(bare, 10, "0")).otherwise(bare)


def isbn13_exact(isbn13: str | Column) -> Column:
    """Whether the stored text still holds all thirteen digits: an exponent needs twelve decimals."""
    isbn13 = F.col(isbn13) if isinstance(isbn13, str) else isbn13
    return ~isbn13.rlike("[eE]") | (F.length(F.regexp_extract(isbn13, r"\.([0-9]*)[eE]", 1)) >= 12)


def isbn10_from_stem(stem: Column) -> Column:
    """Nine digits with their ISBN-10 check digit."""
    check = (11 - sum((_digit(stem, i) * (11 - i) for i in range(1, 10)), F.lit(0)) % 11) % 11
    return F.concat(stem, F.when(check == 10, F.lit("X")).otherwise(check.cast("string")))


def isbn13_from_stem(stem: Column) -> Column:
    """978, nine digits and their ISBN-13 check digit."""
    full = F.concat(F.lit("978"), stem)
    check = (10 - sum((_digit(full, i) * (1 if i % 2 == 1 else 3) for i in range(1, 13)), F.lit(0)) % 10) % 10
    return F.concat(full, check.cast("string"))
