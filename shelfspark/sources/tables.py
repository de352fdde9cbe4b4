"""Reading the named tables from a folder.

A table ``name`` lives at ``<base_dir>/<name>.parquet`` (a file or a folder of
part files) or, for CSV exports, ``<base_dir>/<name>.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegralType, LongType, StringType, StructField, StructType,
                               TimestampType)

from shelfspark.sources.schemas import CATALOG_TABLES, TABLES


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


class ColumnMismatch(ValueError):
    """A file's columns are not those declared for it."""


def check_columns(found: StructType, declared: StructType, source: str) -> None:
    """Raise :class:`ColumnMismatch` if a declared column is missing or holds another kind of value."""
    missing = [f.name for f in declared if f.name not in found.names]
    if missing:
        unknown = [n for n in found.names if n not in declared.names]
        raise ColumnMismatch(f"{source} has no column {', '.join(missing)}"
                             + (f", but has {', '.join(unknown)}" if unknown else ""))
    for field in declared:
        kind = found[field.name].dataType
        if kind != field.dataType and not (isinstance(kind, IntegralType) and isinstance(field.dataType, LongType)
                                           or type(kind) is type(field.dataType) and isinstance(kind, (ArrayType, TimestampType))):
            raise ColumnMismatch(f"{source}: column {field.name} holds {kind.simpleString()}, "
                                 f"not {field.dataType.simpleString()}")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema, which its own columns must match.

    Column pruning and filter pushdown reach the Parquet scan, so callers should
    select only the columns they need as early as convenient.
    """
    path, declared = table_path(base_dir, name), TABLES[name]
    check_columns(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a file stream with its declared schema.

    The path is given as a one-character glob so that it matches both a single
    Parquet file and a folder of part files that new files are added to.
    """
    path = table_path(base_dir, name)
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)


_MALFORMED = "_malformed"


def split_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """The readable rows of a CSV export with a header row, and its other lines.

    Every column is read as text and then cast by name, so the file's column order
    does not matter and ISBNs keep their leading zeros; only an empty field is null.
    The second DataFrame holds each ``line`` that has a value of another type than
    declared, or too many or few fields, with the ``reason``. An older export may
    lack a column, which is then null. But if the file also has a column that is not
    declared, the missing one has probably been renamed, and :class:`ColumnMismatch`
    is raised.
    """
    options = {"header": True, "escape": '"', "multiLine": multi_line}
    names = spark.read.options(**options).csv(path).columns
    missing = [f.name for f in schema if f.name not in names]
    if missing and set(names) - set(schema.names):
        check_columns(StructType([StructField(n, StringType()) for n in names]), schema, path)
    texts = StructType([StructField(n, StringType()) for n in [*names, _MALFORMED]])
    raw = spark.read.options(**options, mode="PERMISSIVE", columnNameOfCorruptRecord=_MALFORMED,
                             enforceSchema=False).schema(texts).csv(path)

    text = lambda name: F.col(f"`{name}`")
    present = [f for f in schema if f.name in names]
    unreadable = F.concat_ws("; ", F.when(text(_MALFORMED).isNotNull(), F.lit("wrong number of fields")), *[
        F.when(text(f.name).isNotNull() & text(f.name).try_cast(f.dataType).isNull(),
               F.concat(F.lit(f"{f.name} is no {f.dataType.simpleString()}: "), text(f.name))) for f in present])
    judged = raw.withColumn("reason", unreadable)
    rows = judged.where("reason = ''").select(*[
        (text(f.name).try_cast(f.dataType) if f in present else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema])
    line = F.coalesce(text(_MALFORMED), F.to_csv(F.struct(*map(text, names)), {"escape": '"'}))
    return rows, judged.where("reason <> ''").select(line.alias("line"), "reason")


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = True,
             rejects: str | None = None) -> DataFrame:
    """Read a CSV export with a header row.

    Quoted fields may hold commas, doubled quotes and newlines. A file whose fields
    hold no newlines can be read with ``multi_line=False``, which splits it over many
    tasks. Without a declared schema, types are inferred. With one, lines that
    :func:`split_csv` can't read are written to the Parquet table ``rejects``,
    replacing an earlier one; if none is named, the first such line fails the read.
    """
    if schema is None:
        return (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
                .option("inferSchema", True).csv(path))
    rows, rejected = split_csv(spark, path, schema, multi_line)
    if rejects:
        rejected.write.mode("overwrite").parquet(rejects)
        return rows
    message = F.concat(F.lit(f"{path}: "), F.col("reason"), F.lit(" in "), F.col("line"))
    failing = rejected.select(F.raise_error(message).cast("string").alias("_")).where(F.col("_").isNotNull())
    return rows.unionByName(failing.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]))


def load_catalog(spark: SparkSession, base_dir: str, fmt: str = "parquet",
                 rejects: str | None = None) -> dict[str, DataFrame]:
    """Read the five catalogue tables with declared schemas.

    Unreadable lines of CSV files go to one table per file in the folder ``rejects``.
    """
    if fmt == "parquet":
        return {name: read_table(spark, base_dir, name) for name in CATALOG_TABLES}
    if fmt == "csv":
        return {name: scan_csv(spark, table_path(base_dir, name, "csv"), TABLES[name], multi_line=name == "books",      # titles hold newlines
                               rejects=rejects and f"{rejects}/{name}")
                for name in CATALOG_TABLES}
    raise ValueError(f"unsupported catalogue format: {fmt}")


def register_views(tables: dict[str, DataFrame]) -> None:
    """Make each table available to SQL under its name, replacing earlier views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
