"""A keyed table maintained by a stream, stored as one Parquet partition per
micro-batch.

Batch ``N`` writes the new full rows of the keys it changed to
``<target>/batch_id=N`` (overwriting that partition, so a replay after a
failure leaves the same files). The current table holds, for each key, the
row of the highest batch that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.errors import AnalysisException


def write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")


def _read_log(spark: SparkSession, target: str, schema: StructType) -> DataFrame | None:
    """All batches written so far, or None before the first; any other failure to read is raised."""
    try:
        return spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_current(spark: SparkSession, target: str, keys: list[str], schema: StructType) -> DataFrame:
    """The latest row per key; an empty table before the first batch."""
    log = _read_log(spark, target, schema)
    if log is None:
        return spark.createDataFrame([], schema)
    latest = F.max("batch_id").over(Window.partitionBy(*keys))
    return (log.withColumn("_latest", latest).where(F.col("batch_id") == F.col("_latest"))
            .select(*schema.fieldNames()))


def run_upsert_stream(stream: DataFrame, target: str, checkpoint: str,
                      output_mode: str = "update",
                      available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start a stream whose every micro-batch is written as that batch's partition of ``target``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
