"""Streaming jobs: the final table must not depend on how rows are split into
batches, on their arrival order, or on a restart from the checkpoint.

Each test shuffles a table into several files, streams the first half, stops,
adds the rest and resumes from the same checkpoint one file per batch, then
compares with the batch definition of the result.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfspark.plans import pages as page_plans
from shelfspark.plans import rating_stats
from shelfspark.sources.schemas import TABLES
from shelfspark.sources.tables import read_table, stream_table
from shelfspark.streaming import jobs
from tests.oracle import normalise

N_PARTS = 4


def _split(spark, base_dir, name, out_dir):
    """Write the table as N_PARTS shuffled slices; returns a function adding slice i."""
    df = read_table(spark, base_dir, name).withColumn("_part", (F.rand(7) * N_PARTS).cast("int"))
    df = df.orderBy(F.rand(11))
    target = os.path.join(out_dir, f"{name}.parquet")

    def add(i):
        (df.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("append").parquet(target))
    return add


def _stream(spark, src_dir, name):
    return spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", 1).parquet(
        os.path.join(src_dir, f"{name}.parquet"))


def _run_twice(spark, base_dir, name, tmp_out, start):
    src = os.path.join(tmp_out, "src")
    add = _split(spark, base_dir, name, src)
    for i in range(N_PARTS // 2):
        add(i)
    start(_stream(spark, src, name)).awaitTermination()
    for i in range(N_PARTS // 2, N_PARTS):
        add(i)
    start(_stream(spark, src, name)).awaitTermination()


def _same(a, b):
    assert normalise(a.collect()) == normalise(b.select(*a.columns).collect())


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root
    return os.path.join(data_root(), request.param)


def test_book_counts(spark, folder, tmp_out):
    target, ckpt = f"{tmp_out}/t", f"{tmp_out}/c"
    _run_twice(spark, folder, "ratings", tmp_out, lambda s: jobs.start_book_counts(s, target, ckpt))
    ratings = read_table(spark, folder, "ratings").where(F.col("book_id").isNotNull())
    valid = F.col("rating").between(1, 5)
    want = ratings.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(valid, 1)).alias("n_valid"),
        F.coalesce(F.sum(F.when(valid, F.col("rating"))), F.lit(0)).alias("sum_rating"))
    _same(jobs.read_book_counts(spark, target), want)


def test_hourly_counts(spark, folder, tmp_out):
    target, ckpt = f"{tmp_out}/t", f"{tmp_out}/c"
    _run_twice(spark, folder, "ratings", tmp_out, lambda s: jobs.start_hourly_counts(s, target, ckpt))
    ratings = read_table(spark, folder, "ratings").where(F.col("rated_at").isNotNull())
    valid = F.col("book_id").isNotNull() & F.col("rating").between(1, 5)
    want = ratings.groupBy(F.date_trunc("hour", "rated_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(valid, 1)).alias("n_valid"),
        F.count_distinct("user_id").alias("n_users"))
    _same(jobs.read_hourly_counts(spark, target), want)


def test_user_documents(spark, folder, tmp_out):
    target, ckpt = f"{tmp_out}/t", f"{tmp_out}/c"
    _run_twice(spark, folder, "ratings", tmp_out, lambda s: jobs.start_user_documents(s, target, ckpt))
    latest = rating_stats.latest_rating_per_pair(spark, folder)
    want = latest.groupBy(F.col("user_id").alias("id_utente")).agg(F.sort_array(F.collect_list(
        F.struct(F.col("book_id").alias("id_goodreadBook"), F.col("rating").alias("vote")))).alias("ratings"))
    _same(jobs.read_user_documents(spark, target), want)


def test_user_documents_need_no_python(spark, sf0001, tmp_out, capsys):
    query = jobs.start_user_documents(stream_table(spark, sf0001, "ratings"), f"{tmp_out}/t", f"{tmp_out}/c")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan


def test_ratings_ingest(spark, folder, tmp_out):
    kept, quarantine, ckpt = f"{tmp_out}/k", f"{tmp_out}/q", f"{tmp_out}/c"
    books = read_table(spark, folder, "books").select("book_id")

    def start(s):
        queries = jobs.start_ratings_ingest(s, books, kept, quarantine, ckpt)
        queries[0].awaitTermination()
        return queries[1]

    _run_twice(spark, folder, "ratings", tmp_out, start)
    _same(spark.read.parquet(kept), rating_stats.ratings_ingest(spark, folder))
    _same(spark.read.parquet(quarantine), rating_stats.invalid_ratings_quarantine(spark, folder))


def test_page_settlement(spark, folder, tmp_out):
    target, ckpt = f"{tmp_out}/t", f"{tmp_out}/c"
    _run_twice(spark, folder, "book_pages", tmp_out, lambda s: jobs.start_page_settlement(s, target, ckpt))
    settled = page_plans.settled_isbn_attempts(spark, folder)
    genres = page_plans.page_genres(spark, folder)
    want = (settled.join(genres, ["isbn", "attempt"], "left")
            .select("isbn", "attempt", "status",
                    F.when(F.col("status") == "found", F.col("genre")).otherwise(F.lit("NA")).alias("genre")))
    _same(jobs.read_settlement(spark, target), want)


def test_unreadable_table_is_not_taken_for_an_empty_one(spark, tmp_out):
    from shelfspark.streaming.upsert import read_current
    assert read_current(spark, f"{tmp_out}/none", ["book_id"], jobs.BOOK_COUNTS_SCHEMA).count() == 0
    os.makedirs(f"{tmp_out}/t/batch_id=0")
    with open(f"{tmp_out}/t/batch_id=0/part-0.parquet", "w") as f:
        f.write("made-up damage")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_current(spark, f"{tmp_out}/t", ["book_id"], jobs.BOOK_COUNTS_SCHEMA).count()
