"""Sources and sinks: CSV reading, document, record and text writers, and
the small edge cases of the nesting, ranking and naming jobs."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import ratings as rating_ops
from shelfspark.operators import tags as tag_ops
from shelfspark.plans import rating_documents, tags
from shelfspark.sources.schemas import BOOKS, RATINGS
from shelfspark.sources.sinks import (to_json_documents, write_documents, write_enriched_lines,
                                      write_records)
from shelfspark.sources.tables import ColumnMismatch, load_catalog, read_table, register_views, scan_csv


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_unreadable_csv_lines_are_set_aside(spark, tmp_out):
    # A made-up export with a word for a number, a broken time, and lines with too many and too few fields.
    path, rejects = os.path.join(tmp_out, "ratings.csv"), os.path.join(tmp_out, "rejects")
    _write(path, "rating,user_id,book_id,rated_at\n5,1,10,2024-01-02 03:04:05\nfive,1,11,\n4,2,10,yesterday\n"
                 "3,3,10,2024-01-02,x\n2,4\n,5,,\n")
    for multi_line in (True, False):
        rows = scan_csv(spark, path, RATINGS, multi_line, rejects=rejects)
        assert sorted((r.user_id, r.book_id, r.rating) for r in rows.collect()) == [(1, 10, 5), (5, None, None)]
        reasons = {r.line: r.reason for r in spark.read.parquet(rejects).collect()}
        assert reasons["3,3,10,2024-01-02,x"] == reasons["2,4"] == "wrong number of fields"
        assert {r for r in reasons.values() if "fields" not in r} == {
            "rating is no bigint: five", "rated_at is no timestamp: yesterday"}
        with pytest.raises(Exception, match="is no|wrong number"):
            scan_csv(spark, path, RATINGS, multi_line).collect()


def test_renamed_columns_are_named_in_the_error(spark, tmp_out):
    spark.createDataFrame([(1, 2, 3, None)], RATINGS).withColumnRenamed("rating", "stars").write.parquet(
        os.path.join(tmp_out, "ratings.parquet"))
    with pytest.raises(ColumnMismatch, match="no column rating, but has stars"):
        read_table(spark, tmp_out, "ratings")
    _write(os.path.join(tmp_out, "ratings.csv"), "user_id,book_id,stars\n1,2,3\n")
    with pytest.raises(ColumnMismatch, match="no column rating, rated_at, but has stars"):
        scan_csv(spark, os.path.join(tmp_out, "ratings.csv"), RATINGS)
    spark.createDataFrame([("1", 2)], "user_id string, book_id int").write.parquet(os.path.join(tmp_out, "to_read.parquet"))
    with pytest.raises(ColumnMismatch, match="user_id holds string, not bigint"):
        read_table(spark, tmp_out, "to_read")


def test_load_catalog_from_csv_registers_views(spark, tmp_out):
    _write(os.path.join(tmp_out, "ratings.csv"), "user_id,book_id,rating\n1,10,5\n2,10,4\n")
    _write(os.path.join(tmp_out, "books.csv"), "book_id,isbn\n10,0000000011\n")
    _write(os.path.join(tmp_out, "book_tags.csv"), "goodreads_book_id,tag_id,count\n1,2,3\n")
    _write(os.path.join(tmp_out, "tags.csv"), "tag_id,tag_name\n2,fiction\n")
    _write(os.path.join(tmp_out, "to_read.csv"), "user_id,book_id\n1,10\n")
    tables = load_catalog(spark, tmp_out, "csv")
    register_views(tables)
    assert spark.sql("SELECT sum(rating) FROM ratings").first()[0] == 9
    assert spark.table("books").schema == BOOKS
    assert spark.table("ratings").schema == RATINGS


def test_documents_append_overwrite_and_nulls(spark, tmp_out):
    # Made-up votes, one with a null rating.
    ratings = spark.createDataFrame([(1, 10, 5, None), (1, 7, None, None), (2, 10, 4, None)],
                                    "user_id long, book_id long, rating long, rated_at timestamp")
    docs = rating_ops.ratings_by_user(ratings)
    target = os.path.join(tmp_out, "usersRatings")
    write_documents(docs, target)
    write_documents(docs, target)
    assert spark.read.json(target).count() == 4
    write_documents(docs, target, mode="overwrite")
    assert spark.read.json(target).count() == 2
    lines = [json.loads(line) for f in glob.glob(os.path.join(target, "*.json")) for line in open(f)]
    user1 = next(d for d in lines if d["id_utente"] == 1)
    assert user1["ratings"] == [{"id_goodreadBook": 7, "vote": None}, {"id_goodreadBook": 10, "vote": 5}]


def test_enriched_lines_and_json_text(spark, tmp_out):
    df = spark.createDataFrame([("a\tb", "x", None)], "value string, k string, n long")
    path = os.path.join(tmp_out, "lines")
    write_enriched_lines(df, path)
    write_enriched_lines(df, path)
    assert [r.value for r in spark.read.text(path).collect()] == ["a\tb"]
    text = df.select(to_json_documents(df, ["k", "n"]).alias("j")).first().j
    assert json.loads(text) == {"k": "x", "n": None}


def test_ordered_records(spark, tmp_out):
    df = spark.range(100).select((99 - F.col("id")).alias("goodreads_book_id"))
    path = os.path.join(tmp_out, "Books_Tags")
    write_records(df, path, order_by=["goodreads_book_id"])
    files = sorted(glob.glob(os.path.join(path, "*.json")))
    ids = [json.loads(line)["goodreads_book_id"] for f in files for line in open(f)]
    assert ids == list(range(100))


def test_nesting_keeps_duplicates_in_order(spark):
    ratings = spark.createDataFrame([(1, 10, 5), (1, 10, 5), (1, 7, 3), (2, 10, 4)],
                                    "user_id long, book_id long, rating long")
    by_user = {r.id_utente: [tuple(x) for x in r.ratings] for r in rating_ops.ratings_by_user(ratings).collect()}
    by_book = {r.goodreads_book_id: [tuple(x) for x in r.ratings]
               for r in rating_ops.ratings_by_book(ratings).collect()}
    assert by_user[1] == [(7, 3), (10, 5), (10, 5)]
    assert by_book[10] == [(1, 5), (1, 5), (2, 4)]


def test_user_documents_explode_back(spark, sf001):
    docs = rating_documents.user_rating_documents(spark, sf001)
    exploded = docs.select("id_utente", F.explode("ratings").alias("r")).select(
        "id_utente", "r.id_goodreadBook", "r.vote")
    ratings = read_table(spark, sf001, "ratings").select("user_id", "book_id", "rating")
    assert exploded.exceptAll(ratings).count() == 0
    assert ratings.exceptAll(exploded).count() == 0


def test_bucketed_documents_law(spark, odd_dir):
    buckets = rating_documents.book_rating_documents_bucketed(spark, odd_dir)
    whole = rating_documents.book_rating_documents(spark, odd_dir)
    flat_b = buckets.select("goodreads_book_id", "bucket", F.explode("ratings").alias("r"))
    flat_w = whole.select("goodreads_book_id", F.explode("ratings").alias("r"))
    assert flat_b.drop("bucket").exceptAll(flat_w).count() == 0
    assert flat_w.exceptAll(flat_b.drop("bucket")).count() == 0
    per_pair = flat_b.groupBy("goodreads_book_id", "r.id_user").agg(F.count_distinct("bucket").alias("n"))
    assert per_pair.where(F.col("n") > 1).count() == 0
    assert buckets.where(~F.col("bucket").between(0, 15) | (F.size("ratings") == 0)).count() == 0
    sorted_ok = buckets.where(F.col("ratings") != F.sort_array("ratings")).count()
    assert sorted_ok == 0


def test_ranks_ties_and_unknown_top_tag(spark):
    book_tags = spark.createDataFrame([(1, 11, 9), (1, 12, 8), (1, 13, 8), (1, 14, 7),
                                       (2, 99, 9), (2, 21, 8), (2, 22, 7)],
                                      "goodreads_book_id long, tag_id long, count long")
    names = spark.createDataFrame([(11, "a"), (12, "b"), (13, "c"), (14, "d"), (21, "e"), (22, "f")],
                                  "tag_id long, tag_name string")
    ranks = {r.tag_id: r.rank for r in tag_ops.rank_tags(book_tags).where("goodreads_book_id = 1").collect()}
    assert ranks == {11: 1, 12: 2, 13: 2, 14: 4}
    top = tag_ops.top_tags_per_book(book_tags, names, 2).collect()
    assert sorted((r.goodreads_book_id, r.tag_id) for r in top) == [(1, 11), (1, 12), (1, 13), (2, 21)]


def test_doubly_listed_tag_and_fiction_filter(spark):
    book_tags = spark.createDataFrame([(1, 5, 3), (2, 6, 4), (2, 7, 1), (2, 8, 2)],
                                      "goodreads_book_id long, tag_id long, count long")
    names = spark.createDataFrame([(5, "fiction"), (5, "Fiction"), (6, "Fiction"),
                                   (7, "science-fiction")], "tag_id long, tag_name string")
    left = tag_ops.name_tags(book_tags, names, "left").collect()
    assert len(left) == 5
    assert sum(r.tag_name is None for r in left) == 1
    docs = tag_ops.tags_by_book(book_tags, names).collect()
    assert [(r.gr_id, [tuple(x) for x in r.data]) for r in docs] == [(1, [(5, 3, "fiction")])]


def test_text_export_round_trip(spark, tmp_out, sf001):
    from shelfspark.plans import pages
    from shelfspark.sources.lines import scan_keyed_lines
    lines = [r.line for r in read_table(spark, sf001, "book_lines").collect()]
    path = os.path.join(tmp_out, "books2.txt")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    scanned = scan_keyed_lines(spark, path)
    assert sorted(r.line for r in scanned.collect()) == sorted(lines)
    out = os.path.join(tmp_out, "booksout")
    from_text = pages.isbn_genre_enrichment(spark, sf001, output=out, lines_path=path)
    from_table = pages.isbn_genre_enrichment(spark, sf001)
    assert sorted(from_text.collect()) == sorted(from_table.collect())
    pages.isbn_genre_enrichment(spark, sf001, output=out, lines_path=path)
    written = sorted(r.value for r in spark.read.option("lineSep", "\n").text(out).collect())
    assert written == sorted(r.value for r in from_table.collect())


def test_command_line_writes_job_output(spark, tmp_out, sf0001):
    from shelfspark.__main__ import main
    out = os.path.join(tmp_out, "Books_Tags")
    main(["top_tags_per_book", "--data", sf0001, "--out", out])
    written = spark.read.json(out)
    assert written.count() == tags.top_tags_per_book(spark, sf0001).count()
    plain = os.path.join(tmp_out, "stats")
    main(["book_rating_stats", "--data", sf0001, "--out", plain, "--format", "parquet"])
    assert spark.read.parquet(plain).count() > 0


def test_state_root_follows_session(spark):
    from shelfspark.config import new_run_dir, state_root
    root = spark.conf.get("spark.checkpoint.dir")
    assert state_root(spark) == root.rstrip("/")
    assert new_run_dir(spark, "job").startswith(root.rstrip("/") + "/job/run-")
    assert new_run_dir(spark, "job") != new_run_dir(spark, "job")


def test_ingest_compares_repeats_apart_from_the_catalogue_join(spark):
    row = (1, 1, 5, None)
    ratings = spark.createDataFrame([row, row, (2, 1, 4, None), (2, 9, 4, None)], RATINGS)
    kept, _ = rating_ops.usable_ratings(ratings, spark.createDataFrame([(1,)], "book_id long"))
    assert sorted(r.user_id for r in kept.collect()) == [1, 2]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate [user_id")             # the join comes last, so a much voted book can be split


def test_ingest_rerun_leaves_same_tables(spark, tmp_out, odd_dir):
    from shelfspark.plans import rating_stats
    from tests.oracle import normalise
    kept, quarantine = os.path.join(tmp_out, "kept"), os.path.join(tmp_out, "quarantine")
    rating_stats.ratings_ingest(spark, odd_dir, output=kept, quarantine=quarantine)
    first_kept = normalise(spark.read.parquet(kept).collect())
    first_rejected = normalise(spark.read.parquet(quarantine).collect())
    rating_stats.ratings_ingest(spark, odd_dir, output=kept, quarantine=quarantine)
    assert normalise(spark.read.parquet(kept).collect()) == first_kept
    assert normalise(spark.read.parquet(quarantine).collect()) == first_rejected
    assert any(d.startswith("rated_month=") for d in os.listdir(kept))
    total = read_table(spark, odd_dir, "ratings").count()
    distinct_kept = len(first_kept)
    repeats = rating_stats.ratings_ingest(spark, odd_dir).count()
    assert distinct_kept == repeats
    assert len(first_rejected) + spark.read.parquet(kept).count() <= total
