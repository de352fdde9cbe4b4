"""Web archives: WARC files of captured pages and their merged capture index.

Writing. A page whose payload another page already has becomes a ``revisit``
that refers to the page with the smallest key; all others are ``response``
records. Spark's text writer makes the files, with the two line ends that close
a WARC record as its line separator, so archives can go to any file system.

Reading. Every archive is parsed by the lengths that its records state, and
response payloads are hashed again. Each file gives one run of index entries,
sorted by URL key and time. Runs are dealt out by ranges of the key and merged
there with a loser tree, so the capture histories of the whole crawl come out in
order without being sorted again.

A null payload counts as empty, a null URL is left out of the record, repeated
rows of a page are repeated records, and no pages give an empty index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.config import ensure_checkpoint_dir, new_run_dir

RECORDS_PER_FILE = 2000
END = "\r\n"
ID = "urn:capture:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = ("url_key string, captured_at string, key long, record_type string, payload_bytes long, payload_digest string, "
         "refers_to long, archive string, position long")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base32, as archives write it: 40 bits at a time make eight digits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   captured_at: datetime | None = None, least_bytes: int = 0) -> None:
    """Write one record per page to gzipped WARC files in ``folder``, which must not exist.

    Equal payloads of at least ``least_bytes`` are stored once.
    """
    date = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload), F.lit(""))
    captures = pages.select(F.col(key).cast("long").alias("key"), F.regexp_replace(F.col(url), r"\s", "%20").alias("url"),
                            body.alias("body"), base32_sha1(body).alias("digest"), F.octet_length(body).alias("bytes"))
    first = captures.groupBy("digest").agg(F.min("key").alias("first"))
    repeat = (F.col("bytes") >= least_bytes) & (F.col("key") != F.col("first"))

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(END))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
                    field("Content-Length", F.col("bytes").cast("string")), F.lit(END))
    content = F.when(repeat, F.col("http")).otherwise(F.concat("http", "body"))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"), field("WARC-Type", F.when(repeat, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{ID}"), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(f">{END}")),
        field("WARC-Date", date), F.coalesce(field("WARC-Target-URI", F.col("url")), F.lit("")),
        F.when(repeat, F.concat(field("WARC-Profile", REVISIT_PROFILE), F.lit(f"WARC-Refers-To: <{ID}"),
                                F.col("first").cast("string"), F.lit(f">{END}"))).otherwise(""),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("Content-Type", "application/http; msgtype=response"),
        field("Content-Length", F.octet_length("content").cast("string")), F.lit(END), "content")
    (captures.join(first, "digest").withColumn("http", http).withColumn("content", content).select(record.alias("value"))
     .write.option("lineSep", END * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .text(folder))


def url_key(url: str) -> str:
    """A URL as archives sort it: host parts from the last to the first, then the rest, in lower case."""
    try:
        parts = urlsplit(url.strip().lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, fields and content of each record of an unpacked archive."""
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        lines = data[at:head].decode().split(END)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        end = head + 4 + int(fields["Content-Length"])
        if data[end:end + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} does not end where it says")
        yield at, fields, data[head + 4:end]
        at = end + 4


def _number(reference: str) -> int | None:
    return int(digits) if (digits := reference.strip("<>").removeprefix(ID)) else None


def _entry(archive: str, position: int, fields: dict[str, str], content: bytes) -> tuple:
    head, payload = content.split(b"\r\n\r\n", 1)
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest != stated:
            raise ValueError(f"{archive}: the payload at byte {position} differs from its digest")
    else:
        http = dict(line.split(": ", 1) for line in head.decode().split(END)[1:])
        size, digest = int(http["Content-Length"]), stated
    return (url_key(fields.get("WARC-Target-URI", "")), fields["WARC-Date"], _number(fields["WARC-Record-ID"]),
            fields["WARC-Type"], size, digest, _number(fields.get("WARC-Refers-To", "")), archive, position)


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string() if "string" in c else pa.int64() for c in INDEX.split(", ")]
    columns = zip(*entries, strict=True) if entries else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      [c.split()[0] for c in INDEX.split(", ")])


def _order(entry: tuple) -> tuple:
    key = entry[2]
    return entry[0], entry[1], key is not None, key or 0, entry[7], entry[8]


def _index_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1), strict=True):
            found = [_entry(path.as_py(), *r) for r in records(gzip.decompress(content.as_py()))]
            yield _batch(sorted(found, key=_order))


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so a new head replays one path."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.size = max(1, len(runs))
        self.heads = [self._next(i) for i in range(len(runs))] + [(True,)] * (self.size - len(runs))
        self.losers = [-1] * self.size
        for i in range(self.size):
            self._replay(i)

    def _next(self, run: int) -> tuple:
        entry = next(self.runs[run], None)
        return (True,) if entry is None else (False, _order(entry), run, entry)     # ended runs lose to all others

    def _replay(self, winner: int) -> None:
        node = (winner + self.size) // 2
        while node:
            other = self.losers[node]
            if other < 0:                   # the first to come waits for its opponent
                self.losers[node] = winner
                return
            if self.heads[other][:3] < self.heads[winner][:3]:
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while not self.heads[winner := self.losers[0]][0]:
            yield self.heads[winner][3]
            self.heads[winner] = self._next(winner)
            self._replay(winner)


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for entry in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            runs.setdefault(entry[7], []).append(entry)
    merged = []
    # A run stays sorted on its way here; sorting it again costs one pass and guards against a reordered shuffle.
    for entry in LoserTree([sorted(r, key=_order) for r in runs.values()]):
        merged.append(entry)
        if len(merged) == 10_000:
            yield _batch(merged)
            merged = []
    yield _batch(merged)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``, ordered by URL key, time and capture key.

    Partitions hold consecutive ranges. A task holds one range in memory, whose
    size Spark's shuffle settings bound; captures of one URL can be split over several.
    """
    ensure_checkpoint_dir(spark)
    runs = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
            .mapInArrow(_index_archives, INDEX).checkpoint())
    return runs.repartitionByRange("url_key", "captured_at", "key", "archive", "position").mapInArrow(_merge_runs, INDEX)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and return what the merged index of the archives says of each."""
    folder = new_run_dir(spark, "web_archive")
    write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), folder)
    return capture_index(spark, folder).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")
