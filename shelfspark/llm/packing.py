"""Packing of tokenised documents into as few training sequences as possible.

Only lengths matter for packing, and a sequence of ``capacity`` tokens knows at
most that many different ones. So the search works on the number of documents
of each length, which is small however large the corpus is, and decides how
often each filling of a sequence is used. Documents then take their places by
their rank among those of equal length, which Spark computes in parallel.

The search is bin completion: it takes the largest length left, enumerates
fillings for the rest of its sequence that no single exchange could improve,
least waste first, and cuts off branches whose waste can't beat the best packing
known. The first packing known is the best-fit one. ``max_nodes`` bounds the
search; it ends earlier once a lower bound is met.

A document longer than a sequence is cut into full pieces; what is left over
comes first. Null and empty texts are the end token alone, repeated rows are
packed one by one, and an empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfspark.config import ensure_checkpoint_dir
from shelfspark.llm.tokens import encoder

CAPACITY = 1024
END_ID = 2
MAX_NODES = 3000
BREADTH = 4
RANKED_TOGETHER = 20_000

Filling = tuple[tuple[int, int], ...]      # (length, how many of it), longest first
Packing = list[tuple[Filling, int]]        # fillings and how many sequences use each


def lower_bound(counts: dict[int, int], capacity: int) -> int:
    """Sequences that any packing needs: documents over half a sequence can't share one."""
    best = -(-sum(s * n for s, n in counts.items()) // capacity)
    for least in [s for s in counts if 2 * s <= capacity] + [capacity // 2 + 1]:
        alone = sum(n for s, n in counts.items() if s > capacity - least)
        large = [(s, n) for s, n in counts.items() if capacity < 2 * s and s <= capacity - least]
        room = sum((capacity - s) * n for s, n in large)
        small = sum(s * n for s, n in counts.items() if least <= s and 2 * s <= capacity)
        best = max(best, alone + sum(n for _, n in large) + max(0, -(-(small - room) // capacity)))
    return best


def _best_fit(counts: Counter, room: int) -> Filling:
    """Fill ``room`` with the longest document that fits, again and again."""
    filling = []
    for size in sorted((s for s in counts if s <= room), reverse=True):
        if n := min(counts[size], room // size):
            filling.append((size, n))
            room -= size * n
    return tuple(filling)


def fillings(counts: Counter, room: int, most: int) -> Iterator[Filling]:
    """Up to ``most`` undominated ways to fill ``room``, least waste first.

    A filling is dominated if a document in it could be exchanged for a longer
    one that still fits.
    """
    sizes = sorted(s for s in counts if counts[s] and s <= room)
    reach = [1]                            # bit t of reach[i]: sizes[:i] can fill exactly t
    for size in sizes:
        sums, step, left = reach[-1], size, min(counts[size], room // size)
        take = 1
        while left:                        # any number up to `left`, by doubling
            take = min(take, left)
            sums |= sums << (step * take)
            left -= take
            take *= 2
        reach.append(sums & ((1 << room + 1) - 1))

    def exact(total: int, i: int) -> Iterator[Filling]:
        if total == 0:
            yield ()
            return
        while i and sizes[i - 1] > total:
            i -= 1
        if not i or not reach[i] >> total & 1:
            return
        size = sizes[i - 1]
        for n in range(min(counts[size], total // size), -1, -1):
            if reach[i - 1] >> (total - n * size) & 1:
                for rest in exact(total - n * size, i - 1):
                    yield ((size, n), *rest) if n else rest

    found = 0
    for total in range(room, -1, -1):
        if reach[-1] >> total & 1:
            waste = room - total
            for filling in exact(total, len(sizes)):
                used = dict(filling)
                if waste and any(counts[s] > used.get(s, 0) and any(s - waste <= x < s for x in used) or
                                 counts[s] > used.get(s, 0) and s <= waste for s in sizes):
                    break                  # dominated, as are others with this waste
                yield filling
                found += 1
                if found == most:
                    return


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY, max_nodes: int = MAX_NODES) -> Packing:
    """How often to use which filling, for so many documents of each length."""
    total = sum(s * n for s, n in counts.items())
    bound = lower_bound(counts, capacity)

    def step(left: Counter, filling: Filling) -> tuple[Counter, int]:
        times = min(left[s] // n for s, n in filling)
        rest = left.copy()
        for s, n in filling:
            rest[s] -= n * times
            if not rest[s]:
                del rest[s]
        return rest, times

    def joined(size: int, filling: Filling) -> Filling:
        together = Counter(dict(filling))
        together[size] += 1
        return tuple(sorted(together.items(), reverse=True))

    def without(left: Counter, size: int) -> Counter:
        rest = left.copy()
        rest[size] -= 1
        return rest

    best: Packing = []
    left = Counter({s: n for s, n in counts.items() if n})
    while left:
        size = max(left)
        filling = joined(size, _best_fit(without(left, size), capacity - size))
        left, times = step(left, filling)
        best.append((filling, times))
    fewest = sum(times for _, times in best)

    # Depth first; each level holds what is left, its waste, its filling and the other fillings to try.
    start = Counter({s: n for s, n in counts.items() if n})
    branches = lambda now: fillings(without(now, max(now)), capacity - max(now), BREADTH)
    path: list = [(start, 0, None, branches(start))] if start else []
    nodes = 0
    while path and fewest > bound and nodes < max_nodes:
        now, waste, _, others = path[-1]
        filling = next(others, None)
        if filling is None:
            path.pop()
            continue
        nodes += 1
        filling = joined(max(now), filling)
        rest, times = step(now, filling)
        waste += times * (capacity - sum(s * n for s, n in filling))
        if waste + total > (fewest - 1) * capacity:
            continue
        if rest:
            path.append((rest, waste, (filling, times), branches(rest)))
            continue
        best = [taken for _, _, taken, _ in path[1:]] + [(filling, times)]
        fewest = sum(n for _, n in best)
    return best


def _measure(path: str, capacity: int, end_id: int):
    """Number of tokens of each document, and a checksum of each of its pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode_column
        for batch in batches:
            n_tokens, sums = [], []
            for ids, bounds in encode(batch.column(1)):
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    own = np.append(ids[a:b], end_id).astype("<u4")
                    cuts = np.arange(len(own) % capacity, len(own), capacity)
                    pieces = np.split(own, cuts[cuts > 0])
                    n_tokens.append(len(own))
                    sums.append([zlib.crc32(p.tobytes()) for p in pieces])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_tokens, pa.int64()), pa.array(sums, pa.list_(pa.int64()))],
                ["key", "n_tokens", "sums"])
    return run


def pack(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
         end_id: int = END_ID, max_nodes: int = MAX_NODES) -> DataFrame:
    """Place of every piece: key, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    kind = documents.schema[key].dataType.simpleString()
    measured = (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
                .mapInArrow(_measure(tokenizer, capacity, end_id), f"key {kind}, n_tokens long, sums array<long>")
                .withColumn("size", F.col("n_tokens") % capacity).checkpoint())

    counts = {r["size"]: r["count"] for r in measured.groupBy("size").count().collect()}
    buckets = 1 + sum(counts.values()) // RANKED_TOGETHER
    places, used, sequence = [], Counter(), 0
    for filling, times in plan_packing({s: n for s, n in counts.items() if s}, capacity, max_nodes):
        offset = 0
        for size, n in filling:
            places.append((size, used[size], used[size] + n * times, n, sequence, offset))
            used[size] += n * times
            offset += n * size
        sequence += times
    places = spark.createDataFrame(places, "size long, from_rank long, to_rank long, each long, first long, at long")

    # Rank among documents of equal length: those in earlier buckets, then the rank in its own.
    measured = measured.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    before = (measured.groupBy("size", "bucket").count()
              .select("size", "bucket", (F.sum("count").over(Window.partitionBy("size").orderBy("bucket"))
                                         - F.col("count")).alias("before")))
    ranked = (measured.withColumn("own", F.row_number().over(Window.partitionBy("size", "bucket").orderBy("key")) - 1)
              .join(before, ["size", "bucket"]).withColumn("rank", F.col("before") + F.col("own")))
    nth = F.col("rank") - F.col("from_rank")
    placed = (ranked.alias("d").join(F.broadcast(places).alias("p"), (F.col("d.size") == F.col("p.size"))
                                     & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")), "left")
              .select("key", F.col("d.size").alias("size"), (F.col("first") + F.floor(nth / F.col("each"))).alias("shared"),
                      (F.col("at") + nth % F.col("each") * F.col("d.size")).alias("at"), F.posexplode("sums")))
    partial = (F.col("pos") == 0) & (F.col("size") > 0)
    return placed.select(
        F.col("key").alias(key), F.col("pos").alias("piece"),
        F.when(partial, 0).when(F.col("size") > 0, F.col("size") + (F.col("pos") - 1) * capacity)
        .otherwise(F.col("pos") * capacity).cast("long").alias("start"),
        F.when(partial, F.col("size")).otherwise(capacity).cast("long").alias("length"),
        F.col("col").alias("ids_crc32"),
        # a full piece has a sequence of its own, with a negative number
        F.when(partial, F.col("shared")).otherwise(-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.when(partial, F.col("at")).otherwise(0).cast("long").alias("offset"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, packed into training sequences of 1024 tokens."""
    return pack(spark.read.parquet(f"{base_dir}/documents.parquet"), tokenizer_file())
