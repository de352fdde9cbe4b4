"""Groups of near copies: an exact Jaccard join of word n-gram sets.

Two texts link when their sets overlap by ``percent`` of their union. Equal sets
are joined first, so that only one text of each such class takes part. To link,
two sets must share one of their first few n-grams in any common order; in the
order used here, n-grams that many texts hold come last, so the groups that
share one stay small.

In a group, texts are points: their n-grams are hashed into ``GROUPS`` groups and
counted. Two texts can't share more than the sum of the smaller counts, and two
nodes of an R-tree not more than that of their largest ones, so most pairs are
ruled out together. What survives is verified on the sets themselves.

Counts of long texts are all much alike, so each text also has a bitmap that grows with
its set. A bit that only one of two texts has is an n-gram that the other lacks. That rules
out nearly all pairs that don't link before any set is moved.

Large groups hold mostly copies of one text. Texts are therefore first compared
with the least of each group alone (counts first, then sets), and only those that are still in different
classes go through the tree. No link between classes is lost. Of n-grams with the same
holders, as in a passage that many texts quote, one stands for all.

Null and empty texts have no set and link with nothing. Rows that repeat a key
count as one text, the one with the longest set. Rows without a key are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.config import ensure_checkpoint_dir, new_run_dir
from shelfspark.llm.id_filter import is_marked, marked_slots, slot
from shelfspark.llm.text import Texts, mix, ranges, span_hashes, text_slices
from shelfspark.operators.graph import component_roots

SHINGLE = 3
PERCENT = 90
GROUPS = 64
SLOT_BITS = 22               # slots that n-grams are counted in, to tell common ones
LEAF = 16
PAIRS_AT_ONCE = 1 << 16
BITMAPS_AT_ONCE = 1 << 12
STAR_PART = 1000


def by_small_number(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Reorder ``order`` by values below 2**32; equal ones keep their sequence."""
    for shift in (0, 16) if values.max(initial=0) >> 16 else (0,):         # NumPy sorts 16-bit numbers in linear time
        order = order[np.argsort((values[order] >> shift).astype(np.uint16), kind="stable")]
    return order


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, in order, and the bounds of each text's."""
    at, hashes = texts.windows(size)
    rows = texts.row[at]
    short = np.flatnonzero((texts.counts > 0) & (texts.counts < size))      # their whole sequence is the one member
    if len(short):
        rows = np.append(rows, short)
        hashes = np.append(hashes, span_hashes(texts.words, texts.first[short], texts.first[short + 1]))
    order = np.argsort(hashes)
    order = by_small_number(rows, order)
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    rows, hashes = rows[new], hashes[new]
    return hashes, np.searchsorted(rows, np.arange(texts.rows + 1))


def pack_points(points: np.ndarray) -> pa.Array:
    """Counts of each row as bytes, or as 32-bit numbers where one exceeds a byte."""
    return pa.array([row.astype("u1" if top < 256 else "<u4").tobytes()
                     for row, top in zip(points, points.max(axis=1, initial=0), strict=True)], pa.binary())


def unpack_points(packed: pa.Array) -> np.ndarray:
    rows = [np.frombuffer(row, dtype="u1" if len(row) == GROUPS else "<u4") for row in packed.to_pylist()]
    return np.array(rows, dtype=np.int64).reshape(-1, GROUPS)


def set_bitmaps(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One bitmap per set, with one to two bits for each member, and a power of two in all."""
    n = np.diff(bounds)
    widths = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(n, 1)))).astype(np.int64)
    starts = np.append(0, np.cumsum(widths))
    bits = np.zeros(starts[-1], dtype=bool)
    bits[np.repeat(starts[:-1], n) + (hashes & np.repeat(widths - 1, n).astype(np.uint64)).astype(np.int64)] = True
    packed = np.packbits(bits, bitorder="little").tobytes()
    return pa.array([packed[a:b] for a, b in zip(starts[:-1] // 8, starts[1:] // 8, strict=True)], pa.binary())


def may_link(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets may link, judged by their bitmaps (arrays of ``bytes``) and sizes."""
    fits = np.zeros(len(a), dtype=bool)
    widths = np.array([(len(x), len(y)) for x, y in zip(a, b, strict=True)], dtype=np.int64).reshape(-1, 2)
    for wide, high in np.unique(widths, axis=0):
        alike = np.flatnonzero((widths == (wide, high)).all(axis=1))
        width = min(wide, high)
        for at in np.split(alike, range(BITMAPS_AT_ONCE, len(alike), BITMAPS_AT_ONCE)):
            # The lower bits of a hash choose the place, so halves laid over each other make the smaller bitmap.
            x, y = (np.bitwise_or.reduce(np.frombuffer(b"".join(side[at]), dtype=np.uint8).reshape(len(at), -1, width), axis=1)
                    for side in (a, b))
            shared = np.minimum(size_a[at] - np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64),
                                size_b[at] - np.bitwise_count(y & ~x).sum(axis=1, dtype=np.int64))
            fits[at] = (100 + percent) * shared >= percent * (size_a[at] + size_b[at])
    return fits


def _count_slots(size: int):
    """Slots whose n-grams are far more common in a task's texts than others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in batches:
            for _, texts in text_slices(batch.column(0), lower=True):
                _, hashes = texts.windows(size)
                counts += np.bincount((hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(counts))
        common = np.flatnonzero(counts > 8 + 4 * counts.mean())
        yield pa.RecordBatch.from_arrays([pa.array(common), pa.array(counts[common])], ["slot", "n"])
    return run


def _signatures(size: int, percent: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1), lower=True):
                hashes, bounds = shingle_sets(texts, size)
                n = np.diff(bounds)
                row = np.repeat(np.arange(texts.rows), n)
                point = np.bincount(row * GROUPS + (hashes % np.uint64(GROUPS)).astype(np.int64), minlength=texts.rows * GROUPS)
                point = point.reshape(-1, GROUPS)
                # Common n-grams last, then by hash; without the first few, no overlap could be large enough.
                slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                order = by_small_number(row, np.argsort(common[slots], kind="stable"))
                needed = n - -(-percent * n // 100) + (n > 0)
                keys = hashes[order][ranges(bounds[:-1], needed)].view(np.int64)
                sums = [np.array([np.bitwise_xor.reduce(h[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], dtype=np.uint64)
                        for h in (hashes, mix(hashes + np.uint64(1)))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, texts.rows), pa.array(n), *(pa.array(s.view(np.int64)) for s in sums),
                     pack_points(point), set_bitmaps(hashes, bounds),
                     pa.ListArray.from_arrays(np.append(0, np.cumsum(needed)).astype(np.int32), pa.array(keys))],
                    ["id", "n", "set_a", "set_b", "point", "bitmap", "keys"])
    return run


def overlapping_points(points: np.ndarray, sizes: np.ndarray, classes: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Pairs of points of different classes whose counts allow a link, from an R-tree joined with itself."""
    order = np.lexsort((points[:, 0], sizes))
    levels = [(points[order], sizes[order], sizes[order])]                  # largest counts, least and largest size
    while len(levels[-1][0]) > 1:
        tops, least, most = levels[-1]
        starts = np.arange(0, len(tops), LEAF)
        levels.append((np.maximum.reduceat(tops, starts), np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts)))
    waiting = [(len(levels) - 1, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        tops, least, most = levels[level]
        # A link needs 100 * overlap >= percent * (size + size - overlap), and sizes in that proportion.
        bound = np.minimum(tops[a], tops[b]).sum(axis=1)
        fits = ((100 + percent) * bound >= percent * (least[a] + least[b])) & (100 * most[a] >= percent * least[b]) & (100 * most[b] >= percent * least[a])
        a, b = a[fits], b[fits]
        if level == 0:
            apart = (a < b) & (classes[order[a]] != classes[order[b]])
            if apart.any():
                yield np.stack([order[a[apart]], order[b[apart]]], axis=1)
        elif len(a):
            below = len(levels[level - 1][0])
            inner = np.arange(LEAF)
            x = np.repeat((a[:, None] * LEAF + inner), LEAF, axis=1).ravel()
            y = np.tile(b[:, None] * LEAF + inner, (1, LEAF)).ravel()
            inside = (x < below) & (y < below) & (x <= y)
            waiting.append((level - 1, x[inside], y[inside]))


def _bytes(column: pa.Array) -> np.ndarray:
    out = np.empty(len(column), dtype=object)
    out[:] = column.to_pylist()
    return out


def _possible(percent: int):
    """Keep the pairs whose bitmaps allow a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pa.array(may_link(_bytes(batch.column(2)), _bytes(batch.column(3)), batch.column(4).to_numpy(),
                                     batch.column(5).to_numpy(), percent))
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(fits) for i in (0, 1)], ["a", "b"])
    return run


def _search(percent: int):
    """Candidate pairs of each group of rows that share a key; rows come sorted by key."""
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held)
            keys = rows.column(0).to_numpy()
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for a, b in zip(np.append(0, cuts[:-1]), cuts, strict=False):
                yield rows.slice(a, b - a)
            held = rows.slice(cuts[-1] if len(cuts) else 0).combine_chunks().to_batches()
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches):
            ids, classes, sizes = (rows.column(i).to_numpy() for i in (1, 2, 3))
            points, bitmaps = unpack_points(rows.column(4)), _bytes(rows.column(5))
            for pairs in overlapping_points(points, sizes, classes, percent):
                a, b = pairs.T
                pairs = pairs[may_link(bitmaps[a], bitmaps[b], sizes[a], sizes[b], percent)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[pairs].min(axis=1)), pa.array(ids[pairs].max(axis=1))], ["a", "b"])
    return run


def _sets(size: int, compared: np.ndarray):
    """N-gram sets of the texts whose slot is marked in ``compared``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(is_marked(compared, batch.column(1).to_numpy())))
            for first, texts in text_slices(batch.column(2), lower=True):
                hashes, bounds = shingle_sets(texts, size)
                packed = hashes.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()      # 48 bits tell two sets' members apart
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, texts.rows),
                     pa.array([packed[6 * a:6 * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
                    ["id", "members"])
    return run


def _linked(percent: int):
    """Compare the first text of each star, which comes first, with all others of that star."""
    def members(packed: bytes) -> np.ndarray:
        wide = np.zeros((len(packed) // 6, 8), dtype=np.uint8)
        wide[:, :6] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 6)
        return wide.view("<u8").ravel()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        star = seen = centre = None
        for batch in batches:
            found = []
            for a, part, b, packed in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if star != (a, part):
                    star, seen, centre = (a, part), b, members(packed)
                elif seen != b:                                              # of rows that repeat a key, the first counts
                    seen, other = b, members(packed)
                    shared = len(np.intersect1d(centre, other, assume_unique=True))
                    if (100 + percent) * shared >= percent * (len(centre) + len(other)):
                        found.append((b, a))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["src", "dst"])
    return run


def _verified(pairs: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)``, a < b, that link.

    All pairs of one ``a`` make a star. Its set travels once to each part of the
    star, and parts hold about ``STAR_PART`` texts. Other texts stay where they are.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / STAR_PART).alias("parts"))
    dealt = pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"), "b")
    stars = (dealt.select(F.col("b").alias("id"), "a", "part")
             .unionByName(dealt.select(F.col("a").alias("id"), "a", "part").distinct())
             .groupBy("id").agg(F.collect_list(F.struct("a", "part")).alias("stars")))
    compared = rows.sparkSession.sparkContext.broadcast(marked_slots(stars))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sets(size, compared.value)(batches)

    return (rows.select("id", slot(F.col("id")).alias("slot"), "text").mapInArrow(sets, "id long, members binary").join(stars, "id")
            .select(F.explode("stars").alias("star"), "id", "members").select("star.a", "star.part", "id", "members")
            .repartition("a", "part").sortWithinPartitions("a", "part", "id", F.length("members").desc(), "members")
            .mapInArrow(_linked(percent), "src long, dst long").checkpoint())


def near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE,
                percent: int = PERCENT) -> DataFrame:
    """Key, ``n_shingles`` and ``component_id`` (least key that links lead to) of every document."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    slots = rows.select("text").mapInArrow(_count_slots(size), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    common = np.zeros(1 << SLOT_BITS, dtype=np.uint8)                       # one byte per slot, whatever the input
    common[slots["slot"].to_numpy(np.int64)] = np.log2(slots["n"].to_numpy(np.float64)) + 1
    shared = spark.sparkContext.broadcast(common)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _signatures(size, percent, shared.value)(batches)

    folder = new_run_dir(spark, "jaccard_signatures")
    (rows.mapInArrow(sign, "id long, n long, set_a long, set_b long, point binary, bitmap binary, keys array<long>").write.parquet(folder))
    signed = spark.read.parquet(folder)
    classes = signed.where("n > 0").groupBy("n", "set_a", "set_b").agg(F.min("id").alias("least"))
    equal = (signed.where("n > 0").select("id", "n", "set_a", "set_b").join(classes, ["n", "set_a", "set_b"])
             .where("id != least").select(F.col("id").alias("src"), F.col("least").alias("dst")))
    single = signed.join(classes.select(F.col("least").alias("id"), "n", "set_a", "set_b"), ["id", "n", "set_a", "set_b"], "left_semi")

    keyed = single.select("id", "n", F.explode("keys").alias("gram"))
    # Most n-grams have one holder; the rows of the others are kept, and all further steps read only them.
    by_id = Window.partitionBy("gram").orderBy("id")
    held = keyed.select("gram", "id", "n", F.first(F.struct("id", "n")).over(by_id).alias("least"), F.lead("id").over(by_id).alias("next"))
    folder = new_run_dir(spark, "jaccard_groups")
    held.where("next IS NOT NULL OR id != least.id").drop("next").write.parquet(folder)
    grouped = spark.read.parquet(folder)
    stars = (grouped.where((F.col("id") != F.col("least.id")) & (100 * F.least("n", "least.n") >= percent * F.greatest("n", "least.n")))
             .select(F.col("least.id").alias("a"), F.col("id").alias("b")).distinct())
    bitmap = lambda side: single.select(F.col("id").alias(side), F.col("bitmap").alias(f"bitmap_{side}"), F.col("n").alias(f"n_{side}"))
    stars = (stars.join(bitmap("a"), "a").join(bitmap("b"), "b").select("a", "b", "bitmap_a", "bitmap_b", "n_a", "n_b")
             .mapInArrow(_possible(percent), "a long, b long").distinct().checkpoint())
    links = _verified(stars, rows, size, percent)

    # What is left: texts that share a key but are in different classes.
    roots = component_roots(links)
    placed = (grouped.join(roots, "id", "left")
              .select("gram", "id", "n", F.coalesce("component", "id").alias("class")))
    holders = [F.sum(F.shiftright(F.xxhash64("id", F.lit(seed)), 32)).alias(f"holders_{seed}") for seed in range(3)]
    mixed = (placed.groupBy("gram").agg(F.min("class").alias("low"), F.max("class").alias("high"), *holders).where("low != high")
             .groupBy("holders_0", "holders_1", "holders_2").agg(F.min("gram").alias("gram")))
    rest = (placed.join(mixed, "gram", "left_semi").join(single.select("id", "point", "bitmap"), "id")
            .select("gram", "id", "class", "n", "point", "bitmap")
            .repartition("gram").sortWithinPartitions("gram").mapInArrow(_search(percent), "a long, b long").distinct()
            .join(stars, ["a", "b"], "left_anti").checkpoint())
    if not rest.isEmpty():
        links = links.unionByName(_verified(rest, rows, size, percent))
    roots = component_roots(links.unionByName(equal))
    return (signed.groupBy("id").agg(F.max("n").alias("n_shingles")).join(roots, "id", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id")))


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies(spark.read.parquet(f"{base_dir}/documents.parquet"))
