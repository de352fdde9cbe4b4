"""Scoring text with a hierarchical Pitman-Yor language model.

The corpus has a restaurant for each context of up to two preceding words, and so
has every text for itself. Contexts share the restaurant of the next shorter
context as their parent; a text's shortest one is served by the corpus, which
knows what follows the same words elsewhere. A word's probability thus depends on
what stands before it, never on what follows. In the restaurants of preceding
words, and in those of a text, each dish keeps one table; the discounts for
preceding words follow from how many dishes were ordered once and twice.

The tables of the corpus restaurant are served by a speller: words nobody has
seen yet get their probability from how they are spelled. The speller is such a
hierarchy too, one restaurant for each context of up to three preceding
characters. Who sits where in the corpus and in the speller is sampled by Gibbs
sweeps, and probabilities are averages over the sweeps after the first ones.

Counts cover every training text. The speller's size is fixed, since contexts
are folded to 15 bits. The vocabulary is not, so it is never brought to one
place: blocks of texts ask for the counts and tables of their distinct words,
pairs and triples of words, and the answers come back by block, in the order of
the question. A table that opens is credited to one of the blocks that hold the
dish, which sends it on as a guest of the next shorter context.

Customers of a dish are seated in batches that double in size; within a batch
the chance to open a table is held.

A null text counts as empty, which is the end token alone. Repeated rows are
scored alike and all count for training. If there is no training text, all
probability is the speller's uniform one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.config import new_run_dir
from shelfspark.llm import crf
from shelfspark.llm.text import mix, ranges, row_sums, text_slices

BLOCK_BYTES = 4 << 20
FOLD, DEPTH = 5, 3                     # bits kept of each context character, and their number
DISCOUNT, STRENGTH = 0.6, 1.0
SWEEPS, BURN_IN = 6, 2
SPACE, END = 0x20, 0x0A
END_WORD, START = np.uint64(END), np.uint64((1 << 64) - 1)             # hashes of a text's end, and of the context at its start
CONTEXT_WORDS = 2
TEXT_DISCOUNTS, TEXT_STRENGTHS = (0.8, 0.95, 0.3), (100.0, 1.0, 0.1)      # by the number of preceding words
ADDED = 0.1                            # of the add-constant score that the model is compared with


def seat(customers: np.ndarray, base: np.ndarray, tables: np.ndarray, others: np.ndarray,
         random: np.random.Generator) -> np.ndarray:
    """Sample how many tables serve each dish.

    ``base`` is a dish's probability in the parent restaurant, ``tables`` the
    current number in its whole restaurant and ``others`` that of its own dish.
    """
    opening = (STRENGTH + DISCOUNT * np.maximum(tables - others, 0)) * base
    found = np.minimum(customers, 1).astype(np.float64)                 # the first customer opens a table
    seated, batch = found.copy(), 1
    while (left := customers - seated).max(initial=0) > 0:
        now = np.clip(left, 0, batch)
        chance = opening + DISCOUNT * found * base
        found += random.binomial(now.astype(np.int64), np.clip(chance / (chance + np.maximum(seated - DISCOUNT * found, 1e-9)), 0, 1))
        seated += now
        batch *= 2
    return found


def fit_speller(cells: np.ndarray, counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Log10 probability of each byte in each folded context.

    ``cells`` are context * 256 + byte. The deepest level has 2**15 contexts, so
    the result has a fixed size.
    """
    random = np.random.default_rng(seed)
    levels = []                                                          # nonzero cells, from the deepest level up
    for depth in range(DEPTH, -1, -1):
        own = (cells >> 8 >> FOLD * (DEPTH - depth) << 8) | (cells & 255)
        levels.append(np.unique(own))
    customers = [np.bincount(np.searchsorted(levels[0], cells), counts, minlength=len(levels[0]))]
    tables = [np.ones(len(c)) for c in levels]
    up = [np.searchsorted(levels[i + 1], (c >> 8 >> FOLD << 8) | (c & 255)) for i, c in enumerate(levels[:-1])]
    mean = np.zeros((1 << FOLD * DEPTH, 256))
    base = [np.full(len(c), 1 / 256) for c in levels]
    for sweep in range(SWEEPS):
        customers = customers[:1]
        for i, level in enumerate(levels):
            size = 1 << FOLD * (DEPTH - i)
            total = np.bincount(level >> 8, tables[i], minlength=size)[level >> 8]
            tables[i] = seat(customers[i], base[i], total, tables[i], random)
            if i < DEPTH:                                                # a table is a customer of the parent
                customers.append(np.bincount(up[i], tables[i], minlength=len(levels[i + 1])))
        chance = np.full((1, 256), 1 / 256)
        for i in range(DEPTH, -1, -1):
            size, level = 1 << FOLD * (DEPTH - i), levels[i]
            chance = np.repeat(chance, size // len(chance), axis=0)
            base[i] = chance[level >> 8, level & 255]
            all_customers = np.bincount(level >> 8, customers[i], minlength=size)
            all_tables = np.bincount(level >> 8, tables[i], minlength=size)
            chance *= ((STRENGTH + DISCOUNT * all_tables) / (STRENGTH + all_customers))[:, None]
            chance[level >> 8, level & 255] += (customers[i] - DISCOUNT * tables[i]) / (STRENGTH + all_customers)[level >> 8]
        if sweep >= BURN_IN:
            mean += chance / (SWEEPS - BURN_IN)
    return np.log10(mean).astype(np.float32)


def _spelling(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells that words visit when spelled with a final space, and the bounds of each word's."""
    lengths = ends - starts + 1
    bounds = np.append(0, np.cumsum(lengths))
    symbols = np.full(bounds[-1] + DEPTH, SPACE, dtype=np.int64)
    symbols[ranges(bounds[:-1], lengths - 1) + DEPTH] = data[ranges(starts, ends - starts)]
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)
    context = np.zeros(bounds[-1], dtype=np.int64)
    for back in range(1, DEPTH + 1):                                     # the latest character has the highest bits
        before = symbols[DEPTH - back:len(symbols) - back] & (1 << FOLD) - 1
        context |= np.where(place >= back, before, 0) << FOLD * (DEPTH - back)
    return context << 8 | symbols[DEPTH:], bounds


def _count_spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of the distinct words of each slice, which stand in for the tables that open in it."""
    counts = np.zeros(1 << FOLD * DEPTH + 8, dtype=np.int64)
    for batch in batches:
        for _, texts in text_slices(batch.column(0), lower=True):
            _, example = np.unique(texts.words, return_index=True)
            cells, _ = _spelling(texts.data, texts.starts[example], texts.ends[example])
            counts += np.bincount(cells, minlength=len(counts))
            counts[END] += 1
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["cell", "n"])


class Block:
    """The words of some texts, each text with its end, and their distinct words, pairs and triples.

    Before a text stands its end, so each word has one before it. ``words`` and
    ``pairs`` are hashes in order, ``triples`` are in order of their pairs.
    """

    def __init__(self, column: pa.Array):
        [(_, self.texts)] = text_slices(column, lower=True, slice_bytes=1 << 62)
        texts, last = self.texts, self.texts.first[1:]                   # every text's end follows its last word
        self.row = np.insert(texts.row, last, np.arange(texts.rows))
        self.bounds = texts.first + np.arange(texts.rows + 1)
        self.words, self.example, self.word = np.unique(
            np.insert(texts.words, last, END_WORD), return_index=True, return_inverse=True)
        self.starts, self.ends = np.insert(texts.starts, last, 0), np.insert(texts.ends, last, 0)

        opens = self.bounds[:-1]
        self.before = np.roll(self.word, 1)                              # the word that stands before each
        self.before[opens] = np.searchsorted(self.words, END_WORD)
        own = self.words[self.word]
        self.pairs, self.pair_at, self.pair = np.unique(
            mix(mix(self.words + np.uint64(1))[self.before] + own), return_index=True, return_inverse=True)
        self.context = np.roll(self.pair, 1)                             # the pair that stands before each word
        self.context[opens] = len(self.pairs)
        self.contexts = np.append(self.pairs, START)
        triples, at, triple = np.unique(
            mix(mix(self.contexts + np.uint64(2))[self.context] + own), return_index=True, return_inverse=True)
        order = np.argsort(self.pair[at], kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.triples, self.triple_at, self.triple = triples[order], at[order], place[triple]

    def spelled(self, speller: np.ndarray) -> np.ndarray:
        """Log10 probability of each distinct word's spelling."""
        cells, bounds = _spelling(self.texts.data, self.starts[self.example], self.ends[self.example])
        found = row_sums(speller.ravel()[cells].astype(np.float64), bounds)
        found[self.words == END_WORD] = speller[0, END]
        return found


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Numbers from 0 to ``buckets`` - 1 that rise with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _parts(values: np.ndarray, bucket: np.ndarray, buckets: int) -> pa.Array:
    """The bytes of the values that go to each bucket."""
    cuts = np.searchsorted(bucket, np.arange(1, buckets))
    return pa.array([part.tobytes() for part in np.split(values, cuts)], pa.binary())


def _joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].drop_null().to_pylist()), dtype=kind)


def _back(values: np.ndarray, table: pa.Table, name: str, width: int) -> pa.Array:
    """The bytes of the answers to each row's question ``name``, which had ``width`` bytes an item."""
    cuts = np.cumsum([len(part) // width for part in table[name].to_pylist()])[:-1]
    return pa.array([part.tobytes() for part in np.split(values, cuts)], pa.binary())


def _once(table: pa.Table, value: float) -> np.ndarray:
    """A column whose sum is ``value``."""
    return np.append(value, np.zeros(len(table) - 1))


def _seat_contexts(table: pa.Table) -> pa.Table:
    """Seat the guests of all contexts that have a following word in this bucket.

    Answers hold twice the number of a dish's guests, plus one where the block is
    credited with the dish's table.
    """
    pairs, pair = np.unique(_joined(table, "pairs", "<u8"), return_inverse=True)
    triples, triple = np.unique(_joined(table, "triples", "<u8"), return_inverse=True)
    asked_by = np.repeat(np.arange(len(pair)), _joined(table, "fans", "<u4"))
    counts = _joined(table, "counts", "<u4")
    guests = np.bincount(triple, counts, minlength=len(triples)).astype(np.uint64)
    trained = np.flatnonzero(counts)
    opening = trained[np.unique(triple[trained], return_index=True)[1]]
    opened = np.zeros(len(triple), dtype=np.uint64)
    opened[opening] = 1
    pair_guests = np.bincount(pair[asked_by[opening]], minlength=len(pairs)).astype(np.uint64)
    pair_opened = np.zeros(len(pair), dtype=np.uint64)
    pair_opened[asked_by[opening[np.unique(pair[asked_by[opening]], return_index=True)[1]]]] = 1
    return pa.table({
        "bucket": table["bucket"], "block": table["block"],
        "pairs": _back(pair_guests[pair] * np.uint64(2) + pair_opened, table, "pairs", 8),
        "triples": _back(guests[triple] * np.uint64(2) + opened, table, "triples", 8),
        "pairs_once": _once(table, (pair_guests == 1).sum()), "pairs_twice": _once(table, (pair_guests == 2).sum()),
        "triples_once": _once(table, (guests == 1).sum()), "triples_twice": _once(table, (guests == 2).sum())})


def served(chance: np.ndarray, same: np.ndarray, seated: np.ndarray, tables: np.ndarray, discount: float,
           strength: float) -> np.ndarray:
    """Probability of dishes in restaurants where each has one table at most.

    ``chance`` is that in the parent restaurant, ``same`` the guests who have the
    dish, ``seated`` and ``tables`` all guests and tables.
    """
    return (np.maximum(same - discount, 0) + (strength + discount * tables) * chance) / (strength + seated)


def _earlier(group: np.ndarray, *weights: np.ndarray) -> list[np.ndarray]:
    """For each item, what the items before it in its group (a 64-bit hash) weigh together."""
    bits = np.uint64(len(group).bit_length())                            # the low ones make room for the position
    ordered = np.sort(group >> bits << bits | np.arange(len(group), dtype=np.uint64))
    order = (ordered & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    ordered >>= bits
    opens = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(order)])
    sizes = np.diff(np.append(opens, len(order)))
    found = []
    for weight in weights:
        weight = weight[order]
        before = np.cumsum(weight) - weight
        found.append(np.empty(len(order)))
        found[-1][order] = before - np.repeat(before[opens], sizes)
    return found


def text_probabilities(row: np.ndarray, words: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Probability of each word after those before it in its text.

    ``row`` numbers the texts, whose words (64-bit hashes) lie one after the
    other; ``corpus`` is each word's probability in the corpus.
    """
    contexts = [mix(row.astype(np.uint64))]
    for back in range(1, min(CONTEXT_WORDS, len(row) - 1) + 1):
        before = np.zeros_like(words)
        before[back:] = np.where(row[back:] == row[:-back], words[:-back], np.uint64(0))
        contexts.append(mix(contexts[-1] ^ before + np.uint64(back)))
    customers, seating = np.ones(len(row)), []
    for context in reversed(contexts):
        [same] = _earlier(mix(context + words), customers)
        tables = customers * (same == 0)
        seating.append((same, *_earlier(context, customers, tables)))
        customers = tables                                               # a table is a customer of the parent
    chance = corpus
    for (same, seated, tables), discount, strength in zip(reversed(seating), TEXT_DISCOUNTS, TEXT_STRENGTHS):
        chance = served(chance, same, seated, tables, discount, strength)
    return chance


def score(documents: DataFrame, training: Column, key: str = "doc_id", text: str = "text",
          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Token counts and log10 probabilities of every text.

    ``training`` says which rows the model learns from. Returns the key,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (smoothed word frequencies) and ``score`` (the model).
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                            F.coalesce(training, F.lit(False)).alias("train"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0]
    counted = rows.where("train").select("text").mapInArrow(_count_spellings, "cell long, n long")
    cells = counted.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    shared = spark.sparkContext.broadcast(fit_speller(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.float64)))

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = 1 + (size or 0) // block_bytes
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("key", F.length("text")), F.lit(blocks)))

    def ask_contexts(table: pa.Table) -> pa.Table:
        block = Block(table["text"])
        train = table["train"].to_numpy()[block.row]
        bucket = _bucket(block.pairs, buckets)
        of_triple = block.pair[block.triple_at]
        counts = np.bincount(block.triple, train, minlength=len(block.triples))
        return pa.table({
            "bucket": np.arange(buckets), "block": np.full(buckets, table["block"][0].as_py()),
            "pairs": _parts(block.pairs, bucket, buckets),
            "fans": _parts(np.bincount(of_triple, minlength=len(block.pairs)).astype("<u4"), bucket, buckets),
            "triples": _parts(block.triples, bucket[of_triple], buckets),
            "counts": _parts(counts.astype("<u4"), bucket[of_triple], buckets)})

    def ask(texts: pa.Table, seats: pa.Table) -> pa.Table:
        block, seats = Block(texts["text"]), seats.sort_by("bucket")
        train = texts["train"].to_numpy()[block.row]
        sums = lambda place, weights, like: np.bincount(place, weights, minlength=len(like)).astype("<u4")
        pair_opened, opened = _joined(seats, "pairs", "<u8") & np.uint64(1), _joined(seats, "triples", "<u8") & np.uint64(1)
        bucket, context_bucket = _bucket(block.words, buckets), _bucket(block.contexts, buckets)
        columns = {
            "words": block.words, "counts": sums(block.word, train, block.words),
            "guests": sums(block.word[block.pair_at], pair_opened, block.words),
            "followers": sums(block.before[block.triple_at], opened, block.words),
            "tables": sums(block.before[block.pair_at], pair_opened, block.words),
            "spelled": block.spelled(shared.value).astype("<f4")}
        pair_columns = {
            "contexts": block.contexts, "context_followers": sums(block.context, train, block.contexts),
            "context_tables": sums(block.context[block.triple_at], opened, block.contexts)}
        return pa.table({"bucket": np.arange(buckets), "block": np.full(buckets, texts["block"][0].as_py())}
                        | {name: _parts(values, bucket, buckets) for name, values in columns.items()}
                        | {name: _parts(values, context_bucket, buckets) for name, values in pair_columns.items()})

    def answer(table: pa.Table) -> pa.Table:
        words, example, word = np.unique(_joined(table, "words", "<u8"), return_index=True, return_inverse=True)
        contexts, context = np.unique(_joined(table, "contexts", "<u8"), return_inverse=True)
        total = lambda name: np.bincount(word, _joined(table, name, "<u4"), minlength=len(words))
        context_total = lambda name: np.bincount(context, _joined(table, name, "<u4"), minlength=len(contexts))
        counts, customers = total("counts"), total("guests")
        base = 10.0 ** _joined(table, "spelled", "<f4")[example].astype(np.float64)
        random = np.random.default_rng(table["bucket"][0].as_py())
        tables, mean = np.minimum(customers, 1), np.zeros(len(words))
        for sweep in range(SWEEPS):
            # A bucket is a random share of the vocabulary, so its tables tell how many there are in all.
            tables = seat(customers, base, np.full(len(words), tables.sum() * buckets), tables, random)
            if sweep >= BURN_IN:
                mean += tables / (SWEEPS - BURN_IN)
        back = lambda values, kind: _back(values[word].astype(kind), table, "words", 8)
        context_back = lambda name: _back(context_total(name)[context].astype("<u8"), table, "contexts", 8)
        return pa.table({"bucket": table["bucket"], "block": table["block"], "counts": back(counts, "<u8"),
                         "seated": back(customers - DISCOUNT * mean, "<f4"),
                         "followers": back(total("followers"), "<u8"), "tables": back(total("tables"), "<u8"),
                         "context_followers": context_back("context_followers"), "context_tables": context_back("context_tables"),
                         "n_tokens": _once(table, counts.sum()), "n_words": _once(table, (counts > 0).sum()),
                         "n_guests": _once(table, customers.sum()), "n_tables": _once(table, mean.sum())})

    def stored(found: DataFrame, name: str) -> DataFrame:
        folder = new_run_dir(spark, name)
        found.write.parquet(folder)
        return spark.read.parquet(folder)

    seats = stored(
        blocked.groupBy("block").applyInArrow(
            ask_contexts, "bucket long, block long, pairs binary, fans binary, triples binary, counts binary")
        .groupBy("bucket").applyInArrow(
            _seat_contexts, "bucket long, block long, pairs binary, triples binary, "
                            "pairs_once double, pairs_twice double, triples_once double, triples_twice double"),
        "context_answers")
    discounts = []
    for name in ("pairs", "triples"):
        once, twice = (x or 0 for x in seats.agg(F.sum(f"{name}_once"), F.sum(f"{name}_twice")).first())
        discounts.append(once / (once + 2 * twice) if once else 0.0)
    seats = seats.select("block", "bucket", "pairs", "triples")
    answers = stored(
        blocked.groupBy("block").cogroup(seats.groupBy("block")).applyInArrow(
            ask, "bucket long, block long, words binary, counts binary, guests binary, followers binary, tables binary, "
                 "spelled binary, contexts binary, context_followers binary, context_tables binary")
        .groupBy("bucket").applyInArrow(
            answer, "bucket long, block long, counts binary, seated binary, followers binary, tables binary, "
                    "context_followers binary, context_tables binary, n_tokens double, n_words double, n_guests double, n_tables double"),
        "vocabulary_answers")
    totals = ("n_tokens", "n_words", "n_guests", "n_tables")
    n_tokens, n_words, n_guests, n_tables = (x or 0 for x in answers.agg(*(F.sum(c) for c in totals)).first())
    both = answers.drop(*totals).unionByName(seats, allowMissingColumns=True)

    def finish(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block, answers = Block(texts["text"]), answers.sort_by("bucket")
        number = lambda name: _joined(answers, name, "<u8").astype(np.float64)
        counts, word = number("counts"), block.word
        corpus = ((_joined(answers, "seated", "<f4") + (STRENGTH + DISCOUNT * n_tables) * 10.0 ** block.spelled(shared.value))
                  / (STRENGTH + n_guests))
        base = np.log10((counts + ADDED) / (n_tokens + ADDED * (n_words + 1)))
        chance = served(corpus[word], number("pairs")[block.pair] // 2, number("followers")[block.before],
                        number("tables")[block.before], discounts[0], STRENGTH)
        chance = served(chance, number("triples")[block.triple] // 2, number("context_followers")[block.context],
                        number("context_tables")[block.context], discounts[1], STRENGTH)
        model = np.log10(text_probabilities(block.row, block.words[word], chance))
        return pa.table({
            "key": texts["key"], "n_tokens": np.diff(block.bounds), "n_known": row_sums(counts[word] > 0, block.bounds),
            "train_tokens": np.full(len(texts), int(n_tokens)), "base_score": row_sums(base[word], block.bounds),
            "score": row_sums(model, block.bounds)})

    kind = documents.schema[key].dataType.simpleString()
    return (blocked.groupBy("block").cogroup(both.groupBy("block"))
            .applyInArrow(finish, f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumnRenamed("key", key))


def perplexity(score: str = "score", tokens: str = "n_tokens") -> Column:
    """Perplexity per token of texts with the given scores; aggregates over the rows of a group."""
    return F.pow(F.lit(10.0), -F.sum(score) / F.sum(tokens))


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is under a model learned from nine tenths of them."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    held_out = crf.held_out("doc_id", 10)
    return score(documents, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                             "base_score", "score")
