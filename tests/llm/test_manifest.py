"""The manifest against a plain in-memory version. All texts are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from shelfspark.llm.manifest import manifest, row_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def described(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def proofs(nodes):
    """Root of a list of nodes, and the siblings of each by level as (before, after)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % 3
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 3])))
        at = [i // 3 for i in at]
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows):
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, described(*r)))
               for g in groups]
    trees = [proofs([described(*r) for r in m]) for m in members]
    root, above = proofs([subroot for subroot, _ in trees])
    out = []
    for m, (subroot, paths), outer in zip(members, trees, above):
        for r, path in zip(m, paths):
            out.append((r[0], described(*r), subroot, root, digest("".join(a + b for a, b in path + outer))))
    return out


def sorted_rows(rows):
    return sorted(rows, key=repr)


def test_manifest_of_groups_of_many_sizes(spark):
    r = random.Random(3)
    rows = [(i, f"s{g}", f"text {i}\nmore") for g, size in enumerate([1, 2, 3, 4, 9, 10, 27, 28, 82, 83, 250])
            for i in range(g * 1000, g * 1000 + size)]
    rows += [(i, None, None) for i in range(50_000, 50_020)] + [(60_000, "é", ""), (60_001, "", "x" * 300_000)]
    rows += [(70_000, "twice", "same")] * 5 + [(None, "s1", "no id"), ((1 << 60) + 1, "s1", "large id")]
    r.shuffle(rows)
    frame = spark.createDataFrame(rows, "id long, kind string, text string").repartition(7)
    changed = F.replace("text", F.lit("\n"), F.lit(""))
    digests = frame.select("id", "kind", row_digest("id", "kind", "text").alias("leaf"),
                           row_digest("id", "kind", changed).alias("received"))
    for height in (1, 2, 8):                                   # superblocks of 3, 9 and 6,561 rows
        found = manifest(digests, "id", "kind", received="received", height=height).collect()
        assert sorted_rows(tuple(f)[:5] for f in found) == sorted_rows(expected(rows))
        whole = {i for i, _, text in rows if "\n" not in (text or "")}
        assert all((f.folded_root == f.root) == (f.id in whole) for f in found)


def test_manifest_of_one_group_one_row_and_none(spark):
    for size in (0, 1, 5):
        rows = [(i, "only", "t") for i in range(size)]
        frame = spark.createDataFrame(rows, "id long, kind string, text string")
        found = manifest(frame.withColumn("leaf", row_digest("id", "kind", "text")), "id", "kind").collect()
        assert sorted_rows(tuple(f)[:5] for f in found) == (sorted_rows(expected(rows)) if rows else [])
        assert all(f.folded_root == f.root for f in found)
