"""Manifests equal a plain construction of the hash trees, and changed rows are found."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import merkle_manifest as mm
from fleetpulse.llm.merkle_manifest import check_copy, dataset_manifest, path_digest

# `tree`, `place`, `size`, `digest`, `block` and `at` clash with names the operator uses itself.
DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree int, place int, size int, digest int, block int, at int"


def plain_hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Top of a tree and, for each leaf, its siblings level by level."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for leaf, i in enumerate(at):
            paths[leaf] += [x for k, x in enumerate(runs[i // 3]) if k != i % 3]
            at[leaf] = i // 3
        nodes = [plain_hash(*run) for run in runs]
    return nodes[0], paths


def plain_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        leaf = plain_hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))
        groups.setdefault(row[1], []).append((row[0], leaf))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: plain_tree([leaf for _, leaf in groups[s]]) for s in order}
    root, above = plain_tree([tops[s][0] for s in order])
    return {i: (leaf, tops[s][0], root, plain_hash(*tops[s][1][k], *above[n]))
            for n, s in enumerate(order) for k, (i, leaf) in enumerate(groups[s])}


def rows_of(sizes):
    rows = [(i * 7 % 10_007, source, None if i % 5 else "en", i, f"text é\n{i}" if i % 3 else None)
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return [(*r, 1, 2, 3, 4, 5, 6) for r in rows]


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {None: 1, "": 2, "B": 3, "a": 4, "é": 10, "𝒳": 28, "z": 81}, {"hot": 1500, "b": 730, "c": 729}])
def test_manifest_equals_a_plain_construction(spark, sizes):
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, DOCS)
    found = dataset_manifest(docs).select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path"))).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == plain_manifest(rows) and len(found) == len(rows)


def test_many_groups_and_many_levels(spark, monkeypatch):
    monkeypatch.setattr(mm, "LEVELS", 2)
    monkeypatch.setattr(mm, "BLOCK", 9)
    rows = rows_of({"hot": 200, **{f"s{i}": 1 + i % 3 for i in range(100)}})
    found = dataset_manifest(spark.createDataFrame(rows, DOCS)).select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain_manifest(rows)


def test_changed_and_missing_rows_are_found(spark):
    docs = spark.createDataFrame(rows_of({"a": 40, None: 11, "b": 1}), DOCS)
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    copy = docs.where("doc_id <> 7").withColumn("text", changed)
    found = {r.doc_id: r for r in check_copy(docs, copy).collect()}
    for r in docs.collect():
        intact = r.doc_id != 7 and (r.doc_id % 2 == 1 or r.text is None)
        assert found[r.doc_id].verified == intact
        assert (found[r.doc_id].folded_root is None) == (r.doc_id == 7)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    row = (1, "a", "en", 3, "x" * 200_000, 1, 2, 3, 4, 5, 6)
    docs = spark.createDataFrame([row, row, row, (None, None, None, None, None, 1, 2, 3, 4, 5, 6)], DOCS)
    found = check_copy(docs, docs).collect()
    assert len(found) == 4 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert dataset_manifest(docs.where("false")).count() == 0
