"""The Merkle manifest against a tree built level by level in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from carrierlake.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf its place and siblings on every level."""
    proofs, nodes, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at, strict=True):
            first = i - i % 3
            proof.append((i % 3, nodes[first:i] + nodes[i + 1:first + 3]))
        nodes, at = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    """Small blocks make the exchange take several rounds."""
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "c": 9, "d": 10, "e": 29, "z": 1, "é": 82}
    rows = [(g, i - 1 if i else None, f"{g}-{i}", -i) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string, seat int").repartition(5)
    found = {r["leaf"]: r for r in manifest.manifest(
        table, "source", "doc_id", manifest.digest(F.col("leaf")), ["source", "seat"]).withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()}
    assert len(found) == len(rows)
    trees = [tree([h(f"{len(x.encode())}:", x) for g, _, x, _ in rows if g == group]) for group in sizes]
    root, tops = tree([subroot for subroot, _ in trees])
    for (group, (subroot, proofs)), top in zip(zip(sizes, trees, strict=True), tops, strict=True):
        own = [x for g, _, x, _ in rows if g == group]
        for x, proof in zip(own, proofs, strict=True):
            r = found[h(f"{len(x.encode())}:", x)]
            assert (r["source"], r["subroot"], r["root"], r["folded"]) == (group, subroot, root, root)
            assert [(p["place"], p["siblings"]) for p in r["proof"]] == proof + top


def test_repeated_rows_single_rows_and_empty_tables(spark):
    def made(rows):
        table = spark.createDataFrame(rows, "source string, doc_id long, text string")
        return manifest.manifest(table, "source", "doc_id", manifest.digest(F.col("text"), F.col("doc_id")), ["text"]).collect()
    assert made([]) == []
    (one,) = made([("a", None, None)])
    assert one["leaf"] == one["subroot"] == one["root"] == h("--") and one["proof"] == []
    same = made([("a", 1, "x")] * 4)
    assert len(same) == 4 and {r["root"] for r in same} == {h(h(*[h("1:x1:1")] * 3), h(h("1:x1:1")))}
