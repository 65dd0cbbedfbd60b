"""Manifests against trees hashed level by level in plain Python."""

import hashlib
import zlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from opinio.llm import manifest, queries


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The top, and for each leaf its (before, after) pairs."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i - i % 3
            paths[leaf].append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 3])))
            at[leaf] = i // 3
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain(rows):
    """(group, order, leaf) to the subroot, root and proof of each row in sorted order."""
    rank = lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])
    groups = [list(g) for _, g in groupby(sorted(rows, key=rank), key=lambda r: r[0])]
    trees = [tree([r[2] for r in g]) for g in groups]
    root, upper = tree([top for top, _ in trees])
    return [
        (*row, top, root, own + above)
        for group, (top, paths), above in zip(groups, trees, upper) for row, own in zip(group, paths)
    ]


def in_order(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_trees_of_any_size(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    monkeypatch.setattr(manifest, "BATCH", 20)
    sizes = {None: 1, "a": 28, "b": 9, "é": 10, "z": 1, "": 4}
    rows = [(g, i // 2 if i else None, h(str(g), str(i // 3))) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "g string, k int, leaf string").withColumn("root", F.lit(0)).repartition(4)
    if levels == 7:  # workers hold the real block size; shorter blocks are computed here
        found = manifest.build_manifest(table, "g", "k").withColumn("folded", manifest.fold("leaf", "proof")).collect()
        assert all(r.folded == r.root for r in found)
        got = [(r.g, r.k, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in found]
        assert in_order(got) == in_order(plain(rows))
        assert manifest.build_manifest(table.limit(0), "g", "k").collect() == []
    for n in range(1, 40):
        leaves = [h(str(i)) for i in range(n)]
        if n < manifest.BLOCK:
            parents = manifest._parents(n, True)
            digests = manifest._hash_up(leaves, parents)
            assert (digests[-1], manifest._prove_down(digests, parents, n, [])) == tree(leaves)


def test_stored_documents(spark, small_dir):
    """All columns of the query on a stored table, recomputed in plain Python."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: h(*map(field, (r.doc_id, r.source, r.lang, r.n_chars, text)))
    by_id = {r.doc_id: r for r in docs}
    expected = []
    for _, doc_id, own, subroot, root, proof in plain([(r.source, r.doc_id, leaf(r, r.text)) for r in docs]):
        text = by_id[doc_id].text
        if zlib.crc32(str(doc_id).encode()) % 2 == 0 and text is not None:
            text = text.replace("\n", "")
        folded = leaf(by_id[doc_id], text)
        for before, after in proof:
            folded = h(before, folded, after)
        expected.append((doc_id, own, subroot, root, h(*(b + a for b, a in proof)), folded, folded == root))
    assert sorted(map(tuple, queries.document_manifest(spark, small_dir).collect())) == sorted(expected)


def test_groups_larger_than_a_block(spark):
    rows = [("g", i, h(str(i))) for i in range(manifest.BLOCK * 2 + 1)] + [("one", 1, h("x"))]
    table = spark.createDataFrame(rows, "g string, k int, leaf string")
    got = manifest.build_manifest(table, "g", "k").select("g", "k", "leaf", "subroot", "root", manifest.siblings("proof")).collect()
    assert in_order(map(tuple, got)) == in_order([(*r[:5], "".join(b + a for b, a in r[5])) for r in plain(rows)])
