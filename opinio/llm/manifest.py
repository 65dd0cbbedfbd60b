"""A Merkle manifest of a table: one root digest for all rows, and a proof for each row.

Rows are the leaves of a tree per group, in which every three consecutive nodes
become the digest of their digests.  The tops of the groups' trees are the leaves
of one last tree, whose top is the root.

Trees are hashed by time-forward processing: nodes are visited in the order of
their labels, and each digest waits in a priority queue until its parent's turn
comes.  The queue is external.  Consecutive leaves are cut into blocks, each a whole
subtree, and digests that leave a block are stored and delivered to the next
round's blocks by a shuffle on the receivers' labels.  A sweep in reversed order
then delivers to each node what a proof needs from above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StringType, StructType

from opinio.llm.groups import add_group_value
from opinio.operators.numbering import number_rows
from opinio.session import materialize

#: Nodes hashed together, levels of a block, and so the leaves of a full block.
RUN, LEVELS = 3, 7
BLOCK = RUN**LEVELS
#: Leaves in a batch of proofs.
BATCH = 20_000
PROOF = "array<struct<before: string, after: string>>"


def digest_of(*columns: str | Column) -> Column:
    """Digest of some values of a row; each gives its length in bytes and its text, or ``-`` if NULL."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def siblings(proof: str) -> Column:
    """All digests of a proof as one text, from the leaf's level up."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def fold(leaf: str, proof: str) -> Column:
    """The root that a leaf's digest leads to with this proof; the row is unchanged if it is the manifest's root."""
    return F.aggregate(proof, F.col(leaf), lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))


def _parents(leaves: int, alone: bool) -> list[int]:
    """Label of each node's parent in a block, whose nodes are numbered level by level; the top's is -1.

    A block that is the ``alone`` one of its tree ends with the tree's top, all others after ``LEVELS``.
    """
    parents, size, level = [], leaves, 0
    while size > 1 or (not alone and level < LEVELS):
        above = len(parents) + size
        parents += [above + i // RUN for i in range(size)]
        size, level = -(-size // RUN), level + 1
    return [*parents, -1]


def _hash_up(digests: list[str], parents: list[int]) -> list[str]:
    """Digests of all nodes of a block, given those of its leaves."""
    queue: list[tuple[int, int]] = []
    digests = list(digests)
    for label, parent in enumerate(parents):
        if label == len(digests):
            received = []
            while queue and queue[0][0] == label:
                received.append(digests[heappop(queue)[1]])
            digests.append(hashlib.sha256("".join(received).encode()).hexdigest())
        heappush(queue, (parent, label))
    return digests


def _prove_down(digests: list[str], parents: list[int], leaves: int, above: list) -> list[list[tuple[str, str]]]:
    """The proof of each leaf of a block, given that of its top."""
    children: dict[int, list[int]] = {}
    for label, parent in enumerate(parents):
        children.setdefault(parent, []).append(label)
    queue, proofs = [1 - len(parents)], {len(parents) - 1: above}  # the last label comes first
    while -queue[0] >= leaves:
        label = -heappop(queue)
        run, proof = children[label], proofs.pop(label)
        for i, child in enumerate(run):
            own = "".join(digests[c] for c in run[:i]), "".join(digests[c] for c in run[i + 1 :])
            proofs[child] = [own, *proof]
            heappush(queue, -child)
    return [proofs[label] for label in range(leaves)]


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each block's top, from those of its leaves."""
    for batch in batches:
        tops = []
        for block, digests in zip(batch.column("_block").to_pylist(), batch.column("_digests").to_pylist()):
            tops.append(_hash_up(digests, _parents(len(digests), block == 0 and len(digests) < BLOCK))[-1])
        yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("_block"), pa.array(tops, pa.string())], ["tree", "place", "digest"])


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The row of each leaf, what its tree's leaves have in common (``top``), and its proof."""

    def flat(rows: pa.RecordBatch) -> pa.RecordBatch:
        before, after, ends, of = [], [], [0], []
        blocks = zip(*(rows.column(c).to_pylist() for c in ("_block", "_digests", "_above")))
        for i, (block, digests, above) in enumerate(blocks):
            parents = _parents(len(digests), block == 0 and len(digests) < BLOCK)
            above = [(level["before"], level["after"]) for level in above or ()]
            for proof in _prove_down(_hash_up(digests, parents), parents, len(digests), above):
                before += [b for b, _ in proof]
                after += [a for _, a in proof]
                ends.append(len(before))
                of.append(i)
        levels = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        common = [rows.column(c).take(pa.array(of, pa.int32())) for c in ("tree", "top")]
        proof = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), levels)
        return pa.RecordBatch.from_arrays([*common, rows.column("_rows").flatten(), proof], ["tree", "top", "row", "proof"])

    for batch in batches:
        sizes, lo, held = batch.column("_digests").value_lengths().to_pylist(), 0, 0
        for hi, size in enumerate(sizes):
            if held and held + size > BATCH:
                yield flat(batch.slice(lo, hi - lo))
                lo, held = hi, 0
            held += size
        if held:
            yield flat(batch.slice(lo))


def _up(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash trees of any size; returns the blocks of each round, and ``tree, place`` (0) and ``digest`` of the tops.

    ``nodes`` has ``tree`` (NULL is a tree too), ``place`` from 0 in the tree, ``digest`` and ``row``, a struct.
    """
    rounds = []
    while True:
        blocks = materialize(
            nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("_block"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("_nodes"))
            .select("tree", "_block", F.col("_nodes.digest").alias("_digests"), F.col("_nodes.row").alias("_rows")),
            "manifest-blocks",
        )
        rounds.append(blocks)
        schema = StructType([blocks.schema["tree"]]).add("place", LongType()).add("digest", StringType())
        tops = materialize(blocks.select("tree", "_block", "_digests").mapInArrow(_tops, schema), "manifest-tops")
        if tops.where("place > 0").isEmpty():
            return rounds, tops
        nodes = tops.withColumn("row", F.struct("place"))


def _down(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``row``, ``top`` and ``proof`` of all leaves, given ``tree, place`` (0), ``top`` and ``proof`` of the trees' tops."""
    for blocks in reversed(rounds):
        given = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_block"), "top", F.col("proof").alias("_above"))
        met = blocks.join(given, F.col("tree").eqNullSafe(F.col("_tree")) & (blocks["_block"] == given["_block"])).select(
            "tree", blocks["_block"], "_digests", "_rows", "top", "_above"
        )
        schema = StructType([met.schema["tree"], met.schema["top"]])
        schema = schema.add("row", met.schema["_rows"].dataType.elementType).add("proof", met.schema["_above"].dataType)
        proven = met.mapInArrow(_proofs, schema)
        above = proven.select("tree", F.col("row.place"), "top", "proof") if blocks is not rounds[0] else proven
    return above


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add to each row the top of its group's tree (``subroot``), the ``root`` of all, and its ``proof``.

    The column ``leaf`` holds the rows' digests (see ``digest_of``).  Leaves of a group
    ascend by ``order`` (NULL first), equal ones by digest; groups ascend as text,
    NULL first.  A ``proof`` lists, from the leaf's level up, the digests ``before`` and ``after``
    the node in its run; ``fold`` leads back to the root.  Columns named ``subroot``,
    ``root`` or ``proof`` are replaced.  Repeated rows are leaves each for itself, and an empty
    table gives an empty result.
    """
    rows = rows.drop("subroot", "root", "proof")
    named = rows.select(F.col(group).alias("tree"), F.col(order).alias("_order"), F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row"))
    numbered = number_rows(named, [F.col(c).asc_nulls_first() for c in ("tree", "_order", "digest")], "_number")
    placed = add_group_value(numbered, "tree", F.min("_number").alias("_first"))
    rounds, subroots = _up(placed.select("tree", (F.col("_number") - F.col("_first")).alias("place"), "digest", "row"))

    ordered = number_rows(subroots.select("tree", "digest"), [F.col("tree").asc_nulls_first()], "_number")
    root_rounds, root = _up(
        ordered.select(F.lit(0).alias("tree"), (F.col("_number") - 1).alias("place"), "digest", F.struct("tree", F.col("digest").alias("subroot")).alias("row"))
    )
    proven = _down(root_rounds, root.select("tree", "place", F.col("digest").alias("top"), F.array().cast(PROOF).alias("proof")))
    above = proven.select(
        "row.tree", F.lit(0).cast("long").alias("place"), F.struct("row.subroot", F.col("top").alias("root")).alias("top"), "proof"
    )
    return _down(rounds, materialize(above, "manifest-subroots")).select("row.*", "top.*", "proof")
