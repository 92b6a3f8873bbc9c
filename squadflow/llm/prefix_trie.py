"""The prefix trie of conversations: which of them open with the same turns, and what storing those once would save.

The trie is peeled from its leaves: from the greatest depth down, the conversations that
end at a depth join the nodes left from the depth below, every node is completed, and all lose their last turn,
which makes them meet at the nodes above.  Spark sorts the conversations by their turns, so
that a block of neighbours holds most nodes whole.  Only the nodes above a block's first and last
conversation may go on in other blocks.  They pass to the next round, which peels what is left of all blocks.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from squadflow.session import stored

BLOCK_TURNS = 100_000  # turns of the conversations that are peeled together
BLOCK_ROWS = 2_000  # least number of conversations in such a block, and the most that the last round takes
IDS_PER_TEXT = 1_024  # range of conversation ids that are joined to one text before hashing

SUMS = "n_convs:long,conv_id:long,n_children:long,n_leaves:long,saved_tokens:long"
ROW = f"ids:array<binary>,chars:array<long>,sums:array<struct<depth:long,{SUMS}>>"
NODE = f"node:binary,parent:binary,parent_conv_id:long,depth:long,{SUMS}"


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): a digest and the number of code points of each turn, in order.

    ``conversations`` has a row (conv_id, turn, role, text) per turn.  Turns are
    ordered by ``turn``, null first; equal numbers by role, then by digest.  A
    null role or text counts as empty.  Rows without a conv_id belong to no
    conversation.  Texts are never shuffled.  The digests of one conversation must fit in a task's memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    found = conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return found.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"], t["chars"])).alias("turns"))


WAY = StructType([
    StructField("node", BinaryType()), StructField("ids", ArrayType(BinaryType())), StructField("chars", ArrayType(LongType())),
])


@F.arrow_udf(WAY)
def _prefixes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The names of the nodes on a conversation's way from the root (empty, not listed) to its last turn."""
    for batch in batches:
        last, ids, chars = [], [], []
        for turns in batch.to_pylist():
            digest, way = hashlib.blake2b(digest_size=16), []
            for turn in turns or ():
                digest.update(turn["digest"])
                way.append(digest.digest())
            last.append(way[-1] if way else b"")
            ids.append(way)
            chars.append([turn["chars"] for turn in turns or ()])
        columns = [pa.array(last, pa.binary()), pa.array(ids, pa.list_(pa.binary())), pa.array(chars, pa.list_(pa.int64()))]
        yield pa.StructArray.from_arrays(columns, ["node", "ids", "chars"])


class _Node:
    """What is known of a node so far: its members, their smallest id, its children, and the sums below it."""

    __slots__ = ("ids", "chars", "n", "conv", "children", "leaves", "saved", "waiting")

    def __init__(self, ids: list[bytes], chars: list[int]):
        self.ids, self.chars = ids, chars
        self.n, self.conv, self.children, self.leaves, self.saved = 0, None, 0, 0, 0
        self.waiting: list[dict] = []  # finished children, which want this node's conv_id

    def add(self, n: int, conv: int | None, children: int, leaves: int, saved: int) -> None:
        self.n += n
        if conv is not None:
            self.conv = conv if self.conv is None else min(self.conv, conv)
        self.children += children
        self.leaves += leaves
        self.saved += saved


def peel(rows: list[dict], whole: bool) -> tuple[list[dict], list[dict]]:
    """The finished nodes of sorted rows, and the rows that the next round needs.

    A row names the nodes on a conversation's way and holds sums that belong to
    some of them.  Nodes above the first and the last row are left to the next round, unless the rows are ``whole``.
    """
    edge = [] if whole else [rows[0], rows[-1]]
    unfinished = {name: None for row in edge for name in (b"", *row["ids"])}
    ending, sums = defaultdict(list), defaultdict(list)
    for row in rows:
        ending[len(row["ids"])].append(row)
        for known in row["sums"]:
            sums[known["depth"]].append((row, known))
    finished: list[dict] = []
    level: dict[bytes, _Node] = {}
    name_at = lambda ids, depth: ids[depth - 1] if depth > 0 else b""

    def reach(nodes: dict[bytes, _Node], ids: list[bytes], chars: list[int], depth: int) -> _Node:
        name = name_at(ids, depth)
        if name not in nodes:
            nodes[name] = _Node(ids, chars)
        return nodes[name]

    for depth in range(max(ending), -1, -1):
        for row in ending[depth]:
            reach(level, row["ids"], row["chars"], depth)
        for row, known in sums[depth]:
            reach(level, row["ids"], row["chars"], depth).add(
                known["n_convs"], known["conv_id"], known["n_children"], known["n_leaves"], known["saved_tokens"]
            )
        above: dict[bytes, _Node] = {}
        for name, node in level.items():
            parent = reach(above, node.ids, node.chars, depth - 1) if depth else None
            if name in unfinished:
                unfinished[name] = node
                finished += node.waiting
                continue
            leaves = node.leaves if node.children else 1
            saved = node.saved + ((node.n - 1) * node.chars[depth - 1] if depth else 0)
            for child in node.waiting:
                child["parent_conv_id"] = node.conv
            finished += node.waiting
            done = {
                "node": name, "parent": name_at(node.ids, depth - 1) if depth else None, "parent_conv_id": None, "depth": depth,
                "n_convs": node.n, "conv_id": node.conv, "n_children": node.children, "n_leaves": leaves, "saved_tokens": saved,
            }
            if parent is None:
                finished.append(done)
            else:
                parent.waiting.append(done)
                parent.add(node.n, node.conv, 1, leaves, saved)
        level = above

    left = []
    for row in edge:
        known = []
        for depth, name in enumerate((b"", *row["ids"])):
            node = unfinished.pop(name, None)  # the first row takes what both have
            if node and node.n:
                known.append({"depth": depth, "n_convs": node.n, "conv_id": node.conv, "n_children": node.children,
                              "n_leaves": node.leaves, "saved_tokens": node.saved})
        if row is edge[0] or row["ids"] != edge[0]["ids"]:
            left.append({"ids": row["ids"], "chars": row["chars"], "sums": known})
    return finished, left


def _peel_blocks(whole: bool):
    sums = [pa.field(name, pa.int64()) for name in ("n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens")]
    row = pa.struct([
        pa.field("ids", pa.list_(pa.binary())), pa.field("chars", pa.list_(pa.int64())),
        pa.field("sums", pa.list_(pa.struct([pa.field("depth", pa.int64()), *sums]))),
    ])
    node = pa.struct([pa.field("node", pa.binary()), pa.field("parent", pa.binary()), pa.field("parent_conv_id", pa.int64()),
                      pa.field("depth", pa.int64()), *sums])

    def answer(rows: list[dict]) -> pa.RecordBatch:
        finished, left = peel(rows, whole)
        nodes = pa.array(finished + [None] * len(left), node)
        return pa.RecordBatch.from_arrays([nodes, pa.array([None] * len(finished) + left, row)], ["done", "left"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, turns = [], 0
        for batch in batches:
            for found in batch.to_pylist():
                rows.append(found)
                turns += len(found["ids"])
                if not whole and turns >= BLOCK_TURNS and len(rows) >= BLOCK_ROWS:
                    yield answer(rows)
                    rows, turns = [], 0
        if rows:
            yield answer(rows)

    return run


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's texts, joined by commas; rows come sorted by node and place."""
    current, digest = None, None
    answer = lambda: pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])
    for batch in batches:
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids")):
            if digest is not None and node == current:
                digest.update(b",")
            else:
                if digest is not None:
                    yield answer()
                current, digest = node, hashlib.sha256()
            digest.update(ids.as_buffer())
    if digest is not None:
        yield answer()


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations of ``turn_sequences``, from the root (no turns) down.

    ``conv_id`` is the smallest conversation with that opening, ``depth`` the number of its
    turns, ``parent_conv_id`` the conv_id of the opening without the last turn (null for the root) and ``n_convs`` the
    number of conversations that have it.  ``n_children`` counts the openings one turn longer, ``n_leaves`` the
    ones in its subtree that nothing continues.  ``saved_tokens`` sums, over the subtree, the code points of an
    opening's last turn times the conversations that could share it, less one.  ``ends_sha256`` is the
    SHA-256 of the ids of the conversations that end here, ascending and joined by commas.

    Conversations without turns (an empty or null list) end at the root.  Without conversations there are no rows.
    """
    named = stored(sequences.select("conv_id", _prefixes("turns").alias("way")).select("conv_id", "way.*"), "conversations")

    texts = named.groupBy("node", F.expr(f"conv_id DIV {IDS_PER_TEXT} - IF(conv_id < 0, 1, 0)").alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").cast("binary").alias("ids")
    )
    ends = texts.repartition("node").sortWithinPartitions("node", "part").mapInArrow(_hash_runs, "node binary, ends_sha256 string")

    own = F.struct(
        F.size("ids").cast("long").alias("depth"), "n_convs", "conv_id",
        *[F.lit(0).cast("long").alias(name) for name in ("n_children", "n_leaves", "saved_tokens")],
    )
    rows = named.groupBy("node").agg(
        F.first("ids").alias("ids"), F.first("chars").alias("chars"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    rows = stored(rows.select("ids", "chars", F.array(own).alias("sums")), "sequences")
    rounds, whole = [], False
    while not rounds or not whole:
        whole = bool(rounds) and rows.count() <= BLOCK_ROWS
        blocks = rows.repartition(1) if whole else rows.repartitionByRange("ids").sortWithinPartitions("ids")
        peeled = stored(blocks.mapInArrow(_peel_blocks(whole), f"done struct<{NODE}>, left struct<{ROW}>"), "trie")
        rounds.append(peeled.where("done IS NOT NULL").select("done.*"))
        rows = peeled.where("left IS NOT NULL").select("left.*")

    # Nodes below an unfinished one learn its conv_id from a later round.
    later = reduce(DataFrame.unionByName, rounds[1:]).select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    nodes = reduce(DataFrame.unionByName, rounds).join(later, "parent", "left").join(ends, "node", "left")
    return nodes.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
