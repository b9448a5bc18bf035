"""Which openings conversations share: a trie over their turns.

Serving or training on many conversations that begin alike repeats work; the trie
shows how many conversations pass through each sequence of first turns and how many
words need not be processed again.

Conversations are sorted by their turns and cut into runs. Within a run turns get
whole-number ids in sorted order, and a ternary search tree takes the distinct
conversations, the middle one first, so that searches stay short. A pass from the
last node to the first then sums up every subtree. Only the nodes on the first and the
last conversation of a run can occur in other runs as well; these few are merged by Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetpulse.llm.storage import small_side, stored

RUN = 20_000           # conversations in one search tree
PIECE = 500            # ids in one piece of a member list
CODE = 16              # bytes that stand for a turn
_WORD = r"[^\x20\x09-\x0D]+"

# A row is a finished node, or one that other runs may share: then `line` holds the ids of its ancestors and itself,
# and the sums leave out children that may be shared too. `parent` names the shared parent of a finished node.
_NODES = pa.schema({
    "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(),
    "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(), "parent": pa.binary(),
    "line": pa.list_(pa.binary()), "words": pa.int64(), "childless": pa.bool_(),
    "ends": pa.list_(pa.struct({"first": pa.int64(), "ids": pa.string()}))})
_COLUMNS = _NODES.names[:8]


def conversation_turns(turns: DataFrame, *keep: str) -> DataFrame:
    """One row per conversation from one row per turn: ``conv_id``, ``turns`` (role and text in order), ``keep``.

    Turns are ordered by ``turn``, null first; equal numbers by role and text. A null role or text becomes empty.
    """
    turn = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    return turns.groupBy(*keep, "conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")) \
        .withColumn("turns", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))))


class SearchTree(NamedTuple):
    """Ternary search tree over sequences of turn ids; node 0 is the empty sequence, and parents precede children."""
    turn: list[int]
    parent: list[int]
    links: list[int]        # for each node: smaller turns, next turns, larger turns (0: none)

    def insert(self, sequence: list[int]) -> int:
        """The node at which the sequence ends."""
        at = 0
        for turn in sequence:
            link = 3 * at + 1
            found = self.links[link]
            while found and self.turn[found] != turn:
                link = 3 * found + (0 if turn < self.turn[found] else 2)
                found = self.links[link]
            if not found:
                found = self.links[link] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(at)
                self.links.extend((0, 0, 0))
            at = found
        return at


def build_tree(sequences: list[list[int]]) -> tuple[SearchTree, list[int]]:
    """The tree of distinct sequences in ascending order, inserted by halves, and the node of each."""
    tree, ends = SearchTree([0], [0], [0, 0, 0]), [0] * len(sequences)
    spans = [(0, len(sequences))]
    while spans:
        start, stop = spans.pop()
        if start < stop:
            middle = (start + stop) // 2
            ends[middle] = tree.insert(sequences[middle])
            spans += [(start, middle), (middle + 1, stop)]
    return tree, ends


def _run_nodes(run: list[tuple[bytes, int, list[int]]]) -> Iterator[tuple]:
    """Nodes of one run of sorted conversations (codes, id, words of each turn), as rows of ``_NODE``."""
    words = {codes[i:i + CODE]: n for codes, _, counts in run for i, n in zip(range(0, len(codes), CODE), counts)}
    code_of = sorted(words)
    number = {code: i for i, code in enumerate(code_of)}
    distinct, members = [], []
    for codes, same in groupby(run, key=lambda row: row[0]):
        distinct.append([number[codes[i:i + CODE]] for i in range(0, len(codes), CODE)])
        members.append([conv_id for _, conv_id, _ in same])
    tree, ends = build_tree(distinct)

    n = len(tree.turn)
    own: list[list[int]] = [[] for _ in range(n)]
    for node, ids in zip(ends, members):
        own[node] = ids
    shared, depth = [False] * n, [0] * n
    for node in (ends[0], ends[-1]):
        while node and not shared[node]:
            shared[node] = True
            node = tree.parent[node]
    shared[0] = True
    line: dict[int, list[bytes]] = {}
    for node in range(n):
        up = tree.parent[node]
        depth[node] = depth[up] + 1 if node else 0
        if shared[node]:
            above = line[up] if node else []
            code = code_of[tree.turn[node]] if node else b""
            line[node] = [*above, hashlib.blake2b((above[-1] if above else b"") + code, digest_size=CODE).digest()]

    count, least = [len(ids) for ids in own], [ids[0] if ids else None for ids in own]
    children, leaves, saved, childless = [0] * n, [0] * n, [0] * n, [True] * n
    for node in range(n - 1, 0, -1):
        up = tree.parent[node]
        count[up] += count[node]
        least[up] = least[node] if least[up] is None else min(least[up], least[node])
        childless[up] = False
        if not shared[node]:
            leaves[node] += childless[node]
            saved[node] += (count[node] - 1) * words[code_of[tree.turn[node]]]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    for node in range(n):
        up, ids = tree.parent[node], own[node]
        sums = (count[node], children[node], leaves[node], saved[node])
        if shared[node]:
            pieces = [{"first": ids[i], "ids": ",".join(map(str, ids[i:i + PIECE]))} for i in range(0, len(ids), PIECE)]
            yield (least[node], depth[node], None, *sums, None, None, line[node],
                   words[code_of[tree.turn[node]]] if node else 0, childless[node], pieces)
        else:
            digest = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
            yield (least[node], depth[node], None if shared[up] else least[up], *sums, digest,
                   line[up][-1] if shared[up] else None, None, None, None, None)


def _grow(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted conversations into runs and return the nodes of each."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("codes", "conv_id", "words"))))
    while run := list(islice(rows, size)):
        columns = zip(*_run_nodes(run))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODES)], schema=_NODES)


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's member list, read piece by piece."""
    rows = (row for batch in batches for row in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist()))
    for node, pieces in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256(next(pieces)[1].encode())
        for _, ids in pieces:
            digest.update(f",{ids}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["id", "ends_sha256"])


def _merged(shared: DataFrame) -> DataFrame:
    """One row per node that several runs may have seen, with ``id``."""
    node = F.element_at("line", -1).alias("id")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = stored(shared.groupBy(node).agg(
        F.first("line").alias("line"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("words").alias("words"),
        F.min("childless").alias("childless"), *(F.sum(c).alias(c) for c in sums)), "shared-nodes")
    # Each node counts for itself and all its ancestors, and as a child for the one before it.
    ancestors = nodes.select(F.posexplode("line").alias("place", "id"), "depth", (F.col("n_leaves") + F.col("childless").cast("long")).alias("leaves"),
                             (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    totals = ancestors.groupBy("id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
                                         F.count_if(F.col("place") == F.col("depth") - 1).alias("children"))
    # The digest of a list has to read it in order; it arrives as few, long pieces and is never held as a whole.
    pieces = shared.select(node, F.explode("ends").alias("piece")).select("id", "piece.first", "piece.ids")
    ends = pieces.repartition("id").sortWithinPartitions("id", "first").select("id", "ids") \
        .mapInArrow(_hash_members, "id binary, ends_sha256 string")
    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "id").join(ends, "id", "left").withColumn("parent", F.get("line", F.size("line") - 2))
            .join(parents, "parent", "left")
            .select("id", "conv_id", "depth", "parent_conv_id", "n_convs", (F.col("n_children") + F.col("children")).alias("n_children"),
                    F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def conversation_trie(conversations: DataFrame, run: int = RUN) -> DataFrame:
    """Every distinct sequence of first turns of ``conversations`` (``conv_id``, ``turns`` of role and text).

    Returns per node of the trie: ``conv_id``, the smallest id among the conversations
    that begin with it; ``depth``, its number of turns (0 for the root); ``parent_conv_id``,
    the parent's ``conv_id``; ``n_convs``, the conversations that begin with it;
    ``n_children``; ``n_leaves``, nodes without children at or below it; ``saved_tokens``,
    the words that need not be processed again at or below it; ``ends_sha256``, the
    digest of the ids, ascending and joined by commas, of conversations that end there.

    A conversation without turns belongs to the root alone; one without an id is left
    out. Repeated rows count each time. No conversations give no nodes. The turns of
    one conversation must fit in memory at some 50 bytes each; their texts need not.
    ``run`` conversations share a search tree; the result does not depend on it.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    code = F.transform(turns, lambda t: F.left(F.sha2(F.concat(F.length(t.role), F.lit(":"), t.role, t.text), 256), F.lit(2 * CODE)))
    coded = stored(conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(code, "")).alias("codes"),
        F.transform(turns, lambda t: F.regexp_count(t.text, F.lit(_WORD))).alias("words")), "coded-conversations")
    nodes = stored(coded.repartitionByRange("codes", "conv_id").sortWithinPartitions("codes", "conv_id")
                   .mapInArrow(partial(_grow, size=run), from_arrow_schema(_NODES)), "trie-nodes")
    merged = stored(_merged(nodes.where("line is not null")), "merged-nodes")
    parents = merged.select(F.col("id").alias("parent"), F.col("conv_id").alias("shared_parent"))
    finished = nodes.where("line is null").join(small_side(parents), "parent", "left") \
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent"))
    return finished.select(*_COLUMNS).unionByName(merged.select(*_COLUMNS))
