"""The prefix trie of a table of conversations, from vertical bitmaps.

Conversations that start with the same turns share the nodes of those turns, so
the trie shows what sharing prefixes would save in training or in a prompt cache.

Conversations are sorted by id and cut into shards of neighbouring ids. Within a
shard every pair (position, turn) has a bitmap of the conversations that have the
turn at that position. Walking depth first, a node's bitmap is intersected with
the bitmap of a member's next turn; that gives one child, whose members need no
further look at this node. The bits left over are conversations that end here.

A node has one row in each shard that reaches it, whatever its number of members,
so nodes are put together over all shards by small sums. Sums over subtrees take
no walk over the whole trie either: each node's own share is counted in the first
shard that has it, subtrees are summed within shards, and those sums are added up.

Rows without a ``conv_id`` belong to no conversation. Turns are ordered by ``turn``,
null first, then by their content. A null role or text counts as an empty one. A
task holds the turns' digests of one shard, never their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurelens.session import materialize

#: A shard is closed at this many conversations or turns, whichever comes first.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 65_536

ROOT = bytes(16)
SHARD_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("place", pa.int32()),
        ("subtree", pa.int32()),
        ("above", pa.int32()),
        ("node", pa.binary()),
        ("parent", pa.binary()),
        ("depth", pa.int64()),
        ("conv_id", pa.int64()),
        ("n_convs", pa.int64()),
        ("cost", pa.int64()),
        ("ends", pa.list_(pa.int64())),
    ]
)
_SHARD_DDL = (
    "shard bigint, place int, subtree int, above int, node binary, parent binary, depth bigint, "
    "conv_id bigint, n_convs bigint, cost bigint, ends array<bigint>"
)


@dataclass(frozen=True)
class ConversationTrie:
    """``nodes`` has one row per node, ``ends`` the conversations that end at a node, shard by shard."""

    nodes: DataFrame
    ends: DataFrame


def shard_trie(conv_ids: list[int], turns: list[list[tuple[bytes, int]]]) -> pa.RecordBatch:
    """The nodes of some conversations in depth-first order.

    ``turns`` holds each conversation's turns as ``(digest, cost)``. ``subtree``
    counts a node's rows from its own on, ``above`` is the parent's place.
    """
    postings: dict[tuple[int, bytes], int] = {}
    reaching: list[int] = []
    for i, of_one in enumerate(turns):
        bit = 1 << i
        for at, (digest, _) in enumerate(of_one):
            postings[at, digest] = postings.get((at, digest), 0) | bit
            if at == len(reaching):
                reaching.append(0)
            reaching[at] |= bit
    rows: dict[str, list] = {name: [] for name in SHARD_SCHEMA.names}
    stack = [(0, (1 << len(conv_ids)) - 1, -1, ROOT, None, 0)]
    while stack:
        depth, members, above, node, parent, cost = stack.pop()
        place = len(rows["node"])
        going_on = members & reaching[depth] if depth < len(reaching) else 0
        ended, ends = members ^ going_on, []
        while ended:
            lowest = ended & -ended
            ends.append(conv_ids[lowest.bit_length() - 1])
            ended ^= lowest
        first = conv_ids[(members & -members).bit_length() - 1]
        values = (conv_ids[0], place, 1, above, node, parent, depth, first, members.bit_count(), cost, ends)
        for name, value in zip(rows, values):
            rows[name].append(value)
        while going_on:
            digest, child_cost = turns[(going_on & -going_on).bit_length() - 1][depth]
            child = members & postings[depth, digest]
            going_on ^= child
            child_node = hashlib.blake2b(node + digest, digest_size=len(ROOT)).digest()
            stack.append((depth + 1, child, place, child_node, node, child_cost))
    for place in range(len(rows["node"]) - 1, 0, -1):
        rows["subtree"][rows["above"][place]] += rows["subtree"][place]
    return pa.RecordBatch.from_pydict(rows, schema=SHARD_SCHEMA)


def _shard_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tries of the shards of one task's conversations, which come sorted."""
    conv_ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    held = 0
    for batch in batches:
        for conv_id, digest, cost in zip(*(column.to_pylist() for column in batch.columns)):
            if not conv_ids or conv_ids[-1] != conv_id:
                if len(conv_ids) >= SHARD_CONVERSATIONS or held >= SHARD_TURNS:
                    yield shard_trie(conv_ids, turns)
                    conv_ids, turns, held = [], [], 0
                conv_ids.append(conv_id)
                turns.append([])
            if digest is not None:
                turns[-1].append((digest, cost))
                held += 1
    if conv_ids:
        yield shard_trie(conv_ids, turns)


def _subtree_sums(shard: pd.DataFrame) -> pd.DataFrame:
    """For each node of one shard, what is counted in this shard below it and at itself."""
    shard = shard.sort_values("place")
    ends = np.arange(len(shard)) + shard["subtree"].to_numpy()
    sums = {}
    for name in ("leaf", "saved"):
        total = np.concatenate([[0], np.cumsum(shard[name].to_numpy(dtype=np.int64))])
        sums[name] = total[ends] - total[:-1]
    above = shard["above"].to_numpy()
    parents = pd.array(np.where(above >= 0, shard["smallest"].to_numpy()[above], 0), dtype="Int64")
    parents[above < 0] = pd.NA
    return pd.DataFrame({"node": shard["node"], "parent_conv_id": parents, "n_leaves": sums["leaf"], "saved": sums["saved"]})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, cost: Column | None = None) -> ConversationTrie:
    """Build the trie of ``conv_id, turn, role, text`` rows.

    ``conversations`` may name further ``conv_id``s, which take part without turns.
    ``cost`` is what storing a turn takes, by default its text's UTF-8 bytes.

    A node is named by its smallest member and its depth: it stands for that
    conversation's first ``depth`` turns. ``nodes`` holds ``node`` (a key), ``conv_id,
    depth, parent_conv_id, n_convs`` (conversations that start with it), ``n_children``,
    ``n_leaves`` (childless nodes at or below it) and ``saved`` (what sharing saves at
    and below it: each node's cost times its conversations but one). The root has depth 0
    and no parent. ``ends`` holds ``node, shard, conv_ids``; a later shard has larger
    ids. Without conversations both are empty.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    weight = F.octet_length(text) if cost is None else cost
    rows = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        # The role's length keeps role and text apart.
        F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        weight.cast("bigint").alias("cost"),
    )
    if conversations is not None:
        no_turns = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "bigint"), ("digest", "binary"), ("cost", "bigint"))]
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint"), *no_turns))
    shards = (
        rows.where("conv_id is not null")
        .repartitionByRange("conv_id")
        .sortWithinPartitions("conv_id", "turn", "digest")
        .select("conv_id", "digest", "cost")
        .mapInArrow(_shard_tries, _SHARD_DDL)
    )
    shards = materialize(shards, "shard-tries")
    nodes = shards.groupBy("node").agg(
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
        F.first("cost").alias("cost"),
        F.min("conv_id").alias("smallest"),
        F.min("shard").alias("counted_in"),
        F.sum("n_convs").alias("n_convs"),
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("bigint"))
    nodes = materialize(nodes.drop("parent"), "trie-nodes")
    here = F.col("shard") == F.col("counted_in")
    sums = (
        shards.select("node", "shard", "place", "subtree", "above")
        .join(nodes, "node")
        .select(
            "node",
            "shard",
            "place",
            "subtree",
            "above",
            "smallest",
            F.when(here & (F.col("n_children") == 0), 1).otherwise(0).cast("bigint").alias("leaf"),
            F.when(here, (F.col("n_convs") - 1) * F.col("cost")).otherwise(0).cast("bigint").alias("saved"),
        )
        .groupBy("shard")
        .applyInPandas(_subtree_sums, "node binary, parent_conv_id bigint, n_leaves bigint, saved bigint")
        .groupBy("node")
        .agg(F.first("parent_conv_id").alias("parent_conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    )
    return ConversationTrie(
        nodes.join(sums, "node").select(
            "node",
            F.col("smallest").alias("conv_id"),
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved",
        ),
        shards.where(F.size("ends") > 0).select("node", "shard", F.col("ends").alias("conv_ids")),
    )


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema=schema)

    for batch in batches:
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = ",".join(map(str, ids.as_py())).encode()
            if key == node:
                digest.update(b"," + text)
                continue
            if node is not None:
                yield row()
            node, digest = key, hashlib.sha256(text)
    if node is not None:
        yield row()


def end_digests(trie: ConversationTrie) -> DataFrame:
    """``node, ends_sha256``: the SHA-256 of the comma-joined ids that end at each node, ascending.

    A node's lists are hashed one after another, so no list is ever put together.
    Nodes at which nothing ends have no row.
    """
    return (
        trie.ends.repartition("node")
        .sortWithinPartitions("node", "shard")
        .select("node", "conv_ids")
        .mapInArrow(_hash_lists, "node binary, ends_sha256 string")
    )
