"""The trie of conversation beginnings: which first turns conversations share, and what caching them saves.

Conversations are sorted by their turns and dealt into shards.  Each shard
keeps vertical bitmaps: for every turn at every position, the set of its
conversations that have it there.  From the root down, a node's set is
intersected with these to find its children.  Neighbouring shards share only
the nodes at their border; those are summed, everything else is final.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir, ship_package
from .common import saved

SHARD_CONVERSATIONS = 1024
SHARD_TURNS = 200_000       # a shard ends here too, so that very long conversations share none
DIGEST = 16                 # bytes that stand for one turn
EDGE_TYPE = "struct<first:binary,sizes:array<int>,last:binary>"
NODE_TYPE = ("part int, shard int, key string, parent_key string, depth int, conv_id long, parent_conv_id long, "
             f"n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>, edge {EDGE_TYPE}")
_NAMES = [column.split()[0] for column in NODE_TYPE.split(", ")]
Conversation = tuple[int, bytes, list[int]]     # id, digests of its turns in a row, bytes of each turn's text


def shared_turns(one: bytes, other: bytes) -> int:
    """How many first turns two conversations share."""
    low, high = 0, min(len(one), len(other)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if one[:middle * DIGEST] == other[:middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_keys(path: bytes, count: int) -> list[str]:
    """Names of the first ``count`` nodes below the root on a path, the root's name first."""
    hashed = hashlib.md5()
    keys = [hashed.hexdigest()]
    for depth in range(count):
        hashed.update(path[depth * DIGEST:(depth + 1) * DIGEST])
        keys.append(hashed.hexdigest())
    return keys


def shard_nodes(conversations: list[Conversation], before: int, after: int) -> Iterator[dict]:
    """All nodes of one shard, given its conversations in order of their turns.

    The first ``before`` nodes on the first conversation's path and the first
    ``after`` on the last one's may lie in other shards too.  They get a key.
    """
    first, last = conversations[0], conversations[-1]
    keys = prefix_keys(first[1], before), prefix_keys(last[1], after)
    # A lower bit is a lower id, so the lowest bit of a set is its smallest member.
    numbered = sorted(conversations)
    edge_bits = 1 << numbered.index(first), 1 << numbered.index(last)
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for number, (_, path, _) in enumerate(numbered):
        for depth in range(0, len(path), DIGEST):
            postings[depth, path[depth:depth + DIGEST]] |= 1 << number
        ended[len(path)] |= 1 << number
    nodes: list[dict] = []
    todo = [((1 << len(numbered)) - 1, 0, None)]
    while todo:
        members, depth, parent = todo.pop()
        smallest = numbered[(members & -members).bit_length() - 1]
        key = next((names[depth] for names, bit in zip(keys, edge_bits) if depth < len(names) and members & bit), None)
        ends = members & ended[depth * DIGEST]
        node = {"key": key, "depth": depth, "conv_id": smallest[0], "n_convs": members.bit_count(), "n_children": 0,
                "saved_tokens": (members.bit_count() - 1) * (smallest[2][depth - 1] if depth else 0),
                "parent": parent, "ends": []}
        while ends:
            node["ends"].append(numbered[(ends & -ends).bit_length() - 1][0])
            ends &= ends - 1
        rest = members & ~ended[depth * DIGEST]
        while rest:
            path = numbered[(rest & -rest).bit_length() - 1][1]
            child = rest & postings[depth * DIGEST, path[depth * DIGEST:(depth + 1) * DIGEST]]
            todo.append((child, depth + 1, node))
            node["n_children"] += 1
            rest &= ~child
        node["n_leaves"] = int(not node["n_children"])
        nodes.append(node)
    # Parents come before their children, so backwards every subtree is complete when it is handed up.
    for node in reversed(nodes):
        parent = node.pop("parent")
        if parent is not None:
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
            node["parent_key"], node["parent_conv_id"] = parent["key"], parent["conv_id"]
    return iter(nodes)


def border_corrections(last: bytes, first: bytes, sizes: list[int]) -> Iterator[dict]:
    """What two neighbouring shards count twice, as rows to add to their shared nodes.

    ``last`` ends the one shard, ``first`` (with its text sizes) begins the
    next.  Each counts every shared node as its own: as a child, as a text
    that must be kept once, and the last one as a leaf if nothing followed.
    """
    shared = shared_turns(last, first)
    leaves = -1 if shared * DIGEST == len(last) else 0
    kept = 0
    for depth, key in reversed(list(enumerate(prefix_keys(first, shared)))):
        kept += sizes[depth - 1] if depth else 0
        yield {"key": key, "depth": depth, "n_convs": 0, "n_children": -int(depth < shared), "n_leaves": leaves,
               "saved_tokens": kept}


def _arrow_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    batch: list[dict] = []
    for row in rows:
        batch.append(row)
        if len(batch) == size:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch = []
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def _node_schema() -> pa.Schema:
    edge = pa.struct([("first", pa.binary()), ("sizes", pa.list_(pa.int32())), ("last", pa.binary())])
    types = dict.fromkeys(_NAMES, pa.int64()) | {
        "part": pa.int32(), "shard": pa.int32(), "depth": pa.int32(), "key": pa.string(), "parent_key": pa.string(),
        "ends": pa.list_(pa.int64()), "edge": edge}
    return pa.schema(list(types.items()))


def _partition_nodes(batches: Iterator[pa.RecordBatch], shard_size: int) -> Iterator[pa.RecordBatch]:
    """Nodes of all shards of one partition, the corrections at their borders, and one row with its edges."""
    def shards() -> Iterator[tuple[int, list[Conversation]]]:
        shard, turns = [], 0
        for batch in batches:
            for part, conv_id, path, sizes in zip(*(batch.column(c).to_pylist() for c in range(4))):
                if shard and (len(shard) == shard_size or turns + len(sizes) > SHARD_TURNS):
                    yield part, shard
                    shard, turns = [], 0
                shard.append((conv_id, path, sizes))
                turns += len(sizes)
        if shard:
            yield part, shard

    def rows() -> Iterator[dict]:
        waiting = shards()
        part, shard = next(waiting, (0, []))
        number, before = 0, None
        first = shard[0] if shard else None
        while shard:
            _, following = next(waiting, (part, []))
            last = shard[-1]
            # What lies beyond this partition is unknown here, so its whole first and last paths stay open.
            behind = len(shard[0][2]) if before is None else shared_turns(before, shard[0][1])
            ahead = shared_turns(last[1], following[0][1]) if following else len(last[2])
            for node in shard_nodes(shard, behind, ahead):
                yield node | {"part": part, "shard": number}
            if following:
                yield from border_corrections(last[1], following[0][1], following[0][2])
            else:
                yield {"part": part, "edge": {"first": first[1], "sizes": first[2], "last": last[1]}}
            before, shard, number = last[1], following, number + 1

    yield from _arrow_batches(rows(), _node_schema())


def _edge_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = (row for edge in batch.to_pylist() for row in border_corrections(edge["last"], edge["first"], edge["sizes"]))
        yield from _arrow_batches(rows, _node_schema())


def _ends_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the comma-joined end lists of every key, which arrive in order; holds one list at a time."""
    def rows() -> Iterator[dict]:
        current, digest = None, None
        for batch in batches:
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if key != current:
                    if digest is not None:
                        yield {"key": current, "digest": digest.hexdigest()}
                    current, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
        if digest is not None:
            yield {"key": current, "digest": digest.hexdigest()}

    yield from _arrow_batches(rows(), pa.schema([("key", pa.string()), ("digest", pa.string())]))


def conversation_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every conversation as one row: conv_id, path (a digest per turn, in order) and sizes (bytes of its texts)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    one = F.struct(F.col("turn"), digest.alias("digest"), F.octet_length(text).alias("size"))
    rows = turns.select("conv_id", one.alias("one"))
    if members is not None:
        rows = rows.unionByName(members.select("conv_id"), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("turns"))
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), ""))
    return ordered.select("conv_id", path.alias("path"), F.col("turns.size").alias("sizes"))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None,
                shard_size: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per distinct beginning of conversations (conv_id, turn, role, text), the empty one included.

    A node is named by its depth (turns) and conv_id, its smallest
    conversation.  Further columns: parent_conv_id (of the node one turn
    shorter; null for the root), n_convs that begin like this, n_children,
    n_leaves (nodes below, or itself, that nothing continues), saved_tokens
    (UTF-8 bytes of text that a prefix cache would not compute again, over the
    whole subtree) and ends_sha256 (of the comma-joined ids, ascending, of the
    conversations that end here).

    Turns are ordered by ``turn``, null first, equal ones by content; a null
    role or text counts as empty.  Repeated rows are turns of their own.  Rows
    without conv_id belong to no conversation and are left out.  ``members``
    adds conversations that may have no turn.  No conversation, no nodes.  Other
    columns are ignored.  A conversation's digests (16 bytes a turn) must fit
    in one task; texts need not.  ``shard_size`` conversations share bitmaps.
    """
    spark = turns.sparkSession
    ship_package(spark)
    run = run_dir(spark, "prefix-trie")
    # Copies of a conversation differ in their ids, so even a very common one is dealt to many partitions.
    ordered = (conversation_paths(turns, members).repartitionByRange("path", "conv_id")
               .sortWithinPartitions("path", "conv_id")
               .select(F.spark_partition_id().alias("part"), "conv_id", "path", "sizes"))
    found = saved(ordered.mapInArrow(lambda batches: _partition_nodes(batches, shard_size), NODE_TYPE), f"{run}/shards")

    edges = found.where("edge is not null").select("part", "edge.*")       # one row per partition
    borders = edges.select("first", "sizes", F.lag("last").over(Window.orderBy("part")).alias("last")).where(
        "last is not null").mapInArrow(_edge_corrections, NODE_TYPE)
    shared = found.where("key is not null").unionByName(borders)
    summed = shared.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    lists = found.where("key is not null and size(ends) > 0").select(
        "key", "part", "shard", F.array_join(F.col("ends").cast("array<string>"), ",").alias("ids"))
    digests = (lists.repartition("key").sortWithinPartitions("key", "part", "shard")
               .mapInArrow(_ends_digests, "key string, digest string"))
    merged = saved(summed.join(digests, "key", "left"), f"{run}/shared")

    own = found.where("key is null and depth is not null").withColumn(
        "digest", F.sha2(F.array_join(F.col("ends").cast("array<string>"), ","), 256))
    nodes = own.select("parent_key", "parent_conv_id", *(columns := [
        "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "digest"])).unionByName(
        merged.select("parent_key", F.lit(None).cast("long").alias("parent_conv_id"), *columns))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    return nodes.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("shared_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_tokens", F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
