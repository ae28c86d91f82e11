"""Find the openings that conversations share, as a prefix tree of their turns.

Each turn becomes an id of fixed width, written with the highest byte first, and each
conversation the ids of its turns one after the other.  Tasks put the conversations of
one range of this order into an adaptive radix tree: nodes hold 4, 16, 48 or 256
branches and grow as needed, and bytes without a branch are kept as one path.  The
tree branches at any byte, but only places between two turns are nodes of the result.

A range border may cut through a node.  Each task knows how many turns its first and
last conversation share with the ranges beside it, so it counts everything once, and
the few nodes that lie across a border are added up afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root, new_work_dir

DIGEST_BYTES = 12
TURN_BYTES = 16
_BATCH_ROWS = 20_000


class Node:
    """A place in the tree: the bytes that lead to it from the branch above, the keys that end here, and branches by byte."""

    __slots__ = ("path", "ends", "size", "keys", "below")

    def __init__(self, path: bytes):
        self.path, self.ends = path, []
        self.size, self.keys, self.below = 4, bytearray(), []

    def get(self, byte: int) -> Node | None:
        """The branch for a byte."""
        if self.size == 256:
            return self.below[byte]
        if self.size == 48:
            return self.below[self.keys[byte] - 1] if self.keys[byte] else None
        at = self.keys.find(byte)
        return self.below[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add or replace a branch; a full node takes the next larger layout."""
        if self.size == 256:
            self.below[byte] = node
        elif self.size == 48:
            if not self.keys[byte]:
                if len(self.below) == 48:
                    self.below = [self.below[k - 1] if k else None for k in self.keys]
                    self.size, self.keys = 256, bytearray()
                    self.below[byte] = node
                    return
                self.below.append(node)
                self.keys[byte] = len(self.below)
            else:
                self.below[self.keys[byte] - 1] = node
        else:
            at = bisect_left(self.keys, byte)
            if at < len(self.keys) and self.keys[at] == byte:
                self.below[at] = node
                return
            self.keys.insert(at, byte)
            self.below.insert(at, node)
            if len(self.keys) > self.size:
                self.size = 16 if self.size == 4 else 48
                if self.size == 48:
                    slots = bytearray(256)
                    for slot, key in enumerate(self.keys, 1):
                        slots[key] = slot
                    self.keys = slots

    def branches(self) -> list[Node]:
        """All branches, in no particular order."""
        return [node for node in self.below if node is not None]


def insert(root: Node, key: bytes, value: int) -> None:
    """Add ``value`` to the values of ``key``."""
    node, at = root, 0
    while at < len(key):
        child = node.get(key[at])
        if child is None:
            child = Node(key[at:])
            node.put(key[at], child)
            node, at = child, len(key)
            continue
        path = child.path
        if not key.startswith(path, at):
            shared = next(i for i, b in enumerate(path) if at + i >= len(key) or key[at + i] != b)
            split = Node(path[:shared])
            child.path = path[shared:]
            split.put(child.path[0], child)
            node.put(path[0], split)
            child = split
        node, at = child, at + len(child.path)
    node.ends.append(value)


class Total:
    """What is added up below a place: members, smallest member, child nodes, leaves, saved text and rows without a parent."""

    __slots__ = ("members", "least", "children", "leaves", "saved", "orphans")

    def __init__(self) -> None:
        self.members, self.least, self.children, self.leaves, self.saved, self.orphans = 0, None, 0, 0, 0, []

    def add(self, other: Total) -> None:
        self.members += other.members
        self.least = other.least if self.least is None else min(self.least, other.least)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        if len(other.orphans) > len(self.orphans):
            self.orphans, other.orphans = other.orphans, self.orphans
        self.orphans.extend(other.orphans)


def _shared_turns(key: bytes, other: bytes, most: int) -> int:
    """How many turns two keys begin with in common, ``most`` at most."""
    low, high = 0, min(most, len(key) // TURN_BYTES)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if key[:middle * TURN_BYTES] == other[:middle * TURN_BYTES] else (low, middle - 1)
    return low if most >= 0 else -1


def _prefix_ids(key: bytes, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` turns."""
    state, ids = hashlib.blake2b(digest_size=16), []
    for d in range(depth + 1):
        ids.append(state.copy().digest())
        state.update(key[d * TURN_BYTES:(d + 1) * TURN_BYTES])
    return ids


def tree_nodes(root: Node, first: bytes, last: bytes, before: int, after: int) -> list[list]:
    """``node_id, depth, conv_id, n_convs, n_children, n_leaves, saved_tokens, ends, parent`` of every place between turns.

    ``first`` and ``last`` are the outermost keys of the tree.  Their first ``before`` and
    ``after`` turns also begin keys of the ranges beside it; -1 means that there is none.
    Nodes there have a ``node_id`` and only this range's share of the sums: a child or a
    text counts where it comes first, a leaf where it comes last.  ``parent`` is the
    place of the parent in the list.
    """
    ids = _prefix_ids(first, before), _prefix_ids(last, after)
    rows: list[list] = []
    totals: dict[int, Total] = {}
    stack = [(root, b"", False)]
    while stack:
        node, above, entered = stack.pop()
        key = above + node.path
        if not entered:
            stack.append((node, above, True))
            stack.extend((child, key, False) for child in node.branches())
            continue
        total = Total()
        for child in node.branches():
            total.add(totals.pop(id(child)))
        if node.ends:
            total.members += len(node.ends)
            total.least = node.ends[0] if total.least is None else min(total.least, node.ends[0])
        shared = _shared_turns(key, first, before), _shared_turns(key, last, after)
        # Places between turns on the way from the branch above, the deepest first.
        stop = -1 if node is root else len(above)
        for length in range(len(key) - len(key) % TURN_BYTES, stop, -TURN_BYTES):
            depth = length // TURN_BYTES
            comes_first, comes_last = depth > shared[0], depth > shared[1]
            ends = node.ends if length == len(key) else []
            total.leaves += comes_last and len(ends) == total.members
            if depth:
                total.saved += (total.members - comes_first) * int.from_bytes(key[length - TURN_BYTES + DIGEST_BYTES:length], "big")
            node_id = None if comes_first and comes_last else ids[comes_first][depth]
            for row in total.orphans:
                rows[row][-1] = len(rows)
            total.orphans = [len(rows)]
            rows.append([node_id, depth, total.least, total.members, total.children, total.leaves, total.saved, ends, None])
            total.children = int(comes_first)
        totals[id(node)] = total
    return rows


def turn_ids(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, the ids of its turns in order, of every conversation.

    An id is a digest of role and text, then the text's length.  Turns are in order of
    ``turn``, NULL first; those that share a number are in order of role and id.  A
    NULL role or text is empty; rows without ``conv_id`` belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), 1, 2 * DIGEST_BYTES)
    turn_id = F.unhex(F.concat(digest, F.lpad(F.hex(F.length(text)), 2 * (TURN_BYTES - DIGEST_BYTES), "0")))
    ordered = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), turn_id.alias("id"))))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(ordered["id"].alias("turns"))


def with_shared_openings(conversations: DataFrame, most: int = 5, every: int = 100) -> DataFrame:
    """The conversations with their first turns replaced by those of one in ``every``, as if they had branched off there.

    How many turns, 0 to ``most``, depends on ``conv_id``.
    """
    h = (F.crc32(F.col("conv_id").cast("string")) % (most + 1)).cast("int")
    origin = F.col("conv_id") - F.col("conv_id") % every
    openings = conversations.where(F.col("conv_id") % every == 0).select(
        F.col("conv_id").alias("_origin"), F.slice("turns", 1, most).alias("_opening"))
    own = F.slice("turns", h + 1, F.greatest(F.size("turns"), F.lit(1)))
    opening = F.coalesce(F.slice("_opening", F.lit(1), h), F.array().cast("array<binary>"))
    return conversations.join(openings, origin == F.col("_origin"), "left").select("conv_id", F.concat(opening, own).alias("turns"))


def _common(a: str, b: str) -> Column:
    """How many elements two arrays begin with in common; -1 if one is NULL."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs.isNull(), -1).when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


NODE = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_ENDS_A_ROW = 2000


def _digest(ends: str) -> str:
    return hashlib.sha256(ends.encode()).hexdigest()


def _batches(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows), _BATCH_ROWS):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows[at:at + _BATCH_ROWS]), schema)], schema=schema)


_NUMBERS = [(n.split()[0], pa.int64()) for n in NODE.split(", ")]


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """The nodes of the prefix tree of ``conv_id, turns``, as made by ``turn_ids``.

    A node is a distinct sequence of first turns; its members are the conversations that
    begin with it.  ``conv_id`` is the smallest member, ``n_children`` and ``n_leaves`` count
    the nodes one turn below and those below without children, the node itself included.
    ``saved_tokens`` is the text that need not be read again if members share their
    openings.  ``ends_sha256`` is a digest of the members that end at the node.
    """
    spark = conversations.sparkSession
    checkpoint_root(spark)
    placed = (conversations.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    beside = Window.orderBy("part")
    # One row per range of the sorted conversations.
    borders = placed.groupBy("part").agg(F.min("turns").alias("first"), F.max("turns").alias("last")).select(
        "part", "first", "last", F.lag("last").over(beside).alias("_before"), F.lead("first").over(beside).alias("_after")).select(
            "part", _common("first", "_before").alias("before"), _common("last", "_after").alias("after"))

    schema = pa.schema([*_NUMBERS, ("ends_sha256", pa.string()), ("node_id", pa.binary()), ("parent_id", pa.binary()),
                        ("part", pa.int64()), ("piece", pa.int64()), ("ends", pa.string())])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, first, last, part, before, after = Node(b""), None, b"", 0, -1, -1
        for batch in batches:
            if not batch.num_rows:
                continue
            part, before, after = (batch.column(i)[0].as_py() for i in (2, 3, 4))
            bounds = batch.column(1).offsets.to_pylist()
            data = b"".join(batch.column(1).flatten().to_pylist())
            for conv_id, low, high in zip(batch.column(0).to_pylist(), bounds, bounds[1:]):
                last = data[(low - bounds[0]) * TURN_BYTES:(high - bounds[0]) * TURN_BYTES]
                first = last if first is None else first
                insert(root, last, conv_id)
        if first is None:
            return
        nodes, out = tree_nodes(root, first, last, before, after), []
        for node_id, depth, conv_id, n_convs, n_children, n_leaves, saved, ends, parent in nodes:
            above = nodes[parent] if parent is not None else None
            whole = above is None or above[0] is None
            numbers = (depth, conv_id, above[2] if above and whole else None)
            parent_id = None if whole else above[0]
            if node_id is None:
                out.append((*numbers, n_convs, n_children, n_leaves, saved, _digest(",".join(map(str, ends))), None, parent_id, part, 0, None))
                continue
            for piece in range(0, max(1, len(ends)), _ENDS_A_ROW):
                sums = (n_convs, n_children, n_leaves, saved) if piece == 0 else (0, 0, 0, 0)
                out.append((*numbers, *sums, None, node_id, parent_id, part, piece, ",".join(map(str, ends[piece:piece + _ENDS_A_ROW]))))
        yield from _batches(out, schema)

    folder = new_work_dir(spark, "dialogues")
    kinds = f"{NODE}, ends_sha256 string, node_id binary, parent_id binary, part long, piece long, ends string"
    (placed.join(F.broadcast(borders), "part").select("conv_id", "turns", "part", "before", "after")
     .mapInArrow(grow, kinds).write.parquet(f"{folder}/nodes"))
    nodes = spark.read.schema(kinds).parquet(f"{folder}/nodes")

    joined = pa.schema([*_NUMBERS, ("ends_sha256", pa.string()), ("node_id", pa.binary()), ("parent_id", pa.binary())])

    def join_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, state, out = None, hashlib.sha256(), []
        for batch in batches:
            for row in batch.to_pylist():
                if held is None or row["node_id"] != held["node_id"]:
                    if held is not None:
                        out.append((*(held[n] for n, _ in _NUMBERS), state.hexdigest(), held["node_id"], held["parent_id"]))
                    held, state, begun = row, hashlib.sha256(), False
                else:
                    held["conv_id"] = min(held["conv_id"], row["conv_id"])
                    for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                        held[name] += row[name]
                if row["ends"]:
                    state.update((b"," if begun else b"") + row["ends"].encode())
                    begun = True
            yield from _batches(out, joined)
            out = []
        if held is not None:
            out.append((*(held[n] for n, _ in _NUMBERS), state.hexdigest(), held["node_id"], held["parent_id"]))
            yield from _batches(out, joined)

    shares = nodes.where("node_id is not null")
    across = shares.repartition("node_id").sortWithinPartitions("node_id", "part", "piece").mapInArrow(
        join_shares, f"{NODE}, ends_sha256 string, node_id binary, parent_id binary")
    across.write.parquet(f"{folder}/across")
    across = spark.read.schema(across.schema).parquet(f"{folder}/across")
    result = [*(n for n, _ in _NUMBERS), "ends_sha256"]
    whole = nodes.where("node_id is null")
    parents = across.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("_parent"))
    adopted = (whole.select(*result, "parent_id").unionByName(across.select(*result, "parent_id")).where("parent_id is not null")
               .join(parents, "parent_id").withColumn("parent_conv_id", F.col("_parent")).select(*result))
    return (whole.where("parent_id is null").select(*result)
            .unionByName(across.where("parent_id is null").select(*result)).unionByName(adopted))


def shared_openings(spark, sf_dir: str) -> DataFrame:
    """The prefix tree of all conversations after every hundredth one lent its opening to the others."""
    conversations = turn_ids(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
    return prefix_tree(with_shared_openings(conversations)).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
