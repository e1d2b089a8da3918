"""Prefix trie of conversations: which openings they share, and how much text that saves.

Every turn is reduced to a digest, so a conversation is a string of digests, and each distinct
string is kept once with its number of conversations. The strings are dealt to tasks in sorted
order, so that a popular opening spreads over many tasks. Each task inserts its strings in a
z-fast trie: a compacted trie whose nodes are found by the hash of their handle, the part of
their string that ends at the two-fattest depth of their edge. A fat binary search over depths
finds the node where a string leaves the trie in about log(depth) look-ups. Edges are then
expanded to one row per turn, and the few nodes that several tasks share are summed up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.store import joined_digests, saved, small_side

SYMBOL = 16  # bytes of a turn's digest
BLOCK = 1 << 16  # conversation ids are joined in blocks of this range
BROADCAST_NODES = 100_000  # shared nodes to broadcast; more are joined by a shuffle
BATCH = 20_000  # rows of an Arrow batch
NODE = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "member_bytes long, own_bytes long, ends_sha256 string, shared boolean")


def fattest(low: int, high: int) -> int:
    """The number in (low, high] with the most trailing zero bits."""
    return high & -(1 << (low ^ high).bit_length() - 1)


def common_depth(a: bytes, b: bytes, depth: int = 0) -> int:
    """Symbols that ``a`` and ``b`` share from the start; the first ``depth`` are known to agree."""
    most = min(len(a), len(b)) // SYMBOL
    while depth < most and a[depth * SYMBOL:(depth + 1) * SYMBOL] == b[depth * SYMBOL:(depth + 1) * SYMBOL]:
        depth += 1
    return depth


class Node:
    """An edge of the compacted trie, from depth ``top`` (exclusive) to ``end``, with one string that passes it."""

    __slots__ = ("path", "sizes", "top", "end", "below", "members", "first", "digest")

    def __init__(self, path: bytes, sizes: list[int], top: int, end: int):
        self.path, self.sizes, self.top, self.end = path, sizes, top, end
        self.below: dict[bytes, Node] = {}
        self.members, self.first, self.digest = 0, None, None

    def symbol(self) -> bytes:
        return self.path[self.top * SYMBOL:(self.top + 1) * SYMBOL]

    def handle(self) -> bytes:
        return self.path[:fattest(self.top, self.end) * SYMBOL]


class ZFastTrie:
    """A compacted trie over strings of SYMBOL-byte digests, with a hash table of handles."""

    def __init__(self):
        self.root = Node(b"", [], 0, 0)
        self.nodes = [self.root]
        self.by_handle: dict[bytes, Node] = {}

    def exit_node(self, path: bytes) -> tuple[Node, int]:
        """The node on whose edge ``path`` leaves the trie (or ends), and the depth where it does."""
        node, low, high = self.root, 0, len(path) // SYMBOL
        while low < high:
            middle = fattest(low, high)
            found = self.by_handle.get(path[:middle * SYMBOL])
            if found is None:
                high = middle - 1
            else:
                node, low = found, found.end
        depth = common_depth(path[:node.end * SYMBOL], node.path, node.top)
        if depth == node.end:  # the handle of the next edge may lie below the exit
            child = node.below.get(path[depth * SYMBOL:(depth + 1) * SYMBOL])
            if child is not None:
                return child, common_depth(path[:child.end * SYMBOL], child.path, depth)
        return node, depth

    def insert(self, path: bytes, sizes: list[int]) -> Node:
        """The node at which ``path`` ends, made if need be."""
        node, depth = self.exit_node(path)
        if depth < node.end:
            node = self._split(node, depth)
        if depth * SYMBOL == len(path):
            return node
        return self._add(node, Node(path, sizes, depth, len(path) // SYMBOL))

    def _add(self, parent: Node, node: Node) -> Node:
        parent.below[node.symbol()] = node
        self.by_handle[node.handle()] = node
        self.nodes.append(node)
        return node

    def _split(self, node: Node, depth: int) -> Node:
        parent, _ = self.exit_node(node.path[:node.top * SYMBOL])
        upper = Node(node.path, node.sizes, node.top, depth)
        del self.by_handle[node.handle()]
        node.top = depth
        upper.below[node.symbol()] = node
        self.by_handle[node.handle()] = node
        return self._add(parent, upper)


def _expanded(trie: ZFastTrie, before: bytes, after: bytes, alone: bool) -> Iterator[tuple]:
    """A NODE row for each depth of each edge that a member passes.

    ``before`` and ``after`` are the neighbouring strings of other tasks. Bytes and leaves of a
    node on ``before`` are counted by an earlier task; nodes on either have rows of other tasks too.
    """
    order = sorted(trie.nodes, key=lambda n: n.end)  # every node after the one above it
    marks = {id(trie.root): [hashlib.md5(b"").digest()]}  # of the depths top to end
    near = {id(trie.root): (0, 0)}  # depths shared with before and after
    above: dict[int, Node] = {}
    for node in order:
        for child in node.below.values():
            above[id(child)] = node
            marks[id(child)] = chain = marks[id(node)][-1:]
            for d in range(child.top, child.end):
                chain.append(hashlib.md5(chain[-1] + child.path[d * SYMBOL:(d + 1) * SYMBOL]).digest())
            near[id(child)] = tuple(common_depth(child.path[:child.end * SYMBOL], other, node.end) if known == node.end else known
                                    for known, other in zip(near[id(node)], (before, after)))
    for node in reversed(order[1:]):
        if node.members:  # guests have none
            up = above[id(node)]
            up.members += node.members
            up.first = node.first if up.first is None else min(up.first, node.first)
    below = {id(node): [0, 0, 0, 0] for node in order}  # children, leaves, bytes of members, bytes of openings
    for node in reversed(order):
        if not node.members:
            continue
        children, leaves, member_bytes, own_bytes = below[id(node)]
        leaves += not node.below
        digest, chain, up = node.digest, marks[id(node)], above.get(id(node))
        for depth in range(node.end, node.top, -1) if up else [0]:
            at, size = depth - node.top, node.sizes[depth - 1] if depth else 0
            own = depth > near[id(node)][0]
            member_bytes += node.members * size
            own_bytes += own * size
            yield (chain[at], chain[at - 1] if up else None, depth, node.first, (node if at > 1 else up).first if up else None, node.members,
                   children, leaves, member_bytes, own_bytes, digest, not alone and depth <= max(near[id(node)]))
            children, digest = int(own), None
        if up:
            below[id(up)] = [x + y for x, y in zip(below[id(up)], (children, leaves, member_bytes, own_bytes))]


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _node_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """NODE rows of every part; rows come sorted by part and path, guests (no members) first and last."""
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    schema = pa.schema([(n, kinds[t]) for n, t in (c.split() for c in NODE.split(", "))])

    def rows() -> Iterator[tuple]:
        part, trie, guests, filled = None, None, [b"", b""], False
        alone = True
        for b in batches:
            for at, path, sizes, members, first, digest in zip(*(b.column(c).to_pylist() for c in ("part", "path", "sizes", "members", "first", "ends"))):
                if at != part:
                    if trie:
                        yield from _expanded(trie, *guests, alone)
                    part, trie, guests, filled, alone = at, ZFastTrie(), [b"", b""], False, True
                node = trie.insert(path, sizes)
                if members:
                    node.members, node.first, node.digest, filled = members, first, digest, True
                else:
                    guests[filled], alone = path, False
        if trie:
            yield from _expanded(trie, *guests, alone)

    yield from _batches(rows(), schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """One row per distinct opening: the first ``depth`` turns (role and text) of one or more conversations.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth``, ``parent_conv_id`` (of the
    opening one turn shorter; null for the empty one), ``n_convs``, ``n_children``, ``n_leaves`` (longest
    openings below, itself included), ``saved_tokens`` (bytes of text that storing each opening once saves
    in the subtree) and ``ends_sha256`` (digest of the comma-joined ids of the conversations that end there).

    Turns follow each other by number, nulls first, then by role and a digest of the text. A null role or
    text counts as empty. ``conversations`` may name further ids, which have no turns. Rows without an id
    are left out; an empty table gives no rows; other columns are ignored. Repeated rows are turns of their own.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    digest = F.md5(F.concat(F.octet_length(filled[0]).cast("string"), F.lit(":"), *filled).cast("binary"))
    steps = turns.select(F.col(key).alias("id"), F.struct(F.col(turn).alias("turn"), filled[0].alias("role"), digest.alias("digest"),
                                                         F.octet_length(filled[1]).alias("size")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col(key).alias("id")), allowMissingColumns=True)
    whole = (steps.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
             .select("id", F.array_join("steps.digest", "").alias("path"), F.col("steps.size").alias("sizes")))
    whole = saved(whole, "conversations")
    blocks = (whole.groupBy(F.md5("path").alias("name"), F.floor(F.col("id") / BLOCK).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("id")), ",").alias("ids")))
    ends = joined_digests(blocks, "name", ["block"], "ids", ",").withColumnRenamed("digest", "ends")
    strings = (whole.groupBy("path", "sizes").agg(F.count("*").alias("members"), F.min("id").alias("first"))
               .join(ends, F.md5("path") == F.col("name")).drop("name").withColumn("path", F.unhex("path")))
    # The range of each string is written down: the neighbours must be those of the same ranges.
    ranged = saved(strings.repartitionByRange("path").withColumn("part", F.spark_partition_id()), "trie-ranges")
    in_order = Window.orderBy("part")  # one row per partition
    string = F.struct("path", "sizes")
    guests = (ranged.groupBy("part").agg(F.min(string).alias("least"), F.max(string).alias("most"))
              .select("part", F.array(F.lag("most").over(in_order), F.lead("least").over(in_order)).alias("guests"))
              .select("part", F.explode("guests").alias("guest"))
              .where("guest is not null").select("part", "guest.*", F.lit(0).cast("long").alias("members")))
    nodes = saved(ranged.unionByName(guests, allowMissingColumns=True).repartitionByRange("part").sortWithinPartitions("part", "path")
                  .mapInArrow(_node_rows, NODE), "trie-nodes")
    sums = ["n_convs", "n_children", "n_leaves", "member_bytes", "own_bytes"]
    joint = saved(nodes.where("shared").groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in sums], F.max("ends_sha256").alias("ends_sha256")), "shared-nodes")
    parents = small_side(joint.select(F.col("node").alias("parent"), F.col("conv_id").alias("joint_conv_id")), BROADCAST_NODES)
    return (nodes.where("not shared").drop("shared").unionByName(joint, allowMissingColumns=True).join(parents, "parent", "left")
            .select("conv_id", "depth", F.coalesce("joint_conv_id", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                    (F.col("member_bytes") - F.col("own_bytes")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
