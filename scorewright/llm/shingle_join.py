"""Similarity join of texts on their word n-grams, through R-trees of count vectors.

A text is the set of its distinct word n-grams. The n-grams are hashed into groups, and the
number in each group is a coordinate of a point. Two sets overlap by at most the sum of the
smaller coordinates, so an R-tree over the points rules out most pairs; the sets of the
others are compared exactly.

Distances between long vectors differ little, so one tree over all texts would visit nearly
every leaf. Texts are therefore first sent to cells by minima of hashed n-grams. Texts at the
least similarity miss each other in every cell with a chance below MISS. Then:

1. Equal sets become one node. Most of a node's cells name one smallest node; that node's own
   choice is the home of both.
2. Each home builds an R-tree over its nodes and links them; a large home is split into blocks
   that all hold the home's first node. Nodes that are connected already are not compared
   again, so a block emits a tree of links.
3. A node that shares a cell with an unconnected node of another block visits that block,
   whose R-tree links it. Pairs are never listed, so the rows between steps follow the nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.components import components
from scorewright.llm.store import ROW, saved, small_side, with_row_keys

MISS = 1e-9
ROWS = 4  # minima that make a cell
GROUPS = 64  # coordinates of a point
LEAF = 32  # points of an R-tree leaf
BLOCK_NODES = 4_000
BLOCK_GRAMS = 4_000_000
BROADCAST_IDS = 1_000_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_RNG = np.random.default_rng(5)
_CODES = _RNG.integers(1, 2**63, 256, dtype="u8")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS = [np.ones(1, "u8"), np.ones(1, "u8")]  # of a base and of its inverse modulo 2**64


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * _ODD


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        base = 0x5851F42D4C957F2D
        for k, b in enumerate((base, pow(base, -1, 2**64))):
            _POWERS[k] = np.cumprod(np.concatenate([np.ones(1, "u8"), np.full(2 * n, b, "u8")]), dtype="u8")
    return _POWERS


def ngrams(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; a text with fewer words has one, none without words."""
    data = np.frombuffer((text or b"").translate(_LOWER) + b" ", "u1")
    gap = _SPACE[data]
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    if not len(starts):
        return np.empty(0, "u8")
    ends = np.flatnonzero(gap & np.concatenate([[False], ~gap[:-1]]))
    power, inverse = _powers(len(data))
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(_CODES[data] * power[: len(data)], dtype="u8")])
    word = _mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype("u8"))
    n = min(words, len(word))
    gram = np.zeros(len(word) - n + 1, "u8")
    for k in range(n):
        gram = _mix(gram + word[k: k + len(gram)])
    return np.unique(gram)


def points(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count vectors of sets that lie one after the other in ``grams``."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    return np.bincount(row * GROUPS + (grams >> np.uint64(58)).astype("i8"), minlength=len(sizes) * GROUPS).reshape(-1, GROUPS)


class RTree:
    """Points in leaves of similar size; a leaf's corner holds its largest coordinates."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray):
        order = np.lexsort((vectors.argmax(1), sizes))
        self.leaves = [order[i: i + LEAF] for i in range(0, len(order), LEAF)]
        self.corners = np.stack([vectors[x].max(0) for x in self.leaves])
        self.least = np.array([sizes[x].min() for x in self.leaves])
        self.vectors, self.sizes = vectors, sizes

    def near(self, i: int, percent: int) -> np.ndarray:
        """Points whose bound lets them be as similar to point i as asked."""
        enough = lambda bound, sizes: bound * (100 + percent) >= percent * (sizes + self.sizes[i])
        p = self.vectors[i]
        leaves = np.flatnonzero(enough(np.minimum(self.corners, p).sum(1), self.least))
        if not len(leaves):
            return leaves
        found = np.concatenate([self.leaves[k] for k in leaves])
        return found[enough(np.minimum(self.vectors[found], p).sum(1), self.sizes[found])]


def link(sets: list[np.ndarray], percent: int, guests: np.ndarray | None = None) -> np.ndarray:
    """Component of each set, named by its first member, where sets link at a Jaccard similarity of ``percent``.

    With ``guests``, only links of these members are looked for.
    """
    sizes = np.array([len(s) for s in sets])
    grams, begins = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])
    tree, part = RTree(points(grams, sizes), sizes), np.arange(len(sets))
    for i in range(len(sets)) if guests is None else guests:
        others = tree.near(i, percent)
        others = others[part[others] != part[i]]
        if not len(others):
            continue
        members = np.concatenate([sets[k] for k in others])
        at = np.minimum(np.searchsorted(sets[i], members), sizes[i] - 1)
        shared = np.add.reduceat((sets[i][at] == members).astype("i8"), np.concatenate([[0], np.cumsum(sizes[others])[:-1]]))
        linked = others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]
        if len(linked):
            joined = np.unique(np.append(part[linked], part[i]))
            part[np.isin(part, joined)] = joined[0]
    return part


def _profiles(words: int, n_cells: int):
    """n-gram count, set hash and cells of every text."""
    factors = np.random.default_rng(9).integers(0, 2**63, n_cells * ROWS, dtype="u8") * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.arange(n_cells, dtype="u8")
        for b in batches:
            sizes, nodes, cells = [], [], []
            for t in b.column("text"):
                g = ngrams(t.as_py(), words)
                sizes.append(len(g))
                nodes.append(int(_mix(np.array([np.bitwise_xor.reduce(_mix(g)) + np.uint64(len(g))]))[0].view("i8")) if len(g) else 0)
                if len(g):
                    least = np.full(len(factors), 2**64 - 1, "u8")
                    for i in range(0, len(g), 1024):
                        np.minimum(least, (g[i: i + 1024, None] * factors).min(0), out=least)
                    cell = number
                    for k in range(ROWS):
                        cell = _mix(cell + least[k::ROWS])
                    cells.append(cell.view("i8"))
                else:
                    cells.append(np.empty(0, "i8"))
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(cells, pa.list_(pa.int64()))],
                ["id", "n", "node", "cells"])

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), pa.array([ngrams(t.as_py(), words).tobytes() for t in b.column("text")], pa.binary())], ["id", "grams"])

    return run


def _link_block(percent: int, visits: bool):
    """Links within a block, as pairs of a node and its component; with ``visits``, only those of guests."""

    def run(block: pa.Table) -> pa.Table:
        ids = np.array(block["id"])
        order = np.argsort(ids)
        data, ids = block["grams"], ids[order]
        guests = np.flatnonzero(np.array(block["guest"])[order]) if visits else None
        part = link([np.frombuffer(data[int(i)].as_py(), "u8") for i in order], percent, guests)
        moved = part != np.arange(len(part))
        return pa.table({"a": ids[moved], "b": ids[part[moved]]})

    return run


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``df``: the key, ``n_shingles`` and ``component_id``, the smallest key it is linked with.

    Texts link if the Jaccard similarity of their sets of ``words``-word n-grams is at least
    ``percent`` percent; links carry over. Words are lower-cased in A-Z and parted by ASCII white
    space. A text with fewer words is one n-gram; null, empty and blank texts have none and
    link with nothing. The key must be an integer, unique and filled; other columns are ignored.
    """
    n_cells = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS))
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    docs = saved(rows.mapInArrow(_profiles(words, n_cells), "id long, n long, node long, cells array<long>"), "profiles")
    # 1. Equal sets are one node, named by its smallest key.
    same = saved(docs.where("n > 0").groupBy("node", "n").agg(F.min("id").alias("first"), F.count("*").alias("size")), "equal-sets")
    copied = same.where("size > 1").select("node", "n", "first")
    others = docs.select("id", "node", "n").join(copied, ["node", "n"]).where("id != first").select("id", "first")
    others = saved(others, "copies")
    nodes = docs.where("n > 0").join(small_side(others.select("id"), BROADCAST_IDS), "id", "left_anti")
    cells = nodes.select("id", "n", F.explode("cells").alias("cell"))
    shared = cells.groupBy("cell").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("cell", "least")
    members = saved(cells.join(shared, "cell"), "cell-members")
    votes = members.groupBy("id", "n", "least").agg(F.count("*").alias("votes"))
    chosen = saved(votes.groupBy("id", "n").agg(F.min_by("least", F.struct((-F.col("votes")).alias("fewer"), "least")).alias("near")), "chosen")
    homes = saved(chosen.join(chosen.select(F.col("id").alias("near"), F.col("near").alias("home")), "near").drop("near"), "homes")
    # 2. Homes link their nodes; sizes decide on the number of blocks.
    blocks = homes.groupBy("home").agg(F.greatest(F.ceil(F.count("*") / BLOCK_NODES), F.ceil(F.sum("n") / BLOCK_GRAMS)).alias("blocks"))
    placed = saved(homes.join(blocks, "home").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).drop("blocks"), "placed")
    texts = rows.join(small_side(placed.select("id"), BROADCAST_IDS), "id", "left_semi")
    sets = saved(texts.mapInArrow(_sets(words), "id long, grams binary"), "sets")
    held = placed.select("home", "block", "id")
    held = held.unionByName(held.withColumn("id", F.col("home"))).distinct()
    first = saved(held.join(sets, "id")
                  .groupBy("home", "block").applyInArrow(_link_block(percent, False), "a long, b long"), "links")
    # 3. Visits: all but a cell's largest part go to the other blocks of the cell that hold another part.
    part = components(first)
    known = saved(placed.join(part, "id", "left").select("id", "home", "block", F.coalesce("component", "id").alias("part")), "parts")
    in_cells = saved(members.select("cell", "id").join(known, "id"), "cell-parts")
    sizes = in_cells.groupBy("cell", "part").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("cell").agg(F.max_by("part", F.struct("size", "part")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    left = saved(in_cells.join(mixed.select("cell", "main"), "cell"), "mixed-cells")
    hosts = left.groupBy("cell", "home", "block").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    visitors = left.where("part != main").select("cell", "id", "part", F.col("home").alias("from_home"), F.col("block").alias("from_block"))
    visits = saved(visitors.join(hosts, "cell").where("(home != from_home or block != from_block) and (low != part or high != part)")
                   .select("home", "block", "id").distinct(), "visits")
    groups = visits.groupBy("home", "block").agg(F.ceil(F.count("*") / BLOCK_NODES).alias("groups"))  # each meets all of the block
    guests = visits.join(groups, ["home", "block"]).select(
        "home", "block", F.pmod(F.xxhash64("id"), "groups").alias("group"), "id", F.lit(True).alias("guest"))
    at_home = placed.join(groups, ["home", "block"]).select(
        "home", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"), "id", F.lit(False).alias("guest"))
    second = saved(guests.unionByName(at_home).join(sets, "id")
                   .groupBy("home", "block", "group").applyInArrow(_link_block(percent, True), "a long, b long"), "visit-links")
    edges = part.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(second)
    final = components(edges.unionByName(others.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    return (docs.select("id", "n").join(final, "id", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``df`` with one row of each group of near duplicates, the one with the smallest key; all columns stay.

    Keys may be null or repeated: a filled key goes before a null one, and one of several rows with it stays.
    """
    rows = with_row_keys(df)
    linked = saved(near_duplicates(rows, ROW, text, words, percent).where(F.col("component_id") != F.col(ROW)).select(ROW, "component_id"), "near-copies")
    members = linked.unionByName(linked.select(F.col("component_id").alias(ROW), "component_id").distinct())
    named = rows.select(ROW, F.col(key).alias("id")).join(small_side(members, BROADCAST_IDS), ROW)
    keep = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", ROW)).alias("keep"))
    extra = saved(members.select(ROW).join(keep.select(F.col(f"keep.{ROW}").alias(ROW)), ROW, "left_anti"), "near-copies-to-drop")
    return rows.join(small_side(extra, BROADCAST_IDS), ROW, "left_anti").select(df.columns)
