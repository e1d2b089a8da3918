"""Right-closed bins from quantile or explicit edges.

With sorted distinct edges e0 < e1 < ... < em, bin b (0-based) holds values
in (e_b, e_b+1] and bin 0 also holds e0, so the bin of x is the number of
inner edges e1 ... e_m-1 strictly below x. Edges are small (a few numbers per
column), so they travel as literals or as an array column of a small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorewright.functions.expr import col


def merge_edges(values: Sequence[float | None]) -> list[float]:
    """Sorted distinct edges, nulls dropped."""
    return sorted({float(v) for v in values if v is not None})


def equal_frequency_edges(quantiles: Sequence[float | None]) -> list[float]:
    """Edges of equal-frequency bins: the quantiles at 0, 1/q, ..., 1, merged."""
    return merge_edges(quantiles)


def explicit_edges(cuts: Sequence[float], lo: float | None, hi: float | None) -> list[float]:
    """The sorted distinct union of the cuts with the column's min and max."""
    if lo is None or hi is None:
        return []
    return merge_edges([*cuts, lo, hi])


def bin_of(x: str | Column, edges: Sequence[float]) -> Column:
    """Bin id of x for literal edges; NULL when x is NULL or there are no edges."""
    x = col(x)
    if not edges:
        return F.lit(None).cast("int")
    inner = edges[1:-1]
    b = F.lit(0)
    for e in inner:
        b = b + F.when(x > F.lit(e), 1).otherwise(0)
    return F.when(x.isNotNull(), b.cast("int"))


def bin_of_array(x: str | Column, edges: str | Column) -> Column:
    """Bin id of x for an array column of sorted edges."""
    x, edges = col(x), col(edges)
    inner = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    return F.when(x.isNotNull() & (F.size(edges) > 0), F.size(F.filter(inner, lambda e: e < x)).cast("int"))


def bin_bounds(b: str | Column, edges: Sequence[float]) -> tuple[Column, Column]:
    """(lo, hi) edges of bin b for literal edges."""
    arr = F.array(*[F.lit(float(e)) for e in edges]) if edges else F.array().cast("array<double>")
    b = col(b)
    return F.try_element_at(arr, b + 1), F.try_element_at(arr, b + 2)
