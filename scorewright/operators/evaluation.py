"""Evaluation and stability of scores: exact and approximate AUC, ROC curves,
confusion matrices at cut-offs, and the population stability index.

None of these needs a global sort. Scores are first reduced to counts per
distinct score (partial aggregation), then ranked inside ranges of scores that
follow the data. The exact AUC therefore never puts all rows, or all distinct
scores of a model, into one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright import presets as P
from scorewright.functions.bins import bin_of_array
from scorewright.functions.expr import col, finite_or_null, nan_to_null
from scorewright.functions.quantiles import quantile_table
from scorewright.functions.ranks import totals_below

def _bucket(score: Column, buckets: int) -> Column:
    """A monotone bucket of a score: scores are clipped to [0, 1] for bucketing
    only, so any real score still lands in an order-preserving bucket."""
    return F.floor(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)) * buckets).cast("int")


def score_counts(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., score, pos, neg): positive (label 1) and negative counts per
    distinct score; rows with a null score or label are left out."""
    s, y = nan_to_null(col(score)), col(label)
    kept = df.where(s.isNotNull() & y.isNotNull())
    return kept.groupBy(*[col(b) for b in by], s.alias("score")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))


def ranked_counts(counts: DataFrame, by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Add, per distinct score, the positives and negatives strictly below it
    (``pos_below``, ``neg_below``) and the group totals (``pos_total``, ``neg_total``)."""
    return totals_below(counts, by, "score", ["pos", "neg"], partitions)


def auc_table(df: DataFrame, score: str, label: str, by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Exact AUC per group: the share of (positive, negative) pairs where the
    positive scores higher, ties counting one half; NULL with one class."""
    r = ranked_counts(score_counts(df, score, label, by), by, partitions)
    agg = r.groupBy(*by).agg(
        F.first("pos_total").alias("n_pos"), F.first("neg_total").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * F.col("neg_below") + 0.5 * F.col("pos") * F.col("neg")).alias("_w"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_w") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*by, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"), auc.alias("auc"),
                      (2 * auc - 1).alias("gini"))


def auc_of_groups(df: DataFrame, score: str, label: str, by: Sequence[str], edges: Sequence[float] = ()) -> DataFrame:
    """The ``auc`` of :func:`auc_table` per group, for hundreds of groups of many rows that differ in almost every score.

    Counts per distinct score would be as many as the rows. Here each Arrow batch sends its scores of a group as sorted
    arrays, so few rows are shuffled. ``edges`` cut the scores into ranges that are compared in tasks of their own;
    the result is exact for any edges, and edges that follow the scores keep the arrays of a task small."""
    by, cuts = list(by), np.array(sorted(edges), "f8")
    keys = df.select(*[col(b) for b in by])
    rows = df.select(*[col(b) for b in by], nan_to_null(col(score).cast("double")).alias("_s"), col(label).cast("int").alias("_y"))
    kept = rows.where("_s is not null and _y is not null")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keys.schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            s, y = b.column("_s").to_numpy(), b.column("_y").to_numpy()
            part = np.searchsorted(cuts, s, "right")
            code = part.astype("i8")
            for name in by:
                values = b.column(name).dictionary_encode(null_encoding="encode")
                code = code * len(values.dictionary) + values.indices.to_numpy()
            found, first = np.unique(code, return_index=True)
            arrays = []
            for side in (1, 0):
                own = np.flatnonzero(y == side)
                own = own[np.lexsort((s[own], code[own]))]
                starts = np.append(np.searchsorted(code[own], found), len(own)).astype("i4")
                arrays.append(pa.ListArray.from_arrays(pa.array(starts), pa.array(s[own])))
            yield pa.RecordBatch.from_arrays([*[b.column(n).take(pa.array(first)) for n in by], pa.array(part[first].astype("i4")), *arrays],
                                             [*by, "part", "pos", "neg"])

    def compare(group: pa.Table) -> pa.Table:
        pos, neg = (np.sort(group[side].combine_chunks().flatten().to_numpy()) for side in ("pos", "neg"))
        wins = (np.searchsorted(neg, pos, "left").sum() + np.searchsorted(neg, pos, "right").sum()) / 2
        return group.select([*by, "part"]).slice(0, 1).append_column("pos", pa.array([len(pos)])).append_column(
            "neg", pa.array([len(neg)])).append_column("wins", pa.array([float(wins)]))

    packed = kept.mapInArrow(pack, f"{kinds}, part int, pos array<double>, neg array<double>")
    parts = packed.groupBy(*by, "part").applyInArrow(compare, f"{kinds}, part int, pos bigint, neg bigint, wins double")
    lower = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    total = parts.withColumn("_below", F.coalesce(F.sum("neg").over(lower), F.lit(0))).groupBy(*by).agg(
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"), F.sum(F.col("wins") + F.col("pos").cast("double") * F.col("_below")).alias("_w"))
    return total.select(*by, F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_w") / (F.col("_p") * F.col("_n"))).alias("auc"))


def approx_auc_table(df: DataFrame, score: str, label: str, by: Sequence[str] = (), bins: int = 1 << 16) -> DataFrame:
    """AUC from a fixed histogram of scores in [0, 1]: pairs falling in the same
    bin count one half, so the error is at most half the share of such pairs.
    One aggregation of (group, bin) counts; no ranking of rows at all."""
    s, y = nan_to_null(col(score)), col(label)
    kept = df.where(s.isNotNull() & y.isNotNull())
    h = kept.groupBy(*[col(b) for b in by], _bucket(s, bins).alias("score")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    below = Window.partitionBy(*by).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    h = h.withColumns({"nb": F.coalesce(F.sum("neg").over(below), F.lit(0)),
                       "pos_total": F.sum("pos").over(whole), "neg_total": F.sum("neg").over(whole)})
    agg = h.groupBy(*by).agg(F.first("pos_total").alias("n_pos"), F.first("neg_total").alias("n_neg"),
                             F.sum(F.col("pos").cast("double") * F.col("nb") + 0.5 * F.col("pos") * F.col("neg")).alias("_w"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_w") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*by, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"), auc.alias("auc"),
                      (2 * auc - 1).alias("gini"))


def roc_curve(df: DataFrame, score: str, label: str, by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """One point per distinct score t: tp / fp = positives / negatives scoring
    at least t, and their rates; every point is kept."""
    r = ranked_counts(score_counts(df, score, label, by), by, partitions)
    tp = F.col("pos_total") - F.col("pos_below")
    fp = F.col("neg_total") - F.col("neg_below")
    return r.select(*by, F.col("score").alias("threshold"), tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
                    F.when(F.col("pos_total") > 0, tp / F.col("pos_total")).alias("tpr"),
                    F.when(F.col("neg_total") > 0, fp / F.col("neg_total")).alias("fpr"))


def threshold_report(df: DataFrame, score: str, label: str, cutoffs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Confusion matrix (positive = label 1, predicted when score >= cut-off)
    and decision quality at each cut-off, in one pass for all cut-offs."""
    s, y = nan_to_null(col(score)), col(label)
    kept = df.where(s.isNotNull() & y.isNotNull()).select(*[col(b) for b in by], s.alias("_s"), y.alias("_y"))
    grid = kept.withColumn("cutoff", F.explode(F.array(*[F.lit(float(c)) for c in cutoffs])))
    pred = F.col("_s") >= F.col("cutoff")
    c = grid.groupBy(*by, "cutoff").agg(
        F.count_if(~pred & (F.col("_y") == 0)).alias("tn"), F.count_if(pred & (F.col("_y") == 0)).alias("fp"),
        F.count_if(~pred & (F.col("_y") == 1)).alias("fn"), F.count_if(pred & (F.col("_y") == 1)).alias("tp"))
    tp, tn, fp, fn = (F.col(x).cast("double") for x in ("tp", "tn", "fp", "fn"))
    sens = F.try_divide(tp, tp + fn)
    spec = F.try_divide(tn, tn + fp)
    out = c.select(*by, "cutoff", "tn", "fp", "fn", "tp", sens.alias("sensitivity"), spec.alias("specificity"),
                   F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0)).alias("precision"),
                   F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0)).alias("recall"))
    auc_hard = (F.col("sensitivity") + F.col("specificity")) / 2
    return out.withColumns({"auc_hard": auc_hard, "gini_hard": 2 * auc_hard - 1})


def lowest_cutoff(df: DataFrame, score: str, bad: str, limit: float, by: Sequence[str] = ()) -> DataFrame:
    """The smallest score per group at which bad rows (``bad`` = 1) are at most ``limit`` of the approved ones.

    A cut-off approves the rows that score at least as much; candidates are the scores themselves. Returns ``n``,
    ``n_bad``, ``cutoff``, ``n_approved``, ``bad_rate`` and the refused shares of good and bad rows. If no candidate
    keeps the limit, nothing is approved and the cut-off is null."""
    r = ranked_counts(score_counts(df, score, bad, by), by)
    approved = F.col("pos_total") + F.col("neg_total") - F.col("pos_below") - F.col("neg_below")
    keeps = (F.col("pos_total") - F.col("pos_below")) / approved <= limit
    best = r.groupBy(*by).agg(F.max("pos_total").alias("n_bad"), F.max("neg_total").alias("_good"),
                              F.min(F.when(keeps, F.struct("score", "pos_below", "neg_below"))).alias("_at"))
    bad_refused, good_refused = F.coalesce("_at.pos_below", "n_bad"), F.coalesce("_at.neg_below", "_good")
    n = F.col("n_bad") + F.col("_good")
    n_approved = n - bad_refused - good_refused
    return best.select(*by, n.alias("n"), "n_bad", F.col("_at.score").alias("cutoff"), n_approved.alias("n_approved"),
                       F.try_divide(F.col("n_bad") - bad_refused, n_approved).alias("bad_rate"),
                       F.try_divide(good_refused, F.col("_good")).alias("good_refused"), F.try_divide(bad_refused, F.col("n_bad")).alias("bad_refused"))


# ---------------------------------------------------------------- population stability

def _psi_probs(n_bins: int) -> list[float]:
    return sorted({i / q for q in range(2, n_bins + 1) for i in range(q + 1)})


def psi_table(expected: DataFrame, actual: DataFrame, value: str, by: Sequence[str] = (),
              expected_by: Sequence[str] | None = None, n_bins: int = P.PSI_BINS, eps: float = P.PSI_EPS,
              clip: bool = True, finite_only: bool = False) -> DataFrame:
    """Population stability of ``actual`` against ``expected`` per group.

    ``expected`` is keyed by ``expected_by`` (default: ``by``), ``actual`` by
    ``by``; ``expected_by`` must be a prefix of ``by``. Rule: optionally clip
    both samples to [0, 1]; q = min(n_bins, max(2, distinct expected values));
    edges = exact expected quantiles at 0, 1/q, ..., 1, equal edges merged; the
    outer edges widen to cover both samples (bins are right-closed, the first
    holding its lower edge); shares are divided by the sample size, a zero
    share becomes eps; psi = sum of (e - a) x ln(e / a). One bin gives psi 0.
    Without ``by`` there is always one row; if a sample is empty, it has no bins
    and a null psi.
    """
    by = list(by)
    eby = list(by if expected_by is None else expected_by)
    if not by:
        every = F.lit(0).alias("_all")
        out = psi_table(expected.select("*", every), actual.select("*", every), value, ["_all"], None, n_bins, eps, clip, finite_only)
        # Always one row, also if a sample is empty.
        sizes = [df.agg(F.count(finite_or_null(value) if finite_only else nan_to_null(col(value).cast("double"))).alias(n)).select("*", every)
                 for df, n in ((expected, "n_expected"), (actual, "n_actual"))]
        return sizes[0].join(sizes[1], "_all").join(out.drop("n_expected", "n_actual"), "_all", "left").fillna(0, ["n_bins"]).drop("_all")
    if not eby:
        expected = expected.withColumn("_all", F.lit(0))
        actual = actual.withColumn("_all", F.lit(0))
        out = psi_table(expected, actual, value, ["_all", *by], ["_all"], n_bins, eps, clip, finite_only)
        return out.drop("_all")

    def prep(df, keys):
        v = finite_or_null(value) if finite_only else nan_to_null(col(value).cast("double"))
        if clip:
            v = F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0))
        return df.select(*[col(k) for k in keys], v.alias("_v")).where(F.col("_v").isNotNull())

    e, a = prep(expected, eby), prep(actual, by)
    reference = reference_bins(e, "_v", eby, n_bins)
    counts = (a.join(F.broadcast(reference.select(*eby, "edges")), eby)
              .groupBy(*by, bin_of_array("_v", "edges").alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    return stability_of_counts(reference, counts, by, eby, eps)


def reference_bins(df: DataFrame, value: str, by: Sequence[str], n_bins: int = P.PSI_BINS) -> DataFrame:
    """The bins that :func:`psi_table` compares samples in: per group ``n_expected``, the ``edges`` and the rows of
    ``df`` in each bin, ``expected``. A few numbers per group."""
    probs = _psi_probs(n_bins)
    qs = quantile_table(df, [value], probs, by=by)
    distinct = df.groupBy(*by).agg(F.count_distinct(value).alias("d"))
    edges = qs.join(distinct, list(by)).select(
        *by, "n", F.least(F.lit(n_bins), F.greatest(F.lit(2), F.col("d"))).alias("q"), F.col("q").alias("qs"))
    # Pick the quantiles at i / q out of the shared probability list.
    pos = F.create_map(*[x for i, p in enumerate(probs) for x in (F.lit(round(p, 12)), F.lit(i))])
    picked = F.transform(F.sequence(F.lit(0), F.col("q")),
                         lambda i: F.element_at(F.col("qs"), F.element_at(pos, F.round(i / F.col("q"), 12)) + 1))
    edges = edges.select(*by, F.col("n").alias("n_expected"), F.array_sort(F.array_distinct(picked)).alias("edges"))
    counts = (df.join(F.broadcast(edges.select(*by, "edges")), list(by))
              .groupBy(*by, bin_of_array(value, "edges").alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    return edges.join(_bins_in_a_row(counts, by, "expected"), list(by)).select(*by, "n_expected", "edges", "expected")


def _bins_in_a_row(counts: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Counts per bin as one map per group."""
    return counts.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias(name), F.sum("n").alias("_n"))


def stability_of_counts(reference: DataFrame, counts: DataFrame, by: Sequence[str], expected_by: Sequence[str],
                        eps: float = P.PSI_EPS) -> DataFrame:
    """The result of :func:`psi_table` from counts (``by``..., ``bin``, ``n``) of a sample in the bins of ``reference``."""
    both = _bins_in_a_row(counts, by, "actual").join(F.broadcast(reference), list(expected_by))
    n_bins = F.greatest(F.size("edges") - 1, F.lit(1))

    def share(bins: str, total: str, b: Column) -> Column:
        n = F.coalesce(F.try_element_at(F.col(bins), b), F.lit(0))
        return F.when(n == 0, F.lit(eps)).otherwise(n / F.col(total))

    def term(b: Column) -> Column:
        e, a = share("expected", "n_expected", b), share("actual", "_n", b)
        return (e - a) * F.log(e / a)

    psi = F.aggregate(F.transform(F.sequence(F.lit(0), n_bins - 1), term), F.lit(0.0), lambda total, t: total + t)
    return both.select(*by, F.col("n_expected").cast("bigint"), F.col("_n").cast("bigint").alias("n_actual"),
                       n_bins.cast("int").alias("n_bins"), F.when(n_bins <= 1, F.lit(0.0)).otherwise(psi).alias("psi"))
