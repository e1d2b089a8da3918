"""Scorecard statistics: risk per level, weight of evidence, information value,
partial and running Gini, Cramér's V.

The rows are read once: one ``groupBy(variable, level)`` over an unpivoted
view gives, per level, n = sum of weights, g = sum of y x w (good payers) and
b = sum of (1 - y) x w (bad payers). Everything else works on that small table
with windows partitioned by variable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.functions.bins import bin_of, equal_frequency_edges
from scorewright.functions.expr import col, level_text, nan_to_null
from scorewright.functions.quantiles import exact_quantiles

_FLOATING = (T.DoubleType, T.FloatType)
_NUMERIC = (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def _level_columns(df: DataFrame, variables: Sequence[str]) -> tuple[Column, list[str]]:
    """An array of (variable, level text, sort key) structs, one per variable."""
    numeric = []
    structs = []
    for v in variables:
        dt = df.schema[v].dataType
        is_num = isinstance(dt, _NUMERIC)
        fp = isinstance(dt, _FLOATING)
        raw = nan_to_null(col(v)) if fp else col(v)
        if is_num:
            numeric.append(v)
        structs.append(F.struct(
            F.lit(v).alias("variable"),
            level_text(raw, fp).alias("level"),
            (raw.cast("double") if is_num else F.lit(None).cast("double")).alias("num_key"),
        ))
    return F.array(*structs), numeric


def risk_cardinality(df: DataFrame, variables: Sequence[str], label: str, weight: str | None = None) -> DataFrame:
    """(variable, level, num_key, n, g, b) per non-null level. A null label
    counts in n only."""
    arr, _ = _level_columns(df, variables)
    w = col(weight).cast("double") if weight else F.lit(1.0)
    y = col(label).cast("double")
    long = df.select(F.inline(arr), w.alias("_w"), y.alias("_y")).where(F.col("level").isNotNull())
    return long.groupBy("variable", "level", "num_key").agg(
        F.sum("_w").alias("n"),
        F.coalesce(F.sum(F.col("_y") * F.col("_w")), F.lit(0.0)).alias("g"),
        F.coalesce(F.sum((1 - F.col("_y")) * F.col("_w")), F.lit(0.0)).alias("b"),
    )


def scorecard_from_counts(counts: DataFrame, ordered: Sequence[str]) -> DataFrame:
    """The marginal-analysis table from per-level counts, with a TOTAL row per
    variable. ``ordered`` variables (numeric or binned) get cumulative shares
    and Gini; others leave them null."""
    ordered = list(ordered)
    by_var = Window.partitionBy("variable")
    order = Window.partitionBy("variable").orderBy(F.col("num_key").asc_nulls_last(), F.col("level"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = counts.select(
        "variable", "level", "num_key", "n", "g", "b",
        F.sum("n").over(by_var).alias("n_tot"), F.sum("g").over(by_var).alias("g_tot"),
        F.sum("b").over(by_var).alias("b_tot"),
        F.row_number().over(order).alias("level_order"),
    )
    is_ord = F.col("variable").isin(ordered) if ordered else F.lit(False)
    t = t.withColumns({
        "FREQ_BAD_PAYER": F.try_divide("b", "b_tot"),
        "FREQ_GOOD_PAYER": F.try_divide("g", "g_tot"),
        "FREQ_TOTAL_APPLICANTS": F.try_divide("n", "n_tot"),
        "RISK_RATE": F.try_divide("b", F.col("g") + F.col("b")),
        "ODDS": F.when(F.col("b") == 0, F.when(F.col("g") > 0, F.lit(float("inf"))))
        .otherwise(F.try_divide("g", "b")),
        "WOE": F.log(((F.col("g") + 0.5) / (F.col("g_tot") + 0.5)) / ((F.col("b") + 0.5) / (F.col("b_tot") + 0.5))),
    })
    t = t.withColumn("IV", (F.col("FREQ_GOOD_PAYER") - F.col("FREQ_BAD_PAYER")) * F.col("WOE"))
    t = t.withColumns({
        "FREQ_CUM_BAD_PAYER": F.when(is_ord, F.sum("FREQ_BAD_PAYER").over(running)),
        "FREQ_CUM_GOOD_PAYER": F.when(is_ord, F.sum("FREQ_GOOD_PAYER").over(running)),
    })
    prev_b = F.lag("FREQ_CUM_BAD_PAYER", 1, 0.0).over(order)
    prev_g = F.lag("FREQ_CUM_GOOD_PAYER", 1, 0.0).over(order)
    raw_pg = (F.col("FREQ_CUM_BAD_PAYER") + prev_b - F.col("FREQ_CUM_GOOD_PAYER") - prev_g) * F.col("FREQ_BAD_PAYER")
    t = t.withColumn("_pg", F.when(is_ord, raw_pg))
    sign = F.when(F.sum("_pg").over(by_var) < 0, -1.0).otherwise(1.0)
    t = t.withColumn("P_GINI", F.col("_pg") * sign)
    t = t.withColumn("GINI", F.when(is_ord, F.sum("P_GINI").over(running)))
    cols = ["FREQ_BAD_PAYER", "FREQ_GOOD_PAYER", "FREQ_TOTAL_APPLICANTS", "RISK_RATE", "ODDS", "WOE", "IV",
            "FREQ_CUM_BAD_PAYER", "FREQ_CUM_GOOD_PAYER", "P_GINI", "GINI"]
    levels = t.select(
        "variable", "level", F.col("level_order").cast("int"),
        F.col("n").cast("double").alias("NB_APPLICANTS"), F.col("g").cast("double").alias("NB_GOOD_PAYER"),
        F.col("b").cast("double").alias("NB_BAD_PAYER"), *cols)
    total = t.groupBy("variable").agg(
        F.sum("n").alias("NB_APPLICANTS"), F.sum("g").alias("NB_GOOD_PAYER"), F.sum("b").alias("NB_BAD_PAYER"),
        F.sum("FREQ_BAD_PAYER").alias("FREQ_BAD_PAYER"), F.sum("FREQ_GOOD_PAYER").alias("FREQ_GOOD_PAYER"),
        F.sum("FREQ_TOTAL_APPLICANTS").alias("FREQ_TOTAL_APPLICANTS"),
        F.sum("IV").alias("IV"), F.sum("P_GINI").alias("P_GINI"))
    is_ord_t = F.col("variable").isin(ordered) if ordered else F.lit(False)
    null_d = F.lit(None).cast("double")
    total = total.select(
        "variable", F.lit("TOTAL").alias("level"), F.lit(None).cast("int").alias("level_order"),
        F.col("NB_APPLICANTS").cast("double"), F.col("NB_GOOD_PAYER").cast("double"),
        F.col("NB_BAD_PAYER").cast("double"), "FREQ_BAD_PAYER", "FREQ_GOOD_PAYER", "FREQ_TOTAL_APPLICANTS",
        F.try_divide(F.col("NB_BAD_PAYER"), F.col("NB_APPLICANTS")).alias("RISK_RATE"),
        null_d.alias("ODDS"), null_d.alias("WOE"), "IV",
        F.when(is_ord_t, F.lit(1.0)).alias("FREQ_CUM_BAD_PAYER"),
        F.when(is_ord_t, F.lit(1.0)).alias("FREQ_CUM_GOOD_PAYER"),
        F.when(is_ord_t, F.col("P_GINI")).alias("P_GINI"), null_d.alias("GINI"))
    return levels.unionByName(total)


def marginal_analysis(df: DataFrame, variables: Sequence[str], label: str, weight: str | None = None) -> DataFrame:
    """Scorecard table per level of each variable, plus a TOTAL row.

    Numeric variables are ordered by value and get cumulative shares, partial
    Gini and running Gini; text variables are ordered by code point."""
    _, numeric = _level_columns(df, variables)
    return scorecard_from_counts(risk_cardinality(df, variables, label, weight), numeric)


def quantile_binned(df: DataFrame, variables: Sequence[str], q: int) -> tuple[DataFrame, dict[str, list[float]]]:
    """Replace each numeric variable by its equal-frequency bin id (right-closed
    bins, merged edges); returns the frame and the edges per variable."""
    probs = [i / q for i in range(q + 1)]
    qs = exact_quantiles(df, variables, probs)
    edges = {v: equal_frequency_edges(qs[v]) for v in variables}
    binned = df.withColumns({v: bin_of(nan_to_null(col(v).cast("double")), edges[v]) for v in variables})
    return binned, edges


def information_value_ranking(df: DataFrame, numeric: Sequence[str], text: Sequence[str], label: str,
                              q: int = 10, weight: str | None = None) -> DataFrame:
    """Information value and Gini of each candidate from quantile bins (numeric)
    or levels (text), ranked by IV. A candidate without values has no levels and a null IV."""
    binned, _ = quantile_binned(df, numeric, q)
    counts = risk_cardinality(binned, list(numeric) + list(text), label, weight)
    table = scorecard_from_counts(counts, numeric)
    levels = table.where(F.col("level") != "TOTAL").groupBy("variable").agg(
        F.count(F.lit(1)).cast("int").alias("n_levels"))
    totals = table.where(F.col("level") == "TOTAL").select("variable", F.col("IV").alias("iv"), F.col("P_GINI").alias("gini"))
    names = df.sparkSession.createDataFrame([(v,) for v in [*numeric, *text]], "variable string")  # some may have no value at all
    out = names.join(levels, "variable", "left").join(totals, "variable", "left").fillna(0, ["n_levels"]).withColumn(
        "kind", F.when(F.col("variable").isin(list(numeric)), "numeric").otherwise("text"))
    rank = F.row_number().over(Window.orderBy(F.col("iv").desc_nulls_last(), F.col("variable")))
    return out.select("variable", "kind", "n_levels", "iv", "gini", rank.cast("int").alias("rank"))


# ---------------------------------------------------------------- association

def _v_from_chi2(chi2: Column, n: Column, r: Column, k: Column) -> Column:
    n1 = n - 1
    phi2 = F.greatest(F.lit(0.0), chi2 / n - (r - 1) * (k - 1) / n1)
    rt = r - (r - 1) * (r - 1) / n1
    kt = k - (k - 1) * (k - 1) / n1
    m = F.least(rt - 1, kt - 1)
    return F.when((n >= 2) & (m > 0), F.sqrt(phi2 / m))


def cramers_v(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Bias-corrected Cramér's V per pair of categorical columns; null is a
    level of its own. 2 x 2 tables get the Yates continuity correction.

    Empty cells enter chi2 through the identity sum (O - E)^2 / E = sum over
    non-empty cells of O^2 / E - n, so no cell grid is ever materialised; 2 x 2
    tables, whose correction needs every cell, are completed from their four
    margins."""
    structs = [F.struct(F.lit(i).alias("pair"), col(a).cast("string").alias("a"), col(b).cast("string").alias("b"))
               for i, (a, b) in enumerate(pairs)]
    long = df.select(F.inline(F.array(*structs)))
    cells = long.groupBy("pair", "a", "b").agg(F.count(F.lit(1)).cast("double").alias("o"))
    rows = cells.groupBy("pair", "a").agg(F.sum("o").alias("ra"))
    cols_ = cells.groupBy("pair", "b").agg(F.sum("o").alias("cb"))
    c = (cells.alias("c")
         .join(rows.alias("r"), (F.col("c.pair") == F.col("r.pair")) & F.col("c.a").eqNullSafe(F.col("r.a")))
         .join(cols_.alias("k"), (F.col("c.pair") == F.col("k.pair")) & F.col("c.b").eqNullSafe(F.col("k.b")))
         .select(F.col("c.pair").alias("pair"), F.col("c.a").alias("a"), F.col("c.b").alias("b"), "o", "ra", "cb"))
    per_pair = c.groupBy("pair").agg(
        F.sum("o").alias("n"),
        F.count_distinct(F.struct("a")).alias("r"),
        F.count_distinct(F.struct("b")).alias("k"),
        F.collect_list(F.struct("a", "b", "o", "ra", "cb")).alias("_cells"),
    )
    # chi2 without correction: sum of O^2 / E over non-empty cells, minus n.
    plain = F.aggregate(F.col("_cells"), F.lit(0.0),
                        lambda acc, x: acc + x["o"] * x["o"] * F.col("n") / (x["ra"] * x["cb"])) - F.col("n")
    # Yates for 2 x 2: complete the four cells from the two row and two column totals.
    ras = F.array_distinct(F.transform("_cells", lambda x: F.struct(x["a"].alias("l"), x["ra"].alias("t"))))
    cbs = F.array_distinct(F.transform("_cells", lambda x: F.struct(x["b"].alias("l"), x["cb"].alias("t"))))

    def cell_term(ri, ci):
        e = ri["t"] * ci["t"] / F.col("n")
        obs = F.aggregate(F.col("_cells"), F.lit(0.0), lambda acc, x: acc + F.when(
            x["a"].eqNullSafe(ri["l"]) & x["b"].eqNullSafe(ci["l"]), x["o"]).otherwise(0.0))
        d = F.abs(obs - e)
        return (d - F.least(F.lit(0.5), d)) * (d - F.least(F.lit(0.5), d)) / e

    yates = F.aggregate(ras, F.lit(0.0), lambda acc, ri: acc + F.aggregate(
        cbs, F.lit(0.0), lambda acc2, ci: acc2 + cell_term(ri, ci)))
    is22 = (F.col("r") == 2) & (F.col("k") == 2)
    out = per_pair.withColumn("chi2", F.when(is22, yates).otherwise(plain))
    names = long.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                                              "pair int, var1 string, var2 string")
    out = names.join(out, "pair")
    return out.select("var1", "var2", F.col("n").cast("bigint"), F.col("r").cast("int"), F.col("k").cast("int"),
                      "chi2", _v_from_chi2(F.col("chi2"), F.col("n").cast("double"), F.col("r").cast("double"),
                                           F.col("k").cast("double")).alias("v"))


def cramers_v_2x2(n11: Column, n10: Column, n01: Column, n00: Column) -> Column:
    """Cramér's V of a 2 x 2 table given as four cell counts (rows: first flag
    1 / 0; columns: second flag 1 / 0); levels absent from both margins shrink
    the table to r x k, as in :func:`cramers_v`."""
    n = (n11 + n10 + n01 + n00).cast("double")
    r1, r0 = (n11 + n10).cast("double"), (n01 + n00).cast("double")
    c1, c0 = (n11 + n01).cast("double"), (n10 + n00).cast("double")
    r = (F.when(r1 > 0, 1).otherwise(0) + F.when(r0 > 0, 1).otherwise(0)).cast("double")
    k = (F.when(c1 > 0, 1).otherwise(0) + F.when(c0 > 0, 1).otherwise(0)).cast("double")

    def term(o, ra, cb):
        e = ra * cb / n
        d = F.abs(o.cast("double") - e)
        return F.when(e > 0, (d - F.least(F.lit(0.5), d)) * (d - F.least(F.lit(0.5), d)) / e).otherwise(0.0)

    chi2 = term(n11, r1, c1) + term(n10, r1, c0) + term(n01, r0, c1) + term(n00, r0, c0)
    return F.when((r == 2) & (k == 2), _v_from_chi2(chi2, n, r, k))
