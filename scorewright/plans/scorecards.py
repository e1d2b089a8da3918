"""Scorecard, binning and association reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright import presets as P
from scorewright.functions.bins import bin_bounds, bin_of, equal_frequency_edges, explicit_edges
from scorewright.functions.expr import col, nan_to_null, plain_number_text
from scorewright.functions.quantiles import exact_quantiles
from scorewright.operators import scorecard as R
from scorewright.operators.cohorts import default_flag, default_histogram, first_default_month
from scorewright.plans.cleaning import cleaned, model_rows
from scorewright.plans.common import engineered

IV_NUMERIC = ["Age_Tit", "Mrev_Tit", "Mrev_Cj", "Ressource", "Charge", "Ratio_Ress_RAV", "Ancien_Banc_Tit",
              "Ancien_Prof_Tit", "Ancien_Habit", "ZCOM_SR_CL_MIMPOTS", "Nb_Enf", "DMA"]
IV_TEXT = ["MCLFCHAB1", "MCLFCSITFAM", "CSP_Tit", "CSP_Cj", "MDPRCTYPEPROD"]
ASSOCIATION_PAIRS = [("MCLFCHAB1", "MCLFCSITFAM"), ("CSP_Tit", "MCLFCHAB1"), ("CSP_Tit", "MCLFCSITFAM"),
                     ("Decision_Finale", "MCLFCHAB1")]


def marginal_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard table of housing (text) and holder age (numeric) over the
    modelling window, with a TOTAL row per variable."""
    return R.marginal_analysis(model_rows(spark, data_dir), ["MCLFCHAB1", "Age_Tit"], "BP")


def information_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """IV and Gini of candidate features (deciles or levels), ranked."""
    return R.information_value_ranking(model_rows(spark, data_dir), IV_NUMERIC, IV_TEXT, "BP", q=10)


def _binned_rows(df: DataFrame, column: str, edges: list[float]) -> DataFrame:
    v = nan_to_null(col(column).cast("double"))
    b = bin_of(v, edges)
    lo, hi = bin_bounds(b, edges)
    return df.select(*P.KEY, v.alias(column), b.alias("bin_id"), lo.alias("lo"), hi.alias("hi"))


def quantile_bins(spark: SparkSession, data_dir: str, column: str = "Ressource", q: int = 5) -> DataFrame:
    """Equal-frequency, right-closed bins of resources over every application."""
    df = engineered(spark, data_dir)
    qs = exact_quantiles(df, [column], [i / q for i in range(q + 1)])[column]
    return _binned_rows(df, column, equal_frequency_edges(qs))


def explicit_bins(spark: SparkSession, data_dir: str, column: str = "Age_Tit",
                  cuts: tuple[float, ...] = (25, 35, 45, 55, 65)) -> DataFrame:
    """Bins of holder age at fixed cuts, widened to the column's range."""
    df = engineered(spark, data_dir)
    lo, hi = df.agg(F.min(nan_to_null(col(column))), F.max(nan_to_null(col(column)))).first()
    return _binned_rows(df, column, explicit_edges(cuts, lo, hi))


def risk_by_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume share and risk rate per quantile bin (resources in 5, age in 7)
    or per occupation level, with the overall bad rate of each variable."""
    df = cleaned(spark, data_dir)
    cuts = {"Ressource": 5, "Age_Tit": 7}
    probs = sorted({i / q for q in cuts.values() for i in range(q + 1)})
    qs = exact_quantiles(df, list(cuts), probs)
    edges = {c: equal_frequency_edges([qs[c][probs.index(i / q)] for i in range(q + 1)]) for c, q in cuts.items()}
    bad = (1 - col("BP")).cast("double")
    parts = []
    for c, e in edges.items():
        b = bin_of(nan_to_null(col(c)), e)
        counts = df.where(b.isNotNull()).groupBy(b.alias("bin_id")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(bad).alias("bad"))
        bins = spark.createDataFrame([(i, e[i], e[i + 1]) for i in range(len(e) - 1)],
                                     "bin_id int, lo double, hi double")
        full = bins.join(counts, "bin_id", "left").fillna(0, ["n", "bad"])
        label = F.concat(F.lit("("), plain_number_text("lo"), F.lit(", "), plain_number_text("hi"), F.lit("]"))
        parts.append(full.select(F.lit(c).alias("variable"), "bin_id", label.alias("label"), "lo", "hi", "n", "bad"))
    lv = df.where(col("CSP_Tit").isNotNull()).groupBy(col("CSP_Tit").alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(bad).alias("bad"))
    lv = lv.select(F.lit("CSP_Tit").alias("variable"),
                   (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("bin_id"), "label",
                   F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"), "n", "bad")
    out = parts[0]
    for p in parts[1:] + [lv]:
        out = out.unionByName(p)
    by_var = Window.partitionBy("variable")
    tot = F.sum("n").over(by_var)
    return out.select(
        "variable", "bin_id", "label", "lo", "hi", F.col("n").cast("bigint"),
        (F.col("n") / tot).alias("volume_share"),
        F.bround(F.try_divide(F.col("bad"), F.col("n")), 3).alias("risk_rate"),
        (F.sum("bad").over(by_var) / tot).alias("overall_rate"))


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected Cramér's V between pairs of categorical columns."""
    return R.cramers_v(cleaned(spark, data_dir), ASSOCIATION_PAIRS)


def criterion_comparison(spark: SparkSession, data_dir: str, hmax: int = 24, rmax: int = 6) -> DataFrame:
    """Compare the reference criterion (litigation or stage 3 within 12 months)
    with every other litigation-or-stage criterion and horizon.

    Rows are reduced to a histogram of (base flag, first-default month, months
    observed) per criterion; the horizon grid is generated from it."""
    df = engineered(spark, data_dir)
    base_c, base_h = f"CTX_R{P.LABEL_STAGE}", P.LABEL_HORIZON
    obs = F.coalesce(col(P.MONTHS_OBSERVED), F.lit(0))
    base = default_flag(first_default_month(base_c), obs, F.lit(base_h))
    names = [f"CTX_R{j}" for j in range(1, rmax + 1)]
    hist = default_histogram(df.withColumn("_base", base), None, names, P.MONTHS_OBSERVED, by=["_base"])
    grid = hist.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(hmax))))
    h = F.col("horizon")
    flag = default_flag(F.col("m"), F.col("obs"), h)
    both = flag.isNotNull() & F.col("_base").isNotNull()

    def cnt(cond):
        return F.sum(F.when(both & cond, F.col("cnt")).otherwise(0))

    cells = grid.groupBy("criterion", "horizon").agg(
        cnt(F.lit(True)).alias("n"),
        cnt(flag == 1.0).alias("n_var_1"),
        cnt((flag == 1.0) & (F.col("_base") == 1.0)).alias("n11"),
        cnt((flag == 1.0) & (F.col("_base") == 0.0)).alias("n10"),
        cnt((flag == 0.0) & (F.col("_base") == 1.0)).alias("n01"),
        cnt((flag == 0.0) & (F.col("_base") == 0.0)).alias("n00"),
        # Every row sits in each (criterion, horizon) group once, so these are
        # totals over all rows, not pairwise.
        F.sum(F.when(F.col("_base").isNotNull(), F.col("cnt")).otherwise(0)).cast("bigint").alias("n_base_total"),
        F.sum(F.when(F.col("_base") == 1.0, F.col("cnt")).otherwise(0)).cast("bigint").alias("n_base_1"),
    ).where(~((F.col("criterion") == base_c) & (F.col("horizon") == base_h)))
    out = cells
    ov = F.col("n11")
    res = out.select(
        "criterion", F.col("horizon").cast("int"), F.col("n").cast("bigint"), "n_base_total", "n_base_1",
        F.col("n_var_1").cast("bigint"),
        F.try_divide(F.col("n_var_1"), F.col("n")).alias("rate_var"),
        F.try_divide(F.col("n_base_1"), F.col("n_base_total")).alias("rate_base"),
        ov.cast("bigint").alias("overlap"),
        F.try_divide(ov, F.col("n_base_1")).alias("p_var_given_base"),
        F.try_divide(ov, F.col("n_var_1")).alias("p_base_given_var"),
        F.try_divide(ov, F.col("n_var_1") + F.col("n_base_1") - ov).alias("jaccard"),
        R.cramers_v_2x2(F.col("n11"), F.col("n10"), F.col("n01"), F.col("n00")).alias("cramers_v"))
    return res.orderBy(F.col("cramers_v").desc_nulls_last(), F.col("jaccard").desc_nulls_last(),
                       F.col("p_base_given_var").desc_nulls_last())
