"""Reference SQL (DuckDB dialect) stating what some jobs return, over views
named after the tables. Tests compare the Spark jobs with these."""

STATUS_FLAGS_CTE = """
WITH base AS (
  SELECT *,
    CAST(try_strptime(substr(CAST(TDPRDCREAT AS VARCHAR), 1, 6), '%Y%m') AS DATE) AS Gen_Demande,
    CASE WHEN ACTIVITE_DATE_min = 99999999 THEN NULL
         ELSE CAST(try_strptime(substr(CAST(ACTIVITE_DATE_min AS VARCHAR), 1, 6), '%Y%m') AS DATE) END AS Gen_Active,
    CASE WHEN TDPRCPOSA IN ('SAN', 'ENC', 'FIN', 'RET', 'SOL', 'INS') THEN 'ACP'
         WHEN TDPRCPOSA IN ('ANN', 'SS', 'PRA') THEN 'SS'
         WHEN TDPRCPOSA IN ('REF', 'RAG') THEN 'REF' END AS Decision_Finale,
    CASE WHEN ZCOM_SE_NSOC IN (236, 240) THEN 'A' WHEN ZCOM_SE_NSOC IN (133, 134, 237, 238, 239) THEN 'B' END
      AS entity
  FROM applications
), flags AS (
  SELECT *,
    CAST(12 * (year(Gen_Active) - year(Gen_Demande)) + month(Gen_Active) - month(Gen_Demande) AS INTEGER)
      AS Horizon_Activ,
    CASE WHEN Decision_Finale = 'ACP' THEN 1 ELSE 0 END AS Flag_Finance,
    CASE WHEN MOUCH_ATENA_FRAUDCODE IN ('CG1', 'CG2') THEN 1 ELSE 0 END AS Fraudeur,
    CASE WHEN ACTIVITE_DATE_min = 99999999 THEN 0 ELSE 1 END AS Flag_Actif
  FROM base
)
"""

EXCLUSION_WATERFALL = STATUS_FLAGS_CTE + """
, c AS (
  SELECT count(*) AS n0,
    count(*) FILTER (WHERE Flag_Finance = 1) AS n1,
    count(*) FILTER (WHERE Flag_Finance = 1 AND Fraudeur IS DISTINCT FROM 1) AS n2,
    count(*) FILTER (WHERE Flag_Finance = 1 AND Fraudeur IS DISTINCT FROM 1 AND Flag_Actif IS DISTINCT FROM 0) AS n3,
    count(*) FILTER (WHERE Flag_Finance = 1 AND Fraudeur IS DISTINCT FROM 1 AND Flag_Actif IS DISTINCT FROM 0
                     AND Horizon_Activ <= 4) AS n4
  FROM flags
)
SELECT 1 AS rule_order, 'flag_finance' AS rule, n0 AS rows_before, n1 AS rows_after, n0 - n1 AS removed FROM c
UNION ALL SELECT 2, 'fraud', n1, n2, n1 - n2 FROM c
UNION ALL SELECT 3, 'active', n2, n3, n2 - n3 FROM c
UNION ALL SELECT 4, 'horizon', n3, n4, n3 - n4 FROM c
"""

VALUE_COUNTS = STATUS_FLAGS_CTE + """
SELECT ZCOM_SE_NSOC, Decision_Finale, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM flags WHERE ZCOM_SE_NSOC IS NOT NULL AND Decision_Finale IS NOT NULL
GROUP BY ZCOM_SE_NSOC, Decision_Finale
"""

DECISION_MIX = STATUS_FLAGS_CTE + """
, m AS (
  SELECT Gen_Demande AS month,
    count(*) FILTER (WHERE Decision_Finale = 'ACP') AS n_acp,
    count(*) FILTER (WHERE Decision_Finale = 'SS') AS n_ss,
    count(*) FILTER (WHERE Decision_Finale = 'REF') AS n_ref
  FROM flags WHERE Gen_Demande IS NOT NULL AND Decision_Finale IS NOT NULL AND entity IS NOT NULL
  GROUP BY Gen_Demande
)
SELECT month, n_acp + n_ss + n_ref AS n, n_acp, n_ss, n_ref,
  n_acp / (n_acp + n_ss + n_ref) AS share_acp, n_ss / (n_acp + n_ss + n_ref) AS share_ss,
  n_ref / (n_acp + n_ss + n_ref) AS share_ref
FROM m
"""

COHORT_VOLUMES = STATUS_FLAGS_CTE + """
, long AS (
  SELECT 'application' AS kind, Gen_Demande AS month, entity FROM flags WHERE Gen_Demande IS NOT NULL
  UNION ALL
  SELECT 'activation', Gen_Active, entity FROM flags WHERE Gen_Active IS NOT NULL
)
SELECT kind, month, entity, count(*) AS n FROM long WHERE entity IS NOT NULL GROUP BY kind, month, entity
UNION ALL
SELECT kind, month, 'ALL', count(*) FROM long GROUP BY kind, month
"""

ORACLES = {
    "exclusion_waterfall": EXCLUSION_WATERFALL,
    "value_counts": VALUE_COUNTS,
}


def missing_report_sql(columns: list[tuple[str, bool]]) -> str:
    """Missing counts of every (column, is_floating) pair; NaN counts as
    missing in floating columns."""
    parts = []
    for name, fp in columns:
        cond = f'"{name}" IS NULL' + (f' OR isnan("{name}")' if fp else "")
        parts.append(f"SELECT '{name}' AS column, count(*) FILTER (WHERE {cond}) AS n_null, count(*) AS n FROM applications")
    body = "\nUNION ALL\n".join(parts)
    return (f"WITH m AS ({body})\n"
            'SELECT "column", n_null, round_even(100.0 * n_null / n, 2) AS pct_null, n_null = 0 AS complete FROM m')


def describe_sql(columns: list[tuple[str, str]]) -> str:
    """Summary statistics of every (numeric column, dtype) pair; NaN is null.
    Mean and deviation are computed on values shifted by the column minimum
    in the column's own type, which keeps 16-digit integer keys exact."""
    parts = []
    for name, dtype in columns:
        raw = f'CASE WHEN isnan("{name}") THEN NULL ELSE "{name}" END' if dtype == "double" else f'"{name}"'
        parts.append(
            f"SELECT '{name}' AS column, '{dtype}' AS dtype, count(x) AS n, "
            f"any_value(s) + avg(CAST(x - s AS DOUBLE)) AS mean, stddev_samp(CAST(x - s AS DOUBLE)) AS std, "
            f"CAST(min(x) AS DOUBLE) AS min, quantile_cont(CAST(x AS DOUBLE), 0.25) AS q25, "
            f"quantile_cont(CAST(x AS DOUBLE), 0.5) AS median, quantile_cont(CAST(x AS DOUBLE), 0.75) AS q75, "
            f"CAST(max(x) AS DOUBLE) AS max "
            f"FROM (SELECT {raw} AS x, min({raw}) OVER () AS s FROM applications) WHERE x IS NOT NULL")
    return "\nUNION ALL\n".join(parts)


def _application_columns() -> list[tuple[str, str]]:
    from scorewright.sources.tables import APPLICATIONS
    names = {"LongType": "bigint", "IntegerType": "int", "DoubleType": "double", "StringType": "string"}
    return [(f.name, names[type(f.dataType).__name__]) for f in APPLICATIONS.fields]


MISSING_REPORT = missing_report_sql([(n, t == "double") for n, t in _application_columns()])
DESCRIBE = describe_sql([(n, t) for n, t in _application_columns() if t in ("bigint", "int", "double")])

ORACLES["missing_report"] = MISSING_REPORT
ORACLES["describe"] = DESCRIBE

REFUSAL_RATE = STATUS_FLAGS_CTE + """
SELECT Gen_Demande AS month, entity,
  count(*) FILTER (WHERE Decision_Finale = 'ACP') AS n_acp,
  count(*) FILTER (WHERE Decision_Finale = 'SS') AS n_ss,
  count(*) FILTER (WHERE Decision_Finale = 'REF') AS n_ref,
  count(*) FILTER (WHERE Decision_Finale = 'REF') / count(*) AS refusal_rate
FROM flags WHERE Gen_Demande IS NOT NULL AND Decision_Finale IS NOT NULL AND entity IS NOT NULL
GROUP BY Gen_Demande, entity
"""

ELIGIBLE_CTE = STATUS_FLAGS_CTE + """
, eligible AS (
  SELECT *, coalesce(HMIN_R3_min <= 12 OR HMIN_CTX_min <= 12, false) AS bad
  FROM flags
  WHERE Flag_Finance = 1 AND Fraudeur IS DISTINCT FROM 1 AND Flag_Actif IS DISTINCT FROM 0 AND Horizon_Activ <= 4
)
"""

COHORT_BAD_RATE = ELIGIBLE_CTE + """
, per AS (
  SELECT Gen_Demande AS cohort, count(*) AS n, count(*) FILTER (WHERE bad) AS n_bad
  FROM eligible WHERE Gen_Demande IS NOT NULL GROUP BY Gen_Demande
), tot AS (
  SELECT NULL::DATE AS cohort, sum(n) AS n, sum(n_bad) AS n_bad FROM per
), allrows AS (SELECT * FROM per UNION ALL SELECT * FROM tot)
SELECT cohort, n, n_bad, n_bad / n AS rate,
  (SELECT n_bad / n FROM tot) AS overall_rate,
  (SELECT min(cohort) FROM per) AS span_start, (SELECT max(cohort) FROM per) AS span_end
FROM allrows
"""

PERIOD_SUMMARY = ELIGIBLE_CTE + """
, periods(period, lo, hi) AS (VALUES ('DF1', DATE '2014-05-01', DATE '2015-12-01'),
                                    ('DF2', DATE '2014-05-01', DATE '2015-04-01'),
                                    ('DF3', DATE '2015-01-01', DATE '2015-12-01'))
SELECT p.period, min(e.Gen_Demande) AS span_start, max(e.Gen_Demande) AS span_end, count(e.Gen_Demande) AS n,
  count(*) FILTER (WHERE e.bad) AS n_bad,
  CASE WHEN count(e.Gen_Demande) = 0 THEN NULL ELSE count(*) FILTER (WHERE e.bad) / count(e.Gen_Demande) END AS rate
FROM periods p LEFT JOIN eligible e ON e.Gen_Demande BETWEEN p.lo AND p.hi
GROUP BY p.period
"""

ACTIVATION_BY_GENERATION = STATUS_FLAGS_CTE + """
, c AS (SELECT Gen_Demande AS cohort, Horizon_Activ AS h FROM flags WHERE Gen_Demande IS NOT NULL),
kept AS (SELECT cohort FROM c GROUP BY cohort HAVING count(h) > 0),
grid AS (SELECT unnest([0, 3, 6, 9, 12, 15, 18]) AS H)
SELECT c.cohort, g.H, count(*) AS size, count(*) FILTER (WHERE c.h <= g.H) AS activated,
  count(*) FILTER (WHERE c.h <= g.H) / count(*) AS rate
FROM c JOIN kept USING (cohort), grid g
GROUP BY c.cohort, g.H
"""

VINTAGE_RISK_TABLE = STATUS_FLAGS_CTE + """
, crit AS (
  SELECT Gen_Demande AS cohort, coalesce(NB_MOIS_OBS, 0) AS obs,
    unnest(['R1', 'R2', 'R3', 'R4', 'R5', 'R6', 'CTX', 'CTX_R1', 'CTX_R2', 'CTX_R3', 'CTX_R4', 'CTX_R5', 'CTX_R6'])
      AS criterion,
    unnest([HMIN_R1_min, HMIN_R2_min, HMIN_R3_min, HMIN_R4_min, HMIN_R5_min, HMIN_R6_min, HMIN_CTX_min,
            least(HMIN_R1_min, HMIN_CTX_min), least(HMIN_R2_min, HMIN_CTX_min), least(HMIN_R3_min, HMIN_CTX_min),
            least(HMIN_R4_min, HMIN_CTX_min), least(HMIN_R5_min, HMIN_CTX_min), least(HMIN_R6_min, HMIN_CTX_min)])
      AS m
  FROM flags WHERE Gen_Demande IS NOT NULL
), grid AS (SELECT unnest(range(1, 25)) AS horizon)
SELECT criterion, cohort, CAST(horizon AS INTEGER) AS horizon, count(*) AS total,
  count(*) FILTER (WHERE obs >= horizon) AS observed,
  count(*) FILTER (WHERE obs >= horizon AND m <= horizon) AS defaults,
  count(*) FILTER (WHERE obs >= horizon AND m <= horizon) / count(*) AS rate
FROM crit, grid
GROUP BY criterion, cohort, horizon
"""

AUC_GINI = STATUS_FLAGS_CTE + """
, labels AS (
  SELECT TDPRNCONT, TDPRNDT,
    min(CASE WHEN coalesce((HMIN_R3_min > 0 AND HMIN_R3_min < 13) OR (HMIN_CTX_min > 0 AND HMIN_CTX_min < 13), false)
             THEN 0 ELSE 1 END) AS good
  FROM applications GROUP BY TDPRNCONT, TDPRNDT
), s AS (
  SELECT l.model_version, l.score, b.good FROM score_log l JOIN labels b USING (TDPRNCONT, TDPRNDT)
  WHERE l.score IS NOT NULL
), pairs AS (
  SELECT p.model_version, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS w
  FROM s p JOIN s n ON p.model_version = n.model_version AND p.good = 1 AND n.good = 0
  GROUP BY p.model_version
), cnt AS (
  SELECT model_version, count(*) FILTER (WHERE good = 1) AS n_good, count(*) FILTER (WHERE good = 0) AS n_bad
  FROM s GROUP BY model_version
)
SELECT c.model_version, c.n_good, c.n_bad,
  CASE WHEN c.n_good > 0 AND c.n_bad > 0 THEN p.w / (c.n_good * c.n_bad) END AS auc,
  CASE WHEN c.n_good > 0 AND c.n_bad > 0 THEN 2 * p.w / (c.n_good * c.n_bad) - 1 END AS gini
FROM cnt c LEFT JOIN pairs p USING (model_version)
"""

ORACLES.update({
    "auc_gini": AUC_GINI,
})

APPLICATION_STATUS_FLAGS = STATUS_FLAGS_CTE + """
SELECT TDPRNFOY, TDPRNCONT, TDPRNCARTE, TDPRNDT, Gen_Demande, Gen_Active, Horizon_Activ, Decision_Finale,
  Flag_Finance, Fraudeur, Flag_Actif, CASE WHEN DATRANS IS NOT NULL THEN 1 ELSE 0 END AS Flag_CTX,
  CASE WHEN (HMIN_R3_min > 0 AND HMIN_R3_min < 13) OR (HMIN_CTX_min > 0 AND HMIN_CTX_min < 13) THEN 0 ELSE 1 END
    AS BP
FROM flags
"""

BUDGET_CTE = """
WITH a AS (
  SELECT *,
    CASE WHEN MCLICCSP__1 IN (0, 89, 92, 94, 95, 98) THEN 0.0
         WHEN isnan(MCLIMRESS__1) THEN NULL ELSE MCLIMRESS__1 END AS Mrev_Tit,
    CASE WHEN MCLICCSP__2 IN (0, 89, 92, 94, 95, 98) THEN 0.0
         WHEN isnan(MCLIMRESS__2) THEN NULL ELSE MCLIMRESS__2 END AS Mrev_Cj
  FROM applications
), b AS (
  SELECT *,
    coalesce(CASE WHEN isnan(MCLFMALLOCFAM) THEN NULL ELSE MCLFMALLOCFAM END, 0)
      + coalesce(CASE WHEN isnan(MCLFMALLOCLOG) THEN NULL ELSE MCLFMALLOCLOG END, 0)
      + coalesce(Mrev_Tit, 0) + coalesce(Mrev_Cj, 0) AS Ressource,
    coalesce(CASE WHEN isnan(MCLFMFRAISGARD) THEN NULL ELSE MCLFMFRAISGARD END, 0)
      + coalesce(CASE WHEN isnan(MCPFMMENSRES1) THEN NULL ELSE MCPFMMENSRES1 END, 0)
      + coalesce(CASE WHEN isnan(MCPFMMENSRES2) THEN NULL ELSE MCPFMMENSRES2 END, 0) AS Charge
  FROM a
), c AS (SELECT *, Ressource - Charge AS RAV FROM b)
"""

APPLICATION_BUDGET = BUDGET_CTE + """
SELECT TDPRNFOY, TDPRNCONT, TDPRNCARTE, TDPRNDT, Mrev_Tit, Mrev_Cj, Ressource, Charge, RAV,
  CASE WHEN RAV = 0 THEN CASE WHEN Ressource > 0 THEN 'inf'::DOUBLE WHEN Ressource < 0 THEN '-inf'::DOUBLE END
       ELSE Ressource / RAV END AS Ratio_Ress_RAV,
  CASE WHEN Ressource = 0 THEN CASE WHEN Charge > 0 THEN 'inf'::DOUBLE WHEN Charge < 0 THEN '-inf'::DOUBLE END
       ELSE Charge / Ressource END AS Tx_Edt,
  CASE WHEN Mrev_Tit IS NULL OR Mrev_Cj IS NULL THEN NULL
       WHEN Mrev_Tit + Mrev_Cj = 0 THEN CASE WHEN RAV > 0 THEN 'inf'::DOUBLE WHEN RAV < 0 THEN '-inf'::DOUBLE END
       ELSE RAV / (Mrev_Tit + Mrev_Cj) END AS RAV_Rev,
  MDCOMDMA / 100.0 AS DMA, MDPRMDECO / 100.0 AS Mdecouvert
FROM c
"""

_CLASS_CASE = """CASE WHEN {c} IN (20, 29) THEN 'liberal_profession' WHEN {c} = 1 THEN 'Farmer'
  WHEN {c} IN (10, 11) THEN 'Trader' WHEN {c} = 15 THEN 'Artisan' WHEN {c} = 19 THEN 'Stallholder'
  WHEN {c} IN (25, 63, 64, 66, 68, 71, 72, 73, 80, 81, 86) THEN 'worker'
  WHEN {c} IN (28, 30, 31, 40, 41, 48, 55) THEN 'Managerial position'
  WHEN {c} IN (50, 51, 60, 70) THEN 'Employee' WHEN {c} = 74 THEN 'Military' WHEN {c} IN (90, 91) THEN 'Retired'
  WHEN {c} IN (89, 92, 94, 98) THEN 'Unemployed' WHEN {c} IN (93, 96) THEN 'Temporary contract'
  WHEN {c} = 85 THEN 'Security' WHEN {c} = 2 THEN 'Agricultural worker' WHEN {c} IN (97, 99) THEN 'Executive' END"""

OCCUPATION_CLASSES = f"""
SELECT TDPRNFOY, TDPRNCONT, TDPRNCARTE, TDPRNDT, {_CLASS_CASE.format(c="MCLICCSP__1")} AS CSP_Tit,
  CASE WHEN MCLICCSP__2 = 0 THEN NULL ELSE coalesce({_CLASS_CASE.format(c="MCLICCSP__2")}, 'Else') END AS CSP_Cj
FROM applications
"""

AGES_CTE = STATUS_FLAGS_CTE + """
, y AS (
  SELECT *, CAST(year(Gen_Demande) AS DOUBLE) AS yr,
    CASE WHEN TRY_CAST(substr(MCLIDNAIS__1, 7, 4) AS INTEGER) BETWEEN 1678 AND 2262
         THEN TRY_CAST(substr(MCLIDNAIS__1, 7, 4) AS INTEGER) END AS b1,
    CASE WHEN TRY_CAST(substr(MCLIDNAIS__2, 7, 4) AS INTEGER) BETWEEN 1678 AND 2262
         THEN TRY_CAST(substr(MCLIDNAIS__2, 7, 4) AS INTEGER) END AS b2,
    TRY_CAST(MCLICANCPROF__1 AS DOUBLE) AS p1
  FROM flags
), yrs AS (
  SELECT *,
    CASE WHEN p1 > 23 THEN p1 + 1900 WHEN p1 IS NOT NULL THEN p1 + 2000 END AS fp1,
    CASE WHEN MCLICANCPROF__2 > 23 THEN MCLICANCPROF__2 + 1900 WHEN MCLICANCPROF__2 IS NOT NULL
         THEN MCLICANCPROF__2 + 2000 END AS fp2,
    CASE WHEN MBQRBOUVCPTE__1 > 23 THEN MBQRBOUVCPTE__1 + 1900 WHEN MBQRBOUVCPTE__1 IS NOT NULL
         THEN MBQRBOUVCPTE__1 + 2000 END AS fb1,
    CASE WHEN MBQRBOUVCPTE__2 > 23 THEN MBQRBOUVCPTE__2 + 1900 WHEN MBQRBOUVCPTE__2 IS NOT NULL
         THEN MBQRBOUVCPTE__2 + 2000 END AS fb2,
    CASE WHEN MCLFCANCHAB1 > 23 THEN MCLFCANCHAB1 + 1900 WHEN MCLFCANCHAB1 IS NOT NULL
         THEN MCLFCANCHAB1 + 2000 END AS fh
  FROM y
)
"""

APPLICATION_AGES = AGES_CTE + """
SELECT TDPRNFOY, TDPRNCONT, TDPRNCARTE, TDPRNDT, yr - b1 AS Age_Tit, yr - b2 AS Age_Cj, yr - fp1 AS Ancien_Prof_Tit,
  yr - fp2 AS Ancien_Prof_Cj, CAST(fb1 AS DOUBLE) AS Ancbanc_Tit, yr - fb1 AS Ancien_Banc_Tit,
  yr - fb2 AS Ancien_Banc_Cj, yr - fh AS Ancien_Habit,
  CASE WHEN isnan(TRY_CAST(MCLFBENF AS DOUBLE)) THEN NULL ELSE TRY_CAST(MCLFBENF AS DOUBLE) END AS Nb_Enf
FROM yrs
"""

ORACLES.update({
    "application_status_flags": APPLICATION_STATUS_FLAGS,
    "application_budget": APPLICATION_BUDGET,
    "occupation_classes": OCCUPATION_CLASSES,
    "application_ages": APPLICATION_AGES,
})

MARGINAL_ANALYSIS = AGES_CTE + """
, eng AS (
  SELECT *, yr - b1 AS age_raw,
    CASE WHEN (HMIN_R3_min > 0 AND HMIN_R3_min < 13) OR (HMIN_CTX_min > 0 AND HMIN_CTX_min < 13) THEN 0 ELSE 1 END
      AS BP
  FROM yrs
), med1 AS (SELECT quantile_cont(age_raw, 0.5) AS m FROM eng),
ranged AS (
  SELECT e.*, CASE WHEN e.age_raw < 18 OR e.age_raw > 85 THEN (SELECT m FROM med1) ELSE e.age_raw END AS age_r
  FROM eng e
), med2 AS (SELECT quantile_cont(age_r, 0.5) AS m FROM ranged),
cleaned AS (
  SELECT *, coalesce(age_r, (SELECT m FROM med2)) AS age, coalesce(MCLFCHAB1, 'Missing') AS hab FROM ranged
), win AS (
  SELECT * FROM cleaned
  WHERE Flag_Finance = 1 AND Fraudeur IS DISTINCT FROM 1 AND Flag_Actif IS DISTINCT FROM 0 AND Horizon_Activ <= 4
    AND Gen_Demande BETWEEN DATE '2014-05-01' AND DATE '2015-12-01'
), lv AS (
  SELECT 'MCLFCHAB1' AS variable, hab AS level, NULL::DOUBLE AS k, count(*)::DOUBLE AS n, sum(BP)::DOUBLE AS g,
    sum(1 - BP)::DOUBLE AS b
  FROM win GROUP BY hab
  UNION ALL
  SELECT 'Age_Tit', CASE WHEN age = floor(age) THEN CAST(CAST(age AS BIGINT) AS VARCHAR) ELSE CAST(age AS VARCHAR) END,
    age, count(*)::DOUBLE, sum(BP)::DOUBLE, sum(1 - BP)::DOUBLE
  FROM win WHERE age IS NOT NULL GROUP BY age
), t AS (
  SELECT *, sum(n) OVER (PARTITION BY variable) AS nt, sum(g) OVER (PARTITION BY variable) AS gt,
    sum(b) OVER (PARTITION BY variable) AS bt,
    row_number() OVER (PARTITION BY variable ORDER BY k NULLS LAST, level) AS level_order
  FROM lv
), f AS (
  SELECT *, b / bt AS fb, g / gt AS fg, n / nt AS ft, b / (g + b) AS rr,
    CASE WHEN b = 0 THEN CASE WHEN g > 0 THEN 'inf'::DOUBLE END ELSE g / b END AS odds,
    ln(((g + 0.5) / (gt + 0.5)) / ((b + 0.5) / (bt + 0.5))) AS woe
  FROM t
), c AS (
  SELECT *, (fg - fb) * woe AS iv,
    CASE WHEN variable = 'Age_Tit' THEN sum(fb) OVER (PARTITION BY variable ORDER BY level_order
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cb,
    CASE WHEN variable = 'Age_Tit' THEN sum(fg) OVER (PARTITION BY variable ORDER BY level_order
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cg
  FROM f
), p AS (
  SELECT *, CASE WHEN variable = 'Age_Tit' THEN
      (cb + coalesce(lag(cb) OVER (PARTITION BY variable ORDER BY level_order), 0)
       - cg - coalesce(lag(cg) OVER (PARTITION BY variable ORDER BY level_order), 0)) * fb END AS pg0
  FROM c
), s AS (
  SELECT *, pg0 * CASE WHEN sum(pg0) OVER (PARTITION BY variable) < 0 THEN -1 ELSE 1 END AS p_gini FROM p
), fin AS (
  SELECT *, CASE WHEN variable = 'Age_Tit' THEN sum(p_gini) OVER (PARTITION BY variable ORDER BY level_order
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS gini
  FROM s
)
SELECT variable, level, CAST(level_order AS INTEGER) AS level_order, n, g, b, fb, fg, ft, rr, odds, woe, iv, cb, cg,
  p_gini, gini
FROM fin
UNION ALL
SELECT variable, 'TOTAL', NULL, sum(n), sum(g), sum(b), sum(fb), sum(fg), sum(ft), sum(b) / sum(n), NULL, NULL,
  sum(iv), CASE WHEN variable = 'Age_Tit' THEN 1.0 END, CASE WHEN variable = 'Age_Tit' THEN 1.0 END,
  CASE WHEN variable = 'Age_Tit' THEN sum(p_gini) END, NULL
FROM fin GROUP BY variable
"""

ORACLES["marginal_analysis"] = MARGINAL_ANALYSIS

QUANTILE_BINS = BUDGET_CTE + """
, e AS (
  SELECT list_sort(list_distinct(quantile_cont(Ressource, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS edges FROM c
), r AS (
  SELECT c.TDPRNFOY, c.TDPRNCONT, c.TDPRNCARTE, c.TDPRNDT, c.Ressource,
    CASE WHEN c.Ressource IS NOT NULL THEN
      CAST(len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < c.Ressource)) AS INTEGER) END AS bin_id, e.edges
  FROM c, e
)
SELECT TDPRNFOY, TDPRNCONT, TDPRNCARTE, TDPRNDT, Ressource, bin_id, edges[bin_id + 1] AS lo, edges[bin_id + 2] AS hi
FROM r
"""

EXPLICIT_BINS = AGES_CTE + """
, a AS (SELECT TDPRNFOY, TDPRNCONT, TDPRNCARTE, TDPRNDT, yr - b1 AS Age_Tit FROM yrs),
e AS (
  SELECT list_sort(list_distinct([25.0, 35.0, 45.0, 55.0, 65.0, min(Age_Tit), max(Age_Tit)])) AS edges FROM a
), r AS (
  SELECT a.*, CASE WHEN a.Age_Tit IS NOT NULL THEN
      CAST(len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < a.Age_Tit)) AS INTEGER) END AS bin_id, e.edges
  FROM a, e
)
SELECT TDPRNFOY, TDPRNCONT, TDPRNCARTE, TDPRNDT, Age_Tit, bin_id, edges[bin_id + 1] AS lo, edges[bin_id + 2] AS hi
FROM r
"""

ORACLES["quantile_bins"] = QUANTILE_BINS
ORACLES["explicit_bins"] = EXPLICIT_BINS

LABELLED_SCORES_CTE = STATUS_FLAGS_CTE + """
, labels AS (
  SELECT TDPRNCONT, TDPRNDT,
    min(CASE WHEN coalesce((HMIN_R3_min > 0 AND HMIN_R3_min < 13) OR (HMIN_CTX_min > 0 AND HMIN_CTX_min < 13), false)
             THEN 0 ELSE 1 END) AS good
  FROM applications GROUP BY TDPRNCONT, TDPRNDT
), s AS (
  SELECT l.model_version, l.score, b.good FROM score_log l JOIN labels b USING (TDPRNCONT, TDPRNDT)
  WHERE l.score IS NOT NULL
)"""

THRESHOLD_REPORT = LABELLED_SCORES_CTE + """
, cut AS (SELECT unnest([0.5, 0.915]) AS cutoff),
m AS (
  SELECT s.model_version, c.cutoff,
    count(*) FILTER (WHERE s.score < c.cutoff AND s.good = 0) AS tn,
    count(*) FILTER (WHERE s.score >= c.cutoff AND s.good = 0) AS fp,
    count(*) FILTER (WHERE s.score < c.cutoff AND s.good = 1) AS fn,
    count(*) FILTER (WHERE s.score >= c.cutoff AND s.good = 1) AS tp
  FROM s, cut c GROUP BY s.model_version, c.cutoff
), r AS (
  SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
  FROM m
)
SELECT model_version, cutoff, tn, fp, fn, tp, sensitivity, specificity, precision, recall,
  (sensitivity + specificity) / 2 AS auc_hard, sensitivity + specificity - 1 AS gini_hard
FROM r
"""

ROC_CURVE = LABELLED_SCORES_CTE + """
, d AS (SELECT model_version, score, count(*) FILTER (WHERE good = 1) AS pos, count(*) FILTER (WHERE good = 0) AS neg
        FROM s GROUP BY model_version, score),
r AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    sum(pos) OVER (PARTITION BY model_version) AS pt, sum(neg) OVER (PARTITION BY model_version) AS nt
  FROM d WINDOW w AS (PARTITION BY model_version ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_version, score AS threshold, tp, fp, CASE WHEN pt > 0 THEN tp / pt END AS tpr,
  CASE WHEN nt > 0 THEN fp / nt END AS fpr
FROM r
"""

ARREARS_MIX = STATUS_FLAGS_CTE + """
, crit AS (
  SELECT coalesce(NB_MOIS_OBS, 0) AS obs,
    unnest(['R1', 'R2', 'R3', 'R4', 'R5', 'R6', 'CTX']) AS criterion,
    unnest([HMIN_R1_min, HMIN_R2_min, HMIN_R3_min, HMIN_R4_min, HMIN_R5_min, HMIN_R6_min, HMIN_CTX_min]) AS m
  FROM flags WHERE Gen_Active IS NOT NULL
), grid AS (SELECT unnest(range(1, 25)) AS horizon),
c AS (
  SELECT CAST(horizon AS INTEGER) AS horizon, criterion, count(*) FILTER (WHERE obs >= horizon AND m <= horizon) AS n_flags
  FROM crit, grid GROUP BY horizon, criterion
)
SELECT horizon, criterion, n_flags,
  CASE WHEN sum(n_flags) OVER (PARTITION BY horizon) > 0
       THEN n_flags * 100.0 / sum(n_flags) OVER (PARTITION BY horizon) END AS pct
FROM c
"""

CUMULATIVE_ACTIVATION = STATUS_FLAGS_CTE + """
, h AS (SELECT greatest(Horizon_Activ, 0) AS horizon FROM flags WHERE Horizon_Activ IS NOT NULL),
dense AS (SELECT unnest(range(0, (SELECT max(horizon) FROM h) + 1)) AS horizon),
c AS (SELECT d.horizon, count(h.horizon) AS n FROM dense d LEFT JOIN h USING (horizon) GROUP BY d.horizon),
r AS (SELECT *, sum(n) OVER (ORDER BY horizon ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        / sum(n) OVER () AS cum_share FROM c)
SELECT CAST(horizon AS INTEGER) AS horizon, n, cum_share,
  CAST((SELECT min(horizon) FROM r WHERE cum_share >= 0.75) AS INTEGER) AS first_reach
FROM r
"""

TARGET_DOMAIN_CHECK = """
WITH l AS (
  SELECT CAST(CASE WHEN (HMIN_R3_min > 0 AND HMIN_R3_min < 13) OR (HMIN_CTX_min > 0 AND HMIN_CTX_min < 13)
                   THEN 0 ELSE 1 END AS DOUBLE) AS v FROM applications
), s AS (SELECT CASE WHEN isnan(score) THEN NULL ELSE score END AS v FROM score_log),
c AS (
  SELECT 'BP' AS column, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null,
    count(*) FILTER (WHERE v IN (0, 1)) AS n_binary, count(*) FILTER (WHERE v BETWEEN 0 AND 1) AS n_unit FROM l
  UNION ALL
  SELECT 'score', count(*), count(*) FILTER (WHERE v IS NULL), count(*) FILTER (WHERE v IN (0, 1)),
    count(*) FILTER (WHERE v BETWEEN 0 AND 1) FROM s
)
SELECT *, (n_null + n_binary = n_rows) OR (n_null = 0 AND n_unit = n_rows) AS valid FROM c
"""

DECODE_ONE_HOT = """
SELECT snapshot_row,
  CASE WHEN MCLFCHAB1_L = 1 THEN 'Locataire' WHEN MCLFCHAB1_P = 1 THEN 'Propriétaire'
       WHEN MCLFCHAB1_F = 1 THEN 'Hébergé par famille' ELSE 'Autre' END AS housing,
  CASE WHEN MCLFCSITFAM_K = 1 THEN 'Concubinage' WHEN MCLFCSITFAM_M = 1 THEN 'Mariage' ELSE 'Autre' END AS family,
  CASE WHEN CSP_Tit_worker = 1 THEN 'Employé' WHEN CSP_Tit_Managerial_position = 1 THEN 'Position managériale'
       WHEN CSP_Tit_Retired = 1 THEN 'Retraité' ELSE 'Autre' END AS occupation,
  CASE WHEN isnan(Age_Tit) THEN NULL ELSE Age_Tit END AS Age_Tit,
  CASE WHEN isnan(Ressource) THEN NULL ELSE Ressource END AS Ressource,
  CASE WHEN isnan(Ancien_Banc_Tit) THEN NULL ELSE Ancien_Banc_Tit END AS Ancien_Banc_Tit,
  CASE WHEN isnan(Mrev_Tit) THEN NULL ELSE Mrev_Tit END AS Mrev_Tit,
  CASE WHEN isnan(Ancien_Prof_Tit) THEN NULL ELSE Ancien_Prof_Tit END AS Ancien_Prof_Tit,
  CASE WHEN isnan(ZCOM_SR_CL_MIMPOTS) THEN NULL ELSE ZCOM_SR_CL_MIMPOTS END AS ZCOM_SR_CL_MIMPOTS,
  CASE WHEN isnan(Charge) THEN NULL ELSE Charge END AS Charge,
  CASE WHEN isnan(Ratio_Ress_RAV) THEN NULL ELSE Ratio_Ress_RAV END AS Ratio_Ress_RAV,
  CASE WHEN score >= 0.915 THEN 'Potentiel bon payeur' ELSE 'Potentiel mauvais payeur' END AS outcome
FROM reference_snapshot
"""

ORACLES.update({
    "threshold_report": THRESHOLD_REPORT,
    "roc_curve": ROC_CURVE,
    "target_domain_check": TARGET_DOMAIN_CHECK,
    "decode_one_hot": DECODE_ONE_HOT,
})

DUPLICATE_KEY_CHECK = """
WITH r AS (SELECT *, count(*) AS copies FROM applications GROUP BY ALL)
SELECT TDPRNFOY, TDPRNCONT, TDPRNCARTE, TDPRNDT, sum(copies) AS n_rows, count(*) AS n_distinct
FROM r GROUP BY TDPRNFOY, TDPRNCONT, TDPRNCARTE, TDPRNDT HAVING sum(copies) > 1
"""


def _nan_free(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


CLEANING_CTE = AGES_CTE + f"""
, inc AS (
  SELECT *,
    CASE WHEN MCLICCSP__1 IN (0, 89, 92, 94, 95, 98) THEN 0.0 ELSE {_nan_free("MCLIMRESS__1")} END AS inc_raw,
    CASE WHEN MCLICCSP__2 IN (0, 89, 92, 94, 95, 98) THEN 0.0 ELSE {_nan_free("MCLIMRESS__2")} END AS inc_cj
  FROM yrs
), eng AS (
  SELECT *, yr - b1 AS age_raw, yr - fp1 AS prof_raw, yr - fb1 AS banc_raw,
    {_nan_free("ZCOM_SR_CL_MIMPOTS")} AS tax_raw,
    coalesce({_nan_free("MCLFMALLOCFAM")}, 0) + coalesce({_nan_free("MCLFMALLOCLOG")}, 0)
      + coalesce(inc_raw, 0) + coalesce(inc_cj, 0) AS res,
    coalesce({_nan_free("MCLFMFRAISGARD")}, 0) + coalesce({_nan_free("MCPFMMENSRES1")}, 0)
      + coalesce({_nan_free("MCPFMMENSRES2")}, 0) AS chg,
    {_CLASS_CASE.format(c="MCLICCSP__1")} AS csp
  FROM inc
), eng2 AS (
  SELECT *, CASE WHEN res - chg = 0 THEN CASE WHEN res > 0 THEN 'inf'::DOUBLE WHEN res < 0 THEN '-inf'::DOUBLE END
                 ELSE res / (res - chg) END AS ratio
  FROM eng
), m1 AS (
  SELECT quantile_cont(age_raw, 0.5) AS ma, quantile_cont(tax_raw, 0.5) AS mt, quantile_cont(inc_raw, 0.5) AS mi
  FROM eng2
), r AS (
  SELECT e.*, CASE WHEN e.age_raw < 18 OR e.age_raw > 85 THEN m1.ma ELSE e.age_raw END AS age_r,
    CASE WHEN e.prof_raw > 55 THEN 999999.0 ELSE e.prof_raw END AS prof_r,
    CASE WHEN e.tax_raw > 10000 THEN m1.mt ELSE e.tax_raw END AS tax_r,
    CASE WHEN e.inc_raw > 100000 THEN m1.mi ELSE e.inc_raw END AS inc_r
  FROM eng2 e, m1
), m2 AS (
  SELECT quantile_cont(inc_r, 0.5) AS mi, quantile_cont(banc_raw, 0.5) AS mb, quantile_cont(prof_r, 0.5) AS mp,
    quantile_cont(ratio, 0.5) AS mr, quantile_cont(age_r, 0.5) AS ma
  FROM r
)
"""

CLEAN_APPLICATIONS = CLEANING_CTE + """
SELECT TDPRNFOY, TDPRNCONT, TDPRNCARTE, TDPRNDT, coalesce(age_r, m2.ma) AS Age_Tit,
  coalesce(prof_r, m2.mp) AS Ancien_Prof_Tit, tax_r AS ZCOM_SR_CL_MIMPOTS, coalesce(inc_r, m2.mi) AS Mrev_Tit,
  coalesce(banc_raw, m2.mb) AS Ancien_Banc_Tit, coalesce(ratio, m2.mr) AS Ratio_Ress_RAV,
  coalesce(MCLFCHAB1, 'Missing') AS MCLFCHAB1, coalesce(MCLFCSITFAM, 'Missing') AS MCLFCSITFAM,
  coalesce(csp, 'Missing') AS CSP_Tit
FROM r, m2
"""

ORACLES["duplicate_key_check"] = DUPLICATE_KEY_CHECK
ORACLES["clean_applications"] = CLEAN_APPLICATIONS


def _quantile_lists(v: str, n_bins: int = 10) -> str:
    """A CASE picking the quantiles at 0, 1/q, ..., 1 of v for q in 2..n_bins."""
    arms = []
    for q in range(2, n_bins + 1):
        probs = ", ".join(repr(i / q) for i in range(q + 1))
        arms.append(f"WHEN {q} THEN quantile_cont({v}, [{probs}])")
    return "CASE q " + " ".join(arms) + " END"


POPULATION_STABILITY = f"""
WITH base AS (
  SELECT least(greatest(score, 0), 1) AS v, scored_at FROM score_log
  WHERE model_version = '1.2.0' AND channel = 'online' AND score IS NOT NULL AND NOT isnan(score)
), e AS (SELECT v FROM base WHERE scored_at >= TIMESTAMP '2016-01-01' AND scored_at < TIMESTAMP '2016-04-01'),
a AS (SELECT v FROM base WHERE scored_at >= TIMESTAMP '2016-10-01' AND scored_at < TIMESTAMP '2017-01-01'),
qq AS (SELECT least(10, greatest(2, count(DISTINCT v))) AS q FROM e),
edges AS (SELECT list_sort(list_distinct({_quantile_lists("v")})) AS ed FROM e, qq GROUP BY q),
inner_edges AS (SELECT ed, ed[2:len(ed) - 1] AS inn, len(ed) - 1 AS n_bins FROM edges),
eb AS (SELECT len(list_filter(i.inn, lambda x: x < e.v)) AS bin FROM e, inner_edges i),
ab AS (SELECT len(list_filter(i.inn, lambda x: x < a.v)) AS bin FROM a, inner_edges i),
bins AS (SELECT unnest(range(0, (SELECT n_bins FROM inner_edges))) AS bin),
shares AS (
  SELECT b.bin,
    (SELECT count(*) FROM eb WHERE eb.bin = b.bin) / (SELECT count(*) FROM e) AS es,
    (SELECT count(*) FROM ab WHERE ab.bin = b.bin) / (SELECT count(*) FROM a) AS as_
  FROM bins b
), t AS (
  SELECT CASE WHEN es = 0 THEN 1e-6 ELSE es END AS es, CASE WHEN as_ = 0 THEN 1e-6 ELSE as_ END AS as_ FROM shares
)
SELECT (SELECT count(*) FROM e) AS n_expected, (SELECT count(*) FROM a) AS n_actual,
  CAST((SELECT n_bins FROM inner_edges) AS INTEGER) AS n_bins, sum((es - as_) * ln(es / as_)) AS psi
FROM t
"""

ORACLES["population_stability"] = POPULATION_STABILITY

CLEANED_WINDOW_CTE = CLEANING_CTE + """
, cleaned AS (
  SELECT r.*, coalesce(r.age_r, m2.ma) AS c_age, coalesce(r.prof_r, m2.mp) AS c_prof, r.tax_r AS c_tax,
    coalesce(r.inc_r, m2.mi) AS c_inc, coalesce(r.banc_raw, m2.mb) AS c_banc, coalesce(r.ratio, m2.mr) AS c_ratio,
    coalesce(r.MCLFCHAB1, 'Missing') AS c_hab, coalesce(r.MCLFCSITFAM, 'Missing') AS c_fam,
    coalesce(r.csp, 'Missing') AS c_csp
  FROM r, m2
), win AS (
  SELECT * FROM cleaned
  WHERE Flag_Finance = 1 AND Fraudeur IS DISTINCT FROM 1 AND Flag_Actif IS DISTINCT FROM 0 AND Horizon_Activ <= 4
    AND Gen_Demande BETWEEN DATE '2014-05-01' AND DATE '2015-12-01'
)
"""

RARE_LEVEL_REPORT = CLEANED_WINDOW_CTE + """
, lv AS (
  SELECT 'MCLFCHAB1' AS column, c_hab AS level, count(*) AS n FROM win GROUP BY c_hab
  UNION ALL SELECT 'MCLFCSITFAM', c_fam, count(*) FROM win GROUP BY c_fam
  UNION ALL SELECT 'CSP_Tit', c_csp, count(*) FROM win GROUP BY c_csp
), sh AS (SELECT *, n / sum(n) OVER (PARTITION BY "column") AS share FROM lv),
agg AS (
  SELECT "column", count(*) AS levels_before,
    count(*) FILTER (WHERE share >= 0.05 AND level <> 'others') AS kept,
    max(CASE WHEN level = 'others' THEN 1 ELSE 0 END) AS has_others,
    coalesce(list_sort(list(level) FILTER (WHERE share < 0.05)), []) AS merged
  FROM sh GROUP BY "column"
)
SELECT "column", levels_before,
  kept + CASE WHEN len(merged) > 0 OR has_others = 1 THEN 1 ELSE 0 END AS levels_after, merged
FROM agg
"""

ORACLES["rare_level_report"] = RARE_LEVEL_REPORT

OUTLIER_REPORT = CLEANED_WINDOW_CTE + """
, w AS (SELECT row_number() OVER () AS rid, * FROM win),
long AS (
  SELECT rid,
    unnest(['ZCOM_SR_CL_MIMPOTS', 'Mrev_Tit', 'Ressource', 'Charge', 'Ancbanc_Tit', 'Ancien_Banc_Tit',
            'Ancien_Prof_Tit', 'Ratio_Ress_RAV', 'Age_Tit', 'Flag_Actif', 'Fraudeur', 'Flag_Finance',
            'Horizon_Activ']) AS "column",
    unnest([c_tax, c_inc, res, chg, CAST(fb1 AS DOUBLE), c_banc, c_prof, c_ratio, c_age, CAST(Flag_Actif AS DOUBLE),
            CAST(Fraudeur AS DOUBLE), CAST(Flag_Finance AS DOUBLE), CAST(Horizon_Activ AS DOUBLE)]) AS v
  FROM w
), f AS (
  SELECT "column", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM long GROUP BY "column"
), fences AS (SELECT *, q3 - q1 AS iqr, q1 - 2 * (q3 - q1) AS lower, q3 + 2 * (q3 - q1) AS upper FROM f),
flagged AS (
  SELECT l.rid, l."column", coalesce(l.v < x.lower OR l.v > x.upper, false) AS outl
  FROM long l JOIN fences x USING ("column")
), n AS (SELECT count(*) AS total FROM w)
SELECT x."column", x.q1, x.q3, x.iqr, x.lower, x.upper, count(*) FILTER (WHERE fl.outl) AS n_outliers,
  100.0 * count(*) FILTER (WHERE fl.outl) / (SELECT total FROM n) AS pct_outliers
FROM fences x JOIN flagged fl USING ("column")
GROUP BY x."column", x.q1, x.q3, x.iqr, x.lower, x.upper
UNION ALL
SELECT '__any__', NULL, NULL, NULL, NULL, NULL, count(*), 100.0 * count(*) / (SELECT total FROM n)
FROM (SELECT rid FROM flagged GROUP BY rid HAVING bool_or(outl))
"""

ORACLES["outlier_report"] = OUTLIER_REPORT


def column_profile_sql(columns: list[tuple[str, str]], top: int = 5) -> str:
    """Top values, missing share and numeric range of (column, dtype) pairs."""
    parts = []
    for name, dtype in columns:
        c = f'"{name}"'
        missing = f"{c} IS NULL" + (f" OR isnan({c})" if dtype == "double" else "")
        if dtype == "double":
            text = f"regexp_replace(CAST({c} AS VARCHAR), '\\.0$', '')"
        else:
            text = f"CAST({c} AS VARCHAR)"
        num = f"CAST({c} AS DOUBLE)" if dtype != "string" else "NULL::DOUBLE"
        parts.append(f"""
  SELECT '{name}' AS "column", v.value, v.count,
    100.0 * (SELECT count(*) FILTER (WHERE {missing}) FROM applications) / (SELECT count(*) FROM applications)
      AS pct_missing,
    (SELECT min({num}) FROM applications WHERE NOT ({missing})) AS min,
    (SELECT max({num}) FROM applications WHERE NOT ({missing})) AS max,
    (SELECT avg({num}) FROM applications WHERE NOT ({missing})) AS mean
  FROM (SELECT {text} AS value, count(*) AS count FROM applications WHERE NOT ({missing}) GROUP BY value) v""")
    body = "\n  UNION ALL".join(parts)
    return (f"WITH t AS ({body}\n), r AS (SELECT *, row_number() OVER (PARTITION BY \"column\" "
            "ORDER BY count DESC, value) AS rank FROM t)\n"
            f"SELECT \"column\", CAST(rank AS INTEGER) AS rank, value, count, pct_missing, min, max, mean "
            f"FROM r WHERE rank <= {top}")


_PROFILED = [("TDPRCPOSA", "string"), ("MCLFCHAB1", "string"), ("MCLFCSITFAM", "string"), ("MCLFBENF", "string"),
             ("ZCOM_SE_NSOC", "int"), ("MCLICCSP__1", "int"), ("MCLIMRESS__1", "double"),
             ("ZCOM_SR_CL_MIMPOTS", "double")]
COLUMN_PROFILE = column_profile_sql(_PROFILED)
ORACLES["column_profile"] = COLUMN_PROFILE


def _cramers_pair(i: int, a: str, b: str, va: str, vb: str) -> str:
    return f"""
  SELECT {i} AS pair, '{a}' AS var1, '{b}' AS var2, CAST({va} AS VARCHAR) AS x, CAST({vb} AS VARCHAR) AS y FROM cleaned"""


CRAMERS_V = CLEANED_WINDOW_CTE + """
, long AS (""" + " UNION ALL".join([
    _cramers_pair(0, "MCLFCHAB1", "MCLFCSITFAM", "c_hab", "c_fam"),
    _cramers_pair(1, "CSP_Tit", "MCLFCHAB1", "c_csp", "c_hab"),
    _cramers_pair(2, "CSP_Tit", "MCLFCSITFAM", "c_csp", "c_fam"),
    _cramers_pair(3, "Decision_Finale", "MCLFCHAB1", "Decision_Finale", "c_hab"),
]) + """
), cells AS (SELECT pair, var1, var2, x, y, count(*)::DOUBLE AS o FROM long GROUP BY ALL),
rows_ AS (SELECT pair, x, sum(o) AS ra FROM cells GROUP BY pair, x),
cols_ AS (SELECT pair, y, sum(o) AS cb FROM cells GROUP BY pair, y),
dims AS (
  SELECT p.pair, p.var1, p.var2, p.n, (SELECT count(*) FROM rows_ r WHERE r.pair = p.pair) AS r,
    (SELECT count(*) FROM cols_ c WHERE c.pair = p.pair) AS k
  FROM (SELECT pair, var1, var2, sum(o) AS n FROM cells GROUP BY pair, var1, var2) p
), grid AS (
  SELECT d.*, r.x, r.ra, c.y, c.cb, coalesce(cl.o, 0) AS o, r.ra * c.cb / d.n AS e
  FROM dims d JOIN rows_ r ON r.pair = d.pair JOIN cols_ c ON c.pair = d.pair
  LEFT JOIN cells cl ON cl.pair = d.pair AND cl.x IS NOT DISTINCT FROM r.x AND cl.y IS NOT DISTINCT FROM c.y
), chi AS (
  SELECT pair, var1, var2, n, r, k,
    sum(CASE WHEN r = 2 AND k = 2 THEN power(abs(o - e) - least(0.5, abs(o - e)), 2) / e
             ELSE power(o - e, 2) / e END) AS chi2
  FROM grid GROUP BY pair, var1, var2, n, r, k
), v AS (
  SELECT *, greatest(0, chi2 / n - (r - 1) * (k - 1) / (n - 1)) AS phi2,
    least(r - power(r - 1, 2) / (n - 1) - 1, k - power(k - 1, 2) / (n - 1) - 1) AS m
  FROM chi
)
SELECT var1, var2, CAST(n AS BIGINT) AS n, CAST(r AS INTEGER) AS r, CAST(k AS INTEGER) AS k, chi2,
  CASE WHEN n >= 2 AND m > 0 THEN sqrt(phi2 / m) END AS v
FROM v
"""

ORACLES["cramers_v"] = CRAMERS_V

CRITERION_COMPARISON = STATUS_FLAGS_CTE + """
, b AS (
  SELECT row_number() OVER () AS rid, coalesce(NB_MOIS_OBS, 0) AS obs,
    CASE WHEN coalesce(NB_MOIS_OBS, 0) < 12 THEN NULL
         WHEN coalesce(least(HMIN_R3_min, HMIN_CTX_min) <= 12, false) THEN 1.0 ELSE 0.0 END AS base,
    HMIN_R1_min, HMIN_R2_min, HMIN_R3_min, HMIN_R4_min, HMIN_R5_min, HMIN_R6_min, HMIN_CTX_min
  FROM flags
), c AS (
  SELECT rid, obs, base, unnest(['CTX_R1', 'CTX_R2', 'CTX_R3', 'CTX_R4', 'CTX_R5', 'CTX_R6']) AS criterion,
    unnest([least(HMIN_R1_min, HMIN_CTX_min), least(HMIN_R2_min, HMIN_CTX_min), least(HMIN_R3_min, HMIN_CTX_min),
            least(HMIN_R4_min, HMIN_CTX_min), least(HMIN_R5_min, HMIN_CTX_min), least(HMIN_R6_min, HMIN_CTX_min)])
      AS m
  FROM b
), g AS (
  SELECT c.*, h.horizon,
    CASE WHEN obs < h.horizon THEN NULL WHEN coalesce(m <= h.horizon, false) THEN 1.0 ELSE 0.0 END AS flag
  FROM c, (SELECT unnest(range(1, 25)) AS horizon) h
), t AS (
  SELECT criterion, CAST(horizon AS INTEGER) AS horizon,
    count(*) FILTER (WHERE flag IS NOT NULL AND base IS NOT NULL) AS n,
    count(*) FILTER (WHERE base IS NOT NULL) AS n_base_total, count(*) FILTER (WHERE base = 1) AS n_base_1,
    count(*) FILTER (WHERE flag = 1 AND base IS NOT NULL) AS n_var_1,
    count(*) FILTER (WHERE flag = 1 AND base = 1) AS n11, count(*) FILTER (WHERE flag = 1 AND base = 0) AS n10,
    count(*) FILTER (WHERE flag = 0 AND base = 1) AS n01, count(*) FILTER (WHERE flag = 0 AND base = 0) AS n00
  FROM g GROUP BY criterion, horizon
), e AS (
  SELECT *, CAST(n AS DOUBLE) AS nn, CAST(n11 + n10 AS DOUBLE) AS r1, CAST(n01 + n00 AS DOUBLE) AS r0,
    CAST(n11 + n01 AS DOUBLE) AS c1, CAST(n10 + n00 AS DOUBLE) AS c0
  FROM t WHERE NOT (criterion = 'CTX_R3' AND horizon = 12)
), y AS (
  SELECT *,
    (CASE WHEN r1 > 0 THEN 1 ELSE 0 END + CASE WHEN r0 > 0 THEN 1 ELSE 0 END) AS rr,
    (CASE WHEN c1 > 0 THEN 1 ELSE 0 END + CASE WHEN c0 > 0 THEN 1 ELSE 0 END) AS kk,
    CASE WHEN r1 * c1 > 0 THEN power(abs(n11 - r1 * c1 / nn) - least(0.5, abs(n11 - r1 * c1 / nn)), 2) / (r1 * c1 / nn)
         ELSE 0 END
    + CASE WHEN r1 * c0 > 0 THEN power(abs(n10 - r1 * c0 / nn) - least(0.5, abs(n10 - r1 * c0 / nn)), 2) / (r1 * c0 / nn)
           ELSE 0 END
    + CASE WHEN r0 * c1 > 0 THEN power(abs(n01 - r0 * c1 / nn) - least(0.5, abs(n01 - r0 * c1 / nn)), 2) / (r0 * c1 / nn)
           ELSE 0 END
    + CASE WHEN r0 * c0 > 0 THEN power(abs(n00 - r0 * c0 / nn) - least(0.5, abs(n00 - r0 * c0 / nn)), 2) / (r0 * c0 / nn)
           ELSE 0 END AS chi2
  FROM e
), v AS (
  SELECT *, greatest(0, chi2 / nn - (rr - 1) * (kk - 1) / (nn - 1)) AS phi2,
    least(rr - power(rr - 1, 2) / (nn - 1) - 1, kk - power(kk - 1, 2) / (nn - 1) - 1) AS mm
  FROM y
)
SELECT criterion, horizon, n, n_base_total, n_base_1, n_var_1,
  CASE WHEN n > 0 THEN n_var_1 / n END AS rate_var,
  CASE WHEN n_base_total > 0 THEN n_base_1 / n_base_total END AS rate_base, n11 AS overlap,
  CASE WHEN n_base_1 > 0 THEN n11 / n_base_1 END AS p_var_given_base,
  CASE WHEN n_var_1 > 0 THEN n11 / n_var_1 END AS p_base_given_var,
  CASE WHEN n_var_1 + n_base_1 - n11 > 0 THEN n11 / (n_var_1 + n_base_1 - n11) END AS jaccard,
  CASE WHEN rr = 2 AND kk = 2 AND nn >= 2 AND mm > 0 THEN sqrt(phi2 / mm) END AS cramers_v
FROM v
"""

ORACLES["criterion_comparison"] = CRITERION_COMPARISON

FINANCED_LOANS_CTE = STATUS_FLAGS_CTE + """
, loans AS (
  SELECT TDPRNCONT, TDPRNDT,
    max(CASE WHEN coalesce((HMIN_R3_min > 0 AND HMIN_R3_min < 13) OR (HMIN_CTX_min > 0 AND HMIN_CTX_min < 13), false)
             THEN 1 ELSE 0 END) AS bad
  FROM flags WHERE Flag_Finance = 1 GROUP BY TDPRNCONT, TDPRNDT
)"""

CHAMPION_CHALLENGER = FINANCED_LOANS_CTE + """
, latest AS (
  SELECT *, row_number() OVER (PARTITION BY TDPRNCONT, TDPRNDT, model_version ORDER BY scored_at DESC, score_id DESC) AS r
  FROM score_log
  WHERE NOT isnan(score) AND ((model_version = '1.2.0' AND channel = 'online') OR (model_version = '1.10.0' AND channel = 'shadow'))
), pairs AS (
  SELECT a.score >= a.threshold AS champion, b.score >= b.threshold AS challenger, l.bad
  FROM latest a JOIN latest b USING (TDPRNCONT, TDPRNDT) LEFT JOIN loans l USING (TDPRNCONT, TDPRNDT)
  WHERE a.r = 1 AND b.r = 1 AND a.model_version = '1.2.0' AND b.model_version = '1.10.0'
)
SELECT x.v AS champion_approves, y.v AS challenger_approves, count(champion) AS n, count(bad) AS n_financed,
  coalesce(sum(bad), 0) AS n_bad, sum(bad) / nullif(count(bad), 0) AS bad_rate
FROM (SELECT unnest([true, false]) AS v) x CROSS JOIN (SELECT unnest([true, false]) AS v) y
LEFT JOIN pairs ON champion = x.v AND challenger = y.v
GROUP BY x.v, y.v
"""

SCORE_CALIBRATION = FINANCED_LOANS_CTE + """
, s AS (
  SELECT model_version, score, bad FROM score_log JOIN loans USING (TDPRNCONT, TDPRNDT) WHERE NOT isnan(score)
), e AS (
  SELECT model_version, list_sort(list_distinct(quantile_cont(score, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]))) AS edges
  FROM s GROUP BY model_version
), b AS (
  SELECT s.*, edges, CAST(len(list_filter(edges[2:len(edges) - 1], lambda x: x < score)) AS INTEGER) AS band_id
  FROM s JOIN e USING (model_version)
), g AS (
  SELECT model_version, band_id, edges[band_id + 1] AS lo, coalesce(edges[band_id + 2], edges[band_id + 1]) AS hi,
    count(*) AS n, sum(bad) AS n_bad, avg(score) AS mean_score, avg(1 - bad) AS good_rate
  FROM b GROUP BY model_version, band_id, edges
)
SELECT *, mean_score - good_rate AS gap,
  sum(n_bad) OVER (PARTITION BY model_version ORDER BY band_id) / nullif(sum(n_bad) OVER (PARTITION BY model_version), 0) AS bad_captured
FROM g
"""

LATEST_EXTRACTS = """
WITH n AS (
  SELECT TDPRNFOY, TDPRNCONT, TDPRNCARTE, TDPRNDT, count(*) AS n_rows FROM applications GROUP BY ALL
), d AS (
  SELECT *, rank() OVER (PARTITION BY TDPRNFOY, TDPRNCONT, TDPRNCARTE, TDPRNDT ORDER BY NB_MOIS_OBS DESC NULLS LAST) AS r
  FROM (SELECT DISTINCT * FROM applications)
), c AS (
  SELECT TDPRNFOY, TDPRNCONT, TDPRNCARTE, TDPRNDT, any_value(NB_MOIS_OBS) AS NB_MOIS_OBS, count(*) > 1 AS conflict
  FROM d WHERE r = 1 GROUP BY TDPRNFOY, TDPRNCONT, TDPRNCARTE, TDPRNDT
)
SELECT c.TDPRNFOY, c.TDPRNCONT, c.TDPRNCARTE, c.TDPRNDT, c.NB_MOIS_OBS, n.n_rows, c.conflict
FROM c JOIN n ON c.TDPRNFOY IS NOT DISTINCT FROM n.TDPRNFOY AND c.TDPRNCONT IS NOT DISTINCT FROM n.TDPRNCONT
  AND c.TDPRNCARTE IS NOT DISTINCT FROM n.TDPRNCARTE AND c.TDPRNDT IS NOT DISTINCT FROM n.TDPRNDT
"""

ORACLES.update({"champion_challenger": CHAMPION_CHALLENGER, "score_calibration": SCORE_CALIBRATION, "latest_extracts": LATEST_EXTRACTS})
