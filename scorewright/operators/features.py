"""Row-level feature engineering of raw applications.

Every function here is a projection: no shuffle, no UDF. They append columns,
so they can be chained in any order that respects their inputs (cohort months
come first, since ages and seniorities use the application year).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright import presets as P
from scorewright.functions.expr import (
    code_lookup, col, full_year, month_from_yyyymmdd, months_apart, nan_to_null, signed_ratio,
)



class _Cols(dict):
    """Expressions by name; a name not yet derived reads the input column."""

    def __missing__(self, name):
        return col(name)


def _key_exprs(c: _Cols, name: str = "Nodos") -> None:
    parts = [F.coalesce(c[k].cast("string"), F.lit("nan")) for k in P.KEY]
    c[name] = F.concat_ws(" ", *parts)


def entity_of(code: str | Column) -> Column:
    """Entity A or B of a company code; NULL for any other code."""
    c = col(code)
    return F.when(c.isin(P.ENTITY_CODES["A"]), "A").when(c.isin(P.ENTITY_CODES["B"]), "B")


def _entity_exprs(c: _Cols) -> None:
    c["Entite"] = entity_of(c["ZCOM_SE_NSOC"])


def _cohort_exprs(c: _Cols) -> None:
    act = c[P.ACTIVATION_DATE]
    c["Gen_Demande"] = month_from_yyyymmdd(c[P.APPLICATION_DATE])
    c["Gen_Active"] = F.when(act == P.NEVER_ACTIVE, F.lit(None).cast("date")).otherwise(month_from_yyyymmdd(act))


def _horizon_exprs(c: _Cols) -> None:
    c["Horizon_Activ"] = months_apart(c["Gen_Active"], c["Gen_Demande"])


def _decision_exprs(c: _Cols) -> None:
    s = c["TDPRCPOSA"]
    dec = None
    for name, codes in P.DECISION_CODES.items():
        dec = F.when(s.isin(codes), name) if dec is None else dec.when(s.isin(codes), name)
    c["Decision_Finale"] = dec


def _decision_flag_exprs(c: _Cols) -> None:
    dec = c["Decision_Finale"]
    for flag in ("ACP", "SS", "REF"):
        c[flag] = dec.eqNullSafe(flag).cast("int")
    c["Flag_Finance"] = dec.eqNullSafe("ACP").cast("int")


def _status_exprs(c: _Cols) -> None:
    c["Fraudeur"] = F.when(c["MOUCH_ATENA_FRAUDCODE"].isin(P.FRAUD_CODES), 1).otherwise(0)
    c["Flag_Actif"] = F.when(c[P.ACTIVATION_DATE].eqNullSafe(P.NEVER_ACTIVE), 0).otherwise(1)
    c["Flag_CTX"] = c["DATRANS"].isNotNull().cast("int")


def _label_exprs(c: _Cols, horizon: int = P.LABEL_HORIZON, stage: int = P.LABEL_STAGE) -> None:
    r = nan_to_null(c[P.HMIN_STAGE.format(stage)])
    ctx = nan_to_null(c[P.HMIN_CTX])

    def hit(v):
        return F.coalesce((v > 0) & (v < horizon + 1), F.lit(False))

    bad = (hit(r) | hit(ctx)).cast("int")
    c["Defaut_B"] = bad
    c["Defaut_C"] = F.coalesce(r <= horizon, F.lit(False)).cast("int")
    c["MP"] = bad
    c[P.LABEL] = (1 - bad).cast("int")


def _occupation_exprs(c: _Cols) -> None:
    cj = c["MCLICCSP__2"]
    c["CSP_Tit"] = code_lookup(c["MCLICCSP__1"], P.OCCUPATION_CLASSES)
    c["CSP_Cj"] = F.when(cj.eqNullSafe(0), F.lit(None).cast("string")).otherwise(
        F.coalesce(code_lookup(cj, P.OCCUPATION_CLASSES), F.lit(P.PARTNER_OTHER_CLASS)))


def _budget_exprs(c: _Cols) -> None:
    def active_income(code, income):
        return F.when(c[code].isin(P.INACTIVE_OCCUPATIONS), F.lit(0.0)).otherwise(nan_to_null(c[income]))

    def total(*vs):
        out = F.lit(0.0)
        for v in vs:
            out = out + F.coalesce(nan_to_null(v), F.lit(0.0))
        return out

    c["Mrev_Tit"] = active_income("MCLICCSP__1", "MCLIMRESS__1")
    c["Mrev_Cj"] = active_income("MCLICCSP__2", "MCLIMRESS__2")
    c["Charge"] = total(c["MCLFMFRAISGARD"], c["MCPFMMENSRES1"], c["MCPFMMENSRES2"])
    c["DMA"] = c["MDCOMDMA"].cast("double") / 100
    c["Mdecouvert"] = c["MDPRMDECO"].cast("double") / 100


def _resources_exprs(c: _Cols) -> None:
    def total(*vs):
        out = F.lit(0.0)
        for v in vs:
            out = out + F.coalesce(nan_to_null(v), F.lit(0.0))
        return out

    c["Ressource"] = total(c["MCLFMALLOCFAM"], c["MCLFMALLOCLOG"], c["Mrev_Tit"], c["Mrev_Cj"])


def _rav_exprs(c: _Cols) -> None:
    c["RAV"] = c["Ressource"] - c["Charge"]
    c["Tx_Edt"] = signed_ratio(c["Charge"], c["Ressource"])


def _ratio_exprs(c: _Cols) -> None:
    c["Ratio_Ress_RAV"] = signed_ratio(c["Ressource"], c["RAV"])
    c["RAV_Rev"] = signed_ratio(c["RAV"], c["Mrev_Tit"] + c["Mrev_Cj"])


def _birth_year(v: Column) -> Column:
    y = F.substring(v, 7, 4).try_cast("int")
    lo, hi = P.BIRTH_YEAR_RANGE
    return F.when(y.between(lo, hi), y).cast("double")


def _age_exprs(c: _Cols) -> None:
    c["Dnais_Tit"] = _birth_year(c["MCLIDNAIS__1"])
    c["Dnais_Cj"] = _birth_year(c["MCLIDNAIS__2"])
    c["Ancprof_Tit"] = full_year(c["MCLICANCPROF__1"].try_cast("double"), P.YEAR_PIVOT)
    c["Ancprof_Cj"] = full_year(c["MCLICANCPROF__2"], P.YEAR_PIVOT)
    c["Ancbanc_Tit"] = full_year(c["MBQRBOUVCPTE__1"], P.YEAR_PIVOT)
    c["Ancbanc_Cj"] = full_year(c["MBQRBOUVCPTE__2"], P.YEAR_PIVOT)
    c["Anchab"] = full_year(c["MCLFCANCHAB1"], P.YEAR_PIVOT)
    c["Nb_Enf"] = nan_to_null(c["MCLFBENF"].try_cast("double"))


def _seniority_exprs(c: _Cols) -> None:
    y = F.year(c["Gen_Demande"]).cast("double")
    c["Age_Tit"] = y - c["Dnais_Tit"]
    c["Age_Cj"] = y - c["Dnais_Cj"]
    c["Ancien_Prof_Tit"] = y - c["Ancprof_Tit"]
    c["Ancien_Prof_Cj"] = y - c["Ancprof_Cj"]
    c["Ancien_Banc_Tit"] = y - c["Ancbanc_Tit"]
    c["Ancien_Banc_Cj"] = y - c["Ancbanc_Cj"]
    c["Ancien_Habit"] = y - c["Anchab"]


def _append(df: DataFrame, *stages) -> DataFrame:
    """Append (or replace) the derived columns, one projection per stage.

    Each stage is a step or a tuple of steps; a stage reads the columns of the
    previous ones by name, so no derived expression is copied into its
    consumers, and Catalyst keeps the stages apart where merging them would
    evaluate an expression twice."""
    for stage in stages:
        steps = stage if isinstance(stage, tuple) else (stage,)
        c = _Cols()
        for step in steps:
            step(c)
        kept = [col(n) for n in df.columns if n not in c]
        df = df.select(*kept, *[e.alias(n) for n, e in c.items()])
    return df


def application_key(df: DataFrame, name: str = "Nodos") -> DataFrame:
    """Join the four key parts with spaces; a missing part prints as ``nan``."""
    return _append(df, lambda c: _key_exprs(c, name))


def entity(df: DataFrame) -> DataFrame:
    return df.withColumn("Entite", entity_of("ZCOM_SE_NSOC"))


def cohort_months(df: DataFrame) -> DataFrame:
    """Application and activation months (first day), and the months between them."""
    return _append(df, _cohort_exprs, _horizon_exprs)


def decision(df: DataFrame) -> DataFrame:
    """Final decision (ACP financed, SS cancelled, REF refused) and its flags."""
    return _append(df, _decision_exprs, _decision_flag_exprs)


def status_flags(df: DataFrame) -> DataFrame:
    """Fraud, activity and litigation flags."""
    return _append(df, _status_exprs)


def default_label(df: DataFrame, horizon: int = P.LABEL_HORIZON, stage: int = P.LABEL_STAGE) -> DataFrame:
    """Repayment label: bad when stage ``stage`` or litigation was first reached
    strictly after month 0 and before month ``horizon + 1``.

    ``Defaut_B`` / ``MP`` are 1 for a bad payer, ``BP`` is 1 for a good payer;
    ``Defaut_C`` is the plain test ``HMIN_R{stage}_min <= horizon``.
    """
    return _append(df, lambda c: _label_exprs(c, horizon, stage))


def occupation_classes(df: DataFrame) -> DataFrame:
    """Occupation class of holder and partner.

    Holder: an unlisted or null code gives NULL. Partner: code 0 gives NULL,
    any other unlisted code (null included) gives ``Else``.
    """
    return _append(df, _occupation_exprs)


def budget(df: DataFrame) -> DataFrame:
    """Active incomes, resources, charges, income left after charges (RAV),
    affordability ratios and amounts in currency units."""
    return _append(df, _budget_exprs, _resources_exprs, _rav_exprs, _ratio_exprs)


def ages(df: DataFrame) -> DataFrame:
    """Ages, job and bank seniority, years at address and number of children
    (uses the application year of ``TDPRDCREAT``)."""
    return _append(df, (_cohort_exprs, _age_exprs), _seniority_exprs)


def engineer_features(df: DataFrame) -> DataFrame:
    """Append every engineered column to the raw application columns, in one
    projection: key and entity, cohort months and activation horizon, decision
    and status flags, labels, occupation classes, budget and ratios, ages and
    seniorities."""
    return _append(
        df,
        (_key_exprs, _entity_exprs, _cohort_exprs, _decision_exprs, _status_exprs, _label_exprs, _occupation_exprs,
         _budget_exprs, _age_exprs),
        (_horizon_exprs, _decision_flag_exprs, _resources_exprs, _seniority_exprs),
        _rav_exprs,
        _ratio_exprs,
    )
