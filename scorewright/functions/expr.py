"""Scalar column expressions: nulls and NaN, guarded division, dates, hashing, text.

All of these are native Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL; other values pass unchanged."""
    c = col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def finite_or_null(c: str | Column) -> Column:
    """NaN and plus or minus infinity become NULL."""
    c = nan_to_null(c)
    return F.when(c.isin(INF, -INF), F.lit(None).cast("double")).otherwise(c)


def is_missing(c: str | Column, is_double: bool) -> Column:
    """Null, or NaN for floating columns."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def normalise_nan(df, columns: Iterable[str] | None = None):
    """Replace NaN by NULL in the given (default: all) floating columns."""
    names = set(columns) if columns is not None else None
    exprs = {
        f.name: nan_to_null(f.name)
        for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType)) and (names is None or f.name in names)
    }
    return df.withColumns(exprs) if exprs else df


def signed_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den where a non-zero number over zero gives plus or minus infinity
    by its sign, 0 / 0 gives NULL, and a NULL operand gives NULL."""
    num, den = col(num), col(den)
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den == 0, F.when(num > 0, F.lit(INF)).when(num < 0, F.lit(-INF)))
        .otherwise(F.try_divide(num.cast("double"), den.cast("double")))
    )


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when the divisor is zero or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def month_from_yyyymmdd(c: str | Column) -> Column:
    """First day of the month named by the first six digits of a YYYYMMDD
    number; NULL when that month is not a valid calendar month.

    Eight-digit numbers take an arithmetic path (no text parsing); any other
    width is read through its text, so the rule holds for every value."""
    x = col(c).cast("bigint")
    eight = x.between(10_000_000, 99_999_999)
    month = ((x / 100).cast("bigint") % 100).cast("int")
    year = (x / 10_000).cast("bigint").cast("int")
    text = x.cast("string")
    return (F.when(eight & month.between(1, 12), F.make_date(year, month, F.lit(1)))
            .when(eight, F.lit(None).cast("date"))
            .otherwise(F.try_to_date(F.substring(text, 1, 6), "yyyyMM")))


def may_fall_in_months(c: str | Column, first: dt.date, last: dt.date | None = None) -> Column:
    """Whether a YYYYMMDD number can lie in the months from ``first`` to ``last``.

    It holds for every row that ``month_from_yyyymmdd`` puts in these months. As it compares
    the stored column with constants, the scan can use it to skip data."""
    x = col(c)
    inside = x >= first.year * 10_000 + first.month * 100
    if last is not None:
        inside = inside & (x <= last.year * 10_000 + last.month * 100 + 99)
    return inside | (x < 10_000_000) | (x > 99_999_999)


def months_apart(later: str | Column, earlier: str | Column) -> Column:
    """12 x year difference + month difference, as an integer."""
    later, earlier = col(later), col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("int")


def text_date(c: str | Column, fmt: str) -> Column:
    """The date a text holds in a format of DD, MM and YYYY with signs between, such as DD/MM/YYYY; else NULL.

    Leading zeros of day and month may be missing. The whole text must be the date, and the day must exist."""
    shape = re.sub("DD|MM", "[0-9]{1,2}", re.sub("YYYY", "[0-9]{4}", re.sub(r"([^DMY])", r"\\\1", fmt)))
    java = fmt.replace("DD", "d").replace("MM", "M").replace("YYYY", "yyyy")
    return F.when(col(c).rlike(f"\\A{shape}\\z"), F.try_to_timestamp(col(c), F.lit(java)).cast("date"))


def text_in_years(c: str | Column, fmt: str, first: int, last: int, most: int = 20) -> Column:
    """True wherever :func:`text_date` lies in these years, and for some other texts.

    Plain comparisons of the start or end of the text, which a Parquet scan can evaluate itself; no condition
    for more than ``most`` years, or if the year stands in the middle."""
    side = Column.startswith if fmt.startswith("YYYY") else Column.endswith if fmt.endswith("YYYY") else None
    if side is None or not 0 <= last - first < most:
        return F.lit(True)
    return reduce(Column.__or__, [side(col(c), f"{year:04d}") for year in range(first, last + 1)])


def full_year(two_digit: str | Column, pivot: int) -> Column:
    """A two-digit year v becomes 1900 + v when v > pivot, else 2000 + v."""
    v = col(two_digit).cast("double")
    return F.when(v > pivot, v + 1900).when(v.isNotNull(), v + 2000)


def code_lookup(c: str | Column, classes: Mapping[str, Iterable[int]]) -> Column:
    """Class of a code through a literal map; NULL when the code is not listed."""
    pairs = []
    for name, codes in classes.items():
        for code in codes:
            pairs += [F.lit(int(code)), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), col(c).cast("int"))


def seeded_hash(seed: int, *parts: str | Column) -> Column:
    """A 60-bit pseudo-random number fixed by the seed and the given values.

    Uses the first 15 hex digits of md5('seed:part1|part2|...'); nulls are
    written as the text 'null' so that every row hashes.
    """
    texts = [F.coalesce(col(p).cast("string"), F.lit("null")) for p in parts]
    payload = F.concat(F.lit(f"{seed}:"), F.concat_ws("|", *texts))
    return F.conv(F.substring(F.md5(payload), 1, 15), 16, 10).cast("bigint")


def plain_number_text(c: str | Column) -> Column:
    """Decimal text of a number without exponent or trailing zeros (1500.5, 20000, -0.25), for any size;
    infinities are written as Infinity and -Infinity."""
    text = col(c).cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    # Very large and very small numbers come as d.ddE±n: the point moves n places.
    digits = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "E.*$", ""), "[-.]", ""), "(?<=.)0+$", "")
    places = F.regexp_extract(text, "E(-?[0-9]+)$", 1).try_cast("int")
    whole = F.rpad(digits, places + 1, "0")  # cut to the digits before the point, or filled up
    fraction = F.substring(digits, places + 2, F.length(digits))
    large = F.concat(sign, whole, F.when(F.length(fraction) > 0, F.concat(F.lit("."), fraction)).otherwise(""))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -places - 1), digits)
    return F.when(col(c) == 0, "0").when(places > 0, large).when(places < 0, small).otherwise(trimmed)


def level_text(c: str | Column, is_floating: bool) -> Column:
    """Text of a level: strings as stored, integers in digits, doubles plain."""
    return plain_number_text(c) if is_floating else col(c).cast("string")
