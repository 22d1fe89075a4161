"""Column expressions shared by the loaders and the series jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spread_for_parsing(df):
    """Give a CPU-heavy parse at least one task per core: a scan with fewer
    partitions than the cluster's parallelism (a few large row groups) is
    spread round-robin first; a scan with enough partitions is left as is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def with_once(df, **exprs):
    """Add ``exprs`` as columns evaluated exactly once per row.

    The columns come out of a one-element generator, so the optimizer cannot
    push later filters below it and re-evaluate an expensive parse there.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))


def pad_zip(c="zip_code", width: int = 5) -> Column:
    """Left-pad a zip code with '0' to ``width`` characters (longer codes are kept)."""
    c = col_of(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def norm_state(c="state_code") -> Column:
    """Trim and upper-case a state code."""
    return F.upper(F.trim(col_of(c)))


def collapse_spaces(c) -> Column:
    """Trim and turn inner runs of white space into one space."""
    return F.trim(F.regexp_replace(col_of(c), r"\s+", " "))


def norm_county_name(c) -> Column:
    """Comparable county name: trimmed, spaces collapsed, case-folded, final
    'county' or 'parish' word removed."""
    folded = F.lower(collapse_spaces(c))
    return F.trim(F.regexp_replace(folded, r"(^|\s)(county|parish)$", ""))


def strip_cr(c) -> Column:
    """Remove one trailing carriage return (the CR of a CRLF line end)."""
    return F.regexp_replace(col_of(c), r"\r$", "")


def is_blank(c) -> Column:
    """True when the text is empty after trimming white space."""
    return F.length(F.regexp_replace(col_of(c), r"^\s+|\s+$", "")) == 0


def month_index(c="period") -> Column:
    """Months since year 0, so that consecutive month ends differ by 1."""
    c = col_of(c)
    return F.year(c) * 12 + F.month(c)


def month_end_shift(c, months) -> Column:
    """Month end ``months`` months away from the month of ``c``."""
    return F.last_day(F.add_months(col_of(c), months))


def date_lit(value: str | _dt.date) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def shortest_double_text(c) -> Column:
    """Render a double as the shortest decimal that reads back as the same
    value, with at least one digit after the point and never an exponent.

    The JVM's own rendering is used; where it has an exponent, the point is
    moved by that many digits.
    """
    c = col_of(c)
    plain = c.cast("string")
    exponent = F.regexp_extract(plain, r"E(-?\d+)$", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(plain, r"E.*$|[-.]", ""), r"0+$", "")
    sign = F.when(plain.startswith("-"), "-").otherwise("")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0"))
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(~plain.contains("E"), plain).when(exponent < 0, small).otherwise(large)
