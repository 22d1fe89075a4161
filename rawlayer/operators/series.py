"""Monthly series analytics over current rows.

Per-region windows (``partitionBy`` a zip or a state) are only applied to
*current* rows, where a region holds at most one row per month; their size is
bounded by the number of months, not by the data volume.  Groupings that can
grow with the data (state and month, county and month, metro and month) use
partial aggregation or the bucketed exact median of
:mod:`rawlayer.operators.numbering`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawlayer.functions.columns import date_lit, month_end_shift, month_index
from rawlayer.operators.numbering import exact_median

VALUE = "value_idx_all"


def _valued(cur: DataFrame, value: str = VALUE, extra=()) -> DataFrame:
    return cur.where(F.col(value).isNotNull()).select(
        "zip_code", "period", *extra, F.col(value).alias("value"), month_index("period").alias("_mi"))


def _months_back(key: str, months: int):
    return Window.partitionBy(key).orderBy("_mi").rangeBetween(-months, -months)


def zip_yoy_change(cur: DataFrame) -> DataFrame:
    """Value against the same month a year before, when both are reported."""
    v = _valued(cur)
    prev = F.first("value").over(_months_back("zip_code", 12))
    out = v.withColumn("prev_value", prev).where(F.col("prev_value").isNotNull())
    return out.select("zip_code", "period", "value", "prev_value",
                      (F.try_divide("value", "prev_value") - 1).alias("yoy"))


def state_mom_change(state_cur: DataFrame) -> DataFrame:
    """Month-over-month change of each state's index (previous month end must be reported)."""
    v = state_cur.where(F.col(VALUE).isNotNull()).select(
        "state_code", "period", F.col(VALUE).alias("value"), month_index("period").alias("_mi"))
    out = v.withColumn("prev_value", F.first("value").over(_months_back("state_code", 1)))
    out = out.where(F.col("prev_value").isNotNull())
    return out.select("state_code", "period", "value", "prev_value",
                      (F.try_divide("value", "prev_value") - 1).alias("mom"))


def state_index_rebased(state_cur: DataFrame, base_period: str = "2000-01-31") -> DataFrame:
    """Index rebased to 100 at ``base_period`` for states reporting that month."""
    base = F.first(F.when(F.col("period") == date_lit(base_period), F.col(VALUE)), ignorenulls=True)
    v = state_cur.where(F.col(VALUE).isNotNull()).withColumn(
        "_base", base.over(Window.partitionBy("state_code")))
    return v.where(F.col("_base").isNotNull()).select(
        "state_code", "period", F.try_divide(100 * F.col(VALUE), F.col("_base")).alias("index_2000"))


def rolling_mean(cur: DataFrame, months: int = 12) -> DataFrame:
    """Trailing ``months``-month mean of the zip index (non-null values only)."""
    v = _valued(cur)
    w = Window.partitionBy("zip_code").orderBy("_mi").rangeBetween(-(months - 1), 0)
    return v.select("zip_code", "period",
                    F.count("value").over(w).alias("n_months"),
                    F.avg("value").over(w).alias("mean_12m"))


def zip_anomaly_months(cur: DataFrame, factor: float = 5.0) -> DataFrame:
    """Monthly changes above ``factor`` times the zip's median absolute change."""
    v = _valued(cur)
    prev = F.first("value").over(_months_back("zip_code", 1))
    changes = v.withColumn("_prev", prev).where(F.col("_prev").isNotNull()).select(
        "zip_code", "period", (F.try_divide("value", "_prev") - 1).alias("change"))
    typical = F.median(F.abs("change")).over(Window.partitionBy("zip_code"))
    out = changes.withColumn("typical", typical)
    return out.where((F.col("typical") > 0) & (F.abs("change") > factor * F.col("typical"))) \
        .select("zip_code", "period", "change", "typical")


def zip_series_gaps(cur: DataFrame) -> DataFrame:
    """Span of each zip's reported values and the month ends missing inside it."""
    v = cur.where(F.col(VALUE).isNotNull())
    agg = v.groupBy("zip_code").agg(F.min("period").alias("first_period"),
                                    F.max("period").alias("last_period"),
                                    F.count(F.lit(1)).alias("_have"))
    months = (month_index("last_period") - month_index("first_period") + 1).cast("bigint")
    return agg.select("zip_code", "first_period", "last_period", months.alias("months"),
                      (months - F.col("_have")).alias("missing"))


def forward_fill(cur: DataFrame, end: str = "2024-12-31") -> DataFrame:
    """Gap-free monthly zip index up to ``end``, carrying the last value forward.

    Each reported month emits itself and the unreported month ends before the
    next report, so the fill needs one per-zip window and no grid join.
    """
    v = _valued(cur)
    end_mi = month_index(date_lit(end))
    next_mi = F.lead("_mi").over(Window.partitionBy("zip_code").orderBy("_mi"))
    v = v.withColumn("_stop", F.coalesce(next_mi - 1, end_mi))
    v = v.where(F.col("_mi") <= end_mi)
    steps = F.sequence(F.lit(0), (F.least(F.col("_stop"), end_mi) - F.col("_mi")).cast("int"))
    out = v.select("zip_code", "period", "value", F.explode(steps).alias("_k"))
    return out.select("zip_code", month_end_shift("period", F.col("_k")).alias("period"),
                      F.col("value").alias("value_idx_all"), (F.col("_k") > 0).alias("filled"))


def peak_to_trough(cur: DataFrame) -> DataFrame:
    """Each zip's deepest fall in value: its size, the peak before it, the trough and
    the month in which the peak was regained (null if it wasn't).

    Values that aren't above 0 are ignored.  Of equal falls the earliest counts, and
    of equal peaks the latest.  Zips that never fell are left out.  The running peak,
    the trough and the recovery all use one order within a zip.
    """
    zips = Window.partitionBy("zip_code")
    v = cur.where(F.col(VALUE) > 0).select("zip_code", "period", F.col(VALUE).alias("value"))
    v = v.withColumn("_peak", F.max(F.struct("value", "period")).over(zips.orderBy("period")))
    v = v.withColumn("_fall", 1 - F.col("value") / F.col("_peak.value"))
    deepest = F.max_by(F.struct("_fall", "period", "value", "_peak"), F.struct("_fall", -F.unix_date("period")))
    v = v.withColumn("_low", deepest.over(zips)).where(F.col("_low._fall") > 0)
    regained = (F.col("period") > F.col("_low.period")) & (F.col("value") >= F.col("_low._peak.value"))
    out = v.groupBy("zip_code").agg(F.first("_low").alias("_low"), F.min(F.when(regained, F.col("period"))).alias("recovered_period"))
    return out.select("zip_code", F.col("_low._fall").alias("fall"), F.col("_low._peak.period").alias("peak_period"),
                      F.col("_low._peak.value").alias("peak_value"), F.col("_low.period").alias("trough_period"),
                      F.col("_low.value").alias("trough_value"), "recovered_period")


def latest_values(cur: DataFrame, metrics: list[str]) -> DataFrame:
    """Latest non-null value of each metric per zip, with its month."""
    longv = cur.select("zip_code", "period", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ])).alias("m")).select("zip_code", "period", "m.metric", "m.value").where(F.col("value").isNotNull())
    latest = longv.groupBy("zip_code", "metric").agg(
        F.max(F.struct("period", "value")).alias("s"))
    return latest.select("zip_code", "metric", "s.period", "s.value")


def ratio_per_row(cur: DataFrame, num: Column, den: str, name: str, keep_when: Column) -> DataFrame:
    return cur.where(keep_when).select("zip_code", "state_code", "period", F.try_divide(num, F.col(den)).alias(name))


def gross_rent_yield(cur: DataFrame) -> DataFrame:
    """Twelve months of median rent over the home value index."""
    keep = F.col("rent_median_all").isNotNull() & F.col(VALUE).isNotNull() & (F.col(VALUE) > 0)
    return ratio_per_row(cur, 12 * F.col("rent_median_all"), VALUE, "gross_yield", keep)


def months_of_supply(cur: DataFrame) -> DataFrame:
    """Seasonally adjusted inventory over monthly sales."""
    keep = F.col("inventory_sa").isNotNull() & F.col("sale_count").isNotNull() & (F.col("sale_count") > 0)
    return ratio_per_row(cur, F.col("inventory_sa").cast("double"), "sale_count", "months_supply", keep)


def top_growth_by_state(cur: DataFrame, start: str = "2019-12-31", end: str = "2024-12-31",
                        k: int = 5) -> DataFrame:
    """Top ``k`` zips per state by growth of the index between two month ends."""
    at = lambda d, c: F.max(F.when(F.col("period") == date_lit(d), F.col(c)))
    per_zip = cur.where(F.col("period").isin(date_lit(start), date_lit(end))).groupBy("zip_code").agg(
        at(end, VALUE).alias("_end"), at(start, VALUE).alias("_start"),
        at(end, "state_code").alias("state_code"))
    g = per_zip.where(F.col("_end").isNotNull() & F.col("_start").isNotNull()).select(
        "state_code", "zip_code", (F.try_divide("_end", "_start") - 1).alias("growth"))
    w = Window.partitionBy("state_code").orderBy(F.col("growth").desc(), F.col("zip_code"))
    ranked = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("state_code", F.col("rank").cast("int"), "zip_code", "growth")


def state_median_from_zips(cur: DataFrame) -> DataFrame:
    """Monthly median of current zip index values per state."""
    v = cur.where(F.col(VALUE).isNotNull()).select("state_code", "period", VALUE)
    med = exact_median(v, VALUE, ["state_code", "period"], count_name="zips")
    return med.select("state_code", "period", F.col("zips").cast("bigint"), "median_value")


def tier_spread(cur: DataFrame) -> DataFrame:
    """Median top-tier over bottom-tier value ratio per state and calendar year."""
    keep = (F.col("value_idx_top_tier").isNotNull() & F.col("value_idx_bottom_tier").isNotNull()
            & (F.col("value_idx_bottom_tier") > 0))
    s = cur.where(keep).select(
        "state_code", F.year("period").alias("year"),
        F.try_divide("value_idx_top_tier", "value_idx_bottom_tier").alias("spread"))
    med = exact_median(s, "spread", ["state_code", "year"], name="median_spread", count_name="rows")
    return med.select("state_code", F.col("year").cast("int"), F.col("rows").cast("bigint"), "median_spread")


def state_consistency(state_cur: DataFrame, zip_medians: DataFrame) -> DataFrame:
    """Published state index against the median of its zips per month."""
    s = state_cur.where(F.col(VALUE).isNotNull()).select(
        "state_code", "period", F.col(VALUE).alias("state_value"))
    z = zip_medians.select("state_code", "period", F.col("median_value").alias("zip_median"))
    j = s.join(z, ["state_code", "period"], "inner")
    return j.select("state_code", "period", "state_value", "zip_median",
                    F.try_divide("zip_median", "state_value").alias("ratio"))


def unpivot_metrics(cur: DataFrame, metrics: list[str], ids=("zip_code", "state_code", "period")) -> DataFrame:
    """One row per id and metric with a non-null value (as double)."""
    typed = cur.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    longv = typed.unpivot(list(ids), metrics, "metric", "value")
    return longv.where(F.col("value").isNotNull())


def metric_coverage(cur: DataFrame, metrics: list[str]) -> DataFrame:
    """Per metric and month: zips reporting a value and their share of the month's zips."""
    per_period = cur.groupBy("period").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(m).alias(m) for m in metrics])
    longv = per_period.unpivot(["period", "_rows"], metrics, "metric", "zips")
    return longv.where(F.col("zips") > 0).select(
        "metric", "period", F.col("zips").cast("bigint"),
        (F.col("zips") / F.col("_rows")).alias("share"))


def metric_stats(cur: DataFrame, metrics: list[str]) -> DataFrame:
    """Count, range, mean and sample standard deviation of every metric."""
    aggs = []
    for m in metrics:
        c = F.col(m).cast("double")
        aggs.append(F.struct(F.lit(m).alias("metric"), F.count(c).alias("values"),
                             F.min(c).alias("min_value"), F.max(c).alias("max_value"),
                             F.avg(c).alias("mean_value"), F.stddev_samp(c).alias("stddev_value")))
    one = cur.agg(F.array(*aggs).alias("s"))
    return one.select(F.explode("s").alias("s")).select("s.*")


def null_profile(rows: DataFrame) -> DataFrame:
    """Nulls per column over all rows."""
    aggs = [F.struct(F.lit(c).alias("column_name"),
                     F.sum(F.col(c).isNull().cast("bigint")).alias("nulls")) for c in rows.columns]
    one = rows.agg(F.count(F.lit(1)).alias("rows"), F.array(*aggs).alias("s"))
    out = one.select("rows", F.explode("s").alias("s")).select(
        "s.column_name", "rows", F.coalesce("s.nulls", F.lit(0)).alias("nulls"))
    return out.withColumn("null_share", F.col("nulls") / F.col("rows"))
