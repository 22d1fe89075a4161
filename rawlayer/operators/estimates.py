"""Estimates over the current zip series: seasonal adjustment, forecasts, fills, clusters and rents.

Each works on the current series, where a zip has one row a month at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawlayer.functions.columns import month_index
from rawlayer.session import checkpoint_root


def one_in(key: Column, n: int) -> Column:
    """A fixed ``1/n`` of all keys, to be hidden from learning."""
    return F.pmod(F.xxhash64(key), F.lit(n)) == 0


def seasonal_adjust(cur: DataFrame, value: str = "inventory_raw", rounds: int = 3) -> DataFrame:
    """``value`` of every zip without its yearly pattern.

    The logarithm of a count is taken apart into a trend, the mean over a year
    around the month, and a season, the mean distance of a calendar month from
    the trend.  Each round takes the trend anew from the adjusted counts, which
    mends the ends of a series, where a whole year isn't to be had.  Returns
    ``zip_code``, ``period``, the value, ``season`` (the factor removed) and
    ``adjusted``.  All steps share one shuffle by zip.
    """
    zips, months = Window.partitionBy("zip_code"), Window.partitionBy("zip_code", "_month")
    year = zips.orderBy("_mi")
    v = cur.where(F.col(value) >= 0).select(
        "zip_code", "period", value, month_index("period").alias("_mi"), F.month("period").alias("_month"),
        F.log1p(F.col(value).cast("double")).alias("_log")).withColumn("_season", F.lit(0.0))
    for _ in range(rounds):
        level = F.col("_log") - F.col("_season")
        trend = (F.avg(level).over(year.rangeBetween(-6, 5)) + F.avg(level).over(year.rangeBetween(-5, 6))) / 2
        v = v.withColumn("_trend", trend)
        v = v.withColumn("_month_mean", F.avg(F.col("_log") - F.col("_trend")).over(months))
        v = v.withColumn("_season", F.col("_month_mean") - F.avg("_month_mean").over(zips))
    return v.select("zip_code", "period", value, F.exp("_season").alias("season"),
                    F.expm1(F.col("_log") - F.col("_season")).alias("adjusted"))


# How fast the level and the trend follow new values, and how much of a trend lasts a month.
SMOOTHING = np.array([(a, b, p) for a in (0.2, 0.4, 0.6, 0.8, 0.95) for b in (0.02, 0.1, 0.3) for p in (0.8, 0.9, 0.98)]).T


def _smoothed(values: np.ndarray, settings: np.ndarray, ahead: int) -> tuple[np.ndarray, np.ndarray]:
    """Damped exponential smoothing of a series with gaps, for all settings at
    once: the forecasts after its end, and the one-month errors (root mean square)."""
    follow, turn, last = settings
    level, trend = np.full(follow.shape, values[0]), np.zeros(follow.shape)
    squares, n = np.zeros(follow.shape), 0
    for value in values[1:]:
        expected = level + last * trend
        if np.isnan(value):
            level, trend = expected, last * trend
            continue
        squares, n = squares + (value - expected) ** 2, n + 1
        now = expected + follow * (value - expected)
        trend = last * trend + turn * (now - level - last * trend)
        level = now
    lasting = np.cumsum(last[None, :] ** np.arange(1, ahead + 1)[:, None], axis=0)
    return level + lasting * trend, np.sqrt(squares / max(n, 1))


def _forecast_zip(rows: pd.DataFrame, ahead: int) -> pd.DataFrame:
    rows = rows.sort_values("month")
    values = np.full(rows["month"].iloc[-1] - rows["month"].iloc[0] + 1, np.nan)
    values[rows["month"] - rows["month"].iloc[0]] = np.log(rows["value"])

    def best(series: np.ndarray) -> tuple[np.ndarray, float]:
        forecasts, errors = _smoothed(series, SMOOTHING, ahead)
        k = int(np.argmin(errors))
        return forecasts[:, k], float(errors[k])

    forecast, error = best(values)
    earlier, past = values[:-ahead], np.nan
    if len(earlier) > 2 * ahead:
        past = float(np.nanmean(np.abs(np.exp(best(earlier)[0] - values[-ahead:]) - 1)))
    steps = np.arange(1, ahead + 1)
    return pd.DataFrame({"zip_code": rows["zip_code"].iloc[0], "month": rows["month"].iloc[-1] + steps,
                         "forecast": np.exp(forecast), "low": np.exp(forecast - 1.28 * error * np.sqrt(steps)),
                         "high": np.exp(forecast + 1.28 * error * np.sqrt(steps)), "past_error": past})


def forecast(cur: DataFrame, value: str = "value_idx_all", ahead: int = 12) -> DataFrame:
    """``value`` of every zip for the ``ahead`` months after its last one.

    Damped exponential smoothing of the logarithm, with the settings that fit
    the zip's own history best.  ``low`` and ``high`` hold about four of five
    outcomes.  ``past_error`` is the mean share by which forecasts for the last
    ``ahead`` months, made from what came before, missed; null for short series.
    """
    series = cur.where((F.col(value) > 0) & (F.col(value) < float("inf"))).select(
        "zip_code", month_index("period").alias("month"), F.col(value).cast("double").alias("value"))
    found = series.groupBy("zip_code").applyInPandas(
        lambda rows: _forecast_zip(rows, ahead),
        "zip_code string, month int, forecast double, low double, high double, past_error double")
    month = F.last_day(F.make_date(F.floor((F.col("month") - 1) / 12).cast("int"), F.pmod(F.col("month") - 1, F.lit(12)) + 1, F.lit(1)))
    return found.select("zip_code", month.alias("period"), "forecast", "low", "high", F.nanvl("past_error", F.lit(None)).alias("past_error"))


def fill_gaps(cur: DataFrame, metrics: list[str], rank: int = 8, hidden: int = 20) -> DataFrame:
    """Missing values of ``metrics`` between a zip's first and last reported month.

    The logarithms of all series, a row for each zip and metric and a column for
    each month, are factorized to a low rank.  So a gap is filled from the months
    around it and from series that move alike.  One of ``hidden`` known values is
    hidden from learning and filled as well, as a check: such rows have the value
    in ``actual``.  Returns ``zip_code``, ``period``, ``metric``, ``filled`` and ``actual``.
    """
    checkpoint_root(cur.sparkSession)
    cells = cur.select("zip_code", "period", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ["zip_code", "period"], metrics, "metric", "actual")
    row = Window.partitionBy("zip_code", "metric")
    known = F.col("actual") > 0
    cells = cells.withColumns({
        "_learn": known & ~one_in(F.struct("zip_code", "period", "metric"), hidden), "_month": month_index("period")})
    cells = cells.withColumns({
        "_mean": F.avg(F.when(F.col("_learn"), F.log("actual"))).over(row),
        "_first": F.min(F.when(known, F.col("_month"))).over(row), "_last": F.max(F.when(known, F.col("_month"))).over(row)})
    cells = cells.where(F.col("_month").between(F.col("_first"), F.col("_last")) & F.col("_mean").isNotNull())
    cells = cells.withColumns({"_series": F.concat_ws(" ", "zip_code", "metric"), "_off": F.log("actual") - F.col("_mean")})
    numbered = StringIndexer(inputCol="_series", outputCol="_row").fit(cells).transform(cells).checkpoint()
    model = ALS(rank=rank, maxIter=10, regParam=0.002, userCol="_row", itemCol="_month", ratingCol="_off", seed=1,
                coldStartStrategy="drop").fit(numbered.where("_learn"))
    found = model.transform(numbered.where(~F.col("_learn") | F.col("_learn").isNull()))
    return found.select("zip_code", "period", "metric", F.exp(F.col("_mean") + F.col("prediction")).alias("filled"), "actual")


def cluster_shapes(cur: DataFrame, value: str = "value_idx_all", since: int = 2000, until: int = 2024,
                   clusters: int = 6) -> DataFrame:
    """Zips grouped by how their values moved, whatever their level.

    A zip's shape is the change of its mean value from each year to the next.
    Where it has none, the mean change of all zips stands in.  Returns
    ``zip_code``, ``cluster``, ``changes`` (the number of its own) and ``distance``
    to the middle of the cluster.
    """
    year = Window.partitionBy("zip_code").orderBy("year").rangeBetween(-1, -1)
    changes = (cur.where((F.col(value) > 0) & F.year("period").between(since, until))
               .groupBy("zip_code", F.year("period").alias("year")).agg(F.avg(F.log(value)).alias("mean"))
               .withColumn("change", F.col("mean") - F.first("mean").over(year)).where(F.col("change").isNotNull()))
    usual = dict(changes.groupBy("year").agg(F.avg("change")).collect())  # one row a year
    own = changes.groupBy("zip_code").agg(F.map_from_entries(F.collect_list(F.struct("year", "change"))).alias("own"))
    shape = F.array(*[F.coalesce(F.col("own")[y], F.lit(usual.get(y, 0.0))) for y in range(since + 1, until + 1)])
    shapes = own.select("zip_code", F.size("own").alias("changes"), array_to_vector(shape).alias("shape"))
    model = KMeans(k=clusters, seed=1, featuresCol="shape", predictionCol="cluster").fit(shapes)
    middles = F.array(*[F.array(*map(F.lit, map(float, c))) for c in model.clusterCenters()])
    gaps = F.zip_with(vector_to_array("shape"), F.get(middles, F.col("cluster")), lambda a, b: (a - b) * (a - b))
    return model.transform(shapes).select("zip_code", "cluster", "changes",
                                          F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda a, b: a + b)).alias("distance"))


def predict_rent(cur: DataFrame, rent: str = "rent_median_all", hidden: int = 5) -> DataFrame:
    """Rents for zips and months that have a home value but no rent.

    A linear model of the rent's logarithm: home value, value by area, the spread
    between the tiers, time and state.  One zip of ``hidden`` is never learned
    from; its known rents are predicted as a check and stand in ``actual``.
    Returns ``zip_code``, ``state_code``, ``period``, ``predicted`` and ``actual``.
    """
    spread = F.log(F.try_divide("value_idx_top_tier", "value_idx_bottom_tier"))
    area = F.log("value_per_sqft")
    rows = cur.where(F.col("value_idx_all") > 0).select(
        "zip_code", "state_code", "period", F.col(rent).alias("actual"), F.log("value_idx_all").alias("_value"),
        F.coalesce(spread, F.lit(0.0)).alias("_spread"), spread.isNull().cast("double").alias("_no_spread"),
        F.coalesce(area, F.lit(0.0)).alias("_area"), area.isNull().cast("double").alias("_no_area"),
        (month_index("period") / 12 - 2000).alias("_year"))
    rows = rows.withColumn("_log", F.when(F.col("actual") > 0, F.log("actual")))
    learned = rows.where(F.col("_log").isNotNull() & ~one_in(F.col("zip_code"), hidden))
    model = Pipeline(stages=[
        StringIndexer(inputCol="state_code", outputCol="_state", handleInvalid="keep"),
        OneHotEncoder(inputCol="_state", outputCol="_states", handleInvalid="keep"),
        VectorAssembler(inputCols=["_value", "_spread", "_no_spread", "_area", "_no_area", "_year", "_states"], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_log", predictionCol="_predicted", regParam=0.001)]).fit(learned)
    asked = rows.where(F.col("_log").isNull() | one_in(F.col("zip_code"), hidden))
    return model.transform(asked).select("zip_code", "state_code", "period", F.exp("_predicted").alias("predicted"), "actual")
