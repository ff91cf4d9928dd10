"""Jobs that judge and complete the current readings of each series.

A reading is a row of ``current_rows`` (one per series, settlement date and period) with known demand ``ND``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.operators.clean import deal_out, settlement_timestamp
from loadcast.operators.stats import exact_percentiles
from loadcast.operators.windows import lag_columns
from loadcast.session import stage_table

HALF_HOUR = 1800
WEEK = 7 * 86_400
#: Days between a settlement date and the forecast dates whose features may use it.
DAYS_BACK = range(2, 9)
PERIOD = ("series_id", "settlement_date", "SETTLEMENT_PERIOD")


def complete_series(current: DataFrame) -> DataFrame:
    """Demand of every half hour from a series' first reading to its last, with the ``method`` that gave it.

    A missing half hour takes the mean of the readings one week before and after, or the one that is known, else a
    value on the straight line between its neighbours. Gaps of more than a week stay open. Time is true time, so clock
    changes make no gaps; of readings at one instant the one fetched last counts.
    """
    timed = settlement_timestamp(current.filter(F.col("ND").isNotNull())).withColumn("at", F.unix_seconds("utc_start"))
    known = timed.groupBy("series_id", "at").agg(F.max_by("ND", F.struct("fetched_at", "record_id")).alias("demand"))
    days = [("day", F.floor(F.col("at") / 86_400), F.col("day").asc())]
    known = stage_table(lag_columns(known, ["at", "demand"], [1], keys=["series_id"], order=[F.col("at").asc()], buckets=days), "known-demand")

    before, apart = F.col("at_lag_1h"), F.col("at") - F.col("at_lag_1h")
    missing = known.filter((apart > HALF_HOUR) & (apart <= WEEK)).withColumn(
        "missing", F.explode(F.sequence(before + HALF_HOUR, F.col("at") - 1, F.lit(HALF_HOUR).cast("bigint"))))
    line = F.col("demand_lag_1h") + (F.col("demand") - F.col("demand_lag_1h")) * (F.col("missing") - before) / apart
    missing = missing.select("series_id", "missing", line.alias("line"))
    week_away = missing.select("series_id", "missing", F.explode(F.array(F.col("missing") - WEEK, F.col("missing") + WEEK)).alias("at"))
    weekly = week_away.join(known.select("series_id", "at", "demand"), ["series_id", "at"]).groupBy("series_id", "missing").agg(F.avg("demand").alias("week"))
    estimates = missing.join(weekly, ["series_id", "missing"], "left").select(
        "series_id", F.col("missing").alias("at"), F.coalesce("week", "line").alias("demand"),
        F.when(F.col("week").isNotNull(), "week").otherwise("line").alias("method"))
    out = known.select("series_id", "at", "demand", F.lit("actual").alias("method")).unionByName(estimates)
    return out.select("series_id", F.timestamp_seconds("at").alias("utc_start"), "demand", "method")


def point_in_time_features(records: DataFrame) -> DataFrame:
    """Day-ahead training rows whose features use only what had landed at noon of the day before (``issued_at``).

    ``records`` are cleaned demand rows, all revisions included. Each half hour is aggregated once, to its current demand and
    its demand as known at each of the seven noons that may ask for it; no record is copied for a forecast date.
    Rows are dealt out by series and date before they are aggregated, so a task's share does not grow with the table.
    """
    landed = F.struct("fetched_at", "record_id")

    def known(days: int) -> Column:
        noon = F.timestamp_add("HOUR", F.lit(24 * (days - 1) + 12), F.col("settlement_date").cast("timestamp_ntz"))
        return F.max_by("ND", F.when(F.col("fetched_at") <= noon, landed)).alias(f"known_{days}d")

    usable = records.filter(F.col("settlement_date").isNotNull() & F.col("SETTLEMENT_PERIOD").isNotNull())
    usable = deal_out(usable.select(*PERIOD, "ND", "fetched_at", "record_id"), records.count(), "series_id", "settlement_date")
    half_hours = stage_table(usable.groupBy(*PERIOD).agg(F.max_by("ND", landed).alias("target"), *[known(d) for d in DAYS_BACK]), "known-at-noon")

    def used_on(days: int, **values: str) -> Column:
        names = ("target", "demand_2d", "demand_7d")
        return F.struct(F.date_add("settlement_date", days).alias("date"), *[(F.col(values[n]) if n in values else F.lit(None).cast("double")).alias(n) for n in names])

    uses = F.inline(F.array(used_on(0, target="target"), used_on(2, demand_2d="known_2d"), used_on(7, demand_7d="known_7d")))
    used = half_hours.select("series_id", "SETTLEMENT_PERIOD", uses).withColumnRenamed("date", "settlement_date")
    rows = (deal_out(used, 3 * half_hours.count(), "series_id", "settlement_date").groupBy(*PERIOD)
            .agg(*[F.max(c).alias(c) for c in ("target", "demand_2d", "demand_7d")]).filter(F.col("target").isNotNull()))
    days = half_hours.groupBy("series_id", "settlement_date").agg(
        *[F.struct(F.sum(f"known_{d}d").alias("total"), F.count(f"known_{d}d").alias("values")).alias(f"day_{d}") for d in DAYS_BACK])
    weeks = (days.select("series_id", F.inline(F.array(*[F.struct(F.date_add("settlement_date", d).alias("date"), f"day_{d}.total", f"day_{d}.values")
                                                         for d in DAYS_BACK])))
             .groupBy("series_id", F.col("date").alias("settlement_date"))
             .agg(F.try_divide(F.sum("total"), F.sum("values")).alias("week_mean"), F.sum("values").alias("week_values")))
    issued = F.timestamp_add("HOUR", F.lit(-12), F.col("settlement_date").cast("timestamp_ntz"))
    return rows.join(weeks, ["series_id", "settlement_date"], "left").select(
        *PERIOD, issued.alias("issued_at"), "target", "demand_2d", "demand_7d", "week_mean", F.coalesce("week_values", F.lit(0)).alias("week_values"))


def demand_anomalies(current: DataFrame, threshold: float = 6.0, days: int = 14) -> DataFrame:
    """Each reading against the median of its series at that period on nearby dates of the same kind of day.

    The distance is measured in the median distance of the series' readings. A window holds one period of one series,
    that is one row a day, however many readings there are.
    """
    day = F.unix_date("settlement_date")
    rows = current.filter(F.col("ND").isNotNull()).select(*PERIOD, "ND", day.alias("day"), (F.weekday("settlement_date") > 4).alias("weekend"))
    near = Window.partitionBy("series_id", "SETTLEMENT_PERIOD", "weekend").orderBy("day")
    peers = F.array_sort(F.concat(F.collect_list("ND").over(near.rangeBetween(-days, -1)), F.collect_list("ND").over(near.rangeBetween(1, days))))
    middle = (F.get("peers", F.floor((F.size("peers") - 1) / 2).cast("int")) + F.get("peers", F.floor(F.size("peers") / 2).cast("int"))) / 2
    rows = rows.withColumn("peers", peers).withColumn("expected_demand", F.when(F.size("peers") > 0, middle)).drop("peers", "day", "weekend")
    rows = stage_table(rows.withColumn("off", F.col("ND") - F.col("expected_demand")), "expected-demand")
    spread = exact_percentiles(rows.withColumn("away", F.abs("off")), ["series_id"], ["away"], {"spread": 0.5}, continuous=True).drop("_col")
    score = F.col("off") / (F.col("spread") + 0.000001)
    return rows.join(spread, "series_id", "left").select(
        *PERIOD, "ND", "expected_demand", score.alias("demand_anomaly_score"), F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("is_anomaly"))


def site_capacity(current: DataFrame, sites: DataFrame) -> DataFrame:
    """Each site's peak, its load factor and use of capacity, and its demand when its region draws most.

    ``sites`` has one row per series. Of equal peaks the earliest counts. A site without readings stays, with nulls.
    """
    place = F.struct("settlement_date", "SETTLEMENT_PERIOD")
    readings = current.filter(F.col("ND").isNotNull()).select(*PERIOD, "ND").join(sites.select("series_id", "region"), "series_id")
    readings = stage_table(readings, "site-readings")
    own = readings.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("readings"), F.max("ND").alias("peak_mw"), F.avg("ND").alias("mean"),
        F.min_by(place, F.struct(-F.col("ND"), "settlement_date", "SETTLEMENT_PERIOD")).alias("peak"))
    totals = readings.groupBy("region", "settlement_date", "SETTLEMENT_PERIOD").agg(F.round(F.sum("ND"), 3).alias("total"))
    peaks = totals.groupBy("region").agg(F.min_by(place, F.struct(-F.col("total"), "settlement_date", "SETTLEMENT_PERIOD")).alias("peak")).select("region", "peak.*")
    then = readings.join(peaks, ["region", "settlement_date", "SETTLEMENT_PERIOD"]).select("series_id", F.col("ND").alias("at_regional_peak_mw"))

    def ratio(value: str, by: str) -> Column:
        return F.when(F.col(by) > 0, F.col(value) / F.col(by))

    return sites.join(own, "series_id", "left").join(then, "series_id", "left").select(
        "series_id", "region", "capacity_mw", F.coalesce("readings", F.lit(0)).alias("readings"), "peak_mw",
        F.col("peak.settlement_date").alias("peak_date"), F.col("peak.SETTLEMENT_PERIOD").alias("peak_period"),
        ratio("mean", "peak_mw").alias("load_factor"), ratio("peak_mw", "capacity_mw").alias("utilisation"), "at_regional_peak_mw")
