"""Properties of the distributed numbering and the blocked windows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from loadcast.operators import clean as cl
from loadcast.operators import numbering as nb
from loadcast.operators import windows as win
from loadcast.sources.tables import read_table


def _series(spark, folder):
    return cl.series_rows(cl.clean_demand(read_table(spark, folder, "demand_records")))


def _plain(series):
    w = Window.partitionBy("series_id").orderBy(*cl.series_order())
    return series.select("record_id", F.lag("ND", 1).over(w).alias("l1"), F.lag("ND", 168).over(w).alias("l168"),
                         F.avg("ND").over(w.rowsBetween(-167, 0)).alias("m168"),
                         F.stddev_samp("ND").over(w.rowsBetween(-23, 0)).alias("s24"))


def test_small_blocks_equal_plain_window(spark, odd):
    series = _series(spark, odd)
    blocked = win.series_window_features(series, "ND", lags=(1, 168), means=(168,), stds=(24,), rate=False,
                                         block_rows=37)
    joined = blocked.join(_plain(series), "record_id")
    bad = joined.filter(~F.col("demand_lag_1h").eqNullSafe(F.col("l1")) | ~F.col("demand_lag_168h").eqNullSafe(F.col("l168"))
                        | (F.abs(F.col("demand_ma_168h") - F.col("m168")) > 1e-6)
                        | (F.abs(F.coalesce(F.col("demand_std_24h"), F.lit(-1.0)) - F.coalesce(F.col("s24"), F.lit(-1.0))) > 1e-6))
    assert blocked.count() == series.count()
    assert bad.count() == 0


def test_numbering_matches_row_number_and_survives_repartition(spark, tiny):
    series = _series(spark, tiny)
    ours = nb.number_rows(series.repartition(5), ("series_id",), cl.series_order(), cl.day_bucket())
    w = Window.partitionBy("series_id").orderBy(*cl.series_order())
    ref = series.select("record_id", F.row_number().over(w).alias("rn"))
    assert ours.join(ref, "record_id").filter(F.col(nb.ROW_NUMBER) != F.col("rn")).count() == 0


def test_global_positions_are_a_permutation(spark, odd):
    out = cl.sort_chronological(cl.clean_demand(read_table(spark, odd, "demand_records")))
    stats = out.agg(F.min("position"), F.max("position"), F.countDistinct("position"), F.count("*")).first()
    assert stats[0] == 1 and stats[1] == stats[3] and stats[2] == stats[3]


def test_future_rows_do_not_change_earlier_lags(spark, tiny):
    series = _series(spark, tiny)
    cut = series.agg(F.max("timestamp")).first()[0] - dt.timedelta(days=2)
    early = series.filter(F.col("timestamp") <= F.lit(cut))
    full = win.series_window_features(series, "ND", means=(24,), stds=(), rate=True)
    part = win.series_window_features(early, "ND", means=(24,), stds=(), rate=True)
    cols = ["demand_lag_1h", "demand_lag_24h", "demand_lag_168h", "demand_ma_24h", "demand_rate_1h"]
    joined = part.alias("p").join(full.alias("f"), "record_id")
    cond = None
    for c in cols:
        differs = ~F.col(f"p.{c}").eqNullSafe(F.col(f"f.{c}"))
        cond = differs if cond is None else cond | differs
    assert joined.filter(cond).count() == 0


def test_series_never_mix(spark):
    rng = random.Random(7)
    rows = []
    for s in ("A", "B"):
        for i in range(60):
            rows.append((len(rows) + 1, s, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=30 * i),
                         dt.datetime(2024, 1, 5), float(rng.randint(0, 100)) if s == "A" else -1.0))
    df = spark.createDataFrame(rows, "record_id long, series_id string, timestamp timestamp_ntz, "
                                     "fetched_at timestamp_ntz, ND double")
    out = win.series_window_features(df, "ND", lags=(1, 24), means=(24,), stds=(), rate=False, block_rows=7)
    b = out.filter(F.col("series_id") == "B").agg(F.max("demand_lag_1h"), F.min("demand_lag_1h"), F.max("demand_ma_24h")).first()
    assert tuple(b) == (-1.0, -1.0, -1.0)


def test_past_only_means_equal_plain_window(spark, odd):
    series = _series(spark, odd)
    ours = win.series_window_features(series, "ND", lags=(), means=(24, 168), stds=(), rate=False,
                                      means_current=False, block_rows=53)
    w = Window.partitionBy("series_id").orderBy(*cl.series_order())
    ref = series.select("record_id", F.avg("ND").over(w.rowsBetween(-24, -1)).alias("r24"),
                        F.avg("ND").over(w.rowsBetween(-168, -1)).alias("r168"))
    joined = ours.join(ref, "record_id")
    bad = joined.filter((F.abs(F.coalesce("demand_ma_24h", F.lit(-1.0)) - F.coalesce("r24", F.lit(-1.0))) > 1e-6)
                        | (F.abs(F.coalesce("demand_ma_168h", F.lit(-1.0)) - F.coalesce("r168", F.lit(-1.0))) > 1e-6))
    assert bad.count() == 0
