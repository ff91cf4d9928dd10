"""The stored table of current demand. All records are made up for these tests."""

import datetime as dt

from loadcast.sources.current import read_current_demand, read_quarantine, update_current_demand
from loadcast.sources.schemas import DEMAND_RECORDS


def record(record_id, date, period, nd, hour, series="A"):
    return (record_id, series, "N", date, period, nd, None, "7", None, None, dt.datetime(2024, 5, 1, hour))


RECORDS = [
    record(1, "2024-04-01", "1", "100", 1), record(2, "2024-04-01", "1", "110", 5), record(3, "2024-04-01", "1", None, 5),
    record(4, "2024-4-1", " 2 ", "90.5", 2), record(5, "2024-04-02", "1", "80", 3), record(6, "2024-04-02", "1", "70", 2),
    record(7, "2024-02-30", "1", "60", 2), record(8, None, "x", "50", 2), record(9, "2024-04-03", None, "40", 2),
    record(10, "2024-04-01", "1", "5", 4, "a"),
]


def table(spark, root, batches):
    for batch in batches:
        update_current_demand(spark.createDataFrame(batch, DEMAND_RECORDS), str(root))
    return sorted(map(str, read_current_demand(spark, str(root)).collect()))


def test_order_split_and_repeats_of_batches_do_not_matter(spark, tmp_path):
    once = table(spark, tmp_path / "once", [RECORDS])
    assert once == table(spark, tmp_path / "many", [RECORDS[5:], RECORDS[2:6], RECORDS[2:6], RECORDS[:3][::-1]])
    rows = {(r.series_id, str(r.settlement_date), r.SETTLEMENT_PERIOD): r for r in read_current_demand(spark, str(tmp_path / "once")).collect()}
    assert len(rows) == 4
    first = rows["A", "2024-04-01", 1]
    assert (first.record_id, first.ND, first.revisions, first.first_fetched_at.hour) == (3, None, 2, 1)
    assert (rows["A", "2024-04-02", 1].ND, rows["A", "2024-04-01", 2].ND) == (80.0, 90.5)


def test_only_dates_of_a_batch_are_written_again(spark, tmp_path):
    root = tmp_path / "t"
    assert update_current_demand(spark.createDataFrame(RECORDS, DEMAND_RECORDS), str(root)) == 2
    assert update_current_demand(spark.createDataFrame([record(11, "2024-04-02", "1", "1", 9)], DEMAND_RECORDS), str(root)) == 1
    assert sorted(len(list(v.glob("settlement_date=*"))) for v in (root / "current").glob("version=*")) == [1, 2]
    assert read_current_demand(spark, str(root)).count() == 4


def test_an_update_that_did_not_end_is_not_seen(spark, tmp_path):
    before = table(spark, tmp_path / "t", [RECORDS])
    late = spark.createDataFrame([record(12, "2024-04-01", "1", "1", 9)], DEMAND_RECORDS)
    late.write.parquet(str(tmp_path / "t" / "current" / "version=unfinished" / "settlement_date=2024-04-01"))
    assert before == sorted(map(str, read_current_demand(spark, str(tmp_path / "t")).collect()))


def test_unusable_records_keep_their_text_and_a_reason(spark, tmp_path):
    table(spark, tmp_path, [RECORDS, RECORDS])
    rows = read_quarantine(spark, str(tmp_path)).orderBy("record_id").collect()
    assert [(r.record_id, r.SETTLEMENT_DATE, r.SETTLEMENT_PERIOD, r.reason) for r in rows] == [
        (7, "2024-02-30", "1", "no usable settlement date"), (8, None, "x", "no usable settlement date, no usable settlement period"),
        (9, "2024-04-03", None, "no usable settlement period")]
    assert read_current_demand(spark, str(tmp_path / "none")).count() == read_quarantine(spark, str(tmp_path / "none")).count() == 0
