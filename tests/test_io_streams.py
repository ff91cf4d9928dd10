"""Folder reading, partitioned writes and stream restarts."""

import datetime as dt
import json

from pyspark.sql import functions as F

from loadcast.operators import clean as cl
from loadcast.sources import io
from loadcast.sources.schemas import CLEAN_DEMAND, DEMAND_RECORDS
from loadcast.sources.tables import read_table
from loadcast.streaming import ingest as sin


def test_read_dataset_mixed_formats(spark, tiny, tmp_path):
    demand = read_table(spark, tiny, "demand_records")
    folder = str(tmp_path / "raw")
    part = F.pmod(F.hash("record_id"), F.lit(2))
    demand.filter(part == 0).write.parquet(f"{folder}/x/y")
    (demand.filter(part == 1).select(*reversed(demand.columns)).write
     .options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
              timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .csv(f"{folder}/z"))
    (tmp_path / "raw" / "notes.json").write_text(json.dumps({"a": 1}))
    got = io.read_dataset(spark, folder, DEMAND_RECORDS)
    # In CSV an empty field reads as null; Parquet keeps empty text.
    empty_to_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                     for c, t in demand.dtypes]
    want = demand.filter(part == 0).unionByName(demand.filter(part == 1).select(*empty_to_null)).distinct()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_read_dataset_skip_or_fail_on_corrupt_file(spark, tiny, tmp_path):
    folder = tmp_path / "bad"
    read_table(spark, tiny, "demand_records").limit(10).write.parquet(str(folder / "ok"))
    (folder / "broken.parquet").write_bytes(b"not parquet at all")  # made-up corrupt file
    assert io.read_dataset(spark, str(folder), DEMAND_RECORDS, on_error="skip").count() == 10
    try:
        io.read_dataset(spark, str(folder), DEMAND_RECORDS, on_error="fail").count()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_raw_partitions_round_trip_and_append(spark, tiny, tmp_path):
    clean = cl.clean_demand(read_table(spark, tiny, "demand_records"))
    root = str(tmp_path)
    io.write_raw(clean, root, "neso_energy_data")
    back = io.read_raw(spark, root, "neso_energy_data", CLEAN_DEMAND)
    assert back.drop("year", "month", "day").exceptAll(clean).count() == 0
    assert back.count() == clean.count()
    paths = [p.name for p in (tmp_path / "neso_energy_data").iterdir() if p.name.startswith("year=")]
    assert paths and all(len(p) == len("year=2024") or "DEFAULT" in p for p in paths)
    io.write_raw(clean, root, "neso_energy_data")
    assert io.read_raw(spark, root, "neso_energy_data", CLEAN_DEMAND).count() == 2 * clean.count()


def test_stream_ingest_equals_batch_decode(spark, tiny, tmp_path):
    raw, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    for _ in range(2):
        sin.stream_ingest(spark, tiny, raw, ckpt, files="feed_responses.parquet")
    got = sin.read_stream_output(spark, raw)
    batch = sin.typed_demand_records(read_table(spark, tiny, "feed_responses"))
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0
