"""The stream of new records accepts the same lines however landings are grouped, also after a restart."""

from __future__ import annotations

import datetime
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tradewind.streaming.new_records import LINE_SCHEMA, accepted_lines, start_new_records
from tradewind.streaming.reports import run_until_caught_up


def test_copies_are_left_out_for_some_days(spark, scratch):
    pick = random.Random(1)
    start = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    rows, day = [], 0
    for i in range(14):
        day += pick.choice([0, 1, 5, 10, 12])
        texts = ["country_or_area;year", "", *(pick.choice(["a", "A", " a", "b", "c;d", f"own {i}"]) for _ in range(5))]
        rows += [(f"f{i:02d}", at, text, start + datetime.timedelta(days=day)) for at, text in enumerate(texts)]
    accepted: dict[str, datetime.datetime] = {}
    expected = []
    for name, at, text, landed in sorted(rows, key=lambda r: (r[3], r[0], r[1])):
        if text and not text.startswith("country") and not (text in accepted and landed - accepted[text] <= datetime.timedelta(days=10)):
            accepted[text] = landed
            expected.append((name, at, text))
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    for n, ends in enumerate([[14], [1, 2, 3, 9, 9, 14]]):
        landing, output, checkpoint = (f"{scratch}/{kind}{n}" for kind in ("landing", "accepted", "checkpoint"))
        for first, end in zip([0, *ends], ends):
            lines.where(F.col("file_name").between(f"f{first:02d}", f"f{end - 1:02d}")).write.mode("append").parquet(landing)
            run_until_caught_up(start_new_records(spark, landing, output, checkpoint, days=10))
        assert sorted((r.file_name, r.byte_offset, r.value) for r in accepted_lines(spark, output).collect()) == sorted(expected)
    # A batch that was written but not recorded is written again, not added.
    commits = Path(checkpoint, "commits")
    last = max(int(file.name) for file in commits.iterdir() if file.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)
    run_until_caught_up(start_new_records(spark, landing, output, checkpoint, days=10))
    assert sorted((r.file_name, r.byte_offset, r.value) for r in accepted_lines(spark, output).collect()) == sorted(expected)


def test_old_batches_are_skipped_by_their_landing_times(spark, scratch):
    landing, output, checkpoint = (f"{scratch}/{kind}" for kind in ("landing", "accepted", "checkpoint"))
    before = spark.conf.get("spark.sql.parquet.outputTimestampType")
    for month in (1, 6):
        rows = [(f"f{month}", at, f"line {at}", datetime.datetime(2024, month, 1)) for at in range(3)]
        spark.createDataFrame(rows, LINE_SCHEMA).write.mode("append").parquet(landing)
        run_until_caught_up(start_new_records(spark, landing, output, checkpoint, days=30))
    for file in Path(output).glob("*/part-*.parquet"):
        stored = pq.ParquetFile(file).metadata
        times = [column for group in range(stored.num_row_groups) for column in map(stored.row_group(group).column, range(stored.num_columns)) if column.path_in_schema == "landed_at"]
        assert all(column.physical_type == "INT64" and column.statistics.has_min_max for column in times)
    assert accepted_lines(spark, output).count() == 6
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == before
