"""The reports' history against reports made anew after each landing, and corrected reports on a small table."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tradewind import analyses, jobs
from tradewind.plans.corrections import corrected_reports
from tradewind.plans.history import report_history

PARAMETERS = {"country": "Veltoria", "year": "2016", "flow": "Export"}


def record(country: str, year: int, price: object, category: str = "01_x", amount: int = 1, code: str = "010101", flow: str = "Export") -> str:
    return f"{country};{year};{code};text;{flow};{price};;kg;{amount};{category}"


def landed(spark, landings: list[list[str]]):
    day = lambda i: datetime.datetime(2024, 1, 1 + i, tzinfo=datetime.timezone.utc)
    rows = [(f"f{i}", at, day(i), text) for i, texts in enumerate(landings) for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, byte_offset long, landed_at timestamp, value string")


def test_history_equals_reports_after_each_landing(spark, scratch):
    landings = [
        [record("Veltoria", 2016, 4, amount=5), record("B", 2016, 7, amount=0)],
        [record("Veltoria", 2016, 6, amount=3), record("Veltoria", 2015, "NaN")],
        [record("Veltoria", 2016, 5, amount=4)],
        [record("B", 2016, "", "02_y", amount=9), record("Veltoria", 2016, -3, amount=5)],
    ]
    lines = landed(spark, landings)
    versions = []
    for i in range(len(landings)):
        lines.where(F.col("file_name") <= f"f{i}").write.mode("overwrite").parquet(f"{scratch}/{i}/trade_text.parquet")
        rows = jobs.all_reports_batch(spark, f"{scratch}/{i}", **PARAMETERS, output_base=f"{scratch}/out", echo=None).collect()
        versions.append({(r.report, *r.line.rsplit("\t", 1)) for r in rows})
    for batches, calls in ((1, [4]), (3, [4]), (2, [1, 1, 3, 4])):
        state = f"{scratch}/state{batches}"
        for end in calls:
            history = report_history(spark, lines.where(F.col("file_name") < f"f{end}"), state, batches, **PARAMETERS)
        rows = history.withColumn("first", F.dayofmonth("valid_from") - 1).withColumn("end", F.coalesce(F.dayofmonth("valid_to") - 1, F.lit(99))).collect()
        for i, expected in enumerate(versions):
            assert {(r.report, r.key, r.value) for r in rows if r.first <= i < r.end} == expected
        runs = sorted((r.report, r.key, r.first, r.end, r.value) for r in rows)
        # A run ends where the next one begins, with another value.
        assert all(b[2] == a[3] and b[4] != a[4] for a, b in zip(runs, runs[1:]) if a[:2] == b[:2])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_history_is_the_published_reports(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    current = analyses.report_history(spark, data_dir, **PARAMETERS).where("valid_to is null")
    reports = jobs.all_reports_batch(spark, data_dir, **PARAMETERS, echo=None)
    assert {(r.report, r.key, r.value) for r in current.collect()} == {(r.report, *r.line.rsplit("\t", 1)) for r in reports.collect()}


def test_corrected_reports(spark, scratch):
    lines = landed(spark, [
        [record("Old Isle", 2016, 4), record("Old Isle", 2016, 4), record("Old Isle", 2016, 8), "country_or_area;year"],
        [record("Old Isle", 2016, 4), record("old isle", 2016, 6), record("Old Isle", 2016, 99, "all_goods"), record("Old Isle", 2016, 2, ""), record("Old Isle", 2016, 3, "", code="9")],
    ])
    for _ in range(2):
        rows = corrected_reports(spark, lines, f"{scratch}/corrected", country="Old Isle", year="2016")
    got = {(r.report, r.key): (r.published, r.corrected) for r in rows.collect()}
    # Kept are the prices 4 and 8, 6 from the other spelling, and 2 and 3 from the lines without a category.
    assert got == {
        ("q1", "Old Isle"): ("5", "5"),
        ("q2", "2016"): ("6", "5"),
        ("q3", "01_x"): ("5", "4"),
        ("q3", "all_goods"): ("1", None),
        ("q4", "Export"): ("6", "5"),
        ("q5", "2016"): ("23.80", "4.60"),
        ("q6", "Old Isle"): ("min=4.00, max=99.00", "min=2.00, max=8.00"),
        ("q7", "2016"): ("23.80", "4.60"),
        ("q8", "2016\tOld Isle"): ("min=1.00, max=1.00", "min=1.00, max=1.00"),
        ("q8", "2016\told isle"): ("min=1.00, max=1.00", None),
    }
    written = [line for name in sorted(os.listdir(f"{scratch}/corrected/q3")) if name.startswith("part-") for line in open(f"{scratch}/corrected/q3/{name}")]
    assert written == ["01_x\t4\n"]
