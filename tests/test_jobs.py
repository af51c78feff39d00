"""Jobs whose results have no exact SQL statement, and invariants across jobs."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

import pytest

from tests.conftest import data_root, duck_rows
from tradewind import jobs

PRICES_BY_YEAR_SQL = f"""
SELECT year, price FROM ({jobs.TRADE_ROWS_AS_TRADES_SQL})
WHERE year <> '' AND price IS NOT NULL AND NOT isnan(price)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_are_group_values_near_the_exact_rank(spark, folder):
    sf001 = os.path.join(data_root(), folder)
    got = {r["year"]: r for r in jobs.approx_value_quantiles_by_year(spark, sf001).collect()}
    groups: dict[str, list[float]] = {}
    for year, price in duck_rows(sf001, PRICES_BY_YEAR_SQL):
        groups.setdefault(year, []).append(price)
    assert set(got) == set(groups)
    for year, values in groups.items():
        values.sort()
        n = len(values)
        assert got[year]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[year][col]
            lowest = sum(1 for x in values if x < v) + 1
            highest = sum(1 for x in values if x <= v)
            target = math.ceil(q * n)
            assert highest >= lowest, f"{year} {col}={v} is not a value of the group"
            assert lowest - 0.01 * n <= target or highest + 0.01 * n >= target
            assert not (highest < target - 0.01 * n or lowest > target + 0.01 * n), (year, col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_countries_within_five_percent(spark, folder):
    sf001 = os.path.join(data_root(), folder)
    exact = dict(
        duck_rows(
            sf001,
            f"SELECT year, count(DISTINCT country) FROM ({jobs.TRADE_LINES_AS_TRADES_SQL})"
            " WHERE year <> '' AND country <> '' GROUP BY year",
        )
    )
    got = {r["year"]: r["n_countries"] for r in jobs.approx_distinct_countries_by_year(spark, sf001).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n, (year, got[year], n)


def test_load_trade_table_replaces_on_rerun(spark, sf0001, scratch):
    path = os.path.join(scratch, "trades")
    first = jobs.load_trade_table(spark, sf0001, output=path).count()
    second = jobs.load_trade_table(spark, sf0001, output=path).count()
    assert first == second == jobs.parse_trade_lines(spark, sf0001).count()


def test_rejection_profile_accounts_for_every_line(spark, sf001):
    profile = jobs.line_rejection_profile(spark, sf001)
    per_file = {
        r["file_name"]: r["n"]
        for r in profile.where(F.col("reason").isin("header", "short", "kept"))
        .groupBy("file_name").agg(F.sum("n").alias("n")).collect()
    }
    lines = dict(duck_rows(sf001, "SELECT file_name, count(*) FROM trade_text GROUP BY file_name"))
    assert per_file == lines
    kept = {r["file_name"]: r["n"] for r in profile.where(F.col("reason") == "kept").collect()}
    parsed = dict(duck_rows(sf001, f"SELECT file_name, count(*) FROM ({jobs.TRADE_LINE_FIELDS_SQL}) GROUP BY 1"))
    assert kept == parsed


def test_run_diff_is_symmetric(spark, sf001):
    forward = {(r["report"], r["key1"], r["key2"]): r for r in jobs.report_run_diff(spark, sf001, 0, 1).collect()}
    backward = {(r["report"], r["key1"], r["key2"]): r for r in jobs.report_run_diff(spark, sf001, 1, 0).collect()}
    assert forward.keys() == backward.keys() and forward
    flip = {"added": "removed", "removed": "added", "changed": "changed"}
    for key, row in forward.items():
        assert backward[key]["status"] == flip[row["status"]]
        assert (backward[key]["value_a"], backward[key]["value_b"]) == (row["value_b"], row["value_a"])
    assert jobs.report_run_diff(spark, sf001, 1, 1).count() == 0


def test_all_country_counts_agree_with_the_one_country_report(spark, sf001, scratch):
    counts = {r["country"]: r["n"] for r in jobs.transaction_count_by_country(spark, sf001).collect()}
    for country in ("Veltoria", "veltoria"):
        rows = jobs.country_transaction_count_report(
            spark, sf001, country=country, output=os.path.join(scratch, country)
        ).collect()
        assert [r["n"] for r in rows] == ([counts[country]] if country in counts else [])


def test_flow_ranges_roll_up_to_the_country_ranges_of_lines_with_a_flow(spark, sf001):
    from tradewind.operators.reports import amount_range_by_year_country
    from tradewind.sources.trades import trades_from_lines
    from tradewind.tables import TRADE_TEXT, load_table

    by_flow = jobs.amount_range_by_year_country_flow(spark, sf001)
    rolled = by_flow.groupBy("year", "country").agg(
        F.min("min_amount").alias("lo"),
        F.coalesce(F.max(F.nanvl("max_amount", F.lit(None).cast("double"))), F.max("max_amount")).alias("hi"),
    )
    trades = trades_from_lines(load_table(spark, sf001, TRADE_TEXT), ["year", "country", "flow", "amount"])
    direct = amount_range_by_year_country(trades.where(F.col("flow") != "")).select(
        "year", "country", F.col("min_amount").alias("lo"), F.col("max_amount").alias("hi")
    )
    assert rolled.exceptAll(direct).count() == 0 and direct.exceptAll(rolled).count() == 0


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    from tradewind.plans.batch import REPORT_COLUMNS, report_lines, reports_from_trades
    from tradewind.sources.trades import trades_from_lines
    from tradewind.tables import TRADE_TEXT, load_table

    lines = load_table(spark, sf001, TRADE_TEXT)
    results = []
    for layout in (lines.coalesce(1), lines.repartition(13)):
        trades = trades_from_lines(layout, REPORT_COLUMNS)
        rows = report_lines(reports_from_trades(trades, "Veltoria", "2016", "Export")).collect()
        results.append(sorted(tuple(r) for r in rows))
    assert results[0] == results[1] and results[0]


def test_year_category_and_flow_counts_share_one_total_without_empty_keys(spark, sf001):
    from tradewind.operators import reports as R
    from tradewind.sources.trades import trades_from_lines
    from tradewind.tables import TRADE_TEXT, load_table

    trades = trades_from_lines(load_table(spark, sf001, TRADE_TEXT), ["year", "flow", "category"])
    complete = trades.where((F.col("year") != "") & (F.col("flow") != "") & (F.col("category") != ""))
    totals = [
        report.agg(F.sum("n")).first()[0]
        for report in (R.count_by_year(complete), R.count_by_category(complete), R.count_by_flow(complete))
    ]
    assert len(set(totals)) == 1 and totals[0] == complete.count()


def test_one_aggregation_gives_the_same_lines_as_eight(spark, sf001):
    from tradewind.plans.batch import (
        REPORT_COLUMNS,
        batch_summary,
        report_lines,
        report_lines_from_summary,
        reports_from_summary,
        split_batch_summary,
    )
    from tradewind.sources.trades import trades_from_lines
    from tradewind.tables import TRADE_TEXT, load_table

    trades = trades_from_lines(load_table(spark, sf001, TRADE_TEXT), REPORT_COLUMNS)
    keyed, categories = split_batch_summary(batch_summary(trades))
    params = ("Veltoria", "2016", "Export")
    one = sorted(tuple(r) for r in report_lines_from_summary(keyed, categories, *params).collect())
    eight = sorted(tuple(r) for r in report_lines(reports_from_summary(keyed, categories, *params)).collect())
    assert one == eight and {r[0] for r in one} == {f"q{i}" for i in range(1, 9)}


def test_reports_from_rows_folders_hold_the_returned_lines(spark, sf001, scratch):
    from tradewind.sources.reports import read_report_folders

    base = os.path.join(scratch, "reports")
    returned = jobs.all_reports_from_rows(spark, sf001, country="Veltoria", output_base=base).collect()
    written = read_report_folders(spark, base, [f"q{i}" for i in range(1, 9)]).collect()
    assert sorted(map(tuple, written)) == sorted(map(tuple, returned))
    assert {r["report"] for r in returned} == {f"q{i}" for i in range(1, 9)}


def test_write_report_text_refuses_an_existing_folder(spark, sf001, scratch):
    path = os.path.join(scratch, "q2")
    lines = jobs.write_report_text(spark, sf001, output=path).collect()
    assert [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))
    before = {name: open(os.path.join(path, name), "rb").read() for name in os.listdir(path) if name.startswith("part-")}
    with pytest.raises(Exception):
        jobs.write_report_text(spark, sf001, output=path)
    after = {name: open(os.path.join(path, name), "rb").read() for name in os.listdir(path) if name.startswith("part-")}
    assert after == before
