"""Incremental merge, streaming restarts and the shape of the physical plans."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tradewind.operators.aggregates import trade_summary
from tradewind.operators.joins import join_splittable
from tradewind.plans.batch import REPORT_COLUMNS, batch_summary
from tradewind.plans.incremental import current_summary, merge_batch, merge_in_batches
from tradewind.session import checkpointed
from tradewind.sources.trades import trades_from_lines
from tradewind.streaming import reports as S
from tradewind.tables import TRADE_TEXT, load_table

SUMMARY_COLUMNS = ["country", "year", "flow", "price", "amount"]


def _direct_summary(lines):
    return trade_summary(trades_from_lines(lines, SUMMARY_COLUMNS)).collect()


def test_incremental_merge_equals_one_pass_for_any_batching(spark, sf0001, scratch):
    lines = load_table(spark, sf0001, TRADE_TEXT)
    direct = _direct_summary(lines)
    for batches in (1, 2, 4):
        state = os.path.join(scratch, f"state{batches}")
        assert_same_rows(merge_in_batches(spark, lines, state, batches).collect(), direct)


def test_rerun_merges_nothing_twice(spark, sf0001, scratch):
    lines = load_table(spark, sf0001, TRADE_TEXT)
    state = os.path.join(scratch, "state")
    merge_in_batches(spark, lines, state, 2)
    again = merge_batch(spark, lines, state)
    assert_same_rows(again.collect(), _direct_summary(lines))


def test_uncommitted_leftovers_are_ignored(spark, sf0001, scratch):
    lines = load_table(spark, sf0001, TRADE_TEXT)
    state = os.path.join(scratch, "state")
    first = [r["file_name"] for r in lines.select("file_name").distinct().limit(1).collect()]
    merge_batch(spark, lines.where(F.col("file_name").isin(first)), state)
    # A stopped run left a summary folder behind without committing it.
    lines.limit(10).write.parquet(os.path.join(state, "summary", f"00000002-{uuid.uuid4().hex}"))
    merge_batch(spark, lines, state)
    assert_same_rows(current_summary(spark, state).collect(), _direct_summary(lines))


def _write_file(folder, name, lines):
    tmp = os.path.join(folder, f".{name}.tmp")
    with open(tmp, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    os.rename(tmp, os.path.join(folder, name))


def test_stream_restart_neither_loses_nor_double_counts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    checkpoint = os.path.join(scratch, "ck")
    output = os.path.join(scratch, "counts")
    # Made-up trade lines; the third file is a late file for an old year.
    files = [
        ("a.csv", ["country_or_area;h", "X;2001;c;d;Export;1;w;u;1;cat1", "X;2001;c;d;Import;2;w;u;2;cat2"]),
        ("b.csv", ["X;2002;c;d;Export;3;w;u;3;cat1", "short;line"]),
        ("late.csv", ["Y;1990;c;d;Export;4;w;u;4;cat1", "Y;2001;c;d;Export;5;w;u;5;cat1"]),
    ]
    for name, lines in files:
        _write_file(landing, name, lines)
        S.run_until_caught_up(S.start_transaction_counts(spark, landing, output, checkpoint))
    got = {(r["dimension"], r["value"]): r["n"] for r in spark.read.parquet(output).collect()}
    assert got == {
        ("year", "2001"): 3, ("year", "2002"): 1, ("year", "1990"): 1,
        ("category", "cat1"): 4, ("category", "cat2"): 1,
        ("flow", "Export"): 4, ("flow", "Import"): 1,
    }
    # A restart with nothing new changes nothing.
    S.run_until_caught_up(S.start_transaction_counts(spark, landing, output, checkpoint))
    again = {(r["dimension"], r["value"]): r["n"] for r in spark.read.parquet(output).collect()}
    assert again == got


def test_reports_of_a_trigger_run_its_aggregation_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up trade lines, with a blank key, no price and no category.
    _write_file(landing, "a.csv", ["X;2001;c;d;Export;1;w;u;1;cat1", "X;2001;c;d;Import;2;w;u;2;cat2", " ;2002;c;d;Export;;w;u;x; "])
    query = S.start_all_reports(spark, landing, os.path.join(scratch, "reports"), os.path.join(scratch, "ck"), country="X")
    S.run_until_caught_up(query)
    state = query.recentProgress[0]["stateOperators"][0]
    assert state["numRowsUpdated"] == state["numRowsTotal"] == 6
    assert sorted(r.value for r in spark.read.text(os.path.join(scratch, "reports", "q2")).collect()) == ["2001\t2", "2002\t1"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_split_once_and_stay_in_the_jvm(spark, sf0001):
    lines = load_table(spark, sf0001, TRADE_TEXT)
    trades = trades_from_lines(lines, ["country", "year", "flow", "price"])
    q = trades.where((F.col("country") == "Veltoria") & (F.col("flow") == "Export") & F.col("price").isNotNull())
    plan = q._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
    executed = _plan(q.groupBy("year").agg(F.avg("price")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in executed


def test_batch_summary_scans_the_input_once(spark, sf0001):
    lines = load_table(spark, sf0001, TRADE_TEXT)
    summary = batch_summary(trades_from_lines(lines, REPORT_COLUMNS))
    executed = _plan(summary)
    assert executed.count("FileScan parquet") == 1
    assert "Expand" in executed
    assert "partial_" in executed or "HashAggregate" in executed


def test_scan_reads_only_needed_columns(spark, sf0001):
    lines = load_table(spark, sf0001, TRADE_TEXT)
    executed = _plan(trades_from_lines(lines, ["year"]).groupBy("year").count())
    assert "ReadSchema: struct<value:string>" in executed
    assert "StringStartsWith(value,country_or_area)" in executed


def test_a_hot_key_is_split_though_the_other_side_was_grouped_by_it(spark):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        hot = F.when(F.col("id") % 3 > 0, F.lit(7)).otherwise(F.col("id"))
        rows = spark.range(0, 60_000, 1, 8).select(hot.alias("k"), F.sha1(F.col("id").cast("string")).alias("wide"))
        joined = join_splittable(rows, rows.groupBy("k").agg(F.count("*").alias("n")), ["k"])
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in small:
            spark.conf.unset(name)


def test_a_frame_saved_without_a_cache_is_computed_once(spark):
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "save a frame")
    try:
        saved = checkpointed(spark.range(100).select(F.uuid().alias("id")), cached=False)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) == 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert saved.collect() == saved.collect()
