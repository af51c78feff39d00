"""Every report line with the time it was valid, so that reports can be read as they stood on any date.

The stored history has two kinds of rows. A closed row is a value that has changed since. An open row is a
key's current value, together with the counts and sums that it comes from. New landings are added to these, so
neither old files nor closed rows are worked on again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.aggregates import nan_max, nan_min
from tradewind.functions.render import tab_key
from tradewind.operators import reports as R
from tradewind.operators.cleaning import parse_lines
from tradewind.plans.batch import REPORT_COLUMNS, batch_summary, report_parts, split_batch_summary, value_text
from tradewind.plans.incremental import SummaryKind, merge_in_batches
from tradewind.session import checkpointed

KEYS = ("report", "_k1", "_k2")
MEASURES = ("n", "total", "count", "lo", "hi")


def landed_parts(lines: DataFrame, country: str, year: str, flow: str) -> DataFrame:
    """What each landing adds to each report line, in the layout of the stored history."""
    summary = checkpointed(batch_summary(parse_lines(lines, columns=REPORT_COLUMNS, keep=["landed_at"]), "landed_at"))
    parts = report_parts(*split_batch_summary(summary, "landed_at"), country, year, flow, "landed_at")
    sums = parts.groupBy(*KEYS, "landed_at").agg(
        F.sum("rows").cast("bigint").alias("n"), F.sum("total").alias("total"), F.sum("count").alias("count"), nan_min("lo").alias("lo"), nan_max("hi").alias("hi")
    )
    missing = F.lit(None).cast("timestamp")
    return sums.select(*KEYS, "landed_at", *MEASURES, F.lit(None).cast("string").alias("value"), missing.alias("valid_from"), missing.alias("valid_to"))


def extended(rows: DataFrame) -> DataFrame:
    """The history after landings: open rows and new parts become values over time, and closed rows stay.

    A key has one row for each landing that adds to it, so the windows are small.
    """
    rows = checkpointed(rows)
    # A key's open row comes before what has landed since.
    order = [F.col("value").isNull(), F.col("landed_at")]
    so_far = Window.partitionBy(*KEYS).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = F.nanvl("hi", F.lit(None).cast("double"))
    sums = {name: F.sum(name).over(so_far) for name in ("n", "total", "count")}
    sums |= {"lo": F.min("lo").over(so_far), "hi": F.coalesce(F.max(number).over(so_far), F.max("hi").over(so_far))}
    states = rows.where("valid_to is null").select(*KEYS, "landed_at", F.coalesce("valid_from", "landed_at").alias("valid_from"), "value", *(sums[name].alias(name) for name in MEASURES))
    states = states.withColumn("avg_price", F.col("total") / F.col("count")).withColumn("_text", value_text())
    states = states.where(F.col("_text").isNotNull())
    each = Window.partitionBy(*KEYS).orderBy(*order)
    changed = F.coalesce(F.lag("_text").over(each) != F.col("_text"), F.lit(True))
    runs = states.withColumn("_changed", changed.cast("int")).withColumn("_run", F.sum("_changed").over(so_far))
    last = F.max_by(F.struct("landed_at", *MEASURES), F.struct(*(c.alias(f"_{i}") for i, c in enumerate(order))))
    runs = runs.groupBy(*KEYS, "_run", F.col("_text").alias("value")).agg(last.alias("last"), F.min("valid_from").alias("valid_from"))
    valid_to = F.lead("valid_from").over(Window.partitionBy(*KEYS).orderBy("_run"))
    return runs.select(*KEYS, "last.*", "value", "valid_from", valid_to.alias("valid_to")).unionByName(rows.where("valid_to is not null"))


def report_history(
    spark: SparkSession,
    lines: DataFrame,
    state_dir: str,
    batches: int = 3,
    country: str = R.DEFAULT_COUNTRY,
    year: str = R.DEFAULT_YEAR,
    flow: str = R.DEFAULT_FLOW,
) -> DataFrame:
    """Add the files that haven't been added yet, in landing order, and return the whole history.

    ``lines`` have file_name, landed_at and value; files with one landed_at land together, and later ones
    come in later calls. Returns report, key, value, valid_from and valid_to, which is null while
    the value is current.
    """
    kind = SummaryKind(lambda new: landed_parts(new, country, year, flow), extended, begin=extended)
    history = merge_in_batches(spark, lines, state_dir, batches, kind)
    key = F.when(F.col("report") == "q8", tab_key("_k1", "_k2")).otherwise(F.col("_k1"))
    return history.select("report", key.alias("key"), "value", "valid_from", "valid_to")
