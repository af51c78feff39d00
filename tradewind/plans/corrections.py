"""The eight reports without what distorts them, beside the figures published so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import reports as R
from tradewind.operators.joins import join_splittable
from tradewind.operators.market import ALL_GOODS, country_names, uncategorized_lines
from tradewind.plans.batch import REPORT_COLUMNS, batch_summary, report_lines_from_summary, run_all_reports, split_batch_summary
from tradewind.session import checkpointed
from tradewind.sources.trades import parse_trade_lines


def corrected_trades(lines: DataFrame) -> DataFrame:
    """Each distinct line once, lines without a category too, with one name for each country and without total lines."""
    trades = parse_trade_lines(lines)
    once = lines.groupBy("value").agg(F.min(F.struct("file_name", "byte_offset")).alias("place")).select("place.*", "value")
    once = checkpointed(once)
    recovered = uncategorized_lines(once, trades).withColumn("category", F.coalesce("category", F.lit("")))
    rows = parse_trade_lines(once, REPORT_COLUMNS).select(*REPORT_COLUMNS).unionByName(recovered.select(*REPORT_COLUMNS))
    names = country_names(trades).select("country", "name")
    named = join_splittable(rows.where(F.col("category") != ALL_GOODS), names, ["country"], "left")
    return named.withColumn("country", F.coalesce("name", "country")).drop("name")


def keyed_values(lines: DataFrame, name: str) -> DataFrame:
    """Report lines as their text before the last tab and, in column ``name``, after it."""
    value = F.substring_index("line", "\t", -1)
    return lines.select("report", F.expr("left(line, length(line) - length(substring_index(line, '\t', -1)) - 1)").alias("key"), value.alias(name))


def corrected_reports(
    spark: SparkSession, lines: DataFrame, output_base: str, country: str = R.DEFAULT_COUNTRY, year: str = R.DEFAULT_YEAR, flow: str = R.DEFAULT_FLOW
) -> DataFrame:
    """Write the corrected reports into ``<base>/q1`` .. ``q8``, and return them beside the published ones.

    One row for each report and key: report, key, published and corrected, null where one side lacks
    the key. A rerun replaces each report's folder.
    """
    corrected = run_all_reports(spark, corrected_trades(lines), output_base, country, year, flow, single_files=False)
    summary = checkpointed(batch_summary(parse_trade_lines(lines, REPORT_COLUMNS)))
    published = report_lines_from_summary(*split_batch_summary(summary), country, year, flow)
    return keyed_values(published, "published").join(keyed_values(corrected, "corrected"), ["report", "key"], "full")
