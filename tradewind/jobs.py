"""Ready-to-run jobs over a folder of input tables.

Each job takes a session and the folder that holds the Parquet tables
(``trade_text``, ``trade_rows``, ``shard_summaries``, ``report_text``), plus
its own parameters, and returns a DataFrame. Jobs that write output write
it under a fresh folder in the session's checkpoint folder unless an
output path is given, and return the checkpointed result, so collecting it
does not run the input scan again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.aggregates import nan_max, nan_min
from tradewind.functions.numbers import parse_measure
from tradewind.functions.render import min_max_text, tab_key, two_decimals
from tradewind.functions.text import trim_controls
from tradewind.operators import reports as R
from tradewind.operators.aggregates import (
    distinct_summaries,
    merge_means,
    merge_ranges,
    trade_summary,
)
from tradewind.operators.cleaning import (
    TRADE_FIELDS,
    drop_header,
    filter_equals,
    filter_nonempty,
    project_fields,
    require_arity,
    split_lines,
    trades_from_rows,
)
from tradewind.operators.diff import report_run_diff as diff_runs
from tradewind.operators.ordering import preview, sort_by_key, sort_by_year_country, with_position
from tradewind.operators.profile import line_rejection_profile as rejection_profile
from tradewind.operators.quality import repeated_line_profile as repeated_lines
from tradewind.operators.quality import trade_balance_by_country_year as balance
from tradewind.plans.batch import (
    REPORT_COLUMNS,
    report_lines_from_summary,
    run_all_reports,
    with_line,
)
from tradewind.plans.incremental import merge_in_batches
from tradewind.session import checkpoint_root, checkpointed, fresh_path
from tradewind.sinks.text import data_files, overwrite_report, path_exists, write_report, write_single_file
from tradewind.sources.lines import scan_lines
from tradewind.sources.reports import data_lines, parse_report_lines, read_report_folders
from tradewind.sources.trades import load_trade_table as write_trade_table
from tradewind.sources.trades import parse_trade_lines as parse_lines_with_keys
from tradewind.sources.trades import trades_from_lines
from tradewind.tables import REPORT_TEXT, SHARD_SUMMARIES, TRADE_ROWS, TRADE_TEXT, load_table

ROW_COLUMNS = (
    "country",
    "year",
    "comm_code",
    "commodity",
    "flow",
    "trade_usd",
    "weight_kg",
    "quantity_name",
    "quantity",
    "category",
)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, TRADE_TEXT)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, TRADE_ROWS)


def _summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, SHARD_SUMMARIES)


def _text_trades(
    spark: SparkSession, data_dir: str, columns: Sequence[str], containing: str | None = None
) -> DataFrame:
    """Typed columns of the raw lines.

    With ``containing``, lines that do not contain that text are dropped
    before they are split: a field equal to it, once trimmed, can only come
    from such a line, so one-country reports skip parsing the other lines.
    """
    lines = _lines(spark, data_dir)
    if containing:
        lines = lines.where(F.col("value").contains(containing))
    return trades_from_lines(lines, columns)


def _row_trades(
    spark: SparkSession, data_dir: str, columns: Sequence[str], country: str | None = None
) -> DataFrame:
    """Trade columns of the typed extract.

    With ``country``, rows whose country does not contain that text are
    dropped first; the test reaches the Parquet reader, and a trimmed
    country can only equal the text when the raw value contains it.
    """
    rows = _rows(spark, data_dir)
    if country:
        rows = rows.where(F.col("country").contains(country))
    return trades_from_rows(rows, columns)


def _write_and_keep(
    spark: SparkSession, report: DataFrame, keys: Sequence[str], output: str | None, kind: str
) -> DataFrame:
    """Checkpoint a small report, write its lines to a new folder, return the checkpoint."""
    if output and path_exists(spark, output):
        raise FileExistsError(f"{output} exists already")
    kept = checkpointed(report)
    write_report(kept, keys, output or fresh_path(spark, kind))
    return kept


def _read_back(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an output folder's data files: line_no across files in name order, line."""
    lines = scan_lines(spark, path, glob_filter="part-*")
    return with_position(lines, ["file_name", "byte_offset"], "line_no").select(
        "line_no", F.col("value").alias("line")
    )


# Reports over the typed extract ---------------------------------------------


def count_for_country(spark: SparkSession, data_dir: str, country: str = R.DEFAULT_COUNTRY) -> DataFrame:
    """Number of records of one country or area in the typed extract."""
    return R.count_for_country(_row_trades(spark, data_dir, ["country"], country), country)


def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per year in the typed extract."""
    return R.count_by_year(_row_trades(spark, data_dir, ["year"]))


def count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per category label in the typed extract."""
    return R.count_by_category(_row_trades(spark, data_dir, ["category"]))


def count_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per trade flow in the typed extract."""
    return R.count_by_flow(_row_trades(spark, data_dir, ["flow"]))


def avg_price_by_year(spark: SparkSession, data_dir: str, country: str = R.DEFAULT_COUNTRY) -> DataFrame:
    """Mean trade value per year of one country or area, all flows."""
    return R.avg_price_by_year(_row_trades(spark, data_dir, ["country", "year", "price"], country), country)


def price_range_for_country_year(
    spark: SparkSession, data_dir: str, country: str = R.DEFAULT_COUNTRY, year: str = R.DEFAULT_YEAR
) -> DataFrame:
    """Lowest and highest trade value of one country or area in one year."""
    return R.price_range(_row_trades(spark, data_dir, ["country", "year", "price"], country), country, year)


def avg_flow_price_by_year(
    spark: SparkSession, data_dir: str, country: str = R.DEFAULT_COUNTRY, flow: str = R.DEFAULT_FLOW
) -> DataFrame:
    """Mean trade value per year of one country or area and one flow."""
    trades = _row_trades(spark, data_dir, ["country", "year", "flow", "price"], country)
    return R.avg_flow_price_by_year(trades, country, flow)


def amount_range_by_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest quantity per year and country or area."""
    return R.amount_range_by_year_country(_row_trades(spark, data_dir, ["year", "country", "amount"]))


# Cleaning steps over the typed extract ----------------------------------------


def filter_trade_equals(
    spark: SparkSession,
    data_dir: str,
    country: str = R.DEFAULT_COUNTRY,
    year: str | None = None,
    flow: str | None = None,
) -> DataFrame:
    """Records whose trimmed country, and optionally year and flow, equal the given texts."""
    rows = _rows(spark, data_dir).select(*ROW_COLUMNS)
    return filter_equals(rows, trim=True, country=country, year=year, flow=flow)


def filter_nonempty_fields(spark: SparkSession, data_dir: str, cols: Sequence[str] = ("year",)) -> DataFrame:
    """Records whose named text fields are non-empty after trimming."""
    return filter_nonempty(_rows(spark, data_dir).select(*ROW_COLUMNS), *cols, trim=True)


def drop_unparseable_measure(spark: SparkSession, data_dir: str, measure: str = "trade_usd") -> DataFrame:
    """Records whose measure (trade_usd or quantity) is a number; NaN and infinities stay."""
    if measure not in ("trade_usd", "quantity"):
        raise ValueError("measure must be 'trade_usd' or 'quantity'")
    return _rows(spark, data_dir).select(*ROW_COLUMNS).where(F.col(measure).isNotNull())


def trim_control_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text keys of every record, trimmed of U+0000 to U+0020 at both ends."""
    rows = _rows(spark, data_dir)
    return rows.select(*[trim_controls(c).alias(c) for c in ("country", "year", "flow", "category")])


def format_two_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct trade value rendered with two decimals, as the reports print it."""
    values = _rows(spark, data_dir).select(F.col("trade_usd").alias("value")).where(F.col("value").isNotNull())
    return values.distinct().select("value", two_decimals("value").alias("text"))


def sort_report_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per category with their position in ascending binary order of the label."""
    report = R.count_by_category(_row_trades(spark, data_dir, ["category"]))
    return sort_by_key(report, "category")


def sort_by_year_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity ranges per (year, country) with their position in year, then country order."""
    report = R.amount_range_by_year_country(_row_trades(spark, data_dir, ["year", "country", "amount"]))
    return sort_by_year_country(report)


def preview_report(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """First n lines of the quantity-range report and whether it has more."""
    report = R.amount_range_by_year_country(_row_trades(spark, data_dir, ["year", "country", "amount"]))
    lines = with_line("q8", report)
    return preview(lines, ["year", "country"], n).select("position", "year", "country", "line", "truncated")


def approx_value_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trade value per year."""
    return R.approx_price_quantiles_by_year(_row_trades(spark, data_dir, ["year", "price"]))


def all_reports_from_rows(
    spark: SparkSession,
    data_dir: str,
    country: str = R.DEFAULT_COUNTRY,
    year: str = R.DEFAULT_YEAR,
    flow: str = R.DEFAULT_FLOW,
    output_base: str | None = None,
) -> DataFrame:
    """The eight reports from the typed extract, written under one output base."""
    checkpoint_root(spark)
    trades = _row_trades(spark, data_dir, REPORT_COLUMNS)
    base = output_base or fresh_path(spark, "reports")
    return run_all_reports(spark, trades, base, country, year, flow, single_files=False, all_at_once=True)


def write_report_text(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the records-per-year report to a new folder and return the lines written."""
    path = output or fresh_path(spark, "q2")
    report = with_line("q2", R.count_by_year(_row_trades(spark, data_dir, ["year"])))
    write_report(report, ["year"], path)
    return _read_back(spark, path)


def overwrite_report_text(spark: SparkSession, data_dir: str, output_base: str | None = None) -> DataFrame:
    """Write q3 and q2 under one base, then replace q3 alone; return both folders' lines."""
    base = (output_base or fresh_path(spark, "reports")).rstrip("/")
    categories = with_line("q3", R.count_by_category(_row_trades(spark, data_dir, ["category"])))
    years = with_line("q2", R.count_by_year(_row_trades(spark, data_dir, ["year"])))
    write_report(categories, ["category"], f"{base}/q3")
    write_report(years, ["year"], f"{base}/q2")
    overwrite_report(spark, categories, ["category"], f"{base}/q3")
    return read_report_folders(spark, base, ["q3", "q2"])


# Shard summaries -----------------------------------------------------------------


def merge_mean_summaries(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("country", "year")
) -> DataFrame:
    """Merged (sum, count) trade value summaries and their mean per key tuple."""
    summaries = distinct_summaries(_summaries(spark, data_dir), [*keys, "price_sum", "price_n"])
    return merge_means(summaries, list(keys))


def merge_range_summaries(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("year", "country")
) -> DataFrame:
    """Merged (lowest, highest) quantity summaries per key tuple."""
    return merge_ranges(_summaries(spark, data_dir), list(keys))


def format_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price range of every summary with prices, rendered as the range reports print it."""
    summaries = _summaries(spark, data_dir).where(F.col("price_n") > 0)
    distinct = distinct_summaries(summaries, ["price_lo", "price_hi"])
    return distinct.select("summary_id", min_max_text("price_lo", "price_hi").alias("text"))


def format_tab_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (year, country) of the summaries with its tab-joined key text."""
    keys = _summaries(spark, data_dir).select("year", "country").distinct()
    return keys.select("year", "country", tab_key("year", "country").alias("key_text"))


def summaries_rollup_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard summaries merged into yearly totals, means and ranges."""
    merged = distinct_summaries(_summaries(spark, data_dir)).groupBy("year").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("price_n").cast("bigint").alias("price_n"),
        F.sum("price_sum").alias("_price_sum"),
        nan_min("price_lo").alias("price_lo"),
        nan_max("price_hi").alias("price_hi"),
        nan_min("amount_lo").alias("amount_lo"),
        nan_max("amount_hi").alias("amount_hi"),
    )
    mean = F.when(F.col("price_n") > 0, F.col("_price_sum") / F.col("price_n"))
    return merged.select(
        "year", "rows", "price_n", mean.alias("price_mean"), "price_lo", "price_hi", "amount_lo", "amount_hi"
    )


def reports_from_summaries(
    spark: SparkSession,
    data_dir: str,
    country: str = R.DEFAULT_COUNTRY,
    year: str = R.DEFAULT_YEAR,
    flow: str = R.DEFAULT_FLOW,
) -> DataFrame:
    """The reports that shard summaries support (all but q3), as report lines."""
    checkpoint_root(spark)
    summaries = distinct_summaries(_summaries(spark, data_dir))
    return report_lines_from_summary(summaries, None, country, year, flow)


# Raw trade lines -------------------------------------------------------------------


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that is not a header, unchanged."""
    return drop_header(_lines(spark, data_dir).select("file_name", "byte_offset", "value"))


def split_trade_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into its ';'-separated fields, trailing empty fields removed."""
    return split_lines(_lines(spark, data_dir).select("file_name", "byte_offset", "value"))


def require_field_count(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Non-header lines with at least n fields, with their field lists."""
    lines = drop_header(_lines(spark, data_dir).select("file_name", "byte_offset", "value"))
    return require_arity(split_lines(lines), n)


def project_trade_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields the reports use, trimmed, with the measures still as text."""
    lines = drop_header(_lines(spark, data_dir).select("file_name", "byte_offset", "value"))
    positions = {
        "country": TRADE_FIELDS["country"],
        "year": TRADE_FIELDS["year"],
        "flow": TRADE_FIELDS["flow"],
        "price_text": TRADE_FIELDS["price"],
        "amount_text": TRADE_FIELDS["amount"],
        "category": TRADE_FIELDS["category"],
    }
    return project_fields(require_arity(split_lines(lines)), positions, keep=["file_name", "byte_offset"])


def parse_measure_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct price or amount text of the kept lines with its parsed value."""
    fields = project_trade_fields(spark, data_dir)
    texts = fields.select(F.explode(F.array("price_text", "amount_text")).alias("text")).distinct()
    return texts.select("text", parse_measure("text").alias("value"))


def parse_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction rows of all kept lines, keyed by file and byte offset."""
    return parse_lines_with_keys(_lines(spark, data_dir))


def load_trade_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the typed transaction table as Parquet, replacing it on rerun, and read it back."""
    return write_trade_table(spark, _lines(spark, data_dir), output or fresh_path(spark, "trades"))


def line_rejection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the number of lines dropped or damaged by each cleaning rule."""
    return rejection_profile(_lines(spark, data_dir))


# The eight reports over raw lines, written as report folders ---------------------


def country_transaction_count_report(
    spark: SparkSession, data_dir: str, country: str = R.DEFAULT_COUNTRY, output: str | None = None
) -> DataFrame:
    """q1: transactions of one country or area, written as a one-line report."""
    trades = _text_trades(spark, data_dir, ["country"], containing=country)
    report = with_line("q1", R.count_for_country(trades, country))
    return _write_and_keep(spark, report, ["country"], output, "q1")


def yearly_transaction_count_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """q2: transactions per year, written as a report."""
    report = with_line("q2", R.count_by_year(_text_trades(spark, data_dir, ["year"])))
    return _write_and_keep(spark, report, ["year"], output, "q2")


def category_transaction_count_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """q3: transactions per category label, written as a report."""
    report = with_line("q3", R.count_by_category(_text_trades(spark, data_dir, ["category"])))
    return _write_and_keep(spark, report, ["category"], output, "q3")


def flow_transaction_count_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """q4: transactions per trade flow, written as a report."""
    report = with_line("q4", R.count_by_flow(_text_trades(spark, data_dir, ["flow"])))
    return _write_and_keep(spark, report, ["flow"], output, "q4")


def country_yearly_avg_value_report(
    spark: SparkSession, data_dir: str, country: str = R.DEFAULT_COUNTRY, output: str | None = None
) -> DataFrame:
    """q5: mean trade value per year of one country or area, written as a report."""
    trades = _text_trades(spark, data_dir, ["country", "year", "price"], containing=country)
    report = with_line("q5", R.avg_price_by_year(trades, country))
    return _write_and_keep(spark, report, ["year"], output, "q5")


def country_year_value_range_report(
    spark: SparkSession,
    data_dir: str,
    country: str = R.DEFAULT_COUNTRY,
    year: str = R.DEFAULT_YEAR,
    output: str | None = None,
) -> DataFrame:
    """q6: lowest and highest trade value of one country or area in one year."""
    trades = _text_trades(spark, data_dir, ["country", "year", "price"], containing=country)
    report = with_line("q6", R.price_range(trades, country, year))
    return _write_and_keep(spark, report, ["country"], output, "q6")


def country_flow_yearly_avg_value_report(
    spark: SparkSession,
    data_dir: str,
    country: str = R.DEFAULT_COUNTRY,
    flow: str = R.DEFAULT_FLOW,
    output: str | None = None,
) -> DataFrame:
    """q7: mean trade value per year of one country or area and one flow."""
    trades = _text_trades(spark, data_dir, ["country", "year", "flow", "price"], containing=country)
    report = with_line("q7", R.avg_flow_price_by_year(trades, country, flow))
    return _write_and_keep(spark, report, ["year"], output, "q7")


def year_country_amount_range_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """q8: lowest and highest quantity per year and country or area."""
    trades = _text_trades(spark, data_dir, ["year", "country", "amount"])
    report = with_line("q8", R.amount_range_by_year_country(trades))
    return _write_and_keep(spark, report, ["year", "country"], output, "q8")


def all_reports_batch(
    spark: SparkSession,
    data_dir: str,
    country: str = R.DEFAULT_COUNTRY,
    year: str = R.DEFAULT_YEAR,
    flow: str = R.DEFAULT_FLOW,
    output_base: str | None = None,
    echo=print,
) -> DataFrame:
    """All eight reports from one scan of the raw lines, written under one output base."""
    checkpoint_root(spark)
    trades = _text_trades(spark, data_dir, REPORT_COLUMNS)
    base = output_base or fresh_path(spark, "reports")
    return run_all_reports(spark, trades, base, country, year, flow, single_files=True, echo=echo)


def write_single_report_file(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Deliver the quantity-range report as exactly one text file; return its lines."""
    checkpoint_root(spark)
    path = output or fresh_path(spark, "q8_single")
    trades = _text_trades(spark, data_dir, ["year", "country", "amount"])
    report = checkpointed(with_line("q8", R.amount_range_by_year_country(trades)))
    write_single_file(spark, report, ["year", "country"], path, replace=False)
    files = data_files(spark, path)
    if len(files) != 1:
        raise RuntimeError(f"{path} holds {len(files)} data files, expected exactly one")
    return _read_back(spark, path)


def country_year_flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-scan summary of all kept lines per (country, year, flow)."""
    return trade_summary(_text_trades(spark, data_dir, ["country", "year", "flow", "price", "amount"]))


def transaction_count_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of every country or area at once."""
    return R.count_by_country(_text_trades(spark, data_dir, ["country"]))


def transaction_count_by_year_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per (year, flow)."""
    return R.count_by_year_flow(_text_trades(spark, data_dir, ["year", "flow"]))


def transaction_count_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per (category, year)."""
    return R.count_by_category_year(_text_trades(spark, data_dir, ["category", "year"]))


def avg_value_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean trade value per (country, year), for every country at once."""
    return R.avg_price_by_country_year(_text_trades(spark, data_dir, ["country", "year", "price"]))


def avg_value_by_country_year_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean trade value per (country, year, flow)."""
    trades = _text_trades(spark, data_dir, ["country", "year", "flow", "price"])
    return R.avg_price_by_country_year_flow(trades)


def value_range_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest trade value per (country, year)."""
    return R.price_range_by_country_year(_text_trades(spark, data_dir, ["country", "year", "price"]))


def amount_range_by_year_country_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest quantity per (year, country, flow)."""
    trades = _text_trades(spark, data_dir, ["year", "country", "flow", "amount"])
    return R.amount_range_by_year_country_flow(trades)


def approx_distinct_countries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct countries or areas reporting per year."""
    return R.approx_distinct_countries_by_year(_text_trades(spark, data_dir, ["year", "country"]))


def incremental_summary_merge(
    spark: SparkSession, data_dir: str, batches: int = 3, state_dir: str | None = None
) -> DataFrame:
    """Merge the raw lines into a stored summary batch by batch of landed files."""
    checkpoint_root(spark)
    return merge_in_batches(spark, _lines(spark, data_dir), state_dir or fresh_path(spark, "summary"), batches)


def trade_balance_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export value, import value and their balance per (country, year) of the raw lines."""
    return balance(_text_trades(spark, data_dir, ["country", "year", "flow", "price"]))


def repeated_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, repeated lines, and the earlier file it is a copy of."""
    return repeated_lines(_lines(spark, data_dir).select("file_name", "byte_offset", "value", "landed_at"))


# Earlier report output --------------------------------------------------------------


def read_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines of earlier runs, data files only, parsed into typed columns."""
    lines = data_lines(load_table(spark, data_dir, REPORT_TEXT)).select(
        "run_id", "report", "file_name", "line_no", "value"
    )
    return parse_report_lines(lines)


def report_run_diff(
    spark: SparkSession, data_dir: str, run_a: int | None = None, run_b: int | None = None
) -> DataFrame:
    """Lines added, removed or changed between two runs.

    Without run ids, the two runs with the lowest ids are compared.
    """
    report_text = load_table(spark, data_dir, REPORT_TEXT)
    if run_a is None or run_b is None:
        ids = [r["run_id"] for r in report_text.select("run_id").distinct().orderBy("run_id").limit(2).collect()]
        ids = (ids + ids + [0, 0])[:2] if len(ids) < 2 else ids
        run_a = ids[0] if run_a is None else run_a
        run_b = ids[1] if run_b is None else run_b
    return diff_runs(report_text, run_a, run_b)


# Reference SQL -------------------------------------------------------------------
#
# Independent statements of what the jobs above return, written for DuckDB
# over the input tables registered as views under their own names. The tests
# compare each job with its statement. Approximate jobs and jobs whose result
# depends on files written at run time have none.


def _sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _sql_number(t: str) -> str:
    """Java's double grammar: decimal, hexadecimal, NaN and Infinity; else NULL."""
    decimal = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    hexadecimal = r"[+-]?0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
    mantissa = (
        f"CAST('0x' || regexp_extract({t}, '0[xX]([0-9a-fA-F]*)', 1)"
        f" || regexp_extract({t}, '\\.([0-9a-fA-F]*)', 1) AS UHUGEINT)::DOUBLE"
    )
    exponent = (
        f"(CAST(regexp_extract({t}, '[pP]([+-]?[0-9]+)', 1) AS INTEGER)"
        f" - 4 * length(regexp_extract({t}, '\\.([0-9a-fA-F]*)', 1)))"
    )
    return (
        f"CASE WHEN {t} IN ('NaN', '+NaN', '-NaN') THEN 'NaN'::DOUBLE"
        f" WHEN {t} IN ('Infinity', '+Infinity') THEN 'Infinity'::DOUBLE"
        f" WHEN {t} = '-Infinity' THEN '-Infinity'::DOUBLE"
        f" WHEN regexp_full_match({t}, '{decimal}') THEN CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE)"
        f" WHEN regexp_full_match({t}, '{hexadecimal}') THEN"
        f" (CASE WHEN starts_with({t}, '-') THEN -1.0 ELSE 1.0 END) * {mantissa} * pow(2.0, {exponent})"
        f" END"
    )


def _sql_two_decimals(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN'"
        f" WHEN {x} = 'Infinity'::DOUBLE THEN 'Infinity' WHEN {x} = '-Infinity'::DOUBLE THEN '-Infinity'"
        f" ELSE CAST(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 2)) AS VARCHAR) END"
    )


def _sql_nan_max(x: str) -> str:
    return f"coalesce(max({x}) FILTER (WHERE NOT isnan({x})), max({x}))"


def _sql_range_text(lo: str, hi: str) -> str:
    return f"'min=' || {_sql_two_decimals(lo)} || ', max=' || {_sql_two_decimals(hi)}"


# The typed extract as trade columns: trimmed texts, price and amount.
TRADE_ROWS_AS_TRADES_SQL = f"""
SELECT {_sql_trim('country')} AS country, {_sql_trim('year')} AS year,
       {_sql_trim('flow')} AS flow, {_sql_trim('category')} AS category,
       trade_usd AS price, quantity AS amount
FROM trade_rows
"""

# Kept raw lines with their trimmed fields, measures still as text.
TRADE_LINE_FIELDS_SQL = f"""
SELECT file_name, byte_offset,
       {_sql_trim('f[1]')} AS country, {_sql_trim('f[2]')} AS year,
       {_sql_trim('f[3]')} AS field_2, {_sql_trim('f[4]')} AS field_3,
       {_sql_trim('f[5]')} AS flow, {_sql_trim('f[6]')} AS price_text,
       {_sql_trim('f[7]')} AS field_6, {_sql_trim('f[8]')} AS field_7,
       {_sql_trim('f[9]')} AS amount_text, {_sql_trim('f[10]')} AS category
FROM (
  SELECT file_name, byte_offset,
         CASE WHEN regexp_full_match(value, ';+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ';+$', ''), ';') END AS f
  FROM trade_text
  WHERE NOT starts_with(value, 'country_or_area')
)
WHERE len(f) >= 10
"""

# Typed rows of the kept raw lines.
TRADE_LINES_AS_TRADES_SQL = f"""
SELECT file_name, byte_offset, country, year, field_2, field_3, flow,
       {_sql_number('price_text')} AS price, field_6, field_7,
       {_sql_number('amount_text')} AS amount, category
FROM ({TRADE_LINE_FIELDS_SQL})
"""


def _report_sql(trades: str) -> dict[str, str]:
    """The eight typed reports over a trades relation, with default parameters."""
    c, y, f = "'Brazil'", "'2016'", "'Export'"
    return {
        "q1": f"SELECT country, count(*)::BIGINT AS n FROM ({trades}) WHERE country = {c} GROUP BY country",
        "q2": f"SELECT year, count(*)::BIGINT AS n FROM ({trades}) WHERE year <> '' GROUP BY year",
        "q3": f"SELECT category, count(*)::BIGINT AS n FROM ({trades}) WHERE category <> '' GROUP BY category",
        "q4": f"SELECT flow, count(*)::BIGINT AS n FROM ({trades}) WHERE flow <> '' GROUP BY flow",
        "q5": f"SELECT year, avg(price) AS avg_price FROM ({trades})"
        f" WHERE country = {c} AND year <> '' AND price IS NOT NULL GROUP BY year",
        "q6": f"SELECT country, min(price) AS min_price, {_sql_nan_max('price')} AS max_price FROM ({trades})"
        f" WHERE country = {c} AND year = {y} AND price IS NOT NULL GROUP BY country",
        "q7": f"SELECT year, avg(price) AS avg_price FROM ({trades})"
        f" WHERE country = {c} AND flow = {f} AND year <> '' AND price IS NOT NULL GROUP BY year",
        "q8": f"SELECT year, country, min(amount) AS min_amount, {_sql_nan_max('amount')} AS max_amount"
        f" FROM ({trades}) WHERE year <> '' AND country <> '' AND amount IS NOT NULL GROUP BY year, country",
    }


_LINE_SQL = {
    "q1": "country || chr(9) || CAST(n AS VARCHAR)",
    "q2": "year || chr(9) || CAST(n AS VARCHAR)",
    "q3": "category || chr(9) || CAST(n AS VARCHAR)",
    "q4": "flow || chr(9) || CAST(n AS VARCHAR)",
    "q5": f"year || chr(9) || {_sql_two_decimals('avg_price')}",
    "q6": f"country || chr(9) || {_sql_range_text('min_price', 'max_price')}",
    "q7": f"year || chr(9) || {_sql_two_decimals('avg_price')}",
    "q8": f"year || chr(9) || country || chr(9) || {_sql_range_text('min_amount', 'max_amount')}",
}
_ORDER_SQL = {
    "q1": "country", "q2": "year", "q3": "category", "q4": "flow",
    "q5": "year", "q6": "country", "q7": "year", "q8": "year, country",
}


def _with_line_sql(name: str, report_sql: str) -> str:
    return f"SELECT *, {_LINE_SQL[name]} AS line FROM ({report_sql})"


def _report_lines_sql(reports: dict[str, str]) -> str:
    parts = [
        f"SELECT '{name}' AS report, row_number() OVER (ORDER BY {_ORDER_SQL[name]})::BIGINT AS line_no,"
        f" {_LINE_SQL[name]} AS line FROM ({sql})"
        for name, sql in reports.items()
    ]
    return " UNION ALL ".join(parts)


_ROW_REPORTS_SQL = _report_sql(TRADE_ROWS_AS_TRADES_SQL)
_LINE_REPORTS_SQL = _report_sql(TRADE_LINES_AS_TRADES_SQL)

COUNT_FOR_COUNTRY_SQL = _ROW_REPORTS_SQL["q1"]
COUNT_BY_YEAR_SQL = _ROW_REPORTS_SQL["q2"]
COUNT_BY_CATEGORY_SQL = _ROW_REPORTS_SQL["q3"]
COUNT_BY_FLOW_SQL = _ROW_REPORTS_SQL["q4"]
AVG_PRICE_BY_YEAR_SQL = _ROW_REPORTS_SQL["q5"]
PRICE_RANGE_FOR_COUNTRY_YEAR_SQL = _ROW_REPORTS_SQL["q6"]
AVG_FLOW_PRICE_BY_YEAR_SQL = _ROW_REPORTS_SQL["q7"]
AMOUNT_RANGE_BY_YEAR_COUNTRY_SQL = _ROW_REPORTS_SQL["q8"]
ALL_REPORTS_FROM_ROWS_SQL = _report_lines_sql(_ROW_REPORTS_SQL)

_ROW_COLUMNS_SQL = ", ".join(ROW_COLUMNS)
FILTER_TRADE_EQUALS_SQL = f"SELECT {_ROW_COLUMNS_SQL} FROM trade_rows WHERE {_sql_trim('country')} = 'Brazil'"
FILTER_NONEMPTY_FIELDS_SQL = f"SELECT {_ROW_COLUMNS_SQL} FROM trade_rows WHERE {_sql_trim('year')} <> ''"
DROP_UNPARSEABLE_MEASURE_SQL = f"SELECT {_ROW_COLUMNS_SQL} FROM trade_rows WHERE trade_usd IS NOT NULL"
TRIM_CONTROL_CHARS_SQL = (
    f"SELECT {_sql_trim('country')} AS country, {_sql_trim('year')} AS year,"
    f" {_sql_trim('flow')} AS flow, {_sql_trim('category')} AS category FROM trade_rows"
)
FORMAT_TWO_DECIMALS_SQL = (
    f"SELECT value, {_sql_two_decimals('value')} AS text"
    f" FROM (SELECT DISTINCT trade_usd AS value FROM trade_rows WHERE trade_usd IS NOT NULL)"
)
SORT_REPORT_BY_KEY_SQL = (
    f"SELECT row_number() OVER (ORDER BY category)::BIGINT AS position, category, n FROM ({COUNT_BY_CATEGORY_SQL})"
)
SORT_BY_YEAR_COUNTRY_SQL = (
    "SELECT row_number() OVER (ORDER BY year, country)::BIGINT AS position,"
    f" year, country, min_amount, max_amount FROM ({AMOUNT_RANGE_BY_YEAR_COUNTRY_SQL})"
)
PREVIEW_REPORT_SQL = f"""
SELECT position, year, country, line, (SELECT count(*) FROM ({AMOUNT_RANGE_BY_YEAR_COUNTRY_SQL})) > 15 AS truncated
FROM (
  SELECT row_number() OVER (ORDER BY year, country)::BIGINT AS position, year, country, {_LINE_SQL['q8']} AS line
  FROM ({AMOUNT_RANGE_BY_YEAR_COUNTRY_SQL})
)
WHERE position <= 15
"""
WRITE_REPORT_TEXT_SQL = (
    f"SELECT row_number() OVER (ORDER BY year)::BIGINT AS line_no, {_LINE_SQL['q2']} AS line FROM ({COUNT_BY_YEAR_SQL})"
)
OVERWRITE_REPORT_TEXT_SQL = _report_lines_sql({"q3": COUNT_BY_CATEGORY_SQL, "q2": COUNT_BY_YEAR_SQL})

_DISTINCT_SUMMARIES_SQL = "SELECT DISTINCT * FROM shard_summaries"
MERGE_MEAN_SUMMARIES_SQL = f"""
SELECT country, year, total, n, CASE WHEN n > 0 THEN total / n END AS mean
FROM (SELECT country, year, sum(price_sum) AS total, sum(price_n)::BIGINT AS n
      FROM ({_DISTINCT_SUMMARIES_SQL}) GROUP BY country, year)
"""
MERGE_RANGE_SUMMARIES_SQL = (
    f"SELECT year, country, min(amount_lo) AS lo, {_sql_nan_max('amount_hi')} AS hi"
    " FROM shard_summaries WHERE amount_n > 0 GROUP BY year, country"
)
FORMAT_MIN_MAX_SQL = (
    f"SELECT summary_id, {_sql_range_text('price_lo', 'price_hi')} AS text"
    f" FROM ({_DISTINCT_SUMMARIES_SQL}) WHERE price_n > 0"
)
FORMAT_TAB_KEY_SQL = "SELECT DISTINCT year, country, year || chr(9) || country AS key_text FROM shard_summaries"
SUMMARIES_ROLLUP_BY_YEAR_SQL = f"""
SELECT year, sum(rows)::BIGINT AS rows, sum(price_n)::BIGINT AS price_n,
       CASE WHEN sum(price_n) > 0 THEN sum(price_sum) / sum(price_n) END AS price_mean,
       min(price_lo) AS price_lo, {_sql_nan_max('price_hi')} AS price_hi,
       min(amount_lo) AS amount_lo, {_sql_nan_max('amount_hi')} AS amount_hi
FROM ({_DISTINCT_SUMMARIES_SQL}) GROUP BY year
"""
_S = f"({_DISTINCT_SUMMARIES_SQL})"
REPORTS_FROM_SUMMARIES_SQL = _report_lines_sql(
    {
        "q1": f"SELECT country, sum(rows)::BIGINT AS n FROM {_S} WHERE country = 'Brazil' GROUP BY country",
        "q2": f"SELECT year, sum(rows)::BIGINT AS n FROM {_S} WHERE year <> '' GROUP BY year",
        "q4": f"SELECT flow, sum(rows)::BIGINT AS n FROM {_S} WHERE flow <> '' GROUP BY flow",
        "q5": f"SELECT year, sum(price_sum) / sum(price_n) AS avg_price FROM {_S}"
        " WHERE country = 'Brazil' AND year <> '' AND price_n > 0 GROUP BY year",
        "q6": f"SELECT country, min(price_lo) AS min_price, {_sql_nan_max('price_hi')} AS max_price FROM {_S}"
        " WHERE country = 'Brazil' AND year = '2016' AND price_n > 0 GROUP BY country"
        " HAVING min(price_lo) IS NOT NULL AND max(price_hi) IS NOT NULL",
        "q7": f"SELECT year, sum(price_sum) / sum(price_n) AS avg_price FROM {_S}"
        " WHERE country = 'Brazil' AND flow = 'Export' AND year <> '' AND price_n > 0 GROUP BY year",
        "q8": f"SELECT year, country, min(amount_lo) AS min_amount, {_sql_nan_max('amount_hi')} AS max_amount"
        f" FROM {_S} WHERE year <> '' AND country <> '' AND amount_n > 0 GROUP BY year, country"
        " HAVING min(amount_lo) IS NOT NULL AND max(amount_hi) IS NOT NULL",
    }
)

DROP_HEADER_LINES_SQL = (
    "SELECT file_name, byte_offset, value FROM trade_text WHERE NOT starts_with(value, 'country_or_area')"
)
SCAN_LINES_SQL = "SELECT file_name, byte_offset, value FROM trade_text"
SPLIT_TRADE_FIELDS_SQL = """
SELECT file_name, byte_offset,
       CASE WHEN regexp_full_match(value, ';+') THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(value, ';+$', ''), ';') END AS fields
FROM trade_text
"""
REQUIRE_FIELD_COUNT_SQL = f"""
SELECT * FROM ({SPLIT_TRADE_FIELDS_SQL.replace('FROM trade_text', "FROM trade_text WHERE NOT starts_with(value, 'country_or_area')")})
WHERE len(fields) >= 10
"""
PROJECT_TRADE_FIELDS_SQL = (
    "SELECT file_name, byte_offset, country, year, flow, price_text, amount_text, category"
    f" FROM ({TRADE_LINE_FIELDS_SQL})"
)
PARSE_MEASURE_SQL = f"""
SELECT text, {_sql_number('text')} AS value
FROM (SELECT price_text AS text FROM ({TRADE_LINE_FIELDS_SQL})
      UNION SELECT amount_text FROM ({TRADE_LINE_FIELDS_SQL}))
"""
PARSE_TRADE_LINES_SQL = TRADE_LINES_AS_TRADES_SQL
LOAD_TRADE_TABLE_SQL = TRADE_LINES_AS_TRADES_SQL
LINE_REJECTION_PROFILE_SQL = f"""
WITH s AS (
  SELECT file_name, starts_with(value, 'country_or_area') AS header,
         CASE WHEN regexp_full_match(value, ';+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ';+$', ''), ';') END AS f
  FROM trade_text
), c AS (
  SELECT file_name, header, NOT header AND len(f) >= 10 AS kept,
         {_sql_trim('f[6]')} AS p, {_sql_trim('f[9]')} AS a
  FROM s
), t AS (
  SELECT file_name,
         count(*) FILTER (WHERE header) AS header,
         count(*) FILTER (WHERE NOT header AND NOT kept) AS short,
         count(*) FILTER (WHERE kept) AS kept,
         count(*) FILTER (WHERE kept AND p = '') AS empty_price,
         count(*) FILTER (WHERE kept AND p <> '' AND {_sql_number('p')} IS NULL) AS bad_price,
         count(*) FILTER (WHERE kept AND a = '') AS empty_amount,
         count(*) FILTER (WHERE kept AND a <> '' AND {_sql_number('a')} IS NULL) AS bad_amount
  FROM c GROUP BY file_name
)
SELECT file_name, reason, n::BIGINT AS n
FROM (UNPIVOT t ON header, short, kept, empty_price, bad_price, empty_amount, bad_amount
      INTO NAME reason VALUE n)
WHERE n > 0
"""

COUNTRY_TRANSACTION_COUNT_REPORT_SQL = _with_line_sql("q1", _LINE_REPORTS_SQL["q1"])
YEARLY_TRANSACTION_COUNT_REPORT_SQL = _with_line_sql("q2", _LINE_REPORTS_SQL["q2"])
CATEGORY_TRANSACTION_COUNT_REPORT_SQL = _with_line_sql("q3", _LINE_REPORTS_SQL["q3"])
FLOW_TRANSACTION_COUNT_REPORT_SQL = _with_line_sql("q4", _LINE_REPORTS_SQL["q4"])
COUNTRY_YEARLY_AVG_VALUE_REPORT_SQL = _with_line_sql("q5", _LINE_REPORTS_SQL["q5"])
COUNTRY_YEAR_VALUE_RANGE_REPORT_SQL = _with_line_sql("q6", _LINE_REPORTS_SQL["q6"])
COUNTRY_FLOW_YEARLY_AVG_VALUE_REPORT_SQL = _with_line_sql("q7", _LINE_REPORTS_SQL["q7"])
YEAR_COUNTRY_AMOUNT_RANGE_REPORT_SQL = _with_line_sql("q8", _LINE_REPORTS_SQL["q8"])
ALL_REPORTS_BATCH_SQL = _report_lines_sql(_LINE_REPORTS_SQL)
WRITE_SINGLE_REPORT_FILE_SQL = (
    f"SELECT row_number() OVER (ORDER BY year, country)::BIGINT AS line_no, {_LINE_SQL['q8']} AS line"
    f" FROM ({_LINE_REPORTS_SQL['q8']})"
)
COUNTRY_YEAR_FLOW_SUMMARY_SQL = f"""
SELECT country, year, flow, count(*)::BIGINT AS rows,
       count(price)::BIGINT AS price_n, coalesce(sum(price), 0.0) AS price_sum,
       min(price) AS price_lo, {_sql_nan_max('price')} AS price_hi,
       count(amount)::BIGINT AS amount_n, min(amount) AS amount_lo, {_sql_nan_max('amount')} AS amount_hi
FROM ({TRADE_LINES_AS_TRADES_SQL}) GROUP BY country, year, flow
"""
INCREMENTAL_SUMMARY_MERGE_SQL = COUNTRY_YEAR_FLOW_SUMMARY_SQL
_T = f"({TRADE_LINES_AS_TRADES_SQL})"
TRANSACTION_COUNT_BY_COUNTRY_SQL = (
    f"SELECT country, count(*)::BIGINT AS n FROM {_T} WHERE country <> '' GROUP BY country"
)
TRANSACTION_COUNT_BY_YEAR_FLOW_SQL = (
    f"SELECT year, flow, count(*)::BIGINT AS n FROM {_T} WHERE year <> '' AND flow <> '' GROUP BY year, flow"
)
TRANSACTION_COUNT_BY_CATEGORY_YEAR_SQL = (
    f"SELECT category, year, count(*)::BIGINT AS n FROM {_T}"
    " WHERE category <> '' AND year <> '' GROUP BY category, year"
)
AVG_VALUE_BY_COUNTRY_YEAR_SQL = (
    f"SELECT country, year, count(*)::BIGINT AS n, avg(price) AS avg_price FROM {_T}"
    " WHERE country <> '' AND year <> '' AND price IS NOT NULL GROUP BY country, year"
)
AVG_VALUE_BY_COUNTRY_YEAR_FLOW_SQL = (
    f"SELECT country, year, flow, count(*)::BIGINT AS n, avg(price) AS avg_price FROM {_T}"
    " WHERE country <> '' AND year <> '' AND flow <> '' AND price IS NOT NULL GROUP BY country, year, flow"
)
VALUE_RANGE_BY_COUNTRY_YEAR_SQL = (
    f"SELECT country, year, min(price) AS min_price, {_sql_nan_max('price')} AS max_price FROM {_T}"
    " WHERE country <> '' AND year <> '' AND price IS NOT NULL GROUP BY country, year"
)
AMOUNT_RANGE_BY_YEAR_COUNTRY_FLOW_SQL = (
    f"SELECT year, country, flow, min(amount) AS min_amount, {_sql_nan_max('amount')} AS max_amount FROM {_T}"
    " WHERE year <> '' AND country <> '' AND flow <> '' AND amount IS NOT NULL GROUP BY year, country, flow"
)
STREAMING_TRANSACTION_COUNTS_SQL = f"""
SELECT 'year' AS dimension, year AS value, n FROM ({YEARLY_TRANSACTION_COUNT_REPORT_SQL})
UNION ALL SELECT 'category', category, n FROM ({CATEGORY_TRANSACTION_COUNT_REPORT_SQL})
UNION ALL SELECT 'flow', flow, n FROM ({FLOW_TRANSACTION_COUNT_REPORT_SQL})
"""
STREAMING_AMOUNT_RANGES_SQL = _LINE_REPORTS_SQL["q8"]
STREAMING_AVG_VALUES_SQL = AVG_VALUE_BY_COUNTRY_YEAR_SQL
STREAMING_ALL_REPORTS_SQL = ALL_REPORTS_BATCH_SQL

_REPORT_PARTS_SQL = """
SELECT run_id, report, file_name, line_no, value, string_split(value, chr(9)) AS parts
FROM report_text WHERE starts_with(file_name, 'part-')
"""
READ_REPORT_LINES_SQL = f"""
SELECT run_id, report, file_name, line_no, parts[1] AS key1,
       CASE WHEN report = 'q8' THEN parts[2] END AS key2,
       CASE WHEN report IN ('q1', 'q2', 'q3', 'q4') THEN TRY_CAST(parts[-1] AS BIGINT) END AS n,
       CASE WHEN report IN ('q5', 'q7') THEN TRY_CAST(parts[-1] AS DOUBLE) END AS mean,
       CASE WHEN report IN ('q6', 'q8') THEN TRY_CAST(regexp_extract(parts[-1], '^min=(.*), max=(.*)$', 1) AS DOUBLE) END AS lo,
       CASE WHEN report IN ('q6', 'q8') THEN TRY_CAST(regexp_extract(parts[-1], '^min=(.*), max=(.*)$', 2) AS DOUBLE) END AS hi
FROM ({_REPORT_PARTS_SQL})
"""
REPORT_RUN_DIFF_SQL = f"""
WITH p AS (
  SELECT run_id, report, parts[1] AS key1, CASE WHEN report = 'q8' THEN parts[2] END AS key2,
         array_to_string(parts[CASE WHEN report = 'q8' THEN 3 ELSE 2 END:], chr(9)) AS rest
  FROM ({_REPORT_PARTS_SQL})
), runs AS (SELECT min(run_id) AS a, min(run_id) FILTER (WHERE run_id > (SELECT min(run_id) FROM p)) AS b FROM p),
a AS (SELECT report, key1, key2, rest AS value_a FROM p WHERE run_id = (SELECT a FROM runs)),
b AS (SELECT report, key1, key2, rest AS value_b FROM p WHERE run_id = (SELECT b FROM runs))
SELECT coalesce(a.report, b.report) AS report, coalesce(a.key1, b.key1) AS key1,
       coalesce(a.key2, b.key2) AS key2,
       CASE WHEN value_a IS NULL THEN 'added' WHEN value_b IS NULL THEN 'removed' ELSE 'changed' END AS status,
       value_a, value_b
FROM a FULL OUTER JOIN b
  ON a.report = b.report AND a.key1 IS NOT DISTINCT FROM b.key1 AND a.key2 IS NOT DISTINCT FROM b.key2
WHERE value_a IS DISTINCT FROM value_b
"""

TRADE_BALANCE_BY_COUNTRY_YEAR_SQL = f"""
SELECT country, year,
       count(*) FILTER (WHERE flow = 'Export')::BIGINT AS n_export,
       coalesce(sum(price) FILTER (WHERE flow = 'Export'), 0.0) AS export_value,
       count(*) FILTER (WHERE flow = 'Import')::BIGINT AS n_import,
       coalesce(sum(price) FILTER (WHERE flow = 'Import'), 0.0) AS import_value,
       coalesce(sum(price) FILTER (WHERE flow = 'Export'), 0.0)
         - coalesce(sum(price) FILTER (WHERE flow = 'Import'), 0.0) AS balance
FROM {_T}
WHERE country <> '' AND year <> '' AND price IS NOT NULL AND flow IN ('Export', 'Import')
GROUP BY country, year
"""
REPEATED_LINE_PROFILE_SQL = """
WITH f AS (
  SELECT file_name, min(landed_at) AS landed_at, count(*) AS lines, count(DISTINCT value) AS distinct_lines,
         list(byte_offset::VARCHAR || ':' || value ORDER BY byte_offset) AS content
  FROM trade_text GROUP BY file_name
), c AS (
  SELECT a.file_name,
         (SELECT b.file_name FROM f b WHERE b.content = a.content
          ORDER BY b.landed_at, b.file_name LIMIT 1) AS first_file
  FROM f a
)
SELECT f.file_name, f.landed_at, f.lines::BIGINT AS lines, f.distinct_lines::BIGINT AS distinct_lines,
       (f.lines - f.distinct_lines)::BIGINT AS repeated_lines,
       CASE WHEN c.first_file <> f.file_name THEN c.first_file END AS copy_of
FROM f JOIN c USING (file_name)
"""

# Reference SQL of each job that has one, by job name.
REFERENCE_SQL = {
    "count_for_country": COUNT_FOR_COUNTRY_SQL,
    "count_by_year": COUNT_BY_YEAR_SQL,
    "count_by_category": COUNT_BY_CATEGORY_SQL,
    "count_by_flow": COUNT_BY_FLOW_SQL,
    "avg_price_by_year": AVG_PRICE_BY_YEAR_SQL,
    "price_range_for_country_year": PRICE_RANGE_FOR_COUNTRY_YEAR_SQL,
    "avg_flow_price_by_year": AVG_FLOW_PRICE_BY_YEAR_SQL,
    "amount_range_by_year_country": AMOUNT_RANGE_BY_YEAR_COUNTRY_SQL,
    "all_reports_from_rows": ALL_REPORTS_FROM_ROWS_SQL,
    "filter_trade_equals": FILTER_TRADE_EQUALS_SQL,
    "filter_nonempty_fields": FILTER_NONEMPTY_FIELDS_SQL,
    "drop_unparseable_measure": DROP_UNPARSEABLE_MEASURE_SQL,
    "trim_control_chars": TRIM_CONTROL_CHARS_SQL,
    "format_two_decimals": FORMAT_TWO_DECIMALS_SQL,
    "sort_report_by_key": SORT_REPORT_BY_KEY_SQL,
    "sort_by_year_country_job": SORT_BY_YEAR_COUNTRY_SQL,
    "preview_report": PREVIEW_REPORT_SQL,
    "write_report_text": WRITE_REPORT_TEXT_SQL,
    "overwrite_report_text": OVERWRITE_REPORT_TEXT_SQL,
    "merge_mean_summaries": MERGE_MEAN_SUMMARIES_SQL,
    "merge_range_summaries": MERGE_RANGE_SUMMARIES_SQL,
    "format_min_max": FORMAT_MIN_MAX_SQL,
    "format_tab_key": FORMAT_TAB_KEY_SQL,
    "summaries_rollup_by_year": SUMMARIES_ROLLUP_BY_YEAR_SQL,
    "reports_from_summaries": REPORTS_FROM_SUMMARIES_SQL,
    "drop_header_lines": DROP_HEADER_LINES_SQL,
    "split_trade_fields": SPLIT_TRADE_FIELDS_SQL,
    "require_field_count": REQUIRE_FIELD_COUNT_SQL,
    "project_trade_fields": PROJECT_TRADE_FIELDS_SQL,
    "parse_measure_texts": PARSE_MEASURE_SQL,
    "parse_trade_lines": PARSE_TRADE_LINES_SQL,
    "load_trade_table": LOAD_TRADE_TABLE_SQL,
    "line_rejection_profile": LINE_REJECTION_PROFILE_SQL,
    "country_transaction_count_report": COUNTRY_TRANSACTION_COUNT_REPORT_SQL,
    "yearly_transaction_count_report": YEARLY_TRANSACTION_COUNT_REPORT_SQL,
    "category_transaction_count_report": CATEGORY_TRANSACTION_COUNT_REPORT_SQL,
    "flow_transaction_count_report": FLOW_TRANSACTION_COUNT_REPORT_SQL,
    "country_yearly_avg_value_report": COUNTRY_YEARLY_AVG_VALUE_REPORT_SQL,
    "country_year_value_range_report": COUNTRY_YEAR_VALUE_RANGE_REPORT_SQL,
    "country_flow_yearly_avg_value_report": COUNTRY_FLOW_YEARLY_AVG_VALUE_REPORT_SQL,
    "year_country_amount_range_report": YEAR_COUNTRY_AMOUNT_RANGE_REPORT_SQL,
    "all_reports_batch": ALL_REPORTS_BATCH_SQL,
    "write_single_report_file": WRITE_SINGLE_REPORT_FILE_SQL,
    "country_year_flow_summary": COUNTRY_YEAR_FLOW_SUMMARY_SQL,
    "incremental_summary_merge": INCREMENTAL_SUMMARY_MERGE_SQL,
    "transaction_count_by_country": TRANSACTION_COUNT_BY_COUNTRY_SQL,
    "transaction_count_by_year_flow": TRANSACTION_COUNT_BY_YEAR_FLOW_SQL,
    "transaction_count_by_category_year": TRANSACTION_COUNT_BY_CATEGORY_YEAR_SQL,
    "avg_value_by_country_year": AVG_VALUE_BY_COUNTRY_YEAR_SQL,
    "avg_value_by_country_year_flow": AVG_VALUE_BY_COUNTRY_YEAR_FLOW_SQL,
    "value_range_by_country_year": VALUE_RANGE_BY_COUNTRY_YEAR_SQL,
    "amount_range_by_year_country_flow": AMOUNT_RANGE_BY_YEAR_COUNTRY_FLOW_SQL,
    "read_report_lines": READ_REPORT_LINES_SQL,
    "report_run_diff": REPORT_RUN_DIFF_SQL,
    "trade_balance_by_country_year": TRADE_BALANCE_BY_COUNTRY_YEAR_SQL,
    "repeated_line_profile": REPEATED_LINE_PROFILE_SQL,
}

# Jobs that read files the run itself writes or that stream; their SQL states
# the table they must end up equal to.
STREAMING_REFERENCE_SQL = {
    "streaming_transaction_counts": STREAMING_TRANSACTION_COUNTS_SQL,
    "streaming_amount_ranges": STREAMING_AMOUNT_RANGES_SQL,
    "streaming_avg_values": STREAMING_AVG_VALUES_SQL,
    "streaming_all_reports": STREAMING_ALL_REPORTS_SQL,
    "scan_lines": SCAN_LINES_SQL,
}
