"""All eight reports from one input in one scan.

The trades are aggregated once with grouping sets: per (country, year,
flow) the row count and the count, sum, lowest and highest of price and
amount, and per category the row count. That summary is small (one row per
key combination), is checkpointed to the shared folder, and the eight
reports are derived from it, each with its own filters, in one more
aggregation keyed by (report, key). Means divide merged sums by merged
counts; ranges take the least lowest and the greatest highest.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.aggregates import nan_max, nan_min
from tradewind.functions.render import min_max_text, tab_key, two_decimals
from tradewind.operators import reports as R
from tradewind.operators.aggregates import SUMMARY_KEYS, summary_aggregates
from tradewind.operators.ordering import preview, with_position_within
from tradewind.session import checkpointed
from tradewind.sinks.text import check_replaceable, overwrite_report, write_single_file

REPORTS = ("q1", "q2", "q3", "q4", "q5", "q6", "q7", "q8")

# Key columns of each report, in the order its lines are written.
REPORT_KEYS = {
    "q1": ["country"],
    "q2": ["year"],
    "q3": ["category"],
    "q4": ["flow"],
    "q5": ["year"],
    "q6": ["country"],
    "q7": ["year"],
    "q8": ["year", "country"],
}

# What each report answers.
REPORT_TITLES = {
    "q1": "Number of transactions of one country or area",
    "q2": "Number of transactions per year",
    "q3": "Number of transactions per category",
    "q4": "Number of transactions per flow",
    "q5": "Mean trade value per year of one country or area",
    "q6": "Lowest and highest trade value of one country or area in one year",
    "q7": "Mean trade value per year of one country or area and one flow",
    "q8": "Lowest and highest quantity per year and country or area",
}

# Lines printed per report by the runner; q8 is long, so it is cut at 15. Others are printed in full.
PRINT_LIMITS = {"q8": 15}

# Columns each report reads from the trades.
REPORT_COLUMNS = ["country", "year", "flow", "price", "amount", "category"]

_CATEGORY_SET = 14  # grouping_id of the per-category set: country, year and flow rolled up
_KEY_SET = 1  # grouping_id of the (country, year, flow) set: category rolled up


def render_line(name: str, report: DataFrame) -> Column:
    """The text line of a typed report row, as the report folders hold it."""
    keys = REPORT_KEYS[name]
    if name in ("q1", "q2", "q3", "q4"):
        return tab_key(*keys, F.col("n").cast("string"))
    if name in ("q5", "q7"):
        return tab_key(*keys, two_decimals("avg_price"))
    if name == "q6":
        return tab_key(*keys, min_max_text("min_price", "max_price"))
    return tab_key(*keys, min_max_text("min_amount", "max_amount"))


def with_line(name: str, report: DataFrame) -> DataFrame:
    return report.withColumn("line", render_line(name, report))


def reports_from_trades(
    trades: DataFrame,
    country: str = R.DEFAULT_COUNTRY,
    year: str = R.DEFAULT_YEAR,
    flow: str = R.DEFAULT_FLOW,
) -> dict[str, DataFrame]:
    """The eight typed reports, each computed directly from the trades."""
    return {
        "q1": R.count_for_country(trades, country),
        "q2": R.count_by_year(trades),
        "q3": R.count_by_category(trades),
        "q4": R.count_by_flow(trades),
        "q5": R.avg_price_by_year(trades, country),
        "q6": R.price_range(trades, country, year),
        "q7": R.avg_flow_price_by_year(trades, country, flow),
        "q8": R.amount_range_by_year_country(trades),
    }


def batch_summary(trades: DataFrame, *by: str) -> DataFrame:
    """One aggregation for all reports: (country, year, flow) totals and category counts, also apart by further columns.

    Rows of the category set have ``set_id`` 14 and NULL country, year and
    flow; rows of the key set have ``set_id`` 1 and NULL category.
    """
    return trades.groupingSets(
        [[*by, *SUMMARY_KEYS], [*by, "category"]], *by, *SUMMARY_KEYS, "category"
    ).agg(*summary_aggregates(), F.grouping_id().alias("set_id"))


def split_batch_summary(summary: DataFrame, *by: str) -> tuple[DataFrame, DataFrame]:
    """The (country, year, flow) summary and the per-category counts."""
    keyed = summary.where(F.col("set_id") == _KEY_SET).drop("category", "set_id")
    categories = summary.where(F.col("set_id") == _CATEGORY_SET).select(
        *by, "category", F.col("rows").alias("n")
    )
    return keyed, categories


def _known_range(report: DataFrame, lo: str, hi: str) -> DataFrame:
    """Drop ranges whose partial bounds were all missing: there is nothing to print."""
    return report.where(F.col(lo).isNotNull() & F.col(hi).isNotNull())


def reports_from_summary(
    summary: DataFrame,
    categories: DataFrame | None = None,
    country: str = R.DEFAULT_COUNTRY,
    year: str = R.DEFAULT_YEAR,
    flow: str = R.DEFAULT_FLOW,
) -> dict[str, DataFrame]:
    """Typed reports derived from a (country, year, flow) summary.

    ``summary`` has the layout of :func:`tradewind.operators.aggregates.trade_summary`.
    q3 needs per-category counts, which such a summary lacks; without
    ``categories`` it is left out.
    """
    s = summary
    c, y, fl = F.col("country"), F.col("year"), F.col("flow")
    priced = F.col("price_n") > 0

    def total(where: Column, keys: list[str]) -> DataFrame:
        return s.where(where).groupBy(*keys).agg(F.sum("rows").cast("bigint").alias("n"))

    def mean(where: Column) -> DataFrame:
        return (
            s.where(where & priced)
            .groupBy("year")
            .agg((F.sum("price_sum") / F.sum("price_n")).alias("avg_price"))
        )

    out = {
        "q1": total(c == country, ["country"]),
        "q2": total(y != "", ["year"]),
        "q4": total(fl != "", ["flow"]),
        "q5": mean((c == country) & (y != "")),
        "q6": _known_range(
            s.where((c == country) & (y == year) & priced)
            .groupBy("country")
            .agg(nan_min("price_lo").alias("min_price"), nan_max("price_hi").alias("max_price")),
            "min_price",
            "max_price",
        ),
        "q7": mean((c == country) & (fl == flow) & (y != "")),
        "q8": _known_range(
            s.where((y != "") & (c != "") & (F.col("amount_n") > 0))
            .groupBy("year", "country")
            .agg(nan_min("amount_lo").alias("min_amount"), nan_max("amount_hi").alias("max_amount")),
            "min_amount",
            "max_amount",
        ),
    }
    if categories is not None:
        out["q3"] = (
            categories.where(F.col("category") != "")
            .groupBy("category")
            .agg(F.sum("n").cast("bigint").alias("n"))
        )
    return {name: out[name] for name in REPORTS if name in out}


def report_lines(reports: dict[str, DataFrame]) -> DataFrame:
    """All report lines in one table: report, line_no (1-based in key order), line."""
    parts = []
    for name, report in reports.items():
        keys = REPORT_KEYS[name]
        parts.append(
            report.select(
                F.lit(name).alias("report"),
                F.col(keys[0]).alias("_k1"),
                (F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")).alias("_k2"),
                render_line(name, report).alias("line"),
            )
        )
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    # The reports are small; computing them once keeps the numbering below,
    # which reads its input more than once, from re-running the aggregations.
    union = checkpointed(union)
    return with_position_within(union, "report", ["_k1", "_k2"], "line_no").select(
        "report", "line_no", "line"
    )


def _entry(report: str, keep: Column, k1: Column, k2: Column | None = None, **measures: Column) -> Column:
    """One summary row's contribution to one report, NULL when the report does not use it."""
    fields = {"rows": F.lit(None).cast("bigint"), "total": F.lit(None).cast("double"),
              "count": F.lit(None).cast("bigint"), "lo": F.lit(None).cast("double"),
              "hi": F.lit(None).cast("double")}
    fields.update(measures)
    return F.when(
        keep,
        F.struct(
            F.lit(report).alias("report"),
            k1.alias("_k1"),
            (k2 if k2 is not None else F.lit(None).cast("string")).alias("_k2"),
            *[value.alias(key) for key, value in fields.items()],
        ),
    )


def report_parts(
    summary: DataFrame, categories: DataFrame | None, country: str, year: str, flow: str, *by: str
) -> DataFrame:
    """What each summary row adds to the reports it belongs to: report, its keys _k1 and _k2, and rows, total, count, lo and hi."""
    c, y, fl = F.col("country"), F.col("year"), F.col("flow")
    priced = F.col("price_n") > 0
    price_mean = {"total": F.col("price_sum"), "count": F.col("price_n")}
    entries = [
        _entry("q1", c == country, c, rows=F.col("rows")),
        _entry("q2", y != "", y, rows=F.col("rows")),
        _entry("q4", fl != "", fl, rows=F.col("rows")),
        _entry("q5", (c == country) & (y != "") & priced, y, **price_mean),
        _entry("q6", (c == country) & (y == year) & priced, c, lo=F.col("price_lo"), hi=F.col("price_hi")),
        _entry("q7", (c == country) & (fl == flow) & (y != "") & priced, y, **price_mean),
        _entry("q8", (y != "") & (c != "") & (F.col("amount_n") > 0), y, c,
               lo=F.col("amount_lo"), hi=F.col("amount_hi")),
    ]
    parts = [summary.select(*by, F.explode(F.array(*entries)).alias("_e"))]
    if categories is not None:
        category = F.col("category")
        parts.append(
            categories.select(
                *by, F.explode(F.array(_entry("q3", category != "", category, rows=F.col("n")))).alias("_e")
            )
        )
    contributions = parts[0]
    for part in parts[1:]:
        contributions = contributions.unionByName(part)
    return contributions.where(F.col("_e").isNotNull()).select(*by, "_e.*")


def value_text() -> Column:
    """A report line's text after its keys, from the columns report, n, avg_price, lo and hi."""
    report = F.col("report")
    return (
        F.when(report.isin("q1", "q2", "q3", "q4"), F.col("n").cast("string"))
        .when(report.isin("q5", "q7"), two_decimals("avg_price"))
        .otherwise(min_max_text("lo", "hi"))
    )


def report_lines_from_summary(
    summary: DataFrame,
    categories: DataFrame | None = None,
    country: str = R.DEFAULT_COUNTRY,
    year: str = R.DEFAULT_YEAR,
    flow: str = R.DEFAULT_FLOW,
) -> DataFrame:
    """All report lines derived from a summary in a single aggregation.

    Every summary row is expanded into its contributions to the reports it
    belongs to, keyed by (report, key1, key2), and one grouping merges them:
    counts and sums add, lo takes the least, hi the greatest. The result
    equals :func:`report_lines` over :func:`reports_from_summary`.
    """
    merged = (
        report_parts(summary, categories, country, year, flow)
        .groupBy("report", "_k1", "_k2")
        .agg(
            F.sum("rows").cast("bigint").alias("n"),
            (F.sum("total") / F.sum("count")).alias("avg_price"),
            nan_min("lo").alias("lo"),
            nan_max("hi").alias("hi"),
        )
    )
    line = F.when(F.col("report") == "q8", tab_key("_k1", "_k2", value_text())).otherwise(tab_key("_k1", value_text()))
    rendered = merged.select("report", "_k1", "_k2", line.alias("line")).where(F.col("line").isNotNull())
    return with_position_within(rendered, "report", ["_k1", "_k2"], "line_no").select(
        "report", "line_no", "line"
    )


def write_report_lines(
    spark: SparkSession,
    lines: DataFrame,
    output_base: str,
    single_files: bool = True,
    echo: Callable[[str], None] | None = None,
    all_at_once: bool = False,
) -> None:
    """Write each report of a numbered (report, line_no, line) table into ``<base>/<report>``.

    Lines are sorted by ``line_no`` as they are written. Each folder replaces an earlier result of that report only; the base is
    never replaced. With ``single_files`` each report is also delivered as
    one text file in ``<base>/<report>_single``. A report whose folders hold
    anything but writer output is refused before either is written.

    By default the reports are written one after another and the first
    failure stops the run; a rerun rewrites every folder, so it ends with
    the same folders as an uninterrupted run. With ``all_at_once`` every
    target is checked first and all writes run side by side, for callers
    that rewrite all reports again after any failure.
    """
    base = output_base.rstrip("/")

    def targets(name: str) -> list[str]:
        return [f"{base}/{name}"] + ([f"{base}/{name}_single"] if single_files else [])

    def submit(pool: ThreadPoolExecutor, name: str, report: DataFrame) -> list:
        writes = [pool.submit(overwrite_report, spark, report, ["line_no"], f"{base}/{name}")]
        if single_files:
            writes.append(
                pool.submit(write_single_file, spark, report, ["line_no"], f"{base}/{name}_single")
            )
        return writes

    reports = {name: lines.where(F.col("report") == name) for name in REPORTS}
    if all_at_once:
        for name in REPORTS:
            for target in targets(name):
                check_replaceable(spark, target)
        with ThreadPoolExecutor(max_workers=4) as pool:
            pending = [w for name in REPORTS for w in submit(pool, name, reports[name])]
            for write in pending:
                write.result()
        if echo is not None:
            for name in REPORTS:
                _echo_report(name, reports[name], echo)
        return

    with ThreadPoolExecutor(max_workers=2) as pool:
        for name in REPORTS:
            for target in targets(name):
                check_replaceable(spark, target)
            # The folder and its single-file copy are independent jobs; they
            # run side by side, and the next report starts only when both
            # have succeeded.
            for write in submit(pool, name, reports[name]):
                write.result()
            if echo is not None:
                _echo_report(name, reports[name], echo)


def _echo_report(name: str, report: DataFrame, echo: Callable[[str], None]) -> None:
    """Print a report's title and its lines; a full report comes partition by partition."""
    limit = PRINT_LIMITS.get(name)
    if limit is None:
        echo(f"[{name}] {REPORT_TITLES[name]}")
        for row in report.orderBy("line_no").select("line").toLocalIterator():
            echo(row["line"])
        return
    shown = preview(report, ["line_no"], limit).orderBy("position").collect()
    echo(f"[{name}] {REPORT_TITLES[name]}")
    for row in shown:
        echo(row["line"])
    if shown and shown[0]["truncated"]:
        echo(f"... (first {limit} lines)")


def run_all_reports(
    spark: SparkSession,
    trades: DataFrame,
    output_base: str,
    country: str = R.DEFAULT_COUNTRY,
    year: str = R.DEFAULT_YEAR,
    flow: str = R.DEFAULT_FLOW,
    single_files: bool = True,
    echo: Callable[[str], None] | None = None,
    all_at_once: bool = False,
) -> DataFrame:
    """Produce the eight reports from one scan of ``trades`` into ``<base>/q1`` .. ``q8``.

    Reports are written one after another, stopping at the first failure,
    unless ``all_at_once`` lets them be written side by side (see
    :func:`write_report_lines`).

    Returns the written lines as (report, line_no, line), read from the
    checkpointed result rather than recomputed from the input.
    """
    summary = checkpointed(batch_summary(trades))
    keyed, categories = split_batch_summary(summary)
    lines = checkpointed(report_lines_from_summary(keyed, categories, country, year, flow))
    write_report_lines(spark, lines, output_base, single_files=single_files, echo=echo, all_at_once=all_at_once)
    return lines
