"""The eight trade reports and their all-keys-at-once variants.

Every function takes trade rows with the columns country, year, flow,
category (trimmed text, '' when empty), price and amount (doubles, NULL
when invalid) and returns a typed, unsorted, unrounded result. Order and
text rendering belong to the writers. A report has a row only for keys that
have matching rows: no zero or NULL rows are invented.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.aggregates import grouped_count, grouped_mean, grouped_range
from tradewind.operators.cleaning import drop_unparseable, filter_equals, filter_nonempty

DEFAULT_COUNTRY = "Brazil"
DEFAULT_YEAR = "2016"
DEFAULT_FLOW = "Export"


def count_for_country(trades: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Number of rows of one country or area: [country, n]; no row when none match."""
    return grouped_count(filter_equals(trades, country=country), ["country"])


def count_by_year(trades: DataFrame) -> DataFrame:
    """Rows per year, years compared as text: [year, n]."""
    return grouped_count(filter_nonempty(trades, "year"), ["year"])


def count_by_category(trades: DataFrame) -> DataFrame:
    """Rows per category label, totals included: [category, n]."""
    return grouped_count(filter_nonempty(trades, "category"), ["category"])


def count_by_flow(trades: DataFrame) -> DataFrame:
    """Rows per flow, case-sensitive: [flow, n]."""
    return grouped_count(filter_nonempty(trades, "flow"), ["flow"])


def avg_price_by_year(trades: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Mean price per year for one country, all flows: [year, avg_price]."""
    rows = drop_unparseable(filter_nonempty(filter_equals(trades, country=country), "year"), "price")
    return grouped_mean(rows, ["year"], "price", "avg_price")


def price_range(
    trades: DataFrame, country: str = DEFAULT_COUNTRY, year: str = DEFAULT_YEAR
) -> DataFrame:
    """Lowest and highest price of one country in one year: [country, min_price, max_price]."""
    rows = drop_unparseable(filter_equals(trades, country=country, year=year), "price")
    return grouped_range(rows, ["country"], "price", "min_price", "max_price")


def avg_flow_price_by_year(
    trades: DataFrame, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW
) -> DataFrame:
    """Mean price per year for one country and one flow: [year, avg_price]."""
    rows = drop_unparseable(
        filter_nonempty(filter_equals(trades, country=country, flow=flow), "year"), "price"
    )
    return grouped_mean(rows, ["year"], "price", "avg_price")


def amount_range_by_year_country(trades: DataFrame) -> DataFrame:
    """Lowest and highest amount per (year, country): [year, country, min_amount, max_amount]."""
    rows = drop_unparseable(filter_nonempty(trades, "year", "country"), "amount")
    return grouped_range(rows, ["year", "country"], "amount", "min_amount", "max_amount")


def count_by_country(trades: DataFrame) -> DataFrame:
    """Rows per country or area, for all of them at once: [country, n]."""
    return grouped_count(filter_nonempty(trades, "country"), ["country"])


def count_by_year_flow(trades: DataFrame) -> DataFrame:
    """Rows per (year, flow): [year, flow, n]."""
    return grouped_count(filter_nonempty(trades, "year", "flow"), ["year", "flow"])


def count_by_category_year(trades: DataFrame) -> DataFrame:
    """Rows per (category, year): [category, year, n]."""
    return grouped_count(filter_nonempty(trades, "category", "year"), ["category", "year"])


def avg_price_by_country_year(trades: DataFrame) -> DataFrame:
    """Count and mean of valid prices per (country, year): [country, year, n, avg_price]."""
    rows = drop_unparseable(filter_nonempty(trades, "country", "year"), "price")
    return grouped_mean(rows, ["country", "year"], "price", "avg_price", count_name="n")


def avg_price_by_country_year_flow(trades: DataFrame) -> DataFrame:
    """Count and mean of valid prices per (country, year, flow)."""
    rows = drop_unparseable(filter_nonempty(trades, "country", "year", "flow"), "price")
    return grouped_mean(rows, ["country", "year", "flow"], "price", "avg_price", count_name="n")


def price_range_by_country_year(trades: DataFrame) -> DataFrame:
    """Lowest and highest price per (country, year)."""
    rows = drop_unparseable(filter_nonempty(trades, "country", "year"), "price")
    return grouped_range(rows, ["country", "year"], "price", "min_price", "max_price")


def amount_range_by_year_country_flow(trades: DataFrame) -> DataFrame:
    """Lowest and highest amount per (year, country, flow)."""
    rows = drop_unparseable(filter_nonempty(trades, "year", "country", "flow"), "amount")
    return grouped_range(rows, ["year", "country", "flow"], "amount", "min_amount", "max_amount")


def approx_price_quantiles_by_year(
    trades: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of valid, non-NaN prices per year, with the exact count.

    ``percentile_approx`` keeps a bounded sketch per group, so a year holding
    most rows costs no more memory than a small one; the rank error is at
    most ``n / accuracy``.
    """
    rows = filter_nonempty(trades, "year").where(F.col("price").isNotNull() & ~F.isnan("price"))
    names = [f"p{round(q * 100)}" for q in quantiles]
    sketch = F.percentile_approx("price", list(quantiles), accuracy)
    return (
        rows.groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"), sketch.alias("_q"))
        .select("year", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
    )


def approx_distinct_countries_by_year(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct country texts per year (HyperLogLog++).

    With ``rsd=0.01`` an error of 5% is five standard errors.
    """
    rows = filter_nonempty(trades, "year", "country")
    return rows.groupBy("year").agg(
        F.approx_count_distinct("country", rsd=rsd).cast("bigint").alias("n_countries")
    )
