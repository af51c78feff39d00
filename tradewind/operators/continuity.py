"""Series of years: runs of reporting, world totals without gaps, and lasting changes of level.

All functions take rows as :func:`tradewind.sources.trades.parse_trade_lines` gives them. Rows
are added up by country, flow and year before anything is ordered, so a window holds one row for each year.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.operators.cleaning import filter_nonempty
from tradewind.operators.market import ALL_GOODS, CALENDAR_YEAR, names_by_count, positive, year_text
from tradewind.session import checkpointed


def by_name(sums: DataFrame, names: DataFrame, *sums_of: str) -> DataFrame:
    """Yearly sums of country spellings, added up under each country's one name."""
    named = sums.join(names.select("country", "name"), "country")
    return named.groupBy(F.col("name").alias("country"), "flow", "year").agg(*(F.sum(c).alias(c) for c in sums_of))


def reporting_runs(trades: DataFrame) -> DataFrame:
    """Unbroken runs of calendar years in which a country reported a flow, and the gap before each."""
    counts = checkpointed(trades.groupBy("country", "flow", "year").agg(F.count("*").alias("n")))
    lines = filter_nonempty(counts, "country", "flow").where(F.col("year").rlike(CALENDAR_YEAR))
    lines = lines.select("country", "flow", F.col("year").cast("long").alias("year"), F.col("n").alias("lines"))
    years = by_name(lines, names_by_count(counts), "lines")
    each = Window.partitionBy("country", "flow").orderBy("year")
    # Within a run, the year and its place grow alike.
    runs = years.withColumn("_run", F.col("year") - F.row_number().over(each)).groupBy("country", "flow", "_run")
    runs = runs.agg(F.min("year").alias("first"), F.max("year").alias("last"), F.count("*").alias("years"), F.sum("lines").alias("lines"))
    before = F.lag("last").over(Window.partitionBy("country", "flow").orderBy("first"))
    return runs.select(
        "country", "flow", year_text(F.col("first")).alias("first_year"), year_text(F.col("last")).alias("last_year"), "years", "lines", (F.col("first") - before - 1).alias("gap_before")
    )


def world_totals(trades: DataFrame) -> DataFrame:
    """Yearly totals of each flow, in which countries that skip years keep their latest earlier value.

    Nothing is carried beyond a country's last year. Every calendar year from the flow's first to its
    last has a row, also one that no country reported.
    """
    counted = F.when((F.col("category") != ALL_GOODS) & positive("price"), F.col("price"))
    sums = checkpointed(trades.groupBy("country", "flow", "year").agg(F.count("*").alias("n"), F.sum(counted).alias("value")))
    values = filter_nonempty(sums, "country", "flow").where(F.col("year").rlike(CALENDAR_YEAR) & F.col("value").isNotNull())
    values = values.select("country", "flow", F.col("year").cast("int").alias("year"), "value")
    years = checkpointed(by_name(values, names_by_count(sums), "value"))
    following = F.lead("year").over(Window.partitionBy("country", "flow").orderBy("year"))
    until = F.coalesce(following - 1, F.col("year"))
    held = years.withColumn("_until", until).select("flow", F.col("year").alias("_own"), "value", F.explode(F.sequence("year", "_until")).alias("year"))
    own = F.col("year") == F.col("_own")
    sums = held.groupBy("flow", "year").agg(
        F.count_if(own).alias("reporters"),
        F.sum(F.when(own, F.col("value")).otherwise(0.0)).alias("reported_value"),
        F.count_if(~own).alias("carried"),
        F.sum(F.when(own, 0.0).otherwise(F.col("value"))).alias("carried_value"),
    )
    calendar = years.groupBy("flow").agg(F.explode(F.sequence(F.min("year"), F.max("year"))).alias("year"))
    whole = calendar.join(sums, ["flow", "year"], "left").na.fill(0)
    return whole.select("flow", year_text(F.col("year")).alias("year"), "reporters", "reported_value", "carried", "carried_value")


def _best_segments(penalty: float):
    """Cuts one country's series where its level changes, by dynamic programming from the end.

    A closure, so that it is shipped to the executors by value.
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("year", ignore_index=True)
        y = series["y"].tolist()
        n = len(y)
        mean = sum(y) / n
        spread = sum((v - mean) ** 2 for v in y) / n
        price = penalty * spread * math.log(n)
        # A spread within the logarithms' rounding errors is none.
        flat = spread <= 1e-24 * max(1.0, mean * mean)
        near = 1e-9 * spread * n
        best: list[tuple[float, int, int]] = [(0.0, -1, n)] * (n + 1)
        for start in range(n - 1, -1, -1):
            total, off, level = None, 0.0, 0.0
            for end in range(start + 1, n + 1):
                step = y[end - 1] - level
                level += step / (end - start)
                off += step * (y[end - 1] - level)
                cost, cuts = off + best[end][0] + (price if end < n else 0.0), best[end][1] + 1
                # Of equally good ways the one with the fewest cuts stays, and then the one that cuts first.
                if total is None or cost < total[0] - near or (cost <= total[0] + near and cuts < total[1]):
                    total = (cost, cuts, end)
            best[start] = total
        rows, start = [], 0
        while start < n:
            end = n if flat else best[start][2]
            rows.append((series["country"][0], series["flow"][0], series["year"][start], series["year"][end - 1], end - start, math.exp(sum(y[start:end]) / (end - start))))
            start = end
        return pd.DataFrame(rows, columns=["country", "flow", "first_year", "last_year", "years", "level"])

    return cut


def level_shifts(trades: DataFrame, penalty: float = 3.0) -> DataFrame:
    """Spans of years in which a country's trade stayed about one level.

    The logarithms of yearly values are cut so that the squared deviations from the spans' means are least,
    with ``penalty`` times the series' variance times the logarithm of its length added for each cut. A
    series has one value for each year, so a task holds a few dozen numbers at a time.
    """
    rows = filter_nonempty(trades, "country", "flow").where(F.col("year").rlike(CALENDAR_YEAR) & positive("price"))
    series = rows.groupBy("country", "flow", "year").agg(F.log(F.sum("price")).alias("y"))
    schema = "country string, flow string, first_year string, last_year string, years long, level double"
    return series.groupBy("country", "flow").applyInPandas(_best_segments(penalty), schema)
