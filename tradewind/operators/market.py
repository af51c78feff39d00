"""Trade analyses over typed trade rows, beyond the standard reports.

All functions take rows as :func:`tradewind.sources.trades.parse_trade_lines`
gives them. Rows are aggregated before they are compared, so what is shuffled
grows with countries, years and products rather than with transactions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.numbers import parse_measure
from tradewind.functions.text import split_fields, trim_controls
from tradewind.operators.cleaning import TRADE_FIELDS, computed_once, drop_header, filter_nonempty
from tradewind.operators.joins import join_sums
from tradewind.session import checkpointed

ALL_GOODS = "all_goods"
ALL_PRODUCTS = "TOTAL"
#: Makes a median deviation comparable with a standard deviation.
DEVIATION_SCALE = 0.6745
#: Ranges by which values are counted to find a median.
RANGES_PER_UNIT = 256
CALENDAR_YEAR = r"^[0-9]{4}\z"


def finite(column: str) -> Column:
    return F.abs(F.col(column)) < math.inf


def positive(column: str) -> Column:
    """Finite and above 0; NaN compares as the greatest number."""
    return (F.col(column) > 0) & (F.col(column) < math.inf)


def year_text(year: Column) -> Column:
    """A calendar year's number as the four digits it came from."""
    return F.lpad(year.cast("string"), 4, "0")


def comparative_advantage(trades: DataFrame, flow: str = "Export") -> DataFrame:
    """Each category's share of a country's trade, divided by its share of the world's, per year.

    The windows run over one row for each year, country and category.
    """
    rows = filter_nonempty(trades, "year", "country", "category").where((F.col("flow") == flow) & (F.col("category") != ALL_GOODS) & positive("price"))
    values = rows.groupBy("year", "country", "category").agg(F.sum("price").alias("value"))
    total = lambda *keys: F.sum("value").over(Window.partitionBy("year", *keys))
    return values.withColumn("rca", (F.col("value") / total("country")) / (total("category") / total()))


def complexity_scores(trades: DataFrame, flow: str = "Export", rounds: int = 20) -> DataFrame:
    """Fitness of countries and complexity of categories, each as a multiple of the mean.

    A country is fit if it has an advantage in many and complex categories; a category
    is complex if few countries have one in it, and none that are unfit. Both follow from
    each other in rounds, over one row for each country and category with an advantage.
    A round only scales its results by the scale of the last, so means are divided by at the end.
    """
    rows = filter_nonempty(trades, "country", "category").where((F.col("flow") == flow) & (F.col("category") != ALL_GOODS) & positive("price"))
    values = checkpointed(rows.groupBy("country", "category").agg(F.sum("price").alias("value")))
    total = lambda key: values.groupBy(key).agg(F.sum("value").alias(f"of_{key}"))
    world = values.agg(F.sum("value")).first()[0] or 0.0
    strong = values.join(total("country"), "country").join(total("category"), "category").where(F.col("value") * world >= F.col("of_country") * F.col("of_category"))
    side = lambda kind, name, other: F.struct(F.lit(kind).alias("kind"), F.col(name).alias("name"), F.col(other).alias("other"))
    sides = strong.select(F.explode(F.array(side("country", "country", "category"), side("category", "category", "country"))).alias("side"))
    pairs = checkpointed(sides.select("side.*"))
    is_country = F.col("kind") == "country"
    scores = pairs.select("kind", "name").distinct().withColumn("score", F.lit(1.0))
    for turn in range(1, rounds + 1):
        others = scores.select(F.when(is_country, "category").otherwise("country").alias("kind"), F.col("name").alias("other"), "score")
        sums = pairs.join(others, ["kind", "other"]).groupBy("kind", "name").agg(F.sum(F.when(is_country, F.col("score")).otherwise(1 / F.col("score"))).alias("sum"))
        scores = sums.select("kind", "name", F.when(is_country, F.col("sum")).otherwise(1 / F.col("sum")).alias("score"))
        if turn % 4 == 0:  # keeps the plan short
            scores = checkpointed(scores)
    means = scores.groupBy("kind").agg(F.avg("score").alias("mean"))
    return scores.join(means, "kind").select("kind", "name", (F.col("score") / F.col("mean")).alias("score"))


def extreme_transactions(trades: DataFrame) -> DataFrame:
    """The transactions with the greatest and the least amount per year and country.

    Of equal amounts the first line by file name and offset is taken.
    """
    rows = filter_nonempty(trades, "year", "country").where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    what = ["amount", "price", F.col("field_2").alias("comm_code"), "flow", "category", "file_name", "byte_offset"]
    first = lambda key: F.min(F.struct(key.alias("key"), F.col("file_name").alias("f"), F.col("byte_offset").alias("b"), F.struct(*what).alias("row")))["row"]
    ends = rows.groupBy("year", "country").agg(first(-F.col("amount")).alias("max"), first(F.col("amount")).alias("min"))
    each = F.explode(F.array(*(F.struct(F.lit(end).alias("extreme"), F.col(end).alias("row")) for end in ("max", "min"))))
    return ends.select("year", "country", each.alias("end")).select("year", "country", "end.extreme", "end.row.*")


def plain_spelling(name: Column) -> Column:
    """A name in lower case, with single spaces for white space inside it and none around it."""
    return F.lower(F.trim(F.regexp_replace(name, r"\p{IsWhite_Space}+", " ")))


def country_names(trades: DataFrame) -> DataFrame:
    """One name for all spellings of a country that differ in white space and letter case only: the most frequent one."""
    return names_by_count(trades.groupBy("country").agg(F.count("*").alias("n")))


def names_by_count(counts: DataFrame) -> DataFrame:
    """The same from row counts, of which a spelling may have several."""
    spellings = filter_nonempty(counts, "country").groupBy("country").agg(F.sum("n").alias("n"))
    best = F.min(F.struct(-F.col("n"), F.col("country").alias("name"))).over(Window.partitionBy(plain_spelling(F.col("country"))))
    return spellings.select("country", "n", best["name"].alias("name"))


def missing_weights(trades: DataFrame) -> DataFrame:
    """Weights of priced transactions without one, from the weight per value of their commodity, else of their category."""
    columns = ["file_name", "byte_offset", "country", "year", "field_2", "category", "price"]
    priced = computed_once(trades.select(*columns, parse_measure("field_6").alias("weight"))).where(positive("price"))
    known = checkpointed(priced.where(positive("weight")).groupBy("field_2", "category").agg(F.sum("weight").alias("weight"), F.sum("price").alias("price")))
    rate = lambda key, name: filter_nonempty(known, key).groupBy(key).agg((F.sum("weight") / F.sum("price")).alias(name))
    missing = priced.where(F.col("weight").isNull() | ~finite("weight"))
    found = missing.join(rate("field_2", "by_code"), "field_2", "left").join(rate("category", "by_category"), "category", "left")
    return found.select(
        "file_name",
        "byte_offset",
        "country",
        "year",
        F.col("field_2").alias("comm_code"),
        "category",
        "price",
        (F.col("price") * F.coalesce("by_code", "by_category")).alias("est_weight_kg"),
        F.when(F.col("by_code").isNotNull(), "code").when(F.col("by_category").isNotNull(), "category").alias("basis"),
    )


def total_coverage(trades: DataFrame, total_category: str = ALL_GOODS) -> DataFrame:
    """The value of total lines beside that of all other lines, per country, year and flow."""
    rows = filter_nonempty(trades, "country", "year", "flow").where(finite("price"))
    is_total = F.col("category") == total_category
    sums = rows.groupBy("country", "year", "flow").agg(
        F.sum(F.when(is_total, F.col("price"))).alias("total_value"), F.sum(F.when(~is_total, F.col("price"))).alias("parts_value")
    )
    return sums.withColumn("coverage", F.when(F.col("total_value") != 0, F.col("parts_value") / F.col("total_value")))


def price_index(trades: DataFrame, flow: str = "Export") -> DataFrame:
    """Price indices of each country against the year before, over the products that it traded in both.

    Laspeyres weighs by the earlier year's quantities, Paasche by the later
    year's, and Fisher is their geometric mean.
    """
    rows = filter_nonempty(trades, "country", "field_2").where(
        (F.col("flow") == flow) & F.col("year").rlike(CALENDAR_YEAR) & (F.col("field_2") != ALL_PRODUCTS) & positive("price") & positive("amount")
    )
    product = ["country", "field_2", "field_7"]
    now = rows.groupBy(*product, "year").agg(F.sum("amount").alias("q"), (F.sum("price") / F.sum("amount")).alias("u"))
    now = now.withColumn("turn", F.col("year").cast("int"))
    before = now.select(*product, (F.col("turn") + 1).alias("turn"), F.col("q").alias("q0"), F.col("u").alias("u0"))
    total = lambda price, quantity: F.sum(F.col(price) * F.col(quantity))
    return (
        now.join(before, [*product, "turn"])
        .groupBy("country", "year")
        .agg(F.count("*").alias("products"), (total("u", "q0") / total("u0", "q0")).alias("laspeyres"), (total("u", "q") / total("u0", "q")).alias("paasche"))
        .withColumn("fisher", F.sqrt(F.col("laspeyres") * F.col("paasche")))
    )


def group_medians(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Exact medians per group, without sorting the rows.

    Rows are counted by narrow ranges of the value. Only in the one or two ranges that hold
    a group's middle are the values themselves counted.
    """
    rows = rows.select(group, value, F.floor(F.col(value) * RANGES_PER_UNIT).alias("_range"))
    whole = Window.partitionBy(group)
    up_to = F.sum("_n").over(whole.orderBy("_range"))
    ranges = rows.groupBy(group, "_range").agg(F.count("*").alias("_n")).select("*", up_to.alias("_up_to"), F.sum("_n").over(whole).alias("_all"))
    ranges = ranges.select(group, "_range", (F.col("_up_to") - F.col("_n")).alias("_before"), "_up_to", F.floor((F.col("_all") + 1) / 2).alias("_low"), F.floor(F.col("_all") / 2 + 1).alias("_high"))
    middle = ranges.where("_up_to >= _low and _before < _high").drop("_up_to")
    values = join_sums(rows, middle, [group, "_range"]).groupBy(group, "_range", "_before", "_low", "_high", value).agg(F.count("*").alias("_n"))
    last = F.col("_before") + F.sum("_n").over(Window.partitionBy(group, "_range").orderBy(value))
    # An odd number of rows has one middle value, which counts twice.
    times = sum(F.col(at).between(F.col("_last") - F.col("_n") + 1, F.col("_last")).cast("int") for at in ("_low", "_high"))
    found = values.withColumn("_last", last).withColumn("_times", times).where("_times > 0")
    return found.groupBy(group).agg((F.sum(F.col(value) * F.col("_times")) / F.sum("_times")).alias(name))


def unit_value_outliers(trades: DataFrame, most: float = 3.5) -> DataFrame:
    """Transactions whose value per unit is far from their commodity's median, by the median deviation of logarithms."""
    trades = computed_once(trades.select("file_name", "byte_offset", "country", "year", "field_2", "field_7", "flow", "price", "amount"))
    rows = trades.where(positive("price") & positive("amount")).select(
        *("file_name", "byte_offset", "country", "year", F.col("field_2").alias("comm_code"), "flow"),
        (F.col("price") / F.col("amount")).alias("unit_value"),
        F.struct("field_2", "field_7", "flow").alias("_commodity"),
    )
    rows = checkpointed(rows.withColumn("_x", F.log("unit_value")))
    rows = join_sums(rows, group_medians(rows, "_commodity", "_x", "_m"), ["_commodity"]).withColumn("_off", F.abs(F.col("_x") - F.col("_m")))
    deviations = group_medians(rows, "_commodity", "_off", "_d").where("_d > 0")
    scored = join_sums(rows, deviations, ["_commodity"]).withColumn("score", DEVIATION_SCALE * (F.col("_x") - F.col("_m")) / F.col("_d"))
    return scored.where(F.abs("score") > most).select(
        "file_name", "byte_offset", "country", "year", "comm_code", "flow", "unit_value", F.exp("_m").alias("usual_value"), "score"
    )


def uncategorized_lines(lines: DataFrame, trades: DataFrame) -> DataFrame:
    """Lines that the reports drop because their last fields are empty, with the usual category of their commodity.

    ``lines`` are raw ones, and ``trades`` are the typed rows that the reports keep.
    """
    places = ("country", "year", "field_2", "flow", "price", "amount")
    text = {name: trim_controls(F.get("_fields", F.lit(TRADE_FIELDS[name]))) for name in places}
    lost = drop_header(lines).where(F.col("value").endswith(";")).select("file_name", "byte_offset", F.split("value", ";", -1).alias("_fields"), F.size(split_fields("value")).alias("_left"))
    lost = lost.where((F.size("_fields") >= len(TRADE_FIELDS)) & (F.col("_left") < len(TRADE_FIELDS))).select(
        "file_name",
        "byte_offset",
        *((parse_measure(c) if name in ("price", "amount") else c).alias("comm_code" if name == "field_2" else name) for name, c in text.items()),
    )
    counts = filter_nonempty(trades, "field_2", "category").groupBy(F.col("field_2").alias("comm_code"), "category").agg(F.count("*").alias("n"))
    usual = counts.groupBy("comm_code").agg(F.min(F.struct(-F.col("n"), F.col("category").alias("category")))["category"].alias("category"))
    return lost.join(usual, "comm_code", "left").select("file_name", "byte_offset", "country", "year", "comm_code", "flow", "price", "amount", "category")
