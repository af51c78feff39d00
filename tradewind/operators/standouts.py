"""Transactions and commodities that stand out, and country names that look like misspellings.

All functions take rows as :func:`tradewind.sources.trades.parse_trade_lines` gives them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.numbers import parse_measure
from tradewind.operators.cleaning import computed_once, filter_nonempty
from tradewind.operators.joins import join_splittable
from tradewind.operators.market import country_names, plain_spelling, positive
from tradewind.session import checkpointed

#: Price ranges by which a category is cut: so many for each doubling of the price.
RANGES_PER_DOUBLING = 16


def unbeaten_shipments(trades: DataFrame) -> DataFrame:
    """Transactions that no other one of their category beats in value and weight together.

    One beats another if it is as great in both and greater in one. A category is cut into ranges of
    price. What doesn't weigh more than all of a higher range is beaten, which needs only each range's
    greatest weight; the few rows left are compared within their range. So no task sorts a whole category.
    """
    columns = ["file_name", "byte_offset", "category", "country", "year", "field_2", "flow", "price"]
    rows = computed_once(trades.select(*columns, parse_measure("field_6").alias("weight_kg")))
    rows = filter_nonempty(rows, "category").where(positive("price") & positive("weight_kg"))
    rows = rows.withColumn("_range", F.floor(F.log2("price") * RANGES_PER_DOUBLING))
    heaviest = rows.groupBy("category", "_range").agg(F.max("weight_kg").alias("_heaviest"))
    above = F.max("_heaviest").over(Window.partitionBy("category").orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1))
    limits = heaviest.select("category", "_range", F.coalesce(above, F.lit(0.0)).alias("_above"))
    left = checkpointed(join_splittable(rows, limits, ["category", "_range"]).where("weight_kg > _above"))
    # Equal rows don't beat each other, so each price's greatest weight is compared with those of greater prices.
    heaviest = left.groupBy("category", "_range", "price").agg(F.max("weight_kg").alias("weight_kg"))
    greater = Window.partitionBy("category", "_range").orderBy(F.desc("price")).rowsBetween(Window.unboundedPreceding, -1)
    best = heaviest.withColumn("_greater", F.coalesce(F.max("weight_kg").over(greater), F.lit(0.0))).where("weight_kg > _greater").select("category", "price", "weight_kg")
    return left.join(best, ["category", "price", "weight_kg"]).select(
        "file_name", "byte_offset", "category", "country", "year", F.col("field_2").alias("comm_code"), "flow", "price", "weight_kg"
    )


def main_commodities(trades: DataFrame, share: float = 0.05) -> DataFrame:
    """What each country trades, by the longest prefixes of commodity codes that still hold ``share`` of its value.

    A code that is too small by itself counts for its first four digits, then its first two, and then for
    all that is left, so every code counts once.
    """
    rows = filter_nonempty(trades, "country", "flow").where(F.col("field_2").rlike(r"^[0-9]{6}\z") & positive("price"))
    values = rows.groupBy("country", "flow", F.col("field_2").alias("prefix")).agg(F.sum("price").alias("value"))
    left = checkpointed(values.withColumn("total", F.sum("value").over(Window.partitionBy("country", "flow"))))
    enough = F.col("value") >= share * F.col("total")
    listed = []
    for digits in (4, 2, 0):
        listed.append(left.where(enough))
        left = left.where(~enough).groupBy("country", "flow", "total", F.substring("prefix", 1, digits).alias("prefix")).agg(F.sum("value").alias("value"))
    found = reduce(DataFrame.unionByName, [*listed, left])
    return found.select("country", "flow", "prefix", "value", (F.col("value") / F.col("total")).alias("part"))


def similar_names(trades: DataFrame, most: int = 2) -> DataFrame:
    """Pairs of country names that differ by at most ``most`` inserted, deleted or replaced characters.

    A name is cut into one part more than ``most``, of which one must stand unchanged in a name that near, moved
    by ``most`` places at most. Names are joined by such parts and then compared, so not all pairs are.
    """
    names = country_names(trades).groupBy("name").agg(F.sum("n").alias("n")).withColumn("plain", plain_spelling(F.col("name")))
    names = checkpointed(names.withColumn("length", F.char_length("plain")))
    parts = most + 1
    start = F.floor(F.col("length") * F.col("part") / parts)
    end = F.floor(F.col("length") * (F.col("part") + 1) / parts)
    numbered = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("part")
    text = lambda at: F.substring(F.col("plain"), (at + 1).cast("int"), (end - start).cast("int"))
    filed = names.select("*", numbered).select(F.col("name").alias("other"), F.col("n").alias("other_n"), F.col("plain").alias("other_plain"), "length", "part", text(start).alias("text"))
    # A longer or equally long name looks for the parts of shorter ones.
    sought = names.select("name", "n", "plain", F.explode(F.sequence(F.greatest(F.lit(0), F.col("length") - most), F.col("length"))).alias("length"))
    sought = sought.select("*", numbered).select("*", F.explode(F.sequence(F.lit(-most), F.lit(most))).alias("moved")).where(start + F.col("moved") >= 0)
    sought = sought.select("name", "n", "plain", "length", "part", text(start + F.col("moved")).alias("text")).distinct()
    met = sought.join(filed, ["length", "part", "text"]).where("name <> other").select("name", "n", "plain", "other", "other_n", "other_plain").distinct()
    near = met.withColumn("distance", F.levenshtein("plain", "other_plain")).where(F.col("distance") <= most)
    first = (F.col("n") < F.col("other_n")) | ((F.col("n") == F.col("other_n")) & (F.col("name") > F.col("other")))
    pick = lambda a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    return near.select(pick("name", "other").alias("name"), pick("other", "name").alias("likely"), pick("n", "other_n").alias("n"), pick("other_n", "n").alias("likely_n"), "distance").distinct()
