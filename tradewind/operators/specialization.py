"""What countries specialize in together, what they are close to, and why their exports grow.

All functions take rows as :func:`tradewind.sources.trades.parse_trade_lines` gives them and
first add them up to one row for each country, category and, where it matters, year.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.operators.cleaning import filter_nonempty
from tradewind.operators.market import ALL_GOODS, CALENDAR_YEAR, comparative_advantage, positive, year_text
from tradewind.session import checkpointed

#: An advantage this close to 1 counts as 1.
ROUNDING = 1e-9


def frequent_baskets(trades: DataFrame, flow: str = "Export", min_share: float = 0.01) -> DataFrame:
    """Sets of two or more categories that at least ``min_share`` of all baskets hold.

    A basket is what one country had an advantage in, in one year. Returns the categories,
    joined by tabs, their number, the baskets that hold them all, and the lift: how much more
    often they occur together than if each came by itself.
    """
    strong = F.col("rca") >= 1 - ROUNDING
    baskets = comparative_advantage(trades, flow).groupBy("country", "year").agg(F.collect_set(F.when(strong, F.col("category"))).alias("items"))
    baskets = checkpointed(baskets.select("items"))
    total = baskets.count()
    if not total:
        return baskets.select(F.lit("").alias("categories"), F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("baskets"), F.lit(0.0).alias("lift"))
    # Half a basket below the least number, so that rounding can't move it.
    least = max(1, math.ceil(min_share * total - ROUNDING))
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(baskets)
    sets = checkpointed(model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets")))
    # A category of a frequent set is frequent by itself, so its own count is among the sets.
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("category"), F.log(F.col("baskets") / total).alias("share"))
    several = sets.where(F.size("items") > 1)
    shares = several.select("items", F.explode("items").alias("category")).join(single, "category").groupBy("items").agg(F.sum("share").alias("apart"))
    return several.join(shares, "items").select(
        F.array_join("items", "\t").alias("categories"),
        F.size("items").cast("long").alias("size"),
        "baskets",
        F.exp(F.log(F.col("baskets") / total) - F.col("apart")).alias("lift"),
    )


def strong_categories(values: DataFrame) -> DataFrame:
    """The (country, category) pairs whose value is at least what their totals would make expected."""
    total = lambda *keys: F.sum("value").over(Window.partitionBy(*keys))
    world = values.agg(F.sum("value")).first()[0] or 0.0
    totals = values.withColumn("of_country", total("country")).withColumn("of_category", total("category"))
    return totals.where(F.col("value") * world >= F.col("of_country") * F.col("of_category")).select("country", "category")


def export_values(trades: DataFrame, flow: str, *keys: str) -> DataFrame:
    """Values of one flow by ``keys``, without total lines and rows that lack a key or a price above 0."""
    rows = filter_nonempty(trades, *keys).where((F.col("flow") == flow) & (F.col("category") != ALL_GOODS) & positive("price"))
    return rows.groupBy(*keys).agg(F.sum("price").alias("value"))


def category_proximity(strong: DataFrame) -> DataFrame:
    """For two categories that some country is strong in: the countries that are in both, over those in the more common one.

    Joined by country, so the rows grow with countries and pairs of categories. Both orders of a pair are returned.
    """
    common = strong.groupBy("category").agg(F.count("*").alias("n"))
    pairs = strong.join(strong.select("country", F.col("category").alias("other")), "country").where("category <> other")
    both = pairs.groupBy("category", "other").agg(F.count("*").alias("both"))
    sized = both.join(common, "category").join(common.select(F.col("category").alias("other"), F.col("n").alias("n_other")), "other")
    return sized.select("category", "other", (F.col("both") / F.greatest("n", "n_other")).alias("proximity"))


def export_opportunities(trades: DataFrame, proximity_path: str, flow: str = "Export") -> DataFrame:
    """Categories that a country isn't strong in yet, by how close they are to those that it is strong in.

    The density of a category is the share of its proximity to all others that lies with the country's strong
    ones. Proximities are written to ``proximity_path`` as Parquet; a rerun replaces them.
    """
    strong = checkpointed(strong_categories(checkpointed(export_values(trades, flow, "country", "category"))))
    category_proximity(strong).write.mode("overwrite").parquet(proximity_path)
    near = strong.sparkSession.read.parquet(proximity_path)
    whole = near.groupBy("category").agg(F.sum("proximity").alias("whole"))
    reached = strong.join(near.withColumnRenamed("category", "candidate").withColumnRenamed("other", "category"), "category")
    reached = reached.groupBy("country", F.col("candidate").alias("category")).agg(F.sum("proximity").alias("near"))
    # The sums run over the same numbers in any order, so their quotient may pass 1 by a rounding error.
    density = F.least(F.lit(1.0), F.col("near") / F.col("whole"))
    return reached.join(strong, ["country", "category"], "left_anti").join(whole, "category").select("country", "category", density.alias("density"))


def growth_factors(trades: DataFrame, flow: str = "Export") -> DataFrame:
    """Growth of each country's exports against the year before, as world growth times mix times share.

    mix is above 1 if the country's categories grew faster than the world's trade, and share if the country won
    market shares in them. share is null if no category that it exported before was traded again.
    """
    values = export_values(trades, flow, "year", "country", "category").where(F.col("year").rlike(CALENDAR_YEAR))
    values = checkpointed(values.withColumn("turn", F.col("year").cast("int")).drop("year"))
    total = lambda *keys: values.groupBy("turn", *keys).agg(F.sum("value").alias("now"))

    def against_last(*keys: str) -> DataFrame:
        last = total(*keys).select((F.col("turn") + 1).alias("turn"), *keys, F.col("now").alias("before"))
        return total(*keys).join(last, ["turn", *keys])

    world = against_last().select("turn", (F.col("now") / F.col("before")).alias("world"))
    market = against_last("category").select("turn", "category", (F.col("now") / F.col("before")).alias("grown"))
    kept = values.select((F.col("turn") + 1).alias("turn"), "country", "category", "value").join(market, ["turn", "category"])
    kept = kept.groupBy("turn", "country").agg(F.sum(F.col("value") * F.col("grown")).alias("kept"))
    rows = against_last("country").join(world, "turn").join(kept, ["turn", "country"], "left")
    expected = F.coalesce("kept", F.lit(0.0))
    return rows.select(
        "country",
        year_text(F.col("turn")).alias("year"),
        (F.col("now") / F.col("before")).alias("growth"),
        "world",
        (expected / F.col("before") / F.col("world")).alias("mix"),
        F.when(expected > 0, F.col("now") / expected).alias("share"),
    )
