"""The usual range of value per unit of every commodity, kept current batch by batch.

The stored summary has a quantile sketch for each commodity and unit. Sketches of several batches merge
into one, so old files are never read again, and their size doesn't grow with the lines they cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.market import positive
from tradewind.plans.incremental import SummaryKind, merge_in_batches
from tradewind.sources.trades import trades_from_lines

#: Values that a sketch holds, about. Ranks are then off by less than 0.4 % in 99 of 100 cases, and 1 % is out of reach.
SKETCH_SIZE = 800
BANDS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
KEYS = ["comm_code", "unit"]


def unit_value_sketches(lines: DataFrame) -> DataFrame:
    """A sketch of the values per unit for each commodity code and unit, and their exact number."""
    trades = trades_from_lines(lines, ["field_2", "field_7", "price", "amount"])
    rows = trades.where((F.col("field_2") != "") & positive("price") & positive("amount"))
    rows = rows.select(F.col("field_2").alias("comm_code"), F.col("field_7").alias("unit"), (F.col("price") / F.col("amount")).alias("value"))
    return rows.groupBy(*KEYS).agg(F.count("*").alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def merged_sketches(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*KEYS).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


UNIT_VALUES = SummaryKind(unit_value_sketches, merged_sketches)


def price_bands(spark: SparkSession, lines: DataFrame, state_dir: str, batches: int = 3) -> DataFrame:
    """Merge files not merged before, in landing order, and return each commodity's 10 %, 50 % and 90 % value per unit.

    The values are some of the group's own. Their ranks are off by less than 1 % of the group's
    rows, and exact up to about ``SKETCH_SIZE`` rows, however the files are grouped into batches.
    """
    summary = merge_in_batches(spark, lines, state_dir, batches, UNIT_VALUES)
    return summary.select(*KEYS, "n", *(F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in BANDS.items()))
