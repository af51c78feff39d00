"""Trade analyses, and the load of clean records, as ready-to-run jobs over a folder of input tables.

Each takes a session and the folder that holds ``trade_text``, and returns a
DataFrame. Below the jobs, each has its result stated as SQL, which tests
compare it with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.jobs import TRADE_LINE_FIELDS_SQL, TRADE_LINES_AS_TRADES_SQL, _sql_number, _sql_trim
from tradewind.operators import market
from tradewind.session import fresh_path
from tradewind.sources.trades import load_distinct_records, parse_trade_lines
from tradewind.tables import TRADE_TEXT, load_table


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_trade_lines(load_table(spark, data_dir, TRADE_TEXT))


def clean_trade_load(spark: SparkSession, data_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Distinct typed records as a table, and damaged ones with a reason as another; a rerun replaces both."""
    output, quarantine = output or fresh_path(spark, "records"), quarantine or fresh_path(spark, "quarantine")
    return load_distinct_records(spark, load_table(spark, data_dir, TRADE_TEXT), output, quarantine)


def revealed_comparative_advantage(spark: SparkSession, data_dir: str, flow: str = "Export") -> DataFrame:
    """In which categories each country specializes, per year."""
    return market.comparative_advantage(_trades(spark, data_dir), flow)


def export_complexity_scores(spark: SparkSession, data_dir: str, flow: str = "Export") -> DataFrame:
    """How diverse and demanding each country's exports are, and how few and capable each category's exporters."""
    return market.complexity_scores(_trades(spark, data_dir), flow)


def extreme_transactions_by_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest and the smallest transaction by quantity, per year and country."""
    return market.extreme_transactions(_trades(spark, data_dir))


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a country, and the one name for it."""
    return market.country_names(_trades(spark, data_dir))


def estimate_missing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated net weights of transactions delivered without one."""
    return market.missing_weights(_trades(spark, data_dir))


def total_line_reconciliation(spark: SparkSession, data_dir: str, total_category: str = market.ALL_GOODS) -> DataFrame:
    """How much of each total the other lines account for."""
    return market.total_coverage(_trades(spark, data_dir), total_category)


def export_price_index(spark: SparkSession, data_dir: str, flow: str = "Export") -> DataFrame:
    """Year-on-year price indices per country, from matched products."""
    return market.price_index(_trades(spark, data_dir), flow)


def unit_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions at an unusual value per unit."""
    return market.unit_value_outliers(_trades(spark, data_dir))


def recover_uncategorized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that every report drops for want of a category, with their commodity's usual one."""
    return market.uncategorized_lines(load_table(spark, data_dir, TRADE_TEXT), _trades(spark, data_dir))


_T = f"({TRADE_LINES_AS_TRADES_SQL})"
_POSITIVE = "{0} > 0 AND {0} < 'Infinity'::DOUBLE".format

CLEAN_TRADE_LOAD_SQL = f"""
WITH l AS (
  SELECT file_name, byte_offset, landed_at, count(*) OVER (PARTITION BY value) AS copies FROM trade_text
  WHERE NOT starts_with(value, 'country_or_area')
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY landed_at, file_name, byte_offset) = 1
)
SELECT file_name, byte_offset, landed_at, country, year, field_2, field_3, flow, {_sql_number('price_text')} AS price,
       field_6, field_7, {_sql_number('amount_text')} AS amount, category, copies
FROM l JOIN (SELECT DISTINCT * FROM ({TRADE_LINE_FIELDS_SQL})) USING (file_name, byte_offset)
WHERE (price_text = '' OR price IS NOT NULL) AND (amount_text = '' OR amount IS NOT NULL)
"""
REVEALED_COMPARATIVE_ADVANTAGE_SQL = f"""
WITH v AS (
  SELECT year, country, category, sum(price) AS value FROM {_T}
  WHERE flow = 'Export' AND year <> '' AND country <> '' AND category NOT IN ('', 'all_goods') AND {_POSITIVE('price')}
  GROUP BY ALL
)
SELECT *, (value / (SELECT sum(value) FROM v c WHERE c.year = v.year AND c.country = v.country))
        / ((SELECT sum(value) FROM v p WHERE p.year = v.year AND p.category = v.category)
         / (SELECT sum(value) FROM v w WHERE w.year = v.year)) AS rca
FROM v
"""
EXPORT_COMPLEXITY_SCORES_SQL = f"""
WITH RECURSIVE v AS (
  SELECT country, category, sum(price) AS value FROM {_T}
  WHERE flow = 'Export' AND country <> '' AND category NOT IN ('', 'all_goods') AND {_POSITIVE('price')}
  GROUP BY ALL
), m AS (
  SELECT country, category FROM v
  QUALIFY value * sum(value) OVER () >= sum(value) OVER (PARTITION BY country) * sum(value) OVER (PARTITION BY category)
), e AS (
  SELECT 'country' AS kind, country AS name, category AS other FROM m UNION ALL SELECT 'category', category, country FROM m
), s AS (
  SELECT DISTINCT 0 AS round, kind, name, 1::DOUBLE AS score FROM e
  UNION ALL
  SELECT round + 1, e.kind, e.name, CASE WHEN e.kind = 'country' THEN sum(score) ELSE 1 / sum(1 / score) END
  FROM s JOIN e ON s.kind <> e.kind AND s.name = e.other WHERE round < 20 GROUP BY round, e.kind, e.name
)
SELECT kind, name, score / avg(score) OVER (PARTITION BY kind) FROM s WHERE round = 20
"""
EXTREME_TRANSACTIONS_BY_YEAR_COUNTRY_SQL = f"""
WITH t AS (SELECT * FROM {_T} WHERE year <> '' AND country <> '' AND NOT isnan(amount)),
e AS (
  SELECT 'max' AS extreme, *, row_number() OVER (PARTITION BY year, country ORDER BY amount DESC, file_name, byte_offset) AS place FROM t
  UNION ALL
  SELECT 'min', *, row_number() OVER (PARTITION BY year, country ORDER BY amount, file_name, byte_offset) FROM t
)
SELECT year, country, extreme, amount, price, field_2, flow, category, file_name, byte_offset FROM e WHERE place = 1
"""
COUNTRY_NAME_VARIANTS_SQL = f"""
WITH c AS (SELECT country, count(*) AS n FROM {_T} WHERE country <> '' GROUP BY country),
p AS (
  SELECT *, lower(trim(regexp_replace(country,
    '[\\x09-\\x0D \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ' ', 'g'))) AS plain FROM c
)
SELECT country, n, first_value(country) OVER (PARTITION BY plain ORDER BY n DESC, country) AS name FROM p
"""
ESTIMATE_MISSING_WEIGHTS_SQL = f"""
WITH t AS (SELECT *, {_sql_number('field_6')} AS weight FROM {_T} WHERE {_POSITIVE('price')}),
k AS (SELECT * FROM t WHERE {_POSITIVE('weight')}),
a AS (SELECT field_2, sum(weight) / sum(price) AS rate FROM k WHERE field_2 <> '' GROUP BY field_2),
b AS (SELECT category, sum(weight) / sum(price) AS rate FROM k WHERE category <> '' GROUP BY category)
SELECT file_name, byte_offset, country, year, field_2, category, price, price * coalesce(a.rate, b.rate),
       CASE WHEN a.rate IS NOT NULL THEN 'code' WHEN b.rate IS NOT NULL THEN 'category' END
FROM t LEFT JOIN a USING (field_2) LEFT JOIN b USING (category)
WHERE weight IS NULL OR NOT isfinite(weight)
"""
TOTAL_LINE_RECONCILIATION_SQL = f"""
SELECT *, CASE WHEN total_value <> 0 THEN parts_value / total_value END FROM (
  SELECT country, year, flow, sum(price) FILTER (WHERE category = 'all_goods') AS total_value,
         sum(price) FILTER (WHERE category <> 'all_goods') AS parts_value
  FROM {_T} WHERE country <> '' AND year <> '' AND flow <> '' AND isfinite(price) GROUP BY ALL)
"""
EXPORT_PRICE_INDEX_SQL = f"""
WITH p AS (
  SELECT country, year, field_2, field_7, sum(amount) AS q, sum(price) / sum(amount) AS u FROM {_T}
  WHERE flow = 'Export' AND country <> '' AND field_2 NOT IN ('', 'TOTAL') AND regexp_full_match(year, '[0-9]{{4}}')
    AND {_POSITIVE('price')} AND {_POSITIVE('amount')}
  GROUP BY ALL
), i AS (
  SELECT a.country, a.year, count(*) AS products, sum(a.u * b.q) / sum(b.u * b.q) AS l, sum(a.u * a.q) / sum(b.u * a.q) AS p
  FROM p a JOIN p b ON a.country = b.country AND a.field_2 = b.field_2 AND a.field_7 = b.field_7 AND a.year::INT = b.year::INT + 1
  GROUP BY ALL
)
SELECT *, sqrt(l * p) FROM i
"""
UNIT_VALUE_OUTLIERS_SQL = f"""
WITH t AS (SELECT *, price / amount AS v, ln(price / amount) AS x FROM {_T} WHERE {_POSITIVE('price')} AND {_POSITIVE('amount')}),
m AS (SELECT *, median(x) OVER (PARTITION BY field_2, field_7, flow) AS m FROM t),
d AS (SELECT *, median(abs(x - m)) OVER (PARTITION BY field_2, field_7, flow) AS d FROM m)
SELECT file_name, byte_offset, country, year, field_2, flow, v, exp(m), 0.6745 * (x - m) / d
FROM d WHERE d > 0 AND abs(0.6745 * (x - m) / d) > 3.5
"""
RECOVER_UNCATEGORIZED_LINES_SQL = f"""
WITH usual AS (
  SELECT field_2, category FROM {_T} WHERE field_2 <> '' AND category <> '' GROUP BY field_2, category
  QUALIFY row_number() OVER (PARTITION BY field_2 ORDER BY count(*) DESC, category) = 1
), lost AS (
  SELECT file_name, byte_offset, string_split(value, ';') AS f FROM trade_text
  WHERE NOT starts_with(value, 'country_or_area') AND len(string_split(value, ';')) >= 10
    AND len(string_split(regexp_replace(value, ';+$', ''), ';')) < 10
), typed AS (
  SELECT file_name, byte_offset, {_sql_trim('f[1]')} AS country, {_sql_trim('f[2]')} AS year, {_sql_trim('f[3]')} AS field_2,
         {_sql_trim('f[5]')} AS flow, {_sql_trim('f[6]')} AS price, {_sql_trim('f[9]')} AS amount
  FROM lost
)
SELECT file_name, byte_offset, country, year, field_2, flow, {_sql_number('price')}, {_sql_number('amount')}, category
FROM typed LEFT JOIN usual USING (field_2)
"""
