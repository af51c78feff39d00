"""Further trade analyses as ready-to-run jobs over a folder of input tables.

Each takes a session and the folder that holds ``trade_text``, and returns a
DataFrame. Below the jobs, those whose result SQL can state have it stated so, which
tests compare them with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.jobs import TRADE_LINES_AS_TRADES_SQL, _sql_number
from tradewind.market import COUNTRY_NAME_VARIANTS_SQL, REVEALED_COMPARATIVE_ADVANTAGE_SQL
from tradewind.operators import continuity, reports, specialization, standouts
from tradewind.plans import corrections, history
from tradewind.plans.price_bands import price_bands
from tradewind.session import fresh_path
from tradewind.sources.trades import parse_trade_lines
from tradewind.tables import TRADE_TEXT, load_table


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_trade_lines(load_table(spark, data_dir, TRADE_TEXT))


def export_baskets(spark: SparkSession, data_dir: str, flow: str = "Export", min_share: float = 0.01) -> DataFrame:
    """Sets of categories that countries specialize in together, in the same year."""
    return specialization.frequent_baskets(_trades(spark, data_dir), flow, min_share)


def export_opportunities(spark: SparkSession, data_dir: str, proximity: str | None = None) -> DataFrame:
    """Categories that each country is close to by what it exports already; proximities go to a table of their own."""
    return specialization.export_opportunities(_trades(spark, data_dir), proximity or fresh_path(spark, "proximity"))


def export_growth_factors(spark: SparkSession, data_dir: str, flow: str = "Export") -> DataFrame:
    """Each country's export growth, explained by world growth, by what it exports and by market shares."""
    return specialization.growth_factors(_trades(spark, data_dir), flow)


def misspelt_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names of which one may be a misspelling of the other."""
    return standouts.similar_names(_trades(spark, data_dir))


def unbeaten_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest transactions of each category, by value and weight together."""
    return standouts.unbeaten_shipments(_trades(spark, data_dir))


def main_commodities_by_country(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """What each country trades, as precisely as commodity codes allow while every item still matters."""
    return standouts.main_commodities(_trades(spark, data_dir), share)


def reporting_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For which years each country reported a flow without a break, and how long the gaps were."""
    return continuity.reporting_runs(_trades(spark, data_dir))


def world_trade_without_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly world totals that stay comparable although some countries skip years."""
    return continuity.world_totals(_trades(spark, data_dir))


def trade_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years in which a country's trade moved to a lasting new level."""
    return continuity.level_shifts(_trades(spark, data_dir))


def commodity_price_bands(spark: SparkSession, data_dir: str, state_dir: str | None = None, batches: int = 3) -> DataFrame:
    """The usual range of each commodity's value per unit, from stored sketches that each batch of files is merged into."""
    return price_bands(spark, load_table(spark, data_dir, TRADE_TEXT), state_dir or fresh_path(spark, "price-bands"), batches)


def report_history(
    spark: SparkSession,
    data_dir: str,
    country: str = reports.DEFAULT_COUNTRY,
    year: str = reports.DEFAULT_YEAR,
    flow: str = reports.DEFAULT_FLOW,
    state_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Every line of the eight reports with the time it was valid, kept current as files land."""
    return history.report_history(spark, load_table(spark, data_dir, TRADE_TEXT), state_dir or fresh_path(spark, "history"), batches, country, year, flow)


def corrected_reports(
    spark: SparkSession,
    data_dir: str,
    country: str = reports.DEFAULT_COUNTRY,
    year: str = reports.DEFAULT_YEAR,
    flow: str = reports.DEFAULT_FLOW,
    output_base: str | None = None,
) -> DataFrame:
    """The eight reports without repeated deliveries, total lines, split spellings and lost lines, beside the published ones."""
    return corrections.corrected_reports(spark, load_table(spark, data_dir, TRADE_TEXT), output_base or fresh_path(spark, "corrected"), country, year, flow)


_T = f"({TRADE_LINES_AS_TRADES_SQL})"
_POSITIVE = "{0} > 0 AND {0} < 'Infinity'::DOUBLE".format
_YEAR = "regexp_full_match(year, '[0-9]{4}')"
_NAMES = f"(SELECT country, n, name FROM ({COUNTRY_NAME_VARIANTS_SQL}))"

EXPORT_OPPORTUNITIES_SQL = f"""
WITH v AS (
  SELECT country, category, sum(price) AS value FROM {_T}
  WHERE flow = 'Export' AND country <> '' AND category NOT IN ('', 'all_goods') AND {_POSITIVE('price')} GROUP BY ALL
), m AS (
  SELECT country, category FROM v
  QUALIFY value * sum(value) OVER () >= sum(value) OVER (PARTITION BY country) * sum(value) OVER (PARTITION BY category)
), k AS (SELECT category, count(*) AS k FROM m GROUP BY category),
near AS (
  SELECT a.category AS p, b.category AS q, count(*) / greatest(any_value(ka.k), any_value(kb.k)) AS proximity
  FROM m a JOIN m b ON a.country = b.country AND a.category <> b.category
  JOIN k ka ON ka.category = a.category JOIN k kb ON kb.category = b.category GROUP BY ALL
)
SELECT country, p, sum(proximity) / any_value(whole) FROM near JOIN m ON q = m.category
JOIN (SELECT p, sum(proximity) AS whole FROM near GROUP BY p) USING (p)
WHERE (country, p) NOT IN (SELECT (country, category) FROM m) GROUP BY country, p
"""
EXPORT_GROWTH_FACTORS_SQL = f"""
WITH v AS (
  SELECT year::INT AS t, country, category, sum(price) AS x FROM {_T}
  WHERE flow = 'Export' AND {_YEAR} AND country <> '' AND category NOT IN ('', 'all_goods') AND {_POSITIVE('price')} GROUP BY ALL
), c AS (SELECT t, country, sum(x) AS x FROM v GROUP BY ALL),
p AS (SELECT t, category, sum(x) AS x FROM v GROUP BY ALL),
w AS (SELECT t, sum(x) AS x FROM v GROUP BY ALL),
e AS (
  SELECT v.t + 1 AS t, country, sum(v.x * coalesce(now.x, 0) / was.x) AS e
  FROM v JOIN p was ON was.t = v.t AND was.category = v.category LEFT JOIN p now ON now.t = v.t + 1 AND now.category = v.category
  GROUP BY ALL
)
SELECT now.country, lpad(now.t::VARCHAR, 4, '0'), now.x / was.x, wn.x / ww.x, e / was.x / (wn.x / ww.x), CASE WHEN e > 0 THEN now.x / e END
FROM c now JOIN c was ON was.country = now.country AND was.t = now.t - 1
JOIN w wn ON wn.t = now.t JOIN w ww ON ww.t = was.t JOIN e ON e.t = now.t AND e.country = now.country
"""
MISSPELT_COUNTRY_NAMES_SQL = f"""
WITH s AS (
  SELECT name, sum(n)::BIGINT AS n, lower(trim(regexp_replace(name,
    '[\\x09-\\x0D \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ' ', 'g'))) AS plain
  FROM {_NAMES} GROUP BY name
),
-- DuckDB's distance counts bytes, so each character beyond ASCII is first turned into one of the unused control characters.
d AS (
  SELECT a.name, b.name AS likely, a.n, b.n AS likely_n, a.plain, b.plain AS likely_plain FROM s a JOIN s b
  ON (a.n < b.n OR (a.n = b.n AND a.name > b.name)) AND abs(length(a.plain) - length(b.plain)) <= 2
), l AS (
  SELECT DISTINCT name, likely, n, likely_n, plain, likely_plain,
    list_distinct(list_filter(string_split(plain || likely_plain, ''), lambda x: ord(x) > 127)) AS far FROM d
)
SELECT name, likely, n, likely_n,
  levenshtein(translate(plain, array_to_string(far, ''), {' || '.join(f'chr({i})' for i in range(1, 32))}),
              translate(likely_plain, array_to_string(far, ''), {' || '.join(f'chr({i})' for i in range(1, 32))}))::INT AS distance
FROM l WHERE distance <= 2
"""
UNBEATEN_SHIPMENTS_SQL = f"""
WITH t AS (SELECT *, {_sql_number('field_6')} AS weight FROM {_T}),
k AS (SELECT * FROM t WHERE category <> '' AND {_POSITIVE('price')} AND {_POSITIVE('weight')}),
g AS (
  SELECT category, price, max(weight) AS weight FROM k GROUP BY category, price
), b AS (
  SELECT *, max(weight) OVER (PARTITION BY category ORDER BY price DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS above FROM g
)
SELECT file_name, byte_offset, category, country, year, field_2, flow, price, weight
FROM k JOIN b USING (category, price, weight) WHERE above IS NULL OR weight > above
"""
MAIN_COMMODITIES_BY_COUNTRY_SQL = f"""
WITH v AS (
  SELECT country, flow, field_2 AS prefix, sum(price) AS value FROM {_T}
  WHERE country <> '' AND flow <> '' AND regexp_full_match(field_2, '[0-9]{{6}}') AND {_POSITIVE('price')} GROUP BY ALL
), c6 AS (SELECT *, sum(value) OVER (PARTITION BY country, flow) AS total FROM v), c4 AS (SELECT country, flow, prefix[:4] AS prefix, sum(value) AS value, total FROM c6 WHERE value < 0.05 * total GROUP BY ALL),
c2 AS (SELECT country, flow, prefix[:2] AS prefix, sum(value) AS value, total FROM c4 WHERE value < 0.05 * total GROUP BY ALL),
c0 AS (SELECT country, flow, '' AS prefix, sum(value) AS value, total FROM c2 WHERE value < 0.05 * total GROUP BY ALL)
SELECT country, flow, prefix, value, value / total FROM (
  FROM c6 WHERE value >= 0.05 * total UNION ALL FROM c4 WHERE value >= 0.05 * total UNION ALL FROM c2 WHERE value >= 0.05 * total UNION ALL FROM c0)
"""
REPORTING_RUNS_SQL = f"""
WITH y AS (
  SELECT name, flow, year::INT AS year, count(*) AS lines FROM {_T} JOIN {_NAMES} USING (country) WHERE flow <> '' AND {_YEAR} GROUP BY ALL
), r AS (SELECT *, year - row_number() OVER (PARTITION BY name, flow ORDER BY year) AS run FROM y),
g AS (SELECT name, flow, min(year) AS a, max(year) AS b, count(*) AS years, sum(lines)::BIGINT AS lines FROM r GROUP BY name, flow, run)
SELECT name, flow, lpad(a::VARCHAR, 4, '0'), lpad(b::VARCHAR, 4, '0'), years, lines, (a - lag(b) OVER (PARTITION BY name, flow ORDER BY a) - 1)::BIGINT FROM g
"""
WORLD_TRADE_WITHOUT_GAPS_SQL = f"""
WITH v AS (
  SELECT name, flow, year::INT AS year, sum(price) AS value FROM {_T} JOIN {_NAMES} USING (country)
  WHERE flow <> '' AND {_YEAR} AND category <> 'all_goods' AND {_POSITIVE('price')} GROUP BY ALL
), s AS (SELECT name, flow, min(year) AS a, max(year) AS b FROM v GROUP BY ALL),
calendar AS (SELECT flow, unnest(range(min(a), max(b) + 1)) AS year FROM s GROUP BY flow),
held AS (
  SELECT c.flow, c.year, v.year AS own, v.value FROM calendar c JOIN s ON s.flow = c.flow AND c.year BETWEEN a AND b
  ASOF JOIN v ON v.name = s.name AND v.flow = c.flow AND v.year <= c.year
)
SELECT c.flow, lpad(c.year::VARCHAR, 4, '0'), count(*) FILTER (WHERE own = c.year), coalesce(sum(value) FILTER (WHERE own = c.year), 0),
       count(*) FILTER (WHERE own < c.year), coalesce(sum(value) FILTER (WHERE own < c.year), 0)
FROM calendar c LEFT JOIN held h ON h.flow = c.flow AND h.year = c.year GROUP BY c.flow, c.year
"""
