"""Trade analyses on small tables, against values worked out by hand or by trying everything."""

from __future__ import annotations

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tradewind.operators import continuity, market, specialization, standouts
from tradewind.plans.price_bands import price_bands
from tradewind.sources.trades import parse_trade_lines


def lines_of(spark, records: list[dict]):
    plain = {"country": "A", "year": "2001", "code": "010101", "flow": "Export", "price": 1, "weight": "", "unit": "kg", "amount": "", "category": "01_x"}
    texts = ["{country};{year};{code};text;{flow};{price};{weight};{unit};{amount};{category}".format(**(plain | record)) for record in records]
    return spark.createDataFrame([("f", i, text) for i, text in enumerate(texts)], "file_name string, byte_offset long, value string")


def trades_of(spark, records: list[dict]):
    return parse_trade_lines(lines_of(spark, records))


def sales(**values: dict) -> list[dict]:
    return [{"country": country, "category": category, "price": price} for country, prices in values.items() for category, price in prices.items()]


def rounded(rows) -> list[tuple]:
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows)


def test_comparative_advantage(spark):
    trades = trades_of(spark, [*sales(A={"x": 60, "y": 40}, B={"x": 20, "y": 80}), {"flow": "Import", "price": 9}, {"category": "all_goods", "price": 9}, {"price": "NaN"}])
    rows = market.comparative_advantage(trades).select("country", "category", "value", "rca").collect()
    assert rounded(rows) == [("A", "x", 60.0, 1.5), ("A", "y", 40.0, 0.666667), ("B", "x", 20.0, 0.5), ("B", "y", 80.0, 1.333333)]


@pytest.mark.parametrize("rounds", [1, 5])
def test_complexity_scores(spark, rounds):
    # Both countries are strong in y, and each in one more; y has two exporters, so it is half as complex.
    trades = trades_of(spark, sales(A={"x": 50, "y": 50}, B={"y": 50, "z": 50}))
    assert rounded(market.complexity_scores(trades, rounds=rounds).collect()) == [
        ("category", "x", 1.2), ("category", "y", 0.6), ("category", "z", 1.2), ("country", "A", 1.0), ("country", "B", 1.0)
    ]


def test_extreme_transactions(spark):
    trades = trades_of(spark, [{"amount": a} for a in ("5", "9", "NaN", "9", "", "2")])
    rows = market.extreme_transactions(trades).select("extreme", "amount", "byte_offset").collect()
    assert rounded(rows) == [("max", 9.0, 1), ("min", 2.0, 5)]


def test_country_names(spark):
    trades = trades_of(spark, [{"country": c} for c in ("Old Isle", " OLD  isle", "Old Isle", "old isle", "Île", "Ile")])
    assert {tuple(r) for r in market.country_names(trades).collect()} == {
        ("Old Isle", 2, "Old Isle"), (" OLD  isle", 1, "Old Isle"), ("old isle", 1, "Old Isle"), ("Île", 1, "Île"), ("Ile", 1, "Ile")
    }


def test_missing_weights(spark):
    trades = trades_of(spark, [{"price": 10, "weight": 5}, {"price": 6}, {"price": 8, "code": "020202"}, {"price": 8, "code": "030303", "category": "z"}, {"price": 0}])
    rows = market.missing_weights(trades).select("byte_offset", "est_weight_kg", "basis").collect()
    assert rounded(rows) == [(1, 3.0, "code"), (2, 4.0, "category"), (3, None, None)]


@pytest.mark.parametrize("analysis", [market.missing_weights, standouts.unbeaten_shipments])
def test_conditions_read_parsed_fields(spark, monkeypatch, analysis):
    plans = []
    for module in (market, standouts):
        monkeypatch.setattr(module, "checkpointed", lambda rows: plans.append(rows) or rows)
    plans.append(analysis(trades_of(spark, [{"price": 10, "weight": 5}])))
    conditions = [line for rows in plans for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    # Trimming and parsing again in each condition made the generated code too long.
    assert conditions and not any("try_cast" in line.lower() or "as double)" in line for line in conditions)


def test_total_coverage(spark):
    trades = trades_of(spark, [{"category": "all_goods", "price": 10}, {"price": 6}, {"price": 2, "category": "y"}, {"flow": "Import", "price": 3}])
    rows = market.total_coverage(trades).select("flow", "total_value", "parts_value", "coverage").collect()
    assert rounded(rows) == [("Export", 10.0, 8.0, 0.8), ("Import", None, 3.0, None)]


def test_price_index(spark):
    product = lambda code, year, amount, price: {"code": code, "year": year, "amount": amount, "price": price}
    trades = trades_of(spark, [product("1", 2001, 2, 10), product("1", 2002, 4, 24), product("2", 2001, 1, 10), product("2", 2002, 1, 5), product("3", 2002, 1, 5)])
    # Prices go from 5 to 6 and from 10 to 5: 17 / 20 by the first year's amounts, 29 / 30 by the second's.
    assert rounded(market.price_index(trades).collect()) == [("A", "2002", 2, 0.85, 0.966667, round(math.sqrt(0.85 * 29 / 30), 6))]


def test_medians_of_groups(spark):
    pick = random.Random(7)
    groups = {f"g{n}": [pick.choice([pick.gauss(0, 3), 1.5, -0.25]) for _ in range(n)] for n in (1, 2, 3, 40, 301)}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    found = market.group_medians(rows, "g", "v", "m")
    assert rounded(found.collect()) == rounded((g, statistics.median(values)) for g, values in groups.items())
    # Values are counted where they are; ordering all rows would deal them by ranges.
    assert "rangepartitioning" not in found._jdf.queryExecution().toString()


def test_unit_value_outliers(spark):
    trades = trades_of(spark, [{"price": 2**k, "amount": 1} for k in (0, 1, 2, 3, 20)])
    # Powers of two: the median is 2 and the median deviation 1, so the last is 18 deviations off.
    rows = market.unit_value_outliers(trades).select("byte_offset", "usual_value", "score").collect()
    assert rounded(rows) == [(4, 4.0, round(0.6745 * 18, 6))]


def test_uncategorized_lines(spark):
    lines = lines_of(spark, [{"category": "y"}, {"category": "x"}, {"category": "x"}, {"category": ""}, {"category": "", "code": "9", "price": "1,5"}, {"category": " "}])
    rows = market.uncategorized_lines(lines, parse_trade_lines(lines)).select("byte_offset", "price", "category").collect()
    assert rounded(rows) == [(3, 1.0, "x"), (4, None, None)]


def test_frequent_baskets_equal_brute_force(spark):
    pick = random.Random(1)
    records = [{"country": f"C{i % 40}", "year": 2000 + i % 3, "category": f"k{int(pick.paretovariate(0.7)) % 9}", "price": pick.randrange(1, 100)} for i in range(900)]
    trades = trades_of(spark, records)
    baskets: dict[tuple, set] = {}
    for row in market.comparative_advantage(trades).collect():
        baskets.setdefault((row.country, row.year), set()).update([row.category] if row.rca >= 1 - 1e-9 else [])
    share = lambda items: sum(set(items) <= held for held in baskets.values()) / len(baskets)
    names = sorted(set().union(*baskets.values()))
    expected = [
        ("\t".join(items), size, round(share(items) * len(baskets)), round(share(items) / math.prod(share([i]) for i in items), 6))
        for size in range(2, len(names) + 1)
        for items in itertools.combinations(names, size)
        if share(items) >= 0.05
    ]
    assert rounded(specialization.frequent_baskets(trades, min_share=0.05).collect()) == sorted(expected) and any(size > 2 for _, size, *_ in expected)
    assert specialization.frequent_baskets(trades.limit(0)).count() == 0


def test_export_opportunities(spark, scratch):
    # A is strong in x and y, B in y and z, so x and z are each close to what the other country exports.
    trades = trades_of(spark, sales(A={"x": 50, "y": 50}, B={"y": 50, "z": 50}))
    found = specialization.export_opportunities(trades, f"{scratch}/near")
    assert rounded(found.collect()) == [("A", "z", 1.0), ("B", "x", 1.0)]
    near = spark.read.parquet(f"{scratch}/near").collect()
    assert rounded(near) == [("x", "y", 0.5), ("y", "x", 0.5), ("y", "z", 0.5), ("z", "y", 0.5)]


def test_growth_factors(spark):
    year = lambda year, *rows: [{"year": year, "country": c, "category": k, "price": p} for c, k, p in rows]
    trades = trades_of(spark, year(2001, ("A", "x", 10), ("B", "x", 10), ("B", "y", 20), ("C", "w", 10)) + year(2002, ("A", "x", 30), ("B", "y", 20), ("C", "x", 10)) + year(2004, ("A", "x", 5)))
    # World: 60 / 50. x doubles, so A's 10 would be 20 with its share kept, and C's w is traded no more.
    assert rounded(specialization.growth_factors(trades).where("country <> 'B'").collect()) == [
        ("A", "2002", 3.0, 1.2, round(20 / 10 / 1.2, 6), 1.5), ("C", "2002", 1.0, 1.2, 0.0, None)
    ]


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_equal_brute_force(spark):
    pick = random.Random(2)
    names = {" ".join("".join(pick.choice("abé ") for _ in range(pick.randrange(1, 9))).split()) for _ in range(120)} - {""}
    names |= {"Republic of Atland", "Republik of Atland", "Republic of Atlnad", "Repubic of Atlan", "United Atland"}
    counts = {name: pick.randrange(1, 4) for name in sorted(names)}
    trades = trades_of(spark, [{"country": name} for name, n in counts.items() for _ in range(n)])
    expected = set()
    for a, b in itertools.combinations(counts, 2):
        if (d := distance(a.lower(), b.lower())) <= 2:
            name, likely = (a, b) if (counts[a], [-ord(c) for c in a] + [1]) < (counts[b], [-ord(c) for c in b] + [1]) else (b, a)
            expected.add((name, likely, counts[name], counts[likely], d))
    assert {tuple(r) for r in standouts.similar_names(trades).collect()} == expected and len(expected) > 200


def test_unbeaten_shipments_equal_brute_force(spark):
    pick = random.Random(3)
    records = [{"category": f"k{i % 3}", "price": pick.choice([1, 2, 2.01, 3, 5, 9, 800]), "weight": pick.choice(["", 0, 1, 4, 6, 7, 30])} for i in range(80)]
    records += [{"category": "line", "price": p, "weight": 101 - p} for p in range(1, 100)]
    kept = [(i, r["category"], r["price"], r["weight"]) for i, r in enumerate(records) if r["weight"]]
    beats = lambda a, b: a[1] == b[1] and a[2] >= b[2] and a[3] >= b[3] and a[2:] != b[2:]
    expected = sorted(r[0] for r in kept if not any(beats(other, r) for other in kept))
    assert sorted(r.byte_offset for r in standouts.unbeaten_shipments(trades_of(spark, records)).collect()) == expected


def test_main_commodities(spark):
    codes = {"010101": 60, "010102": 4, "010103": 4, "010201": 3, "020101": 9, "030101": 2, "040101": 3, "050101": 15}
    trades = trades_of(spark, [{"code": code, "price": price} for code, price in codes.items()] + [{"code": "TOTAL", "price": 900}])
    rows = standouts.main_commodities(trades, share=0.07).select("prefix", "value", "part").collect()
    # 0102 is too small by itself, and so is what is left of 01.
    assert rounded(rows) == [("", 8.0, 0.08), ("0101", 8.0, 0.08), ("010101", 60.0, 0.6), ("020101", 9.0, 0.09), ("050101", 15.0, 0.15)]


def test_reporting_runs(spark):
    years = [("A", 1999), ("a", 2000), ("A", 2000), ("A", 2003), ("A", 2004), ("A", "20x4"), ("B", 2001)]
    rows = continuity.reporting_runs(trades_of(spark, [{"country": c, "year": y} for c, y in years])).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("A", "Export", "1999", "2000", 2, 3, None), ("A", "Export", "2003", "2004", 2, 2, 2), ("B", "Export", "2001", "2001", 1, 1, None)
    ]


def test_world_totals(spark):
    values = [("A", 2000, 5), ("a", 2000, 2), ("A", 2000, 1), ("A", 2003, 7), ("B", 2001, 3), ("C", 2006, 4)]
    rows = continuity.world_totals(trades_of(spark, [{"country": c, "year": y, "price": p} for c, y, p in values])).drop("flow").collect()
    assert sorted(tuple(r) for r in rows) == [
        ("2000", 1, 8.0, 0, 0.0), ("2001", 1, 3.0, 1, 8.0), ("2002", 0, 0.0, 1, 8.0), ("2003", 1, 7.0, 0, 0.0), ("2004", 0, 0.0, 0, 0.0), ("2005", 0, 0.0, 0, 0.0), ("2006", 1, 4.0, 0, 0.0)
    ]


def test_level_shifts_equal_exhaustive_search(spark):
    pick = random.Random(4)
    series = {"flat": [8] * 6, "step": [10, 11, 10, 900, 950, 900, 930], "one": [5], "even": [1, 1, 100, 100, 1, 1, 100, 100]}
    series |= {f"r{i}": [pick.choice([1, 2, 50, 60, 3000]) * pick.randrange(1, 3) for _ in range(pick.randrange(2, 10))] for i in range(25)}
    trades = trades_of(spark, [{"country": c, "year": 1990 + 2 * i, "price": v} for c, values in series.items() for i, v in enumerate(values)])
    expected = set()
    for country, values in series.items():
        y = [math.log(v) for v in values]
        n, off = len(y), lambda part: sum((v - sum(part) / len(part)) ** 2 for v in part)
        ways = [cuts for k in range(n) for cuts in itertools.combinations(range(1, n), k)]
        cost = lambda cuts: sum(off(y[a:b]) for a, b in itertools.pairwise([0, *cuts, n])) + 3 * off(y) / n * math.log(n) * len(cuts)
        best = min(ways, key=lambda cuts: (round(cost(cuts), 9), len(cuts), cuts)) if off(y) > 1e-20 else ()
        for a, b in itertools.pairwise([0, *best, n]):
            expected.add((country, str(1990 + 2 * a), str(1988 + 2 * b), b - a, round(math.exp(sum(y[a:b]) / (b - a)), 6)))
    got = continuity.level_shifts(trades).drop("flow").collect()
    assert set(rounded(got)) == expected and any(first != "1990" for _, first, *_ in expected)


def test_price_bands_stay_within_one_percent_over_batches(spark, scratch):
    pick = random.Random(5)
    codes = {"010101": 9000, "010102": 700, "010103": 5, "010104": 1}
    records = [{"code": code, "price": round(pick.lognormvariate(3, 2), 3) + 0.001, "amount": 4} for code, n in codes.items() for _ in range(n)]
    lines = lines_of(spark, records).withColumn("file_name", F.concat(F.lit("f"), F.col("byte_offset") % 7)).withColumn("landed_at", F.timestamp_seconds(F.crc32("file_name") % 1000))
    for batches in (1, 4):
        state = f"{scratch}/bands{batches}"
        first = price_bands(spark, lines.where("file_name < 'f4'"), state, batches).agg(F.sum("n")).first()[0]
        # Files merged before are left out when the whole table comes again, and nothing changes the next time.
        bands = [sorted(map(tuple, price_bands(spark, lines, state, batches).collect())) for _ in range(2)]
        assert bands[0] == bands[1] and first < len(records)
        for code, unit, n, *found in bands[0]:
            values = sorted(r["price"] / 4 for r in records if r["code"] == code)
            assert n == len(values) and unit == "kg"
            for share, value in zip((0.1, 0.5, 0.9), found):
                ranks = [i for i, v in enumerate(values, 1) if v == value]
                assert min(abs(r - math.ceil(round(share * n, 6))) for r in ranks) <= 0.01 * n
