"""The eight reports on a small file of edge cases, against hand-derived lines.

The file is made up for the test: every line pins one cleaning rule
(headers anywhere, unprotected quotes, trailing empty fields, padding,
case, invalid numbers, NaN, rounding and byte order of keys).
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tradewind.plans.batch import REPORT_COLUMNS, REPORT_TITLES, report_lines, reports_from_trades, run_all_reports
from tradewind.sources.lines import scan_lines
from tradewind.sources.trades import trades_from_lines

LINES = [
    "country_or_area;year;c2;c3;flow;price;c6;c7;amount;category",
    "Brazil;2016;x;x;Export;100;x;x;10;01_live_animals",
    "Brazil;2016;x;x;Import;5;x;x;0;01_live_animals",
    "Brazil;2016;x;x;Re-Export;45;x;x;;10_cereals",
    " Brazil\t; 2016;x;x;Export ;\t2e2;x;x;30;10_cereals",
    "Brazil;2016;x;x;Export;;x;x;7;10_cereals",
    "Brazil;2016;x;x;Export;1,5;x;x;inf;10_cereals",
    "Brazil;2015;x;x;Export;1.005;x;x;-3;10_cereals;extra",
    "Brazil;;x;x;Export;9;x;x;9;10_cereals",
    "Brazil;2016;x;x;Export;999;x;x;999;",
    "Brazil;2014;x;x;;0.125;x;x;2; ",
    "Brazil;2016;x;x;Export",
    "",
    "country_or_area;year;c2;c3;flow;price;c6;c7;amount;category",
    "brazil;2016;x;x;Export;8;x;x;8;10_cereals",
    ";2016;x;x;Import;4;x;x;4;10_cereals",
    'Brazil;2016;x;"a;b";Export;50;x;kg;6;10_cereals',
    "USA;2016;x;x;Import;1;x;x;1026356999296000;all_commodities",
    "Uganda;2016;x;x;Import;1;x;x;1;all_commodities",
    "Uganda;2016;x;x;Import;1;x;x;NaN;all_commodities",
    "Côte d'Ivoire;2016;x;x;Re-Import;1;x;x;3;10_cereals",
    "Czech Rep.;2016;x;x;Import;1;x;x;5d;;tail",
]

EXPECTED = {
    "q1": ["Brazil\t10"],
    "q2": ["2014\t1", "2015\t1", "2016\t14"],
    "q3": ["01_live_animals\t2", "10_cereals\t9", "6\t1", "all_commodities\t3"],
    "q4": ["Export\t7", "Import\t6", "Re-Export\t1", "Re-Import\t1", 'b"\t1'],
    "q5": ["2014\t0.13", "2015\t1.01", "2016\t87.50"],
    "q6": ["Brazil\tmin=5.00, max=200.00"],
    "q7": ["2015\t1.01", "2016\t150.00"],
    "q8": [
        "2014\tBrazil\tmin=2.00, max=2.00",
        "2015\tBrazil\tmin=-3.00, max=-3.00",
        "2016\tBrazil\tmin=0.00, max=30.00",
        "2016\tCzech Rep.\tmin=5.00, max=5.00",
        "2016\tCôte d'Ivoire\tmin=3.00, max=3.00",
        "2016\tUSA\tmin=1026356999296000.00, max=1026356999296000.00",
        "2016\tUganda\tmin=1.00, max=1.00",
        "2016\tbrazil\tmin=8.00, max=8.00",
    ],
}


def _write(folder: str, name: str, lines: list[str], newline: str = "\n", bom: bool = False) -> None:
    os.makedirs(folder, exist_ok=True)
    data = "".join(line + newline for line in lines).encode("utf-8")
    with open(os.path.join(folder, name), "wb") as f:
        f.write((b"\xef\xbb\xbf" if bom else b"") + data)


def _grouped(rows) -> dict[str, list[str]]:
    out: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        out.setdefault(r["report"], []).append((r["line_no"], r["line"]))
    return {k: [line for _, line in sorted(v)] for k, v in out.items()}


@pytest.mark.parametrize(
    "layout",
    ["lf", "crlf", "bom", "three_files"],
)
def test_reports_on_edge_case_file(spark, scratch, layout):
    folder = os.path.join(scratch, "in")
    if layout == "three_files":
        for i, chunk in enumerate((LINES[:8], LINES[8:15], LINES[15:])):
            _write(folder, f"part{i}.csv", chunk)
    else:
        _write(folder, "trades.csv", LINES, "\r\n" if layout == "crlf" else "\n", bom=layout == "bom")
    trades = trades_from_lines(scan_lines(spark, folder), REPORT_COLUMNS)
    direct = _grouped(report_lines(reports_from_trades(trades)).collect())
    assert direct == EXPECTED
    batch = run_all_reports(spark, trades, os.path.join(scratch, "out"))
    assert _grouped(batch.collect()) == EXPECTED


def test_batch_writes_each_report_in_order(spark, scratch):
    folder = os.path.join(scratch, "in")
    _write(folder, "trades.csv", LINES)
    trades = trades_from_lines(scan_lines(spark, folder), REPORT_COLUMNS)
    base = os.path.join(scratch, "out")
    printed: list[str] = []
    run_all_reports(spark, trades, base, echo=printed.append)
    for name, lines in EXPECTED.items():
        for sub in (name, f"{name}_single"):
            parts = sorted(f for f in os.listdir(os.path.join(base, sub)) if f.startswith("part-"))
            text = "".join(open(os.path.join(base, sub, p), encoding="utf-8").read() for p in parts)
            assert text.splitlines() == lines
        assert len([f for f in os.listdir(os.path.join(base, f"{name}_single")) if f.startswith("part-")]) == 1
    assert printed.count("Brazil\t10") == 1
    assert [line for line in printed if line.startswith("[")] == [
        f"[{name}] {title}" for name, title in REPORT_TITLES.items()
    ]
    # A rerun replaces every report and leaves the same folders.
    run_all_reports(spark, trades, base)
    text = open(os.path.join(base, "q2", sorted(f for f in os.listdir(os.path.join(base, "q2")) if f.startswith("part-"))[0])).read()
    assert "2016\t14" in text


def test_empty_and_header_only_input_give_empty_reports(spark, scratch):
    folder = os.path.join(scratch, "in")
    _write(folder, "header.csv", [LINES[0]])
    trades = trades_from_lines(scan_lines(spark, folder), REPORT_COLUMNS)
    assert report_lines(reports_from_trades(trades)).count() == 0


def test_no_row_for_an_absent_country(spark, scratch):
    folder = os.path.join(scratch, "in")
    _write(folder, "trades.csv", LINES)
    trades = trades_from_lines(scan_lines(spark, folder), REPORT_COLUMNS)
    reports = reports_from_trades(trades, country="Atlantis")
    for name in ("q1", "q5", "q6", "q7"):
        assert reports[name].count() == 0
    assert reports["q2"].where(F.col("year") == "2016").first()["n"] == 14


def test_batch_stops_at_the_first_report_that_fails(spark, scratch):
    folder = os.path.join(scratch, "in")
    _write(folder, "trades.csv", LINES)
    trades = trades_from_lines(scan_lines(spark, folder), REPORT_COLUMNS)
    base = os.path.join(scratch, "out")
    blocked = os.path.join(base, "q3")
    os.makedirs(blocked)
    open(os.path.join(blocked, "notes.txt"), "w").write("not report output")
    with pytest.raises(FileExistsError):
        run_all_reports(spark, trades, base)
    assert sorted(os.listdir(base)) == ["q1", "q1_single", "q2", "q2_single", "q3"]
    assert os.listdir(blocked) == ["notes.txt"]
