"""The command line writes one report or all eight from a folder of delivered files."""

from __future__ import annotations

import os

import pytest

from tradewind import cli

# Made-up delivered file for the test.
LINES = [
    "country_or_area;year;c2;c3;flow;price;c6;c7;amount;category",
    "Brazil;2016;x;x;Export;100;x;x;10;01_live_animals",
    "Brazil;2016;x;x;Import;5;x;x;0;01_live_animals",
    "USA;2015;x;x;Import;1;x;x;7;all_goods",
]


@pytest.fixture()
def delivered(scratch):
    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    with open(os.path.join(folder, "trades.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(LINES) + "\n")
    return folder


def _read(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    return "".join(open(os.path.join(folder, p), encoding="utf-8").read() for p in parts).splitlines()


def test_single_report_and_existing_folder(spark, scratch, delivered):
    out = os.path.join(scratch, "q8")
    assert cli.main(["report", "q8", "--input", delivered, "--output", out]) == 0
    assert _read(out) == ["2015\tUSA\tmin=7.00, max=7.00", "2016\tBrazil\tmin=0.00, max=10.00"]
    with pytest.raises(Exception):
        cli.main(["report", "q8", "--input", delivered, "--output", out])


def test_all_reports(spark, scratch, delivered, capsys):
    base = os.path.join(scratch, "reports")
    assert cli.main(["all", "--input", delivered, "--output", base]) == 0
    assert _read(os.path.join(base, "q1")) == ["Brazil\t2"]
    assert _read(os.path.join(base, "q6")) == ["Brazil\tmin=5.00, max=100.00"]
    assert "Brazil\t2" in capsys.readouterr().out


def test_stream_once_then_again(spark, scratch, delivered):
    base = os.path.join(scratch, "streamed")
    ck = os.path.join(scratch, "ck")
    assert cli.main(["stream", "--landing", delivered, "--output", base, "--checkpoint", ck, "--once"]) == 0
    assert _read(os.path.join(base, "q1")) == ["Brazil\t2"]
    # A second delivery, made up for the test, lands later and adds to the totals.
    with open(os.path.join(delivered, "later.csv"), "w", encoding="utf-8") as f:
        f.write("Brazil;2014;x;x;Export;7;x;x;1;01_live_animals\n")
    assert cli.main(["stream", "--landing", delivered, "--output", base, "--checkpoint", ck, "--once"]) == 0
    assert _read(os.path.join(base, "q1")) == ["Brazil\t3"]
    assert _read(os.path.join(base, "q7")) == ["2014\t7.00", "2016\t100.00"]
