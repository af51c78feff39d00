"""Report writers, line offsets, positions and report read-back."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tradewind.operators.ordering import preview, with_position
from tradewind.sinks.text import overwrite_report, write_report, write_single_file
from tradewind.sources.lines import scan_lines
from tradewind.sources.reports import read_report_dir


def _lines(spark, rows):
    return spark.createDataFrame(rows, "k string, line string")


def _read(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return "".join(open(os.path.join(folder, p), encoding="utf-8").read() for p in parts).splitlines()


def test_write_report_orders_lines_and_refuses_existing_folder(spark, scratch):
    df = _lines(spark, [("b", 'b,"x"\t1'), ("a", "a\t2"), ("Z", "Z\t3")]).repartition(3)
    path = os.path.join(scratch, "r")
    write_report(df, ["k"], path)
    assert _read(path) == ["Z\t3", "a\t2", 'b,"x"\t1']
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        write_report(df, ["k"], path)
    assert sorted(os.listdir(path)) == before


def test_overwrite_replaces_only_its_folder(spark, scratch):
    base = os.path.join(scratch, "base")
    write_report(_lines(spark, [("a", "a\t1"), ("b", "b\t2")]), ["k"], f"{base}/q3")
    write_report(_lines(spark, [("y", "y\t9")]), ["k"], f"{base}/q2")
    overwrite_report(spark, _lines(spark, [("c", "c\t3")]), ["k"], f"{base}/q3")
    assert _read(f"{base}/q3") == ["c\t3"]
    assert _read(f"{base}/q2") == ["y\t9"]


def test_overwrite_refuses_a_folder_with_foreign_files(spark, scratch):
    path = os.path.join(scratch, "mine")
    os.makedirs(path)
    open(os.path.join(path, "notes.txt"), "w").write("keep me")
    with pytest.raises(FileExistsError):
        overwrite_report(spark, _lines(spark, [("a", "a\t1")]), ["k"], path)
    assert os.listdir(path) == ["notes.txt"]


def test_single_file_holds_the_whole_report(spark, scratch):
    rows = [(f"{i:05d}", f"{i:05d}\tv") for i in range(2000)]
    df = _lines(spark, rows).repartition(7)
    path = os.path.join(scratch, "single")
    write_single_file(spark, df, ["k"], path)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
    assert _read(path) == [line for _, line in rows]


def _expected_offsets(folder, name, newline, bom):
    data = open(os.path.join(folder, name), "rb").read()
    pos = 3 if bom else 0
    out = []
    for line in data[pos:].decode("utf-8").split(newline)[:-1]:
        out.append((name, pos, line))
        pos += len(line.encode("utf-8")) + len(newline.encode())
    return out


@pytest.mark.parametrize("newline, bom", [("\n", False), ("\r\n", False), ("\r", False), ("\n", True)])
def test_scan_lines_gives_byte_offsets(spark, scratch, newline, bom):
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    # Made-up lines with multi-byte characters and blanks; the big file spans several splits.
    small = ["héllo;wörld", "", "Côte d'Ivoire;1", "x" * 300]
    big = [f"{i};Veltoria;{'é' * (i % 7)};{i * 3}" for i in range(60000)]
    expected = []
    for name, lines in (("small.csv", small), ("big.csv", big)):
        with open(os.path.join(folder, name), "wb") as f:
            f.write((b"\xef\xbb\xbf" if bom else b"") + "".join(l + newline for l in lines).encode())
        expected += _expected_offsets(folder, name, newline, bom)
    got = scan_lines(spark, folder).select("file_name", "byte_offset", "value")
    assert spark.read.text(folder).rdd.getNumPartitions() > 1
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_with_position_numbers_rows_in_key_order(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5000).cast("string").alias("k"), F.col("id")
    ).repartition(9)
    rows = with_position(df, ["k"]).collect()
    assert sorted(r["position"] for r in rows) == list(range(1, 5001))
    by_pos = [r["k"] for r in sorted(rows, key=lambda r: r["position"])]
    assert by_pos == sorted(by_pos, key=lambda s: s.encode())


@pytest.mark.parametrize("n, size, truncated", [(15, 15, False), (15, 16, True), (15, 0, False)])
def test_preview_marks_truncation(spark, n, size, truncated):
    df = spark.createDataFrame([(f"{i:03d}",) for i in range(size)], "k string")
    rows = preview(df, ["k"], n).collect()
    assert len(rows) == min(n, size)
    assert all(r["truncated"] == truncated for r in rows)


def test_report_folder_reads_back_typed(spark, scratch):
    path = os.path.join(scratch, "q8")
    df = _lines(spark, [("a", "2016\tUSA\tmin=1.00, max=NaN"), ("b", "2016\tUganda\tmin=-Infinity, max=2.50")])
    write_report(df, ["k"], path)
    open(os.path.join(path, ".part-00000.crc"), "wb").write(b"crc\x10\x7f")
    rows = read_report_dir(spark, path, "q8").orderBy("line_no").collect()
    assert [(r["key1"], r["key2"], r["lo"]) for r in rows] == [("2016", "USA", 1.0), ("2016", "Uganda", float("-inf"))]
    assert str(rows[0]["hi"]) == "nan" and rows[1]["hi"] == 2.5


def test_scan_lines_needs_nothing_from_the_package_on_executors(scratch):
    import subprocess
    import sys
    import textwrap

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("x;1\ny;2\n")
    # The package is importable in the driver process only, through sys.path.
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {repo!r})
        from pyspark.sql import SparkSession
        from tradewind.sources.lines import scan_lines
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        rows = sorted(tuple(r) for r in scan_lines(spark, {folder!r}).select("byte_offset", "value").collect())
        assert rows == [(0, "x;1"), (4, "y;2")], rows
        print("ok")
        """
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=scratch, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0 and "ok" in done.stdout, done.stderr[-2000:]


def test_grouped_positions_with_a_hot_group(spark):
    # Two thirds of the rows fall in group "hot"; the rest spread over 40 groups.
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 != 0, F.lit("hot")).otherwise((F.col("id") % 40).cast("string")).alias("g"),
        ((F.col("id") * 7919) % 100003).cast("string").alias("k"),
    ).repartition(17)
    rows = with_position(df, ["k"], "n", group="g").collect()
    by_group: dict[str, list] = {}
    for r in rows:
        by_group.setdefault(r["g"], []).append((r["n"], r["k"]))
    assert len(by_group) == 41 and len(by_group["hot"]) == 20000
    for members in by_group.values():
        members.sort()
        assert [n for n, _ in members] == list(range(1, len(members) + 1))
        keys = [k for _, k in members]
        assert keys == sorted(keys, key=lambda s: s.encode())
