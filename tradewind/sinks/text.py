"""Report folders: one text line per row, in key order, no header, no quoting.

The text writer is used rather than CSV because CSV would quote fields
holding commas, quotes or tabs. A sorted DataFrame is range-partitioned, so
its part files, taken in name order, hold the lines in key order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Files that Spark's writers leave in an output folder, those of a write that was killed included.
_WRITER_FILES = ("part-", "_SUCCESS", "._SUCCESS", ".part-", "_committed", "_started", "_temporary", ".spark-staging-")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly inside a folder, [] when it does not exist."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the ``part-`` data files of an output folder, in name order."""
    return [name for name in list_files(spark, path) if name.startswith("part-")]


def write_report(df: DataFrame, keys: Sequence[str], path: str, line: str = "line") -> None:
    """Write the ``line`` column in ascending key order into a new folder.

    Fails, leaving the folder unchanged, when the folder already exists.
    """
    df.orderBy(*keys).select(line).write.mode("errorifexists").text(path)


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to replace a folder that holds anything but writer output."""
    foreign = [n for n in list_files(spark, path) if not n.startswith(_WRITER_FILES)]
    if foreign:
        raise FileExistsError(
            f"{path} holds files that are not report output ({foreign[:3]}); not replacing it"
        )


def overwrite_report(
    spark: SparkSession, df: DataFrame, keys: Sequence[str], path: str, line: str = "line"
) -> None:
    """Replace an earlier result of one report folder with this one.

    Only the report's own folder is replaced, never its parent, and only when
    it holds nothing but writer output.
    """
    check_replaceable(spark, path)
    df.orderBy(*keys).select(line).write.mode("overwrite").text(path)


def write_single_file(
    spark: SparkSession,
    df: DataFrame,
    keys: Sequence[str],
    path: str,
    line: str = "line",
    replace: bool = True,
) -> None:
    """Deliver a whole report as exactly one text file in ``path``.

    Meant for aggregated results: the rows are gathered into one partition
    and sorted there, which is cheap for a report and bounded by its key count.
    """
    if replace:
        check_replaceable(spark, path)
    mode = "overwrite" if replace else "errorifexists"
    single = df.select(*keys, line).repartition(1).sortWithinPartitions(*keys).select(line)
    single.write.mode(mode).text(path)
