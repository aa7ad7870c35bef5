"""File sources and sinks: text logs, parquet tables, CSV."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(where)] if files.exists(where) else []


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """One row per line of a text file or folder of text files, in column ``column``."""
    return spark.read.text(path).withColumnRenamed("value", column)


def read_log(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """A raw log as one string column of lines: text files are read line by line; a parquet
    table (``*.parquet``) that already holds the lines in ``column`` is read as it is."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(column)
    return read_lines(spark, path, column)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` kept in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_lines(df: DataFrame, path: str) -> None:
    """Writes one text line per row as ``(c1,c2,...)``, keeping the row order of ``df`` across
    part files (range-partitioned sorts write their ranges to consecutive part files)."""
    line = F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in df.columns]),
                    F.lit(")"))
    df.select(line.alias("value")).write.mode("overwrite").text(path)


# CSV settings that round-trip every value: nulls as the marker \N, empty strings as quoted empty
# fields, no whitespace trimming, RFC 4180 quote doubling, UTF-8.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Written values never span lines, so large files can be split, and never look like the null marker.
LINE_ESCAPES = (("\\", "\\s"), ("\r", "\\r"), ("\n", "\\n"))


def _replace_strings(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    for name, kind in df.dtypes:
        if kind == "string":
            value = F.col(name)
            for old, new in pairs:
                value = F.replace(value, F.lit(old), F.lit(new))
            df = df.withColumn(name, value)
    return df


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Writes ``df`` as CSV files under ``path``, overwriting an earlier run. Backslashes and line
    ends in strings are written as ``LINE_ESCAPES``."""
    (_replace_strings(df, LINE_ESCAPES).write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", '""')
       .option("header", str(header).lower()).csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = False, sep: str = ",", escaped: bool = False) -> DataFrame:
    """Reads CSV with a declared schema; without one every column is a string (``_c0``...).

    ``escaped`` restores what ``write_csv`` has escaped; leave it out for files from elsewhere."""
    reader = (spark.read.options(**CSV_OPTIONS).option("emptyValue", "")
              .option("sep", sep).option("header", str(header).lower()))
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.csv(path)
    return _replace_strings(rows, [(b, a) for a, b in reversed(LINE_ESCAPES)]) if escaped else rows


def write_partitioned(df: DataFrame, path: str, keys: list[str], tiebreak: list[str]) -> None:
    """Writes ``df`` as a table with one folder per value of ``keys``, replacing earlier contents.

    Rows are range partitioned on ``keys`` followed by ``tiebreak`` columns first: each task then
    holds a contiguous run of folders, so files per folder stay few, and a folder whose key holds a
    large share of the rows is split over several tasks by the tiebreak instead of landing on one.
    The number of writers is fixed (the larger of the cluster's parallelism and the shuffle
    partition setting) so that small outputs with many folders are still written in parallel.
    """
    spark = df.sparkSession
    writers = max(spark.sparkContext.defaultParallelism,
                  int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    clustered = df.repartitionByRange(writers, *[F.col(c) for c in keys + tiebreak])
    (clustered.write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy(*keys).parquet(path))


def write_by_key(df: DataFrame, keys: list[str], path: str, tiebreak: list[str] | None = None) -> None:
    """Writes ``df`` with each key value in its own folder (see ``write_partitioned``)."""
    write_partitioned(df, path, keys, tiebreak or [])
