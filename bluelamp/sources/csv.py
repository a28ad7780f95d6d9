"""CSV with a header: stop files, the force key list and lossless directory exports.

Free text in the directory holds commas, quotes, newlines, outer spaces and non-ASCII letters.
The writer quotes as needed and doubles quotes, keeps outer spaces, and writes null as an empty
unquoted field and the empty string as ``""``; the reader reverses exactly that.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bluelamp.session import hadoop_fs
from bluelamp.sources.stop_store import STORE_SCHEMA

_LOSSLESS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


def write_table_csv(df: DataFrame, path: str, columns: Sequence[str], overwrite: bool = False) -> None:
    """Write ``columns`` in that order as CSV with a header line."""
    df.select(*columns).write.mode("overwrite" if overwrite else "errorifexists").options(**_LOSSLESS).csv(path)


def read_table_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by ``write_table_csv`` back with an explicit schema (header checked)."""
    # An unquoted empty field is null and a quoted one is the empty string: the null marker is
    # set to a control character no text holds, so Spark never turns "" into null.
    opts = dict(_LOSSLESS, multiLine="true", enforceSchema="false", emptyValue="", nullValue="\u0001")
    return spark.read.schema(schema).options(**opts).csv(path)


def sink_tables_csv(tables: dict[str, tuple[DataFrame, Sequence[str]]], root: str, overwrite: bool = False) -> dict[str, str]:
    """Export several tables, each to ``root/<name>`` with its fixed column order."""
    paths = {}
    for name, (df, columns) in tables.items():
        paths[name] = f"{root.rstrip('/')}/{name}"
        write_table_csv(df, paths[name], columns, overwrite)
    return paths


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in a file's first line; empty for an empty file."""
    fs, jpath = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([(line or "").removeprefix("\ufeff")]), ()))


def scan_stops_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Monthly stop CSVs (flat files or a ``month=`` partitioned store) as the six string columns.

    Each file's columns are found by the names in its own header: files with equal headers are read together.
    A month that no header names comes from the folder. An empty field is null, all other text stays as it is,
    except that line breaks inside fields become ``\\n`` in files whose lines end with ``\\r\\n``.
    Without ``line_breaks`` inside fields, large files can be split over tasks.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for file in spark.read.text(path).inputFiles():
        groups.setdefault(_header(spark, file), []).append(file)
    names = StructType.fromDDL(STORE_SCHEMA).names
    tables = [spark.createDataFrame([], STORE_SCHEMA)]
    for header, files in groups.items():
        missing = set(names) - {*header, "month"}
        if header and missing:
            raise ValueError(f"{files[0]} has no column {', '.join(sorted(missing))}")
        schema = StructType([StructField(name, StringType()) for name in header])
        rows = spark.read.schema(schema).options(header="true", escape='"', multiLine=line_breaks).csv(files)
        if "month" not in header:
            folder = F.regexp_extract(F.col("_metadata.file_path"), "/month=([^/]*)/", 1)
            rows = rows.withColumn("month", F.nullif(F.url_decode(F.url_decode(folder)), F.lit("__HIVE_DEFAULT_PARTITION__")))
        tables.extend([rows.select(names)] if header else [])
    return reduce(DataFrame.unionByName, tables)


def scan_force_ids(spark: SparkSession, path: str) -> DataFrame:
    """The key list that drives ingest: a CSV with an ``id`` column."""
    return spark.read.options(header="true").csv(path).select("id")
