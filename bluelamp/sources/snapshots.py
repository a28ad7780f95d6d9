"""Published statistics snapshots: one JSON document per line under ``<root>/<label>/``.

A folder is complete once Spark's committer has written its ``_SUCCESS`` marker after all part
files. Readers find complete folders with a Hadoop glob, because Spark's file readers skip
names starting with an underscore.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bluelamp.operators.snapshots import STATS_FIELDS, parse_stats_lines
from bluelamp.session import glob_paths, hadoop_fs, path_exists

_MONTH_FOLDER = re.compile(r"^\d{4}-\d{2}$")


def sink_snapshot(
    documents: DataFrame,
    root: str,
    label: str,
    overwrite: bool = False,
    single_file: bool = False,
    column: str = "document",
) -> str:
    """Write one document per line under ``root/label``; refuse an existing folder unless ``overwrite``."""
    path = f"{root.rstrip('/')}/{label}"
    lines = documents.where(F.col(column).isNotNull()).select(F.col(column).alias("value"))
    if single_file:
        lines = lines.repartition(1)
    lines.write.mode("overwrite" if overwrite else "errorifexists").text(path)
    return path


def sink_snapshots(documents: DataFrame, root: str) -> list[str]:
    """Write ``document`` lines to ``root/<label>`` for every ``label``, all in one job; return the labels.

    The folders appear once all files are written, each with its completion marker last. A label that is
    published already is refused before anything appears.
    """
    spark = documents.sparkSession
    root = root.rstrip("/")
    written = f"{root}/.writing-{uuid.uuid4().hex}"
    lines = documents.where("document IS NOT NULL AND label IS NOT NULL").select("label", F.col("document").alias("value"))
    lines.hint("rebalance", F.col("label")).write.partitionBy("label").text(written)
    folders = {path.rsplit("/label=", 1)[1]: path for path in glob_paths(spark, f"{written}/label=*")}
    published = [label for label in folders if path_exists(spark, f"{root}/{label}")]
    if published:
        raise FileExistsError(f"already published under {root}: {', '.join(published)}")
    for label, path in folders.items():
        fs, source = hadoop_fs(spark, path)
        target = hadoop_fs(spark, f"{root}/{label}")[1]
        if not fs.rename(source, target):
            raise OSError(f"could not publish {target}")
        fs.create(hadoop_fs(spark, f"{root}/{label}/_SUCCESS")[1]).close()
    fs, rest = hadoop_fs(spark, written)
    fs.delete(rest, True)
    return list(folders)


def sink_named_result(result: DataFrame, root: str, name: str, overwrite: bool = False) -> str:
    """Write a job's result rows as JSON lines under ``root/name`` with a completion marker."""
    path = f"{root.rstrip('/')}/{name}"
    result.write.mode("overwrite" if overwrite else "errorifexists").json(path)
    return path


def complete_month_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of ``yyyy-MM`` folders under ``root`` that carry a ``_SUCCESS`` marker, oldest first."""
    markers = glob_paths(spark, f"{root.rstrip('/')}/*/_SUCCESS")
    names = {m.rstrip("/").split("/")[-2] for m in markers}
    return sorted(n for n in names if _MONTH_FOLDER.match(n))


def read_snapshot_lines(spark: SparkSession, root: str, folders: list[str] | None = None) -> DataFrame:
    """Every line of every part file under ``root`` (or only the given folders) as a listing table.

    Columns match the listing of published files: ``path`` (``<root-name>/<folder>/<file>``),
    ``line_no`` (null here, files are read in parallel) and ``line``.
    """
    base = root.rstrip("/")
    globs = [f"{base}/{f}/*" for f in folders] if folders is not None else [f"{base}/*/*"]
    if not globs:
        return spark.createDataFrame([], "path STRING, line_no INT, line STRING")
    root_name = base.split("/")[-1]
    file_path = F.input_file_name()
    rel = F.concat(F.lit(root_name + "/"), F.element_at(F.split(file_path, "/"), -2), F.lit("/"),
                   F.element_at(F.split(file_path, "/"), -1))
    return spark.read.text(globs).select(rel.alias("path"), F.lit(None).cast("int").alias("line_no"),
                                         F.col("value").alias("line"))


def scan_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete ``yyyy-MM`` folder under ``root``, every part file, as typed per-force rows.

    Completion is the ``_SUCCESS`` marker; folders without it and job folders such as
    ``get-forces`` never qualify. No rows when no folder qualifies.
    """
    folders = complete_month_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], "folder STRING, force_id STRING, total_starts_and_stops BIGINT, "
                                         "total_outcomes BIGINT, person_search_percentage DOUBLE, "
                                         "vehicle_search_percentage DOUBLE, person_vehicle_search_percentage DOUBLE")
    latest = folders[-1]
    lines = read_snapshot_lines(spark, root, [latest]).where(F.col("line").isNotNull())
    return parse_stats_lines(lines).select(F.lit(latest).alias("folder"), *STATS_FIELDS)


def scan_named_result(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """A named job's JSON result: every part file of ``root/name`` (the marker is skipped)."""
    return spark.read.schema(schema).json(f"{root.rstrip('/')}/{name}")
