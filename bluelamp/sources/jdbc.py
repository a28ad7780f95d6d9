"""The directory's relational tables over Spark's JDBC source.

Reads split on a numeric column so several executors read at once, and filters on the
returned DataFrame are pushed into the database's WHERE clause. Writes append in bulk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a table in parallel: one partition per ``predicates`` entry (for example one per force
    list range), or ``num_partitions`` ranges of a numeric ``partition_column``; else one partition."""
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def load_directory(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The forces, engagement methods and officers tables."""
    return {name: scan_jdbc(spark, url, name, properties) for name in ("forces", "forces_engagement_methods", "officers")}


def sink_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
              batch_size: int = 1000) -> None:
    """Append rows in bulk (values travel as bound parameters, never spliced into SQL)."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)
