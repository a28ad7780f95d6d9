"""Nested JSON documents: arrays of records (force list, people lists) and one object per force.

Schemas are explicit, so no pass over the data is spent inferring them and every field has the
type the directory expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FORCE_LIST_SCHEMA = "id STRING, name STRING"
FORCE_DETAIL_SCHEMA = (
    "id STRING, name STRING, description STRING, telephone STRING, url STRING, "
    "engagement_methods ARRAY<STRUCT<title: STRING, description: STRING, url: STRING>>"
)
PEOPLE_SCHEMA = "name STRING, rank STRING, bio STRING"
PEOPLE_LIST_TYPE = "ARRAY<STRUCT<name: STRING, rank: STRING, bio: STRING>>"


def scan_json_array(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Files each holding one top-level JSON array: one row per element."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def scan_json_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Files each holding one JSON object (or JSON Lines): one row per object."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def parse_documents(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Parse a text column of JSON objects (such as fetched bodies) into the schema's fields."""
    return df.withColumn("_doc", F.from_json(F.col(column), schema)).select("*", "_doc.*").drop("_doc")


def parse_people_lists(df: DataFrame, column: str = "body") -> DataFrame:
    """Parse a text column holding a JSON array of people into ``people``."""
    return df.withColumn("people", F.from_json(F.col(column), PEOPLE_LIST_TYPE))
