"""Crimes and outcomes as JSON documents in the nested shape of the crime API, and back to flat rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bluelamp.operators.crimes import CRIME_COLUMNS, OUTCOME_COLUMNS

CRIME, OUTCOME, UNKNOWN_CRIME = "crime", "outcome", "unknown_crime"

_CRIME_TYPE = (
    "category string, location_type string, location struct<latitude: string, longitude: string, street: struct<id: int, name: string>>,"
    " context string, persistent_id string, id long, location_subtype string, month string"
)
_STRUCTS = {
    CRIME: f"struct<{_CRIME_TYPE}, outcome_status string>",
    OUTCOME: f"struct<category struct<code: string, name: string>, date string, person_id string, crime struct<{_CRIME_TYPE}>>",
}
_ALL_KEYS = {"ignoreNullFields": "false"}


def _crime(*more: str) -> Column:
    location = F.struct("latitude", "longitude", F.struct(F.col("street_id").alias("id"), F.col("street_name").alias("name")).alias("street"))
    return F.struct(
        "category", "location_type", location.alias("location"), "context", *more, "persistent_id", "id", "location_subtype", "month"
    )


def _outcome(crime: Column) -> Column:
    category = F.struct(F.col("category_code").alias("code"), F.col("category_name").alias("name"))
    return F.struct(category.alias("category"), "date", "person_id", crime.alias("crime"))


def crime_documents(crimes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``kind`` and ``document`` of every crime and outcome, repeated rows each.

    An outcome embeds its crime. One whose crime is unknown has the kind ``unknown_crime`` and only its own values.
    """
    known = crimes.select(F.col("id").alias("crime_id"), _crime().alias("crime"))
    joined = outcomes.select(*OUTCOME_COLUMNS).join(known, "crime_id", "left")
    own = F.to_json(F.struct(*OUTCOME_COLUMNS), _ALL_KEYS)
    has_crime = F.col("crime").isNotNull()
    return crimes.select(F.lit(CRIME).alias("kind"), F.to_json(_crime("outcome_status"), _ALL_KEYS).alias("document")).unionByName(
        joined.select(
            F.when(has_crime, OUTCOME).otherwise(UNKNOWN_CRIME).alias("kind"),
            F.when(has_crime, F.to_json(_outcome(F.col("crime")), _ALL_KEYS)).otherwise(own).alias("document"),
        )
    )


def _flat_crime(crime: Column, names: tuple[str, ...]) -> list[Column]:
    street = crime["location"]["street"]
    moved = {
        "latitude": crime["location"]["latitude"], "longitude": crime["location"]["longitude"], "street_id": street["id"], "street_name": street["name"]
    }
    return [(moved[name] if name in moved else crime[name]).alias(name) for name in names]


def crimes_of_documents(documents: DataFrame) -> DataFrame:
    """The crime documents as rows of the crime table."""
    read = documents.where(F.col("kind") == CRIME).select(F.from_json("document", _STRUCTS[CRIME]).alias("crime"))
    return read.select(*_flat_crime(F.col("crime"), CRIME_COLUMNS))


def outcomes_of_documents(documents: DataFrame) -> DataFrame:
    """The outcome documents as rows of the outcome table."""
    read = documents.where(F.col("kind") == OUTCOME).select(F.from_json("document", _STRUCTS[OUTCOME]).alias("o"))
    return read.select(
        F.col("o.crime.id").alias("crime_id"), F.col("o.category.code").alias("category_code"), F.col("o.category.name").alias("category_name"),
        "o.date", "o.person_id",
    )

