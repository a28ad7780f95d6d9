"""Column rules for cleaned stop-and-search rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label the feed's cleaning step writes for a missing ethnicity or age range (spelling as published).
UNKNOWN_LABEL = "Uknown"

# Outcome classes of a cleaned stop.
OUTCOME = "Outcome"
NO_OUTCOME = "No outcome"

# The three search types the statistics report, with the output column for each share.
SEARCH_TYPE_SHARES = (
    ("person_search_percentage", "Person search"),
    ("vehicle_search_percentage", "Vehicle search"),
    ("person_vehicle_search_percentage", "Person and Vehicle search"),
)

# The six columns of a cleaned stop, in store order.
STOP_COLUMNS = ("force_id", "month", "type", "officer_defined_ethnicity", "age_range", "outcome_class")


def classify_outcome(outcome: Column) -> Column:
    """'No outcome' only for the exact empty string; null, false and any text count as an outcome."""
    return F.when(outcome.eqNullSafe(F.lit("")), F.lit(NO_OUTCOME)).otherwise(F.lit(OUTCOME))


def fill_unknown(value: Column, label: str = UNKNOWN_LABEL) -> Column:
    """Replace a null value (explicit JSON null or a missing key) with the unknown label."""
    return F.coalesce(value, F.lit(label))
