"""Directory changes from the request log: validation, batch inserts and deletes, full replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bluelamp.operators import force_periods
from bluelamp.operators import mutations as ops
from bluelamp.session import run_dir, shared_dir
from bluelamp.sources.changes import compact, next_version, read_newest, write_changes
from bluelamp.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "force_requests")


def _directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "force_directory")


def validate_insert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and failing fields of every creation request body."""
    return ops.validate_insert_requests(_requests(spark, data_dir))


def insert_forces(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Apply all creation requests as one batch: write the new forces table, return statuses.

    Bodies are parsed once: the table and the statuses both come from the checkpointed answers.
    """
    shared_dir(spark)
    root = output_root or run_dir(spark, "insert_forces")
    requests, directory = _requests(spark, data_dir), _directory(spark, data_dir)
    answered = ops.insert_forces(requests, directory).checkpoint()
    ops.with_created(directory, answered).write.mode("errorifexists").parquet(f"{root}/forces")
    return answered.select("request_id", "id", "status")


def forces_after_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored forces plus those the batch of creation requests creates."""
    return ops.forces_after_insert(_requests(spark, data_dir), _directory(spark, data_dir))


def delete_forces(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Apply all deletion requests as one batch: write the forces table without the deleted
    forces (child tables are left as they are), return statuses."""
    root = output_root or run_dir(spark, "delete_forces")
    requests, directory = _requests(spark, data_dir), _directory(spark, data_dir)
    ops.forces_after_delete(requests, directory).write.mode("errorifexists").parquet(f"{root}/forces")
    return ops.delete_forces(requests, directory)


def replay_directory_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forces table after replaying creations and deletions in order."""
    return ops.replay_directory_requests(_requests(spark, data_dir), _directory(spark, data_dir))


def api_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The HTTP status each logged request gets from the state before it."""
    return ops.api_request_replay(_requests(spark, data_dir), _directory(spark, data_dir))


def update_force_history(spark: SparkSession, requests: DataFrame, directory: DataFrame, root: str) -> DataFrame:
    """Add the periods that a batch of requests begins or ends to the history under ``root``; return all periods.

    The first batch also stores the forces of ``directory``. Later ones write only what they change.
    """
    stored = force_periods.stored_periods(directory, requests)
    version = next_version(spark, root)
    if not version:
        write_changes(stored, root, version)
        version += 1
    before = read_newest(stored, root, force_periods.PERIOD_KEY)
    write_changes(force_periods.changed_periods(requests, before), root, version)
    compact(stored, root, force_periods.PERIOD_KEY)
    return read_newest(stored, root, force_periods.PERIOD_KEY)


def force_history(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Every period during which a force was in the directory, with its values then."""
    root = output_root or run_dir(spark, "force_history")
    return update_force_history(spark, _requests(spark, data_dir), _directory(spark, data_dir), root)
