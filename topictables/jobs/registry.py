"""Jobs that validate and reconcile the topic-to-table registry."""

from pyspark.sql import DataFrame, SparkSession

from topictables.operators import registry
from topictables.plans.workspace import resolve_output_dir
from topictables.sources.datasets import read_table, get_table_path
from topictables.tables.warehouse import Warehouse


def reconcile_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registrations whose worker needs a restart, and orphaned workers that must be stopped."""
    workers = read_table(spark, data_dir, "live_workers")
    return registry.worker_decisions(
        read_table(spark, data_dir, "table_registry"), workers
    )


def validate_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registrations and pending changes that violate a registry constraint."""
    changes = read_table(spark, data_dir, "registry_changes")
    return registry.find_constraint_violations(
        read_table(spark, data_dir, "table_registry"), changes
    )


def table_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's default table name and the number of topics that map to the same table."""
    records = read_table(spark, data_dir, "topic_records")
    return registry.find_name_collisions(
        records, read_table(spark, data_dir, "table_registry")
    )
