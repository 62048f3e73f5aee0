"""Queries, constraints and updates for the registry that maps topics to their target tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from topictables.functions.columns import (
    all_matching_names,
    first_matching_name,
    null_safe_isin,
)
from topictables.functions.names import default_table_name, fold_case
from topictables.plans.joins import join_lookup
from topictables.plans.scans import row_number, scan_sorted
from topictables.schemas import ACTIVE_STATUSES, REGISTRY_STATUSES

ROUTE_KEY = ["topic", "table_name"]

# The error shown for an active registration that has no worker.
WORKER_MISSING = "worker not found in data plane"


def filter_active(registry: DataFrame) -> DataFrame:
    """Keep active registrations, which are expected to be ingesting."""
    return registry.filter(col("status").isin(ACTIVE_STATUSES))


def routes(registry: DataFrame) -> DataFrame:
    """Return the distinct (topic, table) pairs."""
    return registry.select(*ROUTE_KEY).distinct()


def deduplicate_routes(registry: DataFrame) -> DataFrame:
    """Return one row per (topic, table) pair, keeping the lowest `table_id`."""
    return registry.groupBy(*ROUTE_KEY).agg(F.min("table_id").alias("table_id"))


def get_single_topic_routes(registry: DataFrame) -> DataFrame:
    """Return routes to tables with exactly one source topic, where offsets are unambiguous."""
    topic_counts = (
        routes(registry)
        .groupBy("table_name")
        .agg(F.min("topic").alias("topic"), count("*").alias("n"))
    )
    return topic_counts.filter("n = 1").select(*ROUTE_KEY)


def with_list_position(registry: DataFrame) -> DataFrame:
    """Add a 1-based `list_position`, ordered newest first with ties broken by `table_id`."""
    with_sort_key = registry.withColumn("age", -unix_micros("created_at"))
    return scan_sorted(
        with_sort_key, [], ["age", "table_id"], list_position=row_number()
    ).drop("age")


def overlay_worker_status(registry: DataFrame, workers: DataFrame) -> DataFrame:
    """Overlay live worker state on the registry. Active registrations without a worker get an error status."""
    is_worker_missing = isnull("live.status") & col("stored.status").isin(
        ACTIVE_STATUSES
    )
    error_text = coalesce(
        expr("nullif(live.error_text, '')"),
        when(is_worker_missing, WORKER_MISSING),
        "stored.error_text",
    )
    return (
        registry.alias("stored")
        .join(workers.alias("live"), "table_id", "left")
        .select(
            "table_id",
            "stored.topic",
            "stored.table_name",
            coalesce(
                "live.status", when(is_worker_missing, "error"), "stored.status"
            ).alias("status"),
            coalesce("live.records_written", "stored.records_written").alias(
                "records_written"
            ),
            error_text.alias("error_text"),
            "created_at",
        )
    )


def worker_decisions(registry: DataFrame, workers: DataFrame) -> DataFrame:
    """Reconcile workers with the registry, choosing `restart`, `stop` or `none` for each `table_id` in either."""
    stored_status = col("stored.status")
    live_status = col("live.status")
    decision = first_matching_name(
        restart=live_status.isNull() & stored_status.isin(ACTIVE_STATUSES),
        stop=stored_status.isNull(),
        none=lit(True),
    )
    return (
        registry.alias("stored")
        .join(workers.alias("live"), "table_id", "full")
        .select(
            "table_id",
            *(
                coalesce(f"stored.{name}", f"live.{name}").alias(name)
                for name in ROUTE_KEY
            ),
            stored_status.alias("stored_status"),
            live_status.alias("live_status"),
            decision.alias("decision"),
        )
    )


def change_violations() -> Column:
    """Return the names of the constraints that a change log row violates."""
    op = col("op")
    sets_state = op.isin("upsert", "update")
    is_upsert = op == "upsert"
    return all_matching_names(
        bad_op=~null_safe_isin(op, ["upsert", "update", "delete"]),
        bad_status=sets_state & ~null_safe_isin("status", REGISTRY_STATUSES),
        null_records_written=sets_state & isnull("records_written"),
        null_topic=is_upsert & isnull("topic"),
        null_table_name=is_upsert & isnull("table_name"),
    )


def find_constraint_violations(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per constraint violated by each registration or pending change."""
    duplicate_topics = (
        registry.groupBy("topic")
        .agg(count("*").alias("n_registrations"))
        .filter("n_registrations > 1")
    )
    violations = all_matching_names(
        bad_status=~null_safe_isin("status", REGISTRY_STATUSES),
        empty_topic=col("topic") == "",
        repeated_topic=isnotnull("n_registrations"),
    )
    registry_violations = join_lookup(
        registry, duplicate_topics, ["topic"], "left"
    ).select("table_id", explode(violations).alias("violation"))
    pending_violations = changes.select(
        "table_id", "change_id", explode(change_violations()).alias("violation")
    ).distinct()
    return pending_violations.unionByName(registry_violations, allowMissingColumns=True)


def apply_changes(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change log of valid upserts, updates and deletes to the registry.

    No sequential replay is needed. A row's route and `created_at` come from the registry or, for new or
    deleted rows, from the first upsert after any deletes. Its state comes from the latest change.
    """
    latest_deletes = (
        changes.filter("op = 'delete'")
        .groupBy("table_id")
        .agg(F.max("change_id").alias("deleted_by"))
    )
    effective_change_id = when(
        expr("deleted_by IS NULL OR change_id > deleted_by"), col("change_id")
    )
    state = struct("status", "records_written", "error_text")
    new_identity = struct(*ROUTE_KEY, col("changed_at").alias("created_at"))
    net_changes = (
        join_lookup(changes, latest_deletes, ["table_id"], "left")
        .groupBy("table_id")
        .agg(
            F.max("deleted_by").alias("deleted_by"),
            min_by(
                new_identity, when(col("op") == "upsert", effective_change_id)
            ).alias("inserted"),
            max_by(state, effective_change_id).alias("updated"),
        )
    )
    is_retained = isnotnull("created_at") & isnull("deleted_by")
    identity = when(is_retained, struct(*ROUTE_KEY, "created_at")).otherwise(
        col("inserted")
    )
    return (
        registry.join(net_changes, "table_id", "full")
        .select(
            "table_id",
            identity.alias("identity"),
            coalesce("updated", state).alias("state"),
        )
        .filter("identity IS NOT NULL")
        .select(
            "table_id",
            "identity.topic",
            "identity.table_name",
            "state.*",
            "identity.created_at",
        )
    )


def find_name_collisions(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the topics sharing each known topic's default table name, both case-sensitively and ignoring case."""
    topics = (
        records.selectExpr("topic", "false AS is_registered")
        .unionByName(registry.selectExpr("topic", "true AS is_registered"))
        .groupBy("topic")
        .agg(F.max("is_registered").alias("is_registered"))
        .withColumn("default_name", default_table_name("topic"))
        .withColumn("folded", fold_case("default_name"))
    )
    # Window partitions stay small because they hold one row per distinct topic, not per record.
    return topics.withColumn(
        "n_same_folded", count("*").over(Window.partitionBy("folded"))
    ).select(
        "topic",
        "default_name",
        count("*")
        .over(Window.partitionBy("folded", "default_name"))
        .alias("n_same_name"),
        "n_same_folded",
        "is_registered",
    )
