"""The persisted topic registry and the operations that modify it.

Each change is a single atomic commit that is recomputed and retried on conflict, so topics can be
registered and stopped while a stream is updating the counters.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from topictables.functions.columns import first_matching_name
from topictables.operators.registration import process_requests, build_new_registrations
from topictables.operators.registry import (
    filter_active,
    apply_changes,
    change_violations,
    with_list_position,
    overlay_worker_status,
)
from topictables.plans.workspace import checkpoint_dataframe, checkpoint_with_metrics
from topictables.schemas import ACTIVE_STATUSES, REGISTRY_SCHEMA
from topictables.tables.table import Table
from topictables.tables.warehouse import Warehouse
from topictables.workflows.catch_up import CatchUp

UNKNOWN_TOPIC_MESSAGE = "the source has no such topic"


class RequestRefused(ValueError):
    """Raised when a topic cannot be registered or a registration does not exist."""


def is_active_or_awaiting_topic() -> Column:
    """Return a predicate for registrations that are active, or failed only because their topic does not exist yet."""
    status = col("status")
    return status.isin(ACTIVE_STATUSES) | (
        (status == "error") & (col("error_text") == UNKNOWN_TOPIC_MESSAGE)
    )


def _find_unknown_topics(registrations: DataFrame, catch_up: CatchUp) -> DataFrame:
    """Return topics missing from the source, querying it only for those never read and not already reported missing."""
    unread_df = registrations.join(catch_up.offsets.read(), "topic", "left_anti")
    unknown_df = catch_up.source.unknown(
        filter_active(unread_df).select("topic").distinct()
    )
    return unknown_df.union(
        unread_df.filter("status = 'error'").select("topic")
    ).distinct()


def _filter_new_changes(table: Table, changes_df: DataFrame) -> DataFrame:
    last_change_id = table.current().properties.get("last_change_id")
    return (
        changes_df
        if last_change_id is None
        else changes_df.filter(col("change_id") > last_change_id)
    )
