"""Request handling for topic registration."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit, row_number, when

from topictables.functions.columns import evaluate_once
from topictables.functions.json_text import (
    is_object,
    mark_strings,
    get_marked_field,
    parse_marked_fields,
    cast_marked_value,
)
from topictables.functions.names import default_table_name, fold_case
from topictables.operators.registry import ROUTE_KEY
from topictables.plans.joins import join_lookup
from topictables.plans.ranking import first_row_per_key
from topictables.plans.workspace import checkpoint_dataframe, checkpoint_with_metrics
from topictables.schemas import STRING


def process_requests(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Respond to requests as if processed sequentially: 400 if invalid, 409 if already registered, else 201."""
    parsed_requests = checkpoint_dataframe(_parse_requests(requests))
    valid_requests = parsed_requests.filter("topic IS NOT NULL")
    existing = first_row_per_key(
        registry, ["topic"], ["created_at", "table_id"]
    ).select(*ROUTE_KEY, "table_id")
    accepted_requests = first_row_per_key(
        valid_requests, ["topic"], ["request_id"]
    ).join(existing, "topic", "left_anti")
    created = _with_new_ids(
        accepted_requests.select(*ROUTE_KEY, col("request_id").alias("created_by")),
        registry,
    )
    registrations = created.unionByName(existing, allowMissingColumns=True)
    responses = join_lookup(
        valid_requests.drop("table_name"), registrations, ["topic"]
    ).selectExpr(
        "request_id",
        "if(request_id = created_by, 201, 409) AS http_status",
        *ROUTE_KEY,
        "table_id",
        "received_at",
    )
    bad_request_responses = parsed_requests.filter("topic IS NULL").selectExpr(
        "request_id", "400 AS http_status", "received_at"
    )
    return responses.unionByName(bad_request_responses, allowMissingColumns=True)


def build_new_registrations(responses: DataFrame) -> DataFrame:
    """Build registry rows for the accepted requests."""
    return responses.filter("http_status = 201").selectExpr(
        "table_id",
        *ROUTE_KEY,
        "'starting' AS status",
        "0L AS records_written",
        "string(NULL) AS error_text",
        "received_at AS created_at",
    )


def _parse_requests(requests: DataFrame) -> DataFrame:
    """Parse `topic` and `table_name` from each request body. `topic` is null for invalid requests."""
    body = col("body")
    topic, table_name = (
        cast_marked_value(get_marked_field(body, field), STRING) for field in ROUTE_KEY
    )
    is_valid_name = (
        table_name.isNotNull() | get_marked_field(body, "table_name").isNull()
    )
    return requests.withColumn(
        "body",
        evaluate_once(parse_marked_fields(mark_strings("request_body"), ROUTE_KEY)),
    ).select(
        "request_id",
        "received_at",
        when(is_object(body) & (topic != "") & is_valid_name, topic).alias("topic"),
        when(table_name != "", table_name)
        .otherwise(default_table_name(topic))
        .alias("table_name"),
    )


def _with_new_ids(registrations: DataFrame, registry: DataFrame) -> DataFrame:
    """Assign each new topic a unique `table_id` of eight hex digits.

    IDs are hashes of the topic, so reruns are deterministic. Rare collisions are resolved by rehashing.
    """
    existing_ids = registry.select(
        fold_case("table_id").alias("table_id"), lit(True).alias("is_taken")
    ).distinct()
    id_window = Window.partitionBy("table_id").orderBy("attempt", "topic")
    has_collision = isnotnull("is_taken") | (row_number().over(id_window) > 1)
    pending = registrations.withColumn("attempt", lit(0))
    for attempt in count(1):
        candidates = pending.withColumn(
            "table_id", expr("left(sha2(concat(attempt, ':', topic), 256), 8)")
        )
        checked, metrics = checkpoint_with_metrics(
            candidates.join(existing_ids, "table_id", "left").withColumn(
                "collides", has_collision
            ),
            n_collisions=count_if("collides"),
        )
        if not metrics["n_collisions"]:
            break
        pending = checked.selectExpr(
            *registrations.columns, f"if(collides, {attempt}, attempt) AS attempt"
        )
    return checked.select(*registrations.columns, "table_id")
