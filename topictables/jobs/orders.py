"""Jobs that track order lifecycles and customer activity."""

from pyspark.sql import DataFrame, SparkSession

from topictables.functions.times import SECONDS_PER_MINUTE
from topictables.operators import orders
from topictables.operators.replays import deduplicate_replays
from topictables.plans.workspace import resolve_output_dir
from topictables.schemas import ORDER_COLUMNS
from topictables.sources.datasets import read_table, get_table_source, get_topic_source
from topictables.streaming.orders import (
    ConfirmationMatcher,
    CustomerSessionizer,
    OrderStateTracker,
    PriceValidator,
)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each status transition: its count, its duration, and whether it advances the order lifecycle."""
    return orders.summarize_status_transitions(
        deduplicate_replays(read_table(spark, data_dir, "order_rows"))
    )


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each day's placed orders were confirmed, shipped, delivered and cancelled."""
    return orders.compute_order_funnel(
        deduplicate_replays(read_table(spark, data_dir, "order_rows"))
    )


def order_state_upsert_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all topics, upsert each order's latest event into a table, and return the table."""
    job = OrderStateTracker(spark, resolve_output_dir(spark, output)).drain(
        get_topic_source(spark, data_dir)
    )
    return job.states.read().select(
        "topic", *ORDER_COLUMNS, "kafka_partition", "kafka_offset", "n_events"
    )


def order_confirmation_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    patience_seconds: int = 15 * SECONDS_PER_MINUTE,
) -> DataFrame:
    """Stream all topics and return whether each placed order got a response within the `patience_seconds` timeout."""
    job = ConfirmationMatcher(
        spark, resolve_output_dir(spark, output), patience_seconds
    )
    return job.drain(get_topic_source(spark, data_dir)).outcomes()


def customer_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gap_seconds: int = 30 * SECONDS_PER_MINUTE,
) -> DataFrame:
    """Stream all topics, sessionize each customer's purchases, and return the sessions table."""
    job = CustomerSessionizer(spark, resolve_output_dir(spark, output), gap_seconds)
    return job.drain(get_topic_source(spark, data_dir)).sessions.read()


def price_check_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate streamed orders against the price list, appending alerts for unknown products and incorrect totals."""
    job = PriceValidator(
        spark,
        resolve_output_dir(spark, output),
        get_table_source(spark, data_dir, "product_prices"),
    )
    return job.drain(get_topic_source(spark, data_dir)).alerts.read()
