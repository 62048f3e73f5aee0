"""Streaming and batch jobs that compute revenue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    max_by,
    struct,
    unix_millis,
)

from topictables.functions.money import round_to_dollar_amount
from topictables.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    add_seconds,
)
from topictables.operators import revenue
from topictables.operators.decoding import decode_orders
from topictables.operators.messages import ORDERS_TOPIC
from topictables.operators.orders import EVENT_ORDER
from topictables.operators.replays import deduplicate_replays
from topictables.operators.windows import (
    is_late,
    aggregate_tumbling_windows,
    with_lateness,
)
from topictables.plans.workspace import resolve_output_dir
from topictables.schemas import POSITION_KEY
from topictables.sources.datasets import read_records, read_table, get_topic_source
from topictables.sources.outputs import TableMessageSink
from topictables.streaming.revenue import HoppingRevenue, TumblingRevenue


def revenue_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute product revenue over all retained records, including late ones, to correct live totals."""
    return _with_window_end(
        revenue.aggregate_revenue_by_window(_read_sales(spark, data_dir)),
        SECONDS_PER_MINUTE,
    )


def revenue_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute revenue by event time, and how much falls in a different window by record timestamp."""
    return revenue.aggregate_revenue_by_event_time(
        _read_sales(spark, data_dir, "event_time")
    )


def late_records(
    spark: SparkSession, data_dir: str, grace_seconds: int = 0
) -> DataFrame:
    """Return records that arrived after their one-minute window closed, with their lateness."""
    late_df = with_lateness(_read_sales(spark, data_dir)).filter(is_late(grace_seconds))
    return late_df.select(
        *POSITION_KEY,
        "product_id",
        "price",
        "record_ts",
        "window_start",
        "stream_time",
        "late_by_us",
    )


def grace_period_losses(
    spark: SparkSession, data_dir: str, graces: Sequence[int] = (0, 10, 60, 300, 3600)
) -> DataFrame:
    """Compare candidate grace periods by the records and revenue each would drop as late."""
    return revenue.compute_late_drops_by_grace(_read_sales(spark, data_dir), graces)


def revenue_changelog(
    spark: SparkSession, data_dir: str, grace_seconds: int = 0
) -> DataFrame:
    """Return every update to the one-minute totals, with the message that would be published for it."""
    return revenue.build_revenue_changelog(_read_sales(spark, data_dir), grace_seconds)


def revenue_spikes(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    """Find the minutes in which a product's revenue exceeds `factor` times its trailing one-hour mean."""
    return revenue.detect_revenue_spikes(
        revenue.aggregate_revenue_by_window(_read_sales(spark, data_dir)), factor
    )


def top_products_per_hour(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the `limit` best-selling products per topic and hour."""
    return revenue.get_top_products(_read_sales(spark, data_dir), limit)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored revenue by table, day and product with subtotals, after deduplicating replayed rows."""
    return revenue.rollup(
        deduplicate_replays(read_table(spark, data_dir, "order_rows"))
    )


def window_custom_aggregates(
    spark: SparkSession,
    data_dir: str,
    time_column: str = "event_time",
    seconds: int = SECONDS_PER_HOUR,
    keys: Sequence[str] = ("table_name", "product_id"),
    aggregates: list[Column] | None = None,
) -> DataFrame:
    """Aggregate stored sales over configurable tumbling windows, defaulting to hourly statistics per product."""
    sales = deduplicate_replays(read_table(spark, data_dir, "order_rows")).filter(
        revenue.is_sale()
    )
    return aggregate_tumbling_windows(
        sales,
        time_column,
        seconds,
        list(keys),
        aggregates or _default_sales_aggregates(),
    )


def product_revenue_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = ORDERS_TOPIC,
    grace_seconds: int = 0,
) -> DataFrame:
    """Stream a topic into one-minute revenue totals per product, publish every update, and return the totals."""
    output_dir = resolve_output_dir(spark, output)
    job = TumblingRevenue(
        spark,
        output_dir,
        TableMessageSink(spark, f"{output_dir}/topics"),
        grace_seconds=grace_seconds,
    )
    totals = job.drain(get_topic_source(spark, data_dir).subscribe(topic)).totals.read()
    return totals.select(
        col("product_id").alias("product"),
        unix_millis("window_start").alias("window_start_ms"),
        round_to_dollar_amount().alias("revenue_usd"),
    )


def revenue_state_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all topics into stored window totals, then look up each product's latest minute and hour."""
    job = TumblingRevenue(spark, resolve_output_dir(spark, output)).drain(
        get_topic_source(spark, data_dir)
    )
    return revenue.get_latest_windows(job.totals.read())


def revenue_hopping_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seconds: int = 5 * SECONDS_PER_MINUTE,
) -> DataFrame:
    """Stream all topics and return revenue totals over hopping windows of `seconds` with a one-minute slide."""
    job = HoppingRevenue(spark, resolve_output_dir(spark, output), seconds).drain(
        get_topic_source(spark, data_dir)
    )
    return _with_window_end(job.totals.read(), seconds)


def _read_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return revenue.extract_sales(decode_orders(read_records(spark, data_dir)), *columns)


def _with_window_end(totals: DataFrame, seconds: int) -> DataFrame:
    window_end = add_seconds("window_start", seconds).alias("window_end")
    return totals.select(
        *revenue.PRODUCT_WINDOW_KEY, window_end, "n_records", "revenue"
    )


def _default_sales_aggregates() -> list[Column]:
    return [
        count("*").alias("n_records"),
        F.sum("quantity").alias("total_quantity"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        avg("price").alias("avg_price"),
        count_distinct("customer_id").alias("n_customers"),
        max_by("status", struct(*EVENT_ORDER)).alias("last_status"),
    ]
