"""Windowed revenue aggregations per product and the reports derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    inline,
    lit,
    max_by,
    struct,
    try_sum,
    unix_millis,
    unix_seconds,
    when,
)

from topictables.functions.money import to_cents, to_decimal, is_valid_price, sum_where
from topictables.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    floor_time,
    utc_date,
)
from topictables.operators.decoding import get_parseable_records
from topictables.operators.keys import SEND_ORDER
from topictables.operators.messages import format_revenue_message
from topictables.operators.windows import (
    is_late,
    aggregate_tumbling_windows,
    with_lateness,
)
from topictables.plans.copies import deduplicate_records
from topictables.plans.ranking import top_n_per_key
from topictables.plans.scans import row_number, running_sum, scan_sorted
from topictables.plans.workspace import checkpoint_dataframe
from topictables.schemas import POSITION_KEY

PRODUCT_KEY = ["topic", "product_id"]
PRODUCT_WINDOW_KEY = [*PRODUCT_KEY, "window_start"]


def is_sale() -> Column:
    """Return whether an order has a product ID and a valid price, regardless of its status."""
    return col("product_id").isNotNull() & is_valid_price()


def extract_sales(decoded_df: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated sales with their position, timestamp, product, price and any extra `columns`."""
    return deduplicate_records(
        get_parseable_records(decoded_df).filter(is_sale()),
        *POSITION_KEY,
        "record_ts",
        "product_id",
        "price",
        *columns,
    )


def revenue_aggregates() -> list[Column]:
    """Return the aggregate expressions for `n_records`, `revenue` and `exact_revenue`."""
    return [
        count("*").alias("n_records"),
        F.sum("price").alias("revenue"),
        F.sum(to_decimal()).alias("exact_revenue"),
    ]


def aggregate_revenue_by_window(
    sales: DataFrame,
    window_seconds: int = SECONDS_PER_MINUTE,
    time_column: str = "record_ts",
) -> DataFrame:
    """Compute `revenue_aggregates` per topic, product and tumbling window."""
    return aggregate_tumbling_windows(
        sales, time_column, window_seconds, PRODUCT_KEY, revenue_aggregates()
    )


def aggregate_revenue_by_event_time(
    sales: DataFrame, window_seconds: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Return totals per event-time window, and the portion whose record timestamps fall in a different window."""
    is_window_mismatch = floor_time("record_ts", window_seconds) != floor_time(
        "event_time", window_seconds
    )
    aggregates = [
        count("*").alias("n_records"),
        F.sum("price").alias("revenue"),
        count_if(is_window_mismatch).alias("n_moved"),
        sum_where(is_window_mismatch).alias("moved_revenue"),
    ]
    return aggregate_tumbling_windows(
        sales, "event_time", window_seconds, PRODUCT_KEY, aggregates
    )


def compute_late_drops_by_grace(
    sales: DataFrame, grace_periods: Sequence[int]
) -> DataFrame:
    """Return the record count and revenue that would be dropped as late, per topic and grace period in seconds."""
    drop_metrics = [
        struct(
            lit(grace_seconds).alias("grace_seconds"),
            count("*").alias("n_records"),
            F.sum("price").alias("revenue"),
            count_if(is_late(grace_seconds)).alias("n_dropped"),
            sum_where(is_late(grace_seconds)).alias("dropped_revenue"),
        )
        for grace_seconds in grace_periods
    ]
    topic_stats = (
        with_lateness(sales).groupBy("topic").agg(array(*drop_metrics).alias("losses"))
    )
    return topic_stats.select("topic", inline("losses"))


def build_revenue_changelog(sales: DataFrame, grace_seconds: int = 0) -> DataFrame:
    """Return one update per on-time record, with its window's running total and the formatted message."""
    on_time_sales = (
        with_lateness(sales)
        .filter(~is_late(grace_seconds))
        .drop("stream_time", "late_by_us")
    )
    steps = {
        "update_no": row_number(),
        "revenue": running_sum("price"),
        "exact_revenue": running_sum(to_decimal()),
    }
    return scan_sorted(on_time_sales, PRODUCT_WINDOW_KEY, SEND_ORDER, **steps).select(
        *POSITION_KEY,
        col("product_id").alias("product"),
        unix_millis("window_start").alias("window_start_ms"),
        "update_no",
        "revenue",
        format_revenue_message().alias("record_value"),
    )


def detect_revenue_spikes(
    totals: DataFrame,
    factor: int = 3,
    min_windows: int = 5,
    lookback_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Return the windows whose revenue exceeds `factor` times the product's trailing average."""
    # There is one row per product and window, so even a hot product's partition is small.
    lookback_window = (
        Window.partitionBy(*PRODUCT_KEY)
        .orderBy(unix_seconds("window_start"))
        .rangeBetween(-lookback_seconds, -1)
    )
    revenue_cents, baseline_cents = (
        col(name).cast("decimal(20, 0)") for name in ("revenue_cents", "baseline_cents")
    )
    return (
        totals.select(*PRODUCT_WINDOW_KEY, to_cents().alias("revenue_cents"))
        .select(
            "*",
            count("*").over(lookback_window).cast("int").alias("n_baseline"),
            try_sum("revenue_cents").over(lookback_window).alias("baseline_cents"),
        )
        .filter(
            (col("n_baseline") >= min_windows)
            & (revenue_cents * col("n_baseline") > baseline_cents * factor)
        )
    )


def get_top_products(sales: DataFrame, limit: int) -> DataFrame:
    """Return the top products by revenue per topic and hour, with the hourly total across all products.

    Cent amounts that overflow 64 bits are null, but still determine the product's rank and count toward the hourly total.
    """
    hour_keys = ["topic", "hour_start"]
    # Scale prices down so sums remain comparable even when they would overflow a double.
    aggregates = [*revenue_aggregates(), F.sum(col("price") / 2.0**64).alias("scaled")]
    product_totals = checkpoint_dataframe(
        aggregate_tumbling_windows(
            sales, "record_ts", SECONDS_PER_HOUR, PRODUCT_KEY, aggregates
        ).select(
            *PRODUCT_KEY,
            col("window_start").alias("hour_start"),
            to_cents().alias("revenue_cents"),
            when(to_cents().isNull(), col("scaled")).alias("oversize"),
            "n_records",
        )
    )
    top_products = top_n_per_key(
        product_totals,
        hour_keys,
        [desc("oversize"), desc("revenue_cents"), "product_id"],
        limit,
        "place",
    )
    hour_cents = when(count("oversize") == 0, try_sum("revenue_cents"))
    hourly_totals = product_totals.groupBy(*hour_keys).agg(
        hour_cents.alias("hour_cents")
    )
    return top_products.join(hourly_totals, hour_keys).select(
        *hour_keys, "place", "product_id", "revenue_cents", "n_records", "hour_cents"
    )


def get_latest_windows(totals: DataFrame) -> DataFrame:
    """Return each product's latest window and the revenue for the trailing hour ending with it."""
    start_seconds = unix_seconds("window_start")
    return (
        totals.withColumn(
            "age",
            F.max(start_seconds).over(Window.partitionBy(*PRODUCT_KEY)) - start_seconds,
        )
        .filter(col("age") < SECONDS_PER_HOUR)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.max("window_start").alias("window_start"),
            max_by("revenue", "window_start").alias("revenue"),
            F.sum("revenue").alias("hour_revenue"),
            count("*").cast("int").alias("hour_windows"),
        )
    )


def rollup(orders: DataFrame) -> DataFrame:
    """Aggregate stored revenue by table, day and product, with subtotals at every coarser `grain`."""
    dimensions = ["table_name", "event_date", "product_id"]
    status = col("status")
    # Pre-aggregate at the finest grain so the rollup does not replicate the input rows for each grain.
    product_totals = (
        orders.filter(is_sale() & col("event_time").isNotNull())
        .groupBy("table_name", utc_date("event_time").alias("event_date"), "product_id")
        .agg(
            count("*").alias("n_records"),
            F.sum("price").alias("revenue"),
            sum_where(status == "PLACED").alias("placed_revenue"),
            sum_where(status == "CANCELLED").alias("cancelled_revenue"),
        )
    )
    measures = product_totals.columns[len(dimensions) :]
    grain = get(
        lit(["product", "day", "table", "all"]), bit_count(grouping_id())
    ).alias("grain")
    rollup_df = product_totals.rollup(*dimensions).agg(
        grain, *(F.sum(name).alias(name) for name in measures)
    )
    return rollup_df.select("grain", *dimensions, *measures)
