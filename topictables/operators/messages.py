"""Builders for the keyed JSON messages that the service publishes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    format_string,
    from_json,
    length,
    lit,
    max_by,
    substring,
    to_json,
    unix_millis,
    when,
)

from topictables.functions.columns import evaluate_once
from topictables.functions.json_text import to_json_payload
from topictables.functions.money import round_to_dollar_amount, is_valid_price
from topictables.operators.decoding import decode_orders, get_parseable_records
from topictables.plans.copies import deduplicate_records
from topictables.schemas import ORDER_COLUMNS, POSITION_KEY

# The default source topic and the two output topics derived from it.
ORDERS_TOPIC = "orders"
PLACED_TOPIC = "orders-placed"
REVENUE_TOPIC = "product-revenue-metrics"

SOURCE_ORDER = ["source_partition", "source_offset"]

# Revenue message template. The first placeholder expects an already quoted JSON string.
_REVENUE_FORMAT = '{"product":%s,"window_start_ms":%d,"revenue_usd":%.2f}'
_REVENUE_SCHEMA = "product string, window_start_ms bigint, revenue_usd double"


def build_order_messages(
    orders: DataFrame, topic: Column, key_col: str, value: Column | None = None
) -> DataFrame:
    """Build one message per order with its source partition and offset. The value defaults to the order as JSON."""
    return orders.select(
        topic.alias("topic"),
        col("kafka_partition").alias("source_partition"),
        col("kafka_offset").alias("source_offset"),
        col(key_col).alias("record_key"),
        (to_json_payload(*ORDER_COLUMNS) if value is None else value).alias(
            "record_value"
        ),
    )


def build_placed_messages(
    decoded_orders: DataFrame, topic: str = PLACED_TOPIC
) -> DataFrame:
    """Build one message per deduplicated PLACED record, keeping its key and dropping unknown fields."""
    placed_orders = get_parseable_records(decoded_orders.filter("status = 'PLACED'"))
    return build_order_messages(
        deduplicate_records(placed_orders, *POSITION_KEY, "record_key", *ORDER_COLUMNS),
        lit(topic),
        "record_key",
    )


def format_revenue_message() -> Column:
    """Serialize `product_id`, `window_start` and `revenue` as a JSON revenue message."""
    product_json_array = to_json(array("product_id"))
    quoted_product = substring(product_json_array, 2, length(product_json_array) - 2)
    return format_string(
        _REVENUE_FORMAT,
        quoted_product,
        unix_millis("window_start"),
        round_to_dollar_amount(),
    )


def build_revenue_messages(
    totals: DataFrame, batch_no: int, topic: str = REVENUE_TOPIC
) -> DataFrame:
    """Build one message per window total, keyed by product. A higher `batch_no` supersedes a lower one."""
    return totals.select(
        lit(topic).alias("topic"),
        col("product_id").alias("record_key"),
        format_revenue_message().alias("record_value"),
        col("topic").alias("source_topic"),
        lit(batch_no).cast("long").alias("batch_no"),
        unix_millis("window_start").alias("window_start_ms"),
    )


def get_latest_published_revenue(messages: DataFrame) -> DataFrame:
    """Return the latest total per product and window from the output of `build_revenue_messages`."""
    return (
        messages.withColumn(
            "sent", evaluate_once(from_json("record_value", _REVENUE_SCHEMA))
        )
        .groupBy("topic", "source_topic", "sent.product", "sent.window_start_ms")
        .agg(max_by("sent.revenue_usd", "batch_no").alias("revenue_usd"))
    )


def summarize_output_topics(
    placed_messages: DataFrame, revenue_messages: DataFrame
) -> DataFrame:
    """Count the published orders or windows and sum their amounts per output topic and key."""
    key_cols = [col("topic").alias("out_topic"), "record_key"]
    order_amounts = decode_orders(placed_messages).select(
        *key_cols, when(is_valid_price(), col("price")).otherwise(0.0).alias("amount")
    )
    window_amounts = get_latest_published_revenue(revenue_messages).select(
        "topic", "product", "revenue_usd"
    )
    agg_exprs = [count("*").alias("n_entries"), F.sum("amount").alias("amount_usd")]
    return (
        order_amounts.union(window_amounts)
        .groupBy("out_topic", "record_key")
        .agg(*agg_exprs)
    )
