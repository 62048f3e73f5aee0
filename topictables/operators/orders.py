"""Order lifecycle analysis: validation, status transitions, funnels, outcomes, sessions and price checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from topictables.functions.columns import (
    all_matching_names,
    first_matching_name,
    is_finite,
    null_safe_isin,
)
from topictables.functions.money import is_valid_price, sum_where
from topictables.functions.times import (
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    utc_date,
)
from topictables.plans.joins import Lookup, join_lookup
from topictables.plans.scans import lag_struct, scan_sorted
from topictables.schemas import ORDER_STATUSES

TABLE_ORDER_KEY = ["table_name", "order_id"]
TOPIC_ORDER_KEY = ["topic", "order_id"]
CUSTOMER_KEY = ["topic", "customer_id"]
EVENT_ORDER = ["event_time", "kafka_partition", "kafka_offset"]

PRICE_TOLERANCE = 0.005


def schema_violations() -> Column:
    """Return the names of the order schema rules that the row violates."""
    missing_id_checks = {
        f"missing_{name}": coalesce(name, lit("")) == ""
        for name in ("order_id", "customer_id", "product_id")
    }
    return all_matching_names(
        **missing_id_checks,
        missing_event_time=col("event_time").isNull(),
        bad_status=~null_safe_isin("status", ORDER_STATUSES),
        bad_quantity=zeroifnull("quantity") < 1,
        bad_price=~is_valid_price(zeroifnull("price")),
    )


def summarize_status_transitions(orders: DataFrame) -> DataFrame:
    """Compute the count and the average and maximum duration of each status transition, per table."""
    events = orders.filter(
        (col("order_id") != "")
        & col("event_time").isNotNull()
        & col("status").isin(ORDER_STATUSES)
    ).select(*TABLE_ORDER_KEY, *EVENT_ORDER, "status")
    transitions = scan_sorted(
        events, TABLE_ORDER_KEY, EVENT_ORDER, before=lag_struct("status", "event_time")
    )
    duration_us = micros_between("before.event_time", "event_time")
    status_order = lit(ORDER_STATUSES)
    return (
        transitions.filter("before IS NOT NULL")
        .groupBy(
            "table_name",
            col("before.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(
            count("*").alias("n_transitions"),
            (avg(duration_us) / MICROS_PER_SECOND).alias("avg_seconds"),
            (F.max(duration_us) / MICROS_PER_SECOND).alias("max_seconds"),
        )
        .withColumn(
            "is_forward",
            array_position(status_order, col("to_status"))
            > array_position(status_order, col("from_status")),
        )
    )


def compute_order_funnel(orders: DataFrame) -> DataFrame:
    """Count the orders that ever reached each later status, per table and placement date."""
    later_stages = [status.lower() for status in ORDER_STATUSES[1:]]
    return (
        orders.filter("order_id != ''")
        .groupBy(*TABLE_ORDER_KEY)
        .agg(
            expr("min(event_time) FILTER (WHERE status = 'PLACED') AS placed_at"),
            *(
                bool_or(col("status").eqNullSafe(stage.upper())).alias(stage)
                for stage in later_stages
            ),
        )
        .filter("placed_at IS NOT NULL")
        .groupBy("table_name", utc_date("placed_at").alias("placed_date"))
        .agg(
            count("*").alias("n_placed"),
            *(count_if(stage).alias(f"n_{stage}") for stage in later_stages),
            expr("count_if(NOT (delivered OR cancelled)) AS n_open"),
        )
    )


def find_outcome_candidates(events: DataFrame, timeout_seconds: int) -> DataFrame:
    """Pair each order's first placement with every confirmation or cancellation within the timeout.

    Every placed order also gets a `waiting` row. `events` must contain the order key, `status` and
    `record_ts`. Use `select_earliest_outcomes` to choose among the candidates.
    """
    placed_events = events.filter("status = 'PLACED'")
    placements = Lookup(
        placed_events.groupBy(*TOPIC_ORDER_KEY).agg(
            F.min("record_ts").alias("placed_ts")
        )
    )
    responses = events.filter("status IN ('CONFIRMED', 'CANCELLED')").selectExpr(
        *TOPIC_ORDER_KEY,
        "record_ts AS answered_ts",
        "if(status = 'CONFIRMED', 'confirmed', 'cancelled') AS outcome",
    )
    within_timeout = micros_between("placed_ts", "answered_ts").between(
        0, timeout_seconds * MICROS_PER_SECOND
    )
    waiting = placements.rows.withColumn("outcome", lit("waiting"))
    return (
        placements.join(responses, TOPIC_ORDER_KEY)
        .filter(within_timeout)
        .unionByName(waiting, allowMissingColumns=True)
    )


def select_earliest_outcomes(
    candidates: DataFrame, *extra_group_cols: Column
) -> DataFrame:
    """Select the earliest placement and its earliest response, per order and any `extra_group_cols`.

    Ties are broken alphabetically by outcome: cancelled before confirmed, overdue before waiting.
    """
    sort_key = struct("placed_ts", isnull("answered_ts"), "answered_ts", "outcome")
    earliest = candidates.groupBy(*TOPIC_ORDER_KEY, *extra_group_cols).agg(
        F.min(sort_key).alias("best")
    )
    return earliest.select(
        *TOPIC_ORDER_KEY, "best.placed_ts", "best.answered_ts", "best.outcome"
    )


def build_partial_sessions(purchases: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each customer's purchases into `gap_seconds` windows, which never span two sessions."""
    windowed_purchases = purchases.groupBy(
        *CUSTOMER_KEY, floor_time("record_ts", gap_seconds).alias("period")
    )
    return windowed_purchases.agg(
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
        count("*").alias("n_records"),
        sum_where(is_valid_price()).alias("amount"),
    ).drop("period")


def merge_sessions(
    partial_sessions: DataFrame, resend_counts: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge each customer's partial or previously merged sessions that are at most `gap_seconds` apart.

    A purchase in `resend_counts` is excluded from `n_orders` if its previous placement is in the same session.
    All purchases in a period belong to the last session that starts before the period ends.
    """
    customer_window = Window.partitionBy(*CUSTOMER_KEY).orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = when(
        micros_between(previous_end, "first_ts") <= gap_seconds * MICROS_PER_SECOND,
        None,
    ).otherwise(col("first_ts"))
    period_end_delta_us = gap_seconds * MICROS_PER_SECOND - 1
    period_ends = (
        timestamp_micros(unix_micros(name) + period_end_delta_us)
        for name in ("period", "previous_period")
    )
    resend_markers = resend_counts.select(*CUSTOMER_KEY, *period_ends, "n").toDF(
        *CUSTOMER_KEY, "first_ts", "previous_ts", "n"
    )
    return (
        partial_sessions.unionByName(resend_markers, allowMissingColumns=True)
        .withColumn("start", when(isnotnull("last_ts"), session_start))
        .withColumn("first_ts", F.max("start").over(customer_window))
        .groupBy(*CUSTOMER_KEY, "first_ts")
        .agg(
            expr("max(last_ts) AS last_ts"),
            expr("sum(n_records) AS n_records"),
            expr("sum(n_records) - sum(if(previous_ts >= first_ts, n, 0)) AS n_orders"),
            expr("sum(amount) AS amount"),
        )
    )


def count_resends_by_period(placement_counts: DataFrame) -> DataFrame:
    """Count each order's resends by `period` and `previous_period`, the period of the preceding placement.

    `placement_counts` holds the number of placements, `n`, per order and period.
    """
    previous_period = lag("period").over(
        Window.partitionBy(*CUSTOMER_KEY, "order_id").orderBy("period")
    )
    stack_expr = "stack(2, earlier, nvl2(earlier, 1L, 0L), period, n - 1) AS (previous_period, n)"
    return (
        placement_counts.withColumn("earlier", previous_period)
        .selectExpr(*CUSTOMER_KEY, "period", stack_expr)
        .filter("n > 0")
    )


def find_price_mismatches(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Find orders with an unknown product or a total that differs from unit price times quantity."""
    price = col("price")
    expected_price = col("unit_price") * col("quantity")
    finding = first_matching_name(
        unknown_product=col("unit_price").isNull(),
        wrong_price=~is_finite(price)
        | (F.abs(price - expected_price) > PRICE_TOLERANCE),
    )
    return (
        join_lookup(orders, prices, ["product_id"], "left")
        .select(
            *orders.columns,
            expected_price.alias("expected_price"),
            finding.alias("finding"),
        )
        .filter("finding IS NOT NULL")
    )
