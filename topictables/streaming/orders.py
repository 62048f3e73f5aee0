"""Streaming jobs for orders. State is stored in tables, without a watermark, so late records are never dropped."""

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from topictables.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_time,
    epoch_hour,
    timestamp_literal,
)
from topictables.operators.decoding import get_accepted_records, decode_orders
from topictables.operators.orders import (
    CUSTOMER_KEY,
    TOPIC_ORDER_KEY,
    find_outcome_candidates,
    select_earliest_outcomes,
    merge_sessions,
    find_price_mismatches,
    count_resends_by_period,
    build_partial_sessions,
)
from topictables.plans.copies import deduplicate_records
from topictables.plans.joins import Lookup
from topictables.plans.workspace import cached, checkpoint_dataframe
from topictables.schemas import (
    DOUBLE,
    INT,
    LONG,
    MULTI_TOPIC_ORDERS_SCHEMA,
    ORDER_COLUMNS,
    POSITION_KEY,
    POSITION_FIELDS,
    STRING,
    TIMESTAMP,
    optional_fields,
    required_fields,
)
from topictables.sources.folders import Source
from topictables.streaming.job import TopicJob
from topictables.tables.partitioned import (
    HourlyPartitioner,
    HashPartitioner,
    PartitionedTable,
)
from topictables.tables.table import Batch, Table

_STATES_SCHEMA = StructType(
    MULTI_TOPIC_ORDERS_SCHEMA.fields
    + required_fields(happened_at=TIMESTAMP, n_events=LONG)
)
_EVENTS_SCHEMA = StructType(
    required_fields(topic=STRING, order_id=STRING, status=STRING, record_ts=TIMESTAMP)
)
_OUTCOMES_SCHEMA = StructType(
    required_fields(topic=STRING, order_id=STRING, placed_ts=TIMESTAMP)
    + optional_fields(answered_ts=TIMESTAMP, outcome=STRING)
)
_CUSTOMER_ORDER_KEY = [*CUSTOMER_KEY, "order_id"]
_PLACEMENTS_SCHEMA = StructType(
    required_fields(
        topic=STRING, customer_id=STRING, order_id=STRING, period=TIMESTAMP, n=LONG
    )
)
_RESENDS_SCHEMA = StructType(
    required_fields(
        topic=STRING,
        customer_id=STRING,
        period=TIMESTAMP,
        previous_period=TIMESTAMP,
        n=LONG,
    )
)
_SESSIONS_SCHEMA = StructType(
    required_fields(
        topic=STRING, customer_id=STRING, first_ts=TIMESTAMP, last_ts=TIMESTAMP
    )
    + required_fields(n_records=LONG, n_orders=LONG, amount=DOUBLE)
)
_ALERTS_SCHEMA = StructType(
    POSITION_FIELDS
    + optional_fields(
        order_id=STRING,
        product_id=STRING,
        quantity=INT,
        price=DOUBLE,
        expected_price=DOUBLE,
        finding=STRING,
    )
)


class OrderStateTracker(TopicJob):
    """Tracks each order's latest event. A late-arriving older event never overwrites it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.states = PartitionedTable(
            spark,
            f"{location}/states",
            _STATES_SCHEMA,
            HashPartitioner(TOPIC_ORDER_KEY),
        )

    def process(self, rows: DataFrame, batch: Batch) -> int:
        happened_at = coalesce("event_time", "record_ts").alias("happened_at")
        events = get_accepted_records(
            decode_orders(rows).filter("order_id != ''"), *ORDER_COLUMNS, happened_at
        )
        return self.states.merge(
            _get_latest_states(events.withColumn("n_events", lit(1))),
            _get_latest_states,
            batch,
        )


def _get_latest_states(states: DataFrame) -> DataFrame:
    state_struct = struct(*states.drop(*TOPIC_ORDER_KEY, "n_events").columns)
    latest = max_by(
        state_struct, struct("happened_at", "kafka_partition", "kafka_offset")
    )
    merged = states.groupBy(*TOPIC_ORDER_KEY).agg(
        latest.alias("latest"), F.sum("n_events").alias("n_events")
    )
    return merged.select(*TOPIC_ORDER_KEY, "latest.*", "n_events")


class ConfirmationMatcher(TopicJob):
    """Matches placed orders with a confirmation or cancellation within the `patience_seconds` timeout.

    An unmatched order is `waiting` until any record's timestamp passes its deadline, then `overdue`.
    A response timestamped within the timeout still resolves the order, however late it arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        patience_seconds: int = 15 * SECONDS_PER_MINUTE,
    ) -> None:
        super().__init__(spark, location)
        self.patience_seconds = patience_seconds
        self._events = PartitionedTable(
            spark, f"{location}/events", _EVENTS_SCHEMA, HourlyPartitioner("record_ts")
        )
        self._placings = PartitionedTable(
            spark,
            f"{location}/outcomes",
            _OUTCOMES_SCHEMA,
            HourlyPartitioner("placed_ts"),
        )

    def settings(self) -> dict[str, object]:
        return {"patience_seconds": self.patience_seconds}

    def outcomes(self) -> DataFrame:
        """Return the outcome of each order's first placement. The table stores one row per order and placement hour."""
        return select_earliest_outcomes(self._placings.read())

    def process(self, rows: DataFrame, batch: Batch) -> int:
        new_events, max_timestamp_us = self._staged_events(rows)
        self._events.replace(
            new_events,
            self._events.touched_by(new_events).union(new_events.rows),
            batch,
        )
        if max_timestamp_us is None or self._placings.has(batch):
            return 0

        timeout_us = self.patience_seconds * MICROS_PER_SECOND
        previous_stream_time_us = self._placings.current().properties.get(
            "newest_us", max_timestamp_us
        )
        stream_time_us = max(previous_stream_time_us, max_timestamp_us)
        is_expired = (col("outcome") == "waiting") & (
            col("placed_ts") < timestamp_literal(stream_time_us - timeout_us)
        )
        expired = self._placings.read(
            self._in_reach(
                [previous_stream_time_us // (SECONDS_PER_HOUR * MICROS_PER_SECOND)]
            )
        ).filter(is_expired)
        candidates = find_outcome_candidates(
            self._with_earlier_events(new_events), self.patience_seconds
        )
        outcome = when(is_expired, "overdue").otherwise(col("outcome"))
        changes = self._placings.stage(
            candidates.unionByName(expired).withColumn("outcome", outcome), n=count("*")
        )
        merged = select_earliest_outcomes(
            self._placings.touched_by(changes).unionByName(changes.rows),
            epoch_hour("placed_ts"),
        )
        self._placings.replace(changes, merged, batch, newest_us=stream_time_us)
        return changes.measured["n"] or 0

    def _staged_events(self, rows: DataFrame) -> tuple[Lookup, int | None]:
        """Stage a batch's placements and responses, and in the same pass get the max timestamp of all records, in microseconds."""
        observation = Observation()
        max_timestamp_expr = unix_micros(F.max("record_ts")).alias("newest")
        decoded = decode_orders(rows.observe(observation, max_timestamp_expr))
        order_events = decoded.filter(
            "order_id != '' AND status IN ('PLACED', 'CONFIRMED', 'CANCELLED')"
        )
        new_events = self._events.stage(
            order_events.filter("reason IS NULL")
            .select(*_EVENTS_SCHEMA.names)
            .distinct()
        )
        # Spark prunes empty stages from the plan, which also drops their observed metrics.
        return (
            new_events,
            (
                rows.agg(max_timestamp_expr).first()
                if new_events.is_empty
                else observation.get
            )["newest"],
        )

    def _with_earlier_events(self, new_events: Lookup) -> DataFrame:
        """Return the just-committed events plus earlier batches' events for the same orders, from partitions within the timeout."""
        previous_snapshot_id = self._events.current().snapshot_id - 1
        if new_events.is_empty or previous_snapshot_id == 0:
            return new_events.rows
        earlier_events = self._events.read(
            self._in_reach(new_events.measured["partitions"]),
            as_of=previous_snapshot_id,
        )
        return new_events.rows.unionByName(
            checkpoint_dataframe(
                new_events.join(earlier_events, TOPIC_ORDER_KEY, "left_semi")
            )
        )

    def _in_reach(self, hours: list[int]) -> set[int]:
        timeout_hours = math.ceil(self.patience_seconds / SECONDS_PER_HOUR)
        return {
            hour + delta
            for hour in hours
            for delta in range(-timeout_hours, timeout_hours + 1)
        }


class CustomerSessionizer(TopicJob):
    """Maintains each customer's purchase sessions. A late order can extend a session or merge two.

    Stored session aggregates are merged incrementally with new purchases and never recomputed.
    Placement times are stored separately so that each order is counted once.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        gap_seconds: int = 30 * SECONDS_PER_MINUTE,
    ) -> None:
        super().__init__(spark, location)
        self.gap_seconds = gap_seconds
        self._placings = PartitionedTable(
            spark,
            f"{location}/placings",
            _PLACEMENTS_SCHEMA,
            HashPartitioner(_CUSTOMER_ORDER_KEY),
        )
        self._resends = PartitionedTable(
            spark, f"{location}/resends", _RESENDS_SCHEMA, HashPartitioner(CUSTOMER_KEY)
        )
        self.sessions = PartitionedTable(
            spark,
            f"{location}/sessions",
            _SESSIONS_SCHEMA,
            HashPartitioner(CUSTOMER_KEY),
        )

    def settings(self) -> dict[str, object]:
        return {"gap_seconds": self.gap_seconds}

    def process(self, rows: DataFrame, batch: Batch) -> int:
        placed_orders = decode_orders(rows).filter(
            "status = 'PLACED' AND customer_id IS NOT NULL"
        )
        with cached(
            get_accepted_records(
                placed_orders, "customer_id", "order_id", "price", "record_ts"
            )
        ) as purchases:
            self._note_resends(purchases, batch)
            partial_sessions = self.sessions.stage(
                build_partial_sessions(purchases, self.gap_seconds), n_rows=count("*")
            )
        combined_sessions = (
            self.sessions.touched_by(partial_sessions)
            .drop("n_orders")
            .unionByName(partial_sessions.rows)
        )
        customers = self._resends.stage(
            combined_sessions.select(*CUSTOMER_KEY).distinct()
        )
        resends = customers.join(
            self._resends.touched_by(customers), CUSTOMER_KEY, "left_semi"
        )
        self.sessions.replace(
            partial_sessions,
            merge_sessions(combined_sessions, resends, self.gap_seconds),
            batch,
        )
        return partial_sessions.measured["n_rows"] or 0

    def _note_resends(self, purchases: DataFrame, batch: Batch) -> None:
        """Update resend counts by adding the affected orders' current counts and retracting their previous ones."""
        period = floor_time("record_ts", self.gap_seconds).alias("period")
        incoming = self._placings.stage(
            purchases.groupBy(*_CUSTOMER_ORDER_KEY, period).agg(count("*").alias("n"))
        )
        stored = self._placings.touched_by(incoming)
        previous = incoming.join(stored, _CUSTOMER_ORDER_KEY, "left_semi")
        deltas = count_resends_by_period(
            _sum_counts(previous.union(incoming.rows))
        ).union(count_resends_by_period(previous).withColumn("n", -col("n")))
        self._resends.merge(_sum_counts(deltas), _sum_counts, batch)
        self._placings.replace(
            incoming, _sum_counts(stored.union(incoming.rows)), batch
        )


def _sum_counts(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*rows.drop("n").columns)
        .agg(F.sum("n").alias("n"))
        .filter("n != 0")
    )


class PriceValidator(TopicJob):
    """Appends an alert for every order that does not match the price list, which is reloaded for each batch."""

    def __init__(self, spark: SparkSession, location: str, prices: Source) -> None:
        super().__init__(spark, location)
        self.prices = prices
        self.alerts = Table.create(spark, f"{location}/alerts", _ALERTS_SCHEMA)

    def process(self, rows: DataFrame, batch: Batch) -> int:
        orders = decode_orders(rows).filter("reason IS NULL")
        order_lines = orders.select(
            *POSITION_KEY, "order_id", "product_id", "quantity", "price"
        )
        return self.alerts.append(
            deduplicate_records(find_price_mismatches(order_lines, self.prices.read())),
            batch,
        )
