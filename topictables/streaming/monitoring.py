"""Streaming jobs that monitor the service: committed offsets per registration and worker progress."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from topictables.functions.times import epoch_hour
from topictables.operators.workers import COUNTER_COLUMNS, progress
from topictables.plans.joins import Lookup
from topictables.plans.workspace import checkpoint_dataframe
from topictables.schemas import (
    CONSUMER_PARTITION_KEY,
    LONG,
    OFFSET_COMMITS_SCHEMA,
    WORKER_REPORTS_SCHEMA,
    required_fields,
)
from topictables.settings import FlushPolicy
from topictables.sources.folders import Source
from topictables.streaming.job import StreamJob
from topictables.tables.partitioned import (
    HourlyPartitioner,
    HashPartitioner,
    PartitionedTable,
)
from topictables.tables.table import Batch

_SAVED_OFFSETS_SCHEMA = StructType(
    OFFSET_COMMITS_SCHEMA.fields + required_fields(highest_offset=LONG, n_commits=LONG)
)
_POLL_KEY = ["table_id", "polled_at"]


class CommittedOffsetTracker(StreamJob):
    """Tracks the latest offset commit per registration and partition, regardless of arrival order.

    The running aggregate is held in Spark's state store, without a watermark, and each batch rewrites the
    buckets that contain changed keys. Registrations no longer in `registry` are removed from a bucket
    when it is next rewritten, and are always excluded from `positions`.
    """

    def __init__(self, spark: SparkSession, location: str, registry: Source) -> None:
        super().__init__(spark, location)
        self.registry = registry
        self.table = PartitionedTable(
            spark,
            f"{location}/saved_offsets",
            _SAVED_OFFSETS_SCHEMA,
            HashPartitioner(CONSUMER_PARTITION_KEY),
        )

    def read(self, source: Source, flush: FlushPolicy) -> DataFrame:
        commits = source.stream(flush).groupBy(*CONSUMER_PARTITION_KEY)
        return commits.agg(
            expr("max(commit_id) AS commit_id"),
            expr("max_by(next_offset, commit_id) AS next_offset"),
            expr("max_by(committed_at, commit_id) AS committed_at"),
            expr("max(next_offset) AS highest_offset"),
            expr("count(*) AS n_commits"),
        )

    def process(self, rows: DataFrame, batch: Batch) -> int:
        # Stage even on a retry, because the state store only commits what has been consumed.
        changed = self.table.stage(rows, n_rows=count("*"))
        unchanged = changed.join(
            self.table.touched_by(changed), CONSUMER_PARTITION_KEY, "left_anti"
        )
        self.table.replace(
            changed, self._registered(unchanged.unionByName(changed.rows)), batch
        )
        return changed.measured["n_rows"] or 0

    def positions(self) -> DataFrame:
        """Return the committed offsets of each registration still in the registry."""
        return self._registered(self.table.read()).select(*_SAVED_OFFSETS_SCHEMA.names)

    def _registered(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.registry.read(), "table_id", "left_semi")


class WorkerProgressTracker(StreamJob):
    """Logs deduplicated reports and tracks each worker's latest status and cumulative progress.

    A report's effect on its worker's counters depends only on the previous and next reports. An in-order
    report is compared with the stored state; a late one requires reading the adjacent hourly partitions.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.reports = PartitionedTable(
            spark,
            f"{location}/reports",
            WORKER_REPORTS_SCHEMA,
            HourlyPartitioner("polled_at"),
        )
        schema = progress(self.reports.read([])).schema
        self.states = PartitionedTable(
            spark, f"{location}/states", schema, HashPartitioner(["table_id"])
        )

    def process(self, rows: DataFrame, batch: Batch) -> int:
        incoming_reports = self.reports.stage(rows.dropDuplicates(_POLL_KEY))
        logged_reports = self.reports.touched_by(incoming_reports)
        new_reports = self.states.stage(
            incoming_reports.rows.join(logged_reports, _POLL_KEY, "left_anti"),
            n_rows=count("*"),
        )
        # Write the log last, so a retried batch identifies the same reports as new.
        self.states.replace(
            new_reports,
            self._updated(self.states.touched_by(new_reports), new_reports.rows),
            batch,
        )
        self.reports.replace(
            incoming_reports, logged_reports.unionByName(new_reports.rows), batch
        )
        return new_reports.measured["n_rows"] or 0

    def _updated(self, states: DataFrame, new_reports: DataFrame) -> DataFrame:
        last_reports = states.withColumnRenamed("last_polled_at", "polled_at").drop(
            "first_polled_at", *COUNTER_COLUMNS
        )
        adjacent_reports = self._around_late_reports(states, new_reports).select(
            *last_reports.columns
        )
        existing_reports = checkpoint_dataframe(
            adjacent_reports.union(last_reports).dropDuplicates(_POLL_KEY)
        )
        retractions = progress(existing_reports).withColumns(
            {name: -col(name) for name in COUNTER_COLUMNS}
        )
        updated_progress = progress(
            existing_reports.union(new_reports.select(*existing_reports.columns))
        )
        grouped = (
            states.unionByName(retractions)
            .unionByName(updated_progress)
            .groupBy("table_id")
        )
        return grouped.agg(
            F.min("first_polled_at").alias("first_polled_at"),
            F.max(
                struct("last_polled_at", "status", "records_written", "error_text")
            ).alias("latest"),
            *(F.sum(name).alias(name) for name in COUNTER_COLUMNS),
        ).select("*", "latest.*")

    def _around_late_reports(
        self, states: DataFrame, new_reports: DataFrame
    ) -> DataFrame:
        """Return logged reports that include the predecessor and successor of each late report.

        Fall back to a full log scan only for workers with a gap of over an hour next to a late report.
        """
        poll_ranges = states.select("table_id", "first_polled_at", "last_polled_at")
        late_reports = (
            new_reports.select(*_POLL_KEY)
            .join(poll_ranges, "table_id")
            .filter("polled_at < last_polled_at")
        )
        late_reports = Lookup(
            late_reports.withColumn("hour", _explode_adjacent_hours("polled_at")),
            hours=collect_set("hour"),
        )
        adjacent_reports = self.reports.read(
            late_reports.measured["hours"] or []
        ).withColumn("hour", epoch_hour("polled_at"))
        adjacent_reports = late_reports.join(
            adjacent_reports, ["table_id", "hour"], "left_semi"
        )
        hourly_bounds = adjacent_reports.groupBy("table_id", "hour").agg(
            F.min("polled_at").alias("lo"), F.max("polled_at").alias("hi")
        )
        has_neighbours = "(min(lo) < polled_at OR polled_at < first_polled_at) AND max(hi) > polled_at"
        bounds_by_report = late_reports.rows.join(
            hourly_bounds, ["table_id", "hour"], "left"
        ).groupBy(*_POLL_KEY, "first_polled_at")
        reports_with_gaps = bounds_by_report.agg(
            expr(has_neighbours).alias("flanked")
        ).filter("flanked IS NOT TRUE")
        workers_with_gaps = Lookup(reports_with_gaps.select("table_id"))
        full_log = self.reports.read([] if workers_with_gaps.is_empty else None)
        return adjacent_reports.drop("hour").unionByName(
            workers_with_gaps.join(full_log, ["table_id"], "left_semi")
        )


def _explode_adjacent_hours(timestamp_column: str) -> Column:
    return explode(
        sequence(epoch_hour(timestamp_column) - 1, epoch_hour(timestamp_column) + 1)
    )
