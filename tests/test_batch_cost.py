"""Test that the amount of state read per micro-batch does not grow with the stream's history."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import udf

from tests.support import (
    timestamp_at,
    create_df,
    make_order_json,
    record,
    collect_sorted_values,
)
from topictables.schemas import RECORDS_SCHEMA, WORKER_REPORTS_SCHEMA
from topictables.settings import PARTITION_BYTES_CONF, session_setting
from topictables.streaming.monitoring import WorkerProgressTracker
from topictables.streaming.orders import (
    ConfirmationMatcher,
    CustomerSessionizer,
    OrderStateTracker,
)
from topictables.streaming.revenue import HoppingRevenue, TumblingRevenue
from topictables.tables.table import Batch

SECONDS_PER_HOUR = 3600


@pytest.fixture
def rows_read(monkeypatch):
    """Provide a function that runs a batch and returns the total row count of the files it opened for reading."""
    read_parquet = DataFrameReader.parquet
    input_files = set()

    def read_and_track_files(reader, *paths, **options):
        df = read_parquet(reader, *paths, **options)
        input_files.update(df.inputFiles())
        return df

    def count_rows_read(job, batch_df, batch_id):
        input_files.clear()
        job.run_batch(batch_df.coalesce(1), Batch("stream", batch_id))
        return sum(pq.read_metadata(file).num_rows for file in input_files)

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_track_files)
    return count_rows_read


def purchases(spark, seconds):
    """Create an order record at each given time, all for one customer whose session stays open."""
    return create_df(
        spark,
        [record(second, make_order_json(f"o{second}"), second) for second in seconds],
        RECORDS_SCHEMA,
    )


def reports(spark, seconds):
    worker = {"table_id": "w", "topic": "t", "table_name": "t", "status": "running"}
    return create_df(
        spark,
        [
            worker | {"polled_at": timestamp_at(n), "records_written": n}
            for n in seconds
        ],
        WORKER_REPORTS_SCHEMA,
    )


def test_state_reads_stay_bounded_over_thirty_batches_with_late_records(
    spark, tmp_path, rows_read
):
    job = HoppingRevenue(spark, str(tmp_path))
    batches = (
        [
            *range(hour * SECONDS_PER_HOUR, (hour + 1) * SECONDS_PER_HOUR, 600),
            hour // 2 * SECONDS_PER_HOUR + hour + 1,
        ]
        for hour in range(30)
    )
    read_counts = [
        rows_read(job, purchases(spark, seconds), batch_id)
        for batch_id, seconds in enumerate(batches)
    ]
    assert 0 < max(read_counts[20:]) <= max(read_counts[:10]) + 1
    assert sum(collect_sorted_values(job.totals.read(), "n_records")) == 5 * 7 * 30


@pytest.mark.parametrize(
    "stream",
    [
        TumblingRevenue,
        OrderStateTracker,
        ConfirmationMatcher,
        CustomerSessionizer,
        WorkerProgressTracker,
    ],
)
def test_state_reads_for_late_record_stay_bounded_as_history_grows_tenfold(
    spark, tmp_path, rows_read, stream
):
    job = stream(spark, str(tmp_path))
    make_batch = reports if stream is WorkerProgressTracker else purchases
    read_counts = []
    with session_setting(spark, PARTITION_BYTES_CONF, "3000"):
        for i, (start, end) in enumerate(
            [(0, 3 * SECONDS_PER_HOUR), (3 * SECONDS_PER_HOUR, 30 * SECONDS_PER_HOUR)]
        ):
            rows_read(job, make_batch(spark, range(start, end, 30)), 2 * i)
            read_counts.append(
                rows_read(job, make_batch(spark, [end - 1, 1 + i]), 2 * i + 1)
            )
    assert 0 < read_counts[1] < 2 * read_counts[0]


def test_confirmation_matcher_does_not_reread_current_batch_events(
    spark, tmp_path, rows_read
):
    job = ConfirmationMatcher(spark, str(tmp_path))
    assert rows_read(job, purchases(spark, [0]), 0) == 0
    # The first batch wrote one event, one outcome and one offset bitmap word.
    assert rows_read(job, purchases(spark, range(1, 50)), 1) == 3


def test_confirmation_matcher_extracts_events_and_time_in_single_pass(spark, tmp_path):
    n_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row(_offset):
        n_read.add(1)
        return True

    records_df = purchases(spark, range(50)).filter(count_row("kafka_offset"))
    assert (
        ConfirmationMatcher(spark, str(tmp_path)).process(
            records_df, Batch("stream", 0)
        )
        == 50
    )
    assert n_read.value == 50
