"""Track which records a job has processed.

`dropDuplicates` either keeps one state entry per record indefinitely, or evicts state by watermark and
then also drops late records. A high-water mark is sufficient only if records arrive in order. The ledger
stores one bit per offset, so it is exact regardless of arrival order or delay. Duplicates of a record
share its timestamp, so a batch only needs the hourly partitions that its timestamps fall in.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col
from pyspark.sql.types import StructType

from topictables.functions.bitmaps import bit_mask, has_bit, word_index
from topictables.functions.times import SECONDS_PER_HOUR, floor_time
from topictables.plans.joins import Lookup, join_lookup
from topictables.schemas import (
    INT,
    LONG,
    OFFSET_BITMAP_KEY,
    PARTITION_KEY,
    STRING,
    TIMESTAMP,
    required_fields,
)
from topictables.tables.partitioned import HourlyPartitioner, PartitionedTable
from topictables.tables.table import Batch

_LEDGER_FIELDS = required_fields(
    topic=STRING,
    kafka_partition=INT,
    word=LONG,
    hour=TIMESTAMP,
    bits=LONG,
    next_offset=LONG,
)


class OffsetLedger:
    """Stores processed offsets in a table at `path`, tracked separately for each value of the string columns in `per`."""

    def __init__(self, spark: SparkSession, path: str, per: Sequence[str] = ()) -> None:
        schema = StructType(
            required_fields(**dict.fromkeys(per, STRING)) + _LEDGER_FIELDS
        )
        self.table = PartitionedTable(spark, path, schema, HourlyPartitioner("hour"))
        self._keys = [*per, *OFFSET_BITMAP_KEY, "hour"]

    @contextmanager
    def handling(self, records: DataFrame, batch: Batch) -> Iterator[DataFrame]:
        """Yield the records not seen in an earlier batch, and mark them as processed if the block succeeds."""
        batch_bitmaps = self._staged(records)
        with self._saving(batch_bitmaps, batch):
            yield self._without_handled(records, batch_bitmaps)

    @contextmanager
    def resuming(
        self, records: DataFrame, batch: Batch, written_positions: DataFrame
    ) -> Iterator[DataFrame]:
        """Like `handling`, but resume after an interrupted attempt that already wrote `written_positions`.

        If no records are missing, yield an empty DataFrame to avoid re-reading their payloads.
        """
        batch_bitmaps = self._staged(records)
        is_complete = self._lacking(batch_bitmaps, written_positions).isEmpty()
        with self._saving(batch_bitmaps, batch):
            yield (
                records.limit(0)
                if is_complete
                else self._without_handled(records, batch_bitmaps)
            )

    def unseen(self, records: DataFrame) -> DataFrame:
        """Return the records not yet marked as processed, without deduplicating them."""
        return (
            self._without_handled(records, self._staged(records))
            if self.table.current().partitions
            else records
        )

    @contextmanager
    def marking(
        self, records: DataFrame, batch: Batch, *per: str, **aggregates: Column
    ) -> Iterator[DataFrame]:
        """Mark records as processed if the block succeeds.

        Yield a summary so the caller does not have to re-read the records: `next_offset` and any
        `aggregates`, grouped by bitmap word and the additional columns in `per`.
        """
        batch_bitmaps = self._staged(records, *per, **aggregates)
        with self._saving(batch_bitmaps, batch):
            yield batch_bitmaps.rows

    def positions(self) -> DataFrame:
        """Return each partition's `next_offset`: the highest processed offset plus one, including rejected records."""
        return (
            self.table.read()
            .groupBy(*PARTITION_KEY)
            .agg(F.max("next_offset").alias("next_offset"))
        )

    def _staged(self, records: DataFrame, *per: str, **aggregates: Column) -> Lookup:
        offset_bits = _add_ledger_keys(records).withColumns(
            {"bits": bit_mask(), "next_offset": col("kafka_offset") + 1}
        )
        return self.table.stage(self._merged(offset_bits, *per, **aggregates))

    def _saving(
        self, batch_bitmaps: Lookup, batch: Batch
    ) -> AbstractContextManager[None]:
        merged = self._merged(
            self.table.touched_by(batch_bitmaps).union(
                batch_bitmaps.rows.select(*self.table.schema.names)
            )
        )
        return self.table.replacing(batch_bitmaps, merged, batch)

    def _merged(self, words: DataFrame, *per: str, **aggregates: Column) -> DataFrame:
        aggregates = {
            "bits": bit_or("bits"),
            "next_offset": F.max("next_offset"),
        } | aggregates
        return words.groupBy(*self._keys, *per).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )

    def _without_handled(self, records: DataFrame, batch_bitmaps: Lookup) -> DataFrame:
        stored_bitmaps = self.table.touched_by(batch_bitmaps).select(
            *self._keys, col("bits").alias("handled")
        )
        overlaps = (
            batch_bitmaps.join(stored_bitmaps, self._keys)
            .filter("handled & bits != 0")
            .select(*self._keys, "handled")
        )
        joined = join_lookup(_add_ledger_keys(records), overlaps, self._keys, "left")
        return joined.filter(~has_bit("handled")).select(*records.columns)

    def _lacking(
        self, batch_bitmaps: Lookup, written_positions: DataFrame
    ) -> DataFrame:
        """Return the batch's bitmap words that have an offset neither in `written_positions` nor processed earlier."""
        keys = [name for name in self._keys if name != "hour"]
        stored_bitmaps = self.table.touched_by(batch_bitmaps).select(
            *keys, col("bits").alias("done")
        )
        processed_bitmaps = stored_bitmaps.union(
            written_positions.withColumn("word", word_index()).select(*keys, bit_mask())
        )
        combined = batch_bitmaps.rows.unionByName(
            processed_bitmaps, allowMissingColumns=True
        )
        words = combined.groupBy(*keys).agg(
            F.expr("bit_or(bits) & ~zeroifnull(bit_or(done)) AS lacking")
        )
        return words.filter("lacking != 0")


def _add_ledger_keys(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {"word": word_index(), "hour": floor_time("record_ts", SECONDS_PER_HOUR)}
    )
