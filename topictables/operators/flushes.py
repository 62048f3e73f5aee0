"""Split a backlog into the batches that the flush policy would produce.

Each batch boundary depends on all earlier batches, so a naive approach needs one task per Kafka
partition. However, a batch holds at most `policy.rows` records, so a chunk of the partition has only
that many possible entry positions (where its first batch starts). Each chunk computes a transition
from every entry position to the next chunk's. The transitions are composed with a parallel prefix
scan (recursive doubling), and all chunks are then split in parallel from their actual entry positions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    unix_micros,
)

from topictables.plans.scans import row_number, running_max, scan_by_offset
from topictables.plans.shipping import register_module_by_value
from topictables.plans.workspace import checkpoint_dataframe, checkpoint_with_metrics
from topictables.schemas import PARTITION_KEY, POSITION_KEY
from topictables.settings import DEFAULT_FLUSH_POLICY, FlushPolicy, get_block_rows

register_module_by_value(__name__)

_CHUNK_KEY = [*PARTITION_KEY, "chunk"]


def split_into_batches(
    records: DataFrame, policy: FlushPolicy = DEFAULT_FLUSH_POLICY
) -> DataFrame:
    """Return one row per batch in each partition, with its offset range, record count and flush trigger.

    Time is the running maximum of the partition's record timestamps, so batch boundaries are deterministic.
    """
    rule = _ChunkFlushRule(
        max(get_block_rows(records.sparkSession), policy.rows),
        policy.rows,
        policy.millis * 1000,
    )

    @arrow_udf("array<struct<entry: bigint, batches: bigint>>")
    def compute_transitions(timestamps: pa.Array) -> pa.Array:
        return _to_list_array(
            [rule.routes(chunk.values.to_numpy()) for chunk in timestamps]
        )

    @arrow_udf("array<struct<start: int, stop: int>>")
    def compute_batch_spans(timestamps: pa.Array, entries: pa.Array) -> pa.Array:
        chunk_entries = zip(timestamps, entries.to_pylist(), strict=True)
        return _to_list_array(
            [
                rule.spans(chunk.values.to_numpy(), entry)
                for chunk, entry in chunk_entries
            ]
        )

    chunks, metrics = checkpoint_with_metrics(
        _build_overlapping_chunks(records, rule.size, policy.rows), last=F.max("chunk")
    )
    if metrics["last"]:
        transitions = chunks.filter(F.size("clocks") > rule.size).select(
            *_CHUNK_KEY, compute_transitions("clocks").alias("routes")
        )
        chunks = chunks.join(
            _entries(transitions, metrics["last"]), _CHUNK_KEY, "left"
        ).fillna(0, ["entry", "batches"])
    else:
        chunks = chunks.withColumns({"entry": lit(0), "batches": lit(0).cast("long")})
    return chunks.select(
        "*", posexplode(compute_batch_spans("clocks", "entry")).alias("place", "span")
    ).selectExpr(
        *PARTITION_KEY,
        "batches + place + 1 AS batch_no",
        "offsets[span.start] AS first_offset",
        "offsets[span.stop - 1] + 1 AS next_offset",
        "span.stop - span.start AS n_records",
        f"""CASE WHEN span.stop - span.start = {policy.rows} THEN 'size'
                 WHEN span.stop = size(offsets) THEN 'drain' ELSE 'time' END AS closed_by""",
    )


def _build_overlapping_chunks(records: DataFrame, size: int, overlap: int) -> DataFrame:
    """Collect `offsets` and `clocks` for each chunk of `size` records, plus the first `overlap` records of the next."""
    numbered = scan_by_offset(
        records.select(*POSITION_KEY, "record_ts").distinct(),
        PARTITION_KEY,
        "kafka_offset",
        clock=running_max(unix_micros("record_ts")),
        number=row_number(),
    )
    chunk_ids = expr(
        f"sequence(greatest(number - 1 - {overlap}, 0) DIV {size}, (number - 1) DIV {size})"
    )
    return (
        numbered.withColumn("chunk", explode(chunk_ids))
        .groupBy(*_CHUNK_KEY)
        .agg(
            sort_array(collect_list("kafka_offset")).alias("offsets"),
            sort_array(collect_list("clock")).alias("clocks"),
        )
    )


def _entries(transitions: DataFrame, last_chunk: int) -> DataFrame:
    """Resolve the `entry` position and the number of preceding `batches` for every chunk after the first."""
    composed = expr(
        "transform(earlier, way -> named_struct("
        "'entry', routes[int(way.entry)].entry, 'batches', way.batches + routes[int(way.entry)].batches))"
    )
    stride = 1
    while stride < last_chunk:
        transitions = checkpoint_dataframe(transitions)
        shifted = transitions.selectExpr(
            *PARTITION_KEY, f"chunk + {stride} AS chunk", "routes AS earlier"
        )
        transitions = transitions.join(shifted, _CHUNK_KEY, "left").select(
            *_CHUNK_KEY, coalesce(composed, "routes").alias("routes")
        )
        stride *= 2
    return transitions.selectExpr(
        *PARTITION_KEY,
        "chunk + 1 AS chunk",
        "routes[0].entry AS entry",
        "routes[0].batches AS batches",
    )


@dataclass(frozen=True)
class _ChunkFlushRule:
    """The flush policy applied to one chunk. The chunk owns its first `size` records; the rest overlap the next."""

    size: int
    most_rows: int
    patience_us: int

    def routes(self, timestamps: np.ndarray) -> pa.StructArray:
        """Map each possible entry position to the next chunk's entry and the number of batches started in this chunk."""
        # Include the position after the last record, where the partition's final batch ends.
        positions = np.arange(len(timestamps) + 1)
        entries = slice(self.most_rows)
        next_pos = np.append(
            self._stops(timestamps)[: self.size], positions[self.size :]
        )
        n_batches = (positions < self.size).astype(np.int64)
        while next_pos[entries].min() < self.size:
            next_pos, n_batches = next_pos[next_pos], n_batches + n_batches[next_pos]
        return pa.StructArray.from_arrays(
            [next_pos[entries] - self.size, n_batches[entries]], ["entry", "batches"]
        )

    def spans(self, timestamps: np.ndarray, entry: int) -> pa.StructArray:
        """Return the start and exclusive stop position of each batch that starts in this chunk."""
        stops = self._stops(timestamps).tolist()
        bounds = [entry]
        while bounds[-1] < min(self.size, len(timestamps)):
            bounds.append(stops[bounds[-1]])
        positions = pa.array(bounds, pa.int32())
        return pa.StructArray.from_arrays(
            [positions[:-1], positions[1:]], ["start", "stop"]
        )

    def _stops(self, timestamps: np.ndarray) -> np.ndarray:
        """Return the exclusive stop position of a batch starting at each position."""
        return np.minimum(
            np.searchsorted(timestamps, timestamps + self.patience_us),
            np.arange(len(timestamps)) + self.most_rows,
        )


def _to_list_array(arrays: list[pa.Array]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)]), pa.concat_arrays(arrays)
    )
