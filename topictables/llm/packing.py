"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into as many maximum-length chunks as possible, plus one chunk for each set bit
of the remaining length. Chunks are bucketed by length. Each chunk is its own sequence, so sequences
never cross document boundaries or need padding.
"""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    row_number,
    shiftright,
    xxhash64,
    zeroifnull,
)

from topictables.llm.documents import sanitize_text
from topictables.llm.memory import checkpoint_small_batches
from topictables.llm.skew import get_shuffle_partitions
from topictables.llm.tokenizing import CachingEncoder
from topictables.llm.words import sizes_to_offsets, iter_chunk_slices

MAX_LENGTH = 2048
EOS_TOKEN_ID = 1

_CHUNKS_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = MAX_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize and chunk documents without a shuffle, returning `doc_id`, `start`, `length`, `ids` and `doc_tokens`.

    The EOS token `end_id` is appended to each document. `ids` holds little-endian uint32 token ids.
    The tokenizer is read on the driver, by default from `word_bpe_49k.json` in `TOKENIZER_DIR`.

    A null or empty text yields only the EOS token, and texts are never truncated. Every row is
    processed, including duplicates and rows with a null id. Empty input returns no rows, and extra
    columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("the longest sequence must be a power of two")
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ).read_text("utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    chunk_fn = partial(
        _chunk_batches, shared=tokenizer_broadcast, max_length=max_length, end_id=end_id
    )
    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(chunk_fn, _CHUNKS_SCHEMA)


def bucket_by_length(chunks: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based `sequence_id` (longest bucket first) and the `offset` in the sequence (always 0).

    Within a bucket, chunks are sorted by row hash, giving a deterministic pseudorandom training order.
    Each hash range is numbered independently and then offset by the row count of all preceding ranges.
    """
    range_bits = (4 * get_shuffle_partitions(chunks.sparkSession)).bit_length()
    hashed = chunks.withColumn("draw", xxhash64(*chunks.columns))
    hashed = checkpoint_small_batches(
        hashed.withColumn("range", shiftright("draw", 64 - range_bits))
    )
    # This unpartitioned window sees only one row per bucket and hash range, regardless of the chunk count.
    preceding_window = Window.orderBy(desc("length"), "range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts = hashed.groupBy("length", "range").count()
    offsets = counts.select(
        "length",
        "range",
        zeroifnull(F.sum("count").over(preceding_window)).alias("first_id"),
    )
    row_index = (
        row_number().over(
            Window.partitionBy("length", "range").orderBy("draw", "doc_id", "start")
        )
        - 1
    )
    return hashed.join(broadcast(offsets), ["length", "range"]).select(
        *chunks.columns,
        (col("first_id") + row_index).alias("sequence_id"),
        lit(0).cast("long").alias("offset")
    )


def write_buckets(chunks: DataFrame, folder: str) -> None:
    """Assign sequence ids and write the chunks to a new directory as Parquet, partitioned by length."""
    bucket_by_length(chunks).write.partitionBy("length").parquet(folder)


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, max_length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = CachingEncoder(shared.value["definition"])
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    for sub_batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"])
    ):
        ids, doc_offsets = shared.value["encoder"].encode(sub_batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(doc_offsets) + 1
        n_chunks = doc_lengths[:, None] // bucket_lengths
        n_chunks[:, 1:] %= 2
        lengths = np.repeat(np.tile(bucket_lengths, len(sub_batch)), n_chunks.ravel())
        doc_idx = np.repeat(np.arange(len(sub_batch)), n_chunks.sum(axis=1))
        chunk_offsets = sizes_to_offsets(lengths)
        buffers = [None, pa.py_buffer(chunk_offsets * ids.itemsize), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": sub_batch["doc_id"].take(doc_idx),
                "start": chunk_offsets[:-1] - sizes_to_offsets(doc_lengths)[doc_idx],
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(lengths), buffers
                ).cast(pa.binary()),
                "doc_tokens": doc_lengths[doc_idx],
            }
        )
