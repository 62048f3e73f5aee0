"""Read and write web pages as `.warc.zst` archives.

Tasks stream the files directly, so the folder must be accessible through `pyarrow.fs` from every
executor: a shared mount, HDFS, S3 or GCS. Both reading and writing use segments, which are rows of
`path`, `start` and `end` describing byte ranges aligned to frame boundaries.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import partial
from io import BufferedReader
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from topictables.llm.documents import sanitize_text
from topictables.llm.skew import get_shuffle_partitions
from topictables.llm.warc_format import (
    BLANK_LINE,
    ArchiveError,
    format_record,
    format_digest,
    parse_record,
    read_frames,
    start_archive,
    get_declared_sha1,
)
from topictables.llm.words import iter_chunk_slices
from topictables.plans.joins import join_lookup
from topictables.plans.workspace import checkpoint_dataframe
from topictables.sources.files import HadoopFileSystem

_SEGMENT_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "stated_sha1": pa.string(),
        "error": pa.string(),
    }
)

# The profile that the WARC standard defines for a revisit of an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_DICTIONARY_BYTES = 2**15
_DICTIONARY_SAMPLES = 256
_SEGMENT_BYTES = 2**22


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` into a new folder, and return the segments.

    Payloads of at least `revisit_bytes` are deduplicated: the largest `page_id` becomes the response and
    the others become revisit records. All records are timestamped with `date`. Each task commits its file
    by renaming it to a fixed name that a retry overwrites, so executor loss cannot duplicate records.

    Null html becomes an empty payload, a null URL becomes `about:blank`, and pages are never truncated.
    A null id sorts lowest and is omitted from the headers. Rows tied for the largest id are all written
    as responses. Empty input writes nothing, and extra columns are ignored.
    """
    hadoop_fs = HadoopFileSystem(pages.sparkSession, folder)
    if hadoop_fs.exists(folder):
        raise FileExistsError(folder)
    payload = sanitize_text("html").cast("binary")
    payloads_df = pages.select(
        col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content_id"),
    )
    originals_df = (
        payloads_df.where(length("payload") >= revisit_bytes)
        .groupBy("content_id")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    refers_to = when(~col("page_id").eqNullSafe(col("original_id")), col("original_id"))
    records_df = join_lookup(payloads_df, originals_df, ["content_id"], "left").select(
        "page_id",
        "url",
        "payload",
        unhex(F.sha1("payload")).alias("sha1"),
        refers_to.alias("refers_to"),
    )
    write_partition = partial(
        _write_archive, folder=hadoop_fs.qualified(folder), date=date
    )
    return checkpoint_dataframe(
        records_df.mapInArrow(write_partition, from_arrow_schema(_SEGMENT_SCHEMA))
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `.warc.zst` files in a folder as one segment each, for archives without an index."""
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    return files_df.select(
        "path", lit(0).cast("long").alias("start"), col("length").alias("end")
    )


def read_archives(segments: DataFrame, max_record_bytes: int = 2**28) -> DataFrame:
    """Return one row per record: `path`, `offset`, `length`, `headers`, `http_headers`, `payload` and `error`.

    `stated_sha1` is the hex-encoded payload digest declared in the headers, including for revisit records.
    The dictionary is read from the file's leading skippable frame. Each frame must contain one record with
    a version line, the required headers, the declared length and matching digests; otherwise its row
    has an `error` instead of content. A frame that is corrupt or decompresses to more than
    `max_record_bytes` ends its segment with an error row, since the next frame cannot be located reliably.
    """
    partitioned_df = segments.select(*_SEGMENT_SCHEMA.names).repartition(
        get_shuffle_partitions(segments.sparkSession), "path", "start"
    )
    return partitioned_df.mapInArrow(
        partial(_read_segments, max_record_bytes=max_record_bytes),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _write_archive(
    batches: Iterable[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in iter_chunk_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    records = (_format_page_record(date=date, **page) for page in pages)
    samples = list(islice(records, _DICTIONARY_SAMPLES))
    if not samples:
        return
    filesystem, directory = _resolve_filesystem(folder)
    filesystem.create_dir(directory)
    name = f"part-{TaskContext.get().partitionId():06d}.warc.zst"
    temp_path = f"{directory}/.{uuid.uuid4().hex}"
    bounds = [0]
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as sink:
        compressor = start_archive(
            sink, [record[:_DICTIONARY_BYTES] for record in samples], _DICTIONARY_BYTES
        )
        for record in chain(samples, records):
            if sink.tell() - bounds[-1] >= _SEGMENT_BYTES:
                bounds.append(sink.tell())
            sink.write(compressor.compress(record))
        bounds.append(sink.tell())
    filesystem.move(temp_path, f"{directory}/{name}")
    yield pa.record_batch(
        [[f"{folder}/{name}"] * (len(bounds) - 1), bounds[:-1], bounds[1:]],
        schema=_SEGMENT_SCHEMA,
    )


def _format_page_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    sha1: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    def build_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{sha1.hex()}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=") or "about:blank",
        "WARC-Payload-Digest": format_digest(sha1),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    if refers_to is None:
        return format_record(headers, http_header + BLANK_LINE + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": build_record_id(refers_to),
    }
    return format_record(
        headers | revisit_headers | {"Refers-To-Page-ID": refers_to},
        http_header + BLANK_LINE,
    )


def _read_segments(
    batches: Iterable[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for segment in (segment for batch in batches for segment in batch.to_pylist()):
        for row, size in _read_segment_rows(
            max_record_bytes=max_record_bytes, **segment
        ):
            rows.append(row)
            n_bytes += size
            if n_bytes >= _SEGMENT_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_segment_rows(
    path: str, start: int, end: int, max_record_bytes: int
) -> Iterator[tuple[dict, int]]:
    """Yield each row of a segment with its decompressed size in bytes."""
    filesystem, file_path = _resolve_filesystem(path)
    next_offset = start
    with closing(filesystem.open_input_file(file_path)) as source:
        try:
            for frame in read_frames(
                BufferedReader(source, 2**20), start, end, max_record_bytes
            ):
                next_offset = frame.offset + frame.length
                location = {
                    "path": path,
                    "offset": frame.offset,
                    "length": frame.length,
                }
                yield location | _parse_record_fields(frame.content), len(frame.content)
        except ArchiveError as error:
            yield {
                "path": path,
                "offset": next_offset,
                "length": end - next_offset,
                "error": str(error),
            }, 0


def _parse_record_fields(content: bytes) -> dict:
    try:
        headers, http_headers, payload = parse_record(content)
    except ArchiveError as error:
        return {"error": str(error)}
    return {
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
        "stated_sha1": get_declared_sha1(headers),
    }


def _resolve_filesystem(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(hadoop_path, safe="/:@").replace("s3a://", "s3://", 1)
    )
