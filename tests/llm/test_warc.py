import struct

import pytest
import zstandard
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
    fetch_sql_rows,
)
from topictables.llm import jobs, sql, warc
from topictables.llm.warc import list_archives, read_archives, write_archives
from topictables.llm.warc_format import format_record

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}


def create_pages_df(spark, rows):
    url = when(col("page_id") % 2 == 0, "http://example.com/é a\r\nWARC-Type: forged")
    return create_documents_df(spark, rows, "page_id", "html").withColumn("url", url)


def test_payloads_round_trip_by_segment_and_by_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_SEGMENT_BYTES", 5000)
    rows = [
        (page_id, f"<p>{generate_text(page_id, 90)}</p>\r\n\r\nWARC/1.1\r\n\r\n")
        for page_id in range(300)
    ] + make_edge_case_rows()
    segments_df = write_archives(
        create_pages_df(spark, rows), f"{tmp_path}/my archives"
    )
    files = list(tmp_path.glob("my archives/*.warc.zst"))
    assert segments_df.count() > len(files) > 0
    assert {file.read_bytes()[:4] for file in files} == {struct.pack("<I", 0x184D2A5D)}
    for splits_df in (segments_df, list_archives(spark, str(tmp_path))):
        records_df = read_archives(splits_df).selectExpr(
            "bigint(headers['page-id'])", "string(payload)", "error"
        )
        assert_same_rows(
            records_df, [(page_id, html or "", None) for page_id, html in rows]
        )


def test_large_duplicate_payloads_become_revisit_records_of_max_id(spark, tmp_path):
    large_payload = "é" * 500
    small_payload = "x" * 999
    rows = [
        (1, large_payload),
        (8, large_payload),
        (8, large_payload),
        (None, large_payload),
        (2, small_payload),
        (3, small_payload),
        (4, None),
        (5, ""),
    ]
    create_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = jobs.warc_round_trip(spark, str(tmp_path))
    assert_same_rows(
        result_df, fetch_sql_rows(str(tmp_path), "pages", sql.ARCHIVED_PAGES_SQL)
    )
    assert_same_rows(
        result_df.filter("record_type = 'revisit'").select("page_id", "refers_to"),
        [(1, 8), (None, 8)],
    )


def test_reports_invalid_records_and_reads_valid_ones(spark, tmp_path):
    # These records and files are corrupted on purpose.
    valid_record = format_record(HEADERS, b"hello")
    compress = zstandard.compress
    records_by_error = {
        "no WARC version line": valid_record[1:],
        "no warc-date header": format_record(HEADERS | {"WARC-Date": None}, b"hello"),
        "warc-block-digest does not match": valid_record.replace(b"hello", b"jello"),
        "the block does not end where content-length says": valid_record + valid_record,
    }
    skippable_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    (tmp_path / "mixed.warc.zst").write_bytes(
        b"".join(map(compress, records_by_error.values()))
        + skippable_frame
        + compress(valid_record)
    )
    (tmp_path / "cut.warc.zst").write_bytes(
        compress(valid_record) + compress(valid_record)[:-5]
    )
    (tmp_path / "bomb.warc.zst").write_bytes(
        compress(format_record(HEADERS, bytes(10**6)))
    )
    (tmp_path / "noise.warc.zst").write_bytes(b"not an archive")
    records = read_archives(
        list_archives(spark, str(tmp_path)), max_record_bytes=10**5
    ).collect()
    assert [row.payload for row in records if not row.error] == [b"hello", b"hello"]
    frame_errors = [
        f"the file ends inside the frame at {len(compress(valid_record))}",
        "the frame at 0 holds more than 100000 bytes",
    ]
    assert {row.error.split(":")[0] for row in records if row.error} == {
        *records_by_error,
        *frame_errors,
        "unreadable frame at 0",
    }


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, [(1, "x")]), str(tmp_path))


def test_job_matches_equivalent_sql(spark, sample_dir):
    assert_same_rows(
        jobs.warc_round_trip(spark, sample_dir),
        fetch_sql_rows(sample_dir, "pages", sql.ARCHIVED_PAGES_SQL),
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        read_archives(
            write_archives(create_pages_df(spark, []), f"{tmp_path}/none")
        ).collect()
        == []
    )
