from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
    fetch_sql_rows,
)
from topictables.llm import jobs, sql
from topictables.llm.lines import drop_repeated_lines, build_keep_bitmaps


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(
                float("-inf") if doc_id is None else doc_id
            )

    def should_keep(doc_id: int | None, line_key: str) -> bool:
        return (
            len(line_key) < 40
            or len(doc_ids_by_line[line_key]) < 5
            or doc_id == max(doc_ids_by_line[line_key])
        )

    return [
        (
            row_id,
            text
            and "\n".join(
                line
                for line in text.split("\n")
                if should_keep(row_id, normalize_line(line))
            ),
        )
        for row_id, text in rows
    ]


@pytest.mark.parametrize("settings", ["spark", "as_if_huge"])
def test_deduplicated_text_matches_reference(spark, request, settings):
    request.getfixturevalue(settings)
    hot_line = generate_text("hot", 12)
    five_doc_line = "é" * 39 + "X"
    four_doc_line = "y" * 40
    short_line = "😀" * 39
    rows = [
        (
            i,
            f"{generate_text(i, 12)}\n {hot_line}\r\n{short_line}\n\n{generate_text(-i, 12)}\n",
        )
        for i in range(40)
    ]
    rows += [
        (
            50 + i,
            f"{five_doc_line.replace('X', 'Xx'[i % 2])}\n{five_doc_line}\n{five_doc_line.upper()}!{i}",
        )
        for i in range(5)
    ]
    rows += [(60 + i, f"{four_doc_line}\n{four_doc_line}") for i in range(4)]
    rows += [
        (None, hot_line),
        (7, hot_line),
        (7, hot_line),
        (-1, "\n".join(hot_line if i % 7 == 0 else str(i) for i in range(300))),
    ]
    docs = create_documents_df(spark, rows + make_edge_case_rows()).withColumn(
        "n_chars", length("text").cast("long")
    )
    result_df = drop_repeated_lines(docs)
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(
        result_df.select("doc_id", "text"),
        reference_line_dedup(rows + make_edge_case_rows()),
    )
    assert result_df.filter("NOT n_chars <=> length(text)").isEmpty()


def test_bitmaps_store_only_words_with_cleared_bits(spark):
    line = generate_text("line", 12)
    rows = [(1, "\n" * 130 + line), *((doc_id, line) for doc_id in range(2, 6))]
    bitmaps = {
        row.doc_key: row.keep
        for row in build_keep_bitmaps(create_documents_df(spark, rows)).collect()
    }
    assert bitmaps == {1: {2: ~0b100}, 2: {0: ~1}, 3: {0: ~1}, 4: {0: ~1}}


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.line_dedup(spark, sample_dir),
        fetch_sql_rows(sample_dir, "documents", sql.LINE_DEDUP_SQL),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).collect() == []
