"""All PII in this file is synthetic test data."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
)
from topictables.llm import jobs
from topictables.llm.pii import fit_detector
from topictables.llm.pii_candidates import BASE_KINDS, propose
from topictables.llm.pii_examples import generate_synthetic_examples


def reference_base_spans(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        doubled = [
            (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit]
            for digit in extract_digits(value)[-2::-2]
        ]
        return (
            14 <= len(extract_digits(value)) <= 19
            and sum(doubled + extract_digits(value)[::-2]) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(
        generate_synthetic_examples(
            create_documents_df(spark, [(i, generate_text(i, 40)) for i in range(50)])
        )
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+- (1é😀",
                "a@b.c",
                "0255.",
                "256.",
                "1.2.3",
                "4111111111111111",
                "+49 30 12345",
            ]
        )
    )
)
def test_base_spans_match_reference_regexes(parts):
    text = "".join(parts)
    base_spans = [
        (span["kind"], span["start"], span["end"])
        for span in propose(pa.array([text]))[0].as_py()
        if span["is_base"]
    ]
    assert sorted(base_spans) == sorted(reference_base_spans(text))


def test_scans_long_character_runs_in_linear_time():
    start_time = time.process_time()
    candidates = propose(
        pa.array(
            [f"{'a' * 300_000} {'7' * 300_000} x@y.z 1.2.3.4 and {'0' * 5000}1.2.3.4"]
        )
    )[0].as_py()
    assert [span["kind"] for span in candidates if span["is_base"]] == [
        "email",
        "ip",
        "ip",
    ]
    assert time.process_time() - start_time < 10


def test_precision_and_recall_on_held_out_examples(spark, detector):
    examples = generate_synthetic_examples(
        create_documents_df(spark, [(-i, generate_text(-i, 40)) for i in range(1, 60)]),
        1500,
    )
    rows = detector.find(examples.selectExpr("0 AS doc_id", "*")).collect()
    predicted = {
        (i, span.kind, span.start, span.end)
        for i, row in enumerate(rows)
        for span in row.spans
    }
    ground_truth = {(i, *span) for i, row in enumerate(rows) for span in row.doc.spans}
    assert len(predicted & ground_truth) > 0.95 * len(predicted)
    assert len(predicted & ground_truth) > 0.9 * len(ground_truth)


def test_redaction_uses_context_and_preserves_edge_case_rows(spark, detector):
    expected_by_input = {
        "😀 born 1984-03-12, updated 1984-03-12": "😀 born [birth_date], updated 1984-03-12",
        "jo [at] example [dot] com or (212) 555-0100.": "[email] or [phone].",
        "+1 (212) 555-0100 x@10.0.0.1": "[phone] [email]",
        "invoice 555-0100 of 1999": "invoice 555-0100 of 1999",
    }
    docs = create_documents_df(
        spark, [*enumerate(expected_by_input), *make_edge_case_rows()]
    )
    redacted_df = detector.redact(docs)
    assert redacted_df.columns == docs.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [*enumerate(expected_by_input.values()), *make_edge_case_rows()],
    )


def test_job_reports_base_spans_without_flagging_clean_documents(spark, sample_dir):
    for row in (
        jobs.personal_data_scan(spark, sample_dir)
        .join(jobs.read_corpus(spark, sample_dir), "doc_id")
        .collect()
    ):
        base_spans = ",".join(
            ":".join(map(str, span)) for span in reference_base_spans(row.text)
        )
        assert row[1:6] == (
            *map(base_spans.count, BASE_KINDS),
            hashlib.sha256(base_spans.encode()).hexdigest(),
        )
        # Adjacent card numbers are the base rules' only false negatives in this corpus.
        for kind, start, end in (
            span.split(":")
            for span in set(row.spans.split(",")) ^ set(base_spans.split(","))
            if span
        ):
            assert reference_base_spans(row.text[int(start) : int(end)]) == [
                (kind, 0, 16)
            ]


def test_empty_input_trains_detector_and_returns_no_rows(spark):
    assert (
        fit_detector(generate_synthetic_examples(create_documents_df(spark, []), 300))
        .find(create_documents_df(spark, []))
        .collect()
        == []
    )
