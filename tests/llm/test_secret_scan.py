"""All credentials in this file are fake test data."""

import hashlib
import re
from dataclasses import replace

import pytest

from tests.llm.corpus import create_documents_df, make_edge_case_rows, assert_same_rows
from topictables.llm import jobs
from topictables.llm.secret_rules import FORMAT_RULES, SecretRule
from topictables.llm.secret_scan import BlobLedger

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_secret_report(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span for *_, span in spans)
    return (
        *(serialized_spans.count(kind) for kind in REFERENCE_RULES),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@pytest.mark.parametrize("settings", ["spark", "as_if_huge"])
def test_spans_match_reference(spark, tmp_path, request, settings):
    request.getfixturevalue(settings)
    rows = [
        (1, f"😀é API_KEY' : \"{'ab' * 12}\" {'c' * 23} AKIA{'0' * 24} AKIA{'Z' * 15}"),
        (2, "token:token:abcdefgh secret=short PassWd=sixsix toKen=abcdefgh"),
        (3, "password=abcdef " * 3000),
        *[(doc_id, "f" * 24) for doc_id in (4, 4, 5, None)],
        *make_edge_case_rows(),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        jobs.secret_scan(spark, str(tmp_path)),
        [(doc_id, *reference_secret_report(text)) for doc_id, text in rows],
    )


def test_detects_known_credential_formats(spark, tmp_path):
    filler = "X" * 36
    texts = [
        f"-----BEGIN TEST PRIVATE KEY-----\n{filler}",
        f"ghp_{filler}",
        f"xoxb-{filler}",
        f"sk_live_{filler}",
    ]
    texts += [
        f"AIza{filler}",
        f"eyJ{filler}.eyJ{filler}.{filler}",
        f"Bearer {filler}",
        "db://me:hunter2@example.com",
    ]
    findings_df = BlobLedger(spark, f"{tmp_path}/ledger").scan(
        create_documents_df(spark, enumerate(texts))
    )
    assert_same_rows(
        findings_df.select("doc_id", "spans.kind"),
        [(doc_id, [rule.kind]) for doc_id, rule in enumerate(FORMAT_RULES)],
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger = BlobLedger(spark, f"{tmp_path}/ledger")
    pin_rule = SecretRule("pin", "pin[0-9]")
    tan_rule = SecretRule("tan", "tan")

    def scan(history: list[tuple], *rules: SecretRule) -> tuple[dict, int]:
        versions_df = spark.createDataFrame(
            history, "commit int, file string, text string"
        )
        findings_df = ledger.scan(versions_df, ["commit", "file"], rules)
        spans = {
            (row.commit, row.file): [
                (span.kind, span.start, span.end) for span in row.spans
            ]
            for row in findings_df.collect()
        }
        return spans, sum(len(row.rules) for row in ledger.read().collect())

    history = [(1, "a", "pin12"), (1, "b", "pin12"), (2, "a", "clean")]
    spans = {(1, "a"): [("pin", 0, 4)], (1, "b"): [("pin", 0, 4)], (2, "a"): []}
    assert (
        scan(history, pin_rule, tan_rule)
        == scan(history, pin_rule, tan_rule)
        == (spans, 4)
    )
    history += [(3, "moved", "pin12"), (3, "a", "a tan")]
    assert scan(history, pin_rule, tan_rule) == (
        spans | {(3, "moved"): [("pin", 0, 4)], (3, "a"): [("tan", 2, 5)]},
        6,
    )
    spans, n_pairs = scan(history, replace(pin_rule, pattern="pin[0-9]+"), tan_rule)
    assert (spans[3, "moved"], spans[3, "a"], n_pairs) == (
        [("pin", 0, 5)],
        [("tan", 2, 5)],
        9,
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        BlobLedger(spark, f"{tmp_path}/ledger")
        .scan(create_documents_df(spark, []))
        .collect()
        == []
    )
