import re
from itertools import product

import pytest

from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
)
from topictables.llm import jobs
from topictables.llm.license_templates import TEMPLATES
from topictables.llm.licenses import PHRASES, scan_licenses
from topictables.llm.token_automaton import TokenAutomaton


def test_automaton_matches_equivalent_regex():
    optional = "<<beginOptional>>b <<beginOptional>>c<<endOptional>> b<<endOptional>>"
    automaton = TokenAutomaton(
        f'A, {optional} <<var;name="x";match="c|a a">> b <<var;name="y";match=".+">> c.'
    )
    for length in range(9):
        for tokens in product("abc", repeat=length):
            assert any(automaton.matches(list(tokens))) == bool(
                re.search("a(bc?b)?(c|aa)b.+c", "".join(tokens))
            )


@pytest.mark.parametrize(
    "template",
    ["<<beginOptional>>a<<endOptional>>", "a <<beginOptional>>", "a <<endOptional>>"],
)
def test_rejects_invalid_template_markup(template):
    with pytest.raises(ValueError):
        TokenAutomaton(template)


def test_templates_match_full_text_and_reject_changed_required_word(spark):
    def render_template(template: str) -> str:
        substituted = re.sub(
            r'<<var;[^>]*match="([^"|]*)[^>]*>>',
            lambda match: match[1].replace(".+", "Jo Doe Ltd"),
            template,
        )
        return re.sub(r"<<\w+>>", " ", substituted)

    license_texts = [
        (label, render_template(template))
        for label, templates in TEMPLATES.items()
        for template in templates
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 9)} {text.upper()} {generate_text(-doc_id, 9)}",
        )
        for doc_id, (_, text) in enumerate(license_texts)
    ]
    rows.append(
        (
            -1,
            render_template(TEMPLATES["mit"][1]).replace(
                "without restriction", "with restriction"
            ),
        )
    )
    labels_by_doc = {
        row.doc_id: {match.label for match in row.matches}
        for row in scan_licenses(create_documents_df(spark, rows)).collect()
    }
    assert labels_by_doc == {-1: set()} | {
        doc_id: {label} for doc_id, (label, _) in enumerate(license_texts)
    }


@pytest.mark.parametrize("size", [0, 1, 20, 21, 5000])
@pytest.mark.parametrize("region", [".+", ".*"])
def test_wildcard_variable_has_no_max_length(region, size):
    automaton = TokenAutomaton(
        f'provided by <<var;name="holder";match="{region}">> as is'
    )
    matches = list(
        automaton.matches(["provided", "by", *["someone"] * size, "as", "is"])
    )
    assert matches == ([(0, size + 4, 1.0)] if size or region == ".*" else [])


def test_score_is_fraction_of_template_tokens_matched(spark):
    templates = {"own": ["free <<beginOptional>>for all<<endOptional>> time"]}
    result_df = scan_licenses(
        create_documents_df(
            spark, [(1, "so free time"), (2, "free time, Free for all time")]
        ),
        templates,
        {},
    )
    assert_same_rows(
        result_df.selectExpr("doc_id", "inline(matches)"),
        [(1, "own", 1, 3, 0.5), (2, "own", 2, 6, 1.0)],
    )


def test_phrase_scan_matches_reference_on_edge_cases(spark, tmp_path):
    def reference_phrase_stats(text: str | None) -> tuple:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        candidates = product(range(len(words)), PHRASES.items())
        matches = [
            (pos, label)
            for pos, (phrase, label) in candidates
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    rows = [
        (1, "CC-BY-NC cc_by\nnc, Under the MIT license"),
        (2, "apache license version 20 écc by nc"),
        *make_edge_case_rows(),
    ]
    rows.append(
        (3, "é Licensed under the Apache License, Version 2.0. All rights reserved.")
    )
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = jobs.license_scan(spark, str(tmp_path))
    assert_same_rows(
        result_df.drop("labels", "score"),
        [(doc_id, *reference_phrase_stats(text)) for doc_id, text in rows],
    )
    assert_same_rows(
        result_df.filter("score > 0").select("doc_id", "labels"),
        [(3, "all-rights-reserved,apache-2")],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
