from itertools import combinations
from random import Random

import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
    generate_words,
)
from topictables.llm.decontamination import (
    DEFAULT_RULE,
    drop_contaminated,
    find_overlaps,
)


def test_masks_cover_all_allowed_substitution_patterns():
    rule = DEFAULT_RULE
    shifted_masks = [
        int(mask, 2) << shift
        for mask in rule.masks
        for shift in range(rule.window - len(mask) + 1)
    ]
    for substituted_positions in combinations(
        range(rule.window), rule.window - rule.min_equal
    ):
        assert any(
            not mask & sum(1 << pos for pos in substituted_positions)
            for mask in shifted_masks
        )
    assert min(map(len, rule.masks)) <= rule.min_item_words


def reference_has_overlap(text: list[str], item: list[str]) -> bool:
    min_matches = min(12, len(item))
    for shift in range(-len(item), len(text)):
        matches = [
            pos
            for pos, word in enumerate(item)
            if 0 <= pos + shift < len(text) and text[pos + shift] == word
        ]
        if any(
            last - first < 16
            for first, last in zip(matches, matches[min_matches - 1 :], strict=False)
        ):
            return True
    return False


@pytest.mark.parametrize("settings", ["spark", "as_if_huge"])
def test_overlaps_match_brute_force_reference(spark, request, settings):
    request.getfixturevalue(settings)
    rng = Random(2)
    items = [
        generate_words(("item", size), size) for size in (7, 8, 12, 16, 25, 40, 60)
    ]
    texts = []
    for i in range(200):
        item, substitution_rate = rng.choice(items), rng.choice([0, 0.15, 0.3, 0.5])
        leaked_words = [
            "x" if rng.random() < substitution_rate else word
            for word in item[rng.choice([0, 0, 1, 9]) :]
        ]
        texts.append(
            [
                *generate_words(i, rng.choice([0, 20])),
                *leaked_words,
                *generate_words(-i, rng.choice([0, 20])),
            ]
        )
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if reference_has_overlap(text, item)
    ]
    assert 40 < len(expected) < 160
    benchmark = create_documents_df(spark, enumerate(map(" ".join, items)), "item_id")
    overlaps_df = find_overlaps(
        create_documents_df(spark, enumerate(map(" ".join, texts))), benchmark
    )
    assert_same_rows(overlaps_df.select("doc_id", "item_id"), expected)


def test_short_items_require_full_match(spark):
    items = {size: [f"w{size}n{pos}" for pos in range(size)] for size in range(1, 9)}
    benchmark = create_documents_df(
        spark,
        [(0, "?!"), *((size, " ".join(item)) for size, item in items.items())],
        "item_id",
    )
    contaminated_rows = [
        (size, f"{generate_text(size, 20)} {', '.join(item).upper()}")
        for size, item in items.items()
    ]
    clean_rows = [
        (-size, " ".join([*item[:-1], "other"])) for size, item in items.items()
    ]
    docs = create_documents_df(spark, contaminated_rows + clean_rows)
    assert_same_rows(
        find_overlaps(docs, benchmark),
        [(size, size, 20, 20 + size, size, 0) for size in items],
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark).select("doc_id", "text"), clean_rows
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = generate_words("item", 20)
    leaked_text = "Intro: " + ", ".join([*item[:9], "other", *item[10:]]).replace(
        "é", "É"
    )
    benchmark = create_documents_df(
        spark,
        [
            (1, " ".join(item)),
            (1, " ".join(item)),
            (2, None),
            (None, generate_text(0, 9)),
        ],
        "item_id",
    )
    docs = create_documents_df(
        spark,
        [
            (5, leaked_text),
            (5, leaked_text),
            (None, generate_text(0, 9)),
            *make_edge_case_rows(),
        ],
    )
    assert_same_rows(
        find_overlaps(docs, benchmark), [(5, 1, 1, 21, 19, 1), (None, None, 0, 9, 9, 0)]
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text"), make_edge_case_rows())


def test_empty_documents_or_benchmark_returns_no_rows(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        find_overlaps(
            create_documents_df(spark, []), create_documents_df(spark, rows, "item_id")
        ).collect()
        == []
    )
    assert (
        find_overlaps(
            create_documents_df(spark, rows), create_documents_df(spark, [], "item_id")
        ).collect()
        == []
    )
