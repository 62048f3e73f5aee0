from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    ascii_lower,
    split_on_whitespace,
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
    generate_words,
)
from topictables.llm import jobs
from topictables.llm.components import find_connected_components
from topictables.llm.divide_skip import InvertedIndex
from topictables.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from topictables.llm.shingles import SimilarityConfig, compute_signatures


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def reference_duplicate_groups(
    rows: list[tuple], width: int, percent: int
) -> list[tuple]:
    tokenized_docs = [split_on_whitespace(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            " ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized_docs
    ]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if right not in groups[left] and meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right], percent
        ):
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    member_ids = [
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups
    ]
    return [
        (row[0], len(shingle_sets[i]), min(member_ids[i], default=None), len(groups[i]))
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_index_search_matches_brute_force_reference(percent):
    rng = Random(percent)
    bases = [rng.sample(range(400), size) for size in (1, 3, 10, 40, 200)]
    sets = [
        {value if rng.random() > noise else rng.randrange(400) for value in base}
        for base in bases
        for noise in (0, 0.02, 0.05, 0.1, 0.3) * 5
    ]
    index = InvertedIndex([np.array(sorted(values)) for values in sets])
    for query, values in enumerate(sets):
        candidates = index.within_reach(
            query, np.delete(np.arange(len(sets)), query), percent
        )
        matches = (
            index.search(query, candidates, percent).tolist() if len(candidates) else []
        )
        assert matches == [
            i
            for i, other in enumerate(sets)
            if i != query and meets_jaccard_threshold(values, other, percent)
        ]


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_sets_at_threshold_share_enough_signature_tokens(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 300), 1030, 5000]:
        values = rng.integers(2**64, size=union_size, dtype=np.uint64)
        n_differing = union_size * (100 - percent) // 100
        n_right_only = rng.choice([0, n_differing // 2])
        subsets = (
            values[n_right_only:],
            values[: union_size - n_differing + n_right_only],
        )
        left, right = (
            list(compute_signatures(np.sort(subset), percent)) for subset in subsets
        )
        assert any(
            len(np.intersect1d(left_tokens, right_tokens)) > slack
            for slack, left_tokens in left
            for _, right_tokens in right
        )


def test_connected_components_on_path_and_star_graphs(spark):
    path = Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((300, leaf) for leaf in range(200, 230)),
        (7, 7),
        (500, 500),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in [300, *range(201, 230)]),
    ]
    assert_same_rows(
        find_connected_components(spark.createDataFrame(edges, "node long, root long")),
        expected,
    )


@pytest.mark.parametrize(
    ("settings", "width", "percent", "tile_docs"),
    [("spark", 3, 90, 6), ("as_if_huge", 5, 80, 512)],
)
def test_groups_match_all_pairs_reference(
    spark, request, settings, width, percent, tile_docs
):
    request.getfixturevalue(settings)
    texts = [
        apply_random_edits(generate_words("family", 150), i, i % 5) for i in range(120)
    ]
    texts += [
        [*generate_words("template", 80), *generate_words(i, i % 25)] for i in range(40)
    ]
    texts += [[f"w{pos}" for pos in range(size)] for size in (1, 2, 3, 11, 12, 14)] + [
        ["W0", "W1"]
    ]
    texts.append(generate_words("drift", 120))
    for step in range(10):
        texts.append(apply_random_edits(texts[-1], step, 1))
    Random(3).shuffle(texts)
    rows = [
        *enumerate(map(" ".join, texts)),
        (None, " ".join(texts[0])),
        *make_edge_case_rows(),
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(width, percent), tile_docs
    )
    assert_same_rows(groups_df, reference_duplicate_groups(rows, width, percent))


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text("text", 100)
    expected = [
        (2, text + " more"),
        (7, generate_text(7, 30)),
        (8, None),
        (9, ""),
        (None, generate_text(0, 30)),
    ]
    docs = create_documents_df(
        spark,
        [*expected, (3, text), (3, text), (None, text), (7, generate_text(7, 30))],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_job_matches_all_pairs_reference(spark, sample_dir):
    rows = jobs.read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    assert_same_rows(
        jobs.jaccard_components(spark, sample_dir),
        reference_duplicate_groups(rows, 3, 90),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
