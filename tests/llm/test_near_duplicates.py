"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations, pairwise

import pytest

from stallwise.llm import jobs, near_duplicates
from stallwise.llm.components import connected_components
from stallwise.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from stallwise.operators.frames import literal_frame
from tests.compare import assert_matches_definition, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    table,
    words,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_near_duplicates(texts, shingle_size):
    tokenized = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP))
        for text in texts
    ]
    shingles = [
        {
            tuple(doc[i : i + shingle_size])
            for i in range(max(len(doc) - shingle_size + 1, bool(doc)))
        }
        for doc in tokenized
    ]
    pairs = combinations(enumerate(shingles), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    labels = reference_connected_components(range(len(shingles)), edges)
    return [
        (len(shingles[node]), label, node == label) for node, label in labels.items()
    ]


def results(df):
    return [(row.n_shingles, row.component_id, row.kept) for row in collect_sorted(df)]


@pytest.fixture
def work(monkeypatch):
    """Record the number of tiled rows in each comparison round, using a block size of eight texts."""

    def spy_tiles(*args, original_tiles=near_duplicates._tiles, **kwargs):
        tiles_df = original_tiles(*args, **kwargs)
        row_counts.append(tiles_df.count())
        return tiles_df

    row_counts = []
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    return row_counts


def test_connected_components_handles_path_star_and_degenerate_edges(spark):
    path = random.Random(0).sample(range(24), 24)
    edges = [
        *pairwise(path),
        *((2000, leaf) for leaf in range(100, 700)),
        (50, 51),
        (51, 50),
        (60, 60),
    ]
    components_df = connected_components(
        literal_frame(spark, [*edges, (None, 1)], "a long, b long")
    )
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        components_df.collect(),
        [(node, label) for node, label in labels.items() if node != label],
    )


def test_clusters_near_threshold_match_brute_force_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(near_duplicates, "CHEAP_COPIES", 0)
    rng = random.Random(0)
    base = words(0, 120)
    unique_words = [f"w{i}" for i in range(200)]
    texts = [
        " ".join(word if rng.random() > 0.025 else f"x{rng.random()}" for word in base)
        for _ in range(150)
    ]
    texts += [
        " ".join(unique_words[start : start + 93]) for start in (40, 0, 20, 10, 30, 51)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\twords\n",
        "two words more",
        "É",
        "é",
        generate_text(1, 40_000),
    ]
    texts += [texts[-1] + " end"]
    assert results(
        find_near_duplicates(documents(spark, texts), SimilarityConfig(words=4))
    ) == brute_force_near_duplicates(texts, 4)


@pytest.mark.parametrize("copies", [2, 800])
def test_clusters_near_duplicates_with_dissimilar_bucket_representatives_at_linear_cost(
    spark, work, copies
):
    base = [f"w{i}" for i in range(100)]
    word_lists = [
        base[:70],
        base[30:],
        base[:35] + base[65:],
        *([*base, f"own{i}"] for i in range(copies)),
    ]
    result_df = find_near_duplicates(
        documents(spark, map(" ".join, word_lists)),
        SimilarityConfig(words=1, bands=8, rows=1),
    )
    assert [row.component_id for row in collect_sorted(result_df)] == [
        0,
        1,
        2,
        *[3] * copies,
    ]
    assert sum(work) < 5 * 8 * len(word_lists)


def test_templated_texts_match_brute_force_at_linear_cost(spark, work):
    def make_page(page_id, num_unique):
        return " ".join(
            [
                *(f"w{i}" for i in range(80)),
                *(f"own{page_id}-{i}" for i in range(num_unique)),
            ]
        )

    # Two pages are near-duplicates if their non-template words total at most 20 or are nearly identical.
    texts = [make_page(page_id, 13 + page_id % 12) for page_id in range(600)]
    texts += [
        make_page(600, 10),
        make_page(601, 10),
        make_page(602, 12),
        make_page(603, 8),
        make_page(11, 23),
        texts[5],
        texts[7] + " more",
    ]
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(words=1, bands=8, rows=1)
    )
    expected = brute_force_near_duplicates(texts, 1)
    assert results(result_df) == expected and [
        label for _, label, _ in expected[600:]
    ] == [*[600] * 4, 11, 5, 7]
    assert sum(work) < 5 * 8 * len(texts)


def test_duplicate_rows_are_kept_or_dropped_together_and_null_ids_are_kept(spark):
    text = generate_text(0, 30)
    docs_df = table(spark, [(1, text), (1, text), (2, text), (2, text), (None, text)])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and [
        row.doc_id for row in collect_sorted(deduped_df)
    ] == [1, 1, None]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0, 1.5])
def test_rejects_out_of_range_threshold(threshold):
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=threshold)


def test_job_matches_reference_definition(spark, sample_dir):
    assert_matches_definition(
        jobs.near_duplicate_groups(spark, sample_dir),
        "near_duplicate_groups",
        sample_dir,
    )
