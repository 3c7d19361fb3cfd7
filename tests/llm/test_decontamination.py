"""Tests for benchmark overlap detection, checked against a brute-force n-gram search."""

import os
import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stallwise.llm import decontamination, jobs
from stallwise.llm.decontamination import OverlapConfig, decontaminate, find_overlap
from stallwise.llm.kernels.suffix_automaton import ItemAutomaton
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    find_shuffles,
    table,
)

ITEM_SCHEMA = "item_id long, text string"
WORDS = st.lists(st.integers(0, 2), max_size=25)


def brute_force_overlap(texts, items, window):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    item_ids_by_ngram = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for words in map(tokenize, texts):
        matched_positions, item_ids = set(), set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        yield len(words), len(matched_positions), sorted(
            map(str, item_ids - {None})
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


@given(st.lists(WORDS, max_size=6), WORDS, st.integers(1, 5))
def test_automaton_finds_all_matching_windows_and_items(items, words, window):
    automaton = ItemAutomaton(items, window)
    matches = {
        (start, end, item)
        for start, end, key, _ in automaton.windows(words)
        for item in automaton.owners[key]
    }
    assert matches == {
        (start, start + size, item_index)
        for item_index, item in enumerate(items)
        if (size := min(window, len(item)))
        for offset in range(len(item) - size + 1)
        for start in range(len(words))
        if words[start : start + size] == item[offset : offset + size]
    }


@pytest.mark.parametrize("pass_bytes", [2**21, 150])
def test_overlap_matches_brute_force_in_single_and_multiple_passes(spark, pass_bytes):
    rng = random.Random(0)

    def make_text(count):
        return "".join(
            rng.choice(["a", "A", "b", "7", "é", "É", "cd"]) + rng.choice(" ,\n_")
            for _ in range(count)
        )

    items = [(item_id, make_text(rng.randint(3, 14))) for item_id in range(14)]
    items += [
        (20, None),
        (21, "..."),
        (None, make_text(3)),
        items[2],
        (100, items[2][1]),
    ]
    texts = [
        *(make_text(rng.randrange(80)) for _ in range(80)),
        *EDGE_CASE_TEXTS,
        make_text(30_000),
        items[2][1],
        items[2][1],
    ]
    overlap_df = find_overlap(
        documents(spark, texts),
        table(spark, items, ITEM_SCHEMA),
        OverlapConfig(window=5, pass_bytes=pass_bytes),
    )
    rows = [
        (row.n_words, row.n_hit, row["items"], row.contaminated)
        for row in collect_sorted(overlap_df)
    ]
    assert rows == list(brute_force_overlap(texts, items, 5))


def test_drops_contaminated_documents_and_removes_matches_below_threshold(spark):
    item = " ".join(f"q{index}" for index in range(14))
    filler = generate_text(0, 266).title()
    docs = table(
        spark,
        [
            (0, f"{filler} {item}"),
            (1, f"{filler} «{item}"),
            (2, None),
            (None, generate_text(1, 9)),
        ],
    )
    docs = docs.unionByName(table(spark, [(3, f"é {item.upper()}. {filler}")]))
    items = table(spark, [(1, item)], ITEM_SCHEMA)
    assert [row.longest_match for row in collect_sorted(find_overlap(docs, items))] == [
        14,
        13,
        0,
        14,
        0,
    ]
    clean_df = decontaminate(docs, items)
    assert [row.text for row in collect_sorted(clean_df)] == [
        f"{filler} «q0 ",
        None,
        f"é . {filler}",
        generate_text(1, 9),
    ]
    assert clean_df.columns == docs.columns and find_shuffles(clean_df) == []


def test_automata_are_built_on_executors_and_shared_as_files(
    own_session, tmp_path, monkeypatch
):
    driver_pid = os.getpid()
    shared_dir = tmp_path / "shared é 100%"

    def build_on_executor_only(sequences, window):
        if os.getpid() == driver_pid:
            raise RuntimeError("an automaton was built outside the tasks")
        return ItemAutomaton(sequences, window)

    monkeypatch.setattr(decontamination, "ItemAutomaton", build_on_executor_only)
    monkeypatch.setattr(
        "stallwise.sources.scratch.shared_folder", lambda spark: str(shared_dir)
    )
    texts = [generate_text(seed, 15) for seed in range(6)]
    items = table(own_session, enumerate(texts), ITEM_SCHEMA)
    rows = collect_sorted(
        find_overlap(
            documents(own_session, texts), items, OverlapConfig(pass_bytes=200)
        )
    )
    assert [row["items"] for row in rows] == [[str(item_id)] for item_id in range(6)]
    matcher_files = [
        file
        for file in shared_dir.rglob("*.parquet")
        if pq.read_schema(file).names == ["matcher"]
    ]
    assert len(matcher_files) > 1


def test_empty_tables(spark):
    assert (
        find_overlap(
            documents(spark, []), table(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert_rows(
        find_overlap(documents(spark, ["a b"]), table(spark, [], ITEM_SCHEMA)),
        "n_words, n_hit",
        [(2, 0)],
    )


def test_benchmark_overlap_job_matches_brute_force(spark, sample_dir):
    docs, items = (
        jobs.read_corpus_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc.doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc, (n_words, n_hit, item_ids, contaminated) in zip(
            docs, brute_force_overlap([doc.text for doc in docs], items, 13)
        )
    ]
    columns = "doc_id, n_words, n_hit, n_items, items_sha256, contaminated"
    assert_rows(jobs.benchmark_overlap(spark, sample_dir), columns, expected)
