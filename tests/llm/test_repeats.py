"""Test exact substring deduplication against a brute-force sliding-window reference."""

import random
import re
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stallwise.llm import jobs
from stallwise.llm.kernels.run_index import RunLengthIndex
from stallwise.llm.kernels.texts import flatten
from stallwise.llm.repeats import find_repeats, remove_repeats
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    table,
)

TEXTS = st.lists(
    st.lists(st.sampled_from([b"\0", b"\xff", b"ab", b"a" * 9])).map(b"".join),
    min_size=1,
    max_size=8,
)


def brute_force_repeats(texts, length):
    seen = set()
    for text in texts:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        yield [match.span() for match in re.finditer(b"x+", mask)], bytes(
            b for b, x in zip(data, mask) if not x
        )


@given(TEXTS)
def test_matching_statistics_return_longest_match_among_smaller_suffixes(texts):
    suffixes = [
        (text[start:], text_id)
        for text_id, text in enumerate(texts)
        for start in range(len(text) + 1)
    ]
    stats = [
        row
        for batch in RunLengthIndex(flatten(pa.array(texts))).matching_statistics()
        for row in zip(*batch)
    ]
    assert sorted(position for position, _, _ in stats) == [
        i for i, suffix in enumerate(suffixes) if suffix[0]
    ]
    for position, match_position, length in stats:
        current = suffixes[position]
        assert length == max(
            len(commonprefix([current[0], other[0]]))
            for other in suffixes
            if other < current
        )
        assert current[0][:length] == suffixes[match_position][0][:length]


def test_duplicate_texts_do_not_increase_index_run_count():
    single_index, repeated_index = (
        RunLengthIndex(flatten(pa.array([generate_text(0, 200)] * copies)))
        for copies in (1, 50)
    )
    assert repeated_index.runs == single_index.runs


@pytest.mark.parametrize(("length", "max_group"), [(100, 4096), (13, 2)])
def test_spans_match_brute_force(spark, length, max_group):
    rng = random.Random(0)
    shared = generate_text(0, 60, "fr")
    excerpts = [shared[rng.randrange(150) : -rng.randrange(1, 150)] for _ in range(60)]
    texts = [
        generate_text(seed, 20) + excerpt + generate_text(-seed, 9)
        for seed, excerpt in enumerate(excerpts)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[3],
        "ab" * 400,
        shared[:50],
        shared[50:99],
        generate_text(99, 30_000),
        "z" * 70_000,
    ]
    texts += [
        "".join(rng.choices("01", k=600)),
        "q" * (length - 1),
        "q" * length,
        "q" * length,
    ]
    rows = collect_sorted(
        find_repeats(documents(spark, texts), length, max_group=max_group)
    )
    assert [list(map(tuple, row.spans)) for row in rows] == [
        spans for spans, _ in brute_force_repeats(texts, length)
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(0, 50)
    rows = collect_sorted(
        remove_repeats(
            table(spark, [(None, text + "!"), (7, text), (7, text), (9, None)])
        )
    )
    assert [row.kept for row in rows] == [text.encode(), text.encode(), b"", b"!"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    docs = sorted(
        jobs.read_corpus_table(spark, small_dir).select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (spans, deduped) in zip(
            docs, brute_force_repeats([doc.text for doc in docs], 100)
        )
    ]
    assert_same_rows(jobs.repeated_passages(spark, small_dir).collect(), expected)
