"""Test token counts against the Hugging Face tokenizers library."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stallwise.llm import jobs
from stallwise.llm.kernels.pre_tokens import PreTokenizer
from stallwise.llm.kernels.texts import flatten
from stallwise.llm.token_counts import count_tokens
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    find_shuffles,
)

FRAGMENTS = st.sampled_from(
    [*"''  \n\t\x1c\x85  stmdS7²!é́中\0", "re", "ve", "ll", "'s", "'l"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | FRAGMENTS | st.characters(codec="utf-8")).map("".join),
    min_size=3,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def splitter(tokenizer_file):
    return PreTokenizer(
        Path(tokenizer_file).read_text(encoding="utf-8"), cache_entries=10
    )


@settings(max_examples=600)
@given(TEXTS)
def test_pre_token_boundaries_match_reference_tokenizer(library, splitter, texts):
    starts, ends, _ = splitter.split(flatten(pa.array(texts, pa.string())))
    expected = [
        len(pre_token)
        for text in texts
        for pre_token, _ in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert (ends - starts).tolist() == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"table_entries": 5, "cache_entries": 8, "sample_rows": 3}]
)
def test_counts_match_reference_tokenizer_regardless_of_cache_sizes(
    spark, tokenizer_file, library, sizes
):
    special = "<|endoftext|>"
    texts = [
        *EDGE_CASE_TEXTS,
        special,
        f"a  {special}'s {special}{special} <|endof",
        generate_text(0, 100_000, "de"),
        *["it's"] * 2,
    ]
    counts_df = count_tokens(documents(spark, texts), tokenizer_file, **sizes)
    assert [row.n_tokens for row in collect_sorted(counts_df)] == [
        len(library.encode(text or "")) for text in texts
    ]
    assert find_shuffles(counts_df) == []


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert count_tokens(documents(spark, []), tokenizer_file).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )


def test_job_matches_reference_tokenizer(spark, sample_dir, library):
    docs = jobs.read_corpus_table(spark, sample_dir).collect()
    counts = [len(library.encode(doc.text, add_special_tokens=False)) for doc in docs]
    expected = [
        (doc.doc_id, len(doc.text.encode()), count, count > 1024)
        for doc, count in zip(docs, counts)
    ]
    assert_same_rows(jobs.document_token_counts(spark, sample_dir).collect(), expected)
