"""Test language identification against a reference PPM coder and on held-out documents."""

from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest

from stallwise.llm import jobs
from stallwise.llm.language import identify_languages, train_language_model
from tests.compare import assert_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    collect_sorted,
    generate_text,
    find_shuffles,
    table,
)

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 30, language), language)
    for language in SYLLABLES
    for seed in (1, 2, 2)
]


def contexts(text, order):
    data = b"\xff" * order + text.encode()
    for pos in range(order, len(data)):
        yield [data[pos - depth : pos] for depth in range(order, -1, -1)], data[pos]


def reference_code_bits(text, training_texts, order):
    context_counts, bits = defaultdict(Counter), 0.0
    for suffixes, byte in (
        step for sample in training_texts for step in contexts(sample, order)
    ):
        for context in suffixes:
            context_counts[context][byte] += 1
    for suffixes, byte in contexts(text, order):
        excluded = set()
        for counts in (
            context_counts[context] for context in suffixes if context in context_counts
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 4])
def test_code_lengths_match_reference_coder(spark, order):
    model = train_language_model(table(spark, TRAINING_ROWS, LABELLED_SCHEMA), order)
    texts = [
        generate_text(9, 20, "fr"),
        generate_text(9, 5, "de") + " Zq\U0001f600",
        "t",
        generate_text(9, 3) + generate_text(9, 3, "de"),
    ]
    for row in collect_sorted(identify_languages(documents(spark, texts), model)):
        corpora = {
            language: [text for text, lang in TRAINING_ROWS if lang == language]
            for language in SYLLABLES
        }
        bits = {
            language: reference_code_bits(row.text, corpus, order)
            for language, corpus in corpora.items()
        }
        assert row.lang_pred == min(
            bits, key=bits.get
        ) and row.code_bits == pytest.approx(min(bits.values()))
        assert row.score == pytest.approx(
            1 / sum(2 ** (row.code_bits - lang_bits) for lang_bits in bits.values())
        )


def test_pruned_model_probabilities_sum_to_one(spark):
    for tree in train_language_model(
        table(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_nodes=200
    ).trees.values():
        for context in (b"ing", b" th", b"\xff\xff\xff", b"xyz"):
            ngrams = int.from_bytes(context) * 256 + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_cases_and_ties_and_scores_long_text_in_full(spark):
    edge_case_rows = [
        (None, "null"),
        ("", "empty"),
        ("unlabelled", None),
        ("ωωω", "b"),
        ("ωωω", "a"),
    ]
    model = train_language_model(
        table(spark, TRAINING_ROWS + edge_case_rows, LABELLED_SCHEMA)
    )
    texts = [
        None,
        "",
        "12 ²!",
        "ω" * 50,
        "ω" * 50,
        generate_text(0, 20_000) + generate_text(0, 20_000, "de") * 15,
    ]
    predictions_df = identify_languages(documents(spark, texts), model)
    assert (
        list(model.trees) == ["a", "b", "de", "en", "fr"]
        and find_shuffles(predictions_df) == []
    )
    expected = [("und", 0)] * 3 + [("a", 0.5)] * 2 + [("de", 1)]
    assert [
        (row.lang_pred, row.score) for row in collect_sorted(predictions_df)
    ] == expected


def test_handles_empty_training_set_and_empty_input(spark):
    model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert_rows(
        identify_languages(documents(spark, ["word"]), model),
        "lang_pred, score",
        [("und", 0.0)],
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_job_accuracy_on_held_out_documents(spark, sample_dir):
    joined_df = jobs.document_languages(spark, sample_dir).join(
        jobs.read_corpus_table(spark, sample_dir), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred for row in joined_df.filter("held_out").collect()
    ]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.98 * len(is_correct)
