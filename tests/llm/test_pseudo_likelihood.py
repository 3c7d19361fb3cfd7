"""Test the masked language model's gradients, probabilities and performance on held-out text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stallwise.llm import jobs
from stallwise.llm.kernels.texts import flatten
from stallwise.llm.kernels.window_network import (
    PADDING_ID,
    NetworkConfig,
    WindowNetwork,
    windows,
)
from stallwise.llm.kernels.word_tree import HierarchicalSoftmaxTree
from stallwise.llm.pseudo_likelihood import (
    MaskedModel,
    TrainingConfig,
    score_documents,
    train_masked_model,
)
from stallwise.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    find_shuffles,
    table,
)

TRAINING_CONFIG = TrainingConfig(min_examples=600_000, batch=256)


def sentences(seed, count=30):
    """Generate synthetic three-word sentences in which the outer words jointly determine the middle word."""
    rng = random.Random(seed)
    pairs = [(rng.randrange(3), rng.randrange(3)) for _ in range(count)]
    return " ".join(
        f"left{left} sum{left + right} right{right}." for left, right in pairs
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        documents(spark, [*map(sentences, range(300)), None, ""]), TRAINING_CONFIG
    )


def test_context_windows_exclude_target_token_and_respect_text_boundaries():
    contexts = windows(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]), 1)
    assert contexts.tolist() == [
        [PADDING_ID, 2],
        [1, 3],
        [2, PADDING_ID],
        [PADDING_ID, PADDING_ID],
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    config = NetworkConfig(radius=1, symbols=5, width=2, hidden=3, classes=4)
    weights = rng.normal(size=sum(np.prod(layer) for layer in config.layers))
    examples = rng.integers(5, size=(9, 2)), rng.integers(4, size=9)

    def compute_loss(delta):
        return (
            -WindowNetwork(config, weights + delta).log_probabilities(*examples).mean()
        )

    numerical_grad = [
        (compute_loss(delta) - compute_loss(-delta)) / 0.002
        for delta in 0.001 * np.eye(len(weights))
    ]
    assert WindowNetwork(config, weights).gradient(*examples) == pytest.approx(
        numerical_grad, abs=0.002
    )


def test_hierarchical_softmax_sums_to_one_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    classes = np.array([0, 0, 0, 0, 1, 1, 2])
    tree = HierarchicalSoftmaxTree(classes, np.arange(1.0, 8))
    config = NetworkConfig(
        radius=1, symbols=5, width=2, hidden=3, classes=3, forks=tree.forks
    )
    paths = tree.paths(np.arange(7))
    weights = rng.normal(size=sum(map(np.prod, config.layers)))
    contexts = rng.integers(5, size=(7, 2))

    def log_probs(delta, contexts=contexts):
        return WindowNetwork(config, weights + delta).log_probabilities(
            contexts, classes, paths
        )

    assert [
        np.exp(log_probs(0, np.tile(context, (7, 1)))).sum() for context in contexts
    ] == pytest.approx([1] * 7, abs=1e-5)
    dense_grad, path_grad = np.split(
        WindowNetwork(config, weights).gradient(contexts, classes, paths),
        [-2 * len(paths.forks)],
    )
    node_grad = np.eye(tree.forks)[:, paths.forks] @ path_grad.reshape(-1, 2)
    numerical_grad = [
        (log_probs(-delta) - log_probs(delta)).mean() / 0.002
        for delta in 0.001 * np.eye(len(weights))
    ]
    assert np.append(dense_grad, node_grad) == pytest.approx(numerical_grad, abs=0.002)


def test_context_disambiguates_equally_frequent_words_in_same_class(spark):
    rng = random.Random(0)
    phrases = [f"cue{i} word{i}ing ." for i in range(60)]
    texts = [" ".join(rng.sample(phrases, 60)) for _ in range(200)]
    trained = train_masked_model(documents(spark, texts), TRAINING_CONFIG)
    entries, _ = trained.vocabulary.entries(flatten(pa.array(phrases)))
    classes = trained.vocabulary.classes[entries[1::3]]
    same_class_indices = np.flatnonzero(classes == np.bincount(classes).argmax())
    # Map these words to one input symbol so that only the target word's prediction distinguishes two phrases.
    word_ids = entries[1::3][same_class_indices]
    trained.vocabulary.symbols[word_ids] = trained.vocabulary.symbols[word_ids[0]]
    pairs = [
        *zip(same_class_indices, same_class_indices),
        *zip(same_class_indices, np.roll(same_class_indices, 1)),
    ]
    docs_df = documents(
        spark,
        [f"{phrases[0]} cue{cue} word{word}ing . {phrases[1]}" for cue, word in pairs],
    )
    matched, mismatched = np.reshape(
        [
            row.log_likelihood
            for row in collect_sorted(score_documents(docs_df, trained))
        ],
        (2, -1),
    )
    assert len(same_class_indices) > 20 and (matched - mismatched).min() > 1


def test_vocabulary_probabilities_sum_to_one(model):
    contexts = np.tile([33, 34, 35, 36], (len(model.vocabulary.classes), 1))
    log_probs = (
        model.network.log_probabilities(contexts, model.vocabulary.classes)
        + model.vocabulary.log_shares
    )
    assert np.exp(log_probs.astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_held_out_perplexity_is_lower_than_permuted_text_and_unigram_baseline(
    spark, model
):
    text = sentences(-1000, 300)
    docs_df = documents(
        spark, [text, " ".join(random.Random(0).sample(text.split(), 900))]
    )
    unigram_network = WindowNetwork.untrained(
        TRAINING_CONFIG.shape, model.vocabulary.class_shares, 0
    )
    original_ppl, permuted_ppl = (
        row.perplexity for row in collect_sorted(score_documents(docs_df, model))
    )
    unigram_ppl = collect_sorted(
        score_documents(docs_df, MaskedModel(model.vocabulary, unigram_network))
    )[0].perplexity
    assert original_ppl < 1.2 and unigram_ppl > 8 and permuted_ppl > unigram_ppl


def test_score_is_sum_of_masked_token_log_probabilities(spark, model):
    vocabulary, network, _ = model
    texts = [
        *EDGE_CASE_TEXTS,
        sentences(1),
        sentences(1),
        sentences(2, 900) + " unseen",
    ]
    for row, text in zip(
        collect_sorted(score_documents(documents(spark, texts), model)),
        texts,
        strict=True,
    ):
        entries, _ = vocabulary.entries(flatten(pa.array([text], pa.string())))
        symbols = [
            PADDING_ID,
            PADDING_ID,
            *vocabulary.symbols[entries],
            PADDING_ID,
            PADDING_ID,
        ]
        total = 0.0
        for pos, entry in enumerate(entries):
            context = np.array([symbols[pos : pos + 2] + symbols[pos + 3 : pos + 5]])
            (class_log_prob,) = network.log_probabilities(
                context, vocabulary.classes[[entry]]
            )
            total += float(
                class_log_prob
                + vocabulary.log_shares[entry]
                + vocabulary.log_unseen[entry]
            )
        assert (row.n_tokens, row.log_likelihood) == (
            len(entries),
            pytest.approx(total, rel=1e-4, abs=1e-5),
        )
        assert (row.perplexity is None) == (len(entries) == 0)


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_rare_tokens_are_scored_with_exact_counts(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    texts = [generate_text(seed, 60) for seed in range(300)]
    counts = Counter(" ".join(texts).split())
    trained = train_masked_model(
        documents(spark, texts), TrainingConfig(frequent=4, min_examples=0, phases=1)
    )
    unigram_model = trained._replace(
        network=WindowNetwork.untrained(
            trained.network.shape, trained.vocabulary.class_shares, 0
        )
    )
    rows = [
        *enumerate([*texts, None, "", "unseen unseen"]),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
    ]
    scored = collect_sorted(score_documents(table(spark, rows), unigram_model))
    oov_mass = 1 + 0.01 * counts.total()
    assert len(scored) == len(rows)
    for row in scored:
        probs = [
            (counts[word] or oov_mass / 2**18) / (counts.total() + oov_mass)
            for word in (row.text or "").split()
        ]
        assert (row.n_tokens, row.log_likelihood) == (
            len(probs),
            pytest.approx(np.log(probs).sum(), abs=1e-3),
        )
        assert (row.perplexity is None) == (not probs)


def test_training_is_deterministic_and_scoring_does_not_shuffle(spark, model):
    docs_df = documents(spark, [*map(sentences, range(300)), None, ""])
    assert np.array_equal(
        train_masked_model(docs_df, TRAINING_CONFIG).network.weights,
        model.network.weights,
    )
    assert find_shuffles(score_documents(docs_df, model)) == []


def test_model_trained_on_empty_corpus_can_score_documents(spark):
    empty_model = train_masked_model(documents(spark, []))
    assert score_documents(documents(spark, []), empty_model).collect() == []
    assert score_documents(
        documents(spark, ["any words"]), empty_model
    ).first().perplexity == pytest.approx(2**18, rel=1e-3)


def test_job_scores_every_document(spark, small_dir):
    scores_df = jobs.document_likelihoods(spark, small_dir)
    valid_df = scores_df.filter("log_likelihood < 0 AND perplexity < 1e9")
    assert valid_df.count() == jobs.read_corpus_table(spark, small_dir).count()
