"""End-to-end pipeline tests on a small corpus with a test case for each stage. The email address is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, generate_text, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_QUESTION = generate_text(500, 20)
TEXTS = {
    **{doc_id: generate_text(doc_id, 200) for doc_id in range(6)},
    6: generate_text(6, 60_000),
    10: None,
    11: "",
    12: "123 456 !!!",
    20: generate_text(0, 200),
    21: generate_text(1, 199) + " changed",
    30: f"{generate_text(30, 50)} {BENCHMARK_QUESTION}",
    31: f"{generate_text(31, 900)} {BENCHMARK_QUESTION}",
    40: f"{generate_text(40, 90)} someone@mail.example",
}


def write_corpus(spark, corpus_dir, rows):
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the pipeline once and return its input rows and each stage's output, keyed by stage name."""
    rows = [
        (doc_id, text, "en", f"s{doc_id % 2}", text and len(text) or 0)
        for doc_id, text in TEXTS.items()
    ]
    rows += [
        rows[2],
        (None, generate_text(50, 80), None, None, None),
        (13, "καμία γνωστή γλώσσα", None, "s0", 19),
    ]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    snapshots = []

    def capture_input(stage):
        return lambda session, df, path: snapshots.append(collect_sorted(df)) or stage(
            session, df, path
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        snapshots.append(collect_sorted(corpus_pipeline.run(spark, corpus_dir)))
    return dict(zip(["input", *dict(corpus_pipeline.STAGES)], snapshots, strict=True))


@pytest.mark.parametrize(
    ("before", "stage", "dropped"),
    [
        ("input", "language_id", {10, 11, 12, 13}),
        ("language_id", "near_dedup", {20, 21}),
    ],
)
def test_filter_stage_drops_only_expected_rows(outputs, before, stage, dropped):
    assert (
        outputs[stage]
        == [row for row in outputs[before] if row.doc_id not in dropped]
        != outputs[before]
    )


def test_removes_benchmark_passages_and_redacts_pii(outputs):
    cleaned = {31: f"{generate_text(31, 900)} ", 40: f"{generate_text(40, 90)} [EMAIL]"}
    expected = [
        (row.doc_id, cleaned.get(row.doc_id, row.text))
        for row in outputs["near_dedup"]
        if row.doc_id != 30
    ]
    assert [(row.doc_id, row.text) for row in outputs["pii"]] == expected
    assert all(
        row.n_chars == (None if row.doc_id is None else len(row.text))
        for row in outputs["pii"]
    )
    assert outputs["pii"][0].asDict().keys() == outputs["input"][0].asDict().keys()


def test_mixing_upsamples_small_source_for_at_most_two_epochs(outputs):
    copy_counts = Counter(row.doc_id for row in outputs["mixing"] if row.source == "s1")
    assert copy_counts == {1: 2, 3: 2, 5: 2, 31: 2} and {
        row.epoch for row in outputs["mixing"]
    } == {1, 2}


@pytest.mark.parametrize("stage", ["near_dedup", "decontamination", "pii", "mixing"])
def test_downstream_stage_preserves_edge_case_rows(spark, tmp_path, stage):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = table(
        spark, [*rows, rows[-1], (None, None, None, None, None)], DOCUMENT_SCHEMA
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, docs_df, write_corpus(spark, tmp_path, [])
    )
    assert collect_sorted(
        result_df.filter("epoch = 1").drop("epoch") if stage == "mixing" else result_df
    ) == collect_sorted(docs_df)


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
