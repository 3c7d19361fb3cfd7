"""Tests for helpers shared by multiple operators."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stallwise.llm import frames
from stallwise.llm.kernels.arrays import StaticHashTable
from stallwise.llm.kernels.texts import build_byte_class_table, iter_text_slices
from stallwise.llm.tasks import map_groups
from tests.compare import assert_same_rows

KEYS = st.integers(0, 2**64 - 1)


@given(st.lists(KEYS, unique=True), st.lists(KEYS))
def test_static_hash_table_matches_reference_lookup(keys, probe_keys):
    table = StaticHashTable(np.array(keys, np.uint64), np.arange(len(keys)))
    expected = [keys.index(key) if key in keys else -1 for key in keys + probe_keys]
    assert table.get(np.array(keys + probe_keys, np.uint64)).tolist() == expected


@given(st.lists(st.none() | st.text("ab é\0", max_size=60)))
def test_words_respect_text_boundaries_and_hashes_match_only_for_equal_words(texts):
    actual, hashes = [], []
    for _, text_slice in iter_text_slices(
        pa.array(["skipped", *texts], pa.string())[1:], size=40
    ):
        starts, ends, offsets = text_slice.words(build_byte_class_table(rb"[^ ]"))
        words = [
            text_slice.data[start:end].decode() for start, end in zip(starts, ends)
        ]
        actual += [words[start:end] for start, end in pairwise(offsets)]
        hashes += zip(words, text_slice.hashes(starts, ends).tolist())
    assert actual == [re.findall("[^ ]+", text or "") for text in texts]
    assert len(set(hashes)) == len(dict(hashes)) == len(set(dict(hashes).values()))


def test_salted_join_spreads_skewed_key_across_partitions(own_session):
    own_session.conf.set("spark.sql.adaptive.enabled", False)
    own_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = own_session.range(90_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 9 THEN id END AS key"
    )
    lookup_df = own_session.range(0, 90_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = frames.salted_join(skewed_df, lookup_df, "key", by="id", how="left")
    rows = joined_df.select("id", "key", "value", F.spark_partition_id()).collect()
    expected_df = skewed_df.join(lookup_df, "key", "left").select("id", "key", "value")
    assert_same_rows([row[:3] for row in rows], expected_df.collect())
    assert max(Counter(row[3] for row in rows).values()) < 1.5 * 90_000 / 8


def test_map_groups_does_not_split_groups_across_batches(own_session):
    own_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    def count_rows(batch, offsets):
        yield pa.record_batch(
            {"key": batch["key"].take(offsets[:-1]), "size": np.diff(offsets)}
        )

    df = own_session.range(400).selectExpr("floor(sqrt(id)) AS key")
    assert_same_rows(
        map_groups(df, ["key"], [], count_rows, "key long, size long").collect(),
        enumerate(range(1, 40, 2)),
    )


def test_working_tables_use_checkpoint_dir_and_preserve_session_config(own_session):
    original_conf = own_session.conf.getAll
    with frames.working_tables(own_session) as materialize:
        files = materialize(own_session.range(3)).inputFiles()
    assert all(own_session.conf.get("spark.checkpoint.dir") in file for file in files)
    assert own_session.conf.getAll == original_conf


def test_ensure_parallelism_only_rewrites_tables_with_too_few_files(spark):
    hash_dfs = (
        spark.range(num_rows, numPartitions=1).selectExpr("xxhash64(id) AS hash")
        for num_rows in (9, 400_000)
    )
    small_df, large_df = map(frames.keep, hash_dfs)
    assert frames.ensure_parallelism(small_df) is small_df
    result_df = frames.ensure_parallelism(large_df)
    assert (
        len(result_df.inputFiles()) == min(3, spark.sparkContext.defaultParallelism)
        and result_df.count() == 400_000
    )
