"""Near-duplicate detection using MinHash with LSH banding.

1. Compute a signature for each text in one pass. Texts with identical shingle sets form an equivalence class,
   represented by its smallest id.
2. Bucket the classes that match in a band, and compare each with the leader (smallest id) of each of its buckets.
3. Prune oversized buckets. Texts that share boilerplate, such as a site template, collide without being near
   duplicates. Counting the shingles unique to each text proves which comparisons can be skipped.
4. While large buckets have many members outside their largest component, probe each of those against one block of
   that component. This connects almost all of a near-duplicate cluster with linear work, regardless of its size.
5. Compare the remaining members with their entire bucket, so no edge is missed.

Comparisons run inside tasks on tiles (pairs of bounded blocks): first on signatures, then on the full shingle sets of
the candidates that pass. Pairs are never materialized as rows. A tile returns only the edges that merge components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.components import connected_components
from stallwise.llm.frames import (
    Store,
    attach,
    document_key,
    salted_join,
    keep,
    working_tables,
)
from stallwise.llm.kernels.shingles import (
    SimilarityConfig,
    compute_fingerprints,
    find_candidate_pairs,
    overlap_upper_bounds,
    shingle_sets,
    signatures,
)
from stallwise.llm.kernels.texts import flatten, iter_text_slices
from stallwise.llm.tasks import Batches, map_groups

# Target block size: about BLOCK_TEXTS texts, or fewer if their total shingle count exceeds BLOCK_SHINGLES.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 2**20
# Full-bucket comparison is deferred while its replication factor would exceed this and probing still helps.
CHEAP_COPIES = 4
_MIN_BLOCK_FRACTION = 1 / 8
_TILE_KEYS = ("group", "first", "second")
_ANY_BAND = -1


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the near-duplicate connected component) and ``kept``.

    Null, empty and blank texts have no shingles. These rows, and rows with a null id, never match and are always kept.
    Ids should be unique: duplicate rows get the same result, and different texts with the same id may be treated as
    one document.
    """
    key = document_key(id_column, text_column)
    doc_id = F.col(id_column).cast("long")

    def build_result_columns(match: Column) -> dict[str, Column]:
        component = F.coalesce(match["label"], doc_id)
        return {
            "n_shingles": match["n_shingles"],
            "component_id": component,
            "kept": component.eqNullSafe(doc_id),
        }

    texts = docs.select(
        *key, doc_id.isNotNull().alias("has_id"), F.col(text_column).alias("text")
    )
    return attach(
        docs,
        key,
        _hint_shuffle_hash(_label_documents(texts, similarity)),
        build_result_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, with only their original columns."""
    wrapped_docs = docs.select(F.struct("*").alias("row"))
    flagged_docs = find_near_duplicates(
        wrapped_docs, similarity, f"row.`{id_column}`", f"row.`{text_column}`"
    )
    return flagged_docs.filter("kept").select("row.*")


def _label_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's ``n_shingles`` and component ``label`` (null if it has no id or no shingles)."""
    with working_tables(texts.sparkSession) as store:
        sketches = store(_compute_signatures(texts, similarity))
        by_fingerprint = sketches.filter("fingerprint IS NOT NULL").groupBy(
            "fingerprint"
        )
        shared_columns = (
            F.first(column).alias(column) for column in ("n_shingles", "signature")
        )
        classes = store(
            by_fingerprint.agg(
                F.min("id").alias("id"), F.count("*").alias("count"), *shared_columns
            )
        )
        members = store(_bucket_members(classes, similarity, store))
        candidate_ids = _hint_shuffle_hash(members.select("id").distinct())
        candidate_texts = store(
            texts.select("id", "text").join(candidate_ids, "id", "left_semi")
        )
        comparer = _Comparer(
            classes.select("id", "signature"), candidate_texts, similarity, store
        )

        labels = _add_component_labels(
            classes, _find_connected_components(members, comparer, store)
        ).select("fingerprint", "label")
        documents = sketches.drop("signature").distinct()
        labelled_docs = salted_join(
            documents, labels, "fingerprint", by="id", sizes=classes
        )
        return keep(
            labelled_docs.unionByName(
                documents.filter("fingerprint IS NULL"), True
            ).drop("fingerprint")
        )


def _hint_shuffle_hash(rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, to avoid both broadcasting narrow rows that grow with the corpus and sorting texts."""
    return rows.hint("shuffle_hash")


def _find_connected_components(
    members: DataFrame, comparer: "_Comparer", store: Store
) -> DataFrame:
    groups = store(_group_by_leader(members))
    components = connected_components(
        comparer.links(_tiles(groups, store(_plan_block_layouts(groups)))), store
    )
    prev_replicas = inf
    for iteration in count():
        followers = _add_component_labels(
            members.filter("id <> leader AND count > 2"), components
        )
        groups = store(
            followers.selectExpr(
                "bucket AS group", "band", "id", "n_shingles", "label", "label AS camp"
            )
        )
        layouts = store(_plan_block_layouts(groups))
        num_rows, num_replicas = _count_rows_and_replicas(layouts)
        if num_replicas > CHEAP_COPIES * num_rows:
            groups = store(_prune_dissimilar_members(groups, layouts, comparer))
            layouts = store(_plan_block_layouts(groups))
            num_rows, num_replicas = _count_rows_and_replicas(layouts)
        if not num_rows:
            return components
        probing = CHEAP_COPIES * num_rows < num_replicas < prev_replicas / 2
        edges = comparer.links(_tiles(groups, layouts, probing, seed=iteration))
        components = connected_components(components.union(edges), store)
        if not probing:
            return components
        prev_replicas = num_replicas


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_sketches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_slice in iter_text_slices(batch["text"]):
                shingles, offsets = shingle_sets(text_slice, similarity.words)
                columns = {
                    name: batch[name][rows] for name in ("id", "variant", "has_id")
                } | {
                    "n_shingles": np.diff(offsets),
                    "fingerprint": [
                        row.tobytes() for row in compute_fingerprints(shingles, offsets)
                    ],
                    "signature": [
                        row.tobytes()
                        for row in signatures(shingles, offsets, similarity)
                    ],
                }
                yield pa.record_batch(columns)

    schema = "id long, variant int, has_id boolean, n_shingles long, fingerprint binary, signature binary"
    valid_fingerprint = F.expr(
        "CASE WHEN has_id AND n_shingles > 0 THEN fingerprint END"
    )
    return (
        texts.mapInArrow(compute_sketches, schema)
        .withColumn("fingerprint", valid_fingerprint)
        .drop("has_id")
    )


def _bucket_members(
    classes: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return one row per class and non-singleton LSH ``bucket``, with the bucket's ``count`` and ``leader``."""
    band_bytes = 2 * similarity.rows
    bands = classes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    bands = bands.select("id", "n_shingles", "band", bucket.alias("bucket"))
    bucket_stats = bands.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("count")
    )
    bucket_stats = store(bucket_stats.filter("count > 1"))
    return salted_join(bands, bucket_stats, "bucket", by="id", sizes=bucket_stats)


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Build one group per leader across all bands, in which followers are compared only with the leader."""
    subgroup = "bigint(id <> leader) AS camp"
    columns = (
        "leader AS group",
        f"{_ANY_BAND} AS band",
        "id",
        "n_shingles",
        "id AS label",
        subgroup,
    )
    return members.selectExpr(*columns).distinct()


def _add_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "id"), "id", "left")
    return joined.withColumn("label", F.coalesce("root", "id")).drop("root")


def _plan_block_layouts(members: DataFrame) -> DataFrame:
    """Plan the blocks for each group that has more than one subgroup (``camp``).

    ``main`` is the largest subgroup; ``inner`` and ``outer`` are the block counts inside and outside it.
    """
    load = F.greatest(
        F.lit(1 / BLOCK_TEXTS),
        F.least(F.lit(1.0), F.col("n_shingles") / BLOCK_SHINGLES),
    )
    subgroups = members.groupBy("group", "camp").agg(
        F.count("*").alias("count"), F.sum(load).alias("load")
    )
    groups = subgroups.groupBy("group").agg(
        F.max(F.struct("count", "camp", "load")).alias("main"),
        F.sum("count").alias("count"),
        F.sum("load").alias("load"),
    )
    # If few members are outside the largest subgroup, they are cheap to replicate, so its blocks can be smaller.
    inner = f"ceil(main.load / least(1, greatest({_MIN_BLOCK_FRACTION}, load - main.load))) AS inner"
    block_columns = ("main.camp AS main", "ceil(load - main.load) AS outer", inner)
    return groups.filter("count > main.count").selectExpr(
        "group", "count", *block_columns
    )


def _count_rows_and_replicas(layouts: DataFrame) -> tuple[int, float]:
    """Return the total member count and the number of row replicas needed for full-group comparison."""
    num_rows, num_replicas = layouts.selectExpr(
        "sum(count)", "sum(double(count) * outer)"
    ).first()
    return num_rows or 0, num_replicas or 0.0


def _prune_dissimilar_members(
    members: DataFrame, layouts: DataFrame, comparer: "_Comparer"
) -> DataFrame:
    """In oversized groups, drop texts with many unique shingles or move them to a single subgroup (null ``camp``).

    A text with s shared and u unique shingles has a Jaccard similarity of at most s / (s + u) to any other. If two
    texts both have s / (s + 2u) below the threshold, their similarity is below it too.
    """
    with_layout = salted_join(members, layouts, "group", by="id", sizes=layouts)
    is_oversized = F.col("outer") > CHEAP_COPIES
    oversized = with_layout.filter(is_oversized)
    size = F.col("n_shingles")
    num_unique = F.col("own")
    threshold = float(comparer.similarity.threshold)
    candidates = oversized.join(comparer.own_shingles(oversized), "id").filter(
        (size - num_unique) / size >= threshold
    )
    keeps_subgroup = ((size - num_unique) / (size + num_unique) >= threshold) | (
        F.col("camp") == F.col("main")
    )
    regrouped = candidates.withColumn("camp", F.when(keeps_subgroup, F.col("camp")))
    return (
        with_layout.filter(~is_oversized)
        .select(members.columns)
        .union(regrouped.select(members.columns))
    )


def _tiles(
    members: DataFrame, layouts: DataFrame, probing: bool = False, seed: int = 0
) -> DataFrame:
    """Assign members to blocks and replicate them into comparison tiles.

    Each outer block is paired with every block in its group or, if ``probing``, with itself and one inner block.
    """
    outer, inner, block, other = map(F.col, ("outer", "inner", "block", "other"))
    is_main = F.col("camp").eqNullSafe(F.col("main"))
    id_hash = F.hash("id", F.lit(seed))
    df = salted_join(members, layouts, "group", by="id", sizes=layouts)
    df = df.withColumn(
        "block",
        F.when(is_main, outer + F.pmod(id_hash, inner)).otherwise(
            F.pmod(id_hash, outer)
        ),
    )
    if probing:
        paired_blocks = F.when(~is_main, F.array(block, outer + block % inner))
        paired_blocks = paired_blocks.when(
            block < 2 * outer, F.sequence(block - outer, outer - 1, inner)
        )
    else:
        paired_blocks = F.sequence(
            F.lit(0), F.when(is_main, outer).otherwise(outer + inner) - 1
        )
    return df.withColumn("other", F.explode(paired_blocks)).select(
        "group",
        F.least(block, other).alias("first"),
        F.greatest(block, other).alias("second"),
        F.sign(block - other).cast("int").alias("side"),
        "band",
        "id",
        "label",
    )


@dataclass(frozen=True)
class _Comparer:
    """Compares the members of each tile, looking up their signatures and texts by id."""

    signatures: DataFrame
    texts: DataFrame
    similarity: SimilarityConfig
    store: Store

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return enough verified edges to connect the labels of all near duplicates that share a tile."""
        tiles = tiles.join(self.signatures, "id")
        filter_candidates = partial(_filter_candidate_rows, similarity=self.similarity)
        candidates = map_groups(
            tiles, _TILE_KEYS, [], filter_candidates, tiles.schema
        ).join(self.texts, "id")
        verify_pairs = partial(_verify_candidate_pairs, similarity=self.similarity)
        return self.store(
            map_groups(candidates, _TILE_KEYS, ["id"], verify_pairs, "a long, b long")
        )

    def own_shingles(self, members: DataFrame) -> DataFrame:
        """Return each member's ``id`` and its count of shingles that appear in no other member (``own``).

        If several texts share an id, the lowest count is used.
        """
        texts = self.texts.join(
            _hint_shuffle_hash(members.select("id").distinct()), "id", "left_semi"
        )
        explode_shingles = partial(_explode_shingles, words=self.similarity.words)
        keyed_texts = texts.select(*document_key("id", "text"), "text")
        by_shingle = keyed_texts.mapInArrow(
            explode_shingles, "id long, variant int, shingle long"
        ).groupBy("shingle")
        by_shingle = by_shingle.agg(
            F.min("id").alias("id"),
            F.max("id").alias("last"),
            F.min("variant").alias("variant"),
        )
        unique_shingles = by_shingle.filter("id = last").selectExpr(
            "id", "variant", "1 AS own"
        )
        by_document = unique_shingles.union(
            keyed_texts.selectExpr("id", "variant", "0")
        ).groupBy("id", "variant")
        return self.store(
            by_document.agg(F.sum("own").alias("own"))
            .groupBy("id")
            .agg(F.min("own").alias("own"))
        )


def _explode_shingles(batches: Batches, words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            shingles, offsets = shingle_sets(texts, words)
            doc_keys = (
                batch[rows]
                .drop_columns("text")
                .take(np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)))
            )
            yield doc_keys.append_column("shingle", pa.array(shingles.view(np.int64)))


def _find_candidate_pairs(
    batch: pa.RecordBatch, tiles: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    minhashes = np.ndarray(
        (len(batch), similarity.hashes), np.uint16, flatten(batch["signature"]).data
    )
    return find_candidate_pairs(
        minhashes,
        tiles,
        *(batch[name].to_numpy() for name in ("side", "label", "band")),
        similarity,
    )


def _filter_candidate_rows(
    batch: pa.RecordBatch, tiles: np.ndarray, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    is_candidate = np.zeros(len(batch), bool)
    for left, right in _find_candidate_pairs(batch, tiles, similarity):
        is_candidate[left] = is_candidate[right] = True
    yield batch.filter(is_candidate)


def _verify_candidate_pairs(
    batch: pa.RecordBatch, tiles: np.ndarray, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the near duplicates, using union-find to skip pairs that are already connected."""
    chunks = (
        shingle_sets(texts, similarity.words)
        for _, texts in iter_text_slices(batch["text"])
    )
    doc_shingles = [
        shingle_set
        for shingles, offsets in chunks
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    sizes = np.array(list(map(len, doc_shingles)))
    overlap_bounds = overlap_upper_bounds(doc_shingles, tiles)
    labels, parents = batch["label"].to_pylist(), {}

    def find_root(label: int) -> int:
        while label in parents:
            parent = parents[label]
            parents[label] = parents.get(parent, parent)
            label = parent
        return label

    for left_rows, right_rows in _find_candidate_pairs(batch, tiles, similarity):
        max_overlap = np.minimum(overlap_bounds[left_rows], overlap_bounds[right_rows])
        can_match = max_overlap / (
            sizes[left_rows] + sizes[right_rows] - max_overlap
        ) >= float(similarity.threshold)
        for left, right in zip(
            left_rows[can_match].tolist(), right_rows[can_match].tolist()
        ):
            min_root, max_root = sorted(
                (find_root(labels[left]), find_root(labels[right]))
            )
            if min_root != max_root and similarity.holds(
                doc_shingles[left], doc_shingles[right]
            ):
                parents[max_root] = min_root
    yield pa.record_batch(
        {
            "a": pa.array(parents.keys(), pa.int64()),
            "b": pa.array(parents.values(), pa.int64()),
        }
    )
