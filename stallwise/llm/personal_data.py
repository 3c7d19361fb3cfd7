"""Rule-based PII detection, with pattern bootstrapping to discover additional identifiers.

Emails, IP addresses, card numbers and phone numbers validated by the rules are the seeds. Each candidate identifier
is linked to its lexical context patterns, and confidence is propagated over this bipartite graph, as in Snowball
(Agichtein and Gravano, 2000). The graph counts distinct strings, so duplicate texts add no extra evidence.

A pattern accepts candidates (identifier-like strings) if it meets the confidence threshold over the candidates in its
slot. It accepts arbitrary words only if it meets the threshold over all words in its slot, so 'user name: <>' can
qualify while 'the <>' cannot.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, takewhile
from math import ceil

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwise.llm.frames import (
    Store,
    attach,
    document_key,
    salted_join,
    keep,
    working_tables,
)
from stallwise.llm.kernels.identifiers import (
    LEARNED_KIND,
    RULES,
    SlotMatcher,
    extract_context_patterns,
    find_identifier_spans,
    compile_literal_pattern,
    find_word_spans,
)
from stallwise.llm.spans import replace_spans
from stallwise.llm.tasks import Batches
from stallwise.operators.frames import empty_frame, stack

PII_KINDS = (*RULES, LEARNED_KIND)
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, confidence: double>>"
_MENTION_SCHEMA = "id long, variant int, kind string, start long, end long, value string, patterns array<string>"
_SLOT_SCHEMA = "pattern string, value string"
_ROWS_PER_BATCH = 256
# Target number of patterns or words per broadcast. Larger sets need more scans but give the same result.
STRINGS_PER_SCAN = 500_000
# Slots are searched in progressively larger 1-in-N samples, ending with the full corpus.
_SAMPLE_STRIDES = (256, 16, 1)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern's confidence is the sum of its strings' confidences divided by (string count + ``prior``). A pattern that
    reaches ``min_confidence`` accepts all its strings, which can then support more patterns, for ``iterations`` rounds.
    ``seeds`` are known PII strings that supplement the rule matches. They may have any format and are matched
    literally, unless the match would split a word or overlap a rule-based span.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    prior: float = 2.0
    seeds: tuple[str, ...] = ()


def find_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``spans`` column of detected PII, sorted by start offset and then by ``PII_KINDS`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``confidence``. Rule-based spans
    have confidence 1 and may overlap if their kinds differ. Learned spans have the kind 'identifier', never overlap
    another span, and are reported wherever their string occurs. Null and empty texts have no spans. Identical texts
    get identical spans, whether their ids are distinct, duplicated or null.
    """
    key = document_key(id_column, text_column)
    return attach(
        docs,
        key,
        _detect_spans(docs, key, text_column, bootstrap),
        lambda result: {"spans": _spans_or_empty(result)},
    )


def redact_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace the spans from :func:`find_personal_data` with tags such as ``[EMAIL]``. Overlapping spans get one tag."""

    def redact(result: Column) -> dict[str, Column]:
        text = F.make_valid_utf8(text_column)
        return {
            text_column: replace_spans(
                text,
                _spans_or_empty(result),
                "string",
                lambda span: f"[{span['kind'].upper()}]",
            )
        }

    key = document_key(id_column, text_column)
    return attach(docs, key, _detect_spans(docs, key, text_column, bootstrap), redact)


def _spans_or_empty(result: Column) -> Column:
    return F.coalesce(result["spans"], F.array().cast(_SPANS_TYPE))


def _detect_spans(
    docs: DataFrame, key: list[Column], text_column: str, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the ``spans`` of each document that contains PII."""
    texts = docs.where(F.col(text_column).isNotNull()).select(
        *key, F.make_valid_utf8(text_column).alias("text")
    )
    seed_regex = compile_literal_pattern(bootstrap.seeds)
    with working_tables(docs.sparkSession) as store:
        # Prefiltering is safe without custom seeds: every rule match and candidate contains a digit or an @.
        candidate_texts = (
            texts if seed_regex else texts.where(F.col("text").rlike("[0-9@]"))
        )
        initial_mentions = store(
            _extract_mentions(
                candidate_texts, lambda text: find_identifier_spans(text, seed_regex)
            )
        )
        mentions, confidences = _propagate_confidence(
            texts, initial_mentions, bootstrap, store
        )

        is_rule_match = F.col("kind") != LEARNED_KIND
        occurrences = mentions.drop("patterns")
        learned = salted_join(
            occurrences.where(~is_rule_match), confidences, "value", by="id"
        )
        detections = (
            occurrences.where(is_rule_match)
            .withColumn("confidence", F.lit(1.0))
            .unionByName(learned)
        )
        span = F.struct("kind", "start", "end", "confidence").alias("span")
        sortable_span = F.struct(
            "start", F.array_position(F.lit(list(PII_KINDS)), F.col("kind")), span
        )
        spans = F.sort_array(F.collect_set(sortable_span))["span"]
        return keep(detections.groupBy("id", "variant").agg(spans.alias("spans")))


def _extract_mentions(texts: DataFrame, find_spans: Callable) -> DataFrame:
    """Return one row per span in each text, with its ``value`` and context ``patterns``."""

    def extract(documents: Iterator[dict]) -> Iterator[dict]:
        for document in documents:
            text = document.pop("text")
            for span in find_spans(text):
                context = {
                    "value": text[span.start : span.end],
                    "patterns": extract_context_patterns(text, span),
                }
                yield document | span._asdict() | context

    return _map_partitions(texts, extract, _MENTION_SCHEMA)


def _propagate_confidence(
    texts: DataFrame, mentions: DataFrame, bootstrap: BootstrapConfig, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the mentions, including learned words, and the ``confidence`` of each seed and learned ``value``."""

    def build_edges(mentions_df: DataFrame, is_word: bool) -> DataFrame:
        pairs = mentions_df.select(
            "value", F.explode("patterns").alias("pattern")
        ).distinct()
        return pairs.withColumn("is_word", F.lit(is_word))

    def filter_trusted(patterns: DataFrame) -> DataFrame:
        scored = patterns.withColumn(
            "trust", F.col("support") / (F.col("count") + bootstrap.prior)
        )
        return store(
            scored.where(F.col("trust") >= bootstrap.min_confidence).drop("count")
        )

    is_seed = (F.col("kind") != LEARNED_KIND) | F.col("value").isin(*bootstrap.seeds)
    confidences = seeds = (
        mentions.where(is_seed)
        .select("value")
        .distinct()
        .withColumn("confidence", F.lit(1.0))
    )
    edges = store(build_edges(mentions, False))
    searched_words = empty_frame(texts.sparkSession, "value string")
    slots = empty_frame(texts.sparkSession, _SLOT_SCHEMA)
    for _ in range(bootstrap.iterations):
        # Decimal sums are independent of row order, so patterns at the threshold are classified deterministically.
        support = F.sum(F.col("confidence").cast("decimal(8, 6)")).cast("double")
        patterns = salted_join(
            edges, confidences, "value", by="pattern", how="left"
        ).groupBy("pattern")
        trusted_patterns = filter_trusted(
            patterns.agg(support.alias("support"), F.count("*").alias("count"))
        )
        trusted_edges = salted_join(edges, trusted_patterns, "pattern", by="value")
        accepted = trusted_edges.where("NOT is_word").select(
            "pattern", "value", "trust"
        )

        slots = _extract_slot_words(
            texts,
            trusted_patterns,
            slots.union(trusted_edges.select("pattern", "value")),
            bootstrap,
            store,
        )
        word_patterns = filter_trusted(
            slots.groupBy("pattern").count().join(trusted_patterns, "pattern")
        )
        if not word_patterns.isEmpty():
            remaining_slots = slots.join(accepted, ["pattern", "value"], "left_anti")
            words = store(
                salted_join(
                    remaining_slots, word_patterns, "pattern", by="value"
                ).select(*accepted.columns)
            )
            new_words = store(words.select("value").subtract(searched_words))
            accepted = accepted.union(words)
            searched_words = searched_words.union(new_words)
            for word_mentions in _find_word_mentions(
                texts, new_words, bootstrap, store
            ):
                grouped_edges = edges.union(build_edges(word_mentions, True)).groupBy(
                    "value", "pattern"
                )
                mentions = mentions.union(word_mentions)
                edges = store(grouped_edges.agg(F.every("is_word").alias("is_word")))

        evidence = (
            accepted.drop("pattern")
            .unionByName(seeds.withColumnRenamed("confidence", "trust"))
            .groupBy("value")
        )
        confidences = store(
            evidence.agg(
                F.round(1 - F.product(1 - F.col("trust")), 6).alias("confidence")
            )
        )
    return mentions, confidences


def _extract_slot_words(
    texts: DataFrame,
    patterns: DataFrame,
    slots: DataFrame,
    bootstrap: BootstrapConfig,
    store: Store,
) -> DataFrame:
    """Extend ``slots`` with the words in each pattern's slot, stopping early for patterns below the threshold.

    Additional words can only lower a pattern's confidence, so a pattern rejected on a sample needs no further scans.
    """

    def scan(sample_df: DataFrame, chunk: Broadcast) -> DataFrame:
        def extract(documents: Iterator[dict]) -> Iterator[dict]:
            matcher = SlotMatcher(
                chunk.value,
                bootstrap.prior,
                bootstrap.min_confidence,
                compile_literal_pattern(bootstrap.seeds),
            )
            for document in takewhile(lambda _: matcher.undecided, documents):
                yield from (
                    {"pattern": pattern, "value": word}
                    for pattern, word in matcher.new_words(document["text"])
                )

        return store(_map_partitions(sample_df.select("text"), extract, _SLOT_SCHEMA))

    slots = store(slots.distinct())
    can_meet_threshold = F.isnull("count") | (
        F.col("support") / (F.col("count") + bootstrap.prior)
        >= bootstrap.min_confidence
    )
    for stride in _SAMPLE_STRIDES:
        undecided = store(
            patterns.join(slots.groupBy("pattern").count(), "pattern", "left").where(
                can_meet_threshold
            )
        )
        sample_df = texts.where(F.pmod(F.xxhash64("id"), F.lit(stride)) == 0)
        scan_results = [
            scan(sample_df, chunk)
            for chunk in _broadcast_in_chunks(undecided.select("pattern", "support"))
        ]
        if not scan_results:
            break
        slots = store(stack([slots, *scan_results]).distinct())
    return slots


def _find_word_mentions(
    texts: DataFrame, words: DataFrame, bootstrap: BootstrapConfig, store: Store
) -> Iterator[DataFrame]:
    """Return all mentions of ``words``, regardless of context, as one DataFrame per broadcast chunk."""
    seed_regex = compile_literal_pattern(bootstrap.seeds)

    def scan(chunk: Broadcast) -> DataFrame:
        def find_spans(text: str) -> Iterator:
            return (
                span
                for span in find_word_spans(text, seed_regex)
                if text[span.start : span.end] in chunk.value
            )

        return store(_extract_mentions(texts, find_spans))

    return map(scan, _broadcast_in_chunks(words.select("value", F.lit(True))))


def _broadcast_in_chunks(pairs: DataFrame) -> Iterator[Broadcast]:
    """Broadcast a materialised key-value table as bounded-size dicts. Each is destroyed when the next is requested."""
    num_chunks = ceil(pairs.count() / STRINGS_PER_SCAN)
    for chunk_index in range(num_chunks):
        columns = (
            pairs.where(F.pmod(F.xxhash64(pairs[0]), F.lit(num_chunks)) == chunk_index)
            .toArrow()
            .to_pydict()
        )
        chunk = pairs.sparkSession.sparkContext.broadcast(dict(zip(*columns.values())))
        yield chunk
        chunk.destroy()


def _map_partitions(
    texts: DataFrame, extract: Callable[[Iterator[dict]], Iterator[dict]], columns: str
) -> DataFrame:
    """Apply ``extract`` to each partition, converting rows to Python objects in small batches to limit memory use."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for rows in batched(
            extract(row for chunk in chunks for row in chunk.to_pylist()),
            16 * _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), schema)
        # Drain the iterator: a Python worker with unread input cannot be reused for another task.
        for _ in chunks:
            pass

    return texts.mapInArrow(process_partition, columns)
