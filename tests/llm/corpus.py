"""Small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stallwise.operators.frames import literal_frame

EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "\x00", "É é \U0001f600", "a" * 3000]
SYLLABLES = {
    "en": ["th", "er", "ing", "an", "ou", "wh", "ly", "ed"],
    "de": ["sch", "ein", "ung", "ü", "keit", "zu", "pf", "ß"],
    "fr": ["eau", "é", "oi", "que", "ç", "aux", "le", "è"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "variant",
    "key",
    "row",
    "count",
    "label",
    "group",
    "draw",
    "place",
    "_lane",
    "_lanes",
    "_result_0",
)


def words(seed: int, count: int, language: str = "en") -> list[str]:
    """Generate random words of one to four syllables from the given language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(seed: int, count: int, language: str = "en") -> str:
    return " ".join(words(seed, count, language))


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a DataFrame from the rows and add ``CONFLICTING_COLUMNS``, each set to its own name."""
    return literal_frame(spark, rows, schema).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def collect_sorted(result: DataFrame) -> list[Row]:
    """Collect rows sorted by ``doc_id``, nulls last, and assert that the extra columns were preserved."""
    rows = sorted(
        result.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0)
    )
    assert len(set(result.columns)) == len(result.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def find_shuffles(result: DataFrame) -> list[str]:
    """Return the shuffle exchange lines of the physical plan."""
    plan = result._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if " Exchange " in line]
