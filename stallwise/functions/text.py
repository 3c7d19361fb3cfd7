"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.functions.literals import sql_literal

# Characters that end a word, in addition to ASCII whitespace. Apostrophes and digits do not.
WORD_SEPARATORS = '[](){}/|\\<>!?@"^#$&~_,.:;*%+-'

_AFTER_SEPARATOR = r"(?<=[\s" + "".join("\\" + char for char in WORD_SEPARATORS) + "])"
# Fast path for text that ``initcap`` handles correctly: Latin-1 letters except the sharp s, digits and spaces.
_PLAIN_WORDS = r"\A[A-Za-zÀ-Þà-ÿ0-9' ]*+\z"


def capitalise_words_sql(text: str) -> str:
    """SQL that lower-cases a text and upper-cases each word's first character: "VORA-LIM d'ura" is "Vora-Lim D'ura".

    Spark's ``initcap`` only starts a word after a space, which leaves hyphenated names half done.
    """
    words = f"split(lower({text}), {sql_literal(_AFTER_SEPARATOR)})"
    capitalised = f"array_join(transform({words}, word -> overlay(word, upper(left(word, 1)), 1, 1)), '')"
    return (
        f"IF({text} RLIKE {sql_literal(_PLAIN_WORDS)}, initcap({text}), {capitalised})"
    )


def capitalise_words(column: str) -> Column:
    """Apply :func:`capitalise_words_sql` to a column."""
    return F.expr(capitalise_words_sql(f"`{column}`"))


def composite_key(parent_id: str, number: str) -> Column:
    """Build the key ``<parent_id>-<number>``; null if either part is null, so that the not-null tests catch it."""
    return F.concat(parent_id, F.lit("-"), F.col(number).cast("string"))
