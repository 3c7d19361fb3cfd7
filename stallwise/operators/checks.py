"""Declarative data tests that share one scan per tested table and one large shuffle. Parent tables are also scanned.

Each check defines a SQL expression that yields a value per row. The values of all checks are counted in
one aggregation, and a value is a violation if its count exceeds the check's threshold and it has no
matching parent row. Unlike a join or a window, counting pre-aggregates hot keys before the shuffle.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.literals import sql_literal
from stallwise.operators.frames import stack

RESULT_SCHEMA = "model string, test_name string, column_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    """A single data test. Create instances with the factory functions below.

    ``counted`` is a SQL expression for the string value to count, or null to skip the row. The failure count
    is the number of violating rows if ``fails_by_row`` is set, otherwise the number of distinct violating values.
    """

    model: str
    test_name: str
    column_name: str
    counted: str
    tolerated: int = 0
    fails_by_row: bool = False
    parent: str | None = None
    parent_column: str | None = None


def not_null(model: str, column: str) -> Check:
    """Check that the column contains no nulls."""
    return Check(
        model,
        "not_null",
        column,
        f"IF(`{column}` IS NULL, 'null', NULL)",
        fails_by_row=True,
    )


def unique(model: str, column: str) -> Check:
    """Check that the column contains no duplicates. Nulls are ignored."""
    return Check(model, "unique", column, f"string(`{column}`)", tolerated=1)


def unique_together(model: str, *columns: str) -> Check:
    """Check that the columns form a unique composite key, treating null as a value."""
    # Length-prefix each part so that different keys never encode to the same string.
    parts = ", ".join(
        f"coalesce(length(string(`{column}`)) || ':' || string(`{column}`), '-')"
        for column in columns
    )
    return Check(
        model,
        "unique_together",
        ",".join(columns),
        f"concat_ws(',', {parts})",
        tolerated=1,
    )


def accepted_values(model: str, column: str, values: Iterable[str | int]) -> Check:
    """Check that every value is in ``values``. Nulls are ignored."""
    allowed = ", ".join(map(sql_literal, values))
    return Check(
        model,
        "accepted_values",
        column,
        f"IF(`{column}` NOT IN ({allowed}), string(`{column}`), NULL)",
    )


def relationship(
    model: str, column: str, parent: str, parent_column: str | None = None
) -> Check:
    """Check referential integrity against ``parent_column``, which defaults to ``column``. Nulls are ignored."""
    key_sql = f"string(`{column}`)"
    return Check(
        model,
        "relationships",
        column,
        key_sql,
        fails_by_row=True,
        parent=parent,
        parent_column=parent_column or column,
    )


def every_row(model: str) -> Check:
    """Create a pseudo-check that reports the model's row count as 'failures', reusing the scan of its other checks."""
    return Check(model, "every_row", "*", "'row'", fails_by_row=True)


def find_failing_values(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return each violating ``value`` as a string, with its ``model``, ``column_name`` and ``row_count``."""
    labels = [
        f"{_check_attribute_sql(checks, name)} AS {name}"
        for name in ("model", "column_name")
    ]
    return _find_violations(tables, checks).selectExpr(*labels, "value", "row_count")


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one ``RESULT_SCHEMA`` row for each, whether it passes or fails."""
    violations = _find_violations(tables, checks)
    failures = violations.selectExpr(
        "check_no",
        f"IF({_check_attribute_sql(checks, 'fails_by_row')}, row_count, 1) AS failures",
    )
    zero_counts = violations.sparkSession.range(
        len(checks), numPartitions=1
    ).selectExpr("int(id) check_no", "0L failures")
    totals = (
        stack([failures, zero_counts])
        .groupBy("check_no")
        .agg(F.sum("failures").alias("failures"))
    )
    labels = [
        f"{_check_attribute_sql(checks, name)} AS {name}"
        for name in ("model", "test_name", "column_name")
    ]
    return totals.selectExpr(*labels, "failures", "failures = 0 AS passed")


def count_nulls(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return ``model``, ``column_name``, ``null_rows`` and ``total_rows`` for each checked column."""

    def count_model_nulls(model: str) -> DataFrame:
        columns = [check.column_name for check in checks if check.model == model]
        counts_sql = ", ".join(
            f"'{column}', count(*) - count(`{column}`)" for column in columns
        )
        counts = tables[model].selectExpr(
            f"map({counts_sql}) AS nulls", "count(*) AS total_rows"
        )
        return counts.selectExpr(
            f"'{model}' AS model",
            "explode(nulls) AS (column_name, null_rows)",
            "total_rows",
        )

    return stack(map(count_model_nulls, dict.fromkeys(check.model for check in checks)))


def find_duplicate_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return the keys that fail :func:`unique_together`, in their original columns, with their count ``n``."""
    return df.groupBy(*columns).agg(F.count("*").alias("n")).filter("n > 1")


def _find_violations(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return each violating ``value`` with its ``row_count`` and the index of the failed check, ``check_no``."""
    indexed_checks = list(enumerate(checks))
    value_dfs = []
    for model in dict.fromkeys(check.model for check in checks):
        structs = [
            f"({i} AS check_no, {check.counted} AS value)"
            for i, check in indexed_checks
            if check.model == model
        ]
        value_dfs.append(
            tables[model].selectExpr(
                f"inline(array({', '.join(structs)}))", "false AS vouches"
            )
        )
    for i, check in indexed_checks:
        if check.parent:
            parent_key = f"string(`{check.parent_column}`) AS value"
            value_dfs.append(
                tables[check.parent].selectExpr(
                    f"{i} AS check_no", parent_key, "true AS vouches"
                )
            )
    return (
        stack(value_dfs)
        .filter("value IS NOT NULL")
        .groupBy("check_no", "value")
        .agg(F.count("*").alias("row_count"), F.max("vouches").alias("vouched"))
        .filter(
            f"NOT vouched AND row_count > {_check_attribute_sql(checks, 'tolerated')}"
        )
    )


def _check_attribute_sql(checks: Sequence[Check], attribute: str) -> str:
    """Return a SQL expression that looks up an attribute of the check at index ``check_no``."""
    return f"array({', '.join(sql_literal(getattr(check, attribute)) for check in checks)})[check_no]"
