"""Parse CSV records into typed columns and assign a rejection reason to invalid records.

Fields map to a table's columns by position. A record's ``reason`` is null if it is valid, 'shape' if
it has malformed quoting or the wrong number of fields, and otherwise 'value', in which case
``column_name`` is the first column that fails type conversion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.csv import field_value_sql, safe_record_pattern, split_record
from stallwise.functions.literals import nested_literal
from stallwise.sources.schemas import SOURCE_TABLES, TEXT

_CHECKED_TYPES = sorted(
    {data_type for columns in SOURCE_TABLES.values() for data_type in columns.values()}
    - {TEXT}
)


def with_fields(records_df: DataFrame) -> DataFrame:
    """Split ``record_text`` into a ``fields`` array, which is null if the quoting is malformed."""
    # Exploding a one-element array prevents the optimiser from inlining the split into every downstream filter.
    return records_df.withColumn(
        "fields", F.explode(F.array(split_record("record_text")))
    )


def expected_column_names() -> Column:
    """Return the expected column names for each row's ``source_table``."""
    return _lookup_by_source_table(
        {table: list(columns) for table, columns in SOURCE_TABLES.items()}
    )


def decode(records_df: DataFrame, table: str) -> DataFrame:
    """Parse one table's records, adding ``fields``, the typed columns, ``column_name`` and ``reason``."""
    fields = {
        column: f"get(fields, {index})"
        for index, column in enumerate(SOURCE_TABLES[table])
    }
    casts = [
        f"{field_value_sql(fields[column], dtype)} AS {column}"
        for column, dtype in SOURCE_TABLES[table].items()
    ]
    type_checks = [
        f"IF({column} IS NULL AND {fields[column]} != '', '{column}', NULL)"
        for column, dtype in SOURCE_TABLES[table].items()
        if dtype != TEXT
    ]
    invalid_column_sql = f"coalesce({', '.join([*type_checks, 'string(NULL)'])})"
    return _with_rejection_reason(
        with_fields(records_df).selectExpr("*", *casts),
        str(len(fields)),
        invalid_column_sql,
    )


def filter_suspect_records(records_df: DataFrame) -> DataFrame:
    """Return potentially invalid records of known tables, using one regex match to skip the rest without parsing."""
    cases = " ".join(
        f"WHEN '{table}' THEN record_text NOT RLIKE r'{safe_record_pattern(columns.values())}'"
        for table, columns in SOURCE_TABLES.items()
    )
    return records_df.filter(f"CASE source_table {cases} END")


def validate_records(records_df: DataFrame) -> DataFrame:
    """Add ``column_name`` and ``reason`` to records of any ``source_table`` in one pass, dropping unknown tables."""
    parsed_df = with_fields(
        records_df.filter(F.col("source_table").isin(*SOURCE_TABLES))
    ).withColumns(
        {
            "names": expected_column_names(),
            "kinds": _lookup_by_source_table(
                {
                    table: list(columns.values())
                    for table, columns in SOURCE_TABLES.items()
                }
            ),
        }
    )
    cases = " ".join(
        f"WHEN '{dtype}' THEN {field_value_sql('field', dtype)} IS NULL"
        for dtype in _CHECKED_TYPES
    )
    errors = f"zip_with(fields, kinds, (field, kind) -> kind != '{TEXT}' AND field != '' AND CASE kind {cases} END)"
    result_df = _with_rejection_reason(
        parsed_df, "size(names)", f"get(names, int(array_position({errors}, true)) - 1)"
    )
    return result_df.drop("fields", "names", "kinds")


def _with_rejection_reason(
    records_df: DataFrame, num_fields: str, invalid_column_sql: str
) -> DataFrame:
    flagged_df = records_df.selectExpr(
        "*",
        f"IF(size(fields) = {num_fields}, {invalid_column_sql}, NULL) AS column_name",
    )
    reason = f"CASE WHEN NOT size(fields) <=> {num_fields} THEN 'shape' WHEN column_name IS NOT NULL THEN 'value' END"
    return flagged_df.selectExpr("*", f"{reason} AS reason")


def _lookup_by_source_table(values_by_table: dict[str, list[str]]) -> Column:
    return nested_literal(values_by_table, "map<string, array<string>>")[
        F.col("source_table")
    ]
