"""Column expressions for strict parsing of the CSV exports.

Spark's own CSV parser is too permissive for a loader that has to reject malformed records: it accepts stray
quotes, reads ``12,50`` as 1250, drops blank lines and rewrites line breaks inside quoted text.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.functions.numbers import MONEY

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_UNTERMINATED_RECORD = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_RECORD_OR_CRLF = rf"\A{_FIELD}(?:,{_FIELD})*+\r?\z"
_NEXT_FIELD = rf'\G"?+((?<="){_QUOTED_TEXT}|[^,]*+)"?,'

# Accepted format for each type. Money allows at most nine decimal places, ignoring trailing zeros.
_TYPE_PATTERNS = {
    "bigint": r"-?\d++",
    MONEY: r"-?\d++(?:\.\d{1,9}+0*+)?",
    "double": r"-?\d++(?:\.\d++)?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}

# Stricter patterns whose matches always cast successfully. They exclude very long numbers and leap days.
_NON_LEAP_MONTH_DAY = r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_SAFE_TYPE_PATTERNS = {
    "bigint": r"-?\d{1,18}+",
    MONEY: r"-?\d{1,29}+(?:\.\d{1,9}+)?+",
    "double": r"-?\d{1,300}+(?:\.\d++)?+",
    "timestamp_ntz": rf"[1-9]\d\d\d-{_NON_LEAP_MONTH_DAY} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def safe_record_pattern(data_types: Iterable[str]) -> str:
    """Build a regex that matches nearly all valid records with these field types, and no invalid ones."""

    def field_pattern(data_type: str) -> str:
        if data_type == "string":
            return _FIELD
        value_pattern = f"(?:{_SAFE_TYPE_PATTERNS[data_type]})?+"
        return f'(?:"{value_pattern}"|{value_pattern})'

    return rf"\A{','.join(map(field_pattern, data_types))}\z"


def split_record(column: str) -> Column:
    """Split a record into fields and strip their enclosing quotes; null if the quoting is malformed."""
    return F.expr(rf"""CASE
        WHEN NOT (contains({column}, '"') OR contains({column}, '\n') OR contains({column}, '\r'))
            THEN split({column}, ',')
        WHEN {column} RLIKE r'{_RECORD}' THEN regexp_extract_all({column} || ',', r'{_NEXT_FIELD}', 1)
    END""")


def is_well_quoted(column: str) -> Column:
    """Check that a string is exactly one record, with every quote and line break inside a quoted field."""
    text = F.col(column)
    return ~(
        text.contains('"') | text.contains("\n") | text.contains("\r")
    ) | text.rlike(_RECORD)


def has_odd_quotes(column: str) -> Column:
    """Check whether a line has an odd number of quotes, and so may open or close a multiline field."""
    return F.expr(
        f"""(octet_length({column}) - octet_length(replace({column}, '"'))) % 2 = 1"""
    )


def line_flags(column: str) -> dict[str, Column]:
    """Return per-line flags for detecting the boundaries of multiline records.

    ``opens`` is true if the line, parsed as the start of a record, ends inside a quoted field. The other flags parse
    it as the continuation of a quoted field: ``closes`` is true if it ends the record validly, and ``is_mark`` is
    true unless it ends inside a quoted field again.
    """
    line = F.col(column)
    is_odd = has_odd_quotes(column)
    continuation = F.concat(F.lit('"'), line)
    return {
        "is_mark": line.contains('"') & ~continuation.rlike(_UNTERMINATED_RECORD),
        "opens": is_odd & line.rlike(_UNTERMINATED_RECORD),
        "closes": is_odd & continuation.rlike(_RECORD_OR_CRLF),
    }


def field_value_sql(field: str, data_type: str) -> str:
    """Build SQL that parses one field from :func:`split_record`; null if it is empty or invalid for the type."""
    if data_type == "string":
        return f"""CASE WHEN {field} != '' THEN replace({field}, '""', '"') END"""
    value = f"try_cast({field} AS {data_type})"
    finite_check = f" AND abs({value}) < double('inf')" if data_type == "double" else ""
    return rf"CASE WHEN {field} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z'{finite_check} THEN {value} END"
