"""Convert Python values to Spark literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert nested lists and dicts to a literal of the given type. The optimiser constant-folds the parsing."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sql_literal(value: str | int | bool) -> str:
    """Format a scalar as a Spark SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)
