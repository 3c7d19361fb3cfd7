"""Register warehouse tables as SQL views."""

from collections.abc import Sequence

from stallwise.sources.warehouse import Warehouse


class ViewRegistry:
    """Creates and replaces SQL views over a warehouse.

    Without a ``database``, views are temporary and session-scoped. With one, they are persisted in Spark's catalog,
    where dashboards and other applications that share its metastore can query them without this package.
    """

    def __init__(self, warehouse: Warehouse, database: str | None = None):
        self._warehouse = warehouse
        self._database = database and _quote_identifier(database)
        if database:
            warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database}")

    def expose(self, table: str) -> str:
        """Create or replace a view named after ``table`` over its current files, and return the view's SQL identifier."""
        if self._database:
            return self.define(table, self._select_files(table))
        self._warehouse.read(table).createOrReplaceTempView(table)
        return _quote_identifier(table)

    def define(self, view: str, query: str, reads: Sequence[str] = ()) -> str:
        """Create or replace a view and return its SQL identifier.

        The query can reference existing views and the warehouse tables listed in ``reads``.
        """
        if reads:
            query = f"WITH {', '.join(f'{table} AS ({self._select_files(table)})' for table in reads)} {query}"
        view_type, name = (
            ("", f"{self._database}.{_quote_identifier(view)}")
            if self._database
            else ("TEMPORARY", _quote_identifier(view))
        )
        self._warehouse.spark.sql(
            f"CREATE OR REPLACE {view_type} VIEW {name} AS {query}"
        )
        return name

    def _select_files(self, table: str) -> str:
        schema = self._warehouse.schema(table)
        pattern = self._warehouse.glob(table)
        if pattern is None:
            return f"SELECT inline(CAST(array() AS array<{schema.simpleString()}>))"
        return f"SELECT {', '.join(map(_quote_identifier, schema.names))} FROM parquet.{_quote_identifier(pattern)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
