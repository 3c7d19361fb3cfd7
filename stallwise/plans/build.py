"""The warehouse build: publish every model and run its data tests."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stallwise.functions.numbers import MONEY
from stallwise.models.catalog import LAYERS, MODELS, BUILD_STAGES, Tables
from stallwise.operators.checks import RESULT_SCHEMA, every_row, run_checks
from stallwise.operators.frames import literal_frame, stack
from stallwise.quality.suite import get_checks_for_models
from stallwise.session import run_concurrently
from stallwise.sources.schemas import RAW_TABLES
from stallwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TEST_RESULTS = "test_results"
OUTCOME_NOTE = "last_build"
INPUTS_NOTE = "last_build_inputs"


@dataclass(frozen=True)
class BuildResult:
    """The models published by a build, their test results and the row counts collected during testing."""

    tables: Tables
    built: Sequence[str]
    results: Sequence[Row]
    row_counts: Mapping[str, int]

    @property
    def failed_models(self) -> list[str]:
        """The models with at least one failed test. Any such model fails the build."""
        return [name for name in self.built if self.failed_tests(name)]

    def failed_tests(self, model: str) -> int:
        """Return the number of failed tests for a model."""
        return sum(
            result.model == model and not result.passed for result in self.results
        )

    def report(self) -> DataFrame:
        """Return each model's layer, status and failed test count, plus its row count and amount total if published."""
        statuses = []
        for name, model in MODELS.items():
            failures = self.failed_tests(name) if name in self.built else None
            status = (
                "skipped" if failures is None else "failed" if failures else "passed"
            )
            statuses.append((name, model.layer, status, failures))
        schema = "model string, layer string, status string, failed_tests bigint"
        row_count = F.when(
            F.col("status") != "skipped", F.zeroifnull("row_count")
        ).alias("row_count")
        return (
            literal_frame(self.tables.spark, statuses, schema)
            .join(self._contents(), "model", "left")
            .select(
                "model", "layer", "status", row_count, "amount_total", "failed_tests"
            )
        )

    def _contents(self) -> DataFrame:
        counts_df = literal_frame(
            self.tables.spark, self.row_counts.items(), "model string, row_count bigint"
        )
        amount_dfs = (
            self.tables[name].selectExpr(
                f"'{name}' AS model",
                "1L AS row_count",
                f"{MODELS[name].amount} AS amount",
            )
            for name in self.built
            if name not in self.row_counts
        )
        totals = F.sum("row_count").alias("row_count"), F.sum(
            F.col("amount").cast(MONEY)
        ).alias("amount_total")
        return stack([counts_df, *amount_dfs]).groupBy("model").agg(*totals)


def build_warehouse(
    read_raw: Callable[[str], DataFrame],
    warehouse: Warehouse,
    gated: bool = True,
    layers: Collection[str] = LAYERS,
) -> BuildResult:
    """Publish staging models as views and all other models as tables, building each from its published inputs.

    With ``gated``, each stage is tested before the next begins, and a model is skipped if an upstream
    model failed or was skipped; its existing table is left unchanged. Otherwise all tests run at the
    end and failures are only recorded. The results overwrite the ``test_results`` table.
    """
    spark = warehouse.spark
    tables = Tables(spark, read_raw)
    built = []
    results = []
    row_counts = {}

    def run_tests(models: Sequence[str]) -> None:
        for result in _run_model_checks(tables, models):
            if result.test_name == "every_row":
                row_counts[result.model] = result.failures
            else:
                results.append(result)

    for stage in BUILD_STAGES:
        passed = set(built) - {result.model for result in results if not result.passed}
        ready = [
            name
            for name in stage
            if MODELS[name].layer in layers and passed.issuperset(MODELS[name].parents)
        ]
        run_concurrently(spark, lambda name: tables.publish(name, warehouse), ready)
        built += ready
        if gated:
            run_tests(ready)
    if not gated:
        run_tests(built)

    build = BuildResult(tables, built, results, row_counts)
    results_draft = warehouse.draft(
        TEST_RESULTS, literal_frame(spark, results, RESULT_SCHEMA)
    )
    outcome = "failed" if build.failed_models else "passed"
    warehouse.publish(
        results_draft,
        notes={OUTCOME_NOTE: outcome, INPUTS_NOTE: _raw_versions(warehouse)},
    )
    if build.failed_models:
        log.log(
            logging.ERROR if gated else logging.WARNING,
            "data tests failed on %s",
            ", ".join(build.failed_models),
        )
    return build


def is_built(warehouse: Warehouse) -> bool:
    """Return whether the last build passed its data tests and no raw table has been loaded since."""
    notes = warehouse.notes
    return notes.get(OUTCOME_NOTE) == "passed" and notes.get(
        INPUTS_NOTE
    ) == _raw_versions(warehouse)


def _raw_versions(warehouse: Warehouse) -> list[int]:
    return [
        warehouse.version(table) for table in warehouse.tables if table in RAW_TABLES
    ]


def _run_model_checks(tables: Tables, models: Sequence[str]) -> list[Row]:
    # Models with an amount column are counted later, in the same scan that computes their total.
    checks = get_checks_for_models(*models) + [
        every_row(name) for name in models if MODELS[name].amount == "NULL"
    ]
    return run_checks(tables, checks).collect() if checks else []
