"""The daily refresh: load an export, build and test the models, train the forecast and publish it."""

import logging
import time
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from stallwise.forecast import categories
from stallwise.ingest.export import Export, RejectedData
from stallwise.ingest.loader import load_export
from stallwise.models import staging
from stallwise.models.catalog import LAYERS, MODELS, WEEKLY_MART, get_layer_models
from stallwise.plans.build import build_warehouse
from stallwise.sources.schemas import RAW_TABLES
from stallwise.sources.views import ViewRegistry
from stallwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RETRIES, RETRY_DELAY_SECONDS = 2, 300
PROGRESS_NOTE, VIEWS_NOTE = "daily_refresh", "staging_views"
_RETRYABLE_ERRORS = (PySparkException, Py4JJavaError, OSError)


def refresh(
    export: Export,
    warehouse: Warehouse,
    retries: int = RETRIES,
    retry_delay: float = RETRY_DELAY_SECONDS,
    stop_before_marts: bool = False,
) -> None:
    """Run the load, build, train and publish stages in order, each only after the previous one succeeds.

    Completed stages are checkpointed in the warehouse. If the last run used the same files and did not
    finish, this run resumes at the incomplete stage; otherwise it does a full refresh. A failed stage
    is retried up to ``retries`` times before its error is raised. Rejected loads are retried too, to allow
    for late-arriving files, but failed data tests are not, since they would fail again. ``stop_before_marts``
    ends the run partway through the build, after the core tables are written and before anything the
    dashboard reads has changed.
    """
    fingerprint = export.fingerprint(warehouse.spark)
    progress = warehouse.notes.get(PROGRESS_NOTE, {})
    should_resume = (
        progress.get("export") == fingerprint and "publish" not in progress["finished"]
    )
    finished = progress["finished"] if should_resume else []
    if progress and not should_resume:
        warehouse.publish(notes={PROGRESS_NOTE: {}})

    def load() -> None:
        nonlocal fingerprint
        fingerprint = export.fingerprint(warehouse.spark)
        _load(export, warehouse)

    stages = {
        "load": load,
        "build": lambda: _build(
            warehouse, LAYERS[:-1] if stop_before_marts else LAYERS
        ),
        "train": lambda: _train(warehouse),
        "publish": lambda: categories.publish_views(warehouse),
    }
    for stage, run in stages.items():
        if stage in finished:
            log.info("%s is already finished", stage)
            continue
        start_time = time.monotonic()
        _run_with_retries(stage, run, retries, retry_delay)
        log.info("%s took %.1f seconds", stage, time.monotonic() - start_time)
        if stage == "build" and stop_before_marts:
            return
        finished.append(stage)
        warehouse.publish(
            notes={PROGRESS_NOTE: {"export": fingerprint, "finished": finished}}
        )


def publish_staging_views(warehouse: Warehouse) -> None:
    """Save the staging view SQL in the warehouse metadata, replacing any previous definitions.

    The views reference the raw tables by name and store no data, so :func:`attach` exposes the raw tables as of the call.
    """
    views = {model: staging.view_sql(model) for model in get_layer_models("staging")}
    if warehouse.notes.get(VIEWS_NOTE) != views:
        warehouse.publish(notes={VIEWS_NOTE: views})


def attach(warehouse: Warehouse) -> None:
    """Register every warehouse table and the published staging and forecast views for SQL in this session."""
    _register_views(warehouse, set(warehouse.tables), with_staging=True)


def share(warehouse: Warehouse, database: str, with_staging: bool = False) -> None:
    """Point the views in a catalog database at the current snapshot of the tables and the forecast.

    Readers are isolated from later runs, including failed ones, until this is called again.
    Raw tables are excluded so that dashboards are built on the models. Staging views expose every
    customer, so they are also excluded unless ``with_staging`` is set.
    """
    _register_views(
        warehouse, set(warehouse.tables) - RAW_TABLES.keys(), with_staging, database
    )


def _register_views(
    warehouse: Warehouse,
    tables: set[str],
    with_staging: bool,
    database: str | None = None,
) -> None:
    registry = ViewRegistry(warehouse, database)
    for table in tables:
        registry.expose(table)
    for model, query in warehouse.notes.get(VIEWS_NOTE, {}).items():
        if with_staging and set(warehouse.tables).issuperset(MODELS[model].inputs):
            registry.define(model, query, reads=MODELS[model].inputs)
    if {categories.MODEL_TABLE, WEEKLY_MART} <= tables:
        categories.publish_views(warehouse, database)


def _load(export: Export, warehouse: Warehouse) -> None:
    result = load_export(export, warehouse)
    if not result.succeeded:
        errors = [
            f"{table} {status}"
            for table, status in result.statuses.items()
            if status in ("missing", "failed")
        ]
        raise RejectedData(", ".join(errors))


def _build(warehouse: Warehouse, layers: tuple[str, ...]) -> None:
    publish_staging_views(warehouse)
    build = build_warehouse(warehouse.read, warehouse, layers=layers)
    if build.failed_models:
        raise RejectedData(f"data tests failed on {', '.join(build.failed_models)}")


def _train(warehouse: Warehouse) -> None:
    categories.train(warehouse.read(WEEKLY_MART), warehouse)


def _run_with_retries(
    stage: str, run: Callable[[], object], retries: int, delay: float
) -> None:
    retryable_errors = (
        (*_RETRYABLE_ERRORS, RejectedData) if stage == "load" else _RETRYABLE_ERRORS
    )
    for _ in range(retries):
        try:
            run()
            return
        except retryable_errors as error:
            log.warning(
                "%s failed and will be tried again in %s seconds: %s",
                stage,
                delay,
                error,
            )
            time.sleep(delay)
    run()
