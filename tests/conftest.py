import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from tests.helpers import REGION_ROWS, create_df
from tilth.dataset import Dataset
from tilth.jobs.setup import create_warehouse
from tilth.session import build_session
from tilth.warehouse.star import REGIONS
from tilth.warehouse.table import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone with DST and a half-hour offset: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def regions(spark):
    return create_df(spark, REGIONS.layout.schema, REGION_ROWS)


@pytest.fixture
def warehouse(spark, regions, tmp_path):
    """Create an empty warehouse with three regions."""
    return create_warehouse(spark, str(tmp_path / "warehouse"), regions)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small test partitions are not merged into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the per-task size limits so that small inputs exceed the session's shuffle capacity, as at scale."""
    monkeypatch.setattr("tilth.operators.sizing._TASK_FILE_BYTES", 1000)
    monkeypatch.setattr("tilth.operators.sizing._TASK_ROWS", 250)


@pytest.fixture(scope="session")
def sample(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.01"))


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that makes a table's next publish fail once, just before or just ``after`` it commits."""

    def inject_failure(table_name: str, after: bool = False) -> None:
        original_publish = Table.publish

        def failing_publish(table, *args, **kwargs):
            if table.name != table_name:
                return original_publish(table, *args, **kwargs)
            if after:
                original_publish(table, *args, **kwargs)
            monkeypatch.setattr(Table, "publish", original_publish)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Table, "publish", failing_publish)

    return inject_failure


@pytest.fixture
def new_run(monkeypatch):
    """Return a function that simulates a new run, so all existing writes are attributed to a previous run."""
    return lambda: monkeypatch.setattr(
        "tilth.warehouse.table._written_in_this_run", set()
    )


@pytest.fixture(scope="module")
def side_by_side(request):
    """Yield a function that submits ``run(**params)`` to a thread pool for every selected test case in the module.

    On inputs this small, a single case leaves most cores idle. Submitting returns a function that waits for
    the case with the given parameters, then returns its result or raises its exception.
    """
    pool = ThreadPoolExecutor(6)

    def submit_cases(run):
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.module is request.module
        ]
        futures = {frozenset(case.items()): pool.submit(run, **case) for case in cases}
        return lambda **case: futures[frozenset(case.items())].result()

    yield submit_cases
    pool.shutdown(cancel_futures=True)
