import contextlib
import os
from pathlib import Path

import pytest

from patronmart import build_session, clock
from patronmart.crosscheck import REPORT_DATE
from tests.shops import generate_dirty_shop, write_shop


@pytest.fixture(scope="session", autouse=True)
def pinned_today():
    """Pin the default as-of date to the extraction date of the sample datasets."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(clock.TODAY_ENV_VAR, REPORT_DATE.isoformat())
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Simulate large-table plans by disabling auto broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def shuffled_bytes(spark, as_if_large):
    """Return a function that measures the shuffle bytes a job writes under large-table settings."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            with contextlib.suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    def measure(job) -> int:
        existing_files = get_file_sizes()
        job()
        return sum(
            size
            for path, size in get_file_sizes().items()
            if path not in existing_files
        )

    return measure


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("messy"), **generate_dirty_shop(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(tmp_path_factory):
    """Return a shop dataset writer. Master tables default to one customer A and one product G."""

    def write(**tables: list[dict]) -> str:
        default_tables = {
            "customers": [{"customer": "A"}],
            "goods_work": [{"goods": "G"}],
        }
        return write_shop(tmp_path_factory.mktemp("shop"), **(default_tables | tables))

    return write
