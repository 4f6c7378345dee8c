import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tests import samples
from tripmill.operators.joins import BROADCAST_LIMIT_SETTING
from tripmill.session import build_session
from tripmill.sources.files import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.default.parallelism": "4",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, str], None]) -> None:
    """Force the large-input code paths by disabling broadcast joins and partition coalescing."""
    configure(BROADCAST_LIMIT_SETTING, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default config and with `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture
def stopped_at_commit() -> Callable:
    """Return a context manager that injects and expects a crash just before or after the job's n-th commit."""

    @contextmanager
    def crash_at_commit(number: int = 1, after: bool = False) -> Iterator[None]:
        write_text = Folder.write_text
        commit_counter = count(1)

        def write_or_crash(folder: Folder, *args: object, **kwargs: object) -> None:
            should_crash = (
                folder.path.endswith("_commits") and next(commit_counter) == number
            )
            if after or not should_crash:
                write_text(folder, *args, **kwargs)
            if should_crash:
                raise SimulatedCrash("stopped by the test")

        with patch.object(Folder, "write_text", write_or_crash):
            with pytest.raises(
                (SimulatedCrash, StreamingQueryException), match="stopped by the test"
            ):
                yield

    return crash_at_commit


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_data_folder(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"), {})
