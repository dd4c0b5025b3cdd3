"""Shared fixtures for Spark sessions, test data directories and query results."""

import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from searoom.queries import catalogue
from searoom.session import build_session
from searoom.sources.store import Store
from tests.awkward import write_edge_case_tables
from tests.comparing import to_arrow_table

# Query planning dominates runtime on small data, so run several queries concurrently.
PARALLEL_QUERIES = 6


@pytest.fixture(scope="session")
def session() -> SparkSession:
    spark = build_session(local_cores=min(os.cpu_count(), 8))
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    return spark


@pytest.fixture(scope="session")
def spark(session: SparkSession) -> SparkSession:
    """Create a session for tiny datasets, where whole-stage codegen costs more than it saves."""
    test_session = session.newSession()
    test_session.conf.set("spark.sql.shuffle.partitions", 2)
    test_session.conf.set("spark.sql.codegen.wholeStage", False)
    return test_session


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(
    sample_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, Path]:
    edge_case_dir = write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    return {
        "sample": sample_root / "sf0.01",
        "large": sample_root / "sf0.1",
        "awkward": edge_case_dir,
    }


@pytest.fixture(scope="session")
def output_root(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Create the output root for ``answers``, which uses a subdirectory per query and dataset."""
    return tmp_path_factory.mktemp("outputs")


def writes_tables(query: str) -> bool:
    return "output_dir" in inspect.signature(catalogue()[query]).parameters


@pytest.fixture(scope="session")
def answers(
    request: pytest.FixtureRequest,
    session: SparkSession,
    data_dirs: dict[str, Path],
    output_root: Path,
) -> Iterator[Callable[[str, str], pa.Table]]:
    """Run the queries for all selected tests parametrized by ``query`` and ``data``.

    The session uses an unusual time zone because results must not depend on it.
    """
    spark = session.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")

    def run_query(query: str, data: str) -> pa.Table:
        options = (
            {"output_dir": str(output_root / query / data)}
            if writes_tables(query)
            else {}
        )
        return to_arrow_table(
            catalogue()[query](spark, str(data_dirs[data]), **options)
        )

    callspecs = (
        item.callspec for item in request.session.items if "answer" in item.fixturenames
    )
    cases = dict.fromkeys(
        (spec.params["query"], spec.params["data"]) for spec in callspecs
    )
    with ThreadPoolExecutor(PARALLEL_QUERIES) as pool:
        futures = {case: pool.submit(run_query, *case) for case in cases}
        yield lambda query, data: futures[query, data].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def start_queries_early(request: pytest.FixtureRequest) -> None:
    """Submit the queries at session start so they run concurrently with the other tests."""
    if any("answer" in item.fixturenames for item in request.session.items):
        request.getfixturevalue("answers")


@pytest.fixture
def answer(answers: Callable[[str, str], pa.Table], query: str, data: str) -> pa.Table:
    """Return the result of the test's ``query`` on the dataset named by ``data``."""
    return answers(query, data)


@pytest.fixture
def data_dir(data_dirs: dict[str, Path], data: str) -> Path:
    return data_dirs[data]
