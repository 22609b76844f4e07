import os
from contextlib import ExitStack
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace.session import build_session, changed_settings
from tests.support.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.ui.retainedExecutions": "5",
        "spark.sql.shuffle.partitions": "2",
        # A large, half-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("millrace tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Return the directory of generated sample tables, each with a few thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the generated tables in sf0.01",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def data_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory containing the sample tables plus handwritten edge-case rows."""
    output_dir = tmp_path_factory.mktemp("tables")
    for name in EDGE_CASE_ROWS:
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS[name], sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a session setting for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            changed_settings(spark, {key: value})
        )


@pytest.fixture
def many_partitions(setting):
    """Force even small shuffles to use multiple partitions."""
    setting("spark.sql.shuffle.partitions", 7)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(autouse=True)
def no_stream_outlives_its_test(request):
    yield
    if "spark" in request.fixturenames:
        for query in request.getfixturevalue("spark").streams.active:
            query.stop()
