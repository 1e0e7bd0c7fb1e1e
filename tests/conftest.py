import pytest
from pyspark.sql import SparkSession

from tests.odd_inputs import generate_edge_case_tables
from tests.support import LARGE_INPUT_SETTINGS, settings, write_inputs


@pytest.fixture(scope="session")
def spark():
    """Create a session with a large UTC offset, since results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", 3)
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large_plans(spark):
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request, spark):
    with settings(spark, LARGE_INPUT_SETTINGS if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def folder(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "output")
