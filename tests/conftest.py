import pytest
from logkeep.session import get_spark


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_spark(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def pytest_generate_tests(metafunc):
    if marker := metafunc.definition.get_closest_marker("query"):
        metafunc.parametrize("query", marker.args)
        metafunc.parametrize("dataset", marker.kwargs.get("on", ["sample", "odd"]))
