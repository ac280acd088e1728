import pytest

from panelcast.llm.rows import BROADCAST_ROWS_CONF


@pytest.fixture
def cluster_routes(spark, tiny_tasks):
    """Extend `tiny_tasks` by disabling broadcasts and making groups span multiple Arrow batches."""
    settings = {
        BROADCAST_ROWS_CONF: "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
