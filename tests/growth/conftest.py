from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from quayside.functions.sizing import TASK_ROWS_SETTING
from quayside.session import session_settings
from quayside.sources.extract import extract_path
from tests.support import DATASETS, sample_extract


@pytest.fixture(scope="session")
def extract(tmp_path_factory):
    """Write a sample of about 50,000 daily keys, in row groups small enough to be split across tasks."""
    extract_dir = str(tmp_path_factory.mktemp("divisible"))
    for dataset in DATASETS:
        table = pq.read_table(extract_path(sample_extract("sf0.01"), dataset))
        pq.write_table(table, extract_path(extract_dir, dataset), row_group_size=1000)
    return extract_dir


@pytest.fixture
def small_tasks(spark):
    """Simulate a large table by sizing tasks so the sample needs far more of them than there are shuffle partitions."""
    with session_settings(
        spark, {TASK_ROWS_SETTING: "2000", "spark.sql.shuffle.partitions": "2"}
    ):
        yield
