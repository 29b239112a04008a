"""Every job runs on input tables that have their schemas but no rows, and returns no rows."""

import os

import pytest

from tidelake.__main__ import jobs


@pytest.fixture(scope="module")
def empty_tables(spark, small_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty_tables")
    for name in os.listdir(small_tables):
        if name.endswith(".parquet"):
            spark.read.parquet(os.path.join(small_tables, name)).limit(0).coalesce(1) \
                .write.parquet(str(folder / name))
    return str(folder)


@pytest.mark.parametrize("name", sorted(jobs()))
def test_job_on_empty_tables(spark, empty_tables, name):
    assert jobs()[name](spark, empty_tables).count() == 0
