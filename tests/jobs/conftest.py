"""Fixtures that run jobs on the TEST_DATA_DIR folder named by a module's ``TABLES``, or on small synthetic tables.

Jobs listed in a module's ``JOBS`` are started concurrently before its tests run.
"""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.jobs.odd_tables import build_tables
from tests.support import CachedJobRunner


@pytest.fixture(scope="module")
def input_dir(request, spark, tmp_path_factory):
    dataset_name = request.config.getoption("--tables") or getattr(
        request.module, "TABLES", "built"
    )
    if dataset_name == "built":
        return build_tables(tmp_path_factory.mktemp("tables"))
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture(scope="module")
def runs(request, spark, input_dir, tmp_path_factory):
    pool = ThreadPoolExecutor(max_workers=6)
    runner = CachedJobRunner(spark, input_dir, tmp_path_factory.mktemp("outputs"), pool)
    if not request.config.getoption("-k"):
        for job in request.module.JOBS:
            runner.start(job)
    yield runner
    pool.shutdown(cancel_futures=True)
