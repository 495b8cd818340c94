"""Tests that materialized stages run as compiled code in any Spark session, not only the one built by the CLI."""

import pytest
from pyspark.sql import DataFrameWriter

from tabstat.scratch import materialize
from tests.support import record_results

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize(("own", "used"), [("65535", "8000"), ("4000", "4000")])
def test_materialize_caps_huge_method_limit_and_restores_session_conf(
    cluster, monkeypatch, own, used
):
    cluster.conf.set(HUGE_METHOD_LIMIT_KEY, own)
    limits = record_results(
        monkeypatch,
        DataFrameWriter,
        "parquet",
        lambda _: cluster.conf.get(HUGE_METHOD_LIMIT_KEY),
    )
    assert materialize(cluster.range(3)).count() == 3
    assert limits == [used] and cluster.conf.get(HUGE_METHOD_LIMIT_KEY) == own
