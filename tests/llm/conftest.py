"""Shared corpus and Spark configuration fixtures for the text operator tests."""

import re

import pytest

from tests.llm import corpora
from tests.support import physical_plan, settings
from wardcast.operators import joins


@pytest.fixture(scope="package", autouse=True)
def narrow_shuffles(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins to exercise the code paths used for large corpora."""
    monkeypatch.setattr(
        joins, "_measured_bytes", lambda df: joins.BROADCAST_THRESHOLD_BYTES + 1
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def shuffle_joins(spark, nothing_is_small, monkeypatch):
    """On write, record each shuffle join's first key and whether AQE split a skewed partition."""
    recorded_joins = []
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def write_spy(df):
        df.collect()
        final_plan = physical_plan(df).split("== Initial Plan ==")[0]
        for skew_flag, join_key in re.findall(
            r"Join(\(skew=true\))? \[(\w+)#", final_plan
        ):
            recorded_joins.append((join_key, bool(skew_flag)))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    skew_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_settings):
        yield recorded_joins


@pytest.fixture(scope="package")
def awkward_docs(spark):
    return corpora.with_conflicting_columns(
        corpora.table(spark, corpora.EDGE_CASE_DOCS)
    )


@pytest.fixture(scope="package")
def no_docs(spark):
    return corpora.table(spark, [])
