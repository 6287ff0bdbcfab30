from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from routebook.parallel import run_in_parallel
from routebook.scratch import materialized, scratch_space, get_scratch_root
from routebook.session import MAX_PARTITIONS, UNKNOWN_SIZE, configure_shuffle_partitions


def local(uri):
    return Path(urlparse(uri).path)


def get_input_dir(df):
    return local(df.inputFiles()[0]).parent


def test_materialized_results_stay_in_scratch_root_until_their_scope_exits(spark):
    with scratch_space():
        outer_df = materialized(spark.range(3))
        with scratch_space():
            inner_dfs = run_in_parallel(spark, [partial(materialized, outer_df)] * 2)
            assert [df.count() for df in inner_dfs] == [3, 3]
        assert not any(get_input_dir(df).exists() for df in inner_dfs)
        assert get_input_dir(outer_df).parent == local(get_scratch_root(spark))
        assert outer_df.count() == 3
    assert not get_input_dir(outer_df).exists()


def test_failed_materialization_is_cleaned_up(spark):
    paths_before = set(local(get_scratch_root(spark)).iterdir())
    with pytest.raises(PySparkException), scratch_space():
        materialized(
            spark.range(1, numPartitions=1).selectExpr("int(raise_error('stop')) AS n")
        )
    assert set(local(get_scratch_root(spark)).iterdir()) == paths_before


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    conf = {"spark.checkpoint.dir": "hdfs:///scratch/"}
    assert (
        get_scratch_root(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///scratch"
    )


@pytest.mark.parametrize(
    ("extract_bytes", "partitions"),
    [
        (2**20, None),
        (2**40, "4096"),
        (2**60, str(MAX_PARTITIONS)),
        (UNKNOWN_SIZE, None),
    ],
)
def test_configures_shuffle_once_and_only_for_large_extracts(
    spark, extract_bytes, partitions
):
    session = spark.newSession()
    configure_shuffle_partitions(session, extract_bytes)
    configure_shuffle_partitions(session, extract_bytes * 2)
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    assert session.conf.get(setting, None) == partitions
