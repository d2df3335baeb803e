"""Session helpers: shared working folders and input rebalancing."""

from __future__ import annotations

import os

from cadence.session import run_dir, shared_dir, spread


def test_run_folders_live_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    for path in (first, second):
        assert path.startswith(base)
        assert os.path.isdir(path.removeprefix("file:"))


def test_spread_only_rebalances_skinny_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(wide) is wide
    skinny = spark.range(0, 1000, numPartitions=1)
    rebalanced = spread(skinny)
    assert rebalanced.rdd.getNumPartitions() == cores
    assert rebalanced.count() == 1000
