"""Tests that intermediate data is written to the cluster's configured shared directory."""

from types import SimpleNamespace

import pytest

from loanfold.session import SHARED_DIR_SETTING, materialize, get_shared_dir


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get(SHARED_DIR_SETTING) in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_temp_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
