"""Cluster sizing suggestions scale with the input and never starve the cores."""

import pytest

from rollbook.session import cluster_settings

TB = 1024 ** 4


def test_large_input_keeps_partitions_small():
    conf = cluster_settings(100 * TB, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 51_200
    assert int(conf["spark.sql.files.maxPartitionBytes"]) == 256 * 1024 ** 2


def test_mid_input_scales_with_size():
    conf = cluster_settings(10 * TB, 800)
    assert int(conf["spark.sql.shuffle.partitions"]) == 5120


def test_small_input_keeps_two_waves():
    assert cluster_settings(0, 16)["spark.sql.shuffle.partitions"] == "32"


def test_many_cores_get_two_waves():
    assert cluster_settings(TB, 40_000)["spark.sql.shuffle.partitions"] == "80000"


@pytest.mark.parametrize("args", [(-1, 8), (10, 0)])
def test_rejects_bad_arguments(args):
    with pytest.raises(ValueError):
        cluster_settings(*args)
