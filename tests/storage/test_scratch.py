from unittest.mock import Mock

import pytest

from obsflow.storage.scratch import cached, materialise, scratch_folder
from tests.support.compare import values


def test_materialise_writes_to_checkpoint_dir(spark):
    materialised_df = materialise(spark.range(3), "numbers")

    assert values(materialised_df, "id") == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialised_df.inputFiles()
    )


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session, "numbers")


def test_cached_unpersists_on_exception(spark):
    with pytest.raises(ValueError), cached(spark.range(3)) as df:
        raise ValueError
    assert not df.is_cached
