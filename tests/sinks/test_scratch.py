from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cdcmart.sinks.scratch import materialize, materialized, new_scratch_path


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_checkpoint_dir(spark):
    assert get_input_dir(materialize(spark.range(3), "test")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_materialized_context_removes_only_its_own_dir(spark):
    other_df = materialize(spark.range(3), "test")
    with materialized(other_df, "test") as df:
        scratch_dir = get_input_dir(df)
        assert df.count() == 3
    assert not scratch_dir.exists()
    assert other_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "spark://master:7077"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "test")
