from pathlib import Path
from types import SimpleNamespace

import pytest

from stallbook.sources.workspace import materialize, new_temp_path, temporary_table


def session_without_shared_folder(master):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    assert df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_temporary_table_cleans_up_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3), "kept")
    with pytest.raises(KeyError), temporary_table(spark.range(5), "passing") as temp_df:
        assert temp_df.count() == 5
        raise KeyError
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/passing-*"))
    assert materialized_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(session_without_shared_folder(master), "anything")


def test_local_mode_does_not_require_checkpoint_dir():
    session = session_without_shared_folder("local[8]")
    assert new_temp_path(session, "work") != new_temp_path(session, "work")
