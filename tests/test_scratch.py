"""Tests for resolving the shared scratch folder and cleaning up only the current run's folders."""

from types import SimpleNamespace

import pytest

from tillhouse import scratch


def make_stub_session(master, folder):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": folder})


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        scratch.shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_stub_session(master, None))


def test_temporary_folder_cleanup_preserves_unrelated_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "someone else's").write_text("stays")
    with scratch.temporary_folder(spark) as folder:
        assert scratch.materialize(spark.range(3), folder).count() == 3
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]
