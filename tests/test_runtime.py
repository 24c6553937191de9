"""Test that a cluster's working directory must be on storage shared with the executors."""

import pytest

from beatledger import files, runtime


@pytest.fixture
def cluster(spark, monkeypatch, tmp_path):
    """Return a simulated cluster session whose shared folder is a local directory."""
    monkeypatch.setattr(runtime, "is_single_machine", lambda _: False)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(runtime.SHARED_FOLDER_SETTING, tmp_path.as_uri())
    return session


def test_accepts_mounted_folder(cluster, tmp_path):
    assert runtime.get_shared_folder(cluster) == tmp_path.as_uri()


def test_rejects_folder_inaccessible_to_executors(cluster, monkeypatch):
    monkeypatch.setattr(files, "create_marker", lambda *_: None)
    with pytest.raises(RuntimeError, match="cannot see"):
        runtime.get_shared_folder(cluster)
