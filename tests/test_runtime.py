"""Tests for working storage, small-file I/O and session settings."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest

from isotherm.runtime import files
from isotherm.runtime.session import default_settings
from isotherm.runtime.workspace import (
    materialize,
    new_output_path,
    scratch_folder,
    get_shared_folder,
)


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_mock_session("local[2]", None)
    folder = get_shared_folder(session)
    assert Path(folder).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_output_paths_and_materialized_data_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_output_path(spark, "a").startswith(checkpoint_dir)
    assert new_output_path(spark, "a") != new_output_path(spark, "a")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > checkpoints_before


def test_scratch_folder_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch_folder(spark, "test") as folder:
        Path(folder, "file").touch()
        raise ZeroDivisionError
    assert not Path(folder).exists()
    assert Path(folder).parent.exists()


def test_write_text_overwrites_without_leaving_temp_file(spark, tmp_path):
    path = str(tmp_path / "new" / "note")
    for text in ("a longer first text", "20 °C"):
        files.write_text(spark, path, text)
        assert files.read_text(spark, path) == text
    assert not list(tmp_path.glob("new/*draft*"))


def test_write_text_overwrites_atomically(spark, tmp_path):
    path = tmp_path / "a note"
    texts = ["first", "second"]
    files.write_text(spark, f"file:{path}", texts[0])
    with ThreadPoolExecutor() as pool:
        write_future = pool.submit(
            lambda: [files.write_text(spark, str(path), text) for text in texts * 10]
        )
        while not write_future.done():
            assert path.read_text() in texts
        write_future.result()


def test_write_text_overwrites_via_hadoop_filesystem(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_local_file", lambda *_: None)
    for text in ("a longer first text", "20 °C"):
        files.write_text(spark, str(tmp_path / "note"), text)
        assert files.read_text(spark, str(tmp_path / "note")) == text


def test_default_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with default_settings(spark, {configured_key: "3", unset_key: "1"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "1")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
