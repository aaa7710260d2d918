"""Tests for staging file cleanup and efficient reads of long version histories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from playledger.runtime import release_staged, staged, run_staged_step
from playledger.sources.files import HadoopFileSystem
from playledger.sources.versions import VersionedFolders


def local(uri):
    return Path(urlparse(uri).path)


def folder_of(rows):
    return local(rows.inputFiles()[0]).parent


# DataFrame stub for tests that only need the output folder to be created.
STUB_DF = SimpleNamespace(
    write=SimpleNamespace(parquet=lambda path: local(path).mkdir(parents=True))
)


def commit_versions(folders, count):
    for _ in range(count):
        with folders.transaction("batch") as transaction:
            transaction.write("table", STUB_DF)


def test_staged_step_deletes_intermediates_and_keeps_input_and_result(spark):
    staging_folders = []

    def double_ids(rows):
        first_df = staged(rows.selectExpr("2 * id AS id"))
        second_df = run_staged_step(lambda: first_df)
        staging_folders.extend(map(folder_of, (first_df, second_df)))
        release_staged(first_df)
        return second_df

    source_df = staged(spark.range(3))
    result_df = run_staged_step(double_ids, source_df)
    assert not any(folder.exists() for folder in staging_folders)
    assert sorted(row.id for row in result_df.union(source_df).collect()) == [
        0,
        0,
        1,
        2,
        2,
        4,
    ]


def test_failed_step_deletes_staging_files(spark):
    staging_folders = []

    def stage_and_fail():
        staging_folders.append(folder_of(staged(spark.range(3))))
        raise RuntimeError("simulated failure")

    with pytest.raises(RuntimeError, match="simulated failure"):
        run_staged_step(stage_and_fail)
    assert not staging_folders[0].exists()


def test_history_avoids_listing_superseded_versions(spark, tmp_path, monkeypatch):
    folders = VersionedFolders(spark, str(tmp_path))
    commit_versions(folders, 310)
    entries, list_names = [], HadoopFileSystem.names
    monkeypatch.setattr(
        HadoopFileSystem,
        "names",
        lambda *args: entries.extend(list_names(*args)) or list_names(*args),
    )
    live_versions = folders.history(
        "table", lambda version: 2 if version.number == 309 else version.number
    )
    assert [version.number for version in live_versions] == [310, 309, 1]
    assert len(entries) < 120
    assert len(folders.folders_before("table", folders.latest("table"))) == 309


@pytest.mark.parametrize("number", [98, 250, 9_998, 1_999_998])
def test_version_order_survives_folder_sharding_and_failed_writes(
    spark, tmp_path, number
):
    token = "0" * 32
    (tmp_path / "table" / f"{number:010d}-unshelved-{token}").mkdir(parents=True)
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / token).touch()
    folders = VersionedFolders(spark, str(tmp_path))
    commit_versions(folders, 1)
    with pytest.raises(RuntimeError), folders.transaction("failed") as transaction:
        transaction.write("table", STUB_DF)
        raise RuntimeError("simulated crash")
    assert folders.latest("table").number == number + 1
    commit_versions(folders, 2)
    actual = [
        (version.number - number, version.label) for version in folders.history("table")
    ]
    assert actual == [(3, "batch"), (2, "batch"), (1, "batch"), (0, "unshelved")]
