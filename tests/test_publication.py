"""Commits are atomic: readers see the complete new version or the previous one, wherever the writer fails."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from leaseframe.folders import Folder
from leaseframe.sinks.publication import VersionedDataset
from tests.building import create_df
from tests.comparing import collect_by_key, values


@pytest.fixture
def publication(spark, tmp_path) -> VersionedDataset:
    """Return a dataset with one committed version, in a folder whose name needs URI escaping."""
    dataset = VersionedDataset(Folder(spark, tmp_path / "a b+c"))
    with dataset.drafting() as draft:
        draft.write(
            "rents",
            create_df(
                spark, "id int, owner string", [(1, "a/b"), (2, None), (3, "c d")]
            ),
            "csv",
            "owner",
        )
        draft.write("totals", create_df(spark, "total int", [(3,)]))
    return dataset


def assert_first_version(dataset: VersionedDataset) -> None:
    version = dataset.current()
    assert collect_by_key(version.read("rents"), "id", "owner") == {
        1: "a/b",
        2: None,
        3: "c d",
    }
    assert values(version.read("totals"), "total") == [3]


def test_read_prunes_files_by_partition(publication):
    version = publication.current()
    assert collect_by_key(
        version.read("rents", parts=["a/b", None]), "id", "owner"
    ) == {1: "a/b", 2: None}
    assert len(version.read("rents", parts=["c d"]).inputFiles()) == 1
    assert version.read("rents", parts=["nobody"]).collect() == []


def test_failure_between_table_writes_commits_neither(spark, publication):
    with pytest.raises(PySparkException), publication.drafting() as draft:
        draft.write("totals", create_df(spark, "total int", [(99,)]))
        assert_first_version(publication)
        draft.write("rents", spark.range(3).selectExpr("id / 0 AS id"))
    assert_first_version(publication)


def test_truncated_manifest_is_skipped_and_does_not_block_next_commit(
    spark, publication, monkeypatch
):
    original_write_file = Folder.write_file

    def write_half_then_fail(folder: Folder, name: str, content: bytes) -> str:
        original_write_file(folder, name, content[: len(content) // 2])
        raise OSError("made-up loss of the connection")

    with monkeypatch.context() as patch, pytest.raises(
        OSError
    ), publication.drafting() as draft:
        patch.setattr(Folder, "write_file", write_half_then_fail)
        draft.write("totals", create_df(spark, "total int", [(99,)]))
    assert_first_version(publication)

    old_version_df = publication.current().read("totals")
    with publication.drafting() as draft:
        draft.write("totals", create_df(spark, "total int", [(4,)]))
    assert values(publication.current().read("totals"), "total") == [4] and values(
        old_version_df, "total"
    ) == [3]


def test_orphan_files_are_ignored_and_missing_file_raises(publication):
    file = Path(publication.current().files("totals")[0])
    shutil.copyfile(file, file.with_name("part-from-a-late-task.parquet"))
    assert_first_version(publication)
    file.unlink()
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        publication.current().read("totals")


def test_copied_dataset_is_self_contained_and_empty_dataset_has_no_version(
    spark, publication, tmp_path
):
    copied_dataset = VersionedDataset(
        Folder(spark, shutil.copytree(publication.folder.path, tmp_path / "copy"))
    )
    assert all(
        "/copy/" in file for file in copied_dataset.current().read("rents").inputFiles()
    )
    with pytest.raises(FileNotFoundError):
        VersionedDataset(Folder(spark, tmp_path / "nothing")).current()


def test_small_partitions_share_files_and_can_be_read_individually(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 500, 1)) AS owner"
    )
    dataset = VersionedDataset(Folder(session, tmp_path / "a b+c"))
    with dataset.drafting() as draft:
        draft.write_ranges("ordered", df, "owner", ["id"])
        draft.write_ranges("unordered", df, "owner")
        draft.write_ranges("empty", df.filter("false"), "owner")
    version = dataset.current()
    owner_by_id = collect_by_key(df, "id", "owner")
    for name in ("ordered", "unordered"):
        assert len(version.files(name)) <= 8 and len(
            version.files(name, [250])
        ) <= 2 < len(version.files(name, [0]))
        for partition_values in ([0], [250], [None, 499], [1], [404_000]):
            expected = {
                row_id: owner
                for row_id, owner in owner_by_id.items()
                if owner in partition_values
            }
            assert (
                collect_by_key(version.read(name, partition_values), "id", "owner")
                == expected
            )
    assert version.read("empty", [0]).collect() == version.read("empty").collect() == []
