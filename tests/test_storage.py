from pathlib import Path
from types import SimpleNamespace

import pytest

from codeledger.frames import collect_summary, local_frame, run_concurrently
from codeledger.sources.scratch import (
    SHARED_FOLDER_SETTING,
    create_scratch_folder,
    scratch_scope,
)
from codeledger.sources.tables import PartitionedTable
from tests.support.compare import assert_rows

SCHEMA = {"label": "string", "n": "bigint"}
LABELS = ["018", "18", "", " 1 ", "../up", "a=b%41", "{x}*", "2024-01-01", "é", "null"]


def test_partition_values_round_trip_as_strings(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "[table]"), SCHEMA, ["label"])
    rows = [(label, n) for n, label in enumerate(LABELS)]
    table.replace(local_frame(spark, rows, SCHEMA))
    assert table.partitions() == sorted((label,) for label in LABELS)
    for label, n in rows:
        assert_rows(table.read([label]), [(label, n)])

    table.replace_with_nothing([(label,) for label in LABELS[1:]])
    assert_rows(table.read(), rows[:1])
    assert [path.name for path in tmp_path.iterdir()] == ["[table]"]


def test_append_ignores_uncommitted_files_from_killed_append(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["label"])
    stale_task_dir = tmp_path / "_temporary" / "0" / "task_1_0001_m_000000" / "label=a"
    spark.range(1).toDF("n").write.parquet(str(stale_task_dir))
    table.append(local_frame(spark, [("a", 7)], SCHEMA))
    assert_rows(table.read(), [("a", 7)])


def test_scratch_scope_removes_only_its_own_folders(spark):
    def create_folder() -> Path:
        return Path(create_scratch_folder(spark, "test").removeprefix("file:"))

    unscoped_folder = create_folder()
    with scratch_scope():
        scoped_folders = [create_folder(), *run_concurrently(spark, [create_folder])]
        assert all(folder.is_dir() for folder in scoped_folders)
    assert unscoped_folder.is_dir() and not any(
        folder.exists() for folder in scoped_folders
    )


def test_scratch_folder_on_cluster_requires_shared_folder_setting():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_collect_summary_raises_instead_of_truncating(spark):
    assert len(collect_summary(spark.range(3), limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3"):
        collect_summary(spark.range(4), limit=3)
