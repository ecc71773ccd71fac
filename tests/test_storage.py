"""Tests for versioned folders and job output tables."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from careloom.operators.core.relational import latest_per_key
from careloom.sources import storage
from careloom.sources.sinks import ROWS, UPSERTS, AppendOnlyTable, UpsertTable
from careloom.sources.tables import MAX_INPUT_PARTITIONS, load_table
from tests.helpers import (
    collect_by_key,
    get_query_plan,
    collect_sorted_rows,
    settings,
    stopping_before_commit,
    write_rows,
)


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {storage.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            assert storage.new_scratch_path(spark).startswith(str(tmp_path))


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_shared_folder(session)


def test_materialize_snapshots_source_without_caching(data):
    materialized_df = storage.materialize(data.table("pages", [{"page_id": 1}]))
    data.put(pages=[{"page_id": 2}])
    assert (
        collect_sorted_rows(materialized_df, "page_id") == [(1,)]
        and not materialized_df.is_cached
    )


def test_only_tables_with_few_row_groups_are_repartitioned(spark, tmp_path):
    write_rows(tmp_path / "few/pages.parquet", "pages", [{"page_id": 1}])
    for i in range(MAX_INPUT_PARTITIONS):
        write_rows(
            tmp_path / f"many/pages.parquet/{i}.parquet", "pages", [{"page_id": i}]
        )
    assert "Exchange" not in get_query_plan(
        load_table(spark, f"{tmp_path}/many", "pages", spread=True)
    )
    repartitioned_df = load_table(spark, f"{tmp_path}/few", "pages", spread=True)
    assert repartitioned_df.rdd.getNumPartitions() == min(
        spark.sparkContext.defaultParallelism, MAX_INPUT_PARTITIONS
    )


def test_publish_atomically_replaces_table_without_affecting_readers(spark, workspace):
    original_df = workspace.publish("numbers", spark.range(2))
    with stopping_before_commit():
        workspace.publish("numbers", spark.range(5))
    assert workspace.read("numbers").count() == 2

    workspace.publish("numbers", spark.range(3).withColumnRenamed("id", "n"))
    assert collect_sorted_rows(workspace.read("numbers"), "n") == [(0,), (1,), (2,)]
    assert original_df.count() == 2
    assert len(workspace.folder("numbers").unused_paths()) == 2


def test_latest_version_is_resolved_for_any_history_length(workspace):
    folder = workspace.folder("history")
    assert folder.latest() is None
    for version_number in range(1, 20):
        with folder.extend() as version:
            version.properties["step"] = version_number
        assert (folder.current().number, folder.current().properties) == (
            version_number,
            {"step": version_number},
        )


def test_second_commit_fails_on_concurrent_write_conflict(spark, workspace):
    with pytest.raises(FileExistsError), workspace.folder(
        "numbers"
    ).replace() as pending_version:
        pending_version.write(ROWS, spark.range(1))
        workspace.publish("numbers", spark.range(2))
    assert workspace.read("numbers").count() == 2


def test_append_deduplicates_by_key_and_read_prunes_day_partitions(spark, workspace):
    table = AppendOnlyTable(spark, workspace.path("log"), ["id"], day_column="day")
    day1, day2 = date(2025, 5, 1), date(2025, 5, 2)
    for batch in (
        [],
        [(1, day1), (1, day1), (2, None)],
        [(1, day1), (2, None), (3, day1), (4, day2)],
    ):
        table.append(spark.createDataFrame(batch, "id int, day date"))
    assert collect_by_key(table.read(), "id", "day") == {
        1: day1,
        2: None,
        3: day1,
        4: day2,
    }
    assert collect_sorted_rows(table.read([day2, None]), "id") == [(2,), (4,)]
    assert {Path(path).parent.name for path in table.read([day2]).inputFiles()} == {
        "day=2025-05-02"
    }
    assert table.read([date(2000, 1, 1)]).count() == 0
    with pytest.raises(ValueError, match="has the columns"):
        table.append(table.read().withColumn("extra", lit(1)))


def test_upserts_are_idempotent_and_preserved_by_compaction(spark, workspace):
    def merge(df):
        return latest_per_key(df, ["id"], ["step"], total=F.sum("total"))

    def make_batch_df(n_rows, step):
        return spark.range(0, n_rows, 1, 1).select(
            "id", lit(step).alias("step"), lit(1).cast("long").alias("total")
        )

    table = UpsertTable(workspace.folder("counts"), merge, max_folders=3)
    table.create_if_absent(make_batch_df(50_000, 0))
    (base_folder,) = table.folder.current().folders[UPSERTS]
    for step in (1, 2, 2, 3, 4):
        table.upsert(make_batch_df(step, step), batch_id=step)
    with pytest.raises(ValueError, match="ahead of the stream's checkpoint"):
        table.upsert(make_batch_df(1, 0), batch_id=0)

    folders = table.folder.current().folders[UPSERTS]
    assert len(folders) <= 3 and folders[0] == base_folder
    expected = {0: (4, 5), 1: (4, 4), 2: (4, 3), 3: (4, 2), 4: (0, 1)}
    assert (
        collect_by_key(table.read().filter("id < 5"), "id", "step", "total") == expected
    )
    with pytest.raises(ValueError, match="unmerged changes"):
        workspace.read("counts")

    table.compact()
    assert "Exchange" not in get_query_plan(table.read())
    assert (
        collect_by_key(table.read().filter("id < 5"), "id", "step", "total") == expected
    )
    assert table.read().count() == 50_000
