"""Tests for atomic table publishing, catalog registration and cross-session reads."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from playledger import runtime
from playledger.operators.windows import add_row_numbers
from playledger.sources.warehouse import Table, Warehouse
from tests.support import collect_sorted_tuples, collect_tuples

NUMBERS = Table("silver", "numbers", "The test's numbers")
SQUARES = Table("gold", "squares", "Their squares")


def test_table_is_registered_with_comment_and_quality_property(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(2))
    name = warehouse.identifier(NUMBERS)
    assert collect_sorted_tuples(spark.sql(f"SELECT * FROM {name}")) == [(0,), (1,)]
    assert spark.catalog.getTable(name).description == "The test's numbers"
    assert ("quality", "silver") in collect_tuples(
        spark.sql(f"SHOW TBLPROPERTIES {name}")
    )


def test_replace_allows_schema_changes_and_preserves_reader_snapshots(spark, warehouse):
    first_df = warehouse.replace(NUMBERS, spark.range(2))
    second_df = warehouse.replace(NUMBERS, spark.range(3))
    third_df = warehouse.replace(
        NUMBERS, spark.range(4).withColumn("a.b (c)", lit("x"))
    )
    assert (first_df.count(), second_df.count(), third_df.count()) == (2, 3, 4)
    assert warehouse.read(NUMBERS).columns == ["id", "a.b (c)"]


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.replace(
            NUMBERS, spark.range(100).where(assert_true(col("id") < 99).isNull())
        )
    assert warehouse.read(NUMBERS).count() == 2
    assert warehouse.replace(NUMBERS, spark.range(5)).count() == 5


def test_multi_table_publish_is_atomic(spark, warehouse):
    with pytest.raises(KeyboardInterrupt), warehouse.publishing() as stage:
        stage(NUMBERS, spark.range(3))
        raise KeyboardInterrupt
    with warehouse.publishing() as stage:
        stage(SQUARES, stage(NUMBERS, spark.range(4)).selectExpr("id * id AS square"))
        assert not warehouse.exists(NUMBERS) and not warehouse.exists(SQUARES)
    assert warehouse.read(NUMBERS).count() == warehouse.read(SQUARES).count() == 4


def test_warehouse_reopens_from_files_alone(spark, tmp_path):
    root = str(tmp_path / "it's a folder")
    for row_count in (2, 3):
        Warehouse(spark, root, "written").replace(NUMBERS, spark.range(row_count))
    reopened = Warehouse(spark, root, "reopened")
    assert reopened.read(NUMBERS).count() == 3
    with pytest.raises(LookupError, match="gold.squares"):
        reopened.read(SQUARES)


def test_reader_in_another_session_sees_latest_version(spark, warehouse):
    reader = Warehouse(spark.newSession(), warehouse.root, warehouse.name)
    for row_count in (2, 3):
        warehouse.replace(NUMBERS, spark.range(row_count))
        assert reader.read(NUMBERS).count() == row_count


def test_version_is_obsolete_only_after_replacement_commits(spark, warehouse):
    first_df = warehouse.replace(NUMBERS, spark.range(2))
    with warehouse.publishing() as stage:
        stage(NUMBERS, spark.range(3))
        assert warehouse.obsolete_folders(NUMBERS) == []
    (obsolete_folder,) = warehouse.obsolete_folders(NUMBERS)
    assert obsolete_folder.rpartition("/")[2] in first_df.inputFiles()[0]


def test_replace_does_not_overwrite_unowned_table_with_same_name(spark, warehouse):
    spark.sql(f"CREATE DATABASE {warehouse.name}_silver")
    spark.range(7).write.saveAsTable(warehouse.identifier(NUMBERS))
    with pytest.raises(ValueError, match="not a table of this warehouse"):
        warehouse.replace(NUMBERS, spark.range(2))
    assert spark.table(warehouse.identifier(NUMBERS)).count() == 7


def test_rejects_path_traversal_in_run_id(spark, warehouse):
    with pytest.raises(ValueError, match="may hold only"):
        warehouse.for_run("../up").replace(NUMBERS, spark.range(1))


def test_results_survive_shuffle_file_loss(wide_spark):
    df = wide_spark.range(5000, numPartitions=7).selectExpr("id % 50 AS value")
    numbered_df, _ = add_row_numbers(df, ["value"], "number")
    result_df = numbered_df.groupBy("value").agg(F.min("number"), F.max("number"))
    expected = [(value, 100 * value + 1, 100 * value + 100) for value in range(50)]
    assert collect_sorted_tuples(result_df) == expected

    spark_env = wide_spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_tuples(result_df) == expected


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(cluster_session)


def test_intermediate_results_are_staged_in_shared_folder(spark):
    shared_path = runtime.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_path in path for path in runtime.staged(spark.range(3)).inputFiles()
    )
