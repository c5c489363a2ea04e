import re

import pyarrow.parquet as pq
import pytest

from seasonbook.stores.bucketed import AppendOnceTable, VersionedTable
from tests.building import collect_sorted
from tests.plan_checks import (
    SMALL_BROADCAST_CONF,
    get_physical_plan,
    count_shuffles_above,
    with_settings,
)
from tests.stopping import corrupt_files_without, stopped_before_commit

pytestmark = pytest.mark.side_by_side


def ids(spark, path, **options) -> AppendOnceTable:
    return AppendOnceTable(spark, str(path), "id BIGINT", ["id"], **options)


def make_versioned_table(spark, path) -> VersionedTable:
    schema = "id BIGINT, version INT, value STRING"
    return VersionedTable(spark, str(path), schema, ["id"], ["version"], buckets=2)


def test_unwritten_table_is_empty_and_creates_no_files(spark, tmp_path):
    table = ids(spark, tmp_path / "ids")
    assert (
        collect_sorted(table.read()),
        collect_sorted(table.unknown(spark.range(1))),
    ) == ([], [(0,)])
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("shuffle_partitions", [2, 3, 50])
def test_lookup_does_not_shuffle_bucketed_table(spark, tmp_path, shuffle_partitions):
    ids(spark, tmp_path, buckets=3).add(spark.range(1000))
    session = with_settings(spark, {"spark.sql.shuffle.partitions": shuffle_partitions})
    # The aggregate is already partitioned by the join key, so Spark might shuffle the table instead.
    counts_df = (
        session.range(998, 1002).selectExpr("id % 5000 AS id").groupBy("id").count()
    )
    unmatched_df = ids(session, tmp_path).unknown(counts_df)
    assert count_shuffles_above(unmatched_df, "Bucketed: true") == [0]
    assert collect_sorted(unmatched_df) == [(1000, 1), (1001, 1)]


def test_lookup_on_large_table_prunes_buckets(spark, tmp_path):
    session = with_settings(spark, SMALL_BROADCAST_CONF)
    schema = "id BIGINT, name STRING, value BIGINT"
    keys = ["id", "name"]
    table = AppendOnceTable(session, str(tmp_path), schema, keys, buckets=8)
    table.add(session.range(200).selectExpr("id", "'ä' || id AS name", "-id AS value"))
    assert corrupt_files_without(tmp_path, "id", 42) == 7

    lookup_df = session.range(2).selectExpr(
        "42 + id DIV 2 AS id", "'ä' || (42 + id DIV 2) AS name"
    )
    assert collect_sorted(table.look_up(lookup_df)) == [(42, "ä42", -42)] * 2
    assert collect_sorted(table.unknown(lookup_df)) == []
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        AppendOnceTable(spark, str(tmp_path), schema, keys).read().collect()


def test_merge_into_large_table_prunes_buckets(spark, tmp_path):
    session = with_settings(spark, SMALL_BROADCAST_CONF)
    table = make_versioned_table(session, tmp_path)
    table.append(
        session.range(50).selectExpr("id", "2 AS version", "'stored' AS value")
    )
    assert corrupt_files_without(tmp_path, "id", 7) == 1
    existing_files = set(tmp_path.glob("*/*.parquet"))
    for version in (1, 3):
        table.merge(session.createDataFrame([(7, version, "offered")], table.schema))
    (new_file,) = set(tmp_path.glob("*/*.parquet")) - existing_files
    assert pq.ParquetFile(new_file).read().to_pylist() == [
        {"id": 7, "version": 3, "value": "offered"}
    ]


def test_rejects_multiple_bucket_layouts_in_one_directory(spark, tmp_path):
    for name in ("buckets=4", "buckets=16"):
        (tmp_path / name).mkdir()
    with pytest.raises(ValueError, match="several tables"):
        ids(spark, tmp_path).unknown(spark.range(1))


def test_retry_completes_partial_append_without_duplicates(spark, tmp_path):
    table = ids(spark, tmp_path / "it's a table")
    table.add(spark.range(10))
    with stopped_before_commit("it's a table", str(tmp_path)):
        table.add(spark.range(100))
    assert 10 < table.read().count() < 100
    table.add(spark.range(100).union(spark.range(100)))
    assert collect_sorted(table.read()) == [(row_id,) for row_id in range(100)]


def test_dropped_table_is_reregistered_from_its_directory(spark, tmp_path):
    ids(spark, tmp_path, buckets=3).add(spark.range(100))
    (table_name,) = set(
        re.findall(r"seasonbook_\w+", get_physical_plan(ids(spark, tmp_path).read()))
    )
    spark.sql(f"DROP TABLE {table_name}")
    reopened_table = ids(with_settings(spark, {}), tmp_path, buckets=7)
    assert collect_sorted(reopened_table.unknown(spark.range(101))) == [(100,)]
    assert [directory.name for directory in tmp_path.iterdir()] == ["buckets=3"]


def test_merge_writes_only_newer_versions_and_read_avoids_shuffle(spark, tmp_path):
    table = make_versioned_table(spark, tmp_path)
    initial_df = spark.createDataFrame(
        [(1, 2, "b"), (1, 1, "a"), (2, 1, "c")], table.schema
    )
    updates_df = spark.createDataFrame([(1, 0, "late"), (2, 2, None)], table.schema)
    for batch_df in (initial_df, updates_df, initial_df):
        table.merge(batch_df)
    assert collect_sorted(table.stored_rows()) == [
        (1, 2, "b"),
        (2, 1, "c"),
        (2, 2, None),
    ]
    assert collect_sorted(table.read()) == [(1, 2, "b"), (2, 2, None)]
    assert "Exchange" not in get_physical_plan(table.read())


def test_copy_compacts_latest_rows_into_one_sorted_file_per_bucket(spark, tmp_path):
    table = make_versioned_table(spark, tmp_path / "old")
    for version in range(3):
        table.append(
            spark.range(99, -1, -1).selectExpr("id", f"{version} version", "'v' value")
        )
    copied_table = table.copy_to(str(tmp_path / "new"), buckets=5)
    assert collect_sorted(copied_table.stored_rows()) == collect_sorted(table.read())
    keys_per_file = [
        pq.read_table(path)["id"].to_pylist()
        for path in tmp_path.glob("new/*/*.parquet")
    ]
    assert len(keys_per_file) == 5 and all(
        keys == sorted(keys) for keys in keys_per_file
    )
    with pytest.raises(ValueError, match="already"):
        table.copy_to(copied_table.path)
