from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from cupel.operators.access import get_column_tags, tag_columns
from cupel.storage.folders import Folder
from cupel.storage.scratch import materialize, get_shared_folder
from cupel.storage.warehouse import Warehouse
from cupel.tables import DATE, STRING, Table, View, optional_field, required
from tests.support import make_df, rows, values

FIELDS = (
    required("key", STRING, "The row's key"),
    optional_field("day", DATE, "A day"),
    optional_field("note", STRING, "A note"),
)
NOTES = Table("silver", "notes", "The shop's notes", FIELDS)
PARTITIONED_NOTES = Table(
    "gold",
    "daily",
    "The shop's notes by day",
    FIELDS,
    partition_by="day",
    cluster_by=("key",),
)
BUCKETED_NOTES = Table(
    "ops", "keyed", "The shop's notes by key", FIELDS, bucket_by="key"
)
MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)

parametrize_tables = pytest.mark.parametrize(
    "table", [NOTES, PARTITIONED_NOTES], ids=str
)


@pytest.fixture
def notes(spark):
    def make_notes(*keys, day=MAY):
        return make_df(spark, NOTES.schema, [(key, day, None) for key in keys])

    return make_notes


def list_data_files(root: str, pattern: str = "**") -> set[Path]:
    return set(Path(root).glob(f"{pattern}/*.parquet"))


@parametrize_tables
def test_redeclaring_table_preserves_rows(spark, warehouse, root, notes, table):
    warehouse.declare(table)
    assert (
        warehouse.read(table).columns == table.columns
        and rows(Warehouse(spark, root).read(table)) == []
    )
    warehouse.replace(table, notes("a"))

    reopened = Warehouse(spark, root, catalog_prefix="reopened_")
    reopened.declare(table)
    assert rows(reopened.read(table)) == [("a", MAY, None)]
    assert values(spark.table(f"reopened_{table}"), "key") == ["a"]


@parametrize_tables
def test_replace_supports_self_referencing_query(warehouse, notes, table):
    warehouse.replace(table, notes("a").union(notes("b", day=None)))
    for _ in range(3):
        warehouse.replace(
            table, warehouse.read(table).withColumn("key", concat("key", lit("+")))
        )
    assert rows(warehouse.read(table)) == [("a+++", MAY, None), ("b+++", None, None)]


@pytest.mark.parametrize("write", [Warehouse.append, Warehouse.replace])
def test_null_in_required_column_fails_write_atomically(warehouse, root, notes, write):
    warehouse.replace(NOTES, notes("a"))
    files_before = list_data_files(root)
    with pytest.raises(Exception, match="silver.notes.key is required"):
        write(warehouse, NOTES, notes("b", "c", None).coalesce(1))
    assert (
        values(warehouse.read(NOTES), "key") == ["a"]
        and list_data_files(root) == files_before
    )


def test_read_ignores_uncommitted_staged_files(spark, warehouse, root, notes):
    warehouse.replace(NOTES, notes("a"))
    notes("half written").write.parquet(f"{root}/silver/notes/_staged-0")
    assert values(Warehouse(spark, root).read(NOTES), "key") == ["a"]


def test_writes_are_idempotent_per_load_id(spark, warehouse, root, notes):
    warehouse.replace(NOTES, notes("first"), load_id="batch-1")
    warehouse.append(NOTES, notes("a"), load_id="batch-2")

    restarted = Warehouse(spark, root)
    restarted.replace(NOTES, notes("again"), load_id="batch-1")
    assert values(
        restarted.append(NOTES, notes("again"), load_id="batch-2"), "key"
    ) == ["a"]
    assert values(restarted.read(NOTES), "key") == ["a", "first"]
    assert values(restarted.read_appended(NOTES), "key") == ["a"]


def test_read_returns_snapshot_and_view_reflects_later_writes(spark, warehouse, notes):
    view = View(
        "gold",
        "all_keys",
        (NOTES, PARTITIONED_NOTES),
        "SELECT key FROM {notes} UNION ALL SELECT key FROM {daily}",
    )
    warehouse.replace(NOTES, notes("a"))
    warehouse.publish(view)
    snapshot_df = warehouse.read(NOTES)

    def read_view_keys():
        return values(spark.table(warehouse.catalog_name(view)), "key")

    assert read_view_keys() == ["a"]
    warehouse.append(NOTES, notes("b"))
    assert read_view_keys() == ["a", "b"] and values(snapshot_df, "key") == ["a"]
    warehouse.replace(NOTES, notes("c"))
    warehouse.replace(PARTITIONED_NOTES, notes("d"))
    assert read_view_keys() == ["c", "d"]


def test_replace_partitions_does_not_rewrite_other_partitions(warehouse, root, notes):
    warehouse.replace(PARTITIONED_NOTES, notes("a").union(notes("b", day=JUNE)))
    may_mtimes = {
        file: file.stat().st_mtime_ns
        for file in list_data_files(root, "**/day=2026-05-01")
    }
    warehouse.replace_partitions(
        PARTITIONED_NOTES, notes("c", day=JUNE).union(notes("d", day=None))
    )

    assert rows(warehouse.read(PARTITIONED_NOTES), "key", "day") == [
        ("a", MAY),
        ("c", JUNE),
        ("d", None),
    ]
    assert {
        file: file.stat().st_mtime_ns
        for file in list_data_files(root, "**/day=2026-05-01")
    } == may_mtimes


def test_replace_drops_stale_partitions_and_sorts_within_partitions(
    warehouse, root, notes
):
    warehouse.replace(PARTITIONED_NOTES, notes("stale"))
    warehouse.replace(PARTITIONED_NOTES, notes("c", "a", "d", "b", day=JUNE))
    files = sorted(list_data_files(root, "**/day=2026-06-01"))
    assert [
        key for file in files for key in pq.ParquetFile(file).read()["key"].to_pylist()
    ] == ["a", "b", "c", "d"]
    assert values(warehouse.read(PARTITIONED_NOTES), "day") == [JUNE] * 4


def test_schema_and_layout_can_be_inspected(spark, warehouse):
    warehouse.declare(NOTES, PARTITIONED_NOTES)
    details = {
        row.col_name: row.data_type
        for row in warehouse.describe(PARTITIONED_NOTES).collect()
    }
    assert (
        details["Comment"] == PARTITIONED_NOTES.description
        and "clustered_by=key" in details["Table Properties"]
    )
    columns = {
        column.name: column for column in spark.catalog.listColumns("shop_gold.daily")
    }
    assert columns["day"].isPartition and columns["key"].description == "The row's key"
    assert spark.catalog.getTable("shop_silver.notes").description == NOTES.description


@parametrize_tables
def test_inherited_column_tags_are_persisted(spark, warehouse, root, notes, table):
    warehouse.replace(table, tag_columns(notes("a"), {"note": "email"}))
    reopened = Warehouse(spark, root, catalog_prefix="reopened_")
    reopened.declare(table)
    assert get_column_tags(reopened.read(table).schema) == {"note": "email"}
    assert get_column_tags(spark.table(reopened.catalog_name(table)).schema) == {
        "note": "email"
    }


def test_run_deletes_only_its_own_table_versions(spark, warehouse, root, notes):
    warehouse.replace(NOTES, notes("earlier run"))
    files_before = list_data_files(root)
    restarted = Warehouse(spark, root)
    for key in "abcd":
        restarted.replace(NOTES, notes(key))
    assert files_before < list_data_files(root)
    assert [
        values(spark.read.parquet(folder), "key")
        for folder in restarted.superseded(NOTES)
    ] == [["earlier run"], ["c"]]


def test_declare_does_not_overwrite_managed_table_with_same_name(spark, root):
    spark.sql("CREATE DATABASE taken_silver")
    spark.range(1).write.saveAsTable("taken_silver.notes")
    with pytest.raises(ValueError, match="catalog_prefix"):
        Warehouse(spark, root, catalog_prefix="taken_").declare(NOTES)
    assert values(spark.table("taken_silver.notes"), "id") == [0]


def test_materialize_writes_to_shared_folder(spark):
    shared_path = str(get_shared_folder(spark)).removeprefix("file:")
    assert all(shared_path in file for file in materialize(spark.range(3)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def interrupt_swap_between_renames(monkeypatch):
    """Make the next swap fail after the old folder is moved out of the table but before the new one is moved in."""
    original_move_to = Folder.move_to

    def fail_incoming_move(folder: Folder, target: Folder) -> None:
        if "/_incoming/" in str(folder):
            monkeypatch.undo()
            raise OSError("Stopped by the test")
        original_move_to(folder, target)

    monkeypatch.setattr(Folder, "move_to", fail_incoming_move)
    return pytest.raises(OSError, match="Stopped by the test")


def test_interrupted_swap_does_not_lose_partitions(
    spark, warehouse, root, notes, monkeypatch
):
    warehouse.replace(PARTITIONED_NOTES, notes("a").union(notes("b", day=JUNE)))
    with interrupt_swap_between_renames(monkeypatch):
        warehouse.replace_partitions(PARTITIONED_NOTES, notes("c", day=JUNE))
    assert rows(Warehouse(spark, root).read(PARTITIONED_NOTES), "key", "day") == [
        ("a", MAY),
        ("c", JUNE),
    ]


def test_interrupted_update_is_applied_exactly_once(
    spark, warehouse, root, notes, monkeypatch
):
    def append_marker(existing_df):
        return existing_df.withColumn(
            "note", when(col("key") == "a", concat_ws("", "note", lit("+")))
        )

    warehouse.replace(BUCKETED_NOTES, notes(*"abcdef"))
    with interrupt_swap_between_renames(monkeypatch):
        warehouse.update(BUCKETED_NOTES, notes("a"), append_marker, "batch-1")
    restarted = Warehouse(spark, root)
    assert "a" in values(restarted.read_matching(BUCKETED_NOTES, notes("a")), "key")
    for _ in range(2):
        restarted.update(BUCKETED_NOTES, notes("a"), append_marker, "batch-1")
    stored_rows = rows(
        spark.table(restarted.catalog_name(BUCKETED_NOTES)), "key", "note"
    )
    assert stored_rows == [("a", "+"), *((key, None) for key in "bcdef")]


def test_update_can_empty_bucket_and_retains_files_from_previous_runs(
    spark, warehouse, root, notes
):
    warehouse.declare(BUCKETED_NOTES)
    warehouse.update(BUCKETED_NOTES, notes("a"), lambda _: notes("a"))
    file_names_before = {file.name for file in list_data_files(root)}
    restarted = Warehouse(spark, root)
    for _ in range(4):
        restarted.update(BUCKETED_NOTES, notes("a"), lambda df: df)
    restarted.update(BUCKETED_NOTES, notes("a"), lambda df: df.filter("key != 'a'"))
    assert rows(restarted.read(BUCKETED_NOTES)) == []
    assert (
        file_names_before < {file.name for file in list_data_files(root)}
        and len(restarted.superseded(BUCKETED_NOTES)) <= 3
    )


def test_table_is_rebucketed_when_buckets_exceed_target_size(
    warehouse, notes, monkeypatch
):
    keys = sorted(map(str, range(200)))
    warehouse.append(BUCKETED_NOTES, notes(*keys[1:]))
    monkeypatch.setattr("cupel.storage.warehouse.BUCKET_BYTES", 1000)
    warehouse.append(BUCKETED_NOTES, notes(keys[0]))
    assert values(warehouse.read(BUCKETED_NOTES), "key") == keys
    assert (
        "7"
        in (
            bucket_keys := values(
                warehouse.read_matching(BUCKETED_NOTES, notes("7")), "key"
            )
        )
        and len(bucket_keys) < 18
    )
