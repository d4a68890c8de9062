"""Test failure recovery and idempotency of table writes, and scratch data location and cleanup."""

import shutil
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.concurrency import StepsFailedError, run_concurrently
from tallyhouse.scratch import Workspace, materialise, scratch_folder, staged
from tallyhouse.session import configure
from tallyhouse.sources import filesystem
from tallyhouse.sources.schemas import SchemaMismatchError
from tallyhouse.sources.warehouse import BatchedTable, Table, TableSpec, Warehouse
from tests.support.compare import assert_rows
from tests.support.frames import list_data_files, create_df, stop_at

COLUMNS = {"dt": "date", "name": "string", "n": "bigint"}
PLAIN_SPEC = TableSpec("plain", COLUMNS, partition_by=("dt",))
BATCHED_SPEC = TableSpec("batched", COLUMNS, partition_by=("dt",), batched=True)
MONDAY = date(2022, 5, 2)
TUESDAY = date(2022, 5, 3)
ROWS = [(MONDAY, "a", 1), (MONDAY, "b", 2), (TUESDAY, "a", 3), (None, "", 4)]


@pytest.fixture
def rows(spark):
    return create_df(spark, COLUMNS, ROWS)


def read_with_doubled_n(table):
    return table.read().withColumn("n", col("n") * 2)


@pytest.mark.parametrize("spec", [PLAIN_SPEC, BATCHED_SPEC], ids=lambda spec: spec.name)
def test_replace_writes_compressed_date_partitions(warehouse, rows, spec):
    assert warehouse.read(spec).dtypes == list(COLUMNS.items())
    table = warehouse.open(spec)
    assert table.read().isEmpty() and table.last_day() is None

    table.replace(rows.withColumn("dt", lit(date(2030, 1, 1))))
    table.replace(rows.select("n", "name", "dt"))
    assert_rows(table.read(), ROWS)
    assert_rows(table.read_days([TUESDAY, None]), ROWS[2:])
    assert table.last_day() == TUESDAY
    [file] = Path(table.path).rglob(f"dt={MONDAY}/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_replace_rejects_schema_mismatch(warehouse, rows):
    invalid_df = rows.withColumn("n", col("n").cast("string")).drop("name")
    with pytest.raises(
        SchemaMismatchError, match="name should be string but is missing; n should be"
    ):
        warehouse.open(PLAIN_SPEC).replace(invalid_df)


def test_replace_does_not_overwrite_directory_with_unrelated_files(
    spark, rows, tmp_path
):
    unrelated_file = tmp_path / PLAIN_SPEC.name / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path)).replace(PLAIN_SPEC, rows)
    assert unrelated_file.read_text() == "keep me"


def test_append_is_idempotent_per_batch_label(warehouse, rows):
    table = warehouse.open(BATCHED_SPEC)
    for label in ("first", "first", "second"):
        table.append(rows, label)
    assert_rows(table.read(), ROWS * 2)
    with pytest.raises(ValueError, match="must consist of"):
        table.append(rows, "../elsewhere")


def test_uncommitted_batch_is_invisible_and_replaced_by_next_append(warehouse, rows):
    table = warehouse.open(BATCHED_SPEC)
    table.append(rows.filter("n = 1"))
    with stop_at(BatchedTable, "_mark_complete"):
        table.append(rows)
    assert_rows(table.read(), ROWS[:1])
    assert table.last_day() == MONDAY

    table.append(rows.filter("n = 2"))
    assert_rows(table.read(), ROWS[:2])
    assert len(list_data_files(table.path)) == 2


def test_append_and_partition_read_filesystem_calls_do_not_grow_with_batch_count(
    warehouse, rows, monkeypatch
):
    table = warehouse.open(BATCHED_SPEC)
    call_counts = Counter()
    original_locate = filesystem.locate
    table.append(rows.filter("n = 1"))
    [data_file] = Path(table.path).glob("dt=*/*.parquet")

    def spy_locate(*args):
        call_counts[num_batches] += 1
        return original_locate(*args)

    monkeypatch.setattr(filesystem, "locate", spy_locate)
    for num_batches in (10, 1000):
        # Simulate earlier batches by copying one data file, which is much faster than appending them.
        for batch_index in range(num_batches):
            shutil.copy(
                data_file, data_file.with_name(f"part-00000-{batch_index:036d}.parquet")
            )
            Path(table.path, "_batches", f"old-{batch_index}").touch()
        table.append(rows.filter("n = 3"), f"at-{num_batches}")
        assert table.last_day() == TUESDAY
        assert len(table.read_days([TUESDAY]).inputFiles()) <= 2
    assert call_counts[10] == call_counts[1000]


def test_compaction_preserves_rows_and_batch_labels_after_failure(warehouse, rows):
    table = warehouse.open(BATCHED_SPEC)
    for label in ("first", "second"):
        table.append(rows, label)
    with stop_at(Table, "overwrite_partitions", after=True):
        table.compact(today=TUESDAY)

    table = warehouse.open(BATCHED_SPEC)
    files_before = list_data_files(table.path)
    table.compact(today=TUESDAY)
    table.append(rows, "first")
    table.append(rows.filter("n < 0"))
    assert list_data_files(table.path) == files_before and len(files_before) == 4
    assert table.pieces() == {MONDAY: 1, TUESDAY: 2, None: 1}
    assert_rows(table.read(), ROWS * 2)


@pytest.mark.parametrize("partition_by", [("dt",), ()])
def test_table_auto_compacts_and_tracks_row_count(
    warehouse, rows, partition_by, monkeypatch
):
    table = warehouse.open(
        replace(BATCHED_SPEC, partition_by=partition_by, max_pieces=2)
    )
    assert table.row_count() == 0
    monkeypatch.delattr(Table, "row_count")
    for label in "abcab":
        table.append(rows, label)
    table.append(rows.filter("n < 0"))
    assert set(table.pieces().values()) == {1}
    assert table.row_count() == table.read().count() == 3 * len(ROWS)


def test_delete_purges_all_copies_and_skips_unaffected_partitions(
    spark, warehouse, rows
):
    table = warehouse.open(BATCHED_SPEC)
    table.append(rows)
    null_partition_files = {
        file for file in list_data_files(table.path) if "HIVE" in file
    }
    with stop_at(BatchedTable, "_mark_complete"):
        table.append(rows.dropna())

    deleted_counts = table.delete(
        lambda df: df.withColumn("is_unwanted", col("name") == "a")
    )
    assert deleted_counts == {MONDAY: 1, TUESDAY: 1}
    assert_rows(spark.read.parquet(table.path).select(*COLUMNS), ROWS[1::2])
    assert null_partition_files < list_data_files(table.path) and not list_data_files(
        f"{warehouse.root}/_updates"
    )
    assert (table.last_day(), table.row_count()) == (MONDAY, 2)


def test_next_writer_recovers_interrupted_update_with_missing_partition(
    warehouse, rows
):
    table = warehouse.open(PLAIN_SPEC)
    table.replace(rows)
    with stop_at(Table, "overwrite_partitions"):
        table.update(read_with_doubled_n(table), "double")
    # Simulate a mid-commit failure: Spark deletes the old partition before moving the new one in.
    shutil.rmtree(f"{table.path}/dt={MONDAY}")

    table = warehouse.open(PLAIN_SPEC)
    table.update(read_with_doubled_n(table), "double")
    assert_rows(table.read(), [(day, name, n * 2) for day, name, n in ROWS])

    table.update(read_with_doubled_n(table))
    assert_rows(
        warehouse.open(PLAIN_SPEC).read(), [(day, name, n * 4) for day, name, n in ROWS]
    )


def test_upsert_rewrites_only_affected_partitions(spark, warehouse, rows):
    table = warehouse.open(PLAIN_SPEC)
    table.replace(rows)
    unaffected_files = {
        file for file in list_data_files(table.path) if f"dt={MONDAY}" not in file
    }
    changes = [(MONDAY, "a", 10), (MONDAY, "c", 11)]
    table.upsert(create_df(spark, COLUMNS, changes), ["dt", "name"])
    assert_rows(table.read(), ROWS[1:] + changes)
    assert unaffected_files < list_data_files(table.path)
    assert not list_data_files(f"{warehouse.root}/_updates")


def test_published_tables_reflect_committed_warehouse_data(spark, rows, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's" / "my-tables"))
    table = warehouse.open(BATCHED_SPEC)
    table.append(rows)
    assert warehouse.publish([BATCHED_SPEC, PLAIN_SPEC]) == "my_tables"
    assert_rows(spark.sql("SELECT dt, name, n FROM my_tables.batched"), ROWS)
    assert spark.table("my_tables.plain").isEmpty()

    table.replace(rows.filter("n = 1"))
    warehouse.publish([BATCHED_SPEC])
    with stop_at(BatchedTable, "_mark_complete"):
        table.append(rows)
    with pytest.raises(RuntimeError, match="unfinished batch"):
        warehouse.publish([BATCHED_SPEC])
    assert_rows(spark.sql("SELECT dt, name, n FROM my_tables.batched"), ROWS[:1])


def test_scratch_data_uses_checkpoint_dir_and_staging_is_cleaned_up(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in file for file in materialise(rows).inputFiles())
    files_before = list_data_files(checkpoint_dir)
    with staged(rows) as staged_df:
        assert_rows(staged_df, ROWS)
    with Workspace(spark) as workspace:
        first_df = workspace.write(rows)
        second_df = workspace.write(first_df)
        workspace.free(first_df)
        assert_rows(second_df, ROWS)
    assert list_data_files(checkpoint_dir) == files_before


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "stage")


def test_configure_preserves_user_overrides(spark):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session = spark.newSession()
    assert configure(session).conf.get(config_key) == "true"
    session.conf.set(config_key, "false")
    assert configure(session).conf.get(config_key) == "false"


def test_step_failure_does_not_block_other_steps(spark):
    completed = []
    with pytest.raises(StepsFailedError, match="^first failed: division by zero$"):
        run_concurrently(
            spark, {"first": lambda: 1 / 0, "second": lambda: completed.append(True)}
        )
    assert completed
