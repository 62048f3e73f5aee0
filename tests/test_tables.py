import subprocess
import sys
from datetime import UTC, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit
from pyspark.sql.types import StructType

from tests.support import collect_sorted_values
from topictables.schemas import INT, LONG, STRING, optional_fields, required_fields
from topictables.settings import PARTITION_BYTES_CONF, session_setting
from topictables.tables import table as table_module
from topictables.tables.catalog import CatalogTable
from topictables.tables.evolution import SchemaMismatch, evolve_schema
from topictables.tables.partitioned import HashPartitioner, PartitionedTable
from topictables.tables.table import Batch, DivertRule, RowCountMismatchError, Table
from topictables.tables.warehouse import Warehouse

SCHEMA = StructType(required_fields(n=INT) + optional_fields(name=STRING))


@pytest.fixture
def table(spark, tmp_path):
    return Table.create(spark, f"{tmp_path}/table", SCHEMA)


@pytest.fixture
def rows(spark):
    def create_numbers_df(*numbers, name="a"):
        number_col = explode(lit(list(numbers)).cast("array<int>"))
        return spark.range(0, 1, numPartitions=1).select(
            number_col.alias("n"), lit(name).alias("name")
        )

    return create_numbers_df


def test_empty_and_retried_batches_create_no_snapshot(table, rows):
    batches = [
        (rows(1, 2), 0),
        (rows(), 1),
        (rows(3), 2),
        (rows(3), 2),
        (rows(1, 2), 0),
    ]
    assert [
        table.append(batch_df, Batch("loader", batch_id))
        for batch_df, batch_id in batches
    ] == [2, 0, 1, 0, 0]
    assert collect_sorted_values(
        table.history(), "snapshot_id", "added_records", "total_records"
    ) == [
        (0, 0, 0),
        (1, 2, 2),
        (2, 1, 3),
    ]
    assert (table.row_count(), collect_sorted_values(table.read(), "n")) == (
        3,
        [1, 2, 3],
    )


def test_batch_ids_are_scoped_per_writer(table, rows):
    table.append(rows(1), Batch("one", 5))
    table.append(rows(2), Batch("other", 0))
    assert collect_sorted_values(table.added_by(Batch("other", 0)), "n") == [2]


def test_supports_time_travel_and_restore(table, rows):
    table.append(rows(1))
    before_overwrite = datetime.now(UTC)
    table.overwrite(rows(2))

    assert [
        collect_sorted_values(table.read(as_of), "n")
        for as_of in (0, 1, before_overwrite, None)
    ] == [[], [1], [1], [2]]
    assert table.read(datetime(2000, 1, 1, tzinfo=UTC)).isEmpty()
    table.restore(before_overwrite)
    assert (
        collect_sorted_values(table.read(), "n"),
        collect_sorted_values(table.read(2), "n"),
    ) == ([1], [2])


def test_failed_write_commits_no_partial_data(spark, table):
    failing_df = spark.range(0, 8, numPartitions=4).selectExpr(
        "int(id) AS n", "if(id < 7, 'a', raise_error('x')) AS name"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.append(failing_df, Batch("loader", 0))
    assert table.read().isEmpty()
    assert not table.has(Batch("loader", 0))


def test_retried_tasks_write_and_count_rows_exactly_once(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("staged loss of a task")

    numbers_df = spark.range(0, 100, numPartitions=2).selectExpr(
        "int(id) AS n", "'a' AS name"
    )
    assert (
        table.append(numbers_df.mapInArrow(fail_first_attempt, numbers_df.schema))
        == 100
    )
    assert collect_sorted_values(table.read(), "n") == list(range(100))


@pytest.mark.parametrize(
    "columns",
    [
        ["n"],
        ["n", "name", "1 AS more"],
        ["bigint(n) AS n", "name"],
        ["int(NULL) AS n", "name"],
    ],
)
def test_append_rejects_schema_mismatch(table, rows, columns):
    with pytest.raises(SchemaMismatch):
        table.append(rows(1).selectExpr(*columns))
    assert table.current().snapshot_id == 0


def test_create_loads_existing_table_and_validates_schema(spark, table, rows):
    table.append(rows(1))
    assert Table.create(spark, table.path, SCHEMA).row_count() == 1
    with pytest.raises(SchemaMismatch):
        Table.create(spark, table.path, evolve_schema(SCHEMA, n=LONG))


def test_schema_evolution_does_not_rewrite_data_files(table, rows):
    table.append(rows(1))
    files_before = set(table.read().inputFiles())
    table.evolve(evolve_schema(SCHEMA, n=LONG, note=STRING))
    table.append(rows(2).selectExpr("n * 5000000000 AS n", "name", "'new' AS note"))

    assert collect_sorted_values(table.read(), "n", "note") == [
        (1, None),
        (10**10, "new"),
    ]
    assert files_before < set(table.read().inputFiles())
    assert table.read(1).columns == ["n", "name"]


@pytest.mark.parametrize(
    "fields",
    [
        required_fields(n=INT),
        required_fields(n=STRING) + optional_fields(name=STRING),
        required_fields(n=INT, name=STRING),
        SCHEMA.fields + required_fields(note=STRING),
    ],
)
def test_schema_evolution_rejects_backward_incompatible_changes(table, fields):
    with pytest.raises(SchemaMismatch):
        table.evolve(StructType(fields))


def test_schema_evolution_rejects_type_narrowing(table):
    table.evolve(evolve_schema(SCHEMA, n=LONG))
    with pytest.raises(SchemaMismatch, match="bigint to int"):
        table.evolve(SCHEMA)


def test_compaction_preserves_rows_and_reduces_file_count(table, rows):
    for number in (1, 2, 2):
        table.append(rows(number))
    table.compact()
    assert (
        collect_sorted_values(table.read(), "n"),
        len(table.read().inputFiles()),
    ) == ([1, 2, 2], 1)


def test_compaction_splits_skewed_sort_key_across_files(spark, rows, tmp_path):
    table = Table.create(spark, str(tmp_path), SCHEMA, sort_by=["name"])
    table.append(rows(*range(200)))
    table.compact(target_bytes=500)
    assert len(table.read().inputFiles()) > 1
    assert collect_sorted_values(table.read(), "n") == list(range(200))


def test_compaction_aborts_on_row_count_mismatch(table, rows, monkeypatch):
    table.append(rows(1, 2))
    original_write_draft = table_module.write_draft
    monkeypatch.setattr(
        table_module,
        "write_draft",
        lambda df, *args: original_write_draft(df.limit(1), *args),
    )
    with pytest.raises(RowCountMismatchError):
        table.compact()
    assert collect_sorted_values(table.read(), "n") == [1, 2]


def test_appends_stay_separate_and_compaction_merges_only_small_batches(
    table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "SMALL_FOLDER_ROWS", 3)
    for numbers in [(1,), (2, 3, 4), (5, 6, 7), (8,)]:
        table.append(rows(*numbers))
    assert list(table.current().folders.values()) == [1, 3, 3, 1]
    table.compact()
    assert list(table.current().folders.values()) == [2, 3, 3]


def test_exactly_one_concurrent_writer_creates_each_commit_file(tmp_path):
    writer_script = """
import contextlib, pathlib, sys
from topictables.sources.files import create_on_disk
print(flush=True), input()
for number in range(500):
    with contextlib.suppress(FileExistsError):
        create_on_disk(pathlib.Path(sys.argv[1], str(number)), sys.argv[2])
        print(number)
"""
    popen_kwargs = {
        "stdin": subprocess.PIPE,
        "stdout": subprocess.PIPE,
        "bufsize": 0,
        "cwd": Path(__file__).parents[1],
    }
    writers = {
        name: subprocess.Popen(
            [sys.executable, "-c", writer_script, tmp_path, name], **popen_kwargs
        )
        for name in "ab"
    }
    for process in writers.values():
        process.stdout.readline()
    for process in writers.values():
        process.stdin.write(b"\n")
    commits = [
        (filename.decode(), name)
        for name, process in writers.items()
        for filename in process.communicate()[0].split()
    ]
    assert sorted(commits) == sorted(
        (file.name, file.read_text()) for file in tmp_path.iterdir()
    )
    assert len(commits) == 500


def test_retry_after_partial_commit_does_not_duplicate_diverted_rows(
    spark, table, rows, tmp_path
):
    divert_table = Table.create(
        spark, f"{tmp_path}/odd", StructType(required_fields(n=INT))
    )
    divert_table.append(rows(1, 3).select("n"), Batch("loader", 0))
    table.append(
        rows(1, 2, 3), Batch("loader", 0), DivertRule(expr("n % 2 = 1"), divert_table)
    )
    assert (
        collect_sorted_values(table.read(), "n"),
        collect_sorted_values(divert_table.read(), "n"),
    ) == ([2], [1, 3])


def test_merge_rewrites_only_affected_buckets_and_is_idempotent(spark, rows, tmp_path):
    def get_max_name_per_key(versions_df):
        return versions_df.groupBy("n").agg(F.max("name").alias("name"))

    partitioned_table = PartitionedTable(
        spark, str(tmp_path), SCHEMA, HashPartitioner(["n"])
    )
    with session_setting(spark, PARTITION_BYTES_CONF, "1000"):
        partitioned_table.merge(
            rows(*range(200)), get_max_name_per_key, Batch("loader", 0)
        )
        partitioned_table.merge(
            rows(*range(400)), get_max_name_per_key, Batch("loader", 1)
        )
    files_before = set(partitioned_table.read().inputFiles())
    partitioned_table.merge(rows(1, name="b"), get_max_name_per_key, Batch("loader", 2))
    partitioned_table.merge(rows(1, name="c"), get_max_name_per_key, Batch("loader", 2))
    assert (
        len(files_before) > 2
        and len(files_before - set(partitioned_table.read().inputFiles())) == 1
    )
    assert collect_sorted_values(partitioned_table.read(), "n", "name") == [
        (n, "b" if n == 1 else "a") for n in range(400)
    ]


def test_warehouse_rejects_path_traversal_in_table_name(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot name a folder"):
        Warehouse(spark, str(tmp_path)).location("../orders")


def test_catalog_table_append_is_idempotent(spark, rows, tmp_path):
    catalog_table = CatalogTable(
        spark, "shop.numbers", SCHEMA, namespace_location=str(tmp_path)
    )
    batches = [(rows(1, 2), 0), (rows(1, 2), 0), (rows(), 1), (rows(3), 2)]
    assert [
        catalog_table.append(batch_df, Batch("loader", batch_id))
        for batch_df, batch_id in batches
    ] == [2, 0, 0, 1]
    assert collect_sorted_values(spark.table("shop.numbers"), "n") == [1, 2, 3]
    assert (
        CatalogTable(spark, "shop.numbers", SCHEMA).append(
            rows(3, 4), Batch("loader", 2)
        )
        == 1
    )
    assert [
        column.name
        for column in spark.catalog.listColumns("shop.numbers")
        if column.isPartition
    ] == ["ingest_date"]
    with pytest.raises(SchemaMismatch):
        CatalogTable(spark, "shop.numbers", evolve_schema(SCHEMA, n=LONG))
