"""Tests for reading, writing and publishing tables."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starspan.cli import main
from starspan.concurrency import run_concurrently
from starspan.sources.catalog import create_namespace, publish_views
from starspan.sources.layout import Table, month_partition_expr
from starspan.sources.scratch import (
    resolve_output_dir,
    get_checkpoint_dir,
    staging_area,
)
from starspan.sources.store import TableStore
from starspan.sources.tables import (
    MissingColumnsError,
    conform_to_schema,
    create_literal_df,
    read_table,
    write_table,
)
from tests.support import assert_rows, get_final_plan, june, count_rows_on_disk

EVENTS = Table("events", ("id",), month_partition_expr("at"))
SCHEMA = "id int, at timestamp_ntz, note string"
MAY, JUNE = june(1).replace(month=5), june(1)


def events(spark, *rows):
    return create_literal_df(spark, rows, SCHEMA)


def test_read_table_raises_on_missing_column(spark, tmp_path):
    write_table(spark.range(1), f"{tmp_path}/table")
    with pytest.raises(MissingColumnsError, match="note"):
        read_table(spark, f"{tmp_path}/table", "id bigint, note string")


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    original_df = write_table(spark.range(1), f"{tmp_path}/table")
    with pytest.raises(AnalysisException):
        write_table(spark.range(5), f"{tmp_path}/table")
    assert original_df.count() == 1


def test_partition_values_round_trip(spark, tmp_path):
    df = events(spark, (1, JUNE.replace(microsecond=500), "a\nb "), (2, None, None))
    assert_rows(write_table(df, f"{tmp_path}/table", partition_by="at"), df)


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = create_literal_df(
        spark, [(1, None, "dropped")], "id int, flag boolean, extra string"
    )
    defaults = {"flag": F.lit(True), "size": F.lit(5)}
    conformed_df = conform_to_schema(
        df, "id string, flag boolean, size bigint, note string", defaults
    )
    assert_rows(conformed_df, [("1", None, 5, None)])


def test_writes_are_visible_only_after_publish(spark, tmp_path):
    writer = TableStore(spark, tmp_path)
    writer.append(EVENTS, events(spark, (1, MAY, "a")))
    writer.consumed[JUNE] = {"events": 1}
    reader = TableStore(spark, tmp_path)
    assert (reader.get(EVENTS), reader.batches) == (None, [])

    writer.publish()
    reader = TableStore(spark, tmp_path)
    writer.replace(EVENTS, events(spark))
    writer.publish()
    assert reader.batches == [JUNE]
    assert_rows(reader.read(EVENTS), [(1, MAY, "a")])
    assert_rows(TableStore(spark, tmp_path).read(EVENTS), [])


def test_tables_can_be_queried_with_sql(spark, tmp_path):
    store = TableStore(spark.newSession(), tmp_path)
    store.append(EVENTS, events(spark, (1, MAY, "a")))
    store.create_views()
    assert_rows(store.spark.sql("SELECT note FROM events"), [("a",)])


def test_upsert_writes_only_incoming_rows_until_compaction(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.upsert(EVENTS, events(spark, (1, MAY, "a"), (2, JUNE, "b"), (3, JUNE, "c")))
    store.upsert(EVENTS, events(spark, (3, JUNE, "older"), (4, JUNE, "d")))
    assert_rows(
        store.upsert(EVENTS, events(spark, (3, JUNE, "new"))), [(3, JUNE, "new")]
    )
    assert count_rows_on_disk(tmp_path) == 6

    expected = [(1, MAY, "a"), (2, JUNE, "b"), (3, JUNE, "new"), (4, JUNE, "d")]
    assert_rows(store.read(EVENTS), expected)
    assert_rows(store.beside(EVENTS, events(spark, (9, MAY, None))), expected[:1])

    store.publish()
    main(["compact", str(tmp_path)])
    compacted_store = TableStore(spark, tmp_path)
    assert_rows(compacted_store.read(EVENTS), expected)
    assert len(compacted_store.live_paths()) == 2
    assert [
        path[-10:] for path in {*store.live_paths()} & {*compacted_store.live_paths()}
    ] == ["2020-05-01"]


def test_append_from_many_tasks_writes_one_file_per_partition(spark, tmp_path):
    df = events(
        spark, *((event_id, (MAY, JUNE)[event_id % 2], "") for event_id in range(200))
    )
    assert (
        len(TableStore(spark, tmp_path).append(EVENTS, df.repartition(16)).inputFiles())
        == 2
    )


def test_append_rejects_missing_columns(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.append(EVENTS, events(spark))
    with pytest.raises(ValueError, match="note"):
        store.append(EVENTS, events(spark).drop("note"))


@pytest.mark.parametrize("bucketed", [False, True])
def test_upsert_supports_delete_reinsert_and_schema_evolution(
    spark, tmp_path, bucketed
):
    store = TableStore(spark, tmp_path / "it's here")
    table = replace(EVENTS, bucketed=bucketed)
    store.upsert(table, events(spark, (1, MAY, "a"), (2, MAY, "b"), (3, JUNE, "c")))
    deletes_df = events(spark, (1, MAY, None), (2, MAY, None)).withColumn(
        "merge_action", F.lit("DELETE")
    )
    assert_rows(store.upsert(table, deletes_df), [])
    reinserts_df = events(spark, (2, MAY, "again")).selectExpr(
        "7 AS size", "'INSERT' AS merge_action", "*"
    )
    store.upsert(table, reinserts_df)
    assert_rows(store.read(table), [(2, MAY, "again", 7), (3, JUNE, "c", None)])


def test_views_published_together_scan_only_their_own_branch(spark):
    create_namespace(spark, "together")
    for query in ("FROM range(3)", "SELECT *, 1 AS one FROM range(2)"):
        publish_views(spark, "together", {"few": query, "many": "FROM range(999)"})
    assert_rows(spark.table("together.few"), [(0, 1), (1, 1)])
    assert get_final_plan(spark.table("together.few")).count("Range") == 1


def test_publish_fails_on_concurrent_write_conflict(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_scratch_data_uses_checkpoint_dir_and_staging_is_removed_on_error(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_output_dir(spark).startswith(checkpoint_dir)
    with pytest.raises(ZeroDivisionError), staging_area(spark) as stage:
        staged_path = Path(urlparse(stage(spark.range(1)).inputFiles()[0]).path)
        assert staged_path.exists() and staged_path.is_relative_to(checkpoint_dir)
        raise ZeroDivisionError
    assert not staged_path.parent.parent.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
