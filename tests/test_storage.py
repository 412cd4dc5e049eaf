"""Tests for table storage, lakehouse layers and scratch space."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit

from orderlake.concurrency import run_pipelined, run_concurrently
from orderlake.operators import joins
from orderlake.operators.rules import apply_rules
from orderlake.plans.setup import layer_namespaces
from orderlake.storage import tables
from orderlake.storage.files import Files
from orderlake.storage.lakehouse import BRONZE, GOLD, SILVER, Lakehouse
from orderlake.storage.scratch import CHECKPOINT_SETTING, new_scratch_folder
from tests.support import get_final_plan, create_df, collect_sorted_rows, stopped_at


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "id int, value int", rows)


def test_layer_setup_sets_schema_comments_and_is_idempotent(spark, lake, messy_dir):
    assert collect_sorted_rows(layer_namespaces(spark, messy_dir, lake)) == [
        (layer, f"spark_catalog.{lake.prefix}_{layer}", comment, 3)
        for layer, comment in [
            ("bronze", "Bronze layer - raw ingested data"),
            ("gold", "Gold layer - business-ready data marts"),
            ("silver", "Silver layer - cleaned, validated and enriched data"),
        ]
    ]


def test_existing_schema_and_managed_tables_are_not_modified(spark, tmp_path, pairs):
    spark.sql("CREATE SCHEMA theirs_gold COMMENT 'kept'")
    pairs((1, 1)).write.saveAsTable("theirs_gold.sales")
    lake = Lakehouse(spark, str(tmp_path), prefix="theirs")
    with pytest.raises(ValueError, match="managed table"):
        lake.write(GOLD, "sales", pairs((2, 2)))
    assert spark.catalog.getDatabase("theirs_gold").description == "kept"
    assert collect_sorted_rows(spark.table("theirs_gold.sales")) == [(1, 1)]


def test_rejects_invalid_identifiers(spark, lake, pairs):
    with pytest.raises(ValueError):
        Lakehouse(spark, lake.root, prefix="x; DROP SCHEMA y")
    with pytest.raises(ValueError):
        lake.table(GOLD, "../elsewhere")
    with pytest.raises(ValueError):
        lake.table(GOLD, "sales").append(pairs(), "a/b")


def test_interrupted_write_preserves_previous_table(spark, lake, pairs):
    table_name = f"{lake.schema_name(GOLD)}.sales"
    lake.write(GOLD, "sales", pairs((1, 1)))
    with stopped_at("sales"):
        lake.write(GOLD, "sales", pairs((2, 2)))
    assert (
        collect_sorted_rows(spark.table(table_name))
        == collect_sorted_rows(lake.read(GOLD, "sales"))
        == [(1, 1)]
    )

    lake.write(GOLD, "sales", lake.read(GOLD, "sales").withColumn("value", lit(3)))
    assert collect_sorted_rows(spark.table(table_name)) == [(1, 3)]
    assert len(lake.table(GOLD, "sales").superseded_folders()) == 1


def test_append_is_idempotent_and_enforces_schema(spark, lake, pairs):
    for batch_id, df in [(1, pairs((1, 1))), (2, pairs((2, 2))), (1, pairs((9, 9)))]:
        lake.table(BRONZE, "log").append(df, batch_id)
    table = lake.table(BRONZE, "log")
    assert (
        collect_sorted_rows(table.publish())
        == collect_sorted_rows(spark.table(table.name))
        == [(1, 1), (2, 2)]
    )
    assert (
        collect_sorted_rows(table.read(before=2))
        == collect_sorted_rows(table.read_batch(1))
        == [(1, 1)]
    )
    with pytest.raises(ValueError, match="holds"):
        table.append(create_df(spark, "id string", []), 3)


def test_merges_upsert_and_delete_across_compactions(spark, lake, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MERGES_BETWEEN_COMPACTIONS", 2)
    batches = [
        [(1, 1), (2, 2)],
        [(1, None), (3, 3)],
        [(2, 5), (7, None)],
        [(1, 8), (3, None)],
    ]
    expected = {}
    for batch_id, rows in enumerate(batches):
        table = lake.keyed_table(SILVER, "state", ["id"])
        table.merge(pairs(*rows), batch_id, delete_where=isnull("value"))
        assert (
            dict(
                collect_sorted_rows(
                    table.read(before=batch_id) if batch_id else pairs()
                )
            )
            == expected
        )
        expected = {
            key: value for key, value in (expected | dict(rows)).items() if value
        }
        assert collect_sorted_rows(table.publish()) == collect_sorted_rows(
            spark.table(table.name)
        )
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert collect_sorted_rows(table.find(pairs((1, 0), (3, 0)).select("id"))) == [
        (1, 8)
    ]
    assert len(table.read().inputFiles()) < sum(map(len, batches))


def test_large_table_is_prefiltered_before_join(spark, lake, pairs, monkeypatch):
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "BITMAP_BITS", 2**12)
    table = lake.table(BRONZE, "log")
    keys_df = pairs(*[(key, 0) for key in range(200)]).select("id")
    table.append(spark.range(10_000), 1)
    assert collect_sorted_rows(table.find(keys_df)) == collect_sorted_rows(keys_df)
    assert (
        joins.prefilter_by_bitmap(table.read(), spark.range(200), ["id"]).count() < 1000
    )


@pytest.mark.parametrize(
    ("large_from", "broadcast_on"), [(0, {"_word"}), (2**30, set())]
)
def test_batch_keys_are_not_broadcast(
    spark, lake, monkeypatch, large_from, broadcast_on
):
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", large_from)
    table = lake.table(BRONZE, "log")
    table.append(spark.range(1000), 1)
    matched_df = table.find(spark.range(20))
    join_keys = re.findall(
        r"BroadcastHashJoin \[.*?\], \[(\w+)", get_final_plan(matched_df)
    )
    assert set(join_keys) == broadcast_on
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(spark.range(20))


def test_large_batch_bitmap_is_compact_and_selective(spark):
    filtered_df = joins.prefilter_by_bitmap(
        spark.range(1_000_000), spark.range(300_000), ["id"]
    )
    counts = filtered_df.agg(
        count_if(filtered_df.id < 300_000), count_if(filtered_df.id >= 300_000)
    )
    num_words = re.search(r"pmod\(xxhash64\(.*?\), (\d+)\)", get_final_plan(counts))[1]
    assert 8 * int(num_words) <= 2**20
    true_positives, false_positives = counts.first()
    assert true_positives == 300_000 and false_positives < 7000


def test_stored_ids_are_compressed(spark, lake):
    ids = spark.range(0, 10_000, 1, 1).selectExpr(
        "md5(string(id)) id", "date'2024-01-01' day"
    )
    lake.write(SILVER, "plain", ids)
    lake.write_validated("checked", apply_rules(ids, []))
    lake.table(SILVER, "monthly", month_of="day").replace(ids)
    for table_name in ("plain", "checked", "monthly"):
        table = lake.stored_table(SILVER, table_name)
        assert Files(spark, table.folder).size(table.folder) < 10_000 * 20
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(ids)


def test_merge_requires_replace_after_overwrite_by_another_job(lake, pairs):
    lake.write(GOLD, "shared", pairs((1, 1), (1, 2)))
    table = lake.keyed_table(GOLD, "shared", ["id"])
    with pytest.raises(ValueError, match="another job"):
        table.merge(pairs((1, 3)), 1)
    table.replace(pairs((1, 1), (2, 2)))
    table.merge(pairs((1, 3)), 1)
    assert collect_sorted_rows(lake.read(GOLD, "shared")) == [(1, 3), (2, 2)]


def test_overwrite_does_not_drop_catalog_entry(spark, lake, pairs, monkeypatch):
    table_name = f"{lake.schema_name(GOLD)}.sales"
    lake.write(GOLD, "sales", pairs((1, 1)))
    assert collect_sorted_rows(spark.table(table_name)) == [(1, 1)]
    monkeypatch.setattr("orderlake.storage.catalog.drop_name", None)
    lake.write(GOLD, "sales", pairs((2, 2)))
    assert collect_sorted_rows(spark.table(table_name)) == [(2, 2)]


def test_find_prunes_partitions_when_keys_move_between_months(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)

    def make_facts(*rows: tuple) -> DataFrame:
        return create_df(
            spark,
            "id int, day date",
            [(key, month and date(2024, month, 1)) for key, month in rows],
        )

    table = lake.keyed_table(SILVER, "facts", ["id"], month_of="day")
    table.replace(make_facts((1, 1), (2, 2), (3, 3), (4, 4), (5, None)))
    assert collect_sorted_rows(table.publish()) == collect_sorted_rows(
        spark.table(table.name)
    )
    table.merge(make_facts((1, 6), (2, 9)), 1, delete_where=col("id") == 2)
    expected = collect_sorted_rows(make_facts((1, 6), (3, 3), (4, 4), (5, None)))
    assert (
        collect_sorted_rows(table.publish())
        == collect_sorted_rows(spark.table(table.name))
        == expected
    )
    matched_df = table.find(make_facts((1, 1), (2, 1), (5, 1)).select("id"))
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        make_facts((1, 6), (5, None))
    )
    assert re.search(
        r"PartitionFilters: \[_month#\d+ IN \(0,202401,202402,202406\)",
        get_final_plan(matched_df),
    )


def test_small_merges_do_not_rewrite_large_table(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "MERGES_BETWEEN_COMPACTIONS", 2)
    table = lake.keyed_table(SILVER, "state", ["id"])
    table.replace(spark.range(50_000))
    for batch_id in range(3):
        table.merge(spark.range(1, numPartitions=1), batch_id)
    assert not table.superseded_folders()


def test_merge_keeps_highest_version_regardless_of_batch_order(spark, lake, pairs):
    table = lake.keyed_table(SILVER, "state", ["id"], version="value")
    table.merge(pairs((1, 9), (2, None)), "late")
    table.merge(pairs((1, 4), (2, 1)), "early")
    assert (
        collect_sorted_rows(table.publish())
        == collect_sorted_rows(spark.table(table.name))
        == [(1, 9), (2, 1)]
    )


def test_publish_missing_restores_catalog_entries(spark, lake, pairs):
    lake.write(GOLD, "sales", pairs((1, 1)))
    spark.sql(f"DROP TABLE {lake.schema_name(GOLD)}.sales")
    for batch_id in (1, 2):
        lake.keyed_table(SILVER, "state", ["id"]).merge(pairs((1, batch_id)), batch_id)
    lake.publish_missing()
    assert collect_sorted_rows(spark.table(f"{lake.schema_name(GOLD)}.sales")) == [
        (1, 1)
    ]
    assert collect_sorted_rows(spark.table(f"{lake.schema_name(SILVER)}.state")) == [
        (1, 2)
    ]


def test_cluster_scratch_folder_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_folder(fake_spark, "work")
    fake_spark.conf[CHECKPOINT_SETTING] = "hdfs:/shared/"
    assert new_scratch_folder(fake_spark, "work").startswith(
        "hdfs:/shared/orderlake/work-"
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, lambda: finished.append(True)])
    assert finished == [True]


def test_run_pipelined_preserves_item_and_step_order(spark):
    calls = []
    steps = [lambda item, step=step: calls.append((step, item)) for step in range(3)]
    run_pipelined(spark, steps, "ab")
    assert len(calls) == 6
    assert all(
        [step for step, call_item in calls if call_item == item] == [0, 1, 2]
        for item in "ab"
    )
    assert all(
        [item for call_step, item in calls if call_step == step] == ["a", "b"]
        for step in range(3)
    )
