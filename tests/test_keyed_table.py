"""Tests that keyed tables have dictionary semantics and atomic writes."""

import random

import pytest
from pyspark.sql import functions as F

from rosterflow.sources import keyed_table
from rosterflow.sources.keyed_table import BatchId, KeyedTable
from tests.support import to_multiset, physical_plan

SCHEMA = "id string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, f"{tmp_path}/table")


def test_put_upserts_by_key(spark, table):
    table.put(spark.createDataFrame([("a", 1)], SCHEMA))
    before = table.read()
    table.put(spark.createDataFrame([("a", 2), ("b", 3)], SCHEMA))
    assert to_multiset(table.read()) == to_multiset([("a", 2), ("b", 3)])
    assert to_multiset(before) == to_multiset([("a", 1)])


def test_mixed_writes_match_dict_semantics(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PUT_FOLDERS", 3)
    rng, expected = random.Random(6), {}
    keys = [None, "", "a", "A", "a ", *"bcdefgh"]
    for step, operation in enumerate("APPPPPAPAAPPPPAWWWWAWPAW"):
        if operation == "A":
            new_rows = [
                (key, step) for key in rng.sample(keys, 4) if key not in expected
            ]
            table.append(spark.createDataFrame(new_rows, SCHEMA).coalesce(1))
            expected.update(new_rows)
        elif operation == "W":
            kinds = ["put", "update", "update", "delete"]
            writes = [
                (key, rng.choice([step, None]), rng.choice(kinds))
                for key in rng.sample(keys, 7)
            ]
            table.apply(
                spark.createDataFrame(writes, f"{SCHEMA}, write_kind string").coalesce(
                    1
                )
            )
            for key, value, kind in writes:
                previous_value = expected.pop(key, None)
                if kind != "delete":
                    expected[key] = (
                        previous_value if kind == "update" and value is None else value
                    )
        else:
            puts = [(key, step, rng.random() < 0.4) for key in rng.sample(keys, 4)]
            table.put(
                spark.createDataFrame(puts, f"{SCHEMA}, gone boolean").coalesce(1),
                deleted="gone",
            )
            expected.update({key: step for key, _, _ in puts})
            expected = {
                key: value
                for key, value in expected.items()
                if (key, step, True) not in puts
            }
        assert to_multiset(table.read()) == to_multiset(expected.items())

    table.compact()
    assert to_multiset(table.read()) == to_multiset(expected.items())
    assert len(table.live_folders()) == 1
    assert "Join" not in physical_plan(table.read())


def create_keyed_rows(spark, start, end):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "md5(string(id)) AS id", "int(id) AS value"
    )


def test_small_puts_are_compacted_without_rewriting_large_put(spark, table):
    table.put(create_keyed_rows(spark, 0, 20_000))
    (large_folder,) = table.live_folders()
    for n in range(19_980, 20_020):
        table.put(create_keyed_rows(spark, n, n + 1))
    assert (
        table.live_folders()[0] == large_folder
        and len(table.live_folders()) <= keyed_table.MAX_PUT_FOLDERS
    )
    assert table.read().count() == 20_020


def test_join_count_is_constant_across_commits_and_writes_do_not_scan_table(
    spark, table, monkeypatch
):
    join_counts = []
    for n in range(5):
        with monkeypatch.context() as patch:
            patch.setattr(table, "_records", None)
            table.append(create_keyed_rows(spark, n, n + 1))
            table.apply(
                create_keyed_rows(spark, 0, 1).withColumn("write_kind", F.lit("update"))
            )
        join_counts.append(physical_plan(table.read()).count("Join"))
    assert len(set(join_counts)) == 1 and table.read().count() == 5


def test_schema_evolution_adds_columns_and_rejects_type_conflicts(spark, table):
    table.append(spark.createDataFrame([("a", 1)], SCHEMA))
    table.put(spark.createDataFrame([("x", "b")], "`utm.source` string, id string"))
    assert table.read().columns == ["id", "value", "utm.source"]
    assert to_multiset(table.read()) == to_multiset([("a", 1, None), ("b", None, "x")])
    with pytest.raises(TypeError, match="value"):
        table.append(spark.createDataFrame([("c", "text")], "id string, value string"))


def test_key_columns_persist_when_table_is_reopened(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), key=["value"]).put(
        spark.createDataFrame([("a", 1)], SCHEMA)
    )
    KeyedTable(spark, str(tmp_path)).put(spark.createDataFrame([("b", 1)], SCHEMA))
    assert to_multiset(KeyedTable(spark, str(tmp_path)).read()) == to_multiset(
        [("b", 1)]
    )


@pytest.mark.parametrize(
    "change", [KeyedTable.append, KeyedTable.put, KeyedTable.replace]
)
def test_failed_write_leaves_table_unchanged(spark, table, change):
    table.replace(spark.createDataFrame([("a", 1)], SCHEMA))
    df = spark.createDataFrame([("a", 2), ("b", 3)], SCHEMA)
    with pytest.raises(Exception, match="stopped"):
        change(
            table,
            df.withColumn(
                "value", F.expr("if(id = 'b', raise_error('stopped'), value)")
            ),
        )
    assert to_multiset(table.read()) == to_multiset([("a", 1)])


def test_row_count_mismatch_aborts_commit(spark, table):
    with pytest.raises(RuntimeError, match="instead of 2"):
        table.replace(spark.createDataFrame([("a", 1)], SCHEMA), expected_count=2)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_compaction_does_not_lose_concurrent_write(spark, table, monkeypatch):
    table.append(spark.createDataFrame([("a", 1)], SCHEMA))
    original_write = table._write

    def write_after_concurrent_append(*args):
        KeyedTable(spark, table.path).append(spark.createDataFrame([("b", 2)], SCHEMA))
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_append)
    with pytest.raises(FileExistsError):
        table.compact()
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 2)])


def test_append_is_idempotent_per_batch_id(spark, table):
    table.append(spark.createDataFrame([("a", 1)], SCHEMA), BatchId("stream", 0))
    replay_result = table.append(
        spark.createDataFrame([("b", 1)], SCHEMA), BatchId("stream", 0)
    )
    table.append(
        spark.createDataFrame([("c", 1)], SCHEMA), BatchId("another stream", 0)
    )
    assert to_multiset(replay_result) == to_multiset([("a", 1)])
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("c", 1)])
