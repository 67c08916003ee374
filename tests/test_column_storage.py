"""Tests for columnar materialization of intermediate tables with large inputs."""

import pytest
from pyspark.sql.functions import col, expr

from tabscore import storage
from tabscore.operators import joins, splitting
from tests.support import get_physical_plan


@pytest.fixture
def rows(spark, tmp_path):
    path = str(tmp_path / "5% of rows")
    exprs = ["id", "nullif(id % 3, 0) AS label", "array(id, NULL) AS `a b`"]
    spark.range(0, 200, 1, 2).selectExpr(*exprs).write.parquet(path)
    return spark.read.parquet(path).withMetadata("a b", {"unit": "m"})


def test_large_table_uses_columnar_storage_and_preserves_duplicates_nulls_and_metadata(
    rows, monkeypatch
):
    duplicated_df = rows.union(rows)
    assert not storage.materialize_columns(duplicated_df).inputFiles()
    monkeypatch.setattr(storage, "LARGE_INPUT_BYTES", 1)
    stored_df = storage.materialize_columns(duplicated_df)
    assert stored_df.inputFiles() and not set(stored_df.inputFiles()) & set(
        rows.inputFiles()
    )
    assert (
        stored_df.schema == rows.schema
        and stored_df.orderBy("id").collect() == duplicated_df.orderBy("id").collect()
    )


def test_columnar_storage_preserves_fold_and_holdout_assignments(
    rows, spread_out, monkeypatch
):
    def assign_splits():
        return splitting.stratified_folds(
            splitting.random_holdout(rows, "id"), "id", ["label"], {"fold": 3}
        )

    expected = assign_splits().orderBy("id").collect()
    monkeypatch.setattr(storage, "LARGE_INPUT_BYTES", 1)
    actual = assign_splits()
    assert actual.inputFiles() and actual.orderBy("id").collect() == expected


def test_large_table_key_counts_use_columnar_storage_and_are_not_auto_broadcast(
    rows, monkeypatch
):
    monkeypatch.setattr(storage, "LARGE_INPUT_BYTES", 1)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(
        type(rows),
        "checkpoint",
        lambda _: pytest.fail("The counts were stored by row."),
    )
    counts_df = joins.with_key_count(rows, "label", "id", "sharers").select(
        "id", "sharers"
    )
    assert dict(counts_df.collect()) == {
        row_id: [None, 67, 66][row_id % 3] for row_id in range(200)
    }
    assert "Broadcast" not in get_physical_plan(counts_df)


@pytest.mark.parametrize(
    ("key", "share", "sorted_rows"),
    [
        ("xxhash64(id)", 0.8, 1),
        ("id % 3", 0.1, 67),
        ("id % 3", 1.0, 66),
        ("id", 0.001, 1),
        ("7", 0.8, 200),
    ],
)
def test_large_table_split_sorts_only_keys_near_training_cutoff(
    rows, key, share, sorted_rows, monkeypatch
):
    sort_keys = [expr(key).cast("long"), col("id")]
    original_with_position = splitting.with_position
    row_counts = []

    def spy_with_position(keys_df, *args, **kwargs):
        row_counts.append(keys_df.count())
        return original_with_position(keys_df, *args, **kwargs)

    monkeypatch.setattr(storage, "LARGE_INPUT_BYTES", 1)
    monkeypatch.setattr(splitting, "with_position", spy_with_position)
    train_df = rows.where(splitting.training_condition(rows, sort_keys, share)).orderBy(
        *sort_keys
    )
    assert train_df.collect() == rows.orderBy(*sort_keys).take(
        int(200 * share)
    ) and row_counts == [sorted_rows]


@pytest.mark.parametrize(
    ("room", "method"), [(1000, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_key_counts_use_sort_merge_join_only_above_hash_join_limit(
    rows, room, method, monkeypatch
):
    monkeypatch.setattr(storage, "LARGE_INPUT_BYTES", 1)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(joins, "HASHED_PARTITION_BYTES", room)
    counts_df = joins.with_key_count(rows, "label", "id", "sharers").select(
        "id", "sharers"
    )
    assert dict(counts_df.collect()) == {
        row_id: [None, 67, 66][row_id % 3] for row_id in range(200)
    }
    assert method in get_physical_plan(counts_df)
