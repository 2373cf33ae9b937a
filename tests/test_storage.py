from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from placelink.sources.scratch import (
    CHECKPOINT_SETTING,
    get_checkpoint_root,
    materialize,
    release,
    scratch_scope,
)
from placelink.sources.versioned import VersionedTable
from tests.support import rows

SCHEMA = "key string, value int"


@pytest.fixture
def stored(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "table"), ["key"], SCHEMA, snapshot_every=3
    )


def test_upserts_deletes_null_keys_and_time_travel(stored, table):
    assert rows(stored.read()) == []
    stored.commit(table(SCHEMA, [("a", 1), ("b", 1), (None, 1)]))
    stored.commit(
        table(SCHEMA, [(None, 2), ("c", 2)]), deletes=table("key string", [("a",)])
    )
    stored.commit(table(SCHEMA, [("a", 3)]), deletes=table("key string", [("c",)]))
    assert rows(stored.read()) == [("a", 3), ("b", 1), (None, 2)]
    assert rows(stored.read(2)) == [("b", 1), ("c", 2), (None, 2)]


def test_only_latest_version_can_be_recommitted(stored, table):
    stored.commit(table(SCHEMA, [("a", 1)]))
    stored.commit(table(SCHEMA, [("b", 2)]))
    stored.commit(table(SCHEMA, [("c", 2)]), version=2)
    assert rows(stored.read()) == [("a", 1), ("c", 2)]
    with pytest.raises(ValueError, match="is at version 2"):
        stored.commit(table(SCHEMA, []), version=1)


def test_failed_write_leaves_table_unchanged(spark, stored, table):
    stored.commit(table(SCHEMA, [("a", 1)]))
    with pytest.raises(PySparkException):
        stored.commit(
            spark.range(8).selectExpr(
                "string(id) key", "IF(id = 7, raise_error('lost'), 0) value"
            )
        )
    assert (stored.latest_version(), rows(stored.read())) == (1, [("a", 1)])


def test_snapshots_limit_directories_scanned_on_read(stored, table):
    for value in range(5):
        stored.commit(table(SCHEMA, [("latest", value), (str(value), value)]))
    assert rows(stored.read()) == [
        *((str(value), value) for value in range(5)),
        ("latest", 4),
    ]
    scanned_dirs = {Path(path).parent.name for path in stored.read().inputFiles()}
    superseded_dirs = {Path(path).name for path in stored.superseded_folders()}
    assert (
        len(scanned_dirs),
        len(superseded_dirs),
        scanned_dirs & superseded_dirs,
    ) == (2, 4, set())


def test_appends_never_rewrite_the_whole_table(spark, table, tmp_path):
    append_only_table = VersionedTable(
        spark, str(tmp_path), (), "value int", snapshot_every=4
    )
    for value in range(1, 41):
        append_only_table.commit(table("value int", [(value,)]), version=value)
        if value == 17:
            append_only_table.commit(table("value int", [(value,)]), version=value)
    assert sorted(row.value for row in append_only_table.read().collect()) == list(
        range(1, 41)
    )
    assert sorted(row.value for row in append_only_table.read(16).collect()) == list(
        range(1, 17)
    )
    assert (
        len({Path(path).parent for path in append_only_table.read().inputFiles()})
        == 1 + 2 + 1 + 3
    )

    all_writes_df = spark.read.parquet(f"{tmp_path}/*").filter(
        "value = 1 OR value > 17"
    )
    write_counts = dict(all_writes_df.groupBy("value").count().collect())
    assert write_counts[1] == 1 and max(write_counts.values()) == 3


def test_lookup_scans_only_matching_buckets(spark, table, tmp_path, opened):
    bucketed = VersionedTable(
        spark, f"{tmp_path}/table", ["key"], SCHEMA, bucket_by=["key"], buckets=8
    )
    bucketed.commit(table(SCHEMA, [(str(value), value) for value in range(100)]))
    bucketed.commit(table(SCHEMA, [("1", -1)]), deletes=table("key string", [("2",)]))
    bucketed.commit(table(SCHEMA, []))
    keys_df = table("key string", [("1",), ("2",)])
    assert (rows(bucketed.lookup(keys_df)), rows(bucketed.lookup(keys_df, 1))) == (
        [("1", -1)],
        [("1", 1), ("2", 2)],
    )
    assert len(opened["table"]) <= 2 and bucketed.lookup(keys_df.limit(0)).count() == 0
    assert bucketed.read().count() == 99 and len(opened["table"]) == 8
    with pytest.raises(ValueError, match="not written with 4 buckets"):
        VersionedTable(
            spark, bucketed.folder, ["key"], SCHEMA, bucket_by=["key"], buckets=4
        ).read()


def test_merge_reports_outcomes_and_skips_write_when_unchanged(stored, table):
    stored.commit(
        table(SCHEMA, [("same", None), ("changed", 1), ("gone", 1), ("other", 1)])
    )
    changes = table(SCHEMA, [("same", None), ("changed", None), ("new", 2)]), table(
        "key string", [("gone",), ("x",)]
    )
    outcomes = dict(rows(stored.merge(*changes).select("key", "outcome")))
    assert outcomes == {
        "same": "unchanged",
        "changed": "updated",
        "new": "inserted",
        "gone": "deleted",
    }
    stored.merge(*changes)
    assert stored.latest_version() == 2
    assert rows(stored.read()) == [
        ("changed", None),
        ("new", 2),
        ("other", 1),
        ("same", None),
    ]


def test_retained_table_is_released_when_outer_scope_exits(spark, scratch_labels):
    with scratch_scope(spark):
        with scratch_scope(spark) as retain:
            retained_df = retain(
                materialize(materialize(spark.range(3), "passing"), "kept")
            )
        assert (scratch_labels(), retained_df.count()) == (["kept"], 3)
    assert scratch_labels() == []


def test_release_frees_materialized_table_but_ignores_inputs_and_views(
    spark, tmp_path, scratch_labels
):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    materialized_df = materialize(input_df, "stored")
    release(input_df)
    release(materialized_df.filter("id > 0"))
    assert (input_df.count(), materialized_df.count()) == (3, 3)
    release(materialized_df)
    release(materialized_df)
    assert scratch_labels() == []


def test_cluster_requires_explicit_checkpoint_directory():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(fake_spark)
