import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, xxhash64

from onblocks.errors import JobError
from onblocks.sources import key_spans, tables
from onblocks.sources.tables import Table
from onblocks.workspace import (
    checkpoint,
    create_local_df,
    new_scratch_path,
    get_shared_folder,
)
from tests.compare import collect_sorted_rows

SCHEMA = "name string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path),
        SCHEMA,
        key=["name"],
        partition_by=["value"],
        sort_by=["name"],
    )


def test_unwritten_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("name", "string"), ("value", "int")]
    assert collect_sorted_rows(table.read()) == []


def test_upserts_and_deletes_match_dict_semantics_across_compaction(spark, table):
    rng, expected = random.Random(0), {}
    for step in range(20):
        upserts = {name: rng.choice([1, 2, None]) for name in rng.sample("abcdefgh", 3)}
        deletes = dict.fromkeys(rng.sample("abcdefgh", 2))
        table.upsert(
            create_local_df(spark, upserts.items(), SCHEMA),
            create_local_df(spark, deletes.items(), SCHEMA),
        )
        expected = {
            name: value for name, value in expected.items() if name not in deletes
        } | upserts
        if step % 5 == 4:
            assert dict(collect_sorted_rows(table.read())) == expected
    assert len(tables.current_folders(spark, table.path)) == 5


def test_small_upserts_are_compacted_without_rewriting_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 4)
    monkeypatch.setattr(tables, "_COMPACTION_BYTES", 0)
    table = Table(spark, str(tmp_path), "id bigint, value bigint", key=["id"])

    def make_df(start, stop, seed):
        return spark.range(start, stop, numPartitions=1).withColumn(
            "value", xxhash64("id", lit(seed))
        )

    table.replace(make_df(0, 100_000, 0))
    table.upsert(make_df(0, 10_000, 1))
    snapshot_folder, large_change_folder = tables.current_folders(spark, table.path)
    for step in range(10):
        table.upsert(make_df(step, step + 1, 2))
        assert tables.current_folders(spark, table.path)[:2] == [
            snapshot_folder,
            large_change_folder,
        ]
        assert len(tables.current_folders(spark, table.path)) <= 4
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        make_df(0, 10, 2)
        .union(make_df(10, 10_000, 1))
        .union(make_df(10_000, 100_000, 0))
    )
    assert not set(tables.superseded_folders(spark, table.path)) & set(
        tables.current_folders(spark, table.path)
    )

    table.upsert(make_df(0, 30_000, 3))
    assert len(tables.current_folders(spark, table.path)) == 1


def test_large_change_sets_join_only_affected_key_spans(
    spark, tmp_path, monkeypatch, capsys
):
    table = Table(spark, str(tmp_path), SCHEMA, key=["name"], sort_by=["name"])
    base_rows = {
        f"{carrier}_{year}_{day:03d}": 0
        for carrier in "ABC"
        for year in (2006, 2007)
        for day in range(300)
    }
    large_update = {
        name: 1 for name in base_rows if "_2007_" in name and name[-1] != "0"
    }
    table.replace(create_local_df(spark, [*base_rows.items(), (None, 7)], SCHEMA))
    table.upsert(create_local_df(spark, [("B_2006_005", 2), ("new", 2)], SCHEMA))
    monkeypatch.setattr(tables, "_LARGE_CHANGES_BYTES", 0)
    table.upsert(
        create_local_df(spark, large_update.items(), SCHEMA),
        create_local_df(spark, [("A_2006_100", None)], SCHEMA),
    )

    del base_rows["A_2006_100"]
    expected = base_rows | large_update | {None: 7, "B_2006_005": 2, "new": 2}
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        create_local_df(spark, expected.items(), SCHEMA)
    )
    assert len(list(tmp_path.glob("*/_keys/spans"))) == 1
    table.read().explain("formatted")
    pushed_filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert (
        sum("GreaterThanOrEqual(name,B_2007_001)" in line for line in pushed_filters)
        >= 1
    )
    assert sum("LessThan(name,B_2007_001)" in line for line in pushed_filters) == 1


@pytest.mark.parametrize(
    "key",
    [
        "format_string('Q%d_%03d', id DIV 1000, id % 1000)",
        "date_from_unix_date(int(id * 300 - 900000))",
        # Intentionally invalid UTF-8.
        "concat(string(id DIV 1000), string(unhex(hex(id % 1000 + 61440))))",
    ],
)
def test_span_filter_selectively_covers_non_null_changed_keys(spark, key):
    df = spark.range(6000).selectExpr(
        f"if(id = 7, null, {key}) AS key", "id DIV 1000 IN (0, 4) AS changed"
    )
    span_filter = key_spans.build_span_filter(
        key_spans.keys_to_spans(df.where("changed"), "key"), "key", max_spans=8
    )
    assert collect_sorted_rows(
        df.where(col("changed") & ~span_filter).select("key")
    ) == [(None,)]
    if "unhex" not in key:
        assert df.where(span_filter).count() == 1999


def test_writes_are_idempotent_per_batch_id(spark, table):
    table.upsert(create_local_df(spark, [("a", 1)], SCHEMA), batch_id=11)
    table.upsert(create_local_df(spark, [("a", 2)], SCHEMA), batch_id=11)
    table.replace(create_local_df(spark, [("a", 3)], SCHEMA), batch_id=11)
    table.upsert(create_local_df(spark, [("b", 4)], SCHEMA), batch_id=1)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 4)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).where(assert_true(col("id") < 99).isNull()))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.append(spark.range(1))
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,)]


def test_replace_preserves_existing_files_and_reader_snapshots(spark, table):
    unrelated_file = Path(table.path, "notes.txt")
    unrelated_file.write_text("kept")
    table.replace(create_local_df(spark, [("a", 1)], SCHEMA))
    original_df = table.read()
    original_folders = tables.current_folders(spark, table.path)
    table.replace(create_local_df(spark, [("b", 2)], SCHEMA))

    assert (collect_sorted_rows(original_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("b", 2)],
    )
    assert tables.superseded_folders(spark, table.path) == original_folders
    assert unrelated_file.read_text() == "kept"


def test_intermediate_results_use_shared_folder(spark):
    assert new_scratch_path(spark).startswith(get_shared_folder(spark))
    assert new_scratch_path(spark) != new_scratch_path(spark)
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()


def test_checkpoint_bounds_size_estimates_in_iterative_joins(spark, capsys):
    df = spark.range(3)
    for _ in range(6):
        df = checkpoint(df.join(df.toDF("id"), "id"))
    df.explain("cost")
    assert "E+" not in capsys.readouterr().out


def test_shared_folder_is_required_outside_local_mode():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_shared_folder(session)

    session.sparkContext.master = "local[2]"
    folder = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)
