"""Test the physical plan properties that determine behaviour at scale."""

import re

import pytest
from pyspark.sql import functions as F

from onblocks.errors import JobError
from onblocks.operators.joins import broadcast_if_small
from onblocks.operators.keyed_rows import deduplicate_by_row_key
from onblocks.operators.sequences import assign_range_slices, with_position_lag_lead
from onblocks.plans.loads import amendments, full, key_ranges
from onblocks.plans.punctuality import queries as punctuality
from onblocks.plans.quality import line_audits
from onblocks.plans.reports import monthly_delay
from onblocks.sources.datasets import read_dataset
from onblocks.sources.keyed_table import restore_keyed_table
from onblocks.workspace import checkpoint
from tests.compare import collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def corrected_table(spark, sample_dir, tmp_path_factory):
    stored_df = read_dataset(spark, sample_dir, "stored_flights")
    table = restore_keyed_table(stored_df, str(tmp_path_factory.mktemp("keyed")))
    amendments.apply_corrections(
        read_dataset(spark, sample_dir, "correction_lines"), table
    )
    return table


def test_csv_report_parses_each_line_once_in_jvm(spark, sample_dir, plan_of):
    plan = plan_of(
        monthly_delay.build_csv_report(read_dataset(spark, sample_dir, "flight_lines"))
    )
    assert plan.count("from_csv(") == 1
    assert "ReadSchema: struct<raw_line:string>" in plan
    assert "Python" not in plan


def test_csv_report_preaggregates_counts_per_delay_before_summing(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        monthly_delay.build_csv_report(read_dataset(spark, sample_dir, "flight_lines"))
    )
    assert (
        plan.index("partial_count")
        < plan.index("hashpartitioning")
        < plan.index("partial_sum")
    )


def test_table_report_pushes_down_filters_to_corrected_table_snapshot(
    corrected_table, plan_of
):
    plan = plan_of(monthly_delay.build_table_report(corrected_table.read()))
    assert re.search(
        r"PushedFilters: .*EqualTo\(flight_year,2007\), EqualTo\(cancelled,0.00\)", plan
    )


def test_key_range_scan_prunes_partitions_and_pushes_down_filters(
    corrected_table, plan_of
):
    plan = plan_of(
        key_ranges.flights_in_key_range(corrected_table.read(), "Q0_2007", "Q0_2008")
    )
    assert re.search(
        r"PartitionFilters: .*key_range#\d+ >= 3.*key_range#\d+ <= 3", plan
    )
    assert plan.count("GreaterThanOrEqual(row_key,Q0_2007)") == plan.count(
        "PushedFilters"
    )


def test_deduplication_drops_overwritten_lines_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        deduplicate_by_row_key(read_dataset(spark, sample_dir, "flight_lines"))
    )
    assert plan.index("partial_max_by") < plan.index("hashpartitioning")
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize(
    ("audit", "shuffled_by"),
    [
        (line_audits.overwritten_lines, ["row_key", "row_key", "carrier"]),
        (line_audits.manifest, ["digest", "file", "file"]),
    ],
)
def test_audit_parses_once_and_shuffles_only_on_expected_keys(
    spark, sample_dir, plan_of, audit, shuffled_by
):
    plan = plan_of(audit(read_dataset(spark, sample_dir, "flight_lines")))
    assert plan.count("from_csv(") == 1
    assert re.findall(r"hashpartitioning\((\w+)", plan) == shuffled_by


def test_rejected_lines_are_parsed_by_one_task_per_input_partition(spark, tmp_path):
    lines = spark.range(410, numPartitions=41).selectExpr(
        "id AS line_id", "'a' AS file_name", "'cut' AS raw_line"
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "rejected lines")
    try:
        line_audits.write_rejected_lines(lines, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    (parse_stage,) = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup("rejected lines"))
    ).stageIds
    assert tracker.getStageInfo(parse_stage).numTasks == 41
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_job_fails_when_rejected_line_is_missing_from_output(
    spark, awkward_dir, tmp_path, monkeypatch
):
    publish = line_audits.publish
    monkeypatch.setattr(
        line_audits,
        "publish",
        lambda df, path, **options: publish(df.offset(1), path, **options),
    )
    with pytest.raises(JobError, match="rejected of"):
        line_audits.write_rejected_lines(
            read_dataset(spark, awkward_dir, "flight_lines"), str(tmp_path)
        )


def test_excluding_malformed_files_does_not_shuffle_lines(spark, sample_dir, plan_of):
    lines = read_dataset(spark, sample_dir, "flight_lines")
    assert "hashpartitioning" not in plan_of(full.exclude_malformed_files(lines))


def test_query_prunes_unused_columns(spark, sample_dir, plan_of):
    (columns,) = re.findall(
        "ReadSchema: struct<(.*)>",
        plan_of(punctuality.delay_histogram(spark, sample_dir)),
    )
    assert columns == "carrier:string,arr_delay:int,cancelled:string"


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, settings, plan_of):
    skewed_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS payload"
    )
    lookup = checkpoint(skewed_df.groupBy("key").count())
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(skew_join_conf):
        assert "BroadcastHashJoin" in plan_of(
            skewed_df.join(broadcast_if_small(lookup), "key")
        )
        joined_df = skewed_df.join(broadcast_if_small(lookup, max_bytes=100), "key")
        assert joined_df.toArrow().num_rows == 300_000
        assert "SortMergeJoin(skew=true)" in plan_of(joined_df)


def test_hot_key_position_lag_lead_match_window_functions_across_slices(
    spark, settings
):
    columns = (
        "if(id % 3 > 0, 5, id % 10) AS key",
        "id * id AS turn",
        "nullif(id % 4, 0) AS v",
    )
    skewed_df = spark.range(3000).selectExpr(*columns)
    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    ):
        sliced_df = assign_range_slices(skewed_df, "key", "turn")
    assert sliced_df.groupBy("slice_no").count().agg(F.max("count")).first()[0] < 400

    # Row numbers, lag and lead must carry across empty slices.
    filtered_df = sliced_df.where("slice_no % 5 != 0")
    over_clause = "OVER (PARTITION BY key ORDER BY turn)"
    expected = filtered_df.selectExpr(
        "*",
        f"row_number() {over_clause}",
        f"lag(v) {over_clause}",
        f"lead(v) {over_clause}",
    )
    assert collect_sorted_rows(
        with_position_lag_lead(filtered_df, "key", "turn", "v")
    ) == collect_sorted_rows(expected)
