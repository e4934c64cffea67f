"""Test the physical plan properties that let the jobs scale to a large wiki."""

import re
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from wikiops.catalog import JOBS
from wikiops.operators.graph.pagerank import pagerank
from wikiops.operators.links import article_links
from wikiops.operators.lookups import flag_listed, keep_listed
from wikiops.operators.ordering import number_rows
from wikiops.operators.pruning import near_ids, prefilter_by_ids, within_range
from wikiops.plans.maintenance import MAINTENANCE_JOBS
from wikiops.plans.reports.ranked import REPORTS
from wikiops.sources.snapshot import Snapshot


@pytest.fixture
def plan(capsys, settings):
    """Return a function that captures a DataFrame's physical plan.

    Automatic broadcast joins are disabled to simulate large tables.
    """
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def find_text_scans(plan_text):
    scans = re.findall(r"(?s)FileScan .*?ReadSchema: \S*", plan_text)
    return [scan for scan in scans if "rev_text:string" in scan]


def count_scanned_texts(df):
    """Execute `df` and count the rows output by its `rev_text` scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    text_scans = (scan for scan in scans if "rev_text" in scan.schema().fieldNames())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in text_scans)


def test_maintenance_jobs_avoid_python_udfs_non_equi_joins_and_windows(
    spark, sample, plan
):
    results = [routine.job(spark, sample, dry_run=True) for routine in MAINTENANCE_JOBS]
    results += [report.count(Snapshot(spark, sample)) for report in REPORTS]
    for df in results:
        assert not re.search("Python|Cartesian|NestedLoop|Window", plan(df))


def test_patrol_reads_single_text_with_predicate_pushdown(spark, sample, plan):
    [scan] = find_text_scans(
        plan(JOBS["patrol_redirects"](spark, sample, dry_run=True))
    )
    assert "EqualTo(rev_id,ScalarSubquery" in scan


@pytest.mark.parametrize(
    "name", ["preview_edits", "noticeboard_case_history", "reminder_subscribers"]
)
def test_texts_are_scanned_once_and_bloom_filtered_before_shuffle(
    spark, sample, plan, name
):
    plan_text = plan(JOBS[name](spark, sample))
    [scan] = find_text_scans(plan_text)
    scan_stage = plan_text.partition(scan)[0].rpartition("Exchange hashpartitioning")[2]
    assert re.search("BroadcastHashJoin .*_address.* LeftSemi.*_word", scan_stage)


def test_rewrite_expression_is_not_duplicated_in_filter(spark, sample, plan):
    assert plan(JOBS["preview_edits"](spark, sample)).count("DR case status") == 1


@pytest.mark.parametrize("prune", [within_range, near_ids])
def test_batch_id_ranges_are_pushed_down_to_parquet(spark, sample, plan, prune):
    pruned_df = prune(
        Snapshot(spark, sample).revision, "rev_id", spark.range(0, 200_000, 100_000)
    )
    filters = plan(pruned_df).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(rev_id,0)" in filters
        and "LessThanOrEqual(rev_id,100000)" in filters
    )


@pytest.mark.parametrize(
    ("wanted", "expected"),
    [
        ([7, 50_500, *range(99_000, 100_000, 10)], 3000),
        (range(0, 100_000, 1000), 100_000),
    ],
    ids=["mostly recent", "scattered"],
)
def test_prefilter_prunes_row_groups_and_has_few_false_positives(
    spark, tmp_path, settings, wanted, expected
):
    settings({"spark.sql.adaptive.enabled": "false"})
    history = pa.table({"rev_id": range(100_000), "rev_text": ["text"] * 100_000})
    pq.write_table(history, tmp_path / "history.parquet", row_group_size=1000)
    ids_df = spark.createDataFrame(pa.table({"rev_id": wanted}))

    pruned_df = prefilter_by_ids(
        spark.read.parquet(f"{tmp_path}/history.parquet"), "rev_id", ids_df
    )

    assert count_scanned_texts(pruned_df) == expected
    assert len(wanted) <= pruned_df.count() <= len(wanted) + 5


@pytest.mark.parametrize("look_up", [keep_listed, partial(flag_listed, name="listed")])
def test_hot_key_triggers_skew_join_against_aggregated_lookup(
    spark, plan, settings, look_up
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 7, id) AS key"
    )
    result_df = look_up(skewed_df, "key", spark.range(1000).selectExpr("id DIV 2"))

    result_df.collect()

    assert "SortMergeJoin(skew=true)" in plan(result_df)


@pytest.mark.parametrize(
    "routine", MAINTENANCE_JOBS[6:], ids=lambda routine: routine.name
)
def test_maintenance_job_pushes_down_revision_id_range(spark, sample, plan, routine):
    [scan] = find_text_scans(plan(routine.job(spark, sample, dry_run=True)))
    assert re.search(
        r"(?s)PushedFilters.*GreaterThanOrEqual\(rev_id,\d+\).*LessThanOrEqual", scan
    )


@pytest.mark.parametrize(
    "name", ["run_maintenance_jobs", "refresh_categories_after_edits"]
)
def test_steps_reading_texts_share_one_revision_scan(
    spark, sample, plan, saved_tables, name
):
    JOBS[name](spark, sample)
    scans = [scan for df, _ in saved_tables for scan in find_text_scans(plan(df))]
    assert len(scans) > 2 and sum("revision.parquet" in scan for scan in scans) == 1


def test_rewrites_on_loaded_snapshot_skip_revision_history(
    spark, awkward, output, plan
):
    JOBS["load_wiki_snapshot"](spark, awkward, output)
    [scan] = find_text_scans(
        plan(JOBS["release_closed_cases"](spark, output, dry_run=True))
    )
    assert "current_texts" in scan and re.search(
        r"PartitionFilters: \[namespace\S* IN \(4,", scan
    )


def test_hub_triggers_skew_join_when_not_forced_by_session(
    spark, plan, settings, saved_tables
):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        }
    )
    ids_df = spark.range(60_000, numPartitions=8)
    page_df = ids_df.selectExpr(
        "id AS page_id",
        "0 AS page_namespace",
        "string(id) AS page_title",
        "0 AS page_is_redirect",
    )
    targets_df = ids_df.selectExpr(
        "id AS lt_id", "0 AS lt_namespace", "string(id) AS lt_title"
    )
    links_df = ids_df.selectExpr(
        "if(id % 4 > 0, 7, id + 1) AS pl_from", "id AS pl_target_id"
    )

    pagerank(
        ids_df,
        article_links(page_df, targets_df, links_df).repartition(8),
        iterations=0,
        damping=0.85,
    )

    (edges_df, _), (packed_links_df, _) = saved_tables
    for df in (edges_df, packed_links_df):
        df.toArrow()
        assert re.search(r"SortMergeJoin\(skew=true\) \[(src|pl_from)#", plan(df))


def test_number_rows_looks_up_partition_offsets_by_index(spark, plan, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    plan_text = plan(number_rows(spark.range(1000).selectExpr("-id AS key"), ["key"]))
    assert re.search(r"\+ \[[-0-9,]+\]\[_range", plan_text)
