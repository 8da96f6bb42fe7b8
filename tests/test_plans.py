"""Check the query plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from shortlist.jobs import JOBS
from shortlist.operators.ranking import top_rated
from shortlist.sources.keyed import KeyedTable
from shortlist.sources.tables import Tables
from shortlist.workspace import repartition_for_parallelism


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        *(
            "add_file_status",
            "outage_impact",
            "probe_false_hits",
            "redundant_ingests",
            "topic_gap_audit",
        ),
        *(
            "snapshot_diff",
            "top_rated_weighted",
            "top_rated_text_order",
            "nearest_better_rival",
            "suggest_stored_name",
        ),
    ],
)
def test_plan_has_no_python_udfs_nested_loop_joins_or_unpartitioned_windows(
    spark, odd_dir, plan_of, job
):
    plan = plan_of(JOBS[job](spark, odd_dir))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    assert not re.search(r"\) Window\n.*\nArguments: \[[^\n]*\], \[\], ", plan)


def test_request_is_parsed_once_and_ranked_before_single_shuffle(
    spark, odd_dir, plan_of
):
    session = spark.newSession()
    # Force enough input splits for the table to be treated as large.
    session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    plan = plan_of(JOBS["top_rated_per_request"](session, odd_dir))
    assert plan.count("from_json(") == 1
    [n_shuffled_cols] = re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)
    assert (
        not re.search(r"\) Exchange\nInput .*(msg_value|envelope)", plan)
        and int(n_shuffled_cols) < 8
    )


def test_top_five_limit_is_applied_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(
        top_rated(
            Tables(spark, odd_dir).stored_payloads(), ["dataset_name"], ["row_pos"]
        )
    )
    assert "row_number(), 5, Partial" in plan


def test_scans_prune_unused_columns(spark, odd_dir, plan_of):
    pruned_schema = "data:array<struct<place_link:string,website:string,rating:double>>"
    assert pruned_schema in plan_of(JOBS["chain_ratings"](spark, odd_dir))
    assert "msg_value" not in plan_of(JOBS["topic_gap_audit"](spark, odd_dir))


def test_small_lookup_pushes_key_filter_down_to_parquet(spark, tmp_path, plan_of):
    table = KeyedTable(spark, str(tmp_path), "id bigint", "id")
    table.upsert(spark.range(100))
    assert re.search(
        r"PushedFilters: .*In\(key_hash", plan_of(table.read(spark.range(3)))
    )


def test_repartition_after_aggregation_uses_all_shuffle_partitions(spark):
    names_df = spark.range(1_000).selectExpr("string(id % 100) AS name").distinct()
    partition_ids = {
        row[0]
        for row in repartition_for_parallelism(names_df, "name")
        .select(spark_partition_id())
        .collect()
    }
    assert len(partition_ids) == int(spark.conf.get("spark.sql.shuffle.partitions"))
