"""Work stays bounded and results stay complete when data is skewed or large in one dimension."""

import random
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, lit, size

from shortlist.jobs import JOBS
from shortlist.models import relistings
from shortlist.models.classifier import INTERCEPT, fit_probability
from shortlist.models.listings import predict_types
from shortlist.operators import similarity
from shortlist.operators.answers import with_source_ingest
from shortlist.operators.joins import skew_join
from shortlist.operators.ordered import time_range_bucket
from shortlist.operators.patterns import find_candidate_matches, match_patterns
from shortlist.operators.probing import keys_for
from shortlist.sources.tables import Tables
from shortlist.sources.topics import FileTopic
from shortlist.streaming.job import read_probe_stream
from shortlist.streaming.probing import ProbeService, make_scan_lookup
from shortlist.workspace import materialize, new_scratch_folder, scratch_dir_scope
from tests import sample


def test_hot_key_burst_is_bucketed_evenly_and_replays_match_preceding_ingest(spark):
    requests_df = spark.range(6_000).selectExpr(
        "timestampadd(MILLISECOND, id * 10, TIMESTAMP_NTZ '2025-03-09 02:30:00') AS appended_at",
        *(
            "0L AS msg_partition",
            "id AS msg_offset",
            "id % 1000 = 500 AS is_valid",
            "'a' AS dataset_name",
        ),
        "IF(id % 1000 = 500 OR id % 7 = 0, NULL, 'store/a.parquet') AS path",
    )
    bucket_sizes = [
        row[1]
        for row in requests_df.groupBy(time_range_bucket(requests_df, "appended_at"))
        .count()
        .collect()
    ]
    assert len(bucket_sizes) >= 20 and max(bucket_sizes) <= 2 * min(bucket_sizes)
    source_offsets = dict(
        with_source_ingest(requests_df, requests_df)
        .select("msg_offset", "source.msg_offset")
        .collect()
    )
    matched_offsets = [k for k in range(500, 6_000) if k % 7 or k % 1_000 == 500]
    assert source_offsets == dict.fromkeys(range(6_000)) | {
        k: k - (k - 500) % 1_000 for k in matched_offsets
    }


def test_join_is_salted_only_if_a_key_is_skewed(spark):
    fact_df = spark.range(90).selectExpr("IF(id < 30, 0, id) AS key", "id")
    dim_df = spark.range(40).toDF("key")
    unsalted_df, salted_df = (
        skew_join(fact_df, dim_df, ["key"], "inner", spread_by=["id"], rows_per_salt=n)
        for n in (30, 4)
    )
    assert (
        sorted(unsalted_df.collect())
        == sorted(salted_df.collect())
        == sorted(fact_df.join(dim_df, "key").collect())
    )
    assert [
        "_salt" in df._jdf.queryExecution().analyzed().toString()
        for df in (unsalted_df, salted_df)
    ] == [False, True]


def test_predict_types_handles_high_cardinality_labels(spark):
    businesses_df = spark.range(1_200).selectExpr(
        "concat('link/', id, '/', IF(id < 400, 0, 9)) AS place_link",
        "concat('type', id % 400) AS type",
        "concat('The shop', id % 400) AS name",
        "CAST(NULL AS array<string>) AS subtypes",
    )
    assert predict_types(businesses_df).filter("type = predicted_type").count() == 1_200


def test_fit_probability_handles_empty_small_and_large_training_sets(spark):
    def fit_and_predict(n_positive: int) -> float:
        train_df = spark.range(n_positive).selectExpr("true AS label")
        return (
            spark.range(1)
            .select(fit_probability(train_df, {INTERCEPT: 0.0}))
            .first()[0]
        )

    assert (
        0.5
        == fit_and_predict(0)
        < fit_and_predict(1)
        < fit_and_predict(4)
        < fit_and_predict(5)
        < fit_and_predict(500)
        < 1
    )


def test_patterns_with_infix_literals_generate_few_candidates(spark):
    paths_df = spark.range(600).selectExpr(
        "concat('store/shop_w', id, 'x_town.parquet') AS path"
    )
    patterns_df = spark.range(100, 300).selectExpr(
        "concat('store/*w', id, 'x*.parquet') AS pattern"
    )
    assert match_patterns(patterns_df, paths_df).count() == 200
    assert find_candidate_matches(patterns_df, paths_df).count() <= 1_000


def test_name_suggestion_join_keys_are_not_broadcast(spark, tmp_path):
    payloads = [
        {"row_id": k, "dataset_name": f"cafes in town {k}", "written_at": sample.START}
        for k in (10, 25)
    ]
    probes = sample.make_messages(
        ["cafes in town 15", "cafes in twn 25", "ccafes in town 10", "bars in town 10"]
    )
    tables_dir = sample.write_tables(
        tmp_path, stored_payloads=payloads, probe_requests=probes
    )
    suggestions_df = JOBS["suggest_stored_name"](spark, tables_dir)
    assert {
        row.clean_name: (row.n_candidates, row.suggestion)
        for row in suggestions_df.collect()
    } == {
        "cafes in town 15": (2, "cafes in town 10"),
        "cafes in twn 25": (1, "cafes in town 25"),
        "ccafes in town 10": (1, "cafes in town 10"),
    }
    assert (
        "Broadcast"
        not in suggestions_df._jdf.queryExecution().executedPlan().toString()
    )


def test_large_sets_are_chunked_without_splitting_small_sets(spark, monkeypatch):
    chunk_dfs = []
    original_set_pieces = similarity.set_pieces
    monkeypatch.setattr(
        similarity,
        "set_pieces",
        lambda *args: chunk_dfs.append(original_set_pieces(*args)) or chunk_dfs[-1],
    )
    large_df = spark.range(40_000).selectExpr(
        "concat('giant', id % 2) AS name", "id div 2 + id % 2 * 9 AS item"
    )
    small_df = spark.range(40).selectExpr(
        "concat('small', id % 2) AS name", "-1 - id div 2 - id % 2 AS item"
    )
    pairs = similarity.find_similar_sets(
        large_df.union(small_df), Fraction(1, 2)
    ).collect()
    assert sorted(row.n_shared for row in pairs) == [19, 19_991]
    assert dict(chunk_dfs[0].groupBy("name").count().collect()) == {
        "giant0": 32,
        "giant1": 32,
        "small0": 1,
        "small1": 1,
    }


def test_finds_all_similar_sets_in_small_and_oversized_groups(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_GROUP_SIZE", 100)
    rng = random.Random(0)
    sets = [
        (min(name // 12, 3), name, rng.choices(range(9), k=rng.randint(0, 6)))
        for name in range(90)
    ]
    sets_df = spark.createDataFrame(
        sets, "group int, name int, items array<int>"
    ).withColumn("size", size("items"))
    pairs_df = similarity.find_similar_sets_by_group(
        sets_df, col("items"), Fraction(2, 5)
    )
    assert sorted(map(tuple, pairs_df.collect())) == [
        (a, b)
        for (group_a, a, items_a), (group_b, b, items_b) in combinations(sets, 2)
        if group_a == group_b
        and items_a
        and 5 * len({*items_a} & {*items_b}) >= 2 * len({*items_a, *items_b})
    ]


def test_multi_pass_linking_cleans_up_intermediate_files(spark, monkeypatch):
    """Uses synthetic shops with the same owner, each listed twice."""
    monkeypatch.setattr(relistings, "MIN_PAIRS_PER_PASS", 100, raising=False)
    businesses_df = spark.range(20).selectExpr(
        *(
            "concat('link', id) AS place_link",
            "concat(md5(string(id div 2)), repeat('s', int(id % 2))) AS name",
        ),
        *(
            "concat(id div 2, ' Mill Road') AS full_address",
            "1 + id div 2 / 10d AS latitude",
            "2d AS longitude",
        ),
        *("'5550100' AS phone_number", "'' AS website", "'Shop' AS type"),
    )
    reviews_df = spark.range(0).selectExpr(
        "'' AS link_a", "'' AS link_b", "true AS same_business"
    )
    scratch_dir = Path(new_scratch_folder(spark, "unused").removeprefix("file:")).parent
    initial_paths = set(scratch_dir.iterdir())
    initial_conf = spark.conf.getAll
    groups_df = relistings.link_relistings(businesses_df, reviews_df).select(
        "place_link", "group_link"
    )
    assert dict(groups_df.collect()) == {
        f"link{k}": f"link{k - k % 2}" for k in range(20)
    }
    assert (
        len(set(scratch_dir.iterdir()) - initial_paths) <= 3
        and spark.conf.getAll == initial_conf
    )


def test_candidate_pair_count_is_linear_for_chain_in_dense_area(spark):
    """Uses synthetic branches with the same name and phone number, spaced 100 metres apart."""
    listings_df = spark.range(900).selectExpr(
        "string(id) AS place_link",
        *(
            "id % 30 * 100d AS x",
            "id div 30 * 100d AS y",
            "300d AS z",
            "left(md5(string(id)), 12) AS name",
        ),
        *(
            "concat(id, ' road') AS address",
            "'5550100' AS phone",
            "'chain.example' AS site",
        ),
    )
    assert 899 <= relistings.find_candidate_pairs(listings_df).count() <= 3 * 900


def test_shared_key_pairs_scale_linearly_and_cover_all_relistings_in_large_chain(spark):
    """Synthetic branches share a name, phone and site. Every tenth is relisted with a shifted or missing location."""
    pairs_per_branch = []
    for n in (2_500, 10_000):
        branches_df = spark.range(n).selectExpr(
            *(
                "string(id) AS place_link",
                "id % 100 * 900d AS x",
                "id div 100 * 900d AS y",
                "300d AS z",
            ),
            "concat(id % 97, ' road', id div 97 % 9, ' town', id div 873) AS address",
            *("'chain' AS name", "'5550100' AS phone", "'chain.example' AS site"),
        )
        relisted_df = branches_df.filter("int(place_link) % 10 = 0").withColumns(
            {
                "place_link": expr("concat(place_link, 'b')"),
                "x": expr("IF(int(place_link) % 20 = 0, x + 800, NULL)"),
                "address": expr(
                    "IF(int(place_link) % 20 = 0, NULL, replace(address, 'road', 'rd'))"
                ),
            }
        )
        pairs_df = materialize(
            relistings.find_shared_key_pairs(branches_df.union(relisted_df)), "pairs"
        )
        assert pairs_df.filter("link_b = concat(link_a, 'b')").count() == n // 10
        pairs_per_branch.append(pairs_df.count() / n)
    assert (
        max(pairs_per_branch) < 150 and pairs_per_branch[1] < 1.5 * pairs_per_branch[0]
    )


def test_directory_deduplicates_place_links_keeping_latest_row(spark, tmp_path):
    rows = [
        {"listing_id": listing_id, "place_link": "a", "name": str(listing_id)}
        for listing_id in (2, 9, 4)
    ]
    tables = Tables(spark, sample.write_tables(tmp_path, directory_listings=rows))
    assert [row.name for row in tables.directory().collect()] == ["9"]


def test_relisting_is_linked_when_many_listings_share_its_phone(spark):
    """Synthetic shops share an owner and lack coordinates. All others sort between one shop and its two relistings."""
    shops_df = spark.range(450).selectExpr(
        "string(id)", "concat('m', md5(string(id)))", "concat(id, ' High Street')"
    )
    relisted_df = spark.sql(
        """VALUES ('first', 'Alder Bakery', '700 Mill Road'), ('second', 'The Alder Bakery', '700 Mill Rd'),
                  ('third', 'Your Alder Bakery', '700 Mill Road West')"""
    )
    businesses_df = shops_df.union(relisted_df).toDF(
        "place_link", "name", "full_address"
    )
    businesses_df = businesses_df.withColumns(
        {name: lit(None).cast("double") for name in ("latitude", "longitude")}
    )
    businesses_df = businesses_df.withColumns(
        {"phone_number": lit("5550100"), "website": lit(""), "type": lit("Shop")}
    )
    reviews_df = spark.range(0).selectExpr(
        "'' AS link_a", "'' AS link_b", "true AS same_business"
    )
    groups = dict(
        relistings.link_relistings(businesses_df, reviews_df)
        .select("place_link", "group_link")
        .collect()
    )
    assert groups == {str(k): str(k) for k in range(450)} | dict.fromkeys(
        ("first", "second", "third"), "first"
    )


def test_relisting_precision_and_recall_on_held_out_labels(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    groups = dict(
        JOBS["match_relisted_businesses"](spark, tables_dir)
        .select("place_link", "group_link")
        .collect()
    )
    reviews = (
        Tables(spark, tables_dir)
        .reviews()
        .filter("held_out AND same_business IS NOT NULL")
        .collect()
    )
    preds_and_labels = [
        (groups[a] == groups[b], label)
        for a, b, label, _ in reviews
        if a in groups and b in groups
    ]
    true_positives = preds_and_labels.count((True, True))
    precision, recall = (
        true_positives / sum(pair[i] for pair in preds_and_labels) for i in (0, 1)
    )
    print(
        f"{len(preds_and_labels)} pairs: precision {precision:.3f}, recall {recall:.3f}"
    )
    assert precision >= 0.95 and recall >= 0.85


def test_small_probe_batch_pushes_down_prefix_filters(spark, odd_dir):
    keys_df = keys_for(
        Tables(spark, odd_dir).objects(),
        spark.range(1).selectExpr("'ab' AS clean_name"),
    )
    assert (
        "StringStartsWith(object_key,files/ab.parquet)"
        in keys_df._jdf.queryExecution().executedPlan().toString()
    )


def test_probe_service_replies_error_when_listing_read_fails(spark, tmp_path):
    listing_path = tmp_path / "listing.parquet"
    reply_topic = FileTopic(f"{tmp_path}/replies")
    lookup = make_scan_lookup(
        lambda: spark.read.schema("object_key string").parquet(str(listing_path))
    )
    service = ProbeService(
        spark, lookup=lookup, replies=reply_topic, checkpoint=f"{tmp_path}/checkpoint"
    )
    listing_path.write_text("This file is made up for the test and isn't Parquet.")
    for offset in (0, 1):
        tables_dir = sample.write_tables(
            tmp_path / "tables", probe_requests=sample.make_messages(["a"], offset)
        )
        service.catch_up(read_probe_stream(Tables(spark, tables_dir)))
        pq.write_table(pa.table({"object_key": ["files/a.parquet/"]}), listing_path)
    replies = (
        reply_topic.published(spark, "probe_key string").orderBy("msg_offset").collect()
    )
    assert [bytes(row.value) for row in replies] == [b"error", b"exists"]


def test_scratch_dir_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scratch_dir_scope(spark):
        inner_files = materialize(outer_df, "inner").inputFiles()
    assert (
        not any(Path(file.removeprefix("file://")).exists() for file in inner_files)
        and outer_df.count() == 3
    )
