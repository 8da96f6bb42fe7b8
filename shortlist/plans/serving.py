"""Batch plans that process request backlogs and precompute serving tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    contains,
    count,
    count_if,
    desc,
    length,
    lit,
    size,
    struct,
)

from shortlist.functions import replies
from shortlist.functions.names import dataset_path
from shortlist.functions.records import DEFAULT_TOP_K, FIELDS, parse_number
from shortlist.operators import answers, requests
from shortlist.operators.joins import build_key_filter, skew_join
from shortlist.operators.messages import MESSAGE_ID, deduplicate_messages
from shortlist.operators.patterns import match_patterns
from shortlist.operators.probing import with_file_status
from shortlist.operators.ranking import (
    rating_order,
    explode_best,
    explode_records,
    top_k,
    top_rated,
    top_rated_as_text,
    with_best,
)
from shortlist.sources.folders import ParquetFolders
from shortlist.sources.store import DatasetStore
from shortlist.sources.tables import Tables
from shortlist.sources.topics import FileTopic
from shortlist.workspace import (
    cached,
    materialize,
    prefetched,
    new_scratch_folder,
    write_table,
)


def route_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each request as ingest, replay or reject, and report its dataset name and payload shape.

    Metadata is reported for both valid and invalid envelopes. Malformed JSON is treated as a replay path.
    """
    routed_df = deduplicate_messages(Tables(spark, tables_dir).routed_requests())
    return routed_df.select(
        *MESSAGE_ID,
        "route",
        "path",
        "dataset_name",
        "payload_shape",
        "n_rows",
        "n_records",
    )


def flatten_ingest_records(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the nested payloads of all valid ingests as a flat, typed table of business records.

    ``row_pos`` and ``record_pos`` preserve each record's original position. Unparseable numbers become null.
    """
    records_df = requests.explode_ingest_records(Tables(spark, tables_dir).ingests())
    flattened_df = records_df.select(
        *MESSAGE_ID, "row_pos", "record_pos", "dataset_name", *FIELDS
    )
    return materialize(flattened_df, "ingest-records", folder)


def top_rated_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five top-rated businesses for each ingested search response.

    Replies are flattened to rows numbered by ``rank_no``. Unrated and duplicate records are ranked too.
    """
    ingests_df = Tables(spark, tables_dir).routed_requests().filter("is_valid")
    ranked_df = explode_best(
        deduplicate_messages(requests.with_answer(ingests_df)),
        *MESSAGE_ID,
        "dataset_name",
    )
    return ranked_df.select(*MESSAGE_ID, "rank_no", "dataset_name", *FIELDS)


def _answer_detail_columns() -> list[Column]:
    top_records = col("best")
    return [
        size(top_records).alias("n_results"),
        top_records["name"].alias("names"),
        top_records["rating"].alias("ratings"),
    ]


def _publish_replies(
    answers_df: DataFrame, reply: Column, subject_col: str, folder: str
) -> DataFrame:
    """Publish replies, then read them back with ``subject_col`` and the result detail columns."""
    topic = FileTopic(f"{folder}/replies")
    topic.publish(
        answers.to_reply_messages(
            answers_df, reply, subject_col, *_answer_detail_columns()
        ),
        "backlog",
    )
    details_schema = f"{subject_col} string, n_results int, names array<string>, ratings array<double>"
    published_df = topic.published(answers_df.sparkSession, details_schema)
    return published_df.withColumn("reply", col("value").cast("string")).drop(
        "key", "value"
    )


def ingest_and_reply(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest a backlog of envelopes: store each payload by dataset name and reply with its top five records.

    Writes ``store``, ``replies`` and a ``quarantine`` table of invalid envelopes under ``folder``.
    """
    folder = folder or new_scratch_folder(spark, "ingest")
    routed_df = (
        Tables(spark, tables_dir)
        .routed_requests()
        .filter(col("route") == requests.INGEST)
    )
    validated_df = routed_df.select(
        *answers.REQUEST_COLUMNS,
        "envelope",
        answers.rejection_reason(lit(True)).alias("reason"),
    )
    # Deduplicate after reducing each message to its answer, so only the latest payload per dataset is shuffled in full.
    with cached(validated_df) as envelopes_df:
        write_table(
            deduplicate_messages(answers.to_rejects(envelopes_df)),
            f"{folder}/quarantine",
        )
        ingests_df = envelopes_df.filter("is_valid")
        store = DatasetStore(spark, f"{folder}/store")
        answers_df = deduplicate_messages(
            requests.with_answer(ingests_df).select(*MESSAGE_ID, "dataset_name", "best")
        )
        with prefetched(answers_df):
            store.put(requests.get_latest_payloads(ingests_df))
            reply = replies.ingest_response(
                col("dataset_name"), replies.records_to_json(col("best"))
            )
            return _publish_replies(answers_df, reply, "dataset_name", folder)


def replay_and_reply(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Reply to a backlog of replay requests with the five top-rated businesses from the store or archive.

    Requested paths are only used as join keys against the two tables and are never opened. Writes ``replies``
    and a ``quarantine`` table of requests with no readable data under ``folder``.
    """
    tables = Tables(spark, tables_dir)
    folder = folder or new_scratch_folder(spark, "replay")
    replays_df = deduplicate_messages(
        tables.routed_requests().filter(col("route") == requests.REPLAY)
    )
    replays_df = materialize(replays_df.select(*answers.REQUEST_COLUMNS), "replays")
    # Rank only the requested targets, once each.
    filter_requested = build_key_filter(replays_df.select("path"))
    stored_df = tables.stored_payloads().withColumn(
        "path", dataset_path(col("dataset_name"))
    )
    targets_df = answers.deduplicate_targets(
        answers.dataset_targets(filter_requested(stored_df, "xxhash64(path)")),
        answers.snapshot_targets(
            filter_requested(tables.snapshots(), "xxhash64(file_path)")
        ),
    ).select(
        "path", "has_data", "best", replies.records_to_json(col("best")).alias("rows")
    )
    joined_df = skew_join(
        replays_df, targets_df, ["path"], "left", spread_by=MESSAGE_ID
    )
    with cached(
        joined_df.withColumn("reason", answers.rejection_reason(col("has_data")))
    ) as validated_df:
        write_table(answers.to_rejects(validated_df), f"{folder}/quarantine")
        return _publish_replies(
            validated_df.filter("has_data"),
            replies.replay_response(col("path"), col("rows")),
            "path",
            folder,
        )


def replay_folders(
    paths_df: DataFrame,
    roots: Sequence[str],
    rejects_path: str,
    row_order: Sequence[str] = (),
) -> DataFrame:
    """Return the top-rated records (``best``) for each distinct Parquet ``path`` under ``roots``, in any record layout.

    Paths that are ``not_found`` or ``unreadable`` are written to ``rejects_path`` and don't affect other paths.
    """
    targets_df = ParquetFolders(paths_df.sparkSession, roots, row_order).targets(
        paths_df
    )
    joined_df = materialize(
        paths_df.select("path").distinct().join(targets_df, "path", "left"),
        "replayed-folders",
    )
    reason = answers.replay_failure_reason(col("has_data")).alias("reason")
    write_table(joined_df.select("path", reason).dropna(subset="reason"), rejects_path)
    return joined_df.filter("has_data").select("path", "n_records", "best")


def request_quarantine(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine every request that can't be served, with its original bytes and rejection reason.

    The reasons are ``empty``, ``no_name`` and ``no_data``, plus ``not_found`` and ``unreadable`` for replays.
    Each replay is validated against the state of the store after the ingests that precede it.
    """
    tables = Tables(spark, tables_dir)
    traced_df = answers.trace_requests(
        deduplicate_messages(tables.routed_requests()), tables.requests()
    )
    # A request with a source is either a valid ingest or is served by one.
    unresolved_df = materialize(
        traced_df.filter(col("source").isNull()).drop("source"), "doubtful"
    )
    has_data = col("data").isNotNull()
    stored_by_path = tables.stored_payloads().groupBy(
        dataset_path(col("dataset_name")).alias("path")
    )
    targets_df = answers.deduplicate_targets(
        stored_by_path.agg(bool_or(has_data).alias("has_data")),
        tables.snapshots(["rating"]).select(
            col("file_path").alias("path"), has_data.alias("has_data")
        ),
    )
    joined_df = skew_join(
        unresolved_df, targets_df, ["path"], "left", spread_by=MESSAGE_ID
    )
    rejects_df = answers.to_rejects(
        joined_df.withColumn("reason", answers.rejection_reason(col("has_data")))
    )
    quarantine_df = materialize(rejects_df, "quarantine", folder)
    return quarantine_df.select(
        *MESSAGE_ID, "reason", length("msg_value").cast("long").alias("n_bytes")
    )


def _rank_target_records(tables: Tables, fields: tuple[str, ...]) -> DataFrame:
    """Return each dataset's and snapshot's top-rated records as rows with ``source``, ``path`` and ``rank_no``."""
    datasets_df = top_rated(
        tables.stored_payloads(), ["dataset_name"], ["row_pos"], fields
    ).select(
        lit("store").alias("source"),
        dataset_path(col("dataset_name")).alias("path"),
        "rank_no",
        *fields,
    )
    snapshots_df = explode_best(
        with_best(tables.snapshots(fields), fields),
        lit("archive").alias("source"),
        col("file_path").alias("path"),
    )
    return datasets_df.unionByName(snapshots_df.drop("record_pos"))


def top_rated_per_dataset(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Materialize the five top-rated businesses per dataset and snapshot, so replays can be served by lookup.

    Rows are keyed by ``source`` (``store`` or ``archive``), ``path`` and ``rank_no``.
    """
    ranked_df = _rank_target_records(Tables(spark, tables_dir), FIELDS)
    return materialize(
        ranked_df.sortWithinPartitions("source", "path", "rank_no"), "answers", folder
    )


def top_rated_text_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each dataset's top five records in lexicographic rating order, along with their numeric ranks.

    As strings, ``n/a`` > ``9.5`` > ``10``. A record's numeric rank is one plus the number of records ahead
    of it, which is computed by counting to avoid sorting the whole dataset.
    """
    stored_df = (
        Tables(spark, tables_dir)
        .stored_payloads()
        .select("dataset_name", "row_pos", "data")
    )

    def build_sort_key(rating: Column) -> Column:
        return struct(
            coalesce(-rating, lit(float("inf"))).alias("cost"), "row_pos", "record_pos"
        )

    output_cols = (
        "dataset_name",
        "rank_no",
        "place_link",
        "name",
        col("rating").alias("rating_text"),
    )
    top_by_text_df = top_rated_as_text(stored_df, ["dataset_name"], ["row_pos"]).select(
        *output_cols, build_sort_key(parse_number(col("rating"))).alias("own")
    )
    records_df = explode_records(stored_df, ["rating"]).select(
        "dataset_name", build_sort_key(col("rating")).alias("other")
    )
    joined_df = skew_join(
        records_df, top_by_text_df, ["dataset_name"], "inner", spread_by=["other"]
    )
    return joined_df.groupBy(*top_by_text_df.columns[:-1]).agg(
        count_if(col("other") <= col("own")).alias("numeric_rank")
    )


def replay_path_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five records across all matching files for each replay path containing a ``*`` wildcard.

    ``*`` never matches ``/``. The ``path`` column identifies the source of each record.
    """
    tables = Tables(spark, tables_dir)
    wildcard_requests_df = tables.requests().filter(contains("msg_value", lit(b"*")))
    replays_df = deduplicate_messages(
        requests.route_messages(wildcard_requests_df).filter(
            col("route") == requests.REPLAY
        )
    )
    patterns_df = materialize(
        replays_df.groupBy(col("path").alias("pattern")).agg(
            count("*").alias("n_requests")
        ),
        "patterns",
    )
    paths_df = (
        tables.stored_payloads()
        .select(dataset_path(col("dataset_name")).alias("path"))
        .union(tables.snapshots().select("file_path"))
        .distinct()
    )
    matches_df = materialize(match_patterns(patterns_df, paths_df), "matches")
    totals_df = patterns_df.join(
        matches_df.groupBy("pattern").agg(count("*").alias("n_paths")), "pattern"
    )

    # A pattern's top five are a subset of the per-path top five, so only those need ranking.
    candidates_df = _rank_target_records(
        tables, ("place_link", "name", "rating")
    ).withColumnRenamed("rank_no", "place")
    joined_df = skew_join(
        matches_df, candidates_df, ["path"], "inner", spread_by=["pattern"]
    )
    top_rated_df = top_k(
        joined_df,
        ["pattern"],
        rating_order("path", desc("source"), "place"),
        DEFAULT_TOP_K,
    )
    return top_rated_df.join(totals_df, "pattern").select(
        "pattern",
        "rank_no",
        "n_requests",
        "n_paths",
        "path",
        "place_link",
        "name",
        "rating",
    )


def add_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag archived searches that already exist in the store, using the same name matching as a probe."""
    tables = Tables(spark, tables_dir)
    searches_df = tables.snapshots().select("snapshot_id", "dataset_name", "fetched_at")
    return with_file_status(
        searches_df, "dataset_name", tables.objects(), ["snapshot_id"]
    )
