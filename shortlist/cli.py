"""Command-line interface: ``python -m shortlist COMMAND``."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shortlist.functions.names import KEY_PREFIX, STORE_ROOT
from shortlist.jobs import JOBS
from shortlist.operators.messages import PROBES, REQUESTS
from shortlist.session import build_session
from shortlist.sources.backup import export_envelopes, restore_envelopes
from shortlist.sources.folders import ParquetFolders, import_folders
from shortlist.sources.listing import IndexedListing, list_objects
from shortlist.sources.store import ArchiveIndex, DatasetStore, payloads_of_table
from shortlist.sources.tables import OUTAGE_DDL, Tables
from shortlist.sources.topics import FileTopic, Topic, open_topic
from shortlist.streaming.businesses import BusinessMaster, Leaderboard, RatingDropAlerts
from shortlist.streaming.clients import (
    FollowUpMatcher,
    HotNameTracker,
    RetryDeduplicator,
)
from shortlist.streaming.job import MicroBatchJob
from shortlist.streaming.key_index import KeyIndex
from shortlist.streaming.probing import Lookup, ProbeService, make_scan_lookup
from shortlist.streaming.ranking import RankingService
from shortlist.streaming.redrive import ProbeRedrive
from shortlist.streaming.traffic import ClientSessions, TrafficWindows
from shortlist.workspace import scratch_dir_scope

# Streaming jobs that maintain a table from live topics, and the topics each one subscribes to.
CONSUMERS = {
    "business-master": (BusinessMaster, ["requests"]),
    "leaderboard": (Leaderboard, ["requests"]),
    "rating-drops": (RatingDropAlerts, ["requests"]),
    "key-index": (KeyIndex, ["requests"]),
    "resends": (RetryDeduplicator, ["requests"]),
    "hot-names": (HotNameTracker, ["probes"]),
    "follow-ups": (FollowUpMatcher, ["requests", "probes"]),
    "sessions": (ClientSessions, ["requests", "probes"]),
    "traffic": (TrafficWindows, ["requests", "probes"]),
}
TOPIC_NAMES = {"requests": REQUESTS, "probes": PROBES}
MANIFEST_HELP = "a Parquet table of object_key values that adds empty and hidden objects to a listing"
TOPIC_HELP = "kafka://SERVERS/TOPIC, or a folder of Parquet files"


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result = JOBS[args.job](
        spark, args.tables, **({"folder": args.folder} if args.folder else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _read_manifest(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(args.manifest) if args.manifest else None


def _load_store(spark: SparkSession, args: argparse.Namespace) -> None:
    store = DatasetStore(spark, args.store)
    if args.folders:
        report = import_folders(
            spark, args.folders, store, manifest=_read_manifest(spark, args)
        )
        report.filter("outcome <> 'imported'").show(100, truncate=False)
    elif args.export:
        restore_envelopes(spark, args.export, store)
    else:
        store.put(payloads_of_table(Tables(spark, args.tables).stored_payloads()))
    store.tidy()


def _export_store(spark: SparkSession, args: argparse.Namespace) -> None:
    export_envelopes(DatasetStore(spark, args.store), args.output)


def _compact_store(spark: SparkSession, args: argparse.Namespace) -> None:
    store = DatasetStore(spark, args.store)
    if args.keep_days is None:
        store.compact()
    else:
        store.vacuum(datetime.now(UTC) - timedelta(days=args.keep_days))
    print("\n".join(store.release()))


def _index_keys(spark: SparkSession, args: argparse.Namespace) -> None:
    KeyIndex(spark, args.index).load(
        list_objects(spark, args.bucket, KEY_PREFIX, _read_manifest(spark, args))
    )


def _index_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    ArchiveIndex(spark, args.index).add(Tables(spark, args.tables).snapshots())


def _read_stream(
    spark: SparkSession, args: argparse.Namespace, location: str
) -> DataFrame:
    return open_topic(location).stream(spark, args.start, args.batch_size)


def _run_streaming_job(
    spark: SparkSession,
    args: argparse.Namespace,
    job: MicroBatchJob,
    messages: DataFrame,
) -> None:
    if args.drain:
        job.catch_up(messages)
        for path in job.leftovers():
            print(path)
    else:
        job.serve(messages)


def _serve_rankings(spark: SparkSession, args: argparse.Namespace) -> None:
    archives = [ArchiveIndex(spark, args.archive_index)] if args.archive_index else []
    if args.replay_root:
        archives.append(ParquetFolders(spark, args.replay_root))
    service = RankingService(
        spark,
        store=DatasetStore(spark, args.store, args.path_root),
        archives=archives,
        replies=open_topic(args.replies),
        quarantine=args.quarantine,
        checkpoint=args.checkpoint,
    )
    _run_streaming_job(spark, args, service, _read_stream(spark, args, args.source))


def _build_lookup(spark: SparkSession, args: argparse.Namespace) -> Lookup:
    if args.bucket:
        return make_scan_lookup(
            lambda: list_objects(
                spark, args.bucket, KEY_PREFIX, _read_manifest(spark, args)
            )
        )
    if args.inventory:
        return IndexedListing(
            spark, args.inventory, f"{args.checkpoint}/index"
        ).keys_for
    return (
        DatasetStore(spark, args.store)
        if args.store
        else KeyIndex(spark, args.key_index)
    ).keys_for


def _serve_probes(spark: SparkSession, args: argparse.Namespace) -> None:
    def read_outages() -> DataFrame:
        return spark.read.schema(OUTAGE_DDL).parquet(args.outages)

    service = args.service(
        spark,
        lookup=_build_lookup(spark, args),
        outages=read_outages if args.outages else None,
        replies=open_topic(args.replies),
        checkpoint=args.checkpoint,
    )
    _run_streaming_job(spark, args, service, _read_stream(spark, args, args.source))


def _open_consumer_topic(location: str, args: argparse.Namespace) -> Topic:
    topic = open_topic(location)
    if isinstance(topic, FileTopic):
        topic = replace(topic, is_live=args.live)
    return (
        topic
        if args.max_lag is None
        else replace(topic, max_lag=timedelta(seconds=args.max_lag))
    )


def _run_consumer(spark: SparkSession, args: argparse.Namespace) -> None:
    job_cls, topic_options = CONSUMERS[args.table]
    topics = {
        TOPIC_NAMES[option]: _open_consumer_topic(getattr(args, option), args)
        for option in topic_options
    }
    job = job_cls(spark, args.folder)
    _run_streaming_job(
        spark, args, job, job.subscribe(topics, args.start, args.batch_size)
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="shortlist", description="Rank and cache business-listing search results."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that run on a folder of tables")

    def add_command(
        name: str, action, summary: str, is_stream: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        if is_stream:
            subparser.add_argument(
                "--start",
                help="earliest, latest or a UTC time; a checkpoint overrides it",
            )
            subparser.add_argument(
                "--batch-size",
                type=int,
                help="the most messages (Kafka) or files in a batch",
            )
            subparser.add_argument(
                "--drain", action="store_true", help="stop after what is available now"
            )
        return subparser

    run = add_command("run", _run_job, "run a job on a folder of tables")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--tables", required=True, help="the folder of the input tables")
    run.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    run.add_argument(
        "--folder",
        help="where a job that writes keeps its store, replies or checkpoint",
    )

    load = add_command("load-store", _load_store, "put existing datasets into a store")
    load.add_argument("--store", required=True)
    source_group = load.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", help="a folder with the stored_payloads table"
    )
    source_group.add_argument(
        "--folders", help="a folder with one NAME.parquet folder per dataset"
    )
    source_group.add_argument("--export", help="a folder written by export-store")
    load.add_argument("--manifest", help=MANIFEST_HELP)

    export = add_command(
        "export-store",
        _export_store,
        "back up a store as one ingest envelope per dataset",
    )
    export.add_argument("--store", required=True)
    export.add_argument(
        "--output", required=True, help="a new folder for the envelopes"
    )

    compact = add_command(
        "compact-store",
        _compact_store,
        "pack a store and print the paths it no longer reads",
    )
    compact.add_argument("--store", required=True)
    compact.add_argument(
        "--keep-days",
        type=float,
        help="keep the versions that were replaced within so many days",
    )

    keys = add_command(
        "index-keys",
        _index_keys,
        "start an index for probes, which follow key-index keeps current",
    )
    keys.add_argument("--bucket", required=True)
    keys.add_argument("--manifest", help=MANIFEST_HELP)
    keys.add_argument("--index", required=True)

    index = add_command(
        "index-archive",
        _index_archive,
        "index archived snapshots so that they can be replayed",
    )
    index.add_argument(
        "--tables", required=True, help="a folder with the archived_payloads table"
    )
    index.add_argument("--index", required=True)

    rankings = add_command(
        "serve-rankings", _serve_rankings, "answer ingests and replays", is_stream=True
    )
    probes = add_command("serve-probes", _serve_probes, "answer probes", is_stream=True)
    redrive = add_command(
        "redrive-probes",
        _serve_probes,
        "answer failed probes once the store is back",
        is_stream=True,
    )
    for service in (rankings, probes, redrive):
        service.add_argument("--source", required=True, help=TOPIC_HELP)
        service.add_argument("--replies", required=True, help=TOPIC_HELP)
        service.add_argument("--checkpoint", required=True)
    rankings.add_argument("--store", required=True)
    rankings.add_argument(
        "--quarantine",
        required=True,
        help="a folder for requests that can't be answered",
    )
    rankings.add_argument(
        "--path-root",
        default=STORE_ROOT,
        help="what clients write before /NAME.parquet",
    )
    rankings.add_argument("--archive-index", help="a folder written by index-archive")
    rankings.add_argument(
        "--replay-root",
        action="append",
        help="a folder whose Parquet files may be replayed",
    )
    for service, service_cls in ((probes, ProbeService), (redrive, ProbeRedrive)):
        service.set_defaults(service=service_cls)
        lookup_group = service.add_mutually_exclusive_group(required=True)
        lookup_group.add_argument("--store", help="look names up in this store")
        lookup_group.add_argument(
            "--key-index", help="look names up in a folder written by index-keys"
        )
        lookup_group.add_argument(
            "--inventory",
            help="index a Parquet table with an object_key column, and follow it",
        )
        lookup_group.add_argument(
            "--bucket",
            help=f"look names up by listing {KEY_PREFIX} in this bucket or folder",
        )
        service.add_argument("--manifest", help=MANIFEST_HELP)
        outages_help = "a Parquet table of periods in which lookups fail"
        service.add_argument(
            "--outages", required=service is redrive, help=outages_help
        )

    follow = add_command(
        "follow",
        _run_consumer,
        "keep a table up to date from the topics",
        is_stream=True,
    )
    follow.add_argument("table", choices=CONSUMERS)
    follow.add_argument("--requests", help=TOPIC_HELP)
    follow.add_argument("--probes", help=TOPIC_HELP)
    follow.add_argument(
        "--folder", required=True, help="where the table and its checkpoint are kept"
    )
    follow.add_argument(
        "--max-lag",
        type=float,
        help="the seconds by which a message may show up after a newer one",
    )
    follow.add_argument(
        "--live",
        action="store_true",
        help="folders get each message within --max-lag of its time",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if (
        args.command == "run"
        and args.folder
        and "folder" not in inspect.signature(JOBS[args.job]).parameters
    ):
        parser.error(
            f"{args.job} writes nothing of its own; use --output for its result"
        )
    if args.command == "follow":
        for topic in CONSUMERS[args.table][1]:
            if not getattr(args, topic):
                parser.error(f"{args.table} needs --{topic}")
        if args.live and args.max_lag is None:
            parser.error("--live needs --max-lag")
    if not all("=" in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = build_session(f"shortlist {args.command}", spark_conf)
    with scratch_dir_scope(spark):
        args.action(spark, args)
