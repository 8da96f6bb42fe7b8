"""End-to-end CLI tests, from loading a store to serving it."""

import json
from datetime import timedelta

import pytest

from shortlist.cli import main
from shortlist.jobs import JOBS
from shortlist.sources.topics import FileTopic
from tests import sample


def replies(spark, topic_dir) -> list[str]:
    rows = (
        FileTopic(str(topic_dir))
        .published(spark, "outcome string")
        .orderBy("msg_offset")
        .collect()
    )
    return [bytes(row.value).decode() for row in rows]


def test_jobs_command_lists_every_job_with_a_description(capsys):
    main(["jobs"])
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if len(line) > 50
    ] == list(JOBS)


def test_run_writes_the_result(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "store_usage_by_prefix",
            "--tables",
            odd_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").filter("prefix = ''").count() == 1


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "route_requests", "--tables", "x", "--folder", "y"],
        ["follow", "sessions", "--probes", "x", "--folder", "y"],
    ],
)
def test_invalid_arguments_are_rejected(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def test_ranking_and_probe_services_share_a_store(spark, tmp_path):
    paths = [
        "s3a://bucket/files/old.parquet",
        "s3a://bucket/files/new.parquet",
        "archive/0.parquet",
        "nowhere",
    ]
    tables_dir = sample.write_tables(
        tmp_path / "tables",
        stored_payloads=[
            {
                "row_id": 1,
                "dataset_name": "old",
                "written_at": sample.START,
                "data": [{"name": "stored"}],
            }
        ],
        archived_payloads=sample.snapshots([{"name": "archived"}]),
        listing_requests=sample.make_messages(
            [sample.make_envelope("new", {"name": "ingested"}), *paths]
        ),
        probe_requests=sample.make_messages(["skipped", "old", "'new'", "other"]),
    )
    store_args = ("--store", f"{tmp_path}/store")
    index_dir = f"{tmp_path}/index"

    def serve(command: str, topic: str, *extra_args: str) -> list[str]:
        output_dir = tmp_path / command
        path_args = (
            "--source",
            f"{tables_dir}/{topic}.parquet",
            "--replies",
            str(output_dir),
            "--checkpoint",
            f"{output_dir}-ck",
        )
        main([command, *store_args, *path_args, *extra_args, "--drain"])
        return replies(spark, output_dir)

    main(["load-store", *store_args, "--tables", tables_dir])
    main(["index-archive", "--tables", tables_dir, "--index", index_dir])
    options = (
        "--quarantine",
        f"{tmp_path}/quarantine",
        "--archive-index",
        index_dir,
        "--path-root",
        "s3a://bucket/files",
    )
    responses = [
        json.loads(reply)
        for reply in serve("serve-rankings", "listing_requests", *options)
    ]
    names = [json.loads(reply["processed_data"][0])["name"] for reply in responses[1:]]
    assert (responses[0]["additional_info"], names) == (
        "new",
        ["stored", "ingested", "archived"],
    )

    main(["compact-store", *store_args])
    statuses = serve("serve-probes", "probe_requests", "--start", "2025-03-09T01:00:01")
    assert statuses == ["exists", "exists", "not exist"]


def test_failed_probes_are_redriven_against_an_inventory(spark, tmp_path):
    tables_dir = sample.write_tables(
        tmp_path / "tables",
        probe_requests=sample.make_messages(["a", "b", "a"]),
        store_objects=[{"object_key": "files/a.parquet/part-0"}],
        store_outages=[
            {
                "outage_id": 1,
                "started_at": sample.START,
                "ended_at": sample.START + timedelta(seconds=2),
            }
        ],
    )
    inputs = {
        "--source": "probe_requests",
        "--inventory": "store_objects",
        "--outages": "store_outages",
    }
    options = [
        f"{option}={tables_dir}/{table}.parquet" for option, table in inputs.items()
    ]
    for command in ("serve-probes", "redrive-probes"):
        main(
            [
                command,
                *options,
                f"--replies={tmp_path}/{command}",
                f"--checkpoint={tmp_path}/{command}-ck",
                "--drain",
            ]
        )
    assert replies(spark, tmp_path / "serve-probes") == ["error", "error", "exists"]
    assert replies(spark, tmp_path / "redrive-probes") == ["exists", "not exist"]
