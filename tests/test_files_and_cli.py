"""CLI tests against a landing zone of plain CSV and JSON Lines files."""

import csv
import hashlib
from datetime import date

import pytest

from meterlake import catalog, cli
from meterlake.jobs import CheckFailedError, daily, stages
from meterlake.lake import Lake
from meterlake.session import overriding
from meterlake.settings import Settings
from meterlake.sources import schemas
from meterlake.sources.landing import Landing
from meterlake.sources.text_files import checksum_folder
from meterlake.storage.location import Location
from tests.comparing import assert_same_rows, rows_of
from tests.samples import data_files, event_line

# Synthetic test data.
LANDING_FILES = {
    "crm/2025-09-01/customers_orgs.csv": [
        ",".join(schemas.ORGS.fields),
        'acme,"Acme, Inc.",,,Pro,False,,,active,,40',
    ],
    "resources.csv": [
        ",".join(schemas.RESOURCES.fields),
        'vm-1,acme,compute,eu-west,,running,"[""pii:true""]"',
    ],
    "billing_monthly.csv": [
        ",".join(schemas.BILLING.fields),
        "i-1,acme,2025-08-01,10.00,,2.00,EUR,1.1",
    ],
    "meter feed/100%+a.jsonl": [
        event_line("a")["line_text"],
        "meter restarted",
        event_line("b", service="storage", cost_usd_increment=5)["line_text"],
    ],
}


@pytest.fixture
def files(tmp_path):
    landing_dir = tmp_path / "landing área"
    for name, lines in LANDING_FILES.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes("\r\n".join(lines).encode())
    return landing_dir


def command(spark, *args):
    cli.execute(spark, cli.parse_args([str(arg) for arg in args]))


def read_exported_rows(export_dir):
    return [
        row
        for file in sorted(export_dir.glob("*.csv"))
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_line_numbers_preserve_order_across_file_splits(spark, tmp_path):
    raw_lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 2001)]
    (tmp_path / "users_2025-03-04.csv").write_text("\n".join(raw_lines) + "\n")
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        rows = rows_of(Landing(spark, tmp_path).csv_lines())
    metadata = (date(2025, 3, 4), "users_2025-03-04.csv")
    assert_same_rows(
        rows,
        [
            ("org_users", text, *metadata, line_no)
            for line_no, text in enumerate(raw_lines, start=1)
        ],
    )


def test_query_runs_on_plain_files(spark, files, tmp_path):
    command(spark, "query", "lineage_trace", "--landing", files, "--output", tmp_path)
    (row,) = read_exported_rows(tmp_path / "lineage_trace")
    assert (row["source_file"], row["silver_rows"], row["quarantined_rows"]) == (
        "meter feed/100%+a.jsonl",
        "2",
        "1",
    )


def test_stages_run_individually_from_landing_to_serving(
    spark, files, tmp_path, capsys
):
    lake = Lake(spark, tmp_path / "my lake")
    for stage in (
        *stages.DEFAULT_STAGES,
        "customer_marts",
        "reinject",
        "replay_quarantine",
        "compact",
    ):
        command(
            spark, "run", "--landing", files, "--lake", lake.root, "--stages", stage
        )
    command(
        spark,
        "rebuild",
        "--lake",
        lake.root,
        "--from",
        "2025-08-10",
        "--to",
        "2025-08-10",
    )
    lookup_args = ("--lake", lake.root, "--org", "acme", "--output", tmp_path)
    command(spark, "usage", *lookup_args, "--from", "2025-08-01", "--to", "2025-08-31")
    command(spark, "top-services", *lookup_args, "--as-of", "2025-08-10")
    command(spark, "inventory", "--lake", lake.root)
    command(spark, "repair", "--lake", lake.root)
    command(
        spark, "audit", "--landing", files, "--lake", lake.root, "--output", tmp_path
    )
    command(spark, "rejects", "--lake", lake.root, "--output", tmp_path)

    assert [
        row["daily_cost_usd"] for row in read_exported_rows(tmp_path / "usage")
    ] == ["2.0", "5.0"]
    assert [
        row["service"] for row in read_exported_rows(tmp_path / "top-services")
    ] == ["storage", "compute"]
    (august_revenue,) = (
        lake[catalog.SERVING_REVENUE]
        .lookup("acme", date(2024, 12, 31), date(2026, 1, 1))
        .collect()
    )
    assert str(august_revenue.total_usd) == "13.20"
    assert [
        (row["gold_events"], row["consistent"])
        for row in read_exported_rows(tmp_path / "audit")
    ] == [("2", "true")]
    assert [
        (row["reason"], row["row_count"])
        for row in read_exported_rows(tmp_path / "rejects")
    ] == [("no_key_or_time", "1")]
    assert "silver/fact_usage_events" in capsys.readouterr().out


def test_daily_batch_loads_new_files_once_regardless_of_arrival_order(
    spark, files, tmp_path, capsys
):
    lake = Lake(spark, tmp_path / "lake")
    command(spark, "daily", "--landing", files, "--lake", lake.root)
    assert capsys.readouterr().out.split() == sorted(
        name for name in LANDING_FILES if name.endswith(".csv")
    )
    late_files = {
        "crm/2025-08-15/customers_orgs.csv": "older",
        "crm/2025-09-01/customers_orgs_2.csv": "second-part",
    }
    for name, org_id in late_files.items():
        (files / name).parent.mkdir(exist_ok=True)
        (files / name).write_text(f"header\n{org_id},,,,,,,,,,")

    assert daily.run(lake, Location(spark, files)) == list(late_files)
    files_before = data_files(lake.root)
    assert (
        daily.run(lake, Location(spark, files)) == []
        and data_files(lake.root) == files_before
    )

    command(spark, "lineage", "--lake", lake.root, "--output", tmp_path)
    lineage = {
        row["source_file"]: row["natural_key"]
        for row in read_exported_rows(tmp_path / "lineage")
    }
    assert (
        late_files.items() <= lineage.items()
        and lineage["crm/2025-09-01/customers_orgs.csv"] == "acme"
    )
    hashes = dict(
        rows_of(lake[catalog.LOADED_FILES].read().select("source_file", "sha256"))
    )
    assert hashes == {
        name: hashlib.sha256((files / name).read_bytes()).hexdigest()
        for name in lineage
    }


def test_file_exceeding_binary_file_limit_is_hashed_in_chunks(spark, tmp_path):
    content = bytes(range(256)) * 5000
    (tmp_path / "export.csv.gz").write_bytes(content)
    with overriding(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        checksums = rows_of(checksum_folder(Location(spark, tmp_path)))
    assert checksums == [
        ("export.csv.gz", len(content), hashlib.sha256(content).hexdigest())
    ]


def test_cli_options_override_settings_file(spark, files, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text('serving = true\nanomaly_groups = ["service"]\n')
    assert Settings.from_toml(settings_path) == Settings(anomaly_groups=("service",))
    options = ("--settings", settings_path, "--no-serving", "--stages", "serving")
    command(spark, "run", "--landing", files, "--lake", tmp_path / "lake", *options)
    assert not (tmp_path / "lake" / "serving").exists()
    with pytest.raises(ValueError, match="lateness_days"):
        command(
            spark,
            "run",
            "--landing",
            files,
            "--lake",
            tmp_path / "lake",
            "--lateness-days",
            0,
        )


def test_verify_allows_new_files_and_rejects_modified_files(spark, files, tmp_path):
    path_args = ("--landing", files, "--reports", tmp_path)
    command(spark, "manifest", *path_args)
    manifest = {
        row["source_file"]: row["sha256"]
        for row in read_exported_rows(tmp_path / "file_manifest")
    }
    assert manifest == {
        name: hashlib.sha256((files / name).read_bytes()).hexdigest()
        for name in LANDING_FILES
    }

    (files / "users.csv").write_text("user_id")
    command(spark, "verify", *path_args)
    (files / "resources.csv").write_text("resource_id")
    with pytest.raises(CheckFailedError, match="1 landed"):
        command(spark, "verify", *path_args)
