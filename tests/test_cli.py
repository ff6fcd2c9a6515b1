"""Tests for the CLI, from option parsing to an end-to-end workflow."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import append_source_file, rows_of, collect_column
from tests.synthetic import generate_sources
from wattshed import cli
from wattshed.commands import COMMANDS
from wattshed.jobs import JOBS
from wattshed.maintenance.backup import BackupError
from wattshed.maintenance.migration import AddColumn, RenameTable
from wattshed.streaming.runner import StreamOptions


def parse(job: str, *options: str):
    return cli.build_parser().parse_args([job, "--data-dir", "sources", *options])


def test_every_job_and_command_has_help(capsys):
    parser = cli.build_parser()
    for name in [*COMMANDS, *JOBS]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"usage: wattshed {name}" in capsys.readouterr().out
        assert name in parser.format_help()


@pytest.mark.parametrize(
    ("job", "options", "name", "value"),
    [
        (
            "data_freshness",
            ["--as-of", "2025-03-20T03:00+03:00"],
            "as_of",
            datetime(2025, 3, 20),
        ),
        (
            "daily_reading_calendar",
            ["--start-date", "2024-02-29"],
            "start_date",
            date(2024, 2, 29),
        ),
        (
            "device_upsert",
            ["--cutoffs", "2025-01-01"],
            "cutoffs",
            [datetime(2025, 1, 1)],
        ),
        ("device_upsert", ["--cutoffs"], "cutoffs", []),
        ("dq_publish_gate", ["--fail-fast"], "fail_fast", True),
        ("dq_alerts", ["--severity-threshold", "0.5"], "severity_threshold", 0.5),
        (
            "update_rows_where",
            ["--assignments", '{"voltage": "230"}'],
            "assignments",
            {"voltage": "230"},
        ),
        (
            "sensor_stream_ingest",
            ["--config", '{"layer": "ods"}'],
            "config",
            {"layer": "ods"},
        ),
        (
            "stream_ods_energy",
            ["--options", '{"every_seconds": 60}'],
            "options",
            StreamOptions(every_seconds=60),
        ),
        (
            "schema_migration",
            ["--changes", "add_column note string voltage", "rename_table slim"],
            "changes",
            [AddColumn("note", "string", after="voltage"), RenameTable("slim")],
        ),
    ],
)
def test_options_are_parsed_by_parameter_type(job, options, name, value):
    assert getattr(parse(job, *options), name) == value


def test_generate_sources_is_not_a_command():
    with pytest.raises(SystemExit, match="2"):
        parse("generate_sources")


def test_as_of_defaults_to_current_time():
    assert abs(
        parse("data_freshness").as_of.replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=1)


def test_ingest_deduplicate_backup_and_restore_end_to_end(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    data_dir, warehouse_dir, backup_dir = (
        str(tmp_path / name) for name in ("sources", "warehouse", "backups")
    )

    def run_cli(name: str, *options: str):
        cli.main([name, *options, "--output", str(tmp_path / "results" / name)])
        return spark.read.parquet(str(tmp_path / "results" / name))

    generate_sources(spark, data_dir, reading_count=800)
    run_cli(
        "river_flow_stream_ingest",
        "--data-dir",
        data_dir,
        "--warehouse",
        warehouse_dir,
        "--options",
        '{"backlog_batches": 6}',
    )
    run_cli(
        "market_data_stream_ingest",
        "--data-dir",
        data_dir,
        "--warehouse",
        warehouse_dir,
    )
    (compaction_stats,) = run_cli(
        "compact", "--warehouse", warehouse_dir, "--table", "raw.river_flow"
    ).collect()
    assert compaction_stats.files_before > compaction_stats.files_after == 1
    report_df = run_cli(
        "deduplication_run", "--data-dir", warehouse_dir, "--warehouse", warehouse_dir
    )
    assert rows_of(report_df, "table_name", "rows_after") == [
        ("market_data", 80),
        ("river_flow", 100),
    ]

    run_cli(
        "backup",
        "--warehouse",
        warehouse_dir,
        "--store",
        backup_dir,
        "--as-of",
        "2025-03-20T03:00",
    )
    assert rows_of(run_cli("backups", "--store", backup_dir)) == [
        ("backup_local_20250320_030000",)
    ]
    run_cli(
        "truncate", "--warehouse", warehouse_dir, "--table", "dds.dds_river_flow_clean"
    )
    restored_df = run_cli(
        "restore", "--warehouse", warehouse_dir, "--store", backup_dir
    ).where("restored")
    assert collect_column(restored_df, "table_name") == ["dds_river_flow_clean"]
    assert (
        run_cli(
            "sql",
            "--warehouse",
            warehouse_dir,
            "--query",
            "SELECT * FROM {dds.dds_river_flow_view}",
        ).count()
        == 100
    )
    # One folder per compacted batch, plus one for the truncated table.
    assert (
        run_cli(
            "unused_folders", "--warehouse", warehouse_dir, "--store", backup_dir
        ).count()
        == compaction_stats.files_before + 1
    )


def test_backup_requires_tables_or_sources(warehouse, tmp_path):
    backup_dir = str(tmp_path / "backups")
    backup_time = datetime(2025, 3, 20)
    with pytest.raises(BackupError, match="holds no table"):
        COMMANDS["backup"](warehouse, backup_dir, backup_time)
    append_source_file(tmp_path / "sources", "river_flow", {}, {})
    report_df = COMMANDS["backup"](
        warehouse, backup_dir, backup_time, data_dir=str(tmp_path / "sources")
    )
    assert rows_of(report_df, "table_name", "backup_rows", "backups_kept") == [
        ("river_flow", 2, 1)
    ]


def test_unused_folders_excludes_unmanaged_folders(warehouse, tmp_path):
    for folder in ("warehouse/sales/orders/month=202501", "backups/photos"):
        (tmp_path / folder).mkdir(parents=True)
    assert COMMANDS["unused_folders"](
        warehouse, store=str(tmp_path / "backups")
    ).isEmpty()


def test_every_job_and_command_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in [*COMMANDS, *JOBS] if f"[`{name}`]" not in docs] == []
