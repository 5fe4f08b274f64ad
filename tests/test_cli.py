import subprocess
import sys
from datetime import datetime, timezone
from pathlib import Path

import pytest

from coverbook.cli.main import main
from tests.support.compare import collect_column, values
from tests.support.rows import add_file, customer, day, payment, policy, schedule


@pytest.fixture
def base(spark, raw):
    return raw(
        policies=[
            policy(1, "pending"),
            policy(1, written="2017-01-02"),
            policy(2, premium=-1.0),
        ],
        customers=[customer(1, "ada quill")],
        schedules=[schedule(1)],
        payments=[payment(1, amount=30.0, written="2017-03-01")],
    )


@pytest.mark.parametrize(
    "line",
    [
        "",
        "cleanse raw",
        "cleanse raw cleansed extra",
        "validate cleansed",
        "deduplicate validated deduplicated extra",
        "enrich policies customers",
        "daily-run tomorrow raw warehouse",
        "report arrears-aging raw out",
        "stream open-installments raw out",
    ],
)
def test_invalid_arguments_print_usage_and_exit_with_code_1(line, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(line.split())
    assert exc_info.value.code == 1
    assert capsys.readouterr().err.startswith("usage: coverbook")


def test_package_runs_as_module():
    command = [sys.executable, "-m", "coverbook", "cleanse"]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, text=True
    )
    assert result.returncode == 1
    assert "raw_base cleansed_base" in result.stderr


def test_missing_input_is_logged_and_fails_command(spark, tmp_path, out, caplog):
    assert main(["cleanse", str(tmp_path), out]) == 1
    assert "policies_raw is missing" in caplog.text


def test_pipeline_stages_run_end_to_end(spark, base, out):
    start_time = datetime.now(timezone.utc).replace(tzinfo=None)
    assert main(["cleanse", base, f"{out}/clean"]) == 0
    assert main(["validate", f"{out}/clean", f"{out}/valid"]) == 0
    assert main(["deduplicate", f"{out}/valid", f"{out}/latest"]) == 0
    assert (
        main(["enrich", f"{out}/latest/policies", f"{out}/clean/customers", out]) == 0
    )

    (policy_row,) = spark.read.parquet(f"{out}/policies_final").collect()
    assert (policy_row.policy_status, policy_row.full_name) == ("ACTIVE", "Ada Quill")
    assert policy_row.processed_timestamp >= start_time
    summary_df = spark.read.parquet(f"{out}/daily_policy_summary")
    assert collect_column(summary_df, "processing_date") == [
        policy_row.processed_timestamp.date()
    ]


def test_job_commands_accept_options_and_write_output(spark, base, out):
    options = ["--report-day", "2017-04-15", "--through", "2017-02-28"]
    assert main(["report", "arrears-aging", base, out, *options]) == 0
    assert values(spark.table("policy_marts.arrears_aging")) == [
        ("ACTIVE", "31-60", 1, 1, 100)
    ]
    assert main(["history", "policy-history", base, out]) == 0
    assert collect_column(
        spark.read.parquet(f"{out}/policy_history"), "version_no"
    ) == [1, 2]
    assert main(["quality", "quarantine-policies-strict", base, out]) == 0
    assert collect_column(
        spark.read.parquet(f"{out}/policies_quarantined"), "policy_id"
    ) == [2]


def test_refine_and_stream_commands_write_output(spark, base, out):
    assert main(["refine", "payments", base, out]) == 0
    assert main(["stream", "policy-validation", base, out]) == 0
    assert collect_column(spark.read.parquet(f"{out}/payments"), "amount") == [30]
    assert collect_column(
        spark.read.parquet(f"{out}/policies_quarantined"), "policy_id"
    ) == [2]


def test_readiness_prints_one_row_per_day(spark, tmp_path, capsys):
    for folder in ("2017/01/01", "2018/02/04"):
        add_file(tmp_path, "policies_raw", [policy(1)], folder)
    assert main(["readiness", str(tmp_path)]) == 0
    header, *rows = capsys.readouterr().out.splitlines()
    assert header == "run_date|input_folder|ready|row_count"
    assert (len(rows), rows[-1]) == (400, "2017-01-03|2017/01/01|True|1")


def test_merged_table_is_published_and_view_can_be_restored(spark, base, out, capsys):
    database_args = ["--database", "merged"]
    assert main(["history", "merge-policy-changes", base, out, *database_args]) == 0
    spark.sql("DROP VIEW merged.merge_policy_changes")
    assert main(["restore-views", out, *database_args]) == 0
    assert main(["superseded", out]) == 0
    assert capsys.readouterr().out.split() == ["merge_policy_changes"]
    assert collect_column(
        spark.table("merged.merge_policy_changes"), "policy_status"
    ) == ["ACTIVE"]
