"""End-to-end CLI tests, from file ingestion to question answering in a single lake."""

import pytest

from carelake.cli import main
from tests.helpers import make_payment, make_payment_csv, collect_sorted_rows


@pytest.fixture
def run(spark, data_root, tmp_path, capsys):
    """Run a command against the test's lake, check its exit code and return its stdout."""

    def run_command(*args, exit_code=0):
        path_args = [
            "--lake",
            str(tmp_path / "lake"),
            "--data",
            str(data_root / "sf0.001"),
        ]
        assert main([*path_args, *map(str, args)]) == exit_code
        return capsys.readouterr().out

    return run_command


def test_jobs_run_end_to_end(run):
    assert "rows_loaded=" in run("load-payments")
    assert "rows_loaded=" in run("load-reports", "24Q4")
    assert "raw_conditions" in run("load-patients")
    assert "LOADED" in run("daily-ingest", "2025-12-31")
    assert "null_record_id" in run("validate")
    assert "rpt_patient_risk" in run("build", "--study-date", "2026-01-01")
    assert "false" in run("check", exit_code=1)
    assert "low" in run("sql", "SELECT DISTINCT risk_tier FROM rpt_patient_risk")
    assert "readmission_risk" in run("train", "--proxy-labels", "--trees", "2")
    assert "scored" in run("score")
    assert "scored" in run("stream-answers")
    assert "Please also state" in run("ask", "The readmission risk of a 70-year-old?")
    assert "comorbidity_score" in run("refresh-features", "2025-01-01")
    assert "anomaly_score" in run("detect-anomalies")
    assert "anomaly_flag" in run("score-payments", "2025-01-01T06:00")
    assert "United States" in run("merge-payments", "2025-01-01")
    assert "estimated_cost_usd" in run("embed")
    assert "[Report " in run("ask", "Did a physician report a woman?")
    assert "SELECT count(*)" in run("ask", "How many reports concern women?")


def test_load_csv_skips_malformed_records(run, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_bytes(
        make_payment_csv(make_payment("é"), "too,short").encode("latin-1")
    )
    output = run("load-csv", "raw_payments", csv_path, "--encoding", "ISO-8859-1")
    assert "rows_loaded=1, errors_seen=1" in output


def test_read_reactions_supports_time_travel(run):
    assert run("load-reactions").count("append") == 6
    assert "serious_flag" not in run("read-reactions", "2024-07-01")
    assert "serious_flag" in run("read-reactions", "2024-12-31")


def test_streaming_jobs_run_from_cli(run, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "today.csv").write_text(make_payment_csv(make_payment("streamed")))
    assert "streamed" in run("stream-payment-folder", input_dir)
    assert "dropped_rows" in run("stream-load-monitor")
    assert "primaryid" in run("stream-report-pages")
    assert "report_count" in run("stream-report-counts")
    assert "medium" in run("--raw-in-data", "stream-patient-risk")


def test_named_query_writes_full_result_to_parquet(spark, run, tmp_path):
    run("--output", tmp_path / "out", "query", "initial_vs_followup")
    report_kinds = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "report_kind"
    )
    assert report_kinds == [("follow-up",), ("initial",), ("unknown",)]
    with pytest.raises(ValueError, match="Choose from: .*mart_patient_risk"):
        run("query", "no_such_query")
