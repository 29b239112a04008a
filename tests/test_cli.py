"""The command-line runner lists the jobs and writes a job's result."""

from tidelake.__main__ import jobs, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(jobs()) and "memory_alert_states" in listed


def test_run_job_writes_result(spark, small_tables, tmp_path):
    target = str(tmp_path / "result")
    assert main(["partition_offset_summary", small_tables, "--result", target]) == 0
    assert spark.read.parquet(target).count() > 0
