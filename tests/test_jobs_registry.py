"""The job registry and the command line."""

from tessera import __main__ as cli
from tessera.jobs import all_jobs


def test_registry_lists_every_plan_job():
    jobs = all_jobs()
    assert len(jobs) == 86
    assert all(callable(f) for f in jobs.values())


def test_command_line_runs_a_job(spark, odd, tmp_path, capsys):
    assert cli.main(["--list"]) == 0
    assert "text_top_words" in capsys.readouterr().out
    out = str(tmp_path / "top")
    assert cli.main(["text_top_words", odd, out]) == 0
    assert spark.read.parquet(out).count() == 100
