"""The command-line runner lists every job and runs one."""

from tidemark.__main__ import JOBS, main
from tests.conftest import data_folder


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_runs_a_job_and_saves_it(spark, scratch_dir):
    target = f"{scratch_dir}/out"
    assert main(["drawdown_breaches", data_folder("sf0.001"), "--show", "0", "--save", target]) == 0
    assert spark.read.parquet(target).columns == ["asset", "percent_drawdown"]
