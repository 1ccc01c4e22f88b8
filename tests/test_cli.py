"""The command-line entry point lists and runs reports."""

import os

from dockstat.__main__ import main
from dockstat.plans import analytics
from dockstat.session import job_folder


def test_runs_a_report_to_a_new_folder(spark, sf0001, capsys):
    out = job_folder(spark, "test-cli", fresh=True)
    assert main(["daily_weather", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == analytics.daily_weather(spark, sf0001).count()
    assert os.path.basename(out).startswith("test-cli")
