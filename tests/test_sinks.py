"""Sinks never delete: tables are re-pointed, versions accumulate, and a
table that owns its files is never dropped."""

import uuid

import pytest

from dockstat.session import job_folder
from dockstat.sources import sinks


def test_versions_pick_the_newest_complete_one(spark):
    root = job_folder(spark, "test-versions", fresh=True)
    assert sinks.read_current(spark, root) is None
    first = sinks.write_version(spark.range(3), root)
    second = sinks.write_version(spark.range(5), root)
    assert first < second
    assert sinks.current_version(spark, root) == second
    assert sinks.read_current(spark, root).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_catalog_table_is_repointed_not_overwritten(spark):
    base = job_folder(spark, "test-table", fresh=True)
    sinks.write_table(spark.range(2), "dockstat_test_table", path=f"{base}/a")
    sinks.write_table(spark.range(4), "dockstat_test_table", path=f"{base}/b")
    assert spark.table("dockstat_test_table").count() == 4
    assert spark.read.parquet(f"{base}/a").count() == 2


def test_managed_table_is_never_dropped(spark):
    name = f"dockstat_test_managed_{uuid.uuid4().hex[:8]}"
    spark.range(1).write.mode("errorifexists").saveAsTable(name)
    base = job_folder(spark, "test-managed", fresh=True)
    with pytest.raises(ValueError):
        sinks.write_table(spark.range(2), name, path=f"{base}/x")
    assert spark.table(name).count() == 1


def test_preview_shows_schema_and_whole_values(spark, capsys):
    sinks.preview(spark.createDataFrame([(1, "x" * 50), (2, None), (3, "unseen")], "id int, text string").coalesce(1), 2)
    shown = capsys.readouterr().out
    assert "text: string" in shown and "x" * 50 in shown and "unseen" not in shown
