"""Run settings come from defaults and Spark configuration."""

import datetime as dt

from tidyhouse.settings import RunSettings


def test_conf_overrides(spark):
    spark.conf.set("tidyhouse.as_of", "2025-01-02T03:04:05")
    spark.conf.set("tidyhouse.project_idle_days", "30")
    spark.conf.set("tidyhouse.max_groups", "2")
    spark.conf.set("tidyhouse.report_sprints", "[1, 2]")
    try:
        s = RunSettings.from_conf(spark)
        assert s.as_of == dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
        assert (s.project_idle_days, s.max_groups, s.report_sprints) == (30, 2, (1, 2))
        assert s.space_idle_days == RunSettings().space_idle_days
    finally:
        for key in ("as_of", "project_idle_days", "max_groups", "report_sprints"):
            spark.conf.unset(f"tidyhouse.{key}")
    assert RunSettings.from_conf(spark) == RunSettings()
