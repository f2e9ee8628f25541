"""The register is dealt to more tasks as it grows, so that one task's memory does not grow with it."""

import datetime as dt

import pytest

from vizframe.plans import register
from vizframe.sources import schemas


@pytest.mark.parametrize("job", [register.counted_marks])
def test_tasks_grow_with_the_register(spark, monkeypatch, capsys, job):
    monkeypatch.setattr(register, "ROWS_A_TASK", 2)
    day, time = dt.date(2024, 10, 1), dt.datetime(2024, 10, 1, 9)
    raw = spark.createDataFrame([(i, 5, day, "AM", "P", time) for i in range(1001)], schemas.TABLES["attendance_marks"])
    job(raw).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(pupil_id" in plan
    assert ", 501), REPARTITION_BY_NUM" in plan
