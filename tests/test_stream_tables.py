"""The jobs that read a table as a stream find its rows in one file and in a folder of part files."""

import datetime as dt
import os

import pytest

from vizframe.sources import schemas
from vizframe.sources.io import table_path
from vizframe.streaming.attendance import attendance_stream_rates
from vizframe.streaming.behaviour import behaviour_stream_daily_counts
from vizframe.streaming.summaries import summaries_incremental_load

DAY, TIME = dt.date(2024, 10, 1), dt.datetime(2024, 10, 1, 9)

# Made-up rows: job, its table, two rows of it, some columns of the result.
CASES = [
    (attendance_stream_rates, "attendance_marks",
     [(1, 5, DAY, "AM", "P", TIME), (2, 5, DAY, "AM", "A", TIME)], ["pupil_id", "possible", "present"],
     [(1, 1, 1), (2, 1, 0)]),
    (behaviour_stream_daily_counts, "behaviour_events",
     [(1, 1, 5, TIME, "Praise", 2, None, TIME), (2, 1, 5, TIME, "Late", -1, None, TIME)],
     ["school_id", "day", "praise", "incidents", "net_points"], [(5, DAY, 1, 1, 1)]),
    (summaries_incremental_load, "pupil_summaries",
     [(i, i, 5, "2024/25", "Year 7", 1.0, 90.0, 0.0, 0, False, TIME) for i in (1, 2)],
     ["summary_id", "attendance"], [(1, 90.0), (2, 90.0)]),
]


@pytest.mark.parametrize("parts", [1, 2])
@pytest.mark.parametrize("job,table,rows,columns,expected", CASES, ids=[c[1] for c in CASES])
def test_a_table_is_one_file_or_a_folder(spark, tmp_path, job, table, rows, columns, expected, parts):
    written = spark.createDataFrame(rows, schemas.TABLES[table]).repartition(parts)
    if parts > 1:
        written.write.parquet(table_path(str(tmp_path), table))
    else:
        written.write.parquet(str(tmp_path / "written"))
        part = next(f for f in os.listdir(tmp_path / "written") if f.endswith(".parquet"))
        os.link(tmp_path / "written" / part, table_path(str(tmp_path), table))
    assert sorted(map(tuple, job(spark, str(tmp_path)).select(*columns).collect())) == expected
