"""The revision log comes out the same however its runs are spread over updates and stops."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from compare import rows_of_spark
from tablefuse.plans.revisions import log_revisions, read_revision_log
from tablefuse.sources.tables import Tables


def test_log_made_in_steps_with_a_stop_equals_one_made_at_once(spark, data_root, tmp, monkeypatch):
    t = Tables(spark, f"{data_root}/sf0.001")
    log_revisions(t.theft_reports, t.theft_updates, t.brand_origins, f"{tmp}/once")
    once = rows_of_spark(read_revision_log(spark, f"{tmp}/once"))
    assert {r[3] is None for r in once} == {r[3] is not None for r in once} == {True, False}

    write, stopped = DataFrameWriter.parquet, []

    def stop_once(self, path, *args, **kwargs):
        if "/totals/" in path and "2019" in path and not stopped:
            stopped.append(path)
            raise RuntimeError("stopped before the totals are written")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop_once)
    tables = t.theft_reports, t.theft_updates, t.brand_origins
    for until in (dt.date(2016, 5, 1), dt.date(2019, 2, 1), dt.date(2020, 7, 1), dt.date(2020, 8, 1), None):
        if until and until.year == 2019:  # the next update makes up for the one that stops
            with pytest.raises(RuntimeError):
                log_revisions(*tables, f"{tmp}/steps", until)
        else:
            log_revisions(*tables, f"{tmp}/steps", until)
    assert stopped and rows_of_spark(read_revision_log(spark, f"{tmp}/steps")) == once
