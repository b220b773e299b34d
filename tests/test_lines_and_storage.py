import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablefuse.plans import storage
from tablefuse.sources.export_lines import ingest_lines
from tablefuse.sources.files import write_partitioned
from tablefuse.sources.tables import Tables


def brute_parse(line):
    """Reference CSV splitter: five fields, quotes with doubled inner quotes, else None."""
    text = line[:-1] if line.endswith("\r") else line
    fields, cur, i, quoted_field = [], "", 0, False
    while True:
        if i < len(text) and text[i] == '"' and cur == "" and not quoted_field:
            j, buf = i + 1, ""
            while True:
                if j >= len(text):
                    return None
                if text[j] == '"':
                    if j + 1 < len(text) and text[j + 1] == '"':
                        buf, j = buf + '"', j + 2
                        continue
                    break
                buf, j = buf + text[j], j + 1
            cur, i, quoted_field = buf, j + 1, True
            if i < len(text) and text[i] != ",":
                return None
            continue
        if i >= len(text) or text[i] == ",":
            fields.append(cur)
            cur, quoted_field = "", False
            if i >= len(text):
                break
            i += 1
            continue
        if text[i] == '"' or quoted_field:
            return None
        cur, i = cur + text[i], i + 1
    return fields if len(fields) == 5 else None


# Invented export lines covering quoting, padding, stray quotes and empty lines.
LINES = [
    ("f.csv", 1, "State,Rank,Make/Model,Model Year,Thefts"),
    ("f.csv", 2, 'North,1,Kumo Swift,2001," 1,200 "'),
    ("f.csv", 3, "North,2,Arden Hauler (Long),2004, 700 \r"),
    ("f.csv", 4, 'North;"2,Zed Mono,2004, 7'),
    ("f.csv", 5, ",,,,"),
    ("f.csv", 6, ""),
    ("f.csv", 7, 'South,3,"Say ""Hi"" Co",2010,5'),
    ("f.csv", 8, "South,4,too,many,fields,9"),
    ("f.csv", 9, 'South,5,"unclosed,2011,3'),
    ("f.csv", 10, "South,,Kumo,,"),
    ("f.csv", 11, ',,,,""'),
]


def test_line_parser_matches_brute_force(spark):
    at = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(f, n, t, at) for f, n, t in LINES],
                               "source_file string, line_no int, line string, received_at timestamp")
    rows, bad = ingest_lines(df)
    got = {r.line_no: tuple(r)[3:] for r in rows.collect()}
    quarantined = {r.line_no for r in bad.collect()}
    want, want_bad = {}, set()
    for _, n, t in LINES:
        body = t[:-1] if t.endswith("\r") else t
        if n == 1 or set(body) <= {","}:
            continue
        fields = brute_parse(t)
        if fields is None:
            want_bad.add(n)
        elif any(fields):
            want[n] = tuple(v if v != "" else None for v in fields)
    assert got == want
    assert quarantined == want_bad == {4, 8, 9}


def test_line_parser_on_export_table(spark, data_root):
    lines = Tables(spark, os.path.join(data_root, "sf0.001")).report_lines
    rows, bad = ingest_lines(lines)
    got = {(r.source_file, r.line_no): tuple(r)[3:] for r in rows.collect()}
    n_bad = bad.count()
    want, want_bad = {}, 0
    for r in lines.collect():
        body = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or set(body) <= {","}:
            continue
        fields = brute_parse(r.line)
        if fields is None:
            want_bad += 1
        elif any(fields):
            want[(r.source_file, r.line_no)] = tuple(v if v != "" else None for v in fields)
    assert got == want and n_bad == want_bad


def test_csv_export_is_one_ordered_file_and_overwrites(spark, data_root, tmp):
    path = os.path.join(tmp, "report")
    data = os.path.join(data_root, "sf0.001")
    first = storage.report_csv_export(spark, data, path).collect()
    again = storage.report_csv_export(spark, data, path).collect()
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1 and first == again and len(first) == 5
    with open(os.path.join(path, parts[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "origin,total_thefts"
    totals = [int(x.split(",")[-1]) for x in lines[1:]]
    assert totals == sorted(totals, reverse=True)


def test_partitioned_write_replaces_only_rewritten_months(spark, data_root, tmp):
    path = os.path.join(tmp, "facts")
    data = os.path.join(data_root, "sf0.001")
    full = storage.partitioned_fact_write(spark, data, path)
    n = full.count()
    months = sorted(r.report_month for r in full.select("report_month").distinct().collect())
    first = full.filter(F.col("report_month") == months[0])
    n_first, sample = first.count(), first.limit(3).collect()
    storage.write_fact_table(spark.createDataFrame(sample, full.schema), path)
    after = storage.read_fact_table(spark, path)
    kept = after.filter(F.col("report_month") != months[0]).count()
    assert kept == n - n_first
    assert after.filter(F.col("report_month") == months[0]).count() == 3
    assert os.path.isdir(os.path.join(path, f"report_month={months[1]}"))


def test_document_table_prunes_partitions_and_keeps_files_on_drop(spark, data_root, tmp):
    data = os.path.join(data_root, "sf0.001")
    location = os.path.join(tmp, "documents")
    table = storage.document_table_load(spark, data, location)
    src = Tables(spark, data).document_records
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)
    part = table.filter(F.col("load_batch") == 1)
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load_batch" in plan and "load_batch=1" not in location
    assert part.count() == src.filter(F.col("load_batch") == 1).count()
    name = table._jdf.queryExecution().analyzed().toString()
    spark.sql("SHOW TABLES").collect()
    for t in spark.catalog.listTables():
        if t.name.startswith("document_records_"):
            spark.sql(f"DROP TABLE {t.name}")
    assert any(d.startswith("load_batch=") for d in os.listdir(location))
    assert name


def test_incremental_load_survives_a_stop(spark, data_root, tmp, monkeypatch):
    lines = Tables(spark, os.path.join(data_root, "sf0.001")).report_lines
    expected = sorted(map(tuple, ingest_lines(lines)[0].collect()), key=repr)
    cut = sorted(r.received_at for r in lines.select("received_at").distinct().collect())
    store = os.path.join(tmp, "store")
    # First arrival: files received up to the middle of the range.
    first = lines.filter(F.col("received_at") <= cut[len(cut) // 2])
    storage.load_new_files(first, store)

    # Second arrival: the run stops after writing data but before recording progress.
    from pyspark.sql import DataFrameWriter
    real_parquet = DataFrameWriter.parquet

    def stop_at_ledger(self, path, *args, **kwargs):
        if "/ledger/" in path:
            raise RuntimeError("stopped")
        return real_parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop_at_ledger)
    with pytest.raises(RuntimeError):
        storage.load_new_files(lines, store)
    monkeypatch.setattr(DataFrameWriter, "parquet", real_parquet)

    got = storage.load_new_files(lines, store)
    assert sorted(map(tuple, got.collect()), key=repr) == expected
    again = storage.load_new_files(lines, store)
    assert sorted(map(tuple, again.collect()), key=repr) == expected


def test_nightly_job_rerun_gives_the_same_outputs(spark, data_root, tmp):
    data = os.path.join(data_root, "sf0.001")
    out = os.path.join(tmp, "nightly")
    first = sorted(map(tuple, storage.theft_report_etl(spark, data, out).collect()), key=repr)
    names = sorted(os.listdir(out))
    again = sorted(map(tuple, storage.theft_report_etl(spark, data, out).collect()), key=repr)
    assert first == again and names == sorted(os.listdir(out))
    assert {"facts", "quarantine", "unmatched", "update_audit", "origin_report"} <= set(names)
    assert any(d.startswith("report_month=") for d in os.listdir(os.path.join(out, "facts")))
    csv = [f for f in os.listdir(os.path.join(out, "origin_report")) if f.startswith("part-")]
    assert len(csv) == 1
    problems = {r.problem for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert problems <= {"bad_count", "bad_year"} and problems


def test_incremental_load_survives_a_stop_while_writing_rows(spark, data_root, tmp, monkeypatch):
    lines = Tables(spark, os.path.join(data_root, "sf0.001")).report_lines
    expected = sorted(map(tuple, ingest_lines(lines)[0].collect()), key=repr)
    store = os.path.join(tmp, "store")
    from pyspark.sql import DataFrameWriter
    real = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if "/quarantine/" in path:
            raise RuntimeError("stopped")  # made-up stop between the two outputs
        return real(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(RuntimeError):
        storage.load_new_files(lines, store)
    monkeypatch.setattr(DataFrameWriter, "parquet", real)
    got = storage.load_new_files(lines, store)
    assert sorted(map(tuple, got.collect()), key=repr) == expected


def test_csv_export_writes_null_origin_as_an_empty_field(spark, tmp):
    report = spark.createDataFrame([("Eastland", 1605), (None, 795), ("", 5)],
                                   "origin string, total_thefts long")
    path = os.path.join(tmp, "report")
    back = storage.export_report_csv(report, path).collect()
    part = [f for f in os.listdir(path) if f.startswith("part-")][0]
    with open(os.path.join(path, part)) as fh:
        assert fh.read().splitlines()[:3] == ["origin,total_thefts", "Eastland,1605", ",795"]
    assert [(r.origin, r.total_thefts) for r in back][:2] == [("Eastland", 1605), (None, 795)]


LINES_SCHEMA = "source_file string, line_no int, line string, received_at timestamp"


def _export(name, *lines):
    """An invented export file."""
    return [(name, i + 1, line, dt.datetime(2020, 2, 3)) for i, line in enumerate(["State,Rank,Make/Model,Model Year,Thefts", *lines])]


def test_incremental_load_keeps_files_that_the_source_no_longer_holds(spark, tmp):
    a, b = (spark.createDataFrame(_export(f, f"North,1,{f},2001,5"), LINES_SCHEMA) for f in ("a.csv", "b.csv"))
    storage.load_new_files(a, f"{tmp}/store")
    storage.load_new_files(b, f"{tmp}/store")
    assert sorted(r.make_model for r in storage.load_new_files(b, f"{tmp}/store").collect()) == ["a.csv", "b.csv"]


def test_exports_to_origin_ranking(spark, tmp):
    lines = (_export("inbox/2020/01/N_1_202001.csv", 'North,1,Kumo Swift,2001," 1,200 "', "North,2,Arden Uno,2002,7", "broken;line", ",,,,")
             + _export("inbox/2020/02/S_202002.csv", "South,1,Kumo Arden,2001,30\r", "South,2,Orla,2001,n/a") + _export("other.csv", "East,1,Kumo Lite,2001,1"))
    brands = spark.createDataFrame([("Kumo", "Eastland"), ("Arden", None), ("Orla", "Midland")], "car_brand string, country_of_origin string")
    updates = spark.createDataFrame([(1, "N_1", dt.date(2020, 1, 1), "North", "2", "Arden Uno", "2002", "70", dt.datetime(2020, 3, 1))],
                                    "update_id long, agency string, report_month date, state string, rank string, make_model string, model_year string, thefts string, submitted_at timestamp")
    got = storage.rank_export_origins(spark.createDataFrame(lines, LINES_SCHEMA), brands, updates, tmp)
    assert [tuple(r) for r in got.collect()] == [(1, "Eastland", 1231, 2, 2), (2, None, 100, 2, 2), (3, "Midland", None, 1, 1)]
    assert [r.text for r in spark.read.parquet(f"{tmp}/quarantine").collect()] == ["broken;line"]


def test_nightly_job_drops_a_month_without_rows(spark, data_root, tmp):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    storage.run_theft_report_etl(t.theft_reports, t.brand_origins, t.theft_updates, f"{tmp}/rerun")
    month = t.theft_reports.agg(F.min("report_month")).first()[0]
    later = t.theft_reports.filter(F.col("report_month") > month)
    again = storage.run_theft_report_etl(later, t.brand_origins, t.theft_updates, f"{tmp}/rerun")
    fresh = storage.run_theft_report_etl(later, t.brand_origins, t.theft_updates, f"{tmp}/fresh")
    assert sorted(map(str, again.collect())) == sorted(map(str, fresh.collect()))


def test_problems_are_stored(spark, data_root, tmp):
    got = storage.validate_report_rows(spark, os.path.join(data_root, "sf0.001"), f"{tmp}/quarantine")
    stored = spark.read.parquet(f"{tmp}/quarantine")
    assert stored.count() == got.count() > 0


def test_reading_a_batch_leaves_the_document_table_as_it_is(spark, data_root, tmp):
    data = os.path.join(data_root, "sf0.001")
    stored = storage.document_table_load(spark, data, f"{tmp}/documents")
    batch = stored.agg(F.max("load_batch")).first()[0]
    before = {p: p.stat().st_mtime_ns for p in Path(tmp).rglob("*")}
    got = storage.document_partition_read(spark, data, batch, f"{tmp}/documents")
    assert sorted(map(str, got.collect())) == sorted(map(str, stored.filter(F.col("load_batch") == batch).collect())) != []
    assert {p: p.stat().st_mtime_ns for p in Path(tmp).rglob("*")} == before


def test_a_partition_gets_one_file_however_many_tasks_hold_its_rows(spark, tmp):
    rows = spark.range(1000).select("id", (F.col("id") % 3).alias("part")).repartition(8)
    write_partitioned(rows, f"{tmp}/parts", ["part"])
    assert spark.read.parquet(f"{tmp}/parts").count() == 1000
    assert [len(list(Path(f"{tmp}/parts/part={i}").glob("*.parquet"))) for i in range(3)] == [1, 1, 1]
