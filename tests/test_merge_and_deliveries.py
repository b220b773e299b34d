import datetime as dt

from tablefuse.operators.deliveries import current_rows
from tablefuse.operators.merge import apply_updates, latest_per_key

T0 = dt.datetime(2020, 1, 5, 10, 0, 0)
T1 = dt.datetime(2020, 2, 7, 10, 0, 0)


def test_latest_per_key_orders_by_time_then_id(spark):
    rows = [("k", 1, 10, T0), ("k", 2, 20, T1), ("k", 3, 30, T1), ("k", 3, 30, T1), ("j", 9, 5, T0)]
    df = spark.createDataFrame(rows, "key string, id long, v long, at timestamp")
    got = {r.key: (r.id, r.v) for r in latest_per_key(df, ["key"], ["at", "id"], ["id", "v"]).collect()}
    assert got == {"k": (3, 30), "j": (9, 5)}


def test_apply_updates_is_update_only_and_idempotent(spark):
    base = spark.createDataFrame([(1, "a", 5), (2, "b", 7), (3, None, 9), (4, "a", None)],
                                 "id int, key string, v long")
    upd = spark.createDataFrame([("a", 50), ("z", 1), (None, 99)], "key string, nv long")
    once = apply_updates(base, upd, ["key"], "v", "nv", flag="hit")
    got = sorted(tuple(r) for r in once.collect())
    assert got == [(1, "a", 50, True), (2, "b", 7, False), (3, None, 9, False), (4, "a", 50, True)]
    twice = apply_updates(once.drop("hit"), upd, ["key"], "v", "nv")
    assert sorted(tuple(r) for r in twice.collect()) == sorted(t[:3] for t in got)


def test_current_rows_keeps_latest_delivery_whole(spark):
    # Invented deliveries: file f was sent twice, the second time with fewer lines;
    # file g arrived twice unchanged (copies) and ends with an all-empty line.
    rows = [
        ("f", 1, T0, "x", "1"), ("f", 2, T0, "y", "2"), ("f", 3, T0, "z", "3"),
        ("f", 1, T1, "x", "10"), ("f", 2, T1, "y", "20"),
        ("g", 1, T0, "p", "4"), ("g", 1, T0, "p", "4"), ("g", 2, T0, None, None),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no int, loaded_at timestamp, a string, b string")
    got = sorted((r.source_file, r.line_no, r.b) for r in current_rows(df, ["a", "b"]).collect())
    assert got == [("f", 1, "10"), ("f", 2, "20"), ("g", 1, "4")]
    again = current_rows(current_rows(df, ["a", "b"]), ["a", "b"])
    assert sorted((r.source_file, r.line_no, r.b) for r in again.collect()) == got


def test_hot_files_are_split_without_changing_rows(spark):
    # Invented file "big" with many lines and a repeated delivery, plus copies.
    rows = [("big", n, T1, f"m{n}", str(n)) for n in range(1, 200)]
    rows += [("big", n, T0, "old", "1") for n in range(1, 250)]
    rows += [("big", 7, T1, "m7", "7"), ("small", 1, T0, "x", "1")]
    df = spark.createDataFrame(rows, "source_file string, line_no int, loaded_at timestamp, a string, b string")
    plain = sorted(map(tuple, current_rows(df, ["a", "b"]).collect()))
    split = current_rows(df, ["a", "b"], hot_file_rows=10)
    assert sorted(map(tuple, split.collect())) == plain
    assert len(plain) == 200 and "_salt" not in split.columns
