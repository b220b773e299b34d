"""Resolving redelivered and repeated export files.

An export file may be delivered more than once under the same name; the
latest delivery replaces the earlier ones entirely, and a delivery can also
arrive twice unchanged, which repeats whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefuse.functions import all_null


# A file with more rows than this is split across several tasks.
HOT_FILE_ROWS = 2_000_000


def latest_deliveries(rows: DataFrame, file_col: str = "source_file",
                      time_col: str = "loaded_at") -> DataFrame:
    """One row per file with the time of its latest delivery and its row count.

    A plain grouped max and count: partial aggregation collapses every
    file's rows on the map side, so a file holding a large share of the rows
    costs one row per task in the shuffle.
    """
    return rows.groupBy(file_col).agg(F.max(time_col).alias("latest_" + time_col),
                                      F.count(F.lit(1)).alias("_rows"))


def current_rows(rows: DataFrame, fields: list[str], file_col: str = "source_file",
                 time_col: str = "loaded_at", line_col: str = "line_no",
                 hot_file_rows: int = HOT_FILE_ROWS) -> DataFrame:
    """The current copy of each line.

    Keeps only rows of each file's latest delivery (a later delivery replaces
    the earlier one even when it has fewer lines), drops lines whose ``fields``
    are all NULL, and collapses repeated rows so that one row per
    (file, line) remains.  Rows equal in file, time and line are copies, so
    keying the de-duplication on those columns keeps any one copy; it also
    lets the optimizer prune every column a caller does not use before the
    shuffle, instead of moving whole rows.

    Plan: one wide shuffle.  The latest-delivery table is joined back with a
    left semi join; the de-duplication is keyed on the join keys plus the
    line, so the join's hash partitioning already satisfies it.  The join
    looks up its few rows per file in a hash table, so that the wide rows are
    sorted once, for the de-duplication, and not held in memory twice.

    Hot files: a file with more than ``hot_file_rows`` rows is split into
    ``rows / hot_file_rows`` salts by a hash of
    the line number, and its latest-delivery row is repeated once per salt,
    so the join and the de-duplication of that file run in that many tasks.
    The list of hot files has at most total rows / ``hot_file_rows`` entries,
    which bounds the broadcast that tells each row its file's split; ordinary
    files get split 1 and the same plan.
    """
    latest = latest_deliveries(rows, file_col, time_col)
    latest_time = F.col("latest_" + time_col)
    # Both branches below read the same two aggregate columns, so the
    # per-file aggregation is planned once and its exchange reused.
    split = F.ceil(F.col("_rows") / F.lit(hot_file_rows)).cast("int")
    hot = (latest.filter((F.col("_rows") > hot_file_rows) & latest_time.isNotNull())
           .select(F.col(file_col).alias("_hot_file"), split.alias("_split")))
    tagged = (rows.join(F.broadcast(hot), rows[file_col] == hot["_hot_file"], "left")
              .withColumn("_salt", F.pmod(F.xxhash64(line_col),
                                          F.coalesce(F.col("_split"), F.lit(1))).cast("int"))
              .drop("_hot_file", "_split"))
    targets = latest.select(F.col(file_col).alias("_file"), latest_time.alias("_time"),
                            F.explode(F.sequence(F.lit(0), split - 1)).alias("_t_salt"))
    kept = tagged.join(
        targets.hint("shuffle_hash"),
        (tagged[file_col] == targets["_file"]) & (tagged[time_col] == targets["_time"])
        & (tagged["_salt"] == targets["_t_salt"]),
        "left_semi",
    )
    return (kept.filter(~all_null(*fields))
            .dropDuplicates([file_col, time_col, "_salt", line_col]).drop("_salt"))
