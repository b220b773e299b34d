"""CSV files, external ORC tables and partitioned table folders.

Readers always take an explicit schema; writers always say how existing
output is treated (replaced, or replaced per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True) -> DataFrame:
    """Read headed CSV as a schema-less reader would: every column a nullable string.

    Padding and quoted commas are kept; with ``schema`` the columns are typed instead.
    """
    reader = spark.read.option("header", header).option("sep", ",")
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with one headed CSV part file holding ``df``'s rows in order.

    ``coalesce(1)`` keeps the order of an already ordered, report-sized
    result without another shuffle; it is meant for small outputs only,
    since a single task writes everything.  NULL is written as an empty field.
    """
    (df.coalesce(1).write.mode("overwrite")
     .option("header", True).option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` with the rows of a partition in one task, so that it gets one file and not one from every task.

    Adaptive execution splits partitions that are too large for a task.
    """
    return df.hint("rebalance", *partition_by)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                      fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only partitions present in ``df``.

    Dynamic partition overwrite is set on this write alone, so the session's
    settings are untouched; other partitions in the folder are left as they are.
    """
    (by_partition(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def _ddl_type(t: T.DataType) -> str:
    return t.simpleString().upper()


def register_external_table(spark: SparkSession, name: str, schema: T.StructType,
                            partition_by: Sequence[str], location: str,
                            fmt: str = "ORC") -> DataFrame:
    """Declare an external, partitioned table over ``location`` and register its partitions.

    The table has a fixed schema and lives outside the warehouse, so
    dropping it keeps the files.  Partition folders already at the location
    are found by ``recoverPartitions``.
    """
    cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in schema.fields)
    parts = ", ".join(f"`{p}`" for p in partition_by)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt} "
              f"PARTITIONED BY ({parts}) LOCATION '{location}'")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


# Header of an export file and the report field each column holds, in file order.
EXPORT_COLUMNS = {"State": "state", "Rank": "rank", "Make/Model": "make_model",
                  "Model Year": "model_year", "Thefts": "thefts"}


def write_combined_exports(lines: DataFrame, path: str, files: int) -> None:
    """Replace ``path`` with at most ``files`` text files that hold many exports each, for ``read_export_files``.

    ``lines`` has ``source_file``, ``line_no`` and ``line``.  An export's lines
    stay together and in order.  Each is written as it is, after the export's
    name and the line's number there as two more fields.  Blank lines, which
    CSV readers skip, are left out and not counted.
    """
    broken = lines.select("source_file", "line_no", F.posexplode(F.split("line", "\r\n?|\n")).alias("part", "text"))
    order = Window.partitionBy("source_file").orderBy("line_no", "part")
    numbered = (broken.filter(F.col("text").rlike(r"[^\x00-\x20]")).repartition(files, "source_file")
                .withColumn("number", F.row_number().over(order)))
    padding = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    (numbered.select(F.concat_ws(",", F.to_csv(F.struct("source_file", "number"), padding), "text").alias("value"))
     .write.mode("overwrite").text(path))


def read_export_files(spark: SparkSession, path: str, combined: bool = False) -> DataFrame:
    """Read a folder of headed CSV export files as raw report rows.

    Every field is a nullable string exactly as Spark's CSV reader returns it
    (padding and quoted commas kept; an empty field is NULL).  Each export's
    own first line is its header.  Files are expected under
    ``source_file=<name>/`` folders, so the export name comes back as a
    partition value without a per-row file-name lookup.

    With a file for each small export, most of the time goes into listing and
    opening files.  ``combined`` reads those of ``write_combined_exports``
    instead, whose number does not follow that of the exports.
    """
    fields = [T.StructField(h, T.StringType()) for h in EXPORT_COLUMNS]
    name = T.StructField("source_file", T.StringType())
    if combined:
        schema = T.StructType([name, T.StructField("number", T.IntegerType()), *fields])
        raw = read_csv(spark, path, schema, header=False).filter("number > 1")
    else:
        raw = read_csv(spark, path, T.StructType([*fields, name]))
    return raw.select("source_file", *[F.col(f"`{h}`").alias(c) for h, c in EXPORT_COLUMNS.items()])
