"""Declared schemas of the input tables and a reader that enforces them.

Report fields are declared as strings, as a schema-less CSV reader would give
them; parsing happens later, in the open, with the rules in
``tablefuse.functions``.  Declaring the schema avoids inference scans and makes
a changed upstream type fail at the scan instead of deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS, DT, B = T.TimestampType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The five report fields of an export line, in file order.
REPORT_FIELDS = ["state", "rank", "make_model", "model_year", "thefts"]

SCHEMAS: dict[str, T.StructType] = {
    "theft_reports": _schema(
        ("source_file", S), ("line_no", I), ("agency", S), ("report_month", DT),
        ("loaded_at", TS), ("state", S), ("rank", S), ("make_model", S),
        ("model_year", S), ("thefts", S),
    ),
    "report_lines": _schema(
        ("source_file", S), ("line_no", I), ("line", S), ("received_at", TS),
    ),
    "brand_origins": _schema(("car_brand", S), ("country_of_origin", S)),
    "model_patterns": _schema(
        ("pattern_id", L), ("pattern", S), ("car_brand", S),
        ("country_of_origin", S), ("added_on", TS),
    ),
    "theft_updates": _schema(
        ("update_id", L), ("agency", S), ("report_month", DT), ("state", S),
        ("rank", S), ("make_model", S), ("model_year", S), ("thefts", S),
        ("submitted_at", TS),
    ),
    "document_records": _schema(
        ("id", L), ("prospect_id", D), ("brand_id", I), ("position_id", I),
        ("s3_path", S), ("is_shared_path", B), ("document_lookup_id", I),
        ("document_lookup_set_id", I), ("document_lookup_set_template", S),
        ("document_set_id", I), ("document_set_name", S),
        ("state_changed_on", TS), ("load_batch", I),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """The input tables of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
