"""Parse raw export-file lines into the five report fields, with a quarantine.

Each ``source_file``'s lines form one CSV file whose first line is the
header.  A line is split with one anchored regular expression, evaluated in
the JVM: five fields separated by commas, where a field is either a quoted
string (commas allowed, a doubled quote stands for one quote) or unquoted
text without commas or quotes.  Anything else (another field count, an
unclosed or stray quote) goes to quarantine with its text.  Because the rule
is per line, parsing is a narrow map: no shuffle, and a file of any size
splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefuse.sources.tables import REPORT_FIELDS

# One field: a quoted string with doubled inner quotes, or unquoted text.
# Possessive quantifiers keep matching linear on long lines.
_FIELD = r'("(?:[^"]|"")*+"|[^,"]*+)'
LINE_PATTERN = r"\A" + ",".join([_FIELD] * 5) + r"\z"
# Blank lines and lines of only commas carry no data and are skipped.
_EMPTY_LINE = r"\A,*\z"


def _text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def _field(text: Column, i: int) -> Column:
    """Field ``i`` of a well-formed line: quotes removed, doubled quotes undone, empty as NULL."""
    f = F.regexp_extract(text, LINE_PATTERN, i)
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    value = F.when(f.startswith('"'), inner).otherwise(f)
    return F.when(value != F.lit(""), value)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines of ``lines`` tagged ``ok`` or ``malformed``; header and empty lines dropped.

    ``lines`` has ``source_file``, ``line_no``, ``line`` and ``received_at``.
    The result adds ``_text`` (the line without its trailing CR) and ``_status``.
    """
    text = _text(F.col("line"))
    data = (lines.filter(F.col("line_no") > 1)
            .withColumn("_text", text)
            .filter(~F.col("_text").rlike(_EMPTY_LINE)))
    return data.withColumn(
        "_status", F.when(F.col("_text").rlike(LINE_PATTERN), "ok").otherwise("malformed"))


def parsed_lines(classified: DataFrame) -> DataFrame:
    """Report rows of well-formed lines: the five raw fields, quotes removed, empty as NULL."""
    ok = classified.filter(F.col("_status") == "ok")
    fields = [_field(F.col("_text"), i + 1).alias(name) for i, name in enumerate(REPORT_FIELDS)]
    rows = ok.select("source_file", "line_no", "received_at", *fields)
    return rows.filter(F.coalesce(*[F.col(c) for c in REPORT_FIELDS]).isNotNull())


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Malformed lines with their text and a reason."""
    bad = classified.filter(F.col("_status") == "malformed")
    return bad.select("source_file", "line_no", "received_at", F.col("line").alias("text"),
                      F.lit("not five CSV fields or unbalanced quotes").alias("reason"))


def ingest_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report rows, quarantined lines) for raw export lines."""
    classified = classify_lines(lines)
    return parsed_lines(classified), quarantined_lines(classified)


def agency_and_month(file: str) -> tuple[Column, Column]:
    """Agency and report month (its first day) from the column ``file`` with names like ``inbox/2015/09/AGENCY_201509.csv``.

    Folders are ignored.  Another form of name gives NULL for both.
    """
    name = F.substring_index(file, "/", -1)
    pattern = r"(?s)\A(.+)_([0-9]{4})(0[1-9]|1[0-2])\.csv\z"

    def part(i: int) -> Column:
        return F.when(name.rlike(pattern), F.regexp_extract(name, pattern, i))

    return part(1), F.concat(part(2), F.lit("-"), part(3), F.lit("-01")).try_cast("date")
