"""Saved daily return files, stored one text line per row, parsed into dated returns.

Line 1 of each file is its header. Every other line is trimmed of white space, a
trailing carriage return and a leading byte-order mark; blank lines and ``#``
comments are skipped. A data line is valid when it has exactly two comma-separated
fields, each trimmed of white space: an ISO ``yyyy-mm-dd`` calendar date and a finite decimal number (plain or
scientific notation). Invalid lines go to a quarantine table with their raw text.
Parsing is a per-row projection, so it runs fully in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import workspace

_EDGE = r"^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _parsed(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), _EDGE, "")
    fields = F.split(F.col("_text"), ",", -1)
    date_s = F.regexp_replace(F.element_at(F.col("_fields"), 1), _EDGE, "")
    value_s = F.regexp_replace(F.element_at(F.col("_fields"), 2), _EDGE, "")
    parsed_date = F.expr("try_to_date(_date_s, 'yyyy-MM-dd')")
    value = F.expr("try_cast(_value_s AS double)")
    return (lines
            .withColumn("_text", text)
            .filter(F.col("line_no") > 1)
            .filter((F.length("_text") > 0) & ~F.col("_text").startswith("#"))
            .withColumn("_fields", fields)
            .withColumn("_date_s", date_s)
            .withColumn("_value_s", value_s)
            .withColumn("ret_date", F.when(F.col("_date_s").rlike(_ISO_DATE), parsed_date))
            .withColumn("ret", F.when(F.col("_value_s").rlike(_NUMBER), value))
            .withColumn("_valid",
                        (F.size("_fields") == 2)
                        & F.col("ret_date").isNotNull()
                        & (F.date_format("ret_date", "yyyy-MM-dd") == F.col("_date_s"))
                        & F.col("ret").isNotNull()
                        & (F.abs("ret") < float("inf"))))


def parse_return_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into ``(returns, quarantine)``.

    returns: ``book_id, line_no, ret_date, ret``; quarantine: ``book_id, line_no, line``.
    """
    parsed = _parsed(lines)
    good = parsed.filter(F.col("_valid")).select("book_id", "line_no", "ret_date", "ret")
    bad = parsed.filter(~F.col("_valid")).select("book_id", "line_no", "line")
    return good, bad


def scan_return_files(lines: DataFrame) -> DataFrame:
    """Parse the lines, write the quarantine side table and return the valid returns."""
    good, bad = parse_return_lines(lines)
    workspace.write_table(bad, "return_files_quarantine")
    return good


def latest_line_per_date(returns: DataFrame) -> DataFrame:
    """One return per book and date: a date given twice takes the line with the higher number."""
    latest = returns.groupBy("book_id", "ret_date").agg(F.max(F.struct("line_no", "ret")).alias("v"))
    return latest.select("book_id", F.col("ret_date").alias("trade_date"), F.col("v.ret").alias("ret"))
