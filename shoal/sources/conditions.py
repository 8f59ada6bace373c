"""Parse the conditions CSV format: one unquoted line per diagnosis. Header lines may appear anywhere."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.text import (
    evaluate_once,
    identifier,
    integer,
    iso_date,
    null_if_empty,
)
from shoal.sources.lines import OK, read_text

# The expected CSV header, and the status assigned to lines that match it.
HEADER_LINE = "START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION"
HEADER = "header"
RECORD_COLUMNS = [
    "start_date",
    "stop_date",
    "patient",
    "encounter",
    "code",
    "description",
]


def parse_condition_lines(
    lines: DataFrame, parse_code: Callable[[Column], Column] = identifier
) -> DataFrame:
    """Parse the ``line`` column, adding ``status`` and the typed record columns.

    The status is the first match among 'header', 'short' (fewer than five fields), 'no_patient', 'bad_code' and
    'ok'. Record columns are null unless the status is 'ok'. Invalid dates become null without rejecting the line.
    The description is the rest of the line, including any commas.
    """
    start, stop, patient, encounter, raw_code, description = (
        F.get("_fields", index) for index in range(6)
    )
    code = F.col("_code")
    status = (
        F.when(F.col("line") == HEADER_LINE, HEADER)
        .when(raw_code.isNull(), "short")
        .when(patient == "", "no_patient")
        .when(code.isNull(), "bad_code")
        .otherwise(OK)
    )
    values = (
        iso_date(start),
        iso_date(stop),
        patient,
        null_if_empty(encounter),
        code,
        null_if_empty(description),
    )
    is_ok = F.col("status") == OK
    return (
        lines.withColumn(
            "_fields", evaluate_once(F.split("line", ",", len(RECORD_COLUMNS)))
        )
        .withColumn("_code", evaluate_once(parse_code(F.trim(raw_code))))
        .withColumn("status", status)
        .withColumns(
            {name: F.when(is_ok, value) for name, value in zip(RECORD_COLUMNS, values)}
        )
        .drop("_fields", "_code")
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop all header lines, regardless of position."""
    return lines.filter(F.col("line") != HEADER_LINE)


def read_conditions(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse conditions CSV files, keeping rejected lines. Any 64-bit integer is a valid code."""
    return parse_condition_lines(
        drop_headers(read_text(spark, path)), parse_code=integer
    )


def filter_valid_diagnoses(conditions: DataFrame) -> DataFrame:
    """Return the records with a non-null patient and code."""
    return conditions.filter("patient IS NOT NULL AND code IS NOT NULL")


def to_basket_records(conditions: DataFrame) -> DataFrame:
    """Map valid diagnoses to the basket operators' schema: patient as ``basket_id`` and code as ``item``."""
    return filter_valid_diagnoses(conditions).selectExpr(
        "patient AS basket_id", "code AS item"
    )
