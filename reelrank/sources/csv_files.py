"""Lossless reading and writing of RFC 4180 CSV."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType


def _has_multiline_values(spark: SparkSession, path: str) -> bool:
    """Return whether any quoted value spans lines. Only then must each file be read by a single task."""
    n_quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).filter(n_quotes % 2 == 1).isEmpty()


def _cast_or_fail(raw_col: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return raw_col
    normalized_col = (
        F.regexp_replace(raw_col, r"\.0+\z", "")
        if isinstance(field.dataType, IntegralType)
        else raw_col
    )
    error_message = F.concat(
        F.lit(f"{field.name} must be of type {field.dataType.simpleString()}, not "),
        raw_col,
    )
    cast_error = F.when(raw_col != "", F.raise_error(error_message))
    return F.coalesce(
        raw_col.try_cast(field.dataType),
        normalized_col.try_cast(field.dataType),
        cast_error,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` by header name, in any order, raising an error if one is missing.

    An unquoted empty field is null and a quoted one is an empty string. Values that cannot be cast raise an error,
    but integers may be written like ``72.0``, as exporters do for columns with nulls. All files need the same header.
    """
    # Spark treats ``nullValue`` as null in addition to empty fields, so use a sentinel that no file contains.
    options = {
        "header": True,
        "escape": '"',
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    if _has_multiline_values(spark, path):
        # Set the line separator explicitly; auto-detection would also rewrite line endings inside values.
        options |= {"multiLine": True, "lineSep": "\n"}
    raw_df = spark.read.csv(path, **options)
    header, cols_by_name = raw_df.columns, {}
    for index, name in enumerate(header):
        raw_col = F.col(f"_{index}")
        if name.endswith("\r"):
            raw_col = F.when(raw_col != "\r", F.regexp_replace(raw_col, r"\r\z", ""))
        cols_by_name[name.removesuffix("\r")] = raw_col
    if missing := [name for name in schema.names if name not in cols_by_name]:
        raise ValueError(f"the header of {path} lacks the columns {missing}")
    positional_df = raw_df.toDF(*(f"_{index}" for index in range(len(header))))
    return positional_df.select(
        [
            _cast_or_fail(cols_by_name[field.name], field).alias(field.name)
            for field in schema
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files that ``read_csv`` reads back unchanged."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
