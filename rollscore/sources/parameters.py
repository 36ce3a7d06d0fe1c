"""Helpers to collect and create small parameter tables, such as calendars and run requests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_PARAMETER_ROWS = 100_000


def collect_parameter_rows(df: DataFrame) -> list[Row]:
    """Collect a parameter table to the driver, raising if it exceeds ``MAX_PARAMETER_ROWS``."""
    rows = df.take(MAX_PARAMETER_ROWS + 1)
    if len(rows) > MAX_PARAMETER_ROWS:
        raise ValueError(
            f"more than {MAX_PARAMETER_ROWS} rows of parameters in {df.columns}"
        )
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
