"""Helpers for normalising DataFrame columns and conforming them to a schema."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructType


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column.

    Spark orders NaN above all numbers, so it would pass every ``>`` threshold. It also propagates through means.
    Sources apply this on ingestion, and the rest of the library relies on that.
    """
    return df.selectExpr(
        *(
            (
                f"nanvl(`{field.name}`, NULL) AS `{field.name}`"
                if isinstance(field.dataType, DoubleType)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to ``schema`` by name, filling missing columns with null and dropping extra ones."""
    existing_columns = {name.lower() for name in df.columns}
    source_exprs = (
        f"`{name}`" if name.lower() in existing_columns else "NULL"
        for name in schema.names
    )
    return df.selectExpr(
        *(
            f"CAST({source_expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for source_expr, field in zip(source_exprs, schema, strict=True)
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
