"""Copying tables to and from a relational database over JDBC.

Reads are split into ``num_partitions`` ranges of a numeric column so that executors fetch
in parallel instead of one connection reading the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table, partitioned on ``column`` between the bounds when given."""
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=props,
    )


def write_jdbc(
    df: DataFrame, url: str, table: str, mode: str = "errorifexists", properties: Mapping[str, str] | None = None
) -> None:
    """Write a DataFrame to a database table, one connection per partition."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
