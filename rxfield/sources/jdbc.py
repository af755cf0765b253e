"""Reading a table from a relational database over JDBC, split into parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxfield.schemas import spec


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    *,
    properties: dict[str, str] | None = None,
    table: str | None = None,
    num_partitions: int = 1,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """All rows of a table over JDBC, cast to its declared schema.

    With ``num_partitions`` above 1 and ``bounds`` (the smallest and largest key),
    the read is split into key ranges that executors fetch in parallel; the ranges
    only split the work and never drop rows outside the bounds. Connection settings
    (user, password, driver) come from ``properties``; nothing is hard-coded.
    """
    s = spec(name)
    reader = spark.read
    props = dict(properties or {})
    source = table or s.target_name
    if num_partitions > 1 and bounds and s.primary_key:
        df = reader.jdbc(
            url,
            source,
            column=s.primary_key,
            lowerBound=bounds[0],
            upperBound=bounds[1],
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = reader.jdbc(url, source, properties=props)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in s.schema.fields])
