"""Tables as text lines for a relational database's bulk load, and back.

A line holds a row's values between tabs. NULL is ``\\N``; in text, backslash, tab, line feed
and carriage return are written as two characters each, so that every row is one physical
line and nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxfield.functions.calendar import format_date, format_datetime

#: Characters that text may not hold as they are, and what is written for them.
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}
NULL = "\\N"


def _written(name: str, kind: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(kind, T.StringType):
        c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
        for plain, escaped in ESCAPES.items():
            c = F.replace(c, F.lit(plain), F.lit(escaped))
    elif isinstance(kind, T.DateType):
        c = format_date(c)
    elif isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        c = format_datetime(c)
    return F.coalesce(c.cast("string"), F.lit(NULL))


def to_lines(table: DataFrame) -> DataFrame:
    """One ``line`` for each row, its values in column order."""
    return table.select(F.concat_ws("\t", *[_written(f.name, f.dataType) for f in table.schema.fields]).alias("line"))


def _restored(text: Column, kind: T.DataType) -> Column:
    value = F.when(text != NULL, text)
    if isinstance(kind, T.StringType):
        # Between two escaped backslashes, a backslash can only start another escape.
        def plain(part: Column) -> Column:
            for character, escaped in ESCAPES.items():
                part = F.replace(part, F.lit(escaped), F.lit(character))
            return part

        return F.array_join(F.transform(F.split(value, r"\\\\"), plain), "\\")
    return value.cast(kind)


def from_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows that :func:`to_lines` wrote."""
    values = F.split("line", "\t")
    return lines.select(*[_restored(values[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def write_lines(table: DataFrame, folder: str) -> None:
    """Writes the lines of ``table`` as UTF-8 text files in a new folder."""
    to_lines(table).write.option("lineSep", "\n").text(folder)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")
