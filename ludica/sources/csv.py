"""CSV export and import of tables (the games table in particular) for outside tools.

Lists are written as JSON arrays of strings and dates as yyyy-MM-dd; fields holding commas, quotes or line
breaks are quoted with doubled quotes; null is an empty unquoted field. White space is never trimmed, so the
table reads back equal, row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Stands for null while reading, so the parser reports unquoted empty fields as this marker (turned into
# null) and quoted empty fields as empty strings.
_NEVER_A_FIELD = "\u0001"



def _to_text(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c).alias(field.name)
    if isinstance(field.dataType, T.DateType):
        return F.date_format(c, "yyyy-MM-dd").alias(field.name)
    return c.cast("string").alias(field.name)


def _from_text(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.from_json(c, field.dataType).alias(field.name)
    if isinstance(field.dataType, T.DateType):
        return F.to_date(c, "yyyy-MM-dd").alias(field.name)
    return c.cast(field.dataType).alias(field.name)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write any table as a CSV folder with a header; nested values as JSON, dates as yyyy-MM-dd."""
    df.select(*[_to_text(f) for f in df.schema.fields]).write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv_table`` back with its declared ``schema``."""
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    # Only an unquoted empty field is null; a quoted empty field ("") is an empty string.
    raw = spark.read.schema(as_text).options(**_OPTIONS).option("multiLine", "true") \
        .option("nullValue", _NEVER_A_FIELD).option("emptyValue", "").csv(path)
    return raw.select(*[_from_text(f) for f in schema.fields])


GAMES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("tags", T.ArrayType(T.StringType())), T.StructField("price", T.DoubleType()),
    T.StructField("release_date", T.DateType()), T.StructField("developer", T.StringType()),
])


def write_games_csv(games: DataFrame, path: str) -> None:
    """Write the games table as a CSV folder with a header row."""
    write_csv_table(games.select(*GAMES_SCHEMA.fieldNames()), path)


def read_games_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a games CSV folder back with the games schema."""
    return read_csv_table(spark, path, GAMES_SCHEMA)
