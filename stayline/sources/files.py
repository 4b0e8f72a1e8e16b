"""Readers for the raw file formats the jobs accept besides Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import PLAY_RECORDS_SCHEMA, SHOW_ENTRIES_SCHEMA, WATCH_EVENTS_SCHEMA


def read_play_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless play log by position, in the shape of ``play_records``.

    Short records end in nulls and fields after the fifth are ignored. Quoted
    fields may hold commas, line breaks and doubled quotes. Because of the line
    breaks one task reads a whole file, so deliver a large log in many files.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in PLAY_RECORDS_SCHEMA])
    records = spark.read.csv(path, schema=text, quote='"', escape='"', multiLine=True, mode="PERMISSIVE")
    return records.withColumn("user_id", F.trim("user_id").try_cast("bigint"))


#: How a value of each type is written: whole numbers as digits, times to the second or finer.
TEXT_FORMS = {
    T.LongType(): r"^[+-]?[0-9]+$",
    T.DoubleType(): r"^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$",
    T.TimestampNTZType(): r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$",
}


def typed(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Give columns of text the types of ``schema``.

    Nulls stay null. A text that is no value of its column's type fails the job
    with the column's name; it never becomes null or another value.
    """
    def value(field: T.StructField):
        text = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            return text
        read = F.when(text.rlike(TEXT_FORMS[field.dataType]), text.try_cast(field.dataType))
        refused = F.raise_error(F.concat(F.lit(f"column {field.name} takes {field.dataType.simpleString()}, not "), text))
        return F.when(text.isNull() | read.isNotNull(), read).otherwise(refused.cast(field.dataType)).alias(field.name)
    return rows.select(*[value(f) for f in schema])


def read_watch_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a viewing log whose columns were all delivered as text."""
    return typed(spark.read.parquet(path), WATCH_EVENTS_SCHEMA)


def read_catalog_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON catalog documents in the shape of ``show_entries``.

    A document is an object whose ``data`` list holds the entries; its other fields
    are ignored. A document that is not valid JSON or has no such list fails the
    job. One task reads a document, and its entries are spread before further work.
    """
    document = T.StructType([T.StructField("data", T.ArrayType(SHOW_ENTRIES_SCHEMA))])
    documents = spark.read.json(path, schema=document, multiLine=True, mode="FAILFAST")
    missing = F.raise_error(F.lit("a catalog document has no data list"))
    entries = F.when(F.col("data").isNotNull(), F.col("data")).otherwise(missing)
    return documents.select(F.explode(entries).alias("entry")).select("entry.*").repartition("entry_id")
