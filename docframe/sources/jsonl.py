"""JSON Lines sources with a declared schema.

Bulk loads never infer a schema: the declared schema is applied while parsing,
so a type drift in the files cannot silently change the collection. Lines that
are not JSON objects are kept aside with their raw text in a quarantine table
instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Timestamp layout used for JSON written and read by the library: microseconds kept.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> tuple[DataFrame, DataFrame]:
    """Parse JSON Lines under ``path`` with ``schema``.

    Returns ``(documents, rejected)``. A line is a document when it parses as
    a JSON object whose fields have the declared types; every other line
    (truncated JSON, plain text, a bare array or scalar, a blank line) goes to
    ``rejected`` as ``raw_line``. Fields missing from a line read as null.
    """
    declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    lines = spark.read.text(path)
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json("value")).startswith("OBJECT"), F.lit(False))
    lines = lines.withColumn("__object", is_object)
    checked = T.StructType([*declared.fields, T.StructField("__malformed", T.StringType())])
    doc = F.from_json("value", checked, {"timestampFormat": JSON_TIMESTAMP, "columnNameOfCorruptRecord": "__malformed"})
    lines = lines.withColumn("d", F.when(F.col("__object"), doc))
    valid = F.col("__object") & F.col("d.__malformed").isNull()
    documents = lines.where(valid).select("d.*").drop("__malformed")
    rejected = lines.where(~valid).select(F.col("value").alias("raw_line"))
    return documents, rejected


def write_json_lines(df: DataFrame, path: str, compression: str | None = "gzip") -> None:
    """Write ``df`` as JSON Lines (null fields omitted, microsecond timestamps)."""
    writer = df.write.option("timestampFormat", JSON_TIMESTAMP).option("ignoreNullFields", "true")
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)
