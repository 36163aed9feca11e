"""Documents without a declared schema, kept whole in a variant column.

Values keep the type they have in the JSON text, and each document may have its
own shape. The schema is found from the data: every path with the types that
its values take.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def load_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of JSON Lines files, a variant ``document`` each."""
    return spark.read.option("singleVariantColumn", "document").json(path)


def typed_paths(value: object, path: str = "") -> Iterator[tuple[str, str]]:
    """``(path, type)`` of a parsed JSON value and of all that it holds; ``[]``
    behind an array's path stands for its elements."""
    if path:
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        yield path, kind
    if isinstance(value, dict):
        for name, member in value.items():
            yield from typed_paths(member, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for element in value:
            yield from typed_paths(element, f"{path}[]")


def document_schema(documents: DataFrame, column: str = "document") -> DataFrame:
    """``path``, ``type`` and the number of ``documents`` with such a value there.

    Each task counts what it reads, so only paths are shuffled, not values.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(set(typed_paths(json.loads(text.as_py() or "{}"))))
            if len(found) > 200_000:
                yield rows(found)
                found.clear()
        yield rows(found)

    def rows(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.string()), pa.array([t for _, t in found], pa.string()),
                                           pa.array(list(found.values()), pa.int64())], ["path", "type", "documents"])

    return documents.select(F.to_json(column)).mapInArrow(count, "path string, type string, documents long") \
        .groupBy("path", "type").agg(F.sum("documents").alias("documents"))


def patched(target: object, patch: object) -> object:
    """``target`` after a JSON merge patch (RFC 7396)."""
    if not isinstance(patch, dict):
        return patch
    out = dict(target) if isinstance(target, dict) else {}
    for name, value in patch.items():
        if value is None:
            out.pop(name, None)
        else:
            out[name] = patched(out.get(name), value)
    return out


def _text(value: object) -> str:
    """JSON text; decimal numbers keep all their digits."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_text, value)) + "]"
    return str(value) if isinstance(value, Decimal) else json.dumps(value)


def merge_patch(target: Column, patch: Column) -> Column:
    """``target`` overlaid with ``patch``, both variants of any shape.

    The shapes may differ from row to row: members that the patch names are
    replaced, those it sets to JSON null removed, all others kept, at every
    depth. A null ``patch`` leaves the document as it is; a null ``target`` counts
    as an empty document.
    """
    @F.pandas_udf("string")
    def overlay(targets: pd.Series, patches: pd.Series) -> pd.Series:
        read = lambda text: None if text is None else json.loads(text, parse_float=Decimal)
        return pd.Series([_text(patched(read(t), read(p))) for t, p in zip(targets, patches)], dtype=object)

    # Rows without a patch do not depend on what the function makes of them.
    given = F.coalesce(F.to_json(patch), F.lit("{}"))
    return F.when(patch.isNull(), target).otherwise(F.parse_json(overlay(F.to_json(target), given)))
