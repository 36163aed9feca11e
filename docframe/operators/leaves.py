"""Comparison of nested documents leaf by leaf.

A leaf is a scalar or an empty array; its path joins field names and array
positions from the top by ``.``, as update events write it
(``lines.0.price``). Null fields count as absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LEAVES = "array<struct<path:string,value:string>>"


def leaves(value: Column, dtype: T.DataType, path: Column | None = None) -> Column:
    """The leaves of a document as ``(path, value as text)``, ``[]`` for an empty array."""
    below = lambda name: name if path is None else F.concat(path, F.lit("."), name)
    none = F.array().cast(_LEAVES)
    if isinstance(dtype, T.StructType):
        return F.concat(none, *[leaves(value[f.name], f.dataType, below(F.lit(f.name))) for f in dtype.fields])
    if isinstance(dtype, T.MapType):
        members = F.transform(F.map_entries(value), lambda e: leaves(e["value"], dtype.valueType, below(e["key"].cast("string"))))
        return F.coalesce(F.flatten(members), none)
    own = lambda text: F.array(F.struct(path.alias("path"), text.alias("value")))
    if isinstance(dtype, T.ArrayType):
        elements = F.transform(value, lambda e, i: leaves(e, dtype.elementType, below(i.cast("string"))))
        return F.when(F.size(value) == 0, own(F.lit("[]"))).when(value.isNotNull(), F.flatten(elements)).otherwise(none)
    return F.when(value.isNotNull(), own(value.cast("string"))).otherwise(none)


def leaf_updates(before: DataFrame, after: DataFrame, key: str = "_id") -> DataFrame:
    """What an update event says of every document that differs between two
    versions: ``key, path, change, value``.

    ``change`` is ``updated``, with the new ``value`` as text, or ``removed``
    where the new version lacks the leaf. Removing and setting these leaves in
    the old document gives the new one. The versions may differ in schema; a
    document in only one of them has all its leaves updated or removed.
    """
    def flat(version: DataFrame, name: str) -> DataFrame:
        rest = T.StructType([f for f in version.schema.fields if f.name != key])
        return version.select(key, leaves(F.struct(*[F.col(f"`{f.name}`") for f in rest.fields]), rest).alias(name)) if rest.fields \
            else version.select(key, F.array().cast(_LEAVES).alias(name))

    both = flat(before, "__old").join(flat(after, "__new"), key, "full").where(~F.col("__old").eqNullSafe(F.col("__new")))
    none = F.lit(None).cast("string")
    sides = F.concat(F.transform(F.coalesce("__old", F.array().cast(_LEAVES)), lambda l: F.struct(l["path"].alias("path"), l["value"].alias("old"), none.alias("new"))),
                     F.transform(F.coalesce("__new", F.array().cast(_LEAVES)), lambda l: F.struct(l["path"].alias("path"), none.alias("old"), l["value"].alias("new"))))
    rows = both.select(key, F.explode(sides).alias("l")).groupBy(key, "l.path").agg(F.max("l.old").alias("old"), F.max("l.new").alias("new"))
    return rows.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        key, "path", F.when(F.col("new").isNull(), "removed").otherwise("updated").alias("change"), F.col("new").alias("value"))
