"""Document reshaping on nested rows: unwind, set and unset dotted paths, drop a
field inside every element of an array, find-one, truthiness, null-safe
membership and merge patch.

Every helper builds Spark column expressions from the DataFrame's schema (read
on the driver, never the data), so the work stays in whole-stage generated
code on the executors. Paths are dotted (``"meta.mapping.atlas"``); a path
step through an array of structs applies to every element.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _field(dtype: T.DataType, name: str) -> T.StructField | None:
    if isinstance(dtype, T.StructType) and name in dtype.fieldNames():
        return dtype[name]
    return None


def null_struct(dtype: T.StructType) -> Column:
    """A struct of ``dtype`` whose fields are all null (the empty document ``{}``
    of that shape)."""
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in dtype.fields])


# --- unwind ---------------------------------------------------------------------

def unwind(df: DataFrame, column: str, *, preserve_null_and_empty: bool = True,
           index_as: str | None = None) -> DataFrame:
    """One row per element of the top-level array ``column``, which then holds
    the element.

    With ``preserve_null_and_empty`` a document whose array is null or empty
    keeps one row with a null element (a left outer unwind); otherwise it
    drops out. ``index_as`` adds the zero-based element position (null for a
    kept null or empty array). Column order is unchanged.
    """
    if index_as:
        gen = (F.posexplode_outer if preserve_null_and_empty else F.posexplode)(column).alias(index_as, column)
    else:
        gen = (F.explode_outer if preserve_null_and_empty else F.explode)(column).alias(column)
    return df.select(*[gen if c == column else F.col(c) for c in df.columns])


# --- set and unset ----------------------------------------------------------------

def _set(parent: Column, ptype: T.StructType, parts: Sequence[str], value: Column) -> Column:
    name = parts[0]
    if len(parts) == 1:
        return parent.withField(name, value)
    field = _field(ptype, name)
    if field is None:
        child_type, child = T.StructType([]), F.struct()
    elif isinstance(field.dataType, T.StructType):
        child_type = field.dataType
        child = F.coalesce(parent.getField(name), null_struct(child_type))
    else:
        raise ValueError(f"cannot set a field below {name!r}, which is not a document")
    return parent.withField(name, _set(child, child_type, parts[1:], value))


def set_path(df: DataFrame, path: str, value: Column) -> DataFrame:
    """Add or overwrite the field at dotted ``path``.

    Missing parents are created; a null parent document becomes a document
    holding its fields as null plus the new field. A parent that exists but is
    not a document is an error.
    """
    parts = path.split(".")
    top = parts[0]
    if len(parts) == 1:
        return df.withColumn(top, value)
    field = _field(df.schema, top)
    if field is None:
        base, btype = F.struct(), T.StructType([])
    elif isinstance(field.dataType, T.StructType):
        base, btype = F.coalesce(F.col(top), null_struct(field.dataType)), field.dataType
    else:
        raise ValueError(f"cannot set a field below {top!r}, which is not a document")
    return df.withColumn(top, _set(base, btype, parts[1:], value))


def set_fields(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """``set_path`` for several paths, applied in order."""
    for path, value in fields.items():
        df = set_path(df, path, value)
    return df


_DROP = object()


def _drop(col: Column, dtype: T.DataType, parts: Sequence[str]):
    """``col`` without ``parts``; ``_DROP`` when nothing of ``col`` would remain;
    ``None`` when the path is absent (nothing to do)."""
    if isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        probe = _drop(F.lit(None).cast(elem), elem, parts)
        if probe is None:
            return None
        if probe is _DROP:
            return _DROP
        return F.transform(col, lambda e: _drop(e, elem, parts))
    field = _field(dtype, parts[0])
    if field is None:
        return None
    if len(parts) == 1:
        rest = _DROP
    else:
        rest = _drop(col.getField(parts[0]), field.dataType, parts[1:])
        if rest is None:
            return None
    if rest is _DROP:
        if len(dtype.fields) == 1:
            return _DROP
        return col.dropFields(parts[0])
    return col.withField(parts[0], rest)


def unset_fields(df: DataFrame, *paths: str) -> DataFrame:
    """Remove fields at dotted paths, inside every array element along the way.

    An absent path is a no-op. A document left without fields is removed from
    its parent, since a row cannot hold an empty document.
    """
    for path in paths:
        parts = path.split(".")
        field = _field(df.schema, parts[0])
        if field is None:
            continue
        if len(parts) == 1:
            df = df.drop(parts[0])
            continue
        out = _drop(F.col(parts[0]), field.dataType, parts[1:])
        if out is _DROP:
            df = df.drop(parts[0])
        elif out is not None:
            df = df.withColumn(parts[0], out)
    return df


# --- find one -----------------------------------------------------------------------

def find_one(df: DataFrame, predicate: Column | None = None, order: Sequence[str | Column] = ("_id",),
             projection: Sequence[str | Column] | None = None) -> DataFrame:
    """The first matching document in ``order`` (at most one row).

    A null predicate result is a non-match. Spark plans the ordered limit as a
    per-task top-1 followed by a merge of one row per task.
    """
    if predicate is not None:
        df = df.where(F.coalesce(predicate, F.lit(False)))
    out = df.orderBy(*order).limit(1)
    return out.select(*projection) if projection else out


# --- conditions -------------------------------------------------------------------

def truthy(col: Column, dtype: T.DataType) -> Column:
    """Document truthiness: null, false and numeric zero are false, every other
    value (empty strings, arrays and documents included) is true."""
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(col, F.lit(False))
    if isinstance(dtype, T.NumericType):
        return F.coalesce(col != 0, F.lit(False))
    return col.isNotNull()


def cond(test: Column, dtype: T.DataType, then: Column, otherwise: Column) -> Column:
    """``then`` where ``test`` (of type ``dtype``) is truthy, else ``otherwise``."""
    return F.when(truthy(test, dtype), then).otherwise(otherwise)


def value_in(value: Column, candidates: Column) -> Column:
    """``value`` equals some element of the array ``candidates``, where null
    equals null; false (not null) when it does not or the array is null."""
    return F.coalesce(F.exists(candidates, lambda e: e.eqNullSafe(value)), F.lit(False))


# --- merge patch --------------------------------------------------------------------

def merge_patch(target: Column, target_type: T.DataType, patch: Column, patch_type: T.DataType) -> Column:
    """Overlay ``patch`` on ``target`` as JSON merge patch (RFC 7396) does on
    typed documents.

    Fields of the patch replace or add fields of the target; a null patch
    field removes the member (it becomes null); target fields the patch does
    not name are kept; where both sides hold a document the merge recurses. A
    patch that is not a document (or is null) replaces the target.
    """
    if not isinstance(patch_type, T.StructType):
        return patch
    if isinstance(target_type, T.StructType):
        base = F.coalesce(target, null_struct(target_type))
    else:
        target_type, base = T.StructType([]), F.struct()
    for f in patch_type.fields:
        old = _field(target_type, f.name)
        member = patch.getField(f.name)
        if isinstance(f.dataType, T.StructType):
            value = merge_patch(base.getField(f.name) if old is not None else F.lit(None),
                                old.dataType if old is not None else T.NullType(), member, f.dataType)
        else:
            value = member
        base = base.withField(f.name, value)
    return F.when(patch.isNotNull(), base)
