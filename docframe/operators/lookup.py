"""Nest joins: lookups that attach matching documents to each document.

A lookup keeps exactly one output row per left document and gathers its
matches into an array. The right side is grouped by its key first, with
Spark's two-phase (partial then final) aggregation, so each key's matches are
built once and then joined to every left document holding that key. The join
itself is an equi join that Catalyst plans as sort-merge or, when the grouped
side turns out small at run time, as a broadcast hash join.

Null keys match nothing. Left rows with a null key would all hash to the same
shuffle partition, so their key is replaced by a per-row value that cannot
match any right key.

Spark does not split a frequent key whose other side is grouped. So the keys
of many left rows are found first; each is cut into parts by a hash of the left
row's id, and its grouped matches are repeated once per part.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = str | Column

_LEFT_KEY = "__lookup_left_key"
RIGHT_KEY = "__lookup_right_key"
_MATCHES = "__lookup_matches"
_PART = "__lookup_part"

#: Left rows of one key that are joined in one task; the rows of a more frequent key are split.
SPLIT_ROWS = 1_000_000
#: Keys that are split at most. Each of the others holds under a thousandth of the left rows.
MOST_SPLIT = 1000


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spread_null_key(key: Column, row_id: Column) -> Column:
    """Replace a null string key by a value unique to the row that matches nothing.

    The replacement starts with a NUL character, which no stored key holds, and
    carries the row's id so null-key rows spread over all shuffle partitions.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000null:"), row_id.cast("string")))


def _join_key(df: DataFrame, key: Column, salt_from: Column | None) -> Column:
    key_type = df.select(key.alias("k")).schema["k"].dataType
    if salt_from is not None and isinstance(key_type, T.StringType):
        return spread_null_key(key, salt_from)
    return key


def nested_matches(right: DataFrame, key: ColumnLike, item: Column,
                   order_by: ColumnLike = "_id",
                   where: Column | None = None) -> DataFrame:
    """Group ``right`` by ``key`` into ``(key, array of item)`` ordered by ``order_by``.

    Rows with a null key are dropped before the shuffle: they can never match.
    Duplicates are kept. The sort happens per key after the final aggregation.
    """
    rows = right
    if where is not None:
        rows = rows.where(where)
    rows = rows.where(_col(key).isNotNull()).select(
        _col(key).alias(RIGHT_KEY),
        F.struct(_col(order_by).alias("o"), item.alias("v")).alias("m"),
    )
    return rows.groupBy(RIGHT_KEY).agg(
        F.transform(F.sort_array(F.collect_list("m")), lambda m: m["v"]).alias(_MATCHES)
    )


def frequent_keys(rows: DataFrame, key: ColumnLike, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """Keys of more than ``split_rows`` rows, with the number of parts to split
    each into; at most ``MOST_SPLIT`` rows, so it may be broadcast."""
    counts = rows.where(_col(key).isNotNull()).groupBy(_col(key).alias("__frequent")).agg(F.count(F.lit(1)).alias("__n"))
    most = counts.where(F.col("__n") > split_rows).orderBy(F.desc("__n"), "__frequent").limit(MOST_SPLIT)
    return most.select("__frequent", F.ceil(F.col("__n") / split_rows).alias("__parts"))


def join_grouped(left: DataFrame, grouped: DataFrame, left_key: ColumnLike, left_id: ColumnLike | None,
                 split_rows: int = SPLIT_ROWS, counted: DataFrame | None = None) -> DataFrame:
    """Left outer join with ``grouped``, which has one row per ``RIGHT_KEY``.

    The rows of a frequent left key are spread over several tasks by their
    ``left_id``. ``counted`` holds the same keys as ``left`` where that is
    cheaper to read twice.
    """
    salt = _col(left_id) if left_id is not None else None
    keyed = left.withColumn(_LEFT_KEY, _join_key(left, _col(left_key), salt))
    if salt is None:
        return keyed.join(grouped, F.col(_LEFT_KEY) == F.col(RIGHT_KEY), "left").drop(_LEFT_KEY, RIGHT_KEY)
    frequent = F.broadcast(frequent_keys(left if counted is None else counted, left_key, split_rows))
    parts = F.coalesce("__parts", F.lit(1))
    keyed = keyed.join(frequent, F.col(_LEFT_KEY) == F.col("__frequent"), "left") \
        .withColumn(_PART, F.pmod(F.xxhash64(salt), parts)).drop("__frequent", "__parts")
    repeated = grouped.join(frequent, F.col(RIGHT_KEY) == F.col("__frequent"), "left") \
        .withColumn(f"{_PART}s", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("__frequent", "__parts")
    on = (F.col(_LEFT_KEY) == F.col(RIGHT_KEY)) & (F.col(_PART) == F.col(f"{_PART}s"))
    return keyed.join(repeated, on, "left").drop(_LEFT_KEY, RIGHT_KEY, _PART, f"{_PART}s")


def lookup(left: DataFrame, right: DataFrame, left_key: ColumnLike, right_key: ColumnLike,
           as_: str, *, item: Column | None = None, order_by: ColumnLike = "_id",
           where: Column | None = None, empty_as_null: bool = False,
           left_id: ColumnLike = "_id", split_rows: int = SPLIT_ROWS, counted: DataFrame | None = None) -> DataFrame:
    """Attach to each left row the array ``as_`` of matching right documents.

    ``item`` is what each match contributes (default: the whole right row as a
    struct); ``where`` filters the right side before grouping (a right-only
    predicate such as a regex on a name). No match gives ``[]``, or ``NULL``
    with ``empty_as_null`` (the behaviour of a correlated array subquery).
    ``left_id`` spreads left rows with a null or frequent key over the shuffle;
    ``split_rows`` and ``counted`` are those of ``join_grouped``.
    """
    if item is None:
        item = F.struct(*[F.col(f"`{c}`") for c in right.columns])
    grouped = nested_matches(right, right_key, item, order_by=order_by, where=where)
    joined = join_grouped(left, grouped, left_key, left_id, split_rows, counted)
    matches = F.col(_MATCHES)
    if not empty_as_null:
        array_type = grouped.schema[_MATCHES].dataType
        matches = F.coalesce(matches, F.array().cast(array_type))
    return joined.withColumn(as_, matches).drop(_MATCHES)


def lookup_flat(left: DataFrame, right: DataFrame, left_key: ColumnLike,
                right_key: ColumnLike, right_columns: dict[str, ColumnLike], *,
                left_id: ColumnLike = "_id") -> DataFrame:
    """Lookup followed by a preserving unwind: a left outer equi join.

    One row per left row and matching right row; a left row without a match
    (or with a null key) keeps one row whose right columns are null. No arrays
    are built, so a hot key cannot create an oversized row.
    """
    right_sel = right.where(_col(right_key).isNotNull()).select(
        _col(right_key).alias(RIGHT_KEY),
        *[_col(src).alias(name) for name, src in right_columns.items()],
    )
    salt = _col(left_id) if left_id is not None else None
    keyed = left.withColumn(_LEFT_KEY, _join_key(left, _col(left_key), salt))
    return keyed.join(right_sel, keyed[_LEFT_KEY] == right_sel[RIGHT_KEY], "left") \
        .drop(_LEFT_KEY, RIGHT_KEY)


def match_count(left: DataFrame, right: DataFrame, left_key: ColumnLike, right_key: ColumnLike,
                as_: str, *, left_id: ColumnLike = "_id",
                extra: Sequence[tuple[str, Callable[[Column], Column], Column]] = (),
                split_rows: int = SPLIT_ROWS, counted: DataFrame | None = None) -> DataFrame:
    """Count the right documents matching each left document, plus optional
    aggregates of them; ``extra`` holds ``(name, aggregate, value)`` triples,
    and each aggregate is computed per key before the join."""
    rows = right.where(_col(right_key).isNotNull()).select(
        _col(right_key).alias(RIGHT_KEY), *[v.alias(f"__x{i}") for i, (_, _, v) in enumerate(extra)]
    )
    aggs = [F.count(F.lit(1)).alias(as_)]
    aggs += [agg(F.col(f"__x{i}")).alias(name) for i, (name, agg, _) in enumerate(extra)]
    grouped = rows.groupBy(RIGHT_KEY).agg(*aggs)
    joined = join_grouped(left, grouped, left_key, left_id, split_rows, counted)
    return joined.withColumn(as_, F.coalesce(F.col(as_), F.lit(0).cast("bigint")))


def fold_collection(df: DataFrame, item: Column, as_: str, order_by: ColumnLike = "_id",
                    count_as: str | None = None) -> DataFrame:
    """Fold a whole (dimension-sized) collection into one document.

    The result is a single row, so this is meant for small, bounded collections
    such as a fixed directory of warehouses.
    """
    gathered = df.select(F.struct(_col(order_by).alias("o"), item.alias("v")).alias("m"))
    aggs = [F.transform(F.sort_array(F.collect_list("m")), lambda m: m["v"]).alias(as_)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return gathered.agg(*aggs)


def split_id_list(text: ColumnLike, delimiter: str = ",") -> Column:
    """Split a delimited id list on a literal delimiter, keeping empty pieces."""
    import re

    return F.split(_col(text), re.escape(delimiter), -1)


def range_join(left: DataFrame, right: DataFrame, keys: Sequence[tuple[ColumnLike, ColumnLike]],
               time: ColumnLike, lower: ColumnLike, upper: ColumnLike | None,
               how: str = "inner") -> DataFrame:
    """Join on equal keys plus ``lower <= time < upper`` (half-open window).

    ``keys`` pairs a left and a right key expression; ``lower`` and ``upper``
    are right-side columns (or literal Columns). The equalities make this a
    hash-partitioned equi join with the window as a residual condition, never
    a nested loop. Null times fail the comparison and never join.
    """
    cond = None
    for lk, rk in keys:
        eq = _col(lk) == _col(rk)
        cond = eq if cond is None else cond & eq
    window = _col(time) >= _col(lower)
    if upper is not None:
        window = window & (_col(time) < _col(upper))
    return left.join(right, cond & window, how)
