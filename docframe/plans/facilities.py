"""Facility to plant hierarchy: resolve each facility's comma-separated list of
plant ids into plant documents.

Membership in an id list is not an equi join, so the list is exploded into
``(facility, position, piece)`` rows and joined to plants on the normalised id.
That keeps the join a hash-partitioned equi join instead of a nested loop, and
regrouping by facility restores one group per facility, small by construction
(a group is one facility's list).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.operators.lookup import spread_null_key, split_id_list
from docframe.session import new_version_path
from docframe.sources.tables import read_collection

#: An ObjectId written as text: exactly 24 hex digits, either case.
OBJECT_ID_TEXT = "^[0-9a-fA-F]{24}\\z"

_PLANT_COLS = ("plant_id", "plant", "plant_atlas", "plant_sap")


def to_object_id(text: F.Column) -> F.Column:
    """The canonical (lower-case) id of an ObjectId text, null when malformed."""
    return F.when(text.rlike(OBJECT_ID_TEXT), F.lower(text))


def facility_pieces(facilities: DataFrame) -> DataFrame:
    """One row per piece of each facility's plant list (empty pieces kept);
    a facility with a null list keeps one row with null position and piece."""
    ids = split_id_list("meta.hierarchy.parents.loc_plants")
    return facilities.select(
        F.col("_id").alias("facility_id"),
        F.col("facility_name").alias("facility"),
        F.col("meta.mapping.atlas").alias("facility_atlas"),
        F.posexplode_outer(ids).alias("position", "piece"),
    )


def plant_columns(plants: DataFrame) -> DataFrame:
    return plants.select(
        F.col("_id").alias("plant_id"), F.col("plant_name").alias("plant"),
        F.col("meta.mapping.atlas").alias("plant_atlas"), F.col("meta.mapping.sap").alias("plant_sap"),
    )


def resolved_pieces(facilities: DataFrame, plants: DataFrame) -> DataFrame:
    """Pieces joined to the plant they name (plant columns null when none).

    Malformed pieces and null lists have no key; their key is spread per row so
    they do not pile up in one shuffle partition.
    """
    pieces = facility_pieces(facilities)
    key = spread_null_key(to_object_id(F.col("piece")),
                          F.concat_ws(":", F.col("facility_id"), F.col("position").cast("string")))
    pieces = pieces.withColumn("__key", key)
    plant_rows = plant_columns(plants)
    return pieces.join(plant_rows, pieces["__key"] == plant_rows["plant_id"], "left").drop("__key")


def _per_facility(resolved: DataFrame) -> DataFrame:
    plant = F.struct(*[F.col(c) for c in _PLANT_COLS])
    matched = F.when(F.col("plant_id").isNotNull(), F.struct(F.col("position").alias("pos"), plant.alias("p")))
    return resolved.groupBy("facility_id").agg(
        F.first("facility", ignorenulls=True).alias("facility"),
        F.first("facility_atlas", ignorenulls=True).alias("facility_atlas"),
        F.sort_array(F.collect_list(matched)).alias("matches"),
    )


def malformed_plant_ids(facilities: DataFrame) -> DataFrame:
    """Facilities with the malformed pieces of their plant lists, by position."""
    bad = facility_pieces(facilities).where(F.col("piece").isNotNull() & to_object_id(F.col("piece")).isNull())
    return bad.select("facility_id", "position", "piece")


def facility_plants_all(spark: SparkSession, root: str, view_name: str | None = "facility_plants_all",
                        report: str | None = None) -> DataFrame:
    """One row per facility and distinct plant it lists; facilities without a
    resolvable plant keep one row with null plant columns. The result is also
    registered as a temporary view named ``view_name``, and malformed plant ids
    are written to the table ``report``."""
    malformed_plant_ids(read_collection(spark, root, "facilities")) \
        .write.parquet(report or new_version_path(spark, "malformed_plant_ids"))
    grouped = _per_facility(resolved_pieces(read_collection(spark, root, "facilities"),
                                            read_collection(spark, root, "plants")))
    plants = F.array_distinct(F.transform("matches", lambda m: m["p"]))
    out = grouped.select("facility_id", "facility", "facility_atlas",
                         F.explode_outer(plants).alias("p"))
    out = out.select("facility_id", "facility", "facility_atlas", *[F.col(f"p.{c}").alias(c) for c in _PLANT_COLS])
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def facility_plants_first(spark: SparkSession, root: str, view_name: str | None = "facility_plants_first") -> DataFrame:
    """One row per facility with the plant at the earliest list position that
    resolves; unknown or malformed pieces before it are skipped."""
    grouped = _per_facility(resolved_pieces(read_collection(spark, root, "facilities"),
                                            read_collection(spark, root, "plants")))
    first = F.get(F.col("matches"), 0)["p"]
    out = grouped.select("facility_id", "facility", "facility_atlas",
                         *[first[c].alias(c) for c in _PLANT_COLS])
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def plant_id_problems(facilities: DataFrame, plants: DataFrame) -> DataFrame:
    """Problem pieces of each facility's list: ``missing`` list, ``malformed``
    piece, ``repeated`` id (ignoring case) or ``unknown`` id; good pieces give
    no row."""
    resolved = resolved_pieces(facilities, plants)
    from pyspark.sql import Window

    earlier = Window.partitionBy("facility_id", F.lower("piece")).orderBy("position")
    resolved = resolved.withColumn("__occurrence", F.row_number().over(earlier))
    reason = (F.when(F.col("position").isNull(), "missing")
              .when(~F.col("piece").rlike(OBJECT_ID_TEXT), "malformed")
              .when(F.col("__occurrence") > 1, "repeated")
              .when(F.col("plant_id").isNull(), "unknown"))
    return resolved.select("facility_id", F.col("position").cast("int").alias("position"),
                           "piece", reason.alias("reason")).where(F.col("reason").isNotNull())


def validate_facility_plant_ids(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality report of facility plant references."""
    return plant_id_problems(read_collection(spark, root, "facilities"),
                             read_collection(spark, root, "plants"))
