"""Every version of every material, so that the catalog can be read as of any change.

Each event says which parts of its material it sets: a stored record, a put and a
delete set all of them, a patch only some.  A part's value before an event is then
the last one set earlier.  It is looked up inside blocks of sequence numbers first and
carried from block to block, so a material that is changed very often is never sorted
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import changes as CH
from shelfwise.operators.catalog import material_from_record
from shelfwise.sources.store import written

# Sorts the stored records before every change.
BEFORE_ALL = -(2 ** 62)
LICENSE_PARTS = [f"license_{name}" for name in CH.LICENSE_FIELDS]
PARTS = ["exists", *[f for f in CH.PATCH_FIELDS if f != "license"], "has_license", *LICENSE_PARTS]


def _set(value: Column) -> Column:
    """A value that an event sets; it may be null itself, unlike a part that is left alone."""
    return F.struct(value.alias("v"))


def _whole(row: Column, exists: bool) -> dict[str, Column]:
    """The parts set by an event that gives the whole record, or removes it."""
    parts = {f.name: row[f.name].cast(f.dataType) for f in schemas.MATERIAL.fields if f.name in PARTS}
    parts |= {part: row["license"][name] for part, name in zip(LICENSE_PARTS, CH.LICENSE_FIELDS)}
    parts |= {"exists": F.lit(exists), "has_license": row["license"].isNotNull()}
    return {part: _set(value) for part, value in parts.items()}


def _patched() -> dict[str, Column]:
    """The parts set by a patch; a license that is no object clears the whole license."""
    def when_named(field, value):
        return F.when(F.array_contains("keys", field), _set(value))

    types = {f.name: f.dataType for f in schemas.MATERIAL.fields}
    parts = {f: when_named(f, CH._patch_value(f, F.col("patch")).cast(types[f])) for f in PARTS if f in types}
    names = CH._license_keys(F.col("record"))
    sets = F.array_contains("keys", "license")
    known = F.arrays_overlap(names, F.array(*[F.lit(name) for name in CH.LICENSE_FIELDS]))
    for part, name in zip(LICENSE_PARTS, CH.LICENSE_FIELDS):
        parts[part] = F.when(sets & (names.isNull() | F.array_contains(names, name)), _set(F.col(f"patch.license.{name}")))
    parts["has_license"] = F.when(sets & (names.isNull() | known), _set(names.isNotNull()))
    parts["exists"] = F.lit(None).cast("struct<v: boolean>")
    return parts


def _events(stored: DataFrame, changes: DataFrame, block: int) -> DataFrame:
    """(material_id, at, block, one column per part): stored records and changes in one form."""
    def select(df, at, parts):
        return df.select("material_id", at.alias("at"), F.floor(at / block).alias("block"),
                         *[parts[part].alias(part) for part in PARTS])

    records = stored.select("material_id", F.struct(*schemas.MATERIAL_COLUMNS).alias("row"))
    puts = changes.where("op = 'put'").withColumn("row", material_from_record(F.col("put")))
    nothing = F.lit(None).cast(schemas.MATERIAL)
    return (select(records, F.lit(BEFORE_ALL), _whole(F.col("row"), True))
            .unionByName(select(puts, F.col("seq"), _whole(F.col("row"), True)))
            .unionByName(select(changes.where("op = 'delete'"), F.col("seq"), _whole(nothing, False)))
            .unionByName(select(changes.where("op = 'patch'"), F.col("seq"), _patched())))


def _turning_points(events: DataFrame) -> DataFrame:
    """The events that alter their material, with its parts as they are afterwards."""
    in_block = Window.partitionBy("material_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("material_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = events.groupBy("material_id", "block").agg(
        *[F.max_by(part, F.when(F.col(part).isNotNull(), F.col("at"))).alias(part) for part in PARTS])
    carried = last.select("material_id", "block",
                          *[F.last(part, ignorenulls=True).over(earlier).alias(f"carried_{part}") for part in PARTS])
    seen = events.select("*", *[F.last(part, ignorenulls=True).over(in_block).alias(f"seen_{part}") for part in PARTS])
    before = {part: F.coalesce(f"seen_{part}", f"carried_{part}") for part in PARTS}
    states = seen.join(carried, ["material_id", "block"]).select(
        "material_id", "at", "block", *[before[part]["v"].alias(f"old_{part}") for part in PARTS],
        *[F.coalesce(F.col(part), before[part])["v"].alias(part) for part in PARTS])
    was, exists = F.coalesce("old_exists", F.lit(False)), F.coalesce("exists", F.lit(False))
    differs = F.lit(False)
    for part in PARTS[1:]:
        differs = differs | ~F.col(part).eqNullSafe(F.col(f"old_{part}"))
    return states.where((was != exists) | (exists & differs)).select("material_id", "at", "block", *PARTS)


def _numbered(points: DataFrame) -> DataFrame:
    """Turning points with ``version`` and ``valid_to``, both found by blocks."""
    in_block = Window.partitionBy("material_id", "block").orderBy("at")
    by_block = Window.partitionBy("material_id").orderBy("block")
    begins = F.col("exists").cast("int")
    blocks = (points.groupBy("material_id", "block").agg(F.min("at").alias("first"), F.sum(begins).alias("begun"))
              .select("material_id", "block", F.lead("first").over(by_block).alias("next_block"),
                      (F.sum("begun").over(by_block) - F.col("begun")).alias("earlier")))
    return (points.withColumn("next", F.lead("at").over(in_block))
            .withColumn("begun", F.sum(begins).over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
            .join(blocks, ["material_id", "block"])
            .withColumn("version", (F.col("earlier") + F.col("begun")).cast("int"))
            .withColumn("valid_to", F.coalesce("next", "next_block")))


def catalog_history(catalog: DataFrame, valid: DataFrame, block: int = CH.SEQ_BLOCK) -> DataFrame:
    """(version, valid_from, valid_to, catalog columns): each material's versions, numbered from 1.

    ``catalog`` is the catalog before all changes, ``valid`` the change log as
    :func:`~shelfwise.operators.changes.validate_changes` gives it.  ``valid_from`` and
    ``valid_to`` are the ``seq`` of the changes that began and ended a version: null for a
    version that was there before all changes, or that still holds.  Changes that alter
    nothing begin no version; a put after a delete always does.  The catalog as of change
    ``s`` is the rows with ``valid_from`` null or at most ``s`` and ``valid_to`` null or above it.
    Materials that no change names skip all sorting.  The events, which are read several
    times, are parsed once and written.
    """
    changes = valid.where(F.col("status") == "ok")
    named = changes.select("material_id").distinct()
    unchanged = catalog.join(named, "material_id", "left_anti").select(
        F.lit(1).alias("version"), F.lit(None).cast("long").alias("valid_from"),
        F.lit(None).cast("long").alias("valid_to"), *schemas.MATERIAL_COLUMNS)
    events = written(_events(catalog.join(named, "material_id", "left_semi"), changes, block), "history-events")
    versions = _numbered(written(_turning_points(events), "history-turning-points")).where("exists")
    license = F.when(F.col("has_license"), F.struct(*[F.col(part).alias(name) for part, name in
                                                      zip(LICENSE_PARTS, CH.LICENSE_FIELDS)]))
    columns = [license.alias(c) if c == "license" else F.col(c) for c in schemas.MATERIAL_COLUMNS]
    return unchanged.unionByName(versions.select(
        "version", F.when(F.col("at") != BEFORE_ALL, F.col("at")).alias("valid_from"), "valid_to", *columns))
