"""Jobs over the change log, the keyed table operations and the image catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import columns as C
from shelfwise.operators import changes as CH
from shelfwise.operators import history as H
from shelfwise.operators import index as I
from shelfwise.operators import results as R
from shelfwise.operators import tables as TB
from shelfwise.plans import images as IM
from shelfwise.plans.catalog import stored_index, stored_target
from shelfwise.plans.request_jobs import first_request
from shelfwise.session import configure, work_dir
from shelfwise.sources import store
from shelfwise.sources.tables import read_table


def change_log(spark: SparkSession, location: str) -> DataFrame:
    return read_table(configure(spark), location, "material_changes")


def valid_changes(spark: SparkSession, location: str) -> DataFrame:
    return CH.validate_changes(change_log(spark, location))


# ------------------------------------------------------------------ catalog changes

def validate_changes_job(spark: SparkSession, location: str) -> DataFrame:
    """Every change classified; the quarantined ones are also written beside the catalog."""
    valid = valid_changes(spark, location)
    target = f"{stored_target(spark, location)}/quarantine"
    store.write_table(valid.where(F.col("status") != "ok").select("seq", "op", "material_id", "status", "record"),
                      target, sort_by=["seq"])
    return valid.select("seq", "op", "material_id", "status")


def _applied(spark, location, ops):
    index = stored_index(spark, location)
    valid = valid_changes(spark, location)
    target = f"{stored_target(spark, location)}/changed-{'-'.join(ops)}"
    store.write_catalog(CH.apply_changes(index.materials, valid, ops), f"{target}/materials")
    store.write_table(CH.change_outcomes(index.materials, valid, ops), f"{target}/outcomes", sort_by=["seq"])
    return target


def put_materials_job(spark: SparkSession, location: str) -> DataFrame:
    return store.read_catalog(spark, f"{_applied(spark, location, ('put',))}/materials")


def patch_materials_job(spark: SparkSession, location: str) -> DataFrame:
    return store.read_catalog(spark, f"{_applied(spark, location, ('patch',))}/materials")


def delete_materials_job(spark: SparkSession, location: str) -> DataFrame:
    return store.read_catalog(spark, f"{_applied(spark, location, ('delete',))}/materials")


def apply_changes_job(spark: SparkSession, location: str) -> DataFrame:
    return store.read_catalog(spark, f"{_applied(spark, location, CH.OPS)}/materials")


def catalog_history_job(spark: SparkSession, location: str) -> DataFrame:
    """Every version of every material, with the changes that began and ended it."""
    return H.catalog_history(stored_index(spark, location).materials, valid_changes(spark, location))


def refresh_index(index: I.CatalogIndex, changed: DataFrame, affected: DataFrame) -> I.CatalogIndex:
    """Term tables of the changed catalog, updated from the affected materials only.

    Postings of affected ids are replaced by those of their new records (the
    only texts tokenized); document frequencies and field statistics are
    adjusted by the difference between old and new postings, and terms whose
    frequency drops to zero disappear.
    """
    ids = affected.select("material_id").distinct()
    old_post = index.postings.join(ids, "material_id", "left_semi")
    new_post = I.term_frequencies(changed.join(ids, "material_id", "left_semi"))
    postings = index.postings.join(ids, "material_id", "left_anti").unionByName(new_post)
    terms, fields = I.stats_change(old_post, new_post)
    return I.CatalogIndex(materials=changed, facts=I.material_facts(changed), postings=postings,
                          term_stats=I.with_changes(index.term_stats, terms),
                          field_stats=I.fields_with_changes(index.field_stats, fields),
                          extensions=I.extension_stats(changed))


def refresh_term_index_job(spark: SparkSession, location: str) -> DataFrame:
    """Term statistics after the whole change log, updated incrementally."""
    index = stored_index(spark, location)
    valid = valid_changes(spark, location)
    changed = store.read_catalog(spark, f"{_applied(spark, location, CH.OPS)}/materials")
    fresh = refresh_index(index, changed, CH.affected_ids(valid))
    return fresh.term_stats.select("field", "term", "df")


# ------------------------------------------------------------------ table operations

# Example conditions: materials in Slovenian PDFs, or anything in Croatian.
EXAMPLE_CONDITIONS = [{"language": "sl", "type": "pdf"}, {"language": "hr"}]


def oer_materials(spark: SparkSession, location: str) -> DataFrame:
    return read_table(configure(spark), location, "oer_materials")


def select_where_job(spark: SparkSession, location: str) -> DataFrame:
    return TB.select_where(oer_materials(spark, location), EXAMPLE_CONDITIONS)


def count_where_job(spark: SparkSession, location: str) -> DataFrame:
    return TB.count_where(oer_materials(spark, location), EXAMPLE_CONDITIONS)


def touched_rows_target(spark: SparkSession, operation: str) -> str:
    """Stored table with the rows that the last run of a table operation changed, removed or refused."""
    return f"{work_dir(spark)}/shelfwise/touched-rows/{operation}"


def _report(result: tuple[DataFrame, DataFrame], operation: str) -> DataFrame:
    """Store the rows that an operation touched and return the table after it."""
    new, touched = result
    store.write_table(touched, touched_rows_target(new.sparkSession, operation))
    return new


def update_where_job(spark: SparkSession, location: str) -> DataFrame:
    """Normalize the miscased language code 'EN' to 'en'."""
    return _report(TB.update_where(oer_materials(spark, location), {"language": "en"}, {"language": "EN"}), "update_where")


def delete_where_job(spark: SparkSession, location: str) -> DataFrame:
    """Remove materials whose license is the empty text."""
    return _report(TB.delete_where(oer_materials(spark, location), {"license": ""}), "delete_where")


def select_json_key_job(spark: SparkSession, location: str) -> DataFrame:
    """Change-log rows whose record sets language to 'en'."""
    return TB.select_where(change_log(spark, location), {"record": {"language": "en"}})


PUT_COLUMNS = ["title", "description", "creation_date", "retrieved_date", "type", "mimetype", "language", "license"]


def put_rows(valid: DataFrame) -> DataFrame:
    """Source-table rows carried by the 'ok' puts: id, the eight columns raw, seq, supplied keys."""
    puts = valid.where((F.col("status") == "ok") & (F.col("op") == "put"))
    cols = []
    for c in PUT_COLUMNS:
        v = F.get_json_object("record", f"$.{c}")
        if c in ("creation_date", "retrieved_date"):
            v = C.iso_timestamp(v)
        cols.append(v.alias(c))
    supplied = F.array_intersect("keys", F.array(*[F.lit(c) for c in PUT_COLUMNS]))
    return puts.select(F.col("material_id").alias("id"), *cols, "seq", supplied.alias("supplied"))


def insert_rows_job(spark: SparkSession, location: str) -> DataFrame:
    return _report(TB.insert_rows(oer_materials(spark, location), put_rows(valid_changes(spark, location)).drop("supplied"),
                            key="id", order="seq"), "insert_rows")


def upsert_rows_job(spark: SparkSession, location: str) -> DataFrame:
    return _report(TB.upsert_rows(oer_materials(spark, location), put_rows(valid_changes(spark, location)),
                            key="id", order="seq"), "upsert_rows")


# ------------------------------------------------------------------ images

def in_lower_case_collection() -> Column:
    return F.col("source") == F.lower("source")


def images_table(spark: SparkSession, location: str) -> DataFrame:
    return read_table(configure(spark), location, "images")


def format_images_job(spark: SparkSession, location: str) -> DataFrame:
    return IM.format_images(images_table(spark, location))


def search_images_job(spark: SparkSession, location: str) -> DataFrame:
    """Answer the earliest logged search's text over the image catalog.

    The allow-list is every collection whose name is already lower case, so a
    collection spelled with capitals is left out, as exact matching requires.
    """
    images = images_table(spark, location)
    row = first_request(spark, location)
    return IM.search_images(images, row["text"], in_lower_case_collection(), row["licenses"], row["limit"], row["page"],
                            terms=IM.stored_title_terms(images, location))


def search_images_totals_job(spark: SparkSession, location: str) -> DataFrame:
    """Number of hits and pages of the same image search."""
    row = first_request(spark, location)
    limit, page = R.page_numbers(F.lit(row["limit"]).cast("int"), F.lit(row["page"]).cast("int"))
    images = images_table(spark, location)
    hits = IM.image_hits(images, row["text"], in_lower_case_collection(), row["licenses"],
                         IM.stored_title_terms(images, location))
    return hits.agg(F.count("*").alias("n")).select(*R.totals_columns(F.col("n"), limit, page))
