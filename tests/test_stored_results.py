"""Results that stay readable, and the rows that table operations report."""

from pyspark.sql import functions as F

from shelfwise.plans import change_jobs
from shelfwise.session import new_work_path
from shelfwise.sources import store


def test_a_rewrite_keeps_earlier_results(spark):
    target = new_work_path(spark, "test-table")
    store.write_table(spark.range(3), target)
    before = store.read_table(spark, target)
    store.write_table(spark.range(5), target)
    assert before.count() == 3 and store.read_table(spark, target).count() == 5


def test_table_operations_store_the_rows_they_touch(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    materials = change_jobs.oer_materials(spark, folder)

    def touched(operation):
        return store.read_table(spark, change_jobs.touched_rows_target(spark, operation))

    kept = change_jobs.delete_where_job(spark, folder).count()
    assert touched("delete_where").count() == materials.count() - kept == materials.where("license = ''").count()
    change_jobs.update_where_job(spark, folder)
    assert touched("update_where").count() == materials.where(F.col("language") == "EN").count()
    grown = change_jobs.insert_rows_job(spark, folder).count()
    assert grown >= materials.count() and "id" in touched("insert_rows").columns
    change_jobs.upsert_rows_job(spark, folder)
    assert touched("upsert_rows").count() > 0
