"""Storing the catalog and its term tables.

A stored table is a folder of versions plus a small pointer file naming the
current one.  A new version is written in full to a folder of its own and the
pointer moves only after the write succeeded, so readers never see a half
written table and a failed write leaves the previous version readable.
Superseded versions stay, so a DataFrame read from one keeps working; remove old
version folders when no job can still be reading them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schemas
from shelfwise.session import new_work_path

POINTER = "_CURRENT"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def _read_pointer(spark: SparkSession, target: str) -> str | None:
    jvm, fs, _ = _jvm_fs(spark, target)
    pointer = jvm.org.apache.hadoop.fs.Path(f"{target}/{POINTER}")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine().strip()
    finally:
        stream.close()


def _write_pointer(spark: SparkSession, target: str, version: str) -> None:
    jvm, fs, _ = _jvm_fs(spark, target)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{target}/{POINTER}.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    final = jvm.org.apache.hadoop.fs.Path(f"{target}/{POINTER}")
    # Rename over the old pointer; on stores without atomic replace, delete first.
    if not fs.rename(tmp, final):
        fs.delete(final, False)
        if not fs.rename(tmp, final):
            raise OSError(f"could not publish {version} under {target}")


def publish(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that appears complete or not at all; an existing one stays as it is."""
    jvm, fs, final = _jvm_fs(spark, path)
    if fs.exists(final):
        return
    draft = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(draft, final) and not fs.exists(final):
        raise OSError(f"could not publish {path}")


def published(spark: SparkSession, folder: str) -> dict[int, str]:
    """Number and text of the published files in a folder, which are named by numbers."""
    jvm, fs, path = _jvm_fs(spark, folder)
    found = {}
    for status in fs.listStatus(path) if fs.exists(path) else []:
        if status.getPath().getName().isdigit():
            stream = fs.open(status.getPath())
            try:
                reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
                found[int(status.getPath().getName())] = reader.readLine()
            finally:
                stream.close()
    return dict(sorted(found.items()))


def current_version(spark: SparkSession, target: str) -> str | None:
    """Folder of the current version of a stored table, or None."""
    version = _read_pointer(spark, target)
    return f"{target}/{version}" if version else None


def write_table(df: DataFrame, target: str, sort_by: list[str] | None = None,
                version: str | None = None, partitions: int | None = None) -> str:
    """Write ``df`` as a new version of the table at ``target`` and publish it.

    ``version`` names the version folder; writing the same version twice (a
    replayed micro-batch) simply rewrites it.  Rows are sorted by ``sort_by``
    within each file.  The superseded version is kept.  Returns the version folder.
    """
    spark = df.sparkSession
    version = version or f"v-{uuid.uuid4().hex}"
    out = df
    if partitions:
        out = out.repartition(partitions)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("overwrite").parquet(f"{target}/{version}")
    _write_pointer(spark, target, version)
    return f"{target}/{version}"


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """Read the current version of a stored table."""
    folder = current_version(spark, target)
    if folder is None:
        raise FileNotFoundError(f"no stored table at {target}")
    return spark.read.parquet(folder)


def written(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written to a fresh folder under the work folder and read back, which cuts its lineage."""
    path = new_work_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_catalog(materials: DataFrame, target: str, version: str | None = None) -> str:
    """Replace the stored catalog at ``target`` with ``materials``.

    The declared nested schema is enforced.  Files hold disjoint, sorted
    ranges of material ids, so fetching a page of ids by ``IN`` reads only
    the files and row groups that hold them.  The catalog becomes readable
    only once complete.
    """
    declared = materials.select(*schemas.MATERIAL_COLUMNS)
    for field in schemas.MATERIAL.fields:
        actual = declared.schema[field.name].dataType
        if actual != field.dataType:
            declared = declared.withColumn(field.name, declared[field.name].cast(field.dataType))
    return write_table(declared.repartitionByRange("material_id"), target, sort_by=["material_id"], version=version)


def read_catalog(spark: SparkSession, target: str) -> DataFrame:
    """Read the current stored catalog under its declared schema."""
    return read_table(spark, target).select(*schemas.MATERIAL_COLUMNS)
