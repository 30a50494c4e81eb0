"""Reading the relational source tables and the other inputs of the catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import schemas


class SchemaMismatch(ValueError):
    """A source table does not carry its declared columns and types."""


def _check_schema(name: str, df: DataFrame, declared: T.StructType) -> DataFrame:
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_table(spark: SparkSession, location: str, name: str,
               declared: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table ``{location}/{name}.parquet`` under its declared schema.

    Extra columns are dropped; a missing column or a different type fails.
    """
    declared = declared or {**schemas.SOURCE_TABLES, **schemas.OTHER_TABLES}[name]
    df = spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")
    return _check_schema(name, df, declared)


def read_table_stream(spark: SparkSession, location: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """The Parquet table ``{location}/{name}.parquet``, one file or a folder of files, read as a stream."""
    declared = {**schemas.SOURCE_TABLES, **schemas.OTHER_TABLES}[name]
    # A stream refuses the plain path of a single file; a pattern finds files and folders alike.
    path = f"{location.rstrip('/')}/{{{name}}}.parquet"
    return spark.readStream.schema(declared).option("maxFilesPerTrigger", files_per_batch).parquet(path)


@dataclass(frozen=True)
class Sources:
    """The six relational tables the catalog is built from."""

    url_links: DataFrame
    urls: DataFrame
    oer_materials: DataFrame
    providers: DataFrame
    material_contents: DataFrame
    features_public: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.SOURCE_TABLES}


def read_sources(spark: SparkSession, location: str) -> Sources:
    """Read the six source tables from Parquet files under ``location``."""
    return Sources(**{name: read_table(spark, location, name) for name in schemas.SOURCE_TABLES})


def read_sources_jdbc(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                      partitions: dict[str, tuple[str, int, int, int]] | None = None,
                      fetch_size: int = 10_000) -> Sources:
    """Read the six source tables from a relational database over JDBC.

    ``partitions`` maps a table to ``(column, lower, upper, count)`` so that large
    tables are read by many tasks in parallel ranges of a numeric key.
    """
    properties = {"fetchsize": str(fetch_size), **(properties or {})}
    partitions = partitions or {}
    frames = {}
    for name, declared in schemas.SOURCE_TABLES.items():
        reader = spark.read.options(**properties)
        if name in partitions:
            column, lower, upper, count = partitions[name]
            df = reader.jdbc(url, name, column=column, lowerBound=lower, upperBound=upper,
                             numPartitions=count)
        else:
            df = reader.jdbc(url, name)
        frames[name] = _check_schema(name, df.select(
            *[F.col(f.name).cast(f.dataType) if f.name in df.columns else F.col(f.name)
              for f in declared.fields]), declared)
    return Sources(**frames)


def source_row_counts(sources: Sources) -> DataFrame:
    """One row per source table with its full row count, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in sources.as_dict().items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read files of raw JSON material records (one object per line).

    Malformed lines are kept with their text in ``_corrupt_record`` so that the
    caller can reject them instead of failing the job.
    """
    schema = T.StructType(schemas.RAW_RECORD.fields + [T.StructField("_corrupt_record", T.StringType())])
    return (spark.read.schema(schema)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .json(path))


def read_record_texts(spark: SparkSession, path: str, separator: str = "\n") -> DataFrame:
    """The records in delivered files as they are, one text (column ``value``) for each.

    Files whose records contain line breaks need another ``separator``.
    """
    return spark.read.option("lineSep", separator).text(path)


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], statement: str,
            args: dict | None = None) -> DataFrame:
    """Run a parameterized Spark SQL statement over the given tables.

    Each table is visible under its name as a temporary view; ``args`` binds
    named parameter markers such as ``:min_id``.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=args or {})
