"""Generic keyed table operations over DataFrames.

Conditions are a dict (AND of column equalities), a list of dicts (OR of
those) or nothing (every row).  Equality is exact; a null on either side
matches nothing.  A dict value that is itself a dict compares top-level keys
of a JSON text column.  Every operation returns the new table and leaves the
input untouched; callers write the result to a new location.
"""

from __future__ import annotations

import json
import re
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Conditions = dict[str, Any] | list[dict[str, Any]] | None


_BLANK = re.compile(r"[ \t\n\r]*")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_JSON = json.JSONDecoder(parse_constant=_no_constant, parse_int=str, parse_float=str)


def source_text(record: str | None, key: str) -> str | None:
    """The text of a top-level key of one JSON object (see :func:`json_key_text`)."""
    try:
        if not isinstance(_JSON.decode(record or ""), dict):
            return None
        found, at = None, _BLANK.match(record).end()
        while record[at] != "}":        # at the opening brace or a comma
            at = _BLANK.match(record, at + 1).end()
            if record[at] == "}":
                break
            name, at = _JSON.raw_decode(record, at)
            start = _BLANK.match(record, _BLANK.match(record, at).end() + 1).end()
            value, end = _JSON.raw_decode(record, start)
            if name == key:
                is_text = record[start] == '"'
                found = None if value is None else value if is_text else record[start:end]
            at = _BLANK.match(record, end).end()
        return found
    except (ValueError, RecursionError):
        return None


def holds_object(record: str | None) -> bool:
    """Whether a text is exactly one complete JSON object."""
    try:
        return isinstance(_JSON.decode(record or ""), dict)
    except (ValueError, RecursionError):
        return False


def json_key_text(column: str, key: str) -> Column:
    """The text of a top-level key of a JSON object column.

    Strings give their decoded text; numbers, booleans, objects and arrays
    give their text as it stands in the record; a JSON null, a missing key or a
    record that is not wholly valid give null.  The last of repeated keys counts.
    Spark's own JSON functions rewrite numbers and spaces and accept text after
    the object, hence the Arrow-batched function.
    """
    @F.pandas_udf("string")
    def texts(records: pd.Series) -> pd.Series:
        return records.map(lambda record: source_text(record, key)).astype(object)

    return texts(F.col(column))


def may_hold(column: str, key: str, text: Any) -> Column:
    """Whether a JSON text can have a top-level ``key`` with this text: a cheap test that never misses one.

    Without a backslash nothing in a record is written otherwise than it reads.
    """
    record = F.col(column)
    literal = record.contains(json.dumps(key, ensure_ascii=False))
    if isinstance(text, str):
        literal = literal & record.contains(text)
    return literal | record.contains("\\")


def _equals(column: str, value: Any, exact: bool = True) -> Column:
    if isinstance(value, dict):
        conds = [F.lit(None).cast("boolean") if v is None else (json_key_text(column, k) == F.lit(v)) if exact
                 else may_hold(column, k, v) for k, v in value.items()]
        return _and(conds)
    if value is None:
        return F.lit(None).cast("boolean")
    return F.col(column) == F.lit(value)


def _and(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def predicate(conditions: Conditions, exact: bool = True) -> Column:
    """Conditions as one boolean column (null where a compared value is null).

    Unless ``exact``, keys of JSON texts are only tested cheaply: true wherever the
    conditions hold, and for some other rows.
    """
    if conditions is None or conditions == [] or conditions == {}:
        return F.lit(True)
    groups = conditions if isinstance(conditions, list) else [conditions]
    out = None
    for group in groups:
        g = _and([_equals(col, val, exact) for col, val in group.items()])
        out = g if out is None else (out | g)
    return out


def matches(conditions: Conditions) -> Column:
    """True only where the conditions hold (null counts as no match)."""
    return F.coalesce(predicate(conditions), F.lit(False))


def select_where(df: DataFrame, conditions: Conditions = None) -> DataFrame:
    """The rows on which the conditions hold; only rows that pass the cheap tests are parsed as JSON."""
    return df.where(predicate(conditions, exact=False)).where(matches(conditions))


def count_where(df: DataFrame, conditions: Conditions = None) -> DataFrame:
    return select_where(df, conditions).agg(F.count(F.lit(1)).alias("count"))


def update_where(df: DataFrame, values: dict[str, Any], conditions: Conditions = None) -> tuple[DataFrame, DataFrame]:
    """(new table, updated rows): matching rows get the constants, judged on old values."""
    hit = matches(conditions)
    new = df.withColumns({c: F.when(hit, F.lit(v).cast(df.schema[c].dataType)).otherwise(F.col(c))
                          for c, v in values.items()})
    updated = select_where(df, conditions).withColumns({c: F.lit(v).cast(df.schema[c].dataType) for c, v in values.items()})
    return new, updated


def delete_where(df: DataFrame, conditions: Conditions = None) -> tuple[DataFrame, DataFrame]:
    """(new table, removed rows); a row whose compared value is null stays."""
    hit = matches(conditions)
    return df.where(~hit), select_where(df, conditions)


def insert_rows(df: DataFrame, rows: DataFrame, key: str, order: str) -> tuple[DataFrame, DataFrame]:
    """(new table, refused rows): append rows naming some columns; present keys are refused.

    Among new rows with the same key, the first in ``order`` is inserted and
    the later ones are refused like rows whose key already exists.
    """
    aligned = rows.unionByName(df.limit(0).select(*df.columns), allowMissingColumns=True) \
        .select(*df.columns, order)
    first = aligned.groupBy(key).agg(F.min(order).alias("_first"))
    fresh = (aligned.join(first, key).where(F.col(order) == F.col("_first"))
             .join(df.select(key), key, "left_anti"))
    refused = aligned.join(fresh.select(key, order), [key, order], "left_anti")
    return df.unionByName(fresh.select(*df.columns)), refused.select(key, order)


def upsert_rows(df: DataFrame, rows: DataFrame, key: str, order: str, supplied: str = "supplied") -> tuple[DataFrame, DataFrame]:
    """(new table, affected rows): insert new keys; on a clash overwrite only supplied columns.

    ``rows`` has the table's columns, ``order`` and ``supplied`` (names of the
    columns the row sets).  Rows apply in ``order``; a column takes the value
    of the last row that supplies it.  More than one key column is refused.
    """
    if not isinstance(key, str):
        raise ValueError("upsert takes exactly one key column")
    cols = [c for c in df.columns if c != key]
    aggs = [F.max_by(F.struct(F.col(order).alias("s"), F.col(c).alias("v")),
                     F.when(F.array_contains(supplied, c), F.col(order))).alias(f"_u_{c}") for c in cols]
    summary = rows.groupBy(key).agg(*aggs)
    joined = df.withColumn("_present", F.lit(True)).join(summary, key, "full_outer")
    out = [F.col(key)] + [F.when(F.col(f"_u_{c}").isNotNull(), F.col(f"_u_{c}.v")).otherwise(F.col(c)).alias(c)
                          for c in cols]
    new = joined.select(*out).select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields])
    affected = new.join(summary.select(key), key, "left_semi")
    return new, affected


def latest_per_key(df: DataFrame, key: str | list[str], order: str) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (repeated writes leave the last).

    A ``max_by`` aggregate combines map-side, so a key written very often never
    gathers its rows in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    last = F.max_by(F.struct(*others), F.col(order))
    return df.groupBy(*keys).agg(last.alias("_last")).select(*keys, "_last.*")
