"""Column expressions shared by the catalog build, the change log and search.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.lookups import LANGUAGE_NAMES, MIME_GROUPS

# ------------------------------------------------------------------ text

# White space removed at both ends of a cleaned text: Unicode space
# separators, tab, vertical tab, form feed, line terminators and the
# byte-order mark (the set JavaScript's trim removes).
_EDGE_SPACE = "[\\t\\n\\x0B\\f\\r \\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF]"


def clean_text(column: Column | str) -> Column:
    """Line breaks (CR* LF+) and tab runs become one space; ends are trimmed.

    Inner runs of spaces and a lone carriage return inside the text stay.
    """
    c = F.col(column) if isinstance(column, str) else column
    c = F.regexp_replace(c, "\\r*\\n+", " ")
    c = F.regexp_replace(c, "\\t+", " ")
    return F.regexp_replace(c, f"^{_EDGE_SPACE}+|{_EDGE_SPACE}+\\z", "")


def js_trim(column: Column | str) -> Column:
    """Remove white space (as JavaScript's trim defines it) from both ends."""
    c = F.col(column) if isinstance(column, str) else column
    return F.regexp_replace(c, f"^{_EDGE_SPACE}+|{_EDGE_SPACE}+\\z", "")


# A token is a maximal run of Unicode letters and digits, after lower-casing.
TOKEN_PATTERN = "[\\p{L}\\p{N}]+"


def tokens(column: Column | str) -> Column:
    """Lower-cased word tokens of a text, in order; [] for text with none."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def lower_list(column: Column | str) -> Column:
    """Lower-case every item of a list of texts; an empty list becomes null."""
    c = F.col(column) if isinstance(column, str) else column
    lowered = F.transform(c, lambda x: F.lower(x))
    return F.when(F.size(c) > 0, lowered)


# ------------------------------------------------------------------ licenses

# The short name is the path segment after /licenses/ or /licences/, made of
# word characters and hyphens and closed by a slash.
LICENSE_PATTERN = "/licen[cs]es/([\\w-]+)/"
LICENSE_DISCLAIMER = "Use of this material is the sole responsibility of the user."
UNLICENSED = "unlicensed"


def license_is_valid(license_url: Column | str) -> Column:
    """True when the license is null, empty, or follows the license URL pattern."""
    c = F.col(license_url) if isinstance(license_url, str) else license_url
    return c.isNull() | (c == "") | c.rlike(LICENSE_PATTERN)


def license_record(license_url: Column | str, unlicensed_label: str = UNLICENSED) -> Column:
    """License URL to (short_name, typed_name, disclaimer, url).

    A null or empty URL gives the unlicensed label and no typed name.  Callers
    reject URLs that fail the pattern before using this.
    """
    c = F.col(license_url) if isinstance(license_url, str) else license_url
    short = F.regexp_extract(c, LICENSE_PATTERN, 1)
    missing = c.isNull() | (c == "")
    return F.struct(
        F.when(missing, F.lit(unlicensed_label)).otherwise(short).alias("short_name"),
        F.when(missing, F.lit(None).cast("array<string>")).otherwise(F.split(short, "-")).alias("typed_name"),
        F.lit(LICENSE_DISCLAIMER).alias("disclaimer"),
        c.alias("url"),
    )


# ------------------------------------------------------------------ media type

def _mime_map() -> Column:
    pairs = {}
    for group, types in MIME_GROUPS.items():
        for mime in types:
            pairs.setdefault(mime, group)
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs.items()))


def media_group(mimetype: Column | str) -> Column:
    """Media group ('video', 'audio', 'image', 'text') of an exact MIME type, else null."""
    c = F.col(mimetype) if isinstance(mimetype, str) else mimetype
    return F.try_element_at(_mime_map(), c)


def language_name(code: Column | str) -> Column:
    """English name of a lower-case ISO 639-1 code; '' when null or unknown."""
    c = F.col(code) if isinstance(code, str) else code
    names = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in LANGUAGE_NAMES.items()))
    return F.coalesce(F.try_element_at(names, c), F.lit(""))


# ------------------------------------------------------------------ concepts

def concept_array_type() -> str:
    return "array<" + schemas.CONCEPT.simpleString() + ">"


def raw_concept_array_type() -> str:
    return "array<" + schemas.RAW_CONCEPT.simpleString() + ">"


def rename_concepts(raw: Column | str) -> Column:
    """Rename raw concept fields to the catalog's snake-case names (order kept)."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return c.cast(concept_array_type())


def iso_timestamp(text: Column | str) -> Column:
    """ISO-8601 text (with Z or offset) to a UTC timestamp; null when unreadable."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(c)
