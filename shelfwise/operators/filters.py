"""Request filters over catalog rows.

Each filter exists in two forms: with literal options (one request; the
predicates are plain comparisons and ``IN`` lists that Catalyst pushes into
the Parquet scan) and with option columns (a table of requests joined to
materials).  Filters never change a score.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import columns as C
from shelfwise.operators import scoring as S

TYPE_GROUPS = ("video", "audio", "image", "text", "all")
SORT_COLUMNS = ("creation_date", "retrieved_date")
DEFAULT_LIMIT = 20
MAX_LIMIT = 99
MIN_SCORE = 5.0


class InvalidRequest(ValueError):
    """A request that cannot be answered (blank text, negative page)."""


def _lower_list(values) -> list | None:
    if not values:
        return None
    return [v.lower() for v in values if v is not None] or None


@dataclass
class SearchOptions:
    """Options of one search or recommendation request, normalized on creation."""

    types: str | None = None
    licenses: list[str] | None = None
    languages: list[str] | None = None
    content_languages: list[str] | None = None
    content_extension: str | None = None
    provider_ids: list[int] | None = None
    wikipedia: bool | None = None
    wikipedia_limit: int | None = None
    sort_by: str | None = None
    limit: int | None = None
    page: int | None = None
    type_group: str | None = field(init=False, default=None)
    suffixes: list[str] | None = field(init=False, default=None)

    def __post_init__(self):
        types = self.types.strip().lower() if self.types is not None else None
        if types in TYPE_GROUPS:
            self.type_group = types
        elif types is not None:
            items = [t.strip().lower() for t in self.types.split(",")]
            self.suffixes = [t for t in items if t] or None
        self.licenses = _lower_list(self.licenses)
        self.languages = _lower_list(self.languages)
        self.content_languages = _lower_list(self.content_languages)
        ext = self.content_extension.lower() if self.content_extension is not None else None
        self.content_extension = ext if ext in S.CONTENT_EXTENSIONS else None
        self.provider_ids = list(self.provider_ids) if self.provider_ids else None
        sort_by = self.sort_by.lower() if self.sort_by is not None else None
        self.sort_by = sort_by if sort_by in SORT_COLUMNS else None
        self.limit = self.limit if self.limit is not None and 1 <= self.limit <= MAX_LIMIT else DEFAULT_LIMIT
        if self.page is not None and self.page < 0:
            raise InvalidRequest(f"negative page {self.page}")
        self.page = self.page if self.page else 1

    @property
    def offset(self) -> int:
        return (self.page - 1) * self.limit


# ------------------------------------------------------------------ literal form

def type_condition(group: str | None) -> Column:
    if group is None or group == "all":
        return F.lit(True)
    return F.col("type") == group


def suffix_condition(suffixes: list[str] | None) -> Column:
    if not suffixes:
        return F.lit(True)
    url = F.col("material_url")
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | (url.endswith(s) & (F.length(url) > len(s)))
    return cond


def license_condition(licenses: list[str] | None) -> Column:
    if not licenses:
        return F.lit(True)
    if "cc" in licenses:
        return F.col("license.url").isNotNull()
    return F.col("license.short_name").isin(licenses)


def provider_condition(provider_ids: list[int] | None) -> Column:
    return F.col("provider_id").isin(provider_ids) if provider_ids else F.lit(True)


def language_condition(languages: list[str] | None) -> Column:
    return F.col("language").isin(languages) if languages else F.lit(True)


def content_condition(extension: str | None, languages: list[str] | None) -> Column:
    if extension is None:
        return F.lit(True)
    langs = F.array(*[F.lit(x) for x in languages]) if languages else F.lit(None).cast("array<string>")
    return S.has_content(F.col("content_keys"), F.lit(extension), langs)


def dated_condition(sort_by: str | None) -> Column:
    return F.col("creation_date").isNotNull() if sort_by == "creation_date" else F.lit(True)


def request_condition(opts: SearchOptions, dated: bool = True) -> Column:
    """All filters of one request, ANDed."""
    cond = (type_condition(opts.type_group) & suffix_condition(opts.suffixes)
            & license_condition(opts.licenses) & provider_condition(opts.provider_ids)
            & language_condition(opts.languages)
            & content_condition(opts.content_extension, opts.content_languages))
    if dated:
        cond = cond & dated_condition(opts.sort_by)
    return cond


def filter_type(df: DataFrame, group: str) -> DataFrame:
    return df.where(type_condition(group.lower()))


def filter_suffix(df: DataFrame, types: str | None) -> DataFrame:
    items = [t.strip().lower() for t in (types or "").split(",")]
    return df.where(suffix_condition([t for t in items if t]))


def filter_licenses(df: DataFrame, licenses: list[str] | None) -> DataFrame:
    return df.where(license_condition(_lower_list(licenses)))


def filter_providers(df: DataFrame, provider_ids: list[int] | None) -> DataFrame:
    return df.where(provider_condition(provider_ids))


def filter_languages(df: DataFrame, languages: list[str] | None) -> DataFrame:
    return df.where(language_condition(_lower_list(languages)))


def filter_dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("creation_date").isNotNull())


def filter_contents(df: DataFrame, extension: str | None, languages: list[str] | None) -> DataFrame:
    ext = extension.lower() if extension else None
    ext = ext if ext in S.CONTENT_EXTENSIONS else None
    return df.where(content_condition(ext, _lower_list(languages)))


def filter_score(df: DataFrame, min_score: float = MIN_SCORE, column: str = "weight") -> DataFrame:
    return df.where(F.col(column) >= F.lit(min_score))


# ------------------------------------------------------------------ column form

def normalized_request_columns(requests: DataFrame) -> DataFrame:
    """Add normalized option columns to a table of logged requests.

    Adds ``type_group``, ``suffixes``, ``lic``, ``langs``, ``clangs``, ``ext``,
    ``pids``, ``sort_col``, ``limit_used``, ``page_used``, ``status`` and the
    trimmed ``qtext``.
    """
    types = F.lower(C.js_trim(F.col("types")))
    items = F.filter(F.transform(F.split(F.col("types"), ","), lambda t: F.lower(C.js_trim(t))),
                     lambda t: t != "")
    sort = F.lower(F.col("sort_by"))
    lim = F.col("limit")
    page = F.col("page")
    qtext = C.js_trim(F.col("text"))
    return requests.select(
        "*",
        qtext.alias("qtext"),
        F.when(types.isin(*TYPE_GROUPS), types).alias("type_group"),
        F.when(~types.isin(*TYPE_GROUPS) & (F.size(items) > 0), items).alias("suffixes"),
        _lower_array("licenses").alias("lic"),
        _lower_array("languages").alias("langs"),
        _lower_array("content_languages").alias("clangs"),
        S.valid_extension(F.col("content_extension")).alias("ext"),
        F.when(F.size(F.array_compact("provider_ids")) > 0, F.array_compact("provider_ids")).alias("pids"),
        F.when(sort.isin(*SORT_COLUMNS), sort).alias("sort_col"),
        F.when(lim.between(1, MAX_LIMIT), lim).otherwise(F.lit(DEFAULT_LIMIT)).alias("limit_used"),
        F.when(page.isNull() | (page == 0), F.lit(1)).when(page > 0, page).alias("page_used"),
        F.when(qtext.isNull() | (qtext == ""), F.lit("empty_text"))
        .when(page < 0, F.lit("bad_page")).otherwise(F.lit("ok")).alias("status"),
    )


def _lower_array(name: str) -> Column:
    """Lower-cased items of a list, without nulls; a list with none left is no condition."""
    c = F.array_compact(F.col(name))
    return F.when(F.size(c) > 0, F.transform(c, lambda x: F.lower(x)))


def request_condition_columns(dated: bool = True) -> Column:
    """All filters of a request row joined to a material row, as one predicate."""
    group = F.col("type_group")
    type_ok = group.isNull() | (group == "all") | (F.col("type") == group)
    url = F.col("material_url")
    suffix_ok = F.col("suffixes").isNull() | F.coalesce(F.exists(
        "suffixes", lambda s: url.endswith(s) & (F.length(url) > F.length(s))), F.lit(False))
    lic = F.col("lic")
    license_ok = (lic.isNull()
                  | (F.array_contains(lic, "cc") & F.col("license.url").isNotNull())
                  | (~F.array_contains(lic, "cc")
                     & F.coalesce(F.array_contains(lic, F.col("license.short_name")), F.lit(False))))
    provider_ok = F.col("pids").isNull() | F.coalesce(F.array_contains("pids", F.col("provider_id")), F.lit(False))
    language_ok = F.col("langs").isNull() | F.coalesce(F.array_contains("langs", F.col("language")), F.lit(False))
    content_ok = F.col("ext").isNull() | S.has_content(F.col("content_keys"), F.col("ext"), F.col("clangs"))
    cond = type_ok & suffix_ok & license_ok & provider_ok & language_ok & content_ok
    if dated:
        cond = cond & ((F.coalesce(F.col("sort_col"), F.lit("")) != "creation_date")
                       | F.col("creation_date").isNotNull())
    return cond


def filterable(facts: DataFrame, reqs: DataFrame) -> DataFrame:
    """Facts with the file endings that requests ask for and the contents' keys as plain lists."""
    asked = reqs.select(F.explode("suffixes").alias("s")).agg(F.collect_set("s")).scalar()
    url, keys = F.col("material_url"), F.coalesce("content_keys", F.array())
    return (facts.withColumns({"endings": asked, "license_short": F.col("license.short_name"), "license_url": F.col("license.url")})
            .withColumn("endings", F.filter("endings", lambda s: url.endswith(s) & (F.length(url) > F.length(s))))
            .withColumn("extensions", F.array_compact(keys["extension"]))
            .withColumn("content_langs", F.array_compact(F.transform(keys, lambda k: F.concat(k["extension"], F.lit(":"), k["language"])))))


def wanted_languages() -> Column:
    """A request's content languages in the form of the ``content_langs`` of :func:`filterable`."""
    return F.transform("clangs", lambda x: F.concat("ext", F.lit(":"), x)).alias("wanted_langs")


def passes() -> Column:
    """:func:`request_condition_columns` over :func:`filterable`, without functions that are slow on each match."""
    def listed(values: str, item: str) -> Column:
        return F.col(values).isNull() | F.coalesce(F.array_contains(values, F.col(item)), F.lit(False))

    group, cc = F.col("type_group"), F.array_contains("lic", "cc")
    license_ok = F.col("lic").isNull() | F.when(cc, F.col("license_url").isNotNull()).otherwise(listed("lic", "license_short"))
    content_ok = F.col("ext").isNull() | F.when(F.col("clangs").isNull(), F.array_contains("extensions", F.col("ext"))).otherwise(
        F.arrays_overlap("content_langs", "wanted_langs"))
    return ((group.isNull() | (group == "all") | (F.col("type") == group))
            & (F.col("suffixes").isNull() | F.coalesce(F.arrays_overlap("endings", "suffixes"), F.lit(False)))
            & license_ok & listed("pids", "provider_id") & listed("langs", "language") & content_ok)
