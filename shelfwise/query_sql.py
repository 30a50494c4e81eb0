"""SQL statements (DuckDB dialect) of the queries whose results plain SQL can state, by query name."""

from __future__ import annotations

from shelfwise.operators.catalog_sql import QUERY_SQL as CATALOG_SQL
from shelfwise.operators.changes_sql import QUERY_SQL as CHANGE_SQL
from shelfwise.operators.tables_sql import QUERY_SQL as TABLE_SQL
from shelfwise.plans.images_sql import QUERY_SQL as IMAGE_SQL
from shelfwise.plans.recommend_sql import QUERY_SQL as RECOMMEND_SQL
from shelfwise.plans.reports_sql import QUERY_SQL as REPORT_SQL
from shelfwise.plans.search_sql import QUERY_SQL as SEARCH_SQL

QUERY_SQL: dict[str, str] = {**CATALOG_SQL, **SEARCH_SQL, **RECOMMEND_SQL, **CHANGE_SQL,
                               **TABLE_SQL, **IMAGE_SQL,
                               **REPORT_SQL}
