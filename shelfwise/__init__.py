"""Spark-native engine for a catalog of open learning materials.

The package turns six relational source tables into one nested record per
material, keeps term tables for BM25 relevance, answers searches and
recommendations (one at a time or whole tables of requests), applies change
logs in batches or streams, and offers the keyed table operations the catalog
service needs.  Everything is a DataFrame in, DataFrame out function.
"""

__version__ = "0.1.0"
