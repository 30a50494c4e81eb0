"""Suggestions for searched words that the catalog does not know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import columns as C
from shelfwise.operators.index import CatalogIndex
from shelfwise.operators.joins import broadcast_if_small
from shelfwise.sources.store import written

SUGGESTIONS = 3
# Words are compared by their first letters before they are compared in full.
START = 10


def _shortened(words: Column) -> Column:
    """Every text that comes from one of ``words`` by leaving out one letter."""
    return F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))),
        lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))))))


def starts(word: Column, edits: Column) -> Column:
    """The word's start with up to ``edits`` (1 or 2) letters left out.

    Two words within that many edits share at least one of these texts, however long they
    are: the letters that the edits push over the end of the start can be left out too.
    """
    whole = F.array(F.substring(word, 1, START))
    once = F.array_distinct(_shortened(whole))
    twice = F.when(edits > 1, _shortened(once)).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(whole, once, twice))


def allowed_edits(word: Column) -> Column:
    """One edit for words of 3 to 5 letters, two for longer ones; null for shorter ones."""
    return F.when(F.length(word) > 5, 2).when(F.length(word) > 2, 1)


def suggest_spellings(index: CatalogIndex, requests: DataFrame, size: int = SUGGESTIONS) -> DataFrame:
    """(word, suggestion, rank, edits, materials, requests): the closest known words for each unknown one.

    Words are the tokens of the requests' ``text``; known are those of any searched field.
    An edit inserts, deletes or replaces one letter.  Fewest edits come first, then words
    found in the most materials, then the smaller text.  ``requests`` counts the requests
    with the unknown word.  Words with nothing close enough give no row.
    """
    # Few bytes make many starts, so the known words are dealt by number and not by size.
    parts = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = index.term_stats.select("term").repartition(parts, "term").distinct()
    unknown = (requests.select(F.explode(F.array_distinct(C.tokens("text"))).alias("word"))
               .groupBy("word").agg(F.count("*").alias("requests"))
               .withColumn("allowed", allowed_edits(F.col("word"))).where("allowed is not null")
               .join(known, F.col("word") == F.col("term"), "left_anti"))
    near = (unknown.select("*", F.explode(starts(F.col("word"), F.col("allowed"))).alias("start"))
            .join(known.select("term", F.explode(starts(F.col("term"), F.lit(2))).alias("start")), "start")
            .where(F.abs(F.length("word") - F.length("term")) <= F.col("allowed"))
            .select("word", "requests", "allowed", "term").distinct()
            .withColumn("edits", F.levenshtein("word", "term")).where("edits <= allowed"))
    # Only words that the number of materials can still bring to the top are looked up in the postings.
    fewest = Window.partitionBy("word").orderBy("edits")
    near = written(near.withColumn("place", F.rank().over(fewest)).where(F.col("place") <= size).drop("place"), "near-words")
    materials = (index.postings.select("term", "material_id").join(broadcast_if_small(near.select("term").distinct()), "term", "left_semi")
                 .repartition(parts, "term", "material_id").distinct().groupBy("term").agg(F.count("*").alias("materials")))
    best = Window.partitionBy("word").orderBy("edits", F.desc("materials"), "term")
    return (near.join(materials, "term").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
            .select("word", F.col("term").alias("suggestion"), "rank", "edits", "materials", "requests"))
