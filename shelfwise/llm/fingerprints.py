"""SimHash fingerprints of documents, and finding all fingerprints within a Hamming radius.

The terms of a text are its pairs of neighbouring words.  Each term is hashed to 64
bits and votes on every bit, once for each time it occurs; the fingerprint holds the
bits where the ones won.  Similar texts share most votes and so most bits.

To find every fingerprint within radius r, the 64 bits are cut into r + 2 blocks.  Two
fingerprints within r differ in at most r blocks, so at least two blocks agree.  There
is one table for each pair of blocks, keyed by their bits, and an equality join on
these keys finds all candidates.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfwise.llm.components import stored

BITS = 64
RADIUS = 3
ORDER_ROWS = 2_000      # documents put in order in one window
LANES = 0x100000001     # two counters in one long: bit i below, bit i + 32 above


def _term_hashes(text: Column) -> Column:
    """Hash of each pair of neighbouring words, or of a lone word."""
    words = F.split(F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r")), r"[ \t\n\x0B\f\r]+")

    def pairs(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1)))

    # As a lambda's argument the word list is made once, not again for every pair.
    return F.transform(F.array(words), pairs)[0]


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per distinct ``keys`` with ``fingerprint`` (bigint), the SimHash of ``text``.

    Null and empty texts and those of white space alone have fingerprint 0.  Rows with
    equal keys vote together.  Letter case does not matter.
    """
    has_words = F.col(text).rlike(r"[^ \t\n\x0B\f\r]")
    terms = texts.select(*keys, F.explode_outer(F.when(has_words, _term_hashes(F.col(text)))).alias("term"))
    ones = [F.sum(F.shiftrightunsigned("term", i).bitwiseAND(F.lit(LANES))).alias(f"ones_{i}") for i in range(32)]
    voted = terms.groupBy(*keys).agg(F.count("term").alias("terms"), *ones)
    bits = F.lit(0).cast("bigint")
    for i in range(BITS):
        lane = F.col(f"ones_{i % 32}")
        count = F.shiftrightunsigned(lane, 32) if i >= 32 else lane.bitwiseAND(F.lit(0xFFFFFFFF))
        bit = (1 << i) - (1 << 64 if i == 63 else 0)
        bits = bits.bitwiseOR(F.when(2 * count > F.col("terms"), F.lit(bit).cast("bigint")).otherwise(F.lit(0)))
    return voted.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def _tables(radius: int) -> list[int]:
    """Bit masks of the tables: every pair of the radius + 2 blocks."""
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    blocks = [sum(1 << i for i in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def within_radius(queries: DataFrame, index: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs (query, fingerprint) of distinct fingerprints at most ``radius`` bits apart.

    Both inputs have a bigint column ``fingerprint``; nulls are ignored.  A fingerprint
    present on both sides is paired with itself.  Each pair is found in the first
    table whose blocks agree, so it appears once.
    """
    masks = _tables(radius)

    def keyed(df: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.col(name).bitwiseAND(F.lit(m).cast("bigint")) for m in masks])
        return (df.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
                .select(name, F.posexplode(keys).alias("table", "key")))

    apart = F.col("query").bitwiseXOR(F.col("found"))
    first = F.coalesce(*[F.when(apart.bitwiseAND(F.lit(m).cast("bigint")) == 0, F.lit(n)) for n, m in enumerate(masks)])
    left, right = keyed(queries, "query"), keyed(index, "found").withColumnsRenamed({"table": "t", "key": "k"})
    close = (F.bit_count(apart) <= radius) & (first == F.col("table"))
    return (left.join(right, (F.col("table") == F.col("t")) & (F.col("key") == F.col("k")) & close)
            .select("query", F.col("found").alias("fingerprint")))


def with_next(documents: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with ``next_id`` and ``next_text`` of the next smaller doc_id; the last gets the first.

    The ids' range is cut into slots of about ORDER_ROWS documents.  Each slot is put in
    order on its own, and only the first row of each slot is passed to the slot before.
    """
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.where("doc_id is not null")
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1, ((high or 0) - (low or 0)) * ORDER_ROWS // max(rows, 1))
    docs = docs.withColumn("slot", F.floor((F.lit(high or 0) - F.col("doc_id")) / F.lit(width)))
    # One shuffle by slot serves the rows in order and the first row of each slot.
    docs = docs.repartition("slot")
    order = [F.desc("doc_id"), F.xxhash64("text")]
    inside = docs.select("*", *[F.lead(c).over(Window.partitionBy("slot").orderBy(*order)).alias(f"next_{n}")
                                for c, n in (("doc_id", "id"), ("text", "text"))])
    heads = docs.groupBy("slot").agg(F.max(F.struct("doc_id", (-F.xxhash64("text").cast("decimal(20)")).alias("tie"),
                                                    "text")).alias("head"))
    around = Window.orderBy("slot")         # one row per slot
    slots = heads.select("slot").withColumn("after", F.lead("slot").over(around)).withColumn(
        "after", F.coalesce("after", F.first("slot").over(around)))
    heads = slots.join(heads.withColumnRenamed("slot", "after"), "after").select("slot", "head")
    last = F.col("next_id").isNull()
    return inside.join(heads, "slot").select(
        "doc_id", "text", F.when(last, F.col("head.doc_id")).otherwise(F.col("next_id")).alias("next_id"),
        F.when(last, F.col("head.text")).otherwise(F.col("next_text")).alias("next_text"))


def edited_report(documents: DataFrame, every: int = 100) -> DataFrame:
    """How fingerprints react to an edit: each document against itself with its last third replaced.

    The last third of a document's characters gives way to the beginning of the next
    document's.  ``near_edited`` and ``near_next`` are the likeness to the edited text's
    and the next document's fingerprint.  Documents whose id is divisible by ``every``
    are also searched for among all: ``n_within`` counts the other documents within
    RADIUS bits (null for the rest).  Exactly repeated rows appear once.
    """
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.left("text", n - third), F.left("next_text", third))
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    both = (with_next(documents).withColumn("edited", edited)
            .select("doc_id", "next_id", n.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    F.posexplode(F.array("text", "edited")).alias("version", "text")))
    prints = fingerprints(both, [*keys, "version"]).groupBy(*keys).agg(
        *[F.max(F.when(F.col("version") == v, F.col("fingerprint"))).alias(name)
          for v, name in enumerate(("plain", "changed"))])
    prints = stored(prints, "fingerprints")
    following = prints.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("plain").alias("following"))
    index = prints.groupBy(F.col("plain").alias("fingerprint")).agg(F.count("*").alias("n"))
    asked = prints.where(F.col("doc_id") % every == 0).select(F.col("plain").alias("fingerprint"))
    near = (within_radius(asked, index).join(index, "fingerprint").groupBy(F.col("query").alias("plain"))
            .agg(F.sum("n").alias("n_within")))
    text = [F.lower(F.lpad(F.hex(c), 16, "0")) for c in ("plain", "changed")]
    return prints.join(following, "next_id").join(near, "plain", "left").select(
        "doc_id", "n_chars", "edited_sha256", text[0].alias("fingerprint"), text[1].alias("edited_fingerprint"),
        likeness(F.col("plain"), F.col("changed")).alias("near_edited"),
        likeness(F.col("plain"), F.col("following")).alias("near_next"),
        F.when(F.col("doc_id") % every == 0, F.col("n_within") - 1).alias("n_within"))
