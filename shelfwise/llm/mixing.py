"""Mixing sources to target weights, with exact shares in every output shard.

1. Target words per source follow its weight, at most ``epochs`` times its size; what a
   small source cannot take is shared out again by weight.
2. Each source's documents are put in a random order and cut into blocks of equal
   numbers of words.  The target is a number of blocks from the start of that order,
   wrapping around for a second pass, so the drawn blocks never overlap.
3. A splitting tree deals the block quotas of all sources to the output shards: each
   node draws its left half's share of every source from a multivariate hypergeometric
   distribution, and the right half gets the rest.  No block is lost or drawn twice.
4. Each shard takes the next blocks of every source and is shuffled on its own.

Only source totals and block quotas pass through the driver: one row per source, and
``shards`` numbers for each.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfwise.llm.components import stored

WEIGHTS = (5.0, 2.0, 1.0)   # of the sources in order of name, repeating; the null source is last
SHARE = 1.5                 # words of the mix, as a share of all words
EPOCHS = 2                  # passes over a source at most
SHARDS = 64                 # output shards
BLOCKS_PER_SHARD = 64
CELL_ROWS = 10_000          # documents whose order is found in one window


def target_words(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                 epochs: float = EPOCHS) -> list[float]:
    """Words to take from each source: by weight, at most ``epochs`` times its size, the excess shared again."""
    weight = np.array([weights[i % len(weights)] for i in range(len(sizes))], dtype=float)
    most = epochs * np.array(sizes, dtype=float)
    target, is_open, left = np.zeros(len(sizes)), most > 0, min(share * sum(sizes), most.sum())
    while is_open.any():
        offer = left * weight / weight[is_open].sum()
        over = is_open & (offer > most)
        if not over.any():
            target[is_open] = offer[is_open]
            break
        target[over] = most[over]
        left -= most[over].sum()
        is_open &= ~over
    return target.tolist()


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), by recursive halving; columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    size = int(quotas.sum()) * left // shards
    drawn = rng.multivariate_hypergeometric(quotas, size, method="marginals")
    return np.vstack((split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)))


def _drawn(*more: Column) -> Column:
    """A random number for each document, from its id, or from its text if it has none."""
    return F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")), *more)


def plan_mix(documents: DataFrame, shards: int = SHARDS, seed: int = 1, weights: tuple[float, ...] = WEIGHTS,
             share: float = SHARE, epochs: int = EPOCHS, key: str | None = None) -> DataFrame:
    """What the mix takes: documents (doc_id, text, source) as (doc_id, source, size, source_size, target, shards).

    ``size`` counts the words (runs of anything but ASCII white space; 0 for a null
    text) and ``shards`` names the output shard of every copy taken: empty if the
    mix leaves the document out, at most ``epochs`` entries.  A source's taken words
    differ from ``target`` by at most half of one document for each pass.  Documents
    without words are never taken.  The result depends only on the rows and ``seed``;
    repeated rows are separate documents.  A null source is a source of its own.  The
    column ``key``, if given, is returned too.
    """
    spark = documents.sparkSession
    keys = [key] if key else []
    sized = stored(documents.select(
        *keys, "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"),
        _drawn(F.lit(seed)).alias("draw")), "sized")
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    targets = target_words([r["words"] for r in totals], weights, share, epochs)
    block = max(1.0, sum(targets) / (shards * BLOCKS_PER_SHARD))
    quotas = np.array([int(np.ceil(t / block)) for t in targets], dtype=np.int64)
    dealt = split_quotas(quotas, shards, np.random.default_rng(seed)) if len(totals) else np.zeros((shards, 0), int)
    ends = np.cumsum(dealt, axis=0)
    sources = spark.createDataFrame(
        [(n, r["source"], r["words"], t, 1 + r["rows"] // CELL_ROWS)
         for n, (r, t) in enumerate(zip(totals, targets))],
        "source_no int, source string, source_size bigint, target double, cells bigint")
    blocks = spark.createDataFrame(
        [(n, s, int(ends[s, n] - dealt[s, n]), int(ends[s, n])) for n in range(len(totals)) for s in range(shards)
         if dealt[s, n]], "source_no int, shard int, first int, stop int").select(
        "source_no", "shard", F.explode(F.sequence("first", F.col("stop") - 1)).alias("block"))

    # Running word count in random order: within small cells, and over the sums of the cells before.
    named = F.broadcast(sources.withColumnRenamed("source", "name"))
    rows = sized.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn(
        "cell", F.floor((F.col("draw") / 2.0**64 + 0.5) * F.col("cells")))
    cells = rows.groupBy("source_no", "cell").agg(F.sum("size").alias("in_cell"))
    before = cells.select("source_no", "cell", (F.sum("in_cell").over(
        Window.partitionBy("source_no").orderBy("cell")) - F.col("in_cell")).alias("before"))
    in_cell = Window.partitionBy("source_no", "cell").orderBy("draw", "doc_id", "size", *keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("up_to", F.sum("size").over(in_cell)).join(before, ["source_no", "cell"]).withColumn(
        "middle", F.col("before") + F.col("up_to") - F.col("size") / 2)
    shard_of = []
    for epoch in range(epochs):
        at = F.col("middle") + epoch * F.col("source_size")
        placed = (placed.withColumn("block", F.when((F.col("size") > 0) & (at < F.col("target")),
                                                    F.floor(at / block).cast("int")))
                  .join(blocks.withColumnRenamed("shard", f"shard_{epoch}"), ["source_no", "block"], "left")
                  .drop("block"))
        shard_of.append(f"shard_{epoch}")
    return placed.select(*keys, "doc_id", "source", "size", "source_size", "target",
                         F.array_compact(F.array(*shard_of)).alias("shards"))


def mix(documents: DataFrame, shards: int = SHARDS, seed: int = 1, **options) -> DataFrame:
    """The mixed documents themselves: every taken copy, gathered by shard and shuffled within it.

    Rows keep the columns of ``documents``; a document taken twice appears twice.  Each
    row is drawn on its own, also if its doc_id repeats or is null.
    """
    keyed = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents", "zstd")
    taken = (plan_mix(keyed, shards, seed, key="_row", **options).where(F.size("shards") > 0)
             .select("_row", F.col("shards").alias("_shards")))
    return (keyed.join(taken, "_row").withColumn("_shard", F.explode("_shards"))
            .repartition(shards, "_shard").sortWithinPartitions("_shard", _drawn(F.col("_shard"), F.lit(seed + 1)))
            .select(*documents.columns))


def mix_report(documents: DataFrame) -> DataFrame:
    """Words of each document that the standard mix takes, repeats counted, with its source's size and target."""
    return plan_mix(documents).select("doc_id", "size", "source_size", "target",
                                      (F.size("shards") * F.col("size")).cast("bigint").alias("taken"), "shards")
