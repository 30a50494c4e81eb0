"""Whole courses: the materials on a page and on all pages nested below it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.store import written


def page_distances(links: DataFrame) -> DataFrame:
    """(page, below, depth): the fewest links from each page to every other page that it reaches.

    ``links`` holds (page, below) pairs of pages.  The reach doubles in each round: a
    shortest way of up to twice the length passes a page at exactly the old length.  So the
    rounds grow with the logarithm of the nesting, and loops end by themselves.  Each round
    is written, which cuts the lineage.
    """
    known = written(links.where("page <> below").distinct().withColumn("depth", F.lit(1)), "page-distances")
    length = 1
    while True:
        farthest = known.where(F.col("depth") == length)
        onward = known.select(F.col("page").alias("middle"), F.col("below").alias("end"), F.col("depth").alias("more"))
        found = (farthest.join(onward, farthest["below"] == onward["middle"]).where("page <> end")
                 .groupBy("page", F.col("end").alias("below")).agg((F.min("more") + length).alias("depth"))
                 .join(known.select("page", "below"), ["page", "below"], "left_anti"))
        length *= 2
        new = written(found, "page-distances")
        if new.isEmpty():
            return known
        known = known.unionByName(new)


def materials_under_pages(url_links: DataFrame, urls: DataFrame) -> DataFrame:
    """(page_id, website_url, material_id, depth): all materials that a page leads to.

    ``depth`` is the fewest links from the page to a URL of the material.  Links with an
    unknown end are ignored, and so are the material ids null and 0.  Where an id of ``urls``
    repeats, all its materials count and the smallest URL names the page.  Only pages take
    part in the search for ways; the many files join once, at the end.
    """
    known = urls.select("id").distinct()
    links = (url_links.select(F.col("container_id").alias("page"), F.col("contains_id").alias("below")).distinct()
             .join(known.withColumnRenamed("id", "page"), "page", "left_semi")
             .join(known.withColumnRenamed("id", "below"), "below", "left_semi"))
    pages = links.select("page").distinct()
    nested = page_distances(links.join(pages.withColumnRenamed("page", "below"), "below", "left_semi"))
    reached = nested.unionByName(pages.select("page", F.col("page").alias("below"), F.lit(0).alias("depth")))
    material = urls.where("material_id <> 0").select(F.col("id").alias("below"), "material_id")
    direct = links.join(material, "below").select(F.col("page").alias("below"), "material_id").distinct()
    names = urls.groupBy(F.col("id").alias("page_id")).agg(F.min("url").alias("website_url"))
    return (reached.join(direct, "below").groupBy(F.col("page").alias("page_id"), "material_id")
            .agg((F.min("depth") + 1).cast("int").alias("depth"))
            .join(names, "page_id").select("page_id", "website_url", "material_id", "depth"))
