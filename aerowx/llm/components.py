"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.storage import stored


def component_ids(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest connected id, for every id in ``links`` (two long columns, a and b).

    Alternates the large-star and small-star steps of Kiveris et al. until every id points straight
    to the smallest one. Each step writes its links to the shared folder, so the plan stays short.
    Links with a null end or to themselves connect nothing.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), (F.col(a) != F.col(b)).alias("apart"))
    links = stored(links.filter("apart").select("high", "low").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            centres = links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
            return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(centres)
        seen = state
        # large star: the larger neighbours of each id point to its smallest neighbour
        both = links.union(links.select("low", "high"))
        smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        links = both.join(smallest, "high").filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = stored(links.distinct(), "links")
        # small star: an id and its smaller neighbours point to the smallest of these
        smallest = links.groupBy("high").agg(F.min("low").alias("least"))
        rest = links.join(smallest, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = stored(rest.union(smallest).distinct(), "links")


def named_classes(items: DataFrame, found: DataFrame) -> DataFrame:
    """``digest``, ``class_id`` and ``n_links`` for distinct items from the links found between them.

    ``items`` has each item's ``digest``, its number of ``copies`` and their ``least_id``; ``found`` has linked
    digests with their number of ``links`` to rows of other items and a connected digest ``root``, maybe several
    times. Copies of an item are linked with each other.
    """
    component = component_ids(found.select("digest", "root"))
    counts = found.groupBy("digest").agg(F.sum("links").alias("links"))
    classes = items.join(component, items["digest"] == component["id"], "left").join(counts, "digest", "left").select(
        "digest", "copies", "least_id", F.coalesce("component", "digest").alias("component"), F.coalesce("links", F.lit(0)).alias("links")
    )
    classes = stored(classes, "classes")
    names = classes.groupBy("component").agg(F.min("least_id").alias("class_id"))
    return classes.join(names, "component").select("digest", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
