"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolus.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id`` and ``root``.

    ``links`` has integer columns ``a`` and ``b``. Each round ties every id's
    larger neighbours, then its smaller ones, to the smallest id next to it,
    until all hang on their root. Rounds are stored, so that a lost executor
    costs one round at most. Ids without a link to another id are left out.
    """
    spark = links.sparkSession
    path = scratch_path(spark, "links")
    links.where("a != b").select("a", "b").distinct().write.parquet(path)
    stars, before = spark.read.parquet(path), None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(least, "a").where("b != m")
                   .select(F.col("b").alias("a"), F.col("m").alias("b")))
        path = scratch_path(spark, "components")
        smaller.union(least).distinct().write.parquet(path)
        stars = spark.read.parquet(path)
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now
