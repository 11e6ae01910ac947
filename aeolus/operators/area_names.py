"""Areas matched to regions by name, where publishers shorten or misspell them."""

from __future__ import annotations

import itertools
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeolus.session import ship_package

#: Words that say nothing about which region an area is.
COMMON_WORDS = {"decentralized", "administration", "of", "the", "and"}


def name_pieces(name: str | None) -> list[str]:
    """Distinct runs of three letters within a name's words; a shorter word is one piece.

    Case, Unicode forms, blanks and the order of the words make no difference.
    """
    text = unicodedata.normalize("NFKC", name or "").casefold()
    words = ["".join(run) for is_word, run in itertools.groupby(text, str.isalpha) if is_word]
    return sorted({word[i:i + 3] for word in words if word not in COMMON_WORDS
                   for i in range(max(len(word) - 2, 1))})


@F.pandas_udf(T.ArrayType(T.StringType()))
def _pieces(names: pd.Series) -> pd.Series:
    return names.map(name_pieces)


def match_regions(names: DataFrame, grid: DataFrame, min_score: float = 0.4, sure_score: float = 0.8) -> DataFrame:
    """Append ``region``, ``sub_region``, ``score`` and ``matched`` to rows with distinct ``name``.

    The score is the part of the name's pieces that the region's name has too. Only
    regions that share a piece are compared. The best region counts from
    ``min_score``; equally good ones get a row each. ``matched`` tells the sure
    matches, from ``sure_score`` and without a tie, from those to be looked at. A
    name without a good region, or without letters, has one row with nulls.
    """
    ship_package(names.sparkSession)
    regions = (grid.where("region is not null").select("region", "sub_region").distinct()
               .select("region", "sub_region", F.explode(_pieces("region")).alias("piece")))
    pieces = names.select("name", _pieces("name").alias("pieces"))
    shared = (pieces.select("name", F.size("pieces").alias("size"), F.explode("pieces").alias("piece"))
              .join(regions, "piece").groupBy("name", "size", "region", "sub_region")
              .agg(F.count("*").alias("shared")))
    of_name = Window.partitionBy("name")
    best = (shared.withColumn("most", F.max("shared").over(of_name)).where("shared = most")
            .withColumn("score", F.col("shared") / F.col("size")).where(F.col("score") >= min_score)
            .withColumn("matched", (F.col("score") >= sure_score) & (F.count("*").over(of_name) == 1))
            .select("name", "region", "sub_region", "score", "matched"))
    return names.join(best, "name", "left").withColumn("matched", F.coalesce("matched", F.lit(False)))
