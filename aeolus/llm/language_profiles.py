"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a random vector of +1 and -1. A trigram is the product of its
letters' vectors, each rotated by the letter's place, so that order counts. A
text is the sum of its trigrams, a language the sum of its texts at unit
length, and a text belongs to the language whose vector has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolus.session import ship_package

DIMENSIONS = 512
UNDETERMINED = "und"
#: Three standard deviations of the cosine of two random vectors.
NOISE = 3 / DIMENSIONS ** 0.5
#: Texts of at least 2 to this power letters are judged alike.
LONG = 12


@cache
def letter_slots() -> np.ndarray:
    """Vector slot of each code point: 0 for all but letters; case is ignored.

    251 slots keep the letters of one alphabet apart.
    """
    return np.array([ord(c.lower()[0]) % 251 + 1 if (c := chr(i)).isalpha() else 0
                     for i in range(0x110000)], np.uint8)


@cache
def place_vectors(seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random vectors of the 252 slots, rotated for each place in a trigram."""
    letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (252, DIMENSIONS))
    return np.roll(letters, 2, 1), np.roll(letters, 1, 1), letters


def text_vector(text: str | None) -> np.ndarray | None:
    """The unit vector of a whole text, or None if it has no letter."""
    slots = letter_slots()[np.frombuffer((text or "").encode("utf-32-le"), "<u4")]
    if not slots.any():
        return None
    slots = np.concatenate([[0], slots, [0]]).astype(np.uint32)
    slots = slots[np.concatenate([[True], (slots[1:] > 0) | (slots[:-1] > 0)])]
    codes, counts = np.unique(slots[:-2] << 16 | slots[1:-1] << 8 | slots[2:], return_counts=True)
    first, second, third = place_vectors()
    total = np.zeros(DIMENSIONS, np.float32)
    for i in range(0, len(codes), 4096):
        c = codes[i:i + 4096]
        total += counts[i:i + 4096].astype(np.float32) @ (
            first[c >> 16] * second[c >> 8 & 255] * third[c & 255]).astype(np.float32)
    length = float(np.linalg.norm(total))
    return total / length if length else total


def fit_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit vector of each language in ``labelled`` (columns ``text`` and ``lang``).

    Rows with a null language or a text without letters teach nothing. Every
    task sends one sum for each of its languages, whatever its number of rows.
    """
    ship_package(labelled.sparkSession)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_language: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(*(column.to_pylist() for column in batch.columns)):
                if (vector := text_vector(text)) is not None:
                    by_language.setdefault(language, np.zeros(DIMENSIONS))
                    by_language[language] += vector
        yield pa.RecordBatch.from_arrays(
            [pa.array(by_language, pa.string()),
             pa.array([v.tolist() for v in by_language.values()], pa.list_(pa.float64()))],
            ["lang", "total"])

    parts = (labelled.where("lang is not null").select("text", "lang")
             .mapInArrow(sums, "lang string, total array<double>"))
    totals = (parts.select("lang", F.posexplode("total")).groupBy("lang", "pos")
              .agg(F.round(F.sum("col"), 6).alias("total"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("all")))
    profiles = {row["lang"]: np.array([x["total"] for x in row["all"]])
                for row in totals.orderBy("lang").collect()}
    return {language: total / (np.linalg.norm(total) or 1) for language, total in profiles.items()}


def predict_language(profiles: dict[str, np.ndarray], text: str = "text") -> Column:
    """Struct column of ``lang_pred`` and ``score``, the cosine cut off at 0.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when there are no profiles. On ties the language that sorts
    first wins.
    """
    names = sorted(profiles)
    matrix = np.array([profiles[name] for name in names]).reshape(-1, DIMENSIONS)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found, scores = [], []
        for value in texts:
            vector = text_vector(value.as_py()) if names else None
            cosines = None if vector is None else matrix @ vector
            best = None if cosines is None else int(np.argmax(cosines))
            found.append(UNDETERMINED if best is None else names[best])
            scores.append(0.0 if best is None else float(np.clip(cosines[best], 0, 1)))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()),
                                           pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    return predict(F.col(text))


def held_out(key: str = "doc_id", parts: int = 3, part: int = 1) -> Column:
    """Whether a row is kept from training, by the checksum of its key's text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict each document's language after learning from those not held out.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are not
    used. Rows that repeat are predicted again. A null ``doc_id`` isn't held out.
    """
    profiles = fit_profiles(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), predict_language(profiles).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def length_class(text: str = "text") -> Column:
    """Length of a text as a power of two, at most LONG."""
    return F.least(F.floor(F.log2(F.length(text))).cast("int"), F.lit(LONG))


def lowest_scores(labelled: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """The lowest hundredth (``tail``) of rightly predicted texts' scores, by ``lang`` and length class (``size``)."""
    found = labelled.select("lang", length_class().alias("size"), predict_language(profiles).alias("p"))
    # wrong predictions count as null; a filter on them would predict every text twice
    score = F.when(F.col("lang") == F.col("p.lang_pred"), F.col("p.score"))
    return (found.groupBy("lang", "size").agg(F.percentile_approx(score, 0.01, 10_000).alias("tail"))
            .where("tail is not null"))


def least_scores(labelled: DataFrame, profiles: dict[str, np.ndarray]) -> dict[tuple[str, int], float]:
    """The score from which a text counts as written in a language, by language and length class.

    It lies between the noise and the lowest hundredth of the scores that
    labelled texts of the same length have, a quarter of the way up. Where short
    texts score no better than noise, that lowest hundredth itself is the bound.
    """
    return {(row["lang"], row["size"]): min(row["tail"], NOISE + (row["tail"] - NOISE) / 4)
            for row in lowest_scores(labelled, profiles).collect()}


def keep_identified(docs: DataFrame) -> DataFrame:
    """Documents in a language that the corpus labels teach, columns unchanged.

    Rejects texts without letters and texts that resemble the best learned
    language less than its own texts of that length do. Lengths without a
    labelled text need a score above noise. Without any labelled text nothing
    can be judged and all stay.
    """
    profiles = fit_profiles(docs)
    if not profiles:
        return docs
    found, least = predict_language(profiles), F.lit(NOISE)
    if scores := least_scores(docs, profiles):
        known = F.create_map(*[F.lit(x) for (language, size), score in scores.items()
                               for x in (f"{size} {language}", score)])
        least = F.coalesce(known[F.concat_ws(" ", length_class().cast("string"), found["lang_pred"])], least)
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= least))
