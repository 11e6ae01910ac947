"""Document quality as an ordinal grade: a cumulative-link regression.

Ratings are grades in order: 0 harmful, 1 poor, 2 good. One set of weights on
hashed text features gives a document's merit, and ordered thresholds on the
merit scale give the probability of reaching each grade: P(grade > k) =
logistic(merit - threshold k). The expected grade ranks documents, and the
probability of the top grade selects them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolus.llm.text_arrays import LOWER, MARK, WORD_CLASSES, mix, run_hashes, runs, text_slices
from aeolus.session import ship_package

FEATURE_BITS = 18
GRADES = 3
#: Labelled documents that a model is fitted on, at most; they are chosen by a
#: hash of their key, so the choice doesn't depend on order or partitions.
FIT_DOCUMENTS = 20_000

#: Words and runs of punctuation are separate tokens.
TOKEN_CLASSES = np.where(MARK, 2, WORD_CLASSES).astype(np.uint8)
TOKEN_CLASSES[ord("0"):ord("9") + 1] = 1


def document_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct feature numbers of each whole text; none for null and empty texts.

    Features are lower-cased tokens, tokens with how often they repeat, and
    the shares of capitals and of distinct tokens.
    """
    size = np.uint64(1 << FEATURE_BITS)
    for data, offsets in text_slices(texts):
        lowered = LOWER[data]
        starts, ends, firsts = runs(lowered, offsets, TOKEN_CLASSES)
        hashes = run_hashes(lowered, starts, ends)
        capitals = np.concatenate([[0], np.cumsum(lowered != data)])[offsets]
        for i, (first, last) in enumerate(zip(firsts[:-1], firsts[1:])):
            if first == last:
                yield np.zeros(0, np.int32)
                continue
            tokens, counts = np.unique(hashes[first:last], return_counts=True)
            often = counts >= 4
            repeats = tokens[often] + np.log2(counts[often]).astype(np.uint64)
            shares = [100 + 10 * (capitals[i + 1] - capitals[i]) // (offsets[i + 1] - offsets[i]),
                      200 + 10 * len(tokens) // int(last - first)]
            found = np.concatenate([tokens, mix(repeats), mix(np.array(shares, np.uint64))])
            yield np.unique(found % size).astype(np.int32)


@dataclass
class GradeModel:
    """Weights of the hashed features and the thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, merit: np.ndarray) -> np.ndarray:
        """P(grade > k) for each merit (rows) and threshold k (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - merit[:, None], -60, 60)))


def fit_grades(features: list[np.ndarray], grades: np.ndarray, steps: int = 300,
               min_deviation: float = 4.5, penalty: float = 1e-4) -> GradeModel:
    """Maximum likelihood by gradient steps, on features that tell grades apart.

    A feature counts if its documents exceed a grade more or less often than
    all documents do, by ``min_deviation`` standard deviations. That leaves out
    the many rare words from which a model would only learn its own sample.

    With no rows, or grades that never occur, smoothed frequencies still give
    ordered thresholds, so the model is always defined.
    """
    size = 1 << FEATURE_BITS
    above = grades[:, None] > np.arange(GRADES - 1)
    share = (above.sum(0) + 1) / (len(grades) + 2)
    documents, reached = np.zeros(size), np.zeros((GRADES - 1, size))
    for start in range(0, len(features), 500):  # numbering all features at once takes many times their memory
        part = features[start:start + 500]
        column = np.concatenate(part)
        row = np.repeat(np.arange(start, start + len(part)), [len(f) for f in part])
        documents += np.bincount(column, minlength=size)
        for k in range(GRADES - 1):
            reached[k] += np.bincount(column, above[row, k], size)
    telling = np.zeros(size, bool)
    for k in range(GRADES - 1):
        excess = reached[k] - documents * share[k]
        telling |= np.abs(excess) > min_deviation * np.sqrt((documents + 1) * share[k] * (1 - share[k]))
    features = [f[telling[f]] for f in features]
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    used, column = np.unique(np.concatenate([*features, np.zeros(0, np.int32)]), return_inverse=True)
    cuts = np.log((1 - share) / share) + 1e-3 * np.arange(GRADES - 1)
    weights, scale, cut_scale = np.zeros(len(used)), np.full(len(used), 1e-8), np.full(GRADES - 1, 1e-8)
    for _ in range(steps if len(grades) else 0):
        merit = np.bincount(row, weights[column], len(grades))
        reach = GradeModel(weights, cuts).reach(merit)
        # likelihood of a grade: a difference of neighbouring tail probabilities
        tails = np.hstack([np.ones((len(grades), 1)), reach, np.zeros((len(grades), 1))])
        slopes = tails * (1 - tails)
        rows = np.arange(len(grades))
        chance = np.maximum(tails[rows, grades] - tails[rows, grades + 1], 1e-9)
        up, down = slopes[rows, grades] / chance, slopes[rows, grades + 1] / chance
        slope = np.bincount(column, (up - down)[row], len(used)) / len(grades) - penalty * weights
        cut_slope = np.array([(down[grades == k].sum() - up[grades == k + 1].sum()) / len(grades)
                              for k in range(GRADES - 1)])
        scale += slope ** 2
        cut_scale += cut_slope ** 2
        weights += 0.3 * slope / np.sqrt(scale)
        cuts = np.maximum.accumulate(cuts + 0.1 * cut_slope / np.sqrt(cut_scale)
                                     ) + 1e-6 * np.arange(GRADES - 1)
    full = np.zeros(size, np.float32)
    full[used] = weights
    return GradeModel(full, cuts)


def grade_labels(labels: DataFrame) -> DataFrame:
    """Grades from ``quality`` and ``toxic`` flags: toxic 0, else 1 + quality.

    A null ``toxic`` counts as not toxic; rows that leave the grade open (null
    quality and not toxic) are dropped, and so are rows without a key. Of
    several ratings of a document the lowest counts.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 1, 2).when(F.col("quality") == 0, 1)
    return (labels.select("doc_id", grade.alias("grade")).where("doc_id is not null and grade is not null")
            .groupBy("doc_id").agg(F.min("grade").alias("grade")))


def fit_quality_model(docs: DataFrame, labels: DataFrame,
                      fit_documents: int = FIT_DOCUMENTS) -> GradeModel:
    """Fit on at most ``fit_documents`` labelled documents of ``docs``."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(document_features(texts)), pa.list_(pa.int32()))

    chosen = (grade_labels(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents))
    # at most fit_documents rows of two numbers
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("grade", "doc_id", features("text").alias("features")).toArrow())
    found = []
    for column in rows["features"].chunks:
        values, ends = column.flatten().to_numpy(), np.cumsum([0, *column.value_lengths().to_pylist()])
        found += [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
    order = pc.sort_indices(rows["doc_id"]).to_numpy()
    return fit_grades([found[i] for i in order], rows["grade"].to_numpy()[order].astype(np.int64))


def quality_grade(model: GradeModel, text: str = "text") -> Column:
    """Struct column of ``expected_grade`` (0 to 2) and ``top_probability``.

    Null and empty texts have no features and get the average document's values.
    """
    @F.arrow_udf("expected_grade double, top_probability double")
    def grade(texts: pa.Array) -> pa.Array:
        merit = np.array([float(model.weights[f].sum()) for f in document_features(texts)])
        reach = model.reach(merit.reshape(-1))
        return pa.StructArray.from_arrays([pa.array(reach.sum(1)), pa.array(reach[:, -1])],
                                          ["expected_grade", "top_probability"])

    return grade(F.col(text))


def grade_documents(docs: DataFrame, labels: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Each document's expected grade, top-grade probability, and whether it is kept.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not used.
    """
    model = fit_quality_model(docs, labels)
    return (docs.select("doc_id", quality_grade(model).alias("g"))
            .select("doc_id", "g.expected_grade", "g.top_probability",
                    (F.col("g.top_probability") >= min_probability).alias("keep")))


def keep_good(docs: DataFrame, labels: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Documents that probably have the top grade, columns unchanged."""
    model = fit_quality_model(docs, labels)
    return docs.where(quality_grade(model)["top_probability"] >= min_probability)
