"""Scoring texts with a class-based bigram model.

Exchange clustering moves frequent words between classes as long as the classes
of neighbouring words tell more about each other. Every other word then joins
the class whose neighbours are most like its own. A word's probability is that
of its class after the class before it, times its own share of its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolus.llm.language_profiles import held_out
from aeolus.llm.text_arrays import LOWER, run_hashes, runs, text_slices
from aeolus.session import scratch_path, ship_package

#: The exchange clustering places at least so many words, and so many for each class.
FREQUENT, FREQUENT_PER_CLASS = 1000, 8
#: Classes of the smallest vocabularies; from its cube on, the vocabulary's cube root.
LEAST_CLASSES = 32
#: Words whose counts and classes every task gets; those of the others are joined.
SHARED = 1 << 17
#: Words of which one task gathers the neighbours, at most, before it passes them on.
GATHERED = 2_000_000
#: What is added to every count.
ADDED = 0.1
#: Stands for the end of a text.
END = np.uint64(0x454E44)


def document_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of a group of texts, each text closed by END, and where texts begin."""
    for data, offsets in text_slices(texts):
        data = LOWER[data]
        starts, ends, firsts = runs(data, offsets)
        words = np.insert(run_hashes(data, starts, ends), firsts[1:], END)
        yield words, firsts + np.arange(len(firsts))


def tally(docs: DataFrame, keys) -> DataFrame:
    """How often each of the integers occurs that ``keys(words, firsts)`` gives."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for words, firsts in document_words(batch["text"]):
                waiting.append(keys(words, firsts).astype(np.int64))
                size += len(waiting[-1])
                if size > 4_000_000:
                    yield packed(waiting)
                    waiting, size = [], 0
        if waiting:
            yield packed(waiting)

    def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
        key, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(key), pa.array(n.astype(np.int64))], ["key", "n"])

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def exchange(pairs: np.ndarray, classes: int, sweeps: int = 4) -> np.ndarray:
    """Classes of the rows of a table of neighbour counts, by exchange clustering.

    The last two rows stand for all other words and the text's end; each is a
    class of its own.
    """
    free = len(pairs) - 2
    of = np.concatenate([np.arange(free) % classes, classes + np.arange(2)])
    total = classes + 2
    member = np.eye(total)[of]
    grid = member.T @ pairs @ member

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for word in range(free):
            right = np.bincount(of, pairs[word], total)
            left = np.bincount(of, pairs[:, word], total)
            old, own = of[word], pairs[word, word]
            right[old] -= own
            left[old] -= own
            grid[old] -= right
            grid[:, old] -= left
            grid[old, old] -= own
            gain = f(grid + right) - f(grid) + (f(grid.T + left) - f(grid.T))
            both = np.diag(grid)
            totals = grid.sum(1), grid.sum(0)
            value = (gain.sum(1) - np.diag(gain) + f(both + right + left + own)[np.arange(total)] - f(both)
                     - f(totals[0] + right.sum() + own) + f(totals[0])
                     - f(totals[1] + left.sum() + own) + f(totals[1]))
            new = int(np.argmax(value[:classes]))
            grid[new] += right
            grid[:, new] += left
            grid[new, new] += own
            of[word] = new
            moved += new != old
        if not moved:
            break
    return of


def find(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Index of each word in the sorted array ``known``, or -1."""
    if not len(known):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, -1)


def frequent_classes(docs: DataFrame, counts: DataFrame, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent words (sorted), their classes, and how often classes follow each other.

    In the last array, class ``classes`` stands for all other words and the next one for the end.
    """
    limit = max(FREQUENT, FREQUENT_PER_CLASS * classes)
    top = counts.where(F.col("key") != int(END)).orderBy(F.desc("n"), "key").limit(limit).toArrow()
    frequent = np.sort(top["key"].to_numpy().astype(np.int64).view(np.uint64))
    size = len(frequent) + 2

    def neighbours(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        at = find(words, frequent)
        here = np.where(at >= 0, at, np.where(words == END, size - 1, size - 2))
        return np.concatenate([[size - 1], here[:-1]]) * size + here

    pairs = np.zeros(size * size)
    found = tally(docs, neighbours).toArrow()  # at most size * size rows
    pairs[found["key"].to_numpy()] = found["n"].to_numpy()
    pairs = pairs.reshape(size, size)
    of = exchange(pairs, classes)
    member = np.eye(classes + 2)[of]
    return frequent, of[:-2], member.T @ pairs @ member


def classified_words(docs: DataFrame, counts: DataFrame, classes: int, tokens: int) -> DataFrame:
    """Every word with its count and class: columns key, n and class.

    Frequent words keep the class of the exchange clustering. Any other word gets
    the class under which the classes before and after it are most probable.
    """
    frequent, of, grid = frequent_classes(docs, counts, classes)
    total, buckets = classes + 2, tokens // 1_000_000 + 1
    before = (grid[:, :classes] + ADDED) / (grid.sum(0)[:classes] + ADDED * total)
    after = (grid[:classes].T + ADDED) / (grid.sum(1)[:classes] + ADDED * total)
    fit = np.log(np.concatenate([before, after]))

    def kinds(words: np.ndarray) -> np.ndarray:
        at = find(words, frequent)
        return np.where(at >= 0, of[at] if len(of) else 0, np.where(words == END, classes + 1, classes))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for words, _ in document_words(batch["text"]):
                waiting.append(words)
                size += len(words)
                if size > GATHERED:
                    yield packed(np.concatenate(waiting))
                    waiting, size = [], 0
        if size:
            yield packed(np.concatenate(waiting))

    def packed(words: np.ndarray) -> pa.RecordBatch:
        vocabulary, word = np.unique(words, return_inverse=True)
        kind, inner = kinds(vocabulary)[word], np.flatnonzero(words != END)
        word *= 2 * total
        codes, n = np.unique(np.concatenate([word + np.concatenate([[classes + 1], kind[:-1]]),
                                             word[inner] + total + kind[inner + 1]]), return_counts=True)
        entries = np.column_stack([vocabulary[codes // (2 * total)],
                                   (codes % (2 * total) << 32 | n).astype(np.uint64)])
        bucket = (entries[:, 0] % np.uint64(buckets)).astype(np.int32)
        entries = entries[np.argsort(bucket, kind="stable")]
        used, sizes = np.unique(bucket, return_counts=True)
        ends = np.cumsum(sizes)
        return pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array([entries[e - k:e].tobytes() for k, e in zip(sizes, ends)], pa.binary())],
            ["bucket", "entries"])

    def place(table: pa.Table) -> pa.Table:
        entries = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64).reshape(-1, 2)
                                  for x in table["entries"]])
        entries = entries[np.argsort(entries[:, 0])]
        words, starts = np.unique(entries[:, 0], return_index=True)
        starts = np.append(starts, len(entries))
        n, best = np.zeros(len(words), np.int64), kinds(words)
        for i in range(0, len(words), 4096):
            bounds = starts[i:i + 4097]
            own = entries[bounds[0]:bounds[-1], 1]
            row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            seen = np.bincount(row * 2 * total + (own >> np.uint64(32)).astype(np.int64),
                               own & np.uint64(2 ** 32 - 1), (len(bounds) - 1) * 2 * total)
            seen = seen.reshape(-1, 2 * total)
            n[i:i + 4096] = seen[:, :total].sum(1)
            other = best[i:i + 4096] == classes
            best[i:i + 4096][other] = np.argmax(seen[other] @ fit, 1)
        return pa.table({"key": words.view(np.int64), "n": n, "class": best.astype(np.int32)})

    return (docs.select("text").mapInArrow(gather, "bucket int, entries binary").groupBy("bucket")
            .applyInArrow(place, "key long, n long, class int"))


@dataclass
class ClassModel:
    """What every task needs to find the classes of words, but for rare ones.

    Class ``classes`` is that of words which training lacks, the next one that of the end.
    """

    words: np.ndarray  # sorted hashes of shared words
    counts: np.ndarray
    kinds: np.ndarray
    totals: np.ndarray  # how many words of each class were seen
    classes: int
    tokens: int
    distinct: int


def fit_class_model(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The classes of all words of ``docs``, and their table (key, n, class)."""
    spark = docs.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "word-counts")
    tally(docs, lambda words, firsts: words).write.parquet(path)
    counts = spark.read.parquet(path)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    classes = max(LEAST_CLASSES, round(distinct ** (1 / 3)))
    path = scratch_path(spark, "word-classes")
    classified_words(docs, counts, classes, tokens).write.parquet(path)
    table = spark.read.parquet(path)
    totals = np.zeros(classes + 2)
    for row in table.groupBy("class").agg(F.sum("n").alias("n")).collect():
        totals[row["class"]] = row["n"]
    top = table.orderBy(F.desc("n"), "key").limit(SHARED).toArrow()
    words = top["key"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(words)
    return ClassModel(words[order], top["n"].to_numpy()[order], top["class"].to_numpy()[order],
                      totals, classes, tokens, distinct), table


def class_sequences(docs: DataFrame, model: ClassModel, table: DataFrame) -> DataFrame:
    """Each text's classes in order (16 bits each), and its scores but for the steps between classes."""
    base_total = model.tokens + ADDED * (model.distinct + 1)
    names = ["doc_id", "key", "word", "at", "kinds", "n_tokens", "n_known", "base", "own"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, done = batch["key"].to_numpy(), 0
            for words, firsts in document_words(batch["text"]):
                at, starts = find(words, model.words), firsts[:-1]
                known = at >= 0
                kind = np.where(words == END, model.classes + 1, model.classes).astype(np.uint16)
                base, own = np.zeros(len(words)), np.zeros(len(words))
                seen = model.counts[at[known]]
                kind[known] = model.kinds[at[known]]
                base[known] = np.log10((seen + ADDED) / base_total)
                own[known] = np.log10(seen / model.totals[kind[known]])
                here, ids = keys[done:done + len(starts)], batch["doc_id"].slice(done, len(starts))
                done += len(starts)
                # a key in place of a word spreads these rows over the join's tasks
                yield pa.RecordBatch.from_arrays([ids, pa.array(here), pa.array(here), pa.nulls(len(here), pa.int64()),
                    pa.array([kind[i:j].tobytes() for i, j in zip(firsts[:-1], firsts[1:])], pa.binary()),
                    *(pa.array(x) for x in (
                        np.diff(firsts), np.add.reduceat(known.astype(np.int64), starts),
                        np.add.reduceat(base, starts), np.add.reduceat(own, starts)))], names)
                rare = np.flatnonzero(~known)
                owner = np.searchsorted(starts, rare, "right") - 1
                none = pa.nulls(len(rare))
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(owner)), pa.array(here[owner]), pa.array(words[rare].view(np.int64)),
                    pa.array(rare - starts[owner]), none.cast(pa.binary()), none.cast(pa.int64()),
                    none.cast(pa.int64()), none.cast(pa.float64()), none.cast(pa.float64())], names)

    @F.arrow_udf("binary")
    def completed(kinds: pa.Array, rare: pa.Array) -> pa.Array:
        whole = []
        for sequence, found in zip(kinds, rare):
            sequence = np.frombuffer(sequence.as_buffer(), np.uint16).copy()
            found = found.values.to_numpy(zero_copy_only=False).astype(np.int64)
            sequence[found >> 16] = found & 65535
            whole.append(sequence.tobytes())
        return pa.array(whole, pa.binary())

    keyed = docs.select("doc_id", F.monotonically_increasing_id().alias("key"), "text")
    parts = keyed.mapInArrow(look_up, "doc_id long, key long, word long, at long, kinds binary, "
                                      "n_tokens long, n_known long, base double, own double")
    joined = parts.join(table.select(F.col("key").alias("word"), "n", "class"), "word", "left")
    is_rare = F.col("at").isNotNull()
    totals = table.sparkSession.createDataFrame(
        [(i, float(n)) for i, n in enumerate(model.totals)], "class int, total double")
    joined = joined.join(F.broadcast(totals), "class", "left")
    sums = joined.groupBy("key", "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.when(is_rare, F.col("n").isNotNull().cast("long")).otherwise(F.col("n_known"))).alias("n_known"),
        F.sum(F.when(is_rare, F.log10((F.coalesce("n", F.lit(0)) + ADDED) / base_total))
              .otherwise(F.col("base"))).alias("base_score"),
        F.sum(F.when(is_rare, F.coalesce(F.log10(F.col("n") / F.col("total")), F.lit(0.0)))
              .otherwise(F.col("own"))).alias("own"),
        F.max("kinds").alias("kinds"),
        F.collect_list(F.when(is_rare & F.col("n").isNotNull(),
                              F.shiftleft("at", 16) + F.col("class"))).alias("rare"))
    return sums.select("doc_id", "n_tokens", "n_known", "base_score", "own",
                       completed("kinds", "rare").alias("kinds"))


def class_steps(sequences: DataFrame, classes: int) -> np.ndarray:
    """log10 probability of each class (column) after each other one (row)."""
    total = classes + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = np.zeros(total * total, np.int64)
        for batch in batches:
            for sequence in batch["kinds"]:
                kind = np.frombuffer(sequence.as_buffer(), np.uint16).astype(np.int64)
                np.add.at(grid, np.concatenate([[classes + 1], kind[:-1]]) * total + kind, 1)
        used = np.flatnonzero(grid)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(grid[used])], ["step", "n"])

    grid = np.zeros(total * total)
    found = (sequences.select("kinds").mapInArrow(count, "step long, n long")
             .groupBy("step").agg(F.sum("n").alias("n")).toArrow())
    grid[found["step"].to_numpy()] = found["n"].to_numpy()
    grid = grid.reshape(total, total)
    share = (grid.sum(0) + ADDED) / (grid.sum() + ADDED * total)
    return np.log10((grid + 5 * share) / (grid.sum(1, keepdims=True) + 5))


def score_texts(docs: DataFrame) -> DataFrame:
    """Score all texts after learning from those that are not held out.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not used. A null
    text is empty and consists of its end. ``base_score`` is the log10
    probability under word frequencies alone, ``score`` under the class model;
    all words that training lacks count as one word. Repeated rows are scored
    one by one.
    """
    spark, held = docs.sparkSession, held_out(parts=10, part=0)
    model, table = fit_class_model(docs.where(~held))
    path = scratch_path(spark, "class-sequences")
    class_sequences(docs, model, table).write.parquet(path)
    sequences = spark.read.parquet(path)
    steps = class_steps(sequences.where(~held), model.classes)

    @F.arrow_udf("double")
    def stepped(kinds: pa.Array) -> pa.Array:
        scores = []
        for sequence in kinds:
            kind = np.frombuffer(sequence.as_buffer(), np.uint16)
            scores.append(steps[np.concatenate([[model.classes + 1], kind[:-1]]), kind].sum())
        return pa.array(scores, pa.float64())

    return sequences.select("doc_id", held.alias("held_out"), "n_tokens", "n_known",
                            F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score",
                            (F.col("own") + stepped("kinds")).alias("score"))
