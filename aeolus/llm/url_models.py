"""Judging URLs by rules, and by the letters of URLs that the rules have judged.

Two Markov models learn how accepted and rejected URLs are spelled. The chance of
a letter is estimated after contexts of growing length: each length corrects the
estimate of the shorter one, the more so the more often its context was seen. A URL
is accepted if the log ratio of its two probabilities, per letter, reaches a
threshold that separates judged URLs which the models have not seen.

The models are tables of ``SLOTS`` counters whatever the number of URLs, so every
task can hold them, and no URL is shuffled to be judged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolus.session import scratch_path

#: Counters of letter sequences; sequences with equal hashes share one.
SLOTS = 1 << 18
#: Letters in the longest context.
CONTEXT = 4
#: Weight of the shorter context's estimate, in letters seen.
PRIOR = 1.0
LETTERS = 256
START, END = "\u0002", "\u0003"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, in lower case, and the path without its query.

    Both are empty for null and for texts without ``://``.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` that fits, or null.

    A rule is a host and the beginning of a path, such as ``example.com/en/``. It fits
    its host and all subdomains. The list is part of the query plan and should be short.
    """
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        fitting.append(F.when(fits, rule))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def sequence_slots(text: Column) -> Column:
    """For the start and each letter of ``text``: the slots of the 0 to CONTEXT + 1 letters ending there."""
    def ending_at(letters: Column, i: Column) -> Column:
        slots, seen = [F.lit(0)], F.lit(0).cast("long")
        for back in range(CONTEXT + 1):
            seen = F.xxhash64(seen, F.get(letters, i - back))
            slots.append((F.pmod(seen, F.lit(SLOTS - 1)) + 1).cast("int"))
        return F.array(*slots)

    letters = F.concat(F.array_repeat(F.lit(START), CONTEXT + 1),
                       F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)), F.array(F.lit(END)))
    return once(letters, lambda known: F.transform(
        F.sequence(F.lit(CONTEXT), F.size(known) - 1), lambda i: ending_at(known, i)))


def count_sequences(judged: DataFrame) -> DataFrame:
    """How often accepted and rejected texts have each slot: one row with two arrays.

    ``judged`` has ``text`` and ``accepted``. Tasks send at most one row for each slot.
    """
    spark = judged.sparkSession
    seen = judged.select("accepted", F.explode(F.flatten(sequence_slots(F.col("text")))).alias("slot"))
    counts = seen.groupBy("slot").agg(F.count_if("accepted").alias("accepted"),
                                      F.count_if(~F.col("accepted")).alias("rejected"))
    every = spark.range(SLOTS).select(F.col("id").cast("int").alias("slot"), F.lit(0).cast("long").alias("accepted"),
                                      F.lit(0).cast("long").alias("rejected"))
    path = scratch_path(spark, "letter-counts")
    (counts.unionByName(every).groupBy("slot").agg(F.sum("accepted").alias("accepted"),
                                                   F.sum("rejected").alias("rejected"))
     .agg(F.sort_array(F.collect_list(F.struct("slot", "accepted", "rejected"))).alias("slots"))
     .select(F.col("slots.accepted").alias("accepted"), F.col("slots.rejected").alias("rejected"))
     .write.parquet(path))
    return spark.read.parquet(path)


def with_log_ratio(texts: DataFrame, text: Column, counts: DataFrame) -> DataFrame:
    """Add ``score``: the mean over the letters of log10 P(letter | accepted) / P(letter | rejected)."""
    def chance(seen: Column, here: Column, before: Column) -> Column:
        estimate = F.lit(1 / LETTERS)
        for size in range(1, CONTEXT + 2):
            estimate = ((F.get(seen, F.get(here, F.lit(size))) + PRIOR * estimate)
                        / (F.get(seen, F.get(before, F.lit(size - 1))) + PRIOR))
        return estimate

    texts = texts.withColumn("_counts", counts.select(F.struct("accepted", "rejected")).scalar())
    known = F.struct(sequence_slots(text).alias("slots"), "_counts.accepted", "_counts.rejected")

    def total(k: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.size(k["slots"]) - 1), F.lit(0.0), lambda so_far, i: once(
            F.struct(F.get(k["slots"], i).alias("here"), F.get(k["slots"], i - 1).alias("before")),
            lambda at: so_far + F.log10(chance(k["accepted"], at["here"], at["before"])
                                        / chance(k["rejected"], at["here"], at["before"]))))

    return texts.withColumn("score", once(known, lambda k: total(k) / (F.size(k["slots"]) - 1))).drop("_counts")


def best_threshold(scored: DataFrame) -> DataFrame:
    """The score from which accepting gives the best mean share of right verdicts in both classes.

    ``scored`` has ``score`` and ``accepted``. Scores are taken in steps of 0.01, so few
    rows are left to compare; the threshold lies halfway between two of them. Without
    texts of both classes it is 0.
    """
    steps = scored.groupBy(F.round("score", 2).alias("step")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    everything = Window.partitionBy()
    below = everything.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    right = (F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.nullif(F.sum("bad").over(everything), F.lit(0))
             - F.coalesce(F.sum("good").over(below), F.lit(0)) / F.nullif(F.sum("good").over(everything), F.lit(0)))
    middle = (F.col("step") + F.coalesce(F.lag("step").over(everything.orderBy("step")), "step")) / 2
    return (steps.select(middle.alias("middle"), right.alias("right")).where("right is not null")
            .agg(F.coalesce(F.max_by("middle", F.struct("right", "middle")), F.lit(0.0)).alias("threshold")))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Each row's page_id, host, path, rule, verdict (allow or block) and score.

    ``pages`` needs ``page_id`` and ``url``; other columns are not used, and rows that
    repeat are judged again. ``rules`` gives the verdict of each rule. Where none fits,
    the models decide, which learn from all distinct URLs that have a rule; a fifth of
    these only sets the threshold. A URL without host and path is judged by the
    models too. If no URL is accepted by rule, or none rejected, scores compare with 0.
    """
    host, path = host_and_path(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("rule", longest_rule(F.col("host"), F.col("path"), list(rules))))
    allowed = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == "allow"])
    text = F.concat("host", "path")
    known = judged.where("rule is not null").select(text.alias("text"), allowed.alias("accepted")).distinct()
    kept_back = F.crc32("text") % 5 == 0
    counts = count_sequences(known.where(~kept_back))
    scored = with_log_ratio(known.where(kept_back), F.col("text"), counts)
    threshold = best_threshold(scored).checkpoint()
    verdict = F.when(allowed | (F.col("rule").isNull() & (F.col("score") >= threshold.scalar())), "allow")
    return (with_log_ratio(judged, text, counts)
            .select("page_id", "host", "path", "rule", F.coalesce(verdict, F.lit("block")).alias("verdict"), "score"))
