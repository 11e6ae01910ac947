"""Personal data by pattern, and by the contexts in which it is found.

Four kinds are recognised by their form. Those finds are seeds: the words in
front of them are lexical patterns, and a pattern is trusted as far as what
follows it is personal data. What trusted patterns introduce is personal data
too, though no form gave it away, and counts as a seed of further patterns,
until no new one is found. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolus.llm.arrays import let, running
from aeolus.session import scratch_path

#: Forms by kind, in the order of the result. ``\G`` lets a find begin where the
#: last one ended; elsewhere it begins where a run of its characters begins.
#: That and the possessive quantifiers keep the search linear.
FORMS = {
    "email": r"(?=[A-Za-z0-9._%+-])(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a text has no find of the kind.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: A word with a digit or an at sign may be an identifier; this finds it from there
#: on, without the punctuation behind it.
IDENTIFIER = r"""[0-9@](?:[^\x20\x09-\x0D]*[^\x20\x09-\x0D.,;:!?)\]"'])?"""
#: What stands for an identifier in the context of the next one.
NUMBER = "0"
SPAN = "struct<start:int,end:int,value:string>"
MENTION = ("struct<start:int,end:int,kind:int,value:string,contexts:array<string>,"
           "seed_end:int,is_seed:boolean>")
#: Code points in a block of a text that is cut at many places.
CUT = 1000


def gaps_and_hits(text: Column, form: str) -> Column:
    """Array of (gap, hit): each find and the text before it; the last hit is null."""
    return F.arrays_zip(F.split(text, form, -1).alias("gap"),
                        F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("hit"))


def finds(text: Column, form: str, needed: str = "") -> Column:
    """Start, end (exclusive) and value of each find, in code points from 0."""
    def place(last: Column, pair: Column) -> Column:
        start = last["end"] + F.length(pair["gap"])
        return F.struct(start.alias("start"), (start + F.length(pair["hit"])).alias("end"), pair["hit"].alias("value"))

    nothing = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("value"))
    placed = F.filter(running(gaps_and_hits(text, form), nothing, place, SPAN), lambda f: f["value"].isNotNull())
    return F.when(F.contains(text, F.lit(needed)), placed).otherwise(F.array().cast(f"array<{SPAN}>"))


def is_valid(kind: str, value: Column) -> Column:
    """Whether a find of the kind's form passes the kind's rules."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(
            F.regexp_replace(part, "^0+(?=[0-9])", "").try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def formal_spans(text: Column) -> Column:
    """Array of (kind, start, end, value), by kind and then start; empty for null."""
    text = F.coalesce(text, F.lit(""))

    def of_kind(order: int, kind: str) -> Column:
        valid = F.filter(finds(text, FORMS[kind], NEEDED[kind]), lambda f: is_valid(kind, f["value"]))
        return F.transform(valid, lambda f: F.struct(F.lit(order).alias("kind"), *[
            f[name].alias(name) for name in ("start", "end", "value")]))

    return F.concat(*[of_kind(order, kind) for order, kind in enumerate(FORMS)])


def possible_identifiers(text: Column) -> Column:
    """Array of (start, end, value, contexts, opening) of words with a digit or an at sign.

    ``start`` is the place of that character, and ``opening`` the number of the
    word's characters before it. Contexts are the last word and the last two words
    in front, in lower case, however many blanks part them. An identifier among
    them reads as ``0``, and no context reaches beyond it or is a number alone.
    """
    def with_contexts(pair: Column, index: Column) -> Column:
        before = F.concat(F.when(index > 0, F.lit(NUMBER)).otherwise(F.lit("")), pair["gap"])
        return let(F.split(before, r"[\x20\x09-\x0D]+"), lambda words: let(
            F.filter(F.slice(words, F.greatest(F.size(words) - 2, F.lit(1)),
                             F.least(F.size(words) - 1, F.lit(2))), lambda w: w != ""),
            lambda near: F.struct(
                F.length(pair["gap"]).alias("gap"), pair["hit"].alias("hit"),
                F.when(index == 0, F.element_at(words, -1)).when(F.size(words) > 1, F.element_at(words, -1))
                .otherwise(F.lit("")).alias("opening"),
                F.when((F.size(near) == 0) | F.element_at(near, -1).startswith(NUMBER), F.array().cast("array<string>"))
                .otherwise(F.array_distinct(F.array(F.lower(F.element_at(near, -1)),
                                                    F.lower(F.array_join(near, " "))))).alias("contexts"))))

    def place(last: Column, word: Column) -> Column:
        start = last["end"] + word["gap"]
        return F.struct(start.alias("start"), (start + F.length(word["hit"])).alias("end"),
                        F.concat(word["opening"], word["hit"]).alias("value"), word["contexts"].alias("contexts"),
                        F.length(word["opening"]).alias("opening"))

    kind = "struct<start:int,end:int,value:string,contexts:array<string>,opening:int>"
    nothing = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("value"),
                       F.array().cast("array<string>").alias("contexts"), F.lit(0).alias("opening"))
    words = F.transform(gaps_and_hits(text, IDENTIFIER), with_contexts)
    return F.filter(running(words, nothing, place, kind), lambda m: m["value"].isNotNull())


def mentions(text: Column, spans: Column) -> Column:
    """Possible identifiers with a context; those in a find by form have its kind and value.

    Of several words in one find only the first has a context.
    """
    no_contexts = F.array().cast("array<string>")
    seeds = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(False).alias("is_word"), s["end"].alias("end"), s["kind"].alias("kind"),
        s["value"].alias("value"), no_contexts.alias("contexts"), F.lit(0).alias("opening")))
    words = F.transform(possible_identifiers(F.coalesce(text, F.lit(""))), lambda m: F.struct(
        m["start"].alias("start"), F.lit(True).alias("is_word"), m["end"].alias("end"),
        F.lit(None).cast("int").alias("kind"), m["value"].alias("value"), m["contexts"].alias("contexts"),
        m["opening"].alias("opening")))

    def attach(last: Column, item: Column) -> Column:
        held = item["is_word"] & (last["seed_end"] > item["start"])
        return F.struct(
            (item["start"] - item["opening"]).alias("start"), item["end"].alias("end"),
            F.when(held, last["kind"]).otherwise(item["kind"]).alias("kind"),
            F.when(held, last["value"]).otherwise(item["value"]).alias("value"),
            F.when(held & ~last["is_seed"], no_contexts).otherwise(item["contexts"]).alias("contexts"),
            F.when(item["is_word"], last["seed_end"]).otherwise(item["end"]).alias("seed_end"),
            (~item["is_word"]).alias("is_seed"))

    nothing = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(None).cast("int").alias("kind"),
                       F.lit("").alias("value"), no_contexts.alias("contexts"), F.lit(0).alias("seed_end"),
                       F.lit(False).alias("is_seed"))
    placed = running(F.sort_array(F.concat(seeds, words)), nothing, attach, MENTION)
    return F.transform(F.filter(placed, lambda m: F.size(m["contexts"]) > 0), lambda m: F.struct(*[
        m[name].alias(name) for name in ("start", "end", "kind", "value", "contexts")]))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written to the shared folder and read back."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def discover(found: DataFrame, min_trust: float = 0.8, min_seeds: int = 3) -> DataFrame:
    """Identifiers that trusted contexts introduce: key, kind, start, end.

    ``found`` has ``key`` and ``mentions``. A pattern's trust in a kind is the known
    part of the distinct values that follow it, counting one unknown value more
    than there are, and needs ``min_seeds`` known values. What trusted patterns
    introduce is known in the next round, if it has five digits or an at sign.
    Rounds go on until one discovers nothing.
    """
    each = found.select("key", F.explode("mentions").alias("m")).select(
        "key", "m.start", "m.end", "m.kind", "m.value", F.explode("m.contexts").alias("context"))
    edges = stored(each.groupBy("context", "value").agg(F.max("kind").alias("kind")), "identifier-contexts")
    sizes = edges.groupBy("context").agg(F.count("*").alias("values"))
    is_identifier = (F.length(F.regexp_replace("value", "[^0-9]", "")) >= 5) | F.contains("value", F.lit("@"))
    known = (edges.where("kind is not null").groupBy("value").agg(F.max("kind").alias("kind")))
    while True:
        best = (edges.select("context", "value").join(known, "value").groupBy("context", "kind")
                .agg(F.count("*").alias("known"))
                .where(F.col("known") >= min_seeds).join(sizes, "context")
                .withColumn("trust", F.col("known") / (F.col("values") + 1)).where(F.col("trust") >= min_trust)
                .groupBy("context").agg(F.max(F.struct("trust", "kind")).alias("best"))
                .select("context", "best.kind", "best.trust"))
        best = stored(best, "identifier-patterns")
        new = stored(edges.where(F.col("kind").isNull() & is_identifier).select("context", "value")
                     .join(best, "context").groupBy("value").agg(F.max(F.struct("trust", "kind")).alias("best"))
                     .select("value", "best.kind").join(known, "value", "left_anti"), "identifiers")
        if new.isEmpty():
            break
        known = known.unionByName(new)
    return (each.where(F.col("kind").isNull() & is_identifier).drop("kind").join(best, "context")
            .groupBy("key", "start", "end").agg(F.max(F.struct("trust", "kind")).alias("best"))
            .select("key", "best.kind", "start", "end"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in FORMS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct ``row``, with ``base`` and ``spans`` (kind, start, end).

    ``base`` has the finds by form; ``spans`` adds those discovered by context.
    Both are sorted by kind and start. Needs a column ``text``; null reads as
    empty. Rows are told apart by a key of their own, so repeated rows and ids
    do no harm.
    """
    text = F.col("row.text")
    found = stored(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                               F.monotonically_increasing_id().alias("key"))
                   .select("key", "row", formal_spans(text).alias("spans"))
                   .select("*", mentions(text, F.col("spans")).alias("mentions")), "personal-data")
    more = (discover(found.select("key", "mentions")).groupBy("key")
            .agg(F.collect_list(F.struct("kind", "start", "end")).alias("more")))
    base = F.transform("spans", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return (found.select("key", "row", base.alias("base")).join(more, "key", "left")
            .select("row", "base", F.sort_array(F.concat(
                "base", F.coalesce("more", F.array().cast("array<struct<kind:int,start:int,end:int>>"))))
                .alias("spans")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: finds by form (counts and a digest of their places), and all spans.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not used.
    """
    found = with_personal_data(docs.select("doc_id", "text"))

    def count(order: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == order)).cast("long")

    counts = [count(order).alias(f"n_{kind}") for order, kind in enumerate(FORMS)]
    return found.select("row.doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets.

    Columns stay as they are but for ``text`` and, where it exists, ``n_chars``,
    which counts the new text. Of overlapping spans the first one is replaced.
    """
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in FORMS], F.lit(""))  # the last one ends the text
    text = F.col("row.text")
    by_start = F.sort_array(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("before"), s["kind"].alias("kind"))))
    end = F.array(F.struct(F.length(text).alias("start"), (-F.length(text)).alias("before"),
                           F.lit(len(FORMS)).alias("kind")))

    def mask(blocks: Column) -> Column:
        def replace(last: Column, span: Column) -> Column:
            first = F.floor(last["end"] / CUT).cast("int")
            near = F.array_join(F.slice(blocks, first + 1, F.floor(span["start"] / CUT).cast("int") - first + 1), "")
            kept = F.substring(near, last["end"] % CUT + 1, span["start"] - last["end"])
            return F.when(span["start"] < last["end"], F.struct(last["end"].alias("end"), F.lit("").alias("text"))) \
                .otherwise(F.struct((-span["before"]).alias("end"), F.concat(
                    kept, names[span["kind"]]).alias("text")))

        nothing = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
        return F.array_join(F.transform(running(F.concat(by_start, end), nothing, replace, "struct<end:int,text:string>"),
                                        lambda piece: piece["text"]), "")

    masked = let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CUT}}}"), F.lit(0)), mask)
    clean = with_personal_data(docs).select("row", F.when(F.size("spans") > 0, masked)
                                            .otherwise(text).alias("masked"))

    def column(name: str) -> Column:
        if name == "text":
            return F.col("masked").alias(name)
        if name == "n_chars":
            return F.when(F.col("masked").isNull(), F.col("row.n_chars")).otherwise(
                F.length("masked").cast(docs.schema[name].dataType)).alias(name)
        return F.col("row")[name].alias(name)

    return clean.select(*[column(name) for name in docs.columns])
