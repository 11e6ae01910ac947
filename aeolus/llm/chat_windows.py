"""Chat transcripts as training windows of a token budget.

Each turn is written with marks for its role, and marks inside a text are
escaped so that the transcript can be read back exactly. The sum of the tokens
before a turn decides which window it belongs to, so windows begin and end
with whole turns and no conversation has to be walked through from its start.
A window opens with the conversation's system turn and a limited stretch of
earlier turns. Those repeats are left out of the loss mask: every assistant
text is a target once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolus.llm.byte_bpe import encode_column
from aeolus.session import scratch_path, ship_package

#: Control strings: other turns stand between INST marks, assistant texts end with ``</s>``.
CONTROL = r"([\[<])(\\*)(/?INST\]|/?s>)"
ESCAPED = r"([\[<])\\(\\*)(/?INST\]|/?s>)"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, also into escaped ones."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: str) -> str:
    return re.sub(ESCAPED, r"\1\2\3", text)


def render_turn(role: Column, text: Column) -> Column:
    """A turn between its marks. Other roles than assistant are named in the first line."""
    name = F.regexp_replace(F.regexp_replace(escape(role), r"\\", r"\\\\"), "\n", r"\\n")
    return (F.when(role == "assistant", F.concat(escape(text), F.lit("</s>")))
            .otherwise(F.concat(F.lit("[INST]"), name, F.lit("\n"), escape(text), F.lit("[/INST]"))))


def chat_windows(turns: DataFrame, tokens: list[bytes], window_tokens: int = 4096,
                 history_tokens: int = 512, system_tokens: int = 512) -> DataFrame:
    """Windows of every conversation: conv_id, window, text, repeated, targets.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not used. Null roles and texts read as empty, a null turn number comes
    first, and turns with equal numbers follow by role and text. ``repeated``
    counts the turns at the window's start that earlier windows have as well;
    ``targets`` are the (start, length) spans of its loss mask in code points.
    ``tokens`` is the vocabulary that counts tokens. A window stays within
    ``window_tokens`` unless its system turn is longer than ``system_tokens``
    or a turn is longer than half of what system turn and history leave.
    """
    spark = turns.sparkSession
    ship_package(spark)
    new_tokens = (window_tokens - history_tokens - system_tokens) // 2
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    # conversations may be split over tasks, so the sums are taken in two steps
    path = scratch_path(spark, "chat-turns")
    (plain.withColumn("shown", render_turn(F.col("role"), F.col("text")))
     .withColumn("tokens", F.length(encode_column(tokens)("shown")) / 4)
     .repartitionByRange("conv_id", "turn", "role", "text")
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    stored = spark.read.parquet(path)
    within = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    before_part = (stored.groupBy("conv_id", "part").agg(F.sum("tokens").alias("of_part"))
                   .select("part", F.col("conv_id").alias("conv"),
                           (F.sum("of_part").over(Window.partitionBy("conv_id").orderBy("part"))
                            - F.col("of_part")).alias("before")))
    summed = (stored.select("*", F.row_number().over(within).alias("row"),
                            (F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, 0))
                             - F.col("tokens")).alias("inside"))
              .join(before_part.withColumnRenamed("part", "p"),
                    F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("part") == F.col("p")))
              .withColumn("start", F.col("inside") + F.col("before"))
              .withColumn("window", F.floor(F.col("start") / new_tokens)))
    turn = F.struct(F.struct("part", "row").alias("place"), "shown",
                    (F.col("role") == "assistant").alias("target"))
    placed = summed.select("conv_id", "window", "role", "start", turn.alias("t"))
    history = (placed.where(F.col("start") >= (F.col("window") + 1) * new_tokens - history_tokens)
               .select("conv_id", (F.col("window") + 1).alias("window"), "t", F.lit(True).alias("again")))
    systems = (placed.where("role = 'system'").groupBy("conv_id")
               .agg(F.min_by(F.struct("window", "t"), "t.place").alias("s"))
               .select(F.col("conv_id").alias("conv"), "s"))
    retained = (placed.select("conv_id", "window").distinct()
                .join(systems, F.col("conv_id").eqNullSafe(F.col("conv"))
                      & (F.col("window") > F.col("s.window")))
                .select("conv_id", "window", "s.t", F.lit(True).alias("again")))
    own = placed.select("conv_id", "window", "t", F.lit(False).alias("again"))
    # a set, as the system turn may also be part of the history
    grouped = (own.unionByName(history).unionByName(retained).groupBy("conv_id", "window")
               .agg(F.sort_array(F.collect_set(F.struct("t.place", "again", "t.shown", "t.target")))
                    .alias("turns"))
               .where(F.exists("turns", lambda t: ~t["again"])))
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).alias("end"),
                          F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda state, t: F.struct(
            (state["end"] + F.length(t["shown"])).alias("end"),
            F.when(t["target"] & ~t["again"], F.concat(state["spans"], F.array(F.struct(
                state["end"].alias("start"), (F.length(t["shown"]) - len("</s>")).alias("length")))))
            .otherwise(state["spans"]).alias("spans")),
        lambda state: state["spans"])
    return grouped.select("conv_id", "window",
                          F.array_join(F.transform("turns", lambda t: t["shown"]), "").alias("text"),
                          F.size(F.filter("turns", lambda t: t["again"])).alias("repeated"),
                          spans.alias("targets"))


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The (role, text) pairs that a window's text was written from."""
    at = 0
    while at < len(text):
        if text.startswith("[INST]", at):
            end = text.index("[/INST]", at)
            role, _, body = text[at + 6:end].partition("\n")
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
            yield unescape(role), unescape(body)
            at = end + 7
        else:
            end = text.index("</s>", at)
            yield "assistant", unescape(text[at:end])
            at = end + 4


def transcript_digest(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows; digests of turns and targets.

    Windows stream by in order, so a long conversation needs no more memory
    than a short one.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, conv, state = [], None, None

        def close() -> None:
            if state:
                rows.append([conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(),
                             state[4]])

        for batch in batches:
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != conv:
                    close()
                    conv, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["text"]
                state[4] += len(text)
                for role, body in list(read_turns(text))[row["repeated"]:]:
                    state[0] += 1
                    state[1].update(f"{role}\n{body}\n".encode())
                for span in row["targets"]:
                    target = unescape(text[span["start"]:span["start"] + span["length"]])
                    state[2] += len(target)
                    state[3].update(target.encode())
            if len(rows) > 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], schema=layout)
                rows.clear()
        close()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], schema=layout)

    layout = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                        ("formatted_chars", pa.int64())])
    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long"))
