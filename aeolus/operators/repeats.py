"""Tell rows whose values may occur again from those that occur once, without moving the rows.

Only a 64-bit hash of each row is shuffled. The hashes that occur more than
once set bits in a table of bounded size, which every task gets to look up its
own rows. A few single rows find their bits set by others, so rows that
"may repeat" still have to be grouped; no repeated row is ever missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The table of bits has this many words of 64 bits at most (about 60 MB in an executor's memory).
WORDS = 1 << 20


def _word_and_bits(hashed: Column) -> tuple[Column, Column]:
    """The word that a hash belongs to, and the three bits that it sets there."""
    one = F.lit(1).cast("bigint")
    first, second, third = (F.call_function("shiftleft", one, F.shiftright(hashed, at).bitwiseAND(F.lit(63)).cast("int"))
                            for at in (0, 6, 12))
    return F.shiftright(hashed, 18).bitwiseAND(F.lit(WORDS - 1)), first.bitwiseOR(second).bitwiseOR(third)


def split_repeated(rows: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose values in ``columns`` may occur again, and the rows whose values occur once.

    Nulls equal each other. Each row is in exactly one of both results.
    """
    hashes = rows.select(F.xxhash64(*columns).alias("_hash")).groupBy("_hash").count()
    word, bits = _word_and_bits(F.col("_hash"))
    marks = F.broadcast(hashes.filter("count > 1").groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_bits")))
    word, bits = _word_and_bits(F.xxhash64(*columns))
    marked = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bits) == bits)
    return rows.join(marks, marked, "left_semi"), rows.join(marks, marked, "left_anti")
