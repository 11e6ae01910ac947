"""Fingerprints that reveal how many passages of two texts differ.

A text's passages (its lines, and the sentences in them) become 64-bit digests,
which are thrown into the cells of an invertible Bloom lookup table: a cell
holds how many digests it got and their XOR. Subtracting two tables cancels the
passages that both texts have. What is left is peeled: a cell with one digest
names it, which frees further cells. If peeling gets stuck, the tables were too
small for the difference, and larger ones are tried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of one table: three rows of 8, and each digest has a cell in each row.
ROWS, SLOTS = 3, 8
#: Peeling rounds; a table of 24 cells that can be peeled needs fewer.
ROUNDS = 8
#: Differing digests that a table is meant for when the tables are enlarged.
LOAD = 8


def let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def passage_digests(text: Column) -> Column:
    """Sorted distinct digests of a text's passages; none for null and empty texts.

    The low 16 bits check the upper 48, so that a digest can be told from a
    XOR of several.
    """
    passages = F.filter(F.split(F.coalesce(text, F.lit("")), "[.\n]"), lambda p: p != "")
    return F.sort_array(F.array_distinct(F.transform(passages, lambda p: signed(
        F.xxhash64(p).bitwiseAND(F.lit(-65536))))))


def check_bits(upper: Column) -> Column:
    return F.xxhash64(upper).bitwiseAND(F.lit(65535))


def signed(upper: Column) -> Column:
    return upper.bitwiseOR(check_bits(upper))


def slot(digest: Column, row: int) -> Column:
    """The digest's cell in a row of the table."""
    return F.shiftrightunsigned(digest, 16 + 3 * row).bitwiseAND(F.lit(SLOTS - 1))


def table(digests: Column) -> Column:
    """The 24 cells of a set of digests, row by row."""
    empty = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("xor"))

    def cell(row: int, place: int) -> Column:
        return F.aggregate(digests, empty, lambda s, d: F.when(slot(d, row) == place, F.struct(
            (s["n"] + 1).alias("n"), s["xor"].bitwiseXOR(d).alias("xor"))).otherwise(s))

    return F.array(*[cell(row, place) for row in range(ROWS) for place in range(SLOTS)])


def fingerprint(cells: Column) -> Column:
    """A table as text: each cell's number of digests and their XOR in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.concat(
        F.hex(c["n"]), F.lit(":"), F.hex(c["xor"]))), " ")


def peel(left: Column, right: Column) -> Column:
    """How many digests two tables don't share, or null if peeling gets stuck."""
    cells = F.zip_with(left, right, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["xor"].bitwiseXOR(b["xor"]).alias("xor")))
    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"), F.lit(True).alias("going"))

    def placed(cell: Column) -> Column:
        """The digest of a cell with the numbers of its three cells."""
        return F.struct(cell["n"].alias("n"), cell["xor"].alias("xor"), *[
            (slot(cell["xor"], row) + row * SLOTS).alias(f"cell{row}") for row in range(ROWS)])

    def round_(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (
            check_bits(c["xor"].bitwiseAND(F.lit(-65536))) == c["xor"].bitwiseAND(F.lit(65535)))))
        peeled = let(F.transform(single, placed), lambda found: F.when(F.size(found) == 0, F.struct(
            state["cells"].alias("cells"), state["found"].alias("found"), F.lit(False).alias("going"))).otherwise(F.struct(
            F.transform(state["cells"], lambda c, i: F.aggregate(
                found, c, lambda s, d: F.when(
                    (d["cell0"] == i) | (d["cell1"] == i) | (d["cell2"] == i), F.struct(
                    (s["n"] - d["n"]).alias("n"), s["xor"].bitwiseXOR(d["xor"]).alias("xor")))
                .otherwise(s))).alias("cells"),
            (state["found"] + F.size(found)).alias("found"), F.lit(True).alias("going"))))
        return F.when(state["going"], peeled).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, round_, lambda s: F.when(
        ~F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["xor"] != 0)), s["found"]))


def differing(left: Column, right: Column, left_table: Column, right_table: Column) -> Column:
    """Number of digests that only one of two sets has.

    First one table for each set, as in the fingerprint. If that can't be peeled, as
    many tables as the sets' sizes call for, each for the digests with certain
    bits; and a table that still can't be peeled gives way to its own digests.
    """
    bits = F.ceil(F.log2((F.size(left) + F.size(right)) / LOAD + 1)).cast("int")

    def share(digests: Column, shift: int, part: Column, last: Column) -> Column:
        return F.filter(digests, lambda d: F.shiftrightunsigned(d, shift).bitwiseAND(last) == part)

    def over_parts(l: Column, r: Column, shift: int, last: Column, count) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0).cast("long"), last), F.lit(0),
            lambda total, part: total + let(F.struct(share(l, shift, part, last).alias("l"),
                                                     share(r, shift, part, last).alias("r")), count))

    def one_table(s: Column) -> Column:
        return F.coalesce(peel(table(s["l"]), table(s["r"])),
                          F.size(F.array_except(s["l"], s["r"])) + F.size(F.array_except(s["r"], s["l"])))

    # split in two steps, so that long texts aren't searched once for each table
    half = F.floor(bits / 2)
    last = F.struct(*[(F.pow(F.lit(2), n).cast("long") - 1).alias(name)
                      for name, n in (("outer", half), ("inner", bits - half))])
    larger = let(last, lambda n: over_parts(
        left, right, 48, n["outer"], lambda s: over_parts(s["l"], s["r"], 32, n["inner"], one_table)))
    return F.coalesce(peel(left_table, right_table), larger)


def likeness(one: str, other: str) -> Column:
    """Shared passages as a part of all passages of two texts; 1 if neither has any.

    Takes the names of the columns with the texts' digests; beside each is its table.
    """
    left, right = F.col(one), F.col(other)
    both = F.size(left) + F.size(right)
    return F.when(both == 0, F.lit(1.0)).otherwise(
        let(differing(left, right, F.col(f"{one}_table"), F.col(f"{other}_table")), lambda d: (both - d) / (both + d)))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edits, and how alike they are.

    ``versions`` needs ``doc_id``, ``text``, ``edited`` and ``following``, the
    text of another document; other columns are not used. Null texts read as
    empty. Equal texts have equal fingerprints.
    """
    digests = versions.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                              F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
                              *[passage_digests(F.col(c)).alias(c) for c in ("text", "edited", "following")])
    tables = digests.select("*", *[table(F.col(c)).alias(f"{c}_table") for c in ("text", "edited", "following")])
    return tables.select("doc_id", "n_chars", "edited_sha256",
                         fingerprint(F.col("text_table")).alias("fingerprint"),
                         fingerprint(F.col("edited_table")).alias("edited_fingerprint"),
                         likeness("text", "edited").alias("near_edited"),
                         likeness("text", "following").alias("near_next"))
