"""Keyed upserts: keep one winning row per key by a total ordering.

Rows whose key occurs once win as they are. The winner of each other key is
the greatest struct of its ordering, found in a single aggregation, which
combines partially on every task before the shuffle, so a key with very many
versions doesn't land in one task. Because the ordering is total, merging is
idempotent and the result does not depend on the order in which batches arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolus.operators.repeats import split_repeated
from aeolus.sources.layers import read_layer


def latest_by_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` struct is greatest.

    Struct ordering compares fields left to right and ranks null below any
    value, so each field acts as "descending, nulls last" among ties. The
    columns that ``order`` leaves out settle what is still tied.
    """
    ranks = {f"_{i}": F.col(o) if isinstance(o, str) else o for i, o in enumerate(order)}
    fields = {o: f"_{i}" for i, o in enumerate(order) if isinstance(o, str)}
    others = [c for c in df.columns if c not in keys and c not in fields]
    repeated, single = split_repeated(df, keys)
    winner = F.max(F.struct(*[rank.alias(name) for name, rank in ranks.items()], *others))
    picked = repeated.groupBy(*keys).agg(winner.alias("_w"))
    return single.unionByName(picked.select(*[
        F.col(c) if c in keys else F.col("_w").getField(fields.get(c, c)).alias(c) for c in df.columns]))


def in_partitions(touched: DataFrame) -> Column:
    """A filter on partition columns that the scan can use to leave other partitions out."""
    rows, found = touched.collect(), F.lit(True)
    for name in touched.columns:
        values = {row[name] for row in rows}
        found &= F.col(name).isin(sorted(values - {None})) | (F.lit(None in values) & F.col(name).isNull())
    return found


def merge_latest(spark, path: str, updates: DataFrame, keys: list[str],
                 order: list[Column | str], fmt: str = "parquet",
                 partition_by: dict[str, Column] | None = None) -> DataFrame:
    """Upsert ``updates`` into the table at ``path`` and return the table's rows.

    Existing rows and updates compete per key: changed keys are replaced,
    new keys inserted. With ``partition_by`` (partition column -> expression
    of the key columns, so that a key always lands in one partition), only
    the partitions that the updates touch are read, merged and replaced. Their
    names are gathered first, so they should be few, such as months. The merged rows are checkpointed
    before the overwrite, so it never reads the files it is replacing, and a
    restart simply merges again. Empty updates leave the table as it is.
    """
    parts = dict(partition_by or {})
    columns = updates.columns
    updates = updates.withColumns(parts) if parts else updates
    current = read_layer(spark, path, fmt, updates.schema)
    merged = updates
    if current is not None:
        if parts:
            current = current.where(in_partitions(updates.select(*parts).distinct()))
        merged = current.unionByName(updates)
    merged = latest_by_key(merged, [*keys, *parts], order)
    if current is not None:
        merged = merged.checkpoint()
    if parts:
        # few files for each partition, while a large one is still split
        merged = merged.hint("rebalance", *[F.col(c) for c in parts])
    writer = merged.write.format(fmt).mode("overwrite")
    if parts:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
    writer.save(path)
    return read_layer(spark, path, fmt, updates.schema).select(*columns)
