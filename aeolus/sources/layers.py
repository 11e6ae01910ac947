"""Stored layers: replace-and-verify writes, guarded reads, catalog tables."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class WriteVerificationError(RuntimeError):
    """The rows read back from a written table differ from the rows written."""


def write_layer(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None,
                metrics: dict[str, Column] | None = None) -> dict:
    """Write ``df`` to ``path`` and return metrics observed during the write.

    The row count (``rows``) and any extra ``metrics`` are computed by an
    :class:`Observation` on the same pass as the write, so no second scan is
    spent on them.
    """
    obs = Observation()
    exprs = [F.count(F.lit(1)).alias("rows")]
    exprs += [expr.alias(name) for name, expr in (metrics or {}).items()]
    writer = df.observe(obs, *exprs).write.format(fmt).mode(mode)
    if partition_by:
        # the whole table is replaced, also partitions that have no rows now
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    writer.save(path)
    return dict(obs.get)


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet",
               schema=None, **options) -> DataFrame | None:
    """Scan a stored layer; ``None`` when nothing exists at ``path``.

    Only a missing path is tolerated; every other failure propagates.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            log.info("no layer at %s; branch skipped", path)
            return None
        raise


def verify_readback(spark: SparkSession, path: str, expected_rows: int,
                    fmt: str = "parquet") -> DataFrame:
    """Read a written table back and fail unless it holds ``expected_rows``."""
    back = read_layer(spark, path, fmt)
    if back is None:
        raise WriteVerificationError(f"nothing was written at {path}")
    got = back.count()
    if got != expected_rows:
        raise WriteVerificationError(f"{path}: wrote {expected_rows} rows, read back {got}")
    return back


class LayerStore:
    """Named tables under one root folder, each replaced as a whole."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, name: str, df: DataFrame, metrics: dict[str, Column] | None = None,
                partition_by: list[str] | None = None) -> tuple[DataFrame, dict]:
        """Overwrite table ``name`` with ``df``, verify it, and return it re-read."""
        observed = write_layer(df, self.path(name), self.fmt, "overwrite",
                               partition_by, metrics)
        back = verify_readback(self.spark, self.path(name), observed["rows"], self.fmt)
        log.info("%s: %d rows written", name, observed["rows"])
        return back, observed

    def load(self, name: str) -> DataFrame | None:
        return read_layer(self.spark, self.path(name), self.fmt)


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create catalog namespace ``name`` if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def publish_table(df: DataFrame, table: str, path: str | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Replace catalog table ``table`` (``db.name``) with ``df`` and scan it."""
    writer = df.write.format(fmt).mode("overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def add_columns(spark: SparkSession, table: str, columns: dict[str, str]) -> DataFrame:
    """Add nullable columns to a stored table's schema without rewriting data.

    Existing rows read null in the new columns. Adding a column that already
    exists raises, rather than silently changing the table.
    """
    present = {c.lower() for c in spark.table(table).columns}
    clash = [c for c in columns if c.lower() in present]
    if clash:
        raise ValueError(f"{table} already has columns {clash}")
    spec = ", ".join(f"`{name}` {ddl}" for name, ddl in columns.items())
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({spec})")
    spark.catalog.refreshTable(table)
    return spark.table(table)
