"""Tables that are replaced as a whole while they are being read.

Every version is written to a folder of its own and counts only once a marker file
stands in it, which is moved there when the rows have been read back. So a reader that
opened the table earlier finishes on its version, and a write that fails or is cut short
changes nothing. The marker also keeps notes, such as how far the inputs were read:
rows and notes change together or not at all. Old versions are left to housekeeping.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.sources.layers import create_namespace, verify_readback, write_layer

MARKER = "_PUBLISHED"


class VersionedTable:
    """The versions under ``root``; ``name`` (``namespace.table``) leads to the latest one."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark, self.root, self.name = spark, root.rstrip("/"), name

    def _path(self, text: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(text)

    def _files(self):
        return self._path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, pattern: str) -> list[str]:
        """Names of the version folders that match, oldest first."""
        found = self._files().globStatus(self._path(f"{self.root}/v*{pattern}")) or []
        return sorted(status.getPath().toString()[len(status.getPath().getParent().toString()) + 1:]
                      if not pattern else status.getPath().getParent().getName() for status in found)

    def latest_path(self) -> str | None:
        published = self._versions(f"/{MARKER}")
        return f"{self.root}/{published[-1]}" if published else None

    def latest(self) -> DataFrame | None:
        """The rows of the latest version; the frame stays on it when newer ones follow."""
        path = self.latest_path()
        return None if path is None else self.spark.read.parquet(path)

    def notes(self) -> dict:
        """What was noted with the latest version."""
        path = self.latest_path()
        if path is None:
            return {}
        stream = self._files().open(self._path(f"{path}/{MARKER}"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish(self, df: DataFrame, notes: dict | None = None) -> DataFrame:
        """Write ``df`` as the next version, verify it, and only then let readers see it."""
        begun = self._versions("")
        path = f"{self.root}/v{int(begun[-1][1:]) + 1 if begun else 1:09d}"
        rows = write_layer(df, path, mode="errorifexists")["rows"]
        back = verify_readback(self.spark, path, rows)
        files, unfinished = self._files(), self._path(f"{path}/_{MARKER}")
        stream = files.create(unfinished, True)
        stream.write(bytearray(json.dumps(notes or {}).encode()))
        stream.close()
        files.rename(unfinished, self._path(f"{path}/{MARKER}"))
        if self.name:
            self._lead_to(path)
        return back

    def _lead_to(self, path: str) -> None:
        if self.spark.catalog.tableExists(self.name):
            if self.spark.table(self.name).schema == self.spark.read.parquet(path).schema:
                self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(self.name)
                return
            # the table has a location of its own choice, so dropping its name keeps its files
            self.spark.sql(f"DROP TABLE {self.name}")
        create_namespace(self.spark, self.name.split(".")[0], f"{self.root}/catalog")
        self.spark.catalog.createTable(self.name, path=path, source="parquet")


def count_changes(before: DataFrame | None, after: DataFrame, keys: list[str]) -> dict[str, int]:
    """Rows of ``after`` and how many keys are new, have other values, or are gone.

    Null equals null and NaN equals NaN. Numbers are the same if they differ by at most a
    billionth of the larger one, or of 1.
    """
    if before is None:
        before = after.limit(0)
    old = before.select(F.struct(*keys).alias("key"), F.struct(*after.columns).alias("old"))
    new = after.select(F.struct(*keys).alias("key"), F.struct(*after.columns).alias("new"))

    def differs(name: str, kind: str) -> Column:
        a, b = F.col("old")[name], F.col("new")[name]
        if kind not in ("double", "float"):
            return ~a.eqNullSafe(b)
        close = F.abs(a - b) <= 1e-9 * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
        return ~(a.eqNullSafe(b) | F.coalesce(close & ~F.isnan(a) & ~F.isnan(b), F.lit(False)))

    other = reduce(Column.__or__, [differs(name, kind) for name, kind in after.dtypes if name not in keys])
    counts = old.join(new, "key", "full").agg(
        F.count("new").alias("row_count"), F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & other).alias("changed"),
        F.count_if(F.col("new").isNull()).alias("removed"))
    return counts.first().asDict()
