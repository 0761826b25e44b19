"""Keyed tables that a sequence of runs keeps up to date without rewriting them.

A run adds only the rows of the keys that it changed, in hash buckets.  Which
folders hold a bucket is noted with the run's commit, so a run that stops half
way changes nothing.  Readers that name their keys open only the buckets of
those keys.

Every eighth change of a bucket merges its eight latest folders into one,
eight of those later into a larger one, and so on.  A row is thus rewritten
about as often as the number of runs has digits, and a bucket never consists
of more than a few folders.  Buckets that a run doesn't touch stay as they are.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perkflow.session import list_dir

if TYPE_CHECKING:
    from perkflow.plans.incremental import RunStore


@dataclass(frozen=True)
class KeyedTable:
    """Rows by key in the store's folder ``part``.

    With ``order``, a column that grows whenever a key's row changes, the table
    has one row per key: the one with the greatest value.  Without it, rows are
    only ever added.  ``buckets`` sets how finely reads and merges are cut, not
    the size of tasks; it must stay the same for all runs of a store.
    """

    store: RunStore
    part: str
    ddl: str
    keys: tuple[str, ...]
    order: str | None = None
    buckets: int = 16
    together: int = 8

    def bucket(self) -> Column:
        return F.pmod(F.hash(*self.keys), F.lit(self.buckets))

    def folders(self, run: int | None) -> dict[int, list[tuple[int, str]]]:
        """After ``run``: per bucket its folders, each with the number of merges behind it."""
        held = self.store.notes(run).get(self.part, {})
        return {int(b): [(merges, path) for merges, path in some] for b, some in held.items()}

    def read(self, run: int | None, keys: DataFrame | None = None) -> DataFrame:
        """The table after ``run``; with ``keys``, at least the rows of these keys.

        ``keys`` has the key columns and is evaluated here, so it should be a written table.
        """
        held = self.folders(run)
        if keys is not None and held:
            held = {r.bucket: held.get(r.bucket, []) for r in keys.select(self.bucket().alias("bucket")).distinct().collect()}
        return self._rows([path for some in held.values() for _, path in some])

    def carried(self, run: int | None, keys: DataFrame | None = None) -> DataFrame | None:
        """What a scan after ``run`` continues from (:meth:`read`); None if nothing is stored, so that it needn't look."""
        return self.read(run, keys) if self.folders(run) else None

    def write(self, changed: DataFrame, run: int) -> None:
        """Add the rows that ``run`` changed; they count from its commit on."""
        held = self.folders(self.store.previous(run))
        touched = self._put(changed, self.part, run)
        for b, path in touched.items():
            held[b] = [*held.get(b, []), (0, path)]
        due = {}
        for b in touched:
            crowded = [merges for merges, n in Counter(merges for merges, _ in held[b]).items() if n >= self.together]
            if crowded:
                due[b] = min(crowded)
        if due:
            old = self._rows([path for b, level in due.items() for merges, path in held[b] if merges == level])
            merged = self._put(old, f"{self.part}-merged", run)
            for b, level in due.items():
                held[b] = [(level + 1, merged[b]), *(h for h in held[b] if h[0] != level)]
        self.store.note(run, self.part, held)

    def _rows(self, paths: list[str]) -> DataFrame:
        spark = self.store.spark
        if not paths:
            return spark.createDataFrame([], self.ddl)
        rows = spark.read.schema(self.ddl).parquet(*(f"{self.store.root}/{p}" for p in paths))
        if self.order is None:
            return rows
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rows.columns), self.order).alias("_newest"))
        return newest.select("_newest.*")

    def _put(self, rows: DataFrame, part: str, run: int) -> dict[int, str]:
        """Write rows by bucket; returns the folder of every bucket that got any."""
        target = self.store.path(part, run)
        (rows.select(*StructType.fromDDL(self.ddl).names, self.bucket().alias("_bucket")).hint("rebalance", "_bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("_bucket").parquet(target))
        names = [n for n in list_dir(self.store.spark, target) if n.startswith("_bucket=")]
        return {int(n.split("=")[1]): f"{target[len(self.store.root) + 1:]}/{n}" for n in names}
