"""Named tables for bronze, silver and gold layers, without a transaction log.

``TableStore`` keeps each table as an external Parquet table under one root
folder. Every overwrite is copy-on-write: the next state is written to a new
version folder while readers still see the old one, and only then does the
catalog entry move to it. So a rewrite may read its own target (an update,
merge or compaction), a failed write leaves the previous version in place,
and no reader ever sees an empty or half-written table. Older versions stay
until ``expire`` is called, which deletes only those that the store wrote itself.

This assumes one writer per table, as plain Parquet tables always do.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass
class TableStore:
    """A set of external tables stored under ``root``."""

    spark: SparkSession
    root: str
    format: str = "parquet"
    #: Version folders that this store has written.
    written: set[str] = field(default_factory=set, init=False, repr=False)

    def location(self, name: str) -> str:
        """Folder that holds every version of table ``name``."""
        return f"{self.root.rstrip('/')}/{name}"

    def exists(self, name: str) -> bool:
        """Whether the session catalog has a version of ``name``."""
        return self.spark.catalog.tableExists(self._registered(name))

    def read(self, name: str, where: str | None = None) -> DataFrame:
        """Scan a table; a ``where`` predicate reaches the scan as a partition
        or pushed filter."""
        df = self.spark.table(self._registered(name))
        return df.filter(where) if where else df

    def write(
        self,
        df: DataFrame,
        name: str,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
        sort_by: Sequence[str] = (),
    ) -> str:
        """Land ``df`` as table ``name``; returns the version folder written.

        ``mode="overwrite"`` publishes a new version (copy-on-write);
        ``mode="append"`` adds rows to the current version, creating the table
        on first use.
        """
        if mode == "append" and self.exists(name):
            self.insert(df, name)
            return self.current_location(name)
        if mode not in ("overwrite", "append"):
            raise ValueError(f"unsupported mode {mode!r}")
        version = f"{self.location(name)}/v-{uuid.uuid4().hex[:12]}"
        staging = f"{name}__staging_{uuid.uuid4().hex[:8]}"
        writer = df.write.format(self.format).mode("overwrite").option("path", version)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            writer = writer.bucketBy(buckets or 1, *bucket_by)
            if sort_by:
                writer = writer.sortBy(*sort_by)
        self.written.add(version)
        writer.saveAsTable(staging)
        self._swap(staging, name, version)
        return version

    def replace(self, df: DataFrame, name: str, **layout) -> str:
        """Publish ``df`` as the next state of ``name`` (which ``df`` may read)."""
        return self.write(df, name, mode="overwrite", **layout)

    def replace_partitions(self, df: DataFrame, name: str, values: Sequence[str]) -> None:
        """Publish ``df`` (which may read ``name``) as the next state of the
        partitions ``values`` of a table with one partition column. A value
        without rows loses its partition; all others keep their files. Each
        partition moves to its new files in one catalog update; a run that
        breaks off between two of them is completed by running it again.
        """
        self._settle(name)
        column = next(c.name for c in self.spark.catalog.listColumns(name) if c.isPartition)
        version = f"{self.location(name)}/v-{uuid.uuid4().hex[:12]}"
        staging = f"{name}__staging_{uuid.uuid4().hex[:8]}"
        (df.hint("rebalance", column).write.format(self.format).option("path", version)
           .partitionBy(column).saveAsTable(staging))
        written, present = self._partitions(staging), self._partitions(name)
        self.spark.sql(f"DROP TABLE {staging}")
        for value in values:
            folder, spec = f"{column}={value}", f"PARTITION ({column} = '{value}')"
            if folder not in written:
                self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {spec}")
            elif folder in present:
                self.spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION '{version}/{folder}'")
            else:
                self.spark.sql(f"ALTER TABLE {name} ADD {spec} LOCATION '{version}/{folder}'")
        self.spark.catalog.refreshTable(name)

    def _partitions(self, name: str) -> set[str]:
        return {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}

    def insert(self, df: DataFrame, name: str) -> None:
        """Append rows, matched to the table's columns by name and coerced to
        its types; a value that does not fit becomes NULL."""
        self._settle(name)
        target = self.spark.table(name).schema
        coerced = df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in target])
        coerced.write.insertInto(name)

    def create(self, name: str, schema: StructType | str, if_exists: str = "keep") -> bool:
        """Create an empty typed table. Returns True when a table was created.

        ``if_exists="keep"`` leaves an existing table alone;
        ``if_exists="replace"`` publishes a new, empty version.
        """
        if self.exists(name):
            if if_exists == "keep":
                return False
            if if_exists != "replace":
                raise ValueError(f"unsupported if_exists {if_exists!r}")
        empty = self.spark.createDataFrame([], schema)
        self.write(empty, name)
        return True

    def drop(self, name: str) -> None:
        """Forget a table; its files stay where they are. No error if absent."""
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self._previous(name)}")

    def expire(self, name: str) -> list[str]:
        """Delete the old versions of an unpartitioned table that this store wrote,
        with all rows that only they hold; queries that still read them fail.
        Returns the old versions written by others, which stay."""
        if any(c.isPartition for c in self.spark.catalog.listColumns(name)):
            raise ValueError(f"{name} is partitioned: its versions share files")
        current = self.current_location(name).rstrip("/").rsplit("/", 1)[-1]
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.location(name))
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        left = []
        for status in files.listStatus(folder):
            version = f"{self.location(name)}/{status.getPath().getName()}"
            if version in self.written and not version.endswith(f"/{current}"):
                files.delete(status.getPath(), True)
                self.written.discard(version)
            elif not version.endswith(f"/{current}"):
                left.append(version)
        return left

    def current_location(self, name: str) -> str:
        """Folder of the version ``name`` currently points at."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._registered(name)}").collect()
        for r in rows:
            if r.col_name == "Location":
                return r.data_type
        raise KeyError(name)

    def _swap(self, staging: str, name: str, version: str) -> None:
        """Point ``name`` at the freshly written ``staging`` table.

        When the table exists with the same columns and no directory
        partitions, its location is moved in one catalog update, so the name
        never disappears. A partitioned table keeps per-partition locations
        in the catalog, so it (and any table whose layout changes) steps aside
        under a second name until the staged entry has taken its place. In
        between, and after a failure there, ``read`` finds the old version.
        """
        self._settle(name)
        if self.exists(name) and self._same_unpartitioned_layout(staging, name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
            self.spark.sql(f"DROP TABLE {staging}")
        else:
            if self.exists(name):
                self.spark.sql(f"ALTER TABLE {name} RENAME TO {self._previous(name)}")
            self.spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
            self.spark.sql(f"DROP TABLE IF EXISTS {self._previous(name)}")
        self.spark.catalog.refreshTable(name)

    @staticmethod
    def _previous(name: str) -> str:
        return f"{name}__previous"

    def _registered(self, name: str) -> str:
        """``name``, or where its old version is while a new one takes its place."""
        previous = self._previous(name)
        moved = not self.spark.catalog.tableExists(name) and self.spark.catalog.tableExists(previous)
        return previous if moved else name

    def _settle(self, name: str) -> None:
        """Before a change to ``name``: clear up after a swap that broke off."""
        previous = self._previous(name)
        if self._registered(name) == previous:
            self.spark.sql(f"ALTER TABLE {previous} RENAME TO {name}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {previous}")

    def _same_unpartitioned_layout(self, staging: str, name: str) -> bool:
        def layout(table: str) -> list:
            return [(c.name, c.dataType, c.isPartition, c.isBucket) for c in self.spark.catalog.listColumns(table)]

        new, old = layout(staging), layout(name)
        return new == old and not any(part for _, _, part, _ in new)
