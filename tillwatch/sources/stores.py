"""File-backed tables with atomic, idempotent batch writes.

Each batch is written to its own directory and becomes visible only once its commit marker exists. A job that fails
mid-write therefore leaves the table unchanged, and a rerun commits the batch without duplicating rows.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.operators.skew import anti_join
from tillwatch.session import get_rows_per_task
from tillwatch.sources import folders
from tillwatch.sources.schemas import Schema, to_ddl
from tillwatch.sources.sinks import CSV_OPTIONS, parquet_options
from tillwatch.sources.tables import create_local_table

CHANGES_PER_SNAPSHOT = 16
BATCHES_PER_FOLD = 32
# Tables with at least this many columns justify stronger compression, and extra scans to avoid a shuffle.
WIDE = 32
# Bucket size as a multiple of the per-task row limit for one key. The default gives files of a few hundred MB.
TASKS_PER_BUCKET = 100


def store_once(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Call ``write`` to populate the directory ``path`` unless it is already committed, and return ``path``."""
    if not folders.exists(spark, f"{path}/_complete"):
        write(path)
        folders.touch(spark, f"{path}/_complete")
    return path


def get_or_init_number(
    spark: SparkSession, folder: str, choose: Callable[[], int]
) -> int:
    """Return the integer persisted in ``folder``, initializing it with ``choose`` on first use."""
    if not folders.list_folder(spark, folder):
        folders.touch(spark, f"{folder}/{choose()}")
    (name,) = folders.list_folder(spark, folder)
    return int(name)


class BatchLog:
    """An append-only table of numbered batches. CSV requires an explicit ``schema``; Parquet is self-describing."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        schema: Schema | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._format = file_format
        self._options = CSV_OPTIONS if file_format == "csv" else {}
        self._schema = to_ddl(schema) if schema else None

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those below ``before``."""
        batch_ids = sorted(
            map(int, folders.list_folder(self.spark, f"{self.folder}/_complete"))
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if not folders.exists(self.spark, self._marker(batch_id)):
            path = folders.claim_path(self.spark, self._path(batch_id))
            rows.write.save(
                path, self._format, mode="overwrite", **self._write_options(rows)
            )
            folders.touch(
                self.spark, folders.claim_path(self.spark, self._marker(batch_id))
            )
        self._schema = rows.schema
        return self.read([batch_id])

    def read(self, numbers: list[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self._load(
            [
                self._path(batch_id)
                for batch_id in (self.batches() if numbers is None else numbers)
            ]
        )

    def expire(self, before: int) -> None:
        """Delete batches with IDs below ``before``, but only those written by this run."""
        for batch_id in self.batches(before):
            folders.remove_if_claimed(self.spark, self._marker(batch_id))
            folders.remove_if_claimed(self.spark, self._path(batch_id))

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths and self._schema is None:
            raise FileNotFoundError(f"No complete batch in {self.folder}")
        if not paths:
            return self.spark.createDataFrame([], self._schema).limit(0)
        return self.spark.read.load(paths, self._format, self._schema, **self._options)

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"

    def _marker(self, batch_id: int) -> str:
        return f"{self.folder}/_complete/{batch_id}"

    def _write_options(self, rows: DataFrame) -> dict[str, str]:
        return self._options or parquet_options(rows) | (
            {"compression": "zstd"} if len(rows.columns) >= WIDE else {}
        )


class PartitionedLog:
    """An append-only Parquet table partitioned by the expression ``part``, such as a date or a hash bucket.

    Reads are pruned to the partitions that the caller needs. Batches are appended in ID order. Batches with negative
    IDs hold data that predates the stream, and are never compacted.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: Schema, part: Column):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.part = part

    @classmethod
    def in_buckets(cls, folder: str, key: str, rows: DataFrame) -> "PartitionedLog":
        """Open a log hash-partitioned by ``key``. The bucket count is fixed on first use from the size of ``rows``."""
        spark = rows.sparkSession
        rows_per_bucket = TASKS_PER_BUCKET * get_rows_per_task(spark)
        n_buckets = get_or_init_number(
            spark, f"{folder}/_buckets", lambda: rows.count() // rows_per_bucket + 1
        )
        return cls(
            spark, folder, dict(rows.dtypes), F.pmod(F.xxhash64(key), F.lit(n_buckets))
        )

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch unless it is already committed or compacted."""
        if not 0 <= batch_id <= self._last_folded():
            self._write(rows, f"batch={batch_id}", f"_complete/{batch_id}")

    def read(self, lookup_df: DataFrame, before: int) -> DataFrame:
        """Read batches with IDs below ``before``, pruned to the partitions that the rows of ``lookup_df`` map to."""
        if before <= self._last_folded():
            raise ValueError(
                f"Batch {before} of {self.folder} can no longer be told from the ones before it"
            )
        required_parts = {
            f"part={part}"
            for (part,) in lookup_df.select(self.part).distinct().collect()
        }
        stored = [
            *self._folded().items(),
            *self._parts(f"batch={batch_id}" for batch_id in self._unfolded(before)),
        ]
        return self._load([path for part, path in stored if part in required_parts])

    def compact_if_due(self, before: int) -> None:
        """Compact batches with IDs below ``before`` into one directory per partition, once enough have accumulated.

        Only the affected partitions are rewritten. A compaction becomes visible once its commit marker exists, so a
        failure at any point neither loses nor duplicates rows. Superseded files are deleted if this run wrote them,
        and are otherwise ignored.
        """
        batch_ids = [batch_id for batch_id in self._unfolded(before) if batch_id >= 0]
        if len(batch_ids) < BATCHES_PER_FOLD:
            return
        new_parts = self._parts(f"batch={batch_id}" for batch_id in batch_ids)
        compacted_parts = self._folded()
        superseded_paths = [
            compacted_parts[part] for part in dict(new_parts) if part in compacted_parts
        ]
        rows = self._load([path for _, path in new_parts] + superseded_paths)
        self._write(rows, f"folded/{batch_ids[-1]}", f"_folds/{batch_ids[-1]}")

        for path in superseded_paths:
            folders.remove_if_claimed(self.spark, path)
        empty_versions = [
            version
            for version in self._marked("_folds")[:-1]
            if not self._parts([f"folded/{version}"])
        ]
        names = [
            name
            for batch_id in batch_ids
            for name in (f"_complete/{batch_id}", f"batch={batch_id}")
        ]
        for name in names + [
            f"{subdir}/{version}"
            for version in empty_versions
            for subdir in ("_folds", "folded")
        ]:
            folders.remove_if_claimed(self.spark, f"{self.folder}/{name}")

    def _write(self, rows: DataFrame, name: str, marker: str) -> None:
        if not folders.exists(self.spark, f"{self.folder}/{marker}"):
            rebalanced_df = rows.select(*self.schema, self.part.alias("part")).hint(
                "rebalance", "part"
            )
            rebalanced_df.write.parquet(
                folders.claim_path(self.spark, f"{self.folder}/{name}"),
                "overwrite",
                "part",
            )
            folders.touch(
                self.spark, folders.claim_path(self.spark, f"{self.folder}/{marker}")
            )

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_table(self.spark, [], self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)

    def _marked(self, kind: str) -> list[int]:
        return sorted(
            map(int, folders.list_folder(self.spark, f"{self.folder}/{kind}"))
        )

    def _last_folded(self) -> int:
        return max(self._marked("_folds"), default=-1)

    def _unfolded(self, before: int) -> list[int]:
        last_compacted = self._last_folded()
        return [
            batch
            for batch in self._marked("_complete")
            if batch < before and not 0 <= batch <= last_compacted
        ]

    def _folded(self) -> dict[str, str]:
        """Map each partition to its path in the latest compaction that wrote it."""
        return dict(
            self._parts(f"folded/{version}" for version in self._marked("_folds"))
        )

    def _parts(self, names: Iterable[str]) -> list[tuple[str, str]]:
        """Return the name and path of each partition in the given batch or compaction directories."""
        return [
            (part, f"{self.folder}/{name}/{part}")
            for name in names
            for part in folders.list_folder(self.spark, f"{self.folder}/{name}")
            if part.startswith("part=")
        ]


class KeyedTable:
    """A merge-on-read table with one row per ``key``, stored as a snapshot plus a change log.

    An upsert writes only the changed rows. Changes are periodically compacted into a new snapshot. The previous
    snapshot is retained for active readers, and older data written by this run is deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str):
        self.key = key
        self._snapshots = BatchLog(spark, f"{folder}/snapshots")
        self._changes = BatchLog(spark, f"{folder}/changes")

    def exists(self) -> bool:
        return bool(self._snapshots.batches())

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` if it does not already exist."""
        if not self.exists():
            self._snapshots.append(-1, rows)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state just before version ``before``."""
        snapshot_version = self._snapshots.batches(before)[-1]
        snapshot = self._snapshots.read([snapshot_version])
        versions = [
            version
            for version in self._changes.batches(before)
            if version > snapshot_version
        ]
        if not versions:
            return snapshot
        change_dfs = [
            self._changes.read([version]).withColumn("_version", F.lit(version))
            for version in versions
        ]
        changes = reduce(DataFrame.unionByName, change_dfs)
        if len(snapshot.columns) >= WIDE:
            unchanged_df = anti_join(snapshot, changes.select(self.key))
        else:
            unchanged_df = snapshot.join(
                changes.select(self.key), self.key, "left_anti"
            )
        if len(versions) > 1:
            key_window = Window.partitionBy(self.key).orderBy(F.desc("_version"))
            changes = changes.withColumn("_age", F.row_number().over(key_window)).where(
                "_age = 1"
            )
        return (
            changes.where("NOT _removed")
            .select(snapshot.columns)
            .unionByName(unchanged_df)
        )

    def upsert(
        self,
        rows: DataFrame,
        removed_keys: DataFrame | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Atomically upsert ``rows`` and delete ``removed_keys``, and return the upserted rows as stored.

        Streaming jobs pass their batch ID as ``version``, which makes replaying a batch idempotent.
        """
        if version is None:
            version = max(self._changes.batches(), default=-1) + 1
        changes = rows.withColumn("_removed", F.lit(False))
        if removed_keys is not None:
            changes = changes.unionByName(
                removed_keys.withColumn("_removed", F.lit(True)),
                allowMissingColumns=True,
            )
        stored_changes = self._changes.append(version, changes)
        if (
            version - (prev_snapshot_version := self._snapshots.batches()[-1])
            >= CHANGES_PER_SNAPSHOT
        ):
            self._snapshots.append(version, self.read(before=version + 1))
            self._snapshots.expire(before=prev_snapshot_version)
            self._changes.expire(before=prev_snapshot_version + 1)
        return stored_changes.where("NOT _removed").drop("_removed")
