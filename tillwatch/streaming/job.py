"""Shared streaming job infrastructure: state and output storage, a file source, and replay of stored tables."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.session import get_rows_per_task, setting, get_shuffle_partitions
from tillwatch.sources import folders
from tillwatch.sources.schemas import Schema, to_ddl
from tillwatch.sources.sinks import store_parquet
from tillwatch.sources.stores import store_once
from tillwatch.workspace import scratch_step

ROWS_PER_FILE = 20_000
MIN_DELIVERIES = 2
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
# State eviction can wait until the next non-empty micro-batch.
NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"

# A query copies the session config at startup, so the overrides are only needed while it starts.
_start_lock = Lock()


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: Schema, **options
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir``, passing ``options`` to Spark's file source."""
    return (
        spark.readStream.schema(to_ddl(schema))
        .options(recursiveFileLookup=True, **options)
        .parquet(input_dir)
    )


def deduplicate_stream(stream: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate on ``key_columns`` across micro-batches. Duplicates can be arbitrarily late, so keys never expire."""
    return stream.mapInArrow(_drop_local_duplicates, stream.schema).dropDuplicates(
        list(key_columns)
    )


def _drop_local_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit skew: streaming deduplication shuffles all copies of a row to one task."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


class InitialState:
    """Rows that initialize a stream's keyed state. They are written once and all loaded in the first micro-batch."""

    def __init__(self, folder: str, rows: DataFrame):
        self.spark = rows.sparkSession
        self.schema = dict(rows.dtypes)
        self.folder = store_once(self.spark, folder, partial(store_parquet, rows))

    def read(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(self.folder)

    def ahead_of(self, stream: DataFrame) -> DataFrame:
        """Union ``stream`` with the initial rows, filling columns missing from either side with nulls."""
        initial_stream = read_parquet_stream(
            stream.sparkSession, self.folder, self.schema
        )
        return stream.unionByName(initial_stream, allowMissingColumns=True)


class StreamJob(ABC):
    """A streaming job with its checkpoint and outputs in ``folder``. Reusing a folder resumes from its checkpoint.

    Spark may reprocess a micro-batch after a restart, so ``process`` keys all writes by batch ID to stay idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations whose state Spark maintains across micro-batches."""
        return stream

    def state_partitions(self, spark: SparkSession) -> int:
        """Return the number of state partitions for a new query. A resumed query keeps its original count."""
        return get_shuffle_partitions(spark)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the results of one micro-batch."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start a query on any streaming source with Spark's ``trigger`` options. State is kept on disk in RocksDB."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_step(self.spark):
                self.process(batch_df, batch_id)

        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        spark = stream.sparkSession
        with (
            _start_lock,
            setting(spark, STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER),
            setting(spark, CHANGELOG_CHECKPOINTING_KEY, True),
            setting(spark, NO_DATA_BATCHES_KEY, False),
            setting(
                spark, "spark.sql.shuffle.partitions", self.state_partitions(spark)
            ),
        ):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def replay(
        self,
        rows: DataFrame,
        order_by: Sequence[str | Column],
        min_batches: int = MIN_DELIVERIES,
    ) -> None:
        """Replay a stored table through the job in the given order, stopping and resuming after each batch."""
        input_dir = f"{self.folder}/replay/inbox"
        for _ in deliver_in_batches(
            rows, order_by, f"{self.folder}/replay/waiting", input_dir, min_batches
        ):
            self.catch_up(read_parquet_stream(self.spark, input_dir, dict(rows.dtypes)))


def deliver_in_batches(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    staging_dir: str,
    input_dir: str,
    min_batches: int,
) -> Iterator[None]:
    """Split ``rows`` into ordered batches and move them into ``input_dir`` one at a time, yielding after each.

    Batch size is capped at roughly what the cluster's cores can process at once. An interrupted replay first yields
    so that the in-flight batch can finish, then resumes with the remaining batches.
    """
    spark = rows.sparkSession
    if folders.exists(spark, input_dir):
        yield
    else:
        n_rows = rows.count()
        n_batches = max(
            min_batches,
            math.ceil(
                n_rows
                / (get_rows_per_task(spark) * spark.sparkContext.defaultParallelism)
            ),
        )
        files_per_batch = n_rows // (n_batches * ROWS_PER_FILE) + 1
        partitioned_df = rows.repartitionByRange(n_batches * files_per_batch, *order_by)
        batched_df = partitioned_df.withColumn(
            "delivery", F.floor(F.spark_partition_id() / files_per_batch)
        )
        batched_df.write.parquet(staging_dir, mode="overwrite", partitionBy="delivery")
        if n_rows == 0:
            rows.write.parquet(f"{staging_dir}/delivery=0")
        folders.make_folder(spark, input_dir)

    batch_dirs = [
        name
        for name in folders.list_folder(spark, staging_dir)
        if name.startswith("delivery=")
    ]
    for batch_index in sorted(
        int(name.removeprefix("delivery=")) for name in batch_dirs
    ):
        folders.move(
            spark, f"{staging_dir}/delivery={batch_index}", f"{input_dir}/{batch_index}"
        )
        yield
