"""List and read all files in a directory tree on the executors, regardless of file name.

Spark's built-in file sources skip names that start with a dot or an underscore, and cannot open names with a colon.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources import folders
from tillwatch.sources.tables import create_local_table
from tillwatch.workspace import materialize

ENTRY_SCHEMA = "file_path string, is_folder boolean, size bigint"
CHUNK_SCHEMA = "file_path string, start bigint, content binary"
# With this many directories per task, the load is balanced enough for each task to list its share recursively.
FOLDERS_PER_TASK = 4
TASK_BYTES, BATCH_BYTES = 128 << 20, 8 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPENING_BYTES = 64 << 10

# Splits an open file into (offset, chunk) pairs, where the offset locates the chunk within the file.
FileSplitter = Callable[[pa.NativeFile], Iterable[tuple[int, bytes]]]


def file_name(file_path: Column) -> Column:
    return F.substring_index(file_path, "/", -1)


@dataclass(frozen=True)
class FileTree:
    """A distributed listing of the files under ``root``.

    ``files`` holds each file's relative ``file_path`` and ``size``. ``largest`` is an upper bound on ``size``.
    """

    root: str
    files: DataFrame
    n_tasks: int
    largest: int

    @classmethod
    def walk(cls, spark: SparkSession, root: str) -> "FileTree":
        """List the tree breadth-first, then recursively once there are enough directories to balance across tasks."""
        address = _to_arrow_uri(spark, root)
        parallelism = spark.sparkContext.defaultParallelism
        pending_dirs = create_local_table(spark, [("",)], {"file_path": "string"})
        n_pending = 1
        levels, cost, max_size = [], 0, 0
        while n_pending:
            lister = partial(
                _list_entries, address, n_pending >= FOLDERS_PER_TASK * parallelism
            )
            entries = materialize(
                pending_dirs.repartition(min(n_pending, parallelism)).mapInArrow(
                    lister, ENTRY_SCHEMA
                )
            )
            levels.append(entries.where("NOT is_folder").drop("is_folder"))
            pending_dirs = entries.where("is_folder").select("file_path")
            stats = entries.agg(
                F.count_if("is_folder"),
                F.sum(F.col("size") + OPENING_BYTES),
                F.max("size"),
            ).first()
            n_pending = stats[0]
            cost = cost + (stats[1] or 0)
            max_size = max(max_size, stats[2] or 0)
        return cls(
            root,
            reduce(DataFrame.union, levels),
            max(parallelism, math.ceil(cost / TASK_BYTES)),
            max_size,
        )

    def where(self, condition: Column) -> "FileTree":
        return replace(self, files=self.files.where(condition))

    def contents(self, cut: FileSplitter) -> DataFrame:
        """Split each file with ``cut`` and return one ``CHUNK_SCHEMA`` row per chunk."""
        reader = partial(_read, _to_arrow_uri(self.files.sparkSession, self.root), cut)
        return self.files.repartition(self.n_tasks, "file_path").mapInArrow(
            reader, CHUNK_SCHEMA
        )


def extract_archive(archive: DataFrame, root: str) -> None:
    """Write each row's ``content`` to its ``file_path`` under ``root``, preserving file names."""
    folders.make_folder(archive.sparkSession, root)
    writer = partial(_write, _to_arrow_uri(archive.sparkSession, root))
    written_paths = archive.select("file_path", "content").mapInArrow(
        writer, "file_path string"
    )
    written_paths.write.save(format="noop", mode="append")


def _to_arrow_uri(spark: SparkSession, root: str) -> str:
    """Return the directory's URI in the form that Arrow filesystems expect."""
    return re.sub(r"^s3a:", "s3:", folders.to_uri(spark, root))


def _list_entries(
    address: str, recursive: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the files in each input directory and, unless ``recursive``, the subdirectories still to be listed."""
    fs, base_path = FileSystem.from_uri(address)
    included_types = (
        [FileType.File] if recursive else [FileType.File, FileType.Directory]
    )
    for batch in batches:
        for folder in batch["file_path"].to_pylist():
            file_infos = fs.get_file_info(
                FileSelector(f"{base_path}/{folder}".rstrip("/"), recursive=recursive)
            )
            entries = [entry for entry in file_infos if entry.type in included_types]
            yield pa.record_batch(
                {
                    "file_path": pa.array(
                        [entry.path.removeprefix(f"{base_path}/") for entry in entries],
                        pa.string(),
                    ),
                    "is_folder": pa.array(
                        [not entry.is_file for entry in entries], pa.bool_()
                    ),
                    "size": pa.array([entry.size for entry in entries], pa.int64()),
                }
            )


def _read(
    address: str, cut: FileSplitter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(address)
    buffer, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        with fs.open_input_stream(f"{base_path}/{path}", compression=None) as file:
            for offset, content in cut(file):
                buffer.append({"file_path": path, "start": offset, "content": content})
                buffered_bytes += len(content)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _write(address: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(address)
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            fs.create_dir(f"{base_path}/{path}".rpartition("/")[0])
            with fs.open_output_stream(f"{base_path}/{path}", compression=None) as file:
                file.write(content.as_buffer())
        yield batch.select(["file_path"])
