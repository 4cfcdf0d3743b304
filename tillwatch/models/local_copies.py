"""Executor-local disk cache of blocks, which tasks memory-map to avoid transferring them from the JVM.

Sending a persisted block to a Python worker takes several times as long as computing its histograms. The cache is only
an optimization: it lives in Spark's scratch directory, and a cache miss returns no rows, which the caller detects.
"""

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwatch.models.blocks import Block

# Arrow can only memory-map arrays aligned to this many bytes.
ALIGNMENT = 64

# A block paired with each fit's margins for its rows.
BlockWithScores = tuple[Block, Sequence[np.ndarray | float]]


class LocalCopies(NamedTuple):
    """Handle to one cache version (``edition``). Files are immutable and written atomically, so task retries are safe."""

    name: uuid.UUID
    edition: int = 0

    def renewed(self) -> "LocalCopies":
        return self._replace(edition=self.edition + 1)

    def write(
        self, n_trees: int, partition: int, scored_blocks: Iterable[BlockWithScores]
    ) -> None:
        """Cache a partition with its margins after ``n_trees`` trees, replacing earlier versions."""
        cache_dir = self._folder(partition)
        cache_dir.parent.mkdir(parents=True, exist_ok=True)
        for version in range(self.edition):
            shutil.rmtree(cache_dir.with_name(str(version)), ignore_errors=True)
        temp_dir = Path(tempfile.mkdtemp(dir=cache_dir.parent))
        with pa.output_stream(temp_dir / "blocks") as blocks_file, pa.output_stream(
            temp_dir / f"after-{n_trees}"
        ) as margins_file:
            for block, margins_by_fit in scored_blocks:
                _append_arrays(blocks_file, *block)
                _append_arrays(
                    margins_file,
                    np.array(
                        [
                            np.broadcast_to(margins, len(block.labels))
                            for margins in margins_by_fit
                        ],
                        np.float32,
                    ),
                )
        if cache_dir.exists():
            shutil.rmtree(temp_dir)
        else:
            temp_dir.rename(cache_dir)

    def exist(self, partition: int) -> bool:
        return self._folder(partition).exists()

    def read(
        self,
        n_trees: int,
        partition: int,
        add_last_tree: Callable[[BlockWithScores], BlockWithScores],
    ) -> list[BlockWithScores]:
        """Return a partition with its margins after ``n_trees`` trees, or ``[]`` if uncached or over one tree behind."""
        cache_dir = self._folder(partition)
        current_path = cache_dir / f"after-{n_trees}"
        previous_path = cache_dir / f"after-{n_trees - 1}"
        if not (current_path.exists() or previous_path.exists()):
            return []
        arrays = _memory_map_arrays(cache_dir / "blocks")
        blocks = list(map(Block, *[arrays] * len(Block._fields)))
        if not current_path.exists():
            with pa.output_stream(
                temp_path := cache_dir / uuid.uuid4().hex
            ) as margins_file:
                for scored_block in zip(blocks, _memory_map_arrays(previous_path)):
                    _append_arrays(
                        margins_file, np.array(add_last_tree(scored_block)[1])
                    )
            temp_path.rename(current_path)
            previous_path.unlink(missing_ok=True)
        return list(zip(blocks, _memory_map_arrays(current_path)))

    def remove(self, partition: int) -> None:
        """Remove all cached versions of a partition from this executor."""
        shutil.rmtree(self._folder(partition).parent, ignore_errors=True)

    def _folder(self, partition: int) -> Path:
        local_dirs = os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()).split(
            ","
        )
        return Path(
            local_dirs[partition % len(local_dirs)],
            f"tillwatch-blocks-{self.name.hex}-{partition}",
            str(self.edition),
        )


def _append_arrays(file: pa.NativeFile, *arrays: np.ndarray) -> None:
    for array in arrays:
        pa.ipc.write_tensor(pa.Tensor.from_numpy(array), file)
        file.write(bytes(-file.tell() % ALIGNMENT))


def _memory_map_arrays(path: Path) -> Iterator[np.ndarray]:
    with pa.memory_map(str(path)) as file:
        while file.tell() < file.size():
            yield pa.ipc.read_tensor(file).to_numpy()
            file.seek(-file.tell() % ALIGNMENT, os.SEEK_CUR)
