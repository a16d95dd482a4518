"""Shared helpers for the operators' Python stages: package distribution and Arrow batch handling."""

import io
import zipfile
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import SparkSession

from fleetlake.sources import files
from fleetlake.sources.workspace import Workspace

_PACKAGE_DIR = Path(__file__).parents[1]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors where it is not installed."""
    shipped_paths = _get_shipped_packages(spark.sparkContext)
    if shipped_paths or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    path = f"{Workspace(spark).new_path()}.zip"
    files.write_new_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    shipped_paths.append(path)


@lru_cache(maxsize=1)
def _get_shipped_packages(context: SparkContext) -> list[str]:
    return []


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size_col: str, limit: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables, ending each at the row where the sum of ``size_col`` reaches ``limit``."""
    buffered, remaining = [], limit
    for batch in batches:
        sizes = batch[size_col].to_numpy().astype(np.int64)
        while len(sizes):
            num_rows = int(np.searchsorted(np.cumsum(sizes), remaining)) + 1
            buffered.append(batch.slice(0, num_rows))
            remaining -= int(sizes[:num_rows].sum())
            batch = batch.slice(min(num_rows, len(sizes)))
            sizes = sizes[num_rows:]
            if remaining <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining = [], limit
    if buffered:
        yield pa.Table.from_batches(buffered)


def iter_list_slices(
    lists: pa.ListArray, limit: int = 1 << 18
) -> Iterator[pa.ListArray]:
    """Yield slices of ``lists`` that each contain about ``limit`` values."""
    batch = pa.record_batch({"list": lists, "size": lists.value_lengths().fill_null(0)})
    return (table["list"].chunk(0) for table in rebatch_by_size([batch], "size", limit))


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative ``values``; much faster than ``np.unique`` at high cardinality."""
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def sum_by(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum integer ``values`` for each group ID from 0 to ``num_groups`` - 1."""
    return np.bincount(group_ids, values, num_groups).astype(np.int64)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets_of(lengths), pa.int32()), values)


def to_single_row_list(values: pa.Array) -> pa.ListArray:
    """Wrap ``values`` in a single-row list array."""
    return to_list_array(values, np.array([len(values)]))


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` into consecutive segments of the given lengths and encode each as bytes."""
    offsets = pa.array(offsets_of(lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary_array(blobs: pa.Array, dtype: type) -> np.ndarray:
    """Decode the output of ``to_binary_array`` into a flat NumPy array."""
    return np.frombuffer(b"".join(blobs.to_numpy(zero_copy_only=False)), dtype)
