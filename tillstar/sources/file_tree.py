"""Distributed listing and reading of a folder tree, with support for arbitrary file names.

Spark's file sources skip names that start with "_" or ".", and Hadoop's local file system cannot
open names containing a colon. Exports can have any name, so tasks access them through PyArrow,
which supports mounted folders, HDFS and the common object stores.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit, sequence

from tillstar.operators.frames import get_shuffle_partitions, union_all
from tillstar.operators.staging import stage_as_table

Batches = Iterable[pa.RecordBatch]

# Per-task listing limit. Folders discovered beyond it are redistributed in the next iteration.
_FOLDERS_PER_TASK = 500
_BATCH_BYTES = 8 * 2**20
_NEWLINE_SEARCH_BYTES = 2**16

_ENTRY_DDL = "file_path string, is_folder boolean, length bigint, modified_ns bigint"
_ENTRY_TYPE = pa.struct(
    dict(
        file_path=pa.string(),
        is_folder=pa.bool_(),
        length=pa.int64(),
        modified_ns=pa.int64(),
    )
)
_BLOCK_DDL = "file_path string, block bigint, content binary"
_BLOCK_TYPE = pa.struct(
    dict(file_path=pa.string(), block=pa.int64(), content=pa.binary())
)


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path prefix for a fully qualified folder."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:") + "/"
    uri = quote(folder.replace("s3a://", "s3://", 1), safe="/:@")
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem, path.rstrip("/") + "/"


def _to_record_batch(rows: list[tuple], struct_type: pa.StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, struct_type))


def _walk_folders(
    folder: str, suffix: str, most: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(folder)
    pending = [path for batch in batches for path in batch["file_path"].to_pylist()]
    most = max(most, len(pending))
    for index, path in enumerate(pending):
        if index == most:
            break
        files = []
        for entry in filesystem.get_file_info(
            fs.FileSelector(root + path, allow_not_found=True)
        ):
            relative_path = f"{path}/{entry.base_name}".removeprefix("/")
            if entry.type == fs.FileType.Directory:
                pending.append(relative_path)
            elif entry.is_file and relative_path.lower().endswith(suffix):
                files.append((relative_path, False, entry.size, entry.mtime_ns))
        yield _to_record_batch(files, _ENTRY_TYPE)
    yield _to_record_batch(
        [(path, True, None, None) for path in pending[most:]], _ENTRY_TYPE
    )


def list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Recursively list files whose lowercased name ends with ``suffix``.

    Returns a staged DataFrame with one row per file: the relative ``file_path``, ``length`` and
    ``modified_ns``. A missing folder is treated as empty.
    """
    walk = partial(_walk_folders, folder, suffix, _FOLDERS_PER_TASK)
    listings = []
    pending = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    while True:
        metrics = Observation()
        listing = pending.mapInArrow(walk, _ENTRY_DDL)
        # With a checkpoint, Spark would estimate the listing at one row regardless of its size.
        entries = stage_as_table(
            listing.observe(metrics, count_if("is_folder").alias("folders"))
        )
        listings.append(entries.filter("NOT is_folder").drop("is_folder"))
        if not metrics.get["folders"]:
            return union_all(listings)
        num_tasks = min(metrics.get["folders"], get_shuffle_partitions(spark))
        pending = entries.filter("is_folder").repartition(num_tasks, "file_path")


def _find_line_start(file: pa.NativeFile, offset: int, length: int) -> int:
    """Return the first line start at or after ``offset``, or the file length if there is none."""
    if offset == 0:
        return 0
    for start in range(offset - 1, length, _NEWLINE_SEARCH_BYTES):
        newline_index = file.read_at(
            min(_NEWLINE_SEARCH_BYTES, length - start), start
        ).find(b"\n")
        if newline_index >= 0:
            return start + newline_index + 1
    return length


def _read_block_batches(
    folder: str, block_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(folder)
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, block, length in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            with filesystem.open_input_file(root + path) as file:
                start, end = (
                    _find_line_start(file, pos, length)
                    for pos in (block, block + block_bytes)
                )
                rows.append((path, block, file.read_at(end - start, start)))
            buffered_bytes += end - start
            if buffered_bytes >= _BATCH_BYTES:
                yield _to_record_batch(rows, _BLOCK_TYPE)
                rows, buffered_bytes = [], 0
    yield _to_record_batch(rows, _BLOCK_TYPE)


def read_blocks(
    files: DataFrame, folder: str, block_bytes: int, num_tasks: int
) -> DataFrame:
    """Read the listed files as line-aligned blocks.

    Returns ``file_path``, ``block`` (the byte offset) and ``content`` (the complete lines that
    start in the block). Only the listing is shuffled to distribute the blocks across tasks.
    """
    offsets = sequence(lit(0), col("length") - 1, lit(block_bytes))
    return (
        files.filter("length > 0")
        .select("file_path", explode(offsets).alias("block"), "length")
        .repartition(num_tasks, "file_path", "block")
        .mapInArrow(partial(_read_block_batches, folder, block_bytes), _BLOCK_DDL)
    )
