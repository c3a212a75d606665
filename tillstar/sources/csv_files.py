"""Read a folder tree of CSV files, each with its own header.

Spark's CSV source is unsuitable for these exports. It applies one header to all files by
position, so a file with reordered columns loads with its values swapped; it does not expose a
record's position in its file; and in multiline mode it reads each file in a single task,
regardless of size.

This reader returns *records*: ``file_path``, ``record_number`` (0 for the header, then from 1)
and ``record``, the raw text. Small files are each parsed by a single task. Large files are split
into blocks of lines and read in parallel (see ``csv_blocks``).
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    sha2,
    sort_array,
    struct,
    when,
)

from tillstar.filesystem import qualify_path
from tillstar.functions.csv_text import header_names, split_records
from tillstar.operators.joins import lookup_join
from tillstar.sources.csv_blocks import (
    split_blocks_into_lines,
    assign_record_numbers,
    records_from_lines,
)
from tillstar.sources.file_tree import list_files, read_blocks

WHOLE_FILE_BYTES = 16 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 2**16

HeaderSummary = Callable[[Column], Column]


class NoCsvFilesError(FileNotFoundError):
    """Raised when the landing folder contains no CSV files."""


def records_from_texts(
    file_contents: DataFrame, summarise_header: HeaderSummary
) -> DataFrame:
    """Split whole files, given as ``file_path`` and ``content``, into records.

    Each record includes ``header``, the result of applying ``summarise_header`` to the array of
    its file's column names. It is computed once per file.
    """
    files = file_contents.select(
        "file_path", split_records(col("content")).alias("records")
    )
    header = summarise_header(header_names(get("records", 0)))
    # An outer explode stops Catalyst from inferring a non-empty filter that splits each file again.
    records = posexplode_outer("records").alias("record_number", "record")
    return (
        files.withColumn("header", header)
        .select("file_path", "header", records)
        .filter(isnotnull("record"))
        .withColumn("record_number", col("record_number").cast("long"))
    )


class CsvFolder:
    """Reader for the CSV files under a folder. The file listing is cached on first use.

    File paths are relative to the folder. ``only`` restricts the reader to a subset of an earlier
    listing. Files larger than ``whole_file_bytes`` are split across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        only: DataFrame | None = None,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ):
        self.spark = spark
        self.folder = qualify_path(spark, str(folder)).rstrip("/")
        self._only = only
        self._whole_file_bytes = whole_file_bytes

    @cached_property
    def files(self) -> DataFrame:
        """The ``file_path``, ``length`` and ``modified_ns`` of all files, including empty ones."""
        return (
            list_files(self.spark, self.folder, ".csv")
            if self._only is None
            else self._only
        )

    def require_files(self) -> int:
        """Return the number of files, or raise ``NoCsvFilesError`` if there are none."""
        if not self._sizes["files"]:
            raise NoCsvFilesError(f"No CSV file below {self.folder}")
        return self._sizes["files"]

    def records(self, summarise_header: HeaderSummary) -> DataFrame:
        """Return the records of all files, with the same schema as ``records_from_texts``."""
        file_contents = self._small_files.select(
            "file_path", col("content").cast("string")
        )
        small_df = records_from_texts(file_contents, summarise_header)
        if not self._sizes["large_bytes"]:
            return small_df
        lines = assign_record_numbers(
            split_blocks_into_lines(self._blocks_of_large_files)
        )
        headers = records_from_lines(lines.filter("record_number = 0")).select(
            "file_path", summarise_header(header_names("record")).alias("header")
        )
        large_df = lookup_join(
            records_from_lines(lines), {"file_path": headers}, "record_number"
        )
        return small_df.unionByName(large_df)

    def digests(self) -> DataFrame:
        """Return ``file_path`` and ``digest`` per non-empty file. Identical files hash equally."""
        blocks = self._small_files.union(self._blocks_of_large_files)
        parts = sort_array(
            collect_list(struct("block", sha2("content", 256).alias("sha")))
        )
        digest = sha2(array_join(parts["sha"], ""), 256)
        return blocks.groupBy("file_path").agg(digest.alias("digest"))

    @property
    def _is_large(self) -> Column:
        return col("length") > self._whole_file_bytes

    @cached_property
    def _sizes(self) -> Row:
        return self.files.agg(
            count(lit(1)).alias("files"),
            F.sum(when(~self._is_large, col("length") + _OPEN_COST_BYTES)).alias(
                "small_bytes"
            ),
            F.sum(when(self._is_large, col("length"))).alias("large_bytes"),
        ).first()

    @property
    def _task_bytes(self) -> int:
        return self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()

    def _read(
        self, files: DataFrame, block_bytes: int, total_bytes: int | None
    ) -> DataFrame:
        parallelism = self.spark.sparkContext.defaultParallelism
        num_tasks = max(
            parallelism, (total_bytes or 0) // max(self._task_bytes, WHOLE_FILE_BYTES)
        )
        return read_blocks(files, self.folder, block_bytes, num_tasks)

    @property
    def _small_files(self) -> DataFrame:
        small_files = self.files.filter(~self._is_large)
        return self._read(
            small_files, self._whole_file_bytes, self._sizes["small_bytes"]
        )

    @property
    def _blocks_of_large_files(self) -> DataFrame:
        block_bytes = min(self._task_bytes, WHOLE_FILE_BYTES)
        return self._read(
            self.files.filter(self._is_large), block_bytes, self._sizes["large_bytes"]
        )
