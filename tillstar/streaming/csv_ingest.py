"""Poll a landing directory and ingest each new CSV file exactly once.

Spark's file stream source skips files whose names start with "_" or ".". New files are therefore
discovered by anti-joining the full load's file listing against a manifest table. Each batch first
registers its files in the manifest and then appends their records. A batch interrupted between the
two steps is resumed from the manifest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.ranking import with_row_numbers
from tillstar.operators.staging import new_scratch_path, scratch_scope
from tillstar.schema import RAW_LAYER
from tillstar.sources.csv_files import CsvFolder
from tillstar.sources.warehouse import Warehouse
from tillstar.star.raw import read_sales_files


class CsvIngest:
    """Ingests files in batches, oldest first. Files must appear atomically, for example by being
    renamed from ``.csv.tmp``."""

    name = "csv_ingest"

    def __init__(self, warehouse: Warehouse, files_per_batch: int = 100_000):
        self.spark = warehouse.spark
        self.files_per_batch = files_per_batch
        self.taken = warehouse.table(RAW_LAYER, "landed_files")
        self.table = warehouse.table(RAW_LAYER, "landed_sales")

    def read(self) -> DataFrame:
        """Return the records of all committed batches."""
        return self.table.read()

    def catch_up(self, folder: str) -> DataFrame:
        """Ingest all pending files and return every record ingested so far."""
        with scratch_scope(self.spark):
            last_batch_id = self.taken.highest("batch") or 0
            if last_batch_id:
                self._land(folder, last_batch_id)
            new_files = self._new_files(folder, last_batch_id)
            end_batch_id = new_files.agg(F.max("batch")).first()[0] or last_batch_id
            for batch_id in range(last_batch_id + 1, end_batch_id + 1):
                self.taken.append(
                    new_files.filter(col("batch") == batch_id),
                    f"{self.name}.{batch_id}",
                )
                self._land(folder, batch_id)
            if not self.table.exists():
                self.table.append(
                    read_sales_files(CsvFolder(self.spark, folder, new_files)), "empty"
                )
        return self.read()

    def start(self, folder: str, interval: str) -> StreamingQuery:
        """Ingest new files every ``interval``, e.g. "1 minute". The rate source is only a timer."""
        return (
            self.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
            .writeStream.option(
                "checkpointLocation", new_scratch_path(self.spark, self.name)
            )
            .foreachBatch(lambda _batch, _batch_id: self.catch_up(folder))
            .trigger(processingTime=interval)
            .start()
        )

    def _new_files(self, folder: str, last_batch_id: int) -> DataFrame:
        """Return the files not yet in the manifest, each with its assigned ``batch`` id."""
        files = CsvFolder(self.spark, folder).files
        if last_batch_id:
            files = files.join(
                self.taken.read().hint("merge"), "file_path", "left_anti"
            )
        numbered = with_row_numbers(files, ["modified_ns", "file_path"], "batch")
        return numbered.withColumn(
            "batch", last_batch_id + ceil(col("batch") / self.files_per_batch)
        )

    def _land(self, folder: str, batch_id: int) -> None:
        label = f"{self.name}.{batch_id}"
        if not self.table.resume(label):
            files = self.taken.read().filter(col("batch") == batch_id)
            self.table.append(
                read_sales_files(CsvFolder(self.spark, folder, files)), label
            )
