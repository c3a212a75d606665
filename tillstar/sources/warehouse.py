"""Parquet-backed tables with atomic writes, for jobs that may be interrupted at any time.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and cannot be done
from a plan that reads the same folder. Each write therefore goes to its own numbered subfolder::

    <root>/dwh/fact_sales/write=00000007-full-<label>/     replaces all earlier writes
    <root>/dwh/fact_sales/write=00000008-delta-<label>/    appends to them

A write is committed once Spark creates its ``_SUCCESS`` marker, so readers see the old data until
the new data is complete. The label lets a resumed job check whether its write already committed.
Concurrent writers to a table are not supported.

After a commit, superseded writes are moved to ``fact_sales.retired``, so the table's folder
contains only current rows and works with any Parquet reader. Retired writes remain available for
rollback until a retention job deletes them.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank
from pyspark.sql.types import StringType, StructField, StructType

from tillstar.filesystem import literal_path, make_folder, list_matching_paths, move
from tillstar.operators.staging import new_scratch_path

RETIRED_SUFFIX = ".retired"

_LABEL_PATTERN = re.compile(r"[\w.-]+", re.ASCII)
_WRITE_PATH_PATTERN = re.compile(r"(.*/write=(\d+)-(full|delta)-([^/]+))(?:/_SUCCESS)?")


class TableWrite(NamedTuple):
    """Metadata for one of a table's numbered write folders."""

    folder: str
    number: int
    kind: str
    label: str


class MissingTableError(LookupError):
    """Raised when a table has no committed write."""


class Table:
    """A Parquet table that supports atomic replace and append."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def replace(
        self,
        df: DataFrame,
        label: str = "load",
        sort_by: str | None = None,
        never_null: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``df``, which may itself be derived from the table.

        ``never_null`` applies only to database targets; Parquet folders have no constraints.
        """
        self._write(df.orderBy(sort_by) if sort_by else df, "full", label)

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``. Not idempotent: check ``holds(label)`` first if this may be a retry."""
        self._write(df, "delta", label)

    def current_writes(self) -> list[TableWrite]:
        """Return the committed writes that make up the current table, oldest first."""
        committed = self._writes("write=*/_SUCCESS")
        base_number = max(
            (write.number for write in committed if write.kind == "full"), default=0
        )
        return [write for write in committed if write.number >= base_number]

    def exists(self) -> bool:
        return bool(self.current_writes())

    def holds(self, label: str) -> bool:
        """Return whether any current write has this label."""
        return any(write.label == label for write in self.current_writes())

    def resume(self, label: str) -> bool:
        """Return whether a current write has this label. If so, finish any interrupted cleanup."""
        if not self.holds(label):
            return False
        self.retire_superseded()
        return True

    def read(self) -> DataFrame:
        """Return a snapshot that is unaffected by later appends but invalidated by a replace."""
        return self._read(self.current_writes()).drop("write")

    def schema(self) -> StructType:
        """Return the latest write's schema. Columns missing from older writes are read as null."""
        return self._schema_of(self.current_writes())

    def highest(self, key: str) -> int | None:
        """Return the maximum of a key that increases across writes, or None if there is none."""
        for write in reversed(self.current_writes()):
            max_row = self._read([write]).select(key).orderBy(desc(key)).first()
            if max_row:
                return max_row[key]
        return None

    def retire_superseded(self) -> None:
        """Move superseded and uncommitted writes out of the table's folder."""
        current = self.current_writes()
        for write in self._writes("write=*"):
            if write not in current:
                name = write.folder.rpartition("/")[2]
                move(
                    self.spark, write.folder, f"{self.location}{RETIRED_SUFFIX}/{name}"
                )

    def retired(self) -> list[str]:
        """Return the paths of the table's retired writes."""
        return list_matching_paths(
            self.spark, self.location + RETIRED_SUFFIX, "write=*"
        )

    def _writes(self, pattern: str) -> list[TableWrite]:
        matches = map(
            _WRITE_PATH_PATTERN.fullmatch,
            list_matching_paths(self.spark, self.location, pattern),
        )
        return [
            TableWrite(match[1], int(match[2]), match[3], match[4])
            for match in matches
            if match
        ]

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        next_number = (
            max((write.number for write in self._writes("write=*")), default=0) + 1
        )
        name = f"write={next_number:08d}-{kind}-{label}"
        df.write.parquet(f"{self.location}/{name}")
        committed = self._writes(f"{name}/_SUCCESS")
        if not committed:
            raise RuntimeError(
                f"The output committer left no _SUCCESS in {self.location}/{name}"
            )
        self._schemas = {committed[0].folder: df.schema}
        self.retire_superseded()

    def _schema_of(self, writes: Sequence[TableWrite]) -> StructType:
        if not writes:
            raise MissingTableError(f"No finished table at {self.location}")
        latest = writes[-1].folder
        return (
            self._schemas.get(latest)
            or self.spark.read.parquet(literal_path(latest)).schema
        )

    def _read(self, writes: Sequence[TableWrite]) -> DataFrame:
        """Read the given writes, identifying each row's folder in a ``write`` partition column."""
        schema = StructType(
            [*self._schema_of(writes), StructField("write", StringType())]
        )
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(*(literal_path(write.folder) for write in writes))


class KeyedTable(Table):
    """A merge-on-read table that upserts by key at a cost proportional to the size of the change.

    Between compactions its folder also contains superseded rows, so always read it via ``read``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        compact_after: int = 16,
    ):
        super().__init__(spark, location)
        self.key = list(key)
        self.compact_after = compact_after

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert ``df``, replacing all stored rows with matching keys, including null keys."""
        self.append(df, label)
        if len(self.current_writes()) > self.compact_after:
            self.replace(self.read(), label)

    def read(self) -> DataFrame:
        writes = self.current_writes()
        df = self._read(writes)
        if len(writes) == 1:
            return df.drop("write")
        recency_rank = rank().over(Window.partitionBy(*self.key).orderBy(desc("write")))
        return (
            df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age", "write")
        )


class ReplaceableTable(Protocol):
    """The table interface required by full loads."""

    def replace(
        self, df: DataFrame, label: str, sort_by: str | None, never_null: Sequence[str]
    ) -> None: ...

    def resume(self, label: str) -> bool: ...

    def read(self) -> DataFrame: ...


class Target(Protocol):
    """The destination of a full load: a ``Warehouse`` or a ``Database``."""

    spark: SparkSession

    def create_layer(self, layer: str) -> None: ...

    def table(self, layer: str, name: str) -> ReplaceableTable: ...

    def drop_views(self, layer: str, names: Sequence[str]) -> None: ...


class Warehouse:
    """A collection of tables stored at ``<root>/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, deleted on application exit."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def create_layer(self, layer: str) -> None:
        make_folder(self.spark, f"{self.root}/{layer}")

    def table(self, layer: str, name: str) -> Table:
        location = self.location(layer, name)
        return self._tables.setdefault(location, Table(self.spark, location))

    def keyed_table(self, layer: str, name: str, key: Sequence[str]) -> KeyedTable:
        location = self.location(layer, name)
        if not isinstance(self._tables.get(location), KeyedTable):
            self._tables[location] = KeyedTable(self.spark, location, key)
        return self._tables[location]

    def store(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(layer, name)
        table.replace(df)
        return table.read()

    def drop_views(self, layer: str, names: Sequence[str]) -> None:
        """Drop the named views if they exist. Views over Parquet folders are session-scoped."""
        for name in names:
            self.spark.catalog.dropTempView(name)

    def retired(self) -> list[str]:
        """Return the paths of all tables' retired writes, which readers no longer need."""
        return list_matching_paths(self.spark, self.root, f"*/*{RETIRED_SUFFIX}/*")
