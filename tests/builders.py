"""Builders for small test inputs. Columns omitted from a row default to null."""

import csv
import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import DATE_TABLE, ENTITIES, FACT_TABLE, SURROGATE_KEYS
from tillstar.sources.dataset import TABLE_DDL
from tillstar.sources.warehouse import Table
from tillstar.star.model import Star

BASE_RECEIVED_AT = datetime(2023, 6, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(ddl: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    columns = dict(column.split() for column in ddl.split(","))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    assert all(
        row.keys() <= columns.keys() for row in row_dicts
    ), "a row names an unknown column"
    schema = pa.schema((name, _ARROW_TYPES[type_]) for name, type_ in columns.items())
    return pa.Table.from_pylist(row_dicts, schema)


def make_df(
    spark: SparkSession, ddl: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def make_records(rows: Iterable[Mapping], first_id: int = 1) -> list[dict]:
    """Build records that default to sequential ids and ``received_at`` times a minute apart."""
    return [
        {
            "record_id": record_id,
            "received_at": BASE_RECEIVED_AT + timedelta(minutes=record_id),
            **row,
        }
        for record_id, row in enumerate(rows, first_id)
    ]


def records(spark: SparkSession, *rows: Mapping, first_id: int = 1) -> DataFrame:
    return make_df(spark, TABLE_DDL["sale_records"], make_records(rows, first_id))


def make_date_row(day: date) -> dict:
    return {
        "date_key": int(f"{day:%Y%m%d}"),
        "sale_date": day,
        "day_of_month": day.day,
        "month_number": day.month,
        "month_name": f"{day:%B}",
        "quarter_number": (day.month + 2) // 3,
        "year_number": day.year,
        "week_of_year": day.isocalendar().week,
    }


def make_star(
    spark: SparkSession, facts: Sequence[Mapping], **dimensions: Sequence[Mapping]
) -> Star:
    """Build a star schema with one date dimension row per date key. Surrogate keys start at 1,
    and the facts' foreign keys to them default to 1."""
    keyed_facts = [
        {
            "fact_sale_key": sale_key,
            "raw_sale_key": sale_key,
            **dict.fromkeys(SURROGATE_KEYS, 1),
            **fact,
        }
        for sale_key, fact in enumerate(facts, 1)
    ]
    days = {
        date.fromisoformat(str(fact["date_key"]))
        for fact in facts
        if fact.get("date_key")
    }
    tables = {
        FACT_TABLE: ("dwh_fact", keyed_facts),
        DATE_TABLE: ("dwh_date", [make_date_row(day) for day in days]),
    }
    for entity in ENTITIES:
        keyed_rows = enumerate(dimensions.get(entity.name, ()), 1)
        tables[entity.table] = f"dwh_{entity.name}", [
            {entity.key: n, **row} for n, row in keyed_rows
        ]
    return Star(
        spark, lambda name: make_df(spark, TABLE_DDL[tables[name][0]], tables[name][1])
    )


def to_csv_text(rows: Iterable[Sequence], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


@contextmanager
def stopped_at(table_name: str, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the table is written, and expect the block to raise."""
    original_write = Table._write

    def failing_write(table: Table, *args) -> None:
        is_target = table.location.endswith(f"/{table_name}")
        if after_writing or not is_target:
            original_write(table, *args)
        if is_target:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", failing_write)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def new_session_with_conf(spark: SparkSession, **settings: object) -> SparkSession:
    """Create a session with extra ``spark.sql`` settings. Underscores in names become dots."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name.replace('_', '.')}", str(value))
    return session


def collect_operator_row_counts(df: DataFrame) -> list[tuple[str, int]]:
    """Run the query and return the output row count of each operator in its final physical plan."""
    df.collect()
    row_counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        metrics = map(node.metrics().get, ("numOutputRows", "shuffleRecordsWritten"))
        row_counts += [
            (node.nodeName(), metric.get().value())
            for metric in metrics
            if metric.isDefined()
        ]
    return row_counts
