"""A small dataset with frequent edge cases: nulls, ties, orphan keys, half-cent amounts,
hot keys and dirty text. All names, addresses and corrupted values are synthetic."""

import csv
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.builders import (
    BASE_RECEIVED_AT,
    make_arrow_table,
    to_csv_text,
    make_date_row,
)
from tillstar.schema import ENTITIES, FIELD_NAMES, FIELD_TYPES, Entity
from tillstar.sources.dataset import TABLE_DDL

_DIMENSION_SIZES = {
    "customer": 150,
    "seller": 12,
    "product": 120,
    "store": 9,
    "supplier": 8,
}
_SAMPLE_VALUES = {
    "string": [None, "Anna", "anna", "Anne", "Zoë", "Zoe\u0308", 'a "b", c\r\nd\\'],
    "int": [None, 0, -3, 7, 41, 2_000_000_000],
    "double": [None, 1.005, 2.675, 3.0, 4.25, 4.25, -1.5, 12_500_000.0, 0.0005],
    "date": [None, date(2020, 2, 29), date(2021, 1, 3)],
}
_DIRTY_VALUES = {
    "string": ["", "  ", "\tAnna", "__NULL__", "Anna||Anna", "猫"],
    "int": ["+7", "007", "7.9", "-.5", "1e3", "1,000", "3000000000", "n/a", " "],
    "double": ["3.", "4.250", "425e-2", "$3.50", "3,50", "\t3", ""],
    "date": ["02/29/2020", "2/30/2020", "2020-02-29", "1/3/21", " "],
}
_AMOUNTS = [None, 0.0, 0.005, 1.005, 2.675, -2.675, 10.0, 10.0, 19.99, 4000.125]
_DAYS = [
    date(2020, 1, 1) + timedelta(9 * step)
    for step in range(70)
    if step not in range(10, 18)
]


def _members(rng: Random, entity: Entity) -> list[dict]:
    """Generate dimension rows with sparse keys. The first row's attributes are all null, and
    the last row duplicates the second row's attributes."""
    rows = [
        {
            name: rng.choice(_SAMPLE_VALUES[FIELD_TYPES[name]])
            for name in entity.attributes
        }
        for _ in range(_DIMENSION_SIZES[entity.name])
    ]
    rows = [dict.fromkeys(entity.attributes), *rows, rows[0]]
    return [{entity.key: index**5, **row} for index, row in enumerate(rows, 1)]


def _skewed_choice(rng: Random, choices: list):
    """Return the second element a third of the time; otherwise sample uniformly."""
    return choices[1] if rng.random() < 1 / 3 else rng.choice(choices)


def _facts(rng: Random, dimensions: dict[Entity, list[dict]]) -> list[dict]:
    orphan_key = 2**40
    keys = {
        e.key: [*(row[e.key] for row in rows[:-2]), orphan_key]
        for e, rows in dimensions.items()
    }
    keys["date_key"] = [
        None,
        *(make_date_row(day)["date_key"] for day in _DAYS),
        19990101,
    ]
    ids = {
        f"sale_{name}_id": [None, *range(1, 90)]
        for name in ("customer", "seller", "product")
    }
    return [
        {
            "fact_sale_key": 3 * index,
            "raw_sale_key": index,
            **{
                name: _skewed_choice(rng, choices)
                for name, choices in (keys | ids).items()
            },
            "sale_quantity": rng.choice([None, 0, -1, 1, 1, 2, 500]),
            "sale_total_price": rng.choice(_AMOUNTS),
            "loaded_at": BASE_RECEIVED_AT,
        }
        for index in range(1, 2500)
    ]


def _to_raw_text(rng: Random, field_name: str, value) -> str | None:
    if rng.random() < 0.03:
        return rng.choice(_DIRTY_VALUES[FIELD_TYPES[field_name]])
    if value is None:
        return None
    text = (
        f"{value.month}/{value.day}/{value.year}"
        if isinstance(value, date)
        else str(value)
    )
    return rng.choice([text, text, f" {text}  "])


def _generate_records(rng: Random, dimensions: dict[Entity, list[dict]]) -> list[dict]:
    sales = []
    for row_id in range(300):
        sale = {
            "source_row_id": row_id,
            "sale_date": rng.choice([None, *_DAYS]),
            "sale_customer_id": _skewed_choice(rng, [None, *range(1, 20)]),
            "sale_seller_id": 1,
            "sale_product_id": _skewed_choice(rng, [None, *range(1, 20)]),
            "sale_quantity": rng.choice([None, -1, 1, 2]),
            "sale_total_price": rng.choice(_AMOUNTS),
        }
        for rows in dimensions.values():
            sale |= _skewed_choice(rng, rows)
        sales.append(
            {name: _to_raw_text(rng, name, sale[name]) for name in FIELD_NAMES}
        )
    duplicates = [_skewed_choice(rng, sales) for _ in range(100)]
    return [
        {
            "record_id": 7 * n,
            "received_at": BASE_RECEIVED_AT + timedelta(hours=rng.randrange(-9, 9)),
            **s,
        }
        for n, s in enumerate(rng.sample(sales + duplicates, 400))
    ]


def _generate_landing_files(rng: Random, sales: list[dict]) -> list[dict]:
    files = {
        "empty.csv": "",
        "header only.csv": "id,store_name\n",
        "notes.txt": "id\n1\n",
    }
    for index in range(8):
        fields = rng.sample(FIELD_NAMES, rng.choice([45, 50]))
        header = [
            "id" if name == "source_row_id" else name for name in (*fields, "note")
        ]
        rows = [
            [*(sale[name] for name in fields), "a note", "surplus"][
                : rng.choice([9, 51, 52])
            ]
            for sale in sales[index::8]
        ]
        files[f"[{index % 3}] shop/day {index}.{rng.choice(['csv', 'CSV'])}"] = (
            to_csv_text(
                [header, [], *rows],
                lineterminator=rng.choice(["\n", "\r\n"]),
                quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            )
        )
    files["copy.csv"] = list(files.values())[-1]
    return [
        {
            "file_path": path,
            "modified_at": BASE_RECEIVED_AT - timedelta(40 * age),
            "content": content,
        }
        for age, (path, content) in enumerate(files.items())
    ]


def write_dataset(directory: Path, tables: dict[str, list[dict]]) -> None:
    """Write every dataset table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in TABLE_DDL.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), directory / f"{name}.parquet"
        )


def write_edge_case_dataset(directory: Path) -> None:
    rng = Random(1)
    dimensions = {entity: _members(rng, entity) for entity in ENTITIES}
    sales = _generate_records(rng, dimensions)
    tables = {
        "sale_records": sales,
        "landing_files": _generate_landing_files(rng, sales),
        "dwh_fact": _facts(rng, dimensions),
        "dwh_date": [make_date_row(day) for day in _DAYS],
        **{f"dwh_{entity.name}": rows for entity, rows in dimensions.items()},
    }
    write_dataset(directory, tables)
