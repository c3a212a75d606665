"""Fixtures for a corpus of sample documents plus edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table
from tests.llm.corpus import EDGE_CASE_ROWS
from tillstar.llm.tables import CORPUS_DDL


@pytest.fixture(scope="session")
def corpus(data_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, ddl in CORPUS_DDL.items():
        edge_cases = make_arrow_table(
            ddl, EDGE_CASE_ROWS if name == "documents" else []
        )
        sample = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> list[tuple[int | None, str]]:
    """Return ``(doc_id, text)`` for each document, replacing null text with an empty string."""
    rows = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"] or "") for row in rows]


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, ddl in CORPUS_DDL.items():
        pq.write_table(make_arrow_table(ddl, []), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
