"""Builders for small test corpora. All text is synthetic."""

import hashlib
import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df
from tillstar.llm.tables import CORPUS_DDL

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    *"_salt cell checksum count doc evidence hash host ids kept key n order path place".split(),
    *"record score secrets set_id start stays words a.b".split(),
)

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]
_COMMON_WORDS = "the of and to in is that it".split()


def words(seed: object, count: int) -> list[str]:
    """Generate synthetic words, about a quarter of which are stop words."""
    rng = Random(str(seed))
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_prose(seed: object, sentences: int = 8, sentence_words: int = 9) -> str:
    """Generate sentences unique to the given seed."""
    raw_sentences = (
        " ".join(words((seed, index), sentence_words)) for index in range(sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in raw_sentences)


LONG_TEXT = generate_prose("long", 4000)

# Columns: doc_id, text, lang, source.
EDGE_CASE_ROWS = [
    (900, None, None, None),
    (901, "", "en", "odd"),
    (902, " \t\n\x0b\x0c\r ", "en", "odd"),
    (903, "One", None, "odd"),
    (904, "ONE", "en", None),
    (
        905,
        "ÉCOLE İß ΟΔΟΣ e\u0301 猫\U0001f431\u00a0no-break\u2028line \x00 \x1c\x85 it's",
        "",
        "",
    ),
    (906, LONG_TEXT, "en", "odd"),
    (907, "x" * 30_000 + "y", "en", "odd"),
    (908, generate_prose("repeated row"), "en", "odd"),
    (908, generate_prose("repeated row"), "en", "odd"),
    (909, generate_prose("one text of an id"), "en", "odd"),
    (909, generate_prose("another text of that id"), "en", "odd"),
    (None, generate_prose("no id"), "en", "odd"),
    (-(2**63), generate_prose("lowest id"), "en", "odd"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of leading column values, adding the
    ``CLASHING_NAMES`` columns to expose name collisions."""
    extra_columns = {name: lit("extra") for name in CLASHING_NAMES}
    return make_df(spark, CORPUS_DDL["documents"], rows).withColumns(extra_columns)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort expected rows in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace. If ``lower`` is set, lowercase ASCII letters only."""
    data = (text or "").encode()
    return re.findall(r"[^\x20\x09-\x0D]+", (data.lower() if lower else data).decode())


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
