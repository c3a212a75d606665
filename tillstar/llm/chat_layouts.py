"""Normalize chat records from various JSON layouts into canonical turns.

A record's schema *fingerprint* is the hash of its nested field paths, such as ``messages[].role``.
It selects the declared layout used to extract the turns. Paths that appear in no layout are
excluded from the hash, so ids, scores and other metadata do not affect it.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    isnull,
    lit,
    map_entries,
    nullif,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from tillstar.llm.expressions import let
from tillstar.llm.tables import text_or_empty

# Maps dataset-specific role names to canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _get_variant_string(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def make_turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct, replacing a null ``role`` or ``text`` with an empty string."""
    return struct(text_or_empty(role).alias("role"), text_or_empty(text).alias("text"))


@dataclass(frozen=True)
class FieldTurn:
    """A single turn with a fixed role. A non-empty ``extra`` field is appended after a blank line.
    An ``optional`` turn is omitted if its text is empty."""

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source path to whether it is required."""
        return {self.path: not self.optional} | (
            {self.extra: False} if self.extra else {}
        )

    def turns(self, record: Column) -> Column:
        values = (
            nullif(_get_variant_string(record, path), lit("")) for path in self.paths()
        )
        turns = array(make_turn(lit(self.role), concat_ws("\n\n", *values)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageArray:
    """An array at ``path`` with one turn per element. ``role`` and ``text`` are relative paths."""

    path: str
    role: str
    text: str
    has_aliases: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source path to whether it is required."""
        return {f"{self.path}[].{field}": True for field in (self.role, self.text)}

    def turns(self, record: Column) -> Column:
        aliases = create_map(*map(lit, chain(*ROLE_ALIASES.items())))

        def to_turn(message: Column) -> Column:
            role = _get_variant_string(message, self.role)
            if self.has_aliases:
                role = coalesce(try_element_at(aliases, role), role)
            return make_turn(role, _get_variant_string(message, self.text))

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """The ordered parts of a conversation. ``ignored`` lists paths from other layouts that
    matching records may also contain."""

    name: str
    parts: tuple[FieldTurn | MessageArray, ...]
    ignored: tuple[str, ...] = ()

    def paths(self) -> dict[str, bool]:
        """Map every path in the layout to whether it is required."""
        source_paths = chain.from_iterable(part.paths().items() for part in self.parts)
        return dict.fromkeys(self.ignored, False) | dict(source_paths)

    def turns(self, record: Column) -> Column:
        """Extract the canonical turns from a record in this layout."""
        return concat(*(part.turns(record) for part in self.parts))

    def fingerprints(self) -> list[str]:
        """Return one schema fingerprint for each subset of the optional paths."""
        required = [path for path, is_required in self.paths().items() if is_required]
        optional = self.paths().keys() - required
        subsets = (
            subset
            for n in range(len(optional) + 1)
            for subset in combinations(optional, n)
        )
        signatures = ("\n".join(sorted([*required, *subset])) for subset in subsets)
        return [
            hashlib.sha256(signature.encode()).hexdigest() for signature in signatures
        ]


_SYSTEM = FieldTurn("system", "system", optional=True)

LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM, MessageArray("messages", "role", "content")),
        ignored=("prompt",),
    ),
    Layout(
        "speakers",
        (_SYSTEM, MessageArray("conversations", "from", "value", has_aliases=True)),
    ),
    Layout(
        "thread",
        (MessageArray("thread.posts", "author.role", "body.text", has_aliases=True),),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM,
            FieldTurn("user", "instruction", extra="input"),
            FieldTurn("assistant", "output"),
        ),
    ),
    Layout(
        "instruction_with_context",
        (
            _SYSTEM,
            FieldTurn("user", "instruction", extra="context"),
            FieldTurn("assistant", "response"),
        ),
    ),
    Layout(
        "completion",
        (_SYSTEM, FieldTurn("user", "prompt"), FieldTurn("assistant", "completion")),
    ),
    Layout(
        "response",
        (_SYSTEM, FieldTurn("user", "prompt"), FieldTurn("assistant", "response")),
    ),
    Layout(
        "question",
        (_SYSTEM, FieldTurn("user", "question"), FieldTurn("assistant", "answer")),
    ),
)


def field_paths(value: Column, depth: int) -> Column:
    """Return the distinct field paths of a variant, up to ``depth`` levels deep, each prefixed
    with a dot or ``[].``. Paths are merged across array elements."""

    def get_object_paths(item: Column) -> Column:
        def get_entry_paths(field: Column) -> Column:
            root = array(lit(""))
            suffixes = (
                concat(root, field_paths(field["value"], depth - 1))
                if depth > 1
                else root
            )
            return transform(
                suffixes, lambda suffix: concat(lit("."), field["key"], suffix)
            )

        fields = map_entries(try_variant_get(item, "$", "map<string, variant>"))
        return coalesce(flatten(transform(fields, get_entry_paths)), array())

    def get_value_paths(elements: Column) -> Column:
        paths = flatten(transform(coalesce(elements, array(value)), get_object_paths))
        prefix = when(isnull(elements), "").otherwise("[]")
        return transform(array_distinct(paths), lambda path: concat(prefix, path))

    return let(try_variant_get(value, "$", "array<variant>"), get_value_paths)


def _schema_fingerprint(record: Column, layouts: Sequence[Layout]) -> Column:
    known_paths = sorted({path for layout in layouts for path in layout.paths()})
    depth = max(path.count(".") for path in known_paths) + 1
    paths = transform(field_paths(record, depth), lambda path: substr(path, lit(2)))
    return sha2(
        array_join(sort_array(array_intersect(paths, lit(known_paths))), "\n"), 256
    )


def normalize_conversations(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``conv_id``, the ``fingerprint``, the ``layout`` name and the ``turns`` for each
    JSON ``record``. Rows are converted independently, regardless of ``conv_id``.

    Records that are null, are invalid JSON or match no layout are kept with null layout and
    turns. A null role or text becomes an empty string.
    """
    record = col("record")
    fingerprint = col("fingerprint")
    matches = {layout: fingerprint.isin(layout.fingerprints()) for layout in layouts}
    return (
        records.select("conv_id", try_parse_json("record").alias("record"))
        .withColumn("fingerprint", _schema_fingerprint(record, layouts))
        .select(
            "conv_id",
            "fingerprint",
            coalesce(*(when(matches[layout], layout.name) for layout in layouts)).alias(
                "layout"
            ),
            coalesce(
                *(when(matches[layout], layout.turns(record)) for layout in layouts)
            ).alias("turns"),
        )
    )


def aggregate_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into ordered ``turns`` per ``conv_id``.

    Every row becomes a turn. Null turn numbers sort last, ties are broken by role and text, and
    rows with a null ``conv_id`` form one conversation. Like a document, each conversation is one
    training example and therefore one row.
    """
    sortable_turn = struct(
        isnull("turn"), "turn", make_turn(col("role"), col("text")).alias("said")
    )
    sorted_turns = sort_array(collect_list(sortable_turn))["said"]
    return df.groupBy("conv_id").agg(sorted_turns.alias("turns"))
