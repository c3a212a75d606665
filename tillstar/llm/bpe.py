"""BPE encoding of a corpus, where text shared between documents is encoded only once.

Texts are split into content-defined chunks, which are counted by hash. Documents with no shared
chunks are encoded without a shuffle. The rest are split into segments: each distinct shared chunk
is encoded once, its token ids are joined back, and the segment boundaries are re-encoded.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    length,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillstar.llm.batches import (
    Batches,
    sizes_to_offsets,
    make_record_batch,
    slice_batches,
)
from tillstar.llm.chunks import split_into_chunks, fingerprint_chunks, merge_token_ids
from tillstar.llm.key_filter import BloomFilter
from tillstar.llm.tables import select_texts
from tillstar.llm.tokenizer import SharedTokenizer, unpack_token_ids
from tillstar.operators.joins import lookup_join
from tillstar.operators.staging import stage_as_table

_SEGMENT_TYPE = pa.struct({"text": pa.string(), "is_shared": pa.bool_()})
_SEGMENTS_DDL = "doc_id long, pieces array<struct<text: string, is_shared: boolean>>"


def _fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        chunks = (
            chunk
            for text in batch["text"].to_pylist()
            for chunk in split_into_chunks(text)
        )
        yield make_record_batch(fingerprint=fingerprint_chunks(chunks))


def _split_into_segments(
    texts: list[str], shared: BloomFilter
) -> list[list[tuple[str, bool]]]:
    """Split each text into shared chunks and the segments between them; empty if none is shared."""
    chunked = [split_into_chunks(text) for text in texts]
    flags = shared.may_hold(
        fingerprint_chunks(chunk for chunks in chunked for chunk in chunks)
    )
    masks = np.split(flags, sizes_to_offsets([*map(len, chunked)])[1:-1])

    def merge_unshared(
        chunks: list[str], shared_mask: np.ndarray
    ) -> Iterator[tuple[str, bool]]:
        for is_shared, run in groupby(
            zip(chunks, shared_mask.tolist()), lambda pair: pair[1]
        ):
            yield from (
                run if is_shared else [("".join(chunk for chunk, _ in run), False)]
            )

    return [
        [*merge_unshared(chunks, mask)] if mask.any() else []
        for chunks, mask in zip(chunked, masks)
    ]


def _segment_batches(shared: BloomFilter, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        segments = _split_into_segments(batch["text"].to_pylist(), shared)
        yield make_record_batch(
            doc_id=batch["doc_id"], pieces=pa.array(segments, pa.list_(_SEGMENT_TYPE))
        )


def _encode_chunks(
    tokenizer: SharedTokenizer, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Encode chunks and compress their token ids, which are later joined to every occurrence."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_batches(batches):
        ids = (
            compress(tokens.values.to_numpy())
            for tokens in tokenizer.encode_all(batch["text"])
        )
        yield make_record_batch(digest=batch["digest"], ids=pa.array(ids, pa.binary()))


def _encode_unshared_documents(
    tokenizer: SharedTokenizer, shared: BloomFilter, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        unshared = batch.filter(
            [
                not segments
                for segments in _split_into_segments(batch["text"].to_pylist(), shared)
            ]
        )
        yield make_record_batch(
            doc_id=unshared["doc_id"], ids=tokenizer.encode_all(unshared["text"])
        )


def _merge_encoded_segments(
    tokenizer: SharedTokenizer, batches: Batches
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress

    def iter_segments(
        text: str, sizes: list[int], ids: list[dict]
    ) -> Iterator[tuple[str, bytes]]:
        shared_ids = {entry["place"]: entry["ids"] for entry in ids}
        for i, (start, end) in enumerate(pairwise(accumulate(sizes, initial=0))):
            segment = text[start:end]
            yield segment, (
                decompress(shared_ids[i])
                if i in shared_ids
                else tokenizer.encode(segment)
            )

    for batch in slice_batches(batches):
        rows = (
            iter_segments(**row)
            for row in batch.select(["text", "sizes", "ids"]).to_pylist()
        )
        ids = unpack_token_ids([merge_token_ids(row, tokenizer.encode) for row in rows])
        yield make_record_batch(doc_id=batch["doc_id"], copies=batch["copies"], ids=ids)


def _join_shared_token_ids(
    texts: DataFrame, shared: BloomFilter, tokenizer: SharedTokenizer
) -> DataFrame:
    """Return the documents that have shared chunks, with their segment ``sizes``, the token
    ``ids`` of shared segments by position, and the count of identical rows (``copies``).
    """
    # The checksum distinguishes different rows with the same doc_id.
    segments = stage_as_table(
        texts.mapInArrow(partial(_segment_batches, shared), _SEGMENTS_DDL)
        .withColumn("checksum", xxhash64("pieces"))
        .select("doc_id", "checksum", posexplode("pieces").alias("place", "piece"))
        .select(
            "doc_id",
            "checksum",
            "place",
            "piece.text",
            when(col("piece.is_shared"), unhex(sha2("piece.text", 256))).alias(
                "digest"
            ),
        )
    )
    shared_segments = segments.filter(isnotnull("digest"))
    encoded = stage_as_table(
        shared_segments.select("digest", "text")
        .distinct()
        .mapInArrow(partial(_encode_chunks, tokenizer), "digest binary, ids binary")
    )
    shared_ids = lookup_join(
        shared_segments.drop("text"), {"digest": encoded}, spread_by=("doc_id", "place")
    )

    def collect_by_position(name: str) -> Column:
        return sort_array(collect_set(when(isnotnull(name), struct("place", name))))

    return (
        segments.unionByName(shared_ids, allowMissingColumns=True)
        .repartition("doc_id", "checksum")
        .groupBy("doc_id", "checksum")
        .agg(
            count(when(col("place") == 0, col("text"))).cast("int").alias("copies"),
            array_join(collect_by_position("text")["text"], "").alias("text"),
            transform(collect_by_position("text")["text"], length).alias("sizes"),
            collect_by_position("ids").alias("ids"),
        )
    )


def _decode_batches(
    tokenizer: SharedTokenizer, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("decoded", tokenizer.decode(batch["ids"]))


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each row. If ``decode`` is
    set, the same tasks also decode the ids into a ``decoded`` column.

    Empty text yields no tokens. Duplicate rows and rows with a null ``doc_id`` are all preserved.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    texts = select_texts(docs)
    counts = (
        texts.mapInArrow(_fingerprint_batches, "fingerprint long")
        .groupBy("fingerprint")
        .count()
    )
    shared = BloomFilter(counts.filter("count > 1").select("fingerprint"))

    def apply_encoder(df: DataFrame, encode, schema: str) -> DataFrame:
        if not decode:
            return df.mapInArrow(encode, schema)
        return df.mapInArrow(
            lambda batches: _decode_batches(tokenizer, encode(batches)),
            f"{schema}, decoded string",
        )

    unshared_docs = apply_encoder(
        texts,
        partial(_encode_unshared_documents, tokenizer, shared),
        "doc_id long, ids array<int>",
    )
    shared_docs = apply_encoder(
        _join_shared_token_ids(texts, shared, tokenizer),
        partial(_merge_encoded_segments, tokenizer),
        "doc_id long, copies int, ids array<int>",
    )
    exploded_docs = shared_docs.withColumn(
        "copies", explode(array_repeat(lit(0), "copies"))
    )
    return unshared_docs.unionByName(exploded_docs.drop("copies"))


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text for each row; empty for null or empty ``ids``."""
    decode = partial(
        _decode_batches, SharedTokenizer(encoded.sparkSession, tokenizer_path)
    )
    ids = coalesce(array_compact("ids"), array()).cast("array<int>")
    df = encoded.select(col("doc_id").cast("long"), ids.alias("ids"))
    return df.mapInArrow(decode, "doc_id long, ids array<int>, decoded string").drop(
        "ids"
    )
