"""Pack tokenized documents into training sequences with little padding.

A document is split only if it exceeds the context window. Only the histogram of piece lengths is
collected to the driver. The plan built from it (`packing_plan`) is broadcast as a small table, and
each piece is joined to its slot by its row number among the pieces sorted by length.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.llm.documents import text_or_empty
from tillhouse.llm.packing_plan import Slot, plan_slots
from tillhouse.llm.tokens import TOKEN_ID_DTYPE, shared_encoder
from tillhouse.operators.ordering import with_row_number
from tillhouse.sources.tables import from_records
from tillhouse.workers import Batches, map_batches, use_small_batches

_PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "start", "length", "doc_tokens"], pa.int64()),
        "ids": pa.binary(),
    }
)
_PIECE_BATCH_SIZE = 512
# Small row groups limit writer and reader memory use and keep large files splittable.
_TOKEN_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    eos_id: int,
    seq_len: int = 4096,
    pad_id: int = 0,
) -> DataFrame:
    """Build training sequences with `tokenize_and_split`, `place_pieces` and `assemble_sequences`."""
    pieces = _materialize_pieces(
        tokenize_and_split(docs, tokenizer_json, eos_id, seq_len),
        **_TOKEN_WRITE_OPTIONS,
    )
    return assemble_sequences(place_pieces(pieces, seq_len), seq_len, pad_id)


def tokenize_and_split(
    docs: DataFrame, tokenizer_json: str, eos_id: int, seq_len: int = 4096
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into `seq_len`-token pieces and a remainder.

    `tokenizer_json` is the content of a `tokenizers` file. Returns `doc_id`, `start` (the piece's
    token offset in the document), `length`, `doc_tokens` and `ids` (little-endian uint32 values).
    Every action on the result tokenizes again, so materialize any columns used more than once.

    A null or empty text produces one piece containing only `eos_id`. Each row is a separate
    document, even if it is a duplicate or has a null id.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    eos_suffix = np.array([eos_id], TOKEN_ID_DTYPE)

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        encoded = shared_encoder(broadcast_tokenizer.value).encode(batch["text"])
        for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), encoded):
            token_ids = np.concatenate([text_ids, eos_suffix])
            for start in range(0, len(token_ids), seq_len):
                piece = token_ids[start : start + seq_len]
                yield doc_id, start, len(piece), len(token_ids), piece.tobytes()

    def tokenize(batches: Batches) -> Batches:
        for batch in batches:
            for pieces in batched(iter_pieces(batch), _PIECE_BATCH_SIZE):
                yield pa.record_batch([*map(list, zip(*pieces))], schema=_PIECE_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_batches(texts, tokenize, schema)


def place_pieces(pieces: DataFrame, seq_len: int = 4096, depth: int = 3) -> DataFrame:
    """Add `sequence_id` and `offset` to materialized pieces, whose `length` must be 1 to `seq_len`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    assigned in the order of their other columns, so the result is deterministic.
    """
    histogram = dict(pieces.groupBy("length").count().collect())
    if not all(length and 0 < length <= seq_len for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {seq_len}.")
    plan = [slot._asdict() for slot in plan_slots(histogram, seq_len, depth)]
    slots = from_records(
        pieces.sparkSession, plan, dict.fromkeys(Slot._fields, "bigint")
    )

    # Identical pieces are interchangeable. A row id lets a large group span several range partitions.
    numbered = pieces.withColumn("_row", F.monotonically_increasing_id())
    ordered = with_row_number(numbered, ["length", *numbered.columns], "position")
    index_in_slot = "(position - slot.first_position)"
    join_condition = F.expr(
        f"length = slot.length AND {index_in_slot} BETWEEN 0 AND slot.pieces - 1"
    )
    return ordered.join(
        F.broadcast(slots.select(F.struct("*").alias("slot"))), join_condition
    ).select(
        *pieces.columns,
        F.expr(f"slot.first_sequence + {index_in_slot} DIV slot.each").alias(
            "sequence_id"
        ),
        F.expr(f"slot.offset + {index_in_slot} % slot.each * length").alias("offset"),
    )


def piece_layout(pieces: DataFrame, seq_len: int = 4096) -> DataFrame:
    """Run `place_pieces`, materializing an `ids_crc32` checksum instead of the token ids."""
    metadata = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return place_pieces(_materialize_pieces(metadata), seq_len)


def assemble_sequences(
    placed_pieces: DataFrame, seq_len: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with `sequence_id`, ordered `pieces` and padded `input_ids`.

    Each piece has an `offset` and `length` for attention masks, plus its `doc_id` and `start`.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias(
            "pieces"
        ),
        sorted_pieces["ids"].alias("ids"),
    )

    def pad_sequences(batches: Batches) -> Batches:
        for batch in batches:
            input_ids = np.full((len(batch), seq_len), pad_id, np.int32)
            for row, piece_buffers in zip(input_ids, batch["ids"]):
                token_ids = np.frombuffer(
                    b"".join(piece_buffers.as_py()), TOKEN_ID_DTYPE
                )
                row[: len(token_ids)] = token_ids
            yield batch.drop_columns("ids").append_column(
                "input_ids", pa.array(list(input_ids))
            )

    schema = (
        sequences.drop("ids")
        .withColumn("input_ids", F.lit(None).cast("array<int>"))
        .schema
    )
    return map_batches(sequences, pad_sequences, schema)


def _materialize_pieces(pieces: DataFrame, **options: str) -> DataFrame:
    with use_small_batches(pieces.sparkSession):
        return scratch.materialize(pieces, **options)
