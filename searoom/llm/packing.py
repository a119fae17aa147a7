"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length.

A global bin-packing plan is computed from the histogram of piece lengths, whose size is bounded by the
sequence length. A distributed sort then ranks the pieces, and each piece's rank determines its slot in the
plan. Pieces are never gathered into one task by length, and the result is independent of partitioning.
"""

import os
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from searoom.llm.batches import Batches, split_batches, sizes_to_offsets
from searoom.llm.bin_plan import Placement, plan_bins
from searoom.llm.segments import (
    BATCH_BYTES,
    Segments,
    make_segment_mapper,
    read_tokenizer,
    sanitize_texts,
)
from searoom.operators.ranking import with_rank
from searoom.storage.scratch import materialize

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

_SEGMENTS_PER_CALL = 100
# This cannot occur within a segment, because segmentation would split it at the space.
_SEGMENT_SEPARATOR = "\x01 \x02"
_PROBE_TEXT = "A probe,  with\n\nodd spacing: it's 12 \t words (or so).\n of the end "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each text, append `eos_token_id` and split into pieces of `capacity` tokens (the last may be shorter).

    Returns doc_id, piece, start, length and ids, with ids encoded as little-endian uint32. `tokenizer_path`
    must point to a `tokenizers` file whose tokens do not span words. A null or empty text produces one piece
    containing only `eos_token_id`. Rows are split independently, regardless of id. Other columns are
    ignored, and empty input produces empty output.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    _require_word_boundaries(_load_tokenizer(tokenizer_json))
    encode = make_segment_mapper(
        docs.sparkSession,
        tokenizer_json,
        lambda config_json: partial(_encode_segments, _load_tokenizer(config_json)),
    )

    def tokenize_batches(batches: Batches) -> Batches:
        # Spark allocates one core per task, so stop the library from starting a thread for every host core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in split_batches(batches, BATCH_BYTES):
            pieces = []
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"])
            ):
                ids = np.append(token_ids, eos_token_id).astype("<u4")
                for piece_index, start in enumerate(range(0, len(ids), capacity)):
                    piece_tokens = ids[start : start + capacity]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(piece_tokens),
                            piece_tokens.tobytes(),
                        )
                    )
            yield pa.record_batch(list(zip(*pieces)), schema=PIECE_SCHEMA)

    return sanitize_texts(docs).mapInArrow(
        tokenize_batches, from_arrow_schema(PIECE_SCHEMA)
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace sequence_id and offset on rows with doc_id, piece and length, preserving other columns.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are assigned
    in id order, nulls first, and each duplicate row gets its own slot. Empty input produces empty output.
    Raises ValueError if a length is null or outside the range 1 to `capacity`.
    """
    sized_pieces = materialize(
        pieces.select(F.col("length").alias("size"), F.struct("*").alias("row")),
        "pieces",
    )
    histogram = dict(sized_pieces.groupBy("size").count().collect())
    plan = pieces.sparkSession.createDataFrame(
        _build_placement_table(plan_bins(histogram, capacity))
    )
    slot = F.col("rank") - F.col("first_rank")
    per_bin = F.col("per_bin")
    packed_row = (
        F.col("row")
        .withField(
            "sequence_id", F.col("first_bin") + F.call_function("div", slot, per_bin)
        )
        .withField("offset", F.col("offset") + slot % per_bin * F.col("size"))
    )
    return (
        with_rank(sized_pieces, ["size", "row.doc_id", "row.piece"], "rank")
        .join(F.broadcast(plan), "size")
        .where(slot.between(0, F.col("bins") * per_bin - 1))
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence_id, with the concatenated token ids and the doc_ids and offsets of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _build_placement_table(placements: list[Placement]) -> pa.Table:
    """Build a table of placements, each with the rank of its first piece when all pieces are sorted by length."""
    matrix = np.array(sorted(placements), np.int64).reshape(-1, len(Placement._fields))
    columns = dict(zip(Placement._fields, matrix.T))
    return pa.table(
        columns
        | {
            "first_rank": sizes_to_offsets(columns["bins"] * columns["per_bin"])[:-1]
            + 1
        }
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    encoder = Tokenizer.from_str(tokenizer_json)
    encoder.no_truncation()
    encoder.no_padding()
    encoder.add_special_tokens([_SEGMENT_SEPARATOR])
    return encoder


def _encode_segments(encoder: Tokenizer, segments: pa.Array) -> pa.Array:
    """Return each segment's token ids. Segments are batched per tokenizer call, with a separator after each."""
    chunks = [np.empty(0, np.uint32)]
    for start in range(0, len(segments), _SEGMENTS_PER_CALL):
        text = _SEGMENT_SEPARATOR.join(
            [
                *segments.slice(start, _SEGMENTS_PER_CALL).to_numpy(
                    zero_copy_only=False
                ),
                "",
            ]
        )
        (encoding,) = encoder.encode_batch_fast([text], add_special_tokens=False)
        chunks.append(np.array(encoding.ids, np.uint32))
    ids = np.concatenate(chunks)
    is_separator = ids == encoder.token_to_id(_SEGMENT_SEPARATOR)
    sizes = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
    return pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), ids[~is_separator])


def _require_word_boundaries(encoder: Tokenizer) -> None:
    segments = Segments.of(pa.array([_PROBE_TEXT]))
    ids_from_segments = segments.gather(
        _encode_segments(encoder, segments.distinct), 0
    ).tolist()
    if ids_from_segments != encoder.encode(_PROBE_TEXT, add_special_tokens=False).ids:
        raise ValueError("Packing needs a tokenizer whose tokens do not span words")
