"""Pack documents into training sequences using best-fit vector bin packing.

Each piece of a document consumes three resources in a sequence: its tokens, one document slot,
and an attention cost equal to its squared length. Pieces are placed in descending order of length, each
in the tightest-fitting open sequence that has enough remaining capacity in all three dimensions.

Panigrahy et al., "Heuristics for Vector Bin Packing" (2011); Ding et al., "Fewer Truncations Improve
Language Modeling" (2024).
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cupel.llm.arrays import (
    to_binary_array,
    concat_ranges,
    iter_row_blocks,
    concat_text_bytes,
)
from cupel.llm.encoding import ENCODE_BYTES, Vocabulary, encoder_for
from cupel.llm.frames import select_id_and_text, configure_workers, materialize

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)


@dataclass(frozen=True)
class BestFitConfig:
    """Sequence capacity limits and the scoring rule for best-fit packing.

    ``max_attention`` limits the sum of squared piece lengths and defaults to the cost of one full piece. A
    piece that exceeds it is placed in its own sequence. ``weights`` apply to tokens, documents and
    attention, each normalised by its capacity. The ``norm`` rule minimises the weighted norm of the
    capacity remaining after placement; ``dot`` minimises the weighted dot product of the sequence's
    available capacity and the piece's demand.
    """

    max_tokens: int = 2048
    max_documents: int = 256
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self):
        if (
            min(self.capacity) < 1
            or min(self.weights) < 0
            or self.rule not in ("norm", "dot")
        ):
            raise ValueError(
                f"Expected positive capacities, weights of 0 or more and a known rule: {self}"
            )

    @property
    def capacity(self) -> tuple[int, int, int]:
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return self.max_tokens, self.max_documents, attention

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence id (its first piece's index) and offset. Ties go to the earlier sequence."""
        capacity = np.array(self.capacity, float)
        scale = np.array(self.weights) / capacity**2
        sequence_ids = np.arange(len(lengths))
        offsets = np.zeros(len(lengths), np.int64)
        remaining = np.empty((3, len(lengths)))
        open_sequences = []
        order = np.argsort(-lengths, kind="stable")
        for piece in order[lengths[order] < self.max_tokens]:
            demand = np.array([lengths[piece], 1, lengths[piece] ** 2], float)
            available = remaining[:, : len(open_sequences)]
            residual = available - demand[:, None]
            candidates = np.flatnonzero(residual.min(axis=0) >= 0)
            if not len(candidates):
                remaining[:, len(open_sequences)] = capacity - demand
                open_sequences.append(piece)
                continue
            scores = (
                scale @ residual[:, candidates] ** 2
                if self.rule == "norm"
                else scale * demand @ available[:, candidates]
            )
            best = candidates[scores.argmin()]
            sequence_ids[piece], offsets[piece] = (
                open_sequences[best],
                self.max_tokens - remaining[0, best],
            )
            remaining[:, best] = residual[:, best]
        return sequence_ids, offsets


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: BestFitConfig = BestFitConfig(),
    end_id: int = 0,
    pieces_per_group: int = 8192,
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per piece.

    The output columns are ``doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids``.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than a sequence
    are split, into full pieces and a remainder. ``start`` is the piece's token offset in the document,
    ``ids`` holds its tokens in the vocabulary's little-endian dtype, and ``ids_crc32`` is their checksum,
    computed over 32-bit integers.

    Pieces are hash-partitioned into groups of about ``pieces_per_group``, and each group is packed
    independently using only the lengths. Larger groups pack slightly more tightly but take longer.

    Null or empty text produces one piece containing ``end_id``. Duplicate rows are packed separately and
    null ids are preserved. Other columns are dropped.
    """
    configure_workers(docs.sparkSession)
    encoded = select_id_and_text(docs).mapInArrow(
        lambda batches: _tokenize_and_split(
            batches, vocabulary, config.max_tokens, end_id
        ),
        _PIECE_SCHEMA,
    )
    pieces = materialize(encoded.withColumn("number", monotonically_increasing_id()))
    n_groups = max(math.ceil(pieces.count() / pieces_per_group), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("number")
        first_pieces, offsets = config.place(group["length"].to_numpy())
        return pa.table(
            {
                "number": group["number"],
                "sequence_id": group["number"].take(first_pieces),
                "offset": offsets,
            }
        )

    placements = (
        pieces.select(
            "number", "length", pmod(xxhash64("number"), n_groups).alias("group")
        )
        .groupBy("group")
        .applyInArrow(pack_group, "number long, sequence_id long, offset long")
    )
    packed = pieces.join(placements, "number")
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(packed: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate ``pack_documents`` output into one ``sequence_id, input_ids, lengths`` row per sequence.

    ``lengths`` lists the piece lengths in order, so a trainer can build the attention mask.
    """
    configure_workers(packed.sparkSession)
    dtype = encoder_for(vocabulary).dtype

    @arrow_udf("array<int>")
    def concat_token_ids(pieces: pa.Array) -> pa.Array:
        data, byte_offsets = concat_text_bytes(pieces.flatten())
        list_offsets = pieces.offsets.to_numpy()
        token_offsets = byte_offsets[list_offsets - list_offsets[0]] // dtype.itemsize
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), data.view(dtype).astype(np.int32)
        )

    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        concat_token_ids("pieces.ids").alias("input_ids"),
        col("pieces.length").alias("lengths"),
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    max_tokens: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(vocabulary)
    for block in iter_row_blocks(batches, ENCODE_BYTES):
        ids, doc_offsets = encoder.encode(block["text"], end_id)
        piece_counts = -(-np.diff(doc_offsets) // max_tokens)
        doc_indices = np.repeat(np.arange(len(block)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        piece_offsets = np.append(
            doc_offsets[doc_indices] + piece_indices * max_tokens, len(ids)
        )
        ids_uint32 = ids.astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_tokens,
                "length": np.diff(piece_offsets),
                "ids_crc32": pa.array(
                    [
                        zlib.crc32(ids_uint32[start:end])
                        for start, end in pairwise(piece_offsets.tolist())
                    ],
                    pa.int64(),
                ),
                "ids": to_binary_array(ids, piece_offsets),
            }
        )
