"""Batch tokenization that produces the same token ids as the underlying tokenizer library.

A BPE tokenizer never merges across words, and words repeat throughout a corpus. Texts are therefore split
at the tokenizer's own boundaries, and each worker encodes a distinct fragment once and caches the result.
"""

import hashlib
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cupel.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    is_whitespace,
    concat_text_bytes,
)

# Larger batches deduplicate better, because a smaller fraction of their fragments is distinct.
ENCODE_BYTES = 4 * 2**20

# Per-worker cache limit. When it is exceeded, the least frequently used half of the fragments is evicted.
MEMORY_BYTES = 48 * 2**20

# Pre-tokenization pattern for word-level BPE: contractions, runs of letters, single digits, runs of other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORD_LEVEL_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_WHITESPACE]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the job so that executors do not need the file."""

    library: str
    definition: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a ``tokenizers`` .json or a ``sentencepiece`` .model from ``folder``, by default ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in libraries:
            raise ValueError(f"Expected a .json or .model tokenizer, got {name}")
        return cls(libraries[path.suffix], path.read_bytes())

    def digest(self) -> str:
        """Return a SHA-256 digest of the tokenizer file and its library's name and version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.definition
        ).hexdigest()


class Encoder:
    """Encodes text as token ids without added special tokens, truncation or padding.

    ``dtype`` is the narrowest little-endian unsigned type that holds every id. ``ignores_spacing`` is true
    when the ids do not depend on the type or amount of whitespace between words.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._by_word = self.ignores_spacing = False
        if vocabulary.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=vocabulary.definition)
            self._ids_of = lambda texts: processor.encode(texts, num_threads=1)
            max_token_id = processor.vocab_size() - 1
        else:
            tokenizer = Tokenizer.from_buffer(vocabulary.definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._ids_of = lambda texts: [
                e.ids
                for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ]
            max_token_id = max(tokenizer.get_vocab().values())
            config = json.loads(vocabulary.definition)
            self._by_word = _supports_word_splitting(config)
            self.ignores_spacing = (
                self._by_word
                and _COLLAPSE_WHITESPACE
                in _get_pipeline_steps(config["normalizer"], "normalizers")
            )
        self.dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
        self._fragments = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        data, offsets = concat_text_bytes(texts)
        if self._by_word:
            boundaries = _find_word_boundaries(data, offsets)
            fragments = to_binary_array(data, boundaries).dictionary_encode()
            packed_ids, id_offsets = concat_text_bytes(
                self._recall(fragments.dictionary).take(fragments.indices)
            )
            id_offsets = id_offsets[np.searchsorted(boundaries, offsets)]
        else:
            packed_ids, id_offsets = concat_text_bytes(
                self._through_library(to_binary_array(data, offsets))
            )
        ids = packed_ids.view(self.dtype)
        id_offsets = id_offsets // self.dtype.itemsize
        if end_id is None:
            return ids, id_offsets
        return np.insert(
            ids, id_offsets[1:], self.dtype.type(end_id)
        ), id_offsets + np.arange(len(id_offsets))

    def _through_library(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for start in range(0, len(texts), 512):
            id_lists = self._ids_of(
                [
                    text.decode(errors="replace")
                    for text in texts[start : start + 512].to_pylist()
                ]
            )
            ids = np.fromiter(chain.from_iterable(id_lists), self.dtype)
            chunks.append(
                to_binary_array(
                    ids, counts_to_offsets(np.fromiter(map(len, id_lists), np.int64))
                )
            )
        return pa.concat_arrays(chunks)

    def _recall(self, distinct_fragments: pa.Array) -> pa.Array:
        """Return the packed token ids of ``distinct_fragments``, encoding and storing any cache misses."""
        input_indices = (
            pc.index_in(self._fragments, value_set=distinct_fragments)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_fragments), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._fragments) + np.arange(len(misses))

        new_fragments = distinct_fragments.take(misses)
        self._ids = pa.concat_arrays([self._ids, self._through_library(new_fragments)])
        self._fragments = pa.concat_arrays([self._fragments, new_fragments])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        ids = self._ids.take(cache_indices)
        if self._fragments.nbytes + self._ids.nbytes > MEMORY_BYTES:
            retained = np.argsort(self._uses, kind="stable")[
                (len(self._uses) + 1) // 2 :
            ]
            self._fragments, self._ids, self._uses = (
                self._fragments.take(retained),
                self._ids.take(retained),
                self._uses[retained],
            )
        return ids


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return a cached encoder, reused by successive tasks in the same worker process."""
    return Encoder(vocabulary)


def _get_pipeline_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _supports_word_splitting(config: dict) -> bool:
    """Check whether every offset from ``_find_word_boundaries`` is guaranteed to be a token boundary."""
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
    regex_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    other_steps = [step for step in pre_tokenizers if step != regex_split]
    return (
        not config["model"].get("dropout")
        and all(
            step in _WORD_LEVEL_NORMALIZERS
            for step in _get_pipeline_steps(config["normalizer"], "normalizers")
        )
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in other_steps
        )
        and bool(pre_tokenizers)
        and (
            pre_tokenizers[0] == regex_split or pre_tokenizers[0].get("use_regex", True)
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \t\n\v\f\r.,")
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets of text boundaries, starts of whitespace runs, and periods or commas after a letter."""
    is_visible = data - np.uint8(0x21) < 0x5E
    # These UTF-8 lead bytes never start whitespace, so mark the last byte of their characters as visible.
    is_visible[1:] |= data[:-1] - np.uint8(0xC3) < 0x1D
    is_visible[2:] |= (data[:-2] == 0xE0) | (data[:-2] - np.uint8(0xE4) < 0x0C)
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & is_whitespace(data[1:])
        | is_letter[:-1] & is_period_or_comma[1:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
