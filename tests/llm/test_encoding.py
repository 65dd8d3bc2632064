import json
import os
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from cupel.llm.arrays import Words
from cupel.llm.encoding import Encoder, Vocabulary
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u2029\u3000.,'!aZ1éİΣß\u0301\u0338<ก한😀",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    max_size=20,
)


def encode_to_lists(
    encoder: Encoder, texts: list, end_id: int | None = None
) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_sentencepiece_encoding_matches_sentencepiece_library():
    texts = [text for _, text in EDGE_CASE_ROWS[:8]]
    processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    assert encode_to_lists(Encoder(Vocabulary.load("piece_bpe_32k.model")), texts) == [
        processor.encode(t or "") for t in texts
    ]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(texts=edge_case_texts)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [plain.WORD.findall(text or "") for text in texts]
    assert [end - start for start, end in pairwise(words.bounds)] == list(
        map(len, expected)
    )
    pairs = set(
        zip((word for doc_words in expected for word in doc_words), words.hashes())
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )
