import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from cupel.llm.language import build_codebook, fit_language_model, identify_language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import assert_same_rows, make_df, rows

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri vo pe du",
    "bb": "ka lo mi ne su sch ung ei au ch",
    "cc": "да не то по ра ко ли ва",
    "dd": "th wh ing ed ou ea sh st",
    "ee": "的 一 是 不 了 人 我 在",
}


@pytest.fixture(scope="module")
def model(spark):
    corpus = [
        (lang, generate_text(2 + seed, seed, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    invalid_rows = [(None, "ka"), ("zz", None), ("zz", "1")]
    return fit_language_model(
        make_df(spark, "lang string, text string", corpus + invalid_rows)
    )


def test_classifies_unseen_texts_and_flags_mixed_languages_as_ambiguous(spark, model):
    texts = [
        generate_text(12, 100, syllables).upper() for syllables in SYLLABLES.values()
    ]
    mixed_texts = [
        f"{generate_text(20, 1, SYLLABLES['cc'])} {generate_text(n_words, 1, SYLLABLES['dd'])}"
        for n_words in range(10, 60)
    ]
    docs = make_documents_df(spark, list(enumerate(texts + mixed_texts)))
    result = rows(identify_language(docs, model), "doc_id", "lang_pred", "ambiguous")
    assert [row[1:] for row in result[:5]] == [(lang, False) for lang in SYLLABLES]
    assert {lang for _, lang, _ in result[5:]} == {"cc", "dd"} and any(
        ambiguous for *_, ambiguous in result[5:]
    )


def test_returns_prediction_for_every_edge_case_row(spark, model):
    source = [*EDGE_CASE_ROWS, (20, "123 !? 😀")]
    result = identify_language(make_documents_df(spark, source, "score"), model)
    predictions = rows(result, "doc_id", "lang_pred", "score", "ambiguous")
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0.0, True) for doc_id in (None, 1, 2, 3, 20)
    ]
    assert len(predictions) == len(source) and all(
        0 <= score <= 1 for _, _, score, _ in predictions
    )
    assert (13, "aa", 1.0, False) in predictions
    assert_columns_preserved(result)


@pytest.mark.parametrize("edits", [0, 2], ids=["copies", "near copies"])
def test_dominant_mislabelled_duplicate_cluster_does_not_skew_model(spark, edits):
    corpus = [
        (lang, generate_text(20 + seed, seed, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    corpus += [
        ("aa", replace_words(generate_text(300, 99, SYLLABLES["dd"]), edits, seed))
        for seed in range(100)
    ]
    model = fit_language_model(make_df(spark, "lang string, text string", corpus))
    texts = [
        generate_text(n_words, 100, syllables)
        for n_words in (30, 300)
        for syllables in SYLLABLES.values()
    ]
    result = rows(
        identify_language(make_documents_df(spark, list(enumerate(texts))), model),
        "doc_id",
        "lang_pred",
    )
    assert [lang for _, lang in result] == 2 * list(SYLLABLES)


def test_decode_corrects_bit_errors(model):
    margins = 3.0 * model.codes
    margins[:, [0, 5, 9]] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(5))


@pytest.mark.parametrize("languages", [2, 4, 7, 8, 200])
def test_codebook_meets_min_hamming_distance_and_has_no_constant_bits(languages):
    codes = build_codebook(languages)
    distances = (codes[:, None] != codes).sum(axis=2)[np.triu_indices(languages, 1)]
    assert (
        distances.min() >= codes.shape[1] / 4
        and (np.abs(codes.sum(axis=0)) < languages).all()
    )


@pytest.mark.parametrize(
    ("corpus", "expected"),
    [
        ([], []),
        ([(None, "ka")], [("und", 0.0)]),
        ([("aa", "ka")], [("aa", 1.0)]),
        ([("b", "ka"), ("a", "ka")], [("a", 0.5)] * 2),
    ],
    ids=["empty", "unlabelled", "one language", "tie"],
)
def test_handles_empty_or_minimal_training_data(spark, corpus, expected):
    docs = make_df(spark, "lang string, text string", corpus)
    assert_same_rows(
        identify_language(docs, fit_language_model(docs)).select("lang_pred", "score"),
        expected,
    )
