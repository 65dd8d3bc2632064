import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from cupel.llm.crf import ChainCrf
from cupel.llm.line_quality import fit_line_quality, score_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, make_df, rows

LABELS_SCHEMA = "doc_id long, quality int"


def shouted(text: str) -> str:
    """Simulate low-quality text by uppercasing it and inserting exclamation marks."""
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (doc_id, (str if doc_id % 2 else shouted)(generate_text(200, doc_id)))
        for doc_id in range(80)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)] + [
        (None, 1),
        (0, None),
        (2, 1),
        (1, 1),
        (999, 0),
    ]
    return fit_line_quality(
        make_documents_df(spark, texts + EDGE_CASE_ROWS[:3]),
        make_df(spark, LABELS_SCHEMA, labels),
    )


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(9, 3))
    offsets = [0, 1, 1, 6, 9]
    expected = []
    for scores in (
        features[start:end] @ crf.weights for start, end in pairwise(offsets)
    ):
        paths = np.array(list(product((0, 1), repeat=len(scores))), int)
        path_weights = np.exp(
            [
                path @ scores + crf.transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        expected += list(path_weights @ paths / path_weights.sum())
    assert crf.marginals(features, np.array(offsets)) == pytest.approx(expected)


def test_crf_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random(6000) < 0.05) % 2
    features = (2 * labels - 1 + rng.normal(0, 1.5, 6000))[:, None]
    offsets = np.arange(0, 3001, 30)
    marginals = ChainCrf.fit(features[:3000], labels[:3000], offsets).marginals(
        features[3000:], offsets
    )
    assert ((marginals > 0.5) == labels[3000:]).mean() > (
        (features[3000:, 0] > 0) == labels[3000:]
    ).mean() + 0.1


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    long_line, short_line = (
        generate_text(n_words, 100 + n_words).replace("\n", " ") + "é."
        for n_words in (120, 30)
    )
    lines = [long_line, short_line, shouted(short_line), shouted(long_line[:99])]
    (row,) = score_quality(
        make_documents_df(spark, [(1, "\n \n".join(lines))]), model
    ).collect()
    assert [round(score) for score in row.line_scores] == [1, 1, 0, 0]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=[len(line.strip()) for line in lines])
    )


def test_duplicate_rows_do_not_skew_training_sample(spark):
    texts = [
        (doc_id, (str if doc_id % 2 else shouted)(generate_text(200, doc_id)))
        for doc_id in range(20)
    ]
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(20)]
    )
    baseline_model = fit_line_quality(
        make_documents_df(spark, texts), labels, max_documents=20
    )
    model_with_duplicates = fit_line_quality(
        make_documents_df(spark, texts + texts[:2] * 50), labels, max_documents=20
    )
    assert model_with_duplicates.crf.weights == pytest.approx(
        baseline_model.crf.weights
    )


def test_scores_every_edge_case_row_independently_of_order_and_partitioning(
    spark, model
):
    source = [*EDGE_CASE_ROWS, (20, "a\n" * 20_000)]
    result = score_quality(make_documents_df(spark, source, "score"), model)
    scored_rows = rows(result, "doc_id", "score")
    assert len(scored_rows) == len(source) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert {(None, 0.0), (1, 0.0), (2, 0.0), (3, 0.0)} < set(scored_rows)
    assert_same_rows(
        score_quality(make_documents_df(spark, source[::-1]).coalesce(1), model).select(
            "doc_id", "score"
        ),
        scored_rows,
    )
    assert_columns_preserved(result)


@pytest.mark.parametrize(
    ("source", "scores"),
    [([], []), ([(1, "a line")], [(0.5,)])],
    ids=["empty", "unlabelled"],
)
def test_scores_are_neutral_without_labels(spark, source, scores):
    docs = make_documents_df(spark, source)
    assert (
        rows(
            score_quality(
                docs, fit_line_quality(docs, make_df(spark, LABELS_SCHEMA, []))
            ),
            "score",
        )
        == scores
    )
