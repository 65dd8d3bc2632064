import random
import re

import pytest

from cupel.llm.contamination import PositionalIndex, find_contamination
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, make_df, rows

RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def make_benchmark_df(spark, items):
    return make_df(
        spark, "item_id long, text string, words int", [(*item, 0) for item in items]
    )


def test_edge_case_rows_and_items_match_reference(spark):
    items = [
        (10, "One!"),
        (9, "one"),
        (9, "one"),
        (1, None),
        (2, "?!"),
        (None, generate_text(20, seed=2)),
        (3, "again " * 20),
    ]
    items += [
        (4, generate_text(30, seed=1).upper()),
        (5, "é"),
        (6, "É"),
        (7, EDGE_CASE_ROWS[-1][1][-200:]),
        (8, "unheard of"),
    ]
    result = find_contamination(
        make_documents_df(spark, EDGE_CASE_ROWS, "n_hit", "matches"),
        make_benchmark_df(spark, items),
    )
    assert_same_rows(
        result.select(RESULT_COLUMNS),
        list(plain.measure_contamination(EDGE_CASE_ROWS, items)),
    )
    assert_columns_preserved(result)


def test_texts_without_rare_terms_match_reference(spark, as_if_large):
    rng = random.Random(0)
    source = [
        (n % 90, " ".join(rng.choices("abC", k=rng.randrange(120)))) for n in range(100)
    ]
    items = [(n, "-".join(rng.choices("Abc", k=rng.randint(4, 9)))) for n in range(12)]
    result = find_contamination(
        make_documents_df(spark, source),
        make_benchmark_df(spark, items),
        window=6,
        probe_terms=3,
    )
    assert_same_rows(
        result.select(RESULT_COLUMNS),
        list(plain.measure_contamination(source, items, 6)),
    )


@pytest.mark.parametrize("sort", [True, False])
def test_persisted_index_returns_exact_and_near_matches(spark, tmp_path, sort):
    texts = [
        "x rare b c d",
        "x rare b inserted c d",
        "rare c b d",
        "rare b x x x c d",
        "b c d b c d",
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    index = PositionalIndex.build(docs, str(tmp_path / "index"), sort)
    result = find_contamination(
        docs, make_benchmark_df(spark, [(1, "rare b c d")]), index
    )
    assert rows(
        result, "doc_id", "matches.starts", "matches.near_starts", "contaminated"
    ) == [
        (0, [[1]], [[]], True),
        (1, [[]], [[1]], False),
        (2, [[]], [[0]], False),
        (3, [], [], False),
        (4, [], [], False),
    ]


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs = make_documents_df(
        spark, [(n_words, "hit" + " other" * (n_words - 1)) for n_words in (20, 21)]
    )
    result = find_contamination(docs, make_benchmark_df(spark, [(1, "hit")]))
    assert rows(result, "doc_id", "contaminated") == [(20, True), (21, False)]


@pytest.mark.parametrize(
    ("source", "items"),
    [([], [(1, "a")]), ([(1, "a")], [])],
    ids=["documents", "benchmark"],
)
def test_handles_empty_documents_or_benchmark(spark, source, items):
    result = find_contamination(
        make_documents_df(spark, source), make_benchmark_df(spark, items)
    )
    assert rows(result, *RESULT_COLUMNS) == list(
        plain.measure_contamination(source, items)
    )
