import random

import pytest
from cupel.llm.repeats import remove_repeats
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import assert_same_rows, rows

RESULT_COLUMNS = ["doc_id", "n_words", "n_removed", "kept_text"]


def test_edge_cases_match_reference(spark):
    result = remove_repeats(
        make_documents_df(spark, EDGE_CASE_ROWS, "N_WORDS", "repeats")
    )
    assert_same_rows(
        result.select(RESULT_COLUMNS),
        list(plain.remove_repeated_spans(EDGE_CASE_ROWS, 50)),
    )
    assert_columns_preserved(result)


@pytest.mark.parametrize(("window", "seed_words"), [(12, 3), (9, 9)])
def test_two_word_vocabulary_with_recurring_anchors_matches_reference(
    spark, window, seed_words
):
    rng = random.Random(window)
    source = [
        (rng.randrange(60), " ".join(rng.choices("ab", k=rng.randrange(40))))
        for _ in range(80)
    ]
    result = remove_repeats(make_documents_df(spark, source), window, seed_words)
    assert_same_rows(
        result.select(RESULT_COLUMNS), list(plain.remove_repeated_spans(source, window))
    )


def test_high_frequency_passage_matches_reference(spark, as_if_large):
    passage = generate_text(90, seed=0)
    source = [
        (
            n,
            f"{generate_text(20, n + 1)} {replace_words(passage, n % 2, n % 8) if n % 3 == 0 else ''}",
        )
        for n in range(300)
    ]
    assert_same_rows(
        remove_repeats(make_documents_df(spark, source)).select(RESULT_COLUMNS),
        list(plain.remove_repeated_spans(source, 50)),
    )


def test_repeated_spans_are_maximal_and_require_full_window(spark):
    words = [f"w{i}" for i in range(120)]
    source = [
        (5, words),
        (6, ["a", *words[:49], "b"]),
        (7, ["c", "d", *words[10:110], "e", *words[:50]]),
    ]
    result = remove_repeats(
        make_documents_df(
            spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in source]
        )
    )
    assert rows(result, "doc_id", "repeats") == [
        (5, []),
        (6, []),
        (7, [(2, 102, 5), (103, 153, 5)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeats(make_documents_df(spark, []))) == []
