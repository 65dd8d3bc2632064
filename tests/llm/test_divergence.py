import math
import random
import re
from statistics import median

import pytest
from pyspark.sql.functions import lit

from cupel.llm.divergence import LanguageProfile, fit_profiles, evaluate_quality
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import assert_same_rows, make_df, rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def jensen_shannon_distance(left, right):
    def entropy(probabilities):
        return -sum(p * math.log2(p) for p in probabilities if p)

    return math.sqrt(
        entropy([(p + q) / 2 for p, q in zip(left, right)])
        - (entropy(left) + entropy(right)) / 2
    )


def test_edge_cases_match_reference_and_only_base_rules_apply_without_profiles(spark):
    rng = random.Random(0)
    source = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(["a ", "#\n", " \n"], k=n % 40)))
        for n in range(200)
    ]
    result = evaluate_quality(make_documents_df(spark, source, "Kept", "n_words"), [])
    expected = [(doc_id, *plain.base_metrics(text)) for doc_id, text in source]
    assert_same_rows(
        result.select(*BASE_COLUMNS, "kept"), [(*row, not row[-1]) for row in expected]
    )
    assert_columns_preserved(result)


def test_reports_distances_to_nearest_profile(spark):
    near = LanguageProfile(
        "near", [0.2, 0.6, 0.1, 0.0, 0.1, 0.0], ["ab", "zz"], [0.3, 0.1]
    )
    duplicate = LanguageProfile(
        "twin", near.class_shares, near.common_words, near.word_shares
    )
    far = LanguageProfile("far", [0.0, 0.0, 0.0, 1.0, 0.0, 0.0], ["q"], [0.9])
    result = evaluate_quality(
        make_documents_df(spark, [(1, "ab É\tab 1,#é"), (2, " "), (3, None)]),
        [duplicate, far, near],
    )
    class_distance = jensen_shannon_distance(
        [count / 12 for count in (3, 5, 1, 1, 1, 1)], near.class_shares
    )
    expected = [
        (
            1,
            "near",
            class_distance,
            jensen_shannon_distance([0.5, 0, 0.5], [0.3, 0.1, 0.6]),
        ),
        (2, *[None] * 3),
        (3, *[None] * 3),
    ]
    assert_same_rows(
        result.select("doc_id", "nearest_lang", "class_distance", "word_distance"),
        expected,
    )


def test_profile_uses_median_class_shares_and_pooled_word_shares(spark):
    class_counts = {
        "ab ab\tC 1.#": (3, 4, 1, 1, 1, 1),
        "ab\né overlong": (2, 11, 0, 0, 0, 0),
        "É\r\nab  22": (4, 2, 1, 2, 0, 0),
    }
    texts = [*class_counts, "ab ab\tC 1.#"]
    corpus = make_df(
        spark,
        "lang string, text string",
        [("xx", text) for text in (*texts, " \n", None)],
    )
    [profile] = fit_profiles(corpus, min_documents=4, panels=1)
    medians = [
        median(round(class_counts[text][i] / len(text), 3) for text in texts)
        for i in range(6)
    ]
    assert profile.class_shares == pytest.approx(
        [share / sum(medians) for share in medians]
    )
    assert dict(zip(profile.common_words, profile.word_shares)) == {
        "ab": 6 / 14,
        "C": 2 / 14,
        "É": 1 / 14,
        "é": 1 / 14,
    }
    assert fit_profiles(corpus, min_documents=5) == []


def test_rejects_divergent_texts_unless_too_short_to_evaluate(spark):
    corpus = [("xx", generate_text(200, seed)) for seed in range(12)] + [
        ("rare", "### " * 9),
        (None, "a"),
        ("xx", None),
    ]
    profiles = fit_profiles(
        make_df(spark, "lang string, text string", corpus).withColumn("classes", lit(1))
    )
    assert [profile.lang for profile in profiles] == ["xx"]
    assert sorted(profiles[0].common_words) == sorted(
        "ka lo mi ne su ta ri vo pe du".split()
    )

    def generate_keyword_text(n_words):
        return " ".join(
            [word for word in generate_text(400, seed=20).split() if len(word) > 6][
                :n_words
            ]
        )

    texts = [
        generate_text(300, 21),
        generate_text(100, 22).upper(),
        generate_text(20, 22).upper(),
        generate_keyword_text(150),
        generate_keyword_text(60),
    ]
    result = rows(
        evaluate_quality(make_documents_df(spark, list(enumerate(texts))), profiles),
        "doc_id",
        "kept",
    )
    assert [is_kept for _, is_kept in result] == [True, False, True, False, True]


@pytest.mark.parametrize(
    ("edits", "space"),
    [(0, " "), (3, " "), (3, "\n")],
    ids=["copies", "near copies", "lists"],
)
def test_dominant_duplicate_cluster_does_not_skew_language_profile(spark, edits, space):
    uppercase_duplicates = [
        replace_words(generate_text(300, seed=100).upper(), edits, seed).replace(
            " ", space
        )
        for seed in range(140)
    ]
    texts = [generate_text(300, seed) for seed in range(60)] + uppercase_duplicates
    docs = make_documents_df(spark, list(enumerate(texts)), "panel").withColumn(
        "lang", lit("xx")
    )
    filtered_df = evaluate_quality(docs, fit_profiles(docs)).filter("kept")
    assert_same_rows(filtered_df.select("doc_id"), [(doc_id,) for doc_id in range(60)])


@pytest.mark.parametrize(
    "texts", [[], ["1234567 ###"] * 10], ids=["empty", "no letters"]
)
def test_evaluates_quality_without_usable_training_data(spark, texts):
    docs = make_df(
        spark,
        "doc_id long, text string, lang string",
        [(1, text, "xx") for text in texts],
    )
    assert rows(evaluate_quality(docs, fit_profiles(docs)), "kept") == [(False,)] * len(
        texts
    )
