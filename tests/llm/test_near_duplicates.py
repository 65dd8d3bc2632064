import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm import near_duplicates
from cupel.llm.minhash import MinHashConfig, Tile
from cupel.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import assert_same_rows, rows, values

SIMILARITY = MinHashConfig(shingle_words=3, percent=85)


def test_edge_cases_and_threshold_pairs_match_reference(spark):
    # Sharing 17 of 20 shingles meets the 85% Jaccard threshold exactly; 16 of 19 falls just below it.
    boundary_rows = [
        (100 + n, " ".join(f"{prefix}{i}" for i in range(n)))
        for prefix, n in zip("aabb", (22, 19, 21, 18))
    ]
    result = rows(
        find_near_duplicates(
            make_documents_df(spark, EDGE_CASE_ROWS + boundary_rows), SIMILARITY
        )
    )
    assert_same_rows(
        result, list(plain.near_duplicates(EDGE_CASE_ROWS + boundary_rows, 3, 85))
    )
    assert {(122, 20, 119, False), (121, 19, 121, True)} < set(result)


def test_large_sparse_cluster_and_long_chain_stay_connected_across_blocks(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 8 * near_duplicates.MIN_WEIGHT)
    monkeypatch.setattr(near_duplicates, "LINKS_PER_TASK", 50)
    texts = [
        replace_words(generate_text(150, seed=0), 1 + i % 6, i) for i in range(100)
    ]
    texts += [replace_words(text, 2, 1000 + i) for i, text in enumerate(texts[:50])] + [
        generate_text(150, seed=1)
    ]
    for step in range(30):
        texts.append(replace_words(texts[-1], 3, 2000 + step))
    source = [(i * 37 % 191, text) for i, text in enumerate(texts)]
    expected = list(plain.near_duplicates(source, 3, 85))
    assert_same_rows(
        find_near_duplicates(make_documents_df(spark, source), SIMILARITY), expected
    )
    assert 20 < sum(row[-1] for row in expected) < 100


def test_star_shaped_cluster_skips_cross_block_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_WEIGHT", 32 * near_duplicates.MIN_WEIGHT
    )
    source = [
        (doc_id, replace_words(generate_text(150, seed=0), 3 * (doc_id != 77), doc_id))
        for doc_id in range(200)
    ]
    with mock.patch.object(
        near_duplicates, "_verify", wraps=near_duplicates._verify
    ) as verify_spy:
        assert (
            values(
                find_near_duplicates(make_documents_df(spark, source), SIMILARITY),
                "component_id",
            )
            == [0] * 200
        )
    assert verify_spy.call_count == 1


def test_keeps_exactly_one_row_per_cluster(spark):
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, EDGE_CASE_ROWS))
    assert values(deduplicated_df, "doc_id") == [
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        6,
        7,
        9,
        9,
        10,
        12,
        13,
    ]
    assert_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_near_duplicates(make_documents_df(spark, []))) == []


@pytest.mark.parametrize("percent", [50, 80, 85, 99, 100])
def test_combined_banding_and_pruning_stay_within_miss_probability(percent):
    config = MinHashConfig(percent=percent)
    threshold = percent / 100
    miss_probability = (1 - threshold**config.band_size) ** config.bands
    for batch, min_matches in enumerate(config.least_matches, start=1):
        n = batch * config.batch_size
        miss_probability += sum(
            math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
            for m in range(min_matches)
        )
    assert miss_probability <= config.miss_probability


def test_signature_match_counts_have_binomial_mean_and_variance():
    texts = [
        " ".join(f"{pair_id}w{i}" for i in range(n_words))
        for pair_id in range(2000)
        for n_words in (102, 87)
    ]
    shingles, offsets = SIMILARITY.shingles(pa.array(texts))
    for compute_signatures, match_probability in (
        (SIMILARITY.sketches, 0.85),
        (SIMILARITY.band_keys, 0.85**SIMILARITY.band_size),
    ):
        signatures = compute_signatures(shingles, offsets)
        matches = (signatures[0::2] == signatures[1::2]).sum(axis=1)
        n = signatures.shape[1]
        assert matches.mean() == pytest.approx(n * match_probability, rel=0.02)
        assert matches.var() == pytest.approx(
            n * match_probability * (1 - match_probability), rel=0.15
        )


def test_prunes_dissimilar_candidates_before_exact_comparison():
    text = generate_text(300, seed=0)
    shingles, offsets = SIMILARITY.shingles(
        pa.array([text, *(replace_words(text, edits, 0) for edits in (2, 10, 60))])
    )
    tile = Tile(SIMILARITY, shingles, offsets, SIMILARITY.sketches(shingles, offsets))
    assert tile.plausible(0, np.arange(1, 4)).tolist() == [1, 2] and tile.linked(
        0, np.arange(1, 4)
    ).tolist() == [1]
