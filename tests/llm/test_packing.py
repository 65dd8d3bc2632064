import math

import numpy as np
import pytest
from cupel.llm.packing import BestFitConfig
from tests.support import rows


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_placement_matches_brute_force_under_token_document_and_attention_limits(rule):
    config = BestFitConfig(
        64, max_documents=4, max_attention=2048, weights=(1, 0.5, 0.25), rule=rule
    )
    lengths = np.random.default_rng(0).integers(1, 65, 300) // np.repeat(
        [1, 4], 150
    ) + np.repeat([0, 1], 150)
    remaining_by_bin, expected = {}, {}
    for chunk in sorted(range(300), key=lambda chunk: -lengths[chunk]):
        demand = np.array([lengths[chunk], 1, lengths[chunk] ** 2]) / config.capacity
        costs = {
            bin_id: config.weights
            @ ((remaining - demand) ** 2 if rule == "norm" else remaining * demand)
            for bin_id, remaining in remaining_by_bin.items()
            if (remaining >= demand).all()
        }
        expected[chunk] = min(costs, key=costs.get, default=chunk)
        remaining_by_bin[expected[chunk]] = (
            remaining_by_bin.get(expected[chunk], 1) - demand
        )
    assert dict(enumerate(config.place(lengths)[0])) == expected


def test_chunk_over_attention_limit_gets_own_bin_and_ties_use_earliest_bin():
    bin_ids, offsets = BestFitConfig(10, max_attention=50).place(np.array([1, 6, 6, 8]))
    assert (bin_ids.tolist(), offsets.tolist()) == ([1, 1, 2, 3], [6, 0, 0, 0])
