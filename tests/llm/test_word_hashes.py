"""Orders of hashes within rows."""

import numpy as np
import pytest

from tickboard.llm.rare_prefixes import COUNTS_LOG2, prefix_lengths, rarest_members
from tickboard.llm.word_hashes import sorted_within


@pytest.mark.parametrize("n_rows", [1, 50, 70_000])
def test_values_are_sorted_within_their_rows(n_rows):
    rng = np.random.default_rng(n_rows)
    rows = np.sort(rng.integers(0, n_rows, 100_000))
    values = rng.integers(0, 1 << 64, 1000, np.uint64)[rng.integers(0, 1000, len(rows))]
    assert (values[sorted_within(rows, values)] == values[np.lexsort((values, rows))]).all()
    assert len(sorted_within(rows[:0], values[:0])) == 0


def test_prefixes_have_the_rarest_members_and_of_equally_rare_ones_the_smallest():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 1 << 64, n, np.uint64)) for n in (1, 7, 40, 300)]
    counts = rng.integers(0, 9, 1 << COUNTS_LOG2)
    at = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    members, owner = rarest_members(np.concatenate(sets), at, np.arange(len(sets)), counts, 80)
    for i, own in enumerate(sets):
        n = prefix_lengths(np.array([len(own)]), 80)[0]
        rare = sorted(own.tolist(), key=lambda v: (counts[v >> (64 - COUNTS_LOG2)], v))
        assert members[owner == i].tolist() == rare[:n]
