"""Forests without a depth limit: whole trees, both ways of dealing their rows, and what they learn.

All input rows are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from retentia.operators.trees import ONES, Binning, _useful_cuts, best_splits, grow


def _rows(n: int, seed: int = 4) -> tuple[list[tuple], Binning]:
    """Ids with a fold, a target that depends on an interaction, and bins of a category, two numbers and a switch."""
    rng = np.random.default_rng(seed)
    binning = Binning((4,), (np.arange(30.0), np.arange(5.0), np.zeros(1)))
    out = []
    for i in range(n):
        bins = [int(rng.integers(5)), int(rng.integers(32)), int(rng.integers(7)), int(rng.integers(2))]
        share = 0.9 if (bins[1] < 15) == (bins[3] == 1) else 0.1
        out.append((i, i * 7_919_019_019_191 % 2**62, i % 2, bins, float(rng.random() < share)))
    return out, binning


SCHEMA = "id long, key long, fold int, bins array<int>, y double"


def test_cuts_between_bins_of_the_same_outcome_are_left_out():
    # two nodes; sums of weight and of ones: 0 0 mixed 1 1 missing, then 1 1
    node = np.array([0, 0, 0, 0, 0, 0, 1, 1])
    own = np.array([2, 1, 3, 1, 2, 1, 1, 1]) + ONES * np.array([0, 0, 1, 1, 2, 0, 1, 1])
    assert _useful_cuts(node, np.arange(8) == 5, own).tolist() == [1, 2, 4, 7]
