"""Numerical tests for the neural network that do not require Spark."""

from __future__ import annotations

import math
import tracemalloc
from collections.abc import Callable

import numpy as np
import pytest
from sparkscore.model.network import Network, normal_cdf, normal_cdf_and_gaussian
from tests.awkward_tables import layers


def bytes_allocated_on_repeat(func: Callable) -> int:
    func()
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_normal_cdf_has_double_precision():
    values = np.concatenate([np.linspace(-40, 40, 20_001), [1e300, -1e300]])
    expected = [math.erfc(-x / math.sqrt(2)) / 2 for x in values]
    np.testing.assert_allclose(normal_cdf(values), expected, rtol=0, atol=1e-15)


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_gaussian_term_matches_numpy_including_extreme_tails(dtype):
    values = np.linspace(-60, 60, 2_001, dtype=dtype)
    assert np.array_equal(
        normal_cdf_and_gaussian(values)[1], np.exp(-0.5 * values * values)
    )


def test_layer_records_round_trip():
    records = layers([5, 4, 3], "GELU", normalised=True, seed=1)
    assert Network.from_records(records).to_records() == records


def test_logits_are_bitwise_identical_regardless_of_batch_position():
    network = Network.from_records(
        layers([11, 256, 128, 64], "ReLU", normalised=False, seed=1)
    )
    inputs = np.random.default_rng(0).normal(size=(777, 11))
    indices = np.random.default_rng(1).permutation(777)[:301]
    assert np.array_equal(
        network.logits(inputs)[indices], network.logits(inputs[indices])
    )
    assert network.logits(inputs[5:6])[0] == network.logits(inputs)[5]
