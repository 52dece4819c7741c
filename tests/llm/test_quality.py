import zlib

import numpy as np
import pytest

from feedgauge.llm import queries
from feedgauge.llm.network import fit_temperature, train_network


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (inputs[:, 0] * inputs[:, 1] > 0).astype(float)
    network = train_network(inputs[:2000], labels[:2000])
    assert (
        (network.probabilities(inputs[2000:]) >= 0.5) == labels[2000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 20_000)
    labels = (rng.logistic(size=20_000) < log_odds).astype(float)
    assert fit_temperature(3 * log_odds, labels) == pytest.approx(3, rel=0.08)
