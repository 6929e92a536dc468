"""Fine-tune a saved network with full-batch updates, each using the exact gradient over the whole train split."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from sparkscore.model.descent import Gradient, Learner
from sparkscore.model.network import Network
from sparkscore.model.shards import Examples, Shard, ShardedData
from sparkscore.schema import SPLITS


class FineTuneResult(NamedTuple):
    """The final network, and the train and validation loss after 0, 1, 2, ... updates (``None`` for an empty split)."""

    network: Network
    losses: list[tuple[float | None, float | None]]


def fine_tune(
    data: ShardedData,
    network: Network,
    optimizers: Sequence[str],
    n_updates: int,
    learning_rate: float,
    decay: float,
) -> dict[str, FineTuneResult]:
    """Fine-tune a copy of the network with each optimizer, without dropout. All copies share each data pass."""
    learners = {optimizer: Learner.starting_from(network) for optimizer in optimizers}
    results = {
        optimizer: FineTuneResult(learner.network, [])
        for optimizer, learner in learners.items()
    }
    for step in range(n_updates + 1):
        sums = _losses_and_gradients(
            data, [learner.network for learner in learners.values()]
        )
        for (optimizer, learner), total in zip(learners.items(), sums):
            losses, gradient = np.split(total, [len(SPLITS)])
            mean_losses = [
                loss / data.size(split) if data.size(split) else None
                for loss, split in zip(losses, SPLITS)
            ]
            results[optimizer].losses.append(tuple(mean_losses))
            if step < n_updates:
                learner.update(
                    gradient / max(data.size("train"), 1),
                    optimizer,
                    learning_rate,
                    decay,
                )
    return results


def _losses_and_gradients(
    data: ShardedData, networks: Sequence[Network]
) -> list[np.ndarray]:
    """Return one array per network: the summed loss of each split, then the summed gradient of the train split."""
    pos_weight = data.pos_weight

    def compute_loss(network: Network, examples: Examples) -> float:
        logits = network.logits(examples.inputs)
        labels = examples.labels
        return pos_weight * labels @ np.logaddexp(0, -logits) + (
            1 - labels
        ) @ np.logaddexp(0, logits)

    def compute_shard_sums(shard: Shard, network_idx: int) -> np.ndarray:
        network = networks[network_idx]
        gradient = Gradient(network, pos_weight).of(*shard.train) * len(
            shard.train.labels
        )
        return np.concatenate(
            [
                [
                    compute_loss(network, shard.train),
                    compute_loss(network, shard.valid),
                ],
                gradient,
            ]
        )

    zero_sums = [np.zeros(len(SPLITS) + len(network.trainable)) for network in networks]
    return data.sum(compute_shard_sums, len(networks)) or zero_sums
