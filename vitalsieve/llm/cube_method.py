"""Balanced sampling using the cube method of Deville and Tillé (2004), with two constraints.

Inclusion probabilities form a point in the unit cube, and a sample is one of its vertices. The
balancing constraints preserve the expected number of units and their expected total size.
"""

import numpy as np

_EPSILON = 1e-9
# In the landing phase, a size error of this fraction of the mean unit size costs as much as a count
# error of one unit.
_SIZE_TOLERANCE = 0.02


def is_undecided(probs: np.ndarray) -> np.ndarray:
    """Return a mask of the units whose inclusion probability is strictly between 0 and 1."""
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, max_undecided: int, rng: np.random.Generator
) -> np.ndarray:
    """Run a random walk on ``probs`` until at most ``max_undecided`` (>= 2) units are undecided.

    Any three units have a direction in the null space of the two constraints. Each triple steps
    forward or backward along it until one unit is decided, with the sign drawn to preserve every
    unit's expectation. All triples are updated at once, so an iteration decides at least a third
    of the undecided units.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero(is_undecided(probs))) > max_undecided:
        n_triples = min(len(undecided) // 3, len(undecided) - max_undecided)
        triples = rng.permutation(undecided)[: 3 * n_triples].reshape(n_triples, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = 1, -1, 0

        current = probs[triples]
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(n_triples) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            abs(updated - updated.round()) < _EPSILON, updated.round(), updated
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve the few undecided units, for which both constraints can no longer hold exactly.

    Enumerates all vertices for these units and samples one, weighted by its probability and by how
    well it meets the constraints. For these units, balance therefore takes precedence over exact
    inclusion probabilities.
    """
    undecided = np.flatnonzero(is_undecided(probs))
    if not len(undecided):
        return probs
    undecided_probs = probs[undecided]
    sizes = sizes[undecided]
    vertices = (
        np.arange(2 ** len(undecided_probs))[:, None] >> np.arange(len(undecided_probs))
    ) & 1
    size_error = (
        (vertices - undecided_probs) @ sizes / (_SIZE_TOLERANCE * max(sizes.mean(), 1))
    )
    count_error = (vertices - undecided_probs).sum(axis=1)
    log_weights = (
        vertices @ np.log(undecided_probs / (1 - undecided_probs))
        - size_error**2
        - count_error**2
    )

    sample = probs.copy()
    sample[undecided] = vertices[
        np.argmax(log_weights + rng.gumbel(size=len(vertices)))
    ]
    return sample
