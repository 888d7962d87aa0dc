"""A linear-chain conditional random field with binary tags (Lafferty et al., 2001).

The score of a tag sequence is the sum of the emission scores of the tokens tagged 1, plus
``transition`` for each adjacent pair tagged 1. With two tags, this single weight is all that a
transition matrix can add to the emission scores. Sequences are batched into one flat array.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticktally.llm.arrays import chunk_by_weight

# Scores are clipped to this magnitude so that products of odds do not overflow.
SCORE_LIMIT = 40.0

TRAINING_STEPS = 400
BATCH_TOKENS = 8192
LEARNING_RATE = 0.5
# Feature dropout makes the model learn weights for word stems as well as whole words.
DROPOUT = 0.3


@dataclass(frozen=True)
class Crf:
    """CRF parameters: one weight per hashed feature, a bias and a transition weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transition: float

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each row of hashed features."""
        return (
            np.append(self.weights, 0.0)[
                _lookup_feature_indices(features, self.features)
            ].sum(1)
            + self.bias
        )


def compute_marginals(
    emissions: np.ndarray, transition: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginals ``P(y[t] = 1)`` and ``P(y[t] = y[t + 1] = 1)`` by forward-backward."""
    odds = np.exp(np.clip(emissions, -SCORE_LIMIT, SCORE_LIMIT))
    has_edge = np.ones(len(odds) + 1, bool)
    has_edge[offsets] = False
    edge_potentials = np.where(has_edge, np.exp(transition), 1.0)
    ones = np.ones(len(odds))
    forward = _solve_recurrence(odds * edge_potentials[:-1], odds, ones)
    backward = _solve_recurrence((odds * edge_potentials[1:])[::-1], odds[::-1], ones)[
        ::-1
    ]
    unary = forward * backward / odds
    pairwise = forward[:-1] * edge_potentials[1:-1] * backward[1:]
    return unary / (1 + unary), has_edge[1:-1] * pairwise / (
        1 + forward[:-1] + backward[1:] + pairwise
    )


def fit(
    features: np.ndarray, word_ids: np.ndarray, tags: np.ndarray, offsets: np.ndarray
) -> Crf:
    """Maximize the likelihood of ``tags`` with AdaGrad, on mini-batches of whole sequences.

    Token ``t`` has the hashed features ``features[word_ids[t]]``. Only features that occur with
    tag 1 get a weight, which keeps the model small.
    """
    vocab = np.unique(features[np.unique(word_ids[tags])])
    if not len(vocab):
        return Crf(vocab, np.zeros(0), -SCORE_LIMIT, 0.0)
    feature_idx = _lookup_feature_indices(features, vocab)
    oov_idx = len(vocab)
    bias_idx = len(vocab) + 1
    transition_idx = len(vocab) + 2
    weights = np.zeros(len(vocab) + 3)
    grad_sq_sum = np.ones(len(vocab) + 3)
    weights[bias_idx] = np.log(tags.mean())
    batches = [
        offsets[start : end + 1]
        for start, end in chunk_by_weight(np.diff(offsets), BATCH_TOKENS)
    ]
    rng = np.random.default_rng(0)
    for step in range(max(TRAINING_STEPS, 2 * len(batches))):
        batch = batches[step % len(batches)]
        active_idx = feature_idx[word_ids[batch[0] : batch[-1]]]
        targets = tags[batch[0] : batch[-1]]
        active_idx[rng.random(active_idx.shape, np.float32) < DROPOUT] = oov_idx
        emissions = weights[active_idx].sum(1) / (1 - DROPOUT) + weights[bias_idx]
        unary, pairwise = compute_marginals(
            emissions, weights[transition_idx], batch - batch[0]
        )
        errors = targets - unary
        gradient = np.zeros(len(weights))
        np.add.at(gradient, active_idx.ravel(), np.repeat(errors, active_idx.shape[1]))
        pair_targets = (targets[1:] & targets[:-1])[pairwise > 0]
        gradient[oov_idx:] = 0, errors.sum(), pair_targets.sum() - pairwise.sum()
        grad_sq_sum += gradient**2
        weights += LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return Crf(vocab, weights[:oov_idx], weights[bias_idx], weights[transition_idx])


def _lookup_feature_indices(features: np.ndarray, vocab: np.ndarray) -> np.ndarray:
    """Return each feature's index in ``vocab``, or ``len(vocab)`` if it is out of vocabulary."""
    indices = pc.index_in(pa.array(features.ravel()), value_set=pa.array(vocab))
    return indices.fill_null(len(vocab)).to_numpy().reshape(features.shape)


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``r[t] = (a[t] * r[t - 1] + b[t]) / (c[t] * r[t - 1] + 1)``, starting from 0.

    Two consecutive steps compose into one step of the same form, so recursively halving the
    sequence gives an exact solution without a loop over the tokens.
    """
    result = b.copy()
    if len(b) > 1:
        (a1, b1, c1), (a2, b2, c2) = (a[:-1:2], b[:-1:2], c[:-1:2]), (
            a[1::2],
            b[1::2],
            c[1::2],
        )
        scale = 1 / (c2 * b1 + 1)
        composed = (
            (a2 * a1 + b2 * c1) * scale,
            (a2 * b1 + b2) * scale,
            (c2 * a1 + c1) * scale,
        )
        result[1::2] = _solve_recurrence(*composed)
        previous = result[1:-1:2]
        result[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return result
