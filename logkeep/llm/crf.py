"""A linear-chain conditional random field (Lafferty et al., 2001), vectorised over batches of sequences."""

from dataclasses import dataclass

import numpy as np

from logkeep.llm.arrays import offsets, run_indices, concat_ranges
from logkeep.llm.training import minimize


class _PackedSequences:
    """Time-major token layout: all first tokens, then all second tokens, with sequences sorted by descending length.

    Each time step is one contiguous slice, and its active sequences are a prefix of those of the previous step.
    """

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        self.widths = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        self.order = offsets(lengths)[longest_first][
            concat_ranges(0, self.widths)
        ] + run_indices(self.widths)
        bounds = offsets(self.widths).tolist()
        self.slices = [slice(start, end) for start, end in zip(bounds, bounds[1:])]


@dataclass(frozen=True)
class Crf:
    """Per-tag feature weights and tag transition scores. The last row of ``transitions`` holds the start scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Viterbi-decode the tags of each sequence. ``features`` has a row per template and a column per token."""
        packed = _PackedSequences(lengths)
        # Transpose to one row per tag so the inner loops run over the thousands of sequences.
        best_scores = np.ascontiguousarray(
            _emissions(self.weights, features[:, packed.order]).T
        )
        transitions = self.transitions[:-1]
        prev_scores = None
        for step in packed.slices:
            scores = best_scores[:, step]
            if prev_scores is None:
                scores += self.transitions[-1][:, None]
            else:
                scores += (
                    prev_scores[:, None, : scores.shape[1]] + transitions[:, :, None]
                ).max(axis=0)
            prev_scores = scores

        tags = np.zeros(features.shape[1], np.int64)
        next_tags = np.zeros(0, np.int64)
        for step in reversed(packed.slices):
            scores = best_scores[:, step]
            scores[:, : len(next_tags)] += transitions[:, next_tags]
            tags[packed.order[step]] = next_tags = scores.argmax(axis=0)
        return tags


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    allowed: np.ndarray,
    ridge: float,
) -> Crf:
    """Maximise the L2-regularised log-likelihood of ``tags``. ``allowed`` is a mask of the valid transitions."""
    packed = _PackedSequences(lengths)
    n_tags = allowed.shape[1]
    prev_tags = np.roll(tags, 1)
    prev_tags[offsets(lengths)[:-1]] = n_tags
    observed_counts = np.bincount(
        prev_tags * n_tags + tags, minlength=allowed.size
    ).reshape(allowed.shape)
    active_features, feature_indices = np.unique(
        features[:, packed.order], return_inverse=True
    )
    is_gold = tags[packed.order][:, None] == np.arange(n_tags)
    # Most tokens share their features with many others, so deduplicate to score and sum each context only once.
    contexts, context_indices = np.unique(feature_indices, axis=1, return_inverse=True)

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        matrix = parameters.reshape(-1, n_tags)
        return matrix[: len(active_features)], matrix[len(active_features) :]

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack(parameters)
        emissions = _emissions(weights, contexts)[context_indices]
        log_partition, marginals, expected_counts = _forward_backward(
            emissions, np.exp(transitions) * allowed, packed
        )
        loss = (
            log_partition
            - emissions[is_gold].sum()
            - (observed_counts * transitions).sum()
        )
        errors = [
            np.tile(np.bincount(context_indices, error), len(contexts))
            for error in (marginals - is_gold).T
        ]
        weight_grad = np.column_stack(
            [
                np.bincount(contexts.ravel(), error, len(active_features))
                for error in errors
            ]
        )
        gradient = np.concatenate(
            [weight_grad, expected_counts - observed_counts]
        ).ravel()
        return (
            loss + ridge * (parameters @ parameters) / 2,
            gradient + ridge * parameters,
        )

    fitted, transitions = unpack(
        minimize(
            objective, np.zeros(len(active_features) * n_tags + allowed.size), steps=60
        )
    )
    weights = np.zeros((n_features, n_tags), np.float32)
    weights[active_features] = fitted
    return Crf(weights, np.where(allowed, transitions, -np.inf).astype(np.float32))


def _emissions(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = weights.take(features[0], axis=0)
    for template in features[1:]:
        scores += weights.take(template, axis=0)
    return scores


def _forward_backward(
    emissions: np.ndarray, factors: np.ndarray, packed: _PackedSequences
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, per-token tag marginals, and expected transition counts."""
    max_emissions = emissions.max(axis=1, keepdims=True)
    likelihoods = np.exp(emissions - max_emissions)
    forward = np.empty_like(likelihoods)
    scales = np.empty_like(max_emissions)
    for t, step in enumerate(packed.slices):
        forward_message = (
            forward[packed.slices[t - 1]][: packed.widths[t]] @ factors[:-1]
            if t
            else factors[-1]
        )
        forward[step] = forward_message * likelihoods[step]
        scales[step] = forward[step].sum(axis=1, keepdims=True)
        forward[step] /= scales[step]

    backward = np.ones_like(forward)
    transition_sums = np.zeros_like(factors)
    for t, step in reversed(list(enumerate(packed.slices))):
        backward_message = backward[step] * likelihoods[step] / scales[step]
        if t:
            backward[packed.slices[t - 1]][: len(backward_message)] = (
                backward_message @ factors[:-1].T
            )
            transition_sums[:-1] += (
                forward[packed.slices[t - 1]][: len(backward_message)].T
                @ backward_message
            )
        else:
            transition_sums[-1] = backward_message.sum(axis=0)
    return (
        np.log(scales).sum() + max_emissions.sum(),
        forward * backward,
        transition_sums * factors,
    )
