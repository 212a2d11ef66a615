"""A linear-chain conditional random field (CRF) over token shape features."""

from dataclasses import dataclass

import numpy as np

# Context window: a token's label depends on the tokens at these offsets.
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2, 3)
BOUNDARY_ID = 0
FORBIDDEN_SCORE = -1e9
STEPS = 60
STEP_SIZE = 0.3
MOMENTUM = 0.8
PENALTY = 0.02
# Training margin for each true label, so that scores over a long run of tokens cannot add up to a false positive span.
MARGIN = 2.0


@dataclass(frozen=True)
class Sequences:
    """Concatenated token sequences. Features are stored per shape because there are far fewer shapes than tokens.

    ``shapes`` holds each token's row index in ``features``. Row ``BOUNDARY_ID`` is the padding around each sequence.
    """

    shapes: np.ndarray
    features: np.ndarray
    lengths: np.ndarray

    def context(self) -> list[np.ndarray]:
        """Return the shape id at each context offset from each token."""
        pad_width = max(map(abs, CONTEXT_OFFSETS))
        positions = np.arange(len(self.shapes)) + pad_width * np.repeat(
            np.arange(1, len(self.lengths) + 1), self.lengths
        )
        padded = np.full(
            len(self.shapes) + pad_width * (len(self.lengths) + 1), BOUNDARY_ID
        )
        padded[positions] = self.shapes
        return [padded[positions + offset] for offset in CONTEXT_OFFSETS]

    def steps(self) -> list[np.ndarray]:
        """Return the token indices at each time step across all sequences, longest sequence first."""
        order = np.argsort(-self.lengths)
        starts = (np.cumsum(self.lengths) - self.lengths)[order]
        batch_sizes = np.searchsorted(
            -self.lengths[order], -np.arange(self.lengths.max(initial=0))
        )
        return [starts[:count] + step for step, count in enumerate(batch_sizes)]


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with ``weights[offset, feature, label]`` and ``transitions[from, to]``. Label 0 is the start state."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, sequences: Sequences) -> np.ndarray:
        """Compute the emission score of each label at each token."""
        shape_scores = self.weights[:, sequences.features].sum(axis=2)
        return sum(
            scores.take(shapes, axis=0)
            for scores, shapes in zip(shape_scores, sequences.context(), strict=True)
        )

    def decode(self, sequences: Sequences) -> np.ndarray:
        """Return the most likely labels using Viterbi decoding, batched over all sequences."""
        emissions = self.emissions(sequences)
        steps = sequences.steps()
        scores = []
        for indices in steps:
            best_incoming = self.transitions[0][:, None]
            if scores:
                prev_scores = scores[-1][:, None, : len(indices)]
                # Only relative scores matter; subtracting a baseline preserves precision at any sequence length.
                best_incoming = (
                    prev_scores - prev_scores[0] + self.transitions[:, :, None]
                ).max(axis=0)
            scores.append(np.ascontiguousarray(best_incoming + emissions[indices].T))
        labels = np.zeros(len(emissions), np.int64)
        next_labels = np.zeros(0, np.int64)
        for indices, score in zip(reversed(steps), reversed(scores), strict=True):
            score[:, : len(next_labels)] += self.transitions[:, next_labels]
            labels[indices] = next_labels = score.argmax(axis=0)
        return labels


def fit_crf(
    sequences: Sequences, labels: np.ndarray, feature_count: int, allowed: np.ndarray
) -> ChainCrf:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood using RMSProp with momentum.

    ``allowed`` is a boolean mask of valid transitions, indexed by previous and next label.
    """
    model = ChainCrf(
        np.zeros((len(CONTEXT_OFFSETS), feature_count, len(allowed))),
        np.where(allowed, 0.0, FORBIDDEN_SCORE),
    )
    parameters = (model.weights, model.transitions)
    velocities, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for _ in range(STEPS):
        grads = log_likelihood_gradients(model, sequences, labels, MARGIN)
        for param, grad, velocity, second_moment in zip(
            parameters, grads, velocities, second_moments, strict=True
        ):
            grad -= PENALTY * param
            second_moment *= MOMENTUM
            second_moment += grad**2
            velocity *= MOMENTUM
            velocity += grad / np.sqrt(second_moment + 1)
            param += STEP_SIZE * (1 - MOMENTUM) * velocity
        model.transitions[~allowed] = FORBIDDEN_SCORE
    return ChainCrf(*(param.astype(np.float32) for param in parameters))


def log_likelihood_gradients(
    model: ChainCrf, sequences: Sequences, labels: np.ndarray, margin: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the weight and transition gradients as observed minus expected counts, using forward-backward."""
    steps = sequences.steps()
    exp_transitions = np.exp(model.transitions)
    observed = np.eye(len(exp_transitions))[labels]
    emissions = model.emissions(sequences) - margin * observed
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    prev_forward = np.zeros_like(exp_emissions)
    prev_observed = np.zeros_like(exp_emissions)
    backward = exp_emissions.copy()
    prev_forward[:, 0] = prev_observed[:, 0] = 1
    for indices in steps[1:]:
        prev_forward[indices] = _normalize_rows(
            prev_forward[indices - 1] @ exp_transitions * exp_emissions[indices - 1]
        )
        prev_observed[indices] = observed[indices - 1]
    for indices in reversed(steps[1:]):
        backward[indices - 1] *= _normalize_rows(backward[indices] @ exp_transitions.T)
    joint = prev_forward @ exp_transitions * backward
    normalizers = joint.sum(axis=1, keepdims=True)
    residuals = observed - joint / normalizers

    weight_grads = np.zeros_like(model.weights)
    for offset_grads, shapes in zip(weight_grads, sequences.context(), strict=True):
        shape_residuals = np.column_stack(
            [
                np.bincount(shapes, column, len(sequences.features))
                for column in residuals.T
            ]
        )
        np.add.at(offset_grads, sequences.features, shape_residuals[:, None])
    return (
        weight_grads,
        prev_observed.T @ observed
        - prev_forward.T @ (backward / normalizers) * exp_transitions,
    )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
