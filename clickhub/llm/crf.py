"""A linear-chain conditional random field (CRF) for BIO token tagging.

Each token has a fixed number of feature indices, all below ``FEATURE_SPACE``. The emission score
for the outside tag is fixed at 0, without loss of generality.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from clickhub.llm.arrays import lengths_to_offsets, find_true_runs

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
FEATURE_SPACE = 1 << 18

_FORBIDDEN_SCORE = -1e4


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with per-feature BEGIN and INSIDE weights and a ``transitions[from, to]`` matrix.

    Each sequence is scored as if padded with an OUTSIDE token at both ends.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        lengths: np.ndarray,
        l2_penalty: float = 0.1,
        steps: int = 80,
    ) -> "ChainCrf":
        """Maximize the conditional likelihood of the tags, with gradients from forward-backward.

        ``features`` has one row per feature template and one column per token across all sequences.
        """
        active = np.flatnonzero(np.bincount(features.ravel(), minlength=FEATURE_SPACE))
        features = np.searchsorted(active, features)
        padded = np.insert(tags, lengths_to_offsets(lengths), OUTSIDE)
        observed = np.bincount(padded[:-1] * 3 + padded[1:], minlength=9).reshape(3, 3)
        params, momentum, second_moment = np.zeros((3, 9 + 2 * len(active)))
        transitions = params[:9].reshape(3, 3)
        weights = params[9:].reshape(-1, 2)
        for step in range(1, steps + 1):
            model = cls(weights, _constrain_transitions(transitions))
            marginals, expected = model.expectations(model.emissions(features), lengths)
            errors = (marginals - np.eye(3)[tags]).T[1:].copy()
            tag_grads = [
                sum(np.bincount(row, error, len(active)) for row in features)
                for error in errors
            ]
            grad = (
                np.append(expected - observed, np.column_stack(tag_grads))
                + l2_penalty * params
            )
            momentum += 0.2 * (grad - momentum)
            second_moment += 0.1 * (grad**2 - second_moment)
            params -= (
                0.3 * (1 - step / steps) * momentum / (np.sqrt(second_moment) + 1.0)
            )
        full_weights = np.zeros((FEATURE_SPACE, 2), np.float32)
        full_weights[active] = weights
        return cls(full_weights, _constrain_transitions(transitions))

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return each token's emission scores for the three tags."""
        return np.pad(
            sum(self.weights.take(row, axis=0) for row in features), [(0, 0), (1, 0)]
        )

    def expectations(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts by forward-backward."""
        exp_trans = np.exp(self.transitions)
        exp_emit = np.exp(
            np.maximum(emissions - emissions.max(axis=1, keepdims=True), -300)
        )
        timesteps = _indices_by_timestep(lengths_to_offsets(lengths)[:-1], lengths)
        forward = np.zeros_like(exp_emit)
        backward = np.zeros_like(exp_emit)
        forward[:, OUTSIDE], backward[:] = 1, exp_trans[:, OUTSIDE]
        for idx in timesteps[1:]:
            forward[idx] = _normalize_rows(
                forward[idx - 1] @ exp_trans * exp_emit[idx - 1]
            )
        for idx in timesteps[:0:-1]:
            backward[idx - 1] = _normalize_rows(
                exp_emit[idx] * backward[idx] @ exp_trans.T
            )
        marginals = forward @ exp_trans * exp_emit * backward
        totals = marginals.sum(axis=1, keepdims=True)
        expected = forward.T @ (exp_emit * backward / totals) * exp_trans
        marginals /= totals
        expected[:, OUTSIDE] += marginals[lengths_to_offsets(lengths)[1:] - 1].sum(
            axis=0
        )
        return marginals, expected

    def decode(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely tags for each sequence using Viterbi decoding.

        If a token's emissions favour OUTSIDE by more than any change of transitions could offset,
        it is OUTSIDE on the best path. This prunes nearly all tokens and splits the sequences into
        short spans, which are decoded as one batch.
        """
        trans = self.transitions
        ends = lengths_to_offsets(lengths)[1:]
        starts, sizes = find_true_runs(
            np.insert(self._stakes(emissions) > 0, ends, False)
        )
        starts = starts - np.searchsorted(ends + np.arange(len(ends)), starts)

        timesteps = _indices_by_timestep(starts, sizes)
        backpointers = []
        best = np.full((len(starts), 3), -np.inf)
        best[:, OUTSIDE] = 0
        for idx in timesteps:
            path_scores = best[: len(idx), :, None] + trans
            backpointers.append(path_scores.argmax(axis=1))
            best[: len(idx)] = path_scores.max(axis=1) + emissions[idx]
        tags = np.zeros(len(emissions), np.int8)
        current = (best + trans[:, OUTSIDE]).argmax(axis=1)
        for idx, backpointer in zip(reversed(timesteps), reversed(backpointers)):
            tags[idx] = current[: len(idx)]
            current[: len(idx)] = backpointer[np.arange(len(idx)), current[: len(idx)]]
        return tags

    def _stakes(self, emissions: np.ndarray) -> np.ndarray:
        """Return a per-token upper bound on the path score lost by forcing it to OUTSIDE."""
        trans = self.transitions
        incoming = (trans - trans[:, [OUTSIDE]]).max(axis=0)
        outgoing = (trans - trans[OUTSIDE])[:, [OUTSIDE, BEGIN]].max(axis=1)
        # If the next token is INSIDE, it must be retagged as BEGIN.
        restart = (
            trans[:, INSIDE]
            - trans[OUTSIDE, BEGIN]
            + (trans[INSIDE] - trans[BEGIN]).max()
        )
        next_loss = np.roll(emissions[:, INSIDE] - emissions[:, BEGIN], -1)
        begin, inside = (
            np.maximum(outgoing[tag], restart[tag] + next_loss)
            + incoming[tag]
            + emissions.T[tag]
            for tag in (BEGIN, INSIDE)
        )
        return np.maximum(begin, inside)


def _indices_by_timestep(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Group token indices by timestep, with the longest sequence first in each group."""
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    starts = starts[order]
    return [
        starts[:count] + position for position, count in enumerate(batch_sizes.tolist())
    ]


def _constrain_transitions(transitions: np.ndarray) -> np.ndarray:
    constrained = transitions.copy()
    constrained[OUTSIDE, INSIDE] = _FORBIDDEN_SCORE
    return constrained


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
