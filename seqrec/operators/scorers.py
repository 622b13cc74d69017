"""Scoring functions that compare a block of queries with a block of items within a task."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from seqrec.functions.batches import sigmoid, softmax, l2_normalize_rows

# Given a block of item vectors, a scorer returns a function from query vectors to a score matrix.
# That function also takes k, and may return -inf for scores outside each row's top k.
BlockScorer = Callable[[np.ndarray, int], np.ndarray]
Scorer = Callable[[np.ndarray], BlockScorer]

TEMPERATURE = 0.05
_LAYER_NORM_EPSILON = 1e-5
# Conservative bound on the relative float32 rounding error accumulated over one gate's sums.
_SINGLE_PRECISION_ERROR = 64 * float(np.finfo(np.float32).eps)


def dot_product(items: np.ndarray) -> BlockScorer:
    return lambda queries, top_k: queries @ items.T


def unit_item_product(items: np.ndarray) -> BlockScorer:
    """Return a dot product scorer over L2-normalized item vectors, matching how retrieval models are trained."""
    return dot_product(l2_normalize_rows(items))


def _layer_norm(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=0)) / np.sqrt(
        values.var(axis=0) + _LAYER_NORM_EPSILON
    )


def _additive_gate(query: np.ndarray, item: np.ndarray, pair: np.ndarray) -> np.ndarray:
    return query + item + pair


def _silu_gate(query: np.ndarray, item: np.ndarray, pair: np.ndarray) -> np.ndarray:
    pre_activation = query * item + pair
    return pre_activation * sigmoid(pre_activation)


def _normalized_silu_gate(
    query: np.ndarray, item: np.ndarray, pair: np.ndarray
) -> np.ndarray:
    pre_activation = query * item + pair
    return pre_activation * sigmoid(_layer_norm(pre_activation))


# A gate combines the query, item and pair terms, each with one row per component.
GATES = {
    "additive": _additive_gate,
    "silu": _silu_gate,
    "layer_norm": _normalized_silu_gate,
}


@dataclass(frozen=True, eq=False)
class MixtureScorer:
    """Mixture-of-logits scorer.

    Splits the query and item vectors into groups, computes the cosine similarity of every pair of groups,
    and combines the results using learned gates.
    """

    query_weights: np.ndarray
    item_weights: np.ndarray
    logit_weights: np.ndarray
    gate: str = "silu"
    group_width: int = 8
    temperature: float = TEMPERATURE

    def __post_init__(self) -> None:
        if self.gate not in GATES:
            raise ValueError(f"Unknown gate {self.gate!r}; choose from {sorted(GATES)}")

    @property
    def components(self) -> int:
        return len(self.logit_weights)

    def _groups(self, vectors: np.ndarray) -> np.ndarray:
        return l2_normalize_rows(
            vectors.reshape(
                len(vectors), vectors.shape[1] // self.group_width, self.group_width
            )
        )

    def _gates(
        self, query_terms: np.ndarray, item_terms: np.ndarray, logits: np.ndarray
    ) -> np.ndarray:
        pair_terms = self.logit_weights.astype(logits.dtype) @ logits
        return softmax(GATES[self.gate](query_terms, item_terms, pair_terms), axis=0)

    def group_dot_products(self, queries: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return the logits for aligned query and item rows, ordered by query group and then item group."""
        return (self._groups(queries) @ self._groups(items).mT).reshape(
            -1, self.components
        ) / self.temperature

    def gates(self, queries: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return the mixture weights for aligned query and item rows."""
        logits = self.group_dot_products(queries, items).T
        return self._gates(
            self.query_weights @ queries.T, self.item_weights @ items.T, logits
        ).T

    def _one_query(
        self,
        groups: np.ndarray,
        terms: np.ndarray,
        item_groups: np.ndarray,
        item_terms: np.ndarray,
    ) -> np.ndarray:
        """Score a single query against the items, using the dtype of ``item_terms``."""
        groups = (groups / self.temperature).astype(item_terms.dtype)
        terms = terms.astype(item_terms.dtype)
        logits = (groups @ item_groups.reshape(self.group_width, -1)).reshape(
            self.components, -1
        )
        return np.einsum(
            "ci,ci->i", self._gates(terms[:, None], item_terms, logits), logits
        )

    def __call__(self, items: np.ndarray) -> BlockScorer:
        """Return a scorer that prefilters items in float32 and rescores the candidates at full precision.

        Candidates are the items that could be in the top k after allowing for rounding error.
        """
        exact_inputs = (
            np.ascontiguousarray(self._groups(items).T),
            self.item_weights @ items.T,
        )
        float32_inputs = [arr.astype(np.float32) for arr in exact_inputs]
        max_item_terms = np.abs(exact_inputs[1]).max(axis=1)
        max_pair_term = np.abs(self.logit_weights).sum(axis=1).max() / self.temperature

        def select_candidates(
            groups: np.ndarray, terms: np.ndarray, top_k: int
        ) -> np.ndarray | slice:
            gate_bound = (
                (np.abs(terms) + 1) * (max_item_terms + 1)
            ).max() + max_pair_term
            gate_error = _SINGLE_PRECISION_ERROR * gate_bound
            # Normalizing nearly equal terms can amplify errors without bound, so layer_norm skips the prefilter.
            if top_k >= len(items) or gate_error >= 1 or self.gate == "layer_norm":
                return slice(None)
            # A score and the cutoff can each shift by at most twice the largest logit per unit of gate error.
            margin = 4 * gate_error / self.temperature
            approx_scores = self._one_query(groups, terms, *float32_inputs)
            return np.flatnonzero(
                approx_scores >= np.partition(approx_scores, -top_k)[-top_k] - margin
            )

        def score(queries: np.ndarray, top_k: int) -> np.ndarray:
            scores = np.full((len(queries), len(items)), -np.inf)
            for row, groups, terms in zip(
                scores, self._groups(queries), queries @ self.query_weights.T
            ):
                candidates = select_candidates(groups, terms, top_k)
                row[candidates] = self._one_query(
                    groups, terms, *(arr[..., candidates] for arr in exact_inputs)
                )
            return scores

        return score


SCORERS: dict[str, Scorer] = {"dot": dot_product, "unit_item": unit_item_product}


def register_scorer(name: str, scorer: Scorer) -> None:
    """Register a scorer, such as a :class:`MixtureScorer` with its weights, under the given name."""
    SCORERS[name] = scorer


def resolve_scorer(scorer: str | Scorer) -> Scorer:
    if not isinstance(scorer, str):
        return scorer
    if scorer not in SCORERS:
        raise ValueError(f"Unknown scorer {scorer!r}; choose from {sorted(SCORERS)}")
    return SCORERS[scorer]
