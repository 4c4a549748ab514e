"""Linear RankNet (no hidden layers), solved exactly with Newton's method.

The L2-regularized loss is strictly convex, so the weights do not depend on a seed or on row order. Each
iteration is one pass that aggregates a gradient and a small Hessian, and a few iterations suffice to converge.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np

from rankloom.models.blocks import Block, Blocks, pack_lists, sigmoid
from rankloom.models.pairwise import PAIR_BLOCK_ROWS, Pairs, block_pairs, stand_ins
from rankloom.models.ranking_set import RankingSet
from rankloom.models.records import Sums
from rankloom.operators.ndcg import NO_CUTOFF
from rankloom.operators.pairs import RANKNET

# A loss increase below this is floating-point noise and does not trigger backtracking.
_LOSS_TOLERANCE = 1e-12

# All pairs in a block are materialized at once, and their count is quadratic in the longest unsegmented list.
_SEGMENT_FRACTION = 1 / 32


def fit_linear_ranknet(
    data: RankingSet,
    penalty: float = 1e-4,
    tolerance: float = 1e-9,
    max_passes: int = 100,
) -> np.ndarray:
    """Return the weights that minimize the mean pairwise loss plus ``penalty`` times their squared L2 norm.

    Iterates until every partial derivative is below ``tolerance`` in magnitude. Held-out lists are excluded.
    """
    with pack_lists(
        data, NO_CUTOFF, PAIR_BLOCK_ROWS, segment_share=_SEGMENT_FRACTION
    ).cached() as blocks:
        weights = step = np.zeros(len(data.feature_names))
        best_loss = np.inf
        for _ in range(max_passes):
            loss, gradient, hessian = _objective(blocks, weights + step, penalty)
            if loss > best_loss + _LOSS_TOLERANCE:
                step = step / 2
                continue
            weights, best_loss = weights + step, loss
            if np.abs(gradient).max() < tolerance:
                return weights
            step = -np.linalg.solve(hessian, gradient)
    raise ArithmeticError(f"the weights did not converge in {max_passes} passes")


def _objective(
    blocks: Blocks, weights: np.ndarray, penalty: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the regularized mean loss, its gradient and its Hessian at ``weights``."""
    aggregator = stand_ins(lambda features: features @ weights, with_features=True)
    num_pairs, loss, gradient, hessian = blocks.total(
        partial(_compute_pair_sums, weights), aggregator
    ) or (0, 0, 0, 0)
    if not np.isfinite(loss):
        raise ValueError("a linear ranker needs features that are finite and not null")
    num_pairs = max(num_pairs, 1)
    return (
        loss / num_pairs + penalty * weights @ weights,
        gradient / num_pairs + 2 * penalty * weights,
        hessian / num_pairs + 2 * penalty * np.eye(len(weights)),
    )


def _compute_pair_sums(weights: np.ndarray, blocks: Iterator[Block]) -> Iterator[Sums]:
    for block in blocks:
        block = block.only(~block.held_out)
        features = block.features
        scores = block.features @ weights
        pairs = block_pairs(block, RANKNET, scores)
        margins = pairs.margins(scores)
        gradient = pairs.slopes(margins, len(features)) @ features
        yield pairs.size(), pairs.loss(margins), gradient, _hessian(
            pairs, margins, features
        )


def _hessian(pairs: Pairs, margins: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute the block's contribution to the sum of curvature * d d', where d is a pair's feature difference.

    That sum equals the sum of curvature * x (x - y)' over each row x and each row y paired with it.
    """
    num_rows = len(features)
    partner_features = (
        features
        if pairs.stand_in_features is None
        else np.vstack([features, pairs.stand_in_features])
    )
    curvature = sigmoid(margins) * sigmoid(-margins)
    weighted_diffs = np.zeros_like(features)
    for row_idx, partner_idx in (
        (pairs.better, pairs.worse),
        (pairs.worse, pairs.better),
    ):
        weighted_diffs += (
            np.bincount(row_idx, curvature * pairs.count, num_rows)[:num_rows, None]
            * features
        )
        for feature_idx, values in enumerate(partner_features.T):
            weighted_diffs[:, feature_idx] -= np.bincount(
                row_idx, curvature * values[partner_idx], num_rows
            )[:num_rows]
    return features.T @ weighted_diffs
