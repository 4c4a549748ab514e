"""NDCG after each tree of an ensemble, from one shuffle and one pass."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from rankloom.models.blocks import Block, SegmentAggregator, pack_lists
from rankloom.models.ranking_set import RankingSet
from rankloom.models.records import Sums
from rankloom.models.trees import TreeEnsemble, make_value_router
from rankloom.operators.ndcg import DEFAULT_CUTOFF
from rankloom.schema import ListColumns
from rankloom.sources.tables import create_small_df

_BLOCK_ROWS = 32_768

# Means that differ by less than this count as equally good.
_TIE_TOLERANCE = 1e-12


def staged_ndcg(
    rows: DataFrame,
    columns: ListColumns,
    ensemble: TreeEnsemble,
    k: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Per ``tree_no``, the ``mean_ndcg`` at k of the trees up to it; ``is_best`` marks the earliest peak.

    The rows have a column for each of the ensemble's features. A list without a relevant row scores 0.
    """
    names = ensemble.feature_names
    trees = ensemble.trees

    def stages(block: Block) -> Iterator[np.ndarray]:
        router = make_value_router(block.features, names)
        return accumulate(tree.scores(router, len(block.labels)) for tree in trees)

    def highest(scores: np.ndarray) -> np.ndarray:
        return np.sort(scores, axis=1)[:, -k:]

    def measure(blocks: Iterator[Block]) -> Iterator[Sums]:
        for block in blocks:
            sums = np.zeros(len(trees))
            for stage, scores in enumerate(stages(block)):
                ranks = block.ranks(scores)
                # In a long list, ties go to earlier segments and against later ones.
                if block.before is not None:
                    ranks += (block.before[stage] >= scores[:, None]).sum(axis=1)
                if block.after is not None:
                    ranks += (block.after[stage] > scores[:, None]).sum(axis=1)
                sums[stage] = block.ndcg(ranks, k, empty_score=0.0).sum()
            yield sums, block.openings().sum()

    top_scores = SegmentAggregator(
        lambda block: highest(np.array(list(stages(block)))),
        lambda *two: highest(np.hstack(two)),
    )
    totals = pack_lists(
        RankingSet.from_columns(rows, columns, names), k, _BLOCK_ROWS
    ).total(measure, top_scores)
    if totals is None or not trees:
        curve = [(tree.number, None, False) for tree in trees]
    else:
        means = totals[0] / totals[1]
        best = int(np.argmax(means >= means.max() - _TIE_TOLERANCE))
        curve = [
            (tree.number, means[stage], stage == best)
            for stage, tree in enumerate(trees)
        ]
    return create_small_df(
        rows.sparkSession, curve, "tree_no int, mean_ndcg double, is_best boolean"
    )
