"""Regression tree ensembles with numeric and categorical splits, null handling, and DataFrame serialization."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.models.records import to_feature_matrix, with_buffered_output
from rankloom.operators.ordering import top_k
from rankloom.operators.shaping import feature_vector
from rankloom.sources.tables import collect_with_limit, create_small_df

NODES_SCHEMA = (
    "node_id bigint, tree_no int, tree_weight double, node_no int, kind string, feature string, threshold double, "
    "categories array<bigint>, missing_left boolean, left_no int, right_no int, leaf_value double"
)
NUMBER = "number"
CATEGORY = "category"
LEAF = "leaf"

MAX_NODES = 1_000_000


class Node(NamedTuple):
    """A leaf or split node. Splits route values <= ``threshold``, or in ``categories``, to the left child."""

    kind: str = LEAF
    feature: str = ""
    threshold: float = 0.0
    categories: Sequence[int] = ()
    missing_left: bool = False
    left_no: int = -1
    right_no: int = -1
    leaf_value: float = 0.0

    def sends_left(self, values: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the feature values routed to the left child. NaN represents null."""
        if self.kind == NUMBER:
            return (
                ~(values > self.threshold)
                if self.missing_left
                else values <= self.threshold
            )
        sorted_categories = np.sort([*self.categories, np.nan])
        return np.where(
            np.isnan(values),
            self.missing_left,
            sorted_categories[np.searchsorted(sorted_categories, values)] == values,
        )


# Maps a split node to a boolean mask of the rows routed to its left child.
Router = Callable[[Node], np.ndarray]


class Tree(NamedTuple):
    """A regression tree: its number in boosting order, its weight, and its nodes keyed by number (root is 0)."""

    number: int
    weight: float
    nodes: Mapping[int, Node]

    def scores(self, router: Router, num_rows: int) -> np.ndarray:
        """Return the weighted leaf value for each row."""
        leaves, leaf_indices = route_to_leaves(self.nodes, router, num_rows)
        return np.array(
            [self.weight * self.nodes[leaf].leaf_value for leaf in leaves]
        ).take(leaf_indices)


def route_to_leaves(
    nodes: Mapping[int, Node], router: Router, num_rows: int
) -> tuple[list[int], np.ndarray]:
    """Traverse a tree and return its leaf node numbers and each row's index into that list."""
    leaves = []
    leaf_indices = np.zeros(num_rows, dtype=np.min_scalar_type(len(nodes)))
    stack = [(0, np.ones(num_rows, dtype=bool))]
    while stack:
        node_no, mask = stack.pop()
        node = nodes[node_no]
        if node.kind == LEAF:
            leaf_indices += mask.view(np.uint8) * leaf_indices.dtype.type(len(leaves))
            leaves.append(node_no)
        else:
            left_mask = mask & router(node)
            stack += [(node.left_no, left_mask), (node.right_no, mask ^ left_mask)]
    return leaves, leaf_indices


def sum_tree_scores(trees: Sequence[Tree], router: Router, num_rows: int) -> np.ndarray:
    """Sum the scores of all trees for each row."""
    return sum((tree.scores(router, num_rows) for tree in trees), np.zeros(num_rows))


def make_value_router(features: np.ndarray, feature_names: Sequence[str]) -> Router:
    """Build a router for a raw feature matrix. Categorical splits evaluate each distinct value only once."""
    columns = dict(zip(feature_names, np.ascontiguousarray(features.T)))
    unique_cache = {}

    def compute_left_mask(node: Node) -> np.ndarray:
        if node.kind == NUMBER:
            return node.sends_left(columns[node.feature])
        if node.feature not in unique_cache:
            unique_cache[node.feature] = np.unique(
                columns[node.feature], return_inverse=True
            )
        values, codes = unique_cache[node.feature]
        return node.sends_left(values).take(codes)

    return compute_left_mask


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive tree ensemble whose score is the weighted sum of leaf values."""

    feature_names: Sequence[str]
    trees: Sequence[Tree]

    def score(self, vector_col: Column | str | None = None) -> Column:
        """Score a feature vector in ``feature_names`` order. Defaults to the columns with those names.

        Spark cannot compile thousands of nodes as nested conditional expressions, so each tree is evaluated
        on whole Arrow batches with NumPy.
        """
        names, trees = self.feature_names, self.trees

        @F.arrow_udf("double")
        def ensemble_score(vectors: pa.Array) -> pa.Array:
            return pa.array(
                sum_tree_scores(
                    trees,
                    make_value_router(to_feature_matrix(vectors, len(names)), names),
                    len(vectors),
                )
            )

        return ensemble_score(
            feature_vector(names) if vector_col is None else vector_col
        )

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, feature_names: Sequence[str] | None = None
    ) -> "TreeEnsemble":
        """Load an ensemble from a ``NODES_SCHEMA`` DataFrame. Features default to those used in splits."""
        trees = {}
        for row in collect_with_limit(nodes_df, MAX_NODES, "nodes"):
            tree = trees.setdefault(
                row["tree_no"], Tree(row["tree_no"], row["tree_weight"], {})
            )
            tree.nodes[row["node_no"]] = Node(*(row[name] for name in Node._fields))
        for tree in trees.values():
            _validate_tree_structure(tree)
        split_features = {
            node.feature
            for tree in trees.values()
            for node in tree.nodes.values()
            if node.kind != LEAF
        }
        if feature_names is not None and not split_features <= set(feature_names):
            raise ValueError(
                f"the trees split on unknown features: {sorted(split_features - set(feature_names))}"
            )
        return cls(
            sorted(split_features) if feature_names is None else feature_names,
            [trees[tree_no] for tree_no in sorted(trees)],
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the ensemble to a DataFrame of nodes that ``from_table`` can load."""
        nodes = [
            (tree.number, tree.weight, node_no, *tree.nodes[node_no])
            for tree in self.trees
            for node_no in sorted(tree.nodes)
        ]
        rows = [(node_id, *node) for node_id, node in enumerate(nodes, start=1)]
        return create_small_df(spark, rows, NODES_SCHEMA)


def with_scores(
    df: DataFrame, vector_col: str, ensembles: Mapping[str, TreeEnsemble]
) -> DataFrame:
    """Replace the ``vector`` column by the score of each named ensemble. All must have the same features.

    Unlike with ``TreeEnsemble.score``, Spark does not have to queue the vectors until their scores come back.
    """
    feature_layouts = {tuple(ensemble.feature_names) for ensemble in ensembles.values()}
    if len(feature_layouts) != 1:
        raise ValueError(
            "ensembles that are scored together need the same features in the same order"
        )
    names = feature_layouts.pop()
    passthrough_cols = df.drop(vector_col, *ensembles).columns

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            router = make_value_router(
                to_feature_matrix(batch[vector_col], len(names)), names
            )
            scored_batch = batch.select(passthrough_cols)
            for name, ensemble in ensembles.items():
                scored_batch = scored_batch.append_column(
                    name, pa.array(sum_tree_scores(ensemble.trees, router, len(batch)))
                )
            yield scored_batch

    schema = (
        df.drop(vector_col, *ensembles)
        .withColumns(dict.fromkeys(ensembles, F.lit(0.0)))
        .schema
    )
    return df.mapInArrow(with_buffered_output(score_batches), schema.toNullable())


def _validate_tree_structure(tree: Tree) -> None:
    children = [
        child
        for node in tree.nodes.values()
        if node.kind != LEAF
        for child in (node.left_no, node.right_no)
    ]
    if sorted([0, *children]) != sorted(tree.nodes):
        raise ValueError(
            f"in tree {tree.number}, every node but the root must be the child of exactly one split"
        )


def count_feature_splits(nodes_df: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` features by split count in a DataFrame of nodes, with their ``rank``."""
    counts_df = (
        nodes_df.filter(F.col("kind").isin(NUMBER, CATEGORY))
        .groupBy("feature")
        .agg(F.count("*").alias("split_count"))
    )
    return top_k(counts_df, [], [F.desc("split_count"), "feature"], top_n)
