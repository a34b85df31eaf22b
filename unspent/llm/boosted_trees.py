"""Gradient-boosted trees for binary classification, trained by aggregation and scored as one SQL expression.

Features are discretized into quantile bins. Each tree level takes one Spark job, which builds
histograms of the logistic loss gradients by leaf, feature and bin; splits are chosen from those
histograms (Friedman, 2001; Chen and Guestrin, 2016).
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from unspent.functions.columns import add_columns, project, aggregate_by, total
from unspent.operators.relational import materialize
from unspent.sources.files import scratch_space


@dataclass
class Node:
    """A tree node: either a leaf that adds ``value`` to the log-odds, or a split on ``feature <= threshold``."""

    value: float = 0.0
    feature: str | None = None
    threshold: float = 0.0
    children: tuple["Node", ...] = ()

    def sql(self, leaves: Sequence["Node"] | None = None) -> str:
        """Return a SQL expression for a row's leaf value or, if ``leaves`` is given, the index of its leaf there."""
        if self.children:
            left, right = (child.sql(leaves) for child in self.children)
            return f"if(`{self.feature}` <= {self.threshold!r}D, {left}, {right})"
        if leaves is None:
            return f"{self.value!r}D"
        return next(
            (str(index) for index, leaf in enumerate(leaves) if leaf is self),
            "int(NULL)",
        )


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the positive-class log-odds. Null features take the right branch."""

    trees: tuple[Node, ...]

    def probability(self) -> Column:
        """Return the positive-class probability, reading each feature from the column of the same name."""
        return expr(
            f"1 / (1 + exp(-({' + '.join(tree.sql() for tree in self.trees)})))"
        )


@dataclass(frozen=True)
class Booster:
    """Trains ``BoostedTrees``. ``l2`` regularizes leaf values, and a split must reduce the loss by ``min_gain``."""

    n_trees: int = 12
    depth: int = 3
    n_bins: int = 16
    learning_rate: float = 0.5
    l2: float = 1.0
    min_gain: float = 1.0

    def fit(
        self, examples: DataFrame, features: Sequence[str], label: str
    ) -> BoostedTrees:
        """Train on the rows with a non-null boolean ``label``. If there are none, the model always predicts 0.5."""
        numeric_exprs = {name: f"double(`{name}`)" for name in features}
        examples = project(
            examples.dropna(subset=[label]), **numeric_exprs, _is_yes=f"`{label}`"
        )
        with scratch_space(examples.sparkSession, "boosting") as scratch:
            examples = materialize(examples, scratch)
            binned = project(examples, "_is_yes", **self._binned(examples, features))
            counts = materialize(
                aggregate_by(
                    binned, features, _n="count(*)", _n_yes="count_if(_is_yes)"
                ),
                scratch,
            )
            n_rows, n_positive = aggregate_by(
                counts, [], n=total("_n"), n_yes=total("_n_yes")
            ).first()
            trees = [Node(math.log((n_positive + 1) / (n_rows - n_positive + 1)))]
            for _ in range(self.n_trees):
                tree = self._grow(
                    counts.withColumn("_p", BoostedTrees(tuple(trees)).probability()),
                    features,
                )
                if not tree.children:
                    break
                trees.append(tree)
        return BoostedTrees(tuple(trees))

    def _binned(self, examples: DataFrame, features: Sequence[str]) -> dict[str, str]:
        """Return SQL expressions that map each feature to the upper edge of its quantile bin."""
        fractions = ", ".join(str(i / self.n_bins) for i in range(self.n_bins))
        quantiles = examples.selectExpr(
            *(f"percentile(`{name}`, array({fractions}))" for name in features)
        ).first()

        def build_bin_expr(name: str, edges: list[float]) -> str:
            branches = "".join(
                f"if(`{name}` <= {edge!r}D, {edge!r}D, " for edge in edges
            )
            return f"{branches}double('inf'){')' * len(edges)}"

        return {
            name: build_bin_expr(name, sorted(set(qs or ())))
            for name, qs in zip(features, quantiles, strict=True)
        }

    def _grow(self, counts: DataFrame, features: Sequence[str]) -> Node:
        """Fit the next tree to the loss gradients at the current predicted probabilities, ``_p``."""
        gradients = add_columns(
            counts, _gradient="_n * _p - _n_yes", _curvature="_n * _p * (1 - _p)"
        )
        explode_expr = f"posexplode(array({', '.join(f'`{name}`' for name in features)})) AS (feature, edge)"
        root = Node()
        leaves = [root]
        for _ in range(self.depth):
            exploded = gradients.selectExpr(
                f"{root.sql(leaves)} AS leaf", "_gradient", "_curvature", explode_expr
            ).dropna()
            histograms = defaultdict(lambda: defaultdict(list))
            sums = exploded.groupBy("leaf", "feature", "edge").sum(
                "_gradient", "_curvature"
            )
            for leaf_index, feature_index, *bin_stats in sorted(sums.collect()):
                histograms[leaf_index][features[feature_index]].append(bin_stats)
            for index, leaf_histograms in histograms.items():
                self._split(leaves[index], leaf_histograms)
            leaves = [child for leaf in leaves for child in leaf.children]
            if not leaves:
                break
        return root

    def _split(self, leaf: Node, histograms: dict[str, list[list[float]]]) -> None:
        """Apply the best split in place if its gain exceeds ``min_gain``. Each bin is ``[edge, gradient, hessian]``."""

        def score_leaf(gradient: float, hessian: float) -> float:
            return gradient**2 / (hessian + self.l2) / 2

        def make_leaf(gradient: float, hessian: float) -> Node:
            return Node(round(-self.learning_rate * gradient / (hessian + self.l2), 6))

        best_gain = self.min_gain
        for feature, bins in histograms.items():
            parent = sum(gradient for _, gradient, _ in bins), sum(
                hessian for _, _, hessian in bins
            )
            left = 0.0, 0.0
            for edge, gradient, hessian in bins[:-1]:
                left = left[0] + gradient, left[1] + hessian
                right = parent[0] - left[0], parent[1] - left[1]
                # Round so that Spark's floating-point summation order can't break ties between splits.
                gain = round(
                    score_leaf(*left) + score_leaf(*right) - score_leaf(*parent), 6
                )
                if gain > best_gain:
                    best_gain, leaf.feature, leaf.threshold, leaf.children = (
                        gain,
                        feature,
                        edge,
                        (make_leaf(*left), make_leaf(*right)),
                    )
