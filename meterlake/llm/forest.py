"""A random forest trained with MLlib and compiled to a SQL expression for inference."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<bound>\S+)\)|Predict: (?P<vote>[01])"
)


@dataclass(frozen=True)
class Forest:
    """Decision trees as SQL expressions over a feature array `x`. Plain text keeps them serializable, readable and portable."""

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls, examples_df: DataFrame, num_trees: int, max_depth: int, seed: int = 0
    ) -> Forest:
        """Train a forest on rows with a `features` array and a boolean `label`."""
        train_df = examples_df.select(
            array_to_vector(col("features")).alias("features"),
            col("label").cast("double"),
        )
        model = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.4",
            seed=seed,
        ).fit(train_df)
        return cls(
            tuple(
                _subtree_to_sql(_NODE_PATTERN.finditer(tree.toDebugString))
                for tree in model.trees
            )
        )

    def scores(self, features_col: str) -> Column:
        """Return the fraction of trees that predict true for each feature array in `features_col`."""
        return expr(
            f"transform({features_col}, x -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        )


def _subtree_to_sql(nodes: Iterator[re.Match[str]]) -> str:
    """Consume one subtree from a preorder node iterator and convert it to SQL."""
    node = next(nodes)
    return (
        node["vote"]
        or f"if(x[{node['feature']}] <= {node['bound']}D, {_subtree_to_sql(nodes)}, {_subtree_to_sql(nodes)})"
    )
