"""A random forest trained with Spark ML and evaluated as a column expression.

Spark ML's ``transform`` requires one row per example. A column expression can score array elements
in place, which avoids exploding documents and shuffling to regroup them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit, sequence, when

from notegauge.functions.literals import nested_literal
from notegauge.llm.columns import let
from notegauge.sources.filesystem import escape_glob
from notegauge.sources.scratch import new_folder

# Nodes are embedded in query plans as literals, so the worst-case node count is capped.
MAX_NODES = 1 << 18


@dataclass(frozen=True)
class Forest:
    """A random forest stored as parallel node lists. A leaf's child indices point to itself."""

    depth: int
    roots: list[int]
    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    positive_share: list[float]

    @classmethod
    def fit(cls, examples: DataFrame, trees: int = 32, depth: int = 10) -> Forest:
        """Train on rows with ``features`` (an array of doubles) and a boolean ``label``."""
        if trees * 2 ** (depth + 1) > MAX_NODES:
            raise ValueError(
                f"{trees} trees of depth {depth} may exceed {MAX_NODES} nodes"
            )
        if examples.select("label").distinct().count() != 2:
            raise ValueError("training needs both positive and negative examples")
        training_df = examples.select(
            array_to_vector(col("features")).alias("features"),
            col("label").cast("double"),
        )
        model = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.4", seed=0
        ).fit(training_df)

        # The Python API does not expose tree nodes, so read them from the saved model.
        model_path = f"{new_folder(examples.sparkSession, 'forest')}/model"
        model.save(model_path)
        nodes_df = examples.sparkSession.read.parquet(escape_glob(f"{model_path}/data"))
        nodes = (
            nodes_df.select("treeID", "nodeData.*")
            .orderBy("treeID", "id")
            .take(MAX_NODES)
        )
        indexed_nodes = list(enumerate(nodes))

        def get_child_indices(side: str) -> list[int]:
            return [
                i if node[side] < 0 else i - node.id + node[side]
                for i, node in indexed_nodes
            ]

        return cls(
            depth=depth,
            roots=[i for i, node in indexed_nodes if node.id == 0],
            feature=[max(node.split.featureIndex, 0) for node in nodes],
            threshold=[
                (node.split.leftCategoriesOrThreshold or [0.0])[0] for node in nodes
            ],
            left=get_child_indices("leftChild"),
            right=get_child_indices("rightChild"),
            positive_share=[
                round(n.impurityStats[1] / sum(n.impurityStats), 4) for n in nodes
            ],
        )

    def score(self, features: Column) -> Column:
        """Return the positive-class probability, averaged over all trees."""
        feature, left, right = (
            nested_literal(indices, "array<int>")
            for indices in (self.feature, self.left, self.right)
        )
        threshold = nested_literal(self.threshold, "array<double>")
        positive_share = nested_literal(self.positive_share, "array<double>")

        def average_tree_scores(feature_values: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                goes_left = feature_values[feature[node]] <= threshold[node]
                return when(goes_left, left[node]).otherwise(right[node])

            def add_tree_score(acc: Column, root: Column) -> Column:
                leaf = aggregate(sequence(lit(1), lit(self.depth)), root, select_child)
                return acc + positive_share[leaf]

            total = aggregate(
                nested_literal(self.roots, "array<int>"), lit(0.0), add_tree_score
            )
            return total / len(self.roots)

        return let(features, average_tree_scores)
