"""Train random forests with Spark ML and compile them to a single SQL expression for inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from martspark.runtime import new_scratch_path


def fit_forest(
    train_df: DataFrame, feature_cols: Sequence[str], n_trees: int, max_depth: int
) -> str:
    """Fit a forest on numeric ``feature_cols``; return SQL for the probability of ``label`` = 1."""
    spark = train_df.sparkSession
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=1
    )
    path = new_scratch_path(spark)
    classifier.fit(assembled_df).save(path)
    # The saved model is the only public way to access the tree nodes. Collecting them is safe
    # because the maximum depth bounds their number.
    node_rows = (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.impurityStats[1] / max(sum(node.impurityStats), 1)}D"
        condition = f"{feature_cols[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]}D"
        return f"if({condition}, {node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)})"

    # Aggregate over an array: one long sum would generate a method too big for the JVM to compile.
    tree_exprs = ", ".join(node_to_sql(tree_id, 0) for tree_id in range(n_trees))
    return (
        f"aggregate(array({tree_exprs}), 0D, (total, vote) -> total + vote) / {n_trees}"
    )
