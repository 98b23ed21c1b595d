"""Convert trees to and from MLlib models through MLlib's tree ensemble persistence format."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wardcast.models.trees.blocks import MAX_BINS, BinnedRows
from wardcast.models.trees.scoring import Ensemble
from wardcast.models.trees.tree import Tree
from wardcast.scratch import scratch_scope, new_temp_folder
from wardcast.session import create_small_df

# Class names that MLlib writes to the metadata of an ensemble and its trees.
_SAVED_CLASSES = {
    GBTClassificationModel: (
        "classification.GBTClassificationModel",
        "regression.DecisionTreeRegressionModel",
    ),
    RandomForestClassificationModel: (
        "classification.RandomForestClassificationModel",
        "classification.DecisionTreeClassificationModel",
    ),
}


def load_ensemble(
    model_type: type,
    estimator: Estimator,
    dataset: BinnedRows,
    trees: Sequence[Tree],
    tree_weights: Sequence[float],
    stat_exprs: Sequence[str],
) -> Model:
    """Build an MLlib model from the given trees and the estimator's parameters.

    ``stat_exprs`` are SQL expressions for a node's prediction, impurity, impurity statistics and
    row count, in terms of its two sums, ``first`` and ``second``.
    """
    spark = dataset.table.sparkSession

    def build_metadata(class_name: str, uid: str, params: dict, **extra: int) -> str:
        name = f"org.apache.spark.ml.{class_name}"
        common = {
            "class": name,
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": uid,
        }
        return json.dumps(
            {**common, "paramMap": params, "defaultParamMap": {}, **extra}
        )

    def when_split(value, otherwise=-1):
        return F.when(F.col("child") != F.col("id"), value).otherwise(otherwise)

    stat_names = ("prediction", "impurity", "impurityStats", "rawCount")
    node_struct = F.struct(
        F.col("id").cast("int").alias("id"),
        *(
            F.expr(sql).alias(name)
            for sql, name in zip(stat_exprs, stat_names, strict=True)
        ),
        when_split(F.col("gain")).alias("gain"),
        when_split(F.col("child")).cast("int").alias("leftChild"),
        when_split(F.col("child") + 1).cast("int").alias("rightChild"),
        F.struct(
            when_split(F.col("feature")).cast("int").alias("featureIndex"),
            when_split(F.array("threshold"), F.array()).alias(
                "leftCategoriesOrThreshold"
            ),
            F.lit(-1).alias("numCategories"),
        ).alias("split"),
    )
    nodes_df = spark.createDataFrame(_trees_to_arrow_table(trees, dataset.edges))
    nodes_df = nodes_df.select("treeID", F.inline("nodes")).select(
        "treeID", node_struct.alias("nodeData")
    )
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    sizes = {"numFeatures": len(dataset.edges), "numClasses": 2, "numTrees": len(trees)}
    model_class, tree_class = _SAVED_CLASSES[model_type]
    metadata_json = build_metadata(model_class, estimator.uid, params, **sizes)
    metadata_df = create_small_df(spark, [(metadata_json,)], "value string")
    tree_rows = [
        (i, build_metadata(tree_class, f"tree_{i}", {}), w)
        for i, w in enumerate(tree_weights)
    ]
    tree_metadata_df = create_small_df(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    with scratch_scope(spark):
        model_dir = new_temp_folder(spark)
        metadata_df.write.text(f"{model_dir}/metadata")
        tree_metadata_df.coalesce(1).write.parquet(f"{model_dir}/treesMetadata")
        nodes_df.coalesce(1).write.parquet(f"{model_dir}/data")
        return model_type.load(model_dir)


def extract_boosted_ensemble(
    spark: SparkSession, model: GBTClassificationModel
) -> Ensemble:
    """Extract the trees of a GBT model with numeric features.

    Use the ensemble attached during fitting if present; otherwise save the model and read it back.
    """
    if hasattr(model, "ensemble"):
        return model.ensemble
    with scratch_scope(spark):
        model_dir = new_temp_folder(spark)
        model.save(model_dir)
        saved_df = spark.read.parquet(f"{model_dir}/data").select(
            "treeID", "nodeData.*"
        )
        threshold = F.get("split.leftCategoriesOrThreshold", 0).alias("threshold")
        nodes_df = saved_df.select("*", "split.featureIndex", threshold).drop(
            "split", "impurityStats"
        )
        nodes = {
            (node["treeID"], node["id"]): node
            for node in nodes_df.toArrow().to_pylist()
        }
    edges = [
        np.unique(
            [node["threshold"] for node in nodes.values() if node["featureIndex"] == i]
        )
        for i in range(model.numFeatures)
    ]
    trees, outputs = [], []
    for tree_idx, step in enumerate(model.treeWeights):
        tree, predictions = _read_tree(nodes, tree_idx, edges)
        trees.append(tree)
        # A margin is half the log-odds.
        outputs.append(2 * step * predictions)
    return Ensemble(edges, trees, outputs, gives_log_odds=True)


def _read_tree(
    nodes: Mapping[tuple[int, int], dict], tree_idx: int, edges: Sequence[np.ndarray]
) -> tuple[Tree, np.ndarray]:
    """Rebuild a saved tree and its node predictions, with nodes in breadth-first order."""
    levels = [[nodes[tree_idx, 0]]]
    child_keys = ("leftChild", "rightChild")
    while parents := [node for node in levels[-1] if node["leftChild"] >= 0]:
        levels.append(
            [nodes[tree_idx, node[key]] for node in parents for key in child_keys]
        )
    feature, threshold, gain, predictions = (
        np.array([node[name] for level in levels for node in level])
        for name in ("featureIndex", "threshold", "gain", "prediction")
    )
    n_nodes = len(feature)
    is_split = feature >= 0
    last_bin = max(map(len, edges))
    split_bin = np.full(n_nodes, last_bin, np.min_scalar_type(last_bin))
    for node in np.flatnonzero(is_split):
        split_bin[node] = edges[feature[node]].searchsorted(threshold[node])
    child = np.where(is_split, 2 * is_split.cumsum() - 1, np.arange(n_nodes))
    sums = np.full(n_nodes, np.nan, complex)
    return (
        Tree(
            feature * is_split, split_bin, child, gain, sums, len(levels) - 1, n_nodes
        ),
        predictions,
    )


def _trees_to_arrow_table(
    trees: Sequence[Tree], edges: Sequence[np.ndarray]
) -> pa.Table:
    """Build an Arrow table with one row per tree, containing the list of its nodes."""
    sizes = [len(tree.child) for tree in trees]
    feature, split_bin, child, gain, sums = (
        np.concatenate(arrays) for arrays in [*zip(*trees)][:5]
    )
    thresholds = np.array(
        [np.pad(bin_edges, (0, MAX_BINS - len(bin_edges))) for bin_edges in edges]
    )
    fields = {
        "id": np.concatenate([np.arange(size) for size in sizes]),
        "feature": feature,
        "threshold": thresholds[feature, split_bin],
        "child": child,
        "gain": gain,
        "first": sums.real,
        "second": sums.imag,
    }
    nodes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    nodes_by_tree = pa.ListArray.from_arrays(np.cumsum([0, *sizes]), nodes)
    return pa.table(
        {"treeID": np.arange(len(trees), dtype=np.int32), "nodes": nodes_by_tree}
    )
