"""Jobs that inspect saved tree models by querying their node tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sort_array, transform, try_element_at

from tabscore.functions.names import collection_literal
from tabscore.ml.preparation import FeatureCoder, FeatureVectors
from tabscore.models.forests import DeepForest, ForestParams
from tabscore.models.node_tables import (
    feature_name,
    read_nodes,
    split_summary,
    with_node_numbers,
)
from tabscore.models.unpruned import UnprunedForestClassifier
from tabscore.operators.joins import prepare_lookup
from tabscore.plans import passengers
from tabscore.plans.classifiers import gapless_features
from tabscore.plans.modelling import DEFAULTS, Settings
from tabscore.plans.passengers import ID, LABEL
from tabscore.sources.sinks import write_table
from tabscore.sources.tables import DataLocation
from tabscore.storage import materialize, output_folder, claim_output_path

AUDITED_FOREST = ForestParams(trees=500, depth=15, bootstrap=False)
RULE_FEATURES = (
    "title",
    "sexpclass",
    "cabin_letter",
    "embarked",
    "age",
    "fare",
    "family",
)


def forest_split_report(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    min_rows_to_split: int = 4,
    params: ForestParams = AUDITED_FOREST,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save a forest without bagging on all labelled passengers, then list its nodes and rank its features."""
    job_dir = output_folder(spark, output_dir, "forest_split_report")
    train_df, feature_space = gapless_features(spark, data, settings)
    forest_params = replace(params, min_rows_to_split=min_rows_to_split)
    DeepForest.fit(
        train_df, feature_space, LABEL, ID, forest_params, settings.max_bins
    ).save(spark, job_dir)
    return audit_forest(spark, job_dir, job_dir)


def audit_forest(
    spark: SparkSession, data: str, output_dir: str | None = None
) -> DataFrame:
    """List every node of the deep forest saved in the directory ``data``, with its feature's split count and gains.

    Trees are numbered from 1. The root is node 1, and node k routes values at or below its threshold to node 2k and
    the rest to 2k + 1. Also writes all features ranked by split count. Does not require the training data.
    """
    job_dir = output_folder(spark, output_dir, "audit_forest")
    forest = DeepForest.load(spark, data)
    ranking = write_table(
        split_summary(forest.nodes, forest.space.names), job_dir, "feature_ranking"
    )
    nodes = with_node_numbers(forest.nodes).withColumn(
        "feature", feature_name(forest.space.names)
    )
    node_exprs = [
        "tree + 1 AS tree",
        "CAST(node AS int) AS node",
        "n",
        "positives",
        "feature",
        "threshold",
        "gain",
    ]
    return nodes.join(prepare_lookup(ranking), "feature", "left").selectExpr(
        *node_exprs, "splits", "total_gain", "mean_gain"
    )


def category_split_rules(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    features: Sequence[str] = RULE_FEATURES,
    depth: int = 4,
    min_rows_per_leaf: int = 20,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Explain survival with a shallow MLlib decision tree that splits categorical features on subsets of levels.

    Returns one row per node, numbered as in ``audit_forest``. A split routes its ``levels``, or numeric values at or
    below its ``threshold``, to the left child. Missing values are treated as lower than any number.
    """
    model_path = claim_output_path(
        spark, output_folder(spark, output_dir, "category_split_rules"), "tree"
    )
    train_df = materialize(
        passengers.build_categorical_features(
            passengers.union_train_test(spark, data)
        ).where(col(LABEL).isNotNull())
    )
    column_params = {
        "numberCols": passengers.CATEGORICAL_NUMBERS,
        "categoryCols": passengers.CATEGORIES,
    }
    slicer = VectorSlicer(
        inputCol="all_features", outputCol="features", names=list(features)
    )
    stages = [
        FeatureCoder(**column_params, maxLevels=settings.max_levels),
        FeatureVectors(outputCol="all_features"),
        slicer,
    ]
    features_df = Pipeline(stages=stages).fit(train_df).transform(train_df)
    nominal_attrs = (
        features_df.schema["features"].metadata["ml_attr"]["attrs"].get("nominal", [])
    )
    levels_by_feature = {
        attribute["name"]: attribute["vals"] for attribute in nominal_attrs
    }
    classifier = UnprunedForestClassifier(
        labelCol=LABEL,
        numTrees=1,
        bootstrap=False,
        featureSubsetStrategy="all",
        maxDepth=depth,
        minInstancesPerNode=min_rows_per_leaf,
        maxBins=max([settings.max_bins, *map(len, levels_by_feature.values())]),
        seed=AUDITED_FOREST.seed,
    )
    classifier.fit(features_df).write().overwrite().save(model_path)
    nodes = with_node_numbers(read_nodes(spark, model_path)).withColumn(
        "feature", feature_name(features)
    )
    feature_levels = try_element_at(
        collection_literal(levels_by_feature, "map<string, array<string>>"),
        col("feature"),
    )
    left_levels = transform(
        sort_array("codes"), lambda code: feature_levels[code]
    ).alias("levels")
    return nodes.select(
        "node", "n", "positives", "feature", left_levels, "threshold", "gain"
    )
