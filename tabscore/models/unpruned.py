"""MLlib's random forest with pruning disabled.

After training a tree, MLlib merges sibling leaves that predict the same class. This preserves the predicted classes
but coarsens the probabilities, which are the leaves' positive rates. The underlying trainer has a ``prune`` flag
that the estimators do not expose, so this estimator calls the trainer directly.
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame

_NUM_CLASSES = 2


class UnprunedForestClassifier(RandomForestClassifier):
    """An unpruned ``RandomForestClassifier`` for 0/1 labels, with the same parameters and model type."""

    def _fit_java(self, dataset: DataFrame) -> JavaObject:
        estimator = self._to_java()
        jvm = dataset.sparkSession._jvm
        ml = jvm.org.apache.spark.ml
        scala_none = jvm.scala.Option.empty()
        dataset_utils = getattr(getattr(ml.util, "DatasetUtils$"), "MODULE$")
        instances = dataset_utils.extractInstances(
            estimator, dataset._jdf, jvm.scala.Option.apply(_NUM_CLASSES)
        )
        categorical_features = ml.util.MetadataUtils.getCategoricalFeatures(
            dataset._jdf.schema().apply(self.getFeaturesCol())
        )
        algo = jvm.org.apache.spark.mllib.tree.configuration.Algo.Classification()
        strategy = estimator.getOldStrategy(
            categorical_features, _NUM_CLASSES, algo, estimator.getOldImpurity()
        )
        strategy.setBootstrap(self.getBootstrap())
        num_trees = self.getNumTrees()
        subset_strategy = self.getFeatureSubsetStrategy()
        prune = False
        fitted_trees = ml.tree.impl.RandomForest.run(
            instances,
            strategy,
            num_trees,
            subset_strategy,
            self.getSeed(),
            scala_none,
            prune,
            scala_none,
        )
        gateway = dataset.sparkSession.sparkContext._gateway
        trees = gateway.new_array(
            ml.classification.DecisionTreeClassificationModel, num_trees
        )
        jvm.System.arraycopy(fitted_trees, 0, trees, 0, num_trees)
        return ml.classification.RandomForestClassificationModel(
            self.uid, trees, trees[0].numFeatures(), _NUM_CLASSES
        )
