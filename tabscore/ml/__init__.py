"""``pyspark.ml`` pipeline stages and evaluators for the library's operations.

They can be combined with MLlib stages in a ``Pipeline``, tuned by a ``CrossValidator``, and saved and loaded with
either. ``preparation`` contains the unsupervised stages and ``learners`` the supervised ones.
``forests`` contains the forests and AdaBoost, and ``ensembles`` the stages that combine other classifiers.

``FeatureCoder`` adds the ``codes`` column. The feature layout is stored in that column's metadata, so later stages
can add leaf indicators or select features without modifying any rows.
"""
