"""Model training and scoring.

Linear models and deep forests use MLlib. Boosted and shallow trees are implemented as Spark aggregations,
because MLlib's trees do not support missing values, leaf limits, child weights, leaf penalties or exponential
loss, and fit one fold at a time. They share one data flow:

1. ``features`` encodes each row as a few small integers, in the JVM.
2. ``patterns`` groups rows by their codes and counts them. This is the only step that reads every row.
3. ``blocks`` caches those counts across the cluster and aggregates them into per-node histograms, for
   all folds in one job. ``growth`` selects the splits from the histograms.
4. Rows are scored within their partitions, without a shuffle.
"""
