"""Jobs that split the passenger data and derive, impute, encode and scale its features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, concat, concat_ws, desc, lit

from tabscore.functions.text import title_of
from tabscore.operators import encoding, splitting
from tabscore.operators.imputation import FillValues
from tabscore.operators.joins import join_lookups
from tabscore.operators.metrics import regression_error
from tabscore.operators.ordering import with_position
from tabscore.operators.reshaping import (
    explode_named,
    create_small_table,
    split_labelled,
    union_with_source,
)
from tabscore.operators.scaling import Scaler
from tabscore.plans import passengers
from tabscore.plans.passengers import ID, LABEL
from tabscore.session import run_concurrently
from tabscore.sources.sinks import write_table
from tabscore.sources.tables import PASSENGER_COLUMNS, DataLocation
from tabscore.storage import join_path, output_folder

ALIGNED_COLUMNS = ("pclass", "sex", "embarked", "parch", "title")
SCALED_COLUMNS = ("pclass", "age", "sibsp", "parch", "fare")


def stack_and_split(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Union both passenger tables, then write the labelled and unlabelled rows to separate tables."""
    folder = output_folder(spark, output_dir, "stack_and_split")
    labelled, unlabelled = split_labelled(
        passengers.union_train_test(spark, data), LABEL
    )
    saved_labelled, saved_unlabelled = run_concurrently(
        spark,
        lambda: write_table(labelled, folder, "labelled"),
        lambda: write_table(unlabelled, folder, "to_score"),
    )
    combined = union_with_source(
        {"labelled": saved_labelled, splitting.SCORE: saved_unlabelled}, "role"
    )
    return combined.select(
        ID, "dataset", "role", *[name for name in PASSENGER_COLUMNS if name != ID]
    )


def ordered_holdout(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Split the labelled passengers by id into the first 80% for training and the rest for holdout."""
    return splitting.ordered_holdout(
        passengers.labelled_passengers(spark, data).select(ID, LABEL), [ID]
    )


def random_holdout(
    spark: SparkSession, data: DataLocation, seed: int = splitting.DEFAULT_SEED
) -> DataFrame:
    """Create a reproducible random 80/20 split of the labelled passengers, with exact sizes."""
    return splitting.random_holdout(
        passengers.labelled_passengers(spark, data).select(ID, LABEL), ID, seed=seed
    )


def stratified_folds(
    spark: SparkSession, data: DataLocation, seed: int = splitting.DEFAULT_SEED
) -> DataFrame:
    """Assign the labelled passengers to shuffled 5-fold and 10-fold splits, stratified by label."""
    rows = passengers.labelled_passengers(spark, data).select(ID, LABEL)
    return splitting.stratified_folds(
        rows, ID, [LABEL], {"fold_of_5": 5, "fold_of_10": 10}, seed
    )


def imputed_features(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Prepare features for a linear model: compute per-person fares, impute port, fare and age, and add buckets."""
    return passengers.imputed_set(passengers.union_train_test(spark, data)).drop(
        "dataset"
    )


def categorical_features(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Derive the fifteen features used by the categorical boosting jobs, including the parsed cabin fields."""
    return passengers.build_categorical_features(
        passengers.union_train_test(spark, data)
    ).drop("dataset")


def one_hot_features(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the string and low-cardinality count columns, and save the ordered feature list.

    ``flags`` lists each passenger's active indicators. One-hot encoded count columns are returned as null.
    The saved list contains the numeric features followed by the indicators, each sorted by name.
    """
    rows = passengers.union_train_test(spark, data)
    numeric_cols, one_hot_cols = passengers.split_one_hot_columns(rows)
    levels = encoding.distinct_levels(passengers.with_base_features(rows), one_hot_cols)
    feature_names = union_with_source(
        {
            "number": create_small_table(
                spark,
                [[name, name] for name in numeric_cols],
                "feature string, column_name string",
            ),
            "flag": levels.withColumn(
                "feature", concat_ws("_", "column_name", "level")
            ),
        },
        "kind",
    )
    folder = output_folder(spark, output_dir, "one_hot_features")
    write_table(
        with_position(feature_names, [desc("kind"), "feature"]), folder, "feature_names"
    )
    counts = [
        col(name) if name in numeric_cols else lit(None).cast("int").alias(name)
        for name in passengers.COUNT_FEATURES
    ]
    flags = encoding.active_flag_names(one_hot_cols).alias("flags")
    return passengers.base_set(rows).select(
        ID, LABEL, *passengers.CONTINUOUS_FEATURES, *counts, flags
    )


def ordinal_codes(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode the six string features with codes shared by both tables, and save each column's levels."""
    rows = passengers.union_train_test(spark, data)
    codes = write_table(
        passengers.category_codes(rows),
        output_folder(spark, output_dir, "ordinal_codes"),
        "levels",
    )
    string_features = passengers.with_categorical_features(rows).select(
        ID, *passengers.CATEGORIES
    )
    return encoding.ordinal_encode(string_features, codes, passengers.CATEGORIES)


def align_scoring_columns(
    spark: SparkSession, data: DataLocation, max_levels: int = encoding.MAX_LEVELS
) -> DataFrame:
    """Align separately one-hot encoded scoring rows with the training table's indicator names and order."""
    training = passengers.with_base_features(passengers.training_table(spark, data))
    scoring = passengers.with_base_features(passengers.scoring_table(spark, data))
    training_flags = encoding.flag_names(
        encoding.collect_levels(training, ALIGNED_COLUMNS, max_levels)
    )
    encoded = scoring.select(
        ID, encoding.active_flag_names(ALIGNED_COLUMNS).alias("flags")
    )
    return encoding.align_flags(encoded, "flags", training_flags).drop("flags")


def standard_scale(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Standardise both tables using the training means and standard deviations, and save the fitted scaler."""
    scaler = Scaler.fit(passengers.training_table(spark, data), SCALED_COLUMNS)
    scaler.save(spark, output_folder(spark, output_dir, "standard_scale"))
    scaled = scaler.transform(passengers.union_train_test(spark, data))
    return scaled.select(ID, "dataset", *[f"z_{name}" for name in SCALED_COLUMNS])


def impute_from_training(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Fit fill values on the training table only, save them, and use them to impute the scoring table."""
    fill_values_path = join_path(
        output_folder(spark, output_dir, "impute_from_training"), "fill_values"
    )
    training = passengers.training_table(spark, data)
    passengers.fit_fill_values(passengers.with_base_features(training)).save(
        fill_values_path
    )
    scoring = passengers.with_base_features(passengers.scoring_table(spark, data))
    imputed = FillValues.load(spark, fill_values_path).transform(scoring, "filled")
    return imputed.select(ID, "title", "age", "fare", "embarked", "filled")


def age_imputation_error(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Measure the holdout error of imputing age with the per-title, per-class or overall mean."""
    known_ages = passengers.training_table(spark, data).where("age IS NOT NULL")
    is_training = splitting.training_condition(known_ages, [col(ID)])
    methods = {
        "title": title_of("name"),
        "pclass": col("pclass").cast("string"),
        "overall": lit("all"),
    }
    levels = known_ages.select(ID, "age", explode_named(methods, "method", "level"))
    keyed_ages = levels.withColumn("group", concat("method", lit(" "), "level"))
    means = (
        keyed_ages.where(is_training)
        .groupBy("group")
        .agg(avg("age").alias("prediction"))
    )
    predicted = join_lookups(keyed_ages.where(~is_training), [means])
    errors = regression_error(predicted, ["method"], "prediction", "age")
    all_methods = create_small_table(
        spark, [[name] for name in methods], "method string"
    )
    return all_methods.join(errors, "method", "left").fillna(0, ["n", "unpredicted"])
