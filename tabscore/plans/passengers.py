"""Readers for the passenger tables and builders for the three feature sets derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, try_add

from tabscore.functions.numeric import bucketize, exceeds, ratio
from tabscore.functions.text import (
    code_count,
    code_letters,
    code_number,
    cross_categories,
    title_of,
)
from tabscore.operators.encoding import low_cardinality_columns, fit_ordinal_codes
from tabscore.operators.imputation import FillValues
from tabscore.operators.joins import split_shared_amount
from tabscore.operators.reshaping import union_with_source, replace_nans_with_null
from tabscore.operators.splitting import training_condition
from tabscore.sources.tables import DataLocation, read_table
from tabscore.storage import materialize_columns

ID, LABEL = "passenger_id", "survived"

ADULT_AGE = 18
# Inclusive lower bound of each bucket after bucket 0.
SIBSP_BANDS = (1, 3, 5)
PARCH_BANDS = (1, 4)

CONTINUOUS_FEATURES = ("age", "fare")
COUNT_FEATURES = ("pclass", "sibsp", "parch", "family")
BAND_FEATURES = ("sibsp_class", "parch_class")
STRING_FEATURES = ("embarked", "sex", "title", "sexpclass")
CATEGORIES = ("cabin_letter", "cabin_number", *STRING_FEATURES)
FILLED_BY_MODE = ("embarked",)
FILLED_BY_MEAN = {"age": "title", "fare": "pclass"}

BASE_FEATURES = (
    "pclass",
    "sex",
    "age",
    "sibsp",
    "parch",
    "fare",
    "embarked",
    "title",
    "sexpclass",
    "family",
)
CATEGORICAL_FEATURES = (
    *BASE_FEATURES,
    "parch_sibsp_ratio",
    "adult",
    "cabin_letter",
    "cabin_number",
    "cabin_count",
)
CATEGORICAL_NUMBERS = tuple(
    name for name in CATEGORICAL_FEATURES if name not in CATEGORIES
)


def training_table(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the training passengers, a few of whom have no label."""
    return replace_nans_with_null(read_table(spark, data, "passengers_train"))


def scoring_table(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the passengers to score."""
    return replace_nans_with_null(read_table(spark, data, "passengers_test"))


def labelled_passengers(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the training passengers with a non-null label."""
    return training_table(spark, data).where(col(LABEL).isNotNull())


def union_train_test(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Union the training and scoring tables, with ``dataset`` set to ``train`` or ``test``."""
    return union_with_source(
        {"train": training_table(spark, data), "test": scoring_table(spark, data)},
        "dataset",
    )


def lowest_ids_train(spark: SparkSession, data: DataLocation) -> Column:
    """Return the default training predicate: true for the first 80% of the labelled passengers by id."""
    return col(LABEL).isNotNull() & training_condition(
        labelled_passengers(spark, data), [col(ID)]
    )


def sex_and_class() -> Column:
    """Return the feature cross of sex and passenger class, such as ``male3``."""
    return cross_categories(col("sex"), col("pclass"))


def family_size() -> Column:
    """Return the number of relatives aboard."""
    return try_add("sibsp", "parch")


def with_per_person_fare(passengers: DataFrame) -> DataFrame:
    """Replace the total ticket fare with each passenger's share."""
    return split_shared_amount(passengers, "fare", "ticket", ID)


def with_base_features(passengers: DataFrame) -> DataFrame:
    """Add title, the sex and class feature cross, and family size. Each depends only on its own row."""
    return passengers.withColumns(
        {
            "title": title_of("name"),
            "sexpclass": sex_and_class(),
            "family": family_size(),
        }
    )


def with_categorical_features(passengers: DataFrame) -> DataFrame:
    """Add the base features, the family ratio, the adult flag and the parsed cabin fields."""
    cabin = col("cabin")
    return with_base_features(passengers).withColumns(
        {
            "parch_sibsp_ratio": ratio(col("parch") + 1.0, col("sibsp")),
            "adult": exceeds(col("age"), ADULT_AGE),
            "cabin_letter": code_letters(cabin),
            "cabin_number": code_number(cabin),
            "cabin_count": code_count(cabin),
        }
    )


def base_set(passengers: DataFrame) -> DataFrame:
    """Build the base features from the train/test union, with per-person fares and no imputation."""
    return with_per_person_fare(with_base_features(passengers)).select(
        "dataset", ID, LABEL, *BASE_FEATURES
    )


def build_categorical_features(passengers: DataFrame) -> DataFrame:
    """Build the fifteen features for models with native support for categorical splits."""
    return with_per_person_fare(with_categorical_features(passengers)).select(
        "dataset", ID, LABEL, *CATEGORICAL_FEATURES
    )


def category_codes(passengers: DataFrame) -> DataFrame:
    """Fit an ordinal code for every level of the six categorical columns."""
    return fit_ordinal_codes(with_categorical_features(passengers), CATEGORIES)


def fit_fill_values(features_df: DataFrame) -> FillValues:
    """Fit the imputation values: the most frequent port, the mean age per title and the mean fare per class."""
    return FillValues.fit(features_df, FILLED_BY_MODE, FILLED_BY_MEAN)


def with_bands(passengers: DataFrame) -> DataFrame:
    """Add bucketized versions of the ``sibsp`` and ``parch`` counts."""
    bucket_cols = {
        "sibsp_class": bucketize(col("sibsp"), SIBSP_BANDS),
        "parch_class": bucketize(col("parch"), PARCH_BANDS),
    }
    return passengers.withColumns(bucket_cols)


def imputed_set(passengers: DataFrame) -> DataFrame:
    """Build the base features, impute missing values and add the two bucketized family counts."""
    features_df = materialize_columns(base_set(passengers))
    return with_bands(fit_fill_values(features_df).transform(features_df))


def split_one_hot_columns(passengers: DataFrame) -> tuple[list[str], list[str]]:
    """Split the base features into numeric columns and columns to one-hot encode (strings and low-cardinality counts)."""
    low_cardinality_cols = low_cardinality_columns(
        passengers.withColumn("family", family_size())
        .select(*COUNT_FEATURES)
        .distinct(),
        COUNT_FEATURES,
    )
    return [
        *CONTINUOUS_FEATURES,
        *(name for name in COUNT_FEATURES if name not in low_cardinality_cols),
    ], [*STRING_FEATURES, *low_cardinality_cols]
