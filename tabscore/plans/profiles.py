"""Jobs that profile the raw tables before modelling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, when

from tabscore.functions.numeric import bucketize
from tabscore.functions.text import title_of
from tabscore.operators import distributions, profiling
from tabscore.operators.joins import join_summary, duplicate_key_rows
from tabscore.operators.ordering import with_position
from tabscore.operators.reshaping import union_tables, union_with_source
from tabscore.plans import passengers
from tabscore.plans.passengers import ID, LABEL
from tabscore.session import run_concurrently
from tabscore.sources.sinks import write_table
from tabscore.sources.tables import DataLocation, read_table
from tabscore.storage import materialize, output_folder

# Lower bounds of per-person fare bands 1 to 3: > 10, >= 60 and >= 100.
FARE_BANDS = (math.nextafter(10, math.inf), 60, 100)
NO_FARE_BAND = -1

DISTRIBUTION_GROUPS = ("analysis", "level", LABEL)


def missing_profile(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Profile missing values per column in both passenger tables and the feature matrix."""
    names = ("passengers_train", "passengers_test", "feature_matrix")
    return union_with_source(
        {
            name: profiling.missing_profile(read_table(spark, data, name))
            for name in names
        },
        "table_name",
    )


def missingness_survival(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compare survival rates between passengers with and without a value in each column, such as cabin."""
    rows = passengers.training_table(spark, data)
    return profiling.missingness_rates(
        rows, [name for name in rows.columns if name not in (ID, LABEL)], LABEL
    )


def cardinality_profile(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute exact distinct counts per column, and flag low-cardinality columns suitable for one-hot encoding."""
    return union_with_source(
        {
            name: profiling.cardinality_profile(df)
            for name, df in _load_datasets(spark, data)
        },
        "dataset",
    )


def approx_cardinality(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate distinct counts per column in a single scan that shuffles only sketches."""
    estimates = {
        name: profiling.approximate_cardinality(df)
        for name, df in _load_datasets(spark, data)
    }
    return union_with_source(estimates, "dataset")


def label_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count survivors and non-survivors, overall and for each level of the main categorical columns."""
    return profiling.label_counts(
        passengers.labelled_passengers(spark, data),
        {"all": lit("all"), **_breakdowns()},
        LABEL,
    )


def grouped_quartiles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute exact quartiles of age by class or sex and of per-person fare by class, split by label."""
    return distributions.quartiles(
        _load_distribution_values(spark, data), DISTRIBUTION_GROUPS, "value"
    )


def approx_grouped_quartiles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Approximate ``grouped_quartiles`` using sketches, with a rank error of at most 0.1% per group."""
    return distributions.approximate_quartiles(
        _load_distribution_values(spark, data), DISTRIBUTION_GROUPS, "value"
    )


def grouped_density(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute violin plot kernel densities of age by class or sex and of per-person fare by class, split by label."""
    return distributions.kernel_density(
        _load_distribution_values(spark, data), DISTRIBUTION_GROUPS, "value"
    )


def repeated_ticket_rows(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List passengers who share a ticket, in ticket order, to identify group bookings."""
    rows = passengers.training_table(spark, data).select(ID, "ticket", "fare")
    return with_position(
        duplicate_key_rows(rows, "ticket", ID, "ticket_rows"), ["ticket", ID]
    )


def fare_band_survival(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute survival rates by class and fixed per-person fare band."""
    fare_band = coalesce(bucketize(col("fare"), FARE_BANDS), lit(NO_FARE_BAND))
    return (
        passengers.with_per_person_fare(passengers.training_table(spark, data))
        .dropna(subset=[LABEL, "pclass"])
        .groupBy("pclass", fare_band.alias("fare_band"))
        .agg(
            count("*").alias("n"),
            avg("fare").alias("mean_fare"),
            avg(LABEL).alias("survival_rate"),
        )
    )


def profile_report(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Profile the passengers in one report: missing values, survival rates, titles, shared tickets and medians.

    The quartiles, density curves and shared-ticket rows are written to the same output folder.
    """
    folder = output_folder(spark, output_dir, "profile_report")
    training = passengers.training_table(spark, data)
    scoring = passengers.scoring_table(spark, data)
    ticket_counts = training.groupBy("ticket").agg(
        count("*").alias("ticket_rows"), count("fare").alias("fares")
    )
    shared_tickets = materialize(
        ticket_counts.where("ticket IS NOT NULL AND ticket_rows > 1")
    )
    attributes = training.select(ID, LABEL, "pclass", "sex", "age", "ticket", "fare")
    enriched = materialize(
        join_summary(attributes, shared_tickets, "ticket", "ticket_rows", [ID])
    )
    per_person_fare = when(
        col("ticket").isNotNull(), col("fare") / greatest("fares", lit(1))
    )
    values = _union_distributions(
        enriched, enriched.withColumn("fare", per_person_fare)
    )
    shared_ticket_rows = enriched.select(ID, "ticket", "fare", "ticket_rows").where(
        "ticket_rows IS NOT NULL"
    )
    quartiles, _, _ = run_concurrently(
        spark,
        lambda: write_table(
            distributions.quartiles(values, DISTRIBUTION_GROUPS, "value"),
            folder,
            "quartiles",
        ),
        lambda: write_table(
            distributions.kernel_density(values, DISTRIBUTION_GROUPS, "value"),
            folder,
            "density",
        ),
        lambda: write_table(
            with_position(shared_ticket_rows, ["ticket", ID]), folder, "shared_tickets"
        ),
    )

    def build_section(
        df: DataFrame, section_expr: str, item_expr: str, value_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            f"{section_expr} AS section",
            f"{item_expr} AS item",
            f"CAST({value_expr} AS double) AS value",
        )

    sections = [
        build_section(
            profiling.missing_profile(training),
            "'missing_train'",
            "column_name",
            "missing_share",
        ),
        build_section(
            profiling.missing_profile(scoring),
            "'missing_test'",
            "column_name",
            "missing_share",
        ),
        build_section(
            profiling.label_rates(training, _breakdowns(), LABEL),
            "'rate_' || breakdown",
            "level",
            "rate",
        ),
        build_section(
            profiling.frequencies(training, title_of("name")), "'title'", "value", "n"
        ),
        build_section(shared_tickets, "'shared_ticket'", "ticket", "ticket_rows"),
        build_section(
            quartiles, "analysis", f"concat_ws('|', level, {LABEL})", "median"
        ),
    ]
    return write_table(union_tables(sections), folder, "report")


def _load_datasets(
    spark: SparkSession, data: DataLocation
) -> list[tuple[str, DataFrame]]:
    return [
        ("passengers", passengers.union_train_test(spark, data).drop("dataset")),
        ("feature_matrix", read_table(spark, data, "feature_matrix")),
    ]


def _breakdowns() -> dict[str, Column]:
    raw_cols = {
        name: col(name) for name in ("sex", "pclass", "embarked", "parch", "sibsp")
    }
    return {**raw_cols, "sexpclass": passengers.sex_and_class()}


def _load_distribution_values(spark: SparkSession, data: DataLocation) -> DataFrame:
    training = passengers.training_table(spark, data)
    return _union_distributions(training, passengers.with_per_person_fare(training))


def _union_distributions(ages: DataFrame, fares: DataFrame) -> DataFrame:
    """Union the three distributions as ``(analysis, level, survived, value)`` rows. Only the fares need a join."""

    def select_distribution(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
        projected = df.selectExpr(
            f"CAST({group_col} AS string) AS level", LABEL, f"{value_col} AS value"
        )
        return projected.where(f"level IS NOT NULL AND {LABEL} IS NOT NULL")

    analyses = {
        "age_by_pclass": select_distribution(ages, "age", "pclass"),
        "age_by_sex": select_distribution(ages, "age", "sex"),
        "fare_by_pclass": select_distribution(fares, "fare", "pclass"),
    }
    return union_with_source(analyses, "analysis")
