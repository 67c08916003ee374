"""Jobs that fit and save chains once, then load them to score new passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabscore.functions.numeric import to_class
from tabscore.operators.joins import prepare_lookup, latest_per_key
from tabscore.operators.reshaping import union_with_source
from tabscore.plans import deliveries, modelling, passengers, predictions
from tabscore.plans.chain import Chain
from tabscore.plans.modelling import DEFAULTS, Settings
from tabscore.plans.passengers import ID, LABEL
from tabscore.session import map_concurrently
from tabscore.sources.sinks import write_predictions, write_table
from tabscore.sources.tables import DataLocation
from tabscore.storage import join_path, output_folder

PIPELINES = {
    "one_hot": predictions.one_hot_boost_predict,
    "categorical": predictions.categorical_boost_predict,
}


def fit_chains(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the one-hot and categorical chains, save each to its own subfolder, and return their fit-time scores."""
    folder = output_folder(spark, output_dir, "fit_chains")
    prepared = predictions.PreparedInputs.of(spark, data)

    def fit_chain(name: str) -> DataFrame:
        return PIPELINES[name](
            spark, data, join_path(folder, name), settings, prepared
        ).select(ID, "probability")

    return union_with_source(
        dict(
            zip(PIPELINES, map_concurrently(spark, fit_chain, PIPELINES), strict=True)
        ),
        "chain",
    )


def score_deliveries(
    spark: SparkSession,
    data: DataLocation,
    chain_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Score every parseable delivery line with the chains that ``fit_chains`` saved in ``chain_dir``.

    For each chain, write a table of all scored lines and a prediction file based on each passenger's latest line.
    """
    folder = output_folder(spark, output_dir, "score_deliveries")
    lines = deliveries.ingest_lines(
        deliveries.read_delivered_lines(spark, data), folder
    )

    def score_with_chain(name: str) -> DataFrame:
        subfolder = join_path(folder, name)
        scored = Chain.load(spark, join_path(chain_dir, name)).transform(
            lines, "line_id"
        )
        projected = scored.select(
            "line_id", ID, LABEL, "fare", "probability", "received_at"
        )
        saved_scores = write_table(
            modelling.with_predicted_class(projected), subfolder, "scored_lines"
        )
        write_predictions(
            latest_per_key(saved_scores, [ID], deliveries.RECENCY_COLUMNS),
            subfolder,
            ID,
            "predicted",
        )
        return saved_scores.drop("received_at")

    return union_with_source(
        dict(
            zip(
                PIPELINES,
                map_concurrently(spark, score_with_chain, PIPELINES),
                strict=True,
            )
        ),
        "chain",
    )


def score_passengers(
    spark: SparkSession,
    data: DataLocation,
    chain_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Score ``passengers_test`` with the chain saved in ``chain_dir``, the output folder of any prediction job.

    Write the scores and a prediction file using the chain's saved threshold. The training table is not read.
    """
    folder = output_folder(spark, output_dir, "score_passengers")
    chain = Chain.load(spark, chain_dir)
    scored = chain.transform(passengers.scoring_table(spark, data))
    predicted = to_class(col("probability"), lit(chain.cutoff)).alias("predicted")
    saved_scores = write_table(
        scored.select(ID, "probability", predicted), folder, "scores"
    )
    write_predictions(saved_scores, folder, ID, "predicted")
    return saved_scores


def saved_chain_score(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save both chains, reload them to score the deliveries, and left join the fit-time scores."""
    folder = output_folder(spark, output_dir, "saved_chain_score")
    fitted_scores = fit_chains(spark, data, join_path(folder, "chains"), settings)
    scored = score_deliveries(
        spark, data, join_path(folder, "chains"), join_path(folder, "deliveries")
    )
    fitted_lookup = prepare_lookup(
        fitted_scores.withColumnRenamed("probability", "fitted_probability")
    )
    return scored.join(fitted_lookup, ["chain", ID], "left").select(
        *scored.columns, "fitted_probability"
    )
