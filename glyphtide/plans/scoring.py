"""Jobs that evaluate stored models against the samples table."""

from pyspark.sql import DataFrame, SparkSession

from glyphtide.learning import evaluation, scoring
from glyphtide.operators import quality
from glyphtide.plans import inputs
from glyphtide.schemas import PRODUCTION, UNSTAGED
from glyphtide.session import tuned
from glyphtide.sources.parquet import from_rows, write_table
from glyphtide.sources.scratch import new_workspace


@tuned
def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sample with the champion and write the predictions to a table."""
    champion = inputs.main_model(spark, data_dir).serving()
    if champion is None:
        return from_rows(spark, scoring.SCORES_SCHEMA, [])
    predictions = scoring.score_rows(inputs.samples(spark, data_dir), champion)
    return write_table(predictions, new_workspace(spark, "predictions"))


@tuned
def champion_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's confusion matrix, with recall and precision on the diagonal."""
    champion = inputs.main_model(spark, data_dir).serving()
    if champion is None:
        return from_rows(spark, evaluation.CONFUSION_MATRIX, [])
    return evaluation.confusion_matrix(
        inputs.usable_rows(spark, data_dir), champion.weights
    )


@tuned
def champion_accuracy_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's accuracy and loss per ingest hour to show when drift begins."""
    champion = inputs.main_model(spark, data_dir).serving()
    if champion is None:
        return from_rows(spark, evaluation.HOURLY_ACCURACY, [])
    return evaluation.accuracy_by_hour(
        inputs.usable_rows(spark, data_dir), champion.weights
    )


@tuned
def champion_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's accuracy per confidence bin."""
    champion = inputs.main_model(spark, data_dir).serving()
    if champion is None:
        return from_rows(spark, evaluation.CALIBRATION, [])
    return evaluation.calibration(inputs.usable_rows(spark, data_dir), champion.weights)


@tuned
def pixel_drift_since_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-pixel distribution drift since the champion's watermark, without using labels."""
    watermark = inputs.main_model(spark, data_dir).starting_point().champion_watermark
    return quality.compute_pixel_drift(inputs.samples(spark, data_dir), watermark)


@tuned
def version_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank every version of the model on all usable samples."""
    usable_samples = inputs.usable_rows(spark, data_dir)
    return evaluation.leaderboard(usable_samples, inputs.main_model(spark, data_dir))


@tuned
def champion_challenger_same_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide on promotion by comparing champion and challenger on the same holdout rows."""
    model = inputs.main_model(spark, data_dir)
    champion = model.serving(PRODUCTION)
    challenger = model.serving(UNSTAGED)
    if champion is None or challenger is None:
        return from_rows(spark, evaluation.HEAD_TO_HEAD, [])
    return evaluation.compare_versions(
        inputs.usable_rows(spark, data_dir), champion, challenger
    )


@tuned
def newest_version_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest continual learning by scoring each row with the latest version at ingest time."""
    usable_samples = inputs.usable_rows(spark, data_dir)
    return evaluation.backtest(usable_samples, inputs.main_model(spark, data_dir))
