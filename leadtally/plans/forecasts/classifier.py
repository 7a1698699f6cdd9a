"""Train, save and evaluate a binary classifier using a time-based train/test split.

The model is a logistic regression over hashed features. Feature hashing needs no vocabulary, so nulls and
categories not seen during training require no special handling.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.folders import Folder
from leadtally.functions.dates import utc_midnight
from leadtally.operators.conform import union_all
from leadtally.operators.summaries import summarize
from leadtally.scratch import resolve_output_folder, stage
from leadtally.sources.reports import write_reports

HASHED_FEATURES = 4096
REGULARIZATION = 0.02
MAX_ITERATIONS = 25


def next_version_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path ``<out_dir>/models/<name>/version=<n>`` for the next model version. Earlier versions are kept."""
    return (
        Folder(spark, f"{resolve_output_folder(spark, out_dir)}/models/{name}")
        .next_partition("version")
        .path
    )


def fit(examples: DataFrame, features: list[str], label: str) -> PipelineModel:
    """Fit the model to all examples.

    Identical examples are first aggregated into one weighted row, so iteration cost scales with the number of distinct
    examples. A prior with weight 0.5 per class keeps the fit well defined even when a class has no examples.
    """
    weighted = summarize(
        examples,
        [*features, F.col(label).cast("double").alias("label")],
        weight=F.count("*"),
    )
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS label", "0.5d AS weight"
    )
    stages = [
        FeatureHasher(
            inputCols=features, outputCol="features", numFeatures=HASHED_FEATURES
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=REGULARIZATION,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(stage(union_all([weighted, prior])))


def train_and_score(
    df: DataFrame,
    features: Mapping[str, Column],
    label: str,
    timestamp_column: str,
    learn_before: date,
    folder: str,
) -> DataFrame:
    """Train on rows with ``timestamp_column`` before ``learn_before``, and score rows on or after that date.

    The model is saved under ``folder`` and reloaded to add the ``probability`` column. Labels of the scored rows
    are never used in training.
    """
    feature_columns = {f"feature_{name}": expr for name, expr in features.items()}
    examples = df.withColumns(feature_columns)
    is_training = F.col(timestamp_column) < utc_midnight(learn_before)
    fit(examples.filter(is_training), list(feature_columns), label).save(
        f"{folder}/model"
    )

    scored = PipelineModel.load(f"{folder}/model").transform(
        examples.filter(~is_training)
    )
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def report_quality(scored: DataFrame, label: str, folder: str) -> None:
    """Write the ``quality`` and ``calibration`` reports for the scored rows under ``folder``."""
    write_reports(
        {
            "quality": compute_quality_metrics(scored, label),
            "calibration": compute_calibration(scored, label),
        },
        folder,
    )


def compute_quality_metrics(scored: DataFrame, label: str) -> DataFrame:
    """Return a single row with the row count, ROC AUC, Brier score, and predicted and observed positive rates."""
    predictions = scored.select(
        "probability", F.col(label).cast("double").alias("outcome")
    )
    roc_auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="outcome"
    ).evaluate(predictions)
    return summarize(
        predictions,
        [],
        rows=F.count("*"),
        roc_auc=F.when(F.min("outcome") < F.max("outcome"), roc_auc),
        brier_score=F.avg(F.pow(F.col("probability") - F.col("outcome"), 2)),
        mean_probability=F.avg("probability"),
        observed_rate=F.avg("outcome"),
    )


def compute_calibration(scored: DataFrame, label: str) -> DataFrame:
    """Compare predicted and observed positive rates across ten equal-width probability bins."""
    return summarize(
        scored,
        [
            (F.least(F.floor(F.col("probability") * 10), F.lit(9)) / 10).alias(
                "probability_from"
            )
        ],
        rows=F.count("*"),
        mean_probability=F.avg("probability"),
        observed_rate=F.avg(F.col(label).cast("int")),
    )
