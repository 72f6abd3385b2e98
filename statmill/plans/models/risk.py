"""Logistic regression that predicts which published observations are likely to be revised."""

import logging
from datetime import datetime
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.functions.times import time_literal
from statmill.operators.joins import enrich_by_key
from statmill.operators.ranking import latest_per_key
from statmill.sources.inputs import read_input
from statmill.sources.observations import OBSERVATION_KEY
from statmill.sources.points import filter_observations
from statmill.storage.scratch import broadcast_if_small, materialize, new_scratch_path
from statmill.storage.tables import LogTable

logger = logging.getLogger(__name__)

# Footnote code for a preliminary estimate.
FIRST_ESTIMATE = "P"
# Cap on the age feature, in quarters. Older observations are treated as equally stable.
SETTLED_AGE = 48

# Model features. All have low cardinality, so there are few distinct feature combinations.
FEATURE_EXPRESSIONS = {
    "age": f"""greatest(0, least({SETTLED_AGE},
        (year(released_at) - year) * 4 + quarter(released_at) - int(right(period, 1))))""",
    "first_estimate": f"footnotes <=> '{FIRST_ESTIMATE}'",
    "other_footnote": f"coalesce(footnotes NOT IN ('', '{FIRST_ESTIMATE}'), false)",
    "measure": "coalesce(measure_code, '')",
    "discontinued": "replaced_by IS NOT NULL",
}
NUM_HASHED_FEATURES = 1024


def revision_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    cutoff: str | datetime = "2025-03-01",
) -> DataFrame:
    """Train on the points released before ``cutoff`` and predict ``risk`` for the rest.

    The model is saved, then reloaded for scoring. ``revised`` is the ground-truth label. The
    held-out ROC AUC is logged and appended to ``model_runs`` along with the model path.
    """
    target = target or new_scratch_path(spark, "revision-risk")
    points = _labelled_points(spark, data_dir)
    is_holdout = (F.col("released_at") >= time_literal(cutoff)).alias("scored")
    points = materialize(
        points.select(*OBSERVATION_KEY, *FEATURE_EXPRESSIONS, "revised", is_holdout)
    )
    # Points with the same features are interchangeable, so train and score on weighted groups.
    feature_groups = materialize(
        points.groupBy(*FEATURE_EXPRESSIONS, "revised", "scored").agg(
            F.count("*").alias("n")
        )
    )

    model_path = f"{target}/models/{uuid4().hex}"
    _fit(feature_groups.filter("NOT scored")).save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(
        _hash_features(feature_groups.filter("scored"))
    )
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    risk_scores = materialize(
        predictions.select(*FEATURE_EXPRESSIONS, "revised", "n", risk)
    )

    roc_auc = _roc_auc(risk_scores)
    logger.info("Held-out area under the ROC curve: %s", roc_auc)
    run_stats = risk_scores.agg(
        F.sum("n").alias("n_points"), F.expr("sum(if(revised, n, 0)) AS n_revised")
    )
    model_metadata = {
        "roc_auc": F.lit(roc_auc).cast("double"),
        "model_path": F.lit(model_path),
    }
    LogTable(spark, f"{target}/model_runs").append(
        run_stats.withColumns(model_metadata)
    )

    risk_lookup = broadcast_if_small(
        risk_scores.select(*FEATURE_EXPRESSIONS, "risk").distinct()
    )
    return (
        points.filter("scored")
        .join(risk_lookup, list(FEATURE_EXPRESSIONS))
        .select(*OBSERVATION_KEY, "revised", "risk")
    )


def _roc_auc(risk_scores: DataFrame) -> float | None:
    """Return the ROC AUC weighted by ``n``, or None unless both classes are present."""
    if risk_scores.select("revised").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="n", numBins=0
    )
    return evaluator.evaluate(
        risk_scores.withColumn("label", F.col("revised").cast("double"))
    )


def _labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point with its features, labelled by whether any update changed its value."""
    observations = filter_observations(
        read_input(spark, data_dir, "observations")
    ).withColumns(
        {"stated": F.isnotnull("value"), "footnotes": F.trim("footnote_codes")}
    )
    # Rank rows with a null value last; filtering them out first would parse them twice.
    order_cols = ["stated", "released_at", "value", "footnotes"]
    points = latest_per_key(observations, OBSERVATION_KEY, order_cols).filter("stated")
    update_ranges = (
        filter_observations(read_input(spark, data_dir, "observation_updates"))
        .groupBy(*OBSERVATION_KEY)
        .agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
    )
    labelled = enrich_by_key(points, update_ranges, OBSERVATION_KEY).withColumn(
        "revised", F.expr("coalesce(least <> value OR greatest <> value, false)")
    )
    catalog = read_input(spark, data_dir, "series_catalog")
    enriched = enrich_by_key(labelled, catalog, ["series_id"])
    return enriched.withColumns(
        {name: F.expr(expr) for name, expr in FEATURE_EXPRESSIONS.items()}
    )


def _hash_features(feature_groups: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=[*FEATURE_EXPRESSIONS, "log_age"],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return hasher.transform(feature_groups.withColumn("log_age", F.log1p("age")))


def _fit(feature_groups: DataFrame) -> LogisticRegressionModel:
    # Add one row with null features per class so the fit is defined even if a class is absent.
    prior = feature_groups.sparkSession.range(0, 2, 1, 1).selectExpr(
        "id = 1 AS revised", "1L AS n"
    )
    training = _hash_features(
        feature_groups.unionByName(prior, allowMissingColumns=True)
    )
    regression = LogisticRegression(weightCol="n", regParam=1e-3, maxIter=15, tol=1e-4)
    return regression.fit(training.withColumn("label", F.col("revised").cast("double")))
