"""Classify five-minute windows of a latency series as incident or normal.

Baseline latency varies widely between series, so the features compare each window with the series'
own history, on a log scale. To avoid data leakage, they use no samples from after the window ends.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit

from ticktally.functions.clock import MINUTE, window_start
from ticktally.operators.joins import lookup_join

WINDOW = 5 * MINUTE

# Missing feature values default to 0.
FEATURES = {
    "has_samples": "sign(samples)",
    "level": "mean",
    "lift": "mean - usual",
    "bounded_lift": "tanh(mean - usual)",
    "sure_lift": "tanh(mean - usual) * samples / (samples + 3)",
    "floor_lift": "tanh(lowest - usual)",
}


def with_features(windows_df: DataFrame, samples_df: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns to rows keyed by ``series_id`` and ``window_start``.

    A window that is not clock-aligned uses the last aligned window that ends inside it.
    """
    stats_df = (
        samples_df.withColumn("latency", F.expr("log1p(greatest(value, 0))"))
        .groupBy("series_id", window_start("ts", WINDOW).alias("slot"))
        .agg(
            count("*").alias("samples"),
            avg("latency").alias("mean"),
            F.min("latency").alias("lowest"),
        )
    )
    baseline_window = (
        Window.partitionBy("series_id")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_df = stats_df.withColumn("usual", avg("mean").over(baseline_window))
    aligned_df = windows_df.withColumn("slot", window_start("window_start", WINDOW))
    feature_exprs = [
        f"coalesce({expr}, 0D) as {name}" for name, expr in FEATURES.items()
    ]
    joined_df = lookup_join(aligned_df, history_df, ["series_id", "slot"], "left")
    return joined_df.selectExpr(*windows_df.columns, *feature_exprs)


def train_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the ``FEATURES`` columns and a non-null ``incident`` label.

    One all-zero example per class acts as a prior, so the model can be fitted even when the
    training set is empty or contains a single class.
    """
    prior_df = train_df.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id) as label", *[f"0D as {name}" for name in FEATURES]
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.01, maxIter=30, tol=1e-4),
    ]
    labelled_df = train_df.selectExpr("double(incident) as label", *FEATURES)
    return Pipeline(stages=stages).fit(labelled_df.union(prior_df))


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Replace the ``FEATURES`` columns with a ``score`` between 0 and 1.

    The model is applied as a column expression, so it never has to be shipped to the executors.
    """
    assembler, lr_model = model.stages
    weights = zip(assembler.getInputCols(), lr_model.coefficients.toArray().tolist())
    margin = sum(
        (col(name) * weight for name, weight in weights), lit(lr_model.intercept)
    )
    return features_df.withColumn("score", 1 / (1 + exp(-margin))).drop(*FEATURES)


def evaluate_predictions(scored_df: DataFrame) -> DataFrame:
    """Return one row with the class counts and ROC AUC (null unless both classes are present)."""
    labelled_df = scored_df.filter("incident is not null").selectExpr(
        "score", "double(incident) as label"
    )
    incident_count, normal_count = labelled_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(labelled_df) if incident_count and normal_count else None
    return scored_df.sparkSession.range(0, 1, numPartitions=1).select(
        lit(incident_count).cast("long").alias("incidents"),
        lit(normal_count).cast("long").alias("normal"),
        lit(auc).cast("double").alias("area_under_roc"),
    )
