"""Model training, scoring and explanation.

Models are ``PipelineModel``s that end in a tree ensemble and keep the ordered
feature list. Scores are the class-1
probability; hard labels are ``y_proba >= threshold`` everywhere.
"""

from __future__ import annotations

import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import keyed_uniform
from ..session import checkpointed
from ..sources.sinks import model_features
from .boosting import BoostedTrees
from .evaluation import roc_auc
from .ordering import running_totals


def continuation_pipeline(features, label: str, seed: int = 42) -> Pipeline:
    """Gradient-boosted trees: 100 trees of depth 3, learning rate 0.1.

    An item none of whose events has a known propensity has no mean; the saved
    pipeline reads it as 0.5, so every row is trained on and scored.
    """
    known = SQLTransformer(statement="SELECT * EXCEPT (item_mean_p_continue), "
                                     "coalesce(item_mean_p_continue, 0.5D) AS item_mean_p_continue FROM __THIS__")
    trees = BoostedTrees(inputCols=list(features), labelCol=label, maxIter=100, stepSize=0.1, seed=seed)
    return Pipeline(stages=[known, trees])


def churn_pipeline(features, label: str, seed: int = 42, num_trees: int = 200,
                   max_depth: int = 12, max_bins: int = 256) -> Pipeline:
    """Random forest: 200 trees, Gini impurity, square root of the features per split.

    Each row's node in every tree is kept between levels, since finding it again from
    the root takes ever longer as the trees grow.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    forest = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=num_trees,
                                    impurity="gini", featureSubsetStrategy="sqrt", maxDepth=max_depth,
                                    maxBins=max_bins, minInstancesPerNode=1, cacheNodeIds=True, seed=seed)
    return Pipeline(stages=[assembler, forest])


def score(model: PipelineModel, df: DataFrame, label: str | None, threshold: float = 0.5) -> DataFrame:
    """Add ``y_true`` (when a label is given), ``y_proba`` and ``y_pred``.

    The score is the class-1 probability, or the sigmoid of the margin for a
    model without probabilities, or the hard prediction as a last resort. A model
    that never saw label 1 gives it no probability.
    Every feature the model was trained on must be present.
    """
    missing = [c for c in model_features(model) if c not in df.columns]
    if missing:
        raise ValueError(f"scoring input lacks feature column(s): {', '.join(missing)}")
    out = model.transform(df)
    if dict(out.dtypes).get("probability") == "double":
        proba = F.col("probability")
    elif "probability" in out.columns:
        proba = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    elif "rawPrediction" in out.columns:
        proba = F.lit(1.0) / (F.lit(1.0) + F.exp(-vector_to_array("rawPrediction")[1]))
    else:
        proba = F.col("prediction").cast("double")
    drop = [c for c in ("features", "rawPrediction", "probability", "prediction") if c in out.columns]
    out = out.withColumn("y_proba", proba).drop(*drop)
    if label is not None:
        out = out.withColumn("y_true", F.col(label).cast("bigint"))
    return out.withColumn("y_pred", (F.col("y_proba") >= F.lit(threshold)).cast("bigint"))


def fit_calibrator(scored: DataFrame) -> IsotonicRegressionModel:
    """The never-falling function of ``y_proba`` with the least squared error to ``y_true``.

    Rows with one score are combined first. The model reads ``y_proba`` and adds ``calibrated``.
    """
    points = scored.groupBy("y_proba").agg(F.avg("y_true").alias("_rate"), F.count(F.lit(1)).cast("double").alias("_rows"))
    return IsotonicRegression(featuresCol="y_proba", labelCol="_rate", weightCol="_rows", predictionCol="calibrated").fit(points)


def feature_importance(model: PipelineModel, spark) -> DataFrame:
    """Impurity importances by feature name, ranked descending (ties by name).

    The names come from the saved pipeline, not from any column order.
    """
    names = model_features(model)
    values = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(n, float(v)) for n, v in zip(names, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def permutation_importance(model: PipelineModel, rows: DataFrame, label: str, keys,
                           repeats: int = 10, seed: int = 42) -> DataFrame:
    """Mean and population standard deviation of the AUC lost when one
    feature's values are shuffled across the rows, per feature.

    The rows are put in one random order. In each repeat a row takes its
    foreign values from the row a random distance further on, so one join
    brings all features of a repeat; the variants that swap one feature each
    are made after it and reduced to counts per score before they are shuffled.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    features = model_features(model)
    base_auc = roc_auc(score(model, rows, label)).first()["roc_auc"]

    drawn = rows.select(*keys, F.col(label).alias("_label"), F.array(*[F.col(c).cast("double") for c in features])
                        .alias("_own"), keyed_uniform(seed, "permute", *[F.col(k) for k in keys]).alias("_u"),
                        F.lit(1).cast("bigint").alias("_one"))
    placed = checkpointed(running_totals(drawn, ["_u", *keys], ["_one"], inclusive=False)
                          .select("_label", "_own", F.col("cum__one").alias("_place")))
    n = placed.count()
    draw = random.Random(seed)
    distances = [F.struct(F.lit(r).alias("_r"), F.lit(draw.randrange(1, max(n, 2))).cast("bigint").alias("_by"))
                 for r in range(repeats)]
    takers = placed.select("_label", "_own", "_place", F.explode(F.array(*distances)).alias("_d")).select(
        "_label", "_own", "_d._r", F.pmod(F.col("_place") + F.col("_d._by"), F.lit(max(n, 1))).alias("_from"))
    givers = placed.select(F.col("_place").alias("_from"), F.col("_own").alias("_other"))
    variants = takers.join(givers, "_from").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(len(features) - 1))).alias("_f"))
    swapped = variants.select("_f", "_r", F.col("_label").alias(label), *[
        F.when(F.col("_f") == i, F.col("_other")[i]).otherwise(F.col("_own")[i]).alias(c)
        for i, c in enumerate(features)])
    aucs = roc_auc(score(model, swapped, label), ["_f", "_r"])
    drops = aucs.select("_f", (F.lit(base_auc) - F.col("roc_auc")).alias("drop"))
    names = F.element_at(F.array(*[F.lit(c) for c in features]), F.col("_f") + 1)
    summary = drops.groupBy("_f").agg(F.avg("drop").alias("mean_drop"), F.stddev_pop("drop").alias("std_drop"))
    w = Window.orderBy(F.desc("mean_drop"), F.asc("feature"))
    return summary.withColumn("feature", names).select(
        F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_drop", "std_drop")
