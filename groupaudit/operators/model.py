"""Model features, standardisation, a weighted classifier and validation scoring.

Features are plain ``array<double>`` columns built with Spark expressions;
they become MLlib vectors only at the classifier boundary. The classifier is
MLlib's multinomial logistic regression with row weights, fitted by L-BFGS
with gradients aggregated over executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StandardScaler, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupaudit.config import AGE_GROUP_ORDER, REVIEWABLE_DIAGNOSES, SEX_VOCABULARY

IMAGE_FEATURE_NAMES = tuple(f"image_feature_{i}" for i in range(18))
ONE_HOT_NAMES = tuple(f"age_group_{v}" for v in AGE_GROUP_ORDER) + tuple(f"sex_clean_{v}" for v in SEX_VOCABULARY)
FEATURE_NAMES = IMAGE_FEATURE_NAMES + ONE_HOT_NAMES


def one_hot(
    age_vocabulary: Sequence[str] = AGE_GROUP_ORDER, sex_vocabulary: Sequence[str] = SEX_VOCABULARY
):
    """Fixed-vocabulary one-hot of ``age_group`` then ``sex_clean``; null counts as 'missing'.

    A value outside a vocabulary encodes as all zeros; no column is dropped.
    """
    age = F.coalesce(F.col("age_group"), F.lit("missing"))
    sex = F.coalesce(F.col("sex_clean"), F.lit("missing"))
    return F.array(
        *[(age == v).cast("double") for v in age_vocabulary], *[(sex == v).cast("double") for v in sex_vocabulary]
    )


def feature_matrix(frame: DataFrame, image_features: DataFrame, split: str = "train") -> DataFrame:
    """Per frame image: 18 image statistics of its file in the split (zeros if none), then 12 one-hot values."""
    split_features = image_features.filter(F.col("split") == split).select("image", F.col("features").alias("_img"))
    joined = frame.join(split_features, "image", "left")
    zeros = F.array_repeat(F.lit(0.0), len(IMAGE_FEATURE_NAMES))
    return joined.withColumn("features", F.concat(F.coalesce(F.col("_img"), zeros), one_hot())).withColumn(
        "feature_names", F.array(*[F.lit(n) for n in FEATURE_NAMES])
    ).drop("_img")


def standardize(features: DataFrame, part_col: str = "part", input_col: str = "features", output_col: str = "scaled") -> DataFrame:
    """Z-score each position with the training part's mean and population std (0 std scaled by 1).

    The statistics are a one-row aggregate used as a scalar subquery, so rows
    are scaled in one pass without a join.
    """
    width = len(FEATURE_NAMES)
    train = features.filter(F.col(part_col) == "train")
    stats = train.select(
        F.struct(
            F.array(*[F.avg(F.col(input_col)[i]) for i in range(width)]).alias("mean"),
            F.array(*[F.stddev_pop(F.col(input_col)[i]) for i in range(width)]).alias("std"),
        )
    ).scalar()
    with_stats = features.withColumn("_stats", stats)
    mean, std = F.col("_stats.mean"), F.col("_stats.std")
    scaled = F.transform(
        F.col(input_col),
        lambda x, i: (x - F.element_at(mean, i + 1))
        / F.when(F.element_at(std, i + 1) == 0, F.lit(1.0)).otherwise(F.element_at(std, i + 1)),
    )
    return with_stats.withColumn(output_col, scaled).drop("_stats")


def label_indexer(labels: Sequence[str] = REVIEWABLE_DIAGNOSES) -> StringIndexerModel:
    """A fixed label order, so class indices do not depend on the data."""
    return StringIndexerModel.from_labels(list(labels), inputCol="final_diagnosis", outputCol="label", handleInvalid="keep")


def train_classifier(
    train: DataFrame,
    features_col: str = "scaled",
    weight_col: str = "fit_weight",
    reg_param: float = 1e-4,
    max_iter: int = 100,
    tol: float = 1e-4,
    labels: Sequence[str] = REVIEWABLE_DIAGNOSES,
) -> LogisticRegressionModel:
    """Fit a weighted multinomial logistic regression on standardised features."""
    data = label_indexer(labels).transform(train).select(
        array_to_vector(F.col(features_col)).alias("vec"), "label", F.col(weight_col).alias("w")
    ).filter(F.col("w").isNotNull() & (F.col("label") < len(labels)))
    lr = LogisticRegression(
        featuresCol="vec",
        labelCol="label",
        weightCol="w",
        family="multinomial",
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=False,
        maxIter=max_iter,
        tol=tol,
    )
    return lr.fit(data)


def coefficient_table(
    spark: SparkSession, model: LogisticRegressionModel, labels: Sequence[str] = REVIEWABLE_DIAGNOSES
) -> DataFrame:
    """The fitted model as rows: label, intercept and coefficients per class."""
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = [(labels[k], float(intercepts[k]), [float(v) for v in matrix[k]]) for k in range(len(labels))]
    return spark.createDataFrame(rows, "label string, intercept double, coefficients array<double>")


def predict_confidence(
    model: LogisticRegressionModel, rows: DataFrame, features_col: str = "scaled", labels: Sequence[str] = REVIEWABLE_DIAGNOSES
) -> DataFrame:
    """Predicted label, confidence (largest class probability) and correctness per row."""
    names = F.array(*[F.lit(v) for v in labels])
    scored = model.transform(rows.withColumn("vec", array_to_vector(F.col(features_col))))
    return scored.withColumn(
        "predicted_diagnosis", F.element_at(names, F.col("prediction").cast("int") + 1)
    ).withColumn("confidence", F.array_max(vector_to_array(F.col("probability")))).withColumn(
        "correct", F.col("predicted_diagnosis") == F.col("final_diagnosis")
    ).drop("vec", "rawPrediction", "probability", "prediction")


def fit_scaled_classifier(train: DataFrame, reg_param: float = 1e-4, max_iter: int = 100, tol: float = 1e-4) -> PipelineModel:
    """Fit label order, scaling and classifier on ``train`` as one model that can be saved.

    Only the labels that occur in ``train`` become classes. Rows weigh ``fit_weight``.
    """
    present = {r.final_diagnosis for r in train.select("final_diagnosis").distinct().collect()}
    if not present:
        raise ValueError("there is no labelled case to train on")
    labels = [label for label in REVIEWABLE_DIAGNOSES if label in present]
    indexer = StringIndexerModel.from_labels(labels, inputCol="final_diagnosis", outputCol="label", handleInvalid="error")
    scaler = StandardScaler(withMean=True, withStd=True, inputCol="vec", outputCol="scaled_vec")
    classifier = LogisticRegression(
        featuresCol="scaled_vec",
        weightCol="fit_weight",
        family="multinomial",
        regParam=reg_param,
        standardization=False,
        maxIter=max_iter,
        tol=tol,
    )
    vectors = train.select("final_diagnosis", "fit_weight", array_to_vector("features").alias("vec"))
    return Pipeline(stages=[indexer, scaler, classifier]).fit(vectors)


def label_probabilities(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add a column per diagnosis with its probability, the likeliest diagnosis and its probability.

    A diagnosis that the model was not trained on gets 0. Labels in ``rows`` play no part.
    """
    kept = [c for c in rows.columns if c != "features"]
    scored = model.transform(rows.select(F.struct(*kept).alias("row"), array_to_vector("features").alias("vec")))
    known = model.stages[0].labels
    chances = vector_to_array(F.col("probability"))
    scored = scored.select("row.*", *[(chances[known.index(d)] if d in known else F.lit(0.0)).alias(d) for d in REVIEWABLE_DIAGNOSES])
    every = F.array(*REVIEWABLE_DIAGNOSES)
    likeliest = F.element_at(F.array(*map(F.lit, REVIEWABLE_DIAGNOSES)), F.array_position(every, F.array_max(every)).cast("int"))
    return scored.withColumns({"predicted_diagnosis": likeliest, "confidence": F.array_max(every)})
