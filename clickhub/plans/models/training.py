"""Training cutoff and binary classifier shared by the models."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from clickhub.sources.scratch import materialize, create_scratch_folder

# Train/test cutoff: models are trained on earlier data and evaluated on later data.
TRAINING_END = datetime(2024, 3, 4)

_NUM_HASHED_FEATURES = 1 << 12


def add_predicted_probability(
    examples: DataFrame, features: Sequence[str], label: str, is_training: Column
) -> DataFrame:
    """Fit a logistic regression on the training rows and add the predicted probability as ``score``.

    String features are hashed to avoid collecting a vocabulary. If the training set has fewer than
    two classes, every row gets the smoothed base rate.
    """
    examples = materialize(examples).withColumn("_label", col(label).cast("double"))
    num_rows, num_positives = (
        examples.where(is_training).agg(count("*"), count_if(label)).first()
    )
    if num_positives in (0, num_rows):
        return examples.withColumn(
            "score", lit((num_positives + 1) / (num_rows + 2))
        ).drop("_label")

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="_x", numFeatures=_NUM_HASHED_FEATURES
    )
    vectors = hasher.transform(examples)
    # Without standardization, the L2 penalty is a unit prior on each weight, which shrinks rare features.
    model = LogisticRegression(
        featuresCol="_x",
        labelCol="_label",
        regParam=1 / num_rows,
        standardization=False,
        maxIter=25,
    ).fit(vectors.where(is_training))
    # Save and reload: a newly fitted model references its session, which can break task serialization.
    path = f"{create_scratch_folder(examples.sparkSession, 'model')}/model"
    model.save(path)
    model = LogisticRegressionModel.load(path)
    score = vector_to_array(col("probability"))[1].alias("score")
    return model.transform(vectors).select(*examples.columns, score).drop("_label")
