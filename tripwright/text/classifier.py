"""Binary spam classifier on SMS texts.

Messages are split 70/30 by a seeded hash of their text and label, so a text
resent under a new id always lands on the same side and cannot leak from
train into test. Texts become term counts over the vocabulary fitted on the
training messages, and a logistic regression predicts spam.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.ml.features import split_of
from tripwright.text.vocabulary import build_vocabulary, terms


def split_messages(messages: DataFrame) -> DataFrame:
    usable = messages.where(F.col("sms").isNotNull())
    return usable.withColumn("split", split_of(F.col("sms"), F.col("spam")))


def train_and_evaluate(messages: DataFrame) -> DataFrame:
    """One row: train and test sizes, test accuracy and majority accuracy."""
    data = split_messages(messages).withColumn("tokens", terms(F.col("sms")))
    train = data.where(F.col("split") == "train").persist()
    test = data.where(F.col("split") == "test")
    try:
        vocab = [r["term"] for r in build_vocabulary(train).orderBy("term_id").collect()]
        vectorizer = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="tf")
        fitted = LogisticRegression(
            featuresCol="tf", labelCol="spam", regParam=0.01, maxIter=50
        ).fit(vectorizer.transform(train).withColumn("spam", F.col("spam").cast("double")))
        counts = train.agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("spam")).alias("pos")
        ).first()
        majority = 1 if counts["pos"] * 2 > counts["n"] else 0
        scored = fitted.transform(vectorizer.transform(test))
        result = scored.agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg((F.col("prediction") == F.col("spam")).cast("double")).alias("accuracy"),
            F.avg((F.col("spam") == F.lit(majority)).cast("double")).alias("majority_accuracy"),
        ).first()
    finally:
        train.unpersist()
    spark = messages.sparkSession
    return spark.createDataFrame(
        [(counts["n"], result["n_test"], result["accuracy"], result["majority_accuracy"])],
        "n_train long, n_test long, accuracy double, majority_accuracy double",
    )
