"""Text analytics on case subjects and descriptions."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.text import word_set
from crmlake.operators.similarity import near_duplicate_pairs
from crmlake.plans import entities as E
from crmlake.plans.inputs import current
from crmlake.session import ensure_checkpoint_dir, published_root, shared_root
from crmlake.sources.tables import publish, refuse_input_destination

log = logging.getLogger(__name__)

MIN_WORDS = 10
SIMILARITY_THRESHOLD = 0.9


def similar_case_pairs(cases: DataFrame, threshold: float = SIMILARITY_THRESHOLD, min_words: int = MIN_WORDS) -> DataFrame:
    """Pairs of current cases whose description word sets are near-identical."""
    docs = cases.select("id", word_set("description").alias("words")).where(F.size("words") >= min_words)
    pairs = near_duplicate_pairs(docs, "id", "words", threshold)
    return pairs.select(F.col("a").alias("case_a"), F.col("b").alias("case_b"), "similarity")


def run_similar_case_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return similar_case_pairs(current(spark, source_dir, E.CASES))


# Terms of a case: every word of subject and description, plus the first
# few words of each tagged with their position. Agents start a description
# with the topic ("bank link ...", "data correction ..."), and the tags let
# the model weigh those opening words apart from the same words further on.
_TERMS_SQL = (
    "SELECT *, concat("
    "transform(slice(description_tokens, 1, {lead}), (w, i) -> concat('d', i, ':', w)), "
    "transform(slice(subject_tokens, 1, {lead}), (w, i) -> concat('s', i, ':', w)), "
    "description_tokens, subject_tokens) AS terms FROM __THIS__"
)


def _with_text(cases: DataFrame) -> DataFrame:
    return cases.fillna({"subject": "", "description": ""})


def reason_pipeline(num_features: int = 1 << 16, leading_words: int = 3) -> Pipeline:
    """Words and position-tagged opening words, TF-IDF weighted, into multinomial logistic regression.

    Feature extraction is a per-row projection; IDF and the regression are
    distributed aggregations over the labelled cases.
    """
    return Pipeline(
        stages=[
            StringIndexer(inputCol="main_reason__c", outputCol="label", handleInvalid="error"),
            RegexTokenizer(inputCol="subject", outputCol="subject_tokens", pattern=r"(?U)\W+", toLowercase=True),
            RegexTokenizer(inputCol="description", outputCol="description_tokens", pattern=r"(?U)\W+", toLowercase=True),
            SQLTransformer(statement=_TERMS_SQL.format(lead=leading_words)),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def held_out(cases: DataFrame) -> F.Column:
    """Cases kept out of training to measure accuracy: case number ending in 0."""
    return F.col("casenumber").endswith("0")


def train_reason_classifier(cases: DataFrame) -> tuple[PipelineModel, float]:
    """Fit on labelled cases except the held-out ones; return the model and held-out accuracy."""
    labelled = _with_text(cases.where(F.col("main_reason__c").isNotNull()))
    model = _stored(reason_pipeline().fit(labelled.where(~held_out(labelled))), cases.sparkSession)
    # A reason that only held-out cases have has no label in the model; compared as text it is a miss.
    scored = _named_reasons(model, labelled.where(held_out(labelled)))
    result = scored.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted_reason") == F.col("main_reason__c")).alias("hits")
    ).first()
    accuracy = result["hits"] / result["n"] if result["n"] else float("nan")
    return model, accuracy


def _stored(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """The model, written to the shared folder and read again.

    A model that was just fitted holds a training summary with the session in
    it, which can't be sent to executors once the session has observed a query.
    """
    path = f"{shared_root(spark)}/case_reason_model-{uuid.uuid4().hex}"
    model.save(path)
    return PipelineModel.load(path)


def _named_reasons(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """Cases with the reason that the model gives them; their own is not looked at."""
    predicted = PipelineModel(stages=model.stages[1:]).transform(cases)
    return IndexToString(inputCol="prediction", outputCol="predicted_reason", labels=model.stages[0].labels).transform(predicted)


def predict_reasons(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """Predicted main reason for every case that has none."""
    named = _named_reasons(model, _with_text(cases.where(F.col("main_reason__c").isNull())))
    return named.select(F.col("id").alias("caseid"), "predicted_reason")


def case_reason_classifier(cases: DataFrame) -> tuple[DataFrame, float]:
    """Predictions for unlabelled cases, and the held-out accuracy of the model."""
    model, accuracy = train_reason_classifier(cases)
    return predict_reasons(model, cases), accuracy


def run_case_reason_classifier(spark: SparkSession, source_dir: str, destination_root: str | None = None) -> DataFrame:
    """Fill in missing case reasons; the held-out accuracy is logged and published."""
    ensure_checkpoint_dir(spark)
    # Training passes over the cases several times; a checkpoint keeps the
    # snapshot from being recomputed for each pass or after a lost executor.
    cases = current(spark, source_dir, E.CASES).select("id", "casenumber", "subject", "description", "main_reason__c")
    cases = cases.checkpoint()
    predictions, accuracy = case_reason_classifier(cases)
    log.info("case reason classifier held-out accuracy: %.4f", accuracy)
    root = destination_root or published_root(spark, source_dir)
    refuse_input_destination(root, [source_dir])
    metrics = spark.createDataFrame([("held_out_accuracy", float(accuracy))], "metric string, value double")
    publish(metrics, f"{root}/case_reason_classifier_metrics", files=1)
    return predictions
