"""A payment failure model: the chance that a sale's payment fails.

Trained with Spark MLlib on the loaded sales: categorical attributes are
indexed and one-hot encoded (unseen and missing values get their own
slot), quantity is kept as a number, and a logistic regression learns the
failure odds. The fitted pipeline is saved so new messages can be scored
with the same encoding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.measures import distinct_orders
from shopstream.plans.stream_jobs import message_stream, run_to_end
from shopstream.session import checkpoint_root, scratch_path
from shopstream.sources.tables import read_table
from shopstream.streaming.ingest import ARRIVAL_ORDER
from shopstream.streaming.scoring import read_scores, start_scoring

CATEGORICAL = ["payment_type", "country", "product_category", "ecommerce_website_name"]
INPUTS = [*CATEGORICAL, "qty"]


def inputs(sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """What the model judges an order by: categorical attributes as text (null as its own value) and qty."""
    return sales.select(
        "order_id",
        *keep,
        *[F.coalesce(F.col(c), F.lit("<none>")).alias(c) for c in CATEGORICAL],
        F.coalesce(F.col("qty"), F.lit(0)).cast("double").alias("qty"),
    )


def features(sales: DataFrame) -> DataFrame:
    """The model's inputs and the label to learn."""
    labelled = sales.withColumn("label", F.when(~F.col("payment_txn_success"), 1.0).otherwise(0.0))
    return inputs(labelled, ["label"])


def failure_pipeline() -> Pipeline:
    indexed = [f"{c}_ix" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=[*encoded, "qty"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=50),
        ]
    )


def score(model: PipelineModel, sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each sale's order id, its ``keep`` columns and its predicted chance of a failed payment."""
    scored = model.transform(inputs(sales, keep))
    return scored.select("order_id", *keep, vector_to_array("probability")[1].alias("fail_prob"))


def learn(orders: DataFrame, model_path: str) -> PipelineModel:
    """Learn from one row per order, save the model and return it as it was saved."""
    failure_pipeline().fit(orders).write().save(model_path)
    return PipelineModel.load(model_path)


def payment_failure_model(
    spark: SparkSession, tables_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train on orders whose id is not a multiple of 5, save the model, score the others.

    Without orders to learn from there is no row.
    """
    columns = [*CATEGORICAL, "qty", "payment_txn_success"]
    orders = distinct_orders(read_table(spark, tables_dir, "sale_ledger"), columns)
    # The de-duplicated inputs feed the indexer fit, the regression fit and the
    # scoring pass; writing them once to the checkpoint folder scans and
    # shuffles the ledger once instead of three times.
    checkpoint_root(spark)
    known = features(orders).checkpoint(eager=True)
    held_out = F.col("order_id") % 5 == 0
    if known.where(~held_out).isEmpty():
        return spark.createDataFrame([], "order_id bigint, fail_prob double")
    model = learn(known.where(~held_out), model_path or scratch_path(spark, "failure-model"))
    scored = model.transform(known.where(held_out))
    return scored.select("order_id", vector_to_array("probability")[1].alias("fail_prob"))


def score_incoming_payments(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Learn from the stored sales which payments fail, and score new orders as their messages arrive.

    Returns one row per valid order of the bus that the stored sales lack.
    The model is saved in ``work_dir``; a later call goes on from there if it
    is given that folder and the saved model's path.
    """
    work = work_dir or scratch_path(spark, "payment-scores")
    ledger = read_table(spark, tables_dir, "sale_ledger")
    if model_path:
        model = PipelineModel.load(model_path)
    else:
        checkpoint_root(spark)
        known = features(distinct_orders(ledger, [*INPUTS, "payment_txn_success"])).checkpoint(eager=True)
        if known.isEmpty():
            raise ValueError("no stored sales to learn from")
        model = learn(known, f"{work}/model")

    def scored(orders: DataFrame) -> DataFrame:
        return score(model, orders, ARRIVAL_ORDER)

    run_to_end(start_scoring(message_stream(spark, tables_dir), scored, INPUTS, ledger, f"{work}/scores", f"{work}/checkpoint"))
    return read_scores(spark, f"{work}/scores")
