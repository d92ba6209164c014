"""A model of the first response delay, trained with Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.text import COURIER, CUSTOMER, sender_type

DELAY = "first_response_time_delay_seconds"
CATEGORICAL = ("city_code", "first_message_by", "courier_platform", "customer_platform",
               "last_message_order_stage")


def delay_features(messages: DataFrame, report: DataFrame) -> DataFrame:
    """Report rows with a delay, plus each side's app platform (the platform of its
    first message) and the UTC hour the conversation started."""
    st = sender_type("senderAppType")
    platform = F.regexp_extract("senderAppType", r"^[A-Za-z0-9_]+ (\S+)", 1)
    keyed = messages.where(F.col("orderId").isNotNull()).select(
        F.col("orderId").alias("order_id"), st.alias("st"), platform.alias("platform"),
        F.col("messageSentTime").alias("raw"))
    platforms = keyed.groupBy("order_id").agg(
        F.min(F.when(F.col("st") == COURIER, F.col("platform"))).alias("courier_platform"),
        F.min(F.when(F.col("st") == CUSTOMER, F.col("platform"))).alias("customer_platform"))
    rows = report.where(F.col(DELAY).isNotNull()).join(platforms, "order_id", "left")
    filled = [F.when(F.trim(F.col(c)) != "", F.col(c)).otherwise(F.lit("unknown")).alias(c)
              for c in CATEGORICAL]
    secs = F.unix_seconds("conversation_started_at")
    hour = F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("double")
    return rows.select("order_id", *filled, hour.alias("start_hour"),
                       F.col(DELAY).cast("double").alias("label"))


def split_by_order(df: DataFrame, test_share: float = 0.2, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Deterministic train / test split by a hash of the order id."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(1000))
    cut = int(test_share * 1000)
    return df.where(u >= cut), df.where(u < cut)


def response_delay_model(messages: DataFrame, report: DataFrame, max_iter: int = 20) -> DataFrame:
    """Train gradient-boosted trees on 80% of orders and report held-out accuracy next to
    predict-the-mean and predict-the-median baselines: one row per model with rmse,
    mae, r2 and row counts."""
    data = delay_features(messages, report)
    train, test = split_by_order(data)
    train = train.persist()
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                                outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["start_hour"],
                                  outputCol="features"))
    # Delays are heavy-tailed: fit log(1 + delay) and map predictions back to seconds.
    stages.append(GBTRegressor(featuresCol="features", labelCol="log_label", maxIter=max_iter,
                               maxDepth=5, seed=11, predictionCol="log_prediction"))
    model = Pipeline(stages=stages).fit(train.withColumn("log_label", F.log1p("label")))
    scored = model.transform(test).withColumn("prediction", F.expm1("log_prediction"))
    mean = train.agg(F.avg("label")).scalar()
    median = train.agg(F.percentile_approx("label", 0.5, 10000)).scalar()
    spark = messages.sparkSession
    rows = []
    n_train, n_test = train.count(), test.count()
    for name, frame in (("gbt_log_delay", scored),
                        ("mean_baseline", test.withColumn("prediction", mean)),
                        ("median_baseline", test.withColumn("prediction", median.cast("double")))):
        metrics = {m: RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName=m)
                   .evaluate(frame) for m in ("rmse", "mae", "r2")}
        rows.append((name, metrics["rmse"], metrics["mae"], metrics["r2"], n_train, n_test))
    train.unpersist()
    return spark.createDataFrame(rows, "model string, rmse double, mae double, r2 double, "
                                       "train_rows bigint, test_rows bigint")
