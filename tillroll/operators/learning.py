"""Customer models on Spark ML: repeat-purchase probability, spend
forecast and k-means clusters on RFM metrics.

Features are per-customer aggregates of invoice totals as of a cutoff,
built with DataFrame aggregations.  Supervised models are trained on an
earlier cutoff (features before it, outcome in the window after it, both
before the scoring cutoff) and then applied to features at the scoring
cutoff, so nothing at or after the scoring cutoff is used.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY_TYPE
from tillroll.operators.normalize import build_model
from tillroll.session import checkpointed

# The purchase classifier is fitted on at most this many customers (a seeded
# random sample); every customer is still scored.
MAX_TRAINING_ROWS = 2_000_000

FEATURES = (
    "log_recency",
    "log_frequency",
    "log_monetary",
    "log_tenure",
    "recent_90",
    "recent_180",
    "log_basket",
    "active_months",
    "spend_90",
    "spend_180",
    "spend_per_day",
)


def _ts(value: _dt.datetime) -> F.Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def purchase_features(totals: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Per customer with valid lines before ``cutoff``: recency, frequency,
    spend, tenure, recent activity and basket size (log-scaled)."""
    before = totals.where((F.col("line_count") > 0) & (F.col("invoice_date") < _ts(cutoff)))
    days_ago = F.datediff(F.to_date(_ts(cutoff)), F.to_date("invoice_date"))
    per_customer = before.groupBy("customer_id").agg(
        F.min(days_ago).alias("recency"),
        F.max(days_ago).alias("tenure"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue").cast("double").alias("monetary"),
        F.count(F.when(days_ago <= 90, 1)).alias("recent_90"),
        F.count(F.when(days_ago <= 180, 1)).alias("recent_180"),
        F.count_distinct(F.trunc(F.to_date("invoice_date"), "month")).alias("active_months"),
        F.sum(F.when(days_ago <= 90, F.col("revenue")).otherwise(0)).cast("double").alias("spend_90"),
        F.sum(F.when(days_ago <= 180, F.col("revenue")).otherwise(0)).cast("double").alias("spend_180"),
    )
    return per_customer.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        F.log1p("recency").alias("log_recency"),
        F.log1p("frequency").alias("log_frequency"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("log_monetary"),
        F.log1p("tenure").alias("log_tenure"),
        F.col("recent_90").cast("double").alias("recent_90"),
        F.col("recent_180").cast("double").alias("recent_180"),
        F.log1p(F.greatest(F.col("monetary") / F.col("frequency"), F.lit(0.0))).alias("log_basket"),
        F.col("active_months").cast("double").alias("active_months"),
        "spend_90",
        "spend_180",
        (F.col("monetary") / (F.col("tenure") + 1)).alias("spend_per_day"),
    )


def _totals_before(raw: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Invoice totals as they stood at ``cutoff``, from the rows dated before
    it alone: an invoice begun earlier may go on after it."""
    return build_model(raw.where(F.col("invoice_date") < cutoff.strftime("%Y-%m-%d %H:%M:%S"))).invoice_totals()


def _scored_features(totals: DataFrame, history: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Features from ``history`` for each customer of an invoice with valid
    lines begun before ``cutoff``; zeros where all those lines are later."""
    begun = totals.where((F.col("line_count") > 0) & (F.col("invoice_date") < _ts(cutoff)))
    features = purchase_features(history, cutoff)
    return begun.select("customer_id").distinct().join(features, "customer_id", "left").fillna(0.0, list(FEATURES))


def _bought_between(invoices: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    window = invoices.where((F.col("invoice_date") >= _ts(start)) & (F.col("invoice_date") < _ts(end)))
    return window.select("customer_id").distinct().withColumn("_bought", F.lit(1))


def _labelled(features: DataFrame, invoices: DataFrame, start: _dt.datetime, days: int) -> DataFrame:
    bought = _bought_between(invoices, start, start + _dt.timedelta(days=days))
    return features.join(bought, "customer_id", "left").withColumn(
        "label", F.coalesce(F.col("_bought"), F.lit(0)).cast("int")
    ).drop("_bought")


def training_sample(df: DataFrame, max_rows: int = MAX_TRAINING_ROWS, seed: int = 29) -> DataFrame:
    """A seeded Bernoulli sample of about ``max_rows`` rows (all rows of a
    smaller table) to fit a model on; scoring still covers every row."""
    total = df.count()
    if total <= max_rows:
        return df
    return df.sample(withReplacement=False, fraction=max_rows / total, seed=seed)


def _assembler() -> list:
    return [
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw_features"),
        StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True),
    ]


def repeat_purchase_model(
    raw: DataFrame, cutoff: _dt.datetime, horizon_days: int = 90, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Probability that each customer with valid lines before ``cutoff``
    buys again (has an invoice) within ``horizon_days`` after it, with the
    observed label.  A logistic regression is trained on the same question
    asked ``horizon_days`` earlier."""
    totals = checkpointed(build_model(raw).invoice_totals())
    history = checkpointed(_totals_before(raw, cutoff))
    train_cutoff = cutoff - _dt.timedelta(days=horizon_days)
    earlier = purchase_features(_totals_before(raw, train_cutoff), train_cutoff)
    train = _labelled(earlier, history, train_cutoff, horizon_days)
    classifier = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    fitted = Pipeline(stages=[*_assembler(), classifier]).fit(training_sample(train, max_training_rows))
    scoring = _labelled(_scored_features(totals, history, cutoff), totals, cutoff, horizon_days)
    scored = fitted.transform(scoring)
    return scored.select(
        "customer_id",
        "label",
        vector_to_array("probability").getItem(1).alias("probability"),
    )


def _spend_between(totals: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    window = totals.where(
        (F.col("line_count") > 0) & (F.col("invoice_date") >= _ts(start)) & (F.col("invoice_date") < _ts(end))
    )
    return window.groupBy("customer_id").agg(F.sum("revenue").alias("_spend"))


def _add_months(value: _dt.datetime, months: int) -> _dt.datetime:
    month = value.month - 1 + months
    year = value.year + month // 12
    return value.replace(year=year, month=month % 12 + 1)


def customer_spend_forecast(raw: DataFrame, cutoff: _dt.datetime, months: int = 3) -> DataFrame:
    """Forecast each customer's spend in the ``months`` after ``cutoff``
    from its history before it, with the observed spend for evaluation.
    Gradient-boosted trees learn the spend from the same features one
    horizon earlier (squared loss, so forecasts estimate the mean)."""
    totals = checkpointed(build_model(raw).invoice_totals())
    history = checkpointed(_totals_before(raw, cutoff))
    train_cutoff = _add_months(cutoff, -months)

    def with_target(features: DataFrame, totals: DataFrame, start: _dt.datetime) -> DataFrame:
        spend = _spend_between(totals, start, _add_months(start, months))
        joined = features.join(spend, "customer_id", "left")
        return joined.withColumn("_actual", F.coalesce(F.col("_spend"), F.lit(0)).cast(MONEY_TYPE)).withColumn(
            "label", F.col("_actual").cast("double")
        )

    regressor = GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, seed=17)
    earlier = purchase_features(_totals_before(raw, train_cutoff), train_cutoff)
    training = checkpointed(with_target(earlier, history, train_cutoff))
    fitted = Pipeline(stages=[*_assembler(), regressor]).fit(training)
    scored = fitted.transform(with_target(_scored_features(totals, history, cutoff), totals, cutoff))
    return scored.select(
        "customer_id",
        F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 2).alias("forecast_spend"),
        F.col("_actual").alias("actual_spend"),
    )


def rfm_kmeans_clusters(metrics: DataFrame, k: int = 4, seed: int = 23) -> DataFrame:
    """Cluster customers on log recency, frequency and spend with k-means.

    Clusters are renumbered 1..k by ascending mean spend so that
    the labels read like value tiers; the per-cluster means (k rows) are
    broadcast back.
    """
    features = checkpointed(
        metrics.select(
            "customer_id",
            "recency",
            "invoice_count",
            "amount_spent",
            F.log1p("recency").alias("r"),
            F.log1p("invoice_count").alias("f"),
            F.log1p(F.greatest(F.col("amount_spent").cast("double"), F.lit(0.0))).alias("m"),
        )
    )
    stages = [
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=50),
    ]
    clustered = Pipeline(stages=stages).fit(features).transform(features)
    order = clustered.groupBy("_cluster").agg(F.avg("m").alias("_spend"))
    ranked = order.select(
        "_cluster",
        F.row_number().over(Window.orderBy("_spend", "_cluster")).alias("cluster"),
    )
    return clustered.join(F.broadcast(ranked), "_cluster").select(
        "customer_id", "recency", "invoice_count", "amount_spent", F.col("cluster").cast("int").alias("cluster")
    )
