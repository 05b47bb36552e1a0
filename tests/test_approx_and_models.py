"""Approximate reports stay within their error bounds; customer models
learn something real (held-out checks at the small scale)."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fixture_rows import frame
from oracle_compare import data_dir
from tillroll.operators import approx, learning, normalize, rfm
from tillroll.operators.cleaning import non_cancelled_orders
from tillroll.sources.tables import raw_transactions

import datetime


@pytest.fixture(scope="module")
def folder(data_root):
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def raw(spark, folder):
    return raw_transactions(spark, folder)


def test_distinct_customers_by_country(raw):
    kept = non_cancelled_orders(raw).where(F.col("customer_id").isNotNull())
    exact = {r.country: r.n for r in kept.groupBy("country").agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r.country: r.approx_customers for r in approx.approx_distinct_customers_by_country(non_cancelled_orders(raw)).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[c] - exact[c]) / exact[c] for c in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_monthly_active_customers(raw):
    invoices = normalize.build_model(raw).invoices
    month = F.trunc(F.to_date("invoice_date"), "month")
    exact = {r.m: r.n for r in invoices.groupBy(month.alias("m")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r.month: r.approx_customers for r in approx.approx_monthly_active_customers(invoices).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) / exact[m] <= 0.15 for m in exact)


def test_unit_price_quantiles(raw):
    lines = normalize.build_model(raw).lines
    prices = sorted(float(r.unit_price) for r in lines.select("unit_price").collect())
    n = len(prices)
    for r in approx.approx_unit_price_quantiles(lines).collect():
        target = -(-int(r.quantile * n * 1000000) // 1000000)
        ranks = [i + 1 for i, p in enumerate(prices) if p == r.price]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters(raw):
    kept = non_cancelled_orders(raw)
    coded = kept.where(F.col("stock_code").isNotNull())
    n = coded.count()
    exact = {r.stock_code: r["count"] for r in coded.groupBy("stock_code").count().collect()}
    got = {r.stock_code: r.approx_lines for r in approx.approx_top_products(kept).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.005 * n and abs(v - exact[c]) <= 0.02 * exact[c] for c, v in got.items())


def test_approx_rfm_scores_match_exact_scores(raw):
    metrics = rfm.rfm_metrics(normalize.build_model(raw))
    exact = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in rfm.rfm_scores(metrics).collect()}
    est = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in rfm.approx_rfm_scores(metrics).collect()}
    assert est == exact


def test_repeat_purchase_model_ranks_buyers_first(raw):
    scored = learning.repeat_purchase_model(raw, datetime.datetime(2024, 9, 1), 90)
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.70


def test_kmeans_clusters_are_ordered_by_spend(raw):
    metrics = rfm.rfm_metrics(normalize.build_model(raw))
    clusters = learning.rfm_kmeans_clusters(metrics, k=4)
    assert clusters.count() == metrics.count()
    means = [r[1] for r in clusters.groupBy("cluster").agg(F.avg(F.log1p(F.col("amount_spent").cast("double")))).orderBy("cluster").collect()]
    assert means == sorted(means) and len(means) == 4


def test_spend_forecast_beats_simple_ones(spark):
    cutoff = datetime.datetime(2024, 9, 1)
    raw = raw_transactions(spark, data_dir("sf0.1"))
    totals = normalize.build_model(raw).invoice_totals()
    last_quarter = learning.purchase_features(totals, cutoff).select("customer_id", "spend_90")
    forecast = learning.customer_spend_forecast(raw, cutoff, 3).join(last_quarter, "customer_id", "full")
    errors = forecast.agg(
        F.avg(F.abs(F.col("forecast_spend") - F.col("actual_spend"))).alias("model"),
        F.avg(F.abs("actual_spend")).alias("zero"),
        F.avg(F.abs(F.col("spend_90") - F.col("actual_spend"))).alias("last"),
        F.count_if(F.col("forecast_spend").isNull() | (F.col("forecast_spend") < 0)).alias("bad"),
    ).first()
    assert errors.model < min(errors.zero, errors.last) and errors.bad == 0


def test_models_see_only_rows_before_the_cutoff(spark):
    """The second line of the made-up invoice 1 comes after the cutoff."""
    cutoff = datetime.datetime(2024, 9, 1)
    first = ("1", "A", "MUG", "2", "2024-08-31 23:59:00", "2.50", "11", "UK")
    later = ("1", "A", "MUG", "900", "2024-09-01 00:01:00", "2.50", "11", "UK")
    totals = learning._totals_before(frame(spark, [first, later]), cutoff)
    assert totals.select("line_count", "units").collect() == [(1, 2)]
    begun = frame(spark, [(*first[:3], "0", *first[4:]), later])
    features = learning._scored_features(
        normalize.build_model(begun).invoice_totals(), learning._totals_before(begun, cutoff), cutoff
    )
    assert [tuple(row[f] for f in learning.FEATURES) for row in features.collect()] == [(0.0,) * len(learning.FEATURES)]


def test_training_sample_is_bounded_and_seeded(spark):
    df = spark.range(10000)
    small = learning.training_sample(df, max_rows=1000)
    assert 700 <= small.count() <= 1300
    assert sorted(r.id for r in small.collect()) == sorted(r.id for r in learning.training_sample(df, max_rows=1000).collect())
    assert learning.training_sample(df, max_rows=20000).count() == 10000
