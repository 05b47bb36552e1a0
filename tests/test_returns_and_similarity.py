"""Cancellations against a plain stack, running totals, ties of any ids,
similar descriptions, and reports from stored tables.  All rows are made up."""

import datetime
import itertools
import random
from collections import defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F

from fixture_rows import frame, golden
from tillroll.functions import ranking
from tillroll.operators import normalize, returns, similarity
from tillroll.operators.similarity import similar_descriptions
from tillroll.plans import jobs
from tillroll.sources import exports


def test_cancelled_units_come_off_a_stack(spark, tmp_path):
    rng = random.Random(8)
    rows = []
    for i in range(4000):
        customer = "1" if rng.random() < 0.6 else str(rng.randrange(2, 9))
        code = "A" if rng.random() < 0.7 else rng.choice("BC")
        when = f"2023-01-{rng.randrange(1, 29):02d} 0{rng.randrange(3)}:00:00"
        if rng.random() < 0.4:
            rows.append((f"C{i}", code, "X", str(-rng.randrange(1, 9)), when, "9", customer, "UK"))
        else:
            # An invoice has one customer and time, but may repeat a product at several prices.
            number = f"{i % 3000:05d}"
            rows += [(number, code, "X", str(rng.randrange(1, 9)), when, rng.choice(["1.5", "2"]), customer, "UK") for _ in range(rng.choice([1, 1, 3]))]
    first = {}
    for number, *_, when, _, customer, _ in rows:
        earliest, owner = first.get(number, (when, customer))
        first[number] = (min(earliest, when), max(owner, customer))
    events = defaultdict(list)
    for number, code, _, units, when, price, customer, _ in rows:
        if number[0] == "C":
            events[customer, code].append((when, 1, "", D(0), -int(units)))
        else:
            events[first[number][1], code].append((first[number][0], 0, number, D(price), int(units)))
    gross, back = defaultdict(D), defaultdict(lambda: [0, D(0)])
    for stack_events in events.values():
        stack = []
        for _, kind, number, price, units in sorted(stack_events):
            if kind == 0:
                stack += [(number, price)] * units
                gross[number] += units * price
            for _ in range(min(units, len(stack)) if kind else 0):
                number, price = stack.pop()
                back[number][0] += 1
                back[number][1] += price
    frame(spark, rows).repartition(5).write.parquet(str(tmp_path / "raw_transactions.parquet"))
    found = {tuple(row) for row in jobs.net_invoice_revenue(spark, str(tmp_path)).collect()}
    assert found == {(n, total, *back[n], total - back[n][1]) for n, total in gross.items()}


def test_sales_without_a_time_and_cancellations_without_a_sale(spark):
    sales = spark.createDataFrame([], "customer_id string, stock_code string, at timestamp_ntz, invoice_no string, unit_price decimal(10,2), units long")
    cancelled = spark.createDataFrame([("1", "A", datetime.datetime(2023, 1, 1), 5)], "customer_id string, stock_code string, at timestamp_ntz, units long")
    assert returns.reversed_sales(sales, cancelled).count() == 0


def test_only_sales_of_returned_products_are_put_in_order(spark, monkeypatch):
    when, asked, reversed_sales = "2023-01-01 09:00:00", [], returns.reversed_sales
    raw = frame(spark, [
        ("1", "A", "X", "2", when, "1.5", "7", "UK"), ("2", "B", "X", "2", when, "1.5", "7", "UK"), ("C3", "A", "X", "-1", when, "1.5", "7", "UK"),
    ])
    monkeypatch.setattr(returns, "reversed_sales", lambda sales, cancelled: asked.append(sales) or reversed_sales(sales, cancelled))
    found = returns.net_invoice_revenue(raw, normalize.build_model(raw)).select("invoice_no", "reversed_units").collect()
    assert sorted(map(tuple, found)) == [("1", 1), ("2", 0)]
    assert [row.stock_code for row in asked[0].collect()] == ["A"]


def test_running_totals_over_many_runs(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_LEAST_RUN", 7)
    values = [random.Random(9).randrange(-3, 20) for _ in range(500)]
    table = spark.createDataFrame(list(enumerate(values)), "id long, v long").repartition(5)
    found = ranking.running_totals(table, [F.desc("v"), F.asc("id")], "v", "place", "running", "total").orderBy("place").collect()
    total = 0
    for place, (value, number) in enumerate(sorted(((v, i) for i, v in enumerate(values)), key=lambda x: (-x[0], x[1]))):
        total += value
        assert (found[place].id, found[place].place, found[place].running, found[place].total) == (number, place, total, sum(values))


def test_approximate_tiles_split_ties_of_any_ids(spark):
    letters = "abcdefghij"
    ids = [f"{prefix}{a}{b}" for prefix in ("", "customer-number-") for a in letters for b in letters]
    table = spark.createDataFrame([(name, 1) for name in ids], "id string, v int").repartition(3)
    found = {row.id: row.tile for row in ranking.approximate_tiles(table, "id", [("tile", "v")]).collect()}
    assert [found[name] for name in sorted(ids)] == [1 + i // 40 for i in range(200)]


def test_values_too_large_to_store_have_the_right_form(spark):
    rows = [("1", "A", "X", "99999999999", "2023-01-01 00:00:00", "1", "1", "UK"), ("2", "A", "X", "1", "2023-01-01 00:00:00", "1234567890123.5", "1", "UK")]
    staged = frame(spark, rows).withColumns({"file_id": F.lit(1), "record_no": F.lit(1)})
    assert staged.where(exports.record_failure().isNotNull()).count() == 0
    typed = {row.invoice_no: row for row in exports.parse_staging_lenient(staged).collect()}
    assert (typed["1"].quantity, typed["1"].parse_ok, typed["2"].unit_price, typed["2"].parse_ok) == (None, False, None, False)


def test_similar_descriptions_match_all_pairs(spark):
    rng = random.Random(10)
    words = ["red", "RED", "crème", "CRÈME", "mug", "set", "of", "large", "small", "tin", "box", "paper"]
    rows = [(f"p{i}", rng.choice([" ", "  ", " "]).join(rng.choice(words) for _ in range(rng.randrange(1, 9)))) for i in range(300)]
    rows += [("q1", None), ("q2", " "), ("q3", " ")]
    sets = {code: {word.upper() for word in (text or "").split()} for code, text in rows}
    expected = {
        (a, b, len(x & y) / len(x | y)) for a, x in sets.items() for b, y in sets.items() if a < b and x and 100 * len(x & y) >= 80 * len(x | y)
    }
    found = similar_descriptions(spark.createDataFrame(rows, "stock_code string, description string")).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_long_and_short_descriptions_meet(spark):
    rng = random.Random(11)
    rows = []
    for i in range(60):
        words = rng.sample(range(60), rng.randrange(11, 24))
        rows += [(f"{i}-{less}", " ".join(map(str, words[less:]))) for less in range(5)]
    sets = {code: set(text.split()) for code, text in rows}
    frame = spark.createDataFrame(rows, "stock_code string, description string")
    for percent in (50, 80, 100):
        expected = {(a, b) for a, x in sets.items() for b, y in sets.items() if a < b and 100 * len(x & y) >= percent * len(x | y)}
        found = similar_descriptions(frame, percent).collect()
        assert len(found) == len(expected) and {(row.stock_code_a, row.stock_code_b) for row in found} == expected


def test_descriptions_of_common_words_meet_few_others(spark):
    # All 4,368 choices of 5 from 16 words: each word is in 1,365 of them.
    sets = list(itertools.combinations("ABCDEFGHIJKLMNOP", 5))
    ranked = spark.createDataFrame([([(1365, word) for word in words], list(words)) for words in sets], "ranked array<struct<n int, word string>>, words array<string>")
    met = similarity.meeting_keys(ranked, similarity.words_in_common(80), 80).groupBy("key").count()
    assert met.agg(F.max("count")).first()[0] == 12


def test_stored_reports_equal_their_sources(spark, tmp_path):
    golden(spark).write.parquet(str(tmp_path / "raw_transactions.parquet"))
    store, folder = str(tmp_path / "store"), str(tmp_path)
    found = {tuple(row)[:3]: row.value for row in jobs.stored_model_reports(spark, folder, store).collect()}
    assert found == {tuple(row)[:3]: row.value for row in jobs.stored_model_reports(spark, folder, store).collect()}
    size = 0
    for name, key, skipped in [
        ("revenue_trend", lambda r: r.month, {"month"}), ("rfm_summary", lambda r: r.category, {"category"}),
        ("cohort_retention", lambda r: f"{r.cohort}/{r.month_number}", {"cohort", "month_number"}),
        ("top_products", lambda r: r.stock_code, {"stock_code", "description"}),
        ("merchandise_performance", lambda r: r.stock_code, {"stock_code", "description"}),
    ]:
        for row in getattr(jobs, name)(spark, folder).collect():
            for measure, value in row.asDict().items():
                if measure not in skipped:
                    size += 1
                    assert found[name, key(row), measure] == (None if value is None else D(value))
    assert size == len(found)
