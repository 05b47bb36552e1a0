"""Product recommendations: what may be recommended, and how well it is chosen."""

import datetime
import os

from fixture_rows import frame, golden
from tillroll.operators.normalize import build_model
from tillroll.operators.products import merchandise_lines
from tillroll.operators.recommendations import product_recommendations
from tillroll.sources.tables import raw_transactions

CUTOFF = datetime.datetime(2024, 9, 1)


def chosen(frame_of_rows):
    found = {}
    for row in frame_of_rows.orderBy("customer_id", "rank").collect():
        found.setdefault(row.customer_id, []).append(row.stock_code)
        assert row.rank == len(found[row.customer_id])
    return found


def test_recommends_every_product_left_when_few_exist(spark):
    """The made-up export has three products besides postage with a known buyer."""
    found = chosen(product_recommendations(build_model(golden(spark)), CUTOFF))
    bought = {"11": "AB", "12": "B", "13": "A", "14": "A", "15": "P", "16": "B", "17": "A"}
    assert {customer: sorted(codes) for customer, codes in found.items()} == {
        customer: sorted(set("ABP") - set(codes)) for customer, codes in bought.items()
    }
    assert chosen(product_recommendations(build_model(frame(spark, [])), CUTOFF)) == {}


def test_chosen_products_sell_about_as_well_as_the_most_popular(spark):
    model = build_model(raw_transactions(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01"))
    before, after, buyers = {}, {}, {}
    for row in merchandise_lines(model).join(model.invoices, "invoice_no").select("customer_id", "stock_code", "invoice_date").distinct().collect():
        (before if row.invoice_date < CUTOFF else after).setdefault(row.customer_id, set()).add(row.stock_code)
    for codes in before.values():
        for code in codes:
            buyers[code] = buyers.get(code, 0) + 1
    popular = sorted(buyers, key=lambda code: (-buyers[code], code))
    found = chosen(product_recommendations(model, CUTOFF))
    assert found.keys() == before.keys()
    shares = []
    for choice in (found, {c: [code for code in popular if code not in codes][:10] for c, codes in before.items()}):
        assert all(len(set(codes)) == min(10, len(popular) - len(before[c])) and not before[c] & set(codes) for c, codes in choice.items())
        hits = [code in after[c] for c, codes in choice.items() if c in after for code in codes]
        shares.append(sum(hits) / len(hits))
    assert shares[0] >= 0.8 * shares[1]
