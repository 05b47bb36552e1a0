"""Constraint audits find injected violations; dependency measures."""

from fixture_rows import GOLDEN_ROWS, frame
from tillroll.operators import normalize, quality
from tillroll.operators.cleaning import non_cancelled_orders


def test_audit_of_clean_model_is_empty(spark):
    model = normalize.build_model(frame(spark, GOLDEN_ROWS))
    lines = normalize.assign_line_ids(model.lines)
    audit = quality.constraint_violations(model.products, model.customers, model.invoices, lines)
    assert audit.count() == 20
    assert sum(r.violations for r in audit.collect()) == 0


def test_injected_violations_are_counted(spark):
    products = spark.createDataFrame([("A", "MUG"), ("A", "MUG 2"), (None, "X"), ("B" * 21, "LONG")],
                                     "stock_code string, description string")
    customers = spark.createDataFrame([("11", None), ("12", "UK")], "customer_id string, country string")
    invoices = spark.createDataFrame([("1", None, "11"), ("2", None, "77")],
                                     "invoice_no string, invoice_date timestamp_ntz, customer_id string")
    lines = spark.createDataFrame([(1, "1", "A", 1, None), (1, "9", "ZZ", None, None)],
                                  "line_id long, invoice_no string, stock_code string, quantity int, unit_price decimal(10,2)")
    got = {(r.table_name, r.constraint_name): r.violations
           for r in quality.constraint_violations(products, customers, invoices, lines).collect()}
    assert got[("products", "stock_code_primary_key")] == 2
    assert got[("products", "stock_code_length")] == 1
    assert got[("customers", "country_not_null")] == 1
    assert got[("invoices", "invoice_date_not_null")] == 2
    assert got[("invoices", "customer_id_foreign_key")] == 1
    assert got[("invoice_lines", "line_id_primary_key")] == 1
    assert got[("invoice_lines", "invoice_no_foreign_key")] == 1
    assert got[("invoice_lines", "stock_code_foreign_key")] == 1
    assert got[("invoice_lines", "quantity_not_null")] == 1
    assert got[("invoice_lines", "unit_price_not_null")] == 2


def test_dependencies(spark):
    kept = non_cancelled_orders(frame(spark, GOLDEN_ROWS))
    got = {r.dependency: (r.keys_checked, r.keys_violating) for r in quality.dependency_violations(kept).collect()}
    assert got == {
        "stock_code -> description": (5, 2),
        "customer_id -> country": (8, 1),
        "invoice_no -> invoice_date, customer_id": (16, 1),
        "invoice_no, stock_code -> quantity, unit_price": (16, 0),
    }
