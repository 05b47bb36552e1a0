"""Reference SQL (DuckDB dialect) stating what each report returns.

Each constant is a self-contained query over the export tables registered
as views under their own names (``raw_transactions``, ...).  The tests run
them in DuckDB and compare with the Spark operators, so these texts favour
plain, obviously-correct SQL over speed.  Money is rounded once, half away
from zero, from exact integers, the same rule as ``functions.money``.
"""

from __future__ import annotations


def _ratio2(n: str, d: str, scale: int = 0) -> str:
    """n / d rounded half away from zero to 2 places, exact, NULL for d = 0."""
    f = 10 ** scale
    N = f"CAST(({n}) * {f} AS HUGEINT)"
    D = f"CAST(({d}) * {f} AS HUGEINT)"
    return (
        f"(CASE WHEN {D} = 0 OR {D} IS NULL THEN NULL ELSE CAST("
        f"sign({N}) * sign({D}) * ((200 * abs({N}) + abs({D})) // (2 * abs({D}))) AS DECIMAL(38,0))"
        f" * CAST(0.01 AS DECIMAL(3,2)) END)"
    )


def _money(x: str) -> str:
    return f"CAST(ROUND({x}, 2) AS DECIMAL(38,2))"


KEPT_CTE = """kept AS (
  SELECT * FROM raw_transactions
  WHERE invoice_no IS NOT NULL AND NOT starts_with(invoice_no, 'C'))"""

TYPED_KEPT_CTE = KEPT_CTE + """,
tk AS (
  SELECT *, CAST(quantity AS INTEGER) AS qty, CAST(unit_price AS DECIMAL(18,6)) AS price,
         CAST(invoice_date AS TIMESTAMP) AS ts
  FROM kept)"""


# ---- profiling -------------------------------------------------------------

NON_CANCELLED_ORDERS_SQL = f"WITH {KEPT_CTE} SELECT * FROM kept"

CANCELLATION_COUNT_SQL = """
SELECT count(*) AS number_of_cancelled_orders FROM raw_transactions
WHERE starts_with(invoice_no, 'C')"""

TOP_STOCK_CODES_SQL = f"""
WITH {KEPT_CTE}
SELECT stock_code, count(*) AS number_of_successful_sales FROM kept
GROUP BY stock_code ORDER BY number_of_successful_sales DESC, stock_code ASC NULLS LAST LIMIT 10"""

CANCEL_ONLY_CUSTOMERS_SQL = f"""
WITH {KEPT_CTE}
SELECT count(DISTINCT r.customer_id) AS number_of_unique_customers_not_successful_sales
FROM raw_transactions r
WHERE r.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.customer_id = r.customer_id)"""

NEGATIVE_QUANTITY_COUNT_SQL = f"""
WITH {TYPED_KEPT_CTE}
SELECT count(*) FILTER (WHERE qty < 0) AS negative_quantity_stock_count FROM tk"""

NON_POSITIVE_PRICE_COUNT_SQL = f"""
WITH {TYPED_KEPT_CTE}
SELECT count(*) FILTER (WHERE price <= 0) AS non_positive_unit_price_count FROM tk"""

UNIT_PRICE_STATS_SQL = f"""
WITH {TYPED_KEPT_CTE}
SELECT {_ratio2('sum(price)', 'count(*)', 6)} AS average_unit_price,
       max(price) AS maximum_unit_price, min(price) AS minimum_unit_price
FROM tk WHERE customer_id IS NOT NULL AND price > 0 AND country != 'Unspecified'"""

UNSPECIFIED_COUNTRY_CUSTOMERS_SQL = f"""
WITH {KEPT_CTE}
SELECT count(DISTINCT customer_id) AS unique_customers_unspecified_country
FROM kept WHERE country = 'Unspecified'"""

_COUNTRY_BREAKDOWN = """
WITH {ctes}
SELECT count(*) AS number_of_orders, CAST(sum(qty) AS BIGINT) AS quantity,
       {revenue} AS total_revenue, {avg} AS average_unit_price,
       max(price) AS maximum_unit_price, min(price) AS minimum_unit_price, country
FROM tk WHERE customer_id IS NOT NULL AND price > 0 AND qty > 0 {extra}
GROUP BY country ORDER BY total_revenue DESC, country ASC NULLS LAST"""

COUNTRY_BREAKDOWN_SQL = _COUNTRY_BREAKDOWN.format(
    ctes=TYPED_KEPT_CTE, revenue=_money("sum(qty * price)"), avg=_ratio2("sum(price)", "count(*)", 6), extra=""
)

COUNTRY_BREAKDOWN_GEOGRAPHIC_SQL = _COUNTRY_BREAKDOWN.format(
    ctes=TYPED_KEPT_CTE,
    revenue=_money("sum(qty * price)"),
    avg=_ratio2("sum(price)", "count(*)", 6),
    extra="AND country != 'Unspecified'",
)

DUPLICATE_KEYS_SQL = f"""
WITH {KEPT_CTE}
SELECT invoice_no, stock_code, count(*) AS count FROM kept
GROUP BY invoice_no, stock_code HAVING count(*) > 1
ORDER BY invoice_no, stock_code ASC NULLS LAST LIMIT 10"""

DUPLICATE_LINE_INVOICES_SQL = f"""
WITH {KEPT_CTE},
pairs AS (SELECT invoice_no, stock_code, count(*) AS n FROM kept
          GROUP BY invoice_no, stock_code HAVING count(*) > 1)
SELECT count(*) AS repeated_pairs, count(DISTINCT invoice_no) AS invoices_with_repeats,
       CAST(coalesce(sum(n) - count(*), 0) AS BIGINT) AS surplus_lines FROM pairs"""

QUALITY_PROFILE_REPORT_SQL = f"""
WITH {TYPED_KEPT_CTE}
SELECT
  (SELECT count(*) FROM raw_transactions) AS total_rows,
  (SELECT count(*) FROM raw_transactions WHERE starts_with(invoice_no, 'C')) AS cancelled_lines,
  (SELECT count(*) FROM raw_transactions WHERE customer_id IS NULL) AS missing_customer_rows,
  (SELECT count(*) FROM raw_transactions WHERE customer_id IS NOT NULL) AS filled_customer_rows,
  (SELECT count(DISTINCT customer_id) FROM raw_transactions) AS unique_customers,
  (SELECT count(DISTINCT customer_id) FROM kept) AS unique_customers_kept,
  (SELECT count(DISTINCT customer_id) FROM raw_transactions r WHERE customer_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.customer_id = r.customer_id)) AS cancel_only_customers,
  (SELECT count(*) FROM tk WHERE qty < 0) AS negative_quantity_lines,
  (SELECT count(*) FROM tk WHERE price <= 0) AS non_positive_price_lines,
  (SELECT count(DISTINCT customer_id) FROM kept WHERE country = 'Unspecified') AS unspecified_country_customers,
  (SELECT count(*) FROM (SELECT 1 FROM kept GROUP BY invoice_no, stock_code HAVING count(*) > 1))
     AS repeated_invoice_stock_keys"""

DESCRIPTION_VARIANT_GROUPS_SQL = f"""
WITH {KEPT_CTE}
SELECT stock_code, count(DISTINCT description) AS raw_variants,
       count(DISTINCT upper(trim(regexp_replace(description, '\\s+', ' ', 'g')))) AS normalised_variants,
       count(*) AS lines
FROM kept WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY stock_code"""

CANCELLATION_RATE_BY_MONTH_SQL = f"""
SELECT month, lines, cancelled_lines, {_ratio2('100 * cancelled_lines', 'lines')} AS cancelled_share
FROM (
  SELECT CAST(date_trunc('month', CAST(invoice_date AS TIMESTAMP)) AS DATE) AS month,
         count(*) AS lines, count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS cancelled_lines
  FROM raw_transactions WHERE invoice_no IS NOT NULL GROUP BY 1)
ORDER BY month"""

# ---- analytics -------------------------------------------------------------


DEPENDENCY_VIOLATIONS_SQL = f"""
WITH {KEPT_CTE},
d2 AS (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT customer_id, country FROM kept
       WHERE customer_id IS NOT NULL) GROUP BY customer_id),
d3 AS (SELECT invoice_no, count(*) AS n FROM (SELECT DISTINCT invoice_no, invoice_date, customer_id FROM kept)
       GROUP BY invoice_no),
d4 AS (SELECT invoice_no, stock_code, count(*) AS n FROM (
         SELECT DISTINCT invoice_no, stock_code, quantity, unit_price FROM kept WHERE stock_code IS NOT NULL)
       GROUP BY invoice_no, stock_code)
SELECT 'stock_code -> description' AS dependency, count(*) AS keys_checked,
       count(*) FILTER (WHERE n > 1) AS keys_violating FROM
  (SELECT stock_code, count(*) AS n FROM (SELECT DISTINCT stock_code, description FROM kept
   WHERE stock_code IS NOT NULL) GROUP BY stock_code)
UNION ALL SELECT 'customer_id -> country', count(*), count(*) FILTER (WHERE n > 1) FROM d2
UNION ALL SELECT 'invoice_no -> invoice_date, customer_id', count(*), count(*) FILTER (WHERE n > 1) FROM d3
UNION ALL SELECT 'invoice_no, stock_code -> quantity, unit_price', count(*), count(*) FILTER (WHERE n > 1) FROM d4"""

CONFORM_STAGING_SQL = "SELECT * FROM raw_transactions"


STREAMING_MONTHLY_REVENUE_SQL = f"""
WITH {TYPED_KEPT_CTE}
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS units,
       {_money('sum(qty * price)')} AS revenue
FROM tk WHERE customer_id IS NOT NULL AND qty > 0 AND price > 0 GROUP BY 1"""

STREAMING_CANCELLATION_MONITOR_SQL = f"""
SELECT CAST(CAST(invoice_date AS TIMESTAMP) AS DATE) AS day, count(*) AS cancelled_lines,
       count(DISTINCT invoice_no) AS cancelled_invoices,
       {_money('sum(-CAST(quantity AS INTEGER) * CAST(unit_price AS DECIMAL(18,6)))')} AS cancelled_value
FROM raw_transactions WHERE starts_with(invoice_no, 'C') GROUP BY 1"""

STREAMING_FIRST_PURCHASE_SQL = f"""
WITH {TYPED_KEPT_CTE},
f AS (SELECT customer_id, min(ts) AS first_purchase_at FROM tk
      WHERE customer_id IS NOT NULL AND ts IS NOT NULL GROUP BY customer_id)
SELECT f.customer_id, f.first_purchase_at, min(t.invoice_no) AS first_invoice_no,
       strftime(f.first_purchase_at, '%Y-%m') AS cohort
FROM f JOIN tk t ON t.customer_id = f.customer_id AND t.ts = f.first_purchase_at
GROUP BY f.customer_id, f.first_purchase_at"""

STREAMING_RFM_STATE_SQL = f"""
WITH {TYPED_KEPT_CTE}
SELECT customer_id, max(ts) AS last_purchase_at, count(DISTINCT invoice_no) AS invoice_count,
       CAST(sum(ROUND(qty * price, 2)) AS DECIMAL(38,2)) AS amount_spent
FROM tk WHERE customer_id IS NOT NULL AND qty > 0 AND price > 0 GROUP BY customer_id"""

STREAMING_DUPLICATE_LINE_DROP_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       count(*) AS copies
FROM raw_transactions GROUP BY ALL"""


CUSTOMER_COUNTRY_CHANGES_SQL = f"""
WITH {TYPED_KEPT_CTE},
c AS (SELECT customer_id, CAST(year(ts) AS INTEGER) AS year, country, count(*) AS n FROM tk
      WHERE customer_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
u AS (SELECT customer_id, year, country FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, year ORDER BY n DESC, country ASC NULLS LAST) AS rn
        FROM c) WHERE rn = 1),
l AS (SELECT *, lag(year) OVER (PARTITION BY customer_id ORDER BY year) AS previous_year,
             lag(country) OVER (PARTITION BY customer_id ORDER BY year) AS previous_country FROM u)
SELECT customer_id, previous_year, previous_country, year, country FROM l
WHERE previous_year IS NOT NULL AND country IS DISTINCT FROM previous_country"""
