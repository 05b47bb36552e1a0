"""Validation of the clean tables and of the dependencies behind them.

``constraint_violations`` audits declared keys, references, NOT NULL
columns and text lengths (Parquet tables cannot enforce them);
``dependency_violations`` measures how far the functional dependencies
behind the schema hold in the kept export lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared text lengths of the clean tables.
STOCK_CODE_LENGTH = 20
CUSTOMER_ID_LENGTH = 10
INVOICE_NO_LENGTH = 20

# Functional dependencies of the export, left side -> right side.
DEPENDENCIES = (
    (("stock_code",), ("description",)),
    (("customer_id",), ("country",)),
    (("invoice_no",), ("invoice_date", "customer_id")),
    (("invoice_no", "stock_code"), ("quantity", "unit_price")),
)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _longer_than(col: str, limit: int) -> Column:
    return F.length(col) > limit


def _orphans(child: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """Rows of ``child`` whose non-NULL reference has no row in ``parent``.

    References are counted per key before the anti join (partial
    aggregation), so a key held by a large share of the child rows reaches
    the join as one row."""
    per_key = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    missing = per_key.join(parent.select(key), key, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("v"))


def _table_audit(df: DataFrame, table: str, key: str, key_check: str | None, row_checks: dict[str, Column]) -> DataFrame:
    """Primary-key and row-level checks of one table in one aggregation.

    Rows are counted per key together with the rows failing each row
    check; the key violations (NULL keys plus rows beyond the first of a
    repeated key) and the row-check totals then come from the per-key
    table, so the table is read once.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[_count_if(cond).alias(name) for name, cond in row_checks.items()],
    )
    totals = {
        key_check: F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(F.col("_n") - 1)),
        **{name: F.sum(name) for name in row_checks},
    }
    one_row = per_key.agg(*[F.coalesce(v, F.lit(0)).cast("long").alias(n) for n, v in totals.items()])
    return one_row.unpivot([], list(totals), "constraint_name", "violations").select(
        F.lit(table).alias("table_name"), "constraint_name", "violations"
    )


def _rows(table: str, checks: dict[str, DataFrame]) -> list[DataFrame]:
    return [
        df.select(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), F.col("v").alias("violations"))
        for name, df in checks.items()
    ]


def _single_pass(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    """Several row-level checks of one table as one aggregation, unpivoted."""
    one_row = df.agg(*[c.cast("long").alias(name) for name, c in checks.items()])
    return one_row.unpivot([], list(checks), "constraint_name", "violations").select(
        F.lit(table).alias("table_name"), "constraint_name", "violations"
    )


def constraint_violations(
    products: DataFrame, customers: DataFrame, invoices: DataFrame, lines: DataFrame, with_line_ids: bool = True
) -> DataFrame:
    """One row per declared constraint with its number of violating rows
    (zero included).  ``with_line_ids=False`` audits lines that are not
    numbered yet (no line_id key check)."""
    too_long = _longer_than
    parts = [
        _table_audit(products, "products", "stock_code", "stock_code_primary_key",
                     {"stock_code_length": too_long("stock_code", STOCK_CODE_LENGTH)}),
        _table_audit(customers, "customers", "customer_id", "customer_id_primary_key",
                     {"customer_id_length": too_long("customer_id", CUSTOMER_ID_LENGTH),
                      "country_not_null": F.col("country").isNull()}),
        _table_audit(invoices, "invoices", "invoice_no", "invoice_no_primary_key",
                     {"invoice_no_length": too_long("invoice_no", INVOICE_NO_LENGTH),
                      "invoice_date_not_null": F.col("invoice_date").isNull(),
                      "customer_id_not_null": F.col("customer_id").isNull(),
                      "customer_id_length": too_long("customer_id", CUSTOMER_ID_LENGTH)}),
    ]
    parts += _rows("invoices", {"customer_id_foreign_key": _orphans(invoices, "customer_id", customers)})
    line_checks = {
        "invoice_no_not_null": F.col("invoice_no").isNull(),
        "invoice_no_length": too_long("invoice_no", INVOICE_NO_LENGTH),
        "stock_code_not_null": F.col("stock_code").isNull(),
        "stock_code_length": too_long("stock_code", STOCK_CODE_LENGTH),
        "quantity_not_null": F.col("quantity").isNull(),
        "unit_price_not_null": F.col("unit_price").isNull(),
    }
    if with_line_ids:
        parts.append(_table_audit(lines, "invoice_lines", "line_id", "line_id_primary_key", line_checks))
    else:
        parts.append(_single_pass(lines, "invoice_lines", {n: _count_if(c) for n, c in line_checks.items()}))
    parts += _rows(
        "invoice_lines",
        {
            "invoice_no_foreign_key": _orphans(lines, "invoice_no", invoices),
            "stock_code_foreign_key": _orphans(lines, "stock_code", products),
        },
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dependency_name(lhs, rhs) -> str:
    return f"{', '.join(lhs)} -> {', '.join(rhs)}"


def dependency_violations(kept: DataFrame, dependencies=DEPENDENCIES) -> DataFrame:
    """Per dependency: left-side values checked and left-side values with
    more than one distinct right side (NULL is a value of its own; rows
    with a NULL left side are skipped).  All comparisons are on raw text."""
    parts = []
    for lhs, rhs in dependencies:
        rows = kept.where(F.lit(True) if not lhs else _all_not_null(lhs))
        distinct_pairs = rows.groupBy(*lhs, *rhs).agg(F.count(F.lit(1)).alias("_n"))
        per_key = distinct_pairs.groupBy(*lhs).agg(F.count(F.lit(1)).alias("_sides"))
        parts.append(
            per_key.agg(
                F.count(F.lit(1)).alias("keys_checked"),
                _count_if(F.col("_sides") > 1).alias("keys_violating"),
            ).select(F.lit(dependency_name(lhs, rhs)).alias("dependency"), "keys_checked", "keys_violating")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _all_not_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
