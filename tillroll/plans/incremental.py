"""Incremental maintenance of the clean model.

Every merge adds one partition to each of these tables and rewrites none:

* ``description_counts`` (stock_code, description, n) and ``country_counts``
  (customer_id, country, n): counts over the new rows, which add up;
* ``products``, ``customers`` and ``headers`` (invoice_no, first_text,
  customer_id): the new state of the keys that occur in the new rows; the
  newest row of a key holds;
* ``lines``: the new lines;
* ``violations``: by how many violated constraints the audit's total changed;
* ``merged_files``: the (file_name, digest) pairs merged, so merging the same
  files again changes nothing.

Taking files back is a version of its own.  It adds negative counts and, for what
the files touched, the state that remains without them; ``voided`` (table_name,
key) lists the keys whose rows of earlier versions no longer hold.

So what a merge writes follows the new rows, and stored lines are never read
again.  The keys it touches are stored before they meet the state, so that Spark
knows when they are few and sends them to the state instead of shuffling it.  Its audit looks only at the keys that it touched, before and after, and at
the new lines; what earlier merges found in all others stands.  Committing a version makes its partitions part of the working state.
The version is then audited and published (recorded in a second commit log
that readers of the published model follow) only when no constraint is
violated; a refused version stays the working state for later merges but is
never published.  The result equals a full rebuild over old and new rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import strict_timestamp
from tillroll.operators import normalize, quality
from tillroll.operators.cleaning import non_cancelled_orders
from tillroll.session import checkpointed, stored
from tillroll.sources.staging import STAGING_COLUMNS
from tillroll.sources.storage import TableStore
from tillroll.sources.tables import read_or_empty

TABLES = {
    "description_counts": "stock_code string, description string, n long",
    "country_counts": "customer_id string, country string, n long",
    "products": "stock_code string, description string",
    "customers": "customer_id string, country string",
    "headers": "invoice_no string, first_text string, customer_id string",
    "lines": "invoice_no string, stock_code string, quantity int, unit_price decimal(10,2)",
    "violations": "violations long",
    "merged_files": "file_name string, digest string",
}
VOIDED_SCHEMA = "table_name string, key string, merge int"
# The column by which rows of a table are voided.
VOIDED_BY = {
    "products": "stock_code", "customers": "customer_id", "headers": "invoice_no", "lines": "invoice_no", "merged_files": "digest",
}
# Each dimension with the counts behind it, its key and the value counted.
DIMENSIONS = (
    ("products", "description_counts", "stock_code", "description"),
    ("customers", "country_counts", "customer_id", "country"),
)


def _value_counts(kept: DataFrame, key: str, value: str) -> DataFrame:
    return kept.where(F.col(key).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))


def _winners(counts: DataFrame, key: str, value: str) -> DataFrame:
    best = counts.groupBy(key).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col(value).isNull().alias("is_null"), F.col(value).alias("v"))).alias("_b")
    )
    return best.select(key, F.col("_b.v").alias(value))


def _headers(kept: DataFrame) -> DataFrame:
    return (
        kept.where(F.col("customer_id").isNotNull())
        .groupBy("invoice_no")
        .agg(F.min("invoice_date").alias("first_text"), F.max("customer_id").alias("customer_id"))
    )


def _violations(model: normalize.CleanModel, lines: DataFrame) -> int:
    found = quality.constraint_violations(model.products, model.customers, model.invoices, lines, with_line_ids=False)
    return found.agg(F.sum("violations")).first()[0]


class ModelState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = TableStore(spark, f"{self.root}/state")
        self.published = TableStore(spark, f"{self.root}/published")

    # -- reading -------------------------------------------------------------

    def version(self) -> int | None:
        return self.store.latest_version()

    def _added(self, name: str, version: int | None = None) -> DataFrame:
        """What the merges of a version (the newest by default) added to a
        table, with the number of the ``merge``."""
        version = self.version() if version is None else version
        # A new initialisation starts anew.
        first = self.store.read("first_merge", version).first()[0]
        rows = read_or_empty(self.spark, f"{self.root}/{name}", TABLES[name] + ", merge int")
        rows = rows.where(F.col("merge").between(first, version))
        if name not in VOIDED_BY:
            return rows
        voided = read_or_empty(self.spark, f"{self.root}/voided", VOIDED_SCHEMA)
        voided = voided.where((F.col("table_name") == name) & F.col("merge").between(first, version))
        latest = voided.groupBy("key").agg(F.max("merge").alias("voided_at"))
        return rows.join(latest, (F.col(VOIDED_BY[name]) == F.col("key")) & (F.col("merge") < F.col("voided_at")), "left_anti")

    def _newest(self, name: str, key: str, version: int, among: DataFrame | None = None) -> DataFrame:
        """The state of each key of a table, or only of the keys ``among`` those given."""
        rows = self._added(name, version)
        if among is not None:
            rows = rows.join(among, key, "left_semi")
        values = [c for c in rows.columns if c not in (key, "merge")]
        return rows.groupBy(key).agg(F.max_by(F.struct(*values), "merge").alias("_v")).select(key, "_v.*")

    def model(self, version: int | None = None, among: dict[str, DataFrame] | None = None) -> normalize.CleanModel:
        """The clean tables of a state version (the newest by default), or of
        products, customers and headers only the keys ``among`` those given."""
        version = self.version() if version is None else version
        among = among or {}
        headers = self._newest("headers", "invoice_no", version, among.get("headers"))
        return normalize.CleanModel(
            products=self._newest("products", "stock_code", version, among.get("products")),
            customers=self._newest("customers", "customer_id", version, among.get("customers")),
            invoices=headers.select("invoice_no", strict_timestamp("first_text").alias("invoice_date"), "customer_id"),
            lines=self._added("lines", version).drop("merge"),
        )

    def published_model(self) -> normalize.CleanModel:
        """The clean tables of the newest version that passed the audit."""
        return self.model(self.published.latest_version())

    def row_counts(self, version: int | None = None) -> DataFrame:
        return normalize.table_row_counts(self.model(version))

    def first_version(self) -> int:
        """The version that the latest initialisation made."""
        return self.store.read("first_merge").first()[0]

    def changes(self, since: int) -> DataFrame:
        """Per clean table how many keys the merges after version ``since``
        inserted and updated; of lines, the rows they added.  Only keys that
        those merges touched are looked at."""
        version = self.version()
        parts = []
        for table, name, key in (("products", "products", "stock_code"), ("customers", "customers", "customer_id"), ("invoices", "headers", "invoice_no")):
            rows = self._added(name, version)
            values = F.struct(*[c for c in rows.columns if c not in (key, "merge")])
            keys = stored(rows.where(F.col("merge") > since).select(key).distinct(), "changed-keys")
            touched = rows.join(keys, key, "left_semi")
            before = F.max_by(F.when(F.col("merge") <= since, values), F.when(F.col("merge") <= since, F.col("merge")))
            states = touched.groupBy(key).agg(F.min("merge").alias("first"), before.alias("before"), F.max_by(values, "merge").alias("after"))
            inserted = F.col("first") > since
            parts.append(states.agg(
                F.count_if(inserted).alias("inserted"), F.count_if(~inserted & ~F.col("before").eqNullSafe(F.col("after"))).alias("updated")
            ).select(F.lit(table).alias("table_name"), "inserted", "updated"))
        lines = self._added("lines", version).where(F.col("merge") > since)
        parts.append(lines.agg(F.count(F.lit(1)).alias("inserted")).select(F.lit("invoice_lines").alias("table_name"), "inserted", F.lit(0).cast("long").alias("updated")))
        return reduce(DataFrame.unionByName, parts)

    # -- writing -------------------------------------------------------------

    def _write(self, name: str, rows: DataFrame, version: int) -> DataFrame:
        """The rows as stored."""
        path = f"{self.root}/{name}/merge={version}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(TABLES[name]).parquet(path)

    def _touched(self, version: int, new: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """The keys that a merge gave a new state, and the customers that its
        headers name or named before."""
        invoices = new["headers"].select("invoice_no")
        named = self._added("headers", version).join(invoices, "invoice_no", "left_semi").select("customer_id")
        return {
            "products": new["products"].select("stock_code"),
            "customers": stored(new["customers"].select("customer_id").unionByName(named).distinct(), "touched-customers"),
            "headers": invoices,
        }

    def _change_in_violations(self, version: int, earlier: int, new: dict[str, DataFrame]) -> int:
        """What a merge of the ``new`` rows changed in the number of violations,
        ``earlier`` until then."""
        touched = self._touched(version, new)
        after = self.model(version, touched)
        found = _violations(after, new["lines"])
        # Where nothing was violated, the touched keys were not either.
        return found - _violations(self.model(version - 1, touched), after.lines.limit(0)) if earlier else found

    def violations(self, version: int | None = None) -> int:
        """Violated constraints of a state version (the newest by default)."""
        return self._added("violations", version).agg(F.sum("violations")).first()[0]

    def _commit(self, tables: dict[str, DataFrame], first_merge: int, version: int, whole: bool = False) -> bool:
        """Adds the tables' new rows as a version; returns whether it is published.
        The audit is of the ``whole`` model, or of what the new rows touched."""
        new = {name: self._write(name, rows, version) for name, rows in tables.items()}
        self.store.write({"first_merge": self.spark.createDataFrame([(first_merge,)], "first long")}, version)
        earlier = self.violations(version - 1) if version > first_merge else 0
        if whole:
            model = self.model(version)
            change = _violations(model, model.lines) - earlier
        else:
            change = self._change_in_violations(version, earlier, new)
        self._write("violations", self.spark.createDataFrame([(change,)], TABLES["violations"]), version)
        self.store.commit(["first_merge", *TABLES], version)
        if earlier + change:
            return False
        self.published.commit(["state"], version)
        return True

    def initialize(self, raw: DataFrame) -> bool:
        """Build the state from a full staging DataFrame as its first
        version; returns whether that version passed the audit."""
        kept = non_cancelled_orders(raw)
        version = self.store.next_version()
        tables = {
            "headers": _headers(kept),
            "lines": normalize.build_invoice_lines(kept),
            "merged_files": self.spark.createDataFrame([], TABLES["merged_files"]),
        }
        for name, counts, key, value in DIMENSIONS:
            tables[name] = _winners(self._write(counts, _value_counts(kept, key, value), version), key, value)
        return self._commit(tables, version, version, whole=True)

    def merge(self, new_rows: DataFrame) -> bool:
        """Merge staged rows (eight text columns plus file_name and digest);
        rows of files merged before are skipped.  Returns whether the merged
        version was published (False also when nothing was new)."""
        done = self._added("merged_files").drop("merge")
        fresh = checkpointed(new_rows.join(done, ["file_name", "digest"], "left_anti"))
        if fresh.isEmpty():
            return False
        kept = non_cancelled_orders(fresh.select(*STAGING_COLUMNS))
        version = self.store.next_version()
        headers = stored(_headers(kept), "new-headers")
        earlier = self._added("headers").drop("merge").join(headers, "invoice_no", "left_semi")
        tables = {
            "headers": earlier.unionByName(headers).groupBy("invoice_no").agg(
                F.min("first_text").alias("first_text"), F.max("customer_id").alias("customer_id")
            ),
            "lines": normalize.build_invoice_lines(kept),
            "merged_files": fresh.select("file_name", "digest").distinct(),
        }
        for name, counts, key, value in DIMENSIONS:
            new = self._write(counts, _value_counts(kept, key, value), version)
            earlier = self._added(counts).drop("merge").join(new, key, "left_semi")
            total = earlier.unionByName(new).groupBy(key, value).agg(F.sum("n").alias("n")).where("n > 0")
            tables[name] = _winners(total, key, value)
        first_merge = self.store.read("first_merge").first()[0]
        return self._commit(tables, first_merge, version)

    def withdraw(self, rows: DataFrame, others: DataFrame) -> DataFrame:
        """Take merged rows out again, as if they had never arrived.

        ``rows`` are all rows of the withdrawn files, as given to ``merge``;
        ``others`` all other staged rows behind the tables, the first ones included.
        Of these only the invoices that the files touched are looked at.  Returns
        what the withdrawal removed and changed in each clean table; withdrawing
        rows that are not merged changes nothing.
        """
        merged = self._added("merged_files").drop("merge")
        gone = checkpointed(rows.join(merged, ["file_name", "digest"], "left_semi"))
        before = self.version()
        kept = non_cancelled_orders(gone.select(*STAGING_COLUMNS))
        touched = {
            "products": kept.select(F.col("stock_code").alias("key")),
            "customers": kept.select(F.col("customer_id").alias("key")),
            "invoices": kept.select(F.col("invoice_no").alias("key")),
        }
        touched = {name: stored(keys.where("key is not null").distinct(), "touched-keys") for name, keys in touched.items()}
        if not gone.isEmpty():
            self._write_withdrawal(gone, kept, touched, others)
        return self._difference(before, self.version(), touched)

    def _write_withdrawal(self, gone: DataFrame, kept: DataFrame, touched: dict[str, DataFrame], others: DataFrame) -> None:
        version = self.store.next_version()
        invoices = touched["invoices"]
        remaining = checkpointed(non_cancelled_orders(others).join(invoices, F.col("invoice_no") == F.col("key"), "left_semi"))
        tables = {
            "headers": _headers(remaining),
            "lines": normalize.build_invoice_lines(remaining),
            "merged_files": self.spark.createDataFrame([], TABLES["merged_files"]),
        }
        for name, counts, key, value in DIMENSIONS:
            less = self._write(counts, _value_counts(kept, key, value).withColumn("n", -F.col("n")), version)
            earlier = self._added(counts).drop("merge").join(less, key, "left_semi")
            total = earlier.unionByName(less).groupBy(key, value).agg(F.sum("n").alias("n")).where("n > 0")
            tables[name] = _winners(total, key, value)
        voided = {
            "products": touched["products"], "customers": touched["customers"], "headers": invoices, "lines": invoices,
            "merged_files": gone.select(F.col("digest").alias("key")).distinct(),
        }
        keys = reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("table_name"), "key") for name, rows in voided.items()])
        keys.write.mode("overwrite").parquet(f"{self.root}/voided/merge={version}")
        self._commit(tables, self.store.read("first_merge").first()[0], version, whole=True)

    def _difference(self, before: int, after: int, touched: dict[str, DataFrame]) -> DataFrame:
        """Keys of each clean table that went or changed between two versions, of
        lines how many went, and the rows of the later version."""
        among = {
            table: touched[name].withColumnRenamed("key", VOIDED_BY[table])
            for table, name in (("products", "products"), ("customers", "customers"), ("headers", "invoices"))
        }
        old, new = self.model(before, among), self.model(after, among)
        counts = self.row_counts(after)
        parts = []
        for name, keys in touched.items():
            states = []
            for model, state in ((old, "before"), (new, "after")):
                key, *values = getattr(model, name).columns
                states.append(getattr(model, name).select(F.col(key).alias("key"), F.struct(*values).alias(state)))
            both = keys.join(states[0], "key").join(states[1], "key", "left")
            went = F.col("after").isNull()
            parts.append(both.agg(
                F.count_if(went).alias("removed"), F.count_if(~went & ~F.col("before").eqNullSafe(F.col("after"))).alias("updated")
            ).select(F.lit(name).alias("table_name"), "removed", "updated"))
        lines = old.lines.agg(F.count(F.lit(1)).alias("n")).crossJoin(new.lines.agg(F.count(F.lit(1)).alias("m")))
        parts.append(lines.select(F.lit("invoice_lines").alias("table_name"), (F.col("n") - F.col("m")).alias("removed"), F.lit(0).cast("long").alias("updated")))
        return reduce(DataFrame.unionByName, parts).join(counts, "table_name").select("table_name", "removed", "updated", "row_count")
