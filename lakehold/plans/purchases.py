"""Every live customer's purchases, kept up to date from the change feeds of customers and transactions.

A changed, moved or deleted transaction takes its old values out again: each batch of transaction changes
appends signed counts of (customer, date, amount), so the sums over all batches are exact whatever
the order.  A run then works out only those customers anew that its changes touch.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.functions import parse_mdy_utc
from lakehold.operators.keyed import latest_per_key
from lakehold.plans.changes import CUSTOMER_TRANSACTION_TOTALS, CustomerChangeFlow, transaction_flow
from lakehold.runtime import list_dir, new_workspace, read_text, table_path, write_text
from lakehold.streaming.latest import LatestTable
from lakehold.streaming.tables import BatchTable

SALE = ["customer_id", "transaction_date", "amount"]
GOLD = {"firstname": "string", "lastname": "string", "email": "string", "transactions": "bigint", "total_amount": "double",
        "first_purchase": "timestamp", "last_purchase": "timestamp"}


def _latest_run(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["id"], [F.col("run")], ["run", "live", *GOLD])


def customer_totals(sales: DataFrame) -> DataFrame:
    """Purchases per customer from signed counts of sales; dates that do not parse are ignored."""
    standing = sales.groupBy(*SALE).agg(F.sum("n").alias("n")).where("n > 0")
    made = parse_mdy_utc("transaction_date")
    return standing.groupBy("customer_id").agg(
        F.sum("n").alias("transactions"), F.sum(F.col("n") * F.col("amount")).alias("total_amount"),
        F.min(made).alias("first_purchase"), F.max(made).alias("last_purchase"))


class CustomerPurchases:
    def __init__(self, spark: SparkSession, prefix: str, customer_changes: str, transaction_changes: str, **options):
        self.spark, self.prefix = spark, prefix.rstrip("/")
        self.customers = CustomerChangeFlow(spark, f"{self.prefix}/customers", customer_changes, **options)
        self.transactions = transaction_flow(spark, f"{self.prefix}/transactions", transaction_changes, **options)
        self.sales = BatchTable(spark, f"{self.prefix}/sales", "customer_id string, transaction_date string, amount double, n bigint")
        fields = ", ".join(f"{c} {t}" for c, t in GOLD.items())
        self.gold = LatestTable(spark, f"{self.prefix}/customer_purchases", _latest_run, f"id string, run bigint, live boolean, {fields}")

    def refresh(self) -> DataFrame:
        """Apply newly landed changes of both feeds and return the gold table; without any, no table changes."""
        for flow in (self.customers, self.transactions):
            flow.ingest()
            flow.apply()
        for batch in self.transactions.state.batches.complete():
            if not self.sales.has_batch(batch):
                self.sales.write(self._differences(batch), batch)
        self._update_gold()
        return self.current()

    def current(self) -> DataFrame:
        return self.gold.read().where("live").select("id", *GOLD)

    def _differences(self, batch: int) -> DataFrame:
        """Sales that a batch of transaction changes adds, and those that it takes out, as signed counts."""
        state = self.transactions.state
        changed = state.batches.read(since=batch, before=batch + 1).select("id")
        sides = [state.read(before=batch + later).join(changed, "id", "left_semi").where("_del = 0 AND customer_id IS NOT NULL")
                 .select(*SALE, F.lit(2 * later - 1).alias("n")) for later in (0, 1)]
        return sides[0].union(sides[1]).groupBy(*SALE).agg(F.sum("n").alias("n")).where("n != 0")

    def _update_gold(self) -> None:
        """What a run covers is written down first, so that a run that was stopped is completed as it was planned."""
        folder = f"{self.prefix}/runs"
        names = [n for n in list_dir(self.spark, folder) if n.endswith(".json")]
        before, done = ([{"customers": 0, "sales": 0}] * 2 + [json.loads(read_text(self.spark, f"{folder}/{n}")) for n in names[-2:]])[-2:]
        if names:
            self._write_run(len(names) - 1, before, done)
        upto = {"customers": max(self.customers.state.batches.complete(), default=-1) + 1, "sales": max(self.sales.complete(), default=-1) + 1}
        if upto != done:
            write_text(self.spark, f"{folder}/{len(names):020d}.json", json.dumps(upto), replace=False)
            self._write_run(len(names), done, upto)

    def _write_run(self, run: int, done: dict[str, int], upto: dict[str, int]) -> None:
        if self.gold.batches.has_batch(run):
            return
        customers = self.customers.state.read(before=upto["customers"])
        changed = self.customers.state.batches.read(since=done["customers"], before=upto["customers"]).select("id")
        bought = self.sales.read(since=done["sales"], before=upto["sales"]).select(F.col("customer_id").alias("id"))
        touched = changed.union(bought).distinct()
        sales = self.sales.read(before=upto["sales"]).join(touched.withColumnRenamed("id", "customer_id"), "customer_id", "left_semi")
        totals = customer_totals(sales).withColumnRenamed("customer_id", "id")
        rows = touched.join(customers.select("id", "_del", "firstname", "lastname", "email"), "id").join(totals, "id", "left")
        self.gold.add(rows.select("id", F.lit(run).cast("bigint").alias("run"), (F.col("_del") == 0).alias("live"), "firstname", "lastname",
                                  "email", F.coalesce("transactions", F.lit(0)).alias("transactions"), "total_amount", "first_purchase",
                                  "last_purchase"), run)


def customer_purchases_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One refresh from all landed changes to the purchases of every live customer."""
    return CustomerPurchases(spark, new_workspace(spark, "purchases"), table_path(source_dir, "customer_changes"),
                             table_path(source_dir, "transaction_changes")).refresh()


# Reference SQL (DuckDB): the totals of each live customer with its name and its first and last purchase.
CUSTOMER_PURCHASES = CUSTOMER_TRANSACTION_TOTALS[:CUSTOMER_TRANSACTION_TOTALS.rindex("SELECT l.id")] + """
SELECT l.id, l.firstname, l.lastname, l.email, count(tx.id)::BIGINT AS transactions, sum(tx.amount) AS total_amount,
       min(try_strptime(tx.transaction_date, '%m-%d-%Y %H:%M:%S')) AS first_purchase,
       max(try_strptime(tx.transaction_date, '%m-%d-%Y %H:%M:%S')) AS last_purchase
FROM live l LEFT JOIN tx ON tx.customer_id = l.id GROUP BY ALL
"""
