"""Change-data-capture of customers and their transactions.

The change feed carries, per customer key, the operation (APPEND, UPDATE, DELETE) and
its time as month-first text.  Changes are sequenced by the *parsed* time, never by the
text (12-31-2023 precedes 01-01-2024).  Applying changes keeps, per key, the change
with the greatest sequence; a DELETE winner removes the key (type 1, no history).

Batch and incremental application agree: the incremental job merges each micro-batch
into a keyed state that also remembers deletions with their sequence, so a late, older
change never overrides a newer one and a deleted key is not revived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehold.functions import parse_mdy_utc, utc_date
from lakehold.operators.change_feed import FeedSpec, apply_changes, sequenced, with_delete_flag
from lakehold.operators.event_log import EventLog
from lakehold.operators.keyed import dense_positions, latest_per_key, positional_pairs
from lakehold.operators.quality import CDC_RULES, Rule, RuleCheck
from lakehold.runtime import new_workspace, session_time_zone, table_path
from lakehold.streaming.change_flow import ChangeFlow

CHANGE_LANDING_SCHEMA = (
    "id string, firstname string, lastname string, email string, address string, operation string, "
    "operation_date string, _rescued_data string, file_name string, arrived_at timestamp"
)
BRONZE_COLUMNS = ["id", "firstname", "lastname", "email", "address", "operation",
                  "operation_date", "_rescued_data", "arrived_at"]
CUSTOMER_COLUMNS = ["id", "firstname", "lastname", "email", "address", "_rescued_data"]
TRANSACTION_LANDING_SCHEMA = (
    "id string, transaction_date string, amount double, item_count double, operation string, "
    "operation_date string, customer_id string, file_name string, arrived_at timestamp"
)
TRANSACTION_LANDING_SCHEMA_COLUMNS = ["id", "transaction_date", "amount", "item_count", "operation",
                                      "operation_date", "customer_id", "file_name", "arrived_at"]
TRANSACTION_COLUMNS = ["id", "transaction_date", "amount", "item_count", "customer_id"]

# Customers: ties after time, landing time and DELETE go to the greater name, email,
# address (and rescued data), NULL lowest.
CUSTOMER_FEED = FeedSpec(
    name="customers", landing_schema=CHANGE_LANDING_SCHEMA, key="id", bronze_columns=BRONZE_COLUMNS,
    tiebreak=["lastname", "firstname", "email", "address", "_rescued_data"], output=CUSTOMER_COLUMNS,
    rules=CDC_RULES,
)
# Transactions: changes without an operation are dropped; ties go to the greater amount,
# item count, customer id and transaction date.
TRANSACTION_FEED = FeedSpec(
    name="transactions", landing_schema=TRANSACTION_LANDING_SCHEMA, key="id",
    bronze_columns=[c for c in TRANSACTION_LANDING_SCHEMA_COLUMNS if c != "file_name"],
    tiebreak=["amount", "item_count", "customer_id", "transaction_date"], output=TRANSACTION_COLUMNS,
    rules=[Rule("valid_operation", "operation IS NOT NULL", drop=True)],
)


# ---------------------------------------------------------------- transforms

def utc_micros(instant: str) -> int:
    """Microseconds since 1970 of a UTC time such as 2024-02-01 00:00:00."""
    return int(dt.datetime.fromisoformat(instant).replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def customers_bronze(changes: DataFrame) -> DataFrame:
    """Bronze change rows: every landed row, values unchanged, landing time kept."""
    return changes.select(*BRONZE_COLUMNS)


def clean_changes(bronze: DataFrame) -> tuple[DataFrame, RuleCheck]:
    """Drop changes without id or operation; count changes without address (kept)."""
    rc = RuleCheck("customers_clean", CDC_RULES)
    return rc.apply(bronze), rc


def apply_scd1(clean: DataFrame) -> DataFrame:
    """Current customers: the latest change per id; DELETE winners are absent."""
    return apply_changes(clean, CUSTOMER_FEED)


def current_transactions(changes: DataFrame) -> DataFrame:
    """Current transactions: latest change per id among rows with an operation."""
    return apply_changes(changes.where(F.col("operation").isNotNull()), TRANSACTION_FEED)


def late_changes(clean: DataFrame, tz: str, bucket: str = "hour") -> DataFrame:
    """Per id, changes that landed after a newer change, and the largest lateness.

    A row is late when a row of the same id has a later sequence and an earlier landing.
    Skew-safe: the minimum landing time of strictly newer rows is computed in two levels,
    per time bucket of the sequence (a small table, with a suffix minimum over buckets)
    and within a bucket (a window over ``(id, bucket)``), so a hot id is split across
    many buckets instead of one task.
    """
    rows = sequenced(clean).select("id", "_seq", "arrived_at").withColumn(
        "_b", F.date_trunc(bucket, F.col("_seq")))
    per_bucket = rows.groupBy("id", "_b").agg(F.min("arrived_at").alias("_bmin"))
    # Newest first, so a frame only ever grows and each row costs one comparison.
    later = Window.partitionBy("id").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = per_bucket.select("id", "_b", F.min("_bmin").over(later).alias("_later_min"))
    within = (
        Window.partitionBy("id", "_b")
        .orderBy(F.unix_micros(F.col("_seq")).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("_in_min", F.min("arrived_at").over(within))
    rows = rows.join(suffix, ["id", "_b"], "left")
    newer_min = F.least(F.col("_in_min"), F.col("_later_min"))
    rows = rows.withColumn("_newer_min", newer_min).where(F.col("_newer_min") < F.col("arrived_at"))
    lateness = F.floor((F.unix_micros("arrived_at") - F.unix_micros("_newer_min")) / F.lit(1_000_000))
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_changes"),
        F.max(lateness).cast("bigint").alias("max_lateness_seconds"),
    )


def as_of(clean: DataFrame, instant: str) -> DataFrame:
    """Current customers as they stood at an instant: only changes made by then count."""
    made = parse_mdy_utc("operation_date") <= F.timestamp_micros(F.lit(utc_micros(instant)))
    return apply_scd1(clean.where(made))


def history(clean: DataFrame) -> DataFrame:
    """Every state of every customer with the span in which it held (type 2).

    Of changes at the same time one counts, by the rules of the current table.  A DELETE only ends a state.
    The next change is looked up within its hour first and then among the first changes of the id's hours, so
    the changes of a busy customer are spread over many tasks.
    """
    feed = CUSTOMER_FEED
    prepared = with_delete_flag(sequenced(clean.where(F.col("id").isNotNull()))).withColumn("_time", F.col("_seq"))
    hour = F.floor(F.unix_seconds("_time") / 3600)
    counting = latest_per_key(prepared, ["id", "_time"], feed.order(), feed.payload).withColumn("_hour", hour)
    hours = prepared.groupBy("id", hour.alias("_hour")).agg(F.min("_time").alias("_first"))
    later = hours.select("id", "_hour", F.lead("_first").over(Window.partitionBy("id").orderBy("_hour")).alias("_later"))
    within = F.lead("_time").over(Window.partitionBy("id", "_hour").orderBy("_time"))
    spans = counting.join(later, ["id", "_hour"]).withColumn("valid_to", F.coalesce(within, "_later"))
    return spans.where(F.col("_del") == 0).select(*feed.output, F.col("_time").alias("valid_from"), "valid_to")


def changes_since(clean: DataFrame, instant: str) -> DataFrame:
    """What turns the customer table as known at an instant into the one known now, a row per customer that differs.

    APPEND and UPDATE carry the new values, DELETE carries none.  Both states come out of one aggregation.
    """
    feed = CUSTOMER_FEED
    state = F.struct(*feed.payload)
    known = F.col("arrived_at") <= F.timestamp_micros(F.lit(utc_micros(instant)))
    states = with_delete_flag(sequenced(clean.where(F.col("id").isNotNull()))).groupBy("id").agg(
        F.max(F.when(known, state)).alias("old"), F.max(state).alias("new"))
    values = [c for c in feed.output if c != feed.key]
    was, lives = (F.coalesce(F.col(f"{s}._del") == 0, F.lit(False)) for s in ("old", "new"))
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    operation = F.when(lives & ~was, "APPEND").when(was & ~lives, "DELETE").when(was & lives & ~same, "UPDATE")
    return states.select("id", operation.alias("operation"), *[F.when(lives, F.col(f"new.{c}")).alias(c) for c in values]).where(
        F.col("operation").isNotNull())


def daily_operations(clean: DataFrame, tz: str) -> DataFrame:
    rows = sequenced(clean).withColumn("day", utc_date(tz, "_seq"))
    return rows.groupBy("day", "operation").agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        F.count_distinct("id").cast("bigint").alias("customers"),
    )


def approx_daily_customers(clean: DataFrame, tz: str, rsd: float = 0.01) -> DataFrame:
    rows = sequenced(clean).withColumn("day", utc_date(tz, "_seq"))
    return rows.groupBy("day").agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("customers"))


def transaction_totals(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per live customer: live transactions, total amount and items (pre-aggregated)."""
    per_customer = transactions.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount"), F.sum("item_count").alias("_items"))
    joined = customers.select("id").join(per_customer, F.col("id") == F.col("customer_id"), "left")
    return joined.select(
        "id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("transactions"),
        F.col("_amount").cast("double").alias("total_amount"),
        F.col("_items").cast("double").alias("total_items"),
    )


def orphans(transactions: DataFrame, customers: DataFrame, clean: DataFrame) -> DataFrame:
    """Live transactions whose customer is missing, deleted or unknown."""
    status = (
        clean.select(F.col("id").alias("_id"), F.lit(False).alias("_live"))
        .unionByName(customers.select(F.col("id").alias("_id"), F.lit(True).alias("_live")))
        .where(F.col("_id").isNotNull()).groupBy("_id").agg(F.max("_live").alias("_live"))
    )
    # Rows without a customer need no join, so they don't meet in one task.
    nobody = transactions.where(F.col("customer_id").isNull()).select(
        "id", "customer_id", F.lit("no_customer").alias("reason"))
    t = transactions.where(F.col("customer_id").isNotNull()).join(status, F.col("customer_id") == F.col("_id"), "left")
    t = t.where(~F.coalesce(F.col("_live"), F.lit(False)))
    reason = F.when(F.col("_id").isNotNull(), F.lit("deleted_customer")).otherwise(F.lit("unknown_customer"))
    return nobody.unionByName(t.select("id", "customer_id", reason.alias("reason")))


# ---------------------------------------------------------------- incremental application

class CustomerChangeFlow(ChangeFlow):
    """Landed customer changes -> customers bronze -> clean -> current customers."""

    def __init__(self, spark: SparkSession, prefix: str, landing_path: str, **kwargs):
        super().__init__(spark, prefix, landing_path, CUSTOMER_FEED, **kwargs)


def transaction_flow(spark: SparkSession, prefix: str, landing_path: str, **kwargs) -> ChangeFlow:
    """Landed transaction changes -> transactions bronze -> current transactions."""
    return ChangeFlow(spark, prefix, landing_path, TRANSACTION_FEED, **kwargs)


# ---------------------------------------------------------------- jobs

def _changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(CHANGE_LANDING_SCHEMA).parquet(table_path(source_dir, "customer_changes"))


def _transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(TRANSACTION_LANDING_SCHEMA).parquet(table_path(source_dir, "transaction_changes"))


def clean_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_changes(customers_bronze(_changes(spark, source_dir)))[0]


def flow_for(spark: SparkSession, source_dir: str, name: str = "cdc", **kwargs) -> CustomerChangeFlow:
    return CustomerChangeFlow(spark, new_workspace(spark, name), table_path(source_dir, "customer_changes"), **kwargs)


def customer_changes_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    flow = flow_for(spark, source_dir, "customers-bronze")
    flow.ingest()
    return flow.bronze.read()


def cdc_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean changes, read as a stream from bronze; a temporary dataset (not published)."""
    flow = flow_for(spark, source_dir, "customers-clean")
    flow.ingest()
    flow.apply(merge=False)
    return flow.clean.read()


def cdc_apply_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    """All cleaned changes applied in one batch; writes and returns the customers silver table."""
    ws = new_workspace(spark, "customers-scd1")
    apply_scd1(clean_batch(spark, source_dir)).write.parquet(f"{ws}/customers_silver")
    return spark.read.parquet(f"{ws}/customers_silver")


def cdc_incremental_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    flow = flow_for(spark, source_dir, "customers-incremental")
    flow.ingest()
    flow.apply()
    return flow.current()


def transactions_incremental_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current transactions, applied file by file as changes land."""
    flow = transaction_flow(spark, new_workspace(spark, "transactions-incremental"),
                            table_path(source_dir, "transaction_changes"))
    flow.ingest()
    flow.apply()
    return flow.current()


def customers_as_of(spark: SparkSession, source_dir: str, instant: str = "2024-02-01 00:00:00") -> DataFrame:
    """The customer table as it stood at ``instant`` (UTC)."""
    return as_of(clean_batch(spark, source_dir), instant)


def customers_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the customer history table."""
    path = f"{new_workspace(spark, 'customers-history')}/customers_history"
    history(clean_batch(spark, source_dir)).write.parquet(path)
    return spark.read.parquet(path)


def customers_change_export(spark: SparkSession, source_dir: str, since: str = "2024-03-01 00:00:00") -> DataFrame:
    """What changed in the customer table since the export at ``since`` (UTC), to bring a copy elsewhere up to date."""
    return changes_since(clean_batch(spark, source_dir), since)


def cdc_late_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_changes(clean_batch(spark, source_dir), session_time_zone(spark))


def cdc_daily_operations(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_operations(clean_batch(spark, source_dir), session_time_zone(spark))


def approx_distinct_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_customers(clean_batch(spark, source_dir), session_time_zone(spark))


def transactions_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current transactions; writes and returns the transactions silver table."""
    ws = new_workspace(spark, "transactions-silver")
    current_transactions(_transactions(spark, source_dir)).write.parquet(f"{ws}/transactions_silver")
    return spark.read.parquet(f"{ws}/transactions_silver")


def customer_transaction_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = apply_scd1(clean_batch(spark, source_dir))
    return transaction_totals(customers, current_transactions(_transactions(spark, source_dir)))


def orphan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_batch(spark, source_dir)
    return orphans(current_transactions(_transactions(spark, source_dir)), apply_scd1(clean), clean)


def positional_join(spark: SparkSession, source_dir: str) -> DataFrame:
    tx = _transactions(spark, source_dir).select(F.col("id").alias("transaction_id"))
    tx = tx.where(F.col("transaction_id").isNotNull()).distinct()
    cu = _changes(spark, source_dir).select(F.col("id").alias("customer_id"))
    cu = cu.where(F.col("customer_id").isNotNull()).distinct()
    return positional_pairs(tx, cu, "transaction_id", "customer_id")


__all__ = [
    "CustomerChangeFlow",
    "apply_scd1",
    "current_transactions",
    "dense_positions",
    "transaction_flow",
]


def quality_event_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """One refresh of the user pipeline and the customer change flow, logged into one
    event log table (definitions, row counts, rule results); returns the log."""
    from lakehold.plans import medallion as M

    ws = new_workspace(spark, "event-log")
    log = EventLog(spark, f"{ws}/system/events")
    log.user_action("START", "scheduler")
    users = M.MedallionPipeline(spark, f"{ws}/users", table_path(source_dir, "user_landing"),
                                table_path(source_dir, "spend_landing"), event_log=log)
    users.refresh()
    flow = CustomerChangeFlow(spark, f"{ws}/customers", table_path(source_dir, "customer_changes"),
                              event_log=log)
    log.definition("customers_bronze", ["landing/customers"], "append")
    flow.ingest()
    log.progress("customers_bronze", "COMPLETED", output_rows=flow.bronze.read().count())
    log.definition("customers_clean", ["customers_bronze"], "append")
    log.definition("customers_silver", ["customers_clean"], "apply_changes")
    flow.apply()
    log.progress("customers_silver", "COMPLETED", output_rows=flow.current().count())
    log.flush()
    return log.read()


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

_CLEAN_SEQUENCED = """
WITH clean AS (SELECT * FROM customer_changes WHERE id IS NOT NULL AND operation IS NOT NULL),
seq AS (SELECT *, try_strptime(operation_date, '%m-%d-%Y %H:%M:%S') AS s FROM clean WHERE
        try_strptime(operation_date, '%m-%d-%Y %H:%M:%S') IS NOT NULL)
"""

CURRENT_CUSTOMERS = _CLEAN_SEQUENCED + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY s DESC, arrived_at DESC,
             (operation = 'DELETE') DESC, lastname DESC NULLS LAST, firstname DESC NULLS LAST,
             email DESC NULLS LAST, address DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn FROM seq)
SELECT id, firstname, lastname, email, address, _rescued_data FROM ranked WHERE rn = 1 AND operation <> 'DELETE'
"""

# Current customers as known on 1 March against those known now.
CUSTOMERS_CHANGED_SINCE_MARCH = ("WITH old AS (" + CURRENT_CUSTOMERS.replace(
    "FROM customer_changes", "FROM (SELECT * FROM customer_changes WHERE arrived_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00')")
    + "), new AS (" + CURRENT_CUSTOMERS + """)
SELECT coalesce(new.id, old.id) AS id,
       CASE WHEN old.id IS NULL THEN 'APPEND' WHEN new.id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation,
       new.firstname, new.lastname, new.email, new.address, new._rescued_data
FROM old FULL JOIN new ON old.id = new.id
WHERE old.id IS NULL OR new.id IS NULL OR old.firstname IS DISTINCT FROM new.firstname
   OR old.lastname IS DISTINCT FROM new.lastname OR old.email IS DISTINCT FROM new.email
   OR old.address IS DISTINCT FROM new.address OR old._rescued_data IS DISTINCT FROM new._rescued_data
""")

DAILY_CUSTOMER_OPERATIONS = _CLEAN_SEQUENCED + """
SELECT CAST(s AS DATE) AS day, operation, count(*)::BIGINT AS changes, count(DISTINCT id)::BIGINT AS customers
FROM seq GROUP BY 1, 2
"""

_CURRENT_TRANSACTIONS = """
WITH t AS (SELECT *, try_strptime(operation_date, '%m-%d-%Y %H:%M:%S') AS s FROM transaction_changes
           WHERE operation IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY s DESC, arrived_at DESC, (operation = 'DELETE') DESC,
        amount DESC NULLS LAST, item_count DESC NULLS LAST, customer_id DESC NULLS LAST,
        transaction_date DESC NULLS LAST) AS rn FROM t WHERE s IS NOT NULL),
tx AS (SELECT id, transaction_date, amount, item_count, customer_id FROM r WHERE rn = 1 AND operation <> 'DELETE')
"""

CURRENT_TRANSACTIONS = _CURRENT_TRANSACTIONS + "SELECT * FROM tx"

CUSTOMER_TRANSACTION_TOTALS = _CURRENT_TRANSACTIONS + """,
live AS (""" + CURRENT_CUSTOMERS.replace("WITH clean", "WITH clean", 1) + """)
SELECT l.id, count(tx.id)::BIGINT AS transactions, sum(tx.amount) AS total_amount, sum(tx.item_count) AS total_items
FROM live l LEFT JOIN tx ON tx.customer_id = l.id GROUP BY l.id
"""

ORPHAN_TRANSACTIONS = _CURRENT_TRANSACTIONS + """,
live AS (""" + CURRENT_CUSTOMERS + """),
known AS (SELECT DISTINCT id FROM customer_changes WHERE id IS NOT NULL AND operation IS NOT NULL)
SELECT tx.id, tx.customer_id,
       CASE WHEN tx.customer_id IS NULL THEN 'no_customer'
            WHEN tx.customer_id IN (SELECT id FROM known) THEN 'deleted_customer'
            ELSE 'unknown_customer' END AS reason
FROM tx WHERE tx.customer_id IS NULL OR tx.customer_id NOT IN (SELECT id FROM live)
"""

POSITIONAL_PAIRS = """
WITH t AS (SELECT id, row_number() OVER (ORDER BY id) AS pos
           FROM (SELECT DISTINCT id FROM transaction_changes WHERE id IS NOT NULL)),
c AS (SELECT id, row_number() OVER (ORDER BY id) AS pos
      FROM (SELECT DISTINCT id FROM customer_changes WHERE id IS NOT NULL))
SELECT t.pos::BIGINT AS pos, t.id AS transaction_id, c.id AS customer_id FROM t JOIN c USING (pos)
"""

# Customers bronze: every landed change row, values unchanged, file name dropped.
CUSTOMERS_BRONZE = ("SELECT id, firstname, lastname, email, address, operation, operation_date, "
                    "_rescued_data, arrived_at FROM customer_changes")

# Clean changes: those with an id and an operation.
CLEAN_CHANGES = CUSTOMERS_BRONZE + " WHERE id IS NOT NULL AND operation IS NOT NULL"

# Per id, changes that landed after a newer change, and the largest lateness in seconds:
# the earliest landing among strictly newer changes of the id, by a RANGE window frame.
LATE_CHANGES = _CLEAN_SEQUENCED + """,
late AS (
  SELECT id, arrived_at,
         min(arrived_at) OVER (PARTITION BY id ORDER BY s
             RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING) AS newer_first
  FROM seq)
SELECT id, count(*)::BIGINT AS late_changes,
       max((epoch_us(arrived_at) - epoch_us(newer_first)) // 1000000)::BIGINT AS max_lateness_seconds
FROM late WHERE newer_first < arrived_at GROUP BY id
"""
