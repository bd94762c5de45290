"""Catalog jobs: typed Parquet and ORC user tables, a NOT NULL-checked append, external
tables over existing files, and database/table administration with comments and
quality-layer properties."""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.plans import medallion as M
from lakehold.plans import users as _users
from lakehold.plans.users import bronze, gold_inner
from lakehold.runtime import is_directory, list_dir, new_workspace, table_path
from lakehold.sources.users import USER_TABLE_FIELDS

USER_TABLE_DDL = ", ".join(["id BIGINT"] + [f"{c} STRING" for c in USER_TABLE_FIELDS[1:]])


def new_database(spark: SparkSession, name: str = "lakehold", comment: str | None = None) -> str:
    ws = new_workspace(spark, name)
    db = f"{name}_{uuid.uuid4().hex[:8]}"
    cmt = f" COMMENT '{comment}'" if comment else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{cmt} LOCATION '{ws}/{db}.db'")
    return db


def create_user_table(spark: SparkSession, name: str, fmt: str, not_null_id: bool = False) -> None:
    ddl = USER_TABLE_DDL.replace("id BIGINT", "id BIGINT NOT NULL") if not_null_id else USER_TABLE_DDL
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {fmt}")


def insert_by_name(spark: SparkSession, table: str, rows: DataFrame) -> None:
    view = f"_src_{uuid.uuid4().hex[:8]}"
    rows.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def checked_append(spark: SparkSession, table: str, rows: DataFrame, not_null: list[str]) -> None:
    """Append rows; any NULL in a NOT NULL column fails the whole append (nothing is added).

    The check is a projection that raises inside the write job, so a violating batch is
    never committed and the table keeps its previous rows.
    """
    checked = rows
    for c in not_null:
        checked = checked.withColumn(
            c, F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL value in NOT NULL column {c}")))
            .otherwise(F.col(c)))
    insert_by_name(spark, table, checked)


def typed_user_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    db = new_database(spark, "lakehold_users")
    rows = bronze(spark, source_dir).select(*USER_TABLE_FIELDS)
    create_user_table(spark, f"{db}.users_parquet", "parquet")
    create_user_table(spark, f"{db}.users_orc", "orc")
    insert_by_name(spark, f"{db}.users_parquet", rows)
    insert_by_name(spark, f"{db}.users_orc", rows)
    return spark.table(f"{db}.users_orc")


def table_checked_append(spark: SparkSession, source_dir: str) -> DataFrame:
    db = new_database(spark, "lakehold_checked")
    create_user_table(spark, f"{db}.users", "parquet", not_null_id=True)
    rows = bronze(spark, source_dir).select(*USER_TABLE_FIELDS)
    try:
        checked_append(spark, f"{db}.users", rows, ["id"])
    except Exception as err:  # the append is all-or-nothing; the table keeps its rows
        if "NOT NULL" not in str(err):
            raise
    return spark.table(f"{db}.users")


def register_external(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Register existing files as a table read in place; an existing table is left as is."""
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} LOCATION '{location}'")
    return spark.table(name)


def register_folder(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Register every subfolder as a table of its name in the current database, read in place.

    Returns `table_name`, `column_names` (sorted) and `row_count` of each.  Tables that exist already are left as they are,
    and only a table's definition is ever dropped, never its files.
    """
    found = []
    for name in list_dir(spark, folder):
        if is_directory(spark, f"{folder}/{name}") and not name.startswith(("_", ".")):
            table = register_external(spark, f"`{name}`", f"{folder}/{name}", fmt)
            found.append(table.agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("table_name"), F.array(*map(F.lit, sorted(table.columns))).alias("column_names"), "row_count"))
    schema = "table_name string, column_names array<string>, row_count bigint"
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)


def register_external_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales files as a table of the current database; each location has a table name of its own."""
    location = table_path(source_dir, "store_sales")
    name = f"store_sales_{hashlib.sha256(location.encode()).hexdigest()[:8]}"
    return register_external(spark, name, location)


def table_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a database, publish the user layers as tables with comments and a quality
    property, list and describe them, drop a scratch table, report the catalog, and drop the database again."""
    before = spark.catalog.currentDatabase()
    db = new_database(spark, "lakehold_retail", comment="retail customer lakehouse")
    spark.sql(f"USE {db}")
    try:
        b = bronze(spark, source_dir)
        layers = {
            "users_bronze": (b, "bronze", "raw user records with rescued data"),
            "users_silver": (M.silver_users_typed(b), "silver", "typed users, pseudonymized email"),
            "users_gold": (gold_inner(spark, source_dir), "gold", "users joined to their spend"),
        }
        for name, (df, quality, comment) in layers.items():
            df.write.saveAsTable(name)
            spark.sql(f"COMMENT ON TABLE {name} IS '{comment}'")
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('quality' = '{quality}')")
        spark.sql("CREATE TABLE scratch (id BIGINT) USING parquet")
        spark.sql("DROP TABLE scratch")
        rows = []
        for t in spark.catalog.listTables(db):
            props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {t.name}").collect()}
            desc = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {t.name}").collect()}
            n_cols = len(spark.catalog.listColumns(t.name, db))
            rows.append((db, t.name, props.get("quality"), t.description, desc.get("Provider"), n_cols))
        schema = ("database string, table_name string, quality string, comment string, "
                  "provider string, columns int")
        listing = spark.createDataFrame(rows, schema)
        counts = spark.createDataFrame([(t, spark.table(t).count()) for t in layers], "table_name string, rows long")
        return listing.join(counts, "table_name", "left").orderBy("table_name")
    finally:
        spark.catalog.setCurrentDatabase(before)
        spark.sql(f"DROP DATABASE {db} CASCADE")


# Reference SQL (DuckDB): the external table reads exactly the files it was given.
STORE_SALES_ROWS = "SELECT ds, store, item, y FROM store_sales"

# Reference SQL (DuckDB): the NOT NULL-checked append is all or nothing.
CHECKED_USER_APPEND = ("SELECT * FROM (" + _users.BRONZE_USER_TABLE + ") WHERE NOT EXISTS "
                       "(SELECT 1 FROM (" + _users.BRONZE_USERS + ") WHERE id IS NULL)")
