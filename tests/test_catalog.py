"""Catalog jobs leave the session's catalog as they should, also when run twice."""

from lakehold.plans import catalog_jobs, quality_reports


def test_catalog_jobs_run_twice(spark, sf01):
    database = spark.catalog.currentDatabase()
    databases = {d.name for d in spark.catalog.listDatabases()}
    for _ in range(2):
        listing = {r.table_name: (r.quality, r.rows > 0) for r in catalog_jobs.table_catalog(spark, sf01).collect()}
        assert listing == {"users_bronze": ("bronze", True), "users_silver": ("silver", True), "users_gold": ("gold", True)}
        assert {d.name for d in spark.catalog.listDatabases()} == databases
        assert spark.catalog.currentDatabase() == database

    sizes = {catalog_jobs.register_external_table(spark, sf01).count() for _ in range(2)}
    tables = [t.name for t in spark.catalog.listTables(database)]
    assert len(sizes) == 1 and sum(t.startswith("store_sales_") for t in tables) >= 1
    reports = [quality_reports.expectation_report(spark, sf01).count() for _ in range(2)]
    assert reports[0] == reports[1] == spark.table("expectation_report").count() > 0
