"""Queries whose result SQL can state, compared with DuckDB over the same tables."""

import pytest

from lakehold.plans import (
    catalog_jobs,
    changes,
    current_users,
    forecasting,
    layout_jobs,
    lifecycle,
    purchases,
    quality_reports,
    segmentation,
    users,
)
from lakehold.operators.versioned import DuplicateMatchError
from tests.conftest import assert_same

CASES = [
    (users.count_rows, users.LANDED_ROW_COUNTS),
    (users.count_by_postcode, users.BRONZE_POSTCODE_COUNTS),
    (users.top_postcodes, users.TOP_TEN_POSTCODES),
    (users.approx_top_postcodes, users.HEAVY_HITTER_POSTCODES),
    (users.rescue_summary, users.RESCUE_REASON_COUNTS),
    (users.file_inventory, users.LANDED_FILE_INVENTORY),
    (users.spend_conflicts, users.CONFLICTING_SPEND_USERS),
    (users.users_bronze_ingest, users.BRONZE_USERS),
    (catalog_jobs.typed_user_tables, users.BRONZE_USER_TABLE),
    (catalog_jobs.table_checked_append, catalog_jobs.CHECKED_USER_APPEND),
    (users.ingest_backfill, users.BRONZE_USERS_SINCE_FEBRUARY),
    (users.spend_silver_ingest, users.SPEND_SILVER_ROWS),
    (users.users_gold_checked, users.GOLD_USERS_CHECKED),
    (users.medallion_refresh, users.GOLD_USERS_CHECKED),
    (users.infer_schema_sample, users.SAMPLE_FIELD_TYPES),
    (segmentation.minmax_scale, segmentation.SCALED_FEATURES),
    (segmentation.feature_regression, segmentation.FEATURE_FITS),
    (changes.customer_changes_bronze, changes.CUSTOMERS_BRONZE),
    (changes.cdc_clean, changes.CLEAN_CHANGES),
    (layout_jobs.compact_files, changes.CUSTOMERS_BRONZE),
    (changes.cdc_late_changes, changes.LATE_CHANGES),
    (quality_reports.expectation_report, quality_reports.EXPECTATION_ROWS),
    (quality_reports.expectation_daily, quality_reports.EXPECTATIONS_BY_DAY),
    (quality_reports.lineage_report, quality_reports.DATASET_LINEAGE),
    (quality_reports.latest_flow_status, quality_reports.LATEST_FLOW_STATUS),
    (lifecycle.table_history, lifecycle.VERSION_HISTORY),
    (current_users.users_current, current_users.CURRENT_USERS),
    (current_users.users_retention, current_users.USERS_RETENTION),
    (changes.customers_change_export, changes.CUSTOMERS_CHANGED_SINCE_MARCH),
    (quality_reports.stale_datasets, quality_reports.STALE_DATASETS),
    (purchases.customer_purchases_refresh, purchases.CUSTOMER_PURCHASES),
    (users.users_silver_typed, users.SILVER_USERS_TYPED),
    (users.users_silver_titlecase, users.SILVER_USERS_TITLECASE),
    (users.users_gold_inner, users.GOLD_USERS_INNER),
    (users.filter_compare, users.GOLD_USERS_POSTCODE_OVER_50000),
    (lifecycle.delete_where, lifecycle.GOLD_USERS_AFTER_DELETE),
    (lifecycle.read_as_of, lifecycle.GOLD_USERS_AFTER_DELETE),
    (lifecycle.restore_version, users.GOLD_USERS_INNER),
    (lifecycle.merge_upsert, lifecycle.GOLD_USERS_MERGED),
    (lifecycle.users_versioned_lifecycle, lifecycle.GOLD_USERS_MERGED),
    (lifecycle.expire_history, lifecycle.GOLD_USERS_MERGED),
    (layout_jobs.zorder_layout, users.GOLD_USERS_INNER),
    (layout_jobs.partition_layout, layout_jobs.GOLD_USERS_WITH_YEAR),
    (layout_jobs.partitioned_zorder_layout, layout_jobs.GOLD_USERS_WITH_YEAR),
    (changes.cdc_apply_scd1, changes.CURRENT_CUSTOMERS),
    (changes.cdc_incremental_apply, changes.CURRENT_CUSTOMERS),
    (changes.cdc_daily_operations, changes.DAILY_CUSTOMER_OPERATIONS),
    (changes.transactions_incremental_apply, changes.CURRENT_TRANSACTIONS),
    (changes.transactions_current, changes.CURRENT_TRANSACTIONS),
    (changes.customer_transaction_totals, changes.CUSTOMER_TRANSACTION_TOTALS),
    (changes.orphan_transactions, changes.ORPHAN_TRANSACTIONS),
    (changes.positional_join, changes.POSITIONAL_PAIRS),
    (quality_reports.quality_by_dataset, quality_reports.RULE_TOTALS_BY_DATASET),
    (quality_reports.flow_run_summary, quality_reports.FLOW_RUN_SUMMARY),
    (forecasting.forecast_calendar, forecasting.FORECAST_CALENDAR),
    (catalog_jobs.register_external_table, catalog_jobs.STORE_SALES_ROWS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_matches_reference_sql(spark, duck, sf01, job, sql):
    assert_same(job(spark, sf01), duck, sql)


MERGES = {lifecycle.merge_upsert, lifecycle.users_versioned_lifecycle, lifecycle.expire_history,
          lifecycle.table_history}


@pytest.mark.parametrize("job,sql", CASES, ids=[f"odd-{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, duck_odd, odd_dir, job, sql):
    repeated = duck_odd.execute(
        "SELECT count(*) FROM (SELECT batch_id, id FROM user_updates GROUP BY ALL HAVING count(*) > 1)").fetchone()[0]
    if job in MERGES and repeated:
        # A batch repeating an id matches one target row twice: the merge must fail.
        with pytest.raises(DuplicateMatchError):
            job(spark, odd_dir)
        return
    assert_same(job(spark, odd_dir), duck_odd, sql)

