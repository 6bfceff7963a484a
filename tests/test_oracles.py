"""Every query with a SQL statement of its result is compared with DuckDB."""

import pytest

from tests.helpers import assert_same_rows, data_dir, duck
from warung.plans import baskets, cases, churn, customers, loans, market, participants, retail, subscribers

CASES = [
    (retail.run_yearly_sales, retail.YEARLY_SALES_SQL, False),
    (retail.run_subcategory_sales, retail.SUBCATEGORY_SALES_SQL, True),
    (retail.run_burn_rate, retail.BURN_RATE_SQL, False),
    (retail.run_subcategory_burn_rate, retail.SUBCATEGORY_BURN_RATE_SQL, True),
    (retail.run_yearly_customers, retail.YEARLY_CUSTOMERS_SQL, False),
    (retail.run_dedup_lines, retail.DEDUP_LINES_SQL, False),
    (retail.run_top_customers_by_year, retail.TOP_CUSTOMERS_BY_YEAR_SQL, False),
    (market.run_top_orders, market.TOP_ORDERS_SQL, True),
    (market.run_monthly_orders, market.MONTHLY_ORDERS_SQL, True),
    (market.run_top_avg_buyers, market.TOP_AVG_BUYERS_SQL, True),
    (market.run_large_orders, market.LARGE_ORDERS_SQL, True),
    (market.run_top_categories, market.TOP_CATEGORIES_SQL, True),
    (market.run_high_value_buyers, market.HIGH_VALUE_BUYERS_SQL, True),
    (market.run_dropshippers, market.DROPSHIPPERS_SQL, True),
    (market.run_resellers, market.RESELLERS_SQL, True),
    (market.run_buyer_sellers, market.BUYER_SELLERS_SQL, True),
    (market.run_payment_delay, market.PAYMENT_DELAY_SQL, True),
    (market.run_order_lines_enriched, market.ORDER_LINES_ENRICHED_SQL, False),
    (market.run_category_monthly, market.CATEGORY_MONTHLY_SQL, False),
    (market.run_buyer_cohorts, market.BUYER_COHORTS_SQL, False),
    (market.run_seller_weekly_sales, market.SELLER_WEEKLY_SALES_SQL, False),
    (subscribers.run_id_quarantine, subscribers.ID_QUARANTINE_SQL, False),
    (subscribers.run_null_profile, subscribers.NULL_PROFILE_SQL, True),
    (subscribers.run_describe, subscribers.DESCRIBE_SQL, False),
    (subscribers.run_box_stats, subscribers.BOX_STATS_SQL, False),
    (subscribers.run_value_counts, subscribers.VALUE_COUNTS_SQL, False),
    (customers.run_churn_labels, customers.CHURN_LABELS_SQL, False),
    (customers.run_acquisition, customers.ACQUISITION_SQL, False),
    (customers.run_cohort_transactions, customers.COHORT_TRANSACTIONS_SQL, False),
    (customers.run_avg_amount, customers.AVG_AMOUNT_SQL, False),
    (customers.run_churn_by_product, customers.CHURN_BY_PRODUCT_SQL, False),
    (customers.run_count_bands, customers.COUNT_BANDS_SQL, False),
    (customers.run_amount_bands, customers.AMOUNT_BANDS_SQL, False),
    (customers.run_recency_segments, customers.RECENCY_SEGMENTS_SQL, False),
    (cases.run_daily_ingest, cases.DAILY_SQL, False),
    (cases.run_key_profile, cases.KEY_PROFILE_SQL, False),
    (cases.run_national_summary, cases.NATIONAL_SUMMARY_SQL, False),
    (cases.run_region_summary, cases.REGION_SUMMARY_SQL, False),
    (cases.run_weekly_iso, cases.WEEKLY_ISO_SQL, False),
    (cases.run_weekly_ordinal, cases.WEEKLY_ORDINAL_SQL, False),
    (cases.run_cumulative, cases.CUMULATIVE_SQL, False),
    (loans.run_table_profile, loans.TABLE_PROFILE_SQL, False),
    (loans.run_null_profile, loans.NULL_PROFILE_SQL, True),
    (loans.run_imputation_values, loans.IMPUTATION_VALUES_SQL, False),
    (loans.run_target_by_category, loans.TARGET_BY_CATEGORY_SQL, False),
    (loans.run_class_share, loans.CLASS_SHARE_SQL, False),
    (loans.run_rank_encoding, loans.RANK_ENCODING_SQL, False),
    (loans.run_train_valid_split, loans.TRAIN_VALID_SPLIT_SQL, False),
    (participants.run_enrichment, participants.ENRICHMENT_SQL, False),
    (cases.run_rolling_seven_day, cases.ROLLING_SEVEN_DAY_SQL, False),
    (cases.run_cumulative_long, cases.CUMULATIVE_LONG_SQL, False),
    (cases.run_latest_status, cases.LATEST_STATUS_SQL, True),
    (cases.run_peak_week, cases.PEAK_WEEK_SQL, False),
    (cases.run_feed_quality, cases.FEED_QUALITY_SQL, False),
    (market.run_seller_monthly_ranking, market.SELLER_MONTHLY_RANKING_SQL, False),
    (market.run_repeat_purchase_interval, market.REPEAT_PURCHASE_INTERVAL_SQL, False),
    (customers.run_churn_pivot, customers.CHURN_PIVOT_SQL, False),
    (customers.run_group_means, customers.GROUP_MEANS_SQL, False),
    (loans.run_target_by_age, loans.TARGET_BY_AGE_SQL, False),
    (market.run_delivery_lead_time, market.DELIVERY_LEAD_TIME_SQL, True),
    (market.run_order_reconciliation, market.ORDER_RECONCILIATION_SQL, False),
    (baskets.run_bought_together, baskets.BOUGHT_TOGETHER_SQL, False),
    (baskets.run_buyer_segments, baskets.BUYER_SEGMENTS_SQL, False),
    (cases.run_revisions, cases.REVISIONS_SQL, False),
    (cases.run_published_check, cases.PUBLISHED_CHECK_SQL, False),
    (retail.run_sales_cleansing, retail.SALES_CLEANSING_SQL, False),
]

# These depend on the latest row per subscriber; the scale tables have no ties on it.
CLEAN_CASES = [
    (subscribers.run_cleansing, subscribers.CLEANSING_SQL, False),
    (subscribers.run_latest_snapshot, subscribers.LATEST_SNAPSHOT_SQL, False),
    (subscribers.run_clean_describe, subscribers.CLEAN_DESCRIBE_SQL, False),
    (subscribers.run_cleansing_counts, subscribers.CLEANSING_COUNTS_SQL, True),
    (churn.run_class_share, churn.CLASS_SHARE_SQL, False),
    (churn.run_train_test_split, churn.TRAIN_TEST_SPLIT_SQL, False),
    (churn.run_split_balance, churn.SPLIT_BALANCE_SQL, False),
    (churn.run_category_counts, churn.CATEGORY_COUNTS_SQL, False),
    (churn.run_label_encoding, churn.LABEL_ENCODING_SQL, False),
    (churn.run_histograms, churn.HISTOGRAMS_SQL, False),
    (churn.run_churn_by_tenure_band, churn.CHURN_BY_TENURE_BAND_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in CASES])
def test_matches_oracle(spark, scale, fn, sql, ordered):
    base = data_dir(scale)
    assert_same_rows(fn(spark, base).collect(), duck(base).execute(sql).fetchall(), ordered)


@pytest.mark.parametrize("fn,sql,ordered", CLEAN_CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in CLEAN_CASES])
def test_clean_table_matches_oracle(spark, fn, sql, ordered):
    base = data_dir("sf0.01")
    assert_same_rows(fn(spark, base).collect(), duck(base).execute(sql).fetchall(), ordered)
