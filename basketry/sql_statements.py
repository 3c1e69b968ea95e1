"""Index of the DuckDB SQL statements by the name of the job or report they state.

Each statement is DuckDB SQL over the raw tables registered as views under
their own names, with the default parameters written in. Jobs whose result
plain SQL cannot state (storage round trips, approximate sketches,
streaming, graph components, models) have no entry.
"""

from __future__ import annotations

from basketry.operators import chain_sql as C
from basketry.operators import quality_sql as Q
from basketry.operators import reports_sql as R

DUCKDB_SQL: dict[str, str] = {
    "calendar_normalize": R.CALENDAR_NORMALIZE_SQL,
    "calendar_override": R.CALENDAR_OVERRIDE_SQL,
    "calendar_mask": R.CALENDAR_MASK_SQL,
    "calendar_impute": R.CALENDAR_IMPUTE_SQL,
    "calendar_merge": R.CALENDAR_MERGE_SQL,
    "calendar_week_start": R.CALENDAR_WEEK_START_SQL,
    "calendar_prev_week": R.CALENDAR_PREV_WEEK_SQL,
    "build_ad_calendar": C.AD_CALENDAR_SQL,
    "fiscal_year_bounds": R.FISCAL_YEAR_BOUNDS_SQL,
    "calendar_conflicts": R.CALENDAR_CONFLICTS_SQL,
    "calendar_gaps": R.CALENDAR_GAPS_SQL,
    "product_in_region": R.PRODUCT_IN_REGION_SQL,
    "product_with_family": R.PRODUCT_WITH_FAMILY_SQL,
    "product_baskets": R.PRODUCT_BASKETS_SQL,
    "hierarchy_resolve": C.PRODUCT_HIERARCHY_SQL,
    "build_product_hierarchy": C.PRODUCT_HIERARCHY_SQL,
    "hierarchy_check": Q.HIERARCHY_CHECK_SQL,
    "hierarchy_conflicts": Q.HIERARCHY_CONFLICTS_SQL,
    "table_read": "SELECT * FROM txn_lines WHERE REGION_DESC = 'atlantic'",
    "txn_window": R.TXN_WINDOW_SQL,
    "write_partitioned": R.TXN_WINDOW_SQL,
    "txn_known_customers": R.TXN_KNOWN_CUSTOMERS_SQL,
    "card_map": R.CARD_MAP_SQL,
    "txn_with_customer": R.TXN_WITH_CUSTOMER_SQL,
    "txn_with_calendar": R.TXN_WITH_CALENDAR_SQL,
    "txn_with_product": R.TXN_WITH_PRODUCT_SQL,
    "txn_clean": R.TXN_WITH_PRODUCT_SQL,
    "txn_with_store": R.TXN_WITH_STORE_SQL,
    "store_latest": R.STORE_LATEST_SQL,
    "txn_with_banner": R.TXN_WITH_BANNER_SQL,
    "cost_dedup": R.COST_DEDUP_SQL,
    "snapshot": R.COST_DEDUP_SQL,
    "txn_with_margin": C.CLEAN_LINES_SQL,
    "process_transactions": C.CLEAN_LINES_SQL,
    "customers_in_scope": R.CUSTOMERS_IN_SCOPE_SQL,
    "customers_new": R.CUSTOMERS_NEW_SQL,
    "customers_active": R.CUSTOMERS_ACTIVE_SQL,
    "build_customer_status": C.CUSTOMER_STATUS_SQL,
    "write_checked": C.CUSTOMER_STATUS_SQL,
    "weekly_banner_sales": R.WEEKLY_BANNER_SALES_SQL,
    "customer_weekly_history": R.CUSTOMER_WEEKLY_HISTORY_SQL,
    "week_over_week_sales": R.WEEK_OVER_WEEK_SALES_SQL,
    "sales_by_fiscal_period": R.SALES_BY_FISCAL_PERIOD_SQL,
    "margin_by_hierarchy_level": R.MARGIN_BY_HIERARCHY_LEVEL_SQL,
    "basket_totals": R.BASKET_TOTALS_SQL,
    "top_items_per_category": R.TOP_ITEMS_PER_CATEGORY_SQL,
    "promo_share_by_week": R.PROMO_SHARE_BY_WEEK_SQL,
    "weekly_active_customers": R.WEEKLY_ACTIVE_CUSTOMERS_SQL,
    "new_customer_cohorts": R.NEW_CUSTOMER_COHORTS_SQL,
    "cost_coverage_by_week": R.COST_COVERAGE_BY_WEEK_SQL,
    "txn_with_banner_as_of": R.TXN_WITH_BANNER_AS_OF_SQL,
    "store_banner_history": R.STORE_BANNER_HISTORY_SQL,
    "customer_status_history": R.CUSTOMER_STATUS_HISTORY_SQL,
    "lifetime_value_curves": R.LIFETIME_VALUE_CURVES_SQL,
    "category_associations": R.CATEGORY_ASSOCIATIONS_SQL,
    "price_elasticity": R.PRICE_ELASTICITY_SQL,
    "promo_cannibalization": R.PROMO_CANNIBALIZATION_SQL,
    "late_lines_report": R.LATE_LINES_REPORT_SQL,
    "dimension_key_check": Q.DIMENSION_KEY_CHECK_SQL,
    "card_map_conflicts": Q.CARD_MAP_CONFLICTS_SQL,
    "txn_duplicate_lines": Q.TXN_DUPLICATE_LINES_SQL,
    "cost_conflicts": Q.COST_CONFLICTS_SQL,
    "validate_transactions": Q.VALIDATE_TRANSACTIONS_SQL,
    "txn_drop_funnel": Q.TXN_DROP_FUNNEL_SQL,
    "unmatched_keys_report": Q.UNMATCHED_KEYS_REPORT_SQL,
}
