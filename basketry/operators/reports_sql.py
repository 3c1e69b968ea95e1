"""DuckDB SQL for the reports, customer queries and chain steps.

Written over the common table expressions of :mod:`basketry.operators.chain_sql`
with the default parameters (region atlantic, as_of 2031-07-31). The tests
compare each Spark report with its statement here.
"""

from __future__ import annotations

from basketry.operators.chain_sql import AD_CALENDAR, CLEAN_LINES, PRODUCT_HIERARCHY, with_ctes


def over_clean(select: str, extra: list[str] | None = None) -> str:
    return with_ctes(CLEAN_LINES + (extra or []), select)


CALENDAR_NORMALIZE_SQL = """
SELECT CAST(replace(CALENDAR_DT, 'D', '') AS DATE) AS CALENDAR_DT, AD_WEEK_NO, AD_WEEK_END_DT, REGION_DESC,
       FISCAL_YEAR_NO, CAL_YEAR_NO, CAL_MONTH_NO, CAL_QTR_NO, DAY_OF_WEEK_NM, FISCAL_QTR_NO, FISCAL_PER,
       CAST(CASE WHEN regexp_full_match(FISCAL_YEAR_NO, '[0-9]{4}') THEN CAST(FISCAL_YEAR_NO AS INTEGER)
            ELSE year(TRY_CAST(FISCAL_YEAR_NO AS DATE)) END AS INTEGER) AS year,
       lpad(CAST(AD_WEEK_NO AS VARCHAR), 2, '0') AS week,
       CAST(CASE WHEN regexp_full_match(FISCAL_YEAR_NO, '[0-9]{4}') THEN CAST(FISCAL_YEAR_NO AS INTEGER)
            ELSE year(TRY_CAST(FISCAL_YEAR_NO AS DATE)) END AS VARCHAR)
         || lpad(CAST(AD_WEEK_NO AS VARCHAR), 2, '0') AS YEAR_WK
FROM calendar_days WHERE lower(REGION_DESC) = 'atlantic'
"""

CALENDAR_OVERRIDE_SQL = f"""
WITH n AS ({CALENDAR_NORMALIZE_SQL})
SELECT n.CALENDAR_DT, n.AD_WEEK_NO, n.AD_WEEK_END_DT, n.REGION_DESC, n.FISCAL_YEAR_NO, n.CAL_YEAR_NO,
       n.CAL_MONTH_NO, n.CAL_QTR_NO, n.DAY_OF_WEEK_NM, n.FISCAL_QTR_NO, n.FISCAL_PER, n.year, n.week,
       coalesce((SELECT min(o.YEAR_WK) FROM week_overrides o
                 WHERE n.CALENDAR_DT BETWEEN o.START_DT AND o.END_DT), n.YEAR_WK) AS YEAR_WK
FROM n
"""

CALENDAR_MASK_SQL = with_ctes(AD_CALENDAR, "SELECT * FROM cal_mask")
CALENDAR_IMPUTE_SQL = with_ctes(
    AD_CALENDAR,
    "SELECT CALENDAR_DT, CAST(year AS VARCHAR) || week AS YEAR_WK, CAST(year AS INTEGER) AS year, week, QUARTER, PERIOD "
    "FROM cal_imputed",
)
CALENDAR_MERGE_SQL = with_ctes(AD_CALENDAR, "SELECT * FROM cal_merge")
CALENDAR_WEEK_START_SQL = with_ctes(AD_CALENDAR, "SELECT * FROM cal_week_start")
CALENDAR_PREV_WEEK_SQL = with_ctes(AD_CALENDAR, "SELECT * FROM cal_prev")

FISCAL_YEAR_BOUNDS_SQL = with_ctes(
    AD_CALENDAR[:3],
    """SELECT CAST(f.fy AS INTEGER) AS FISCAL_YEAR, f.start_dt AS START_DT, f.end_dt AS END_DT,
       CAST(f.end_dt - f.start_dt AS INTEGER) AS N_DAYS, CAST((f.end_dt - f.start_dt) // 7 AS INTEGER) AS N_WEEKS
FROM fiscal_spans f
WHERE EXISTS (SELECT 1 FROM calendar_days c
              WHERE CAST(replace(c.CALENDAR_DT, 'D', '') AS DATE) >= f.start_dt
                AND CAST(replace(c.CALENDAR_DT, 'D', '') AS DATE) < f.end_dt)""",
)

CALENDAR_CONFLICTS_SQL = """
SELECT REGION, CALENDAR_DT, sum(n) AS N_ROWS, count(*) AS N_DISTINCT FROM (
  SELECT lower(REGION_DESC) AS REGION, CAST(replace(CALENDAR_DT, 'D', '') AS DATE) AS CALENDAR_DT, count(*) AS n
  FROM calendar_days
  GROUP BY ALL_COLUMNS_PLACEHOLDER
) GROUP BY REGION, CALENDAR_DT HAVING sum(n) > 1
""".replace(
    "GROUP BY ALL_COLUMNS_PLACEHOLDER",
    "GROUP BY CALENDAR_DT, AD_WEEK_NO, AD_WEEK_END_DT, REGION_DESC, FISCAL_YEAR_NO, CAL_YEAR_NO, CAL_MONTH_NO, "
    "CAL_QTR_NO, DAY_OF_WEEK_NM, FISCAL_QTR_NO, FISCAL_PER",
)

CALENDAR_GAPS_SQL = """
WITH days AS (
  SELECT DISTINCT lower(REGION_DESC) AS REGION, CAST(replace(CALENDAR_DT, 'D', '') AS DATE) AS d FROM calendar_days
), spans AS (SELECT REGION, min(d) AS lo, max(d) AS hi FROM days GROUP BY REGION)
SELECT s.REGION, CAST(g.d AS DATE) AS CALENDAR_DT
FROM spans s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 DAY)) AS d) g
WHERE NOT EXISTS (SELECT 1 FROM days x WHERE x.REGION = s.REGION AND x.d = CAST(g.d AS DATE))
"""

PRODUCT_IN_REGION_SQL = with_ctes(
    PRODUCT_HIERARCHY,
    "SELECT ITEM_SK, ITEM_NO, ITEM_UOM_CD, ITEM_ENG_DESC, LVL4_ID, LVL3_ID, LVL2_ID, LVL1_ID, "
    "RETAIL_OUTLET_LOCATION_SK FROM prod_region",
)
PRODUCT_WITH_FAMILY_SQL = with_ctes(PRODUCT_HIERARCHY, "SELECT * FROM prod_family")
PRODUCT_BASKETS_SQL = with_ctes(PRODUCT_HIERARCHY, "SELECT * FROM prod_baskets")

TXN_WINDOW_SQL = over_clean("SELECT * FROM w_lines")
TXN_KNOWN_CUSTOMERS_SQL = over_clean("SELECT * FROM known_lines")
CARD_MAP_SQL = over_clean("SELECT * FROM card_pairs")
TXN_WITH_CUSTOMER_SQL = over_clean("SELECT * FROM cust_lines")
TXN_WITH_CALENDAR_SQL = over_clean("SELECT * FROM cal_lines")
TXN_WITH_PRODUCT_SQL = over_clean("SELECT * FROM prod_lines")
TXN_WITH_STORE_SQL = over_clean("SELECT * FROM store_lines")
STORE_LATEST_SQL = over_clean("SELECT * FROM latest_banner")
TXN_WITH_BANNER_SQL = over_clean("SELECT * FROM banner_lines")
COST_DEDUP_SQL = over_clean("SELECT * FROM cost_one")

CUSTOMERS_IN_SCOPE_SQL = over_clean(
    """SELECT DISTINCT CUSTOMER_CARD_ID, 1 AS IN_SCOPE FROM clean_lines
WHERE SELLING_RETAIL_AMT > 0 AND CALENDAR_DT BETWEEN DATE '2029-08-02' AND DATE '2031-07-31'"""
)

CUSTOMERS_NEW_SQL = over_clean(
    """SELECT s.CUSTOMER_CARD_ID, 1 AS IN_SCOPE,
       CASE WHEN (SELECT min(c.CALENDAR_DT) FROM clean_lines c WHERE c.CUSTOMER_CARD_ID = s.CUSTOMER_CARD_ID)
                 >= DATE '2031-06-05' THEN 1 ELSE 0 END AS IS_NEW
FROM (SELECT DISTINCT CUSTOMER_CARD_ID FROM clean_lines
      WHERE SELLING_RETAIL_AMT > 0 AND CALENDAR_DT BETWEEN DATE '2029-08-02' AND DATE '2031-07-31') s"""
)

CUSTOMERS_ACTIVE_SQL = over_clean(
    """SELECT s.CUSTOMER_CARD_ID,
       CASE WHEN EXISTS (SELECT 1 FROM clean_lines c WHERE c.CUSTOMER_CARD_ID = s.CUSTOMER_CARD_ID
                         AND c.SELLING_RETAIL_AMT > 0
                         AND c.CALENDAR_DT BETWEEN DATE '2031-05-08' AND DATE '2031-07-31') THEN 1 ELSE 0 END
         AS IS_ACTIVE
FROM (SELECT DISTINCT CUSTOMER_CARD_ID FROM clean_lines
      WHERE SELLING_RETAIL_AMT > 0 AND CALENDAR_DT BETWEEN DATE '2029-08-02' AND DATE '2031-07-31') s"""
)

WEEKLY_BANNER_SALES_SQL = over_clean(
    """SELECT YEAR_WK, NATIONAL_BANNER_DESC, count(*) AS LINES, count(DISTINCT TRANSACTION_RK) AS BASKETS,
       count(DISTINCT CUSTOMER_CARD_ID) AS CUSTOMERS, sum(SELLING_RETAIL_AMT) AS SALES, sum(E2E_MARGIN) AS MARGIN
FROM clean_lines GROUP BY YEAR_WK, NATIONAL_BANNER_DESC"""
)

WEEK_OVER_WEEK_SALES_SQL = over_clean(
    """SELECT w.YEAR_WK, w.SALES, w.PREV_YEAR_WK, p.SALES AS PREV_SALES, w.SALES - p.SALES AS CHANGE
FROM weekly w LEFT JOIN weekly p ON p.YEAR_WK = w.PREV_YEAR_WK""",
    [
        """weekly AS (
  SELECT YEAR_WK, sum(SELLING_RETAIL_AMT) AS SALES, any_value(YEAR_WK_PREV) AS PREV_YEAR_WK
  FROM clean_lines GROUP BY YEAR_WK
)"""
    ],
)

SALES_BY_FISCAL_PERIOD_SQL = over_clean(
    """SELECT PERIOD, count(*) AS LINES, count(DISTINCT CUSTOMER_CARD_ID) AS CUSTOMERS,
       sum(SELLING_RETAIL_AMT) AS SALES, sum(E2E_MARGIN) AS MARGIN
FROM clean_lines GROUP BY PERIOD"""
)

MARGIN_BY_HIERARCHY_LEVEL_SQL = over_clean(
    """SELECT LVL1_ID, LVL2_ID, 0 AS GROUPING_LEVEL, sum(SELLING_RETAIL_AMT) AS SALES, sum(E2E_MARGIN) AS MARGIN
FROM clean_lines GROUP BY LVL1_ID, LVL2_ID
UNION ALL
SELECT LVL1_ID, NULL, 1, sum(SELLING_RETAIL_AMT), sum(E2E_MARGIN) FROM clean_lines GROUP BY LVL1_ID
UNION ALL
SELECT NULL, NULL, 2, sum(SELLING_RETAIL_AMT), sum(E2E_MARGIN) FROM clean_lines"""
)

BASKET_TOTALS_SQL = over_clean(
    """SELECT TRANSACTION_RK, min(CALENDAR_DT) AS CALENDAR_DT, min(CUSTOMER_CARD_ID) AS CUSTOMER_CARD_ID,
       min(STORE_PHYSICAL_LOCATION_NO) AS STORE_PHYSICAL_LOCATION_NO, count(*) AS LINES,
       count(DISTINCT ITEM_SK) AS ITEMS, CAST(sum(ITEM_QTY) AS BIGINT) AS UNITS,
       sum(SELLING_RETAIL_AMT) AS SALES, sum(E2E_MARGIN) AS MARGIN
FROM clean_lines GROUP BY TRANSACTION_RK"""
)

TOP_ITEMS_PER_CATEGORY_SQL = over_clean(
    """SELECT LVL2_ID, CAST(ITEM_RANK AS INTEGER) AS ITEM_RANK, ITEM_SK, BASKETS, SALES FROM (
  SELECT LVL2_ID, ITEM_SK, BASKETS, SALES,
         row_number() OVER (PARTITION BY LVL2_ID ORDER BY BASKETS DESC, ITEM_SK ASC) AS ITEM_RANK
  FROM (SELECT LVL2_ID, ITEM_SK, count(DISTINCT TRANSACTION_RK) AS BASKETS, sum(SELLING_RETAIL_AMT) AS SALES
        FROM clean_lines WHERE LVL2_ID IS NOT NULL GROUP BY LVL2_ID, ITEM_SK)
) WHERE ITEM_RANK <= 10"""
)

PROMO_SHARE_BY_WEEK_SQL = over_clean(
    """SELECT YEAR_WK, LINES, PROMO_LINES, SALES, PROMO_SALES,
       CASE WHEN SALES = 0 THEN NULL ELSE CAST(PROMO_SALES AS DOUBLE) / CAST(SALES AS DOUBLE) END AS PROMO_SHARE
FROM (SELECT YEAR_WK, count(*) AS LINES,
             count(*) FILTER (WHERE upper(trim(PROMO_SALES_IND_CD)) = 'Y') AS PROMO_LINES,
             sum(SELLING_RETAIL_AMT) AS SALES,
             coalesce(sum(SELLING_RETAIL_AMT) FILTER (WHERE upper(trim(PROMO_SALES_IND_CD)) = 'Y'), 0) AS PROMO_SALES
      FROM clean_lines GROUP BY YEAR_WK)"""
)

WEEKLY_ACTIVE_CUSTOMERS_SQL = over_clean(
    """SELECT w.YEAR_WK, w.WEEK_END_DT,
       (SELECT count(DISTINCT c.CUSTOMER_CARD_ID) FROM clean_lines c
        WHERE c.SELLING_RETAIL_AMT > 0 AND c.CALENDAR_DT BETWEEN w.WEEK_END_DT - INTERVAL 84 DAY AND w.WEEK_END_DT)
         AS ACTIVE_CUSTOMERS
FROM (SELECT a.YEAR_WK, max(a.CALENDAR_DT) AS WEEK_END_DT FROM ad_calendar a
      WHERE a.YEAR_WK IN (SELECT YEAR_WK FROM clean_lines) GROUP BY a.YEAR_WK) w"""
)

NEW_CUSTOMER_COHORTS_SQL = over_clean(
    """SELECT COHORT_YEAR_WK, count(*) AS CUSTOMERS, CAST(sum(returned) AS BIGINT) AS RETURNED FROM (
  SELECT f.CUSTOMER_CARD_ID, f.COHORT_YEAR_WK,
         CASE WHEN EXISTS (SELECT 1 FROM clean_lines c WHERE c.CUSTOMER_CARD_ID = f.CUSTOMER_CARD_ID
                           AND c.CALENDAR_DT > f.first_dt AND c.YEAR_WK <> f.COHORT_YEAR_WK) THEN 1 ELSE 0 END AS returned
  FROM (SELECT c.CUSTOMER_CARD_ID, d.first_dt, min(c.YEAR_WK) AS COHORT_YEAR_WK
        FROM clean_lines c JOIN (SELECT CUSTOMER_CARD_ID, min(CALENDAR_DT) AS first_dt FROM clean_lines
                                 GROUP BY CUSTOMER_CARD_ID) d
          ON c.CUSTOMER_CARD_ID = d.CUSTOMER_CARD_ID AND c.CALENDAR_DT = d.first_dt
        GROUP BY c.CUSTOMER_CARD_ID, d.first_dt) f
) GROUP BY COHORT_YEAR_WK"""
)

COST_COVERAGE_BY_WEEK_SQL = over_clean(
    """SELECT YEAR_WK, NATIONAL_BANNER_DESC, count(*) AS LINES, count(E2E_MARGIN) AS LINES_WITH_MARGIN,
       CAST(count(E2E_MARGIN) AS DOUBLE) / count(*) AS COVERAGE
FROM clean_lines GROUP BY YEAR_WK, NATIONAL_BANNER_DESC"""
)

TXN_WITH_BANNER_AS_OF_SQL = over_clean(
    """SELECT l.TRANSACTION_RK, l.ITEM_SK, l.CALENDAR_DT, l.STORE_PHYSICAL_LOCATION_NO,
       l.NATIONAL_BANNER_DESC AS BANNER_LATEST,
       (SELECT o.NATIONAL_BANNER_DESC FROM outlets o
        WHERE o.STORE_PHYSICAL_LOCATION_NO = l.STORE_PHYSICAL_LOCATION_NO AND o.VALID_FROM_DTTM IS NOT NULL
          AND timezone('UTC', o.VALID_FROM_DTTM) < CAST(l.CALENDAR_DT + INTERVAL 1 DAY AS TIMESTAMP)
        ORDER BY o.VALID_FROM_DTTM DESC, o.NATIONAL_BANNER_DESC ASC LIMIT 1) AS BANNER_AT_SALE
FROM clean_lines l"""
)

STORE_BANNER_HISTORY_SQL = over_clean(
    """SELECT v.STORE_PHYSICAL_LOCATION_NO, v.NATIONAL_BANNER_DESC, v.VALID_FROM_DTTM,
       (SELECT min(o.VALID_FROM_DTTM) FROM outlets o
        WHERE o.STORE_PHYSICAL_LOCATION_NO = v.STORE_PHYSICAL_LOCATION_NO AND o.VALID_FROM_DTTM > v.VALID_FROM_DTTM)
         AS VALID_TO,
       coalesce(v.NATIONAL_BANNER_DESC = b.NATIONAL_BANNER_DESC, false) AS IS_CURRENT
FROM (SELECT DISTINCT STORE_PHYSICAL_LOCATION_NO, VALID_FROM_DTTM, NATIONAL_BANNER_DESC FROM outlets
      WHERE STORE_PHYSICAL_LOCATION_NO IS NOT NULL AND VALID_FROM_DTTM IS NOT NULL) v
LEFT JOIN latest_banner b ON b.STORE_PHYSICAL_LOCATION_NO = v.STORE_PHYSICAL_LOCATION_NO"""
)

LATE_LINES_REPORT_SQL = """
SELECT REGION_DESC, CALENDAR_DT, count(*) AS LINES,
       count(*) FILTER (WHERE timezone('UTC', LOAD_TS) >= CAST(CALENDAR_DT + INTERVAL 3 DAY AS TIMESTAMP)) AS LATE_LINES,
       CAST(max(CAST(timezone('UTC', LOAD_TS) AS DATE) - CALENDAR_DT) AS INTEGER) AS MAX_DELAY_DAYS
FROM txn_lines GROUP BY REGION_DESC, CALENDAR_DT
"""

CUSTOMER_WEEKLY_HISTORY_SQL = over_clean(
    """SELECT CUSTOMER_CARD_ID, YEAR_WK, count(*) AS LINES, count(DISTINCT TRANSACTION_RK) AS BASKETS,
       count(DISTINCT CALENDAR_DT) AS SHOPPING_DAYS, sum(SELLING_RETAIL_AMT) AS SALES, sum(E2E_MARGIN) AS MARGIN
FROM clean_lines GROUP BY CUSTOMER_CARD_ID, YEAR_WK"""
)

CUSTOMER_STATUS_HISTORY_SQL = with_ctes(
    # The oldest status date looks back over 116 weeks of its own.
    [cte.replace("DATE '2029-05-10'", "DATE '2027-05-20'") for cte in CLEAN_LINES]
    + [
        """days AS (
  SELECT CUSTOMER_CARD_ID AS c, CALENDAR_DT AS day, bool_or(SELLING_RETAIL_AMT > 0) AS bought
  FROM clean_lines GROUP BY 1, 2
)""",
        "dates AS (SELECT k, DATE '2029-08-09' + CAST(7 * k AS INTEGER) AS d FROM range(104) t(k))",
        """status AS (
  SELECT c, k, d, CAST(min(day) >= d - 56 AS INTEGER) AS IS_NEW,
         CAST(bool_or(bought AND day >= d - 84) AS INTEGER) AS IS_ACTIVE
  FROM days JOIN dates ON day BETWEEN d - 812 AND d
  GROUP BY c, k, d HAVING bool_or(bought AND day >= d - 728)
)""",
        """numbered AS (
  SELECT *, k - row_number() OVER (PARTITION BY c, IS_NEW, IS_ACTIVE ORDER BY k) AS run FROM status
)""",
    ],
    """SELECT c AS CUSTOMER_CARD_ID, min(d) AS VALID_FROM, max(d) AS VALID_TO, IS_NEW, IS_ACTIVE
FROM numbered GROUP BY c, IS_NEW, IS_ACTIVE, run""",
)

LIFETIME_VALUE_CURVES_SQL = over_clean(
    """SELECT a.PERIOD AS COHORT_PERIOD, p.PERIOD,
       (SELECT count(*) FROM cohorts c WHERE c.first = a.PERIOD) AS CUSTOMERS,
       count(DISTINCT CASE WHEN l.PERIOD = p.PERIOD THEN l.CUSTOMER_CARD_ID END) AS ACTIVE_CUSTOMERS,
       coalesce(sum(CASE WHEN l.PERIOD = p.PERIOD THEN SELLING_RETAIL_AMT END), 0) AS SALES,
       coalesce(sum(CASE WHEN l.PERIOD = p.PERIOD THEN E2E_MARGIN END), 0) AS MARGIN,
       CAST(coalesce(sum(E2E_MARGIN), 0) AS DOUBLE)
         / (SELECT count(*) FROM cohorts c WHERE c.first = a.PERIOD) AS LIFETIME_MARGIN
FROM periods a JOIN periods p ON p.PERIOD >= a.PERIOD
JOIN cohorts k ON k.first = a.PERIOD
JOIN clean_lines l ON l.CUSTOMER_CARD_ID = k.CUSTOMER_CARD_ID AND l.PERIOD <= p.PERIOD
GROUP BY a.PERIOD, p.PERIOD""",
    [
        "periods AS (SELECT DISTINCT PERIOD FROM clean_lines WHERE PERIOD IS NOT NULL)",
        """cohorts AS (
  SELECT CUSTOMER_CARD_ID, min(PERIOD) AS first FROM clean_lines WHERE PERIOD IS NOT NULL GROUP BY 1
)""",
    ],
)

CATEGORY_ASSOCIATIONS_SQL = over_clean(
    """SELECT a.LVL2_ID AS CATEGORY, b.LVL2_ID AS WITH_CATEGORY, count(*) AS BASKETS,
       count(*) / (SELECT count(*) FROM held h WHERE h.LVL2_ID = a.LVL2_ID) AS CONFIDENCE,
       count(*) / (SELECT count(*) FROM held h WHERE h.LVL2_ID = a.LVL2_ID)
         / ((SELECT count(*) FROM held h WHERE h.LVL2_ID = b.LVL2_ID)
            / (SELECT count(DISTINCT TRANSACTION_RK) FROM held)) AS LIFT
FROM held a JOIN held b ON a.TRANSACTION_RK = b.TRANSACTION_RK AND a.LVL2_ID <> b.LVL2_ID
GROUP BY a.LVL2_ID, b.LVL2_ID""",
    ["held AS (SELECT DISTINCT TRANSACTION_RK, LVL2_ID FROM clean_lines WHERE LVL2_ID IS NOT NULL)"],
)

PRICE_ELASTICITY_SQL = over_clean(
    """SELECT MASTER_ARTICLE, PRICE_UNITS, count(*) AS OBSERVATIONS,
       CASE WHEN count(DISTINCT p) > 1 THEN round(regr_slope(ln(v), ln(p)), 6) END AS ELASTICITY
FROM (SELECT *, floor((200 * cents + amount) / (2 * amount)) / 100 AS p, amount / 100 AS v FROM weekly)
WHERE p > 0 GROUP BY MASTER_ARTICLE, PRICE_UNITS""",
    [
        """weekly AS (
  SELECT MASTER_ARTICLE, PRICE_UNITS, CAST(100 * sum(SELLING_RETAIL_AMT) AS BIGINT) AS cents,
         CAST(100 * sum(CASE WHEN PRICE_UNITS = 'KG' THEN ITEM_WEIGHT ELSE ITEM_QTY END) AS BIGINT) AS amount
  FROM clean_lines
  WHERE MASTER_ARTICLE IS NOT NULL AND SELLING_RETAIL_AMT > 0
    AND CASE WHEN PRICE_UNITS = 'KG' THEN ITEM_WEIGHT ELSE ITEM_QTY END > 0
  GROUP BY MASTER_ARTICLE, PRICE_UNITS, YEAR_WK, NATIONAL_BANNER_DESC
)"""
    ],
)

PROMO_CANNIBALIZATION_SQL = over_clean(
    """SELECT w.b AS NATIONAL_BANNER_DESC, w.m AS MASTER_ARTICLE, r.m AS RIVAL_ARTICLE,
       n.promos AS PROMO_WEEKS, n.regulars AS REGULAR_WEEKS,
       coalesce(sum(CASE WHEN w.promo THEN r.s END), 0) / n.promos AS PROMO_SALES,
       coalesce(sum(CASE WHEN NOT w.promo THEN r.s END), 0) / n.regulars AS REGULAR_SALES,
       coalesce(sum(CASE WHEN w.promo THEN r.s END), 0) / n.promos
         / nullif(sum(CASE WHEN NOT w.promo THEN r.s END) / n.regulars, 0) AS RATIO
FROM shelf w
JOIN (SELECT b, m, count(*) FILTER (promo) AS promos, count(*) FILTER (NOT promo) AS regulars
      FROM shelf GROUP BY b, m) n ON w.b IS NOT DISTINCT FROM n.b AND w.m = n.m AND n.promos > 0 AND n.regulars > 0
JOIN shelf r ON r.b IS NOT DISTINCT FROM w.b AND r.wk = w.wk AND r.seg = w.seg AND r.m <> w.m
GROUP BY w.b, w.m, r.m, n.promos, n.regulars""",
    [
        """shelf AS (
  SELECT NATIONAL_BANNER_DESC AS b, LVL4_ID AS seg, MASTER_ARTICLE AS m, YEAR_WK AS wk,
         CAST(sum(SELLING_RETAIL_AMT) AS DOUBLE) AS s,
         2 * count(*) FILTER (upper(trim(PROMO_SALES_IND_CD)) = 'Y') >= count(*) AS promo
  FROM clean_lines
  WHERE SELLING_RETAIL_AMT > 0 AND MASTER_ARTICLE IS NOT NULL AND LVL4_ID IS NOT NULL
  GROUP BY 1, 2, 3, 4
)"""
    ],
)
