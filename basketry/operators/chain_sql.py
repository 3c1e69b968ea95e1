"""DuckDB SQL for the calendar, hierarchy and cleaning chain.

Plain SQL over the raw tables registered as views under their own names,
with the default parameters written in: region atlantic, as_of 2031-07-31,
fix_dt 2030-05-02. It follows the rules literally (range lookups against a
table of fiscal-year starts, row numbers for "pick one", anti joins for set
differences), so the tests can check the Spark plans, which compute the
same results with date arithmetic and aggregates, against an independent
formulation.

Each constant is a list of common table expressions; ``with_ctes`` turns a
list and a final SELECT into one statement.
"""

from __future__ import annotations


def with_ctes(ctes: list[str], select: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + select


# Fiscal years 2020-2040 with their first day: the first Thursday strictly
# after 28 April of the year before (isodow: Monday 1 ... Thursday 4).
FISCAL_YEARS = [
    """fiscal_anchor AS (
  SELECT fy, make_date(fy - 1, 4, 28) AS anchor FROM range(2020, 2041) t(fy)
)""",
    """fiscal_years AS (
  SELECT fy,
         anchor + CAST(CASE WHEN (4 - isodow(anchor) + 7) % 7 = 0 THEN 7
                            ELSE (4 - isodow(anchor) + 7) % 7 END AS INTEGER) AS start_dt
  FROM fiscal_anchor
)""",
    """fiscal_spans AS (
  SELECT fy, start_dt, lead(start_dt) OVER (ORDER BY fy) AS end_dt FROM fiscal_years
)""",
]

AD_CALENDAR = FISCAL_YEARS + [
    """cal_norm AS (
  SELECT CAST(replace(CALENDAR_DT, 'D', '') AS DATE) AS CALENDAR_DT,
         CAL_YEAR_NO, CAL_MONTH_NO, CAL_QTR_NO, DAY_OF_WEEK_NM, FISCAL_QTR_NO, FISCAL_PER,
         CASE WHEN regexp_full_match(FISCAL_YEAR_NO, '[0-9]{4}') THEN CAST(FISCAL_YEAR_NO AS INTEGER)
              ELSE year(TRY_CAST(FISCAL_YEAR_NO AS DATE)) END AS yr,
         lpad(CAST(AD_WEEK_NO AS VARCHAR), 2, '0') AS wk
  FROM calendar_days
  WHERE lower(REGION_DESC) = 'atlantic'
)""",
    """cal_override AS (
  SELECT n.*,
         coalesce((SELECT min(o.YEAR_WK) FROM week_overrides o
                   WHERE n.CALENDAR_DT BETWEEN o.START_DT AND o.END_DT),
                  CAST(n.yr AS VARCHAR) || n.wk) AS YEAR_WK
  FROM cal_norm n
)""",
    """cal_mask AS (
  SELECT DISTINCT CALENDAR_DT, YEAR_WK,
         CASE WHEN CALENDAR_DT >= DATE '2030-05-02' THEN NULL ELSE yr END AS year,
         CASE WHEN CALENDAR_DT >= DATE '2030-05-02' THEN NULL ELSE wk END AS week,
         CAL_YEAR_NO, CAL_MONTH_NO, CAL_QTR_NO, DAY_OF_WEEK_NM,
         CASE WHEN CALENDAR_DT >= DATE '2030-05-02' THEN NULL ELSE FISCAL_QTR_NO END AS QUARTER,
         CASE WHEN CALENDAR_DT >= DATE '2030-05-02' THEN NULL ELSE FISCAL_PER END AS PERIOD
  FROM cal_override
)""",
    """cal_impute AS (
  SELECT d.CALENDAR_DT, f.fy,
         CAST(d.CALENDAR_DT - f.start_dt AS INTEGER) AS n
  FROM (SELECT DISTINCT CALENDAR_DT FROM cal_mask WHERE CALENDAR_DT >= DATE '2030-05-02') d
  JOIN fiscal_spans f ON d.CALENDAR_DT >= f.start_dt AND d.CALENDAR_DT < f.end_dt
)""",
    """cal_imputed AS (
  SELECT CALENDAR_DT, fy AS year,
         lpad(CAST(n // 7 + 1 AS VARCHAR), 2, '0') AS week,
         CAST(least(4, n // 91 + 1) AS INTEGER) AS QUARTER,
         CAST(fy AS VARCHAR) || 'P' || lpad(CAST(least(13, n // 28 + 1) AS VARCHAR), 2, '0') AS PERIOD
  FROM cal_impute
)""",
    """cal_merge AS (
  SELECT m.CALENDAR_DT,
         coalesce(m.YEAR_WK, CAST(i.year AS VARCHAR) || i.week) AS YEAR_WK,
         CAST(coalesce(m.year, i.year) AS INTEGER) AS year,
         coalesce(m.week, i.week) AS week,
         m.CAL_YEAR_NO, m.CAL_MONTH_NO, m.CAL_QTR_NO, m.DAY_OF_WEEK_NM,
         CAST(coalesce(m.QUARTER, i.QUARTER) AS INTEGER) AS QUARTER,
         coalesce(m.PERIOD, i.PERIOD) AS PERIOD
  FROM cal_mask m LEFT JOIN cal_imputed i ON m.CALENDAR_DT = i.CALENDAR_DT
)""",
    """cal_week_start AS (
  SELECT *, min(CALENDAR_DT) OVER (PARTITION BY YEAR_WK) AS ad_week_start_date
  FROM cal_merge WHERE YEAR_WK IS NOT NULL
)""",
    """cal_prev AS (
  SELECT YEAR_WK, lag(YEAR_WK) OVER (ORDER BY last_dt, YEAR_WK) AS YEAR_WK_PREV
  FROM (SELECT YEAR_WK, max(CALENDAR_DT) AS last_dt FROM cal_week_start GROUP BY YEAR_WK)
)""",
    """ad_calendar AS (
  SELECT DISTINCT s.YEAR_WK, s.CALENDAR_DT, s.year, s.week, s.CAL_YEAR_NO, s.CAL_MONTH_NO, s.CAL_QTR_NO,
         s.DAY_OF_WEEK_NM, s.QUARTER, s.PERIOD, s.ad_week_start_date, p.YEAR_WK_PREV
  FROM cal_week_start s LEFT JOIN cal_prev p ON s.YEAR_WK = p.YEAR_WK
)""",
]

# Outlet keys read as numbers and truncated: '070961' = '70961' = '70961.0'.
_OUTLET_INT = "CAST(trunc(TRY_CAST({c} AS DECIMAL(38,6))) AS BIGINT)"

PRODUCT_HIERARCHY = [
    f"""region_outlets AS (
  SELECT DISTINCT {_OUTLET_INT.format(c="RETAIL_OUTLET_LOCATION_SK")} AS okey
  FROM outlets WHERE lower(REGION_DESC) = 'atlantic'
)""",
    f"""prod_region AS (
  SELECT p.* FROM products p
  WHERE EXISTS (SELECT 1 FROM region_outlets r
                WHERE r.okey = {_OUTLET_INT.format(c="p.RETAIL_OUTLET_LOCATION_SK")})
)""",
    """prod_family AS (
  SELECT p.*, f.MASTER_ARTICLE
  FROM prod_region p
  LEFT JOIN (SELECT DISTINCT ITEM_NO, MASTER_ARTICLE FROM price_families) f ON p.ITEM_NO = f.ITEM_NO
)""",
    """item_baskets AS (
  SELECT ITEM_SK, count(DISTINCT TRANSACTION_RK) AS n
  FROM txn_lines
  WHERE REGION_DESC = 'atlantic' AND CALENDAR_DT BETWEEN DATE '2031-05-01' AND DATE '2031-07-31'
  GROUP BY ITEM_SK
)""",
    """prod_baskets AS (
  SELECT p.*, coalesce(b.n, 0) AS N_BASKETS
  FROM prod_family p LEFT JOIN item_baskets b ON p.ITEM_SK = b.ITEM_SK
)""",
]


def _edge_ctes(child: str, parent: str, name: str) -> str:
    return f"""{name} AS (
  SELECT c, p FROM (
    SELECT c, p, row_number() OVER (PARTITION BY c ORDER BY w DESC, p ASC) AS rn
    FROM (SELECT c, p, sum(N_BASKETS) AS w
          FROM (SELECT DISTINCT ITEM_SK, {child} AS c, {parent} AS p, N_BASKETS FROM prod_baskets
                WHERE {child} IS NOT NULL AND {parent} IS NOT NULL)
          GROUP BY c, p)
  ) WHERE rn = 1
)"""


PRODUCT_HIERARCHY += [
    _edge_ctes("ITEM_SK", "ITEM_NO", "e1"),
    _edge_ctes("ITEM_NO", "MASTER_ARTICLE", "e2"),
    _edge_ctes("MASTER_ARTICLE", "LVL4_ID", "e3"),
    _edge_ctes("LVL4_ID", "LVL3_ID", "e4"),
    _edge_ctes("LVL3_ID", "LVL2_ID", "e5"),
    _edge_ctes("LVL2_ID", "LVL1_ID", "e6"),
    """hierarchy AS (
  SELECT i.ITEM_SK, e1.p AS ITEM_NO, i.ITEM_UOM_CD, e2.p AS MASTER_ARTICLE,
         e3.p AS LVL4_ID, e4.p AS LVL3_ID, e5.p AS LVL2_ID, e6.p AS LVL1_ID
  FROM (SELECT ITEM_SK, min(ITEM_UOM_CD) AS ITEM_UOM_CD FROM prod_baskets GROUP BY ITEM_SK) i
  LEFT JOIN e1 ON e1.c = i.ITEM_SK
  LEFT JOIN e2 ON e2.c = e1.p
  LEFT JOIN e3 ON e3.c = e2.p
  LEFT JOIN e4 ON e4.c = e3.p
  LEFT JOIN e5 ON e5.c = e4.p
  LEFT JOIN e6 ON e6.c = e5.p
)""",
]

TXN_COLUMNS_SQL = (
    "t.CUSTOMER_SK, t.CALENDAR_DT, t.ITEM_SK, t.TRANSACTION_RK, t.CUSTOMER_CARD_SK, t.ITEM_QTY, "
    "t.RETAIL_OUTLET_LOCATION_SK, t.SELLING_RETAIL_AMT, t.PROMO_SALES_IND_CD, t.TRANSACTION_TM, t.ITEM_WEIGHT"
)

CLEAN_LINES = AD_CALENDAR + PRODUCT_HIERARCHY + [
    f"""w_lines AS (
  SELECT {TXN_COLUMNS_SQL} FROM txn_lines t
  WHERE t.REGION_DESC = 'atlantic' AND t.CALENDAR_DT BETWEEN DATE '2029-05-10' AND DATE '2031-07-31'
)""",
    """known_lines AS (
  SELECT * FROM w_lines WHERE CUSTOMER_SK IS NOT NULL AND CUSTOMER_SK NOT IN (1, -1)
)""",
    """card_pairs AS (
  SELECT DISTINCT substr(CUSTOMER_CARD_SK, 2) AS CUSTOMER_CARD_SK, CUSTOMER_CARD_ID FROM card_links
)""",
    """cust_lines AS (
  SELECT l.*, c.CUSTOMER_CARD_ID FROM known_lines l
  LEFT JOIN card_pairs c ON l.CUSTOMER_CARD_SK = c.CUSTOMER_CARD_SK
  WHERE c.CUSTOMER_CARD_ID IS NOT NULL
)""",
    """cal_lines AS (
  SELECT l.*, c.YEAR_WK, c.year, c.week, c.CAL_YEAR_NO, c.CAL_MONTH_NO, c.CAL_QTR_NO, c.DAY_OF_WEEK_NM,
         c.QUARTER, c.PERIOD, c.ad_week_start_date, c.YEAR_WK_PREV
  FROM cust_lines l JOIN ad_calendar c ON l.CALENDAR_DT = c.CALENDAR_DT
)""",
    """prod_lines AS (
  SELECT l.*, h.ITEM_NO, h.ITEM_UOM_CD, h.MASTER_ARTICLE, h.LVL4_ID, h.LVL3_ID, h.LVL2_ID, h.LVL1_ID
  FROM cal_lines l LEFT JOIN hierarchy h ON l.ITEM_SK = h.ITEM_SK
)""",
    f"""store_pairs AS (
  SELECT DISTINCT {_OUTLET_INT.format(c="RETAIL_OUTLET_LOCATION_SK")} AS okey, STORE_PHYSICAL_LOCATION_NO
  FROM outlets
)""",
    f"""store_lines AS (
  SELECT l.*, s.STORE_PHYSICAL_LOCATION_NO FROM prod_lines l
  LEFT JOIN store_pairs s ON s.okey = {_OUTLET_INT.format(c="l.RETAIL_OUTLET_LOCATION_SK")}
)""",
    """latest_banner AS (
  SELECT STORE_PHYSICAL_LOCATION_NO, NATIONAL_BANNER_DESC FROM (
    SELECT STORE_PHYSICAL_LOCATION_NO, NATIONAL_BANNER_DESC,
           row_number() OVER (PARTITION BY STORE_PHYSICAL_LOCATION_NO
                              ORDER BY VALID_FROM_DTTM DESC NULLS LAST, NATIONAL_BANNER_DESC ASC) AS rn
    FROM outlets) WHERE rn = 1
)""",
    """banner_lines AS (
  SELECT l.*, b.NATIONAL_BANNER_DESC FROM store_lines l
  LEFT JOIN latest_banner b ON l.STORE_PHYSICAL_LOCATION_NO = b.STORE_PHYSICAL_LOCATION_NO
  WHERE l.STORE_PHYSICAL_LOCATION_NO IS NOT NULL
)""",
    """cost_one AS (
  SELECT YEAR_WK, ITEM_NO, NATIONAL_BANNER_DESC, NET_PRICE, E2E_MARGIN FROM (
    SELECT *, row_number() OVER (PARTITION BY YEAR_WK, ITEM_NO, NATIONAL_BANNER_DESC
                                 ORDER BY NET_PRICE ASC NULLS LAST, E2E_MARGIN ASC NULLS LAST) AS rn
    FROM cost_weeks) WHERE rn = 1
)""",
    """clean_lines AS (
  SELECT l.*,
         CASE WHEN l.ITEM_UOM_CD = 'KG' THEN 'KG' ELSE 'UNIT' END AS PRICE_UNITS,
         c.NET_PRICE,
         CAST(c.E2E_MARGIN * CASE WHEN l.ITEM_UOM_CD = 'KG' THEN l.ITEM_WEIGHT ELSE l.ITEM_QTY END
              AS DECIMAL(23,4)) AS E2E_MARGIN
  FROM banner_lines l
  LEFT JOIN cost_one c
    ON l.YEAR_WK = c.YEAR_WK AND l.ITEM_NO = c.ITEM_NO AND l.NATIONAL_BANNER_DESC = c.NATIONAL_BANNER_DESC
)""",
]

AD_CALENDAR_SQL = with_ctes(AD_CALENDAR, "SELECT * FROM ad_calendar")
PRODUCT_HIERARCHY_SQL = with_ctes(PRODUCT_HIERARCHY, "SELECT * FROM hierarchy")
CLEAN_LINES_SQL = with_ctes(CLEAN_LINES, "SELECT * FROM clean_lines")

CUSTOMER_STATUS_SQL = with_ctes(
    CLEAN_LINES
    + [
        """in_scope AS (
  SELECT DISTINCT CUSTOMER_CARD_ID FROM clean_lines
  WHERE SELLING_RETAIL_AMT > 0 AND CALENDAR_DT BETWEEN DATE '2029-08-02' AND DATE '2031-07-31'
)""",
        """recent AS (
  SELECT DISTINCT CUSTOMER_CARD_ID FROM clean_lines WHERE CALENDAR_DT >= DATE '2031-06-05'
)""",
        """earlier AS (
  SELECT DISTINCT CUSTOMER_CARD_ID FROM clean_lines WHERE CALENDAR_DT < DATE '2031-06-05'
)""",
        """new_customers AS (
  SELECT r.CUSTOMER_CARD_ID FROM recent r
  WHERE NOT EXISTS (SELECT 1 FROM earlier e WHERE e.CUSTOMER_CARD_ID = r.CUSTOMER_CARD_ID)
)""",
        """active AS (
  SELECT DISTINCT CUSTOMER_CARD_ID FROM clean_lines
  WHERE SELLING_RETAIL_AMT > 0 AND CALENDAR_DT BETWEEN DATE '2031-05-08' AND DATE '2031-07-31'
)""",
    ],
    """SELECT s.CUSTOMER_CARD_ID, 1 AS IN_SCOPE,
       CASE WHEN n.CUSTOMER_CARD_ID IS NULL THEN 0 ELSE 1 END AS IS_NEW,
       CASE WHEN a.CUSTOMER_CARD_ID IS NULL THEN 0 ELSE 1 END AS IS_ACTIVE
FROM in_scope s
LEFT JOIN new_customers n ON s.CUSTOMER_CARD_ID = n.CUSTOMER_CARD_ID
LEFT JOIN active a ON s.CUSTOMER_CARD_ID = a.CUSTOMER_CARD_ID""",
)
