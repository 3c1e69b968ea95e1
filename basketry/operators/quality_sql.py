"""DuckDB SQL for the data-quality checks and chain diagnostics."""

from __future__ import annotations

from basketry.operators.chain_sql import CLEAN_LINES, PRODUCT_HIERARCHY, with_ctes

_OUTLET_INT = "CAST(trunc(TRY_CAST({c} AS DECIMAL(38,6))) AS BIGINT)"


def _key_check(table: str, keys: dict[str, str], others: list[str]) -> str:
    key_sel = ", ".join(f"{expr} AS {name}" for name, expr in keys.items())
    key_names = ", ".join(keys)
    null_any = " OR ".join(f"{name} IS NULL" for name in keys)
    other_sel = (", " + ", ".join(others)) if others else ""
    return f"""(WITH k AS (SELECT {key_sel}{other_sel} FROM {table}),
      per_key AS (SELECT {key_names}, count(*) AS n, count(DISTINCT ROW({', '.join(others) if others else '1'})) AS v_rows
                  FROM (SELECT DISTINCT * FROM k WHERE NOT ({null_any})) d
                  JOIN (SELECT {key_names}, count(*) AS total FROM k WHERE NOT ({null_any}) GROUP BY {key_names}) t
                  USING ({key_names})
                  GROUP BY {key_names})
 SELECT '{table}' AS TABLE_NAME,
        (SELECT count(*) FROM k) AS ROWS,
        (SELECT count(*) FROM k WHERE {null_any}) AS NULL_KEYS,
        (SELECT count(*) FROM per_key) AS DISTINCT_KEYS,
        (SELECT count(*) FROM (SELECT {key_names} FROM k WHERE NOT ({null_any}) GROUP BY {key_names}
                               HAVING count(*) > 1)) AS REPEATED_KEYS,
        (SELECT count(*) FROM per_key WHERE n > 1) AS CONFLICT_KEYS,
        (SELECT count(*) FROM (SELECT {key_names} FROM k WHERE NOT ({null_any}) GROUP BY {key_names}
                               HAVING count(*) > 1)) = 0
          AND (SELECT count(*) FROM k WHERE {null_any}) = 0 AS "UNIQUE")"""


DIMENSION_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    [
        _key_check("card_links", {"k_card": "substr(CUSTOMER_CARD_SK, 2)"}, ["CUSTOMER_CARD_ID"]),
        _key_check(
            "calendar_days",
            {"k_region": "lower(REGION_DESC)", "k_day": "CAST(replace(CALENDAR_DT, 'D', '') AS DATE)"},
            ["AD_WEEK_NO", "AD_WEEK_END_DT", "FISCAL_YEAR_NO", "CAL_YEAR_NO", "CAL_MONTH_NO", "CAL_QTR_NO",
             "DAY_OF_WEEK_NM", "FISCAL_QTR_NO", "FISCAL_PER"],
        ),
        _key_check("week_overrides", {"k_wk": "YEAR_WK"}, ["START_DT", "END_DT"]),
        _key_check(
            "outlets", {"k_outlet": _OUTLET_INT.format(c="RETAIL_OUTLET_LOCATION_SK")}, ["STORE_PHYSICAL_LOCATION_NO"]
        ),
        _key_check(
            "products",
            {"k_item": "ITEM_SK"},
            ["ITEM_NO", "ITEM_UOM_CD", "ITEM_ENG_DESC", "LVL4_ID", "LVL3_ID", "LVL2_ID", "LVL1_ID",
             "RETAIL_OUTLET_LOCATION_SK"],
        ),
        _key_check("price_families", {"k_article": "ITEM_NO"}, ["MASTER_ARTICLE", "PRICE_FAMILY_DESC"]),
        _key_check(
            "cost_weeks",
            {"k_wk": "YEAR_WK", "k_item": "ITEM_NO", "k_banner": "NATIONAL_BANNER_DESC"},
            ["NET_PRICE", "E2E_MARGIN"],
        ),
    ]
)

CARD_MAP_CONFLICTS_SQL = """
SELECT c.CUSTOMER_CARD_SK, c.N_IDS, c.IDS,
       (SELECT count(*) FROM txn_lines t WHERE t.CUSTOMER_CARD_SK = c.CUSTOMER_CARD_SK) AS N_LINES
FROM (SELECT CUSTOMER_CARD_SK, count(*) AS N_IDS, list_sort(list(CUSTOMER_CARD_ID)) AS IDS
      FROM (SELECT DISTINCT substr(CUSTOMER_CARD_SK, 2) AS CUSTOMER_CARD_SK, CUSTOMER_CARD_ID FROM card_links
            WHERE CUSTOMER_CARD_ID IS NOT NULL)
      GROUP BY CUSTOMER_CARD_SK HAVING count(*) >= 2) c
"""

_ALL_TXN = (
    "CUSTOMER_SK, CALENDAR_DT, ITEM_SK, TRANSACTION_RK, CUSTOMER_CARD_SK, ITEM_QTY, RETAIL_OUTLET_LOCATION_SK, "
    "SELLING_RETAIL_AMT, PROMO_SALES_IND_CD, TRANSACTION_TM, ITEM_WEIGHT, REGION_DESC, LOAD_TS"
)

TXN_DUPLICATE_LINES_SQL = f"""
SELECT {_ALL_TXN}, count(*) AS COPIES FROM txn_lines GROUP BY {_ALL_TXN} HAVING count(*) > 1
"""

COST_CONFLICTS_SQL = """
SELECT YEAR_WK, ITEM_NO, NATIONAL_BANNER_DESC, count(*) AS N_ROWS,
       count(DISTINCT ROW(NET_PRICE, E2E_MARGIN)) AS N_DISTINCT,
       min(NET_PRICE) AS MIN_NET_PRICE, max(NET_PRICE) AS MAX_NET_PRICE
FROM cost_weeks GROUP BY YEAR_WK, ITEM_NO, NATIONAL_BANNER_DESC
HAVING count(DISTINCT ROW(NET_PRICE, E2E_MARGIN)) >= 2
"""

VALIDATE_TRANSACTIONS_SQL = f"""
SELECT {_ALL_TXN},
  CASE WHEN CUSTOMER_SK IS NULL THEN 'null_customer'
       WHEN RETAIL_OUTLET_LOCATION_SK IS NULL THEN 'null_outlet'
       WHEN NOT regexp_full_match(RETAIL_OUTLET_LOCATION_SK, '[0-9]+(\\.0)?') THEN 'bad_outlet'
       WHEN CUSTOMER_CARD_SK IS NULL AND CUSTOMER_SK NOT IN (1, -1) THEN 'null_card'
       WHEN PROMO_SALES_IND_CD IS NULL OR PROMO_SALES_IND_CD NOT IN ('Y', 'N') THEN 'bad_promo'
       WHEN ITEM_WEIGHT < 0 THEN 'bad_weight'
       WHEN ITEM_QTY < 1 THEN 'bad_qty'
  END AS REASON
FROM txn_lines
"""

HIERARCHY_CHECK_SQL = with_ctes(
    PRODUCT_HIERARCHY,
    """SELECT e.n AS EXPECTED_ITEMS, r.n AS RESULT_ROWS, r.d AS DISTINCT_ITEMS,
       e.n = r.n AND r.n = r.d
         AND NOT EXISTS (SELECT 1 FROM prod_region p WHERE p.ITEM_SK NOT IN (SELECT ITEM_SK FROM hierarchy)) AS PASSED
FROM (SELECT count(DISTINCT ITEM_SK) AS n FROM prod_region) e,
     (SELECT count(*) AS n, count(DISTINCT ITEM_SK) AS d FROM hierarchy) r""",
)


def _conflict_level(child: str, parent: str) -> str:
    return f"""SELECT '{child}' AS LEVEL, CAST(c AS VARCHAR) AS CHILD, count(*) AS N_PARENTS,
       CAST(max(CASE WHEN rn = 1 THEN p END) AS VARCHAR) AS CHOSEN_PARENT,
       max(CASE WHEN rn = 1 THEN w END) AS CHOSEN_BASKETS, max(CASE WHEN rn = 2 THEN w END) AS RUNNER_UP_BASKETS
FROM (SELECT c, p, w, row_number() OVER (PARTITION BY c ORDER BY w DESC, p ASC) AS rn
      FROM (SELECT c, p, CAST(sum(N_BASKETS) AS BIGINT) AS w
            FROM (SELECT DISTINCT ITEM_SK, {child} AS c, {parent} AS p, N_BASKETS FROM prod_baskets
                  WHERE {child} IS NOT NULL AND {parent} IS NOT NULL)
            GROUP BY c, p))
GROUP BY c HAVING count(*) >= 2"""


HIERARCHY_CONFLICTS_SQL = with_ctes(
    PRODUCT_HIERARCHY,
    "\nUNION ALL\n".join(
        _conflict_level(c, p)
        for c, p in [
            ("ITEM_SK", "ITEM_NO"),
            ("ITEM_NO", "MASTER_ARTICLE"),
            ("MASTER_ARTICLE", "LVL4_ID"),
            ("LVL4_ID", "LVL3_ID"),
            ("LVL3_ID", "LVL2_ID"),
            ("LVL2_ID", "LVL1_ID"),
        ]
    ),
)

TXN_DROP_FUNNEL_SQL = with_ctes(
    CLEAN_LINES,
    """SELECT 0 AS STEP_NO, 'raw' AS STEP, count(*) AS LINES, NULL::BIGINT AS LINES_NO_PRODUCT,
       NULL::BIGINT AS LINES_WITH_MARGIN FROM txn_lines WHERE REGION_DESC = 'atlantic'
UNION ALL SELECT 1, 'window', count(*), NULL, NULL FROM w_lines
UNION ALL SELECT 2, 'known_customers', count(*), NULL, NULL FROM known_lines
UNION ALL SELECT 3, 'with_customer', count(*), NULL, NULL FROM cust_lines
UNION ALL SELECT 4, 'with_calendar', count(*), NULL, NULL FROM cal_lines
UNION ALL SELECT 5, 'with_product', count(*), count(*) FILTER (WHERE ITEM_NO IS NULL), NULL FROM prod_lines
UNION ALL SELECT 6, 'with_store', count(*), count(*) FILTER (WHERE ITEM_NO IS NULL), NULL FROM store_lines
UNION ALL SELECT 7, 'with_banner', count(*), count(*) FILTER (WHERE ITEM_NO IS NULL), NULL FROM banner_lines
UNION ALL SELECT 8, 'with_margin', count(*), count(*) FILTER (WHERE ITEM_NO IS NULL), count(E2E_MARGIN)
  FROM clean_lines""",
)

UNMATCHED_KEYS_REPORT_SQL = with_ctes(
    CLEAN_LINES,
    f"""SELECT 'card' AS LOOKUP, count(*) AS LINES, count(DISTINCT CUSTOMER_CARD_SK) AS KEYS FROM known_lines l
WHERE NOT EXISTS (SELECT 1 FROM card_pairs c WHERE c.CUSTOMER_CARD_SK = l.CUSTOMER_CARD_SK
                  AND c.CUSTOMER_CARD_ID IS NOT NULL)
UNION ALL
SELECT 'calendar', count(*), count(DISTINCT CALENDAR_DT) FROM cust_lines l
WHERE NOT EXISTS (SELECT 1 FROM ad_calendar a WHERE a.CALENDAR_DT = l.CALENDAR_DT)
UNION ALL
SELECT 'product', count(*), count(DISTINCT ITEM_SK) FROM cal_lines l
WHERE NOT EXISTS (SELECT 1 FROM hierarchy h WHERE h.ITEM_SK = l.ITEM_SK)
UNION ALL
SELECT 'outlet', count(*), count(DISTINCT {_OUTLET_INT.format(c="RETAIL_OUTLET_LOCATION_SK")}) FROM store_lines
WHERE STORE_PHYSICAL_LOCATION_NO IS NULL
UNION ALL
SELECT 'cost', count(*), count(DISTINCT ROW(YEAR_WK, ITEM_NO, NATIONAL_BANNER_DESC))
  FILTER (WHERE YEAR_WK IS NOT NULL AND ITEM_NO IS NOT NULL AND NATIONAL_BANNER_DESC IS NOT NULL)
FROM banner_lines l
WHERE NOT EXISTS (SELECT 1 FROM cost_one c WHERE c.YEAR_WK = l.YEAR_WK AND c.ITEM_NO = l.ITEM_NO
                  AND c.NATIONAL_BANNER_DESC = l.NATIONAL_BANNER_DESC)""",
)
