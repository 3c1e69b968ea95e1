"""Declared schemas of the raw input tables.

Reads check the stored files against these: a missing column or a column of
another type is an error, never a silent cast.
"""

from __future__ import annotations

from pyspark.sql import types as T

TXN_LINES = T.StructType(
    [
        T.StructField("CUSTOMER_SK", T.LongType()),
        T.StructField("CALENDAR_DT", T.DateType()),
        T.StructField("ITEM_SK", T.LongType()),
        T.StructField("TRANSACTION_RK", T.LongType()),
        T.StructField("CUSTOMER_CARD_SK", T.StringType()),
        T.StructField("ITEM_QTY", T.IntegerType()),
        T.StructField("RETAIL_OUTLET_LOCATION_SK", T.StringType()),
        T.StructField("SELLING_RETAIL_AMT", T.DecimalType(18, 2)),
        T.StructField("PROMO_SALES_IND_CD", T.StringType()),
        T.StructField("TRANSACTION_TM", T.StringType()),
        T.StructField("ITEM_WEIGHT", T.DecimalType(10, 2)),
        T.StructField("REGION_DESC", T.StringType()),
        T.StructField("LOAD_TS", T.TimestampType()),
    ]
)

CARD_LINKS = T.StructType(
    [
        T.StructField("CUSTOMER_CARD_SK", T.StringType()),
        T.StructField("CUSTOMER_CARD_ID", T.LongType()),
    ]
)

CALENDAR_DAYS = T.StructType(
    [
        T.StructField("CALENDAR_DT", T.StringType()),
        T.StructField("AD_WEEK_NO", T.IntegerType()),
        T.StructField("AD_WEEK_END_DT", T.StringType()),
        T.StructField("REGION_DESC", T.StringType()),
        T.StructField("FISCAL_YEAR_NO", T.StringType()),
        T.StructField("CAL_YEAR_NO", T.IntegerType()),
        T.StructField("CAL_MONTH_NO", T.IntegerType()),
        T.StructField("CAL_QTR_NO", T.IntegerType()),
        T.StructField("DAY_OF_WEEK_NM", T.StringType()),
        T.StructField("FISCAL_QTR_NO", T.IntegerType()),
        T.StructField("FISCAL_PER", T.StringType()),
    ]
)

WEEK_OVERRIDES = T.StructType(
    [
        T.StructField("YEAR_WK", T.StringType()),
        T.StructField("START_DT", T.DateType()),
        T.StructField("END_DT", T.DateType()),
    ]
)

OUTLETS = T.StructType(
    [
        T.StructField("RETAIL_OUTLET_LOCATION_SK", T.StringType()),
        T.StructField("STORE_PHYSICAL_LOCATION_NO", T.IntegerType()),
        T.StructField("NATIONAL_BANNER_DESC", T.StringType()),
        T.StructField("VALID_FROM_DTTM", T.TimestampType()),
        T.StructField("REGION_DESC", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("ITEM_SK", T.LongType()),
        T.StructField("ITEM_NO", T.IntegerType()),
        T.StructField("ITEM_UOM_CD", T.StringType()),
        T.StructField("ITEM_ENG_DESC", T.StringType()),
        T.StructField("LVL4_ID", T.StringType()),
        T.StructField("LVL3_ID", T.StringType()),
        T.StructField("LVL2_ID", T.StringType()),
        T.StructField("LVL1_ID", T.StringType()),
        T.StructField("RETAIL_OUTLET_LOCATION_SK", T.StringType()),
    ]
)

PRICE_FAMILIES = T.StructType(
    [
        T.StructField("ITEM_NO", T.IntegerType()),
        T.StructField("MASTER_ARTICLE", T.IntegerType()),
        T.StructField("PRICE_FAMILY_DESC", T.StringType()),
    ]
)

COST_WEEKS = T.StructType(
    [
        T.StructField("YEAR_WK", T.StringType()),
        T.StructField("ITEM_NO", T.IntegerType()),
        T.StructField("NATIONAL_BANNER_DESC", T.StringType()),
        T.StructField("NET_PRICE", T.DecimalType(18, 2)),
        T.StructField("E2E_MARGIN", T.DecimalType(10, 2)),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "txn_lines": TXN_LINES,
    "card_links": CARD_LINKS,
    "calendar_days": CALENDAR_DAYS,
    "week_overrides": WEEK_OVERRIDES,
    "outlets": OUTLETS,
    "products": PRODUCTS,
    "price_families": PRICE_FAMILIES,
    "cost_weeks": COST_WEEKS,
}

# The eleven sales-line columns that travel through the cleaning chain.
TXN_COLUMNS = [f.name for f in TXN_LINES.fields if f.name not in ("REGION_DESC", "LOAD_TS")]
