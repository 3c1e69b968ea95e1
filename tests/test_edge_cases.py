"""Small hand-built inputs for the rules of each operator, including odd rows."""

import datetime as dt
from decimal import Decimal

import pytest

from basketry.functions.fiscal import python_fiscal_year_start
from basketry.operators import calendar, customers, hierarchy, quality, transactions
from basketry.sources import schemas

D = dt.date


def lines_frame(spark, rows):
    """Sales lines from dicts; unspecified columns are NULL."""
    cols = schemas.TXN_LINES.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.TXN_LINES)


def test_window_bounds_are_inclusive(spark):
    days = [D(2019, 5, 8), D(2019, 5, 9), D(2021, 7, 29), D(2021, 7, 30)]
    df = lines_frame(spark, [{"CALENDAR_DT": d, "REGION_DESC": "atlantic"} for d in days])
    as_of = D(2021, 7, 29)
    out = transactions.txn_window(df, "atlantic", as_of - dt.timedelta(weeks=116), as_of)
    assert sorted(r.CALENDAR_DT for r in out.collect()) == [D(2019, 5, 9), D(2021, 7, 29)]


def test_window_region_is_exact_and_empty_column_list_keeps_all(spark):
    df = lines_frame(spark, [{"REGION_DESC": "atlantic"}, {"REGION_DESC": "Atlantic"}])
    out = transactions.txn_window(df, "atlantic", columns=[])
    assert out.count() == 1 and out.columns == schemas.TXN_LINES.fieldNames()


def test_known_customers_drop_sentinels_and_nulls(spark):
    df = lines_frame(spark, [{"CUSTOMER_SK": c} for c in (1, -1, None, 0, 2)])
    assert sorted(r.CUSTOMER_SK for r in transactions.txn_known_customers(df).collect()) == [0, 2]


def test_card_map_keeps_whole_key(spark):
    key = "C" + "12345678901234567890"
    cards = spark.createDataFrame([(key, 5), (key, 5), ("L99", None)], schemas.CARD_LINKS)
    got = {(r.CUSTOMER_CARD_SK, r.CUSTOMER_CARD_ID) for r in transactions.card_map(cards).collect()}
    assert got == {("12345678901234567890", 5), ("99", None)}


def test_customer_join_multiplicities(spark):
    cards = spark.createDataFrame(
        [("Cnull", None), ("Conce", 7), ("Lonce", 7), ("Ctwo", 8), ("Ktwo", 9)], schemas.CARD_LINKS
    )
    df = lines_frame(
        spark,
        [{"CUSTOMER_CARD_SK": k, "CUSTOMER_SK": 3} for k in ("unmapped", "null", "once", "two", None)],
    )
    out = transactions.txn_with_customer(df.select(*schemas.TXN_COLUMNS), transactions.card_map(cards))
    counts = {}
    for r in out.collect():
        counts[r.CUSTOMER_CARD_SK] = counts.get(r.CUSTOMER_CARD_SK, 0) + 1
    assert counts == {"once": 1, "two": 2}


def test_outlet_keys_compare_as_integers(spark):
    outlets = spark.createDataFrame(
        [("007", 70, "B", dt.datetime(2020, 1, 1), "Atlantic")], schemas.OUTLETS
    )
    df = lines_frame(spark, [{"RETAIL_OUTLET_LOCATION_SK": k, "ITEM_SK": i} for i, k in enumerate(["7", "7.0", "x7", None])])
    out = transactions.txn_with_store(df.select(*schemas.TXN_COLUMNS), transactions.store_map(outlets))
    got = {r.ITEM_SK: r.STORE_PHYSICAL_LOCATION_NO for r in out.collect()}
    assert got == {0: 70, 1: 70, 2: None, 3: None}


def test_latest_banner_orders_nulls_last_and_ties_by_banner(spark):
    rows = [
        ("1", 5, "A", dt.datetime(2020, 1, 1), "West"),
        ("1", 5, "C", dt.datetime(2021, 1, 1), "West"),
        ("1", 5, "B", dt.datetime(2021, 1, 1), "West"),
        ("1", 5, "D", None, "West"),
        ("2", None, "Z", dt.datetime(2021, 1, 1), "West"),
    ]
    out = {r[0]: r[1] for r in transactions.store_latest(spark.createDataFrame(rows, schemas.OUTLETS)).collect()}
    assert out == {5: "B", None: "Z"}


def test_banner_step_drops_null_store_keeps_unknown_store(spark):
    latest = spark.createDataFrame([(5, "B")], "STORE_PHYSICAL_LOCATION_NO int, NATIONAL_BANNER_DESC string")
    df = spark.createDataFrame([(1, 5), (2, None), (3, 6)], "ITEM_SK bigint, STORE_PHYSICAL_LOCATION_NO int")
    out = {r.ITEM_SK: r.NATIONAL_BANNER_DESC for r in transactions.txn_with_banner(df, latest).collect()}
    assert out == {1: "B", 3: None}


def test_cost_dedup_keeps_one_whole_row(spark):
    rows = [
        ("203001", 1, "B", Decimal("5.00"), Decimal("1.00")),
        ("203001", 1, "B", Decimal("4.00"), Decimal("2.00")),
        ("203001", 1, "B", None, Decimal("0.10")),
        (None, 2, "B", Decimal("3.00"), None),
        (None, 2, "B", Decimal("3.00"), Decimal("9.00")),
    ]
    out = transactions.cost_dedup(spark.createDataFrame(rows, schemas.COST_WEEKS)).collect()
    got = {(r.YEAR_WK, r.ITEM_NO): (r.NET_PRICE, r.E2E_MARGIN) for r in out}
    assert got == {("203001", 1): (Decimal("4.00"), Decimal("2.00")), (None, 2): (Decimal("3.00"), Decimal("9.00"))}


def test_margin_by_weight_or_count(spark):
    costs = spark.createDataFrame(
        [("203001", 1, "B", Decimal("9.99"), Decimal("2.00"))],
        "YEAR_WK string, ITEM_NO int, NATIONAL_BANNER_DESC string, NET_PRICE decimal(18,2), E2E_MARGIN decimal(10,2)",
    )
    df = spark.createDataFrame(
        [(k, "203001", 1, "B", uom, Decimal("1.50"), 4) for k, uom in enumerate(["KG", "kg", None])]
        + [(3, "203002", 1, "B", "KG", Decimal("1.50"), 4)],
        "ITEM_SK bigint, YEAR_WK string, ITEM_NO int, NATIONAL_BANNER_DESC string, ITEM_UOM_CD string, "
        "ITEM_WEIGHT decimal(10,2), ITEM_QTY int",
    )
    out = {r.ITEM_SK: (r.PRICE_UNITS, r.E2E_MARGIN, r.NET_PRICE) for r in transactions.txn_with_margin(df, costs).collect()}
    assert out[0] == ("KG", Decimal("3.0000"), Decimal("9.99"))
    assert out[1][:2] == ("UNIT", Decimal("8.0000"))
    assert out[2][:2] == ("UNIT", Decimal("8.0000"))
    assert out[3] == ("KG", None, None)


def _clean(spark, rows):
    return spark.createDataFrame(rows, "CUSTOMER_CARD_ID bigint, CALENDAR_DT date, SELLING_RETAIL_AMT decimal(18,2)")


def test_customer_windows(spark):
    as_of = D(2021, 7, 29)
    rows = [
        (1, D(2019, 7, 31), Decimal("5")),  # only sale before the in-scope window
        (2, D(2019, 8, 1), Decimal("5")),  # first day of the window
        (3, D(2021, 7, 1), Decimal("-5")),  # only refunds
        (4, D(2021, 6, 3), Decimal("5")),  # first sale on the new cut-off
        (5, D(2021, 6, 2), Decimal("5")),  # first sale a day earlier
        (6, D(2020, 3, 1), Decimal("-1")),  # an old refund ...
        (6, D(2021, 7, 1), Decimal("5")),  # ... then a recent sale: not new
        (7, D(2021, 5, 6), Decimal("5")),  # last sale on the active cut-off
        (8, D(2021, 5, 5), Decimal("5")),  # a day before it
    ]
    status = {r.CUSTOMER_CARD_ID: (r.IS_NEW, r.IS_ACTIVE) for r in customers.customer_status(_clean(spark, rows), as_of).collect()}
    assert set(status) == {2, 4, 5, 6, 7, 8}
    assert status[4][0] == 1 and status[5][0] == 0 and status[6][0] == 0
    assert status[7][1] == 1 and status[8][1] == 0


def test_status_equals_flags_worked_out_one_by_one(spark):
    as_of = D(2021, 7, 29)
    rows = [(i % 7, D(2019, 1, 1) + dt.timedelta(days=37 * i), Decimal(i % 5 - 1)) for i in range(30)]
    expected = {}
    for customer in range(7):
        bought = [day for c, day, amount in rows if c == customer and amount > 0 and day <= as_of]
        if any(day >= as_of - dt.timedelta(weeks=104) for day in bought):
            first = min(day for c, day, _ in rows if c == customer)
            active = any(day >= as_of - dt.timedelta(weeks=12) for day in bought)
            expected[customer] = (int(first >= as_of - dt.timedelta(weeks=8)), int(active))
    status = customers.customer_status(_clean(spark, rows), as_of).collect()
    assert {r.CUSTOMER_CARD_ID: (r.IS_NEW, r.IS_ACTIVE) for r in status} == expected


@pytest.mark.parametrize(
    "day,expected",
    [
        (D(2021, 4, 29), ("202201", "01", 1, "2022P01")),
        (D(2021, 7, 28), ("202213", "13", 1, "2022P04")),
        (D(2021, 7, 29), ("202214", "14", 2, "2022P04")),
        (D(2022, 5, 4), ("202253", "53", 4, "2022P13")),
    ],
)
def test_imputed_fiscal_fields(spark, day, expected):
    df = spark.createDataFrame([(day,)], "CALENDAR_DT date")
    row = calendar.calendar_impute(df, D(2021, 4, 29)).collect()[0]
    assert (row.YEAR_WK, row.week, row.QUARTER, row.PERIOD) == expected


def test_fiscal_year_starts_are_first_thursday_after_april_28(spark):
    for fy in range(2018, 2036):
        start = python_fiscal_year_start(fy)
        assert start.weekday() == 3 and D(fy - 1, 4, 28) < start <= D(fy - 1, 5, 5)
    bounds = spark.createDataFrame([("D2021-04-29", "x")], "CALENDAR_DT string, REGION_DESC string")
    row = calendar.fiscal_year_bounds(bounds).collect()[0]
    assert (row.FISCAL_YEAR, row.START_DT, row.N_DAYS, row.N_WEEKS) == (2022, D(2021, 4, 29), 371, 53)


def raw_calendar(spark, rows):
    cols = schemas.CALENDAR_DAYS.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.CALENDAR_DAYS)


def test_wrong_source_week_key_survives_merge(spark):
    raw = raw_calendar(
        spark,
        [{"CALENDAR_DT": "D2021-05-06", "AD_WEEK_NO": 7, "FISCAL_YEAR_NO": "2022", "REGION_DESC": "Quebec",
          "CAL_YEAR_NO": 2021, "CAL_MONTH_NO": 5, "CAL_QTR_NO": 2, "DAY_OF_WEEK_NM": "Thursday"}],
    )
    overrides = spark.createDataFrame([], schemas.WEEK_OVERRIDES)
    fix = D(2021, 4, 29)
    masked = calendar.calendar_mask(calendar.calendar_override(calendar.calendar_normalize(raw, "QUEBEC"), overrides), fix)
    row = calendar.calendar_merge(masked, fix).collect()[0]
    assert (row.YEAR_WK, row.week, row.year) == ("202207", "02", 2022)


def test_override_null_bound_matches_nothing_and_smallest_key_wins(spark):
    raw = raw_calendar(
        spark,
        [{"CALENDAR_DT": f"D2021-05-0{d}", "AD_WEEK_NO": 99, "FISCAL_YEAR_NO": "2022", "REGION_DESC": "West",
          "CAL_YEAR_NO": 2021, "CAL_MONTH_NO": 5, "CAL_QTR_NO": 2, "DAY_OF_WEEK_NM": "x"} for d in (1, 2, 3)],
    )
    overrides = spark.createDataFrame(
        [("202201", D(2021, 5, 1), D(2021, 5, 2)), ("202101", D(2021, 5, 2), D(2021, 5, 2)), ("209901", D(2021, 5, 3), None)],
        schemas.WEEK_OVERRIDES,
    )
    out = calendar.calendar_override(calendar.calendar_normalize(raw, "west"), overrides)
    got = {r.CALENDAR_DT.day: r.YEAR_WK for r in out.collect()}
    assert got == {1: "202201", 2: "202101", 3: "202299"}


def test_prev_week_crosses_year_end_and_skips_gaps(spark):
    rows = [(D(2022, 5, 4), "202253"), (D(2022, 5, 5), "202301"), (D(2022, 5, 12), "202302"), (D(2022, 5, 26), "202304")]
    df = spark.createDataFrame(rows, "CALENDAR_DT date, YEAR_WK string")
    prev = {r.YEAR_WK: r.YEAR_WK_PREV for r in calendar.calendar_prev_week(df).collect()}
    assert prev == {"202253": None, "202301": "202253", "202302": "202301", "202304": "202302"}


def test_week_start_drops_days_without_key(spark):
    df = spark.createDataFrame([(D(2022, 5, 5), "202301"), (D(2022, 5, 6), "202301"), (D(2022, 5, 7), None)], "CALENDAR_DT date, YEAR_WK string")
    out = calendar.calendar_week_start(df).collect()
    assert len(out) == 2 and {r.ad_week_start_date for r in out} == {D(2022, 5, 5)}


def _baskets(spark, rows):
    return spark.createDataFrame(
        rows,
        "ITEM_SK bigint, ITEM_NO int, ITEM_UOM_CD string, MASTER_ARTICLE int, LVL4_ID string, LVL3_ID string, "
        "LVL2_ID string, LVL1_ID string, N_BASKETS bigint",
    )


def test_parent_choice_by_weight_then_smallest(spark):
    rows = [
        (1, 10, "EA", 100, "S1", "C1", "G1", "D1", 5),
        (2, 10, "EA", 100, "S1", "C2", "G1", "D1", 3),  # S1 -> C1 (5) beats C2 (3)
        (3, 20, "EA", 200, "S2", "C9", "G2", "D1", 4),
        (4, 20, "EA", 200, "S2", "C8", "G2", "D1", 4),  # tie: smaller parent C8
        (5, 30, "EA", 300, "S3", "C5", None, "D1", 9),
        (6, 31, "EA", 301, "S4", "C5", "G7", "D1", 1),  # NULL parent never wins: C5 -> G7
        (7, 40, None, None, "S5", "C6", "G3", "D2", 0),  # no price family: levels above are NULL
    ]
    out = {r.ITEM_SK: r for r in hierarchy.hierarchy_resolve(_baskets(spark, rows)).collect()}
    assert out[1].LVL3_ID == "C1" and out[2].LVL3_ID == "C1"
    assert out[3].LVL3_ID == "C8"
    assert out[5].LVL2_ID == "G7"
    assert out[7].MASTER_ARTICLE is None and out[7].LVL4_ID is None and out[7].LVL1_ID is None
    assert len(out) == 7


def test_hierarchy_check_catches_lost_plus_duplicated_item(spark):
    expected = spark.createDataFrame([(1,), (2,), (3,)], "ITEM_SK bigint")
    bad = spark.createDataFrame([(1,), (2,), (2,)], "ITEM_SK bigint")
    row = hierarchy.hierarchy_check(bad, expected).collect()[0]
    assert (row.EXPECTED_ITEMS, row.RESULT_ROWS, row.DISTINCT_ITEMS, row.PASSED) == (3, 3, 2, False)
    with pytest.raises(hierarchy.HierarchyCheckFailed):
        hierarchy.assert_hierarchy(hierarchy.hierarchy_check(bad, expected))
    assert hierarchy.hierarchy_check(expected, expected).collect()[0].PASSED


def test_numeric_parent_ties_order_by_value(spark):
    # One item listed under articles 10 and 9 with equal weight: 9 wins (as text, '10' would).
    rows = [
        (1, 10, "EA", 100, "S1", "C1", "G1", "D1", 2),
        (1, 9, "EA", 100, "S1", "C1", "G1", "D1", 2),
    ]
    out = hierarchy.hierarchy_resolve(_baskets(spark, rows)).collect()
    assert len(out) == 1 and out[0].ITEM_NO == 9 and out[0].MASTER_ARTICLE == 100


def test_copies_are_counted_only_after_lines_were_dealt_out(spark):
    lines = spark.createDataFrame([tuple(None for _ in schemas.TXN_LINES)], schemas.TXN_LINES)
    plan = quality.txn_duplicate_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan.split("Exchange")[0] and "Aggregate" not in plan.split("Exchange")[-1]
