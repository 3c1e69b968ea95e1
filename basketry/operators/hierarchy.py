"""Product hierarchy: one parent per child, chosen by recent basket count.

The product table lists each item once per outlet and region, and its
levels are not always consistent (an item under two segments, a segment
under two subcategories). For every adjacent pair of levels the edge
(child, parent) is weighted by the recent baskets of the items behind it;
each child keeps its heaviest parent, ties going to the smallest parent.
Winning edges are then chained upward from each item.

Everything here works on the product dimension (fixed size: items x
outlets), except the basket count, which aggregates the recent slice of the
sales lines down to one row per item before it meets the products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.keys import outlet_key_int, region_matches
from basketry.params import HIERARCHY_LEVELS

PRODUCT_ROW_COLUMNS = [
    "ITEM_SK",
    "ITEM_NO",
    "ITEM_UOM_CD",
    "ITEM_ENG_DESC",
    "LVL4_ID",
    "LVL3_ID",
    "LVL2_ID",
    "LVL1_ID",
    "RETAIL_OUTLET_LOCATION_SK",
]

HIERARCHY_COLUMNS = [
    "ITEM_SK",
    "ITEM_NO",
    "ITEM_UOM_CD",
    "MASTER_ARTICLE",
    "LVL4_ID",
    "LVL3_ID",
    "LVL2_ID",
    "LVL1_ID",
]


class HierarchyCheckFailed(AssertionError):
    """The resolved hierarchy does not hold exactly one row per kept item."""


def region_outlet_keys(outlets: DataFrame, region: str) -> DataFrame:
    return (
        outlets.where(region_matches("REGION_DESC", region))
        .select(outlet_key_int("RETAIL_OUTLET_LOCATION_SK").alias("_outlet_key"))
        .where(F.col("_outlet_key").isNotNull())
        .distinct()
    )


def product_in_region(products: DataFrame, outlets: DataFrame, region: str) -> DataFrame:
    """Product rows listed at an outlet of ``region`` (keys compared as integers).

    A semi join, so rows are never multiplied; repeats stay.
    """
    return (
        products.withColumn("_outlet_key", outlet_key_int("RETAIL_OUTLET_LOCATION_SK"))
        .join(region_outlet_keys(outlets, region), "_outlet_key", "left_semi")
        .select(*PRODUCT_ROW_COLUMNS)
    )


def product_with_family(products: DataFrame, price_families: DataFrame) -> DataFrame:
    """Pair each product row with every distinct price family of its article (NULL if none)."""
    fam = (
        price_families.where(F.col("MASTER_ARTICLE").isNotNull())
        .select("ITEM_NO", "MASTER_ARTICLE")
        .distinct()
    )
    return products.join(fam, "ITEM_NO", "left").select(*products.columns, "MASTER_ARTICLE")


def item_basket_counts(lines: DataFrame, region: str, start, end) -> DataFrame:
    """Distinct baskets per item among the region's lines dated ``start`` to ``end``.

    Spark plans the distinct count as two aggregations, the first keyed on
    (item, basket), so one very popular item is spread over many tasks.
    """
    recent = lines.where(
        (F.col("REGION_DESC") == F.lit(region))
        & (F.col("CALENDAR_DT") >= F.lit(start))
        & (F.col("CALENDAR_DT") <= F.lit(end))
    )
    return recent.groupBy("ITEM_SK").agg(F.count_distinct("TRANSACTION_RK").alias("N_BASKETS"))


def product_baskets(
    products: DataFrame, lines: DataFrame, region: str, start, end, counts: DataFrame | None = None
) -> DataFrame:
    """Add ``N_BASKETS``, the item's distinct recent baskets in the region (0 if none).

    ``counts`` may supply the region's (``ITEM_SK``, ``N_BASKETS``) when they
    were computed for several regions in one pass.
    """
    if counts is None:
        counts = item_basket_counts(lines, region, start, end)
    return (
        products.join(counts, "ITEM_SK", "left")
        .select(*products.columns, F.coalesce("N_BASKETS", F.lit(0)).cast("bigint").alias("N_BASKETS"))
    )


def regional_basket_counts(lines: DataFrame, regions: list[str], start, end) -> DataFrame:
    """Distinct baskets per region and item over ``start`` to ``end``, for several regions in one scan."""
    recent = lines.where(
        F.col("REGION_DESC").isin(list(regions))
        & (F.col("CALENDAR_DT") >= F.lit(start))
        & (F.col("CALENDAR_DT") <= F.lit(end))
    )
    return recent.groupBy("REGION_DESC", "ITEM_SK").agg(F.count_distinct("TRANSACTION_RK").alias("N_BASKETS"))


def level_pairs(levels=HIERARCHY_LEVELS):
    return list(zip(levels[:-1], levels[1:]))


def all_level_edges(baskets: DataFrame, levels=HIERARCHY_LEVELS) -> DataFrame:
    """Weighted edges of every adjacent level pair, in one pass over the product rows.

    The level pairs are stacked into (``LEVEL_NO``, ``CHILD``, ``PARENT``)
    rows with keys as text, so one distinct and one weighted sum serve all
    levels. ``PARENT_NUM`` carries numeric parents by value (NULL for text
    levels) so ties can order numbers by value and text in binary order.
    An edge weighs the basket counts of the distinct items behind it.
    """
    pairs = level_pairs(list(levels))
    numeric = {f.name for f in baskets.schema.fields if f.dataType.typeName() in ("integer", "long", "short")}
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("LEVEL_NO"),
                    F.col(c).cast("string").alias("CHILD"),
                    F.col(p).cast("string").alias("PARENT"),
                    (F.col(p).cast("bigint") if p in numeric else F.lit(None).cast("bigint")).alias("PARENT_NUM"),
                )
                for i, (c, p) in enumerate(pairs)
            ]
        )
    )
    return (
        baskets.select("ITEM_SK", "N_BASKETS", stacked.alias("e"))
        .select("ITEM_SK", "N_BASKETS", "e.*")
        .where(F.col("CHILD").isNotNull() & F.col("PARENT").isNotNull())
        .distinct()
        .groupBy("LEVEL_NO", "CHILD", "PARENT", "PARENT_NUM")
        .agg(F.sum("N_BASKETS").cast("bigint").alias("WEIGHT"))
    )


def all_level_winners(baskets: DataFrame, levels=HIERARCHY_LEVELS) -> DataFrame:
    """Chosen parent of every child at every level: heaviest edge, ties to the smallest parent."""
    order = F.struct(-F.col("WEIGHT"), F.col("PARENT_NUM"), F.col("PARENT"))
    return (
        all_level_edges(baskets, levels)
        .groupBy("LEVEL_NO", "CHILD")
        .agg(F.min_by("PARENT", order).alias("PARENT"))
    )


def hierarchy_resolve(baskets: DataFrame, levels=HIERARCHY_LEVELS) -> DataFrame:
    """One row per item with the chosen parent at every level, chained upward.

    Once a level has no parent, it and every level above it are NULL.
    ``ITEM_UOM_CD`` is the smallest non-null unit code among the item's rows.
    """
    levels = list(levels)
    types = {f.name: f.dataType for f in baskets.schema.fields}
    winners = all_level_winners(baskets, levels)
    out = baskets.groupBy(levels[0]).agg(F.min("ITEM_UOM_CD").alias("ITEM_UOM_CD"))
    for i, (child, parent) in enumerate(level_pairs(levels)):
        win = winners.where(F.col("LEVEL_NO") == i).select(
            F.col("CHILD").alias("_child"), F.col("PARENT").cast(types[parent]).alias(parent)
        )
        out = out.join(win, F.col(child).cast("string") == F.col("_child"), "left").drop("_child")
    return out.select(*[c for c in HIERARCHY_COLUMNS if c in out.columns])


def hierarchy_check(resolved: DataFrame, in_region: DataFrame) -> DataFrame:
    """One row comparing the resolved hierarchy with the items kept in the region.

    ``PASSED`` is true when expected items, result rows and distinct result
    items are equal and every expected item is present, so one lost and one
    duplicated item fails. Computed as one aggregate over a full join.
    """
    expected = in_region.select("ITEM_SK").distinct().withColumn("_expected", F.lit(1))
    result = resolved.groupBy("ITEM_SK").agg(F.count("*").alias("_rows"))
    both = expected.join(result, "ITEM_SK", "full")
    stats = both.agg(
        F.count("_expected").alias("EXPECTED_ITEMS"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("RESULT_ROWS"),
        F.count(F.when(F.col("ITEM_SK").isNotNull() & F.col("_rows").isNotNull(), 1)).alias("DISTINCT_ITEMS"),
        F.count(F.when(F.col("_expected").isNotNull() & F.col("_rows").isNull(), 1)).alias("_missing"),
    )
    passed = (
        (F.col("EXPECTED_ITEMS") == F.col("RESULT_ROWS"))
        & (F.col("RESULT_ROWS") == F.col("DISTINCT_ITEMS"))
        & (F.col("_missing") == 0)
    )
    return stats.select("EXPECTED_ITEMS", "RESULT_ROWS", "DISTINCT_ITEMS", passed.alias("PASSED"))


def assert_hierarchy(check: DataFrame) -> None:
    """Fail the calling job when :func:`hierarchy_check` did not pass (reads one row)."""
    row = check.first()
    if row is None or not row["PASSED"]:
        raise HierarchyCheckFailed(f"hierarchy check failed: {row.asDict() if row else 'no result'}")


def hierarchy_conflicts(baskets: DataFrame, levels=HIERARCHY_LEVELS) -> DataFrame:
    """Children with two or more parents, with the winner and the runner-up's weight.

    ``LEVEL`` is the child's column name; ``CHILD`` and ``CHOSEN_PARENT`` are
    text (numbers in plain decimal). The parents of a child are ranked in a
    window over that child's edges only.
    """
    levels = list(levels)
    children = F.array(*[F.lit(c) for c, _ in level_pairs(levels)])
    edges = all_level_edges(baskets, levels)
    rank = F.row_number().over(
        Window.partitionBy("LEVEL_NO", "CHILD").orderBy(F.desc("WEIGHT"), F.asc("PARENT_NUM"), F.asc("PARENT"))
    )
    ranked = edges.withColumn("_rank", rank)
    per_child = ranked.groupBy("LEVEL_NO", "CHILD").agg(
        F.count("*").alias("N_PARENTS"),
        F.max(F.when(F.col("_rank") == 1, F.col("PARENT"))).alias("CHOSEN_PARENT"),
        F.max(F.when(F.col("_rank") == 1, F.col("WEIGHT"))).alias("CHOSEN_BASKETS"),
        F.max(F.when(F.col("_rank") == 2, F.col("WEIGHT"))).alias("RUNNER_UP_BASKETS"),
    )
    return per_child.where(F.col("N_PARENTS") >= 2).select(
        F.element_at(children, F.col("LEVEL_NO") + 1).alias("LEVEL"),
        "CHILD",
        "N_PARENTS",
        "CHOSEN_PARENT",
        "CHOSEN_BASKETS",
        "RUNNER_UP_BASKETS",
    )
