"""How products sell together and against each other: associations, price response, promotions.

Each analysis first shrinks the clean lines to a small table (distinct sets of
categories, weekly sales per price family) with partial aggregates, and only
compares rows of that table with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.reports import is_promo


def category_associations(clean: DataFrame) -> DataFrame:
    """Confidence and lift of every ordered pair of product categories that share a basket.

    Baskets with the same categories are counted together before their pairs
    are listed, so the pairs grow with the number of different sets and not
    with the number of baskets.
    """
    baskets = (
        clean.where(F.col("LVL2_ID").isNotNull())
        .groupBy("TRANSACTION_RK")
        .agg(F.array_sort(F.collect_set("LVL2_ID")).alias("held"))
    )
    sets = baskets.groupBy("held").agg(F.count("*").alias("n"))
    # The pair of a category with itself counts the baskets that hold it; null stands for any basket.
    slots = F.array_append("held", F.lit(None).cast("string"))
    pairs = (
        sets.select("n", slots.alias("slots"), F.explode(slots).alias("CATEGORY"))
        .select("n", "CATEGORY", F.explode("slots").alias("WITH_CATEGORY"))
        .groupBy("CATEGORY", "WITH_CATEGORY")
        .agg(F.sum("n").alias("BASKETS"))
    )
    # At most one row per pair of categories from here on.
    same = F.when(F.col("CATEGORY") == F.col("WITH_CATEGORY"), F.col("BASKETS"))
    anything = F.when(F.col("CATEGORY").isNull() & F.col("WITH_CATEGORY").isNull(), F.col("BASKETS"))
    counted = pairs.select(
        "*",
        F.max(same).over(Window.partitionBy("CATEGORY")).alias("with_first"),
        F.max(same).over(Window.partitionBy("WITH_CATEGORY")).alias("with_second"),
        F.max(anything).over(Window.partitionBy()).alias("all"),
    )
    confidence = F.col("BASKETS") / F.col("with_first")
    return counted.where(F.col("CATEGORY") != F.col("WITH_CATEGORY")).select(
        "CATEGORY",
        "WITH_CATEGORY",
        "BASKETS",
        confidence.alias("CONFIDENCE"),
        (confidence / (F.col("with_second") / F.col("all"))).alias("LIFT"),
    )


def price_elasticity(clean: DataFrame) -> DataFrame:
    """Change of a price family's weekly volume with its price, as the slope between their logarithms.

    One observation is a week in a banner: total volume (kilograms or units)
    and average price, rounded to cents. ``ELASTICITY`` is NULL where the
    price never changed.
    """
    volume = F.when(F.col("PRICE_UNITS") == "KG", F.col("ITEM_WEIGHT")).otherwise(F.col("ITEM_QTY"))
    sold = clean.withColumn("volume", volume).where(
        F.col("MASTER_ARTICLE").isNotNull() & (F.col("SELLING_RETAIL_AMT") > 0) & (F.col("volume") > 0)
    )
    hundredths = lambda total: (total * 100).cast("bigint")
    weekly = sold.groupBy("MASTER_ARTICLE", "PRICE_UNITS", "YEAR_WK", "NATIONAL_BANNER_DESC").agg(
        hundredths(F.sum("SELLING_RETAIL_AMT")).alias("cents"), hundredths(F.sum("volume")).alias("amount")
    )
    # Whole numbers round exactly: the half cent is added before dividing.
    price = F.expr("(200 * cents + amount) div (2 * amount)")
    observed = weekly.withColumn("price", price).where(F.col("price") > 0)
    slope = F.regr_slope(F.log(F.col("amount") / 100), F.log(F.col("price") / 100))
    return observed.groupBy("MASTER_ARTICLE", "PRICE_UNITS").agg(
        F.count("*").alias("OBSERVATIONS"),
        F.when(F.min("price") < F.max("price"), F.round(slope, 6)).alias("ELASTICITY"),
    )


def promo_cannibalization(clean: DataFrame) -> DataFrame:
    """Weekly sales of rival price families while a family is on promotion, beside its regular weeks.

    Rivals belong to the same segment. A week is a promotion week of a family
    in a banner if at least half of its lines there are on promotion.
    """
    shelf = ["banner", "LVL4_ID"]
    weekly = (
        clean.where(
            (F.col("SELLING_RETAIL_AMT") > 0) & F.col("MASTER_ARTICLE").isNotNull() & F.col("LVL4_ID").isNotNull()
        )
        # An array makes the missing banner a value that joins can compare.
        .groupBy(F.array("NATIONAL_BANNER_DESC").alias("banner"), "LVL4_ID", "MASTER_ARTICLE", "YEAR_WK")
        .agg(
            (2 * F.count(F.when(is_promo(), 1)) >= F.count("*")).alias("promo"),
            F.sum("SELLING_RETAIL_AMT").alias("sales"),
        )
    )
    own = Window.partitionBy(*shelf, "MASTER_ARTICLE")
    weeks = (
        weekly.withColumn("PROMO_WEEKS", F.count(F.when(F.col("promo"), 1)).over(own))
        .withColumn("REGULAR_WEEKS", F.count(F.when(~F.col("promo"), 1)).over(own))
        .where((F.col("PROMO_WEEKS") > 0) & (F.col("REGULAR_WEEKS") > 0))
        .drop("sales")
    )
    rivals = weekly.select(*shelf, "YEAR_WK", F.col("MASTER_ARTICLE").alias("RIVAL_ARTICLE"), "sales")
    total = lambda kind: F.coalesce(F.sum(F.when(kind, F.col("sales"))), F.lit(0)).cast("double")
    compared = (
        weeks.join(rivals, [*shelf, "YEAR_WK"])
        .where(F.col("MASTER_ARTICLE") != F.col("RIVAL_ARTICLE"))
        .groupBy("banner", "MASTER_ARTICLE", "RIVAL_ARTICLE", "PROMO_WEEKS", "REGULAR_WEEKS")
        .agg(total(F.col("promo")).alias("in_promo"), total(~F.col("promo")).alias("in_regular"))
        .withColumn("PROMO_SALES", F.col("in_promo") / F.col("PROMO_WEEKS"))
        .withColumn("REGULAR_SALES", F.col("in_regular") / F.col("REGULAR_WEEKS"))
    )
    return compared.select(
        F.col("banner")[0].alias("NATIONAL_BANNER_DESC"),
        "MASTER_ARTICLE",
        "RIVAL_ARTICLE",
        "PROMO_WEEKS",
        "REGULAR_WEEKS",
        "PROMO_SALES",
        "REGULAR_SALES",
        F.when(F.col("REGULAR_SALES") != 0, F.col("PROMO_SALES") / F.col("REGULAR_SALES")).alias("RATIO"),
    )
