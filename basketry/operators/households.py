"""Households: customer IDs linked through shared cards or shoppers.

The link graph has three kinds of nodes (card keys, customer IDs, shopper
keys) and is solved for connected components with distributed min-label
propagation, hooking and pointer jumping: every round each node takes the
smallest label among itself and its neighbours, hands it on to the node that
its old label names, then jumps to its label's label. So whole groups merge
at once, and long chains take few rounds. Each round is made of joins and
aggregates keyed by node, and the labels are written to the shared checkpoint
folder and read again, so a lost executor only repeats the current round and
every round is planned from the size of the stored labels. Edges are
de-duplicated first, so a card swiped a million times is one edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.keys import card_key
from basketry.llm.staging import Staging


def _node(kind: str, col) -> F.Column:
    return F.concat(F.lit(kind + "|"), col.cast("string"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (the smallest node in the component) for every node of ``edges``.

    ``edges`` has columns ``src`` and ``dst`` of one type that can be ordered, such as
    strings or numbers; direction is ignored.
    Returns ``node``, ``label``.
    """
    # A checkpointed frame keeps the size estimate of its plan. Joining it with itself round after
    # round multiplies that number until it fills the driver; files are estimated by their size.
    spark = edges.sparkSession
    edge_files, label_files = Staging(spark, "component-edges"), Staging(spark, "component-labels")
    sym = edge_files.store(
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct(),
        "edges",
    )
    labels = label_files.store(
        sym.groupBy(F.col("src").alias("node"))
        .agg(F.min("dst").alias("_m"))
        .select("node", F.least("node", "_m").alias("label")),
        "labels",
    )
    while True:  # labels only ever fall, so the rounds end by themselves
        # Propagate: the smallest label among a node and its neighbours.
        neighbour = sym.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(
            F.min("label").alias("_n")
        )
        step = labels.join(neighbour.withColumnRenamed("src", "node"), "node", "left").select(
            "node", F.col("label").alias("_old"), F.least("label", F.coalesce("_n", "label")).alias("label")
        )
        # Hook: the node that a label names takes the smallest label found by those that carry it.
        found = step.groupBy(F.col("_old").alias("node")).agg(F.min("label").alias("_found"))
        step = step.join(found, "node", "left").select(
            "node", "_old", F.least("label", F.coalesce("_found", "label")).alias("label")
        )
        # Jump: a node's label becomes its label's label when that is smaller.
        hop = step.select(F.col("node").alias("_via"), F.col("label").alias("_hop"))
        jumped = label_files.store(
            step.join(hop, step["label"] == hop["_via"], "left")
            .select("node", "_old", F.least("label", F.coalesce("_hop", "label")).alias("label")),
            "labels",
        )
        label_files.drop_before(1)
        labels = jumped.select("node", "label")
        # The round's old label travels with each node, so convergence needs no extra join.
        if jumped.where(F.col("label") != F.col("_old")).isEmpty():
            return labels


def household_edges(card_links: DataFrame, txn_lines: DataFrame, sentinels=(1, -1)) -> DataFrame:
    """Distinct links card key - customer ID (card map) and shopper - card key (sales lines)."""
    cards = card_links.where(F.col("CUSTOMER_CARD_ID").isNotNull()).select(
        _node("C", card_key("CUSTOMER_CARD_SK")).alias("src"),
        _node("I", F.col("CUSTOMER_CARD_ID")).alias("dst"),
    )
    shoppers = txn_lines.where(
        F.col("CUSTOMER_CARD_SK").isNotNull()
        & F.col("CUSTOMER_SK").isNotNull()
        & ~F.col("CUSTOMER_SK").isin(list(sentinels))
    ).select(
        _node("S", F.col("CUSTOMER_SK")).alias("src"),
        _node("C", F.col("CUSTOMER_CARD_SK")).alias("dst"),
    )
    return cards.unionByName(shoppers).distinct()


def customer_identity_components(card_links: DataFrame, txn_lines: DataFrame) -> DataFrame:
    """One row per customer ID of the card map: its household and the IDs in it.

    ``HOUSEHOLD_ID`` is the smallest customer ID in the ID's connected
    component; ``IDS_IN_HOUSEHOLD`` counts the customer IDs in it.
    """
    labels = connected_components(household_edges(card_links, txn_lines))
    ids = labels.where(F.col("node").startswith("I|")).select(
        "label", F.substring("node", 3, 64).cast("bigint").alias("CUSTOMER_CARD_ID")
    )
    households = ids.groupBy("label").agg(
        F.min("CUSTOMER_CARD_ID").alias("HOUSEHOLD_ID"),
        F.count_distinct("CUSTOMER_CARD_ID").alias("IDS_IN_HOUSEHOLD"),
    )
    return ids.join(households, "label").select("CUSTOMER_CARD_ID", "HOUSEHOLD_ID", "IDS_IN_HOUSEHOLD").distinct()
