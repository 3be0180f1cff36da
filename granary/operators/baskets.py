"""Market-basket mining: name the order lines, build one basket per order and
mine frequent itemsets and single-consequent association rules with Spark's
parallel FP-growth.

The product catalog is a fixed-size table, so the name join is planned as a
broadcast hash join by Spark's size check and a product that sits in most
orders never becomes a hot shuffle key.  Baskets are one ``collect_set``
per order (bounded by the order's size).  FP-growth counts items in a
distributed pass and grows conditional trees partitioned by item.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.scores import format_itemset, format_rule
from granary.session import cut_lineage


def attach_item_names(lines: DataFrame, items: DataFrame, key: str = "product_id",
                      name: str = "product_name") -> DataFrame:
    """Inner equi-join of lines to the catalog; lines with an unknown key vanish."""
    return lines.join(items.select(key, name), key, "inner")


def build_baskets(named: DataFrame, basket: str = "order_id", item: str = "product_name") -> DataFrame:
    """``basket, items``: the distinct non-null item names of each basket, sorted.
    Baskets without any named item give no row."""
    return (named.where(F.col(item).isNotNull())
            .groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias("items")))


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.01, partitions: int | None = None) -> DataFrame:
    """``items, freq``: every itemset in at least ``ceil(min_support * baskets)``
    baskets, items sorted ascending.

    FP-growth grows its conditional trees in ``partitions`` groups (default:
    the session's shuffle partitions), so a small
    basket table with many frequent sets is not mined, and its output not
    expanded into rules, by a single task."""
    spark = baskets.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, numPartitions=parts).fit(baskets.select("items"))
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def rules_from_itemsets(itemsets: DataFrame, min_confidence: float = 0.22) -> DataFrame:
    """``antecedent, consequent, confidence``: for every frequent set S of two or
    more items and every y in S, the rule ``S - {y} => [y]`` with confidence
    ``freq(S) / freq(S - {y})``, kept when at least ``min_confidence``.

    Every subset of a frequent set is frequent, so the antecedent's count is
    always found by the equi-join on the (sorted) item array.
    """
    big = itemsets.where(F.size("items") >= 2)
    split = big.select(F.explode("items").alias("y"), "items", F.col("freq").alias("freq_all"))
    split = split.select(F.array_sort(F.array_except("items", F.array("y"))).alias("antecedent"),
                         F.array("y").alias("consequent"), "freq_all")
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_ante"))
    rules = split.join(ante, "antecedent").select(
        "antecedent", "consequent", (F.col("freq_all") / F.col("freq_ante")).alias("confidence"))
    return rules.where(F.col("confidence") >= min_confidence)


def association_rules(baskets: DataFrame, min_support: float = 0.01, min_confidence: float = 0.22) -> DataFrame:
    """``antecedent, consequent, confidence``: single-consequent rules between frequent sets."""
    return mine_baskets(baskets, min_support, min_confidence)[1]


def mine_baskets(baskets: DataFrame, min_support: float = 0.01,
                 min_confidence: float = 0.22) -> tuple[DataFrame, DataFrame]:
    """Itemsets and rules from one FP-growth run: the itemsets are checkpointed
    (written once to the checkpoint folder) and the rules derived from them."""
    itemsets = cut_lineage(frequent_itemsets(baskets, min_support))
    return itemsets, rules_from_itemsets(itemsets, min_confidence)


def recommend_items(baskets: DataFrame, itemsets: DataFrame, rules: DataFrame, basket: str = "order_id") -> DataFrame:
    """``basket, item, confidence, rank``: what the rules suggest to each basket.

    A rule applies to a basket that holds its whole antecedent and lacks its
    consequent.  Rules are found by a join on the rarest item of their
    antecedent, so a basket meets few rules that do not apply.  An item that
    several rules suggest has the highest of their confidences; ties in rank
    go by name.
    """
    counts = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("x"), "freq")
    by_item = rules.select("antecedent", "consequent", "confidence", F.explode("antecedent").alias("x")).join(counts, "x")
    keyed = by_item.groupBy("antecedent", "consequent", "confidence").agg(F.min(F.struct("freq", "x"))["x"].alias("x"))
    keyed = keyed.select("x", "antecedent", F.col("consequent")[0].alias("item"), "confidence")
    met = baskets.select(basket, "items", F.explode("items").alias("x")).join(keyed, "x")
    applies = (F.forall("antecedent", lambda x: F.array_contains("items", x)) & ~F.array_contains("items", F.col("item")))
    best = met.where(applies).groupBy(basket, "item").agg(F.max("confidence").alias("confidence"))
    order = Window.partitionBy(basket).orderBy(F.col("confidence").desc(), "item")
    return best.withColumn("rank", F.row_number().over(order))


def render_mining(itemsets: DataFrame, rules: DataFrame) -> DataFrame:
    """``kind, rendered, value``: itemsets as ``[a,b]`` with their count, rules
    as ``[a,b]=>[c]`` with their confidence."""
    a = itemsets.select(F.lit("itemset").alias("kind"), format_itemset("items").alias("rendered"),
                        F.col("freq").cast("double").alias("value"))
    b = rules.select(F.lit("rule").alias("kind"), format_rule("antecedent", "consequent").alias("rendered"),
                     F.col("confidence").cast("double").alias("value"))
    return a.unionByName(b)
