"""Basket jobs over ``order_lines`` and the ``products`` catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.operators import baskets as B
from granary.session import cut_lineage, fresh_work_dir
from granary.sources.files import read_csv_columns, write_csv
from granary.sources.tables import SCHEMAS, read_table
from granary.functions.scores import format_itemset, format_rule

# DuckDB: baskets, then frequent itemsets level by level (every extension of a
# frequent set by a larger item, kept while it meets the minimum count).
_ITEMSETS_CTE = """
named AS (SELECT o.order_id, p.product_name AS item FROM order_lines o JOIN products p USING (product_id)
          WHERE p.product_name IS NOT NULL),
pairs AS (SELECT DISTINCT order_id, item FROM named),
minc AS (SELECT ceil(0.01 * count(DISTINCT order_id)) AS m FROM pairs),
fp AS (SELECT order_id, item FROM (SELECT order_id, item, count(*) OVER (PARTITION BY item) AS c FROM pairs)
       WHERE c >= (SELECT m FROM minc)),
occ(items, last, order_id) AS (
  SELECT [item], item, order_id FROM fp
  UNION ALL
  SELECT items, last, order_id FROM (
    SELECT list_append(o.items, p.item) AS items, p.item AS last, o.order_id,
           count(*) OVER (PARTITION BY list_append(o.items, p.item)) AS c
    FROM occ o JOIN fp p ON p.order_id = o.order_id AND p.item > o.last)
  WHERE c >= (SELECT m FROM minc)
),
itemsets AS (SELECT items, count(*)::BIGINT AS freq FROM occ GROUP BY items),
rules AS (
  SELECT list_filter(s.items, lambda x: x <> y.y) AS antecedent, [y.y] AS consequent,
         s.freq / a.freq AS confidence
  FROM itemsets s, LATERAL (SELECT unnest(s.items) AS y) y
  JOIN itemsets a ON a.items = list_filter(s.items, lambda x: x <> y.y)
  WHERE len(s.items) >= 2
)
"""

ORDER_LINES_NAMED_SQL = """
SELECT o.order_id, o.product_id, p.product_name, o.add_to_cart_order, o.reordered
FROM order_lines o JOIN products p USING (product_id)
"""
ORDER_BASKETS_SQL = """
SELECT o.order_id, list(DISTINCT p.product_name ORDER BY p.product_name) AS items
FROM order_lines o JOIN products p USING (product_id) WHERE p.product_name IS NOT NULL GROUP BY o.order_id
"""
FREQUENT_ITEMSETS_SQL = "WITH RECURSIVE " + _ITEMSETS_CTE + "SELECT items, freq FROM itemsets"
ASSOCIATION_RULES_SQL = ("WITH RECURSIVE " + _ITEMSETS_CTE +
                         "SELECT antecedent, consequent, confidence FROM rules WHERE confidence >= 0.22")
BASKET_RULE_MINING_SQL = "WITH RECURSIVE " + _ITEMSETS_CTE + """
SELECT 'itemset' AS kind, '[' || array_to_string(items, ',') || ']' AS rendered, freq::DOUBLE AS value FROM itemsets
UNION ALL
SELECT 'rule', '[' || array_to_string(antecedent, ',') || ']=>[' || consequent[1] || ']', confidence
FROM rules WHERE confidence >= 0.22
"""


def named_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.attach_item_names(read_table(spark, base_dir, "order_lines"), read_table(spark, base_dir, "products"))


def baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.build_baskets(named_lines(spark, base_dir))


def order_lines_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with their product name; unknown products dropped."""
    return named_lines(spark, base_dir).select("order_id", "product_id", "product_name", "add_to_cart_order",
                                               "reordered")


def order_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One basket of distinct product names per order."""
    return baskets(spark, base_dir)


def frequent_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product-name sets in at least 1% of baskets."""
    return B.frequent_itemsets(baskets(spark, base_dir), 0.01)


def association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-consequent rules with confidence at least 0.22."""
    return B.association_rules(baskets(spark, base_dir), 0.01, 0.22)


def basket_rule_mining_job(spark: SparkSession, order_lines: DataFrame, products: DataFrame, out_dir: str,
                           min_support: float = 0.01, min_confidence: float = 0.22) -> DataFrame:
    """Name the lines, build baskets, mine itemsets and rules, write each as a
    header CSV (``out_dir/itemsets``, ``out_dir/rules``) and return both rendered
    as ``kind, rendered, value``."""
    bk = B.build_baskets(B.attach_item_names(order_lines, products))
    itemsets, rules = B.mine_baskets(bk, min_support, min_confidence)
    write_csv(itemsets.select(format_itemset("items").alias("itemset"), "freq"), f"{out_dir}/itemsets")
    write_csv(rules.select(format_rule("antecedent", "consequent").alias("rule"), "confidence"),
              f"{out_dir}/rules")
    return B.render_mining(itemsets, rules)


def basket_recommendations(spark: SparkSession, order_lines: str, products: str, out_dir: str,
                           min_support: float = 0.01, min_confidence: float = 0.22) -> DataFrame:
    """Entry job: suggest products to every order by the rules mined from all orders.

    Reads order lines and products from CSV files with a header and writes
    ``order_id, item, confidence, rank`` as CSV to a new folder."""
    lines, names = SCHEMAS["order_lines"], SCHEMAS["products"]
    named = B.attach_item_names(read_csv_columns(spark, order_lines, [lines["order_id"], lines["product_id"]]),
                                read_csv_columns(spark, products, [names["product_id"], names["product_name"]]))
    bk = cut_lineage(B.build_baskets(named))
    itemsets, rules = B.mine_baskets(bk, min_support, min_confidence)
    found = cut_lineage(B.recommend_items(bk, itemsets, rules))
    write_csv(found, out_dir, mode="error")
    return found


def basket_rule_mining(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entry job: mine the order baskets and write itemsets and rules."""
    return basket_rule_mining_job(spark, read_table(spark, base_dir, "order_lines"),
                                  read_table(spark, base_dir, "products"), out_dir or fresh_work_dir(spark, "basket_mining"))
