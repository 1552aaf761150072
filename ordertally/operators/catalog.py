"""Product catalog and category tree reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions.codes import cabinet_code
from ordertally.session import ensure_checkpoint_dir

QUOTE_CATEGORY_TYPES = ["QP", "QC"]


def product_categories(product: DataFrame, *extra: str) -> DataFrame:
    """The product-to-category bridge: one row per distinct (product, category)."""
    return product.select("product_number", *extra,
                          F.explode(F.array_distinct("category_ids")).alias("category_id"))


def product_cabinet_codes(product: DataFrame) -> DataFrame:
    """Normalised cabinet code of every product."""
    return product.select("product_number", "product_code", cabinet_code(F.col("product_code")).alias("cabinet_code"))


def catalog_extract(product: DataFrame) -> DataFrame:
    """Catalog columns exactly as stored."""
    return product.select("product_number", "product_code", "product_type", "model_number", "description")


def quick_quote_skus(product: DataFrame, category: DataFrame, product_type: str = "K") -> DataFrame:
    """Distinct quick-quote cabinet codes of kit products with quote category and parent."""
    kits = product.filter((F.col("product_type") == product_type)
                          & ~F.col("product_code").endswith("AR") & ~F.col("product_code").endswith("AL"))
    links = product_categories(kits, "product_code")
    cat = category.filter(F.col("category_type_code").isin(QUOTE_CATEGORY_TYPES)) \
        .select("category_id", "category_code", "parent_category_id")
    parent = category.filter(F.col("category_type_code").isin(QUOTE_CATEGORY_TYPES)) \
        .select(F.col("category_id").alias("parent_category_id"),
                F.col("category_code").alias("parent_category_code"))
    return (links.join(cat, "category_id").join(parent, "parent_category_id")
            .select(cabinet_code(F.col("product_code")).alias("cabinet_code"), "category_id",
                    "category_code", "parent_category_id", "parent_category_code",
                    F.lit(0).alias("priority"))
            .distinct())


def top_category_links(product: DataFrame, category: DataFrame, type_code: str = "S3") -> DataFrame:
    """(product_number, category_id, category_code) for each top-level category a product lists."""
    top = category.filter((F.col("category_type_code") == type_code) & (F.col("parent_category_id") == 0)) \
        .select("category_id", "category_code")
    return product_categories(product).join(top, "category_id") \
        .select("product_number", "category_id", "category_code")


def product_top_category(product: DataFrame, category: DataFrame, type_code: str = "S3") -> DataFrame:
    """Top-level category of each product; NULL when it has none."""
    linked = top_category_links(product, category, type_code)
    return product.select("product_number").join(linked, "product_number", "left") \
        .select("product_number", "category_id", "category_code")


def category_ancestry(category: DataFrame) -> DataFrame:
    """Root, depth and path of every category, marking broken or cyclic chains.

    Every chain starts at its category and walks one parent step per round:
    one left join of all chains with the category table, matching only open
    chains whose next parent is a real id not yet on the path, and one
    projection that closes or extends each chain.  A chain closes when its
    next parent is 0 or NULL (``ok``), already on its path (``cycle``) or has
    no row (``missing_parent``).  Rounds stop when no chain is open, after at
    most the longest chain's length.  Each round's chains are written as a
    reliable checkpoint, so the plan stays one round deep and a lost executor
    costs one round.
    """
    ensure_checkpoint_dir(category.sparkSession)
    nodes = category.select(F.col("category_id").alias("node"), F.col("parent_category_id").alias("up"))
    chains = category.select(
        "category_id", F.array(F.col("category_id")).alias("path"),
        F.col("parent_category_id").alias("next"), F.lit(None).cast("string").alias("status"))
    while True:
        is_open = F.col("status").isNull()
        ends_ok = F.col("next").isNull() | (F.col("next") == 0)
        cycle = F.array_contains(F.col("path"), F.col("next"))
        walking = is_open & ~ends_ok & ~cycle
        joined = chains.join(nodes, walking & (chains["next"] == nodes["node"]), "left")
        chains = joined.select(
            "category_id",
            F.when(walking & F.col("node").isNotNull(), F.concat(F.col("path"), F.array(F.col("node"))))
            .otherwise(F.col("path")).alias("path"),
            F.when(walking & F.col("node").isNotNull(), F.col("up")).otherwise(F.col("next")).alias("next"),
            F.when(~is_open, F.col("status")).when(ends_ok, F.lit("ok")).when(cycle, F.lit("cycle"))
            .when(F.col("node").isNull(), F.lit("missing_parent")).alias("status"),
        ).checkpoint()
        if chains.filter(F.col("status").isNull()).isEmpty():
            break
    return chains.select(
        "category_id",
        F.when(F.col("status") == "ok", F.element_at("path", -1)).alias("root_category_id"),
        (F.size("path") - 1).cast("int").alias("depth"),
        "path", "status")


# ---- reference SQL (DuckDB) stating what the reports return ------------------------------------

_CABINET_CODE_SQL = ("replace(trim(CASE WHEN strpos(product_code, '-') > 0 "
                     "THEN substr(product_code, strpos(product_code, '-') + 1) ELSE product_code END, ' '), "
                     "'\"', '&#34;')")

PRODUCT_CABINET_CODES_SQL = f"SELECT product_number, product_code, {_CABINET_CODE_SQL} AS cabinet_code FROM product"

CATALOG_EXTRACT_SQL = "SELECT product_number, product_code, product_type, model_number, description FROM product"

QUICK_QUOTE_SKUS_SQL = f"""
WITH links AS (SELECT DISTINCT product_number, product_code, unnest(category_ids) AS category_id
               FROM product WHERE product_type = 'K')
SELECT DISTINCT {_CABINET_CODE_SQL} AS cabinet_code, c.category_id, c.category_code,
       c.parent_category_id, pc.category_code AS parent_category_code, 0 AS priority
FROM links l JOIN category c ON c.category_id = l.category_id
JOIN category pc ON pc.category_id = c.parent_category_id
WHERE c.category_type_code IN ('QP', 'QC') AND pc.category_type_code IN ('QP', 'QC')
  AND NOT l.product_code LIKE '%AR' AND NOT l.product_code LIKE '%AL'
"""

PRODUCT_TOP_CATEGORY_SQL = """
WITH links AS (SELECT DISTINCT product_number, unnest(category_ids) AS category_id FROM product),
     top AS (SELECT l.product_number, c.category_id, c.category_code FROM links l
             JOIN category c ON c.category_id = l.category_id
             WHERE c.category_type_code = 'S3' AND c.parent_category_id = 0)
SELECT p.product_number, t.category_id, t.category_code FROM product p LEFT JOIN top t USING (product_number)
"""
