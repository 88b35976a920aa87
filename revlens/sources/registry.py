"""Seller, product and program registries with their defaults filled.

The registries are small dimension tables.  ``products`` and ``programs`` are
fixed lists of a handful of rows, so joins against them are broadcast
explicitly; ``sellers`` grows with the business, so joins against it are left
to Spark's size-based choice (broadcast when measured small, else shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.metrics import ARMS, CONTROL_ARM, DEFAULT_PREFIX, DEFAULT_PRODUCT


def name_or_id(name: str = "seller_name", ident: str = "seller_id"):
    """A display name, falling back to the id when null or blank."""
    return F.when(F.trim(F.col(name)) == "", F.col(ident)).otherwise(F.coalesce(F.col(name), F.col(ident)))


def seller_registry(sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Sellers with defaults: name from id, product display, channel prefix, flags true."""
    prods = F.broadcast(products.select(F.col("product").alias("_product"),
                                        F.col("channel").alias("_prefix")))
    with_product = sellers.withColumn("product", F.coalesce("product", F.lit(DEFAULT_PRODUCT)))
    return (with_product.join(prods, with_product["product"] == prods["_product"], "left")
            .select(
                "seller_id",
                name_or_id().alias("seller_name"),
                "tam",
                "product",
                F.coalesce("_prefix", F.lit(DEFAULT_PREFIX)).alias("channel_prefix"),
                F.coalesce("email", F.array().cast("array<string>")).alias("email"),
                "custom_filter",
                F.coalesce("attach_file", F.lit(True)).alias("attach_file"),
                F.coalesce("send_mail", F.lit(True)).alias("send_mail"),
            ))


def product_channels(sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Each registered seller's eleven channels, ``<prefix>_<arm>``, with the control flag."""
    reg = seller_registry(sellers, products)
    return (reg.select("seller_id", "channel_prefix",
                       F.explode(F.array(*[F.lit(a) for a in ARMS])).alias("arm"))
            .select("seller_id", "arm",
                    F.concat_ws("_", "channel_prefix", "arm").alias("channel"),
                    (F.col("arm") == CONTROL_ARM).alias("is_control")))


def mailed_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers whose reports are sent; a missing choice means yes."""
    return sellers.filter(F.coalesce("send_mail", F.lit(True)))


def report_recipients(sellers: DataFrame) -> DataFrame:
    """Sellers to be mailed, one row per distinct address, with the attachment choice."""
    return (mailed_sellers(sellers).select("seller_id", name_or_id().alias("seller_name"), "tam",
                                           F.coalesce("attach_file", F.lit(True)).alias("attach_file"),
                                           F.explode(F.array_distinct("email")).alias("email"))
            .filter(F.col("email").isNotNull())
            .select("seller_id", "email", "seller_name", "tam", "attach_file"))


def registered(df: DataFrame, sellers: DataFrame) -> DataFrame:
    """Keep rows of registered sellers only (semi join on seller_id)."""
    return df.join(sellers.select("seller_id"), "seller_id", "left_semi")


# Checking SQL (DuckDB): registered sellers with their channel prefix
# (``reg``) and their eleven arms (``arms``), as common table expressions.
SELLER_ARMS_SQL = """
reg AS (
    SELECT s.*, coalesce(s.product, 'display') AS product_or_default,
           coalesce(p.channel, 'ad') AS prefix
    FROM sellers s LEFT JOIN products p ON p.product = coalesce(s.product, 'display')),
arms AS (
    SELECT r.seller_id, r.prefix || '_' || a.arm AS channel, a.arm, a.arm = 'bc' AS is_control
    FROM reg r,
         (SELECT unnest(['opt', 'ex0', 'ex1', 'ex2', 'ex3', 'ex4', 'ex5', 'ex6', 'ex7', 'ex8', 'bc'])
          AS arm) a)"""

SELLER_REGISTRY_SQL = "WITH " + SELLER_ARMS_SQL + """
SELECT seller_id,
       CASE WHEN seller_name IS NULL OR trim(seller_name) = '' THEN seller_id ELSE seller_name END
           AS seller_name,
       tam, product_or_default AS product, prefix AS channel_prefix,
       coalesce(email, []::VARCHAR[]) AS email, custom_filter,
       coalesce(attach_file, true) AS attach_file, coalesce(send_mail, true) AS send_mail
FROM reg"""

PRODUCT_CHANNELS_SQL = "WITH " + SELLER_ARMS_SQL + """
SELECT seller_id, arm, channel, is_control FROM arms"""

REPORT_RECIPIENTS_SQL = """
SELECT DISTINCT seller_id, e AS email,
       CASE WHEN seller_name IS NULL OR trim(seller_name) = '' THEN seller_id ELSE seller_name END
           AS seller_name,
       tam, coalesce(attach_file, true) AS attach_file
FROM (SELECT *, unnest(email) AS e FROM sellers WHERE coalesce(send_mail, true))
WHERE e IS NOT NULL"""


def run_seller_registry(spark, root: str) -> DataFrame:
    from revlens.sources.tables import Tables
    t = Tables(spark, root)
    return seller_registry(t.sellers, t.products)


def run_product_channels(spark, root: str) -> DataFrame:
    from revlens.sources.tables import Tables
    t = Tables(spark, root)
    return product_channels(t.sellers, t.products)


def run_report_recipients(spark, root: str) -> DataFrame:
    from revlens.sources.tables import Tables
    return report_recipients(Tables(spark, root).sellers)


REGISTRY_JSON_SCHEMAS = {
    "sellers": ("seller_id string, seller_name string, tam string, product string, email array<string>, "
                "custom_filter string, attach_file boolean, send_mail boolean"),
    "programs": "program_id string, name string, first_version_id int, first_version_date date, pretty_name string",
    "products": "product string, channel string, pretty_name string",
}


def read_registry(spark, path: str, kind: str) -> DataFrame:
    """Read a registry stored as a JSON array (one file, several lines) with its declared schema."""
    return spark.read.schema(REGISTRY_JSON_SCHEMAS[kind]).option("multiLine", "true").json(path)


def product_channel_filter(prefixes: list[str], arms: str | list[str] = "all", column: str = "channel"):
    """Keep channels of the given product prefixes: all eleven arms, the control arm only, or listed arms.

    An empty selection keeps nothing.
    """
    if arms == "all":
        chosen = ARMS
    elif arms == "control":
        chosen = [CONTROL_ARM]
    else:
        chosen = list(arms)
    names = [f"{p}_{a}" for p in prefixes for a in chosen]
    return F.col(column).isin(names) if names else F.lit(False)
