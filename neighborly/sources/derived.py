"""Stand-in ratings and catalogue built from order tables.

Customers act as users and part groups as movies: a customer "rates" a part
group by the largest quantity ordered from it.  The result has the same shape
as the movie ratings, so every similarity query can run on order data too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neighborly.functions.content import N_FLAGS

# Number of item groups the part keys fold into.
N_DERIVED_ITEMS = 200


def derived_ratings(orders: DataFrame, lineitem: DataFrame, n_items: int = N_DERIVED_ITEMS) -> DataFrame:
    """``user_id = o_custkey``, ``item_id = l_partkey mod n_items``,
    ``rating = ceil(max(l_quantity) / 10)``, one row per (user, item)."""
    li = lineitem.select("l_orderkey", "l_partkey", "l_quantity").where(
        F.col("l_partkey").isNotNull() & F.col("l_quantity").isNotNull()
    )
    od = orders.select("o_orderkey", "o_custkey").where(F.col("o_custkey").isNotNull())
    return (
        li.join(od, li.l_orderkey == od.o_orderkey)
        .groupBy(
            F.col("o_custkey").alias("user_id"),
            (F.col("l_partkey") % n_items).alias("item_id"),
        )
        .agg(F.ceil(F.max("l_quantity") / 10).cast("double").alias("rating"))
    )


def derived_items(part: DataFrame, n_items: int = N_DERIVED_ITEMS) -> DataFrame:
    """Catalogue of the derived items: title, 19 flags and matching genre names.

    flags[i] = 1 when ((p_partkey + 1)·(i + 3)² + p_size·i) mod 37 < 18, with a
    null p_size counting as 0; genres are ``g<i>`` for each set flag.
    """
    key = F.col("p_partkey")
    size = F.coalesce(F.col("p_size"), F.lit(0)).cast("bigint")
    flags = F.transform(
        F.sequence(F.lit(0), F.lit(N_FLAGS - 1)),
        lambda i: (((key + 1) * (i + 3) * (i + 3) + size * i) % 37 < 18).cast("int"),
    )
    return (
        part.where((key >= 0) & (key < n_items))
        .select(
            key.alias("item_id"),
            F.concat(F.col("p_name"), F.lit(" #"), key.cast("string")).alias("title"),
            flags.alias("flags"),
        )
        .withColumn(
            "genres",
            F.transform(
                F.filter(
                    F.sequence(F.lit(0), F.lit(N_FLAGS - 1)), lambda i: F.get(F.col("flags"), i) == 1
                ),
                lambda i: F.concat(F.lit("g"), i.cast("string")),
            ),
        )
    )


DERIVED_RATINGS_SQL = """
SELECT o_custkey AS user_id, l_partkey % 200 AS item_id,
       CAST(ceil(max(l_quantity) / 10) AS DOUBLE) AS rating
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL
GROUP BY o_custkey, l_partkey % 200
"""

DERIVED_ITEMS_SQL = """
SELECT item_id, title, flags,
       list_transform(list_filter(range(0, 19), lambda i: flags[i + 1] = 1),
                      lambda i: 'g' || CAST(i AS VARCHAR)) AS genres
FROM (
  SELECT p_partkey AS item_id, p_name || ' #' || CAST(p_partkey AS VARCHAR) AS title,
         list_transform(range(0, 19), lambda i:
           CAST(((p_partkey + 1) * (i + 3) * (i + 3) + coalesce(p_size, 0) * i) % 37 < 18 AS INTEGER)
         ) AS flags
  FROM part WHERE p_partkey >= 0 AND p_partkey < 200
)
"""
