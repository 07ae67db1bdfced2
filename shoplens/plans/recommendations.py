"""What to offer each buyer next, judged by what buyers of the same products also bought."""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.ordering import ordered_totals
from shoplens.plans.tables import Tables, catalog
from shoplens.sources.clean import CLEAN_TABLES_SQL

PERSON = "customer_unique_id"
OFFERS = 5
#: Scores that agree to so many decimals are ties.
DIGITS = 9
TIE = 2e-9
BASKETS_PER_BLOCK = 50_000
PAIRS_PER_SLICE = 2_000_000


def _baskets(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(person, basket) of every buyer and (basket, product_id, persons) of every distinct set of products.

    Most people bought one product, so far fewer sets than persons have to be
    scored.  Sets are told apart by two 64-bit sums of hashes and their size,
    which Spark adds up before it moves a row; a basket is named after one of its persons.
    """
    orders = t.orders.select("order_id", "customer_id").join(t.customers.select("customer_id", PERSON), "customer_id")
    known = t.items.select("order_id", "product_id").distinct().join(t.products.select("product_id"), "product_id")
    owned = known.join(orders, "order_id").select(PERSON, "product_id").distinct()
    contents = owned.groupBy(PERSON).agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("product_id")).alias("first"),
        F.bit_xor(F.xxhash64("product_id", F.lit(1))).alias("second"))
    alike = ["size", "first", "second"]
    named = contents.groupBy(*alike).agg(F.min(PERSON).alias("basket"), F.count("*").alias("persons"))
    members = contents.join(named.drop("persons"), alike).select(PERSON, "basket")
    products = owned.withColumnRenamed(PERSON, "basket").join(named.select("basket", "persons", "size"), "basket")
    return members, products


def _cell_offers(sets: pd.DataFrame, similar: pd.DataFrame, offers: int) -> pd.DataFrame:
    """The ``offers`` best products of one slice for each basket of one block.

    Sums are kept in one array over the slice's products, which is reused from basket to basket.
    """
    similar = similar.sort_values("place")
    names, column = np.unique(similar["offer"].to_numpy(), return_inverse=True)
    score = similar["score"].to_numpy()
    listed, first = np.unique(similar["place"].to_numpy(), return_index=True)
    ends = np.append(first[1:], len(similar))
    sums, found = np.zeros(len(names)), []
    for basket, places in zip(sets["basket"], sets["places"], strict=True):
        own = np.sort(places)
        at = np.searchsorted(listed, own)
        lists = [slice(first[i], ends[i]) for i, p in zip(at, own, strict=True) if i < len(listed) and listed[i] == p]
        if not lists:
            continue
        for part in lists:
            sums[column[part]] += score[part]
        held = np.searchsorted(names, own)
        held = held[held < len(names)]
        sums[held[np.isin(names[held], own)]] = 0.0
        touched = np.concatenate([column[part] for part in lists])
        seen = sums[touched]
        # A product stands at most once in each list, so this many places hold the best ones.
        enough = offers * len(lists)
        least = np.partition(seen, len(seen) - enough)[len(seen) - enough] if len(seen) > enough else 0.0
        best = np.unique(touched[(seen > 0) & (seen >= least - TIE)])
        best = best[np.lexsort((best, -np.round(sums[best], DIGITS)))][:offers]
        found.append(([basket] * len(best), names[best], sums[best]))
        sums[touched] = 0.0
    if not found:
        return pd.DataFrame({"basket": [], "offer": [], "score": []})
    baskets, best_offers, scores = zip(*found, strict=True)
    return pd.DataFrame({"basket": list(chain.from_iterable(baskets)), "offer": np.concatenate(best_offers), "score": np.concatenate(scores)})


def _best_offers(sets: DataFrame, similar: DataFrame, offers: int, baskets_per_block: int, pairs_per_slice: int) -> DataFrame:
    """(basket, offer, score): the best products of every slice, for each basket.

    A bestseller is similar to a great many products and stands in a great many
    baskets.  So the sums are made where they are needed: each block of
    baskets gets the similarities of its products once, a slice of the offers at a time.
    """
    blocks = max(1, math.ceil(sets.count() / baskets_per_block))
    slices = max(1, math.ceil(similar.count() / pairs_per_slice))
    dealt = sets.withColumn("block", F.pmod(F.xxhash64("basket"), F.lit(blocks)).cast("int"))
    needed = dealt.select(F.col("block").alias("by"), F.explode("places").alias("place")).distinct()
    lists = needed.join(similar, "place").select(F.col("by").alias("block"), F.pmod("offer", F.lit(slices)).cast("int").alias("slice"),
                                                 "place", "offer", "score")
    asking = dealt.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _cell_offers(left, right, offers)

    cell = ["block", "slice"]
    return asking.groupBy(*cell).cogroup(lists.groupBy(*cell)).applyInPandas(best, "basket string, offer long, score double")


def product_recommendations(spark: SparkSession, base: str, offers: int = OFFERS, baskets_per_block: int = BASKETS_PER_BLOCK,
                            pairs_per_slice: int = PAIRS_PER_SLICE) -> DataFrame:
    """The ``offers`` best products for every buyer, of those they don't have yet.

    A product scores the sum of its cosine similarities to the buyer's
    products.  Scores that agree to nine decimals are ties, which go to the smallest id.
    """
    t = catalog(spark, base)
    members, products = _baskets(t)
    products = t.memo("basket_products", lambda: products, cut=True)
    # Places in the order of ids stand for the products, so ties can be told by them.
    buyers = t.memo("product_buyers", lambda: ordered_totals(
        products.groupBy("product_id").agg(F.sum("persons").cast("double").alias("buyers")), "product_id", position="place"), cut=True)
    placed = products.join(buyers, "product_id").select("basket", "persons", "size", "place")
    several = placed.where("size > 1")
    other = several.select("basket", F.col("place").alias("offer"))
    both = (several.join(other, "basket").where("place < offer")
            .groupBy("place", "offer").agg(F.sum("persons").alias("both")))
    count = buyers.select("place", "buyers")
    similar = (both.join(count, "place").join(count.select(F.col("place").alias("offer"), F.col("buyers").alias("offer_buyers")), "offer")
               .select("place", "offer", (F.col("both") / F.sqrt(F.col("buyers") * F.col("offer_buyers"))).alias("score")))
    similar = t.memo("similar_products", lambda: similar.unionAll(similar.select("offer", "place", "score")), cut=True)
    sets = placed.groupBy("basket").agg(F.collect_list("place").alias("places"))
    scores = _best_offers(sets, similar, offers, baskets_per_block, pairs_per_slice)
    best = Window.partitionBy("basket").orderBy(F.round("score", DIGITS).desc(), "offer")
    top = (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= offers)
           .join(buyers.select(F.col("place").alias("offer"), "product_id"), "offer"))
    return members.join(top, "basket").select(PERSON, "rank", "product_id", "score")


# Reference SQL (DuckDB) over the raw extracts.
PRODUCT_RECOMMENDATIONS_SQL = CLEAN_TABLES_SQL + """,
owned AS (
  SELECT DISTINCT customer_unique_id AS person, product_id
  FROM orders JOIN customers USING (customer_id) JOIN items USING (order_id) JOIN prods USING (product_id)
), buyers AS (SELECT product_id, count(*) AS n FROM owned GROUP BY 1),
alike AS (
  SELECT a.product_id, b.product_id AS offer, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS score
  FROM owned a JOIN owned b ON a.person = b.person AND a.product_id != b.product_id
  JOIN buyers x ON x.product_id = a.product_id JOIN buyers y ON y.product_id = b.product_id GROUP BY 1, 2
), scores AS (SELECT person, offer, sum(score) AS score FROM owned JOIN alike USING (product_id) GROUP BY 1, 2)
SELECT person AS customer_unique_id, row_number() OVER (PARTITION BY person ORDER BY round(score, 9) DESC, offer) AS rank,
  offer AS product_id, score
FROM scores ANTI JOIN (SELECT person, product_id AS offer FROM owned) USING (person, offer)
QUALIFY rank <= 5"""
