"""The trie of conversation openings, with totals of every subtree.

Each distinct beginning of a conversation is a node; the conversations that
begin like this are its members.  Shared beginnings are what a model can read
once and reuse, so every node tells how much its subtree saves.

The totals come from parallel tree contraction.  In each round all unary chains
are compressed into their lowest node and all leaves are raked into their
parents, so that even a chain as long as the longest conversation takes only a
few joins.  Then the rounds are undone in reverse order, which gives the nodes
inside the chains their totals.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import stored, written
from shoplens.operators.ordering import ordered_totals

#: Conversation ids that are joined to one text before they are hashed.
IDS_PER_TEXT = 4096


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` as (conv_id, place, role, text) with places from 1, by turn.

    Rows without a turn come first, rows of one turn by role, then text; null
    roles and texts become empty.  A conversation's rows are ranked in ranges of
    its turns, so one that holds most of the rows is shared among tasks.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (ordered_totals(rows, "turn", tie_breakers=[F.col("role"), F.col("text")], partition_by=["conv_id"], position="place")
            .select("conv_id", "place", "role", "text"))


def _half(digest: Column, start: int) -> Column:
    """Sixteen hexadecimal digits of ``digest`` as a number."""
    return F.conv(digest.substr(start, 16), 16, 10).cast("decimal(20,0)")


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, chars) for every non-empty beginning of every conversation.

    A beginning is told by the running sums of two 64-bit digests of its turns,
    each taken together with its place; ``chars`` is the length of the last text.
    """
    digest = F.md5(F.concat_ws(":", F.col("place").cast("string"), F.length("role").cast("string"), F.concat("role", "text")))
    slim = turns.select("conv_id", "place", F.length("text").cast("long").alias("chars"), digest.alias("digest"))
    slim = slim.select("conv_id", "place", "chars", _half(F.col("digest"), 1).alias("high"), _half(F.col("digest"), 17).alias("low"))
    sums = ordered_totals(slim, "place", partition_by=["conv_id"], sums={"to_high": F.col("high"), "to_low": F.col("low")})

    def name(high: Column, low: Column, depth: Column) -> Column:
        return F.unhex(F.md5(F.concat_ws(":", *[part.cast("string") for part in (depth, high, low)])))

    own = name(F.col("to_high"), F.col("to_low"), F.col("place"))
    before = name(F.col("to_high") - F.col("high"), F.col("to_low") - F.col("low"), F.col("place") - 1)
    return sums.select("conv_id", F.col("place").alias("depth"), own.alias("node"),
                       F.when(F.col("place") == 1, _root_name()).otherwise(before).alias("parent"), "chars")


def _root_name() -> Column:
    return F.unhex(F.md5(F.lit("")))


def _ends(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) over the ids of the conversations that end at each node.

    The ids, in ascending order and joined by commas, are first put together in
    bounded blocks, then hashed block after block, so that no text of all ids
    is ever held.
    """
    blocks = (ends.groupBy("node", F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("block"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["node"], batch["ids"], strict=True):
                if own == node:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = own, sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if digest:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    return blocks.repartition("node").sortWithinPartitions("node", "block").mapInPandas(digests, "node binary, ends_sha256 string")


def _chains(live: DataFrame, kids: DataFrame, values: list[str]) -> DataFrame:
    """(node, parent, down, values): every node with one child, with the first
    node below it that has none or several, and the sums of the values from
    the node to right above that one.  Each join doubles the way looked down."""
    links = written(live.join(kids.where("kids = 1").select("node", F.col("child").alias("down")), "node"))
    while True:
        below = links.select(F.col("node").alias("down"), F.col("down").alias("further"), *[F.col(v).alias(f"{v}_below") for v in values])
        jumped = written(links.join(below, "down", "left").select(
            "node", "parent", F.coalesce("further", "down").alias("down"),
            *[(F.col(v) + F.coalesce(f"{v}_below", F.lit(0))).alias(v) for v in values], F.col("further").isNotNull().alias("moved")))
        links = jumped.drop("moved")
        if not jumped.where("moved").head(1):
            return links


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """(node, values) with each value summed over the node's whole subtree.

    ``tree`` has one row per node with its ``parent``, null for the root, and
    non-null whole numbers in ``values``.
    """
    live, totals, compressed = written(tree.select("node", "parent", *values)), [], []
    while live.head(1):
        kids = written(live.where("parent is not null").groupBy(F.col("parent").alias("node"))
                      .agg(F.count("*").alias("kids"), F.min("node").alias("child")))
        chains = _chains(live, kids, values)
        compressed.append(chains.select("node", "down", *values))
        # What lies on top of a chain hands the chain's sums to its parent, and the parent to the chain's end.
        tops = chains.join(chains.select(F.col("node").alias("parent")), "parent", "left_anti")
        rest = (live.join(chains, "node", "left_anti").join(tops.select(F.col("down").alias("node"), F.lit(True).alias("hung"), F.col("parent").alias("above")), "node", "left")
                .join(kids.select("node", "kids"), "node", "left")
                .select("node", F.when(F.col("hung"), F.col("above")).otherwise(F.col("parent")).alias("parent"), *values, F.col("kids").isNull().alias("leaf")))
        rest = written(rest)
        leaves = rest.where("leaf")
        totals.append(leaves.select("node", *values))
        gained = (leaves.select("parent", *values).unionByName(tops.select("parent", *values)).where("parent is not null")
                  .groupBy(F.col("parent").alias("node")).agg(*[F.sum(v).alias(f"{v}_gained") for v in values]))
        live = written(rest.where("not leaf").join(gained, "node", "left")
                      .select("node", "parent", *[(F.col(v) + F.coalesce(f"{v}_gained", F.lit(0))).alias(v) for v in values]))
    known = totals.pop() if totals else tree.select("node", *values)
    for chains in reversed(compressed):
        below = known.select(F.col("node").alias("down"), *[F.col(v).alias(f"{v}_below") for v in values])
        inside = chains.join(below, "down").select("node", *[(F.col(v) + F.col(f"{v}_below")).alias(v) for v in values])
        known = written(known.unionByName(inside))
        if totals:
            known = known.unionByName(totals.pop())
    return known


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name
    further conv_ids that have no turns and so belong to the root alone.
    Columns: conv_id (the smallest member), depth, parent_conv_id (the parent's
    conv_id, null for the root), n_convs (members), n_children, n_leaves (childless nodes
    in the subtree), saved_tokens (over the subtree, code points of each node's
    last text for every member but one) and ends_sha256 (SHA-256 of the ids of
    the conversations that end here, in ascending order and joined by commas).

    Repeated rows are turns of their own; rows without conv_id don't count;
    further columns are ignored.  Without conversations there is no row.
    """
    turns = turns.where("conv_id is not null")
    everyone = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null"))
    begun = stored(prefixes(ordered_turns(turns)))
    lengths = begun.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    members = stored(everyone.distinct().join(lengths, "conv_id", "left").select("conv_id", F.coalesce("node", _root_name()).alias("node")))
    roots = members.select("conv_id", F.lit(0).cast("long").alias("depth"), _root_name().alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("chars"))
    nodes = stored(begun.unionByName(roots).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.first("chars").alias("chars")))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))
    totals = subtree_totals(nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                         ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(_ends(members), "node", "left").join(above, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
