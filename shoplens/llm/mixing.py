"""Mixing sources to target weights by pivotal dependent rounding.

Every source has a target number of words.  Divided by the words it has, this
gives the number of copies of each of its documents, mostly not a whole one.
The whole part is taken for sure.  The fractions left are rounded in pairs:
one document gives some of its fraction to the other, by words, until one of
them is whole; who gives is drawn so that each keeps its chance.  So the words
taken from a source miss the target by half a document at most.  Long
documents meet first, which mostly leaves a short one to the end.

The pairs are worked off in a tree: documents meet in small groups, each of
which leaves one unsettled document for the level above.  A source with most
of the documents just has more groups.  All of it is Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import read, stored
from shoplens.llm.words import let, words

#: Source weights, in order of the sources' names and from the start again.
WEIGHTS = (1, 2, 3)
#: No source and no document is taken more often than this.
MOST_COPIES = 3
#: Documents that meet in one group of the tree, on average.
GROUP = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, n_units, target) from a table with source and size.

    The sources share the total by weight; what would exceed ``most`` times a
    source's own size goes to the others by weight.  In the order of how early
    a source reaches its limit, the first that stays below it fixes the share
    per weight of all that follow.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = lambda name, over: F.coalesce(F.sum(name).over(over), F.lit(0))
    rest = (F.col("all") - total("limit", before)) / (F.sum("weight").over(every) - total("weight", before))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_units"))
            .withColumn("place", F.row_number().over(by_name))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
            .withColumns({"limit": most * F.col("source_size"), "all": F.sum("source_size").over(every)})
            .withColumn("per_weight", rest)
            .withColumn("share", F.min(F.when(F.col("per_weight") * F.col("weight") <= F.col("limit"),
                                              F.struct(F.col("limit") / F.col("weight"), "place", "per_weight"))).over(every)["per_weight"])
            .select("source", "source_size", "n_units",
                    F.least(F.col("limit").cast("double"), F.col("share") * F.col("weight")).alias("target")))


def _settle(state: Column, new: Column) -> Column:
    """Let the unsettled unit of ``state`` and the unit ``new`` exchange mass:
    one of them joins the settled ones, the other stays unsettled."""
    unit = lambda u, chance: F.struct(u["doc_id"].alias("doc_id"), u["size"].alias("size"), u["rows"].alias("rows"), chance.alias("chance"))
    settled = lambda u, whole: F.array_append(state["settled"], unit(u, F.lit(float(whole))))
    draw = F.pmod(F.xxhash64(state["open"], new), F.lit(1 << 53)) / F.lit(float(1 << 53))

    def exchange(m: Column) -> Column:
        old, gain, loss = m["old"], F.least(m["old_room"], m["new_mass"]), F.least(m["old_mass"], m["new_room"])
        left = lambda u, change, weight: unit(u, F.greatest(F.lit(0.0), F.least(F.lit(1.0), u["chance"] + change / weight)))
        step = lambda done, whole, still: F.struct(still.alias("open"), settled(done, whole).alias("settled"))
        return (F.when(m["draw"] * (gain + loss) < loss, F.when(m["old_room"] <= m["new_mass"], step(old, 1, left(new, -gain, m["new_weight"])))
                       .otherwise(step(new, 0, left(old, gain, m["old_weight"]))))
                .when(m["old_mass"] <= m["new_room"], step(old, 0, left(new, loss, m["new_weight"])))
                .otherwise(step(new, 1, left(old, -loss, m["old_weight"]))))

    weight = lambda u: u["size"] * u["rows"]
    values = F.struct(
        state["open"].alias("old"), draw.alias("draw"), weight(state["open"]).alias("old_weight"), weight(new).alias("new_weight"),
        (state["open"]["chance"] * weight(state["open"])).alias("old_mass"), ((1 - state["open"]["chance"]) * weight(state["open"])).alias("old_room"),
        (new["chance"] * weight(new)).alias("new_mass"), ((1 - new["chance"]) * weight(new)).alias("new_room"))
    return let(values, exchange)


def _rounded(units: DataFrame) -> DataFrame:
    """``units`` with ``chance`` rounded to 0 or 1, source by source."""
    by = ["source", "source_size", "target"]
    groups = F.ceil(F.col("n_units") / GROUP)
    most = units.agg(F.max(groups)).first()[0]
    rest = units.withColumn("group", F.pmod(F.xxhash64("doc_id", "size"), groups))
    done = []
    while most:
        members = F.sort_array(F.collect_list(F.struct((-F.col("size")).alias("order"), F.xxhash64("doc_id"), "doc_id", "size", "rows", "chance")))
        first = F.transform(members, lambda u: F.struct(u["doc_id"].alias("doc_id"), u["size"].alias("size"), u["rows"].alias("rows"), u["chance"].alias("chance")))
        pairs = let(first, lambda all_: F.aggregate(
            F.slice(all_, F.lit(2), F.size(all_)), F.struct(all_[0].alias("open"), F.slice(all_, F.lit(1), F.lit(0)).alias("settled")),
            _settle))
        met = stored(rest.groupBy(*by, "group").agg(pairs.alias("met")))
        done.append(met.select(*by, F.inline("met.settled")))
        rest = met.select(*by, (F.col("group") / GROUP).cast("long").alias("group"), "met.open.*")
        if most == 1:
            break
        most = -(-most // GROUP)
    # The one document that each source has left goes where the source comes nearer to its target.
    rounded = rest.select(*by, "doc_id", "size", "rows", F.round("chance").alias("chance"))
    for part in done:
        rounded = rounded.unionByName(part)
    return rounded


def mix_sources(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for each row of ``docs``.

    ``size`` is the number of words; null texts have none.  A null source is a
    source of its own and the last in order.  Rows alike in all three share one
    decision.  Documents without words are never taken.  An empty table gives
    an empty result.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[source].alias("source"), F.size(words(docs[text])).cast("long").alias("size"))
    units = stored(rows.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")))
    targets = source_targets(units.select("source", (F.col("size") * F.col("rows")).alias("size"))).withColumnRenamed("source", "name")
    copies = F.least(F.lit(float(MOST_COPIES)), F.try_divide(F.col("target"), F.col("source_size")))
    known = stored(units.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
                   .withColumn("copies", F.coalesce(F.when(F.col("size") > 0, copies), F.lit(0.0)))
                   .withColumn("chance", F.col("copies") - F.floor("copies")))
    whole = known.where("chance = 0").select("source", "source_size", "target", "doc_id", "size", "rows", "chance")
    rounded = whole.unionByName(_rounded(known.where("chance > 0")))
    taken = F.when(F.col("size") > 0, F.floor(F.least(F.lit(float(MOST_COPIES)), F.try_divide(F.col("target"), F.col("source_size")))) + F.col("chance"))
    return (rounded.withColumn("copies", F.coalesce(taken, F.lit(0)).cast("int"))
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def take_mix(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with every row as often as the mix takes it, columns as they were."""
    copies = (mix_sources(docs, text, doc_id, source).where("copies > 0").distinct()
              .select(F.struct("doc_id", "source", "size").alias("key"), "copies"))
    key = F.struct(docs[doc_id].alias("doc_id"), docs[source].alias("source"), F.size(words(docs[text])).cast("long").alias("size"))
    rows = docs.select(key.alias("key"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    return (rows.join(copies, "key").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """Size, source target and words taken for every document."""
    return mix_sources(read(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
