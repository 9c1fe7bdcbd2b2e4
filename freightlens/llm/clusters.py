"""Classes of linked items, found without comparing pairs that are already in one class.

Candidate pairs come as buckets of items that may be alike.  First every item is
compared with the hub of each of its buckets, the item that shares most with
the others, as an original does among its copies.  That joins a large group with
as many comparisons as it has members.  Then each bucket is dealt into small
blocks, and items of a block that are still in different classes are compared
pair by pair, which joins most of what the hub has missed.  Last, whatever is
still in different classes of a bucket is compared, large block against large
block, so that many tasks share one bucket.  In the end every pair of a bucket
is compared, in one class, or known from a small summary of its items to be too different.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.columns import Intermediates, settled
from freightlens.session import checkpoint_root

BLOCK = 32
#: Items per block when all blocks of a bucket meet each other.
LARGE_BLOCK = 512
#: Most buckets hold one item and are dropped; they are searched in so many parts, so that shuffle files of one part exist at a time.
_PASSES = 2
#: Links per task; a graph of few links is spread over the session's cores only.
_LINKS_PER_TASK = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """(id, class_id) for every id in ``links(a, b)``; class_id is the smallest id reachable.

    Alternates two star steps (Kiveris et al., 2014): link all larger
    neighbours of a node to its smallest neighbour, then all smaller ones,
    until nothing changes.  Repeated links and links of an id to itself are
    harmless; an id linked only to itself is left out.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low")) \
        .where("id != low").distinct().checkpoint()
    before, cores = None, links.sparkSession.sparkContext.defaultParallelism
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("id", F.col("low").alias("class_id")).union(
                edges.select("low", "low").distinct())
        before, tasks = state, max(cores, state[0] // _LINKS_PER_TASK)
        edges = edges.coalesce(tasks)
        near = edges.select("id", F.col("low").alias("near")).union(edges.select("low", "id"))
        lowest = near.groupBy("id").agg(F.min("near").alias("low")).select(
            "id", F.least("id", "low").alias("low")).coalesce(tasks).checkpoint()
        larger = near.where("near > id").join(lowest, "id").select(F.col("near").alias("id"), "low").distinct()
        larger = larger.coalesce(tasks).checkpoint()
        lowest = larger.groupBy("id").agg(F.min("low").alias("lowest"))
        edges = larger.join(lowest, "id").select(
            F.explode(F.array(F.struct("id", F.col("lowest").alias("low")),
                              F.struct(F.col("low").alias("id"), F.col("lowest").alias("low")))).alias("e")) \
            .select("e.*").where("id != low").distinct().coalesce(tasks).checkpoint()


def _with_classes(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``members`` with their class, an item without links being its own."""
    return members.join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))


def _mixed(labelled: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one class."""
    mixed = labelled.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")) \
        .where("low != high").select("bucket")
    return labelled.join(mixed, "bucket", "left_semi")


def _different(labelled: DataFrame, keys: list[str], possible) -> DataFrame:
    """Pairs (a, b) of items in different classes that agree in ``keys`` and may be alike.

    Where blocks meet each other, pairs come from two different blocks or one
    that meets itself, and only from the first bucket that both items are in.
    """
    right = labelled.select(*keys, F.col("part").alias("part_b"), F.col("id").alias("b"), F.col("class_id").alias("class_b"),
                            F.col("traits").alias("traits_b"), F.col("buckets").alias("buckets_b"))
    across = ("and (low = high or part != part_b) and array_min(array_intersect(buckets, buckets_b)) = bucket"
              if "low" in keys else "")
    return labelled.withColumnRenamed("id", "a").join(right, keys) \
        .where(F.expr(f"a < b and class_id != class_b {across}") & possible(F.col("traits"), F.col("traits_b"))) \
        .select("a", "b").distinct()


def _pairs_within_blocks(members: DataFrame, block: int, possible) -> DataFrame:
    """Pairs in different classes that fall into the same small block of a bucket."""
    part = F.pmod(F.xxhash64("bucket", "id"), F.ceil(F.col("n") / block))
    return _different(members.withColumn("part", part).checkpoint(), ["bucket", "part"], possible)


def _pairs_across_blocks(members: DataFrame, block: int, possible) -> DataFrame:
    """All pairs in different classes of the buckets that are more than one small block."""
    blocks = F.ceil(F.col("n") / LARGE_BLOCK)
    dealt = members.where(F.col("n") > block).withColumn("part", F.pmod(F.xxhash64("id"), blocks)) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return _different(dealt.select("bucket", "part", "id", "class_id", "traits", "buckets", F.least("part", "other").alias("low"),
                                   F.greatest("part", "other").alias("high")).checkpoint(), ["bucket", "low", "high"], possible)


def linked_items(members: DataFrame, describe, verify, traits, possible, block: int = BLOCK, passes: int = _PASSES) -> tuple[DataFrame, DataFrame]:
    """Links between items of the same bucket, and the classes they form.

    ``members`` has (bucket, id); rows may repeat.  ``describe`` takes the ids that share a bucket
    with another and returns what is needed to compare them; ``verify`` takes
    candidate pairs (a, b) with a < b and that description, and returns those
    that are alike.  ``traits`` takes the descriptions of items that are still in
    different classes and returns (id, traits), a small summary; ``possible`` says from
    two of them whether the items may be alike at all, which spares most
    comparisons in large buckets.  Buckets are searched for items in ``passes`` parts; more need
    less disk at a time.  Returns (a, b) links and
    (id, class_id).  Links inside a class may be left out when other links
    already join it.
    """
    steps = Intermediates(members)
    found, paths = [], []
    for number in range(passes):
        some = members.where(F.pmod("bucket", F.lit(passes)) == number)
        shared = some.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")) \
            .where("first < last").select("bucket")
        shared, shared_path = steps.write(shared)
        part, path = steps.write(some.join(shared, "bucket").distinct())
        steps.delete(shared_path)
        found.append(part)
        paths.append(path)
    members = reduce(DataFrame.union, found)
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
    members, _ = steps.write(members.join(sizes, "bucket"))
    for path in paths:
        steps.delete(path)
    weights = members.groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = members.join(weights, "id").groupBy("bucket").agg(F.min(F.struct(-F.col("weight"), "id"))["id"].alias("hub"))
    compared = settled(members.join(hubs, "bucket").where("id != hub").select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())
    described = describe(settled(members.select("id").distinct()))
    links = settled(verify(compared, described))
    classes = connected_components(links)

    # The hub of two items has met the other one.
    apart = _mixed(_with_classes(members.where("n > 2"), classes))
    apart, _ = steps.write(apart.select("bucket", "n", "id"))
    summaries = traits(described.join(apart.select("id").distinct(), "id", "left_semi"))
    buckets = apart.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))
    apart, _ = steps.write(apart.join(summaries, "id").join(buckets, "id"))
    for pairs_of in (_pairs_within_blocks, _pairs_across_blocks):
        pairs = pairs_of(_mixed(_with_classes(apart, classes)), block, possible).join(compared, ["a", "b"], "left_anti").checkpoint()
        if pairs.isEmpty():
            continue
        more = settled(verify(pairs, described))
        compared = compared.union(pairs)
        if not more.isEmpty():
            links = links.union(more)
            classes = connected_components(classes.select("id", "class_id").toDF("a", "b").union(more))
    return links, classes
