"""Exact Jaccard self-join that returns clusters and link counts without materializing pairs.

1. Equal-sized sets that differ only in shingles unique to each set, such as documents generated
   from one template, have the same overlap with every other set. They are grouped into a *family*
   and processed through a single representative.
2. Shingles are ordered by ascending frequency for prefix filtering. Two linked sets must share a
   prefix shingle, so each set is assigned to one bucket (``home``) per prefix shingle, keyed by
   the lowest id of the sets that contain that shingle.
3. In an oversized bucket, each set is compared with the most central set, the *hub*. Sets close
   to the hub form a hub cluster (``circle``), whose links are inferred from that one comparison.
4. The remaining pairs in each bucket are joined in bounded blocks by ``set_relations``. Each block
   returns a link count and one edge per set.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    get,
    greatest,
    ifnull,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from salesmart.llm.bitmap import prefilter_by_bitmap
from salesmart.llm.documents import uniform_hash
from salesmart.llm.set_relations import Postings, SetBlock
from salesmart.llm.shingle_sets import max_missing_shingles
from salesmart.operators.components import connected_components
from salesmart.operators.joins import broadcast_if_small, join_salted
from salesmart.scratch import materialize
from salesmart.session import get_shuffle_partitions

# A block is two chunks of a bucket. The first limit bounds memory; the second adds parallelism.
_CHUNK_SHINGLES = 2**19
_CHUNK_SETS = 512

# A shingle is a hot key if this many equally frequent ones would fill a task, based on a sample.
_COMMON_PER_TASK = 8
_SAMPLE_FRACTION = 0.01


def _shared_shingles(sets: DataFrame) -> DataFrame:
    """Return a row per ``set_id`` and shared ``shingle``, with its frequency and bucket.

    The frequency (``holders``) and bucket (``home``) are computed in a single shuffle, except for
    hot keys, which are aggregated separately and broadcast to avoid skew. Hot keys are detected
    from a sample, but this only affects how rows are routed: all counts are exact.
    """
    exploded = sets.select("set_id", explode("shingles").alias("shingle"))
    max_hot_keys = _COMMON_PER_TASK * get_shuffle_partitions(sets.sparkSession)
    sample = (
        exploded.filter(uniform_hash(*exploded.columns) < _SAMPLE_FRACTION)
        .groupBy("shingle")
        .count()
    )
    hot_keys = sample.filter(
        col("count") * max_hot_keys > sample.agg(F.sum("count")).scalar()
    )
    hot_keys = broadcast(materialize(hot_keys, "common"))

    aggregations = {"holders": count("*"), "home": F.min("set_id")}
    hot_key_stats = (
        exploded.join(hot_keys, "shingle", "left_semi")
        .groupBy("shingle")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    hot_rows = exploded.join(
        broadcast(materialize(hot_key_stats, "counted")), "shingle"
    )
    other_rows = exploded.join(hot_keys, "shingle", "left_anti").withColumns(
        {
            name: expr.over(Window.partitionBy("shingle"))
            for name, expr in aggregations.items()
        }
    )
    return other_rows.unionByName(hot_rows).filter("holders > 1")


def _prefilter_shingles(full_sets: DataFrame, required_sets: DataFrame) -> DataFrame:
    """Prefilter to ``required_sets`` to reduce shuffle size. False positives may remain."""
    return prefilter_by_bitmap(
        full_sets.drop("copies"), required_sets, xxhash64("set_id"), bits_per_row=32
    )


def _build_prefix_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate sets with their prefix buckets (``homes``) and ``family`` key.

    Shingles are ordered by frequency and then by bucket, which reduces the number of buckets.
    The family key is the set's ``size`` plus the count and hash of its ``shared`` shingles.
    ``typicality`` increases with a set's cosine similarity to the other sets.
    """
    hash_columns = ("high", "low")
    shingle_groups = (
        _shared_shingles(sets)
        .groupBy("set_id", "holders", "home")
        .agg(
            count("*").alias("count"),
            *(
                bit_xor(xxhash64(lit(name), "shingle")).alias(name)
                for name in hash_columns
            ),
        )
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        desc("holders"), desc("home")
    )
    with_positions = shingle_groups.join(sets.drop("shingles"), "set_id").withColumn(
        "position", col("size") - F.sum("count").over(frequency_window)
    )
    prefix_bucket = when(
        col("position") <= max_missing_shingles(threshold), col("home")
    )
    hashes = (bit_xor(name).alias(name) for name in hash_columns)
    signatures = with_positions.groupBy("set_id", "size", "copies").agg(
        sort_array(collect_set(prefix_bucket)).alias("homes"),
        struct("size", F.sum("count").alias("shared"), *hashes).alias("family"),
        F.expr("sum(count * holders) / sqrt(size) AS typicality"),
    )
    return materialize(signatures.filter("size(homes) > 0"), "outlines")


def _aggregate_families(signatures: DataFrame) -> DataFrame:
    """Return each family's buckets, document count and representative ``set_id``."""
    families = signatures.groupBy("family", "homes").agg(
        F.min("set_id").alias("set_id"),
        F.sum("copies").alias("documents"),
        F.max("typicality").alias("typicality"),
    )
    return materialize(families, "families")


def _chunk_count(spark: SparkSession, num_sets: Column, num_shingles: Column) -> Column:
    """Return the number of chunks needed for the given set count and total shingle count."""
    max_parallel_chunks = math.isqrt(2 * get_shuffle_partitions(spark))
    parallel_chunks = least(ceil(num_sets / _CHUNK_SETS), lit(max_parallel_chunks))
    return greatest(ceil(num_shingles / _CHUNK_SHINGLES), parallel_chunks)


def _find_hub_clusters(
    families: DataFrame, full_sets: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Return ``set_id``, ``documents`` and ``hub`` for each family that is close to a hub.

    Two sets are linked if their symmetric difference is at most a fixed fraction of their combined
    size. Sets that each differ from the hub by at most that fraction of their own size are
    therefore all linked to each other. If ``count_links`` is false, a link to the hub is enough.
    """
    members = families.withColumn("home", explode("homes"))
    buckets = members.groupBy("home").agg(
        count("*").alias("members"),
        _chunk_count(members.sparkSession, count("*"), F.sum("family.size")).alias(
            "chunks"
        ),
        F.expr("max_by(set_id, (typicality, set_id)) AS hub"),
    )
    large_buckets = materialize(buckets.filter("chunks > 1"), "crowded")
    if large_buckets.isEmpty():
        return families.selectExpr("set_id", "documents", "set_id AS hub").limit(0)
    large_bucket_members = join_salted(
        members, large_buckets, ["home"], size="members", row_id="set_id"
    )
    hub_assignments = large_bucket_members.groupBy("set_id", "documents").agg(
        F.expr("max_by(hub, (members, hub)) AS hub")
    )
    hub_assignments = materialize(hub_assignments, "nearest")
    hubs = full_sets.selectExpr(
        "set_id AS hub", "size AS hub_size", "shingles AS hub_shingles"
    )
    hubs = materialize(
        hubs.join(broadcast_if_small(large_buckets), "hub", "left_semi"), "hubs"
    )
    sets = _prefilter_shingles(full_sets, hub_assignments).join(
        hub_assignments, "set_id"
    )
    hub_pairs = join_salted(sets, hubs, ["hub"], row_id="set_id")
    diff_size = F.expr(
        "size + hub_size - 2 * size(array_intersect(shingles, hub_shingles))"
    )
    reference_size = F.expr("size" if count_links else "size + hub_size")
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    matches = hub_pairs.filter(
        diff_size * max_diff_ratio.denominator
        <= reference_size * max_diff_ratio.numerator
    )
    return materialize(matches.select("set_id", "documents", "hub"), "circles")


def _hub_cluster_links(circles: DataFrame) -> DataFrame:
    """Return the links within each hub cluster, in the output schema of ``_link_block``."""
    totals = circles.groupBy("hub").agg(
        count("*").alias("members"), F.sum("documents").alias("total")
    )
    totals = materialize(totals.filter("members > 1"), "totals")
    linked = join_salted(circles, totals, ["hub"], size="members", row_id="set_id")
    return linked.selectExpr("set_id", "hub AS root", "total - documents AS partners")


def _blocks(families: DataFrame, circles: DataFrame) -> DataFrame:
    """Split each bucket into chunks and replicate its members for each pair of chunks.

    The bucket's largest hub cluster takes the last chunks, which are not paired with each other.
    A bucket is skipped if it has one member, or if all its members share an ``earlier`` bucket.
    """
    members = (
        families.join(circles.select("set_id", "hub"), "set_id", "left")
        .selectExpr("*", "posexplode(homes) AS (nth, home)")
        .withColumn("earlier", F.expr("slice(homes, 1, nth)"))
    )
    first_bucket = ifnull(get("earlier", 0), col("home"))
    cluster_stats = members.groupBy("home", "hub").agg(
        count("*").alias("sets"),
        F.sum("family.size").alias("shingles"),
        F.min(first_bucket).alias("least_first"),
        F.max(first_bucket).alias("greatest_first"),
    )
    buckets = cluster_stats.groupBy("home").agg(
        F.sum("sets").alias("members"),
        F.sum("shingles").alias("shingles"),
        F.expr("max(if(hub IS NULL, NULL, struct(sets, shingles, hub))) AS circle"),
        F.expr(
            "min(least_first) < max(greatest_first) OR max(greatest_first) = home AS new"
        ),
    )
    spark = members.sparkSession
    cluster_sets = zeroifnull("circle.sets")
    cluster_shingles = zeroifnull("circle.shingles")
    unresolved_chunks = _chunk_count(
        spark, col("members") - cluster_sets, col("shingles") - cluster_shingles
    )
    buckets = buckets.filter("members > 1").select(
        "home",
        "members",
        "new",
        col("circle.hub").alias("circle"),
        unresolved_chunks.alias("open"),
        _chunk_count(spark, cluster_sets, cluster_shingles).alias("settled"),
    )
    return (
        join_salted(
            members,
            materialize(buckets, "homes"),
            ["home"],
            size="members",
            row_id="set_id",
        )
        .filter("new AND open > 0")
        .selectExpr(
            "*", "xxhash64(set_id) AS lot", "ifnull(hub = circle, false) AS in_circle"
        )
        .selectExpr(
            "*", "if(in_circle, open + pmod(lot, settled), pmod(lot, open)) AS chunk"
        )
        .selectExpr(
            "*", "explode(sequence(0, open + if(in_circle, 0, settled) - 1)) AS other"
        )
        .selectExpr(
            "home",
            "least(chunk, other) AS left_chunk",
            "greatest(chunk, other) AS right_chunk",
            "chunk",
            "set_id",
            "documents AS copies",
            # Treat a hub cluster as an extra bucket. Its negative id cannot collide with a set id.
            "array_compact(array_append(earlier, -1 - hub)) AS earlier",
        )
    )


def _link_block(block: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked ``set_id`` with its document count ``partners`` and component ``root``.

    To avoid double counting, a pair is counted in exactly one block of its first shared bucket.
    """
    ids, copies, sizes, chunk = (
        block[c].to_numpy() for c in ("set_id", "copies", "size", "chunk")
    )
    left, right = (block[name][0].as_py() for name in ("left_chunk", "right_chunk"))
    earlier_buckets = block["earlier"].combine_chunks()
    buckets = earlier_buckets.values.to_numpy()
    offsets = earlier_buckets.offsets.to_numpy()
    bucket_index = Postings(
        buckets, earlier_buckets.value_parent_indices().to_numpy(), len(ids)
    )

    sets = SetBlock(
        block["shingles"].combine_chunks().flatten().to_numpy(), sizes, threshold
    )
    link_counts = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    for probe, matches in sets.answers(chunk == left):
        matches = matches[matches > probe if left == right else chunk[matches] == right]
        matches = matches[
            bucket_index.count(buckets[offsets[probe] : offsets[probe + 1]])[matches]
            == 0
        ]
        link_counts[probe] += copies[matches].sum()
        link_counts[matches] += copies[probe]
        if (labels[matches] != labels[probe]).any():
            labels[np.isin(labels, labels[matches])] = labels[probe]
    roots = np.full(len(ids), ids.max())
    np.minimum.at(roots, labels, ids)
    linked = pa.table({"set_id": ids, "root": roots[labels], "partners": link_counts})
    return linked.filter(link_counts > 0)


def _assign_components(
    signatures: DataFrame, families: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each linked set's ``component`` and linked document counts.

    ``partners`` counts documents outside the set's family and ``kin`` those inside it. Two sets
    in a family overlap only in its shared shingles, so they may not meet the threshold.
    """
    edges = links.filter("set_id != root").select("set_id", "root").distinct()
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    link_counts = links.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    overlap = col("family.shared")
    union = F.expr("2 * family.size - family.shared")
    meets_threshold = overlap * threshold.denominator >= union * threshold.numerator
    linked = (
        families.join(link_counts, "set_id", "left")
        .join(components, "set_id", "left")
        .select(
            "family",
            "partners",
            when(meets_threshold, col("documents")).alias("kin"),
            ifnull("component", "set_id").alias("component"),
        )
    )
    linked = materialize(linked.filter("partners > 0 OR kin > 1"), "linked")
    return join_salted(
        signatures.select("set_id", "family"), linked, ["family"], row_id="set_id"
    )


def cluster_similar_sets(
    full_sets: DataFrame, threshold: Fraction, *, count_links: bool
) -> DataFrame:
    """Assign a ``component`` to each ``set_id`` that meets ``threshold`` with another set.

    ``full_sets`` is a materialized table of distinct sets with a non-negative ``set_id``, the
    number of ``copies``, ``size`` and ``shingles``. In the result, ``partners`` counts the linked
    copies outside a set's family and ``kin`` those inside it, including its own; either may be
    null. Disabling ``count_links`` is cheaper and gives the same components, but ``partners`` may
    be overcounted.
    """
    signatures = _build_prefix_signatures(full_sets, threshold)
    families = _aggregate_families(signatures)
    hub_clusters = _find_hub_clusters(families, full_sets, threshold, count_links)
    blocks = _prefilter_shingles(full_sets, families).join(
        _blocks(families, hub_clusters).hint("shuffle_hash"), "set_id"
    )
    links = blocks.groupBy("home", "left_chunk", "right_chunk").applyInArrow(
        lambda block: _link_block(block, threshold),
        "set_id LONG, root LONG, partners LONG",
    )
    links = materialize(links.union(_hub_cluster_links(hub_clusters)), "links")
    return _assign_components(signatures, families, links, threshold)
