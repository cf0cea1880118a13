"""Cluster similar texts from their LSH bands without comparing all pairs within a bucket.

Two texts that share a band and meet the similarity threshold always end up in the same group. Most
candidate pairs are never compared, because they are already connected or pruned by an exact bound:

1. Exact duplicates are collapsed into one node.
2. Each bucket's members are verified against its hub: the member with the largest total bucket
   size, with ties broken by number of copies. A cluster of near duplicates is therefore linked to
   its hub with one comparison per member.
3. If a bucket still contains several groups, its outsiders (members outside the largest group) are
   compared with the other members, subject to size and parity bitmap filters (Sandes et al.,
   "Bitmap Filter", 2017). Very large buckets are split into tiles; each pass covers more tiles,
   stopping as soon as the members are connected.
4. A bucket with many outsiders, typically caused by a widely shared passage, uses prefix filtering
   instead. Its members are re-bucketed by their rarest shingles (Xiao et al., "Efficient Similarity
   Joins for Near Duplicate Detection", 2008), which introduces no false negatives.

All steps are DataFrame operations, and each is materialised in the shared directory.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm.runtime import materialise, materialise_and_count
from civiclake.operators.graphs import connected_components
from civiclake.operators.joins import lookup

DIGEST_COLUMNS = ("digest_high", "digest_low")
_BITMAP_WORDS = 32
_MEMBERS_PER_TILE = 1024
_FIRST_TILES, _GROWTH_PER_PASS = 4, 32
_LARGE_BUCKETS, _SAMPLED_SHARE = 1024, 1 / 256

# Adds a `content` column by looking up each row's `place`. May return duplicate rows.
TextFetcher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Similarity:
    """Similarity settings: texts match if their shingle sets have a Jaccard index >= `percent`.

    `shingles` maps a text to an array of distinct 64-bit hashes. `few_outsiders` is the threshold
    between steps 3 and 4 above; both are exact, so it affects only performance. `with_repeats` is
    an optional, cheaper alternative to `shingles` that may return the same hashes with duplicates.
    """

    shingles: Callable[[Column], Column]
    percent: int
    few_outsiders: int = 256
    with_repeats: Callable[[Column], Column] | None = None

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError(
                f"The similarity must be 1 to 100 percent, not {self.percent}"
            )


def content_digest(content: Column) -> list[Column]:
    """Return a 128-bit digest of `content` as two 64-bit columns."""
    return [F.xxhash64(F.lit(name), content).alias(name) for name in DIGEST_COLUMNS]


def make_text_fetcher(contents: DataFrame) -> TextFetcher:
    """Return a fetcher that looks up texts in a DataFrame of `place` and `content`."""
    return lambda df: _skew_safe_join(contents, df, "place")


def find_group_representatives(
    sketches: DataFrame, fetch_texts: TextFetcher, similarity: Similarity
) -> DataFrame:
    """Map each digest in a non-singleton group to the group's minimum `place`, as `leader`.

    `sketches` has one row per occurrence of a text, identified and ordered by `place`, with its
    `DIGEST_COLUMNS` and a `bands` array. Only texts that share a band are fetched, in a single call.
    """
    distinct = sketches.groupBy(*DIGEST_COLUMNS).agg(
        F.min("place").alias("place"),
        F.first("bands").alias("bands"),
        F.count("*").alias("copies"),
    )
    return with_representatives(
        find_similar_groups(distinct, fetch_texts, similarity)
    ).select(*DIGEST_COLUMNS, "leader")


def find_similar_groups(
    distinct: DataFrame, fetch_texts: TextFetcher, similarity: Similarity
) -> DataFrame:
    """Return the digest, `place` and group id (`root`) of each text with an exact or near duplicate.

    `distinct` has one row per digest, with `DIGEST_COLUMNS`, one `place`, `copies` and `bands`.
    """
    nodes = materialise(
        distinct.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )
    shared_buckets = _shared_buckets(nodes)
    nodes = nodes.select("node", *DIGEST_COLUMNS, "place", "copies")
    weights = shared_buckets.groupBy("node").agg(F.sum("count").alias("weight"))
    candidates = materialise(_skew_safe_join(nodes, weights, "node"), "company")
    roots = _components(
        candidates, shared_buckets.drop("count"), fetch_texts, similarity
    )
    roots = roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
    possible_duplicates = nodes.filter("copies > 1").union(
        candidates.filter("copies = 1").drop("weight")
    )
    return materialise(
        _skew_safe_join(possible_duplicates, roots, "node", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .select(*DIGEST_COLUMNS, "place", F.coalesce("root", "node").alias("root")),
        "groups",
    )


def with_representatives(members: DataFrame) -> DataFrame:
    """Add a `leader` column holding the minimum `place` for each `root`."""
    return _skew_safe_join(
        members, members.groupBy("root").agg(F.min("place").alias("leader")), "root"
    )


def _skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow lookup table to a large DataFrame, avoiding a sort and splitting hot keys."""
    return lookup(df, lookup_df.hint("shuffle_hash"), [key], how)


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", F.explode("bands").alias("bucket"))


def _is_large_bucket(nodes: DataFrame) -> Column:
    """Return a predicate for the top buckets by sampled size, all of which have multiple members."""
    sample_counts = (
        _explode_buckets(nodes.sample(_SAMPLED_SHARE, seed=0)).groupBy("bucket").count()
    )
    largest = (
        sample_counts.filter("count > 1")
        .orderBy(F.desc("count"), "bucket")
        .take(_LARGE_BUCKETS)
    )
    bucket_literals = ", ".join(f"{row.bucket}L" for row in largest)
    return F.expr(f"bucket IN ({bucket_literals})") if largest else F.lit(False)


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return `node`, `bucket` and the member `count` for buckets with more than one node.

    Nearly all buckets have one member, so map-side aggregation would not shrink the shuffle. The
    members are shuffled once and counted with a window. Large buckets are salted to avoid skew and
    are counted separately afterwards.
    """
    large_bucket = F.when(_is_large_bucket(nodes), F.col("bucket"))
    counted = materialise(
        _explode_buckets(nodes)
        .withColumn("large", large_bucket)
        .withColumn("bucket", F.nvl2("large", F.xxhash64("node", "bucket"), "bucket"))
        .withColumn("count", F.count("*").over(Window.partitionBy("bucket")))
        .filter("count > 1 OR large IS NOT NULL"),
        "buckets",
    )
    large_sizes = (
        counted.filter("large IS NOT NULL")
        .groupBy("large")
        .agg(F.count("*").alias("size"))
    )
    return counted.join(F.broadcast(large_sizes), "large", "left").selectExpr(
        "node", "coalesce(large, bucket) AS bucket", "coalesce(size, count) AS count"
    )


def _components(
    nodes: DataFrame,
    shared_buckets: DataFrame,
    fetch_texts: TextFetcher,
    similarity: Similarity,
) -> DataFrame:
    """Map each non-root `node` to `root`, the minimum node id in its connected component."""
    to_fetch = nodes.select(
        "node", "place", F.struct("weight", "copies").alias("weight")
    )
    texts = materialise(
        fetch_texts(to_fetch).drop("place").dropDuplicates(["node"]), "candidates"
    )

    weighted = _skew_safe_join(shared_buckets, texts.select("node", "weight"), "node")
    hubs = weighted.groupBy("bucket").agg(
        F.max(F.struct("weight", "node")).alias("hub")
    )
    spokes = materialise(
        _skew_safe_join(shared_buckets, hubs, "bucket").filter("node <> hub.node"),
        "spokes",
    )
    hub_pairs = spokes.select(
        "node", "hub", F.col("hub.node").alias("other")
    ).distinct()
    edges = materialise(_verified(hub_pairs, texts, similarity), "links")

    labels = edges.groupBy("node").agg(F.max("hub")["node"].alias("label"))
    labelled = _skew_safe_join(spokes.drop("hub"), labels, "node", "left")
    labelled = labelled.withColumn("label", F.coalesce("label", "node"))
    unresolved, num_unresolved = materialise_and_count(
        _filter_mixed_buckets(labelled), "undecided"
    )
    edges = edges.select("node", "other")
    if not num_unresolved:
        return connected_components(edges)
    return _merge_components(
        _candidate_entries(unresolved, texts, similarity), edges, texts, similarity
    )


def _merge_components(
    entries: DataFrame, edges: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute connected components over `edges` plus all similar pairs found within each bucket."""
    max_tiles = _FIRST_TILES
    while True:
        is_pending = F.col("tiles") > max_tiles
        entries, num_pending = materialise_and_count(entries, "entries", is_pending)
        pairs = _candidate_pairs(entries, max_tiles, similarity)
        edges = connected_components(edges.union(_verified(pairs, texts, similarity)))
        if not num_pending:
            return edges
        pending = _skew_safe_join(entries.filter(is_pending), edges, "node", "left")
        pending = pending.withColumn("label", F.coalesce("root", "node"))
        entries = _filter_mixed_buckets(
            pending.drop("root", "members", "main", "outsiders")
        )
        max_tiles *= _GROWTH_PER_PASS


def _verified(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the (`node`, `other`) pairs whose exact Jaccard similarity meets the threshold."""
    left_texts = texts.select("node", "content")
    right_texts = texts.selectExpr("node AS other", "content AS other_content")
    joined = lookup(
        lookup(pairs, left_texts, ["node"], "inner"), right_texts, ["other"], "inner"
    )
    shingle_fn = similarity.with_repeats or similarity.shingles
    hashes = joined.select(
        *pairs.columns,
        shingle_fn(F.col("content")).alias("ours"),
        shingle_fn(F.col("other_content")).alias("theirs"),
    )
    compare = _compare_with_repeats if similarity.with_repeats else _compare_sets
    # Filter with explode: a plain filter would be pushed into the join and shingle each text twice.
    similar_filter = F.explode(F.when(F.col("similar"), F.array(F.lit(0))))
    return (
        compare(hashes, similarity.percent)
        .select(*pairs.columns, similar_filter)
        .drop("col")
    )


def _compare_sets(hashes: DataFrame, percent: int) -> DataFrame:
    """Add a `similar` flag for whether the sets `ours` and `theirs` meet the Jaccard threshold."""
    intersection_size = F.size(F.array_intersect("ours", "theirs")).cast("long")
    total_size = F.size("ours").cast("long") + F.size("theirs")
    return hashes.withColumn(
        "similar", (100 + percent) * intersection_size >= percent * total_size
    )


def _compare_with_repeats(hashes: DataFrame, percent: int) -> DataFrame:
    """Like `_compare_sets`, but allow duplicate hashes and build as few hash tables as possible.

    A and B are similar if 100 |A - B| + percent |B - A| <= (100 - percent) |A|. Array length is an
    upper bound on set size, so most dissimilar pairs are rejected before all three are computed.
    """
    max_gap = f"{100 - percent}L * size(ours)"
    left_only = "100L * size(array_except(ours, theirs))"
    is_similar = (
        f"gap <= {max_gap} AND gap <= {100 - percent}L * size(array_distinct(ours))"
    )
    return (
        hashes.withColumn(
            "extra", F.expr(f"{percent}L * size(array_except(theirs, ours))")
        )
        .withColumn("gap", F.expr(f"extra + IF(extra <= {max_gap}, {left_only}, 0)"))
        .withColumn("similar", F.expr(is_similar))
    )


def _filter_mixed_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries of buckets with multiple labels, adding the top label (`main`) and counts."""
    mixed_buckets = (
        entries.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("members"),
            F.max(F.struct("count", "label")).alias("top"),
        )
        .selectExpr(
            "bucket", "members", "top.label AS main", "members - top.count AS outsiders"
        )
        .filter("outsiders > 0")
    )
    return _skew_safe_join(entries, mixed_buckets, "bucket")


def _candidate_entries(
    unresolved: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the bucket entries still to be compared, with size bounds and bitmaps for pruning."""
    needs_prefix_filter = F.col("outsiders") > similarity.few_outsiders
    nodes = unresolved.groupBy("node", "label").agg(
        F.max(needs_prefix_filter).alias("crowded")
    )
    profiles, num_prefix_nodes = materialise_and_count(
        _explode_shingles(nodes, texts, similarity)
        .groupBy(*nodes.columns)
        .agg(F.count("*").alias("size"), _parity_bitmap("shingle").alias("bitmap")),
        "profiles",
        F.col("crowded"),
    )
    node_stats = profiles.select("node", "size", "bitmap")
    entries = _skew_safe_join(
        unresolved.filter(~needs_prefix_filter), node_stats, "node"
    )
    entries = entries.withColumn("room", _max_similar_size("size", similarity))
    if num_prefix_nodes:
        prefix_nodes = profiles.filter("crowded").select("node", "label", "size")
        prefix_index = _build_prefix_index(
            _explode_shingles(prefix_nodes, texts, similarity), similarity
        )
        entries = entries.unionByName(
            _skew_safe_join(_filter_mixed_buckets(prefix_index), node_stats, "node")
        )
    return entries.withColumn("tiles", F.ceil(F.col("members") / _MEMBERS_PER_TILE))


def _explode_shingles(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    with_text = _skew_safe_join(texts.select("node", "content"), nodes, "node")
    # Spark uses codegen for the explode only if the array is not built by a lambda in the same step.
    with_shingles = with_text.select(
        *nodes.columns, similarity.shingles(F.col("content")).alias("shingles")
    )
    return with_shingles.select(
        *nodes.columns, F.explode_outer("shingles").alias("shingle")
    )


def _parity_bitmap(shingle_col: str) -> Column:
    """XOR one bit per shingle, so Hamming distance is a lower bound on the symmetric difference."""
    word_index = f"shiftright({shingle_col}, 6) & {_BITMAP_WORDS - 1}"
    bit_mask = f"shiftleft(1L, int({shingle_col} & 63))"
    word_exprs = (
        f"bit_xor({bit_mask}) FILTER (WHERE {word_index} = {i})"
        for i in range(_BITMAP_WORDS)
    )
    return F.array(*(F.expr(f"coalesce({word_expr}, 0L)") for word_expr in word_exprs))


def _max_similar_size(overlap: str, similarity: Similarity) -> Column:
    """Return the maximum size of a set similar to one of `size`, given `overlap` shared elements."""
    return F.expr(
        f"({overlap}) * {100 + similarity.percent} DIV {similarity.percent} - size"
    )


def _build_prefix_index(shingles: DataFrame, similarity: Similarity) -> DataFrame:
    """Index each node by every shingle that could be the rarest it shares with a similar node."""
    shingles = materialise(shingles, "shingles")
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("size").alias("smallest")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    return materialise(
        _skew_safe_join(shingles, shingle_stats.filter("holders > 1"), "shingle")
        .withColumn("overlap", F.row_number().over(frequency_window).cast("long"))
        .withColumn("room", _max_similar_size("overlap", similarity))
        .filter(f"100 * overlap >= {similarity.percent} * size AND room >= smallest")
        .selectExpr("shingle AS bucket", "node", "label", "room"),
        "rare",
    )


def _candidate_pairs(
    entries: DataFrame, max_tiles: int, similarity: Similarity
) -> DataFrame:
    """Pair outsiders with their bucket's first `max_tiles` tiles, pruning by size and bitmap."""
    half = _BITMAP_WORDS // 2
    percent = similarity.percent
    folded_words = ", ".join(f"bitmap[{i}] ^ bitmap[{i + half}]" for i in range(half))
    entries = entries.withColumn("folded", F.expr(f"array({folded_words})"))
    outsiders = entries.filter("label <> main").selectExpr(
        "*", f"explode(sequence(0, least(tiles, {max_tiles}) - 1)) AS tile"
    )
    members = entries.selectExpr(
        "bucket",
        "pmod(xxhash64(node, bucket), tiles) AS tile",
        "struct(node, label, size, room, folded, bitmap) AS them",
    )
    # The folded bitmap check uses codegen; the full bitmaps are compared only if it passes.
    folded_distance = " + ".join(
        f"bit_count(folded[{i}] ^ them.folded[{i}])" for i in range(half)
    )
    word_distances = "zip_with(bitmap, them.bitmap, (a, b) -> bit_count(a ^ b))"
    full_distance = f"aggregate({word_distances}, 0, (a, b) -> a + b)"
    max_distance = f"{100 - percent} * (size + them.size) DIV {100 + percent}"
    is_candidate = f"""label <> them.label AND (them.label = main OR node < them.node)
        AND size <= them.room AND them.size <= room
        AND {folded_distance} <= {max_distance} AND {full_distance} <= {max_distance}"""
    pairs = outsiders.join(
        members.filter(f"tile < {max_tiles}"), ["bucket", "tile"]
    ).filter(is_candidate)
    return pairs.select("node", F.col("them.node").alias("other")).distinct()
