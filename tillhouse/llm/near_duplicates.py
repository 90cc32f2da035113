"""Near-duplicate document detection using a chosen-path set similarity join on word shingles.

The method is from Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018):

1. Shingle sets are deduplicated, and each gets a signature of ``NUM_MINHASHES`` MinHash values.
2. In each of several independent trees, a node samples on average ``1 / threshold`` signature
   positions and splits its sets by their value at each one. Similar sets stay together.
3. Small nodes are compared pairwise, first by sketches and then on the full sets. Each task emits
   only a spanning forest of the verified edges.
4. Splitting never shrinks a large group of near-duplicates, so its members are first verified, in
   blocks, against a central pivot. They form a cluster (the ``club`` column), and a node counts as
   small if it has few members outside its largest cluster. Such a node is compared in tiles of
   bounded size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm import shingles
from tillhouse.llm.arrays import TextBatch
from tillhouse.llm.documents import (
    join_to_documents,
    frees_shuffles,
    select_keyed_texts,
    map_texts,
)
from tillhouse.llm.shingles import NUM_MINHASHES
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import column, lookup, make_unique_column_name
from tillhouse.runtime import materialize

# Number of levels that oversized nodes descend between successive size checks.
INITIAL_TREE_DEPTHS = (2, 3, 4)
# Approximate number of shingles per block in the exact comparison.
SHINGLES_PER_BLOCK = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search parameters for near-duplicate detection.

    Documents match if the Jaccard similarity of their sets of ``shingle_words`` consecutive words
    is at least ``threshold``. There are no false positives. A pair exactly at the threshold, in the
    densest part of the trees, is found with probability ``recall``; all others have higher recall.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.995
    node_size: int = 1000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        if min(self.shingle_words, self.node_size) < 1:
            raise ValueError("shingle_words and node_size must be positive")

    @property
    def least_agreement(self) -> int:
        """Minimum MinHash matches to pass the sketch filter, using 1% of the false negative budget."""
        return int(
            self._agreement_odds().cumsum().searchsorted((1 - self.recall) / 100)
        )

    def descents(self, num_sets: int) -> list[int]:
        """Return the levels per round needed to reach ``node_size`` if each at least halves a node."""
        depth_steps = list(INITIAL_TREE_DEPTHS)
        while num_sets > self.node_size << sum(depth_steps):
            depth_steps.append(depth_steps[-1])
        return depth_steps

    def trees(self, depth: int) -> int:
        """Return the minimum number of trees for ``recall``, given the per-tree miss probability."""
        match_rates = np.arange(self.least_agreement, NUM_MINHASHES + 1) / NUM_MINHASHES
        extra_child_prob, num_children = math.modf(1 / self.threshold)
        miss_probs = np.zeros_like(match_rates)
        for _ in range(depth):
            child_miss_probs = 1 - match_rates * (1 - miss_probs)
            miss_probs = child_miss_probs**num_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_probs
            )
        match_pmf = self._agreement_odds()[self.least_agreement :]
        num_trees = 1
        while match_pmf @ (1 - miss_probs**num_trees) < self.recall:
            num_trees += 1
        return num_trees

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the MinHash match count for two sets exactly at the threshold."""
        p = self.threshold
        counts = range(NUM_MINHASHES + 1)
        return np.array(
            [
                math.comb(NUM_MINHASHES, n) * p**n * (1 - p) ** (NUM_MINHASHES - n)
                for n in counts
            ]
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` flags the row
    with that id. Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than
    one shingle uses its whole word sequence as its only shingle.

    Null or blank texts have no shingles and never match. Duplicate rows get the same result. Null
    ids sort last. Empty input returns an empty result. Other columns are ignored.
    """
    components = _assign_components(docs, similarity, id_col, text_col)
    return components.select(
        col("doc.id").alias(id_col),
        "n_shingles",
        col("keeper.id").alias("component_id"),
        expr("doc = keeper AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the original rows kept by :func:`near_duplicate_groups`, deduplicated by id and text.

    Rows without words are never treated as duplicates, so all of them are retained.
    """
    kept_col = make_unique_column_name("_kept", docs)
    duplicates = materialize(
        _assign_components(docs, similarity, id_col, text_col)
        .filter("n_shingles > 0")
        .groupBy("doc")
        .agg(expr("bool_or(doc = keeper)").alias(kept_col), count("*").alias("rows"))
        .filter(~col(kept_col) | (col("rows") > 1))
        .drop("rows")
    )
    flagged_docs = join_to_documents(docs, duplicates, id_col, text_col)
    retained_docs = flagged_docs.filter(col(kept_col).isNull())
    if not duplicates.filter(kept_col).isEmpty():
        retained_docs = retained_docs.unionByName(
            flagged_docs.filter(kept_col).dropDuplicates([id_col, text_col])
        )
    return retained_docs.drop(kept_col)


@frees_shuffles
def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``doc``, ``n_shingles`` and ``keeper`` (its component's first document)."""
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    shingle_words = similarity.shingle_words
    seed = similarity.seed
    signatures = materialize(
        map_texts(
            select_keyed_texts(texts, "id", "text"),
            lambda batch: shingles.compute_minhash_signatures(
                TextBatch.of(batch), shingle_words, seed
            ),
            "n_shingles long, digest binary, tokens binary, sketch binary",
        )
    )
    shingle_sets = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            expr("min(struct(doc.id IS NULL AS unnamed, doc)) AS first"),
            first("tokens").alias("tokens"),
            first("sketch").alias("sketch"),
        )
        .withColumn("member", monotonically_increasing_id())
    )
    roots = connected_components(
        _LSHForest(texts, shingle_sets, similarity).links(), "member", "partner"
    )
    sets_with_roots = materialize(
        shingle_sets.join(roots.toDF("member", "root"), "member", "left").selectExpr(
            "digest", "first", "member", "coalesce(root, member) AS root"
        )
    )
    canonical_docs = sets_with_roots.groupBy("root").agg(
        F.min("first")["doc"].alias("keeper")
    )
    canonical_by_digest = lookup(
        sets_with_roots, canonical_docs, ["root"], "inner"
    ).select("digest", "keeper")
    return lookup(
        signatures.select("doc", "n_shingles", "digest"),
        canonical_by_digest,
        ["digest"],
    ).selectExpr("doc", "n_shingles", "coalesce(keeper, doc) AS keeper")


class _LSHForest:
    """Chosen-path trees over the distinct shingle ``sets``, each identified by its ``member`` id."""

    def __init__(self, texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig):
        self.texts = texts
        self.sets = sets
        self.similarity = similarity
        self.descents = similarity.descents(sets.count())
        self.trees = similarity.trees(sum(self.descents))

    def links(self) -> DataFrame:
        """Return verified (``member``, ``partner``) edges that span every connected component."""
        tree = explode(sequence(lit(1), lit(self.trees))).alias("tree")
        roots = self.sets.select("member", "tokens", tree).withColumn(
            "node", xxhash64("tree", lit(self.similarity.seed))
        )
        paths = self._descend(roots.drop("tree"), self.descents[0])
        node_sizes = paths.groupBy("node").count().filter("count > 1")
        paths = materialize(lookup(paths, node_sizes, ["node"], "inner"))

        clusters = self._clubs(paths.filter(col("count") > self.similarity.node_size))
        paths = paths.drop("count").join(clusters, "member", "left")
        candidates = self._suspects(self._leaves(materialize(paths)))
        candidates_with_sizes = candidates.join(
            self.sets.select("member", "n_shingles"), "member"
        )
        edges = self._confirm(
            _split_into_tiles(materialize(candidates_with_sizes), self._block_share())
        )
        return edges.union(clusters.select("member", "club"))

    def _descend(self, paths: DataFrame, levels: int) -> DataFrame:
        """Assign each member to the descendant nodes ``levels`` below its current ``node``."""
        uniform_sample = pmod(xxhash64("node"), 1 << 20) / (1 << 20)
        num_children = floor(uniform_sample + 1 / self.similarity.threshold).cast("int")
        position = pmod(xxhash64("node", "child"), NUM_MINHASHES).cast("int")
        minhash = substring("tokens", position * 4 + 1, lit(4))
        for _ in range(levels):
            paths = paths.withColumn("child", explode(sequence(lit(1), num_children)))
            paths = paths.withColumn("node", xxhash64("node", "child", minhash))
        return paths.drop("child", "tokens")

    def _clubs(self, oversized_nodes: DataFrame) -> DataFrame:
        """Assign a cluster id (``club``) to members of oversized nodes that have a verified match."""
        if oversized_nodes.isEmpty():
            return oversized_nodes.selectExpr("member", "member AS club").limit(0)
        # The more oversized nodes a set appears in, the closer it is to its cluster's centre.
        centrality = oversized_nodes.groupBy("member").agg(
            count("*").alias("centrality")
        )
        pivots = (
            oversized_nodes.join(centrality, "member")
            .groupBy("node")
            .agg(max_by("member", struct("centrality", "member")).alias("pivot"))
        )
        # A set at the threshold shares one node per tree with the pivot, on average.
        pivot_assignments = materialize(
            lookup(oversized_nodes, pivots, ["node"], "inner")
            .groupBy("member", "pivot")
            .agg(count("*").alias("votes"))
            .filter(col("votes") >= self.trees / 3)
            .groupBy("member")
            .agg(max_by("pivot", struct("votes", "pivot")).alias("pivot"))
            .join(self.sets.select("member", "n_shingles"), "member")
        )
        block_counts = pivot_assignments.groupBy("pivot").agg(
            ceil(F.sum(self._block_share())).alias("blocks")
        )
        tile_assignments = lookup(
            pivot_assignments, block_counts, ["pivot"], "inner"
        ).selectExpr(
            "xxhash64(pivot, pmod(xxhash64(member), blocks)) AS tile",
            "explode(array(member, pivot)) AS member",
            "pivot",
        )
        tiles = tile_assignments.selectExpr(
            "tile", "member", "if(member = pivot, pivot, NULL) AS club"
        )
        endpoints = self._confirm(tiles).selectExpr(
            "stack(2, member, false, partner, true) AS (member, is_head)", "partner"
        )
        cluster_id = min_by("partner", struct("is_head", "partner")).alias("club")
        return materialize(endpoints.groupBy("member").agg(cluster_id))

    def _leaves(self, paths: DataFrame) -> DataFrame:
        """Split oversized nodes and return ``node``, ``member`` and ``club`` for the leaves to compare."""
        leaves = paths.limit(0)
        for levels in (*self.descents[1:], None):
            node_stats = materialize(
                _compute_node_stats(paths, lit(1)).filter("guests > 0 AND members > 1")
            )
            is_leaf = (col("guests") <= self.similarity.node_size) | lit(levels is None)
            # Deduplicate leaves, since many trees produce leaves with identical members.
            distinct_leaves = (
                node_stats.filter(is_leaf)
                .groupBy("roster")
                .agg(F.min("node").alias("node"))
            )
            leaves = leaves.unionByName(
                lookup(paths, distinct_leaves, ["node"], "left_semi")
            )
            oversized_nodes = node_stats.filter(~is_leaf).select("node")
            if oversized_nodes.isEmpty():
                break
            remaining_paths = lookup(paths, oversized_nodes, ["node"], "left_semi")
            paths_with_signatures = remaining_paths.join(
                self.sets.select("member", "tokens"), "member"
            )
            paths = materialize(self._descend(paths_with_signatures, levels))
        return materialize(leaves)

    def _suspects(self, leaves: DataFrame) -> DataFrame:
        """Group members with similar sketches into candidate nodes, each keyed by its first member."""
        min_matches = self.similarity.least_agreement

        def compare_sketches(tile: pa.Table) -> pa.Table:
            tile, labels = _order_tile_by_cluster(tile)
            match_counts = shingles.count_sketch_matches(tile["sketch"])
            roots = shingles.find_component_roots(
                (match_counts >= min_matches) & (labels[:, None] != labels)
            )
            regrouped = tile.select(["member", "club"]).append_column(
                "node", [labels[roots]]
            )
            return regrouped.filter(np.bincount(roots)[roots] > 1)

        tiles = _split_into_tiles(leaves, lit(1 / self.similarity.node_size))
        sketches_by_tile = tiles.join(
            self.sets.select("member", "sketch"), "member"
        ).groupBy("tile")
        candidates = sketches_by_tile.applyInArrow(
            compare_sketches, "member long, club long, node long"
        )
        return candidates.distinct()

    def _confirm(self, tiles: DataFrame) -> DataFrame:
        """Verify edges in each ``tile`` by exact Jaccard similarity. Clustered members use their cluster id."""
        shingle_words = self.similarity.shingle_words
        threshold = Fraction(self.similarity.threshold).limit_denominator(10_000)

        def compare_sets(tile: pa.Table) -> pa.Table:
            tile, labels = _order_tile_by_cluster(tile)
            overlap = shingles.count_shared_shingles(
                TextBatch.of(tile["text"]), shingle_words
            )
            # In place: intersection * denominator - union * numerator, which is 0 at the threshold.
            scaled_sizes = overlap.diagonal() * threshold.numerator
            overlap *= threshold.denominator + threshold.numerator
            overlap -= scaled_sizes[:, None]
            overlap -= scaled_sizes
            root_labels = labels[shingles.find_component_roots(overlap >= 0)]
            return pa.table({"member": labels, "partner": root_labels}).filter(
                labels != root_labels
            )

        tile_assignments = tiles.groupBy("member").agg(
            collect_set(struct("tile", "club")).alias("seats")
        )
        candidate_docs = self.sets.select("first.doc", "member").join(
            tile_assignments, "member"
        )
        texts = join_to_documents(self.texts, candidate_docs, "id", "text", "once")
        texts_by_tile = texts.select("member", "text", inline("seats")).groupBy("tile")
        return texts_by_tile.applyInArrow(compare_sets, "member long, partner long")

    def _block_share(self) -> Column:
        """Return the fraction of a block that a set uses, bounding both sets and shingles per block."""
        min_share = lit(1 / self.similarity.node_size)
        return least(
            greatest(col("n_shingles") / SHINGLES_PER_BLOCK, min_share), lit(1.0)
        )


def _order_tile_by_cluster(tile: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the tile with clustered rows first, and each row's cluster id (member id if null)."""
    tile = tile.sort_by([("club", "ascending"), ("member", "ascending")])
    return tile, tile["club"].fill_null(tile["member"]).to_numpy()


def _compute_node_stats(paths: DataFrame, weight: Column) -> DataFrame:
    """Compute each node's largest cluster (``host``) and membership statistics.

    ``hosts`` and ``guests`` are the total weights inside and outside that cluster. ``roster`` is a
    hash of the node's members.
    """
    cluster_stats = paths.groupBy("node", "club").agg(
        F.sum(weight).alias("weight"),
        count("*").alias("members"),
        bit_xor(xxhash64("member")).alias("roster"),
    )
    largest_cluster = F.max(when(col("club").isNotNull(), struct("weight", "club")))
    largest_cluster_weight = coalesce(largest_cluster["weight"], lit(0))
    return cluster_stats.groupBy("node").agg(
        largest_cluster["club"].alias("host"),
        largest_cluster_weight.alias("hosts"),
        (F.sum("weight") - largest_cluster_weight).alias("guests"),
        F.sum("members").alias("members"),
        bit_xor("roster").alias("roster"),
    )


def _split_into_tiles(paths: DataFrame, block_share: Column) -> DataFrame:
    """Split each node into two-block tiles covering all pairs except those within its largest cluster."""
    block_counts = _compute_node_stats(paths, block_share).selectExpr(
        "node", "host", "ceil(guests) AS guest_blocks", "ceil(hosts) AS host_blocks"
    )
    return (
        lookup(paths, block_counts.filter("guest_blocks > 0"), ["node"], "inner")
        .withColumn("is_host", expr("coalesce(club = host, false)"))
        .selectExpr(
            "node",
            "member",
            "club",
            "if(is_host, guest_blocks + pmod(xxhash64(member), host_blocks),"
            " pmod(xxhash64(member), guest_blocks)) AS own",
            "explode(sequence(0, guest_blocks + if(is_host, 0, host_blocks) - 1)) AS other",
        )
        .withColumn(
            "tile", expr("xxhash64(node, least(own, other), greatest(own, other))")
        )
        .select("tile", "member", "club")
    )
