"""Near-duplicate detection with an exact Jaccard self-join on word shingles, using PartEnum.

Similar documents share signatures (see `partenum`), and only documents that do are compared. The
pairs for a signature are never enumerated, as one duplicate group may hold a third of the corpus:

1. Collapse identical sets into one node. Count signatures and prune nodes that share too few.
2. Compare each remaining node with its best candidate, which connects most groups.
3. Keep a node active only if enough of its shingles occur in other components. For each
   signature, compare the most typical active node with the members of other components.
4. Signatures still unresolved are hot keys. Regroup their members by rarest shingles (prefix
   filtering; Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Compare
   a few pivots at a time with the rest until no key spans two components. No match is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.arrays import to_list_array
from fleetledger.llm.partenum import PartEnum, ShingleSets
from fleetledger.llm.steps import MaterializedStep, StepStore
from fleetledger.llm.tasks import ComputedColumns, map_slices
from fleetledger.operators.graph import connected_components
from fleetledger.operators.joins import skew_safe_join
from fleetledger.operators.rows import first_per_key
from fleetledger.sources.scratch import materialize

# Tuning constants: these affect how the work is divided, but not the result.
_FIRST_GUESS_DEPTH = 24
_MAX_PIVOTS = 512
_LINKS_PER_TASK = 1_000_000

_MIXED_COMPONENTS_EXPR = "min(component) < max(component) AS mixed"


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each input row of `doc_id` and `text`.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents match when the Jaccard
    similarity of their shingle sets is at least `threshold_pct` percent; shingles are compared by
    64-bit hash. `component_id` is the minimum `doc_id` in the connected component.

    Null or wordless text has no shingles and matches nothing. A row with a null id matches nothing
    and has no component. Rows that share an id are all returned, but count as one document,
    represented by their largest set. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select("text", F.col("doc_id").cast("bigint"))
    with StepStore(docs.sparkSession) as steps:
        self_join = _SimilaritySelfJoin(steps, shingle_size, PartEnum(threshold_pct))
        set_stats = steps.hold(self_join.measure(texts))
        members = steps.hold(_assign_node_ids(set_stats))
        components = self_join.components(self_join.suspect_sets(texts, members))
        duplicates = (
            components.join_to(members, ["node"], "left")
            .selectExpr("doc_id", "coalesce(parent, node) AS component_id")
            .filter("component_id != doc_id")
        )
        groups = steps.store(duplicates).join_to(set_stats, ["doc_id"], "left")
        columns = [
            "doc_id",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
        ]
        return materialize(groups.selectExpr(*columns), "near-duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Keep the lowest-id document in each of the `near_duplicate_groups`, with all its columns.

    Rows that share an id are deduplicated to the longest text. All rows with a null id are kept.
    """
    by_id = near_duplicate_groups(docs, shingle_size, threshold_pct).groupBy(
        "doc_id", "component_id"
    )
    duplicates = by_id.count().filter(
        "doc_id != component_id OR count > 1 AND doc_id IS NOT NULL"
    )
    duplicates = materialize(duplicates, "near-duplicate-ids")
    repeated_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    n_repeated = repeated_ids.count()

    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduped = MaterializedStep(duplicates.select("doc_id"), duplicates.count()).join_to(
        rows, ["doc_id"], "left_anti"
    )
    if n_repeated:
        repeated_rows = MaterializedStep(repeated_ids, n_repeated).join_to(
            rows, ["doc_id"], "left_semi"
        )
        order_by = [F.length("row.text").desc(), F.to_json("row")]
        deduped = deduped.unionByName(
            first_per_key(repeated_rows, ["doc_id"], order_by)
        )
    return deduped.select("row.*")


def _assign_node_ids(set_stats: DataFrame) -> DataFrame:
    """Return one row per document with shingles; `node` is the minimum id with the same set."""
    documents = (
        set_stats.filter("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("doc_id")
        .agg(
            F.expr("max(struct(n_shingles, digest, most_unique)) AS own"),
            F.expr("count(*) AS n"),
        )
        .selectExpr(
            "doc_id", "own.digest", "IF(n = 1, own.most_unique, NULL) AS most_unique"
        )
    )
    nodes = documents.groupBy("digest").agg(F.min("doc_id").alias("node"))
    return skew_safe_join(documents, nodes, ["digest"])


class _SimilaritySelfJoin:
    """Stages of the self-join. Components are rows of `node` and `parent`, their minimum node."""

    def __init__(self, steps: StepStore, shingle_size: int, scheme: PartEnum):
        self._steps = steps
        self._width = shingle_size
        self._scheme = scheme

    def measure(self, texts: DataFrame) -> DataFrame:
        """Compute each set's size, digest and maximum unshared signatures that allow a match."""
        shingle_size, scheme = self._width, self._scheme

        def compute_stats(text: pa.Array, doc_id: pa.Array) -> ComputedColumns:
            sets = ShingleSets.of_texts(text, shingle_size)
            n_signatures = np.bincount(scheme.signatures(sets)[1], minlength=len(text))
            return {
                "doc_id": doc_id,
                "n_shingles": sets.sizes,
                "digest": sets.digests(),
                "most_unique": n_signatures - scheme.least_common(sets.sizes),
            }

        schema = "doc_id bigint, n_shingles bigint, digest binary, most_unique bigint"
        return map_slices(texts, schema, compute_stats)

    def suspect_sets(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Return `node` and `shingles` for candidates that share enough signatures to match."""
        shingle_size, scheme = self._width, self._scheme

        def compute_signatures(text: pa.Array, doc_id: pa.Array) -> ComputedColumns:
            signatures, row_indices = scheme.signatures(
                ShingleSets.of_texts(text, shingle_size)
            )
            return {"signature": signatures, "doc_id": doc_id.take(row_indices)}

        def compute_shingles(
            text: pa.Array, doc_id: pa.Array, digest: pa.Array
        ) -> ComputedColumns:
            sets = ShingleSets.of_texts(text, shingle_size)
            return {
                "node": doc_id,
                "shingles": to_list_array(sets.hashes.view(np.int64), sets.bounds),
                "stands": [a == b for a, b in zip(sets.digests(), digest.to_pylist())],
            }

        unique_counts = (
            map_slices(texts, "signature bigint, doc_id bigint", compute_signatures)
            .groupBy("signature")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("n_unique"))
        )
        candidates = (
            members.filter("doc_id = node")
            .join(unique_counts, "doc_id", "left")
            .filter("(n_unique > most_unique) IS NOT TRUE")
        )
        candidate_texts = self._steps.store(
            candidates.select("doc_id", "digest")
        ).join_to(texts, ["doc_id"])
        schema = "node bigint, shingles array<bigint>, stands boolean"
        sets = map_slices(
            candidate_texts.select("text", "doc_id", "digest"), schema, compute_shingles
        )
        deduped = first_per_key(
            sets.filter("stands").drop("stands"), ["node"], ["node"]
        )
        return self._steps.hold(deduped)

    def components(self, sets: DataFrame) -> MaterializedStep:
        """Merge components until no remaining signature could connect two of them."""
        steps = self._steps
        components = self._connect(self._verified(self._first_guesses(sets), sets))
        node_shingles = _assign_components(sets, components).selectExpr(
            "node", "component", "size(shingles) AS size", "explode(shingles) AS key"
        )
        shingle_stats = node_shingles.groupBy("key").agg(
            F.expr(_MIXED_COMPONENTS_EXPR), F.count("*").alias("holders")
        )
        shared_shingles = steps.store(shingle_stats.filter("mixed").drop("mixed"))
        active_nodes = steps.store(
            self._open_nodes(shared_shingles.join_to(node_shingles, ["key"]))
        )
        if not active_nodes.size:
            return components

        sets = steps.hold(active_nodes.join_to(sets, ["node"]))
        signatures = self._entries(sets).withColumnRenamed("signature", "key")
        entries = steps.hold(active_nodes.join_to(signatures, ["node"]))
        for iteration in count():
            unresolved = steps.store(
                self._contested(_assign_components(entries, components))
            )
            if not unresolved.size:
                return components
            pivots = steps.hold(_select_pivots(unresolved.rows, components, iteration))
            edges = steps.store(
                self._verified(self._pairs(unresolved.rows, pivots), sets)
            )
            if edges.size:
                components = self._connect(components.rows.unionByName(edges.rows))
            entries = unresolved.rows.join(pivots, ["key", "node"], "left_anti").drop(
                "component"
            )
            if iteration == 0:
                hot_key_sets = sets.join(
                    entries.select("node").distinct(), "node", "left_semi"
                )
                entries = steps.hold(
                    self._by_rare_shingles(hot_key_sets, shared_shingles)
                )

    def _entries(self, sets: DataFrame, depth: int | None = None) -> DataFrame:
        scheme = self._scheme

        def compute_signatures(shingles: pa.Array, node: pa.Array) -> ComputedColumns:
            signatures, row_indices = scheme.signatures(
                ShingleSets.of_lists(shingles), depth
            )
            return {"signature": signatures, "node": node.take(row_indices)}

        return map_slices(
            sets.select("shingles", "node"),
            "signature bigint, node bigint",
            compute_signatures,
        )

    def _first_guesses(self, sets: DataFrame) -> DataFrame:
        """Pair each node with the lower id that is most often the minimum for its first signatures."""
        entries = self._steps.hold(self._entries(sets, _FIRST_GUESS_DEPTH))
        node_ranges = entries.groupBy("signature").agg(
            F.min("node").alias("parent"), F.max("node").alias("last")
        )
        candidates = skew_safe_join(
            entries, node_ranges.filter("parent < last"), ["signature"]
        )
        pair_counts = (
            candidates.filter("node != parent").groupBy("node", "parent").count()
        )
        return first_per_key(pair_counts, ["node"], [F.desc("count"), "parent"]).drop(
            "count"
        )

    def _enough(self, overlap: str, size: str, other_size: str) -> str:
        """Build the SQL predicate that checks set sizes and `overlap` against the Jaccard threshold."""
        percent = self._scheme.percent
        return f"{100 + percent}L * {overlap} >= {percent}L * {size} + {percent}L * {other_size}"

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        node_sets = sets.select("node", "shingles")
        parent_sets = node_sets.toDF("parent", "others")
        joined = skew_safe_join(
            skew_safe_join(pairs, node_sets, ["node"]), parent_sets, ["parent"]
        )
        overlap = "size(array_intersect(shingles, others))"
        is_similar = self._enough(overlap, "size(shingles)", "size(others)")
        return joined.filter(is_similar).select("node", "parent")

    def _open_nodes(self, shared_shingles: DataFrame) -> DataFrame:
        """Return nodes that share enough shingles (`reach`) with other components to match.

        `typicality` is the mean number of nodes containing each of the node's shingles, counting
        zero for shingles confined to its own component.
        """
        return (
            shared_shingles.groupBy("node", "size")
            .agg(
                F.count("*").alias("reach"), F.expr("sum(holders) / size AS typicality")
            )
            .filter(self._enough("reach", "size", "reach"))
        )

    def _by_rare_shingles(
        self, sets: DataFrame, shared_shingles: MaterializedStep
    ) -> DataFrame:
        """Index each node by every shingle that could be the rarest it shares with a match.

        `reach` bounds the overlap: it counts from that shingle on, as rarer ones then aren't shared.
        """
        node_cols = ["node", "size", "typicality"]
        return (
            shared_shingles.join_to(
                sets.select(*node_cols, F.explode("shingles").alias("key")), ["key"]
            )
            .groupBy(*node_cols)
            .agg(F.expr("sort_array(collect_list(struct(holders, key))).key AS keys"))
            .selectExpr(
                *node_cols, "size(keys) AS n_keys", "posexplode(keys) AS (place, key)"
            )
            .selectExpr(*node_cols, "key", "n_keys - place AS reach")
            .filter(self._enough("reach", "size", "reach"))
        )

    def _contested(self, entries: DataFrame) -> DataFrame:
        """Return entries that could match within their key, if they span multiple components."""
        can_be_smaller_set = F.expr(self._enough("reach", "size", "size"))
        min_sizes = (
            entries.filter(can_be_smaller_set)
            .groupBy("key")
            .agg(F.min("size").alias("least"))
        )
        can_match = F.expr(self._enough("reach", "size", "least"))
        candidates = skew_safe_join(entries, min_sizes, ["key"], "left_semi", can_match)
        mixed_keys = (
            candidates.groupBy("key")
            .agg(F.expr(_MIXED_COMPONENTS_EXPR))
            .filter("mixed")
        )
        return skew_safe_join(candidates, mixed_keys, ["key"], "left_semi")

    def _pairs(self, entries: DataFrame, pivots: DataFrame) -> DataFrame:
        pivots = pivots.select("key", F.struct("*").alias("pivot"))
        can_match = self._enough("least(reach, pivot.reach)", "size", "pivot.size")
        join_condition = F.expr(f"component != pivot.component AND {can_match}")
        joined = skew_safe_join(entries, pivots, ["key"], also=join_condition)
        edge_exprs = [
            "greatest(node, pivot.node) AS node",
            "least(node, pivot.node) AS parent",
        ]
        return joined.selectExpr(*edge_exprs).distinct()

    def _connect(self, edges: DataFrame) -> MaterializedStep:
        """Compute connected components within bounded-size partitions, then across partitions."""
        stored_edges = self._steps.store(edges)
        n_partitions = stored_edges.size // _LINKS_PER_TASK + 1
        stars = stored_edges.rows.repartition(n_partitions).mapInArrow(
            _contract_to_stars, "node bigint, parent bigint"
        )
        return self._steps.store(
            stars if n_partitions == 1 else connected_components(stars, self._steps)
        )


def _assign_components(df: DataFrame, components: MaterializedStep) -> DataFrame:
    joined = components.join_to(df, ["node"], "left")
    return joined.withColumn("component", F.coalesce("parent", "node")).drop("parent")


def _select_pivots(
    entries: DataFrame, components: MaterializedStep, iteration: int
) -> DataFrame:
    """Select the entries to compare with all others of the same key, taking more each iteration.

    The first iteration picks the most typical member, which the others are most likely to match.
    Later ones prefer members of small components, since a key is resolved once they are removed.
    """
    order_by = [F.desc("typicality"), "size", "node"]
    if iteration:
        component_sizes = components.rows.groupBy(
            F.col("parent").alias("component")
        ).count()
        entries = skew_safe_join(entries, component_sizes, ["component"], "left")
        order_by = ["count", *order_by]
    rank = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    n_pivots = min(16**iteration, _MAX_PIVOTS)
    pivots = entries.withColumn("place", rank).filter(F.col("place") <= n_pivots)
    return pivots.select("key", "node", "component", "size", "reach")


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to its component's minimum node."""
    edges = [np.vstack([batch["node"], batch["parent"]]) for batch in batches]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_child = nodes[root] != nodes
    yield pa.record_batch({"node": nodes[is_child], "parent": nodes[root][is_child]})
