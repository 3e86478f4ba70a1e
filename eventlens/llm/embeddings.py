"""Detect near-duplicate embeddings using one navigable small-world graph per shard.

Identical vectors are deduplicated first. Each label's distinct vectors are hash-partitioned into
shards, each shard's graph is built once and materialized, and every pair of shards is searched
independently. A search returns link counts and a spanning forest, never the matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import counts_to_offsets, mix64, union_components
from eventlens.llm.frames import (
    connected_components,
    deduplicate_by_id,
    repartition_by_keys,
    stored,
)
from eventlens.llm.small_world import NO_NODE, Graph
from eventlens.operators.joins import lookup

_QUERY_BATCH_SIZE = 256
_VECTOR_SPACE_KEY = ["label", "dimensions"]


@dataclass(frozen=True)
class IndexSettings:
    """Graph construction and search parameters.

    Each search starts with a beam width of `beam` and doubles it until recall reaches `min_recall`
    on an audit sample of `audit_size` queries and `audit_size` of the shard's own vectors.
    """

    shard_vectors: int = 16_384
    degree: int = 12
    beam: int = 32
    min_recall: float = 0.99
    audit_size: int = 128


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link near-duplicate rows of `vectors` (`vec_id`, `embedding`, `label`) within each label.

    Returns one row per vector with `vec_id`, `n_links` (the number of directly linked vectors),
    `component_id` (the minimum id in its connected component) and `kept` (whether that id is its
    own). Every link has a cosine similarity of at least `min_cosine` in double precision. The
    search is approximate, and `settings` controls its recall.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Rows with a null
    `vec_id` are dropped, and duplicate ids keep the greatest vector. Other columns are ignored.
    """
    df = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    df = deduplicate_by_id(df, "vec_id", "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    # Combine two hashes with different seeds into a 128-bit fingerprint.
    fingerprint = F.struct(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in (1, 2))
    )
    df = df.withColumn("identity", F.when(is_valid, fingerprint))

    distinct = df.filter("identity IS NOT NULL").groupBy(
        "identity", "label", "embedding"
    )
    distinct = distinct.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = stored(
        distinct.withColumn("dimensions", F.size("embedding")), "distinct-vectors"
    )

    index = stored(_build_graphs(distinct.drop("identity"), settings), "vector-graphs")
    matches = stored(_search_all_shards(index, min_cosine, settings), "vector-links")
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    vector_groups = (
        distinct.select("identity", "node", "copies")
        .join(link_counts, "node", "left")
        .join(connected_components(matches.select("node", "root")), "node", "left")
    )
    component_id = F.coalesce("leader", "node", "vec_id")
    return lookup(df.select("vec_id", "identity"), vector_groups, ["identity"]).select(
        "vec_id",
        F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _build_graphs(vectors: DataFrame, settings: IndexSettings) -> DataFrame:
    """Add each vector's `shard`, its index in that graph (`place`) and per-layer `neighbours`."""
    num_shards = F.ceil(F.count("*") / settings.shard_vectors).alias("shards")
    shard_counts = stored(
        vectors.groupBy(*_VECTOR_SPACE_KEY).agg(num_shards), "vector-spaces"
    )
    sharded = lookup(vectors, shard_counts, _VECTOR_SPACE_KEY, "inner")
    sharded = sharded.withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")))

    def build_graph(shard: pa.Table) -> pa.Table:
        shard = shard.take(np.argsort(mix64(shard["node"].to_numpy())))
        graph = Graph.build(
            _unit_vectors(shard).astype(np.float32), settings.degree, settings.beam
        )
        neighbours = [
            [layer[node_index] for layer in graph.layers if node_index < len(layer)]
            for node_index in range(len(shard))
        ]
        indexed = shard.append_column("place", pa.array(np.arange(len(shard))))
        return indexed.append_column("neighbours", pa.array(neighbours))

    graph_columns = {
        "place": F.lit(None).cast("long"),
        "neighbours": F.lit(None).cast("array<array<int>>"),
    }
    return _apply_per_group(
        sharded,
        [*_VECTOR_SPACE_KEY, "shard"],
        build_graph,
        sharded.withColumns(graph_columns).schema,
    )


def _search_all_shards(
    index: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return each linked `node` with its `links` count and component `root`, per shard pair."""
    partner_shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    shard_pairs = index.withColumn("partner", partner_shard).select(
        *_VECTOR_SPACE_KEY,
        F.least("shard", "partner").alias("searched"),
        F.greatest("shard", "partner").alias("searching"),
        *("node", "copies", "embedding", "place"),
        F.when(F.col("shard") <= F.col("partner"), F.col("neighbours")).alias(
            "neighbours"
        ),
    )

    def search_pair(table: pa.Table) -> pa.Table:
        is_indexed = pc.is_valid(table["neighbours"])
        indexed = table.filter(is_indexed).sort_by("place")
        table = pa.concat_tables(
            [indexed, table.filter(pc.invert(is_indexed)).sort_by("place")]
        )
        ids = table["node"].to_numpy()
        copy_counts = table["copies"].to_numpy()
        vectors = _unit_vectors(table)
        searcher = _ShardSearcher(
            vectors[: len(indexed)], _layers(indexed), min_cosine, settings
        )
        n_links = np.zeros(len(table), np.int64)
        roots = np.arange(len(table))
        for left, right in searcher.links(vectors[len(indexed) :]):
            np.add.at(n_links, left, copy_counts[right])
            np.add.at(n_links, right, copy_counts[left])
            union_components(roots, left, right)
        return pa.table({"node": ids, "links": n_links, "root": ids[roots]}).filter(
            n_links > 0
        )

    keys = [*_VECTOR_SPACE_KEY, "searched", "searching"]
    return _apply_per_group(
        shard_pairs, keys, search_pair, "node long, links long, root long"
    )


class _ShardSearcher:
    """Searches one shard's graph and verifies candidates by exact cosine similarity."""

    def __init__(
        self,
        vectors: np.ndarray,
        layers: list,
        min_cosine: float,
        settings: IndexSettings,
    ):
        self._vectors = vectors
        self._min_cosine = min_cosine
        self._settings = settings
        self._graph = Graph(vectors.astype(np.float32), layers)

    def links(
        self, external_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield links from `external_vectors` to this shard, or within it if there are none.

        External vectors are numbered after the shard's own vectors.
        """
        is_self_join = not len(external_vectors)
        queries = self._vectors if is_self_join else external_vectors
        beam = self._audited_beam(external_vectors)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_ids = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
            rows, nodes = self._near(
                queries[query_ids], beam, query_ids if is_self_join else None
            )
            if is_self_join:
                is_canonical_pair = nodes < query_ids[rows]
                yield query_ids[rows[is_canonical_pair]], nodes[is_canonical_pair]
            else:
                yield len(self._vectors) + query_ids[rows], nodes

    def _audited_beam(self, external_vectors: np.ndarray) -> int:
        """Return the first beam width that meets the recall target on the audit sample.

        The sample includes the shard's own vectors as proxies for their near duplicates.
        """
        sample_size = self._settings.audit_size
        beam = self._settings.beam
        sample = np.vstack(
            [self._vectors[-sample_size:], external_vectors[-sample_size:]]
        )
        true_counts = np.bincount(self._scan(sample)[0], minlength=len(sample))
        # Weight queries equally so that one dense cluster cannot dominate the recall estimate.
        target = self._settings.min_recall * np.count_nonzero(true_counts)
        while beam < len(self._vectors):
            if (
                1 / np.maximum(true_counts[self._near(sample, beam, None)[0]], 1)
            ).sum() >= target:
                break
            beam *= 2
        return beam

    def _near(
        self, queries: np.ndarray, beam: int, entry_points: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return verified (query, node) links, using a full scan where links saturate the beam."""
        if beam >= len(self._vectors):
            return self._scan(queries)
        nodes = self._graph.search(queries.astype(np.float32), beam, entry_points)
        cosines = [
            np.einsum("ij,ij->i", self._vectors[column], queries) for column in nodes.T
        ]
        is_link = (np.column_stack(cosines) >= self._min_cosine) & (nodes != NO_NODE)
        saturated = np.flatnonzero(
            is_link.sum(axis=1) >= min(beam, self._settings.degree)
        )
        is_link[saturated] = False
        rows, cols = np.nonzero(is_link)
        scan_rows, scan_nodes = self._scan(queries[saturated])
        return np.append(rows, saturated[scan_rows]), np.append(
            nodes[rows, cols], scan_nodes
        )

    def _scan(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(queries @ self._vectors.T >= self._min_cosine)


def _apply_per_group(df: DataFrame, keys: list[str], func, schema) -> DataFrame:
    return repartition_by_keys(df, *keys).groupBy(*keys).applyInArrow(func, schema)


def _unit_vectors(table: pa.Table) -> np.ndarray:
    values = pc.list_flatten(table["embedding"]).to_numpy()
    vectors = values.astype(np.float64).reshape(len(table), -1)
    # Rescale first to avoid overflow or underflow when the components are squared.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _layers(indexed: pa.Table) -> list[np.ndarray]:
    layer_counts = pc.list_value_length(indexed["neighbours"]).to_numpy()
    adjacency = pc.list_flatten(indexed["neighbours"])
    starts = counts_to_offsets(layer_counts)[:-1]
    layer_rows = (
        starts[layer_counts > level] + level for level in range(layer_counts[0])
    )
    return [
        pc.list_flatten(adjacency.take(rows)).to_numpy().reshape(len(rows), -1)
        for rows in layer_rows
    ]
