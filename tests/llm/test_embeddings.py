import numpy as np
import pytest

from eventlens.llm.embeddings import IndexSettings, near_duplicate_vectors
from eventlens.llm.small_world import Graph
from tests.comparison import assert_same_rows
from tests.llm.made_up_corpus import find_connected_components

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def planted():
    """Return synthetic embedding rows and their ground-truth adjacency matrix.

    The rows include pairs near the similarity threshold, a dense cluster and exact duplicates.
    """
    rng = np.random.default_rng(10)
    originals = normalize_vectors(rng.normal(size=(1200, 24)))
    perturbed = originals[:600] + rng.normal(size=(600, 24)) * rng.uniform(
        0.01, 0.05, (600, 1)
    )
    cluster = originals[0] + rng.normal(size=(300, 24)) * 0.025
    vectors = np.vstack([originals, perturbed, cluster, originals[[3] * 50]])
    labels = np.r_[np.arange(1800) % 3 == 1, np.zeros(350)].astype(int)
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), adjacency


@pytest.mark.parametrize(
    "session, settings",
    [
        ("spark", IndexSettings()),
        ("crowded_spark", IndexSettings(shard_vectors=500, degree=4, beam=2)),
    ],
    ids=["one shard", "several shards whose beams must widen"],
)
def test_recall_against_brute_force(request, planted, session, settings):
    rows, adjacency = planted
    vectors_df = request.getfixturevalue(session).createDataFrame(
        rows, EMBEDDING_SCHEMA
    )
    result_pdf = (
        near_duplicate_vectors(vectors_df, settings=settings)
        .orderBy("vec_id")
        .toPandas()
    )
    assert (result_pdf.n_links <= adjacency.sum(axis=1)).all()
    has_one_neighbour = adjacency.sum(axis=1) == 1
    assert result_pdf.n_links[has_one_neighbour].mean() >= 0.95
    assert result_pdf.n_links.sum() >= 0.98 * adjacency.sum()
    components = find_connected_components(
        range(len(rows)), np.argwhere(adjacency).tolist()
    )
    expected_component_ids = np.array(list(components.values()))
    assert (
        expected_component_ids[result_pdf.component_id] == expected_component_ids
    ).all()
    assert (result_pdf.component_id == expected_component_ids).mean() >= 0.98
    assert (result_pdf.kept == (result_pdf.component_id == result_pdf.vec_id)).all()


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1), (24, [-1.0, -1.0], 1)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(30, [1.0, 1.0], 1), (30, [1.0, 1.0], 1), (None, [1.0, 1.0], 1)]
    rows += [(31, [1e300, 1e300], 1), (32, [1e-300, 1e-300], 1), (33, [1.0, 1.0], 1)]
    vectors_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "0 AS node", "0 AS kept"
    )
    expected_duplicates = [(vec_id, 3, 30, vec_id == 30) for vec_id in range(30, 34)]
    assert_same_rows(
        near_duplicate_vectors(vectors_df), expected_singletons + expected_duplicates
    )


def test_graph_search_finds_near_duplicates_from_top_layer():
    rng = np.random.default_rng(11)
    vectors = normalize_vectors(rng.normal(size=(3000, 32))).astype(np.float32)
    graph = Graph.build(vectors, degree=12, beam=32)
    assert [len(layer) for layer in graph.layers] == [3000, 250, 20, 1]
    assert all(
        len(set(neighbours)) == len(neighbours)
        for neighbours in graph.layers[0]
        if neighbours.min() >= 0
    )
    queries = normalize_vectors(
        vectors[::10] + rng.normal(size=(300, 32)) * 0.03
    ).astype(np.float32)
    assert (graph.search(queries, 32) == np.arange(0, 3000, 10)[:, None]).any(
        axis=1
    ).mean() > 0.97
