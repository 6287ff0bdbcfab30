import numpy as np
import pytest

from routebook.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    iter_candidate_pairs,
    quantise,
)
from tests.llm.support import (
    index_by_id,
    reference_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarity_matrix(vectors):
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


def make_clustered_vectors(rng, count, dim):
    """Generate vectors with a within-cluster cosine similarity of about 0.9."""
    centroids = rng.normal(size=(8, dim))
    return centroids[rng.integers(8, size=count)] + rng.normal(0, 0.35, (count, dim))


@pytest.mark.parametrize("width", [3, 64, 1500])
def test_error_bound_keeps_all_similar_pairs_and_prunes_dissimilar_ones(width):
    vectors = make_clustered_vectors(np.random.default_rng(width), 600, width)
    is_candidate = np.zeros((600, 600), bool)
    for rows, columns, mask in iter_candidate_pairs(
        quantise(vectors), quantise(vectors), 0.9
    ):
        is_candidate[np.ix_(rows, columns)] = mask
    assert is_candidate[cosine_similarity_matrix(vectors) >= 0.9].all()
    assert not is_candidate[cosine_similarity_matrix(vectors) < 0.85].any()


@pytest.mark.parametrize("tile_rows", [50, 8192])
def test_edges_and_components_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [make_clustered_vectors(rng, 400, 24), rng.normal(size=(50, 24))]
    )
    vectors = rng.permutation(
        np.vstack([vectors, np.tile(vectors[0], (200, 1)), 3 * vectors[:5]])
    )
    adjacency = (cosine_similarity_matrix(vectors) >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    actual = index_by_id(find_near_duplicate_vectors(df, tile_rows=tile_rows))
    assert {vec_id: tuple(row) for vec_id, row in actual.items()} == {
        vec_id: (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    }


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [(20 + n, vector) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (1, None),
        (None, [1.0, 1.0]),
        (2, [1e300, 1e300]),
    ]
    rows += [(3, [1e-300, 1e-300]), (4, [1.0, 1.0, 0.0]), (5, [-1.0, -1.0])]
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert sorted(map(tuple, actual.collect())) == [
        *((vec_id, 2, 1, vec_id == 1) for vec_id in (1, 2, 3)),
        *((vec_id, 0, vec_id, True) for vec_id in (4, 5, *range(20, 32))),
    ]


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )
