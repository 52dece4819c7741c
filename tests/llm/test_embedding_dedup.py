import numpy as np
import pyarrow as pa

from feedgauge.llm import queries
from feedgauge.llm.embedding_dedup import embedding_groups


def test_counts_dense_links_exactly_across_blocks(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 32)) * np.geomspace(
        5, 0.1, 32
    )
    vectors[:500, 0] += 30
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(1500), "embedding": vectors.tolist()})
    )
    result = (
        embedding_groups(embeddings_df, 0.85, tile_rows=800).orderBy("vec_id").toArrow()
    )
    assert (
        result["n_links"].to_pylist()
        == ((unit_vectors @ unit_vectors.T >= 0.85).sum(axis=1) - 1).tolist()
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(2, [1.0]), (2, [1.0]), (1, [3.0, 0.0]), (None, [1.0]), (3, [0.0, 1.0])]
    embeddings_df = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    result_df = embedding_groups(
        embeddings_df.selectExpr("*", "0 AS node", "0 AS digest", "0 AS kept")
    )
    assert list(map(tuple, result_df.orderBy("vec_id").collect())) == [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (3, 0, 3, True),
    ]
