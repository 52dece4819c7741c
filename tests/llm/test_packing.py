import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import queries
from feedgauge.llm.hilbert import hilbert_keys
from feedgauge.llm.offsets import with_offsets


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(("dims", "bits"), [(2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dims, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dims)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_offsets_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).selectExpr("id", "nullif(id % 2, 0) AS side", "3L AS size")
    rows = with_offsets(df, "size", ["id"], by=["side"]).collect()
    assert sorted((row.id, row.offset) for row in rows) == [
        (n, n // 2 * 3) for n in range(1000)
    ]
