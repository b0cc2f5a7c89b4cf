"""Record files and patches are handled in small pieces, whatever the size of a file or an Arrow batch."""

import gzip
import io

import numpy as np
import pyarrow as pa
from terrapix.functions.shipping import small_batches


class FirstBands:
    """A model whose scores are the first three bands."""

    def cache_key(self):
        return "first-bands"

    def load(self):
        return self

    def predict(self, features):
        return features[:, :3]


def test_batches_are_cut_by_size():
    batch = pa.record_batch({"v": [b"x" * 1000] * 100})
    pieces = list(small_batches([batch], 10_000))
    assert max(p.num_rows for p in pieces) < 11 and pa.Table.from_batches(pieces).equals(pa.Table.from_batches([batch]))
