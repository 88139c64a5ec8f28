"""A Bloom filter of keys that occur more than once, for use inside Python tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from demandflow.llm.exact_copies import repeat_filter


class RepeatedKeys:
    """Tells for many keys at once whether each may occur more than once.

    Its size is bounded by ``max_words`` of 8 bytes, whatever the number of keys;
    with more keys it names more of them in vain, and never leaves one out.
    """

    def __init__(self, keys: DataFrame, bits_per_row: int = 8, max_words: int = 1 << 22) -> None:
        bits, n_words = repeat_filter(keys, bits_per_row, max_words)
        table = bits.toArrow()
        self.filter = np.zeros(n_words, np.uint64)
        self.filter[table.column("word").to_numpy()] = table.column("filter").to_numpy().view(np.uint64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        word = self.filter[(keys & np.uint64(len(self.filter) - 1)).astype(np.int64)]
        low, high = (keys >> np.uint64(52)) & np.uint64(63), keys >> np.uint64(58)
        return ((word >> low) & (word >> high) & np.uint64(1)).astype(bool)
