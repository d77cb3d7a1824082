"""Working memory of the numpy steps, as a multiple of the text at hand (texts are made up)."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import near_copies, toxicity

MODEL = toxicity.Model(np.ones(toxicity.TABLE, np.float32) / 2, -3.0, np.zeros((2, 2)), np.zeros(4))


@pytest.mark.parametrize(
    "work,most",
    [(lambda texts: toxicity.score_texts(texts, MODEL), 25), (lambda texts: [0 for _ in near_copies.shingle_sets(texts, 5)], 17)],
    ids=["toxicity", "shingles"],
)
def test_memory_stays_a_small_multiple_of_the_text(work, most):
    texts = pa.array([" ".join(f"w{i * j % 997}" for i in range(300)) for j in range(1, 1400)])
    work(texts[:2])  # tables that are kept
    tracemalloc.start()
    try:
        work(texts)
        assert tracemalloc.get_traced_memory()[1] < most * texts.nbytes
    finally:
        tracemalloc.stop()
