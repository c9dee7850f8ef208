"""Passages that very many documents share are searched once, not once per document."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import zstandard

from unitledger.llm import repeats


def test_a_passage_of_many_documents_takes_little_memory():
    documents, passage = 20_000, bytes(range(33, 33 + 84))
    strings = len(passage) - repeats.WIDTH + 1
    columns = [np.ones(documents, int), np.full(documents, 7), np.full(documents, strings)]
    pack = zstandard.ZstdCompressor(level=1).compress
    rows = pd.DataFrame({"bucket": [0], "places": [repeats._columns_packed(*columns)], "data": [pack(passage * documents)]})
    tracemalloc.start()
    found = repeats._earlier(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(found["doc_id"]) == list(range(2, documents + 1))
    assert set(found["start"]) == {7} and set(found["end"]) == {7 + len(passage)}
    assert peak < 20_000_000
