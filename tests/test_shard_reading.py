"""Tests that a search keeps one stored shard in memory at a time and releases its decoding buffers."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from namebridge.operators import search, shards
from namebridge.plans import pages
from tests.invented_names import generate_names, build_company_index


def test_only_current_shard_is_held_in_memory(tmp_path):
    companies, vocabulary = build_company_index(generate_names(10_000))
    [shard] = shards._serialize_shard(vocabulary, companies.to_batches())
    pq.write_table(pa.table(shard), tmp_path / "shard.parquet")
    query_vectors = shards.vectorize(companies["grams"][:5], vocabulary)
    baseline_bytes = pa.total_allocated_bytes()
    bytes_before_read = []
    bytes_after_read = []

    def record_memory(samples, page=None):
        samples.append(pa.total_allocated_bytes() - baseline_bytes)
        return page

    def read_shards():
        for _ in range(3):
            record_memory(bytes_before_read)
            yield from map(
                partial(record_memory, bytes_after_read),
                pages._read([(tmp_path / "shard.parquet").as_uri()], 1),
            )

    [(top_hits, _)] = search._search_shards(*query_vectors, read_shards, np.zeros(5), 1)
    assert (
        len(top_hits.names)
        and max(bytes_before_read) < 0.2 * shard.nbytes
        and max(bytes_after_read) < 1.5 * shard.nbytes
    )
