"""Tests that peak memory during shard serialization stays close to the size of the shard."""

from namebridge.operators import shards
from tests.invented_names import generate_names, build_company_index
from tests.memory import measure_peak_memory


def test_shard_is_serialized_batch_by_batch():
    companies, vocabulary = build_company_index(generate_names(30_000))
    [expected] = shards._serialize_shard(vocabulary, companies.to_batches())
    [shard], peak_bytes = measure_peak_memory(
        lambda: list(shards._serialize_shard(vocabulary, companies.to_batches(2000)))
    )
    assert shard == expected and peak_bytes < 2 * shard.nbytes
