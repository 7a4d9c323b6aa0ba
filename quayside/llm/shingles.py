"""Build word shingle sets as sorted 64-bit hashes, and count unique shingles to prune sets that cannot match."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from quayside.llm.batches import (
    buffers_to_array,
    strings_to_buffers,
    find_run_starts,
    small_batches,
)
from quayside.llm.columns import doc_id, text_or_empty

FRAGMENT_SHINGLES = 2**20

# 2**64 divided by the golden ratio (Fibonacci hashing): an odd multiplier that mixes bits well.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEVERAL_OWNERS = 0
_PACKED_SCHEMA = "part int, owners binary, values binary"


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    width = min(width, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
    for offset in range(width):
        hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
        hashes ^= hashes >> 32
    hashes.sort()
    return hashes[find_run_starts(hashes)]


def _sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    end_offsets = np.cumsum(word_lists.value_lengths().fill_null(0).to_numpy())
    return [
        _hash_shingles(word_hashes, width)
        for word_hashes in np.split(
            vocab_hashes[words.indices.to_numpy()], end_offsets
        )[:-1]
    ]


def _compute_owner_ids(sets: list[np.ndarray]) -> np.ndarray:
    """Hash each set to a 64-bit owner id. Identical sets get the same id, which is never ``_SEVERAL_OWNERS``."""
    return np.fromiter(map(xxh3_64_intdigest, sets), np.uint64).view(np.int64) | 1


def shingle_sets(
    documents: DataFrame, width: int, with_shingles: bool = True
) -> DataFrame:
    """Return each row's ``doc_id`` with its set's ``size``, 128-bit ``digest``, ``owner`` id and optional ``shingles``.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than ``width`` words
    yields a single shingle containing all of them, and a text with no words yields an empty set.
    """

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = _sets(batch["text"], width)
            columns = {
                "doc_id": batch["doc_id"],
                "size": list(map(len, sets)),
                "digest": list(map(xxh3_128_digest, sets)),
                "owner": _compute_owner_ids(sets),
            }
            if with_shingles:
                columns["shingles"] = pa.array(
                    [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
                )
            yield pa.record_batch(columns)

    schema = (
        "doc_id bigint, size bigint, digest binary, owner bigint"
        + ", shingles array<bigint>" * with_shingles
    )
    return documents.select(doc_id(), text_or_empty()).mapInArrow(
        shingle_batches, schema
    )


def _find_unique_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes and the owner of each, or ``_SEVERAL_OWNERS`` if a hash has more than one."""
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    starts = find_run_starts(hashes)
    conflict_indices = np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (owners[1:] != owners[:-1])
    )
    owners = owners[starts]
    owners[np.searchsorted(starts, conflict_indices, side="right") - 1] = (
        _SEVERAL_OWNERS
    )
    return hashes[starts], owners


def _pack_partitions(
    partition_ids: np.ndarray, owners: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack owners and the low 32 bits of their values into one binary row per partition, sorted to compress well."""
    order = np.lexsort((owners, partition_ids))
    starts = find_run_starts(partition_ids[order])
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "part": partition_ids[order[starts]].astype(np.int32),
            "owners": buffers_to_array(owners[order], offsets).cast(pa.binary()),
            "values": buffers_to_array(values[order].astype(np.uint32), offsets).cast(
                pa.binary()
            ),
        }
    )


def _unpack_partition(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    owners, values = (
        strings_to_buffers(part[name].combine_chunks())[0]
        for name in ("owners", "values")
    )
    return owners.view(np.int64), values.view(np.uint32)


def _sum_counts_by_owner(part: pa.Table) -> pa.Table:
    counts = pa.table(list(_unpack_partition(part)), names=["owner", "n"])
    sums = counts.group_by("owner", use_threads=False).aggregate([("n", "sum")])
    return pa.table(
        {"owner": sums["owner"], "n_private": sums["n_sum"].cast(pa.int64())}
    )


def count_private_shingles(
    documents: DataFrame, width: int, n_shingles: int, sample_fraction: float
) -> DataFrame:
    """Return ``n_private`` for each ``owner``, a lower bound on the number of its shingles that occur in no other set.

    The lowest ``sample_fraction`` of the hash space is range-partitioned into task-sized fragments, based on the
    corpus total ``n_shingles``. Shingles are deduplicated within each batch before the shuffle, so frequent ones do
    not cause skew. Within a fragment, hashes are truncated to 32 bits; a collision can only lower the count.
    """
    n_fragments = max(math.ceil(n_shingles * sample_fraction / FRAGMENT_SHINGLES), 1)
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 2)

    def partition_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = _sets(batch["text"], width)
            hashes = np.concatenate(sets)
            owners = np.repeat(_compute_owner_ids(sets), list(map(len, sets)))
            is_sampled = hashes <= max_hash
            hashes, owners = _find_unique_owners(hashes[is_sampled], owners[is_sampled])
            yield _pack_partitions(
                hashes // (max_hash // n_fragments + 1), owners, hashes
            )

    def count_in_fragment(fragment: pa.Table) -> pa.Table:
        owners, hashes = _unpack_partition(fragment)
        _, owners = _find_unique_owners(hashes, owners)
        owners, counts = np.unique(
            owners[owners != _SEVERAL_OWNERS], return_counts=True
        )
        return pa.table(_pack_partitions((owners >> 1) % n_fragments, owners, counts))

    def group_by_partition(packed_df: DataFrame) -> GroupedData:
        return packed_df.repartitionById(n_fragments, "part").groupBy("part")

    fragments = group_by_partition(
        documents.select(text_or_empty()).mapInArrow(partition_shingles, _PACKED_SCHEMA)
    )
    partial_counts = group_by_partition(
        fragments.applyInArrow(count_in_fragment, _PACKED_SCHEMA)
    )
    return partial_counts.applyInArrow(
        _sum_counts_by_owner, "owner bigint, n_private bigint"
    )
