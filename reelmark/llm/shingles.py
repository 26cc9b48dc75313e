"""Word shingle sets, sorted in one global order by ascending document frequency.

Shingle sets are larger than their source texts, so they are recomputed rather than shuffled. Texts
are shuffled once into hash partitions (the ``slab`` column). Each partition sends its shingle
counts to the corresponding hash buckets, which return the totals for shingles found in more than
one text. This pre-aggregation limits even the most common shingle to one entry per partition.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.llm.arrays import (
    Ragged,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_length_encode,
)
from reelmark.llm.words import LOWER_CASE, find_words
from reelmark.llm.workers import ship_library, slices

ORDERED_SETS_SCHEMA = (
    "digest binary, doc_id long, size long, prefix_size int, "
    "shingles array<long>, frequencies array<long>"
)
_COUNTS_SCHEMA = "slab long, bucket long, residues binary, counts binary"
_TOTALS_SCHEMA = "asker long, keys array<long>, totals array<long>"
_DEDUP_CACHE_SIZE = 100_000


def compute_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    yields one shingle, and a text with no words yields none.
    """
    data = Ragged.of_bytes(texts)
    starts, ends, offsets = find_words(data)
    word_counts = np.diff(offsets)
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hash_spans(
        LOWER_CASE[data.values], starts, ends
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        hashes = mix64(hashes + padded[shift : shift + padded_offsets[-1]])
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    sets = Ragged(
        hashes[concat_ranges(padded_offsets[:-1], sizes)].view(np.int64),
        lengths_to_offsets(sizes),
    )
    for row in range(sets.count):
        sets.row(row).sort()
    is_new = np.ones(len(sets.values) + 1, bool)
    is_new[1:-1] = sets.values[1:] != sets.values[:-1]
    is_new[sets.offsets] = True
    return sets.where(is_new[:-1])


def build_ordered_sets(
    texts: DataFrame, width: int, threshold: Fraction, n_partitions: int
) -> DataFrame:
    """Build one shingle set per distinct text in ``(doc_id, digest, text)``, with its smallest id.

    ``size`` is the total shingle count. ``shingles`` lists those shared with other texts, sorted by
    ``frequencies`` and then by value. Two texts that meet the threshold share one of their first
    ``prefix_size`` listed shingles. The lists are empty if too few are shared for any match.
    """
    ship_library()

    def count_shingles(partition: pa.Table) -> pa.Table:
        return _count_slab_shingles(partition, width, n_partitions)

    def order_shingles(partition: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        return _order_slab(partition, bucket_totals, width, n_partitions, threshold)

    prefiltered = texts.mapInArrow(_drop_seen_duplicates, texts.schema)
    grouped = prefiltered.withColumn(
        "slab", F.pmod(F.xxhash64("digest"), n_partitions)
    ).groupBy("slab")
    counts = grouped.applyInArrow(count_shingles, _COUNTS_SCHEMA)
    totals = counts.groupBy("bucket").applyInArrow(_sum_bucket_counts, _TOTALS_SCHEMA)
    return grouped.cogroup(totals.groupBy("asker")).applyInArrow(
        order_shingles, ORDERED_SETS_SCHEMA
    )


def _drop_seen_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partially deduplicate before the shuffle, always keeping a task's smallest id per digest."""
    min_ids: dict[bytes, int] = {}
    for batch in batches:
        if len(min_ids) > _DEDUP_CACHE_SIZE:
            min_ids.clear()
        row_by_digest = {}
        rows = zip(batch["digest"].to_pylist(), batch["doc_id"].to_pylist())
        for row, (digest, doc_id) in enumerate(rows):
            if digest not in min_ids or doc_id < min_ids[digest]:
                min_ids[digest], row_by_digest[digest] = doc_id, row
        yield batch.take(pa.array(row_by_digest.values(), pa.int64()))


def _deduplicate_texts(partition: pa.Table) -> pa.RecordBatch:
    id_order = pc.sort_indices(partition["doc_id"])
    digests = partition["digest"].take(id_order).combine_chunks()
    first_indices = id_order.take(pc.index_in(digests.unique(), digests))
    return partition.take(first_indices).combine_chunks().to_batches()[0]


def _to_count_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Reduce each shingle hash to a bucket id followed by the hash's low 32 bits.

    Colliding shingles are counted together. The order stays globally consistent, and a shared
    shingle never appears unique.
    """
    return (shingles >> 32) % n_buckets << 32 | shingles & 0xFFFFFFFF


def _count_slab_shingles(partition: pa.Table, width: int, n_buckets: int) -> pa.Table:
    parts = [
        compute_shingle_sets(batch, width).values
        for batch in slices(_deduplicate_texts(partition)["text"])
    ]
    keys, counts = run_length_encode(
        np.sort(_to_count_keys(np.concatenate(parts), n_buckets))
    )
    bucket_ids, sizes = run_length_encode(keys >> 32)
    return pa.table(
        {
            "slab": np.full(len(bucket_ids), partition["slab"][0].as_py()),
            "bucket": bucket_ids,
            "residues": Ragged(
                keys.astype("<u4"), lengths_to_offsets(sizes)
            ).to_binaries(),
            "counts": Ragged(
                counts.astype("<u4"), lengths_to_offsets(sizes)
            ).to_binaries(),
        }
    )


def _sum_bucket_counts(partial_counts: pa.Table) -> pa.Table:
    data, offsets = Ragged.of_bytes(partial_counts["residues"].combine_chunks())
    residues = data.view("<u4").astype(np.int64)
    counts = Ragged.of_bytes(partial_counts["counts"].combine_chunks()).values.view(
        "<u4"
    )
    packed = np.sort(residues << 31 | np.arange(len(residues)))
    order, (_, run_lengths) = packed & 0x7FFFFFFF, run_length_encode(packed >> 31)
    totals = np.empty(len(residues), np.int64)
    totals[order] = np.repeat(
        np.diff(lengths_to_offsets(counts[order])[lengths_to_offsets(run_lengths)]),
        run_lengths,
    )
    keys = partial_counts["bucket"][0].as_py() << 32 | residues
    return pa.table(
        {
            "asker": partial_counts["slab"],
            "keys": Ragged(keys, offsets // 4).where(totals > 1).to_lists(),
            "totals": Ragged(totals, offsets // 4).where(totals > 1).to_lists(),
        }
    )


def _order_slab(
    partition: pa.Table,
    bucket_totals: pa.Table,
    width: int,
    n_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    keys = np.append(
        pc.list_flatten(bucket_totals["keys"]).to_numpy(), np.iinfo(np.int64).max
    )
    order = np.argsort(keys)
    keys = keys[order]
    totals = np.append(pc.list_flatten(bucket_totals["totals"]).to_numpy(), 1)[order]
    texts, parts = _deduplicate_texts(partition), []
    for batch in slices(texts["text"]):
        sets = compute_shingle_sets(batch, width)
        lookup_keys = _to_count_keys(sets.values, n_buckets)
        indices = np.searchsorted(keys, lookup_keys)
        frequencies = np.where(keys[indices] == lookup_keys, totals[indices], 1)
        parts.append(_order_sets(sets, frequencies, threshold))
    ordered = pa.concat_tables(parts)
    return ordered.add_column(0, "doc_id", texts["doc_id"]).add_column(
        0, "digest", texts["digest"]
    )


def _order_sets(sets: Ragged, frequencies: np.ndarray, threshold: Fraction) -> pa.Table:
    row_ids = sets.owners()
    is_shared = frequencies > 1
    n_shared = np.bincount(row_ids[is_shared], minlength=sets.count)
    min_overlap = np.maximum(
        -(-sets.lengths * threshold.numerator // threshold.denominator), 1
    )
    is_candidate = n_shared >= min_overlap
    indices = np.flatnonzero(is_shared & is_candidate[row_ids])
    indices = indices[np.lexsort((frequencies[indices], row_ids[indices]))]
    offsets = lengths_to_offsets(n_shared * is_candidate)
    return pa.table(
        {
            "size": sets.lengths,
            "prefix_size": ((n_shared - min_overlap + 1) * is_candidate).astype(
                np.int32
            ),
            "shingles": Ragged(sets.values[indices], offsets).to_lists(),
            "frequencies": Ragged(frequencies[indices], offsets).to_lists(),
        }
    )
