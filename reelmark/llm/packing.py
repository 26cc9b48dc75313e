"""Pack documents into training sequences, each filled with the lexical neighbours of a seed document.

Documents are partitioned into balanced shards, and each task tokenizes a shard and builds its BM25
index. A window starts with a seed and is filled with its top-ranked unused neighbours across all
shards. The last one is split at the window boundary and seeds the next window, unless open windows
need its remainder, so only one sequence is padded. Every seed is scored against every unused
document, which takes quadratic time. Deduplicate first, as duplicates rank highest for each other.
"""

from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmark.llm.arrays import Ragged
from reelmark.llm.documents import select_id_and_text
from reelmark.llm.neighbours import INDEX, CorpusIndex, as_one_row, index_shard, unnest
from reelmark.llm.themes import with_shards
from reelmark.llm.vocabulary import WordCache, split_words
from reelmark.llm.windows import WindowFiller
from reelmark.llm.word_encoder import shared_cache
from reelmark.llm.workers import ship_library
from reelmark.runtime.filesystem import read_or_empty
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import session_settings

SHARD_BYTES = 6 << 20

_SHARD_SCHEMA = f"{INDEX}, doc_tokens array<long>, ids array<binary>"
_LAYOUT_SCHEMA = (
    "place long, doc_id long, start long, length long, doc_tokens long, sequence_id long, "
    "offset long, seed_id long, relevance double"
)
_PIECES_PER_WRITE = 1 << 14
_SEARCH_SETTINGS = {
    # Each search shuffles its rankings, so shuffle files would accumulate on disk without cleanup.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each staged row holds an entire shard, so read and write only a few rows at a time.
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "spark.sql.files.maxPartitionBytes": str(16 << 20),
    "spark.sql.parquet.compression.codec": "zstd",
}


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = 2048,
    shard_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence.

    Each text is encoded with the ``tokenizers`` file and terminated with ``eos_id``. A piece holds
    ``length`` tokens beginning at ``start``, as little-endian 32-bit ``ids``, and is placed at
    ``offset`` in its sequence. ``relevance`` is its BM25 score against document ``seed_id``, or 0
    for the seed itself. Ties are broken by smallest id. The result is independent of partitioning.

    A null or empty text yields only ``eos_id``, and long texts span sequences. Rows with null or
    duplicate ids are packed normally. Empty input returns no rows. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    ship_library()

    def process_shard(shard: pa.Table) -> pa.Table:
        return _prepare_shard(shard, shared_cache(tokenizer_json), eos_id)

    scratch = Scratch(docs.sparkSession)
    sharded_docs = with_shards(select_id_and_text(docs, id_col, text_col), shard_bytes)
    with session_settings(docs.sparkSession, _SEARCH_SETTINGS):
        shards = scratch.stage(
            sharded_docs.groupBy("shard").applyInArrow(process_shard, _SHARD_SCHEMA)
        )
        # Limit the seed terms per search to the number of terms a shard can hold.
        layout = _compute_layout(shards, scratch, window, shard_bytes // 2)
    token_ids = F.expr("substring(ids, 4 * start + 1, 4 * length)")
    return (
        layout.join(unnest(shards, "place", "ids"), "place")
        .withColumn("ids", token_ids)
        .drop("place")
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, boundaries, ids)``, padded to ``window``.

    Sequences whose length is a power of two already batch well and are not padded.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padded_ids = F.rpad(
        token_ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("boundaries"),
        padded_ids.alias("ids"),
    )


def _prepare_shard(shard: pa.Table, cache: WordCache, eos_id: int) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    words = split_words(shard["text"].combine_chunks())
    index = index_shard(
        shard["shard"][0].as_py(), shard["doc_id"].combine_chunks(), words
    )
    token_ids, offsets = cache.token_ids(words)
    ids_with_eos = np.insert(token_ids, offsets[1:], eos_id).astype("<u4")
    tokens = Ragged(ids_with_eos, offsets + np.arange(len(offsets)))
    return pa.table(
        index | as_one_row({"doc_tokens": tokens.lengths, "ids": tokens.to_binaries()})
    )


def _compute_layout(
    shards: DataFrame, scratch: Scratch, window: int, terms_per_search: int
) -> DataFrame:
    """Fill all windows and return the piece metadata, without token ids."""
    spark = shards.sparkSession
    schema = StructType.fromDDL(_LAYOUT_SCHEMA)
    path = scratch.new_path()
    index = CorpusIndex(shards, scratch, "doc_tokens")
    doc_positions, doc_ids, token_counts = index.documents.select(
        ["place", "doc_id", "doc_tokens"]
    ).columns
    filler = WindowFiller(index, token_counts.to_numpy(), window)
    for pieces in batched(filler.pieces(terms_per_search), _PIECES_PER_WRITE):
        doc_indices, starts, lengths, sequence_ids, offsets, seed_indices, relevance = (
            map(np.array, zip(*pieces))
        )
        columns = {
            "place": doc_positions.take(doc_indices),
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts.take(doc_indices),
            "sequence_id": sequence_ids,
            "offset": offsets,
            "seed_id": doc_ids.take(seed_indices),
            "relevance": relevance,
        }
        spark.createDataFrame(pa.table(columns), schema).write.mode("append").parquet(
            path
        )
    return read_or_empty(spark, path, schema)
