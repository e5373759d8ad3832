"""Pack documents into training sequences, placing lexically similar documents together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from reelstats.llm.arrays import to_binary_array, reduce_rows, from_binary_array
from reelstats.llm.bm25 import Bm25Index
from reelstats.llm.corpus import select_doc_texts, select_unique_docs
from reelstats.llm.tasks import SUB_BATCH_BYTES, map_groups, map_texts
from reelstats.llm.token_ids import TokenEncoder
from reelstats.storage.scratch import stage_with_metrics

SHARD_TOKENS = 3_000_000
# Documents are routed by their minimum term hash modulo this prime. The routing table is broadcast.
NUM_ROUTING_BUCKETS = 16_381

# Added to each document's weight to also bound the number of short documents per shard.
_DOCUMENT_OVERHEAD = 64
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


def pack_documents(
    docs: DataFrame,
    encoder: TokenEncoder,
    *,
    sequence_tokens: int = 4096,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack token ids into sequences, filling each with its seed document's top unused BM25 matches.

    A document that overflows a sequence is split, and its remainder seeds the next one, so only the
    last sequence in a shard may need padding. Each shard holds about `shard_tokens` tokens. Two
    documents share a routing bucket with probability equal to the Jaccard index of their terms.

    Returns one row per document piece: `doc_id`, `start` in the document, `length`, `ids` as
    little-endian uint32 values, `doc_tokens`, `sequence_id` and `offset` in the sequence. Null or
    empty text yields only the end-of-document token. Rows with a null id are dropped, rows with the
    same id count once, score ties go to the smallest id, and empty input returns no rows.
    """
    if min(sequence_tokens, shard_tokens) < 1:
        raise ValueError("sequence_tokens and shard_tokens must be positive")
    # Broadcast a separate copy per step so workers release the encoder's word cache before packing.
    encoding_bc, packing_bc = (
        docs.sparkSession.sparkContext.broadcast(encoder) for _ in range(2)
    )

    def encode(batch: pa.RecordBatch) -> list:
        ids, bounds = encoding_bc.value.encode(batch["text"])
        routes = (
            reduce_rows(np.minimum, *encoding_bc.value.terms(ids, bounds))
            % NUM_ROUTING_BUCKETS
        )
        weights = np.diff(bounds) + _DOCUMENT_OVERHEAD
        return [batch["doc_id"], routes, weights, to_binary_array(ids, bounds)]

    def pack(shard: pa.Table) -> list:
        return _pack_shard(shard.sort_by("doc_id"), packing_bc.value, sequence_tokens)

    schema = "doc_id long, route long, weight long, ids binary"
    rows = map_texts(
        select_doc_texts(select_unique_docs(docs)),
        encode,
        schema,
        piece_bytes=SUB_BATCH_BYTES // 2,
    )
    encoded, (total_weight,) = stage_with_metrics(rows, "token-ids", F.sum("weight"))
    # Shards are similar in size, so round-robin assignment balances tasks better than hashing.
    max_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min((total_weight or 0) // shard_tokens + 1, max_partitions)
    shards = _assign_shards(encoded, shard_tokens).repartitionById(
        num_partitions, "shard"
    )
    return map_groups(shards, "shard", pack, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `ids`, and per-piece `doc_ids` and `lengths`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda left, right: concat(left, right)),
            "pieces.doc_id",
            "pieces.length",
        )
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


def compute_retrieval_order(
    index: Bm25Index, lengths: list[int], sequence_tokens: int
) -> list[int]:
    """Return the packing order, reseeding with the next unused document when neighbours run out."""
    unused = np.ones(len(lengths), bool)
    order: list[int] = []
    current_length = 0

    def append_doc(doc_index: int) -> bool:
        """Append a document and return whether it completed a sequence."""
        nonlocal current_length
        unused[doc_index] = False
        order.append(doc_index)
        num_completed, current_length = divmod(
            current_length + lengths[doc_index], sequence_tokens
        )
        return num_completed > 0

    for seed_index in range(len(lengths)):
        if unused[seed_index]:
            append_doc(seed_index)
            while any(map(append_doc, index.neighbours(order[-1], unused))):
                continue
    return order


def _assign_shards(encoded: DataFrame, shard_tokens: int) -> DataFrame:
    """Assign shards by cumulative routing bucket weight, splitting large buckets across shards."""
    cumulative_weight = F.sum("route_weight").over(Window.orderBy("route"))
    routes = (
        encoded.groupBy("route")
        .agg(F.sum("weight").alias("route_weight"))
        .withColumn("before", cumulative_weight - col("route_weight"))
    )
    position = col("before") + pmod(xxhash64("doc_id"), "route_weight")
    return encoded.join(broadcast(routes), "route").select(
        floor(position / shard_tokens).cast("int").alias("shard"), "doc_id", "ids"
    )


def _pack_shard(shard: pa.Table, encoder: TokenEncoder, sequence_tokens: int) -> list:
    encoded = shard["ids"].combine_chunks()
    ids, bounds = from_binary_array(encoded, encoder.dtype)
    index = Bm25Index(*encoder.terms(ids, bounds))
    order = np.array(
        compute_retrieval_order(index, np.diff(bounds).tolist(), sequence_tokens)
    )

    ids, bounds = from_binary_array(encoded.take(order), encoder.dtype)
    piece_bounds = np.union1d(bounds, np.arange(0, len(ids), sequence_tokens))
    starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(bounds, starts, "right") - 1
    sequence_indices, offsets = np.divmod(starts, sequence_tokens)
    return [
        shard["doc_id"].to_numpy()[order[doc_indices]],
        starts - bounds[doc_indices],
        np.diff(piece_bounds),
        to_binary_array(ids.astype("<u4"), piece_bounds),
        np.diff(bounds)[doc_indices],
        (shard["shard"][0].as_py() << 32) + sequence_indices,
        offsets,
    ]
