"""Deduplicate runs of lines across the corpus using content-defined chunking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelstats.llm.corpus import select_unique_docs
from reelstats.operators.joins import stage_lookup, summary_join
from reelstats.storage.scratch import stage


def remove_duplicate_chunks(
    docs: DataFrame,
    *,
    window_lines: int = 2,
    min_lines: int = 2,
    keep_first: bool = True,
) -> DataFrame:
    """Remove duplicate chunks (see `line_chunks`), keeping the first occurrence if `keep_first`.

    Returns one row per document: `doc_id`, the remaining `text`, the original `n_lines`,
    `removed_chunks` and `removed_lines`. Chunks are compared byte for byte, both within and across
    documents, and are ordered by id and then line. The output text is empty if the input is null
    or every line is removed. Rows with a null id are dropped, rows with the same id count once,
    and empty input returns no rows.

    Hashes are counted first, so text is shuffled only for chunks with a duplicate hash, and each
    distinct chunk only once per task.
    """
    texts = select_unique_docs(docs)
    chunks = stage(line_chunks(texts, window_lines, min_lines), "line-chunks")
    hash_counts = chunks.groupBy("hash").agg(count("*").alias("copies"))
    duplicate_hashes = stage_lookup(
        hash_counts.filter(col("copies") > 1), "repeated-hashes"
    )
    location = struct("doc_id", "first", "size")
    candidates = stage_lookup(
        _group_chunks_by_document(
            summary_join(
                chunks, duplicate_hashes, ["hash"], weight="copies", spread_by=location
            )
        ),
        "suspect-chunks",
    )

    retained_chunks = (
        texts.join(candidates.join_side, "doc_id")
        .select("doc_id", _split_lines().alias("lines"), "chunks")
        .select("doc_id", "lines", inline_outer("chunks"))
        .select(
            location.alias("place"),
            array_join(_slice_chunk_lines(), "\n").alias("content"),
        )
        .groupBy(xxhash64("content"), "content")
        .agg(F.min("place").alias("place"), count("*").alias("copies"))
        .filter(lit(keep_first) | (col("copies") == 1))
        .select("place.*")
    )
    duplicates = candidates.table.select("doc_id", inline("chunks")).join(
        retained_chunks, ["doc_id", "first"], "left_anti"
    )
    # Removals are a subset of the candidates, so they can be broadcast whenever the candidates are
    # small. Otherwise, both joins reuse a single shuffle of the texts.
    removals = (
        broadcast(_group_chunks_by_document(duplicates))
        if candidates.small
        else _group_chunks_by_document(duplicates)
    )
    return _remove_marked_chunks(texts.join(removals, "doc_id", "left"))


def line_chunks(
    texts: DataFrame, window_lines: int = 2, min_lines: int = 2
) -> DataFrame:
    """Split texts into chunks: `doc_id`, zero-based `first` line, `size` in lines and `hash`.

    A chunk ends where the rolling hash of the last `window_lines` lines is a strict local minimum
    among lines fewer than `min_lines` away (Bjørner, Blass and Gurevich, 2010). Inserting text
    elsewhere does not shift these boundaries, and chunks average `2 * min_lines - 1` lines. Only
    chunks with at least `min_lines` non-blank lines are returned.
    """
    if window_lines < 1 or min_lines < 2:
        raise ValueError("a window needs at least one line, and a chunk two")
    hashes = col("hashes")
    rolling_hashes = col("rolled")
    chunk_ends = col("ends")

    def hash_window(_: Column, line_index: Column) -> Column:
        return _rolling_hash(hashes, line_index, window_lines)

    def is_chunk_boundary(end: Column) -> Column:
        neighbours = [
            get(rolling_hashes, end - 1 + offset)
            for offset in range(1 - min_lines, min_lines)
            if offset
        ]
        within_bounds = end.between(min_lines, size(rolling_hashes) - min_lines)
        return (end == size(rolling_hashes)) | within_bounds & (
            get(rolling_hashes, end - 1) < least(*neighbours)
        )

    def build_chunk(end: Column, chunk_index: Column) -> Column:
        start = coalesce(get(chunk_ends, chunk_index - 1), lit(0))
        return struct(start.alias("first"), (end - start).alias("size"))

    non_blank_count = size(
        F.filter(_slice_chunk_lines(), lambda line: line.rlike(r"\S"))
    )
    return (
        texts.select("doc_id", _split_lines().alias("lines"))
        .withColumn("hashes", transform("lines", lambda line: xxhash64(line)))
        .withColumn("rolled", transform(hashes, hash_window))
        .withColumn("ends", F.filter(sequence(lit(1), size(hashes)), is_chunk_boundary))
        .select(
            "doc_id",
            "lines",
            "hashes",
            inline_outer(transform(chunk_ends, build_chunk)),
        )
        .filter(non_blank_count >= min_lines)
        .select(
            "doc_id",
            "first",
            "size",
            xxhash64(_slice_chunk_lines("hashes")).alias("hash"),
        )
    )


def _rolling_hash(hashes: Column, line_index: Column, window_lines: int) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) of the window ending at `line_index`."""

    def rotate_hash(lag: int) -> Column:
        value = coalesce(get(hashes, line_index - lag), lit(0))
        return shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, 64 - lag))

    return reduce(
        lambda left, right: left.bitwiseXOR(right),
        map(rotate_hash, range(window_lines)),
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _slice_chunk_lines(array_col: str = "lines") -> Column:
    return F.slice(array_col, col("first") + 1, col("size"))


def _group_chunks_by_document(chunks: DataFrame) -> DataFrame:
    sorted_chunks = sort_array(collect_list(struct("first", "size")))
    return chunks.groupBy("doc_id").agg(sorted_chunks.alias("chunks"))


def _remove_marked_chunks(marked_docs: DataFrame) -> DataFrame:
    """Rebuild each text from the lines outside its `chunks`, and count what was removed."""
    lines, chunks = col("lines"), col("chunks")

    def get_lines_before(chunk_index: Column) -> Column:
        previous = get(chunks, chunk_index - 1)
        start = coalesce(previous["first"] + previous["size"], lit(0))
        end = coalesce(get(chunks, chunk_index)["first"], size(lines))
        return F.slice(lines, start + 1, end - start)

    remaining = flatten(transform(sequence(lit(0), size(chunks)), get_lines_before))
    text = when(chunks.isNull(), col("text")).otherwise(array_join(remaining, "\n"))
    removed_lines = aggregate(
        chunks, lit(0), lambda total, chunk: total + chunk["size"]
    )
    return marked_docs.withColumn("lines", _split_lines()).select(
        "doc_id",
        text.alias("text"),
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(chunks), lit(0)).cast("long").alias("removed_chunks"),
        coalesce(removed_lines, lit(0)).cast("long").alias("removed_lines"),
    )
