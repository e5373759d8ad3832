"""Queries that run each operator on a full table in a corpus folder, with production settings.

The folder contains `documents.parquet` (doc_id, text, lang), `pages.parquet` (page_id, url, html)
and `benchmark.parquet` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from reelstats.llm import warc
from reelstats.llm.decontamination import find_contamination
from reelstats.llm.exact_dedup import find_exact_duplicates
from reelstats.llm.languages import fit_language_model, identify_languages
from reelstats.llm.licenses import find_licenses
from reelstats.llm.line_dedup import remove_duplicate_chunks
from reelstats.llm.near_dedup import find_near_duplicates
from reelstats.llm.packing import pack_documents
from reelstats.llm.shingles import SimilarityConfig
from reelstats.llm.site_templates import extract_main_text
from reelstats.llm.token_counts import Vocabulary, count_tokens
from reelstats.llm.token_ids import TokenEncoder
from reelstats.storage.scratch import new_scratch_path, stage

WORD_PIECE_FILE = "piece_bpe_32k.model"
TRAINING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_training_encoder(tokenizer_dir: str | None = None) -> TokenEncoder:
    """Load the token encoder used for training sequences."""
    return TokenEncoder(
        resolve_tokenizer_path(TRAINING_TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate multi-line chunks across the corpus, keeping the first occurrence of each."""
    return remove_duplicate_chunks(read_corpus_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the license notices in each document."""
    return find_licenses(read_corpus_table(spark, folder, "documents"))


def warc_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC and return each page's resolved payload size and digest."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(read_corpus_table(spark, folder, "pages")), archive_dir
    )
    headers = warc.read_archives(spark, archive_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "stated_digest",
    )
    resolved = warc.resolve_revisits(
        stage(headers, "headers"), "payload_bytes", "payload_digest"
    )
    return resolved.drop("stated_digest")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the third marked `held_out` from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))


def retrieval_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, folder, "documents")
    pieces = pack_documents(docs, load_training_encoder(tokenizer_dir))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=3, threshold=0.85))


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using greedy word-piece tokenization."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(WORD_PIECE_FILE, tokenizer_dir))
    return count_tokens(read_corpus_table(spark, folder, "documents"), vocabulary)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the id of the copy retained by exact deduplication."""
    return find_exact_duplicates(read_corpus_table(spark, folder, "documents"))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_contamination(docs, read_corpus_table(spark, folder, "benchmark"))
