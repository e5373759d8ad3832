"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory, and processes the
full output of the previous stage. The first four only filter rows, preserving their values and
schema. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from reelstats.llm.corpus import deduplicate_by_id, exclude_doc_ids
from reelstats.llm.decontamination import drop_contaminated
from reelstats.llm.exact_dedup import find_exact_duplicates
from reelstats.llm.languages import fit_language_model, filter_by_language_score
from reelstats.llm.near_dedup import find_near_duplicates
from reelstats.llm.packing import pack_documents
from reelstats.llm.queries import read_corpus_table, load_training_encoder
from reelstats.llm.shingles import SimilarityConfig
from reelstats.storage.files import read_text, write_text
from reelstats.storage.scratch import new_scratch_path, scratch_scope

logger = logging.getLogger(__name__)

MIN_LANGUAGE_SHARE = 0.5
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=5, threshold=0.8)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language covering half their words.

    The model is trained on rows with a `lang` label. If there are none, only texts without letters
    are dropped. IDs are ignored, so rows with null or duplicate IDs get no special handling.
    """
    return filter_by_language_score(docs, fit_language_model(docs), MIN_LANGUAGE_SHARE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the lowest ID. Null text is treated as empty.

    Rows with a null ID are dropped. For duplicate IDs, the row whose text sorts last is used.
    """
    docs = deduplicate_by_id(docs)
    return exclude_doc_ids(docs, find_exact_duplicates(docs).filter(~col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster, plus all texts that are null or have no words.

    Rows with a null ID are dropped. For duplicate IDs, the row whose text sorts last is used.
    """
    docs = deduplicate_by_id(docs)
    return exclude_doc_ids(
        docs, find_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY).filter(~col("kept"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item, regardless of ID. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in a 4,096-token sequence, token IDs and checksum.

    Null or empty text yields only the end token. Rows with a null or repeated `doc_id` are dropped.
    """
    return pack_documents(docs, load_training_encoder()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a corpus directory, writing each output as Parquet.

    Outputs are written to `work_dir`, or to a new scratch directory, and intermediate tables are
    deleted after each stage. To resume an interrupted run, pass the same `work_dir`. Completed
    stages are skipped, so the corpus must not have changed between runs.
    """
    work_dir = work_dir or new_scratch_path(spark, "pipeline")
    input_path = f"{sf_dir}/documents.parquet"
    for stage_name, stage_fn in STAGES:
        # The completion marker is written last and records the stage's output and input paths.
        marker_path = f"{work_dir}/{stage_name}.txt"
        output_path, _, recorded_input_path = (
            read_text(spark, marker_path) or ""
        ).partition("\n")
        if recorded_input_path != input_path:
            output_path = f"{work_dir}/{stage_name}-{uuid.uuid4().hex}"
            with scratch_scope(spark):
                stage_fn(spark, spark.read.parquet(input_path), sf_dir).write.parquet(
                    output_path
                )
            write_text(spark, marker_path, f"{output_path}\n{input_path}")
        logger.info("the result of %s is in %s", stage_name, output_path)
        input_path = output_path
    return spark.read.parquet(input_path)
