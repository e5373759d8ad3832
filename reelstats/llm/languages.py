"""Language identification: tag each word, and label each document with its dominant language.

Training documents have only one label each, so the tagger is trained on synthetic code-switched
text, built by concatenating runs of words from documents in different languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from reelstats.llm.arrays import (
    factorize,
    offsets_to_row_indices,
    reduce_rows,
    to_struct_list_array,
)
from reelstats.llm.corpus import sanitize_utf8
from reelstats.llm.crf import LinearChainCrf, Lexicon
from reelstats.llm.tasks import SUB_BATCH_BYTES, map_texts, make_text_udf
from reelstats.llm.words import Words, letters
from reelstats.storage.scratch import stage

UNDETERMINED = "und"
# The model is broadcast and takes 0.5 MB per language.
MAX_LANGUAGES = 256
MAX_RUNS = 100_000
MIN_LEXICON_COUNT = 3

_WORD_RUN_PATTERN = r"(?:\p{L}{1,40}\P{L}{0,8}){1,10}"
_RUNS_PER_BATCH = 500
_MEAN_RUNS_PER_SEGMENT = 4
_SPANS_SCHEMA = "array<struct<start: long, end: long, lang: string>>"
_PREDICTION_SCHEMA = f"lang_pred string, score double, spans {_SPANS_SCHEMA}"


@dataclass(frozen=True)
class LanguageModel:
    """A linear-chain CRF whose labels index into the alphabetically sorted `languages`."""

    languages: tuple[str, ...]
    chain: LinearChainCrf

    def predict(self, texts: pa.Array) -> list:
        """Return the `lang_pred`, `score` and `spans` columns for a batch of texts."""
        words = _tokenize(texts)
        posteriors = self.chain.posteriors(words)
        word_counts = np.diff(words.bounds)
        posterior_sums = reduce_rows(
            np.add, posteriors.astype(np.float64), words.bounds
        )
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        doc_labels = np.where(
            word_counts > 0, posterior_sums.argmax(axis=1), len(self.languages)
        )
        scores = np.minimum(posterior_sums.max(axis=1) / np.maximum(word_counts, 1), 1)

        word_labels = posteriors.argmax(axis=1)
        boundaries = np.union1d(np.flatnonzero(np.diff(word_labels)) + 1, words.bounds)
        first = boundaries[:-1]
        start, end = words.spans(first, boundaries[1:] - 1)
        spans = to_struct_list_array(
            words.text_of(first),
            len(texts),
            start=start,
            end=end,
            lang=lang_codes.take(word_labels[first]),
        )
        return [
            lang_codes.take(doc_labels),
            np.where(doc_labels < len(self.languages), scores, 0),
            spans,
        ]


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    documents_per_language: int = 1_000,
    runs_per_language: int = 3_000,
    lexicon_words: int = 100_000,
) -> LanguageModel:
    """Train on a bounded sample of the `text` and `lang` columns. Unlabelled rows are ignored.

    About `documents_per_language` distinct texts per language are sampled by hash. Spark counts
    the sample's words, and the `lexicon_words` most frequent form the lexicon. The weights are
    fitted on runs of up to ten words from the sample: `runs_per_language` on average, and at most
    `MAX_RUNS` in total. If no rows are labelled, the model has no languages.
    """
    docs = labelled_docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_utf8("text").alias("text")
    )
    doc_counts = dict(
        docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    label = array_position(lit(list(doc_counts)).cast("array<string>"), col("lang")) - 1
    doc_count = get(
        lit(list(doc_counts.values())).cast("array<long>"), label.cast("int")
    )
    is_sampled = pmod(xxhash64("text"), doc_count) < documents_per_language
    sample = stage(
        docs.filter(is_sampled).select(label.alias("label"), "text").distinct(),
        "sample",
    )

    runs = (
        sample.select(
            "label", explode(regexp_extract_all("text", lit(_WORD_RUN_PATTERN), 0))
        )
        .toDF("label", "run")
        .orderBy(xxhash64("run", "label"))
        .limit(min(runs_per_language * len(doc_counts), MAX_RUNS))
        .toArrow()
    )
    crf = LinearChainCrf.fit(
        _build_training_sequences(runs),
        max(len(doc_counts), 1),
        _build_lexicon(sample, lexicon_words),
    )
    return LanguageModel(tuple(doc_counts), crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Tag every word of each document using the forward-backward algorithm, without a shuffle.

    Returns one row per input row, regardless of its id: `doc_id`; `lang_pred`, the language with
    the highest expected fraction of words, with ties broken alphabetically; `score`, that fraction;
    and `spans`, the single-language segments as code point ranges. Texts that are null or contain
    no letters get `und` and a score of 0, as do all texts if the model has no languages.
    """
    prediction = _build_prediction_column(docs.sparkSession, model).alias("prediction")
    return docs.select(col("doc_id").cast("long"), prediction).select(
        "doc_id", "prediction.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep rows whose language `score` is at least `min_score`, preserving all input columns.

    If the model has no languages, every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(sanitize_utf8("text").rlike(r"\p{L}"))
    return docs.filter(
        _build_prediction_column(docs.sparkSession, model)["score"] >= min_score
    )


def _build_prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    sub_batch_bytes = 2 * SUB_BATCH_BYTES // max(len(model.languages), 2)
    return make_text_udf(spark, model.predict, _PREDICTION_SCHEMA, sub_batch_bytes)(
        sanitize_utf8("text")
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), letters)


def _build_lexicon(sample: DataFrame, max_words: int) -> Lexicon:
    """Map each word to its most frequent language and that language's share, rounded to quarters."""

    def count_words(batch: pa.RecordBatch) -> list:
        words = _tokenize(batch["text"])
        hashes = words.hashes().view(np.int64)
        labels = batch["label"].to_numpy()[offsets_to_row_indices(words.bounds)]
        codes, unique_indices = factorize(hashes + labels)
        return [hashes[unique_indices], labels[unique_indices], np.bincount(codes)]

    entry = 1 + 5 * col("top.label") + F.round(4 * col("top.uses") / col("total"))
    entries = (
        map_texts(sample, count_words, "word long, label long, uses long")
        .groupBy("word", "label")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("word")
        .agg(F.sum("uses").alias("total"), F.max(struct("uses", "label")).alias("top"))
        .filter(col("total") >= MIN_LEXICON_COUNT)
        .orderBy(desc("total"), "word")
        .limit(max_words)
        .select("word", entry.cast("long").alias("entry"))
        .toArrow()
    )
    hashes = entries["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Lexicon(hashes[order], entries["entry"].to_numpy()[order])


def _build_training_sequences(runs: pa.Table) -> list[tuple[Words, np.ndarray]]:
    """Group word runs into single-language segments and shuffle those into labelled sequences."""
    if not len(runs):
        return []
    runs = runs.sort_by("label")
    rng = np.random.default_rng(0)
    breaks = rng.random(len(runs)) < 1 / _MEAN_RUNS_PER_SEGMENT
    segment_ids = np.cumsum(
        breaks | (np.diff(runs["label"].to_numpy(), prepend=0) != 0)
    )
    order = np.argsort(rng.random(segment_ids[-1] + 1)[segment_ids], kind="stable")
    batches = []
    for batch_indices in np.array_split(order, -(-len(runs) // _RUNS_PER_BATCH)):
        batch = runs.take(batch_indices)
        words = _tokenize(batch["run"].combine_chunks())
        if words.bounds[-1]:
            batches.append(
                (words, batch["label"].to_numpy()[offsets_to_row_indices(words.bounds)])
            )
    return batches
