"""Tests for language identification, using two small synthetic languages."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from reelstats.llm import crf, queries
from reelstats.llm.languages import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from reelstats.llm.words import Words, letters
from tests.helpers import make_df, rows
from tests.llm.texts import collect_by_id, make_documents_df

SYLLABLES = {
    "hard": ["kra", "tok", "zug", "brr", "ok"],
    "soft": ["lé", "mia", "nou", "ai", "vel"],
}
LABELLED_SCHEMA = "text string, lang string"


def generate_text(language, num_words, seed):
    """Generate random text in which every tenth word is `bo`, shared by both languages."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word if i % 10 != 5 else "bo" for i, word in enumerate(words))


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (generate_text(language, 150, seed), language)
        for language in SYLLABLES
        for seed in range(150)
    ]
    return fit_language_model(
        make_df(spark, [*records, ("kra", None), (None, "soft")], LABELLED_SCHEMA)
    )


def posteriors(potentials, transitions, offsets):
    forward, backward = crf.forward_backward(potentials, transitions, np.array(offsets))
    marginals = forward * potentials * backward
    return marginals / marginals.sum(axis=1, keepdims=True)


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    potentials = rng.random((9, 3))
    transitions = rng.random((3, 3))
    expected = np.zeros((9, 3))
    for chain in (range(0, 5), range(5, 6), range(6, 9)):
        for labels in product(range(3), repeat=len(chain)):
            weight = (
                potentials[chain, labels].prod()
                * transitions[labels[:-1], labels[1:]].prod()
            )
            expected[chain, labels] += weight
    actual = posteriors(potentials, transitions, [0, 5, 5, 6, 9])
    assert np.allclose(actual, expected / expected.sum(axis=1, keepdims=True))


def test_evidence_propagates_across_long_sequences():
    potentials = np.ones((1000, 2))
    potentials[0] = [1, 1e-12]
    stay_prob = 1 - 1e-4
    actual = posteriors(
        potentials,
        np.array([[stay_prob, 1 - stay_prob], [1 - stay_prob, stay_prob]]),
        [0, 1000],
    )
    assert np.allclose(actual[:, 0], 0.5 + 0.5 * (2 * stay_prob - 1) ** np.arange(1000))


def test_log_likelihood_gradients_match_finite_differences():
    lexicon = crf.Lexicon(np.array([], np.uint64), np.array([], np.int64))
    features = crf.Features.of(Words.of(pa.array(["kra lé kra tok"]), letters), lexicon)
    labels = np.array([0, 1, 0, 0])
    rng = np.random.default_rng(2)
    weights = rng.normal(0, 0.1, (1 << crf.FEATURE_BITS, 2))
    crf_model = crf.LinearChainCrf(lexicon, weights, rng.random((2, 2)))

    def log_likelihood():
        scores = features.scores(crf_model.weights)[features.word_numbers]

        def score_path(path):
            return (
                scores[range(4), path].sum()
                + crf_model.transitions[path[:-1], path[1:]].sum()
            )

        return score_path(labels) - np.logaddexp.reduce(
            [*map(score_path, product(range(2), repeat=4))]
        )

    gradients = crf_model.gradients(features, labels)
    indices = (features.of_bytes[1, 0], 1), (0, 1)
    for params, gradient, index in zip(
        (weights, crf_model.transitions), gradients, indices, strict=True
    ):
        baseline = log_likelihood()
        params[index] += 1e-6
        assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
            gradient[index], abs=1e-4
        )


def test_classifies_held_out_sample_documents(spark, sample_landing):
    docs = queries.read_corpus_table(spark, sample_landing, "documents")
    true_labels = dict(rows(docs, "doc_id", "lang"))
    result = collect_by_id(queries.language_id(spark, sample_landing))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert {doc_id for doc_id, row in result.items() if row["held_out"]} == held_out_ids
    assert (
        np.mean(
            [
                result[doc_id]["lang_pred"] == true_labels[doc_id]
                for doc_id in held_out_ids
            ]
        )
        >= 0.98
    )
    assert len(result) == len(true_labels) and all(
        0 <= row["score"] <= 1 for row in result.values()
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_landing, tmp_path):
    docs = queries.read_corpus_table(spark, sample_landing, "documents")
    masked_lang = when(crc32(col("doc_id").cast("string")) % 3 == 1, "xx").otherwise(
        col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        queries.language_id(spark, str(tmp_path)).filter("lang_pred = 'xx'").isEmpty()
    )


def test_detects_language_switches_and_labels_shared_words_by_context(spark, model):
    segments = [
        ("soft", generate_text("soft", 40, -1)),
        ("hard", generate_text("hard", 20, -2)),
    ]
    segments.append(("soft", generate_text("soft", 20, -3)))
    text = " — ".join(segment for _, segment in segments)
    ((_, language, score, spans),) = rows(
        identify_languages(make_documents_df(spark, [text]), model)
    )
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in spans
    ] == segments
    assert (language, score) == ("soft", pytest.approx(0.75, abs=0.01))


def test_preserves_all_rows_and_does_not_truncate_long_texts(spark, model):
    long_text = (
        generate_text("soft", 100_000, 1) + " " + generate_text("hard", 300_000, 2)
    )
    records = [
        (None, generate_text("hard", 30, 0)),
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        *[(4, long_text)] * 2,
    ]
    result = rows(
        identify_languages(make_documents_df(spark, records), model).drop("spans")
    )
    assert result == [
        (None, "hard", pytest.approx(1, abs=0.01)),
        *[(doc_id, "und", 0) for doc_id in (1, 2, 3)],
        *[(4, "hard", pytest.approx(0.75, abs=0.01))] * 2,
    ]
    assert rows(identify_languages(make_documents_df(spark, []), model)) == []


def test_untrained_model_predicts_und_and_drops_only_texts_without_letters(spark):
    untrained_model = fit_language_model(
        make_df(spark, [("kra", None)], LABELLED_SCHEMA)
    )
    docs = make_documents_df(spark, ["kra", "12", None])
    assert (
        rows(identify_languages(docs, untrained_model), "lang_pred", "score")
        == [("und", 0)] * 3
    )
    assert rows(filter_by_language_score(docs, untrained_model, 0.5), "text") == [
        ("kra",)
    ]
