"""Integration tests for the five-stage corpus pipeline. The injected documents are synthetic."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, raise_error

import corpus_pipeline
from reelstats.llm.line_dedup import remove_duplicate_chunks
from reelstats.llm.queries import read_corpus_table
from reelstats.operators import joins
from reelstats.storage.files import exists
from reelstats.storage.scratch import stage
from tests.helpers import get_executed_plan, make_df, rows
from tests.llm.texts import make_documents_df, with_clashing_columns


def test_each_stage_removes_only_its_target_documents(spark, sample_landing):
    sample_df = read_corpus_table(spark, sample_landing, "documents")
    english_text = (
        sample_df.filter("lang = 'en' AND n_chars > 3000")
        .orderBy("doc_id")
        .first()
        .text
    )
    (benchmark_text,) = (
        read_corpus_table(spark, sample_landing, "benchmark").select("text").first()
    )
    clean_text = " ".join(english_text.split()[::-1])
    other_text = " ".join(english_text.split()[::2])
    cases_by_stage = {
        "language_id": {-1: None, -2: "", -3: "123 456 ..."},
        "exact_dedup": {-4: clean_text.replace(" ", "\n"), None: other_text},
        "near_dedup": {-5: f"{clean_text} and one more"},
        "decontamination": {-6: f"{other_text} {benchmark_text.upper()}"},
    }
    records = [(-9, clean_text)] * 2 + [
        row for cases in cases_by_stage.values() for row in cases.items()
    ]
    injected_df = make_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in records],
        sample_df.schema,
    )
    docs = with_clashing_columns(sample_df.union(injected_df))

    for name, transform in corpus_pipeline.STAGES[:-1]:
        output_df = stage(transform(spark, docs, sample_landing), name)
        assert output_df.dtypes == docs.dtypes and output_df.exceptAll(docs).isEmpty()
        dropped_ids = {
            doc_id
            for (doc_id,) in set(rows(docs, "doc_id")) - set(rows(output_df, "doc_id"))
        }
        assert {
            doc_id for doc_id in dropped_ids if doc_id is None or doc_id < 0
        } == set(cases_by_stage[name])
        assert len(dropped_ids) < sample_df.count() / 10
        docs = output_df
    segments = corpus_pipeline.pack_sequences(spark, docs, sample_landing)
    assert rows(segments.filter("start = 0"), "doc_id") == rows(docs, "doc_id")


def test_run_packs_distinct_texts(spark, sample_landing, sample_texts):
    segments = corpus_pipeline.run(spark, sample_landing)
    texts = [
        sample_texts[doc_id]
        for (doc_id,) in rows(segments.filter("start = 0"), "doc_id")
    ]
    assert (
        0.8 * len(sample_texts)
        < len(texts)
        == len(set(texts))
        < len(set(sample_texts.values()))
    )
    assert segments.agg(F.max(col("offset") + col("length"))).first()[0] == 4096


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    failing_stages = {"second"}
    calls = []
    intermediate_files = []

    def make_stage(name):
        def transform(_, docs, input_dir):
            calls.append(name)
            staged_df = stage(docs, name)
            intermediate_files.extend(staged_df.inputFiles())
            suffix = (
                raise_error("made-up outage") if name in failing_stages else lit(name)
            )
            return staged_df.withColumn("text", concat_ws(" ", "text", suffix))

        return name, transform

    def run_pipeline(corpus):
        result = corpus_pipeline.run(
            spark, f"{tmp_path}/{corpus}", work_dir=f"{tmp_path}/work"
        )
        return rows(result, "text")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    for corpus, texts in {"one": ["a"], "empty": []}.items():
        make_documents_df(spark, texts).write.parquet(
            f"{tmp_path}/{corpus}/documents.parquet"
        )
    with pytest.raises(PySparkException, match="made-up outage"):
        run_pipeline("one")
    failing_stages.clear()
    assert run_pipeline("one") == run_pipeline("one") == [("a first second",)]
    assert calls == ["first", "second", "second"]
    assert run_pipeline("empty") == [] and calls[3:] == ["first", "second"]
    assert intermediate_files and not any(
        exists(spark, path) for path in intermediate_files
    )


def test_documents_bucketed_by_id_are_not_shuffled_in_large_lookup_joins(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "SMALL_BYTES", -1)
    make_documents_df(spark, ["a\nb", "c", "a\nb"]).write.bucketBy(
        8, "doc_id"
    ).saveAsTable("bucketed")
    docs = spark.table("bucketed")
    deduped_df = corpus_pipeline.drop_exact_copies(spark, docs, "")
    for result in (deduped_df, remove_duplicate_chunks(docs)):
        plan_above_scan = re.split(
            r"FileScan parquet \S+bucketed", get_executed_plan(result)
        )[0]
        assert "SortMergeJoin" in plan_above_scan and "Exchange" not in plan_above_scan


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, sample_landing, name):
    empty_df = make_df(
        spark, [], read_corpus_table(spark, sample_landing, "documents").schema
    )
    assert (
        rows(dict(corpus_pipeline.STAGES)[name](spark, empty_df, sample_landing)) == []
    )
