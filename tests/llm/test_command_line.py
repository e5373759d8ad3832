"""Tests for the corpus operators' command-line interface."""

from reelstats.llm.__main__ import main


def test_job_writes_all_result_rows(spark, sample_landing, sample_texts, tmp_path):
    main(["exact_dedup", "--corpus", sample_landing, "--output", f"{tmp_path}/copies"])
    assert spark.read.parquet(f"{tmp_path}/copies").count() == len(sample_texts)
