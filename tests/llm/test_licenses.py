"""Tests for license notice detection."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest

from reelstats.llm import queries
from reelstats.llm.license_templates import LicenseTemplate, build_default_templates
from reelstats.llm.licenses import (
    BAND_ROWS,
    TemplateIndex,
    compute_band_count,
    find_licenses,
)
from tests.helpers import rows
from tests.llm.texts import collect_by_id, make_documents_df, random_text, random_words

SAMPLE_NOTICES = {
    "Apache-2.0": "apache license, version 2.0",
    "CC-BY-NC-4.0": "cc by-nc 4.0",
    "GPL-3.0": "gnu general public license, version 3",
    "LicenseRef-All-Rights-Reserved": "all rights reserved",
    "MIT": "under the mit license",
}


def scan(texts, templates=None):
    index = TemplateIndex(
        templates or build_default_templates(), containment=0.8, miss_rate=1e-4
    )
    return index.scan(pa.array(texts))[0].to_pylist()


def test_sample_matches_substring_search(spark, sample_landing, sample_texts):
    result = collect_by_id(queries.license_scan(spark, sample_landing))
    expected = {
        doc_id: [
            name for name, notice in SAMPLE_NOTICES.items() if notice in text.lower()
        ]
        for doc_id, text in sample_texts.items()
    }
    assert {doc_id: row["licenses"] for doc_id, row in result.items()} == expected
    assert any(expected.values())


def test_each_default_template_matches_only_its_own_license():
    templates = build_default_templates()
    texts = [
        f"{random_text(n, n)} {template.text.upper()} {random_text(9, -n)}"
        for n, template in enumerate(templates)
    ]
    for template, matches in zip(templates, scan(texts), strict=True):
        assert [(match["license"], match["containment"]) for match in matches] == [
            (template.license, 1.0)
        ]


def test_index_retrieval_matches_brute_force():
    rng = random.Random(4)
    templates = [
        LicenseTemplate(f"L{size}", random_text(size, seed=size))
        for size in range(3, 400, 7)
    ]
    texts, expected = [], []
    for i in range(600):
        template = rng.choice(templates)
        original = template.text.split()
        variant = [word if rng.random() > 0.1 else "changed" for word in original]
        containment = len(set(pairwise(variant)) & set(pairwise(original))) / (
            len(original) - 1
        )
        texts.append(
            " ".join(
                random_words(rng.randrange(900), f"a{i}")
                + variant
                + random_words(500, "z")
            )
        )
        expected.append([(template.license, containment)] if containment >= 0.8 else [])
    actual = [
        [(m["license"], m["containment"]) for m in row]
        for row in scan(texts, templates)
    ]
    assert actual == expected and 100 < sum(map(len, expected)) < 500


@pytest.mark.parametrize("similarity", [0.1, 0.3, 0.6])
def test_band_count_is_minimal_for_target_miss_rate(similarity):
    num_bands = compute_band_count(similarity, 1e-4)
    band_miss_prob = 1 - similarity**BAND_ROWS
    assert band_miss_prob**num_bands <= 1e-4 < band_miss_prob ** (num_bands - 1)


def test_ignores_other_versions_and_notices_split_across_documents():
    assert scan(
        ["GNU General Public License, version 1", "all rights", "reserved"]
    ) == [[], [], []]


def test_preserves_all_rows_and_does_not_truncate_long_texts(spark):
    long_text = f"Größe {random_text(400_000, seed=1)} All rights\nreserved. Under the MIT license"
    records = [(1, None), (2, ""), (None, "CC BY 4.0"), (3, long_text), (3, long_text)]
    result = rows(find_licenses(make_documents_df(spark, records)))
    long_text_licenses = ["LicenseRef-All-Rights-Reserved", "MIT"]
    expected = [
        (None, ["CC-BY-4.0"]),
        (1, []),
        (2, []),
        (3, long_text_licenses),
        (3, long_text_licenses),
    ]
    assert [row[:2] for row in result] == expected
    assert [long_text[match["start"] : match["end"]] for match in result[-1][2]] == [
        "All rights\nreserved",
        "Under the MIT license",
    ]


def test_handles_empty_corpus_or_template_list(spark):
    assert rows(find_licenses(make_documents_df(spark, []))) == []
    assert rows(find_licenses(make_documents_df(spark, ["CC BY 4.0"]), [])) == [
        (0, [], [])
    ]
