"""Tests for license classification on notices not seen in training. All texts are synthetic."""

import re

import pytest
from pyspark.sql.functions import col

from billsentry.llm.corpus import read_documents
from billsentry.llm.licenses import (
    UNKNOWN,
    LicenseSettings,
    scan_licenses,
    train_classifier,
    build_training_examples,
)
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import sort_rows, get_explain_plan, collect_sorted_rows

HELD_OUT_NOTICES = {
    "Copyright 2021 Example Ltd. "
    "Licensed under the Apache License, Version 2.0 (the License).": "apache",
    "This library is released under the MIT license, see the file LICENSE.": "mit",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "Our code is distributed under the terms of the GNU General Public License, version 2.": "gpl",
    "Photo by A. Person, licensed under CC BY-SA 2.0": "cc-by-sa",
    "These slides are LICENSED UNDER CC BY-NC-SA 4.0": "cc-by-nc",
    "This article is licensed under a "
    "Creative Commons Attribution 4.0 International License": "cc-by",
    "The source form is released under the Mozilla Public License 2.0": "mpl",
    "© 1999 Example Press. All Rights Reserved": "proprietary",
    "The data are released under the CC0 1.0 Universal waiver.": "public-domain",
    "My driving license was released to me under the new rules.": UNKNOWN,
    "She studied at MIT and flew an Apache helicopter.": UNKNOWN,
    "Licensed under the Example Corporation Fair Use License.": UNKNOWN,
    "All tables are reserved for the general public.": UNKNOWN,
}

SAMPLE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "apache",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "Released under the MIT License.": "mit",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return train_classifier(build_training_examples(read_documents(spark, corpus_dir)))


def test_classifies_held_out_notices_by_license_family(spark, model):
    scanned_df = scan_licenses(
        create_documents_df(spark, enumerate(HELD_OUT_NOTICES)), model
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "license") == list(
        enumerate(HELD_OUT_NOTICES.values())
    )


def test_detected_licenses_match_substring_search(
    spark, model, corpus_dir, corpus_rows
):
    expected = [
        (
            doc_id,
            [
                family
                for notice, family in SAMPLE_NOTICES.items()
                if notice in (text or "")
            ],
        )
        for doc_id, text, _ in corpus_rows
    ]
    scanned_df = scan_licenses(read_documents(spark, corpus_dir), model)
    assert collect_sorted_rows(scanned_df, "doc_id", "licenses") == sort_rows(expected)
    assert any(families for _, families in expected)
    assert not re.search("Exchange|Python|Pandas|Arrow", get_explain_plan(scanned_df))


def test_findings_report_paragraph_index_even_in_long_paragraphs(spark, model):
    filler = generate_text(1, 300).replace("\n", " ")
    text = f"{filler}\n{filler} Released under the MIT License. {filler}\n\nAll rights reserved."
    (row,) = scan_licenses(create_documents_df(spark, [(1, text)]), model).collect()
    actual = [
        (finding.paragraph, finding.family, finding.similarity)
        for finding in row.findings
    ]
    assert actual == [(1, "mit", 1.0), (3, "proprietary", 1.0)]


def test_prediction_without_matching_template_is_unconfirmed(spark, model):
    docs_df = create_documents_df(
        spark, [(1, "licensed: see GNU General Public, GNU GPL")]
    )
    (row,) = scan_licenses(docs_df, model).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("gpl", False)
    ]
    assert (row.license, row.licenses) == (UNKNOWN, [])


def test_non_license_text_is_unknown_with_high_probability(spark, model):
    docs_df = create_documents_df(spark, [(1, ""), (2, generate_text(2, 500))])
    for (probabilities,) in docs_df.select(model.probabilities(col("text"))).collect():
        assert sum(probabilities) == pytest.approx(1) and probabilities[0] > 0.9


def test_training_set_caps_background_paragraphs(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 5)) for doc_id in range(500)]
    )
    capped_df, baseline_df = (
        build_training_examples(docs_df, LicenseSettings(background_paragraphs=n))
        for n in (20, 0)
    )
    assert 0 < capped_df.count() - baseline_df.count() <= 20
