"""Tests for the license classifier on held-out samples."""

import pytest

from galleria.llm.licenses import fit_license_model, sample_paragraphs, scan_licenses
from galleria.llm.queries import document_licenses
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import stored, collect_sorted_tuples

HELD_OUT_LICENSE_SAMPLES = {
    'Licensed to you under the Apache License, Version 2.0 (the "License");': "Apache",
    "# SPDX-License-Identifier: Apache-2.0": "Apache",
    "The code in this repository is covered by the MIT license.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining": "MIT",
    "Made available under a BSD-3-Clause licence.": "BSD",
    "You can share it under the GNU General Public License, version 2.": "GPL",
    "This plugin falls under the GNU Lesser General Public License.": "LGPL",
    "The server is offered under the GNU Affero General Public License v3.": "AGPL",
    "Covered by the Mozilla Public License 2.0.": "MPL",
    "Photo by a reader, CC BY 4.0": "CC-BY",
    "Text may be reused under CC BY-SA 3.0.": "CC-BY-SA",
    "Shared with a Creative Commons Attribution-NonCommercial 4.0 licence.": "CC-BY-NC",
    "© 2019 Somebody. ALL RIGHTS RESERVED.": "Proprietary",
    "Licensed under the Boost Software License.": "unknown",
    "He lost his fishing license last summer.": "unknown",
    "Wir fahren mit dem Zug nach Berlin.": "unknown",
    "The Apache lived in the southwest.": "unknown",
    "The general spoke in public about rights.": "unknown",
    "We reserved a table for all of them.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(documents(spark, []))


def test_classifies_held_out_samples(spark, model):
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, list(HELD_OUT_LICENSE_SAMPLES)), model)
    )
    misclassified = {
        row["text"]: row["license"] for row in actual.values()
    }.items() - HELD_OUT_LICENSE_SAMPLES.items()
    assert len(misclassified) <= 1 and all(
        family == "unknown" for _, family in misclassified
    ), misclassified


def test_handles_empty_input_and_notice_at_end_of_long_text(spark, model):
    long_text = "\n".join(
        [generate_text(1, 50)] * 3000 + ["Released under the MIT License."]
    )
    docs_df = add_conflicting_columns(
        documents(spark, [None, "", "\n\n", long_text], ids=[None, 1, 2, 3])
    )
    actual = collect_by_doc_id(scan_licenses(docs_df, model))
    assert [actual[doc_id]["license"] for doc_id in (None, 1, 2, 3)] == [
        "unknown"
    ] * 3 + ["MIT"]
    assert [notice["paragraph"] for notice in actual[3]["notices"]] == [3001]
    assert scan_licenses(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_detects_license_name_wrapped_across_lines(spark, model, line_break):
    lines = [
        "# Small tools for gardeners",
        "# This program and its manual are released under the terms of the GNU Lesser",
        "# General Public License, version 3.",
    ]
    (row,) = scan_licenses(documents(spark, [line_break.join(lines)]), model).collect()
    assert [(n.paragraph, n.family, n.confirmed) for n in row.notices] == [
        (2, "LGPL", True)
    ]


def test_background_sample_spans_corpus_regardless_of_partitioning(spark):
    docs_df = documents(spark, [f"{n} first\n{n} last" for n in range(300)])
    sample = collect_sorted_tuples(sample_paragraphs(docs_df.orderBy("doc_id"), 40))
    assert len(sample) == 40 and sample == collect_sorted_tuples(
        sample_paragraphs(docs_df.repartition(7), 40)
    )
    doc_ids, positions = zip(*(text.split() for (text,) in sample))
    assert {int(n) // 100 for n in doc_ids} == {0, 1, 2} and set(positions) == {
        "first",
        "last",
    }


def test_prediction_is_unconfirmed_without_template_match(spark, model):
    docs_df = documents(spark, ["Released under the MIT License."])
    (row,) = scan_licenses(docs_df, model, min_similarity=1.1).collect()
    assert (row.license, [(n.family, n.confirmed) for n in row.notices]) == (
        "unknown",
        [("MIT", False)],
    )


def test_document_licenses_query_finds_corpus_notices(spark, medium_shop):
    family_by_phrase = {
        "Apache License": "Apache",
        "MIT License": "MIT",
        "GNU General": "GPL",
    }
    family_by_phrase |= {"CC BY-NC": "CC-BY-NC", "rights reserved": "Proprietary"}
    actual = collect_by_doc_id(document_licenses(spark, medium_shop))
    for doc in stored(medium_shop, "documents"):
        expected = sorted(
            family
            for phrase, family in family_by_phrase.items()
            if phrase in doc["text"]
        )
        if expected or not any(
            word in doc["text"].lower() for word in ("licens", "reserved")
        ):
            assert actual[doc["doc_id"]]["families"] == ",".join(expected), doc["text"][
                -200:
            ]
