"""Tests for licence detection, including held-out wordings. All notices are synthetic."""

import textwrap

import pytest

from barmill.llm.license_notices import TEMPLATES
from barmill.llm.licenses import find_notices, fit_licenses, scan_licenses
from barmill.llm.queries import document_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, table
from tests.support import get_query_plan, rows

HELD_OUT_LICENSE_TEXTS = {
    "This project is licensed under the MIT licence; see the file LICENSE.": "mit",
    'Licensed under the Apache License, Version 2.0 (the "License");': "apache",
    "The program is licensed under the GNU General Public License, version 2 or later.": "gpl",
    "This library is licensed under the GNU Lesser General Public License 2.1.": "lgpl",
    "Our server is LICENSED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE.": "agpl",
    "// SPDX-License-Identifier: BSD-2-Clause": "bsd",
    "Photo licensed under CC BY-SA 3.0": "cc-by-sa",
    "Content is licensed under CC BY-NC 2.5.": "cc-by-nc",
    "Figures are licensed under CC BY-ND 3.0": "cc-by-nd",
    "The data set is licensed under CC BY 3.0.": "cc-by",
    "© 2031 Example Press. All Rights Reserved.": "proprietary",
    "Code licensed under the Mozilla Public License 1.1": "mpl",
    "I state that this work is dedicated to the public domain.": "public-domain",
    "The bar is licensed under a local act.": "unknown",
    "The prisoner was released under the amnesty.": "unknown",
    "Tickets are sold to the general public.": "unknown",
    "Licensed under the Quux Research License.": "unknown",
    "All rights of the tenant remain.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licenses(spark)


def detect_licenses(spark, texts, model) -> list[str]:
    docs = documents(spark, list(enumerate(texts)))
    return [
        name for _, name in rows(scan_licenses(docs, model).select("doc_id", "license"))
    ]


def test_classifies_templates_and_held_out_texts_embedded_in_prose(spark, model):
    expected = {
        text: family for family, texts in TEMPLATES.items() for text in texts
    } | HELD_OUT_LICENSE_TEXTS
    texts = [
        f"{generate_text(i)}\n{text}\n{generate_text(-i)}"
        for i, text in enumerate(expected)
    ]
    assert dict(zip(expected, detect_licenses(spark, texts, model))) == expected


def test_detects_line_wrapped_notices(spark, model):
    wrapped = [
        (
            family,
            separator.join(textwrap.wrap(f"{text}.", width, break_long_words=False)),
        )
        for family, texts in TEMPLATES.items()
        for text in texts
        for width, separator in [(30, "\n * "), (45, "\r\n"), (72, "\n")]
    ]
    records = [
        (i, f"{generate_text(i)}\n{text}\n{generate_text(-i)}")
        for i, (_, text) in enumerate(wrapped)
    ]
    result = scan_licenses(documents(spark, records), model).select(
        "doc_id", "families"
    )
    assert rows(result) == [(i, [family]) for i, (family, _) in enumerate(wrapped)]


def test_detects_multiple_notices_in_one_paragraph(spark, model):
    header = "// SPDX-License-Identifier: MIT\n// Licensed under the Apache License\nint main() {}"
    result = scan_licenses(documents(spark, [(1, header)]), model)
    assert rows(result.select("families", "n_notices")) == [(["apache", "mit"], 2)]


def test_prediction_with_low_template_overlap_is_not_confirmed(spark, model):
    docs = documents(
        spark, [(1, "first\nWe debated the MIT license and Apache Kafka at MIT")]
    )
    (notice,) = find_notices(docs, model).collect()
    assert (notice.paragraph, notice.confirmed) == (1, False)
    assert notice.family != "unknown" and notice.overlap < 0.6


def test_handles_edge_case_rows(spark, model):
    two_notice_text = f"Released under the MIT License.\n{generate_text(1, 30_000)} All rights reserved. {generate_text(2, 9)}"
    records = [
        *EDGE_CASE_ROWS,
        (20, two_notice_text),
        (20, two_notice_text),
        (None, "All rights reserved"),
    ]
    result = scan_licenses(documents(spark, records), model)
    result = rows(result.select("doc_id", "families", "n_notices"))
    assert len(result) == len(records)
    assert [row for row in result if row[2]] == (
        [(None, ["proprietary"], 1)] * 3 + [(20, ["mit", "proprietary"], 2)] * 2
    )
    assert rows(scan_licenses(documents(spark, []), model)) == []


def test_supports_custom_templates_and_training_examples(spark):
    templates = {"house": ["Shared under the house rules of the guild"]}
    labelled_examples = [
        ("shared under the house roof", None),
        (None, "house"),
        ("guild rules", "house"),
    ]
    model = fit_licenses(
        spark, templates, table(spark, labelled_examples, "text string, family string")
    )
    texts = [
        "It is shared under house rules of our guild",
        "Released under the MIT License",
    ]
    assert detect_licenses(spark, texts, model) == ["house", "unknown"]


def test_scans_sample_corpus_without_python_udfs(spark, sample_dir, sample_documents):
    markers = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "General Public License",
        "mit": "MIT License",
        "proprietary": "All rights reserved",
    }
    result = document_licenses(spark, sample_dir)
    assert rows(result.select("doc_id", "families")) == [
        (doc_id, [family for family, marker in markers.items() if marker in text])
        for doc_id, text, *_ in sample_documents
    ]
    assert not any(
        node in get_query_plan(result) for node in ("Python", "Arrow", "Pandas", "RDD")
    )
