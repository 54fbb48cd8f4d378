import pytest

from modelwarden.llm import licences
from modelwarden.llm.licence_templates import TEMPLATES
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text, table

# Synthetic test sentences, none of which is a licence template.
LICENCE_VARIANTS = {
    "This project is licensed under the Apache License, Version 2.0; see the file.": "apache",
    "Copyright 2031 Nobody Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "Distributed under the MIT license.": "mit",
    "# This code is licensed under the GNU\n# General Public License, version 2.": "gpl",
    "The library is licensed under the GNU Lesser General Public License, version 2.": "lgpl",
    "Photo licensed under CC BY-NC 3.0.": "cc-by-nc",
    "Text is available under CC BY-SA 4.0.": "cc-by-sa",
    "She lost her driving license under the bridge.": "unknown",
    "The general public reserved all tables at MIT.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{make_text(30, seed)}.\n{make_text(50, -seed)}.\nReleased under the MIT License."
        for seed in range(200)
    ]
    return licences.fit(
        table(spark, enumerate(texts + EDGE_CASE_TEXTS), clashing="draw")
    )


def test_detects_family_of_templates_and_held_out_variants(spark, model):
    expected = LICENCE_VARIANTS | {
        template: family
        for family, templates in TEMPLATES.items()
        for template in templates
    }
    rows = [
        (i, f"{make_text(80, i)}.\n{notice}\n\n{make_text(40, i)}")
        for i, notice in enumerate(expected)
    ]
    family_by_doc = dict(
        licences.detect_licences(table(spark, rows), model)
        .select("doc_id", "family")
        .collect()
    )
    assert {notice: family_by_doc[i] for i, notice in enumerate(expected)} == expected


def test_prediction_is_unconfirmed_without_template_match(spark, model):
    scrambled = "Version 2.0 came before the Apache License, which was licensed under."
    row = licences.detect_licences(table(spark, [(1, scrambled)]), model).first()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("apache", False)
    ]
    assert row.family == "unknown"


def test_edge_case_rows_and_tie_breaking(spark, model):
    long_text = (
        f"{make_text(50, 0)}.\n" * 5_000
        + "All rights reserved.\nReleased under the MIT License."
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    results = licences.detect_licences(
        table(spark, rows, clashing="family notices"), model
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        expected = (
            ("proprietary", [5_000, 5_001]) if row.doc_id is None else ("unknown", [])
        )
        assert (row.family, [notice.paragraph for notice in row.notices]) == expected


def test_empty_table(spark):
    assert licences.detect_licences(
        table(spark, []), licences.fit(table(spark, []))
    ).isEmpty()
