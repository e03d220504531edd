"""Tests for license scanning on wordings unseen in training. The notices and copyright holders are synthetic."""

from random import Random

import pytest

from lotstar.llm.licenses import find_notices, scan_licenses, train_license_model
from tests.llm.corpus import create_documents_df, generate_edge_case_rows, generate_text
from tests.support import sort_rows, collect_sorted_tuples

LICENSE_NOTICES = {
    "The code in this folder is released under the MIT licence": "mit",
    "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software and associated"
    '\n# documentation files (the "Software"), to deal in the Software': "mit",
    "Copyright 2019 Example Ltd. Distributed under the Apache License, Version 2.0, see NOTICE.": "apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "Our tools are offered under the GNU General Public License, version 3 or later.": "gpl",
    "The library is offered under the GNU Lesser General Public License.": "lgpl",
    "Photos licensed under CC BY 4.0 by their authors.": "cc-by",
    "Photos licensed under CC BY-NC 4.0 by their authors.": "cc-by-nc",
    "Text is available under CC BY-SA 3.0; further terms may apply.": "cc-by-sa",
    "© 2020 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
}
NON_LICENSE_TEXTS = [
    "He studied at MIT and later got a fishing license.",
    "The Apache server was released in a new version.",
    "Reserved tables have all the rights to the view.",
    "Released under the Frobnitz Community License.",
]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(1)
    texts = [
        f"{generate_text(rng, 50)}.\n{text}\n\n{generate_text(rng, 50)}."
        for text in (*LICENSE_NOTICES, *NON_LICENSE_TEXTS, *[""] * 200)
    ]
    return create_documents_df(spark, enumerate(texts))


@pytest.fixture(scope="module")
def model(corpus):
    return train_license_model(corpus)


def test_classifies_unseen_notices_by_family_and_other_text_as_unknown(corpus, model):
    actual = collect_sorted_tuples(
        scan_licenses(corpus, model).select("doc_id", "family")
    )
    assert [family for _, family in actual] == [
        *LICENSE_NOTICES.values(),
        *["unknown"] * (len(NON_LICENSE_TEXTS) + 200),
    ]


def test_find_notices_returns_paragraph_and_probability_without_python_udfs(
    corpus, model
):
    notices_df = find_notices(corpus, model)
    confirmed_df = notices_df.filter("confirmed").selectExpr(
        "paragraph", "probability BETWEEN 0.5 AND 1"
    )
    assert collect_sorted_tuples(confirmed_df) == [(1, True)] * len(LICENSE_NOTICES)
    plan = notices_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "RDD"))


def test_handles_edge_case_rows(spark, model):
    rows = generate_edge_case_rows(Random(2))
    dual_license_text = (
        f"All rights reserved.\n{rows[4][1]}.\nReleased under the MIT License."
    )
    result_df = scan_licenses(
        create_documents_df(
            spark,
            [
                *rows,
                (5, dual_license_text),
                (5, dual_license_text),
                (None, dual_license_text),
            ],
        ),
        model,
    )
    expected = [
        *((doc_id, [], 0) for doc_id, _ in rows),
        (None, [], 0),
        *[(5, ["mit", "proprietary"], 2)] * 2,
    ]
    assert collect_sorted_tuples(
        result_df.select("doc_id", "families", "n_notices")
    ) == sort_rows(expected)


def test_empty_input_trains_on_builtin_texts_and_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert scan_licenses(empty_df, train_license_model(empty_df)).collect() == []
