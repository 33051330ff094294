"""Test the license classifier on held-out notices."""

from __future__ import annotations

import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    collect_records,
)
from triplesift.llm import queries
from triplesift.llm.licenses import UNKNOWN, LicenseModel
from triplesift.llm.words import TokenizedTexts

# The notices, copyright holders and unknown licenses are fictional.
HELD_OUT_NOTICES = {
    "This library is provided under the MIT license, see LICENSE.txt.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "Copyright 2011 Acme. All rights reserved. Redistribution and use in source and binary\n"
    "# forms, with or without modification, are permitted provided that the following\n"
    "# conditions are met:": "BSD",
    "The code is released under GPLv3 or any later version.": "GPL",
    "It is covered by the GNU Lesser General Public License v2.1.": "LGPL",
    "Our server is licensed under the terms of the GNU Affero General Public License.": "AGPL",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photo by Acme, licensed under CC BY 2.0.": "CC-BY",
    "Content is available under CC BY-SA 3.0 unless otherwise noted.": "CC-BY-SA",
    "LICENSED UNDER A CREATIVE COMMONS ATTRIBUTION-NONCOMMERCIAL 4.0 LICENSE": "CC-BY-NC",
    "© 2020 Acme GmbH. Alle Rechte vorbehalten.": "Proprietary",
    "Licensed under the Frobnicator Community License, Version 1.1.": UNKNOWN,
    "This project is licensed under the Acme Research Terms.": UNKNOWN,
    "My cousin went to MIT and now repairs Apache helicopters.": None,
    "Er kommt mit seinem Bruder.": None,
}


@pytest.fixture(scope="module")
def model() -> LicenseModel:
    return LicenseModel([random_text(n, 150) for n in range(200)])


@pytest.mark.parametrize(
    ("text", "family"),
    HELD_OUT_NOTICES.items(),
    ids=map(str, HELD_OUT_NOTICES.values()),
)
def test_classifies_held_out_notices(model, text, family):
    ((predicted, _, _),) = model.findings(
        TokenizedTexts([f"{random_text(1, 30)}.\n{text}\n\n{random_text(2, 30)}."])
    )
    assert predicted == family


def test_prediction_requires_template_confirmation(model):
    ((predicted, families, (notice,)),) = model.findings(
        TokenizedTexts(["Licensed under Mozilla 2.0"])
    )
    assert (notice.family, notice.confirmed) == ("MPL", False)
    assert (predicted, families) == (UNKNOWN, [])


def test_locates_all_notices_in_long_text_and_none_in_edge_cases(spark, model):
    notices = ["All rights reserved", "Released under the MIT License"]
    text = f"😀\n{notices[0]}.\n{random_text(0, 100_000)}.\r\n{notices[1]}."
    result_df = model.scan(create_documents_df(spark, [(1, text), *edge_case_rows()]))
    records = sorted(collect_records(result_df), key=lambda row: row["doc_id"] != 1)
    assert (records[0]["license"], records[0]["licenses"]) == (
        "MIT",
        ["MIT", "Proprietary"],
    )
    assert [
        text[notice["start"] : notice["end"]] for notice in records[0]["notices"]
    ] == notices
    edge_case_results = [
        (row["license"], row["licenses"], row["notices"]) for row in records[1:]
    ]
    assert edge_case_results == [(None, [], [])] * len(edge_case_rows())
    corpus.assert_extra_columns_preserved(result_df)


def test_empty_input_returns_empty_output(spark):
    empty_df = create_documents_df(spark, [])
    assert LicenseModel.fit(empty_df).scan(empty_df).isEmpty()


def test_query_detects_licenses_in_documents(spark, medium_tables):
    family_by_keyword = {
        "mit license": "MIT",
        "apache license": "Apache",
        "gnu general": "GPL",
    }
    family_by_keyword |= {"cc by-nc": "CC-BY-NC", "rights reserved": "Proprietary"}
    records_by_id = {
        row["doc_id"]: row
        for row in collect_records(queries.license_scan(spark, medium_tables))
    }
    for row in corpus.read_parquet_records(medium_tables, "documents"):
        expected = sorted(
            family
            for keyword, family in family_by_keyword.items()
            if keyword in row["text"].lower()
        )
        assert records_by_id[row["doc_id"]]["licenses"] == expected
    assert sum(row["license"] == UNKNOWN for row in records_by_id.values()) <= 1
