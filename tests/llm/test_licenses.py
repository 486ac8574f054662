"""Tests for license detection and inheritance, using synthetic repositories."""

import pytest
from pyspark.sql.functions import lit

from clickguard.errors import SettingsError
from clickguard.llm.license_templates import PROPRIETARY, TEMPLATES
from clickguard.llm.licenses import UNRECOGNISED, TemplateIndex, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, make_prose
from tests.support import create_df, sort_rows, collect_sorted_rows

FILE_SCHEMA = "path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."

GPL_HEADER = """/*
 * Copyright (C) 2011 Example Ltd. All rights reserved.
 *
 * Frobnicator is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main(void) { return 0; }
"""


def test_every_template_matches_its_own_license():
    index = TemplateIndex()
    assert [index.identify(text, 0.999)[0] for _, text in TEMPLATES] == [
        spdx for spdx, _ in TEMPLATES
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (GPL_HEADER.replace("version 2", "version 1"), UNRECOGNISED),
        (GPL_HEADER.replace("version 2", "version 3"), "GPL-3.0"),
        (GPL_HEADER.replace("GNU General", "GNU Library General"), "LGPL-2.0"),
        (
            "This work is licensed under a Creative Commons Attribution 3.0 International License.",
            None,
        ),
    ],
    ids=["older", "newer", "library", "commons"],
)
def test_distinguishes_similar_licenses(text, expected):
    assert TemplateIndex().identify(text, 0.8)[0] == expected


def test_detects_license_statements_anywhere_in_file(spark):
    expected = {
        GPL_HEADER: "GPL-2.0",
        "# SPDX-License-Identifier: MPL-2.0\nimport os": "MPL-2.0",
        f"{make_prose(1, 50_000)}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        f"{make_prose(2, 30)} {MIT} {make_prose(3, 30)}": "MIT",
        "Copyright 2020 Example Ltd. All rights reserved.": PROPRIETARY,
        f"All rights reserved.\n{MIT}": "MIT",
        "She lost her driving licence and asked MIT for permission to park.": None,
    }
    files = create_df(
        spark, [(str(i), text) for i, text in enumerate(expected)], FILE_SCHEMA
    )
    assert [
        spdx for _, spdx in collect_sorted_rows(scan_licenses(files), "path", "license")
    ] == [*expected.values()]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_files_inherit_from_nearest_license_file(request, session):
    cases = [
        ("app/LICENSE", MIT, "MIT", "app/LICENSE"),
        ("app/a/b/c/deep.py", "pass", "MIT", "app/LICENSE"),
        ("./app//a\\odd.py", None, "MIT", "app/LICENSE"),
        ("app/a/own.c", GPL_HEADER, "GPL-2.0", "app/a/own.c"),
        ("app/a/license.py", APACHE, "Apache-2.0", "app/a/license.py"),
        ("app/vendor/COPYING.txt", APACHE, "Apache-2.0", "app/vendor/COPYING.txt"),
        ("app/vendor/x/lib.py", "", "Apache-2.0", "app/vendor/COPYING.txt"),
        ("app/vendored/lib.py", "", "MIT", "app/LICENSE"),
        (
            "app/secret/LICENCE.md",
            "Ask us first.",
            UNRECOGNISED,
            "app/secret/LICENCE.md",
        ),
        ("app/secret/key.py", "", UNRECOGNISED, "app/secret/LICENCE.md"),
        ("tie/COPYING", MIT, "MIT", "tie/COPYING"),
        ("tie/LICENSE", MIT, "MIT", "tie/LICENSE"),
        *[("tie/many.py", "", "MIT", "tie/LICENSE")] * 100,
        ("application/main.py", "", None, None),
        (None, MIT, "MIT", None),
        (None, None, None, None),
        ("", "", None, None),
    ]
    files = create_df(
        request.getfixturevalue(session), [row[:2] for row in cases], FILE_SCHEMA
    )
    expected = [
        (path, spdx, license_path, license_path not in (path, None))
        for path, _, spdx, license_path in cases
    ]
    assert collect_sorted_rows(
        scan_licenses(files), "path", "license", "license_path", "inherited"
    ) == sort_rows(expected)


def test_handles_edge_case_texts_column_collisions_and_empty_input(spark):
    rows = [
        ("LICENSE", MIT),
        *((f"docs/{i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    extra_cols = dict.fromkeys(
        ("row", "own", "directory", "license", "a.b"), lit("mine")
    )
    files = create_df(spark, rows, FILE_SCHEMA).withColumns(extra_cols)
    actual = collect_sorted_rows(
        scan_licenses(files), "row", "own", "directory", "`a.b`", "license"
    )
    assert actual == [("mine", "mine", "mine", "mine", "MIT")] * len(rows)
    assert collect_sorted_rows(scan_licenses(files.limit(0))) == []


def test_rejects_unmatchable_template():
    with pytest.raises(SettingsError):
        TemplateIndex([("Mine", "Do as you like.")])
