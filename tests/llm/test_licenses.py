"""Test license detection on synthetic notices, handwritten from standard license phrases."""

import pytest

from matchmart.llm.licenses import scan_licenses
from tests.comparing import collect_rows, sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, create_docs_df

BSD = [
    "Redistribution and use in source and binary forms are permitted if:\n",
    "1. Redistributions of source code must retain this notice.",
    "2. Redistributions in binary\n * form must reproduce it.",
    "3. No name may be used to endorse or promote products derived from it without permission.",
]
GPL = (
    "# You can redistribute it and/or modify it under the terms of the GNU General\n"
    "# Public License as published by the Free Software Foundation; either version 2\n"
    "# of the License, or (at your option) any later version."
)
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy. "
    "The above copyright notice and this permission notice shall be included in all copies."
)
NOTICES = [
    ("Some prose\nReleased under the MIT License.", ["MIT"], "permissive"),
    (MIT, ["MIT"], "permissive"),
    ("LICENCED UNDER THE APACHE LICENCE, VERSION 2.0.", ["Apache-2.0"], "permissive"),
    ("SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1-or-later"], "copyleft"),
    (
        "It is licensed under the GNU General Public License, v3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under Creative Commons Attribution-ShareAlike 3.0",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "Licensed under the MIT license or the GPLv2.",
        ["GPL-2.0-only", "MIT"],
        "copyleft",
    ),
    (
        " ".join(["© 2001 Ants. All rights reserved.", *BSD]),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (" ".join(BSD[:3]), ["BSD-2-Clause"], "permissive"),
    ("All rights reserved.", ["LicenseRef-Proprietary"], "proprietary"),
    ("Released into the public domain.", ["LicenseRef-Public-Domain"], "public-domain"),
    ("Licensed under the Anthill Licence 7.", ["LicenseRef-Unknown"], "unknown"),
    ("word " * 50_000 + "Released under the ISC License. " * 3, ["ISC"], "permissive"),
    (" ".join(reversed(BSD)), [], "none"),
    ("This is not licensed under the MIT License.", [], "none"),
    ("She lost her driving licence at MIT. The GPL 3 is popular.", [], "none"),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def scanned(spark):
    return sorted_rows(
        scan_licenses(documents(spark, [text for text, _, _ in NOTICES]))
    )


@pytest.mark.parametrize("number", range(len(NOTICES)))
def test_detects_licenses_and_category(scanned, number):
    assert scanned[number][2:] == NOTICES[number][1:]


def test_sentence_ids_preserve_text_order_for_every_row(spark):
    row = (None, f"Copyright (c) 2020 Bees\n{MIT}")
    expected_ids = ["Copyright", "MitPermission", "MitNotice"]
    assert (
        collect_rows(scan_licenses(create_docs_df(spark, [row] * 2)), "sentence_ids")
        == [(expected_ids,)] * 2
    )
    assert collect_rows(scan_licenses(documents(spark, []))) == []
