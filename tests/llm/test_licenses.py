import re
from collections import Counter

import pytest

from seqrec.llm import queries
from seqrec.llm.corpus import read_corpus_table
from seqrec.llm.license_notices import LICENSE_NOTICES
from seqrec.llm.licenses import LSHConfig, scan_licenses
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    make_random_words,
    text_of,
)


def test_detects_every_notice_at_every_offset(spark):
    cases = [
        (name, offset, notice)
        for name, notice in LICENSE_NOTICES
        for offset in range(11)
    ]
    rows = [
        (
            i,
            text_of(
                make_random_words(i, n), [notice], make_random_words(-i, n % 3 * 9)
            ),
        )
        for i, (_, n, notice) in enumerate(cases)
    ]
    results = scan_licenses(documents(spark, rows)).collect()
    actual = {row.doc_id: [match[:2] for match in row.matches] for row in results}
    assert actual == {i: [(name, 1.0)] for i, (name, _, _) in enumerate(cases)}


def test_identifies_license_from_common_phrases_tags_and_headers(spark):
    # These notices are synthetic, and the last two have a word changed on purpose.
    cases = [
        ("Licensed under the Apache License 2.0", "Apache-2.0"),
        ("Distributed under the terms of the MIT License.", "MIT"),
        ("Text is available under CC BY-SA 3.0", "CC-BY-SA-3.0"),
        (
            "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported",
            "CC-BY-NC-ND-3.0",
        ),
        ("Creative Commons Attribution-ShareAlike License 4.0", "CC-BY-SA-4.0"),
        ("See https://creativecommons.org/licenses/by-nc-sa/2.5/", "CC-BY-NC-SA-2.5"),
        ("// SPDX-License-Identifier: MIT", "MIT"),
        ("// SPDX-License-Identifier: MIT-0", "MIT-0"),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
        ("# SPDX-License-Identifier: LGPL-2.1-only", "LGPL-2.1"),
        (
            "Licensed under the GNU Lesser General Public License, version 2.1",
            "LGPL-2.1",
        ),
        ("Licensed under the GNU Lesser General Public License, version 2", "LGPL-2.0"),
        ("Released under the GPLv3.", "GPL-3.0"),
        (
            "under the terms of the GNU General Public License version 2 as published by",
            "GPL-2.0",
        ),
        ("Released under the 3-clause BSD license", "BSD-3-Clause"),
        (
            "They studied at MIT under the terms of a grant and ran Apache 2.0 on a server.",
            None,
        ),
        ("Put an SPDX-License-Identifier line in each file.", None),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 9.9", None),
        (
            "Frob is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as issued by the Free Software Foundation, either version 3 of the License, or (at your "
            "option) any later version.",
            "GPL-3.0",
        ),
        (
            'Licensed under the Apache Licence, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License. You may obtain a copy of the License at "
            "https://www.apache.org/licenses/LICENSE-2.0",
            "Apache-2.0",
        ),
    ]
    rows = [
        (i, text_of(make_random_words(i, 20), [notice], make_random_words(-i, 20)))
        for i, (notice, _) in enumerate(cases)
    ]
    results = scan_licenses(documents(spark, rows)).collect()
    actual = {
        cases[row.doc_id][0]: {match.license for match in row.matches}
        for row in results
    }
    assert actual == {notice: {name} - {None} for notice, name in cases}


def test_edge_cases_multiple_notices_and_near_misses(either_spark):
    rows = [
        (
            1,
            "/* ALL RIGHTS\n * RESERVED. Licensed under the Apache\n * License, Version 2.0 */",
        ),
        (2, text_of(make_random_words(2, 40_000), ["Released under the MIT License."])),
        (
            3,
            "All rights of the MIT students are reserved under the license of the school.",
        ),
        (4, "All rights reserved. " * 500),
        (4, "Another text under the same id."),
        (None, "under the MIT license"),
    ]
    results = scan_licenses(
        documents(either_spark, [*rows, rows[-1], *make_edge_case_documents()])
    ).collect()
    assert len(results) == len(rows) + 1 + len(make_edge_case_documents())
    assert Counter(
        (row.doc_id, *[match.license for match in row.matches])
        for row in results
        if row.license
    ) == {
        (1, "Apache-2.0", "LicenseRef-All-Rights-Reserved"): 1,
        (2, "MIT"): 1,
        (4, "LicenseRef-All-Rights-Reserved"): 1,
        (None, "MIT"): 2,
    }


def test_containment_is_exact_with_wider_bands(spark):
    template = [f"term{i}" for i in range(102)]

    def replace_words(num_edits):
        return [
            "other" if i % 10 == 5 and i < 10 * num_edits else word
            for i, word in enumerate(template)
        ]

    rows = [
        (
            num_edits,
            text_of(
                make_random_words(num_edits, 33),
                replace_words(num_edits),
                make_random_words(9, 50),
            ),
        )
        for num_edits in range(9)
    ]
    lsh_config = LSHConfig(window=16, piece=8, rows=2)
    result_df = scan_licenses(
        documents(spark, rows), [("Own", text_of(template))], 0.82, lsh_config
    )
    expected = [
        (num_edits, (100 - 3 * num_edits) / 100 if num_edits <= 6 else None)
        for num_edits in range(9)
    ]
    assert collect_multiset(result_df, "doc_id", "containment") == Counter(expected)


def test_band_count_is_minimal_for_target_false_negative_rate():
    num_bands = LSHConfig(window=16, piece=8, rows=2, miss_chance=1e-3).bands(
        {7, 8}, 0.8
    )
    band_miss_probability = 1 - (6 / 17) ** 2
    assert (
        band_miss_probability**num_bands
        <= 1e-3
        < band_miss_probability ** (num_bands - 1)
    )


def test_empty_input_and_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [("Short", "two words")])


def test_query_matches_substring_search(spark, large_dir):
    def normalize(text):
        return " " + text_of(re.findall(r"[^\W_]+", text.lower())) + " "

    notices = [(name, normalize(notice)) for name, notice in LICENSE_NOTICES]
    texts = {
        row.doc_id: normalize(row.text)
        for row in read_corpus_table(spark, large_dir, "documents").collect()
    }
    expected = {
        (doc_id, name)
        for doc_id, text in texts.items()
        for name, notice in notices
        if notice in text
    }
    results = queries.license_scan(spark, large_dir).collect()
    actual = {(row.doc_id, match.license) for row in results for match in row.matches}
    assert actual == expected and expected
