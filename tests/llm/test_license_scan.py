"""Tests for licence detection on real-world notices. Copyright holder names are fictitious."""

import random
import textwrap

from glyphtide.llm.license_scan import find_licenses
from tests.llm.corpora import (
    make_docs_df,
    edge_case_docs,
    random_text,
    with_conflicting_columns,
)

BSD = [
    "Copyright (c) 2020, A. N. Author. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of Acme Inc. nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software, to deal in it, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
NOTICES = {
    "BSD-3-Clause": BSD,
    "BSD-2-Clause": BSD[:-1],
    "MIT": MIT,
    "MIT-0": MIT[::2],
    "MIT OR Apache-2.0": ["SPDX-License-Identifier: MIT OR Apache-2.0"],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); see below.'
    ],
    "GPL-3.0-only": [
        "This work is licenced under the GNU General Public Licence, version 3."
    ],
    "GPL-2.0-or-later": [
        "You can modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation; either version 2 of the License, or (at your option) any later "
        "version."
    ],
    "LGPL-2.1-or-later": ["SPDX-License-Identifier: LGPL-2.1-or-later"],
    "AGPL-3.0-only": ["Released under the AGPLv3."],
    "MPL-2.0": [
        "This Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-3.0": [
        "Available under a Creative Commons Attribution-ShareAlike 3.0 License."
    ],
    "CC0-1.0": ["Published under CC0."],
    "LicenseRef-All-Rights-Reserved": ["© 2024 Acme. All Rights Reserved."],
}


def _scan(spark, texts):
    return sorted(find_licenses(make_docs_df(spark, enumerate(texts))).collect())


def test_notices_are_detected_regardless_of_formatting(spark):
    rng, texts, expected = random.Random(1), [], []
    for license_id, paragraphs in NOTICES.items():
        for prefix, width, case_fn in [
            ("", 999, str),
            (" * ", 50, str.upper),
            ("# ", 72, str.lower),
        ]:
            notice = "\n\n".join(
                textwrap.fill(case_fn(paragraph), width) for paragraph in paragraphs
            )
            commented = textwrap.indent(notice, prefix, lambda _: True)
            texts.append(
                f"{random_text(rng, 30)}\n{commented}\n{random_text(rng, 30)}."
            )
            expected.append([license_id])
    texts += [text.replace("\n", "\r\n") for text in texts]
    assert [row.licenses for row in _scan(spark, texts)] == expected * 2


def test_rules_require_sentence_order_and_proximity(spark):
    texts = ["\n".join(BSD[:0:-1]), "\nSome prose. More prose.\n".join(MIT[:2])]
    texts += ["This is not licensed under the MIT License.", "Ask us for a licence."]
    assert [(row.licenses, row.needs_review) for row in _scan(spark, texts)] == [
        ([], True)
    ] * 4


def test_long_text_with_multiple_licenses(spark):
    mit_section = "Released under the MIT License. " + "Plain prose. " * 30_000
    (row,) = _scan(spark, [mit_section * 2 + "Licensed under CC BY-NC 4.0."])
    assert (row.licenses, row.license_category) == (
        ["MIT", "CC-BY-NC-4.0"],
        "non-commercial",
    )
    assert [sentence.sentence_no for sentence in row.license_sentences] == [
        0,
        30_001,
        60_002,
    ]


def test_edge_case_docs_have_no_licenses(spark):
    rows = find_licenses(
        with_conflicting_columns(make_docs_df(spark, edge_case_docs()), "licenses")
    ).collect()
    assert [row[-4:] for row in rows] == [([], None, [], False)] * len(edge_case_docs())
    assert _scan(spark, []) == []
