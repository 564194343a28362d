import random
import re
from itertools import pairwise

import pytest

from reelrank.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from reelrank.llm.licenses import scan_licenses
from tests.llm.documents import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def bigrams(text):
    prefix_pattern = r"\b((this|the) \w+ is )?(licensed|released|distributed|published|available) under( the terms of)?\b"
    normalized = re.sub(
        prefix_pattern, "licensed under", text.lower().replace("licence", "license")
    )
    return set(pairwise(re.findall(r"[^\W_]+", normalized)))


def brute_force(doc_id, text, min_dice):
    """Compute the expected licenses by scoring every passage against every template."""
    text, best_by_license = re.sub(r"\n[^\w\n]*\n", "\n\n", text or ""), {}
    templates = [(name, bigrams(template)) for name, template in TEMPLATES]
    paragraphs = text.split("\n\n")
    passages = [
        "\n\n".join(paragraphs[start:][:count])
        for start in range(len(paragraphs))
        for count in range(1, 5)
    ]
    passages += [
        part
        for delimiter in (r"\Z", r"\n", r"[.!?]\s", r"\n|[.!?]\s")
        for part in re.split(delimiter, text)
    ]
    for passage, passage_bigrams in zip(passages, map(bigrams, passages), strict=True):
        overlaps = (
            (len(passage_bigrams & template_bigrams), len(template_bigrams), name)
            for name, template_bigrams in templates
        )
        match = max(
            (2 * count / (len(passage_bigrams) + size), name, count, passage)
            for count, size, name in overlaps
        )
        if match[0] >= min_dice:
            best_by_license[match[1]] = max(match, best_by_license.get(match[1], match))
    maximal_matches = [
        candidate
        for candidate in best_by_license.values()
        if not any(
            candidate[2] < other[2] and candidate[3] in other[3]
            for other in best_by_license.values()
        )
    ]
    dice, name, *_ = max(
        maximal_matches,
        key=lambda match: (match[1] != ALL_RIGHTS_RESERVED, match),
        default=(None, None),
    )
    return doc_id, name, dice, sorted(match[1] for match in maximal_matches)


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, min_dice):
    rng = random.Random(0)
    rows = make_edge_case_rows()
    for doc_id in range(120):
        notices = [template.split(" ") for _, template in rng.sample(TEMPLATES, 2)]
        noisy_notices = [
            " ".join(word for word in words if rng.random() > 0.06) for words in notices
        ]
        rows.append(
            (
                doc_id,
                rng.choice([" ", ". ", "\n", "\n\n"]).join(
                    [noisy_notices[0], generate_text(doc_id, 20), noisy_notices[1]]
                ),
            )
        )
    result_df = scan_licenses(create_documents_df(spark, rows), min_dice=min_dice).drop(
        "matches"
    )
    assert sort_rows(result_df) == sort_rows(
        brute_force(*row, min_dice) for row in rows
    )


def test_identifies_each_template_in_code_comment(spark):
    texts = [
        f"{generate_text(1)}\n\n# {re.sub(r'\n+', '\n# ', template.upper())}\n\n{generate_text(2)}"
        for _, template in TEMPLATES
    ]
    results = (
        scan_licenses(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.license, row.dice) for row in results] == [
        (name, 1) for name, _ in TEMPLATES
    ]


@pytest.mark.parametrize("templates", [[], [("Short", "word")]])
def test_no_matches_without_usable_templates(spark, templates):
    assert sort_rows(
        scan_licenses(create_documents_df(spark, [(1, "word")]), templates)
    ) == [(1, None, None, [], [])]


# Real-world license notices with fictitious copyright holders.
GNU_HEADER = """ * Copyright (C) 2020 Example Ltd.
 *
 * This {} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {}General Public
 * License as published by the Free Software Foundation; either
 * version {} of the License, or (at your option) any later version.
 *
 * It is distributed in the hope that it will be useful."""
BSD_TEXT = """Copyright (c) 2019, Example Ltd.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.

* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""
BSD_THIRD_CLAUSE = """
* Neither the name of Example Ltd. nor the names of its
  contributors may be used to endorse or promote products derived from
  this software without specific prior written permission.
"""
CC_NOTICE = "This work is licensed under a Creative Commons Attribution{} License."
NOTICES = [
    ("CC-BY-4.0", CC_NOTICE.format(" 4.0 International")),
    ("CC-BY-ND-4.0", CC_NOTICE.format("-NoDerivatives 4.0 International")),
    (
        "CC-BY-NC-SA-4.0",
        CC_NOTICE.format("-NonCommercial-ShareAlike 4.0 International"),
    ),
    (
        "CC-BY-NC-ND-4.0",
        CC_NOTICE.format("-NonCommercial-NoDerivatives 4.0 International"),
    ),
    ("CC-BY-NC-ND-3.0", CC_NOTICE.format("-NonCommercial-NoDerivs 3.0 Unported")),
    ("GPL-3.0-or-later", GNU_HEADER.format("library", "", 3)),
    ("AGPL-3.0-or-later", GNU_HEADER.format("program", "Affero ", 3)),
    ("LGPL-3.0-or-later", GNU_HEADER.format("program", "Lesser ", 3)),
    ("LGPL-2.1-or-later", GNU_HEADER.format("library", "Lesser ", 2.1)),
    (
        "LGPL-3.0-only",
        "    GNU LESSER GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007\n\n Copyright (C) 2007",
    ),
    ("BSD-2-Clause", BSD_TEXT.format("")),
    ("BSD-3-Clause", BSD_TEXT.format(BSD_THIRD_CLAUSE)),
    ("BSD-3-Clause", BSD_TEXT.format(BSD_THIRD_CLAUSE).replace("\n", "\r\n// ")),
    (
        "CC0-1.0",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n  CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM",
    ),
    ("MIT", "## License\nThis project is licensed under the MIT License."),
    ("MIT", "The gem is available under the terms of the MIT licence. Enjoy!"),
    ("Apache-2.0", "#!/bin/sh\n# SPDX-License-Identifier: Apache-2.0\nset -e"),
    ("GPL-2.0-or-later", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
    (None, "// SPDX-License-Identifier: Zlib"),
    (
        None,
        "She was released under the terms of her bail, and her driving license was returned.",
    ),
]


def test_real_world_notices_match_only_expected_license(spark):
    texts = [
        f"{generate_text(1)}\n\n{notice}\n\n{generate_text(2)}" for _, notice in NOTICES
    ]
    results = (
        scan_licenses(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.license for row in results] == [name for name, _ in NOTICES]
    assert all(
        set(row.licenses) <= {row.license, ALL_RIGHTS_RESERVED} for row in results
    )
