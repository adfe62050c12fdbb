"""Text templates for recognising licence families and generating labelled training paragraphs."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from typing import NamedTuple

UNKNOWN = "unknown"

# Names used for each licence family in one-line notices.
NAMES = {
    "agpl": ["the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"],
    "apache": ["the Apache License, Version 2.0", "the Apache License", "Apache-2.0"],
    "bsd": ["the BSD License", "a BSD-style license", "BSD-2-Clause", "BSD-3-Clause"],
    "cc-by": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial License",
    ],
    "cc-by-nd": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives License",
    ],
    "cc-by-sa": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike License"],
    "epl": ["the Eclipse Public License", "EPL-2.0"],
    "gpl": ["the GNU General Public License", "the GNU GPL", "GPL-2.0", "GPL-3.0"],
    "isc": ["the ISC License", "ISC"],
    "lgpl": [
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the LGPL",
        "LGPL-2.1",
    ],
    "mit": ["the MIT License", "MIT"],
    "mpl": ["the Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0 1.0", "the Unlicense"],
}

# Characteristic sentences of each family's standard text or file header.
NOTICES = {
    "agpl": [
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "specifically designed to ensure cooperation with the community in the case of network server software",
    ],
    "apache": [
        "Apache License Version 2.0, January 2004",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "epl": [
        "THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"
    ],
    "gpl": [
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "You should have received a copy of the GNU General Public License along with this program",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ],
    "lgpl": [
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3",
        "You should have received a copy of the GNU Lesser General Public License along with this library",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ],
    "mpl": [
        "If a copy of the MPL was not distributed with this file, You can obtain one at"
    ],
    "proprietary": [
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
        "CC0 1.0 Universal",
    ],
}

# Sentences that grant a named licence.
LICENCE_SENTENCE_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This project is available under {}, version 3.",
    "Distributed under the terms of {}; see the LICENSE file for details.",
    "This program is free software: you can redistribute it and/or modify it under the terms of {}.",
    "Use of this source code is governed by {}.",
    "This Source Code Form is subject to the terms of {}, v. 2.0.",
    "Licensed under {}; you may not use this file except in compliance with the License.",
    "Copyright (c) 2020 The Authors. All rights reserved. Licensed under {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "The library is offered under {}.",
    "These files are covered by version 2 of {}.",
]

# Sentences that mention a licence without granting it.
MENTION_TEMPLATES = [
    "This work is not licensed under {}.",
    "It was never released under {}.",
    "The data is no longer available under {}.",
    "Critics compared {} with earlier ones.",
    "If you prefer, use {} instead.",
]

# Match the grant phrase that precedes a licence name, and a negation directly before that phrase.
GRANT_PATTERN = (
    r"(?:(?:licen[sc]ed|released|distributed|available|offered|published|provided|it)[\s#*/]++under"
    r"|subject\s++to|(?:governed|covered)\s++by|licen[sc]e(?:-identifier)?:)"
)
NEGATION_PATTERN = r"(?:not|never|n't|no longer)\s{1,3}(?:be\s|been\s)?"

# Negative examples: licences outside the known families, and prose that shares vocabulary with notices.
OTHER_NAMES = [
    "the Artistic License 2.0",
    "the Open Font License",
    "a commercial license",
    "the same terms",
    "the Server Side Public License",
    "the Business Source License, Version 1.1",
    "OFL-1.1",
    "the GNU Free Documentation License",
    "state law",
]
HARD_NEGATIVES = [
    "She studied at MIT before she got her driving license.",
    "The MIT campus is open to the general public.",
    "The Apache web server released version 2.0 under great pressure.",
    "A gnu is an antelope that is lesser known to the general public.",
    "All seats are reserved, and all rights are explained at the door.",
    "The House of Commons praised the creative use of public land.",
    "Please reply by Monday and cc the office.",
    "Mozilla released a new version during the eclipse.",
    "BSD and GNU tools differ in their options.",
    "Permission to use the hall is granted free of charge.",
    "The domain is open to the public.",
]


class TemplateMatcher(NamedTuple):
    """Templates that confirm a prediction: the paragraph must contain a notice or grant a named licence."""

    names: list
    notices: list


def templates() -> dict[str, TemplateMatcher]:
    """Return the name and notice templates for each licence family."""
    return {
        family: TemplateMatcher(NAMES.get(family, []), NOTICES.get(family, []))
        for family in sorted(NAMES | NOTICES)
    }


def generate_labelled_paragraphs(
    prose: Sequence[str], per_family: int = 150, seed: int = 0
) -> Iterator[tuple[str, str, str]]:
    """Yield (wording, surrounding prose, family) examples, augmented with random word dropout."""
    rng = random.Random(seed)

    def make_example(
        names: list[str],
        sentences: list[str],
        family: str,
        sentence_templates: list[str],
    ) -> tuple[str, str, str]:
        wording = rng.choice(names + sentences)
        dropout_rate = 0.05 * (family != UNKNOWN)
        if wording in names:
            words = [
                word
                for word in rng.choice(sentence_templates).split()
                if "{" in word or rng.random() > dropout_rate
            ]
            wording = " ".join(words).format(wording)
        elif len(words := wording.split()) > 8:
            words = words[: rng.randint(8, 2 * len(words))]
            wording = " ".join(word for word in words if rng.random() > 0.1)
            wording = (
                "All rights reserved. " * (family != UNKNOWN and rng.random() < 0.3)
                + wording
            )
        return (
            wording,
            rng.choice(prose) if prose and rng.random() < 0.4 else "",
            family,
        )

    for family in templates():
        for _ in range(per_family):
            yield make_example(
                NAMES.get(family, []),
                NOTICES.get(family, []),
                family,
                LICENCE_SENTENCE_TEMPLATES,
            )
    for _ in range(3 * per_family):
        yield make_example(
            OTHER_NAMES, HARD_NEGATIVES, UNKNOWN, LICENCE_SENTENCE_TEMPLATES
        )
    for _ in range(per_family):
        yield make_example(
            rng.choice(list(NAMES.values())), [], UNKNOWN, MENTION_TEMPLATES
        )
    yield from (("", paragraph, UNKNOWN) for paragraph in [*prose, *[""] * per_family])
