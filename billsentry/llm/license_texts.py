"""Reference texts for training the licence classifier and confirming its findings."""

from __future__ import annotations

from collections.abc import Iterator

# Common licence names and identifiers, by family.
LICENSE_NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache 2.0 license", "Apache-2.0"],
    "bsd": [
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD license",
        "BSD-3-Clause",
    ],
    "cc-by": [
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ],
    "cc-by-nc": [
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
    ],
    "cc-by-sa": [
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ],
    "gpl": [
        "GNU General Public License, version 3",
        "GNU Lesser General Public License",
        "GNU Affero General Public License",
        "GNU GPL v2",
        "GPL-3.0",
    ],
    "mit": ["MIT License", "MIT (Expat) license", "MIT"],
    "mpl": ["Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0 1.0 Universal", "Unlicense", "CC0-1.0"],
}

# Format strings for licence notices; the placeholder takes a licence name.
NOTICE_FORMATS = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "The text is available under the {}.",
    "Distributed under the terms of the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

# Characteristic clauses from the licence texts, by family.
CLAUSES = {
    "apache": [
        "You may not use this file except in compliance with the License.",
        "See the License for the specific language governing permissions and limitations.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice.",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files.",
    ],
    "mpl": [
        "If a copy of the MPL was not distributed with this file, You can obtain one."
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ],
}

# Unsupported licences and sentences that only resemble a notice. Both are labelled unknown.
OTHER_LICENSE_NAMES = [
    "Artistic License 2.0",
    "Open Font License, Version 1.1",
    "same terms",
    "agreement",
]
HARD_NEGATIVES = [
    "You need a valid license to drive, and the general public may not use this road.",
    "The Apache server was released in version 2.0.",
    "Researchers at MIT have published the source of their work.",
    "Sie geht mit dem Hund spazieren.",
    "All seats are reserved, and all rights of way stay public.",
    "The creative work of the commons is available by request.",
    "The GNU tools run on BSD and under other systems, as does Mozilla software.",
    "Permission to register a domain is granted free of charge.",
]

# Corpus paragraphs matching this pattern are excluded from negative sampling.
NOTICE_KEYWORD_PATTERN = r"(?i)licen[sc]|rights|copyright|permission|redistribut|public domain|released under"


def templates() -> Iterator[tuple[str, str]]:
    """Yield a ``(family, text)`` pair for every known notice template."""
    for family, names in LICENSE_NAMES.items():
        yield from (
            (family, fmt.format(name)) for name in names for fmt in NOTICE_FORMATS
        )
    for family, clauses in CLAUSES.items():
        yield from ((family, clause) for clause in clauses)


def unknown_texts() -> list[str]:
    """Return negative examples that must not be classified as any licence family."""
    return [
        *HARD_NEGATIVES,
        *(fmt.format(name) for name in OTHER_LICENSE_NAMES for fmt in NOTICE_FORMATS),
    ]
