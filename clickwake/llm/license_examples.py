"""License notice templates and synthetic training examples for use when no labeled data is available."""

from collections.abc import Iterator, Mapping, Sequence
from random import Random

UNKNOWN = "unknown"

# Standard notices for each license family.
TEMPLATES: Mapping[str, Sequence[str]] = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    "MIT": (
        "Released under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "BSD": (
        "Distributed under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "GPL": (
        "Licensed under the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-3.0",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0",
        "Licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "Dedicated to the public domain under CC0 1.0",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "proprietary": (
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ),
}

# Sentences that share vocabulary with the notices but do not declare a license.
HARD_NEGATIVES = (
    "The pilot was licensed under the old rules",
    "The prisoner was released under the terms of the treaty",
    "The park is open to the general public",
    "An Apache helicopter landed under the bridge",
    "Restart the Apache server after moving to version 2.0",
    "They studied at MIT before getting a driving license",
    "Er kam mit dem Zug und ging mit ihr",
    "All seats are reserved and all passengers have rights",
    "A herd of gnu rested under the trees",
    "Mozilla released version 4.0 of the browser",
    "The House of Commons praised the creative industries",
    "Send a copy by mail and cc the office",
    "Entry is free of charge to any person under twelve",
    "Smoking is strictly prohibited without permission",
    "The domain name is public",
    "Convert the source to binary with or without compression",
    "Which license should this software use",
)

_NOTICE_PREFIXES = (
    "",
    "",
    "",
    "This work is",
    "This project is",
    "The text is",
    "Copyright (c) 2021 Example Ltd.",
    "#",
    "//",
)
_NOTICE_SUFFIXES = (
    "",
    "",
    "",
    "version 2",
    "version 3",
    "or any later version",
    "See the file LICENSE for details",
)
_VERBS = ("Licensed", "Released", "Distributed", "Published", "Available")
_FILLER_WORDS = "the of and to in is it for on with as by that this was are be from at or a not".split()


def generate_license_examples(
    examples_per_template: int = 30, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield synthetic ``(paragraph, family)`` training examples.

    Positives are reworded notices padded with filler. Hard negatives and random word sequences are labeled unknown.
    """
    rng = Random(seed)
    notice_words = " ".join(
        notice for notices in TEMPLATES.values() for notice in notices
    ).split()

    def add_random_context(sentence: str) -> str:
        before, after = (
            " ".join(rng.choices(_FILLER_WORDS, k=rng.choice((0, 0, 3, 10))))
            for _ in range(2)
        )
        return " ".join(
            (
                before,
                rng.choice(_NOTICE_PREFIXES),
                sentence,
                rng.choice(_NOTICE_SUFFIXES),
                after,
            )
        )

    for family, notices in TEMPLATES.items():
        for notice in notices * examples_per_template:
            words = [
                rng.choice(_VERBS) if word in _VERBS else word
                for word in notice.split()
            ]
            if len(words) > 12 and rng.random() < 0.5:
                del words[: rng.randrange(4)]
            yield add_random_context(" ".join(words)), family
    for sentence in HARD_NEGATIVES * (examples_per_template // 2):
        yield add_random_context(sentence), UNKNOWN
        yield add_random_context(
            " ".join(rng.choices(notice_words + _FILLER_WORDS, k=rng.randrange(12)))
        ), UNKNOWN
