"""Text templates used to train the license classifier and confirm its predictions."""

from typing import NamedTuple

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"


class LicenseFamily(NamedTuple):
    """The common names of a license family and excerpts from its standard notices."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _creative_commons_family(code: str, terms: str) -> LicenseFamily:
    long_names = (
        f"Creative Commons {terms} 4.0 International License",
        f"Creative Commons {terms} License",
    )
    url = f"https://creativecommons.org/licenses/{code.lower()}/4.0/"
    return LicenseFamily((f"CC {code} 4.0", f"CC {code} 3.0", *long_names), (url,))


def _gnu_family(code: str, title: str, *versions: str) -> LicenseFamily:
    notice = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} "
        "as published by the Free Software Foundation"
    )
    versioned_names = [
        name
        for version in versions
        for name in (f"{title}, version {version}", f"{code}v{version}")
    ]
    headers = f"SPDX-License-Identifier: {code}-3.0-or-later", *(
        f"{title} Version {version}" for version in versions
    )
    return LicenseFamily((title, f"GNU {code}", *versioned_names), (notice, *headers))


# Public license names, license text titles, and the opening sentences of their published notices.
LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction",
        ),
    ),
    "Apache": LicenseFamily(
        ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
        (
            "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
            "compliance with the License.",
            "http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD 3-Clause License", "BSD-2-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
            "Use of this source code is governed by a BSD-style license",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License 2.0", "MPL-2.0"),
        (
            "Mozilla Public License Version 1.1",
            "Mozilla Public License Version 2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "GPL": _gnu_family("GPL", "GNU General Public License", "2", "3"),
    "LGPL": _gnu_family("LGPL", "GNU Lesser General Public License", "2.1", "3"),
    "AGPL": _gnu_family("AGPL", "GNU Affero General Public License", "3"),
    "CC-BY": _creative_commons_family("BY", "Attribution"),
    "CC-BY-SA": _creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": _creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA": _creative_commons_family(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND": _creative_commons_family(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "Unlicense"),
        (
            "CC0 1.0 Universal",
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "This work is in the public domain.",
        ),
    ),
    PROPRIETARY: LicenseFamily(
        (),
        (
            "All rights reserved.",
            "Copyright (c) All rights reserved.",
            "All rights reserved. No part of this publication may be reproduced without prior written permission.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
}

# Phrases that declare a text to be under the named license.
DECLARATION_TEMPLATES = (
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under a {}.",
    "All rights reserved. Licensed under the {}.",
    "SPDX-License-Identifier: {}",
)

# Phrases that mention a license without declaring it.
MENTION_TEMPLATES = (
    "This file is not licensed under the {}.",
    "It is not released under {}.",
    "Text is not available under a {}.",
    "This work is no longer distributed under the terms of the {}.",
    "These terms are compatible with the {}.",
)

# Synthetic sentences that share vocabulary with license notices but declare none of the known families.
HARD_NEGATIVES = (
    "Licensed under the Example Community License, Version 1.0.",
    "This work is licensed under the terms of a separate agreement.",
    "Released under a custom license.",
    "SPDX-License-Identifier: NOASSERTION",
    "The suspect was released under the terms of the agreement.",
    "Pilots must be licensed under the law of the state.",
    "You may not use this road without a license.",
    "The park is open to the general public, free of charge.",
    "All seats are reserved, and all rights of way are marked.",
    "They studied at MIT, and now work on version 2.0 of the software.",
    "The Apache server is available as a source or binary file.",
    "GNU software is published by the Free Software Foundation.",
    "Creative Commons is an international organisation.",
    "The text of this work is available in the public library.",
    "Permission is granted to any person who applies for it.",
)


def templates() -> list[tuple[str, str]]:
    """Return a (family, text) pair for every notice and declaration of each license family."""
    return [
        (family, text)
        for family, (names, notices) in LICENSE_FAMILIES.items()
        for text in (
            *notices,
            *(
                declaration.format(name)
                for name in names
                for declaration in DECLARATION_TEMPLATES
            ),
        )
    ]


def build_mention_examples() -> list[tuple[str, str]]:
    """Return negative examples, labelled ``unknown``, that mention a license without declaring it."""
    return [
        (UNKNOWN, mention.format(name))
        for names, _ in LICENSE_FAMILIES.values()
        for name in names
        for mention in MENTION_TEMPLATES
    ]
