"""Notice templates for common licenses, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    wording: str


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Keywords that make a line a candidate. No template has a long gap between them.
CUES = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "warrant",
    "liab",
    "damages",
    "redistribut",
    "software",
    "public domain",
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

# Words that negate a notice or change which license it grants. Version numbers are also decisive.
NEGATIONS = frozenset({"not", "never", "neither", "nor"})
DECISIVE_WORDS = (
    NEGATIONS
    | {"no", "non"}
    | {"apache", "mit", "isc", "bsd", "mozilla", "eclipse"}
    | {"gnu", "lesser", "affero", "gpl", "lgpl", "agpl"}
    | {"nc", "nd", "sa", "noncommercial", "noderivatives", "noderivs", "sharealike"}
)

# Published license texts and the file headers recommended by the license stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License."""
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU = """free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_COMMONS_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _build_wordings() -> dict[str, list[str]]:
    wordings = {
        "MIT": [_MIT, "under the MIT License", "under the terms of the MIT License"],
        "ISC": [_ISC, "under the ISC License"],
        "BSD-2-Clause": [_BSD, "under the BSD 2-Clause License"],
        "BSD-3-Clause": [
            f"{_BSD} {_BSD_THIRD_CLAUSE}",
            "under the BSD 3-Clause License",
        ],
        "Apache-2.0": [
            _APACHE,
            "under the Apache License, Version 2.0",
            "under the Apache License 2.0",
        ],
        "MPL-2.0": [_MOZILLA, "under the Mozilla Public License 2.0"],
        "Unlicense": [_UNLICENSE],
        "CC0-1.0": ["under CC0 1.0", "CC0 1.0 Universal"],
    }
    for code, name, versions in _GNU_LICENSES:
        for version in versions:
            short_notice = f"under the {name}, version {version}"
            wordings[f"{code}-{version}-only"] = [short_notice]
            header = _GNU.format(name=name, version=version)
            wordings[f"{code}-{version}-or-later"] = [
                header,
                f"{short_notice} or later",
            ]
    for code in _COMMONS_LICENSES:
        name = "-".join(_COMMONS_TERMS[term] for term in code.split("-"))
        wordings[f"CC-{code}-3.0"] = [f"under CC {code} 3.0"]
        wordings[f"CC-{code}-4.0"] = [
            f"under CC {code} 4.0",
            f"Creative Commons {name} 4.0",
        ]
    for license_id, variants in wordings.items():
        variants.append(f"SPDX-License-Identifier: {license_id}")
    return wordings | {ALL_RIGHTS_RESERVED: ["All rights reserved."]}


TEMPLATES = tuple(
    Template(license_id, wording)
    for license_id, variants in _build_wordings().items()
    for wording in variants
)
