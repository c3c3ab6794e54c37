"""The built-in catalogue of licences: full texts of short licences, standard headers, and one-line notices."""

from collections.abc import Iterator
from itertools import product

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# The published text of short licences, keyed by SPDX identifier.
TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
}

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""

# The first paragraph of the standard file header for longer licences.
HEADERS = {
    "AGPL-3.0-or-later": _GNU_HEADER.format("GNU Affero General Public License", 3),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at""",
    "GPL-2.0-or-later": _GNU_HEADER.format("GNU General Public License", 2),
    "GPL-3.0-or-later": _GNU_HEADER.format("GNU General Public License", 3),
    "LGPL-3.0-or-later": _GNU_HEADER.format("GNU Lesser General Public License", 3),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}

# Licence families as (SPDX identifier prefix, full name, versions).
_FAMILIES = [
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("Apache", "Apache License", ["1.1", "2.0"]),
    ("CC-BY", "Creative Commons Attribution", ["3.0", "4.0"]),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", ["3.0", "4.0"]),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["4.0"],
    ),
    (
        "CC-BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", ["4.0"]),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
    ("CC0", "Creative Commons Zero", ["1.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("MPL", "Mozilla Public License", ["1.1", "2.0"]),
]

# The parts of a notice such as "This work is licensed under the ...".
_SUBJECTS = ["", "This work is", "This project is", "This software is"]
_VERBS = ["licensed", "released", "distributed", "available"]
_ARTICLES = ["", "the", "the terms of the"]


def known_license_texts() -> Iterator[tuple[str, str]]:
    """Yield an (SPDX identifier, text) pair for every built-in header, licence text and notice."""
    yield from HEADERS.items()
    for license_id, text in TEXTS.items():
        name = f"{license_id} License"
        for title in ("", name, f"The {name}", f"The {name} ({license_id})"):
            yield license_id, f"{title}\n{text}"
    for license_id, names in _license_names().items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for subject, verb, article, name in product(
            _SUBJECTS, _VERBS, _ARTICLES, names
        ):
            yield license_id, f"{subject} {verb} under {article} {name}"


def _license_names() -> dict[str, list[str]]:
    names = {license_id: [license_id, f"{license_id} License"] for license_id in TEXTS}
    for prefix, name, versions in _FAMILIES:
        for version in versions:
            version_variants = dict.fromkeys([version, version.removesuffix(".0")])
            full_names = [
                f"{name} {version}",
                *(f"{name}, version {variant}" for variant in version_variants),
            ]
            names[f"{prefix}-{version}"] = [
                f"{prefix} {version}",
                f"{prefix} {version} License",
                *full_names,
            ]
    return names
