"""Default license texts and notices for the license scanner."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a license. A match must contain ``key`` as a contiguous phrase.

    The key, such as a license name or version, distinguishes a short notice from similar ones.
    """

    license: str
    text: str
    key: str = ""


# Maps SPDX identifiers to the license names used in notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}

# Published text of common licenses and their standard file headers.
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {} of the License, or (at your option) any later version."""

_GNU_EDITIONS = {
    identifier: f"GNU {variant} Public License as published by the Free Software Foundation, "
    f"either version {version}"
    for identifier, variant, version in [
        ("GPL-2.0", "General", 2),
        ("GPL-3.0", "General", 3),
        ("LGPL-3.0", "Lesser General", 3),
        ("AGPL-3.0", "Affero General", 3),
    ]
}

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)

TEMPLATES = (
    Template("MIT", MIT_TEXT),
    Template("ISC", _ISC_TEXT),
    Template("BSD-2-Clause", _BSD_TWO_CLAUSES),
    Template(
        "BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}", "endorse or promote"
    ),
    Template("Apache-2.0", _APACHE_HEADER, "Apache"),
    Template("MPL-2.0", _MOZILLA_HEADER, "Mozilla"),
    Template("Unlicense", _UNLICENSE_OPENING, "unencumbered"),
    Template("All-Rights-Reserved", "All rights reserved", "All rights reserved"),
    *(
        Template(name, _GNU_HEADER.format(key), key)
        for name, key in _GNU_EDITIONS.items()
    ),
    *(
        Template(name, f"SPDX-License-Identifier: {name}", name)
        for name in _LICENSE_NAMES
    ),
    *(
        Template(
            identifier,
            f"{verb} under {name}",
            name.removeprefix("the ").removeprefix("a "),
        )
        for identifier, names in _LICENSE_NAMES.items()
        for name in names
        for verb in ("Licensed", "Released")
    ),
)
