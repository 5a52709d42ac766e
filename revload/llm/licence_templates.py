"""Built-in licence templates: standard texts, file headers and common one-line notices."""

from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a ``licence``, identified by SPDX id, in one of the ``CATEGORIES``."""

    licence: str
    category: str
    text: str


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "reserved")

# Maps each licence to its category, followed by the names used for it in notices.
_LICENCE_NAMES = {
    "CC0-1.0": ("public_domain", "CC0 1.0", "CC0 1.0 Universal"),
    "Unlicense": ("public_domain", "the Unlicense"),
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "CC-BY-4.0": (
        "permissive",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International",
    ),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": (
        "copyleft",
        "the GNU Lesser General Public License, version 3",
        "the LGPLv3",
    ),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3", "the GPLv3"),
    "AGPL-3.0": (
        "copyleft",
        "the GNU Affero General Public License, version 3",
        "the AGPLv3",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": ("restricted", "CC BY-NC-SA 4.0"),
    "CC-BY-NC-ND-4.0": ("restricted", "CC BY-NC-ND 4.0"),
    "All-Rights-Reserved": ("reserved",),
}

_NOTICES = (
    "licensed under {}",
    "released under {}",
    "distributed under {}",
    "available under {}",
    "under the terms of {}",
)

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""

_BSD_2 = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_BSD_3 = f"""{_BSD_2}
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""

_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at
"""

_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License,
or (at your option) any later version.
"""

_LICENCE_TEXTS = (
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _BSD_3),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "Apache License, Version 2.0, January 2004"),
    ("MPL-2.0", _MPL),
    ("LGPL-2.1", _GNU.format("Lesser General", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General", "3")),
    ("GPL-2.0", _GNU.format("General", "2")),
    ("GPL-3.0", _GNU.format("General", "3")),
    ("AGPL-3.0", _GNU.format("Affero General", "3")),
    ("All-Rights-Reserved", "All rights reserved."),
    ("All-Rights-Reserved", "Alle Rechte vorbehalten."),
    ("All-Rights-Reserved", "Tous droits réservés."),
    ("All-Rights-Reserved", "Todos los derechos reservados."),
)

TEMPLATES = (
    *(
        Template(licence, _LICENCE_NAMES[licence][0], text)
        for licence, text in _LICENCE_TEXTS
    ),
    *(
        Template(licence, category, text)
        for licence, (category, *names) in _LICENCE_NAMES.items()
        if names
        for text in (
            f"SPDX-License-Identifier: {licence}",
            *(notice.format(name) for name in names for notice in _NOTICES),
        )
    ),
)


def read_templates(directory: str, category: str) -> list[Template]:
    """Load templates of one category from a local directory of ``<licence>.txt`` files."""
    paths = sorted(Path(directory).glob("*.txt"))
    return [
        Template(path.stem, category, path.read_text(encoding="utf-8"))
        for path in paths
    ]
