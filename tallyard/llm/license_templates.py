"""License detection templates: public license texts and notices, annotated with markup.

``[...]`` is optional, ``(a | b)`` lists alternatives, and ``<name:n>`` is a wildcard matching 1 to n words. Matching
ignores case, ASCII punctuation, line breaks and the style of double quotes.
"""

from dataclasses import dataclass

# Confidence that a document is under the license, by type of match.
HINT = 0.2
MENTION = 0.4
NOTICE = 0.8
FULL_TEXT = 1.0


@dataclass(frozen=True)
class Template:
    """A markup pattern with the license label and ``evidence`` score (0 to 1) assigned to its matches."""

    label: str
    evidence: float
    markup: str


MENTIONS = (
    Template("mit", MENTION, "MIT License"),
    Template("apache", MENTION, "Apache License"),
    Template("gpl", MENTION, "General Public License"),
)

_LICENSED_UNDER = "(licensed | licenced | released | distributed | published | available) under [the terms of] [the | a | an]"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this <software:3> [and associated
documentation files] [the "Software"], to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice [including the next paragraph] shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND (NONINFRINGEMENT | NON-INFRINGEMENT). IN NO
EVENT SHALL <copyright holders:12> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND <author:12> (DISCLAIMS | DISCLAIM) ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <author:12> BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: [<bullet:1>] Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. [<bullet:1>] Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
[<bullet:1>] (Neither the | The) (name | names) of <copyright holder and contributors:24> may [not] be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY <copyright holders:12> "AS IS" AND ANY (EXPRESS | EXPRESSED) OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""

_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

# GNU licenses as (label, name qualifier, version).
_GNU_LICENSES = (
    ("gpl-2.0", "", "2"),
    ("gpl-3.0", "", "3"),
    ("lgpl-2.1", "Lesser", "2.1"),
    ("lgpl-3.0", "Lesser", "3"),
    ("agpl-3.0", "Affero", "3"),
)
_GNU_NOTICE = """
under [the terms of] the GNU {kind} General Public License [as published by the Free Software Foundation] [either]
(version {version} | v{version})
"""

# Creative Commons license codes, and the full name of each element in a code.
_CREATIVE_COMMONS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_ELEMENTS = {
    "by": "Attribution",
    "nc": "(NonCommercial | Non-Commercial)",
    "nd": "(NoDerivatives | NoDerivs | No Derivatives)",
    "sa": "(ShareAlike | Share-Alike)",
}


def _creative_commons_template(code: str, version: str) -> Template:
    name = " ".join(_CC_ELEMENTS[element] for element in code.split("-"))
    return Template(
        f"cc-{code}-{version}",
        NOTICE,
        f"(CC {code} | Creative Commons {name} [License]) {version}",
    )


TEMPLATES = (
    Template("mit", FULL_TEXT, _MIT),
    Template("isc", FULL_TEXT, _ISC),
    Template("bsd-2-clause", FULL_TEXT, _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause",
        FULL_TEXT,
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    Template("unlicense", FULL_TEXT, _UNLICENSE),
    Template("mit", NOTICE, f"{_LICENSED_UNDER} MIT (License | Licence)"),
    Template(
        "apache-2.0",
        NOTICE,
        f"{_LICENSED_UNDER} Apache [License] ([Version] 2.0 | v2.0)",
    ),
    Template("mpl-2.0", NOTICE, _MOZILLA),
    Template("cc0-1.0", NOTICE, "CC0 1.0"),
    *(
        Template(label, NOTICE, _GNU_NOTICE.format(kind=kind, version=version))
        for label, kind, version in _GNU_LICENSES
    ),
    *(
        _creative_commons_template(code, version)
        for code in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
    ),
)
TEMPLATES += tuple(
    Template(label, NOTICE, f"SPDX-License-Identifier: {label}")
    for label in sorted({template.label for template in TEMPLATES})
)
# This phrase also precedes many open-source licenses, so it is only weak evidence that reuse is restricted.
TEMPLATES += (Template("rights-reserved", HINT, "All [other] rights [are] reserved"),)
