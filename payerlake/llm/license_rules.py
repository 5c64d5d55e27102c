"""Sentences and names by which licences are known, and the rules that join them.

Everything stands in normal form: lower case, words and numbers only, "license" in
its American spelling. Sentences are those of the licences' own texts.
"""

from __future__ import annotations

from itertools import product

# Identifier, and the sentences that stand for it.
TEXTS = {
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    ],
    "mit-condition": [
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        "the above copyright notice and this permission notice including the next paragraph shall be included in all copies or substantial portions of the software",
    ],
    "bsd-grant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ],
    "bsd-source": [
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer and",
    ],
    "bsd-binary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution and",
    ],
    "bsd-advertising": ["all advertising materials mentioning features or use of this software must display the following acknowledgement", "all advertising materials mentioning features or use of this software must display the following acknowledgment"],
    "isc-text": [
        f"permission to use copy modify {both} distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies" for both in ("and or", "and")
    ],
    "0bsd-text": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "zlib-text": [
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    ],
    "boost-1-text": [
        "boost software license version 1 0 august 17th 2003",
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the software and to prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all subject to the following",
    ],
    "unlicense-text": [
        "this is free and unencumbered software released into the public domain",
        "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary for any purpose commercial or non commercial and by any means",
    ],
    "apache-2-text": [
        "apache license version 2 0 january 2004 http www apache org licenses",
        "apache license version 2 0 january 2004 https www apache org licenses",
        "license shall mean the terms and conditions for use reproduction and distribution as defined by sections 1 through 9 of this document",
    ],
    "gpl-1-text": [
        "gnu general public license version 1 february 1989",
        "this license agreement applies to any program or other work which contains a notice placed by the copyright holder saying it may be distributed under the terms of this general public license",
    ],
    "gpl-2-text": [
        "gnu general public license version 2 june 1991",
        "this license applies to any program or other work which contains a notice placed by the copyright holder saying it may be distributed under the terms of this general public license",
    ],
    "gpl-3-text": ["gnu general public license version 3 29 june 2007", "this license refers to version 3 of the gnu general public license"],
    "agpl-3-text": ["gnu affero general public license version 3 19 november 2007", "this license refers to version 3 of the gnu affero general public license"],
    "lgpl-2-text": [
        "gnu library general public license version 2 june 1991",
        "this license agreement applies to any software library which contains a notice placed by the copyright holder or other authorized party saying it may be distributed under the terms of this library general public license also called this license",
    ],
    "lgpl-2-1-text": [
        "gnu lesser general public license version 2 1 february 1999",
        "this license agreement applies to any software library or other program which contains a notice placed by the copyright holder or other authorized party saying it may be distributed under the terms of this lesser general public license also called this license",
    ],
    "lgpl-3-text": [
        "gnu lesser general public license version 3 29 june 2007",
        "as used herein this license refers to version 3 of the gnu lesser general public license and the gnu gpl refers to version 3 of the gnu general public license",
    ],
    "gfdl-1-2-text": ["gnu free documentation license version 1 2 november 2002"],
    "gfdl-1-3-text": ["gnu free documentation license version 1 3 3 november 2008"],
    "mpl-1-1-text": ["mozilla public license version 1 1"],
    "mpl-2-text": [
        "mozilla public license version 2 0",
        "covered software means source code form to which the initial contributor has attached the notice in exhibit a the executable form of such source code form and modifications of such source code form in each case including portions thereof",
    ],
    "epl-1-text": ["eclipse public license v 1 0"],
    "epl-2-text": ["eclipse public license v 2 0"],
    "artistic-1-text": [
        "the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control over the development of the package while giving the users of the package the right to use and distribute the package in a more or less customary fashion plus the right to make reasonable modifications",
    ],
    "ofl-1-1-text": ["sil open font license version 1 1 26 february 2007"],
    "wtfpl-text": ["do what the fuck you want to public license version 2 december 2004", "you just do what the fuck you want to"],
    "cc0-1-text": [
        "certain owners wish to permanently relinquish those rights to a work for the purpose of contributing to a commons of creative cultural and scientific works commons that the public can reliably and without fear of later claims of infringement build upon modify incorporate in other works reuse and redistribute as freely as possible in any form whatsoever and for any purposes including without limitation commercial purposes",
    ],
}
CC_TITLES = {"by": "attribution", "by sa": "attribution sharealike", "by nc": "attribution noncommercial", "by nd": "attribution noderivatives", "by nc sa": "attribution noncommercial sharealike", "by nc nd": "attribution noncommercial noderivatives"}
for _parts, _title in CC_TITLES.items():
    TEXTS[f"cc-{_parts.replace(' ', '-')}-4-text"] = [
        f"by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons {_title} 4 0 international public license public license"
    ]

# Versions that a sentence of their own adds to a notice: "...; either version 2 of the License, or any later version."
GNU_VERSIONS = {"gpl": ("1", "2", "3"), "lgpl": ("2", "2 1", "3"), "agpl": ("3",)}
for _version in ("1", "2", "2 1", "3"):
    _id = f"version-{_version.replace(' ', '-')}"
    _named = [f"version {_version}", f"version {_version} of the license"]
    TEXTS[_id] = _named
    TEXTS[f"{_id}-later"] = [f"{start}{v} {end}" for start in ("", "either ") for v in _named for end in ("or at your option any later version", "or any later version", "or later")]

SENTENCES = {sentence: name for name, sentences in TEXTS.items() for sentence in sentences}

# What a notice calls a licence, after SHORTER has been applied.
NAMES = {
    "mit": "MIT", "expat": "MIT", "mit expat": "MIT", "expat mit": "MIT", "mit mit": "MIT", "x11": "X11",
    "apache 2": "Apache-2.0", "apache": "Apache-2.0", "asl 2": "Apache-2.0", "apache 1 1": "Apache-1.1",
    "bsd 3": "BSD-3-Clause", "3 bsd": "BSD-3-Clause", "new bsd": "BSD-3-Clause", "modified bsd": "BSD-3-Clause", "revised bsd": "BSD-3-Clause", "bsd 3 new or revised": "BSD-3-Clause",
    "bsd 2": "BSD-2-Clause", "2 bsd": "BSD-2-Clause", "simplified bsd": "BSD-2-Clause", "freebsd": "BSD-2-Clause", "bsd 2 simplified": "BSD-2-Clause",
    "bsd 4": "BSD-4-Clause", "4 bsd": "BSD-4-Clause", "original bsd": "BSD-4-Clause", "0bsd": "0BSD", "bsd 0": "0BSD", "zero bsd": "0BSD", "bsd": "LicenseRef-BSD",
    "isc": "ISC", "zlib": "Zlib", "zlib libpng": "Zlib", "boost": "BSL-1.0", "boost 1": "BSL-1.0", "bsl 1": "BSL-1.0", "unlicense": "Unlicense", "wtfpl": "WTFPL",
    "mpl 2": "MPL-2.0", "mpl 1 1": "MPL-1.1", "mpl": "LicenseRef-MPL", "epl 2": "EPL-2.0", "epl 1": "EPL-1.0", "eupl 1 2": "EUPL-1.2", "eupl 1 1": "EUPL-1.1",
    "artistic 2": "Artistic-2.0", "artistic": "Artistic-1.0", "artistic 1": "Artistic-1.0", "psf": "PSF-2.0", "psf 2": "PSF-2.0",
    "ofl": "OFL-1.1", "ofl 1 1": "OFL-1.1", "sil ofl": "OFL-1.1", "sil ofl 1 1": "OFL-1.1", "cc0": "CC0-1.0", "cc0 1": "CC0-1.0",
    "gfdl": "GFDL-1.1-or-later", "gpl": "GPL-1.0-or-later", "lgpl": "LGPL-2.0-or-later", "agpl": "AGPL-1.0-or-later",
}


def _dotted(version: str) -> str:
    return version.replace(" ", ".") if " " in version else f"{version}.0"


for _family, _versions in {**GNU_VERSIONS, "gfdl": ("1 1", "1 2", "1 3")}.items():
    for _version in _versions:
        NAMES[f"{_family} {_version}"] = f"{_family.upper()}-{_dotted(_version)}-only"
        NAMES[f"{_family} {_version} later"] = f"{_family.upper()}-{_dotted(_version)}-or-later"
for _parts, _version in product(CC_TITLES, ("1", "2", "2 5", "3", "4", "")):
    _spdx = _parts.upper().replace(" ", "-")
    NAMES[f"cc {_parts} {_version}".strip()] = f"CC-{_spdx}-{_dotted(_version)}" if _version else f"LicenseRef-CC-{_spdx}"

# Replacements, in this order, that bring the wordings of a licence's name to one.
SHORTER = [
    (r"\bor (?:at your option )?(?:any )?(?:later|newer)(?: versions?)?\b", "later"),
    (r"\b(?:as )?published by the free software foundation\b", ""),
    (r"\bcreative commons zero\b|\bcc zero\b|\bcreative commons cc0\b", "cc0"),
    (r"\bcreative commons\b(?: cc\b)?", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s?(?: works)?\b", "nd"),
    (r"\b(?:lesser|library) (?:general public|gpl)\b", "lgpl"),
    (r"\baffero (?:general public|gpl)\b", "agpl"),
    (r"\bgeneral public\b", "gpl"),
    (r"\bfree documentation\b|\bfdl\b", "gfdl"),
    (r"\bmozilla public\b", "mpl"),
    (r"\beclipse public\b", "epl"),
    (r"\beuropean union public\b", "eupl"),
    (r"\bopen font\b", "ofl"),
    (r"\bpython software foundation\b", "psf"),
    (r"\btwo (?=clause)", "2 "),
    (r"\bthree (?=clause)", "3 "),
    (r"(?<=gpl|apache|mpl|epl|\b)v ?(?=\d)|(?<=gpl)(?=\d)", " "),
    (r"\b(?:the|an?|of|either|licenses?|version|software|foundation|public|open source|international|unported|generic|universal|dedication|domain|gnu|only|clause|style|terms|conditions)\b", " "),
    (r"(?<=\d) +0\b", ""),
    (r" +", " "),
]


def _rules() -> list[tuple[tuple[str, ...], str]]:
    """Sequences of identifiers and the licence each means, the most exact first."""
    rules = [(("mit-grant", "mit-condition"), "MIT")]
    bsd = ("bsd-grant", "bsd-source", "bsd-binary")
    rules += [((*bsd, "bsd-advertising", "bsd-endorsement"), "BSD-4-Clause"), ((*bsd, "bsd-endorsement"), "BSD-3-Clause"), (bsd, "BSD-2-Clause")]
    for family, versions in GNU_VERSIONS.items():
        for version in versions:
            dashed, name = version.replace(" ", "-"), f"{family.upper()}-{_dotted(version)}"
            text = f"{family}-{dashed}-text"
            # The texts end with a sample notice, which says nothing about the work at hand.
            rules += [((text, f"{family}-{dashed}-later-notice"), f"{name}-only"), ((text, f"{family}-notice", f"version-{dashed}-later"), f"{name}-only"), ((text,), f"{name}-only")]
            rules += [((f"{family}-notice", f"version-{dashed}-later"), f"{name}-or-later"), ((f"{family}-notice", f"version-{dashed}"), f"{name}-only")]
    for minor in (2, 3):
        rules += [((f"gfdl-1-{minor}-text", f"gfdl-1-{minor}-later-notice"), f"GFDL-1.{minor}-only"), ((f"gfdl-1-{minor}-text",), f"GFDL-1.{minor}-only")]
    whole = {"isc": "ISC", "0bsd": "0BSD", "zlib": "Zlib", "boost-1": "BSL-1.0", "unlicense": "Unlicense", "wtfpl": "WTFPL", "apache-2": "Apache-2.0", "mpl-1-1": "MPL-1.1", "mpl-2": "MPL-2.0"}
    whole |= {"epl-1": "EPL-1.0", "epl-2": "EPL-2.0", "artistic-1": "Artistic-1.0", "ofl-1-1": "OFL-1.1", "cc0-1": "CC0-1.0"}
    whole |= {f"cc-{p.replace(' ', '-')}-4": NAMES[f"cc {p} 4"] for p in CC_TITLES}
    rules += [((f"{text}-text",), name) for text, name in whole.items()]
    return rules + [((f"{name.replace(' ', '-')}-notice",), spdx) for name, spdx in NAMES.items()]


# Tried in this order; sentences that a rule has used are not used again.
RULES = _rules()
