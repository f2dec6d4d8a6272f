"""Signatures by which licences are recognised in text.

All patterns are regular expressions over plain text: lower-case words with
one blank between them and no punctuation, so version 2.0 reads ``2 0``. The
first word of a pattern is its keyword: it has to be literal, and should be
rare, since every place where it stands is looked at. Rules rank in the order
of this file: notices, then names with a version, then bare names.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: Sentences that only one kind of licence text has. A tag such as
#: "SPDX-License-Identifier: MIT" is derived below for every label.
NOTICES = """
mit          | permission is hereby granted free of charge to any person obtaining a copy
mit          | copyright notice and this permission notice shall be included
isc          | permission to use copy modify and (or )?distribute this software for any purpose with or without fee
bsd          | redistribution and use in source and binary forms with or without modification
bsd-3-clause | endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | advertising materials mentioning features or use of this software must display
apache-2.0   | licensed under the apache licen[cs]e version 2
apache-2.0   | required by applicable law or agreed to in writing software distributed under the licen[cs]e
gpl          | redistribute it and or modify it under the terms of the gnu general public licen[cs]e
gpl          | permitted to copy and distribute verbatim copies of this licen[cs]e document
mpl-2.0      | source code form is subject to the terms of the mozilla public licen[cs]e v 2
unlicense    | unencumbered software released into the public domain
wtfpl        | fuck you want to public licen[cs]e
zlib         | altered source versions must be plainly marked as such
bsl-1.0      | permission is hereby granted free of charge to any person or organization obtaining
cc0          | waived all copyright and related
"""

#: Names that come with a version: label | ways to write the name | versions.
VERSIONED = """
agpl     | gnu affero general public licen[cs]e; affero general public licen[cs]e; affero gpl; gnu agpl; agpl | 1 3
lgpl     | gnu lesser general public licen[cs]e; gnu library general public licen[cs]e; lesser general public licen[cs]e; gnu lgpl; lgpl | 2 2.1 3
gpl      | gnu general public licen[cs]e; general public licen[cs]e; gnu public licen[cs]e; gnu gpl; gpl | 1 2 3
gfdl     | gnu free documentation licen[cs]e; free documentation licen[cs]e; gnu fdl; gfdl | 1.1 1.2 1.3
apache   | apache software licen[cs]e; apache public licen[cs]e; apache licen[cs]e; apache | 1 1.1 2
mpl      | mozilla public licen[cs]e; mpl | 1 1.1 2
epl      | eclipse public licen[cs]e; epl | 1 2
cpl      | common public licen[cs]e | 1
ipl      | ibm public licen[cs]e | 1
cddl     | common development and distribution licen[cs]e; cddl | 1 1.1
eupl     | european union public licen[cs]e; eupl | 1 1.1 1.2
osl      | open software licen[cs]e | 1 1.1 2 2.1 3
afl      | academic free licen[cs]e | 1.1 1.2 2 2.1 3
artistic | perl artistic licen[cs]e; artistic licen[cs]e | 1 2
ofl      | sil open font licen[cs]e; open font licen[cs]e | 1 1.1
lppl     | latex project public licen[cs]e; lppl | 1 1.1 1.2 1.3
psf      | python software foundation licen[cs]e; psf licen[cs]e | 2
php      | php licen[cs]e | 3 3.1
zpl      | zope public licen[cs]e | 1.1 2 2.1
bsl      | boost software licen[cs]e | 1
busl     | business source licen[cs]e | 1.1
sspl     | server side public licen[cs]e; sspl | 1
cecill   | cecill free software licen[cs]e; cecill | 1 1.1 2 2.1
ms-pl    | microsoft public licen[cs]e | 1
ms-rl    | microsoft reciprocal licen[cs]e | 1
ncsa     | university of illinois ncsa open source licen[cs]e | 1
odbl     | open database licen[cs]e; open data commons open database licen[cs]e; odbl | 1
odc-by   | open data commons attribution licen[cs]e | 1
pddl     | public domain dedication and licen[cs]e; pddl | 1
cc0      | creative commons zero; creative commons cc0; cc0 | 1
cc-by-nc-nd | creative commons attribution non ?commercial no ?deriv(atives|s); cc by nc nd | 1 2 2.5 3 4
cc-by-nc-sa | creative commons attribution non ?commercial share ?alike; cc by nc sa | 1 2 2.5 3 4
cc-by-nc | creative commons attribution non ?commercial; cc by nc | 1 2 2.5 3 4
cc-by-nd | creative commons attribution no ?deriv(atives|s); cc by nd | 1 2 2.5 3 4
cc-by-sa | creative commons attribution share ?alike; cc by sa | 1 2 2.5 3 4
cc-by    | creative commons attribution; cc by | 1 2 2.5 3 4
"""

#: Names without a version: label | ways to write the name.
NAMES = """
mit          | mit licen[cs]ed?; expat licen[cs]e; mit x11 licen[cs]e; mit style licen[cs]e
x11          | x11 licen[cs]e
isc          | isc licen[cs]ed?
bsd-2-clause | bsd 2 clause; 2 clause bsd; simplified bsd licen[cs]e; freebsd licen[cs]e; two clause bsd
bsd-3-clause | bsd 3 clause; 3 clause bsd; new bsd licen[cs]e; modified bsd licen[cs]e; revised bsd licen[cs]e; three clause bsd
bsd-4-clause | bsd 4 clause; 4 clause bsd; original bsd licen[cs]e; four clause bsd
bsd-0-clause | bsd zero clause; zero clause bsd; 0bsd
bsd          | bsd licen[cs]ed?; bsd style licen[cs]e; berkeley software distribution licen[cs]e
zlib         | zlib licen[cs]e; zlib libpng licen[cs]e
libpng       | libpng licen[cs]e
unlicense    | unlicense
wtfpl        | wtfpl
beerware     | beerware licen[cs]e; beer ware licen[cs]e
curl         | curl licen[cs]e
openssl      | openssl licen[cs]e
postgresql   | postgresql licen[cs]e
ruby         | ruby licen[cs]e
vim          | vim licen[cs]e
sleepycat    | sleepycat licen[cs]e
json         | json licen[cs]e
ijg          | independent jpeg group licen[cs]e
unicode      | unicode licen[cs]e agreement
w3c          | w3c software notice; w3c software licen[cs]e
creative-commons | creative commons licen[cs]e; creative commons
public-domain | public domain dedication; released into the public domain; dedicated to the public domain
proprietary  | proprietary and confidential; proprietary licen[cs]e
"""

#: Phrases that are counted wherever they stand, whatever else is found there.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: How sure a finding is, by the kind of rule.
SURE, LIKELY, NAMED = 1.0, 0.9, 0.7


@dataclass(frozen=True)
class Rule:
    label: str
    pattern: str
    score: float
    phrase: bool = False

    @property
    def keyword(self) -> str:
        return re.match("[0-9a-z]+", self.pattern)[0]


def _table(text: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split("|", 1)] for line in text.strip().splitlines()]


def _words(version: str) -> str:
    """A version as words: ``2`` also reads ``2 0``, ``2.1`` only ``2 1``."""
    major, _, minor = version.partition(".")
    return f"{major} {minor}" if minor else f"{major}( 0)?"


def build_rules() -> list[Rule]:
    """All rules, best first."""
    versioned = []
    for label, rest in _table(VERSIONED):
        names, versions = rest.rsplit("|", 1)
        full = [(f"{label}-{v if '.' in v else v + '.0'}", _words(v)) for v in versions.split()]
        versioned.append((label, [name.strip() for name in names.split(";")], full))
    named = [(label, [name.strip() for name in names.split(";")]) for label, names in _table(NAMES)]

    rules = [Rule(label, pattern, SURE) for label, pattern in _table(NOTICES)]
    tag = "spdx license identifier "
    for label, _, full in versioned:
        rules += [Rule(exact, f"{tag}{label.replace('-', ' ')} {words}", SURE) for exact, words in full]
    rules += [Rule(label, tag + label.replace("-", " "), SURE) for label, _ in named]
    for _, names, full in versioned:
        # Longer versions first, so that 2.1 is never read as 2.
        for exact, words in sorted(full, key=lambda one: -len(one[0])):
            for name in names:
                rules.append(Rule(exact, f"{name}( licen[cs]e)?( version| v)? {words}( international| unported)?( or( any)? later)?", LIKELY))
                rules.append(Rule(exact, f"{name}( licen[cs]e)? v{words}", LIKELY))
                if " " not in name:
                    rules.append(Rule(exact, f"{name}v{words}", LIKELY))
    for label, names, _ in versioned:
        # One common word is no name by itself.
        rules += [Rule(label, name, NAMED) for name in names if name != "apache"]
    rules += [Rule(label, name, NAMED) for label, names in named for name in names]
    return rules + [Rule(label, phrase, NAMED, phrase=True) for phrase, label in PHRASES.items()]
