"""Signature rules for licence detection: one line per licence, several regular expressions each.

A line gives the label, the licence's names in prose, and its short identifiers. ``rules`` turns
every line into ordered signatures, from the surest form to the loosest: an SPDX tag, a grant
("licensed under ..."), the address of the licence text, and the bare name beside the word
"license". Patterns match lower-cased text.
"""

from __future__ import annotations

from typing import NamedTuple

#: label | names in prose | short identifiers (both regular expressions)
LICENSES = r"""
mit | mit(?: license| licence|/x11)|expat license | mit
mit-0 | mit no attribution(?: license)? | mit-0
apache-1.1 | apache(?: software)? license,? (?:version |v)?1\.1 | apache-1\.1
apache-2.0 | apache(?: software)? license,? (?:version |v)?2(?:\.0)?|apache 2(?:\.0)?(?: license)? | apache-2\.0
apache | apache(?: software)? license | apache
gpl-1.0 | (?:gnu )?(?:general public license|gpl),? ?(?:version |v)1(?:\.0)? | gpl-1\.0(?:-only|-or-later|\+)?
gpl-2.0 | (?:gnu )?(?:general public license|gpl),? ?(?:version |v)2(?:\.0)? | gpl-2\.0(?:-only|-or-later|\+)?
gpl-3.0 | (?:gnu )?(?:general public license|gpl),? ?(?:version |v)3(?:\.0)? | gpl-3\.0(?:-only|-or-later|\+)?
gpl | (?:gnu )?general public license|gnu gpl | gpl
lgpl-2.0 | (?:gnu )?(?:library general public license|lgpl),? ?(?:version |v)2(?:\.0)? | lgpl-2\.0(?:-only|-or-later|\+)?
lgpl-2.1 | (?:gnu )?(?:lesser general public license|lgpl),? ?(?:version |v)2\.1 | lgpl-2\.1(?:-only|-or-later|\+)?
lgpl-3.0 | (?:gnu )?(?:lesser general public license|lgpl),? ?(?:version |v)3(?:\.0)? | lgpl-3\.0(?:-only|-or-later|\+)?
lgpl | (?:gnu )?(?:lesser|library) general public license|gnu lgpl | lgpl
agpl-3.0 | (?:gnu )?(?:affero general public license|agpl),? ?(?:version |v)3(?:\.0)? | agpl-3\.0(?:-only|-or-later|\+)?
agpl | (?:gnu )?affero general public license|gnu agpl | agpl
gfdl | (?:gnu )?free documentation license | gfdl-1\.[123](?:-only|-or-later)?
bsd-2-clause | (?:simplified|freebsd|2-clause|two-clause) bsd(?: license)?|bsd (?:2-clause|two-clause)(?: license)? | bsd-2-clause
bsd-3-clause | (?:new|revised|modified|3-clause|three-clause) bsd(?: license)?|bsd (?:3-clause|three-clause)(?: license)? | bsd-3-clause
bsd-4-clause | (?:original|4-clause|four-clause) bsd(?: license)?|bsd (?:4-clause|four-clause)(?: license)? | bsd-4-clause
bsd | bsd(?:-style)? license | bsd
0bsd | (?:zero-clause|free public) bsd(?: license)?|free public license 1\.0\.0 | 0bsd
isc | isc license | isc
mpl-1.1 | mozilla public license,? (?:version |v)?1\.1|mpl 1\.1 | mpl-1\.1
mpl-2.0 | mozilla public license,? (?:version |v)?2(?:\.0)?|mpl 2(?:\.0)? | mpl-2\.0
mpl | mozilla public license | mpl
epl-1.0 | eclipse public license,? (?:version |v|- v ?)?1(?:\.0)?|epl 1(?:\.0)? | epl-1\.0
epl-2.0 | eclipse public license,? (?:version |v|- v ?)?2(?:\.0)?|epl 2(?:\.0)? | epl-2\.0
epl | eclipse public license | epl
cddl-1.0 | common development and distribution license(?:,? (?:version |v)?1(?:\.0)?)? | cddl-1\.[01]
cpl-1.0 | common public license(?:,? (?:version |v)?1(?:\.0)?)? | cpl-1\.0
eupl-1.1 | european union public licen[cs]e,? (?:version |v)?\.?1\.1 | eupl-1\.1
eupl-1.2 | european union public licen[cs]e,? (?:version |v)?\.?1\.2 | eupl-1\.2
eupl | european union public licen[cs]e | eupl
ms-pl | microsoft public license | ms-pl
ms-rl | microsoft reciprocal license | ms-rl
artistic-1.0 | artistic license,? (?:version |v)?1(?:\.0)? | artistic-1\.0(?:-perl|-cl8)?
artistic-2.0 | artistic license,? (?:version |v)?2(?:\.0)? | artistic-2\.0
artistic | (?:perl )?artistic license | artistic
bsl-1.0 | boost software license(?:,? -? ?(?:version |v)?1(?:\.0)?)? | bsl-1\.0
busl-1.1 | business source license(?:,? (?:version |v)?1\.1)? | busl-1\.1
sspl-1.0 | server side public license(?:,? (?:version |v)?1)? | sspl-1\.0
elastic-2.0 | elastic license(?:,? (?:version |v)?2(?:\.0)?)? | elastic-2\.0
zlib | zlib(?:/libpng)? license | zlib
libpng | libpng license | libpng(?:-2\.0)?
unlicense | the unlicense | unlicense
wtfpl | do what the fuck you want to public license|wtfpl license | wtfpl
python-2.0 | python (?:software foundation )?license(?:,? (?:version |v)?2)?|psf license | (?:python|psf)-2\.0
php-3.01 | php license(?:,? (?:version |v)?3(?:\.01?)?)? | php-3\.01?
ruby | ruby license | ruby
openssl | openssl license | openssl
postgresql | postgresql license | postgresql
ncsa | university of illinois/ncsa open source license|ncsa license | ncsa
ofl-1.1 | sil open font license(?:,? (?:version |v)?1\.[01])? | ofl-1\.[01]
odbl-1.0 | open database license|open data commons open database license | odbl-1\.0
odc-by-1.0 | open data commons attribution license | odc-by-1\.0
pddl-1.0 | public domain dedication and license | pddl-1\.0
afl-3.0 | academic free license(?:,? (?:version |v)?[123](?:\.\d)?)? | afl-[123]\.\d
osl-3.0 | open software license(?:,? (?:version |v)?[123](?:\.\d)?)? | osl-[123]\.\d
upl-1.0 | universal permissive license(?:,? (?:version |v)?1(?:\.0)?)? | upl-1\.0
cecill | cecill(?:-[bc])?(?: free software)? license(?: agreement)? | cecill(?:-[bc]|-[12]\.[01])?
vim | vim license | vim
x11 | x11 license | x11
w3c | w3c software (?:notice and )?license | w3c(?:-\d+)?
unicode | unicode(?:, inc\.)? license(?: agreement)? | unicode-(?:dfs-\d+|3\.0|tou)
tcl | tcl/tk license | tcl
beerware | beer-?ware license | beerware
json | json license | json
mulan-psl-2.0 | mulan permissive software license(?:,? (?:version |v)?2)? | mulanpsl-2\.0
cc0-1.0 | cc0(?:[-\s]1\.0)?(?: universal)?(?: license)?|creative commons zero(?: v?1\.0)? | cc0-1\.0
cc-by-nc-nd | (?:cc|creative commons)[-\s](?:by-nc-nd|attribution-noncommercial-noderiv(?:ative)?s)(?:[-\s]\d\.\d)? | cc-by-nc-nd-\d\.\d
cc-by-nc-sa | (?:cc|creative commons)[-\s](?:by-nc-sa|attribution-noncommercial-sharealike)(?:[-\s]\d\.\d)? | cc-by-nc-sa-\d\.\d
cc-by-nc | (?:cc|creative commons)[-\s](?:by-nc|attribution-noncommercial)(?:[-\s]\d\.\d)? | cc-by-nc-\d\.\d
cc-by-nd | (?:cc|creative commons)[-\s](?:by-nd|attribution-noderiv(?:ative)?s)(?:[-\s]\d\.\d)? | cc-by-nd-\d\.\d
cc-by-sa | (?:cc|creative commons)[-\s](?:by-sa|attribution-sharealike)(?:[-\s]\d\.\d)? | cc-by-sa-\d\.\d
cc-by | (?:cc|creative commons)[-\s](?:by|attribution)(?:[-\s]\d\.\d)? | cc-by-\d\.\d
public-domain | (?:the )?public domain | public-domain
"""

#: Addresses of licence texts that are not found by the licence's identifier.
ADDRESSES = {
    "apache-2.0": r"apache\.org/licenses/license-2\.0",
    "gpl": r"gnu\.org/(?:licenses|copyleft)/gpl",
    "lgpl": r"gnu\.org/(?:licenses|copyleft)/lesser",
    "agpl": r"gnu\.org/licenses/agpl",
    "mpl-2.0": r"mozilla\.org/(?:en-us/)?mpl/2\.0",
    "cc0-1.0": r"creativecommons\.org/publicdomain/zero/1\.0",
    "cc-by-nc-nd": r"creativecommons\.org/licenses/by-nc-nd/\d\.\d",
    "cc-by-nc-sa": r"creativecommons\.org/licenses/by-nc-sa/\d\.\d",
    "cc-by-nc": r"creativecommons\.org/licenses/by-nc/\d\.\d",
    "cc-by-nd": r"creativecommons\.org/licenses/by-nd/\d\.\d",
    "cc-by-sa": r"creativecommons\.org/licenses/by-sa/\d\.\d",
    "cc-by": r"creativecommons\.org/licenses/by/\d\.\d",
    "boost": r"boost\.org/license_1_0",
    "wtfpl": r"wtfpl\.net",
    "unlicense": r"unlicense\.org",
}

#: Opening words of licence texts, which name no licence themselves.
TEXTS = {
    "mit": r"permission is hereby granted, free of charge, to any person obtaining a copy",
    "isc": r"permission to use, copy, modify, and/or distribute this software for any purpose",
    "bsd": r"redistribution and use in source and binary forms, with or without modification, are permitted",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "gpl": r"this program is free software[:;] you can redistribute it and/or modify",
    "zlib": r"this software is provided 'as-is', without any express or implied warranty",
}


#: Licences whose short name is also that of a program or format: a grant must say "license" with it.
OTHER_MEANINGS = {"ruby", "openssl", "postgresql", "vim", "x11", "w3c", "unicode", "tcl", "json"}


class Rule(NamedTuple):
    """A signature: ``keyword``, or one of several parted by ``|``, must occur in the text for ``pattern`` to be tried at all."""

    label: str
    keyword: str
    pattern: str
    confidence: float


def rules() -> list[Rule]:
    """Every signature, in order of priority: an earlier rule wins where two overlap."""
    lines = [[part.strip() for part in line.split(" | ")] for line in LICENSES.strip().splitlines()]
    space = r"(?:[\s*#/]+)"
    names = [(label, name.replace(" ", space), short) for label, name, short in lines]
    found = [
        Rule(label, "spdx", rf"spdx-license-identifier:\s*\(?(?:{short})(?![\w.+-])", 1.0) for label, _, short in names
    ]
    found += [Rule(label, "permi" if "permi" in text else "software", text.replace(" ", space), 0.98) for label, text in TEXTS.items()]
    found += [Rule(label, ".", address, 0.95) for label, address in ADDRESSES.items()]
    found += [Rule(label, "licenses/", rf"(?:opensource|spdx)\.org/licenses/(?:{short})(?![\w.+-])", 0.95) for label, _, short in names]
    verb = r"(?:licen[cs]ed|released|distributed|available|published|covered|dedicated)"
    article = rf"(?:{space}(?:the|a|an))?(?:{space}terms{space}of(?:{space}the)?)?"
    # "Released by" names a person unless a Creative Commons licence follows.
    link = lambda label: "under|to|into|by" if label.startswith("cc") else "under|to|into"
    found += [
        Rule(label, "ed|available", rf"\b{verb}{space}(?:{link(label)}){article}{space}(?:{name if label in OTHER_MEANINGS else f'{name}|{short}'})(?![\w+-])", 0.9)
        for label, name, short in names
    ]
    found += [Rule(label, "licen", rf"(?<![\w-])(?:{name})(?![\w+-])", 0.7) for label, name, _ in names if "licen" in name]
    return [*found, Rule("proprietary", "rights", rf"\ball{space}rights{space}reserved\b", 0.7)]
