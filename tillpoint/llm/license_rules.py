"""Signatures of licenses, strongest kind first, and within a kind in the order in which they are tried.

A line is a label and a regular expression over words: small letters A to Z, digits and letters of
other alphabets, with one space between them (``GPL-2.0+`` reads ``gpl 2 0``).  The first word is
plain: only places with that word are looked at.  An expression ends at the end of a word and spans
at most ``SPAN`` words.
"""

from __future__ import annotations

import re

SPAN = 24

# passages of license texts and of the notices that their authors ask for
NOTICES = r"""
mit: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
bsl-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
isc: permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted
0bsd: permission to use copy modify and or distribute this software for any purpose with or without fee is granted
hpnd: permission to use copy modify and distribute this software and its documentation for any purpose
ofl-1.1: permission is hereby granted free of charge to any person obtaining a copy of the font software
gfdl: permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
bsd: redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause: neither the names? of (\S+ ){1,12}nor the names? of (its|the) contributors
bsd-4-clause: all advertising materials mentioning features or use of this software must display the following acknowledgement
zlib: altered source versions must be plainly marked as such
unlicense: unencumbered software released into the public domain
cc0-1.0: waived all copyright and related or neighboring rights
agpl: redistribute it and or modify it under the terms of the gnu affero general public license
lgpl: redistribute it and or modify it under the terms of the gnu (lesser|library) general public license
gpl: redistribute it and or modify it under the terms of the gnu general public license
apache-2.0: licensed under the apache license version 2( 0)?
mpl-2.0: subject to the terms of the mozilla public license v 2 0
mpl-1.1: subject to the mozilla public license version 1 1
epl-2.0: terms of the eclipse public license v? ?2( 0)?
epl-1.0: terms of the eclipse public license v? ?1( 0)?
cddl: subject to the terms of the common development and distribution license
ecl-2.0: licensed under the educational community license version 2( 0)?
wtfpl: everyone is permitted to copy and distribute verbatim or modified copies of this license document
gpl: everyone is permitted to copy and distribute verbatim copies of this license document
postgresql: permission to use copy modify and distribute this software and its documentation for any purpose without fee
artistic: intent of this document is to state the conditions under which a package may be copied
proprietary: unauthorized copying of (this|these) (\S+ ){1,4}via any medium is strictly prohibited
proprietary: proprietary and confidential
"""

# names with a version or variant
VERSIONS = r"""
agpl-3.0: gnu affero general public license (version |v )?v?3( 0)?
agpl-1.0: affero general public license (version |v )?v?1( 0)?
lgpl-3.0: gnu lesser general public license (version |v )?v?3( 0)?
lgpl-2.1: gnu lesser general public license (version |v )?v?2 1
lgpl-2.0: gnu library general public license (version |v )?v?2( 0)?
gpl-3.0: gnu general public license (as published by the free software foundation )?(either )?(version |v )?v?3( 0)?
gpl-2.0: gnu general public license (as published by the free software foundation )?(either )?(version |v )?v?2( 0)?
gpl-1.0: gnu general public license (as published by the free software foundation )?(either )?(version |v )?v?1( 0)?
gpl-3.0: gnu gpl (version |v )?v?3( 0)?
gpl-2.0: gnu gpl (version |v )?v?2( 0)?
lgpl-3.0: gnu lgpl (version |v )?v?3( 0)?
lgpl-2.1: gnu lgpl (version |v )?v?2 1
gfdl-1.3: gnu free documentation license (version |v )?1 3
gfdl-1.2: gnu free documentation license (version |v )?1 2
gfdl-1.1: gnu free documentation license (version |v )?1 1
gpl-3.0: gpl (version |v )?v?3( 0)?
gpl-2.0: gpl (version |v )?v?2( 0)?
gpl-3.0: gplv3( 0)?
gpl-2.0: gplv2( 0)?
lgpl-3.0: lgpl (version |v )?v?3( 0)?
lgpl-2.1: lgpl (version |v )?v?2 1
lgpl-2.0: lgpl (version |v )?v?2( 0)?
lgpl-3.0: lgplv3( 0)?
lgpl-2.1: lgplv2 1
agpl-3.0: agpl (version |v )?v?3( 0)?
agpl-3.0: agplv3( 0)?
gfdl-1.3: gfdl (version |v )?1 3
gfdl-1.2: gfdl (version |v )?1 2
apache-2.0: apache (software )?licen[cs]e (version |v )?v?2( 0)?
apache-1.1: apache (software )?licen[cs]e (version |v )?v?1 1
apache-1.0: apache (software )?licen[cs]e (version |v )?v?1( 0)?
apache-2.0: apache (version |v )?v?2 0
apache-2.0: asl 2 0
bsd-4-clause: bsd (4|four) clause
bsd-3-clause: bsd (3|three) clause
bsd-2-clause: bsd (2|two) clause
0bsd: bsd (0|zero) clause
bsd-3-clause: new bsd license
bsd-3-clause: modified bsd license
bsd-3-clause: revised bsd license
bsd-2-clause: simplified bsd license
bsd-2-clause: freebsd license
bsd-4-clause: original bsd license
mit-0: mit no attribution
mit-0: mit 0
x11: mit x11( license)?
cc0-1.0: cc0 1 0
cc0-1.0: cc zero
cc0-1.0: creative commons zero
cc0-1.0: creative commons cc0
cc-by: creativecommons org licenses by
cc-by-sa: creativecommons org licenses by sa
cc0-1.0: creativecommons org publicdomain zero
gpl: www gnu org licenses gpl
apache-2.0: www apache org licenses license 2 0
mit: opensource org licenses mit
mpl-2.0: mozilla public license (version |v )?2( 0)?
mpl-1.1: mozilla public license (version |v )?1 1
mpl-1.0: mozilla public license (version |v )?1 0
mpl-2.0: mpl (version |v )?2( 0)?
mpl-1.1: mpl (version |v )?1 1
epl-2.0: eclipse public license (version |v )?2( 0)?
epl-1.0: eclipse public license (version |v )?1( 0)?
edl-1.0: eclipse distribution license (version |v )?1( 0)?
epl-2.0: epl (version |v )?2 0
epl-1.0: epl (version |v )?1 0
eupl-1.2: european union public licen[cs]e (version |v )?1 2
eupl-1.1: european union public licen[cs]e (version |v )?1 1
eupl-1.2: eupl (version |v )?1 2
cddl-1.1: cddl (version |v )?1 1
cddl-1.0: cddl (version |v )?1 0
artistic-2.0: artistic license (version |v )?2( 0)?
artistic-1.0: artistic license (version |v )?1( 0)?
bsl-1.0: boost software license (version |v )?1( 0)?
busl-1.1: business source license (version |v )?1 1
ofl-1.1: sil open font license (version |v )?1 1
osl-3.0: open software license (version |v )?3( 0)?
afl-3.0: academic free license (version |v )?3( 0)?
sspl-1.0: server side public license (version |v )?1( 0)?
odbl-1.0: open database license (version |v )?1( 0)?
cecill-2.1: cecill (version |v )?2 1
cecill-b: cecill b
cecill-c: cecill c
llama-3: llama 3 (\d )?community license
llama-2: llama 2 community license
"""

# names alone
NAMES = r"""
agpl: gnu affero general public license
lgpl: gnu lesser general public license
lgpl: gnu library general public license
gpl: gnu general public license
gfdl: gnu free documentation license
agpl: gnu agpl
lgpl: gnu lgpl
gpl: gnu gpl
agpl: affero general public license
apache: apache (software )?licen[cs]e
apache: apache licensed
mit: mit licen[cs]ed?
mit: expat license
x11: x11 license
isc: isc license
bsd: bsd (style )?licen[cs]ed?
bsd: berkeley software distribution license
cc-by: creative commons attribution
cc-by: cc by
cc0-1.0: cc0
creative-commons: creative commons( license)?
mpl: mozilla public license
epl: eclipse public license
cpl-1.0: common public license
ipl-1.0: ibm public license
eupl: european union public licen[cs]e
cddl: common development and distribution license
artistic: artistic license
psf: python software foundation license
psf: python license
ruby: ruby license
php: php license
perl: perl license
openssl: openssl license
zlib: zlib( libpng)? license
libpng: libpng license
curl: curl license
icu: icu license
unicode: unicode license agreement
postgresql: postgresql license
ncsa: university of illinois ncsa open source license
bsl-1.0: boost software license
busl: business source license
elastic: elastic license
sspl: server side public license
ofl: sil open font license
ofl: open font license
odbl: open database license
odc-by: open data commons attribution license
pddl: open data commons public domain dedication and license
cdla: community data license agreement
ogl: open government licen[cs]e
osl: open software license
afl: academic free license
ecl: educational community license
ms-pl: microsoft public license
ms-rl: microsoft reciprocal license
upl-1.0: universal permissive license
vim: vim license
wtfpl: do what the fuck you want to public license
wtfpl: wtfpl
unlicense: unlicense
beerware: beer ?ware license
beerware: beerware
json: json license
llama: llama (\d )*community license
openrail: openrail( m)?( license)?
openrail: creativeml open ?rail m
"""

# short words and general statements
HINTS = r"""
agpl: agpl
lgpl: lgpl
gpl: gpl
gfdl: gfdl
public-domain: public domain
all-rights-reserved: all rights reserved
proprietary: proprietary licen[cs]e
commercial: commercial licen[cs]e
other: licensed under the terms of
other: released under the terms of
"""

# identifiers as they stand after "SPDX-License-Identifier:"; each is its own label
IDENTIFIERS = """
0bsd afl-3.0 agpl-3.0 apache-1.1 apache-2.0 artistic-2.0 bsd-2-clause bsd-3-clause bsd-4-clause bsl-1.0
busl-1.1 cc-by-4.0 cc-by-sa-4.0 cc0-1.0 cddl-1.0 cecill-2.1 ecl-2.0 epl-1.0 epl-2.0 eupl-1.2 gfdl-1.3
gpl-1.0 gpl-2.0 gpl-3.0 hpnd isc lgpl-2.0 lgpl-2.1 lgpl-3.0 mit-0 mit mpl-1.1 mpl-2.0 ms-pl ncsa
odbl-1.0 ofl-1.1 osl-3.0 postgresql sspl-1.0 unlicense upl-1.0 wtfpl x11 zlib
"""

# Creative Commons names are made of terms and, mostly, a version
TERMS = {"-nc-sa": "non ?commercial share ?alike", "-nc-nd": "non ?commercial no ?deriv(ative)?s?( works)?", "-nc": "non ?commercial",
         "-nd": "no ?deriv(ative)?s?( works)?", "-sa": "share ?alike", "": ""}
RELEASES = ("4.0", "3.0", "2.5", "2.0")

# how sure each kind of signature is of its label
STRENGTHS = {"notice": 1.0, "tag": 1.0, "version": 0.9, "name": 0.7, "hint": 0.3}


def _creative_commons() -> list[str]:
    """Versions of the Creative Commons licenses, then those that name their terms only."""
    lines = []
    for release in (*RELEASES, ""):
        for terms, words in TERMS.items():
            if terms or release:
                short = f"cc by {terms.replace('-', ' ')}"
                number = f" {release.replace('.', ' ')}" if release else ""
                label = f"cc-by{terms}" + (f"-{release}" if release else "")
                lines += [f"{label}: {' '.join(form.split())}{number}" for form in (short, f"creative commons attribution {words}")]
    return lines


def rules() -> list[tuple[int, str, str, str]]:
    """(rank, first word, label, expression) of every signature in the order in which they are tried."""
    tags = "\n".join(f"{name}: spdx license identifier {' '.join(name.replace('.', '-').split('-'))}" for name in IDENTIFIERS.split())
    versions = "\n".join([VERSIONS.strip(), *_creative_commons()])
    found = []
    for rank, lines in enumerate((NOTICES, tags, versions, NAMES, HINTS)):
        for line in lines.strip().splitlines():
            label, expression = line.split(": ", 1)
            found.append((rank, re.match("[a-z0-9]+", expression)[0], label, f"^(?:{expression})(?![^ ])"))
    return found
