"""Signatures of licences: what a notice, name, tag or address of each one looks like.

A line holds a kind, a keyword and a regular expression.  The keyword, in lower
case, is part of every text that the expression matches, so it is a single word
or a part of one, and alternatives without a common word have lines of their own.
Case is ignored, and a space stands for any white space and comment marks
between two words.

Kinds, from the strongest evidence to the weakest:

``notice``  a sentence that puts a work under the licence
``tag``     a machine-readable identifier
``name``    the licence's name
``link``    the address of its text
``hint``    a phrase of its text, or an abbreviation
"""

from __future__ import annotations

from typing import NamedTuple

KINDS = {"notice": 1.0, "tag": 0.95, "name": 0.9, "link": 0.8, "hint": 0.5}

_GRANT = r"(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?"

SIGNATURES = {
    "mit": r"""
        notice licen {GRANT}mit licen[sc]e
        notice expat {GRANT}expat licen[sc]e
        notice under {GRANT}mit\b
        tag spdx SPDX-License-Identifier: MIT\b
        name licen \bMIT licen[sc]e\b
        name x11 \bMIT/X11\b
        link opensource opensource\.org/licenses?/mit\b
        link choosealicense choosealicense\.com/licenses/mit\b
        hint permission Permission is hereby granted, free of charge, to any person obtaining a copy
        hint warranty THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND""",
    "mit-0": r"""
        tag mit-0 SPDX-License-Identifier: MIT-0\b
        name attribution \bMIT No Attribution\b
        link mit-0 opensource\.org/licenses?/mit-0\b""",
    "apache-1.1": r"""
        tag apache SPDX-License-Identifier: Apache-1\.1\b
        name apache \bApache (?:Software )?Licen[sc]e,? (?:Version )?1\.1\b
        link apache apache\.org/licenses/LICENSE-1\.1\b""",
    "apache-2": r"""
        notice apache {GRANT}Apache (?:Software )?Licen[sc]e,? (?:Version )?2(?:\.0)?\b
        notice apache {GRANT}Apache-2\.0\b
        tag apache SPDX-License-Identifier: Apache-2\.0\b
        name apache \bApache (?:Software )?Licen[sc]e,? (?:Version |v)?2(?:\.0)?\b
        name apache \bASL 2\.0\b.{0,40}apache
        link apache apache\.org/licenses/LICENSE-2\.0\b
        link apache opensource\.org/licenses?/apache-2\.0\b
        hint apache \bApache-2\.0\b""",
    "bsd-2-clause": r"""
        notice bsd {GRANT}(?:2-clause|simplified|FreeBSD) BSD licen[sc]e
        tag bsd SPDX-License-Identifier: BSD-2-Clause\b
        name bsd \bBSD 2-Clause\b
        name bsd \b(?:2-clause|two-clause|simplified) BSD\b
        name bsd \bFreeBSD licen[sc]e\b
        link bsd opensource\.org/licenses?/bsd-2-clause\b""",
    "bsd-3-clause": r"""
        notice bsd {GRANT}(?:3-clause|new|modified|revised) BSD licen[sc]e
        tag bsd SPDX-License-Identifier: BSD-3-Clause\b
        name bsd \bBSD 3-Clause\b
        name bsd \b(?:3-clause|three-clause|new|modified|revised) BSD\b
        link bsd opensource\.org/licenses?/bsd-3-clause\b
        hint endorse Neither the name of .{1,80} may be used to endorse or promote products""",
    "bsd-4-clause": r"""
        tag bsd SPDX-License-Identifier: BSD-4-Clause\b
        name bsd \b(?:4-clause|four-clause|original) BSD\b
        hint advertising All advertising materials mentioning features or use of this software""",
    "bsd": r"""
        notice bsd {GRANT}BSD licen[sc]e
        name bsd \bBSD(?:-style)? licen[sc]e\b
        hint redistribution Redistribution and use in source and binary forms, with or without modification""",
    "0bsd": r"""
        tag 0bsd SPDX-License-Identifier: 0BSD\b
        name bsd \bZero-Clause BSD\b
        link 0bsd opensource\.org/licenses?/0bsd\b""",
    "isc": r"""
        notice licen {GRANT}ISC licen[sc]e
        tag spdx SPDX-License-Identifier: ISC\b
        name licen \bISC licen[sc]e\b
        link opensource opensource\.org/licenses?/isc\b
        hint permission Permission to use, copy, modify, and(?:/or)? distribute this software for any purpose""",
    "gpl-1": r"""
        tag gpl SPDX-License-Identifier: GPL-1\.0(?:-only|-or-later|\+)?
        name general \bGNU General Public Licen[sc]e,? version 1\b
        hint gpl \bGPL-?v1\b""",
    "gpl-2": r"""
        notice general {GRANT}GNU General Public Licen[sc]e,? (?:version |v)2\b
        notice general GNU General Public License as published by the Free Software Foundation; (?:either )?version 2\b
        tag gpl SPDX-License-Identifier: GPL-2\.0(?:-only|-or-later|\+)?
        name general \bGeneral Public Licen[sc]e,? (?:version |v)2\b
        link gpl gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0\b
        link gpl opensource\.org/licenses?/gpl-2\.0\b
        hint gpl \bGPL ?-?v?2(?:\.0)?\b""",
    "gpl-3": r"""
        notice general {GRANT}GNU General Public Licen[sc]e,? (?:version |v)3\b
        notice general GNU General Public License as published by the Free Software Foundation, (?:either )?version 3\b
        tag gpl SPDX-License-Identifier: GPL-3\.0(?:-only|-or-later|\+)?
        name general \bGeneral Public Licen[sc]e,? (?:version |v)3\b
        link gpl gnu\.org/licenses/gpl-3\.0\b
        link gpl opensource\.org/licenses?/gpl-3\.0\b
        hint gpl \bGPL ?-?v?3(?:\.0)?\b""",
    "gpl": r"""
        notice general {GRANT}GNU General Public Licen[sc]e\b
        name general \bGNU General Public Licen[sc]e\b
        link gpl gnu\.org/(?:copyleft|licenses)/gpl\b
        hint gpl \bGNU GPL\b""",
    "lgpl-2.1": r"""
        notice lesser {GRANT}GNU Lesser General Public Licen[sc]e,? (?:version |v)2\.1\b
        tag lgpl SPDX-License-Identifier: LGPL-2\.1(?:-only|-or-later|\+)?
        name lesser \bLesser General Public Licen[sc]e,? (?:version |v)2\.1\b
        link lgpl gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1\b
        hint lgpl \bLGPL ?-?v?2\.1\b""",
    "lgpl-3": r"""
        notice lesser {GRANT}GNU Lesser General Public Licen[sc]e,? (?:version |v)3\b
        tag lgpl SPDX-License-Identifier: LGPL-3\.0(?:-only|-or-later|\+)?
        name lesser \bLesser General Public Licen[sc]e,? (?:version |v)3\b
        link lgpl gnu\.org/licenses/lgpl-3\.0\b
        hint lgpl \bLGPL ?-?v?3(?:\.0)?\b""",
    "lgpl": r"""
        notice lesser {GRANT}GNU Lesser General Public Licen[sc]e\b
        name lesser \b(?:GNU )?Lesser General Public Licen[sc]e\b
        name library \bGNU Library General Public Licen[sc]e\b
        hint lgpl \bGNU LGPL\b""",
    "agpl-3": r"""
        notice affero {GRANT}GNU Affero General Public Licen[sc]e,? (?:version |v)3\b
        tag agpl SPDX-License-Identifier: AGPL-3\.0(?:-only|-or-later|\+)?
        name affero \bAffero General Public Licen[sc]e,? (?:version |v)3\b
        link agpl gnu\.org/licenses/agpl(?:-3\.0)?\b
        hint agpl \bAGPL ?-?v?3(?:\.0)?\b""",
    "agpl": r"""
        notice affero {GRANT}GNU Affero General Public Licen[sc]e\b
        name affero \bAffero General Public Licen[sc]e\b""",
    "gfdl": r"""
        notice documentation {GRANT}GNU Free Documentation Licen[sc]e
        tag gfdl SPDX-License-Identifier: GFDL-1\.[123]
        name documentation \bGNU Free Documentation Licen[sc]e\b
        link fdl gnu\.org/licenses/fdl\b
        hint gfdl \bGFDL\b""",
    "mpl-1.1": r"""
        notice mozilla {GRANT}Mozilla Public Licen[sc]e,? (?:version |v)?1\.1\b
        tag mpl SPDX-License-Identifier: MPL-1\.1\b
        name mozilla \bMozilla Public Licen[sc]e,? (?:version |v)?1\.1\b
        link mpl mozilla\.org/MPL/1\.1\b""",
    "mpl-2": r"""
        notice mozilla subject to the terms of the Mozilla Public License, v\. 2\.0
        notice mozilla {GRANT}Mozilla Public Licen[sc]e,? (?:version |v\. ?)?2(?:\.0)?\b
        tag mpl SPDX-License-Identifier: MPL-2\.0\b
        name mozilla \bMozilla Public Licen[sc]e,? (?:version |v\. ?)?2(?:\.0)?\b
        link mpl mozilla\.org/MPL/2\.0\b
        hint mpl \bMPL ?-?v?2(?:\.0)?\b""",
    "epl-1": r"""
        tag epl SPDX-License-Identifier: EPL-1\.0\b
        name eclipse \bEclipse Public Licen[sc]e,? (?:-|version |v)? ?1\.0\b
        link epl eclipse\.org/legal/epl-v10\b""",
    "epl-2": r"""
        notice eclipse {GRANT}Eclipse Public Licen[sc]e,? (?:version |v\. ?)?2\.0\b
        tag epl SPDX-License-Identifier: EPL-2\.0\b
        name eclipse \bEclipse Public Licen[sc]e,? (?:-|version |v)? ?2\.0\b
        link epl eclipse\.org/legal/epl-2\.0\b""",
    "cddl": r"""
        notice distribution {GRANT}Common Development and Distribution Licen[sc]e
        tag cddl SPDX-License-Identifier: CDDL-1\.[01]\b
        name distribution \bCommon Development and Distribution Licen[sc]e\b
        link cddl opensource\.org/licenses?/cddl\b
        hint cddl \bCDDL\b""",
    "eupl": r"""
        notice european {GRANT}European Union Public Licen[sc]e
        tag eupl SPDX-License-Identifier: EUPL-1\.[012]\b
        name european \bEuropean Union Public Licen[sc]e\b
        hint eupl \bEUPL\b""",
    "unlicense": r"""
        notice unlicense {GRANT}Unlicense\b
        tag unlicense SPDX-License-Identifier: Unlicense\b
        link unlicense \bunlicense\.org\b
        hint unencumbered This is free and unencumbered software released into the public domain""",
    "public-domain": r"""
        notice domain \b(?:released|dedicated|placed) (?:in|in?to) the public domain\b
        name domain \bpublic domain (?:work|dedication|mark)\b""",
    "cc0": r"""
        notice cc0 {GRANT}CC0\b
        tag cc0 SPDX-License-Identifier: CC0-1\.0\b
        name cc0 \bCC0 1\.0 Universal\b
        link creativecommons creativecommons\.org/publicdomain/zero/1\.0\b
        hint cc0 \bCC0\b""",
    "cc-by": r"""
        notice cc {GRANT}CC[- ]BY(?: [1-4]\.0)?(?![- ](?:NC|SA|ND))\b
        tag cc-by SPDX-License-Identifier: CC-BY-[1-4]\.[05]\b
        name commons \bCreative Commons Attribution(?: [1-4]\.0)?(?: International)? Licen[sc]e\b
        link creativecommons creativecommons\.org/licenses/by/[1-4]\.[05]\b
        hint cc-by \bCC-BY(?![- ](?:NC|SA|ND))\b""",
    "cc-by-sa": r"""
        notice cc {GRANT}CC[- ]BY[- ]SA\b
        tag cc-by-sa SPDX-License-Identifier: CC-BY-SA-[1-4]\.[05]\b
        name commons \bCreative Commons Attribution[- ]Share ?-?Alike\b
        link creativecommons creativecommons\.org/licenses/by-sa/[1-4]\.[05]\b
        hint cc \bCC[- ]BY[- ]SA\b""",
    "cc-by-nd": r"""
        notice cc {GRANT}CC[- ]BY[- ]ND\b
        tag cc-by-nd SPDX-License-Identifier: CC-BY-ND-[1-4]\.[05]\b
        name commons \bCreative Commons Attribution[- ]No ?-?Deriv(?:ative)?s\b
        link creativecommons creativecommons\.org/licenses/by-nd/[1-4]\.[05]\b
        hint cc \bCC[- ]BY[- ]ND\b""",
    "cc-by-nc": r"""
        notice cc {GRANT}CC[- ]BY[- ]NC(?![- ](?:SA|ND))\b
        tag cc-by-nc SPDX-License-Identifier: CC-BY-NC-[1-4]\.[05]\b
        name commons \bCreative Commons Attribution[- ]Non ?-?Commercial(?![- ](?:Share|No))\b
        link creativecommons creativecommons\.org/licenses/by-nc/[1-4]\.[05]\b
        hint cc \bCC[- ]BY[- ]NC(?![- ](?:SA|ND))\b""",
    "cc-by-nc-sa": r"""
        notice cc {GRANT}CC[- ]BY[- ]NC[- ]SA\b
        tag cc-by-nc-sa SPDX-License-Identifier: CC-BY-NC-SA-[1-4]\.[05]\b
        name commons \bCreative Commons Attribution[- ]Non ?-?Commercial[- ]Share ?-?Alike\b
        link creativecommons creativecommons\.org/licenses/by-nc-sa/[1-4]\.[05]\b
        hint cc \bCC[- ]BY[- ]NC[- ]SA\b""",
    "cc-by-nc-nd": r"""
        notice cc {GRANT}CC[- ]BY[- ]NC[- ]ND\b
        tag cc-by-nc-nd SPDX-License-Identifier: CC-BY-NC-ND-[1-4]\.[05]\b
        name commons \bCreative Commons Attribution[- ]Non ?-?Commercial[- ]No ?-?Deriv(?:ative)?s\b
        link creativecommons creativecommons\.org/licenses/by-nc-nd/[1-4]\.[05]\b
        hint cc \bCC[- ]BY[- ]NC[- ]ND\b""",
    "odbl": r"""
        notice database {GRANT}Open (?:Data Commons Open )?Database Licen[sc]e
        tag odbl SPDX-License-Identifier: ODbL-1\.0\b
        name database \bOpen Database Licen[sc]e\b
        link opendatacommons opendatacommons\.org/licenses/odbl\b
        hint odbl \bODbL\b""",
    "odc-by": r"""
        tag odc-by SPDX-License-Identifier: ODC-By-1\.0\b
        name commons \bOpen Data Commons Attribution Licen[sc]e\b
        link opendatacommons opendatacommons\.org/licenses/by\b""",
    "pddl": r"""
        tag pddl SPDX-License-Identifier: PDDL-1\.0\b
        name domain \bPublic Domain Dedication and Licen[sc]e\b
        link opendatacommons opendatacommons\.org/licenses/pddl\b""",
    "artistic-2": r"""
        notice artistic {GRANT}Artistic Licen[sc]e,? (?:version )?2(?:\.0)?\b
        tag artistic SPDX-License-Identifier: Artistic-2\.0\b
        name artistic \bArtistic Licen[sc]e,? (?:version )?2(?:\.0)?\b
        link artistic opensource\.org/licenses?/artistic-2\.0\b""",
    "boost": r"""
        notice boost {GRANT}Boost Software Licen[sc]e
        notice boost Distributed under the Boost Software License, Version 1\.0
        tag bsl SPDX-License-Identifier: BSL-1\.0\b
        name boost \bBoost Software Licen[sc]e\b
        link boost boost\.org/LICENSE_1_0\b""",
    "busl": r"""
        notice business {GRANT}Business Source Licen[sc]e
        tag busl SPDX-License-Identifier: BUSL-1\.1\b
        name business \bBusiness Source Licen[sc]e\b""",
    "sspl": r"""
        notice server {GRANT}Server Side Public Licen[sc]e
        tag sspl SPDX-License-Identifier: SSPL-1\.0\b
        name server \bServer Side Public Licen[sc]e\b
        hint sspl \bSSPL\b""",
    "zlib": r"""
        notice zlib {GRANT}zlib licen[sc]e
        tag zlib SPDX-License-Identifier: Zlib\b
        name zlib \bzlib(?:/libpng)? licen[sc]e\b
        hint misrepresented The origin of this software must not be misrepresented""",
    "wtfpl": r"""
        tag wtfpl SPDX-License-Identifier: WTFPL\b
        link wtfpl \bwtfpl\.net\b
        hint wtfpl \bWTFPL\b""",
    "python-2": r"""
        notice python {GRANT}Python Software Foundation Licen[sc]e
        tag psf SPDX-License-Identifier: PSF-2\.0\b
        tag python SPDX-License-Identifier: Python-2\.0\b
        name psf \bPSF Licen[sc]e
        name python \bPython Software Foundation Licen[sc]e
        link python python\.org/psf/license\b""",
    "ofl": r"""
        notice font {GRANT}SIL Open Font Licen[sc]e
        tag ofl SPDX-License-Identifier: OFL-1\.[01]\b
        name font \b(?:SIL )?Open Font Licen[sc]e\b
        link ofl scripts\.sil\.org/OFL\b""",
    "postgresql": r"""
        notice postgresql {GRANT}PostgreSQL Licen[sc]e
        tag postgresql SPDX-License-Identifier: PostgreSQL\b
        name postgresql \bPostgreSQL Licen[sc]e\b""",
    "ms-pl": r"""
        tag ms-pl SPDX-License-Identifier: MS-PL\b
        name microsoft \bMicrosoft Public Licen[sc]e\b
        hint ms-pl \bMS-PL\b""",
    "openrail": r"""
        notice rail {GRANT}(?:Creative ML |BigScience |BigCode )?Open ?RAIL(?:\+?\+?-?[MDS]+)?\b
        name openrail \bOpenRAIL(?:\+?\+?-?[MDS]+)?\b
        link license huggingface\.co/spaces/[^\s]{1,40}/license\b""",
    "all-rights-reserved": r"""
        notice reserved \bAll rights reserved\b
        name droits \bTous droits r.serv.s\b
        name derechos \bTodos los derechos reservados\b
        name vorbehalten \bAlle Rechte vorbehalten\b""",
    "proprietary": r"""
        notice proprietary \bproprietary and confidential\b
        notice unauthori \bUnauthori[sz]ed copying of this file\b
        notice permission \bmay not be (?:reproduced|copied|distributed) without (?:prior )?(?:written )?permission\b
        name agreement \bEnd[- ]User Licen[sc]e Agreement\b""",
}

#: Case is ignored, and a point also stands for a line break.
FLAGS = "(?is)"

# Comment marks and line breaks that may stand between two words of a notice.
_GAP = r"[\s*#/;>]{1,20}+"


class Signature(NamedTuple):
    """One expression, in the order in which signatures win over each other."""

    rank: int
    label: str
    kind: str
    keyword: str
    pattern: str


def signatures() -> list[Signature]:
    """All signatures, the strongest kind of evidence first and then as listed."""
    found = []
    for label, lines in SIGNATURES.items():
        for line in lines.strip().split("\n"):
            kind, keyword, pattern = line.strip().split(" ", 2)
            pattern = pattern.replace("{GRANT}", _GRANT).replace("[- ]", "(?:-| )").replace(" ?", r"\s?").replace(" ", _GAP)
            found.append((kind, label, keyword, f"{FLAGS}{pattern}"))
    found.sort(key=lambda own: -KINDS[own[0]])
    return [Signature(rank, label, kind, keyword, pattern) for rank, (kind, label, keyword, pattern) in enumerate(found)]
