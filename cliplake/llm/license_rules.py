"""Detection rules for licenses and rights notices, in descending order of priority.

Each pattern is a regular expression over lowercase words separated by single spaces. Punctuation is
stripped, so "CC BY-NC 4.0" becomes ``cc by nc 4 0``. Spaces may only appear between words, ``\\S+``
matches any word, and ``license`` also matches the British spelling.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A detection rule. With no ``label``, it only suppresses overlapping weaker detections."""

    label: str | None
    pattern: str
    confidence: float

    @property
    def keywords(self) -> list[str]:
        """Return up to three of the longest words that every match must contain."""

        def mask_group(match: re.Match) -> str:
            alternatives = match[1].split("|")
            if all(alt.startswith(" ") for alt in alternatives):
                return " #"
            return "# " if all(alt.endswith(" ") for alt in alternatives) else "#"

        masked, num_replaced = self.pattern, 1
        while num_replaced:
            masked, num_replaced = re.subn(
                r"\(([^()]*)\)(\?|\{\d+,\d+\})?", mask_group, masked
            )
        required_words = (
            set()
            if "|" in masked
            else {word for word in masked.split() if word.isalnum()}
        )
        return sorted(required_words, key=lambda word: (-len(word), word))[:3]


_VERSION_PREFIX = "(version |ver |v |v)?"
_LICENSED_UNDER = "(licensed|released|distributed|published|available) under( the terms of)?( the| an?)?"
_NC = "(noncommercial|non commercial)"
_ND = "(noderivs|noderivatives|no derivs|no derivatives|no derivative works)"
_SA = "(sharealike|share alike)"
_FSF = "as published by the free software foundation( either)?"

# False positives: phrases that only resemble a license reference.
_FALSE_POSITIVE_PATTERNS = (
    (None, rf"(not|never|no longer) {_LICENSED_UNDER} \S+( \S+){{0,3}} license"),
    (None, "(not|never|no longer)( yet)? in the public domain"),
    (None, "public domain (name|names|registry|server)"),
    (
        None,
        "(driver s|drivers|driving|fishing|hunting|marriage|liquor) license( agreement)?",
    ),
    (None, "(took|take|takes|taking|some|with) artistic license"),
    (None, "mit license plates?"),
)

# SPDX tags.
_TAG_PATTERNS = (
    ("agpl-3.0", "spdx license identifier agpl 3 0( only| or later)?"),
    ("lgpl-3.0", "spdx license identifier lgpl 3 0( only| or later)?"),
    ("lgpl-2.1", "spdx license identifier lgpl 2 1( only| or later)?"),
    ("gpl-3.0", "spdx license identifier gpl 3 0( only| or later)?"),
    ("gpl-2.0", "spdx license identifier gpl 2 0( only| or later)?"),
    ("apache-2.0", "spdx license identifier apache 2 0"),
    ("mit-0", "spdx license identifier mit 0"),
    ("mit", "spdx license identifier mit"),
    ("bsd-2-clause", "spdx license identifier bsd 2 clause"),
    ("bsd-3-clause", "spdx license identifier bsd 3 clause"),
    ("0bsd", "spdx license identifier 0bsd"),
    ("isc", "spdx license identifier isc"),
    ("mpl-2.0", "spdx license identifier mpl 2 0"),
    ("epl-2.0", "spdx license identifier epl 2 0"),
    ("bsl-1.0", "spdx license identifier bsl 1 0"),
    ("busl-1.1", "spdx license identifier busl 1 1"),
    ("zlib", "spdx license identifier zlib"),
    ("unlicense", "spdx license identifier unlicense"),
    ("cc0", "spdx license identifier cc0 1 0"),
)

# Excerpts from license texts and standard headers.
_LICENSE_TEXT_PATTERNS = (
    ("agpl-3.0", f"gnu affero general public license {_FSF} version 3"),
    ("lgpl-3.0", f"gnu lesser general public license {_FSF} version 3"),
    ("lgpl-2.1", f"gnu lesser general public license {_FSF} version 2 1"),
    ("lgpl-2.0", f"gnu library general public license {_FSF} version 2"),
    ("gpl-3.0", f"gnu general public license {_FSF} version 3"),
    ("gpl-2.0", f"gnu general public license {_FSF} version 2"),
    ("agpl", "received a copy of the gnu affero general public license"),
    ("lgpl", "received a copy of the gnu (lesser|library) general public license"),
    ("gpl", "received a copy of the gnu general public license"),
    ("gfdl", "with no invariant sections no front cover texts"),
    (
        "classpath-exception",
        "give you permission to link this library with independent modules",
    ),
    ("apache-2.0", "licensed to the apache software foundation asf under one or more"),
    (
        "apache-2.0",
        "apache license version 2 0 the license you may not use this file except",
    ),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mit", "shall be included in all copies or substantial portions of the software"),
    (
        "bsl-1.0",
        "free of charge to any person or organization obtaining a copy of the software",
    ),
    (
        "bsd-4-clause",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms( with or without modification)?",
    ),
    (
        "isc",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "postgresql",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    ("ncsa", "to deal with the software without restriction"),
    ("zlib", "the origin of this software must not be misrepresented"),
    (
        "mpl-2.0",
        "source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    ("mpl-1.1", "this file are subject to the mozilla public license version 1 1"),
    ("cddl", "subject to the terms of the common development and distribution license"),
    ("unlicense", "free and unencumbered software released into the public domain"),
    ("cc0", "has waived all copyright and related or neighbou?ring rights"),
    ("wtfpl", r"do what the \S+ you want to public license"),
    ("beerware", "you can buy me a beer in return"),
    ("json", "the software shall be used for good not evil"),
    ("ofl", "this font software is licensed under the sil open font license"),
    ("openssl", "this product includes software developed by the openssl project"),
    (
        "fsfap",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("commons-clause", "does not grant to you the right to sell the software"),
    (
        "ogl",
        "contains public sector information licensed under the open government license",
    ),
)

# License URLs.
_URL_PATTERNS = (
    ("cc-by-nc-nd", "creativecommons org licenses by (nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons org licenses by"),
    ("cc0", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons org publicdomain mark"),
    ("apache-2.0", "apache org licenses license 2 0"),
    ("agpl", "gnu org licenses agpl"),
    ("lgpl", "gnu org (licenses( old licenses)? lgpl|copyleft lesser)"),
    ("gpl", "gnu org (licenses( old licenses)?|copyleft) gpl"),
    ("gfdl", "gnu org (licenses|copyleft) fdl"),
    ("mit", "opensource org licenses? mit"),
    ("bsd-3-clause", "opensource org licenses? bsd 3 clause"),
    ("bsd-2-clause", "opensource org licenses? bsd 2 clause"),
    ("isc", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla org( en us)? mpl 2 0"),
    ("epl-2.0", "eclipse org legal epl (2 0|v20)"),
    ("epl-1.0", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost org license 1 0"),
    ("unlicense", "unlicense org"),
    ("ofl", "scripts sil org ofl"),
    ("odbl", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons org licenses pddl"),
)

# License names with a version or variant.
_VERSION_PATTERNS = (
    ("cc-by-nc-nd", "cc by (nc nd|nd nc)"),
    ("cc-by-nc-sa", "cc by (nc sa|sa nc)"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by", "cc by [1-4] [05]"),
    ("cc-by-nc-nd", f"(creative commons )?attribution {_NC} {_ND}"),
    ("cc-by-nc-sa", f"(creative commons )?attribution {_NC} {_SA}"),
    ("cc-by-nc", f"(creative commons )?attribution {_NC}"),
    ("cc-by-nd", f"(creative commons )?attribution {_ND}"),
    ("cc-by-sa", f"(creative commons )?attribution {_SA}"),
    ("cc-by-nc", "namensnennung (nicht kommerziell|keine kommerzielle nutzung)"),
    ("cc-by-nd", "namensnennung keine bearbeitung(en)?"),
    ("cc-by-sa", "namensnennung weitergabe unter gleichen bedingungen"),
    ("cc-by-nc", "attribution pas d utilisation commerciale"),
    ("cc-by-nd", "attribution pas de modification"),
    ("cc-by-sa", "attribution partage dans les mêmes conditions"),
    ("cc-by-nc", "(atribución|reconocimiento) nocomercial"),
    ("cc-by-nd", "(atribución|reconocimiento) sinderivadas"),
    ("cc-by-sa", "(atribución|reconocimiento) compartirigual"),
    ("cc0", "cc0 (1 0( universal)?|license|public domain( dedication)?)"),
    ("cc0", "creative commons (zero|cc0)"),
    ("agpl-3.0", f"(gnu )?affero general public license( agpl)? {_VERSION_PREFIX}3"),
    ("lgpl-3.0", f"(gnu )?lesser general public license( lgpl)? {_VERSION_PREFIX}3"),
    ("lgpl-2.1", f"(gnu )?lesser general public license( lgpl)? {_VERSION_PREFIX}2 1"),
    ("lgpl-2.0", f"(gnu )?library general public license( lgpl)? {_VERSION_PREFIX}2"),
    ("gpl-3.0", f"(gnu )?general public license( gpl)? {_VERSION_PREFIX}3"),
    ("gpl-2.0", f"(gnu )?general public license( gpl)? {_VERSION_PREFIX}2"),
    ("gpl-3.0", "version 3 of the gnu general public license"),
    ("gpl-2.0", "version 2 of the gnu general public license"),
    ("agpl-3.0", f"(gnu )?agpl {_VERSION_PREFIX}3"),
    ("agpl-3.0", "agplv3"),
    ("lgpl-3.0", f"(gnu )?lgpl {_VERSION_PREFIX}3"),
    ("lgpl-3.0", "lgplv3"),
    ("lgpl-2.1", f"(gnu )?lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2 1"),
    ("gpl-3.0", f"(gnu )?gpl {_VERSION_PREFIX}3"),
    ("gpl-3.0", "gplv3"),
    ("gpl-2.0", f"(gnu )?gpl {_VERSION_PREFIX}2"),
    ("gpl-2.0", "gplv2"),
    ("gfdl-1.3", f"gnu free documentation license {_VERSION_PREFIX}1 3"),
    ("gfdl-1.2", f"gnu free documentation license {_VERSION_PREFIX}1 2"),
    ("apache-2.0", f"apache( software)? license {_VERSION_PREFIX}2( 0)?"),
    ("apache-2.0", f"apache {_VERSION_PREFIX}2( 0)? license"),
    ("apache-2.0", f"{_LICENSED_UNDER} apache {_VERSION_PREFIX}2( 0)?"),
    ("apache-1.1", f"apache( software)? license {_VERSION_PREFIX}1 1"),
    ("bsd-4-clause", "bsd (4|four) clause( license)?"),
    ("bsd-3-clause", "bsd (3|three) clause( license)?"),
    ("bsd-2-clause", "bsd (2|two) clause( license)?"),
    ("bsd-4-clause", "(original|old|4 clause|four clause) bsd license"),
    ("bsd-3-clause", "(new|revised|modified|3 clause|three clause) bsd license"),
    ("bsd-2-clause", "(simplified|2 clause|two clause) bsd license"),
    ("0bsd", "bsd zero clause( license)?"),
    ("mit-0", "mit no attribution( license)?"),
    ("mpl-2.0", f"mozilla public license( mpl)? {_VERSION_PREFIX}2( 0)?"),
    ("mpl-1.1", f"mozilla public license( mpl)? {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", f"mpl {_VERSION_PREFIX}2 0"),
    ("epl-2.0", f"eclipse public license( epl)? {_VERSION_PREFIX}2( 0)?"),
    ("epl-1.0", f"eclipse public license( epl)? {_VERSION_PREFIX}1( 0)?"),
    ("eupl-1.2", f"eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", f"eupl {_VERSION_PREFIX}1 1"),
    ("artistic-2.0", f"artistic license {_VERSION_PREFIX}2( 0)?"),
    ("artistic-1.0", f"artistic license {_VERSION_PREFIX}1( 0)?"),
    ("cecill-b", "cecill b( license)?"),
    ("cecill-c", "cecill c( license)?"),
    ("cdla-permissive", "cdla permissive"),
    ("cdla-sharing", "cdla sharing"),
    ("polyform-noncommercial", f"polyform {_NC}( license)?"),
)

# License names without a version.
_NAME_PATTERNS = (
    ("agpl", "(gnu )?affero (general public license|gpl)"),
    ("agpl", f"{_LICENSED_UNDER}( gnu)? agpl"),
    ("lgpl", "(gnu )?(lesser|library) general public license"),
    ("lgpl", f"{_LICENSED_UNDER}( gnu)? lgpl"),
    ("gpl", "(gnu )?general public license"),
    ("gpl", f"{_LICENSED_UNDER}( gnu)? gpl"),
    ("gpl", "license publique générale( gnu)?"),
    ("gpl", "licencia pública general( de)? gnu"),
    ("gfdl", "gnu free documentation license"),
    ("mit", "mit( x11| expat| style)? license"),
    ("mit", f"{_LICENSED_UNDER} mit"),
    ("mit", "(sous license|licencia) mit"),
    ("mit", "unter der mit lizenz"),
    ("mit", "expat license"),
    ("x11", "x11 license"),
    ("apache", "apache( software)? license"),
    ("bsd", "bsd( style| like)? license"),
    ("bsd-2-clause", "freebsd license"),
    ("isc", "isc license"),
    ("mpl", "mozilla public license"),
    ("epl", "eclipse public license"),
    ("edl", "eclipse distribution license"),
    ("eupl", "european union public license"),
    ("cddl", "common development and distribution license"),
    ("cpl", "common public license"),
    ("cpal", "common public attribution license"),
    ("afl", "academic free license"),
    ("osl", "open software license"),
    ("ecl", "educational community license"),
    ("artistic", "perl artistic license"),
    ("bsl-1.0", "boost software license"),
    ("zlib", "zlib( libpng)? license"),
    ("psf", "python software foundation license"),
    ("php", "php license"),
    ("ruby", "ruby license"),
    ("postgresql", "postgresql license"),
    ("openssl", "openssl license"),
    ("ncsa", "ncsa open source license"),
    ("ms-pl", "microsoft public license"),
    ("ms-rl", "microsoft reciprocal license"),
    ("apsl", "apple public source license"),
    ("upl", "universal permissive license"),
    ("lppl", "latex project public license"),
    ("ofl", "(sil )?open font license"),
    ("cecill", "cecill( free software)? license"),
    ("mulanpsl", "mulan (permissive software license|psl)"),
    ("w3c", "w3c (software|document)( notice and| and document)? license"),
    ("unicode", "unicode( inc)? license"),
    ("zpl", "zope public license"),
    ("blueoak", "blue oak model license"),
    ("unlicense", "the unlicense"),
    ("wtfpl", "wtfpl"),
    ("sspl", "server side public license"),
    ("busl-1.1", "business source license"),
    ("elastic", "elastic license"),
    ("commons-clause", "commons clause( license)?"),
    ("hippocratic", "hippocratic license"),
    ("openrail", "(creativeml |bigscience )?openrail( m)?"),
    ("odbl", "open database license"),
    ("odc-by", "open data commons attribution license"),
    ("pddl", "public domain dedication and license"),
    ("cdla", "community data license agreement"),
    ("ogl", "open government license"),
    ("etalab", "license ouverte"),
    ("dl-de", "datenlizenz deutschland"),
    ("free-art", "free art license"),
    ("cc-by", "creative commons (attribution|namensnennung|atribución|reconocimiento)"),
)

# Rights notices that do not name a specific license.
_NOTICE_PATTERNS = (
    (
        "no-ai-training",
        r"not be used( \S+){0,4} (train|training)( of)? (ai|machine learning)",
    ),
    (
        "no-ai-training",
        "text and data mining( rights)?( is| are)? (prohibited|reserved)",
    ),
    ("reserved", "all rights( are)? reserved"),
    ("reserved", "alle rechte vorbehalten"),
    ("reserved", "tous droits réservés"),
    ("reserved", "todos los derechos reservados"),
    ("reserved", "todos os direitos reservados"),
    ("reserved", "tutti i diritti( sono)? riservati"),
    ("reserved", "alle rechten voorbehouden"),
    ("reserved", "wszelkie prawa zastrzeżone"),
    ("proprietary", "proprietary and confidential"),
    ("proprietary", "confidential and proprietary"),
    ("proprietary", "end user license agreement"),
    ("proprietary", r"unauthori[sz]ed (copying|reproduction)( \S+){0,8} prohibited"),
    ("no-redistribution", r"no part of this \S+ may be reproduced"),
    (
        "no-redistribution",
        r"may not be( \S+){0,4} (redistributed|reproduced|republished)",
    ),
    ("non-commercial", f"for( personal( and)?)? {_NC} (use|purposes) only"),
    ("non-commercial", "not for commercial use"),
    ("research-only", "for (research|academic|educational) (use|purposes) only"),
    (
        "public-domain",
        "(released|dedicated|placed|is|are) (in|into|to) the public domain",
    ),
    ("public-domain", "no known copyright restrictions"),
    ("creative-commons", "creative commons license"),
    ("creative-commons", "some rights reserved"),
    ("copyright", r"copyright( c| ©)? (19|20)\d\d"),
)

RULES = tuple(
    LicenseRule(label, pattern, confidence)
    for confidence, patterns in (
        (0.0, _FALSE_POSITIVE_PATTERNS),
        (1.0, _TAG_PATTERNS),
        (0.95, _LICENSE_TEXT_PATTERNS),
        (0.9, _VERSION_PATTERNS),
        (0.9, _URL_PATTERNS),
        (0.8, _NAME_PATTERNS),
        (0.6, _NOTICE_PATTERNS),
    )
    for label, pattern in patterns
)

# Matches of these rules are always reported, regardless of overlapping detections.
BASE_RULES = (
    LicenseRule("cc-by", "cc by", 0.5),
    LicenseRule("gpl", "general public license", 0.5),
    LicenseRule("reserved", "all rights reserved", 0.5),
)
