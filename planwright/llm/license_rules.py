"""Licence detection rules, in priority order.

Patterns match whole words in text that has been normalised to lower-case words separated by single spaces,
so "GPL-2.0" becomes "gpl 2 0". Within a pattern, `license` expands to `licen[cs]e`, and `@` expands to an
optional version prefix: nothing, a space, "v", "ver" or "version".
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A pattern evaluated only on texts containing one of its `keywords`. Unlabelled rules only suppress matches."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    confidence: float
    base: bool = False


def _build_rule_tier(
    confidence: float, *signatures: tuple[str | None, str, str]
) -> list[LicenseRule]:
    rules = []
    for label, keywords, pattern in signatures:
        expanded_pattern = pattern.replace("license", "licen[cs]e").replace(
            "@", " ?(?:version |ver |v ?)?"
        )
        rules.append(
            LicenseRule(label, tuple(keywords.split()), expanded_pattern, confidence)
        )
    return rules


_GNU = "(?:gnu )?"
_BY_FSF = "(?: as published by the free software foundation)?(?: either)?"
_OR_LATER = "(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_CC = "creative commons (?:license )?"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

# Negations and compatibility notes that mention a licence without granting it.
_NEGATION_RULES = _build_rule_tier(
    0.0,
    (
        None,
        "gpl lgpl agpl",
        f"not (?:licensed|released|distributed|covered) (?:under|by) (?:the )?{_GNU}[la]?gpl",
    ),
    (
        None,
        "mit apache bsd",
        "not (?:licensed|released|distributed) under (?:the |an? )?(?:mit|apache|bsd) license",
    ),
    (None, "domain", "not (?:yet )?in the public domain"),
    (None, "gpl", "gpl (?:in)?compatible|(?:in)?compatible with the gpl"),
)

# Excerpts from licence texts and their standard notices.
_LICENSE_TEXT_RULES = _build_rule_tier(
    1.0,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "bsl-1.0",
        "organization",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "ofl-1.1",
        "font",
        "permission is hereby granted free of charge to any person obtaining a copy of the font",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "isc",
        "fee",
        "permission to use copy modify and(?: or)? distribute this software for any purpose with or without"
        " fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "postgresql",
        "agreement",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "fee",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of(?: [^ ]+){1,15}? may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("wtfpl", "fuck", "do what the fuck you want to(?: public license)?"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor license",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"{_GNU}affero general public license{_BY_FSF}@3(?: 0)?{_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"{_GNU}lesser general public license{_BY_FSF}@3(?: 0)?{_OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"{_GNU}lesser general public license{_BY_FSF}@2 1{_OR_LATER}",
    ),
    (
        "lgpl-2.0-or-later",
        "library",
        f"{_GNU}library general public license{_BY_FSF}@2(?: 0)?{_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "general",
        f"{_GNU}general public license{_BY_FSF}@3(?: 0)?{_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "general",
        f"{_GNU}general public license{_BY_FSF}@2(?: 0)?{_OR_LATER}",
    ),
)

# URLs at which the licences are published.
_URL_RULES = _build_rule_tier(
    0.95,
    (
        "cc-by-nc-nd",
        "creativecommons",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("agpl", "gnu", "gnu org licenses agpl html"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser) html"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl html"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "mit", "opensource org licenses? mit(?: license)?|mit license org"),
    ("isc", "isc", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("ofl-1.1", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("unlicense", "unlicense", "unlicense org"),
)

# Names and identifiers that refer to exactly one licence.
_NAME_RULES = _build_rule_tier(
    0.9,
    ("cc-by-nc-nd", "cc", "cc by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nc-nd", "attribution", f"(?:{_CC})?attribution {_NC} {_ND}"),
    ("cc-by-nc-sa", "attribution", f"(?:{_CC})?attribution {_NC} {_SA}"),
    ("cc-by-nc", "attribution", f"(?:{_CC})?attribution {_NC}"),
    ("cc-by-nd", "attribution", f"(?:{_CC})?attribution {_ND}"),
    ("cc-by-sa", "attribution", f"(?:{_CC})?attribution {_SA}"),
    (
        "cc-by",
        "attribution",
        f"{_CC}attribution|attribution [1-4] [05] (?:international|unported|generic)",
    ),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    (
        "cc-by-nc",
        "namensnennung",
        f"(?:{_CC})?namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        f"(?:{_CC})?namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nd", "namensnennung", f"(?:{_CC})?namensnennung keine bearbeitung(?:en)?"),
    ("cc-by-nc", "commerciale", f"(?:{_CC})?attribution pas d.utilisation commerciale"),
    ("cc-by-sa", "partage", f"(?:{_CC})?attribution partage dans les m.mes conditions"),
    (
        "cc-by-nc",
        "nocomercial comercial",
        f"(?:{_CC})?(?:atribuci.n|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-sa",
        "compartirigual compartir",
        f"(?:{_CC})?(?:atribuci.n|reconocimiento) compartir ?igual",
    ),
    ("cc-by", "commons", f"{_CC}(?:namensnennung|atribuci.n|reconocimiento|paternit.)"),
    ("cc0-1.0", "cc0 zero", f"(?:{_CC})?cc0(?: 1 0)?|(?:{_CC}|cc )zero"),
    ("agpl-3.0-or-later", "agpl agplv3 agpl3", f"{_GNU}agpl@3(?: 0)?{_OR_LATER}"),
    ("agpl-3.0", "agpl agplv3 agpl3", f"{_GNU}agpl@3(?: 0)?"),
    (
        "agpl-3.0",
        "affero",
        f"{_GNU}affero (?:general public license|gpl){_BY_FSF}@3(?: 0)?",
    ),
    ("agpl-1.0", "affero", "affero general public license@1(?: 0)?"),
    ("lgpl-3.0-or-later", "lgpl lgplv3 lgpl3", f"{_GNU}lgpl@3(?: 0)?{_OR_LATER}"),
    ("lgpl-2.1-or-later", "lgpl lgplv2 lgpl2", f"{_GNU}lgpl@2 1{_OR_LATER}"),
    ("lgpl-3.0", "lgpl lgplv3 lgpl3", f"{_GNU}lgpl@3(?: 0)?"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", f"{_GNU}lgpl@2 1"),
    ("lgpl-2.0", "lgpl lgplv2 lgpl2", f"{_GNU}lgpl@2(?: 0)?"),
    (
        "lgpl-3.0",
        "lesser",
        f"{_GNU}lesser (?:general public license|gpl){_BY_FSF}@3(?: 0)?",
    ),
    ("lgpl-2.1", "lesser", f"{_GNU}lesser (?:general public license|gpl){_BY_FSF}@2 1"),
    ("lgpl-2.0", "library", f"{_GNU}library general public license{_BY_FSF}@2(?: 0)?"),
    (
        "gpl-2.0-with-classpath",
        "classpath",
        f"{_GNU}gpl@2(?: 0)?(?: only)? with (?:the )?classpath exception",
    ),
    (
        "gpl-3.0-with-gcc",
        "gcc",
        "gcc runtime library exception|gpl 3 0 with gcc exception",
    ),
    ("gpl-3.0-or-later", "gpl gplv3 gpl3", f"{_GNU}gpl@3(?: 0)?{_OR_LATER}"),
    ("gpl-2.0-or-later", "gpl gplv2 gpl2", f"{_GNU}gpl@2(?: 0)?{_OR_LATER}"),
    ("gpl-3.0", "gpl gplv3 gpl3", f"{_GNU}gpl@3(?: 0)?"),
    ("gpl-2.0", "gpl gplv2 gpl2", f"{_GNU}gpl@2(?: 0)?"),
    ("gpl-1.0", "gpl gplv1 gpl1", f"{_GNU}gpl@1(?: 0)?"),
    ("gpl-3.0", "general", f"{_GNU}general public license{_BY_FSF}@3(?: 0)?"),
    ("gpl-2.0", "general", f"{_GNU}general public license{_BY_FSF}@2(?: 0)?"),
    ("gpl-1.0", "general", f"{_GNU}general public license{_BY_FSF}@1(?: 0)?"),
    ("gpl-3.0", "general", f"version 3 of the {_GNU}general public license"),
    ("gpl-2.0", "general", f"version 2 of the {_GNU}general public license"),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"{_GNU}(?:free documentation license|gfdl)@1 3",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"{_GNU}(?:free documentation license|gfdl)@1 2",
    ),
    (
        "gfdl-1.1",
        "documentation gfdl",
        f"{_GNU}(?:free documentation license|gfdl)@1 1",
    ),
    ("apache-2.0-with-llvm", "llvm", "apache(?: license)?@2 0 with llvm exceptions?"),
    ("apache-2.0", "apache", "apache (?:software )?license@2(?: 0)?"),
    (
        "apache-2.0",
        "apache",
        "(?:license|identifier|under) apache@2(?: 0)?|apache@2(?: 0)? licensed?",
    ),
    ("apache-1.1", "apache", "apache (?:software )?license@1 1|identifier apache 1 1"),
    ("apache-1.0", "apache", "apache (?:software )?license@1 0|identifier apache 1 0"),
    ("mit-0", "mit", "(?:spdx license identifier )?mit 0|mit no attribution"),
    ("mit", "mit", "mit(?: x11| expat)? licensed?"),
    (
        "mit",
        "mit",
        "spdx license identifier mit|license mit|licensed under (?:the )?mit",
    ),
    ("mit", "expat", "expat license"),
    (
        "bsd-2-clause",
        "bsd",
        "bsd (?:2|two) clause(?: license)?|(?:2|two) clause bsd(?: license)?",
    ),
    (
        "bsd-3-clause",
        "bsd",
        "bsd (?:3|three) clause(?: license)?|(?:3|three) clause bsd(?: license)?",
    ),
    (
        "bsd-4-clause",
        "bsd",
        "bsd (?:4|four) clause(?: license)?|(?:4|four) clause bsd(?: license)?",
    ),
    ("bsd-2-clause", "bsd freebsd", "(?:simplified bsd|freebsd) license"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised) bsd license"),
    ("bsd-4-clause", "bsd", "(?:original|old) bsd license"),
    ("bsd-3-clause-clear", "bsd", "clear bsd license|bsd 3 clause clear"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("0bsd", "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd(?: license)?"),
    ("isc", "isc", "isc license|license (?:identifier )?isc"),
    ("mpl-2.0", "mozilla mpl mplv2 mpl2", "(?:mozilla public license|mpl)@2(?: 0)?"),
    ("mpl-1.1", "mozilla mpl mplv1 mpl1", "(?:mozilla public license|mpl)@1 1"),
    ("mpl-1.0", "mozilla mpl mplv1 mpl1", "(?:mozilla public license|mpl)@1 0"),
    ("npl", "netscape", "netscape public license"),
    ("epl-2.0", "eclipse epl eplv2 epl2", "(?:eclipse public license|epl)@2 0"),
    ("epl-1.0", "eclipse epl eplv1 epl1", "(?:eclipse public license|epl)@1 0"),
    ("edl-1.0", "eclipse", "eclipse distribution license"),
    ("cpl-1.0", "common cpl", "common public license|cpl 1 0"),
    ("cpal-1.0", "attribution cpal", "common public attribution license|cpal 1 0"),
    ("ipl-1.0", "ibm", "ibm public license"),
    (
        "cddl-1.1",
        "cddl development",
        "(?:common development and distribution license(?: cddl)?|cddl)@1 1",
    ),
    (
        "cddl-1.0",
        "cddl development",
        "(?:common development and distribution license(?: cddl)?|cddl)@1 0",
    ),
    ("eupl-1.2", "eupl european", "(?:european union public license|eupl)@1 2"),
    ("eupl-1.1", "eupl european", "(?:european union public license|eupl)@1 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cecill-2.1", "cecill", "cecill(?: license)?@2 1"),
    ("artistic-2.0", "artistic", "artistic license@2(?: 0)?|artistic 2 0"),
    ("artistic-1.0", "artistic", "artistic license@1(?: 0)?|artistic 1 0"),
    ("perl", "perl", "under the same terms as perl(?: 5)? itself"),
    (
        "python-2.0",
        "python psf",
        "python software foundation license|psf license|psf 2 0",
    ),
    ("php", "php", "php license"),
    ("ruby", "ruby", "ruby(?: s)? license"),
    ("zpl", "zope", "zope public license"),
    ("zlib", "zlib", "zlib(?: libpng)? license|license (?:identifier )?zlib"),
    ("libpng", "libpng", "libpng license"),
    ("bsl-1.0", "boost bsl", "boost software license|bsl 1 0"),
    ("ncsa", "ncsa", "ncsa (?:open source )?license"),
    ("postgresql", "postgresql", "postgresql license"),
    ("openssl", "openssl ssleay", "(?:openssl|ssleay) license"),
    ("oldap", "openldap", "openldap public license"),
    ("sleepycat", "sleepycat", "sleepycat (?:public )?license"),
    ("curl", "curl", "curl license"),
    ("vim", "vim", "vim license"),
    ("x11", "x11", "x11 license"),
    (
        "w3c",
        "w3c",
        "w3c (?:software |document )(?:and document )?(?:notice and )?license",
    ),
    ("unicode", "unicode", "unicode (?:inc )?license"),
    ("ftl", "freetype", "freetype (?:project )?license"),
    ("lppl", "latex lppl", "latex project public license|lppl"),
    ("qpl-1.0", "q qpl", "q public license|qpl 1 0"),
    ("afl", "academic afl", "academic free license|afl [1-3] [0-2]"),
    ("osl", "software osl", "open software license|osl [1-3] [01]"),
    ("ecl-2.0", "educational", "educational community license"),
    ("upl-1.0", "permissive upl", "universal permissive license|upl 1 0"),
    ("apsl", "apple", "apple public source license"),
    ("ms-pl", "microsoft pl", "microsoft public license|ms pl"),
    ("ms-rl", "reciprocal rl", "microsoft reciprocal license|ms rl"),
    ("rpl", "reciprocal", "reciprocal public license"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("mulanpsl", "mulan mulanpsl", "mulan ?psl|mulan permissive software license"),
    ("blueoak-1.0.0", "oak blueoak", "blue oak model license|blueoak 1 0 0"),
    ("unlicense", "unlicense", "the unlicense|license (?:identifier )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware ware", "beer ?ware license"),
    ("ofl-1.1", "font ofl", "(?:sil )?open font license|ofl 1 1"),
    ("ipa", "ipa", "ipa font license"),
    ("cern-ohl", "cern", "cern (?:ohl|open hardware license)"),
    ("odbl-1.0", "odbl database", "odbl|open database license"),
    ("odc-by-1.0", "odc attribution", "odc by|open data commons attribution license"),
    ("pddl-1.0", "dedication", "public domain dedication and license"),
    (
        "cdla-permissive",
        "permissive",
        "(?:cdla|community data license agreement) permissive",
    ),
    ("cdla-sharing", "sharing", "(?:cdla|community data license agreement) sharing"),
    ("ogl", "government", "open government license"),
    ("etalab-2.0", "ouverte etalab", "license ouverte|etalab 2 0"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("opl", "publication", "open publication license"),
    ("lal", "art", "free art license|license art libre"),
    ("sspl-1.0", "side sspl", "server side public license|sspl"),
    ("busl-1.1", "business busl", "business source license|busl 1 1"),
    ("elastic-2.0", "elastic", "elastic license"),
    ("commons-clause", "clause", "commons clause"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("hippocratic", "hippocratic", "hippocratic license"),
    ("openrail", "openrail responsible", "openrail(?: m)?|responsible ai license"),
)

# Licence family names that do not specify a version.
_FAMILY_RULES = _build_rule_tier(
    0.7,
    ("agpl", "affero agpl", f"{_GNU}(?:affero (?:general public license|gpl)|agpl)"),
    (
        "lgpl",
        "lesser library lgpl",
        f"{_GNU}(?:(?:lesser|library) (?:general public license|gpl)|lgpl)",
    ),
    ("gpl", "gnu", "gnu (?:general public license|public license|gpl)"),
    ("gpl", "gpl", "under (?:the )?gpl|gpl licensed?"),
    ("gpl", "publique", "license publique g.n.rale"),
    ("gpl", "licencia", "licencia p.blica general"),
    ("gfdl", "documentation gfdl", f"{_GNU}free documentation license|gfdl"),
    ("apache", "apache", "apache (?:software )?license"),
    ("bsd", "bsd", "bsd (?:style |like )?licensed?"),
    ("mpl", "mozilla", "mozilla public license"),
    ("epl", "eclipse", "eclipse public license"),
    ("cddl", "cddl development", "common development and distribution license|cddl"),
    ("eupl", "eupl european", "european union public license|eupl"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic", "under (?:the terms of )?the artistic license"),
    (
        "cc",
        "commons",
        "creative commons (?:public )?(?:license|lizenz)|(?:license|licencia) creative commons",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    ),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    (
        "public-domain",
        "domaine dominio",
        "dans le domaine public|(?:de|en el) dominio p.blico",
    ),
    (
        "public-domain",
        "reserved restrictions",
        "no rights reserved|no known copyright restrictions",
    ),
)

# Notices that reserve rights or restrict use.
_RIGHTS_RESERVED_RULES = _build_rule_tier(
    0.6,
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r.serv.s"),
    ("reserved", "reservados", "todos (?:los derechos|os direitos) reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|distribution)(?: [^ ]+){0,10}? prohibited",
    ),
    ("proprietary", "reproduced", "no part of this(?: [^ ]+){1,3}? may be reproduced"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("eula", "agreement", "end user license agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal )?(?:and )?{_NC} (?:use|purposes) only",
    ),
    ("no-data-mining", "mining", "including (?:those )?for text and data mining"),
)

# Literal phrases that are reported at every occurrence, regardless of surrounding matches.
_BASE_RULES = [
    LicenseRule("cc-by", ("cc",), "cc by", 0.5, base=True),
    LicenseRule("gpl", ("general",), "general public license", 0.5, base=True),
    LicenseRule("reserved", ("reserved",), "all rights reserved", 0.6, base=True),
]

RULES = (
    *_NEGATION_RULES,
    *_LICENSE_TEXT_RULES,
    *_URL_RULES,
    *_NAME_RULES,
    *_FAMILY_RULES,
    *_RIGHTS_RESERVED_RULES,
    *_BASE_RULES,
)
