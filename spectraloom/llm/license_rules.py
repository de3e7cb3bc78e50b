"""License detection rules, in order of precedence.

Patterns match whole words in normalized text (lowercase words joined by single spaces), so "v2.0" becomes "v2 0" and
"GPL-3.0-only" becomes "gpl 3 0 only". Each entry holds a label, a keyword that every match must contain, and a pattern.
Labels are lowercase SPDX identifiers, or the license family name when the text gives no version.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license detection rule. Rules without a label emit no detections and only suppress overlapping matches."""

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float


# Literal (phrase, label) pairs. Every occurrence is reported, regardless of context.
PHRASES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)

_PATTERN_MACROS = {
    "<license>": "licen[cs]e",
    "<number>": "(?:<v>[0-9](?: [0-9])?)?",
    "<v>": " ?(?:version |ver |v ?)?",
    "<gpl>": "general public licen[cs]e",
    "<fsf>": "as published by the free software foundation",
    "<later>": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "<cc>": "creative commons attribution",
    "<nc>": "non ?commercial",
    "<sa>": "share ?alike",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<under>": "(?:licen[cs]ed|released|distributed|available|published|provided|covered) (?:under|by)",
    "<words>": "(?: [^ ]+){0,6}?",
}

# Phrases that mention a license without granting it.
_NEGATION_PATTERNS = [
    (None, " not ", "not (?:<under>|under)<words> <license><number>"),
    (
        None,
        " not ",
        "not <under> (?:the )?(?:gnu )?(?:[al]?gpl|mit|bsd|mpl|apache)<number>(?! <license>)",
    ),
    (None, "no longer", "no longer <under><words> <license><number>"),
    (None, "compatible with", "(?:in)?compatible with<words> <license><number>"),
    (
        None,
        "compatible with",
        "(?:in)?compatible with (?:the )?(?:gnu )?[al]?gpl<number>",
    ),
    (None, "compatible", "[al]?gpl(?:<v>[0-9])? (?:in)?compatible"),
    (None, "public domain", "not (?:in|part of) the public domain"),
    (None, "public domain", "public domain (?:names?|registry|registrar|suffix)"),
    (
        None,
        "artistic licen",
        "(?:takes?|took|taking|taken|with|some|of) artistic <license>",
    ),
]

# URLs of license texts.
_URL_PATTERNS = [
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("apache-1.1", "apache org", "apache org licenses license 1 1"),
    ("mit", "opensource org", "opensource org licenses? mit(?: license)?"),
    ("isc", "opensource org", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource org", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org", "opensource org licenses? bsd 3 clause"),
    ("gpl-3.0", "gnu org", "gnu org licenses gpl 3 0"),
    ("gpl-2.0", "gnu org", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("lgpl-3.0", "gnu org", "gnu org licenses lgpl 3 0"),
    ("lgpl-2.1", "gnu org", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("agpl-3.0", "gnu org", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl-1.3", "gnu org", "gnu org licenses fdl 1 3"),
    ("mpl-2.0", "mozilla org", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2.0", "eclipse org", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse org", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("unlicense", "unlicense org", "unlicense org"),
    ("ofl-1.1", "sil org", "scripts sil org ofl"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero(?: 1 0)?"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
]

# Excerpts from license texts and their standard notices.
_LICENSE_TEXT_PATTERNS = [
    (
        "mit",
        "free of charge",
        "is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    ("ofl-1.1", "font software", "to any person obtaining a copy of the font software"),
    (
        "bsl-1.0",
        "or organization",
        "free of charge to any person or organization obtaining a copy of the software",
    ),
    ("unicode", "unicode data files", "obtaining a copy of the unicode data files"),
    ("ncsa", "deal with the", "to deal with the software without restriction"),
    (
        "x11",
        "x consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "without fee",
        "this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "without fee",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "postgresql",
        "without fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "without fee",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "binary forms",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "to endorse",
        "nor the names of (?:its|their) contributors may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising materials",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "apache-2.0",
        "apache licen",
        "apache <license> version 2 0 the <license> you may not use this file except",
    ),
    (
        "apache-2.0",
        "foundation asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-1.1",
        "developed by the apache",
        "includes software developed by the apache software foundation",
    ),
    (
        "openssl",
        "openssl project",
        "includes software developed by the openssl project",
    ),
    (
        "php-3.01",
        "php software",
        "this product includes php software freely available from",
    ),
    (
        "gpl-3.0-or-later",
        "either version",
        "gnu <gpl> <fsf> either version 3(?: of the <license>)? <later>",
    ),
    (
        "gpl-2.0-or-later",
        "either version",
        "gnu <gpl> <fsf> either version 2(?: of the <license>)? <later>",
    ),
    (
        "gpl-1.0-or-later",
        "either version",
        "gnu <gpl> <fsf> either version 1(?: of the <license>)? <later>",
    ),
    ("gpl-3.0", "free software foundation", "gnu <gpl> <fsf> version 3"),
    ("gpl-2.0", "free software foundation", "gnu <gpl> <fsf> version 2"),
    (
        "lgpl-3.0-or-later",
        "either version",
        "lesser <gpl> <fsf> either version 3(?: of the <license>)? <later>",
    ),
    (
        "lgpl-2.1-or-later",
        "either version",
        "lesser <gpl> <fsf> either version 2 1(?: of the <license>)? <later>",
    ),
    (
        "lgpl-2.0-or-later",
        "either version",
        "library <gpl> <fsf> either version 2(?: of the <license>)? <later>",
    ),
    (
        "agpl-3.0-or-later",
        "either version",
        "affero <gpl> <fsf> either version 3(?: of the <license>)? <later>",
    ),
    (
        "gfdl",
        "invariant sections",
        "with no invariant sections (?:with )?no front cover texts",
    ),
    (
        "fsfap",
        "without royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited permission",
        "free software foundation gives unlimited permission to copy",
    ),
    (
        "mpl-2.0",
        "copy of the mpl",
        "if a copy of the mpl was not distributed with this file",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived all",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "beerware",
        "buy me a beer",
        "you think this stuff is worth it you can buy me a beer",
    ),
    ("json", "good not evil", "the software shall be used for good not evil"),
    ("blessing", "a blessing", "in place of a legal notice here is a blessing"),
    ("artistic-1.0-perl", "as perl", "under the same terms as perl(?: 5)? itself"),
    ("ruby", "as ruby", "under the same terms as ruby(?: itself)?"),
    ("ijg", "jpeg group", "based in part on the work of the independent jpeg group"),
    (
        "classpath-exception-2.0",
        "independent modules",
        "permission to link this library with independent modules",
    ),
    (
        "commons-clause",
        "right to sell",
        "does not grant to you the right to sell the software",
    ),
    (
        "proprietary",
        "copying of this",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
    (
        "proprietary",
        "no part of this",
        "no part of this (?:book|publication|work|document) may be reproduced",
    ),
]

# Names and abbreviations that identify the license terms unambiguously.
_VERSION_PATTERNS = [
    ("apache-2.0", "apache", "apache(?: software| public)?(?: <license>)?<v>2 0"),
    ("apache-2.0", "apache", "apache(?: <license><v>2|<v>2 <license>)"),
    ("apache-2.0", " asl", "asl<v>2 0"),
    ("apache-1.1", "apache", "apache(?: software)? <license><v>1 1"),
    ("apache-1.0", "apache", "apache(?: software)? <license><v>1 0"),
    ("mit", " mit ", "mit(?: x11| expat)? <license>d?"),
    ("mit", " mit ", "(?:<under>(?: the)?|license(?: identifier)?) mit"),
    ("mit", "expat licen", "expat <license>"),
    ("mit", " mit ", "mit lizenz|(?:sous|la) licen(?:ce|cia|za) mit"),
    (
        "mit-0",
        " mit ",
        "mit no attribution(?: <license>)?|license identifier mit 0|mit 0 <license>",
    ),
    ("gpl-3.0-or-later", "general public", "<gpl><v>3(?: 0)? <later>"),
    ("gpl-2.0-or-later", "general public", "<gpl><v>2(?: 0)? <later>"),
    (
        "gpl-3.0",
        "general public",
        "<gpl>(?: gpl)?<v>3(?: 0)?|version 3 of the gnu <gpl>",
    ),
    (
        "gpl-2.0",
        "general public",
        "<gpl>(?: gpl)?<v>2(?: 0)?|version 2 of the gnu <gpl>",
    ),
    ("gpl-1.0", "general public", "<gpl><v>1(?: 0)?"),
    ("gpl-3.0-or-later", " gpl", "gpl<v>3(?: 0)? <later>"),
    ("gpl-2.0-or-later", " gpl", "gpl<v>2(?: 0)? <later>"),
    ("gpl-3.0", " gpl", "gpl<v>3(?: 0)?"),
    ("gpl-2.0", " gpl", "gpl<v>2(?: 0)?"),
    ("lgpl-3.0-or-later", "lesser general", "lesser <gpl><v>3(?: 0)? <later>"),
    ("lgpl-2.1-or-later", "lesser general", "lesser <gpl><v>2 1 <later>"),
    (
        "lgpl-2.0-or-later",
        "general public",
        "(?:lesser|library) <gpl><v>2(?: 0)? <later>",
    ),
    ("lgpl-3.0", "lesser general", "lesser <gpl>(?: lgpl)?<v>3(?: 0)?"),
    ("lgpl-2.1", "lesser general", "lesser <gpl>(?: lgpl)?<v>2 1"),
    ("lgpl-2.0", "general public", "(?:lesser|library) <gpl><v>2(?: 0)?"),
    ("lgpl-3.0-or-later", "lgpl", "lgpl<v>3(?: 0)? <later>"),
    ("lgpl-2.1-or-later", "lgpl", "lgpl<v>2 1 <later>"),
    ("lgpl-3.0", "lgpl", "lgpl<v>3(?: 0)?"),
    ("lgpl-2.1", "lgpl", "lgpl<v>2 1"),
    ("lgpl-2.0", "lgpl", "lgpl<v>2(?: 0)?"),
    ("agpl-3.0-or-later", "affero", "affero (?:<gpl>|gpl)<v>3(?: 0)? <later>"),
    ("agpl-3.0", "affero", "affero (?:<gpl>|gpl)(?: agpl)?<v>3(?: 0)?"),
    ("agpl-1.0", "affero", "affero <gpl><v>1(?: 0)?"),
    ("agpl-3.0-or-later", "agpl", "agpl<v>3(?: 0)? <later>"),
    ("agpl-3.0", "agpl", "agpl<v>3(?: 0)?"),
    ("gfdl-1.3", "free documentation", "free documentation <license><v>1 3"),
    ("gfdl-1.2", "free documentation", "free documentation <license><v>1 2"),
    ("gfdl-1.1", "free documentation", "free documentation <license><v>1 1"),
    ("gfdl-1.3", "gfdl", "gfdl<v>1 3"),
    ("mpl-2.0", "mozilla public", "mozilla public <license>(?: mpl)?<v>2(?: 0)?"),
    ("mpl-1.1", "mozilla public", "mozilla public <license>(?: mpl)?<v>1 1"),
    ("mpl-1.0", "mozilla public", "mozilla public <license><v>1 0"),
    ("mpl-2.0", " mpl", "mpl<v>2(?: 0)?"),
    ("mpl-1.1", " mpl", "mpl<v>1 1"),
    ("epl-2.0", "eclipse public", "eclipse public <license><v>2(?: 0)?"),
    ("epl-1.0", "eclipse public", "eclipse public <license><v>1(?: 0)?"),
    ("epl-2.0", " epl", "epl<v>2 0"),
    ("epl-1.0", " epl", "epl<v>1 0"),
    (
        "cddl-1.1",
        "and distribution licen",
        "common development and distribution <license>(?: cddl)?<v>1 1",
    ),
    (
        "cddl-1.0",
        "and distribution licen",
        "common development and distribution <license>(?: cddl)?<v>1 0",
    ),
    ("cddl-1.1", "cddl", "cddl<v>1 1"),
    ("cddl-1.0", "cddl", "cddl<v>1 0"),
    ("eupl-1.2", "union public", "european union public <license>(?: eupl)?<v>1 2"),
    ("eupl-1.1", "union public", "european union public <license>(?: eupl)?<v>1 1"),
    ("eupl-1.2", "eupl", "eupl<v>1 2"),
    ("eupl-1.1", "eupl", "eupl<v>1 1"),
    ("0bsd", "bsd", "0bsd|(?:bsd zero clause|zero clause bsd)(?: <license>)?"),
    ("bsd-1-clause", "bsd", "bsd (?:1|one) clause|(?:1|one) clause bsd"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd", "simplified bsd|freebsd <license>"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised) bsd <license>"),
    ("bsd-3-clause-clear", "bsd", "bsd 3 clause clear|clear bsd <license>"),
    (
        "bsd-4-clause",
        "bsd",
        "bsd (?:4|four) clause|(?:4|four) clause bsd|(?:original|old) bsd <license>",
    ),
    ("artistic-2.0", "artistic", "artistic(?: <license>)?<v>2 0"),
    ("artistic-1.0", "artistic", "artistic(?: <license>)?<v>1 0"),
    ("afl-3.0", "academic free", "academic free <license>(?: afl)?<v>3 0"),
    ("afl-2.1", "academic free", "academic free <license>(?: afl)?<v>2 1"),
    ("osl-3.0", "open software", "open software <license>(?: osl)?<v>3 0"),
    ("osl-2.1", "open software", "open software <license>(?: osl)?<v>2 1"),
    ("ecl-2.0", "educational community", "educational community <license><v>2 0"),
    (
        "lppl-1.3c",
        "latex project",
        "latex project public <license>(?: either)?<v>1 3c?",
    ),
    ("cecill-2.1", "cecill", "cecill(?: <license>)?<v>2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "mulanpsl-2.0",
        "mulan",
        "mulan(?: ?psl| permissive software <license>)<v>2(?: 0)?",
    ),
    ("zpl-2.1", "zope public", "zope public <license>(?: zpl)?<v>2 1"),
    ("apsl-2.0", "apple public", "apple public source <license><v>2 0"),
    ("ofl-1.1", "open font", "open font <license>(?: ofl)?<v>1 1"),
    ("ofl-1.1", " ofl", "ofl<v>1 1"),
    ("bsl-1.0", "boost software", "boost software <license>(?:<v>1 0)?"),
    ("bsl-1.0", " bsl", "bsl<v>1 0"),
    ("busl-1.1", "business source", "business source <license>(?:<v>1 1)?"),
    ("elastic-2.0", "elastic licen", "elastic <license><v>2(?: 0)?"),
    ("sspl-1.0", "server side public", "server side public <license>(?:<v>1)?"),
    ("llvm-exception", "llvm exception", "with llvm exceptions?"),
    ("classpath-exception-2.0", "classpath exception", "classpath exception"),
    ("gcc-exception-3.1", "gcc runtime", "gcc runtime library exception"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    (
        "cc0-1.0",
        "creative commons",
        "creative commons (?:zero|public domain dedication)",
    ),
    ("cc-by", "creative commons", "<cc>"),
    ("cc-by-sa", "creative commons", "<cc> <sa>"),
    ("cc-by-nd", "creative commons", "<cc> <nd>"),
    ("cc-by-nc", "creative commons", "<cc> <nc>"),
    ("cc-by-nc-sa", "creative commons", "<cc> <nc> <sa>"),
    ("cc-by-nc-nd", "creative commons", "<cc> <nc> <nd>"),
    ("cc-by", "cc by", "cc by(?: [1-4] [05]| <license>)"),
    ("cc-by-sa", "cc by", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd(?: [1-4] [05])?"),
    (
        "cc-by",
        "creative commons",
        "creative commons (?:namensnennung|reconocimiento|atribución|paternité)",
    ),
    (
        "cc-by-sa",
        "gleichen bedingungen",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-sa", "mêmes conditions", "<cc> partage dans les mêmes conditions"),
    (
        "cc-by-sa",
        "compartir",
        "creative commons (?:reconocimiento|atribución) compartir ?igual",
    ),
    ("cc-by-nc", "kommerziell", "creative commons namensnennung nicht ?kommerziell"),
    ("cc-by-nc", "utilisation commerciale", "<cc> pas d[ ’]utilisation commerciale"),
    (
        "cc-by-nc",
        "comercial",
        "creative commons (?:reconocimiento|atribución) no ?comercial",
    ),
    ("odbl-1.0", "open database", "open database <license>"),
    ("odbl-1.0", "odbl", "odbl(?:<v>1 0)?"),
    ("odc-by-1.0", "open data commons", "open data commons attribution <license>"),
    ("pddl-1.0", "dedication and licen", "public domain dedication and <license>"),
    (
        "cdla-permissive",
        "permissive",
        "(?:community data <license> agreement|cdla) permissive",
    ),
    (
        "cdla-sharing-1.0",
        "sharing",
        "(?:community data <license> agreement|cdla) sharing",
    ),
    ("ogl-uk-3.0", "open government", "open government <license><v>3(?: 0)?"),
    ("etalab-2.0", "licence ouverte", "licence ouverte(?: open licence)?<v>2 0"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("polyform-noncommercial-1.0.0", "polyform", "polyform <nc>"),
    ("polyform-small-business-1.0.0", "polyform", "polyform small business"),
    ("blueoak-1.0.0", "blue oak", "blue oak model <license>"),
    ("upl-1.0", "universal permissive", "universal permissive <license>"),
    ("ms-pl", "microsoft public", "microsoft public <license>"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal <license>"),
    ("isc", " isc", "isc <license>d?|<license>(?: identifier)? isc"),
    ("zlib", "zlib", "zlib(?: libpng)? <license>|<license>(?: identifier)? zlib"),
    ("unlicense", "unlicense", "(?:the|<license>|identifier) unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
]

# License names without a version.
_FAMILY_PATTERNS = [
    ("apache", "apache", "apache(?: software)? <license>d?"),
    ("gpl", "general public", "<gpl>"),
    ("gpl", " gpl", "(?:gnu|<under>(?: the)?) gpl|gpl <license>d?"),
    ("gpl", "gnu public", "gnu public <license>"),
    ("gpl", "publique générale", "licence publique générale"),
    ("gpl", "pública general", "licencia pública general"),
    ("lgpl", "general public", "(?:lesser|library) <gpl>"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "affero", "affero (?:<gpl>|gpl(?: <license>)?)"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "free documentation", "free documentation <license>"),
    ("gfdl", "fdl", "gfdl|gnu fdl"),
    ("bsd", "bsd", "bsd(?: style| like)? <license>d?"),
    ("mit", " mit ", "mit (?:style|like) <license>"),
    ("mpl", "mozilla public", "mozilla public <license>"),
    ("npl", "netscape public", "netscape public <license>"),
    ("epl", "eclipse public", "eclipse public <license>"),
    ("bsd-3-clause", "eclipse distribution", "eclipse distribution <license>"),
    ("cddl", "and distribution licen", "common development and distribution <license>"),
    ("cpl-1.0", "common public", "common public <license>"),
    ("cpal-1.0", "common public", "common public attribution <license>"),
    ("ipl-1.0", "ibm public", "ibm public <license>"),
    ("spl-1.0", "sun public", "sun public <license>"),
    ("qpl-1.0", "q public", "q public <license>"),
    ("rpl", "reciprocal public", "reciprocal public <license>"),
    ("erlpl-1.1", "erlang public", "erlang public <license>"),
    ("oldap", "openldap public", "openldap public <license>"),
    ("eupl", "union public", "european union public <license>"),
    ("artistic", "artistic licen", "(?:the|perl) artistic <license>"),
    ("afl", "academic free", "academic free <license>"),
    ("osl", "open software", "open software <license>"),
    ("lppl", "latex project", "latex project public <license>"),
    ("cecill", "cecill", "cecill"),
    ("zpl", "zope public", "zope public <license>"),
    ("apsl", "apple public", "apple public source <license>"),
    ("ofl", "open font", "open font <license>"),
    ("ogl", "open government", "open government <license>"),
    ("opubl-1.0", "open publication", "open publication <license>"),
    ("lal", " art ", "free art <license>|licence art libre"),
    ("psf-2.0", "python software", "python software foundation <license>"),
    ("php", "php licen", "php <license>"),
    ("ruby", "ruby licen", "ruby <license>"),
    ("postgresql", "postgresql licen", "postgresql <license>"),
    ("openssl", "openssl licen", "openssl <license>"),
    ("ncsa", "ncsa", "ncsa open source <license>"),
    ("nasa-1.3", "nasa open", "nasa open source agreement"),
    ("w3c", "w3c", "w3c software (?:and document )?(?:notice and )?<license>"),
    ("x11", "x11 licen", "x11 <license>"),
    ("vim", "vim licen", "vim <license>"),
    ("ftl", "freetype", "freetype(?: project)? <license>"),
    ("sleepycat", "sleepycat", "sleepycat(?: public)? <license>"),
    ("beerware", "beer", "beer ?ware <license>"),
    ("hippocratic", "hippocratic licen", "hippocratic <license>"),
    ("openrail", "rail", "(?:creativeml|bigscience|bigcode) open ?rail(?: m)?"),
    ("commons-clause", "commons clause", "commons clause"),
]

# Rights statements that do not name a specific license.
_HINT_PATTERNS = [
    ("cc", "creative commons", "creative commons"),
    ("public-domain", "public domain", "(?:in|into|to) the public domain"),
    ("public-domain", "known copyright", "no known copyright restrictions"),
    ("public-domain", "domaine public", "dans le domaine public"),
    ("public-domain", "dominio público", "(?:en el|de) dominio público"),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
    ("all-rights-reserved", "rechte vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "tous droits", "tous droits r[eé]serv[eé]s"),
    (
        "all-rights-reserved",
        "los derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos reservados", "todos os direitos reservados"),
    ("all-rights-reserved", "rechten voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "user licen", "end user <license> agreement"),
    (
        "proprietary",
        "written",
        "without (?:the )?(?:prior|express) written (?:permission|consent) of",
    ),
    (
        "non-commercial",
        "commercial",
        "for (?:personal (?:and )?)?<nc> (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is (?:strictly )?prohibited",
    ),
    (
        "non-commercial",
        " only",
        "for (?:academic|research|educational) (?:use|purposes) only",
    ),
    (
        "no-redistribution",
        "redistribute",
        "(?:do not|may not be|must not be) redistributed?",
    ),
]


def _build_rules(
    specs: list[tuple[str | None, str, str]], priority: int, confidence: float
) -> list[LicenseRule]:
    def expand(pattern: str) -> str:
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        return pattern

    return [
        LicenseRule(label, keyword, expand(pattern), priority, confidence)
        for label, keyword, pattern in specs
    ]


RULES = (
    *_build_rules(_NEGATION_PATTERNS, priority=5, confidence=0.0),
    *_build_rules(_URL_PATTERNS, priority=4, confidence=0.95),
    *_build_rules(_LICENSE_TEXT_PATTERNS, priority=4, confidence=1.0),
    *_build_rules(_VERSION_PATTERNS, priority=3, confidence=0.9),
    *_build_rules(_FAMILY_PATTERNS, priority=2, confidence=0.7),
    *_build_rules(_HINT_PATTERNS, priority=1, confidence=0.5),
)
