"""Signatures of licences and rights notices, as regular expressions over a text's words.

Words are lower case and one space apart: "CC BY-NC 4.0" reads ``cc by nc 4 0``. Earlier rules
take precedence over later ones.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Licence, a word that every form of its name holds (or several, one of which it holds), and its name.
NAMES = [
    ("apache-2.0", "apache", r"apache (?:software )?(?:foundation )?(?:licen[sc]e )?(?:version |v )?v?2(?: 0)?(?: licen[sc]e)?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[sc]e (?:version |v )?1 1"),
    ("apache-1.0", "apache", r"apache (?:software )?licen[sc]e (?:version |v )?1 0"),
    ("apache", "apache", r"apache (?:software )?(?:foundation )?licen[sc]e"),
    ("mit-0", "mit", r"mit (?:0|no attribution)(?: licen[sc]e)?"),
    ("mit", "mit expat", r"(?:mit|expat|mit x11|x11 mit)(?: style| expat)? licen[sc]e"),
    ("x11", "x11", r"x11 licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("bsd-4-clause", "bsd", r"(?:original|4 clause|four clause) bsd(?: licen[sc]e)?|bsd (?:4|four) clause(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:new|revised|modified|3 clause|three clause) bsd(?: licen[sc]e)?|bsd (?:3|three) clause(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd(?: licen[sc]e)?|bsd (?:2|two) clause(?: licen[sc]e)?"),
    ("0bsd", "0bsd bsd", r"0bsd|(?:zero|0) clause bsd(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e"),
    ("agpl-3.0", "agpl agplv3 affero", r"agpl ?v? ?3(?: 0)?|(?:gnu )?affero general public licen[sc]e (?:version |v )?v?3(?: 0)?"),
    ("agpl", "agpl affero", r"(?:gnu )?agpl|(?:gnu )?affero general public licen[sc]e"),
    ("lgpl-3.0", "lgpl lgplv3 lesser", r"(?:gnu )?lgpl ?(?:version )?v? ?3(?: 0)?|(?:gnu )?lesser general public licen[sc]e (?:version |v )?v?3(?: 0)?"),
    ("lgpl-2.1", "lgpl lgplv2 lesser", r"(?:gnu )?lgpl ?(?:version )?v? ?2 1|(?:gnu )?lesser general public licen[sc]e (?:version |v )?v?2 1"),
    ("lgpl-2.0", "lgpl lgplv2 library", r"(?:gnu )?lgpl ?(?:version )?v? ?2(?: 0)?|(?:gnu )?library general public licen[sc]e (?:version |v )?v?2(?: 0)?"),
    ("lgpl", "lgpl lesser library", r"(?:gnu )?lgpl|(?:gnu )?(?:lesser|library) general public licen[sc]e"),
    ("gpl-3.0", "gpl gplv3 general", r"(?:gnu )?gpl ?(?:version )?v? ?3(?: 0)?|(?:gnu )?general public licen[sc]e (?:gpl )?(?:version |v )?v?3(?: 0)?"),
    ("gpl-2.0", "gpl gplv2 general", r"(?:gnu )?gpl ?(?:version )?v? ?2(?: 0)?|(?:gnu )?general public licen[sc]e (?:gpl )?(?:version |v )?v?2(?: 0)?"),
    ("gpl-1.0", "gpl gplv1 general", r"(?:gnu )?gpl ?(?:version )?v? ?1(?: 0)?|(?:gnu )?general public licen[sc]e (?:gpl )?(?:version |v )?v?1(?: 0)?"),
    ("gpl", "gpl general", r"(?:gnu )?gpl|(?:gnu )?general public licen[sc]e"),
    ("gfdl-1.3", "gfdl free", r"(?:gnu )?(?:gfdl|free documentation licen[sc]e) (?:version |v )?1 3"),
    ("gfdl-1.2", "gfdl free", r"(?:gnu )?(?:gfdl|free documentation licen[sc]e) (?:version |v )?1 2"),
    ("gfdl", "gfdl free", r"gfdl|(?:gnu )?free documentation licen[sc]e"),
    ("mpl-2.0", "mpl mozilla", r"mpl (?:version |v )?v?2(?: 0)?|mozilla public licen[sc]e (?:mpl )?(?:version |v )?v?2(?: 0)?"),
    ("mpl-1.1", "mpl mozilla", r"mpl (?:version |v )?v?1 1|mozilla public licen[sc]e (?:version |v )?v?1 1"),
    ("mpl-1.0", "mpl mozilla", r"mpl (?:version |v )?v?1 0|mozilla public licen[sc]e (?:version |v )?v?1 0"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("epl-2.0", "epl eclipse", r"epl (?:version |v )?v?2(?: 0)?|eclipse public licen[sc]e (?:version |v )?v?2(?: 0)?"),
    ("epl-1.0", "epl eclipse", r"epl (?:version |v )?v?1(?: 0)?|eclipse public licen[sc]e (?:version |v )?v?1(?: 0)?"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("edl-1.0", "eclipse", r"eclipse distribution licen[sc]e(?: (?:version |v )?v?1(?: 0)?)?"),
    ("eupl-1.2", "eupl european", r"eupl (?:version |v )?v?1 2|european union public licen[sc]e (?:version |v )?v?1 2"),
    ("eupl-1.1", "eupl european", r"eupl (?:version |v )?v?1 1|european union public licen[sc]e (?:version |v )?v?1 1"),
    ("eupl", "eupl european", r"eupl|european union public licen[sc]e"),
    ("cddl-1.1", "cddl common", r"cddl (?:version |v )?v?1 1|common development and distribution licen[sc]e (?:version |v )?v?1 1"),
    ("cddl-1.0", "cddl common", r"cddl (?:version |v )?v?1(?: 0)?|common development and distribution licen[sc]e (?:version |v )?v?1 0"),
    ("cddl", "cddl common", r"cddl|common development and distribution licen[sc]e"),
    ("cpl-1.0", "common", r"common public licen[sc]e(?: (?:version |v )?v?1(?: 0)?)?"),
    ("cpal-1.0", "cpal common", r"cpal (?:version |v )?1 0|common public attribution licen[sc]e(?: (?:version |v )?1 0)?"),
    ("ipl-1.0", "ibm", r"ibm public licen[sc]e(?: (?:version |v )?v?1(?: 0)?)?"),
    ("spl-1.0", "sun", r"sun public licen[sc]e(?: (?:version |v )?v?1(?: 0)?)?"),
    ("cc0-1.0", "cc0 cc zero", r"cc0(?: 1 0)?(?: universal)?|cc zero|creative commons zero(?: licen[sc]e)?(?: v?1 0)?(?: universal)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl fuck", r"wtfpl|do what the fuck you want to public licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("libpng", "libpng", r"(?:png reference library|libpng) licen[sc]e"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e(?: (?:version |v )?v?1(?: 0)?)?"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e (?:version |v )?v?2(?: 0)?"),
    ("artistic-1.0", "artistic", r"artistic licen[sc]e(?: (?:version |v )?v?1(?: 0)?)?"),
    ("python-2.0", "python", r"python (?:software foundation )?licen[sc]e(?: (?:version |v )?2(?: 0)?)?"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("php-3.01", "php", r"php licen[sc]e(?: (?:version |v )?3(?: 0?1)?)?"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("ncsa", "illinois ncsa", r"university of illinois ncsa open source licen[sc]e|ncsa (?:open source )?licen[sc]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("sleepycat", "sleepycat", r"sleepycat licen[sc]e"),
    ("zpl-2.1", "zope", r"zope public licen[sc]e(?: (?:version |v )?2 1)?"),
    ("w3c", "w3c", r"w3c (?:software )?(?:notice and )?(?:document )?licen[sc]e"),
    ("ofl-1.1", "ofl sil", r"(?:sil )?(?:ofl|open font licen[sc]e)(?: (?:version |v )?1 1)?"),
    ("odbl-1.0", "odbl database", r"odbl(?: (?:version |v )?1 0)?|open (?:data commons open )?database licen[sc]e(?: (?:version |v )?1 0)?"),
    ("odc-by-1.0", "odc commons", r"odc by(?: 1 0)?|open data commons attribution licen[sc]e(?: (?:version |v )?1 0)?"),
    ("pddl-1.0", "pddl commons", r"pddl(?: 1 0)?|open data commons public domain dedication and licen[sc]e"),
    ("busl-1.1", "busl business", r"busl(?: 1 1)?|business source licen[sc]e(?: (?:version |v )?1 1)?"),
    ("sspl-1.0", "sspl server", r"sspl(?: (?:version |v )?v?1(?: 0)?)?|server side public licen[sc]e(?: (?:version |v )?v?1(?: 0)?)?"),
    ("elastic-2.0", "elastic", r"elastic licen[sc]e(?: (?:version |v )?v?2(?: 0)?)?"),
    ("polyform-noncommercial-1.0.0", "polyform", r"polyform noncommercial licen[sc]e(?: (?:version |v )?1 0 0)?"),
    ("polyform-small-business-1.0.0", "polyform", r"polyform small business licen[sc]e(?: (?:version |v )?1 0 0)?"),
    ("json", "json", r"json licen[sc]e"),
    ("beerware", "beerware beer", r"beer ?ware licen[sc]e"),
    ("vim", "vim", r"vim licen[sc]e"),
    ("tcl", "tcl", r"tcl(?: tk)? licen[sc]e"),
    ("curl", "curl", r"curl licen[sc]e"),
    ("icu", "icu", r"icu licen[sc]e"),
    ("unicode", "unicode", r"unicode (?:data files and software )?licen[sc]e"),
    ("afl-3.0", "academic", r"academic free licen[sc]e(?: (?:version |v )?v?3(?: 0)?)?"),
    ("osl-3.0", "open", r"open software licen[sc]e(?: (?:version |v )?v?3(?: 0)?)?"),
    ("ecl-2.0", "educational", r"educational community licen[sc]e(?: (?:version |v )?2(?: 0)?)?"),
    ("upl-1.0", "universal", r"universal permissive licen[sc]e(?: (?:version |v )?1(?: 0)?)?"),
    ("mulanpsl-2.0", "mulan", r"mulan (?:psl|permissive software licen[sc]e)(?: (?:version |v )?v?2)?"),
    ("cecill-2.1", "cecill", r"cecill(?: licen[sc]e)?(?: (?:version |v )?2 1)?"),
    ("lppl-1.3c", "latex lppl", r"latex project public licen[sc]e(?: (?:version |v )?1 3c?)?|lppl(?: 1 3c?)?"),
    ("qpl-1.0", "q", r"q public licen[sc]e(?: (?:version |v )?1 0)?"),
    ("apsl-2.0", "apple", r"apple public source licen[sc]e(?: (?:version |v )?2(?: 0)?)?"),
    ("blueoak-1.0.0", "oak", r"blue oak model licen[sc]e(?: 1 0 0)?"),
    ("ogl-uk-3.0", "government", r"open government licen[sc]e(?: (?:version |v )?v?3(?: 0)?)?"),
    ("hippocratic-2.1", "hippocratic", r"hippocratic licen[sc]e(?: (?:version |v )?2 1)?"),
    ("openrail", "openrail rail", r"openrail(?: m)?(?: licen[sc]e)?|(?:bigscience |creativeml )(?:open )?rail(?: m)?(?: licen[sc]e)?"),
    ("llama-community", "llama", r"llama (?:[0-9] )*community licen[sc]e(?: agreement)?"),
    ("gemma", "gemma", r"gemma terms of use"),
]

# Sentences that only the text of a licence holds.
TEXTS = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "hereby", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("bsd-3-clause", "endorse", r"neither the name of (?:[^ ]+ ){1,12}may be used to endorse or promote products"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("apache-2.0", "apache", r"licensed under the apache license version 2 0 the license you may not use this file except in compliance"),
    ("gpl", "gnu", r"redistribute it and or modify it under the terms of the gnu general public license as published"),
    ("lgpl", "lesser", r"redistribute it and or modify it under the terms of the gnu lesser general public license as published"),
    ("agpl", "affero", r"redistribute it and or modify it under the terms of the gnu affero general public license as published"),
    ("gfdl", "documentation", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "mozilla", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-2.0", "eclipse", r"made available under the terms of the eclipse public license (?:v )?2 0"),
    ("cddl", "cddl", r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such and must not be misrepresented"),
    ("bsl-1.0", "boost", r"distributed under the boost software license version 1 0"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", r"you just do what the fuck you want to"),
    ("beerware", "beer", r"you can buy me a beer in return"),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("ofl-1.1", "font", r"this font software is licensed under the sil open font license"),
    ("commons-clause", "commons", r"commons clause(?: licen[sc]e condition)?"),
    ("cc0-1.0", "waived", r"waived all copyright and related or neighboring rights"),
    ("fair-source", "fair", r"fair source licen[sc]e"),
]

# Notices that name no licence.
NOTICES = [
    ("public-domain", "domain", r"(?:released|placed|dedicated|donated)(?: in| into| to)? the public domain"),
    ("public-domain", "domain", r"public domain dedication"),
    ("no-derivatives", "derivative", r"no derivative works(?: allowed)?"),
    ("non-commercial", "commercial", r"(?:for )?non ?commercial use only"),
    ("no-redistribution", "redistribute redistribution", r"(?:may not|do not|must not) (?:copy or )?redistribute|redistribution (?:is )?(?:prohibited|forbidden|not permitted)"),
    ("no-reproduction", "reproduced reproduction", r"(?:may not|no part of [^ ]+ [^ ]+ may) be reproduced|reproduction (?:is )?(?:prohibited|forbidden)"),
    ("proprietary", "proprietary", r"proprietary and confidential|confidential and proprietary"),
    ("permission", "permission", r"(?:reprinted|used|reproduced) with (?:the )?(?:kind )?permission of"),
    ("copyright", "copyright", r"copyright (?:c )?(?:[^ ]+ )?(?:19|20)[0-9][0-9](?: (?:19|20)[0-9][0-9])?"),
    ("copyright", "copyrighted", r"copyrighted (?:material|work|by)"),
    ("reserved", "reserved", r"(?:all|some|no) rights(?: are)? reserved"),
    ("reserved", "vorbehalten", r"alle rechte vorbehalten"),
    ("reserved", "reservados", r"(?:todos los )?derechos reservados"),
    ("reserved", "réservés", r"tous droits réservés"),
]

# The parts of Creative Commons names; their licences are all combinations with a version.
CC_TERMS = {"nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative|ative work|ativework)?s?"}
CC_LICENSES = ["by-nc-sa", "by-nc-nd", "by-nc", "by-sa", "by-nd", "by"]
CC_VERSIONS = ["4.0", "3.0", "2.5", "2.0", "1.0", ""]

GRANT = (r"(?:licen[sc]ed|released|distributed|published|available|shared|provided|covered)(?: to you)? (?:under|by) "
         r"(?:the |a |an )?(?:terms (?:and conditions )?of )?(?:the )?(?:gnu )?")
TAG = r"spdx licen[sc]e identifier "


@dataclass(frozen=True)
class Rule:
    """One signature; a text is searched for it only if it holds one of ``keywords``."""

    label: str
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]
    confidence: float


def _rule(label: str, keywords: str, pattern: str, confidence: float) -> Rule:
    return Rule(label, frozenset(keywords.encode().split()), re.compile(f" (?:{pattern})(?= )".encode()), confidence)


def _cc_names() -> list[tuple[str, str, str]]:
    names = []
    for version in CC_VERSIONS:
        for terms in CC_LICENSES:
            _, *more = terms.split("-")
            end = rf"(?: international| unported| generic)?(?: licen[sc]e)? (?:version |v )?{version.replace('.', ' ')}" if version else ""
            short = " ".join(["cc", "by", *more])
            long = " ".join(["creative commons attribution", *(CC_TERMS[t] for t in more)])
            names.append((f"cc-{terms}" + (f"-{version}" if version else ""), "cc creative", f"(?:{short}|{long}){end}"))
    return names


def all_rules() -> list[Rule]:
    """Every signature, in order of precedence.

    A tag for machines is surest, then a sentence of a licence's own text, a name with the words that
    grant the licence, a name alone, and a notice without a name.
    """
    names = [*_cc_names(), *NAMES]
    tags = [_rule(label, "spdx", TAG + re.sub("[^a-z0-9]+", " ", label) + "(?: only| or later)?", 0.99) for label, _, _ in names]
    texts = [_rule(*text, 0.97) for text in TEXTS]
    grants = [_rule(label, words, f"{GRANT}(?:{name})(?: licen[sc]e)?", 0.95) for label, words, name in names]
    mentions = [_rule(*name, 0.7) for name in names]
    return [*tags, *texts, *grants, *mentions, *(_rule(*notice, 0.5) for notice in NOTICES)]
