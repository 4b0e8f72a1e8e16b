"""Signature rules for licence notices.

A pattern is written in plain lower-case words; a blank stands for any run of
characters between words, and the pattern matches whole words only. Each licence
lists the names people write, and the forms below turn a name into notices.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

WORD = rb"0-9a-z\x80-\xff"


@dataclass(frozen=True)
class Rule:
    """``keyword`` must occur in a text before ``pattern`` is tried.

    Among overlapping findings the higher ``priority`` wins. A ``phrase`` is
    always reported, whatever covers it.
    """

    label: str
    pattern: str
    keyword: str
    priority: int
    confidence: float
    phrase: bool = False

    def compiled(self) -> re.Pattern:
        body = self.pattern.encode().replace(b" ", b"(?:[^" + WORD + b"]+)")
        return re.compile(b"(?<![" + WORD + b"])(?:" + body + b")(?![" + WORD + b"])")


# label: (names, version, SPDX identifiers, web address); a licence with a version is
# told from the others of its name by it, and one without stands for the name alone
LICENSES = {
    "mit": ("mit|expat", "", "mit", "opensource org licenses mit"),
    "mit-0": ("mit no attribution|mit zero", "", "mit 0", "opensource org licenses mit 0"),
    "apache-1.1": ("apache|apache software", "1 1", "apache 1 1", "apache org licenses license 1 1"),
    "apache-2": ("apache|apache software", "2(?: 0)?", "apache 2 0", "apache org licenses license 2 0"),
    "apache": ("apache|apache software", "", "apache", "apache org licenses"),
    "gpl-2": ("general public|gpl", "2(?: 0)?", "gpl 2 0(?: only| or later)?", "gnu org licenses (?:old licenses )?gpl 2 0"),
    "gpl-3": ("general public|gpl", "3(?: 0)?", "gpl 3 0(?: only| or later)?", "gnu org licenses gpl 3 0"),
    "gpl": ("general public|gpl", "", "gpl", "gnu org licenses gpl"),
    "lgpl-2": ("library general public|lgpl", "2(?: 0)?", "lgpl 2 0(?: only| or later)?", "gnu org licenses old licenses lgpl 2 0"),
    "lgpl-2.1": ("lesser general public|lgpl", "2 1", "lgpl 2 1(?: only| or later)?", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    "lgpl-3": ("lesser general public|lgpl", "3(?: 0)?", "lgpl 3 0(?: only| or later)?", "gnu org licenses lgpl 3 0"),
    "lgpl": ("lesser general public|library general public|lgpl", "", "lgpl", "gnu org licenses lgpl"),
    "agpl-3": ("affero general public|agpl", "3(?: 0)?", "agpl 3 0(?: only| or later)?", "gnu org licenses agpl 3 0"),
    "agpl": ("affero general public|agpl", "", "agpl", "gnu org licenses agpl"),
    "gfdl": ("free documentation|gfdl", "", "gfdl 1 [123](?: only| or later)?", "gnu org licenses fdl"),
    "bsd-2": ("simplified bsd|2 clause bsd|two clause bsd|bsd 2 clause|freebsd", "", "bsd 2 clause", "opensource org licenses bsd 2 clause"),
    "bsd-3": ("modified bsd|revised bsd|new bsd|3 clause bsd|three clause bsd|bsd 3 clause", "", "bsd 3 clause",
              "opensource org licenses bsd 3 clause"),
    "bsd-4": ("original bsd|4 clause bsd|four clause bsd|bsd 4 clause", "", "bsd 4 clause", "directory fsf org wiki license bsd 4clause"),
    "bsd": ("bsd(?: style)?", "", "bsd", "opensource org licenses bsd license"),
    "0bsd": ("zero clause bsd|bsd zero clause|0bsd", "", "0bsd", "opensource org licenses 0bsd"),
    "isc": ("isc|internet systems consortium", "", "isc", "opensource org licenses isc"),
    "mpl-1.1": ("mozilla public|mpl", "1 1", "mpl 1 1", "mozilla org mpl 1 1"),
    "mpl-2": ("mozilla public|mpl", "2(?: 0)?", "mpl 2 0", "mozilla org mpl 2 0"),
    "mpl": ("mozilla public|mpl", "", "mpl", "mozilla org mpl"),
    "epl-1": ("eclipse public|epl", "1(?: 0)?", "epl 1 0", "eclipse org legal epl v10"),
    "epl-2": ("eclipse public|epl", "2(?: 0)?", "epl 2 0", "eclipse org legal epl 2 0"),
    "epl": ("eclipse public|epl", "", "epl", "eclipse org legal epl"),
    "edl-1": ("eclipse distribution", "", "edl 1 0", "eclipse org org documents edl v10"),
    "cddl-1": ("common development and distribution|cddl", "", "cddl 1 [01]", "opensource org licenses cddl"),
    "cpl-1": ("common public|cpl", "1(?: 0)?", "cpl 1 0", "opensource org licenses cpl"),
    "ms-pl": ("microsoft public|ms pl", "", "ms pl", "opensource org licenses ms pl"),
    "ms-rl": ("microsoft reciprocal|ms rl", "", "ms rl", "opensource org licenses ms rl"),
    "artistic-1": ("artistic|clarified artistic", "1(?: 0)?", "artistic 1 0", "opensource org licenses artistic license 1 0"),
    "artistic-2": ("artistic", "2(?: 0)?", "artistic 2 0", "opensource org licenses artistic license 2 0"),
    "artistic": ("artistic", "", "artistic", "opensource org licenses artistic license"),
    "bsl-1": ("boost software", "", "bsl 1 0", "boost org license 1 0"),
    "busl-1.1": ("business source", "", "busl 1 1", "mariadb com bsl11"),
    "zlib": ("zlib(?: libpng)?", "", "zlib", "opensource org licenses zlib"),
    "libpng": ("libpng", "", "libpng(?: 2 0)?", "libpng org pub png src libpng license"),
    "unlicense": ("unlicense", "", "unlicense", "unlicense org"),
    "wtfpl": ("do what the fuck you want to public|wtfpl", "", "wtfpl", "wtfpl net"),
    "postgresql": ("postgresql", "", "postgresql", "opensource org licenses postgresql"),
    "python-2": ("python software foundation|psf", "", "psf 2 0|python 2 0", "docs python org [23] license"),
    "php-3": ("php", "3(?: 01?)?", "php 3 01?", "php net license"),
    "openssl": ("openssl(?: ssleay)?", "", "openssl", "openssl org source license"),
    "ofl-1.1": ("sil open font|open font|ofl", "", "ofl 1 1", "scripts sil org ofl"),
    "eupl-1.2": ("european union public|eupl", "", "eupl 1 [12]", "joinup ec europa eu .{0,40}eupl"),
    "cecill": ("cecill|cecill b|cecill c", "", "cecill (?:1 [01]|2 [01]|b|c)", "cecill info"),
    "ncsa": ("university of illinois ncsa|ncsa", "", "ncsa", "opensource org licenses ncsa"),
    "upl-1": ("universal permissive", "", "upl 1 0", "oss oracle com licenses upl"),
    "odbl-1": ("open database|odbl", "", "odbl 1 0", "opendatacommons org licenses odbl"),
    "odc-by-1": ("open data commons attribution|odc by", "", "odc by 1 0", "opendatacommons org licenses by"),
    "pddl-1": ("public domain dedication and|pddl", "", "pddl 1 0", "opendatacommons org licenses pddl"),
    "cc0": ("cc0|cc zero|creative commons zero", "", "cc0 1 0", "creativecommons org publicdomain zero"),
    "cc-by": ("creative commons attribution|cc by", "[1-4] [05]", "cc by [1-4] 0", "creativecommons org licenses by"),
    "cc-by-sa": ("creative commons attribution share ?alike|cc by sa", "[1-4] [05]", "cc by sa [1-4] 0",
                 "creativecommons org licenses by sa"),
    "cc-by-nd": ("creative commons attribution no ?deriv(?:ative)?s|cc by nd", "[1-4] [05]", "cc by nd [1-4] 0",
                 "creativecommons org licenses by nd"),
    "cc-by-nc": ("creative commons attribution non ?commercial|cc by nc", "[1-4] [05]", "cc by nc [1-4] 0",
                 "creativecommons org licenses by nc"),
    "cc-by-nc-sa": ("creative commons attribution non ?commercial share ?alike|cc by nc sa", "[1-4] [05]", "cc by nc sa [1-4] 0",
                    "creativecommons org licenses by nc sa"),
    "cc-by-nc-nd": ("creative commons attribution non ?commercial no ?deriv(?:ative)?s|cc by nc nd", "[1-4] [05]",
                    "cc by nc nd [1-4] 0", "creativecommons org licenses by nc nd"),
    "openrail": ("openrail(?: m)?|open rail(?: m)?", "", "openrail", "huggingface co spaces .{0,40}license"),
}

# how a version follows a name
VERSIONED = "{name}(?: public)?(?: licen[sc]e)?(?: version| ?v)? ?{version}(?: international| unported| generic)?"

# how a name becomes a notice: (form, priority, confidence)
UNDER = ("(?:licensed|released|distributed|available|published|provided) under (?:the |an? )?(?:terms of the )?(?:gnu )?{name}"
         "(?: licen[sc]e)?", 3, 0.95)
NAMED = ("licen[sc]e {name}", 2, 0.8)
TITLED = ("{name}(?: public)? licen[sc]e", 1, 0.7)
ALONE = ("{name}(?: licen[sc]e)?", 2, 0.8)

# notices that name no licence by title: (label, pattern, keyword, priority, confidence)
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby", 4, 1.0),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution", 4, 1.0),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute", 4, 1.0),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered", 4, 1.0),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors", "event", 4, 0.9),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "redistribute", 4, 1.0),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license", "redistribute", 4, 1.0),
    ("bsl-1", "permission is hereby granted free of charge to any person or organization obtaining a copy", "hereby", 4, 1.0),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation (?:either )?version 2", "foundation", 5, 1.0),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation (?:either )?version 3", "foundation", 5, 1.0),
    ("gpl-2", "under the terms of the gnu general public license version 2 as published by the free software foundation", "foundation", 5, 1.0),
    ("lgpl-2.1", "under the terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 2 1", "foundation", 5, 1.0),
    ("lgpl-3", "under the terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 3", "foundation", 5, 1.0),
    ("agpl-3", "under the terms of the gnu affero general public license as published by the free software foundation (?:either )?version 3", "foundation", 5, 1.0),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "compliance", 5, 1.0),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla", 5, 1.0),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1", "mozilla", 5, 1.0),
    ("epl-1", "made available under the terms of the eclipse public license v1 0", "eclipse", 5, 1.0),
    ("epl-2", "made available under the terms of the eclipse public license 2 0", "eclipse", 5, 1.0),
    ("cddl-1", "subject to the terms of the common development and distribution license", "distribution", 5, 1.0),
    ("bsd-3", "may be used to endorse or promote products derived from this software without specific prior written permission", "endorse", 4, 1.0),
    ("bsd-4", "all advertising materials mentioning features or use of this software must display the following acknowledgement", "advertising", 4, 1.0),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software", "plainly", 4, 1.0),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee", "documentation", 4, 0.9),
    ("ofl-1.1", "this font software is licensed under the sil open font license version 1 1", "font", 5, 1.0),
    ("cc0", "has waived all copyright and related or neighboring rights to this work", "waived", 4, 1.0),
    ("wtfpl", "everyone is permitted to copy and distribute verbatim or modified copies of this license document", "verbatim", 4, 1.0),
    ("public-domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain", "domain", 2, 0.8),
    ("all-rights-reserved", "all rights reserved", "reserved", 0, 0.6),
    ("all-rights-reserved", "tous droits réservés", "droits", 0, 0.6),
    ("all-rights-reserved", "alle rechte vorbehalten", "vorbehalten", 0, 0.6),
    ("all-rights-reserved", "todos los derechos reservados", "derechos", 0, 0.6),
    ("proprietary", "proprietary and confidential", "proprietary", 2, 0.8),
    ("proprietary", "unauthorized (?:copying|use|distribution) of this", "unauthorized", 2, 0.7),
)


def _keyword(name: str) -> str:
    """The longest word that every text with ``name`` contains."""
    return max(re.findall("[a-z0-9]+", re.sub(r"\(\?:.*?\)\?", " ", name).replace(" ?", " ")), key=len)


def standard_rules() -> list[Rule]:
    """All rules, in order of priority."""
    rules = [Rule(*notice) for notice in NOTICES]
    for label, (names, version, identifier, address) in LICENSES.items():
        rules.append(Rule(label, f"spdx license identifier (?:{identifier})", "spdx", 6, 1.0))
        rules.append(Rule(label, address, "org" if " org" in address else address.split()[0], 4, 0.9))
        for name in names.split("|"):
            whole = VERSIONED.format(name=name, version=version)
            for form, priority, confidence in (UNDER, ALONE) if version else (UNDER, NAMED, TITLED):
                rules.append(Rule(label, form.format(name=whole if version else name), _keyword(name), priority, confidence))
            if version and label.startswith("cc"):  # these are named without a version as well
                rules += [Rule(label, form.format(name=name), _keyword(name), priority, confidence)
                          for form, priority, confidence in (UNDER, NAMED, TITLED)]
    return sorted(rules, key=lambda rule: -rule.priority)
