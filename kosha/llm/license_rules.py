"""Signature rules for licence notices, matched on lower-case words set apart by single spaces.

Punctuation is already gone: "CC BY-NC 4.0" reads "cc by nc 4 0".
"""

from __future__ import annotations

from typing import NamedTuple

# label, a word that every mention holds (a version may be joined to it), the name as a pattern, versions in use
LICENSES = (
    ("gpl", "general", "(?:gnu )?general public license", ("1 0", "2 0", "3 0", "2", "3")),
    ("gpl", "gpl", "(?:gnu )?gpl(?:v?[123])?", ("1 0", "2 0", "3 0", "2", "3")),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license", ("2 1", "3 0", "3")),
    ("lgpl", "library", "gnu library general public license", ("2 0", "2")),
    ("lgpl", "lgpl", "lgpl(?:v?[23])?", ("2 0", "2 1", "3 0", "3")),
    ("agpl", "affero", "(?:gnu )?affero general public license", ("1 0", "3 0", "3")),
    ("agpl", "agpl", "agpl(?:v?3)?", ("1 0", "3 0")),
    ("gfdl", "documentation", "gnu free documentation license", ("1 1", "1 2", "1 3")),
    ("apache", "apache", "apache (?:software )?license", ("1 0", "1 1", "2 0")),
    ("apache", "apache", "apache", ("2 0", "2")),
    ("mit", "mit", "mit(?: x11)? license", ()),
    ("mit", "expat", "expat license", ()),
    ("mit-0", "attribution", "mit no attribution", ()),
    ("x11", "x11", "x11 license", ()),
    ("bsd", "bsd", "(?:new |modified |simplified |original )?bsd license", ()),
    ("bsd-2-clause", "bsd", "bsd 2 clause|2 clause bsd", ()),
    ("bsd-3-clause", "bsd", "bsd 3 clause|3 clause bsd", ()),
    ("bsd-4-clause", "bsd", "bsd 4 clause|4 clause bsd", ()),
    ("0bsd", "0bsd", "0bsd", ()),
    ("isc", "isc", "isc license", ()),
    ("mpl", "mozilla", "mozilla public license", ("1 0", "1 1", "2 0")),
    ("mpl", "mpl", "mpl", ("1 1", "2 0")),
    ("epl", "eclipse", "eclipse public license", ("1 0", "2 0")),
    ("edl", "eclipse", "eclipse distribution license", ("1 0",)),
    ("cddl", "cddl", "cddl", ("1 0", "1 1")),
    ("cddl", "development", "common development and distribution license", ("1 0", "1 1")),
    ("cpl", "common", "common public license", ("1 0",)),
    ("eupl", "union", "european union public licen[cs]e", ("1 0", "1 1", "1 2")),
    ("eupl", "eupl", "eupl", ("1 1", "1 2")),
    ("artistic", "artistic", "artistic license", ("1 0", "2 0")),
    ("boost", "boost", "boost software license", ("1 0",)),
    ("zlib", "zlib", "zlib(?: libpng)? license", ()),
    ("psf", "python", "python software foundation license", ("2",)),
    ("psf", "psf", "psf license", ("2",)),
    ("php", "php", "php license", ("3 0", "3 01")),
    ("ruby", "ruby", "ruby license", ()),
    ("openssl", "openssl", "openssl license", ()),
    ("postgresql", "postgresql", "postgresql license", ()),
    ("ms-pl", "microsoft", "microsoft public license", ()),
    ("ms-rl", "microsoft", "microsoft reciprocal license", ()),
    ("unlicense", "unlicense", "unlicense", ()),
    ("wtfpl", "wtfpl", "wtfpl", ("2",)),
    ("ofl", "font", "sil open font license", ("1 0", "1 1")),
    ("odbl", "database", "open database license", ("1 0",)),
    ("odc-by", "commons", "open data commons attribution license", ("1 0",)),
    ("pddl", "dedication", "public domain dedication and license", ("1 0",)),
    ("ogl", "government", "open government licen[cs]e", ("1 0", "2 0", "3 0")),
    ("cc0", "cc0", "cc0", ("1 0",)),
    ("cc0", "zero", "creative commons zero", ("1 0",)),
    ("cc-by", "cc", "cc by", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "cc", "cc by sa", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "cc", "cc by nc", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", "cc", "cc by nd", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-sa", "cc", "cc by nc sa", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-nd", "cc", "cc by nc nd", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "commons", "creative commons attribution", ("2 0", "3 0", "4 0")),
    ("cc-by-sa", "commons", "creative commons attribution share ?alike", ("2 0", "3 0", "4 0")),
    ("cc-by-nc", "commons", "creative commons attribution non ?commercial", ("2 0", "3 0", "4 0")),
    ("cc-by-nd", "commons", "creative commons attribution no ?deriv(?:ative)?s", ("2 0", "3 0", "4 0")),
)

# Notices that name no licence of the list above.
NOTICES = (
    ("copyright", "copyright", "copyright (?:c )?(?:19|20)[0-9]{2}", 0.4),
    ("copyright", "reserved", "all rights reserved", 0.5),
    ("public-domain", "domain", "(?:released|dedicated|placed) (?:in|in ?to) the public domain", 0.7),
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy", 0.95),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose", 0.95),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification", 0.95),
    ("mpl", "mozilla", "this source code form is subject to the terms of the mozilla public license", 0.95),
)

GRANT = "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?"


class Signature(NamedTuple):
    """One rule; a smaller ``rank`` is more specific and wins where places overlap."""

    rank: int
    label: str
    keyword: str
    pattern: str
    confidence: float


def signatures() -> list[Signature]:
    """All rules in order: each licence alone, granted, and by version."""
    rules = [Signature(2, label, keyword, pattern, confidence) for label, keyword, pattern, confidence in NOTICES]
    for label, keyword, name, versions in LICENSES:
        rules.append(Signature(3, label, keyword, f"(?:{name})", 0.8))
        rules.append(Signature(1, label, keyword, f"{GRANT}(?:{name})", 0.95))
        rules.append(Signature(0, label, keyword, f"spdx license identifier (?:{name})", 1.0))
        for version in versions:
            exact = f"{label}-{version.replace(' ', '.')}"
            rules.append(Signature(1, exact, keyword, f"(?:{name}) (?:v|version )?{version}", 0.9))
            rules.append(Signature(0, exact, keyword, f"(?:{GRANT}|spdx license identifier )(?:{name}) (?:v|version )?{version}", 0.98))
    return sorted(rules, key=lambda rule: rule.rank)
