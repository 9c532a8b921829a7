"""Default sentence patterns and rules for the license scanner."""

from collections.abc import Sequence
from typing import NamedTuple


class SentencePattern(NamedTuple):
    """Assigns ``identifier`` to normalized sentences containing a whole-word match of ``pattern``.

    The identifier may reference capture groups, as in ``gpl-$1``.
    """

    identifier: str
    pattern: str


class LicenseRule(NamedTuple):
    """Maps an ordered ``sequence`` of sentence identifiers to a ``license``.

    The sequence is a space-separated list of patterns, and the license may reference their capture
    groups.
    """

    license: str
    category: str
    sequence: str


class LicenseCatalog(NamedTuple):
    """Sentence patterns and rules in priority order, with ``cues`` as a keyword prefilter regex."""

    cues: str
    sentences: Sequence[SentencePattern]
    rules: Sequence[LicenseRule]


# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

_KEYWORDS = (
    "licen[cs]|rights|copyright|permission|redistribution|warrant|public|endorse|advertising"
    "|software|under"
)
_GRANTED = "(?:licensed|released|distributed|published|available|provided)"
_UNDER = (
    f"(?:{_GRANTED} under (?:the terms of )?(?:the |an? )?|spdx license identifier )"
)
_UNDER_GNU = f"(?:{_UNDER}|under the terms of the )(?:gnu )?"
_VERSION = r" ?(?:license )?(?:version |v ?)?"
_GNU_VERSION = (
    rf"(?: as published by the free software foundation)?(?: either)?{_VERSION}"
)
_OR_LATER = "(?: of the license)? or (?:at your option )?(?:any )?later"
_GPL = "(?:general public license|gpl)"
_LGPL = "(?:(?:lesser|library) general public license|lgpl)"
_AGPL = "(?:affero general public license|agpl)"
_CC_BY = f"{_UNDER}(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_CC_VERSION = rf"{_VERSION}(\d\.\d)"

# Phrases taken from the license texts and their standard notices.
_SENTENCES = (
    SentencePattern(
        "denial", f"(?:not|never|no longer) (?:be |been )?{_GRANTED} under"
    ),
    SentencePattern("denial", "(?:not|never|no longer) in the public domain"),
    SentencePattern(
        "mit-or-apache",
        f"{_UNDER}(?:either )?(?:the )?mit (?:license )?or (?:the )?apache",
    ),
    SentencePattern(
        "mit-or-apache",
        rf"{_UNDER}(?:either )?(?:of )?apache{_VERSION}2\.0 or (?:the )?mit",
    ),
    SentencePattern("mit-name", f"{_UNDER}mit"),
    SentencePattern(
        "mit-grant",
        "permission is hereby granted free of charge to any person obtaining",
    ),
    SentencePattern(
        "mit-notice",
        "above copyright notice and this permission notice shall be included",
    ),
    SentencePattern("isc-name", f"{_UNDER}isc"),
    SentencePattern(
        "isc-grant",
        "this software for any purpose with or without fee is hereby granted provided",
    ),
    SentencePattern(
        "as-is", "(?:the|this) software is provided (?:by .{1,120}? )?as is"
    ),
    SentencePattern(
        "apache-$1.$2", rf"{_UNDER}apache(?: software)?{_VERSION}([12])\.([01])"
    ),
    SentencePattern("bsd-name-$1", f"{_UNDER}bsd ([234]) clause"),
    SentencePattern("bsd-name-$1", f"{_UNDER}([234]) clause bsd"),
    SentencePattern(
        "bsd-grant", "redistribution and use in source and binary forms with or without"
    ),
    SentencePattern(
        "bsd-source", "redistributions of source code must retain the above copyright"
    ),
    SentencePattern(
        "bsd-binary",
        "redistributions in binary form must reproduce the above copyright",
    ),
    SentencePattern(
        "bsd-advertising",
        "all advertising materials mentioning features or use of this",
    ),
    SentencePattern(
        "bsd-endorse",
        "be used to endorse or promote products derived from this software",
    ),
    SentencePattern(
        "agpl-3.0-or-later", rf"{_UNDER_GNU}{_AGPL}{_GNU_VERSION}3(?:\.0)?{_OR_LATER}"
    ),
    SentencePattern("agpl-3.0-only", rf"{_UNDER_GNU}{_AGPL}{_GNU_VERSION}3(?:\.0)?"),
    SentencePattern(
        "lgpl-2.1-or-later", rf"{_UNDER_GNU}{_LGPL}{_GNU_VERSION}2\.1{_OR_LATER}"
    ),
    SentencePattern("lgpl-2.1-only", rf"{_UNDER_GNU}{_LGPL}{_GNU_VERSION}2\.1"),
    SentencePattern(
        "lgpl-$1.0-or-later",
        rf"{_UNDER_GNU}{_LGPL}{_GNU_VERSION}([23])(?:\.0)?{_OR_LATER}",
    ),
    SentencePattern(
        "lgpl-$1.0-only", rf"{_UNDER_GNU}{_LGPL}{_GNU_VERSION}([23])(?:\.0)?"
    ),
    SentencePattern(
        "gpl-$1.0-or-later",
        rf"{_UNDER_GNU}{_GPL}{_GNU_VERSION}([123])(?:\.0)?{_OR_LATER}",
    ),
    SentencePattern(
        "gpl-$1.0-only", rf"{_UNDER_GNU}{_GPL}{_GNU_VERSION}([123])(?:\.0)?"
    ),
    # Under the GPL, any version may be used if none is specified.
    SentencePattern("gpl-1.0-or-later", f"{_UNDER_GNU}{_GPL}"),
    SentencePattern(
        "mpl-$1", rf"(?:{_UNDER}|terms of the )(?:mozilla public|mpl){_VERSION}(\d\.\d)"
    ),
    SentencePattern(
        "epl-$1", rf"(?:{_UNDER}|terms of the )(?:eclipse public|epl){_VERSION}(\d\.\d)"
    ),
    SentencePattern("boost-name", rf"{_UNDER}(?:boost software|bsl){_VERSION}1\.0"),
    SentencePattern("cc-by-nc-sa-$1", f"{_CC_BY} {_NC} {_SA}{_CC_VERSION}"),
    SentencePattern("cc-by-nc-nd-$1", f"{_CC_BY} {_NC} {_ND}{_CC_VERSION}"),
    SentencePattern("cc-by-nc-$1", f"{_CC_BY} {_NC}{_CC_VERSION}"),
    SentencePattern("cc-by-sa-$1", f"{_CC_BY} {_SA}{_CC_VERSION}"),
    SentencePattern("cc-by-nd-$1", f"{_CC_BY} {_ND}{_CC_VERSION}"),
    SentencePattern("cc-by-$1", f"{_CC_BY}{_CC_VERSION}"),
    SentencePattern("cc0-name", f"{_UNDER}(?:creative commons )?(?:cc0|zero)"),
    SentencePattern("unlicense-name", f"{_UNDER}unlicense"),
    SentencePattern(
        "unlicense-release",
        "free and unencumbered software released into the public domain",
    ),
    SentencePattern(
        "unlicense-grant", "anyone is free to copy modify publish .{0,40}this software"
    ),
    SentencePattern(
        "public-domain",
        "(?:is|placed|released|dedicated) (?:in|into|to) the public domain",
    ),
    SentencePattern("rights-reserved", "all rights reserved"),
    SentencePattern("copyright", r"copyright (?:c )?\d{4}"),
)

# A rule consumes the sentences it matches, so it must precede any rule matching a subset of them.
_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorse",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd-grant bsd-source bsd-binary bsd-endorse"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary"),
    LicenseRule("BSD-$1-Clause", "permissive", r"bsd-name-(\d)"),
    LicenseRule("MIT OR Apache-2.0", "permissive", "mit-or-apache"),
    LicenseRule("MIT", "permissive", "mit-grant mit-notice"),
    LicenseRule("MIT-0", "permissive", "mit-grant as-is"),
    LicenseRule("MIT", "permissive", "mit-name"),
    LicenseRule("ISC", "permissive", "isc-grant as-is"),
    LicenseRule("ISC", "permissive", "isc-name"),
    LicenseRule("Apache-$1", "permissive", r"apache-(\S+)"),
    LicenseRule("BSL-1.0", "permissive", "boost-name"),
    LicenseRule("AGPL-$1", "copyleft", r"agpl-(\S+)"),
    LicenseRule("GPL-$1", "copyleft", r"gpl-(\S+)"),
    LicenseRule("LGPL-$1", "weak-copyleft", r"lgpl-(\S+)"),
    LicenseRule("MPL-$1", "weak-copyleft", r"mpl-(\S+)"),
    LicenseRule("EPL-$1", "weak-copyleft", r"epl-(\S+)"),
    LicenseRule("CC-BY-NC-SA-$1", "non-commercial", r"cc-by-nc-sa-(\S+)"),
    LicenseRule("CC-BY-NC-ND-$1", "non-commercial", r"cc-by-nc-nd-(\S+)"),
    LicenseRule("CC-BY-NC-$1", "non-commercial", r"cc-by-nc-(\S+)"),
    LicenseRule("CC-BY-SA-$1", "copyleft", r"cc-by-sa-(\S+)"),
    LicenseRule("CC-BY-ND-$1", "no-derivatives", r"cc-by-nd-(\S+)"),
    LicenseRule("CC-BY-$1", "permissive", r"cc-by-(\S+)"),
    LicenseRule("CC0-1.0", "public-domain", "cc0-name"),
    LicenseRule("Unlicense", "public-domain", "unlicense-release unlicense-grant"),
    LicenseRule("Unlicense", "public-domain", "unlicense-name"),
    LicenseRule(
        "LicenseRef-Public-Domain", "public-domain", "public-domain|unlicense-release"
    ),
    # "All rights reserved" often directly precedes a license grant, which then takes precedence.
    LicenseRule(
        "LicenseRef-All-Rights-Reserved", "proprietary", r"rights-reserved(?!\s<)"
    ),
)

CATALOG = LicenseCatalog(_KEYWORDS, _SENTENCES, _RULES)
