"""Sentence patterns and matching rules for licence detection."""

from typing import NamedTuple

# Case-insensitive prefilter for legal text; sentences without any of these keywords are skipped.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "public domain",
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "released under",
    "distributed under",
)

# Regex replacements, applied in order to a lower-cased sentence to canonicalise each phrase.
NORMALIZATION_RULES = (
    ("licenc", "licens"),
    (r"©|\(c\)", " copyright "),
    (r"[^a-z0-9.]|(?<![0-9])\.|\.(?![0-9])", " "),
    (r"gplv?(?=[0-9])", "gpl "),
    (r"\b(?:version|ver|v) *(?=[0-9])", ""),
    (r"\.0\b", ""),
    (" +", " "),
    ("(?:lesser|library) general public license", "lgpl"),
    ("affero general public license", "agpl"),
    ("general public license", "gpl"),
    ("creative commons", "cc"),
    ("attribution", "by"),
    ("non ?commercial", "nc"),
    ("share ?alike", "sa"),
    ("no ?deriv(?:ative)?s", "nd"),
)

_GNU_VERSIONS = {"gpl": ("2.0", "3.0"), "lgpl": ("2.0", "2.1", "3.0"), "agpl": ("3.0",)}
_CC_VERSIONS = ("2.0", "3.0", "4.0")
_CC_CATEGORIES = {
    "by": "permissive",
    "by sa": "copyleft",
    "by nd": "restricted",
    "by nc": "restricted",
    "by nc sa": "restricted",
    "by nc nd": "restricted",
}


def _version(version: str) -> str:
    return version.removesuffix(".0").replace(".", r"\.") + r"(?![0-9.])"


# Licences granted by name, as (SPDX identifier, category, pattern for the normalised name).
_NAMED_LICENSES = (
    ("MIT", "permissive", r"mit\b"),
    ("ISC", "permissive", r"isc\b"),
    (
        "Apache-2.0",
        "permissive",
        f"apache (?:software )?(?:license )?{_version('2.0')}",
    ),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("MPL-2.0", "copyleft", f"(?:mozilla public license|mpl) {_version('2.0')}"),
    ("EPL-2.0", "copyleft", f"(?:eclipse public license|epl) {_version('2.0')}"),
    ("CC0-1.0", "public-domain", r"(?:cc0|cc zero)\b"),
    ("Unlicense", "public-domain", r"unlicense\b"),
    *(
        (
            f"{name.upper()}-{version}",
            "copyleft",
            f"{name} (?:as published by the free software foundation )?(?:either )?"
            + _version(version),
        )
        for name, versions in _GNU_VERSIONS.items()
        for version in versions
    ),
    *(
        (
            f"CC-{terms.upper().replace(' ', '-')}-{version}",
            kind,
            f"cc {terms} {_version(version)}",
        )
        for terms, kind in _CC_CATEGORIES.items()
        for version in _CC_VERSIONS
    ),
)

_GRANT_PATTERN = (
    "(?:(?<!not |never |no longer )"
    "(?:licensed|released|distributed|published|available|provided|modify it) under"
    "|subject to the terms of|governed by|license identifier|^license)"
    "(?: [^ ]+){0,12}? "
)

# Maps each sentence identifier to the regex that matches it in a normalised sentence.
SENTENCE_PATTERNS = {
    "Copyright": "copyright (?:copyright )?[0-9]{4}",
    "AllRightsReserved": "all rights reserved",
    "PublicDomain": "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "LaterVersion": r"\bor (?:at your option )?(?:any )?later\b",
    "MitPermission": "permission is hereby granted free of charge to any person",
    "MitNotice": "copyright notice and this permission notice shall be included",
    "IscPermission": "permission to use copy modify and (?:or )?distribute this software for any",
    "BsdPermission": "redistribution and use in source and binary forms",
    "BsdSource": "redistributions of source code must retain",
    "BsdBinary": "redistributions in binary form must reproduce",
    "BsdEndorsement": "be used to endorse or promote products derived",
    "NoWarranty": "as is (?:basis )?(?:without|and any|and the)|without any warranty",
    **{
        f"Under{spdx}": _GRANT_PATTERN + name_pattern
        for spdx, _, name_pattern in _NAMED_LICENSES
    },
}

# A sentence that matches the generic grant pattern but no known pattern is an unknown grant.
UNKNOWN = "Unknown"
UNKNOWN_GRANT_PATTERN = (
    r"(?<!not )licensed under|(?:released|distributed) under .{0,80}\blicense"
)

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A rule that maps a sequence of consecutive sentence identifiers to a licence.

    An identifier ending in ``?`` is optional. A ``fallback`` rule applies only if no earlier rule
    has matched.
    """

    license: str
    category: str
    sentences: str
    fallback: bool = False


# Order matters: each rule consumes the sentences it matches, so later rules can't match them.
RULES = (
    LicenseRule(
        "BSD-3-Clause", "permissive", "BsdPermission BsdSource BsdBinary BsdEndorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BsdPermission BsdSource BsdBinary"),
    LicenseRule("MIT", "permissive", "MitPermission MitNotice NoWarranty?"),
    LicenseRule("ISC", "permissive", "IscPermission NoWarranty?"),
    *(
        LicenseRule(f"{spdx}-or-later", category, f"Under{spdx} LaterVersion")
        for spdx, category, _ in _NAMED_LICENSES
        if "GPL" in spdx
    ),
    *(
        LicenseRule(f"{spdx}-only" if "GPL" in spdx else spdx, category, f"Under{spdx}")
        for spdx, category, _ in _NAMED_LICENSES
    ),
    LicenseRule(
        "LicenseRef-Public-Domain", "public-domain", "PublicDomain", fallback=True
    ),
    LicenseRule("LicenseRef-Unknown", "unknown", UNKNOWN),
    # Fallback only: open licences often follow a copyright line ending in "all rights reserved".
    LicenseRule(
        "LicenseRef-Proprietary", "proprietary", "AllRightsReserved", fallback=True
    ),
)
