"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

The patterns are Java regular expressions matched against a normalised sentence: lowercased, with "licence" spelt
"license" and all punctuation replaced by single spaces, so that "CC BY-NC 4.0" becomes "cc by nc 4 0".
"""

# Every sentence below contains one of these stems, so texts and sentences without any are skipped. This prefilter
# runs before normalisation, so a stem must not span multiple words.
KEYWORDS = (
    "licen",
    "right",
    "permission",
    "distribut",
    "warrant",
    "domain",
    "under",
    "governed",
    "terms",
    "software",
    "acknowledg",
)

_LICENSED_UNDER = (
    r"(?<!not )(?<!never )(?<!no longer )(?:(?:licensed|released|distributed|available|published) under|governed by)"
    r" (?:the terms of )?(?:the |an? )?"
)
_GNU_GRANT = r"redistribute it and or modify it under the terms of the gnu "
_CC_BY = _LICENSED_UNDER + r"(?:cc|creative commons) (?:by|attribution)"
_NC = r" (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv\w*)"
_SA = r" (?:sa|share ?alike)"
_NO_MORE_CC_TERMS = rf"(?!(?:{_NC}|{_ND}|{_SA})\b)"

# Patterns by sentence identifier, worded after the public licence texts and their standard short notices.
SENTENCES = {
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": r"above copyright notice and this permission notice .*shall be included in all copies",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"used to endorse or promote products derived from this software",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": r"origin of this software must not be misrepresented",
    "unlicense_release": r"free and unencumbered software released into the public domain",
    "unlicense_grant": r"anyone is free to copy modify publish use compile sell or distribute this software",
    "as_is": r"software is provided (?:by .{1,80} )?as is",
    "under_mit": _LICENSED_UNDER + r"mit(?: licen\w+|$)",
    "under_isc": _LICENSED_UNDER + r"isc license",
    "under_bsd_2": _LICENSED_UNDER + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "under_bsd_3": _LICENSED_UNDER + r"(?:bsd 3 clause|3 clause bsd|new bsd)",
    "under_apache": _LICENSED_UNDER + r"apache(?: software)?(?: license|(?= v?2))",
    "under_mpl": rf"(?:{_LICENSED_UNDER}|subject to the terms of the )(?:mozilla public license|mpl)",
    "under_gpl": rf"(?:{_LICENSED_UNDER}(?:gnu )?|{_GNU_GRANT})(?:general public license|gpl(?:v\d)?)",
    "under_lgpl": rf"(?:{_LICENSED_UNDER}(?:gnu )?|{_GNU_GRANT})(?:(?:lesser|library) general public license|lgpl(?:v\d)?)",
    "under_agpl": rf"(?:{_LICENSED_UNDER}(?:gnu )?|{_GNU_GRANT})(?:affero general public license|agpl(?:v\d)?)",
    "under_cc_by": _CC_BY + _NO_MORE_CC_TERMS,
    "under_cc_by_sa": _CC_BY + _SA,
    "under_cc_by_nd": _CC_BY + _ND,
    "under_cc_by_nc": _CC_BY + _NC + _NO_MORE_CC_TERMS,
    "under_cc_by_nc_sa": _CC_BY + _NC + _SA,
    "under_cc_by_nc_nd": _CC_BY + _NC + _ND,
    "under_cc0": _LICENSED_UNDER + r"(?:cc0|creative commons (?:cc0|zero))",
    "public_domain": r"(?:dedicated to|placed in(?:to)?|released into) the public domain",
    "all_rights_reserved": r"all rights reserved",
}

# (SPDX name, sentence sequence) rules in evaluation order. "?" marks a sentence as optional. A match consumes
# its sentences, so longer sequences come first. "{}" is a placeholder for the version extracted from the last
# sentence.
RULES = (
    (
        "BSD-4-Clause",
        "all_rights_reserved? bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement as_is?",
    ),
    (
        "BSD-3-Clause",
        "all_rights_reserved? bsd_grant bsd_source bsd_binary bsd_endorsement as_is?",
    ),
    ("BSD-2-Clause", "all_rights_reserved? bsd_grant bsd_source bsd_binary as_is?"),
    ("MIT", "all_rights_reserved? mit_grant mit_notice as_is?"),
    ("MIT-0", "mit_grant as_is"),
    ("ISC", "isc_grant as_is?"),
    ("Zlib", "as_is? zlib_grant zlib_origin"),
    (
        "Unlicense",
        "unlicense_release public_domain unlicense_grant? public_domain? as_is?",
    ),
    ("MIT", "all_rights_reserved? under_mit"),
    ("ISC", "under_isc"),
    ("BSD-2-Clause", "all_rights_reserved? under_bsd_2"),
    ("BSD-3-Clause", "all_rights_reserved? under_bsd_3"),
    ("Apache{}", "all_rights_reserved? under_apache"),
    ("MPL{}", "under_mpl"),
    ("GPL{}", "under_gpl"),
    ("LGPL{}", "under_lgpl"),
    ("AGPL{}", "under_agpl"),
    ("CC-BY{}", "under_cc_by"),
    ("CC-BY-SA{}", "under_cc_by_sa"),
    ("CC-BY-ND{}", "under_cc_by_nd"),
    ("CC-BY-NC{}", "under_cc_by_nc"),
    ("CC-BY-NC-SA{}", "under_cc_by_nc_sa"),
    ("CC-BY-NC-ND{}", "under_cc_by_nc_nd"),
    ("CC0-1.0", "under_cc0"),
    ("LicenseRef-Public-Domain", "public_domain"),
    ("LicenseRef-All-Rights-Reserved", "all_rights_reserved"),
)

# Licence categories from most to least restrictive, each with a pattern that matches its licence names.
CATEGORIES = (
    ("proprietary", r"^LicenseRef-All-Rights-Reserved"),
    ("restricted", r"^CC-BY-N[CD]"),
    ("copyleft", r"^([AL]?GPL|MPL|EPL|CC-BY-SA)"),
    ("permissive", r"^(MIT|ISC|BSD|Zlib|Apache|CC-BY)"),
    ("public_domain", r"^(CC0|Unlicense|LicenseRef-Public-Domain)"),
)
