"""Text templates for detecting common licenses, labelled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license. A match must also contain all of `required`, e.g. a version."""

    license: str
    text: str
    required: str = ""


# Names and opening clauses, taken from the published license texts.
_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_NOTICES = (
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    LicenseTemplate("Apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "Apache License 2.0"),
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate(
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    LicenseTemplate("BSD-2-Clause", "BSD 2-Clause License"),
    LicenseTemplate("BSD-2-Clause", _BSD_TWO_CLAUSES),
    LicenseTemplate("BSD-3-Clause", "BSD 3-Clause License"),
    LicenseTemplate(
        "BSD-3-Clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE, "endorse or promote"
    ),
    LicenseTemplate(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate("MPL-2.0", "Mozilla Public License Version 2.0", "2.0"),
    LicenseTemplate(
        "MPL-2.0", "the terms of the Mozilla Public License, v. 2.0", "Mozilla Public"
    ),
    LicenseTemplate("EPL-2.0", "Eclipse Public License 2.0"),
    LicenseTemplate("BSL-1.0", "Boost Software License, Version 1.0", "Boost Software"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
)
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
}
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")


def build_default_templates() -> list[LicenseTemplate]:
    """Build templates for the notices and SPDX tags of common software and content licenses."""
    templates = list(_NOTICES)
    for abbreviation, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            identifier = f"{abbreviation}-{float(version)}"
            required = f"version {version}"
            long_form = f"{name} as published by the Free Software Foundation, either {required}"
            templates += [
                LicenseTemplate(identifier, f"{name}, {required}", required),
                LicenseTemplate(
                    identifier, f"under the terms of the {long_form}", required
                ),
            ]
    for abbreviation, name in _CREATIVE_COMMONS_LICENSES.items():
        for version in _CREATIVE_COMMONS_VERSIONS:
            variants = (
                f"CC {abbreviation} {version}",
                f"Creative Commons {name} {version}",
            )
            templates += [
                LicenseTemplate(f"CC-{abbreviation}-{version}", text, text)
                for text in variants
            ]
    identifiers = sorted({template.license for template in templates})
    tags = {name: f"SPDX-License-Identifier: {name}" for name in identifiers}
    return templates + [LicenseTemplate(name, tag, tag) for name, tag in tags.items()]
