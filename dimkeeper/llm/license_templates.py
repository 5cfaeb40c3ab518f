"""Templates for licence detection, with defaults for the most common licence notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice. A match must contain every word in ``required`` to rule out similar licences."""

    license: str
    text: str
    required: str = ""


# The official notice or grant text, as published by each licence's steward.
_MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
_APACHE = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""
_BSD = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """\
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""
_MOZILLA = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_UNLICENSE = """\
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""
_GNU = """\
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{variant} General Public License as published by the Free Software Foundation, either version {version}
of the License, or (at your option) any later version."""

_GNU_VARIANTS = [
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
]
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]


def _build_gnu_templates(
    license_id: str, variant: str, version: str
) -> list[LicenseTemplate]:
    texts = (
        _GNU,
        "Licensed under the GNU {variant} General Public License, version {version}",
    )
    required = f"GNU {variant} {version}"
    return [
        LicenseTemplate(
            license_id, text.format(variant=variant, version=version), required
        )
        for text in texts
    ]


def _build_creative_commons_templates(code: str) -> list[LicenseTemplate]:
    license_id = f"CC-{code}-4.0"
    terms = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
    return [
        LicenseTemplate(license_id, f"Licensed under CC {code} 4.0", f"CC {code} 4"),
        LicenseTemplate(
            license_id,
            f"Licensed under a Creative Commons {terms} 4.0 International License",
            f"{terms} 4",
        ),
    ]


DEFAULT_TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "Released under the MIT License", "MIT"),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache"),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2"
    ),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla"),
    LicenseTemplate("Unlicense", _UNLICENSE),
    *[
        template
        for variant in _GNU_VARIANTS
        for template in _build_gnu_templates(*variant)
    ],
    *[
        template
        for code in _CREATIVE_COMMONS_VARIANTS
        for template in _build_creative_commons_templates(code)
    ],
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal", "CC0"),
    LicenseTemplate("All-Rights-Reserved", "All rights reserved"),
)
