"""Templates for the license scanner: public license texts and short notices, labeled with their SPDX identifiers."""

import re
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. `slots` are placeholder phrases that a copyright holder may replace with a name."""

    license: str
    text: str
    slots: tuple[str, ...] = ()


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The published texts of short licenses, and the standard headers of long ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{endorsement}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_HOLDERS = (
    "the copyright holders and contributors",
    "the copyright holder or contributors",
    "the copyright holder",
)

_UNLICENSE = """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the
Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

# GNU license families with their versions, and the elements that make up Creative Commons licenses.
_GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "under the terms of",
)


def _iter_text_templates() -> Iterator[LicenseTemplate]:
    yield LicenseTemplate("MIT", MIT, ("the authors or copyright holders",))
    yield LicenseTemplate("ISC", _ISC.format(condition=_ISC_CONDITION), ("the author",))
    yield LicenseTemplate("0BSD", _ISC.format(condition=""), ("the author",))
    yield LicenseTemplate("BSD-2-Clause", _BSD.format(endorsement=""), _BSD_HOLDERS)
    yield LicenseTemplate(
        "BSD-3-Clause", _BSD.format(endorsement=_BSD_ENDORSEMENT), _BSD_HOLDERS
    )
    yield LicenseTemplate("Unlicense", _UNLICENSE)
    yield LicenseTemplate("Apache-2.0", _APACHE)
    yield LicenseTemplate("MPL-2.0", _MOZILLA)
    yield LicenseTemplate(ALL_RIGHTS_RESERVED, "All rights reserved.")
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            yield LicenseTemplate(
                f"{family}-{version}-or-later",
                _GNU.format(name=name, version=version.removesuffix(".0")),
            )


def _iter_full_text_templates() -> Iterator[LicenseTemplate]:
    """Yield each long license both in full and without its "how to apply" appendix, which copies often omit."""
    for file in sorted(
        (files(__package__) / "license_texts").iterdir(), key=lambda file: file.name
    ):
        text = file.read_text(encoding="utf-8")
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        yield from (
            LicenseTemplate(file.name.removesuffix(".txt"), variant)
            for variant in dict.fromkeys([text, terms + end_marker])
        )


def _iter_license_names() -> Iterator[tuple[str, str]]:
    yield "MIT", "the MIT License"
    yield "ISC", "the ISC License"
    yield "BSD-2-Clause", "the BSD 2-Clause License"
    yield "BSD-3-Clause", "the BSD 3-Clause License"
    yield "Apache-2.0", "the Apache License, Version 2.0"
    yield "MPL-2.0", "the Mozilla Public License, Version 2.0"
    yield "CC0-1.0", "CC0 1.0"
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            yield f"{family}-{version}-only", f"the {name}, version {version}"
            yield f"{family}-{version}-or-later", f"the {name}, version {version} or later"
            yield f"{family}-{version}-only", f"the GNU {family} v{version}"
            yield f"{family}-{version}-or-later", f"the GNU {family} v{version} or later"
    for variant in _CC_VARIANTS:
        full_name = re.sub(r"\w+", lambda match: _CC_ELEMENTS[match[0]], variant)
        for version in ("3.0", "4.0"):
            yield f"CC-{variant}-{version}", f"CC {variant} {version}"
            yield f"CC-{variant}-{version}", f"a Creative Commons {full_name} {version}"


_BASE_TEMPLATES = (
    *_iter_text_templates(),
    *_iter_full_text_templates(),
    *(
        LicenseTemplate(license, f"{prefix} {name}")
        for license, name in _iter_license_names()
        for prefix in _NOTICE_PREFIXES
    ),
)
_SPDX_IDENTIFIERS = sorted(
    {template.license for template in _BASE_TEMPLATES} - {ALL_RIGHTS_RESERVED}
)
TEMPLATES = (
    *_BASE_TEMPLATES,
    *(
        LicenseTemplate(license, f"SPDX-License-Identifier: {license}")
        for license in _SPDX_IDENTIFIERS
    ),
)
