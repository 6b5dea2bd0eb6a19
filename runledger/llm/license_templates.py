"""Text templates for common licenses and their standard notices, labelled with SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference `text` for a `license`. A match must contain all `key_words`, to rule out similar licenses."""

    license: str
    form: str
    text: str
    key_words: str = ""


_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction,
    including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
    and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
    subject to the following conditions: The above copyright notice and this permission notice shall be
    included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
    WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
    MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
    COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
    TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
    IN THE SOFTWARE."""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
    is hereby granted, provided that the above copyright notice and this permission notice appear in all
    copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""

_BSD_TWO_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
    software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
    CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
    permissions and limitations under the License."""

_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
    MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
    publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
    binary, for any purpose, commercial or non-commercial, and by any means."""

_GNU_FORMS = {
    "header": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        {kind} Public License as published by the Free Software Foundation, either version {version} of the
        License, or (at your option) any later version.""",
    "notice": "Licensed under the GNU {kind} Public License, version {version}.",
}

# SPDX identifier, kind and version of each GNU license.
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

# Short and long names of the Creative Commons licenses.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    LicenseTemplate("MIT", "terms", _MIT),
    LicenseTemplate("MIT", "notice", "Released under the MIT License.", "MIT License"),
    LicenseTemplate("ISC", "terms", _ISC),
    LicenseTemplate("BSD-2-Clause", "terms", _BSD_TWO_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause", "terms", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE, "endorse"
    ),
    LicenseTemplate("Apache-2.0", "header", _APACHE_HEADER, "Apache"),
    LicenseTemplate(
        "Apache-2.0",
        "notice",
        "Licensed under the Apache License, Version 2.0.",
        "Apache 2",
    ),
    LicenseTemplate("MPL-2.0", "header", _MOZILLA_HEADER, "Mozilla 2"),
    LicenseTemplate("Unlicense", "terms", _UNLICENSE),
    LicenseTemplate(
        "CC0-1.0", "notice", "CC0 1.0 Universal Public Domain Dedication", "CC0"
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "notice", "All rights reserved."),
    *(
        LicenseTemplate(
            spdx_id,
            form,
            text.format(kind=kind, version=version),
            f"GNU {kind} {version}",
        )
        for spdx_id, kind, version in _GNU_LICENSES
        for form, text in _GNU_FORMS.items()
    ),
    *(
        LicenseTemplate(f"CC-{short_name}-4.0", form, text, f"{name} 4")
        for short_name, long_name in _CREATIVE_COMMONS.items()
        for form, name, text in (
            ("notice", f"CC {short_name}", f"Licensed under CC {short_name} 4.0."),
            (
                "header",
                long_name,
                f"Licensed under a Creative Commons {long_name} 4.0 International License.",
            ),
        )
    ),
)
