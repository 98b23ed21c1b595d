"""Text templates for detecting common licences, keyed by SPDX identifier.

Each licence has its usual one-line notices and, if short enough, its standard header or full text.
"""

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""

_MIT_TERMS = """
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""

_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": ("Licensed under the MIT License", _MIT_GRANT, _MIT_GRANT + _MIT_TERMS),
    "ISC": ("Licensed under the ISC License", _ISC_GRANT),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License",
        _BSD_GRANT,
        _BSD_GRANT + _BSD_DISCLAIMER,
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        _BSD_GRANT + _BSD_ENDORSEMENT,
        _BSD_GRANT + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", _APACHE_HEADER),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0",
        _MOZILLA_HEADER,
    ),
    **{
        spdx_id: (
            f"Licensed under the GNU {name}, version {version}",
            _GNU_HEADER.format(name=name, version=version),
        )
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-{version}": (
            f"Licensed under CC {code} {version}",
            f"Licensed under a Creative Commons {terms} {version} {jurisdiction} License",
        )
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International"))
    },
    "CC0-1.0": (
        "Licensed under CC0 1.0",
        "Dedicated to the public domain under CC0 1.0 Universal",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
}
