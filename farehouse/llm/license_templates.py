"""Default templates for license detection: short notices, file headers and short license texts."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license, with its SPDX ID and license family."""

    license: str
    family: str
    text: str


# Format strings for common license notices.
NOTICE_FORMS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is licensed under {}.",
    "Text is available under {}.",
)

# License names as they appear in notices, keyed by family and SPDX ID.
LICENSE_NAMES = {
    "permissive": {
        "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
        "BSD-2-Clause": ("the BSD 2-Clause License",),
        "BSD-3-Clause": ("the BSD 3-Clause License",),
        "CC-BY-4.0": (
            "CC BY 4.0",
            "a Creative Commons Attribution 4.0 International License",
        ),
        "ISC": ("the ISC License",),
        "MIT": ("the MIT License",),
    },
    "public_domain": {
        "CC0-1.0": ("CC0 1.0 Universal",),
        "Unlicense": ("the Unlicense",),
    },
    "copyleft": {
        "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
        "CC-BY-SA-4.0": (
            "CC BY-SA 4.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        ),
        "GPL-2.0": ("the GNU General Public License, version 2",),
        "GPL-3.0": ("the GNU General Public License, version 3",),
        "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
        "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
        "MPL-2.0": ("the Mozilla Public License 2.0",),
    },
    "restricted": {
        "CC-BY-NC-4.0": (
            "CC BY-NC 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
        ),
        "CC-BY-NC-ND-4.0": (
            "CC BY-NC-ND 4.0",
            "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        ),
        "CC-BY-NC-SA-4.0": (
            "CC BY-NC-SA 4.0",
            "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        ),
        "CC-BY-ND-4.0": (
            "CC BY-ND 4.0",
            "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        ),
        "LicenseRef-All-Rights-Reserved": (),
    },
}

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the
copyright holder or contributors be liable for any direct, indirect, incidental, special,
exemplary, or consequential damages (including, but not limited to, procurement of substitute goods
or services; loss of use, data, or profits; or business interruption) however caused and on any
theory of liability, whether in contract, strict liability, or tort (including negligence or
otherwise) arising in any way out of the use of this software, even if advised of the possibility
of such damage."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""

# The full license text if it is short, otherwise its standard header, keyed by SPDX ID.
LICENSE_TEXTS = {
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "as is" basis,
        without warranties or conditions of any kind, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_TEXT.format(""),
    "BSD-3-Clause": _BSD_TEXT.format(
        """3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written
        permission."""
    ),
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies. The software is provided "as is" and the author
        disclaims all warranties with regard to this software including all implied warranties of
        merchantability and fitness. In no event shall the author be liable for any special,
        direct, indirect, or consequential damages or any damages whatsoever resulting from loss of
        use, data or profits, whether in an action of contract, negligence or other tortious
        action, arising out of or in connection with the use or performance of this software.""",
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. The software is provided "as is", without warranty of any kind,
        express or implied, including but not limited to the warranties of merchantability, fitness
        for a particular purpose and noninfringement. In no event shall the authors or copyright
        holders be liable for any claim, damages or other liability, whether in an action of
        contract, tort or otherwise, arising from, out of or in connection with the software or the
        use or other dealings in the software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def default_templates() -> list[LicenseTemplate]:
    """Build templates from each license's notice variants, SPDX tag and text, if available."""
    templates = []
    for family, licenses in LICENSE_NAMES.items():
        for spdx_id, names in licenses.items():
            texts = [notice.format(name) for name in names for notice in NOTICE_FORMS]
            texts += filter(
                None,
                [f"SPDX-License-Identifier: {spdx_id}", LICENSE_TEXTS.get(spdx_id)],
            )
            templates += [LicenseTemplate(spdx_id, family, text) for text in texts]
    return templates
