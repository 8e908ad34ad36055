"""Texts and usual notices of common licences.

Phrases in [[double brackets]], such as a version, tell a licence from others with nearly
the same words; a passage without them isn't a notice of that licence. `licence_texts` holds
whole licences. AGPL and Creative Commons stand with the passages that open them or are theirs alone.
"""

from __future__ import annotations

from importlib.resources import files

TEXTS = files(__package__) / "licence_texts"  # also where the package is shipped as a zip file

VERBS = ["Licensed", "Released", "Distributed", "Available", "Published"]


def statements(name: str) -> list[str]:
    """Short notices that name a licence; a name of one word must follow as it stands."""
    if " " not in name and "-" not in name:
        return [f"Licensed [[under the {name}]]", f"[[under the terms of the {name}]]", *(f"[[{verb} under {name}]]" for verb in VERBS)]
    return [f"Licensed [[under the]] {name}", f"Released [[under the]] {name}", f"Licensed [[under a]] {name}", f"[[under the terms]] of the {name}", *(f"[[{verb} under]] {name}" for verb in VERBS)]


def gnu_names(kind: str, short: str, version: str) -> list[str]:
    own = [f"[[{kind}]] Public License, [[version {version}]]", f"[[{kind}]] Public [[License v{version}]]", f"[[version {version}]] of the [[{kind}]] Public License", f"{short}v{version}"]
    return own + [f"{gnu}[[{short}{between}{version}]]" for gnu in ("", "GNU ") for between in (" version ", " v", " ")] + [f"[[GNU {short}v{version}]]"]


def gnu_notice(kind: str, version: str, work: str = "program") -> str:
    return (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the [[{kind}]] Public License as published by "
        f"the Free Software Foundation, either [[version {version}]] of the License, or (at your option) any later version."
    )


def whole(name: str, mark: str = "") -> str:
    text = (TEXTS / f"{name}.txt").read_text(encoding="utf-8")
    return f"{text}\n[[{mark}]]" if mark else text


MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
MIT_DISCLAIMER = "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."

BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_TWO = f"{BSD_OPENING} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
BSD_ADVERTISING = "3. All advertising materials mentioning features or use of this software must display the following [[acknowledgement: This product]] includes software developed by the organization."
BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote [[products derived from this software]] without specific prior written permission."
BSD_DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."

# What a licence is called, and its own wording.
NAMES: dict[str, list[str]] = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, [[Version 2.0]]", "[[Apache 2.0]] License", "[[Apache License 2.0]]"],
    "MPL-2.0": ["Mozilla Public License, [[version 2.0]]", "Mozilla Public [[License 2.0]]", "[[MPL 2.0]]"],
    "GPL-2.0": gnu_names("GNU General", "GPL", "2"),
    "GPL-3.0": gnu_names("GNU General", "GPL", "3"),
    "LGPL-2.0": gnu_names("GNU Library General", "LGPL", "2"),
    "LGPL-2.1": gnu_names("GNU Lesser General", "LGPL", "2.1"),
    "LGPL-3.0": gnu_names("GNU Lesser General", "LGPL", "3"),
    "AGPL-3.0": gnu_names("GNU Affero General", "AGPL", "3"),
    "BSD": ["BSD License"],  # without a number of clauses
    "BSD-2-Clause": ["BSD [[2-Clause]] License", "[[2-Clause BSD]] License", "[[Simplified BSD]] License"],
    "BSD-3-Clause": ["BSD [[3-Clause]] License", "[[3-Clause BSD]] License", "[[New BSD]] License"],
    "CC0-1.0": ["[[CC0 1.0]] Universal", "[[CC0 1.0]]"],
}
WORDINGS: dict[str, list[str]] = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", MIT_GRANT, f"{MIT_GRANT} {MIT_DISCLAIMER}"],
    "ISC": [ISC_GRANT],
    "Apache-2.0": [
        "Licensed under the Apache License, [[Version 2.0]] (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        whole("Apache-2.0"),
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, [[v. 2.0]]. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", whole("MPL-2.0")],
    "GPL-2.0": [gnu_notice("GNU General", "2"), whole("GPL-2.0")],
    "GPL-3.0": [gnu_notice("GNU General", "3"), whole("GPL-3.0", "13. Use with the GNU Affero General Public License")],
    "LGPL-2.0": [gnu_notice("GNU Library General", "2", "library"), whole("LGPL-2.0")],
    "LGPL-2.1": [gnu_notice("GNU Lesser General", "2.1", "library"), whole("LGPL-2.1")],
    "LGPL-3.0": [gnu_notice("GNU Lesser General", "3", "library"), whole("LGPL-3.0")],
    "AGPL-3.0": [
        gnu_notice("GNU Affero General", "3"),
        "[[GNU AFFERO GENERAL]] PUBLIC LICENSE [[Version 3]], 19 November 2007",
        "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your version",
    ],
    "BSD": [BSD_OPENING],
    "BSD-2-Clause": [BSD_TWO, f"{BSD_TWO} {BSD_DISCLAIMER}"],
    "BSD-3-Clause": [f"{BSD_TWO} 3. {BSD_NAMES}", f"{BSD_TWO} 3. {BSD_NAMES} {BSD_DISCLAIMER}"],
    "BSD-4-Clause": [f"{BSD_TWO} {BSD_ADVERTISING} 4. {BSD_NAMES}", f"{BSD_TWO} {BSD_ADVERTISING} 4. {BSD_NAMES} {BSD_DISCLAIMER}"],
    "CC0-1.0": [whole("CC0-1.0")],
}
for _code, _kind in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version, _area in {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}.items():
        _name = f"CC-{_code}-{_version}"
        _title = f"[[{_kind if _version == '4.0' else _kind.replace('NoDerivatives', 'NoDerivs')} {_version}]]"
        NAMES[_name] = [f"Creative Commons {_title} {_area} License", f"Creative Commons {_title} License", f"[[CC {_code} {_version}]]"]
        WORDINGS[_name] = [f"Creative Commons Legal Code {_title} {_area}"] if _version != "4.0" else [
            f"By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons {_title} International Public License (\"Public License\"). "
            "To the extent this Public License may be interpreted as a contract, You are granted the Licensed Rights in consideration of Your acceptance of these terms and conditions",
        ]

TEMPLATES: dict[str, list[str]] = {
    name: [*wordings, *(s for called in NAMES.get(name, []) for s in statements(called)), f"SPDX-License-[[Identifier: {name}]]"]
    for name, wordings in WORDINGS.items()
}
