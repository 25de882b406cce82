"""Wordings by which texts state common licenses: short notices, file headers, license texts and SPDX lines.

Words in braces tell a license from others; no notice of it lacks them.
Licenses go by family where their short name carries no version: GPL stands
for every version of it.
"""

from __future__ import annotations

from itertools import product

# As they stand after "licensed under" and the like.
_NAMES = {
    "AGPL": ["the {GNU Affero General} Public License, version 3", "the {GNU Affero General} Public License", "the {AGPL}",
             "the {GNU AGPL}"],
    "Apache-1.1": ["the {Apache} Software License, Version {1.1}", "the {Apache} License, Version {1.1}"],
    "Apache-2.0": ["the {Apache} License, Version {2.0}", "the {Apache 2.0} License", "{Apache 2.0}"],
    "BSD": ["the {BSD} License", "a {BSD} style License"],
    "BSD-2-Clause": ["the {BSD 2} Clause License", "the {2} Clause {BSD} License", "the {Simplified BSD} License"],
    "BSD-3-Clause": ["the {BSD 3} Clause License", "the {3} Clause {BSD} License", "the {New BSD} License",
                     "the {Modified BSD} License"],
    "CC0": ["{CC0} 1.0", "the {CC0} 1.0 Universal Public Domain Dedication"],
    "GPL": ["the {GNU General} Public License, version 3", "the {GNU General} Public License", "the {GPL}", "the {GNU GPL}"],
    "ISC": ["the {ISC} License"],
    "LGPL": ["the {GNU Lesser General} Public License, version 3", "the {GNU Lesser General} Public License",
             "the {GNU Library General} Public License, version 2", "the {GNU Library General} Public License",
             "the {LGPL}", "the {GNU LGPL}"],
    "MIT": ["the {MIT} License"],
    "MPL": ["the {Mozilla} Public License, version 2.0", "the {Mozilla} Public License", "the {MPL} 2.0"],
    "Unlicense": ["the {Unlicense}"],
}
_VERBS = ["This work is licensed under", "Licensed under", "Released under", "Distributed under", "Available under"]

_SPDX = {
    "AGPL": ["{AGPL} 3.0"], "Apache-1.1": ["{Apache 1.1}"], "Apache-2.0": ["{Apache 2.0}"], "BSD-2-Clause": ["{BSD 2} Clause"],
    "BSD-3-Clause": ["{BSD 3} Clause"], "CC0": ["{CC0} 1.0"], "GPL": ["{GPL} 3.0"], "ISC": ["{ISC}"], "LGPL": ["{LGPL} 3.0"],
    "MIT": ["{MIT}"], "MPL": ["{MPL} 2.0"], "Unlicense": ["{Unlicense}"],
}

# Elements of the Creative Commons licenses with the spellings in use.
_ELEMENTS = {"NC": ["NonCommercial", "Non Commercial"], "SA": ["ShareAlike", "Share Alike"],
             "ND": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivs"]}
_CREATIVE_COMMONS = [[], ["SA"], ["ND"], ["NC"], ["NC", "SA"], ["NC", "ND"]]

_GNU_HEADER = (
    "{name} is free software: you can redistribute it and/or modify it under the terms of the {{{gnu}}} Public License as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. "
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {gnu} Public License for more details. "
    "You should have received a copy of the {gnu} Public License along with this program. If not, see "
    "<https://www.gnu.org/licenses/>.")

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to {endorse} or promote "
    "products derived from this software without specific prior written permission.")
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions:")
_MIT_TERMS = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
    "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN "
    "THE SOFTWARE.")

_TEXTS = {
    "AGPL": [_GNU_HEADER.format(name="This program", gnu="GNU Affero General")],
    "Apache-2.0": [
        "Licensed under the {Apache} License, Version {2.0} (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required "
        "by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
        "language governing permissions and limitations under the License."],
    "BSD-2-Clause": [f"{_BSD_TERMS} {_BSD_DISCLAIMER}"],
    "BSD-3-Clause": [f"{_BSD_TERMS} {_BSD_NAMES} {_BSD_DISCLAIMER}"],
    "GPL": [_GNU_HEADER.format(name="This program", gnu="GNU General")],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL": [_GNU_HEADER.format(name="This library", gnu="GNU Lesser General")],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        _MIT_GRANT, f"{_MIT_GRANT} {_MIT_TERMS}"],
    "MPL": [
        "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means."],
    "all rights reserved": ["{All rights reserved}"],
}


def common_templates() -> dict[str, list[str]]:
    """License and its wordings."""
    out = {name: list(texts) for name, texts in _TEXTS.items()}
    for name, phrases in _NAMES.items():
        out.setdefault(name, []).extend(f"{verb} {phrase}" for verb, phrase in product(_VERBS, phrases))
    for name, ids in _SPDX.items():
        out[name] += [f"{{SPDX}}-License-Identifier: {i}" for i in ids]
    for elements in _CREATIVE_COMMONS:
        short = " ".join(["CC BY", *elements])
        phrases = [f"{{{short}}} 4.0"]
        for spelling in product(*(_ELEMENTS[e] for e in elements)):
            full = " ".join(["Attribution", *spelling])
            phrases.append(f"a {{Creative Commons {full}}} 4.0 International License")
        out[short.replace(" ", "-")] = [f"{verb} {phrase}" for verb, phrase in product(_VERBS, phrases)] + [
            f"{{SPDX}}-License-Identifier: {{{short}}} 4.0"]
    return out
