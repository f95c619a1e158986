"""Texts of well-known licences, and texts by which they are granted.

Long licences are files in the folder ``licenses``, named by SPDX identifier.
"""

from __future__ import annotations

import re
from importlib.resources import files
from itertools import product

#: Names that follow "licensed under", by SPDX identifier.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0", "Apache-2.0"],
    "MIT": ["the MIT License", "MIT", "the Expat License"],
    "ISC": ["the ISC License", "ISC"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License", "BSD-3-Clause"],
    "GPL-2.0-only": ["the GNU General Public License, version 2", "the GNU GPL v2", "GPLv2", "GPL-2.0"],
    "GPL-3.0-only": ["the GNU General Public License, version 3", "the GNU GPL v3", "GPLv3", "GPL-3.0"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3", "the GNU LGPL v3", "LGPLv3", "LGPL-3.0"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3", "the GNU AGPL v3", "AGPLv3", "AGPL-3.0"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"],
}

#: Sentences that grant one of these licences.
GRANTS = ["Licensed under {}.", "Released under {}.", "Distributed under {}.", "Available under {}.",
          "This work is licensed under {}.", "This project is licensed under {}.", "This software is licensed under {}.",
          "This text is licensed under {}.", "SPDX-License-Identifier: {}"]

MIT = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""


BSD = """{title}{rights}Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

{first}Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

{second}Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{names}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT {owner} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.

"""


def _bsd_texts() -> list[tuple[str, str]]:
    """The BSD licences with and without a title, numbers and a reservation of rights."""
    texts = []
    for clauses, names in ((2, ""), (3, BSD_NAMES)):
        titles = ["", f"BSD {clauses}-Clause License\n\n", f"The BSD {clauses}-Clause License\n\n"]
        for title, rights, numbers, owner in product(titles, ("", "All rights reserved.\n\n"), (("", "", ""), ("1. ", "2. ", "3. ")),
                                                     ("HOLDER", "HOLDERS", "OWNER")):
            texts.append((f"BSD-{clauses}-Clause", BSD.format(title=title, rights=rights, first=numbers[0], second=numbers[1],
                                                              names=names and numbers[2] + names, owner=owner)))
    return texts


def _long_texts() -> list[tuple[str, str]]:
    """The texts in files: whole, without what follows the terms, and without notices around the terms."""
    texts = []
    for file in files(__package__).joinpath("licenses").iterdir():
        licence, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        parts = re.split(r"\n={9,}\n", text)
        texts += [(licence, part) for part in {text, terms, terms + end, *parts[2:3]}]
    return texts


def known_texts() -> list[tuple[str, str]]:
    """(licence, text) for every text known here."""
    grants = [(licence, grant.format(name)) for licence, names in NAMES.items() for name in names for grant in GRANTS]
    return [*grants, *_bsd_texts(), *_long_texts(), ("MIT", MIT), ("MIT", MIT.partition("\n\n")[2]), ("ISC", ISC), ("Apache-2.0", APACHE_NOTICE)]
