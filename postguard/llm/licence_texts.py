"""Texts of public licences, and the notices by which works name one.

Longer texts are files in ``licence_files``, named by their SPDX identifier. The texts of the
GNU licences don't say whether later versions may be chosen, so they count as ``-only``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_ADDRESS = r"51 Franklin St(reet)?, Fifth Floor, Boston,? MA\s+02110-1301\s+USA"
#: Where the Free Software Foundation was when older copies were made.
_OLD_ADDRESSES = ("59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA")


def _titled(text: str, *titles: str) -> list[str]:
    """The text by itself and under each title."""
    return [text, *(f"{title}\n\n{text}" for title in titles)]


def _copies(text: str) -> list[str]:
    """The text as it is usually copied: with or without advice on its use, and with older addresses."""
    kept = [text]
    for end in (r"(?<=END OF TERMS AND CONDITIONS)\n", r"\n *END OF TERMS AND CONDITIONS\n", r"\nADDENDUM: How to use"):
        terms = re.split(end, text, maxsplit=1)[0]
        kept += [terms] if terms != text else []
    older = [re.sub(_ADDRESS, address, copy) for copy in kept for address in _OLD_ADDRESSES]
    return list(dict.fromkeys(kept + older))


def _bsd_copies(regents: str, clauses: int) -> list[str]:
    """The BSD licence with two or three clauses, numbered or not, for any copyright holder or the Regents."""
    text = regents[regents.index("Redistribution and use"):]
    if clauses == 2:
        text = re.sub(r"(?s)3\. Neither.*?permission\.\n", "", text)
    general = text.replace("the University", "the copyright holder").replace("REGENTS AND", "COPYRIGHT HOLDERS AND")
    owners = [text, *(general.replace("REGENTS OR", f"COPYRIGHT {name} OR") for name in ("HOLDER", "HOLDERS", "OWNER"))]
    name = {2: "Simplified", 3: "New"}[clauses]
    titles = [f"BSD {clauses}-Clause License", f"The BSD {clauses}-Clause License", f"{name} BSD License", f"The {name} BSD License", "BSD License"]
    return [copy for owner in owners for body in (owner, re.sub(r"(?m)^\d\. ", "* ", owner)) for copy in _titled(body, *titles)]


_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

LICENCE_TEXTS = {
    "MIT": [
        *_titled(_MIT_GRANT, "MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ],
    "ISC": [
        *_titled("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n\n" + _ISC_DISCLAIMER, "ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"),
        "SPDX-License-Identifier: ISC",
    ],
    "0BSD": [
        *_titled("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\n" + _ISC_DISCLAIMER, "BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"),
        "SPDX-License-Identifier: 0BSD",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0.", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
}

for _file in sorted(files(__package__).joinpath("licence_files").iterdir(), key=lambda f: f.name):
    if _file.name.endswith(".txt"):
        _name, _text = _file.name.removesuffix(".txt"), _file.read_text("utf-8")
        LICENCE_TEXTS.setdefault(_name, [f"SPDX-License-Identifier: {_name}"]).extend(_copies(_text))
        if _name == "BSD-3-Clause":
            LICENCE_TEXTS[_name] += _bsd_copies(_text, 3)
            LICENCE_TEXTS["BSD-2-Clause"] = ["SPDX-License-Identifier: BSD-2-Clause", *_bsd_copies(_text, 2)]
