"""How licences are named in notices, and the texts by which they are granted."""

from __future__ import annotations

# Names that follow "under" in a notice.
NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache License 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0", "the Eclipse Public License, Version 2.0", "the Eclipse Public License v. 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU General Public License v2", "the GNU GPL v2", "the GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU General Public License v3", "the GNU GPL v3", "the GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL": ["the GNU Lesser General Public License", "the GNU Library General Public License"],
    "MIT": ["the MIT License", "the MIT Licence", "an MIT License"],
    "MPL-2.0": ["the Mozilla Public License 2.0", "the Mozilla Public License, Version 2.0", "the Mozilla Public License, v. 2.0"],
}
# Words that come before "under" where a name is too short to tell a notice by itself.
GRANTS = ["licensed", "released", "distributed", "available", "published", "provided", "covered", "shared"]

WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
# Grants and standard headers. Where licences share a warranty, the grant alone tells them apart.
TEXTS = [
    ("MIT", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software.""" + WARRANTY),
    ("ISC", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD", """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution."""),
    ("BSD-3-Clause", """
may be used to endorse or promote products derived from this software without specific prior written permission."""),
    ("Apache-2.0", """
you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2"),
    ("GPL-2.0", "under the terms of the GNU General Public License version 2"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile,
sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means."""),
    ("Zlib", """
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and
redistribute it freely, subject to the following restrictions"""),
]


def notices(window: int) -> list[tuple[str, str]]:
    """(licence, text) of every notice; each has at least ``window`` words."""
    named = []
    for licence, names in NAMES.items():
        for name in names:
            # A dot parts words, too.
            long = len(name.replace(".", " ").split()) + 1 >= window
            named += [(licence, f"{grant}under {name}") for grant in ([""] if long else [f"{g} " for g in GRANTS])]
    return named + TEXTS
