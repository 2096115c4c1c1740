"""Default notices and full texts of common public licenses, by SPDX identifier. Scans also accept custom templates.

Long license texts are stored verbatim in the ``license_texts`` directory.
"""

from importlib.resources import files

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

# License names as they appear in notices.
_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MIT-0": ["MIT-0 License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0"],
    "Unlicense": ["Unlicense"],
}
# Common prefixes of one-line notices.
_NOTICE_PREFIXES = [
    "Licensed under the",
    "Released under the",
    "This file is distributed under the terms of the",
    "This work is licensed under a",
]

# Standard file headers.
_GNU_HEADER_TEMPLATE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} License
as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later
version."""
_HEADERS = {
    "AGPL-3.0": _GNU_HEADER_TEMPLATE.format("Affero General Public", 3),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "GPL-1.0": _GNU_HEADER_TEMPLATE.format("General Public", 1),
    "GPL-2.0": _GNU_HEADER_TEMPLATE.format("General Public", 2),
    "GPL-3.0": _GNU_HEADER_TEMPLATE.format("General Public", 3),
    "LGPL-2.0": _GNU_HEADER_TEMPLATE.format("Library General Public", 2),
    "LGPL-2.1": _GNU_HEADER_TEMPLATE.format("Lesser General Public", 2.1),
    "LGPL-3.0": _GNU_HEADER_TEMPLATE.format("Lesser General Public", 3),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}
# Title blocks of the long license texts.
_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "CC-BY-4.0": "Attribution 4.0 International",
    "CC-BY-NC-4.0": "Attribution-NonCommercial 4.0 International",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives 4.0 International",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike 4.0 International",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives 4.0 International",
    "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0 International",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

NOTICES = (
    *(
        (spdx, f"{prefix} {name}")
        for spdx, names in _NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _NAMES),
    *_HEADERS.items(),
    *_TITLES.items(),
)

# Clauses used to build the short license texts.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder."""
_BSD_ENDORSEMENTS = [
    f"{prefix} be used to endorse or promote products derived from this software without specific prior written "
    "permission."
    for prefix in (
        "Neither the name of the copyright holder nor the names of its contributors may",
        "The name of the author may not",
    )
]
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so"""
_MIT_CONDITION = """subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE {0} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""
_DEDICATION = """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the
detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of
all present and future rights to this software under copyright law."""
_SHORT_TEXTS = [
    ("0BSD", f"{_ISC_GRANT}.", _ISC_DISCLAIMER),
    ("BSD-2-Clause", _BSD_CONDITIONS, _BSD_DISCLAIMER),
    *(
        ("BSD-3-Clause", _BSD_CONDITIONS, f"3. {clause}", _BSD_DISCLAIMER)
        for clause in _BSD_ENDORSEMENTS
    ),
    *(
        (
            "BSD-4-Clause",
            _BSD_CONDITIONS,
            f"3. {_BSD_ADVERTISING}",
            f"4. {clause}",
            _BSD_DISCLAIMER,
        )
        for clause in _BSD_ENDORSEMENTS
    ),
    ("ISC", f"{_ISC_GRANT}, {_ISC_CONDITION}", _ISC_DISCLAIMER),
    (
        "MIT",
        f"{_MIT_GRANT}, {_MIT_CONDITION}",
        _MIT_DISCLAIMER.format("AUTHORS OR COPYRIGHT HOLDERS"),
    ),
    ("MIT-0", f"{_MIT_GRANT}.", _MIT_DISCLAIMER.format("AUTHORS OR COPYRIGHT HOLDERS")),
    (
        "Unlicense",
        _HEADERS["Unlicense"],
        _DEDICATION,
        _MIT_DISCLAIMER.format("AUTHORS"),
    ),
]


def get_full_texts() -> list[tuple[str, str]]:
    """Return sorted ``(identifier, full text)`` pairs. Some licenses have more than one variant."""
    paths = files("reelrate.llm").joinpath("license_texts").iterdir()
    long_texts = [
        (path.name.removesuffix(".txt"), path.read_text("utf-8")) for path in paths
    ]
    return sorted(
        long_texts + [(spdx, "\n\n".join(clauses)) for spdx, *clauses in _SHORT_TEXTS]
    )
