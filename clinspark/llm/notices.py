"""Wording of common license notices.

Names are SPDX identifiers where a notice says the version, and the family's
name where it doesn't. Short forms are made from the ways to name a license;
longer ones are the headers of source files and the openings of license texts.
"""

from __future__ import annotations

from collections.abc import Iterator

# Words that tell a license from its relatives.
TELLING = frozenset(
    "affero lesser library later neither advertising eclipse mozilla nc sa nd noncommercial sharealike noderivatives noderivs".split()
)

_COMMON = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("All rights reserved", "All rights reserved."),
)

# Ways to name a license after "under the".
_NAMED = (
    ("MIT", "MIT License", "Expat License", "MIT/X11 License"),
    ("ISC", "ISC License"),
    ("0BSD", "Zero-Clause BSD License", "BSD Zero Clause License"),
    ("BSD", "BSD License"),
    ("BSD-2-Clause", "BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"),
    ("BSD-4-Clause", "BSD 4-Clause License", "4-Clause BSD License", "Original BSD License"),
    ("Apache", "Apache License", "Apache Software License"),
    ("Apache-1.1", "Apache License, Version 1.1", "Apache Software License, Version 1.1"),
    ("Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache Software License 2.0"),
    ("MPL", "Mozilla Public License"),
    ("EPL", "Eclipse Public License"),
    ("CDDL", "Common Development and Distribution License"),
    ("EUPL", "European Union Public Licence"),
    ("EUPL-1.2", "European Union Public Licence, version 1.2", "EUPL, Version 1.2", "EUPL v1.2"),
    ("BSL-1.0", "Boost Software License", "Boost Software License, Version 1.0"),
    ("Zlib", "zlib License", "zlib/libpng License"),
    ("Unlicense", "The Unlicense", "Unlicense License"),
    ("WTFPL", "Do What The Fuck You Want To Public License", "WTFPL License"),
    ("Artistic-2.0", "Artistic License 2.0", "Artistic License, Version 2.0"),
    ("Artistic", "Artistic License"),
    ("PSF-2.0", "Python Software Foundation License", "PSF License"),
    ("OFL-1.1", "SIL Open Font License", "SIL Open Font License, Version 1.1"),
    ("ODbL-1.0", "Open Database License", "Open Data Commons Open Database License"),
    ("GFDL", "GNU Free Documentation License"),
    ("CC0-1.0", "CC0 License", "CC0 1.0 Universal", "Creative Commons Zero License", "Creative Commons CC0 License"),
)
_VERSIONED = (
    ("MPL", "Mozilla Public License", ("1.0", "1.1", "2.0")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("CDDL", "Common Development and Distribution License", ("1.0", "1.1")),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
)
_GNU = (
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)
_CC = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
    " in the documentation and/or other materials provided with the distribution.",
)
_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement:"
_ENDORSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission."
)
_AS_IS = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"

_TEXTS = (
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
        " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software"
        " to the public domain worldwide.",
    ),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying"
        " documentation covered by this license",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and"
        " redistribute it freely, subject to the following restrictions",
    ),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License v2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("CDDL", "The contents of this file are subject to the terms of the Common Development and Distribution License"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("Public domain", "This work is in the public domain."),
    ("Public domain", "Released into the public domain."),
)


def _gnu() -> Iterator[tuple[str, str]]:
    for family, title, versions in _GNU:
        terms = f"free software: you can redistribute it and/or modify it under the terms of the {title}"
        yield family, f"under the {title}"
        yield family, f"This program is {terms}"
        for v in versions:
            name = f"{family}-{v if '.' in v else v + '.0'}"
            for form in (f"version {v}", f"v{v}", f"{v}.0" if "." not in v else v):
                yield name, f"under the {title} {form}"
                for later in ("or later", "or any later version", "or (at your option) any later version"):
                    yield f"{name}-or-later", f"under the {title} {form} {later}"
            yield name, f"{title} Version {v}, {_DATES[name]}"
            yield name, f"This program is {terms} version {v} as published by the Free Software Foundation."
            published = f"This program is {terms} as published by the Free Software Foundation"
            yield name, f"{published}, version {v} of the License."
            yield f"{name}-or-later", f"{published}, either version {v} of the License, or (at your option) any later version."
            short = f"{family} {v}", f"{family}v{v}", f"{family}-{v}.0" if "." not in v else f"{family} v{v}"
            for form in short:
                yield name, f"under the {form} license"
                yield name, f"licensed under {form}"


_DATES = {
    "GPL-1.0": "February 1989",
    "GPL-2.0": "June 1991",
    "GPL-3.0": "29 June 2007",
    "LGPL-2.0": "June 1991",
    "LGPL-2.1": "February 1999",
    "LGPL-3.0": "29 June 2007",
    "AGPL-3.0": "19 November 2007",
}


def _creative_commons() -> Iterator[tuple[str, str]]:
    for short, title in _CC.items():
        yield f"CC-{short}", f"under a Creative Commons {title} License"
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            yield f"CC-{short}-{v}", f"under CC {short} {v}"
            yield f"CC-{short}-{v}", f"Creative Commons {title} {v}"


def _notices() -> Iterator[tuple[str, str]]:
    yield from _COMMON
    for name, *titles in _NAMED:
        for title in titles:
            yield name, f"under the {title.removeprefix('The ')}"
    for family, title, versions in _VERSIONED:
        for v in versions:
            for form in (f"version {v}", f"v{v}", f"v. {v}", v):
                yield f"{family}-{v}", f"under the {title} {form}"
    yield from _gnu()
    yield from _creative_commons()
    for numbers in (("", "", "", ""), ("1. ", "2. ", "3. ", "4. ")):
        opening, source, binary = _BSD_CLAUSES
        both = f"{opening} {numbers[0]}{source} {numbers[1]}{binary}"
        yield "BSD-2-Clause", f"{both} {_AS_IS}"
        yield "BSD-3-Clause", f"{both} {numbers[2]}{_ENDORSE}"
        yield "BSD-4-Clause", f"{both} {numbers[2]}{_ADVERTISING}"
    yield from _TEXTS


NOTICES = tuple(dict.fromkeys(_notices()))
