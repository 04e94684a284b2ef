"""Reference texts for detecting common licenses: one-line notices, standard headers, titles and opening clauses.

The keys are SPDX identifiers. Each license is also detected by its "SPDX-License-Identifier" line.
"""

from __future__ import annotations

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)


def _build_gnu_notices(
    name: str, short_name: str, version: str, release_date: str
) -> list[str]:
    return [
        f"Licensed under the GNU {name}, version {version}.",
        f"This work is licensed under the GNU {short_name} v{version} ({short_name}v{version}).",
        f"GNU {name} Version {version}, {release_date}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        "any later version.",
    ]


def _build_creative_commons_notices(short_name: str, name: str) -> list[str]:
    return [
        f"Licensed under CC {short_name} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    ]


NOTICES = {
    "AGPL-3.0": _build_gnu_notices(
        "Affero General Public License", "AGPL", "3", "19 November 2007"
    ),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD_TERMS],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": [
        "CC0 1.0 Universal",
        "This work is dedicated to the public domain under CC0 1.0.",
    ],
    "EPL-2.0": [
        "Eclipse Public License - v 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0",
    ],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3, 3 November 2008"],
    "GPL-2.0": _build_gnu_notices("General Public License", "GPL", "2", "June 1991"),
    "GPL-3.0": _build_gnu_notices("General Public License", "GPL", "3", "29 June 2007"),
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.0": _build_gnu_notices(
        "Library General Public License", "LGPL", "2", "June 1991"
    ),
    "LGPL-2.1": _build_gnu_notices(
        "Lesser General Public License", "LGPL", "2.1", "February 1999"
    ),
    "LGPL-3.0": _build_gnu_notices(
        "Lesser General Public License", "LGPL", "3", "29 June 2007"
    ),
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": [
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions:"
    ],
}
