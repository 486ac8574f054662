"""Text templates for detecting common licences: short notices, standard headers and titles."""

from __future__ import annotations

PROPRIETARY = "LicenseRef-Proprietary"

# Licence names by SPDX identifier, and the notice templates they are substituted into.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "Unlicense": ["the Unlicense"],
}
_NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

# The name, version and date of each GNU licence, and their shared standard header.
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
}
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as "
    "published by the Free Software Foundation, either version {1} of the License, or (at your option) any later "
    "version."
)
_GNU_TITLE = "GNU {0} Version {1}, {2}"

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

# Grant clauses and titles of the non-GNU licences.
_PASSAGES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD-2-Clause": [_BSD_CONDITIONS],
    "BSD-3-Clause": [
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    PROPRIETARY: ["All rights reserved.", "Copyright (c). All rights reserved."],
}

# (SPDX identifier, template text) pairs.
TEMPLATES = (
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *(
        (spdx, notice.format(name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for notice in _NOTICES
    ),
    *(
        (spdx, template.format(*fields))
        for spdx, fields in _GNU_LICENSES.items()
        for template in (_GNU_HEADER, _GNU_TITLE)
    ),
    *((spdx, passage) for spdx, passages in _PASSAGES.items() for passage in passages),
)
