"""Reference texts of common licence grants and notices, with the label assigned to each match."""

from __future__ import annotations

# Maps phrases that explicitly name a licence to their labels.
LICENSE_NAME_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_EPL = """This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# (label, text) pairs. A label may have multiple templates.
TEMPLATES = (
    ("mit", _MIT),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("apache", _APACHE),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    *((label, _GNU.format(name=name)) for label, name in _GNU_NAMES.items()),
    *((label, f"licensed under the {name}") for label, name in _GNU_NAMES.items()),
    ("bsd-2-clause", _BSD),
    ("bsd-3-clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    ("isc", _ISC),
    ("mpl", _MPL),
    ("epl", _EPL),
    ("unlicense", _UNLICENSE),
    *((label, f"Licensed under {label} 4.0") for label in _CREATIVE_COMMONS),
    *(
        (
            label,
            f"This work is licensed under a Creative Commons {name} 4.0 International License",
        )
        for label, name in _CREATIVE_COMMONS.items()
    ),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("all-rights-reserved", "All rights reserved"),
    *(
        (label, f"SPDX-License-Identifier: {label}")
        for label in (
            "mit",
            "apache",
            *_GNU_NAMES,
            "bsd-2-clause",
            "bsd-3-clause",
            "isc",
            "mpl",
            "epl",
            "unlicense",
        )
    ),
)
