"""Text templates used to detect licences."""

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A template for licence `label`. `least_coverage` is the fraction of words that must match."""

    name: str
    label: str
    text: str
    least_coverage: float = 1.0


# Standard names of the three most common licences.
COMMON_NAME_TEMPLATES = (
    LicenceTemplate("mit_name", "mit", "MIT License"),
    LicenceTemplate("apache_name", "apache", "Apache License"),
    LicenceTemplate("gpl_name", "gpl", "General Public License"),
)

# Other licence names and SPDX tags. These also require every word to match.
OTHER_NAME_TEMPLATES = (
    LicenceTemplate("mit_tag", "mit", "SPDX-License-Identifier: MIT"),
    LicenceTemplate("apache_tag", "apache", "SPDX-License-Identifier: Apache"),
    LicenceTemplate("gpl_tag", "gpl", "SPDX-License-Identifier: GPL"),
    LicenceTemplate("bsd_tag", "bsd", "SPDX-License-Identifier: BSD"),
    LicenceTemplate("bsd_name", "bsd", "BSD License"),
    LicenceTemplate("lgpl_name", "lgpl", "Lesser General Public License"),
    LicenceTemplate("agpl_name", "agpl", "Affero General Public License"),
    LicenceTemplate("mpl_name", "mpl", "Mozilla Public License"),
    LicenceTemplate("cc0_name", "cc0", "CC0 1.0"),
    LicenceTemplate("cc_by_name", "cc-by", "CC BY 4.0"),
    LicenceTemplate("cc_by_sa_name", "cc-by-sa", "CC BY-SA"),
    LicenceTemplate("cc_by_nc_name", "cc-by-nc", "CC BY-NC"),
    LicenceTemplate(
        "cc_by_sa_title", "cc-by-sa", "Creative Commons Attribution-ShareAlike"
    ),
    LicenceTemplate(
        "cc_by_nc_title", "cc-by-nc", "Creative Commons Attribution-NonCommercial"
    ),
)

# The grant clauses from each licence's standard file header notice.
_NOTICE_TEXTS = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
}
NOTICE_TEMPLATES = tuple(
    LicenceTemplate(f"{label}_notice", label, text, 0.6)
    for label, text in _NOTICE_TEXTS.items()
)

TEMPLATES = COMMON_NAME_TEMPLATES + OTHER_NAME_TEMPLATES + NOTICE_TEMPLATES
