"""Text templates for detecting common licences."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a licence. ``min_score`` is the minimum fraction of it that must match, in order."""

    label: str
    text: str
    min_score: float = 1.0


# Licence names, which require an exact word-for-word match.
NAMES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Additional names and abbreviations, which also require an exact match.
SHORT_FORMS = (
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("cc-by", "CC BY 3.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
)

# Licence grants and standard notices, which are fuzzy matched to tolerate minor rewording or truncation.
NOTICES = (
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",
        0.75,
    ),
    LicenseTemplate(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
        0.75,
    ),
    LicenseTemplate(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
        0.75,
    ),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
        0.75,
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        0.75,
    ),
    LicenseTemplate(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
        0.75,
    ),
    LicenseTemplate(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
        0.75,
    ),
)

TEMPLATES = (*NAMES, *SHORT_FORMS, *NOTICES)
