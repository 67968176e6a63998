"""Default license statements and standard notices used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license. An ``exact`` template must match in full; others allow fuzzy matches.

    ``names`` lists phrases in the text that distinguish the license from similar ones. All of them must match.
    """

    label: str
    text: str
    exact: bool = False
    names: tuple[str, ...] = ()


# Short statements that name a license, mapped to its label.
LICENSE_STATEMENTS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by 4.0": "cc-by",
    "cc0 1.0": "cc0",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution 4.0": "cc-by",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2": "mpl-2",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache 2": "apache-2",
    "spdx license identifier gpl 2": "gpl-2",
    "spdx license identifier gpl 3": "gpl-3",
    "all rights reserved": "all-rights-reserved",
}

_GPL_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    {kind} Public License as published by the Free Software Foundation, either version {version} of the
    License, or (at your option) any later version.
"""
_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
    form must reproduce the above copyright notice, this list of conditions and the following disclaimer
    in the documentation and/or other materials provided with the distribution.
"""

# The standard grant clauses of common licenses.
LICENSE_NOTICES = {
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions: The above copyright notice and this
        permission notice shall be included in all copies or substantial portions of the Software.
    """,
    "apache-2": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
    """,
    "gpl-2": _GPL_NOTICE.format(kind="General", version=2),
    "gpl-3": _GPL_NOTICE.format(kind="General", version=3),
    "lgpl": _GPL_NOTICE.format(kind="Lesser General", version=3),
    "agpl": _GPL_NOTICE.format(kind="Affero General", version=3),
    "bsd-2-clause": _BSD_CLAUSES,
    "bsd-3-clause": f"""
        {_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written
        permission.
    """,
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear
        in all copies.
    """,
    "mpl-2": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at
    """,
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or
        as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
    """,
}

# Required phrases that identify a notice's license and version.
IDENTIFYING_PHRASES = {
    "apache-2": ("apache license version 2",),
    "gpl-2": ("gnu general public license", "version 2"),
    "gpl-3": ("gnu general public license", "version 3"),
    "lgpl": ("lesser general public license",),
    "agpl": ("affero general public license",),
    "bsd-3-clause": ("endorse or promote",),
    "mpl-2": ("mozilla public license v 2",),
}

TEMPLATES = (
    *(
        LicenseTemplate(label, text, exact=True)
        for text, label in LICENSE_STATEMENTS.items()
    ),
    *(
        LicenseTemplate(label, text, names=IDENTIFYING_PHRASES.get(label, ()))
        for label, text in LICENSE_NOTICES.items()
    ),
)
