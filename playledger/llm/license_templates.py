"""Templates for common licenses and notices, as (label, markup) pairs.

`[...]` is optional, `(a|b)` is an alternation, and `<name:n>` is a wildcard matching up to n words.
Matching ignores case and punctuation.
"""

# Unversioned names of the three main license families.
NAMES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

_GNU_VERSION = "[as published by the Free Software Foundation] [either]"
_BSD_SOURCE_AND_BINARY = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    <bullet:1> Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    <bullet:1> Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""

NOTICES = (
    (
        "mit",
        "(released|licensed|distributed) under [the terms of] the MIT (License|Licence)",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of
        <software:12> to deal in the (Software|Materials) without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies of the (Software|Materials)
        """,
    ),
    ("apache-2.0", "Apache (License|Licence) ([Version] 2.0|v2 [0])"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("gpl-2.0", f"GNU General Public (License|Licence) {_GNU_VERSION} (version 2|v2)"),
    ("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    ("gpl-3.0", f"GNU General Public (License|Licence) {_GNU_VERSION} (version 3|v3)"),
    ("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("lgpl", "[GNU] (Lesser|Library) General Public (License|Licence)"),
    ("agpl", "[GNU] Affero General Public (License|Licence)"),
    ("mpl-2.0", "Mozilla Public (License|Licence) [(Version|v.)] 2.0"),
    ("epl", "Eclipse Public (License|Licence)"),
    (
        "bsd-2-clause",
        f'{_BSD_SOURCE_AND_BINARY} This software is provided <holder:12> "as is"',
    ),
    (
        "bsd-3-clause",
        f"""
        {_BSD_SOURCE_AND_BINARY} <bullet:1> Neither the name of <holder:10> nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.
        """,
    ),
    (
        "isc",
        """
        Permission to use, copy, modify, and[/or] distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
        """,
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", "(CC0|Creative Commons Zero) [1.0] [Universal]"),
    ("cc-by", "(CC BY|Creative Commons Attribution) (2.0|2.5|3.0|4.0|License|Licence)"),
    ("cc-by-sa", "(CC BY-SA|Creative Commons Attribution (ShareAlike|Share Alike))"),
    ("cc-by-nd", "(CC BY-ND|Creative Commons Attribution (NoDerivatives|NoDerivs))"),
    (
        "cc-by-nc",
        "(CC BY-NC|Creative Commons Attribution (NonCommercial|Non-Commercial))",
    ),
    ("all-rights-reserved", "[Copyright <holder:10>] All rights reserved."),
)

TEMPLATES = NAMES + NOTICES
