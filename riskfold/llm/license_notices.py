"""Public licence notices by SPDX identifier, as they appear in works."""

import re

NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "You may not use this file except in compliance with the License"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    ("proprietary", "All rights reserved"),
]

#: Ways to name a licence after "under the", "of the" or "under".
NAMES = {
    "AGPL-3.0": [
        "GNU Affero General Public License version 3",
        "GNU AGPL version 3",
        "GNU AGPL v3",
        "AGPL v3",
        "GNU AGPLv3",
        "AGPLv3 license",
    ],
    "Apache-1.1": ["Apache License Version 1.1", "Apache Software License Version 1.1"],
    "Apache-2.0": [
        "Apache License Version 2.0",
        "Apache License 2.0",
        "Apache License v2.0",
        "Apache Software License 2.0",
        "Apache 2.0 license",
        "Apache 2 license",
        "Apache v2 license",
    ],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "3-Clause BSD License",
        "New BSD License",
        "Modified BSD License",
        "Revised BSD License",
    ],
    "BSL-1.0": ["Boost Software License"],
    "CC0-1.0": [
        "CC0 1.0",
        "CC0 license",
        "Creative Commons Zero",
        "Creative Commons CC0",
        "CC0 1.0 Universal Public Domain Dedication",
    ],
    "CDDL-1.0": ["Common Development and Distribution License", "CDDL 1.0"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License version 1.0"],
    "EPL-2.0": [
        "Eclipse Public License v2.0",
        "Eclipse Public License v. 2.0",
        "Eclipse Public License 2.0",
        "Eclipse Public License version 2.0",
    ],
    "EUPL-1.2": ["European Union Public Licence version 1.2", "EUPL version 1.2", "EUPL v1.2", "EUPL 1.2"],
    "GFDL-1.2": ["GNU Free Documentation License Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3"],
    "GPL-1.0": ["GNU General Public License version 1"],
    "GPL-2.0": [
        "GNU General Public License version 2",
        "GNU General Public License v2",
        "GNU General Public License v2.0",
        "GNU GPL version 2",
        "GNU GPL v2",
        "GPL version 2",
        "GPL v2",
        "GPLv2 license",
        "GNU GPLv2",
    ],
    "GPL-3.0": [
        "GNU General Public License version 3",
        "GNU General Public License v3",
        "GNU General Public License v3.0",
        "GNU GPL version 3",
        "GNU GPL v3",
        "GPL version 3",
        "GPL v3",
        "GPLv3 license",
        "GNU GPLv3",
    ],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License version 2", "GNU Lesser General Public License version 2"],
    "LGPL-2.1": [
        "GNU Lesser General Public License version 2.1",
        "GNU Lesser General Public License v2.1",
        "GNU LGPL version 2.1",
        "GNU LGPL v2.1",
        "LGPL version 2.1",
        "LGPL v2.1",
    ],
    "LGPL-3.0": [
        "GNU Lesser General Public License version 3",
        "GNU Lesser General Public License v3",
        "GNU LGPL version 3",
        "GNU LGPL v3",
        "LGPL version 3",
        "LGPL v3",
    ],
    "MIT": ["MIT License", "MIT Licence", "Expat License"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "Mozilla Public License v2.0",
        "Mozilla Public License v. 2.0",
        "Mozilla Public License 2.0",
        "MPL 2.0",
    ],
    "OFL-1.1": ["SIL Open Font License"],
    "Unlicense": ["The Unlicense", "Unlicense license"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}

#: Elements of the Creative Commons licences and their names.
CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}

#: The GNU licences by name and version, as their file headers give them.
GNU = [
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GPL-1.0", "GNU General Public License", "1"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
]

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list"
    " of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright"
    " notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution. "
)
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission"
)

#: File headers and passages of the licence texts.  Licences that share their
#: first words have passages long enough to reach the words that differ.
PASSAGES = [
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted. THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES",
    ),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in"
        " compliance with the License. You may obtain a copy of the License at",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    (
        "Artistic-2.0",
        "This license establishes the terms under which a given free software Package may be copied, modified,"
        " distributed, and/or redistributed",
    ),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", BSD_CONDITIONS + "3. " + BSD_NAMES),
    ("BSD-3-Clause", BSD_NAMES),
    (
        "BSD-4-Clause",
        BSD_CONDITIONS
        + "3. All advertising materials mentioning features or use of this software must display the following"
        " acknowledgement",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the"
        " software and accompanying documentation covered by this license",
    ),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    (
        "CC0-1.0",
        "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide"
        " under copyright law",
    ),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    (
        "CDDL-1.0",
        "The contents of this file are subject to the terms of the Common Development and Distribution License",
    ),
    (
        "EPL-1.0",
        "made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution",
    ),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software without restriction, including"
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software",
    ),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may"
        " not use this file except in compliance with the License",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at",
    ),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("WTFPL", "Do What The Fuck You Want To Public License"),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors"
        " be held liable for any damages arising from the use of this software",
    ),
]


def _all_notices() -> list[tuple[str, str]]:
    found = NOTICES + PASSAGES
    for name, title, version in GNU:
        header = (
            f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free"
            f" Software Foundation, either version {version} of the License, or"
        )
        found.append((name, header))
        found.append((name, f"version {version} of the {title}"))
    names = {name: list(titles) for name, titles in NAMES.items()}
    for elements, titles in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            name = f"CC-{elements}-{version}"
            names[name] = [f"CC {elements} {version}"] + [f"Creative Commons {title} {version}" for title in titles]
            found += [(name, f"under a Creative Commons {title} {version}") for title in titles]
            found.append((name, f"creativecommons.org/licenses/{elements}/{version}"))
    for name, titles in names.items():
        found += [(name, f"{start} {title}") for title in titles for start in ("under the", "of the", "under")]
        found.append((name, f"SPDX-License-Identifier: {name}"))
    found.append(("0BSD", "SPDX-License-Identifier: 0BSD"))
    first: dict[str, tuple[str, str]] = {}
    for name, text in found:
        first.setdefault(" ".join(re.findall(r"[^\W_]+", text.lower())), (name, text))
    return list(first.values())


NOTICES = _all_notices()
