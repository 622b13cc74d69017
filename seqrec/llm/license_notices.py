"""Default notices for license scanning.

Short notices require an exact match to distinguish similar licenses and versions. The standard
headers are long enough for fuzzy matching that tolerates a few changed words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

_SENTENCES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission",
    ),
    ("CC-BY-4.0", "under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-NC-4.0", "under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-NC-ND-4.0", "under CC BY-NC-ND 4.0"),
    (
        "CC-BY-NC-ND-4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
    ("CC-BY-NC-SA-4.0", "under CC BY-NC-SA 4.0"),
    (
        "CC-BY-NC-SA-4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    ("CC-BY-ND-4.0", "under CC BY-ND 4.0"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International"),
    ("CC-BY-SA-4.0", "under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_HEADERS = (
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
    ),
)

_SHORT_WORDINGS = {
    "Apache-2.0": (
        "Apache 2.0 License",
        "licensed under Apache 2.0",
        "apache.org/licenses/LICENSE-2.0",
    ),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"),
    "BSD-3-Clause": (
        "BSD 3-Clause",
        "3-Clause BSD",
        "New BSD License",
        "Modified BSD License",
    ),
    "CC0-1.0": ("CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"),
    "ISC": ("the ISC License", "under ISC License"),
    "MIT": (
        "the MIT License",
        "the MIT Licence",
        "under MIT License",
        "licensed under MIT",
        "opensource.org/licenses/MIT",
    ),
    "MPL-2.0": ("MPL 2.0",),
    "Unlicense": ("under the Unlicense",),
    "Zlib": ("the zlib License",),
}

# Tuples of (SPDX identifier prefix, license name, versions).
_VERSIONED_NAMES = (
    ("Apache", "Apache License", ("1.0", "1.1", "2.0")),
    ("Apache", "Apache Software License", ("1.0", "1.1", "2.0")),
    ("Artistic", "Artistic License", ("1.0", "2.0")),
    ("BSL", "Boost Software License", ("1.0",)),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("GFDL", "Free Documentation License", ("1.1", "1.2", "1.3")),
    ("MPL", "Mozilla Public License", ("1.0", "1.1", "2.0")),
    ("OFL", "Open Font License", ("1.0", "1.1")),
)

_GNU_LICENSES = (
    ("AGPL-3.0", "GNU Affero General Public License"),
    ("GPL-1.0", "GNU General Public License"),
    ("GPL-2.0", "GNU General Public License"),
    ("GPL-3.0", "GNU General Public License"),
    ("LGPL-2.0", "GNU Library General Public License"),
    ("LGPL-2.0", "GNU Lesser General Public License"),
    ("LGPL-2.1", "GNU Lesser General Public License"),
    ("LGPL-3.0", "GNU Lesser General Public License"),
)

_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_CC_NAMES = {
    "BY": ("Creative Commons Attribution",),
    "BY-NC": ("Attribution-NonCommercial",),
    "BY-NC-ND": (
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
    ),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "NonCommercial-Share Alike"),
    "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "BY-SA": ("Attribution-ShareAlike", "Attribution-Share Alike"),
}

_TAG_ONLY_LICENSES = (
    "0BSD",
    "BSD-4-Clause",
    "CDDL-1.0",
    "CDDL-1.1",
    "EUPL-1.1",
    "EUPL-1.2",
    "MIT-0",
    "ODbL-1.0",
)


def _generate_versioned_notices() -> Iterator[tuple[str, str]]:
    for family, name, versions in _VERSIONED_NAMES:
        for version, version_prefix in product(versions, ("", "v", "v. ", "version ")):
            yield f"{family}-{version}", f"{name} {version_prefix}{version}"


def _generate_gnu_notices() -> Iterator[tuple[str, str]]:
    for spdx_id, name in _GNU_LICENSES:
        family, full_version = spdx_id.split("-")
        version, short_name = full_version.removesuffix(".0"), " ".join(
            name.split()[-4:]
        )
        fsf_clause = f"{name} as published by the Free Software Foundation, either version {version}"
        notices = (
            f"is free software: you can redistribute it and/or modify it under the terms of the {fsf_clause} "
            "of the License, or (at your option) any later version",
            f"the {fsf_clause}" if family == "GPL" else fsf_clause,
            f"licensed under the {name}, version {version}",
            f"{short_name}, version {version}",
            f"{short_name} v{version}",
            f"{family} {full_version}",
            f"{family} version {version}",
            *(
                f"{prefix} {family}{separator}v{version}"
                for prefix, separator in product(
                    ("the GNU", "under the", "licensed under", "released under"),
                    ("", " "),
                )
            ),
        )
        yield from ((spdx_id, notice) for notice in notices)


def _generate_creative_commons_notices() -> Iterator[tuple[str, str]]:
    for (terms, names), version in product(_CC_NAMES.items(), _CC_VERSIONS):
        for name in (
            f"CC {terms}",
            f"org/licenses/{terms}",
            *names,
            *(f"{name} License" for name in names),
        ):
            yield f"CC-{terms}-{version}", f"{name} {version}"


def _build_all_notices() -> tuple[tuple[str, str], ...]:
    short_notices = [
        (spdx_id, notice)
        for spdx_id, notices in _SHORT_WORDINGS.items()
        for notice in notices
    ]
    text_notices = [
        *_SENTENCES,
        *_HEADERS,
        *short_notices,
        *_generate_versioned_notices(),
        *_generate_gnu_notices(),
    ]
    spdx_ids = sorted({*dict(text_notices), *_TAG_ONLY_LICENSES})
    spdx_tags = [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in spdx_ids
    ]
    # A Creative Commons short name is also its SPDX identifier, so it already matches the SPDX tag line.
    return tuple(
        dict.fromkeys(
            [*text_notices, *spdx_tags, *_generate_creative_commons_notices()]
        )
    )


# (SPDX identifier, text) pairs, where the text is a common notice or a sentence from the license itself.
LICENSE_NOTICES = _build_all_notices()
