"""Built-in templates for common license notices, keyed by SPDX identifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Each entry is (license ID, kind, *texts), where the texts are standard notices and short references to the license.
_NOTICES = (
    (
        "MIT",
        PERMISSIVE,
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
    ),
    (
        "Apache-2.0",
        PERMISSIVE,
        "Apache License, Version 2.0",
        "under the Apache License 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", PERMISSIVE, "BSD 2-Clause License", _BSD_CLAUSES),
    (
        "BSD-3-Clause",
        PERMISSIVE,
        "BSD 3-Clause License",
        f"{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        PERMISSIVE,
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "Zlib",
        PERMISSIVE,
        "under the zlib License",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions:",
    ),
    ("BSL-1.0", PERMISSIVE, "Boost Software License, Version 1.0"),
    (
        "Unlicense",
        PERMISSIVE,
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", PERMISSIVE, "CC0 1.0 Universal", "under CC0 1.0"),
    (
        "MPL-2.0",
        COPYLEFT,
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "EPL-2.0",
        COPYLEFT,
        "Eclipse Public License 2.0",
        "Eclipse Public License v. 2.0",
    ),
    ("BUSL-1.1", RESTRICTED, "Business Source License 1.1"),
    ("LicenseRef-All-Rights-Reserved", RESTRICTED, "All rights reserved"),
)

# GNU license versions and Creative Commons terms, used to generate the templates for those license families.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_COMMONS_LICENSES = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-ND": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}


def get_builtin_notices() -> list[tuple[str, str, str]]:
    """Return ``(license, kind, text)`` for every built-in template, including an SPDX tag template per license."""
    notices = list(_NOTICES)
    for identifier, name, version in _GNU_LICENSES:
        grant = (
            f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
            f"the Free Software Foundation, either version {version} of the License"
        )
        notices.append((identifier, COPYLEFT, f"{name}, version {version}", grant))
    for terms, kind in _COMMONS_LICENSES.items():
        full_name = "-".join(_COMMONS_TERMS[term] for term in terms.split("-"))
        notices.append(
            (
                f"CC-{terms}-4.0",
                kind,
                f"CC {terms} 4.0",
                f"Creative Commons {full_name} 4.0",
            )
        )
    return [
        (identifier, kind, text)
        for identifier, kind, *texts in notices
        for text in (*texts, f"SPDX-License-Identifier: {identifier}")
    ]


def create_builtin_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame. Union it with custom templates to detect other notices."""
    rows = F.array(*(F.struct(*map(F.lit, notice)) for notice in get_builtin_notices()))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(rows))
        .toDF("license", "kind", "text")
    )
