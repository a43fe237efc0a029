"""Built-in license templates: license names (exact match) and standard notices (fuzzy match)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


class LicenseTemplate(NamedTuple):
    """A passage gets ``label`` if its word edit distance from ``text`` is at most ``1 - min_score`` per template word."""

    name: str
    label: str
    text: str
    min_score: float = 1.0


# The three license names that every scan reports.
BASE_PHRASES = (
    LicenseTemplate("mit name", "mit", "MIT License"),
    LicenseTemplate("apache name", "apache", "Apache License"),
    LicenseTemplate("gpl name", "gpl", "General Public License"),
)

# Additional license names, SPDX identifiers and short rights statements.
PHRASES = (
    LicenseTemplate("lgpl name", "lgpl", "Lesser General Public License"),
    LicenseTemplate("agpl name", "agpl", "Affero General Public License"),
    LicenseTemplate("mpl name", "mpl", "Mozilla Public License"),
    LicenseTemplate("epl name", "epl", "Eclipse Public License"),
    LicenseTemplate("bsd name", "bsd", "BSD License"),
    LicenseTemplate("cc-by name", "cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-sa name", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nc name", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd name", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc0 name", "cc0", "CC0 1.0"),
    LicenseTemplate("mit identifier", "mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache identifier", "apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("gpl identifier", "gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("bsd identifier", "bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("rights reserved", "all-rights-reserved", "All rights reserved"),
)

# Grant clauses of common licenses, as officially published.
NOTICES = (
    LicenseTemplate(
        "mit grant",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
        0.85,
    ),
    LicenseTemplate(
        "apache notice",
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        0.85,
    ),
    LicenseTemplate(
        "gpl notice",
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""",
        0.85,
    ),
    LicenseTemplate(
        "bsd grant",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
        0.85,
    ),
    LicenseTemplate(
        "isc grant",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        0.85,
    ),
    LicenseTemplate(
        "mpl notice",
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
        0.85,
    ),
    LicenseTemplate(
        "unlicense grant",
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
        0.85,
    ),
)


def create_template_table(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate] = BASE_PHRASES + PHRASES + NOTICES,
) -> DataFrame:
    """Build the templates DataFrame expected by ``scan_licenses``."""
    rows = array(*(struct(*map(lit, template)) for template in templates))
    typed_rows = rows.cast(
        "array<struct<name: string, label: string, text: string, min_score: double>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rows))
