"""Text templates for detecting common licences, keyed by SPDX identifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence names as they appear in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "the CC0 Public Domain Dedication"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "Unlicense": ["the Unlicense"],
}
_NOTICE_TEMPLATES = (
    "Licensed under {name}.",
    "Released under {name}.",
    "This work is licensed under {name}.",
    "This file is distributed under the terms of {name}.",
    "SPDX-License-Identifier: {identifier}",
)

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. """
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission. """
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""

# The texts of short licences, and the titles and standard headers of long ones.
_LICENSE_TEXTS = {
    "AGPL-3.0": [
        "GNU Affero General Public License, Version 3, 19 November 2007",
        _GNU_HEADER.format("Affero General", "3"),
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ],
    "BSD-2-Clause": [_BSD_CONDITIONS + _BSD_DISCLAIMER],
    "BSD-3-Clause": [_BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER],
    "GPL-2.0": [
        "GNU General Public License, Version 2, June 1991",
        _GNU_HEADER.format("General", "2"),
    ],
    "GPL-3.0": [
        "GNU General Public License, Version 3, 29 June 2007",
        _GNU_HEADER.format("General", "3"),
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies."""
    ],
    "LGPL-2.1": [
        "GNU Lesser General Public License, Version 2.1, February 1999",
        _GNU_HEADER.format("Lesser General", "2.1"),
    ],
    "LGPL-3.0": [
        "GNU Lesser General Public License, Version 3, 29 June 2007",
        _GNU_HEADER.format("Lesser General", "3"),
    ],
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:"""
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}


def template_texts() -> list[tuple[str, str]]:
    """Return sorted ``(identifier, text)`` pairs for all built-in notices and licence texts."""
    notices = {
        (identifier, notice.format(name=name, identifier=identifier))
        for identifier, names in _LICENSE_NAMES.items()
        for name in names
        for notice in _NOTICE_TEMPLATES
    }
    license_texts = {
        (identifier, text)
        for identifier, texts in _LICENSE_TEXTS.items()
        for text in texts
    }
    return sorted(notices | license_texts)


def built_in_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``license`` and ``text`` columns."""
    licenses, texts = (F.lit(list(column)) for column in zip(*template_texts()))
    pairs = F.inline(F.arrays_zip(licenses, texts))
    return spark.range(1, numPartitions=1).select(pairs).toDF("license", "text")
