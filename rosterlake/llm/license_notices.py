"""Notice templates for common licenses, used by the license scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

# Maps SPDX identifiers to the license names used in notices.
_LICENSE_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "CC0-1.0": "CC0 1.0",
    **{
        f"CC-{terms}-4.0": f"CC {terms} 4.0"
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    },
}

# Standard wording prescribed by the licenses themselves, plus the proprietary notice.
_NOTICE_TEXTS = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *(
        (
            f"GPL-{version}.0",
            "you can redistribute it and/or modify it under the terms of the GNU General Public "
            f"License as published by the Free Software Foundation, either version {version} of "
            "the License",
        )
        for version in (2, 3)
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("Proprietary", "All rights reserved."),
]

NOTICES = [
    *(
        (spdx_id, f"{verb} under {name}")
        for spdx_id, name in _LICENSE_NAMES.items()
        for verb in ("Licensed", "Released", "Distributed")
    ),
    *_NOTICE_TEXTS,
]


def load_common_notices(spark: SparkSession) -> DataFrame:
    """Return :data:`NOTICES` as a DataFrame with ``license`` and ``text`` columns."""
    rows = array(*(struct(*map(lit, notice)) for notice in NOTICES))
    return spark.range(1, numPartitions=1).select(inline(rows)).toDF("license", "text")
