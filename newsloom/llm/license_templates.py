"""Text templates for detecting common licenses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

# Phrases that identify a license family, mapped to their labels.
FAMILY_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Specific license names, mapped to their labels. Like the phrases above, they must match exactly.
LICENSE_NAMES = {
    "Affero General Public License": "agpl",
    "Apache License, Version 2.0": "apache-2.0",
    "BSD License": "bsd",
    "CC BY-NC": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "CC0 1.0": "cc0",
    "Creative Commons Attribution": "creative-commons",
    "General Public License, version 2": "gpl-2.0",
    "General Public License, version 3": "gpl-3.0",
    "Lesser General Public License": "lgpl",
    "MIT License": "mit",
    "Mozilla Public License": "mpl",
}

# Opening text of standard notices, keyed by label. These are often edited, so matching is fuzzy.
NOTICES = {
    "apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ),
    "gnu-notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation"
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software"
    ),
}


def standard_templates(spark: SparkSession, min_notice_score: float = 0.7) -> DataFrame:
    """Return all built-in templates as ``label``, ``text`` and ``min_score`` (match threshold)."""
    exact = [
        (label, text, 1.0) for text, label in (FAMILY_PHRASES | LICENSE_NAMES).items()
    ]
    fuzzy = [(label, text, min_notice_score) for label, text in NOTICES.items()]
    rows = array(*[struct(*map(lit, template)) for template in exact + fuzzy])
    return (
        spark.range(1, numPartitions=1)
        .select(inline(rows))
        .toDF("label", "text", "min_score")
    )
