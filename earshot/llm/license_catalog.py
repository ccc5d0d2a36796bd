"""The default license catalog for license scanning, keyed by SPDX identifier."""

from collections.abc import Iterator
from importlib import resources
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    regexp_replace,
)

# Subjects, verbs and license aliases used to generate one-line notices.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
    "Content is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
LICENSE_NAMES = {
    "MIT": ("MIT",),
    "ISC": ("ISC",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause",),
    "BSD-3-Clause": ("BSD 3-Clause",),
    "MPL-2.0": (
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
        "MPL 2.0",
    ),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "CC0-1.0": ("CC0 1.0", "CC0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International"),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
}
# Copies of a license often omit the appendix that follows this line.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def default_catalog(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``text`` rows for full license texts, standard file headers and one-line notices."""
    notice_prefixes = [
        " ".join(words)
        for words in product(NOTICE_SUBJECTS, NOTICE_VERBS, ("", "the", "a"))
    ]
    aliases = _create_catalog_df(
        spark,
        [(spdx_id, name) for spdx_id, names in LICENSE_NAMES.items() for name in names],
    )
    notices = (
        aliases.withColumn("opening", explode(lit(notice_prefixes)))
        .withColumn("ending", explode(lit(["", "License"])))
        .select("license", concat_ws(" ", "opening", "text", "ending").alias("text"))
    )
    return _create_catalog_df(spark, list(_iter_builtin_texts())).unionByName(notices)


def read_catalog(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalog from a directory with one ``<identifier>.txt`` per license, as in the SPDX license list."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    spdx_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(spdx_id.alias("license"), col("value").alias("text"))


def _iter_builtin_texts() -> Iterator[tuple[str, str]]:
    for file in (resources.files(__package__) / "license_texts").iterdir():
        spdx_id = file.name.removesuffix(".txt").removesuffix(".full")
        text = file.read_text(encoding="utf-8")
        yield spdx_id, text
        if _END_OF_TERMS in text:
            yield spdx_id, text.partition(_END_OF_TERMS)[0] + _END_OF_TERMS
    for spdx_id in LICENSE_NAMES:
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."


def _create_catalog_df(
    spark: SparkSession, entries: list[tuple[str, str]]
) -> DataFrame:
    spdx_ids, texts = (lit(list(values)) for values in zip(*entries))
    return (
        spark.range(1, numPartitions=1)
        .select(inline(arrays_zip(spdx_ids, texts)))
        .toDF("license", "text")
    )
