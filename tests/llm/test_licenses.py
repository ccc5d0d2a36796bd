"""Test license detection on equivalent variants and on modified terms. The copyright holders are fictional."""

import textwrap
from importlib import resources

import pytest

from earshot.llm.license_catalog import default_catalog, read_catalog
from earshot.llm.licenses import scan_licenses
from tests.llm.corpus import make_documents_df, prose


def read_license_text(spdx_id):
    return (
        resources.files("earshot.llm") / "license_texts" / f"{spdx_id}.txt"
    ).read_text()


MIT = read_license_text("MIT")
BSD = read_license_text("BSD-3-Clause")
CASES = [
    (None, [], False),
    ("", [], False),
    ("...\n\n---", [], False),
    (
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2021 Ada Example\r\n\r\n{MIT}",
        ["MIT"],
        True,
    ),
    (
        textwrap.indent(
            textwrap.fill(MIT.upper().replace("SUBLICENSE", "sub-licence"), 40), " * "
        ),
        ["MIT"],
        True,
    ),
    (
        f"# © Example Ltd\n# All rights reserved.\n{BSD.replace('holder', 'owner')}",
        ["BSD-3-Clause"],
        True,
    ),
    (MIT.replace("free of charge", "for a fee"), [], False),
    ("We asked why it was not released under the MIT License.", [], False),
    (f"{prose(1)}\n\n{read_license_text('MPL-2.0')}\n{prose(2)}", ["MPL-2.0"], False),
    (
        "Licenced under CC-BY-NC 4.0\ntext\n// SPDX-License-Identifier: MIT",
        ["CC-BY-NC-4.0", "MIT"],
        False,
    ),
    (
        f"{prose('long', 200_000)}\nAll rights reserved.",
        ["LicenseRef-All-Rights-Reserved"],
        False,
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [
        *((n, text) for n, (text, _, _) in enumerate(CASES)),
        (3, CASES[3][0]),
        (None, MIT),
        (None, BSD),
    ]
    return scan_licenses(
        make_documents_df(spark, rows), default_catalog(spark)
    ).collect()


def test_matches_reformatted_licenses_but_not_modified_terms(scanned):
    actual = {row.doc_id: (row.licenses, row.is_license) for row in scanned}
    assert len(actual) == len(scanned)
    assert actual == {n: case[1:] for n, case in enumerate(CASES)} | {
        None: (["BSD-3-Clause", "MIT"], True)
    }


def test_matches_include_scope_and_position(scanned):
    (matches,) = (row.matches for row in scanned if row.doc_id == 9)
    assert list(map(tuple, matches)) == [
        ("CC-BY-NC-4.0", "line", 0),
        ("MIT", "line", 2),
    ]


def test_detects_full_text_of_long_licenses(spark):
    spdx_ids = [
        "Apache-2.0",
        "CC-BY-SA-4.0",
        "CC0-1.0",
        "GPL-2.0-only",
        "GPL-3.0-only",
        "LGPL-3.0-only",
        "MPL-2.0",
    ]
    texts = [(spdx_id, read_license_text(f"{spdx_id}.full")) for spdx_id in spdx_ids]
    texts.append(
        ("Apache-2.0", read_license_text("Apache-2.0.full").partition("APPENDIX")[0])
    )
    docs_df = make_documents_df(spark, [(n, text) for n, (_, text) in enumerate(texts)])
    results = scan_licenses(docs_df, default_catalog(spark)).collect()
    full_text_matches = {
        row.doc_id: [m.license for m in row.matches if m.scope == "text"]
        for row in results
        if row.is_license
    }
    assert full_text_matches == {n: [spdx_id] for n, (spdx_id, _) in enumerate(texts)}


def test_detects_multi_paragraph_licenses_embedded_in_documents(spark):
    wrapped_bsd = "\n\n".join(
        textwrap.fill(paragraph, 16) for paragraph in BSD.split("\n\n")
    )
    cases = [
        (
            f"{textwrap.indent(read_license_text('Apache-2.0'), '# ')}import os\n",
            [("Apache-2.0", "run", 0)],
        ),
        (
            f"Über uns\n\nCopyright (c) 2021 Ada Example\n\n{MIT}\n{prose(1)}",
            [("MIT", "run", 1)],
        ),
        (f"int a;\nint b;\n/*\n{wrapped_bsd}\n*/", [("BSD-3-Clause", "run", 2)]),
        (
            f"Terms\n{read_license_text('LGPL-3.0-only.full')}{prose(2)}",
            [("LGPL-3.0-only", "run", 1)],
        ),
        (f"Terms\n\n{MIT.replace('free of charge', 'free of change')}", []),
        (f"Terms\n\n{MIT.rstrip()} Except on Sundays.", []),
    ]
    docs_df = make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    results = scan_licenses(docs_df, default_catalog(spark)).collect()
    assert {row.doc_id: list(map(tuple, row.matches)) for row in results} == {
        n: case[1] for n, case in enumerate(cases)
    }


def test_reads_catalog_from_directory(spark, tmp_path):
    for name in ("Own-1.0", "Own-1.0-alias"):
        (tmp_path / f"{name}.txt").write_text("Use it\nas you like.")
    catalog = read_catalog(spark, str(tmp_path))
    result = scan_licenses(
        make_documents_df(spark, [(1, "USE IT AS YOU LIKE!")]), catalog
    ).first()
    assert result.licenses == ["Own-1.0", "Own-1.0-alias"]
    assert scan_licenses(make_documents_df(spark, []), catalog).collect() == []
