"""Tests for license scanning. All copyright holders are fictitious."""

import re
import textwrap

import pytest

from kronefolio.llm.known_licenses import HEADERS, TEXTS
from kronefolio.llm.licenses import scan_licenses
from kronefolio.llm.queries import document_licenses
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.tables import read_rows
from tests.work import measure

MIT = TEXTS["MIT"]
LICENSE_CASES = [
    (
        f"MIT License\n\nCopyright (c) 2031 Pat Example\nAll rights reserved.\n\n{MIT}\n",
        ["MIT"],
        True,
    ),
    (
        f"© Example AS\r\n{MIT.upper()}".replace("\n", "\r\n").replace('"', "”"),
        ["MIT"],
        True,
    ),
    (
        textwrap.indent(
            MIT.replace("sublicense", "sub-licence").replace(" and ", " & "), " * "
        ),
        ["MIT"],
        True,
    ),
    (
        re.sub(r"\d\.", "*", TEXTS["BSD-3-Clause"]).replace("HOLDER OR", "OWNER OR"),
        ["BSD-3-Clause"],
        True,
    ),
    (TEXTS["0BSD"], ["0BSD"], True),
    (MIT.replace("without restriction", "with restriction"), [], False),
    (f"{MIT} The Software shall be used for good.", [], False),
    (
        f"# Copyright Example\n#\n{textwrap.indent(HEADERS['MPL-2.0'], '# ')}\n\nimport os\n",
        ["MPL-2.0"],
        False,
    ),
    (
        "a\nReleased under the MIT licence\nb\nLICENSED UNDER CC BY-SA 4.0!\nc",
        ["CC-BY-SA-4.0", "MIT"],
        False,
    ),
    (
        "filler line\n" * 50_000 + "// SPDX-License-Identifier: Apache-1.1",
        ["Apache-1.1"],
        False,
    ),
    (
        "SPDX-License-Identifier: Apache-11\nNot released under the MIT License.",
        [],
        False,
    ),
    ("Copyright 2031 Pat Example", [], False),
]


def test_matches_equivalent_license_texts_and_rejects_modified_ones(
    spark, no_broadcast
):
    rows = [(doc_id, text) for doc_id, (text, *_) in enumerate(LICENSE_CASES)]
    expected = [
        (doc_id, *expected_values)
        for doc_id, (_, *expected_values) in enumerate(LICENSE_CASES)
    ]
    expected_edge_cases = [(doc_id, [], False) for doc_id, _ in make_edge_case_rows()]
    result_df = scan_licenses(
        documents(spark, [*rows, rows[0], *make_edge_case_rows()])
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        [*expected, expected[0], *expected_edge_cases]
    )


@pytest.mark.parametrize("license_id", ["MIT", "ISC", "BSD-3-Clause"])
def test_matching_ignores_line_wrapping(spark, license_id):
    clauses = re.split(r"\n(?=\d\.)", TEXTS[license_id])
    wrapped = [
        "\n".join(textwrap.fill(clause, width) for clause in clauses)
        for width in range(20, 130)
    ]
    assert (
        scan_licenses(documents(spark, enumerate(wrapped)))
        .where("NOT is_license_text")
        .isEmpty()
    )


def test_supports_custom_catalog_and_empty_inputs(spark):
    licenses = [
        ("A", "Do as you like."),
        ("B", "do as you LIKE"),
        ("B", "do as you LIKE"),
        ("C", "..."),
        (None, "x"),
    ]
    catalog_df = spark.createDataFrame(
        [*licenses, ("D", None)], "license_id string, text string"
    )
    docs_df = documents(spark, [(None, "Do as\nyou like!"), (2, ""), (3, "x")])
    assert collect_sorted_tuples(scan_licenses(docs_df, catalog_df)) == [
        (2, [], False),
        (3, [], False),
        (None, ["A", "B"], True),
    ]
    assert (
        scan_licenses(docs_df, catalog_df.limit(0)).where("size(licenses) = 0").count()
        == 3
    )
    assert scan_licenses(docs_df.limit(0), catalog_df).isEmpty()


def test_detects_sample_license_notices_without_python_udfs(spark, data_root):
    names = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
        "MIT": "MIT License",
    }
    with measure(spark) as metrics:
        actual = dict(
            collect_sorted_tuples(
                document_licenses(spark, f"{data_root}/sf0.01"), "doc_id", "licenses"
            )
        )
    assert not re.search("Python|Pandas|InArrow|ExistingRDD", metrics.plans)
    docs = read_rows(f"{data_root}/sf0.01", "documents")
    expected = {
        doc["doc_id"]: ",".join(
            key for key, name in names.items() if name in doc["text"]
        )
        for doc in docs
    }
    assert actual == expected and any(actual.values())
