"""Test that reformatted licences match and amended ones do not. Copyright holders are fictional."""

import textwrap

from patronmart.llm.license_texts import ALL_RIGHTS_RESERVED, LICENSE_TEXTS
from patronmart.llm.licenses import built_in_catalogue, scan_licenses
from patronmart.llm.reports import license_report
from tests.llm.corpora import edge_case_rows, prose, normalize_rows


def run_license_scan(corpus, texts: list[str], *catalogue) -> list[tuple]:
    rows = scan_licenses(corpus(enumerate(texts)), *catalogue).collect()
    return [(row.license, row.licenses) for row in sorted(rows)]


def test_detects_licenses_regardless_of_formatting_holder_and_spelling(corpus):
    def make_variants(text: str) -> list[str]:
        paragraphs = [textwrap.fill(paragraph, 61) for paragraph in text.split("\n\n")]
        british = text.replace("icense", "icence").replace("HOLDER", "OWNER")
        return [
            text,
            f"Copyright (c) 2001-2031 Nobody, Inc.\nAll rights reserved.\n\n{text.upper()}",
            textwrap.indent("© 1999 A. N. Other\n" + "\n\n".join(paragraphs), " * "),
            british.replace(" and ", " & ").replace('"', "“").replace("https", "http"),
            text.replace("\n1. ", "\n(a) ")
            .replace("\n2. ", "\n- ")
            .replace("\n", "\r\n"),
        ]

    cases = [
        (name, variant)
        for name, text in LICENSE_TEXTS.items()
        for variant in make_variants(text)
    ]
    cases.append(
        (
            "MIT",
            f"The MIT License (MIT)\n\nCopyright 2020 Nobody\n\n{LICENSE_TEXTS['MIT']}\n",
        )
    )
    assert run_license_scan(corpus, [text for _, text in cases]) == [
        (name, [name]) for name, _ in cases
    ]


def test_detects_headers_and_notices_but_not_mentions_or_amendments(corpus):
    cases = {
        f"{prose(1)}\n\n{textwrap.indent(LICENSE_TEXTS['Apache-2.0'], '# ')}\n\n{prose(2)}": [
            "Apache-2.0"
        ],
        f"{prose(3)}\n// SPDX-License-Identifier: MIT\nLicenced under GPLv3!": [
            "GPL-3.0",
            "MIT",
        ],
        f"{prose(4)}\nCopyright 2020 Nobody Ltd. All rights reserved.": [
            ALL_RIGHTS_RESERVED
        ],
        "This work is not licensed under the MIT License.": [],
        LICENSE_TEXTS["MPL-2.0"].replace("is subject", "is not subject"): [],
    }
    assert run_license_scan(corpus, list(cases)) == [
        (None, names) for names in cases.values()
    ]


def test_catalogue_supports_custom_licenses(spark, corpus):
    custom_license = spark.sql("SELECT 'LicenseRef-Tea', 'Use it, but make tea.'")
    catalogue = built_in_catalogue(spark).union(custom_license)
    actual = run_license_scan(
        corpus, ["USE IT\nbut make tea", LICENSE_TEXTS["ISC"]], catalogue
    )
    assert [name for name, _ in actual] == ["LicenseRef-Tea", "ISC"]


def test_report_matches_exact_notice_search(spark, sample, sample_texts):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = {
        n: [name for notice, name in notices.items() if notice in text.split("\n")]
        for n, text in sample_texts.items()
    }
    assert any(expected.values())
    assert (
        dict(license_report(spark, sample).select("doc_id", "licenses").collect())
        == expected
    )


def test_edge_cases_have_no_license_and_duplicates_get_same_result(corpus, nothing):
    notices = [
        (20, "released under the MIT licence"),
        (None, "released under the MIT licence"),
    ] * 2
    actual = scan_licenses(corpus(edge_case_rows() + notices)).drop("matches").collect()
    expected = [(n, None, []) for n, _ in edge_case_rows()] + [
        (n, "MIT", ["MIT"]) for n, _ in notices
    ]
    assert normalize_rows(actual) == normalize_rows(expected)
    assert scan_licenses(nothing).isEmpty()
