"""Test license scanning. The notices here, including modified variants, are synthetic test data."""

import textwrap

import pytest

from cauriflow.errors import SettingError
from cauriflow.llm.license_matching import (
    Catalogue,
    LicenseMatcher,
    align,
    normalize_words,
)
from cauriflow.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, Template
from cauriflow.llm.licenses import scan_licenses
from cauriflow.llm.queries import license_notices
from cauriflow.llm.tables import read_documents
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    results,
)
from tests.rows import treat_tables_as_large, collect_tuples

MIT_TEXT = " ".join(TEMPLATES[0].wording.split())
SENTENCES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Released under the MIT License.": "MIT",
}


@pytest.fixture(scope="module")
def matcher() -> LicenseMatcher:
    return LicenseMatcher(Catalogue())


def test_alignment_reports_substitutions_deletions_and_insertions():
    start, end, differences = align(
        "a b c d e f g h".split(), "x a b C d f g new h y".split()
    )
    assert (start, differences[:2]) == (1, [("c", "C"), ("e", "")]) and len(
        differences
    ) == 3
    assert align("a b c d".split(), "a b new c d".split()) == (0, 5, [("", "new")])


@pytest.mark.parametrize(
    ("block", "licenses"),
    [
        ("RELEASED UNDER THE MIT LICENCE", ["MIT"]),
        (
            "Shared under CC BY-NC-SA 4.0; photos under CC BY 4.0",
            ["CC-BY-NC-SA-4.0", "CC-BY-4.0"],
        ),
        ("All rights reserved. All rights reserved.", [ALL_RIGHTS_RESERVED] * 2),
        (
            "under the GNU Lesser General Public License, version 3 or later",
            ["LGPL-3.0-or-later"],
        ),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("This is not released under the MIT License.", []),
        (MIT_TEXT.replace("hereby granted", "hereby not granted"), []),
        ("She renewed her driving license at MIT.", []),
    ],
)
def test_distinguishes_licenses_by_key_terms(matcher, block, licenses):
    assert [notice.license for notice in matcher.notices(block)] == licenses


def test_minor_edits_still_match_and_are_reported(matcher):
    edited_text = MIT_TEXT.replace("any person", "any reader").replace(
        ", free of", " without"
    )
    (notice,) = matcher.notices(edited_text)
    assert (
        notice.license == "MIT"
        and 0 < notice.saving < matcher.notices(MIT_TEXT)[0].saving
    )
    assert sorted(notice.differences) == [
        ("free", ""),
        ("of", "without"),
        ("person", "reader"),
    ]


def test_detects_every_template_in_block_comments_and_long_lines(spark):
    rows, expected = [], []
    for doc_id, (license_id, template_text) in enumerate(TEMPLATES):
        one_line = " ".join(template_text.split())
        comment = textwrap.indent(textwrap.fill(one_line, 70), " * ")
        rows += [(doc_id, f"/*\n{comment}\n */\n{generate_text(doc_id, 40)}")]
        rows += [
            (
                doc_id,
                f"{generate_text(doc_id, 99 + doc_id)} {one_line} {generate_text(-doc_id, 150)}",
            )
        ]
        expected += [(doc_id, [license_id])] * 2
    scanned_df = scan_licenses(documents(spark, rows))
    assert results(scanned_df, "doc_id", "licenses") == sort_rows(expected)


def test_detects_multiline_notices_regardless_of_line_length_or_count(spark):
    prefix = generate_text(1, 300)
    suffix = generate_text(2, 300)
    cases = [
        (f"{prefix} released under the MIT\nLicense.", [("MIT", 1, 301, 305)]),
        (
            f"{prefix}\n{prefix}\nAll rights\nreserved. {suffix}",
            [(ALL_RIGHTS_RESERVED, 3, 0, 3)],
        ),
        (f"{prefix} under CC\nBY 4.0 {suffix}", [("CC-BY-4.0", 1, 300, 304)]),
        ("under the MIT" + "\n" * 500 + "License", [("MIT", 1, 0, 4)]),
        (MIT_TEXT.replace(" ", "\n"), [("MIT", 1, 0, len(normalize_words(MIT_TEXT)))]),
        (f"{prefix} not\nreleased under the MIT License.", []),
    ]
    scanned_df = scan_licenses(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    actual = [
        [
            (notice["license"], notice["line"], notice["start"], notice["end"])
            for notice in notices
        ]
        for _, notices in results(scanned_df, "doc_id", "notices")
    ]
    assert actual == [expected for _, expected in cases]


def test_handles_edge_cases_and_notice_shared_by_most_documents(spark, monkeypatch):
    treat_tables_as_large(monkeypatch)
    notice = "Released under the MIT License."
    rows = [(n % 50, f"{generate_text(n % 50, 40)}\n{notice}") for n in range(80)]
    rows += [(99, f"{generate_text(99, 40)}\n" * 4_000 + notice)]
    scanned_df = scan_licenses(
        documents(spark, rows + make_edge_case_documents(), "notices")
    )
    actual = results(
        scanned_df.withColumn("starts", scanned_df.notices.line), "doc_id", "starts"
    )
    assert actual == sort_rows(
        [(doc_id, [text.count("\n") + 1]) for doc_id, text in rows]
        + [(doc_id, []) for doc_id, _ in make_edge_case_documents()]
    )


def test_supports_custom_templates(spark):
    catalogue = Catalogue(
        (Template("House", "For use by the harbour office only"),), ("harbour",)
    )
    docs_df = documents(
        spark, [(1, "FOR USE BY THE HARBOUR OFFICE ONLY"), (2, "All rights reserved")]
    )
    scanned_df = scan_licenses(docs_df, catalogue)
    assert results(scanned_df, "doc_id", "licenses") == [(1, ["House"]), (2, [])]
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(SettingError):
        Catalogue(catalogue.templates, cues=("lighthouse",))


def test_job_finds_exactly_the_known_notices_in_sample_data(spark, sample_dir):
    expected = {
        doc_id: ",".join(
            license_id for sentence, license_id in SENTENCES.items() if sentence in text
        )
        for doc_id, text in collect_tuples(
            read_documents(spark, sample_dir), "doc_id", "text"
        )
    }
    assert any(expected.values())
    assert (
        dict(collect_tuples(license_notices(spark, sample_dir), "doc_id", "licenses"))
        == expected
    )
