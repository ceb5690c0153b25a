"""Test the license scanner on embedded, reflowed and altered license texts."""

import textwrap

import pytest

from leaseframe.llm import queries
from leaseframe.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    MIT,
    TEMPLATES,
    LicenseTemplate,
)
from leaseframe.llm.licenses import (
    LicenseScanner,
    select_best_findings,
    scan_licenses,
    tokenize_words,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ID_COUNTS,
    documents,
    count_doc_ids,
    generate_text,
)


def get_longest_template(license: str) -> str:
    return max(
        (template.text for template in TEMPLATES if template.license == license),
        key=len,
    )


# The altered license texts and copyright holder names below are fictional test data.
ALTERED_LICENSES = [
    MIT.replace("hereby granted", "hereby denied"),
    f"{MIT}\nCommercial use is prohibited.",
    f"Commercial use is prohibited.\n{MIT}",
    MIT.replace("conditions:", "conditions: Commercial use is prohibited."),
    MIT.replace("free of charge", "for a yearly fee"),
    MIT.replace("and/or sell", ""),
    MIT.replace("COPYRIGHT HOLDERS BE", "COPYRIGHT HOLDERS, EXCEPT IN EUROPE, BE"),
    "This file isn't released under the MIT License.",
]
VALID_LICENSES = [
    ("GPL-3.0-only", "// SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-3.0-only", "Licensed under the GNU GPL v3."),
    ("LGPL-2.1-or-later", "Released under LGPLv2.1 or later."),
    ("LGPL-3.0-only", get_longest_template("LGPL-3.0-only")),
    ("CC0-1.0", get_longest_template("CC0-1.0")),
    ("Apache-2.0", get_longest_template("Apache-2.0").partition("APPENDIX:")[0]),
    (
        "MIT",
        MIT.replace("THE AUTHORS OR\nCOPYRIGHT HOLDERS", "QUIBBET WIDGET WORKS LTD."),
    ),
    ("ISC", get_longest_template("ISC").replace("THE AUTHOR", "QUIBBET LTD.")),
]


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner(TEMPLATES, min_reduction=0.15, tolerance=0.1)


@pytest.fixture(scope="module")
def scan(scanner):
    return lambda text: scanner.scan(text.encode())


def test_each_template_is_distinguished_from_similar_licenses(scan):
    for seed, template in enumerate(TEMPLATES):
        comment = textwrap.indent(textwrap.fill(template.text, 60), " * ")
        findings = scan(
            f"{generate_text(seed % 40, seed)}\n{comment}\n{generate_text(20, seed)}"
        )
        assert [(finding.license, finding.confirmed) for finding in findings] == [
            (template.license, True)
        ], template


def test_reports_missing_and_added_words(scan):
    # These altered license texts are fictional test data.
    (reworded,) = scan(
        MIT.replace("merge, publish", "publish").replace(
            "any person", "any kind person"
        )
    )
    assert (reworded.confirmed, reworded.missing, reworded.added) == (
        False,
        ["merge"],
        ["kind"],
    )
    (negated_grant,) = scan(MIT.replace("is hereby granted", "is hereby not granted"))
    assert (negated_grant.license, negated_grant.confirmed, negated_grant.added) == (
        "MIT",
        False,
        ["not"],
    )


@pytest.mark.parametrize("text", ALTERED_LICENSES, ids=range(len(ALTERED_LICENSES)))
def test_altered_terms_are_found_but_not_confirmed(scan, text):
    assert [(finding.license, finding.confirmed) for finding in scan(text)] == [
        ("MIT", False)
    ]


@pytest.mark.parametrize(
    ("license", "text"), VALID_LICENSES, ids=range(len(VALID_LICENSES))
)
def test_confirms_spdx_tags_short_names_full_texts_and_filled_placeholders(
    scan, license, text
):
    assert [(finding.license, finding.confirmed) for finding in scan(text)] == [
        (license, True)
    ]


def test_tolerance_applies_to_short_templates():
    templates = [
        LicenseTemplate("House", "shared under our very own house license terms")
    ]
    text = b"Shared under our very old house license terms."
    assert LicenseScanner(templates, 0.15, tolerance=0.1).scan(text) == []
    assert [
        (finding.confirmed, finding.added)
        for finding in LicenseScanner(templates, 0.15, tolerance=0.25).scan(text)
    ] == [(False, ["old"])]


def test_keyword_and_compression_prefilters_match_exhaustive_alignment(scanner):
    license_texts = [
        *ALTERED_LICENSES,
        *(text for _, text in VALID_LICENSES),
        *(template.text for template in TEMPLATES[30::23]),
    ]
    for seed, license_text in enumerate(license_texts):
        text = f"{generate_text(150, seed)} {license_text} {generate_text(seed * 9, seed)} {license_texts[-1 - seed % 9]}".encode().lower()
        words, offsets = tokenize_words(text)
        candidates = [
            candidate
            for matcher in scanner.wordings
            for candidate in matcher.occurrences(words, offsets, 0.0)
        ]
        assert [
            finding._replace(reduction=0.0) for finding in scanner.scan(text)
        ] == select_best_findings(text, candidates)


def test_reports_byte_offsets_of_each_occurrence(scan):
    text = (
        "Éa. Released under MIT licence. All rights reserved. And: all rights reserved"
    )
    passages = [text.encode()[finding.start : finding.stop] for finding in scan(text)]
    assert passages == [
        b"Released under MIT licence",
        b"All rights reserved",
        b"all rights reserved",
    ]


@pytest.mark.parametrize(
    "text",
    [
        "She lost her driving license at MIT, and all her rights were reserved.",
        "Licensed under the Apache License, Version 1.1.",
        "This file is not released under the MIT License.",
    ],
)
def test_mentions_and_negations_are_not_confirmed(scan, text):
    assert not any(finding.confirmed for finding in scan(text))


def test_query_finds_every_notice_in_sample_corpus(spark, corpus, sample_texts):
    notices = {
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0-only": "general public license, version 3",
        ALL_RIGHTS_RESERVED: "all rights reserved",
        "MIT": "mit license",
    }
    expected = {
        doc_id: [name for name, notice in notices.items() if notice in text.lower()]
        for doc_id, text in sample_texts.items()
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.license_findings(spark, corpus).collect()
    } == expected


def test_handles_edge_case_documents(spark, odd_docs, no_docs):
    rows = scan_licenses(odd_docs, keep_rows=True).collect()
    assert count_doc_ids(rows) == EDGE_CASE_ID_COUNTS and all(
        row.findings == [] and row.document.score == "score" for row in rows
    )
    assert scan_licenses(
        documents(spark, [(1, f"{LONG_TEXT} {MIT}")])
    ).first().licenses == ["MIT"]
    assert scan_licenses(no_docs).collect() == []


def test_breaks_ties_by_name_and_rejects_templates_without_keywords(no_docs):
    tied_scanner = LicenseScanner(
        [LicenseTemplate(name, "under our house license terms") for name in "BA"],
        0.15,
        0.1,
    )
    assert [
        finding.license
        for finding in tied_scanner.scan(b"Shared under our house license terms.")
    ] == ["A"]
    with pytest.raises(ValueError, match="no cue word"):
        scan_licenses(no_docs, [LicenseTemplate("Free", "do as you like")])
