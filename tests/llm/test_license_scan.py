"""Test detection of license notices inserted at various offsets in synthetic text."""

from rosterflow.llm import license_scan
from rosterflow.llm.license_notices import get_builtin_notices, create_builtin_templates
from rosterflow.llm.license_scan import scan_licenses
from tests.llm.support import documents, collect_by_doc_id, generate_text


def test_detects_notices_at_any_offset_and_distinguishes_similar_licenses(spark):
    cases = [
        (
            f"{generate_text(offset, offset)}\n{text.upper().replace(' ', ' \n * ')} {generate_text(1, 40)}",
            [license],
        )
        for license, _, text in get_builtin_notices()
        for offset in (0, 3, 61, 126)
    ]
    multi_license_text = (
        "Released under the MIT License. "
        + generate_text(2, 50_000)
        + " All rights reserved."
    )
    near_misses = [
        "All rights are reserved",
        "the MIT campus has a license",
        "Apache License, Version 1.1",
        None,
    ]
    near_misses += [
        "SPDX-License-Identifier: LGPL-2.0-only",
        "SPDX-License-Identifier: CC-BY-NC-SA-3.0",
    ]
    cases += [("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"])]
    cases += [
        (multi_license_text, ["LicenseRef-All-Rights-Reserved", "MIT"]),
        *((text, []) for text in near_misses),
    ]
    result = scan_licenses(
        documents(spark, [text for text, _ in cases]), create_builtin_templates(spark)
    )
    actual = collect_by_doc_id(result, "licenses", "license_matches")
    assert [(names, len(matches)) for names, matches in actual] == [
        (names, len(names)) for _, names in cases
    ]


def test_containment_is_exact_without_broadcast(spark, as_at_scale, monkeypatch):
    monkeypatch.setattr(license_scan, "MAX_BROADCAST_VALUES", 0)
    template_rows = [
        ("Own", "restricted", generate_text(9, 22)),
        ("Short", None, "a b"),
        (None, None, None),
    ]
    texts = [f"a b c {generate_text(9, length)} d" for length in (22, 18, 17)]
    result = scan_licenses(
        documents(spark, texts),
        spark.createDataFrame(
            template_rows, "license string, kind string, text string"
        ),
    )
    assert collect_by_doc_id(result, "license_matches") == [
        ([(3, 25, "Own", "restricted", 1.0)],),
        ([(3, 21, "Own", "restricted", 0.8)],),
        ([],),
    ]
