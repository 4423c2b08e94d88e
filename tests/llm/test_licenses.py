from __future__ import annotations

import hashlib
import textwrap
from pathlib import Path

import pytest

from racelake.llm import queries
from racelake.llm.license_texts import LONG_LICENSE_DIGESTS, get_standard_license_texts
from racelake.llm.licenses import (
    load_builtin_licenses,
    compute_license_digests,
    read_licenses,
    scan_licenses,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import make_docs_df, make_edge_case_docs

LICENSE_TEXTS = dict(reversed(get_standard_license_texts()))
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def scan(spark, texts, known_licenses_df=None):
    result_df = scan_licenses(
        make_docs_df(spark, list(enumerate(texts))), known_licenses_df
    ).orderBy("doc_id")
    return [(row.license, row.licenses) for row in result_df.collect()]


def test_ignores_layout_case_spelling_and_copyright_lines(spark):
    # The copyright holders are fictional.
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    mit_variants = [
        "MIT Licence\r\n\r\nCopyright (c) 2031 Nobody Ltd\r\n"
        + mit.replace("sublicense", "sub-licence"),
        "© 2030 Some One\n# Copyright The Example Authors\n(c) 1999 Other\n"
        + mit.upper().replace(" AND ", " & "),
        *(
            textwrap.indent(textwrap.fill(mit, width), " * ")
            for width in range(20, 90, 3)
        ),
    ]
    bsd_variant = (
        bsd.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR")
    )
    results = scan(
        spark,
        [*mit_variants, "Copyright 2029 Nobody\nAll rights reserved.\n" + bsd_variant],
    )
    assert [full_match for full_match, _ in results] == ["MIT"] * len(mit_variants) + [
        "BSD-3-Clause"
    ]


def test_matches_only_entire_texts_paragraphs_and_lines(spark):
    texts = [
        LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"),
        f"A tool.\n{LICENSE_TEXTS['MPL-2.0']}\nUsage: none\nreleased under the MIT licence",
        "It was never released under the MIT License.",
        "Licensed under CC BY-NC 4.0.",
        "Some text.\nAll rights reserved.",
    ]
    assert scan(spark, texts) == [
        (None, []),
        (None, ["MIT", "MPL-2.0"]),
        (None, []),
        ("CC-BY-NC-4.0", ["CC-BY-NC-4.0"]),
        (None, ["LicenseRef-All-Rights-Reserved"]),
    ]


def test_accepts_custom_holder_name_but_rejects_modified_terms(spark):
    # The copyright holder is fictional.
    with_holder = LICENSE_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder nor", "Nobody & Daughters,\n   Inc. nor"
    )
    with_holder = with_holder.replace(
        "THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "NOBODY"
    ).replace("THE COPYRIGHT HOLDER OR", "ITS")
    extra_clause = with_holder.replace(
        "permission.", "permission.\n4. It may not be sold."
    )
    reversed_clause = with_holder.replace("may be used", "need leave to be used")
    results = scan(
        spark,
        [
            with_holder,
            textwrap.indent(with_holder, "# "),
            extra_clause,
            reversed_clause,
        ],
    )
    assert [full_match for full_match, _ in results] == [
        "BSD-3-Clause",
        "BSD-3-Clause",
        None,
        None,
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="This system does not ship the texts of the common licences.",
)
def test_matches_long_licenses_by_digest_with_or_without_appendix(spark):
    spdx_ids = {
        "Apache-2.0": "Apache-2.0",
        "GPL-3": "GPL-3.0-only",
        "LGPL-3": "LGPL-3.0-only",
        "MPL-2.0": "MPL-2.0",
    }
    texts, expected = [], []
    for filename, spdx_id in spdx_ids.items():
        text = (SYSTEM_LICENSES_DIR / filename).read_text()
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        texts += [
            text,
            terms + end_marker,
            terms,
            textwrap.indent(text.upper(), "// "),
            text.replace(" not ", " ", 1),
        ]
        expected += [spdx_id, spdx_id, spdx_id, spdx_id, None]
    assert [full_match for full_match, _ in scan(spark, texts)] == expected


def test_matches_custom_license_directory_by_text_or_digest(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Use it\n\nas you like.\n")
    custom_df = read_licenses(spark, str(tmp_path))
    texts = ["use it as you like", LICENSE_TEXTS["MIT"]]
    assert [
        full_match
        for full_match, _ in scan(
            spark, texts, load_builtin_licenses(spark).union(custom_df)
        )
    ] == ["Own-1.0", "MIT"]
    digests = LONG_LICENSE_DIGESTS | {
        name: [digest] for name, digest in compute_license_digests(custom_df).collect()
    }
    assert (
        scan_licenses(make_docs_df(spark, [(1, texts[0])]), known_digests=digests)
        .first()
        .license
        == "Own-1.0"
    )


def test_handles_duplicate_and_empty_custom_licenses(spark):
    entries = [
        ("b", "Use it!"),
        ("a", "use   it"),
        (None, "other"),
        ("blank", "..."),
        ("null", None),
    ]
    custom_df = spark.createDataFrame(entries, "license STRING, text STRING")
    assert scan(spark, ["USE IT", "other", "", None], custom_df) == [
        ("a", ["a"]),
        (None, []),
        (None, []),
        (None, []),
    ]


def test_edge_case_docs_get_digest_of_alphanumeric_text(spark):
    docs_df = make_docs_df(spark, make_edge_case_docs())
    expected = [
        (
            doc_id,
            hashlib.sha256(
                "".join(filter(str.isalnum, (text or "").lower())).encode()
            ).hexdigest(),
            None,
            [],
        )
        for doc_id, text in set(make_edge_case_docs())
    ]
    assert sorted(map(tuple, scan_licenses(docs_df).collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert scan_licenses(docs_df.limit(0)).collect() == []


def test_license_query_finds_notices_with_hash_join_and_no_python_udfs(
    spark, sample_dir
):
    result_df = queries.document_licenses(spark, sample_dir)
    plan = get_physical_plan(result_df)
    assert "HashJoin" in plan and "Python" not in plan and "Arrow" not in plan
    docs = queries.table(spark, sample_dir, "documents").collect()
    expected = {
        row.doc_id
        for row in docs
        if "Released under the MIT License." in row.text.split("\n")
    }
    assert expected and expected <= {
        row.doc_id for row in result_df.collect() if "MIT" in row.licenses.split(",")
    }
