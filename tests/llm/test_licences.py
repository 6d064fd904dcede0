"""Tests for licence detection, cosine similarity scores and licence inheritance. All files and owners are fictional."""

import math
from collections import Counter
from random import Random
from textwrap import indent

import numpy as np
import pytest

from lakeward.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from lakeward.llm.licences import scan_licences
from tests.builders import row_multiset
from tests.llm.corpus import (
    VOCABULARY,
    build_edge_case_documents,
    generate_prose,
    table,
)

FILES_SCHEMA = "doc_id long, path string, text string"
MIT = "Released under the MIT licence."
APACHE = "Licensed under the Apache License, Version 2.0."


def get_longest_template(licence: str) -> str:
    return max((text for name, text in TEMPLATES if name == licence), key=len)


def run_licence_scan(spark, files, **options):
    files_df = table(
        spark, [(n, path, text) for n, (path, text) in enumerate(files)], FILES_SCHEMA
    )
    return scan_licences(files_df, **options).orderBy("doc_id").collect()


def test_detects_licence_notices_anywhere_in_a_file(spark):
    body = generate_prose(Random(1))
    header = indent(
        f"Copyright 2020 Nobody.\nAll rights reserved.\n{get_longest_template('GPL-2.0')}\n",
        " * ",
        lambda _: True,
    )
    cases = {
        f"/*\n{header} */\n{body}": "GPL-2.0",
        f"{dict(build_edge_case_documents())[903]}\n{APACHE}": "Apache-2.0",
        f"{body}\n# SPDX-License-Identifier: LGPL-3.0\n{body}": "LGPL-3.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        f"All rights reserved.\n{body}": ALL_RIGHTS_RESERVED,
        "A driving license is required under the law of most countries.": None,
        body: None,
        "1." * 100_000: None,
    }
    assert [
        row.licence
        for row in run_licence_scan(spark, [("file.c", text) for text in cases])
    ] == list(cases.values())


def test_matches_licence_files_on_their_full_text(spark):
    names = ["BSD-2-Clause", "BSD-3-Clause", "MIT", "ISC"]
    files = [
        (
            f"{name}/COPYING",
            f"Copyright Nobody\nAll rights reserved.\n{get_longest_template(name)}",
        )
        for name in names
    ]
    assert [row.licence for row in run_licence_scan(spark, files)] == names


def test_cosine_similarity_matches_dense_tfidf_reference(spark):
    random = Random(2)
    terms = VOCABULARY[:40]
    templates = [
        (f"L{n}", " ".join(random.choices(terms[:30], k=12))) for n in range(6)
    ]
    doc_freq = Counter(term for _, text in templates for term in set(text.split()))
    texts = [
        " ".join(
            random.choice(templates)[1].split()[n % 5 :]
            + random.choices(terms, k=n % 9)
        )
        for n in range(90)
    ]

    def compute_tfidf_vector(text):
        counts = Counter(text.split())
        weights = [
            counts[t]
            and (1 + math.log(counts[t])) * (1 + math.log(7 / (1 + doc_freq[t])))
            for t in terms
        ]
        return np.array(weights) / math.hypot(*weights)

    rows = run_licence_scan(
        spark, [("file", text) for text in texts], templates=templates
    )
    for row, text in zip(rows, texts, strict=True):
        best_score, name = max(
            (compute_tfidf_vector(text) @ compute_tfidf_vector(template), name)
            for name, template in templates
        )
        assert (row.licence, row.similarity) == (
            (name, pytest.approx(best_score)) if best_score >= 0.7 else (None, None)
        )
    assert 10 < sum(row.licence is None for row in rows) < 80


def test_file_without_notice_inherits_from_nearest_licence_file(spark):
    cases = {
        ("LICENSE", MIT): "LICENSE",
        ("a/b/c.py", None): "LICENSE",
        ("lib/Licence.md", APACHE): "lib/Licence.md",
        ("lib/LICENSE-MIT", MIT): "lib/LICENSE-MIT",
        ("/lib/deep/er/d.py", ""): "lib/Licence.md",
        ("lib/deep/LICENSE", "to be decided"): "lib/Licence.md",
        ("lib/deep/license.py", MIT): "lib/deep/license.py",
        ("library/e.py", ""): "LICENSE",
        ("", ""): "LICENSE",
        (None, ""): None,
    }
    assert [row.licence_path for row in run_licence_scan(spark, [*cases, *cases])] == [
        *cases.values()
    ] * 2


def test_returns_one_row_per_input_row_for_edge_case_and_empty_tables(spark):
    files = [
        (doc_id, None, text)
        for doc_id, text in [*build_edge_case_documents(), (None, MIT)]
    ]
    actual = scan_licences(table(spark, files, FILES_SCHEMA)).select(
        "doc_id", "licence"
    )
    assert row_multiset(actual) == row_multiset(
        (doc_id, "MIT" if text == MIT else None) for doc_id, _, text in files
    )
    assert scan_licences(table(spark, [], FILES_SCHEMA)).isEmpty()
