"""Tests for license detection. All files, projects and authors are synthetic."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from starshelf.llm.license_templates import TEMPLATES
from starshelf.llm.licenses import (
    LicenseTemplates,
    scan_licenses,
    detect_declared_licenses,
)
from tests.llm.corpora import (
    random_words,
    has_no_python_udfs,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

SCHEMA = "doc_id long, path string, text string"
COPYRIGHT_NOTICE = "Copyright (c) 2001 Some One\nAll rights reserved.\n\n"


def make_license_header(name, comment_prefix="# "):
    comment = textwrap.indent(
        TEMPLATES[name][0].strip(), comment_prefix, lambda _: True
    )
    return f"{comment}\nimport something\nsomething.run(1)\n"


@pytest.mark.usefixtures("salted")
def test_files_inherit_from_nearest_license_file(spark):
    long_text = (
        " ".join(random_words(1, 50_000)) + "\nReleased under the MIT Licence.\nmore"
    )
    cases = [
        (
            "p/LICENSE",
            COPYRIGHT_NOTICE + TEMPLATES["BSD-3-Clause"][0],
            "BSD-3-Clause",
            "license_file",
        ),
        ("p/a.py", "code", "BSD-3-Clause", "inherited"),
        ("p/x/y/z/deep.py", None, "BSD-3-Clause", "inherited"),
        ("p/lib/COPYING.txt", TEMPLATES["GPL-2.0"][0], "GPL-2.0", "license_file"),
        ("p/lib/sub/b.py", "", "GPL-2.0", "inherited"),
        ("p/library/c.py", "code", "BSD-3-Clause", "inherited"),
        ("p/lib/own.py", make_license_header("Apache-2.0"), "Apache-2.0", "header"),
        ("p/vague/LICENSE", "Ask us about a license.", "BSD-3-Clause", "inherited"),
        ("q/license.py", make_license_header("MIT"), "MIT", "header"),
        ("q/d.py", "the dog has a license, all cats have rights", None, "none"),
        ("q/long.txt", long_text, "MIT", "header"),
        (None, "All rights reserved.", "LicenseRef-Proprietary", "header"),
        (None, None, None, "none"),
        ("", "", None, "none"),
    ]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    rows += [rows[0], rows[1], (None, "p/e.py", "code", "BSD-3-Clause", "inherited")]
    files_df = with_conflicting_columns(
        table(spark, rows, SCHEMA), "license", "file", "directory", "term"
    )
    result_df = scan_licenses(files_df).select("doc_id", "path", "license", "origin")
    assert_rows(result_df, [(*row[:2], *row[3:]) for row in rows])


def test_breaks_ties_between_root_license_files(spark):
    notice = "Licensed under the MIT License."
    files_df = table(
        spark, [(1, "COPYING", notice), (2, "LICENSE", notice), (3, "a/b", "")], SCHEMA
    )
    expected = (3, "a/b", "MIT", "inherited", "LICENSE", 1.0, [])
    assert_rows(scan_licenses(files_df).filter("doc_id = 3"), [expected])


def test_empty_input(spark):
    assert_rows(scan_licenses(table(spark, [], SCHEMA)), [])


def test_distinguishes_all_supported_licenses(spark):
    texts = [(name, make_license_header(name, " * ")) for name in TEMPLATES]
    texts += [
        (name, f"// SPDX-License-Identifier: {name}\nint x;") for name in TEMPLATES
    ]
    files_df = table(
        spark, [(doc_id, "f.c", text) for doc_id, (_, text) in enumerate(texts)], SCHEMA
    )
    result_df = detect_declared_licenses(files_df).select("file.doc_id", "license")
    assert has_no_python_udfs(result_df)
    assert_rows(result_df, [(doc_id, name) for doc_id, (name, _) in enumerate(texts)])


def find_closest_template(templates, text):
    term_counts = Counter(re.findall(r"[a-z0-9]+(?:\.[0-9]+)?", text.lower()))
    idf = {term: templates.idf.get(term, templates.unseen_idf) for term in term_counts}
    weights = {
        term: (1 + math.log(count)) * idf[term] for term, count in term_counts.items()
    }
    norm = math.hypot(*weights.values())
    return max(
        (
            round(
                sum(w * vector.get(term, 0) for term, w in weights.items()) / norm, 9
            ),
            name,
        )
        for name, _, vector in templates.vectors
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_unknown_term_prefilter_has_no_false_negatives(spark, threshold):
    templates = LicenseTemplates()
    notice = ["all", "rights", "reserved"]
    term_lists = [
        notice * repeats + [f"noise{i}" for i in range(noise_count)]
        for repeats in (1, 2, 3, 10)
        for noise_count in range(0, 600, 3)
    ]
    terms_df = spark.createDataFrame(
        list(enumerate(term_lists)), "number int, terms array<string>"
    )
    candidates = (
        terms_df.filter(templates.may_reach(terms_df.terms, threshold))
        .select("number")
        .collect()
    )
    candidates = {row.number for row in candidates}
    similarities = [
        find_closest_template(templates, " ".join(terms))[0] for terms in term_lists
    ]
    matches = {
        i for i, similarity in enumerate(similarities) if similarity >= threshold
    }
    assert matches and matches <= candidates
    assert len(candidates) < len(term_lists) / 2


def test_cosine_similarities_match_brute_force(spark):
    templates = LicenseTemplates()
    rng = random.Random(2)
    template_words = [
        text.split() for variants in TEMPLATES.values() for text in variants
    ] * 10
    # Deliberately corrupt the texts: each is a random sample of a template's words plus noise.
    texts = [
        " ".join(
            rng.sample(words, rng.randint(1, len(words)))
            + random_words(seed, rng.randint(0, 3))
        )
        for seed, words in enumerate(template_words)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        similarity, name = find_closest_template(templates, text)
        expected += [(doc_id, name, similarity)] * (similarity >= 0.7)
    assert 50 < len(expected) < len(texts) - 50
    files_df = table(
        spark, [(doc_id, "f", text) for doc_id, text in enumerate(texts)], SCHEMA
    )
    assert_rows(
        detect_declared_licenses(files_df).select(
            "file.doc_id", "license", "similarity"
        ),
        expected,
    )
