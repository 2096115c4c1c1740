"""License detection against a reference TF-IDF cosine similarity, and license inheritance. Test files are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from reelrate.llm.license_matching import UNRECOGNIZED, LicenseMatcher
from reelrate.llm.license_templates import NOTICES, ALL_RIGHTS_RESERVED, get_full_texts
from reelrate.llm.licenses import scan_licenses, detect_license
from reelrate.operators.frames import small_table
from tests.llm.corpus import index_by_id, documents, random_text

FILE_SCHEMA = "doc_id BIGINT, path STRING, text STRING"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
LICENSE_TEXTS = dict(get_full_texts())
COPYRIGHT_HEADER = "Copyright (c) 2019 Example Authors. All rights reserved.\n\n"


def collect_notices(spark, texts, /, is_license_file=False, **options):
    license_col = detect_license("text", is_license_file, LicenseMatcher(**options))
    return [
        tuple(match)
        for (match,) in documents(spark, texts).select(license_col).collect()
    ]


def words_of(text):
    return re.findall("[a-z0-9]+", text.lower())


def make_reference_matcher(templates, tokenize):
    """Build a brute-force matcher that returns a text's best-matching template name and cosine similarity."""
    template_counts = [(name, Counter(tokenize(text))) for name, text in templates]
    doc_freq = Counter(
        term for _, term_counts in template_counts for term in term_counts
    )
    idf = {
        term: 1 + math.log((1 + len(template_counts)) / (1 + count))
        for term, count in doc_freq.items()
    }
    mean_idf = sum(map(idf.get, doc_freq.elements())) / doc_freq.total()

    def vectorize(term_counts):
        weights = {
            term: (1 + math.log(count)) * idf.get(term, mean_idf)
            for term, count in term_counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def find_best_match(text):
        query = vectorize(Counter(tokenize(text)))
        scores = (
            (name, sum(query[term] * vector[term] for term in query.keys() & vector))
            for name, vector in vectors
        )
        return max(scores, key=lambda pair: pair[1])

    vectors = [(name, vectorize(term_counts)) for name, term_counts in template_counts]
    return find_best_match


def test_scores_match_tf_idf_cosine_similarity(spark):
    rng = random.Random(1)
    match_notice = make_reference_matcher(NOTICES, words_of)
    lines = [
        " ".join([*text.split(), random_text(rng, 2, "xyz"), rng.choice(text.split())])
        for _, text in NOTICES
    ]
    expected = [
        (name, pytest.approx(score)) for name, score in map(match_notice, lines)
    ]
    assert collect_notices(spark, lines, threshold=0.05, texts=[]) == expected


def test_detection_and_inheritance_match_brute_force_on_real_license_texts(at_scale):
    rng, files = random.Random(3), {}
    match_full_text = make_reference_matcher(
        get_full_texts(), lambda text: pairwise(words_of(text))
    )
    match_notice = make_reference_matcher(NOTICES, words_of)

    def random_dir():
        return "".join(
            rng.choice(["a/", "b/", "c/", "d/"]) for _ in range(rng.randint(1, 4))
        )

    for _, text in get_full_texts() * 3:
        padding = random_text(
            rng, int(len(text.split()) * rng.choice([0, 0.2, 0.6, 2])), "xyz"
        )
        files[f"{random_dir()}LICENSE"] = f"{padding} {' '.join(text.split())}"
    for i in range(400):
        line = f"{' '.join(rng.choice(NOTICES)[1].split())} {random_text(rng, rng.choice([0, 4, 12, 40]), 'xyz')}"
        files[f"{random_dir()}{i}.c"] = (
            f"{random_text(rng, 9, 'xyz')}\n{line * (i % 2)}"
        )

    detected = {}
    for path, text in files.items():
        is_license = path.endswith("LICENSE")
        name, score = (
            match_full_text(text) if is_license else match_notice(text.splitlines()[-1])
        )
        detected[path] = (
            (name, pytest.approx(score))
            if score >= 0.75
            else (UNRECOGNIZED if is_license else None, None)
        )
    expected = []
    for doc_id, path in enumerate(files):
        ancestor_licenses = [
            other
            for other in files
            if other.endswith("LICENSE") and path.startswith(other[:-7])
        ]
        inherited_from = (
            None if detected[path][0] else max(ancestor_licenses, key=len, default=None)
        )
        expected.append(
            (doc_id, path, *detected[inherited_from or path], inherited_from)
        )
    assert {name for _, _, name, _, inherited_from in expected if inherited_from} >= {
        UNRECOGNIZED,
        "BSD-3-Clause",
    }
    df = small_table(
        at_scale,
        [(doc_id, *file) for doc_id, file in enumerate(files.items())],
        FILE_SCHEMA,
    )
    assert sorted(scan_licenses(df).collect()) == expected


@pytest.mark.parametrize("is_license_file", [False, True])
def test_identifies_every_full_license_text_plain_or_commented(spark, is_license_file):
    names, texts = zip(*get_full_texts())
    code = "" if is_license_file else f"\n\n{random_text(random.Random(4), 5000)}"
    commented = [
        re.sub("(?m)^", " * ", COPYRIGHT_HEADER + text) + code for text in texts
    ]
    assert collect_notices(spark, texts, is_license_file) == [
        (name, 1.0) for name in names
    ]
    assert [
        name for name, _ in collect_notices(spark, commented, is_license_file)
    ] == list(names)


def test_modified_quoted_or_bundled_licenses_are_not_misidentified(spark):
    retitled = (
        LICENSE_TEXTS["GPL-3.0"]
        .replace("GNU GENERAL", "GNU AFFERO GENERAL", 1)
        .replace("29 June", "19 November", 1)
    )
    cases = {
        LICENSE_TEXTS["MIT"].replace(
            "THE SOFTWARE IS", "The Software must serve peace.\n\nTHE SOFTWARE IS"
        ): UNRECOGNIZED,
        f"{LICENSE_TEXTS['MIT']}\n\nResale is prohibited.": UNRECOGNIZED,
        re.sub(r"2\. [^.]*", "", LICENSE_TEXTS["BSD-2-Clause"]): UNRECOGNIZED,
        f"BSD 2-Clause License\n\n{COPYRIGHT_HEADER}{LICENSE_TEXTS['BSD-3-Clause']}": UNRECOGNIZED,
        LICENSE_TEXTS["GPL-3.0"].replace("Version 3", "Version 4", 1): UNRECOGNIZED,
        retitled: "AGPL-3.0",
        LICENSE_TEXTS["Apache-2.0"].partition("END OF TERMS")[0]: "Apache-2.0",
        f"{COPYRIGHT_HEADER}{LICENSE_TEXTS['BSD-3-Clause']}\n\n{COPYRIGHT_HEADER}{LICENSE_TEXTS['GPL-3.0']}": "BSD-3-Clause",
        f"{COPYRIGHT_HEADER}You may not copy this program. It includes a parser.\n\n{MIT}": None,
        COPYRIGHT_HEADER.replace(". ", ".\n"): ALL_RIGHTS_RESERVED,
    }
    assert [name for name, _ in collect_notices(spark, list(cases), True)] == list(
        cases.values()
    )


def test_detects_and_distinguishes_notices_at_any_position(spark):
    long_text = random_text(random.Random(2), 200_000)
    header = """# Copyright 2020 Someone.\n# All rights reserved.\n#
        # Widget is free software; you can redistribute it and/or modify it under the terms of the
        # GNU Lesser General Public License as published by the Free Software Foundation; either
        # version 2.1 of the License, or (at your option) any later version.\n\nimport os"""
    cases = {
        None: None,
        "": None,
        long_text: None,
        "The license of the work.\nVersion 2.\nThe.": None,
        f"{long_text}\n{MIT}": "MIT",
        "Mit.": None,
        "This file is distributed under the terms of the contract.": None,
        "This file is distributed under the terms of the Acme License.": None,
        "Widget is released under the MIT License.": "MIT",
        "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/": "Apache-2.0",
        header: "LGPL-2.1",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Licensed under CC BY-NC 3.0": UNRECOGNIZED,
        "Licensed under the Apache License, Version 1.0.": UNRECOGNIZED,
        "Released under the Eclipse Public License, v. 2.0": UNRECOGNIZED,
        "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "text\nALL RIGHTS RESERVED": ALL_RIGHTS_RESERVED,
        f"{MIT}\n{APACHE}": "Apache-2.0",
    }
    assert [name for name, _ in collect_notices(spark, list(cases))] == list(
        cases.values()
    )
    assert collect_notices(spark, [text for _, text in NOTICES]) == [
        (name, 1.0) for name, _ in NOTICES
    ]


def test_files_inherit_nearest_ancestor_license(at_scale):
    files = [
        ("LICENSE", MIT, "MIT", None),
        ("top.c", "", "MIT", "LICENSE"),
        ("lib/Copying.txt", APACHE, "Apache-2.0", None),
        ("lib/LICENSE-OTHER", "Ask us.", UNRECOGNIZED, None),
        ("/lib//./deep/er/a.c", None, "Apache-2.0", "lib/Copying.txt"),
        ("lib/own.c", MIT, "MIT", None),
        ("library/license.py", "x = 1", "MIT", "LICENSE"),
        ("lib/closed/LICENCE.md", None, UNRECOGNIZED, None),
        ("lib/closed/b.c", "", UNRECOGNIZED, "lib/closed/LICENCE.md"),
        (None, "", None, None),
        (None, APACHE, "Apache-2.0", None),
        ("", "", "MIT", "LICENSE"),
    ]
    df = small_table(
        at_scale,
        [(i, path, text) for i, (path, text, *_) in enumerate(files)],
        FILE_SCHEMA,
    )
    actual = index_by_id(scan_licenses(df))
    assert [(actual[i].license, actual[i].inherited_from) for i in sorted(actual)] == [
        file[2:] for file in files
    ]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    rows = [
        (None, "a/LICENSE", MIT),
        (None, "a/LICENSE", MIT),
        (1, "a/x", ""),
        (1, "a/x", ""),
        (2, "b/x", ""),
    ]
    df = small_table(spark, rows, FILE_SCHEMA).selectExpr(
        "*", "'clash' AS license", "0 AS folder"
    )
    actual = Counter((row.doc_id, row.license) for row in scan_licenses(df).collect())
    assert actual == {(None, "MIT"): 2, (1, "MIT"): 2, (2, None): 1}
    assert scan_licenses(df.limit(0)).collect() == []
