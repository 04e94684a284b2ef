import textwrap

import numpy as np
import pyarrow as pa
import pytest

from tablemill.llm.license_notices import NOTICES
from tablemill.llm.licenses import (
    NoticeMatcher,
    find_notices,
    inverse_document_frequencies,
    scan_licenses,
)
from tablemill.sources.files import read_table
from tests.support import assert_rows, rows

FILE_SCHEMA = "path string, text string"
# All files below are synthetic test data.
SAMPLE_CODE = "import os\n\ndef main():\n    return os.getcwd()\n"
MIT = "MIT License\n\nCopyright (c) 2020 Someone\n\n" + NOTICES["MIT"][2]
APACHE = NOTICES["Apache-2.0"][0]


def make_license_header(notice):
    return textwrap.indent(
        "Copyright 2021 Example Ltd. All rights reserved.\n\n"
        + textwrap.fill(notice, 60),
        "# ",
    )


@pytest.fixture(scope="module")
def matcher(spark, data_dir):
    return NoticeMatcher(
        NOTICES,
        inverse_document_frequencies(read_table(spark, data_dir, "documents")),
        0.75,
    )


def test_identifies_license_for_every_template(matcher):
    cases = [
        (name, f"{SAMPLE_CODE}{notice}")
        for name, notices in NOTICES.items()
        for notice in notices
    ]
    cases += [
        (name, f"// SPDX-License-Identifier: {name}\n{SAMPLE_CODE}") for name in NOTICES
    ]
    cases += [
        (name, f"{make_license_header(max(notices, key=len))}\n{SAMPLE_CODE}")
        for name, notices in NOTICES.items()
    ]
    cases += [
        (
            "BSD-3-Clause",
            make_license_header(
                NOTICES["BSD-3-Clause"][1].replace(
                    "the copyright holder", "Example Ltd"
                )
            ),
        )
    ]
    cases += [
        (None, SAMPLE_CODE),
        (None, "She lost her driving license under the bridge."),
        (None, "The. Of the."),
    ]
    assert matcher.match(pa.array([text for _, text in cases]))[0] == [
        name for name, _ in cases
    ]


def test_unknown_license_with_similar_wording_returns_noassertion(matcher):
    texts = [
        "// SPDX-License-Identifier: Sleepycat",
        "Licensed under the BSD 4-Clause License.",
        make_license_header(NOTICES["GPL-2.0"][3].replace("version 2", "version 1")),
        make_license_header(NOTICES["Apache-2.0"][2].replace("Apache", "Example")),
    ]
    assert matcher.match(pa.array(texts))[0] == ["NOASSERTION"] * len(texts)


def test_skips_lines_with_low_template_word_overlap(matcher, monkeypatch):
    monkeypatch.setattr(matcher, "_best_from", lambda *args: pytest.fail("compared"))
    assert (
        matcher.match(pa.array(["the\n" * 50_000, "1\n2\n3\n" * 50_000, ""]))
        == [[None] * 3] * 2
    )


def test_similarity_is_tfidf_cosine(frame):
    texts = ["use it freely freely please", "use it", "it", "other"]
    result = find_notices(
        frame("text string", [(text,) for text in texts]),
        {"Free": ["use it freely"]},
        0.8,
    )
    idf = 1 + np.log(5 / np.array([3, 4, 2, 2]))
    passage = idf * np.sqrt([1, 1, 2, 1])
    template = idf * [1, 1, 1, 0]
    cosine = float(
        passage @ template / np.linalg.norm(passage) / np.linalg.norm(template)
    )
    assert_rows(
        result,
        [(texts[0], "Free", cosine), *((text, None, None) for text in texts[1:])],
    )


def test_files_inherit_license_from_nearest_ancestor_directory(frame, as_if_large):
    cases = [
        ("a/LICENSE", MIT, "MIT", "a/LICENSE"),
        ("a/x.py", SAMPLE_CODE, "MIT", "a/LICENSE"),
        ("a/x.py", SAMPLE_CODE, "MIT", "a/LICENSE"),
        ("/a//b/c/d/license.py", None, "MIT", "a/LICENSE"),
        ("a/own.py", SAMPLE_CODE * 20_000 + APACHE, "Apache-2.0", "a/own.py"),
        ("a/vendor/COPYING", APACHE, "Apache-2.0", "a/vendor/COPYING"),
        ("a/vendor/Licence.md", APACHE, "Apache-2.0", "a/vendor/Licence.md"),
        ("a/vendor/lib/y.py", "", "Apache-2.0", "a/vendor/COPYING"),
        (
            "a/secret/LICENSE.txt",
            "Ask our lawyers.",
            "NOASSERTION",
            "a/secret/LICENSE.txt",
        ),
        ("a/secret/z.py", SAMPLE_CODE, "NOASSERTION", "a/secret/LICENSE.txt"),
        ("ab/x.py", SAMPLE_CODE, None, None),
        ("", SAMPLE_CODE, None, None),
        (None, SAMPLE_CODE, None, None),
        (None, APACHE, "Apache-2.0", None),
    ]
    files_df = frame(
        f"{FILE_SCHEMA}, folder int, License int, license_path int",
        [(*case[:2], 1, 2, 3) for case in cases],
    )
    assert_rows(
        scan_licenses(files_df).drop("similarity"),
        [(path, 1, *expected) for path, _, *expected in cases],
    )


def test_handles_root_license_and_empty_input(frame):
    result = scan_licenses(
        frame(FILE_SCHEMA, [("LICENSE", MIT), ("src/x.py", SAMPLE_CODE)])
    )
    assert_rows(result.select("license", "license_path"), [("MIT", "LICENSE")] * 2)
    assert not rows(scan_licenses(frame(FILE_SCHEMA, [])))
