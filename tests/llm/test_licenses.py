"""Tests for license template matching, using regexes and handwritten notices with fictional names."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm import jobs
from tallyard.llm.corpus import read_table
from tallyard.llm.license_templates import Template
from tallyard.llm.licenses import TokenAutomaton, scan_licenses
from tests.llm.corpora import create_df, edge_case_rows, add_conflicting_columns
from tests.support import assert_same_rows, physical_plan, collect_rows

BSD_LICENSE_TEXT = """
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
 * following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
 *    disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.
 * {third}
 * This software is provided by Example Works "as is" and any express or implied warranties, including, but not limited
 * to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed.
"""
BSD_THIRD_CLAUSE = """3. Neither the name of Example Works nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abcd", max_size=14), max_size=3))
def test_automaton_matches_equivalent_regex(texts):
    patterns = {
        "[d] a [b [c]] <any:2> (c | d a) b": "d?a(bc?)?.{1,2}(c|da)b",
        "c": "c",
        "b [<any:3>] b": "b.{0,3}b",
    }
    automaton = TokenAutomaton([Template(markup, 1.0, markup) for markup in patterns])
    matches, _ = automaton.scan(
        pa.array([", ".join(text).upper() for text in texts], pa.string())
    )
    for text, text_matches in zip(texts, matches):
        spans = [
            (start, end)
            for start in range(len(text))
            for end in range(len(text), start, -1)
        ]
        shortest_matches = {
            (label, start): end
            for label, regex in patterns.items()
            for start, end in spans
            if re.fullmatch(regex, text[start:end])
        }
        assert {
            (label, start): end for label, _, start, end in text_matches
        } == shortest_matches


@pytest.mark.parametrize("markup", ["a [b", "a b)", "[a]", "<who:2> a", ""])
def test_rejects_malformed_template(markup):
    with pytest.raises(ValueError, match="template"):
        TokenAutomaton([Template("x", 1.0, markup)])


def test_mandatory_wording_must_match_exactly(spark):
    expected = {
        BSD_LICENSE_TEXT.format(third=""): (["bsd-2-clause"], 1.0),
        BSD_LICENSE_TEXT.format(third=BSD_THIRD_CLAUSE): (["bsd-3-clause"], 1.0),
        BSD_LICENSE_TEXT.format(third="").replace('"as is"', "“AS IS”"): (
            ["bsd-2-clause"],
            1.0,
        ),
        BSD_LICENSE_TEXT.format(third="").replace(
            "are permitted", "are not permitted"
        ): ([], 0.0),
        "Licensed under the Apache License, Version 2.0.": (
            ["apache", "apache-2.0"],
            0.8,
        ),
        "This work is licensed under the GNU General Public License, version 3.": (
            ["gpl", "gpl-3.0"],
            0.8,
        ),
        "Licensed under CC BY-NC 4.0.": (["cc-by-nc-4.0"], 0.8),
        "// SPDX-License-Identifier: MPL-2.0": (["mpl-2.0"], 0.8),
        "Unlike the MIT\nlicense, ours is short": (["mit"], 0.4),
        "(c) Example Works. All Rights Reserved.": (["rights-reserved"], 0.2),
        "Some rights reserved.": ([], 0.0),
        "permit license, ÉMIT license": ([], 0.0),
    }
    scanned = scan_licenses(create_df(spark, enumerate(expected)))
    assert collect_rows(scanned, "licenses", "score") == list(expected.values())
    assert "Exchange" not in physical_plan(scanned)


def test_report_counts_all_mentions_including_edge_cases(spark, small_dir, tmp_path):
    rows = (
        collect_rows(read_table(spark, small_dir, "documents"), "doc_id", "text")
        + edge_case_rows()
    )
    rows += [
        (20, "the MIT"),
        (21, "license"),
        (22, "x " * 50_000 + "mit_license; MIT License general public license"),
    ]
    rows += [(23, 'the “MIT License” and the "MIT License"')]
    documents = add_conflicting_columns(
        create_df(spark, rows), "score", "licenses", "n_words"
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    expected = []
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        labels_by_offset = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_offset),
                *offset_bounds,
                ",".join(sorted(set(labels_by_offset.values()))),
            )
        )
    report = jobs.license_report(spark, str(tmp_path)).collect()
    assert_same_rows((row[:6] for row in report), expected)
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in report
    )
    assert scan_licenses(documents.limit(0)).count() == 0
