"""Tests for SPDX license templates. The license and the names in it are fictional."""

import pytest

from tallyard.llm.licenses import scan_licenses
from tallyard.llm.spdx import parse_spdx_template
from tests.llm.corpora import create_df
from tests.support import collect_rows

HARBOUR_LICENSE_TEMPLATE = """<<beginOptional>>The Harbour License<<endOptional>>
<<var;name="copyright";original="Copyright (c) <year> <owner>";match=".{0,5000}">>

Anyone may copy this <<var;name="kind";original="work";match="work|source code">> (the “Cargo”)
<<beginOptional>> by [sea] <<beginOptional>> or air<<endOptional>><<endOptional>>, if:
<<var;name="bullet";original="1.";match=".{0,20}">> the name of
<<var;name="owner";original="<the owner>";match=".+">> stays on it.
<<beginOptional>>End of terms.<<endOptional>>"""


def test_only_optional_and_replaceable_regions_may_vary(spark):
    expected = {
        'Anyone may copy this work (the "Cargo"), if: * the name of Example Works stays on it.': True,
        "ANYONE may copy this source code (the “Cargo”) by sea or air, if (a) the name of X stays on it": True,
        "(c) X. Anyone may copy this work, the Cargo, by sea if the name of a b c d stays on it. Thanks!": True,
        "Anyone may copy this work, the Cargo, by sea if the name of a b c d e stays on it.": False,
        "Anyone may copy this work, the Cargo, or air, if the name of X stays on it.": False,
        "Anyone may copy this boat, the Cargo, if the name of X stays on it.": False,
        "Anyone may not copy this work, the Cargo, if the name of X stays on it.": False,
        "The Harbour License": False,
        None: False,
    }
    result = scan_licenses(
        create_df(spark, enumerate(expected)),
        [parse_spdx_template("harbour", HARBOUR_LICENSE_TEMPLATE, spare_words=2)],
    )
    assert collect_rows(result, "licenses") == [
        (["harbour"] if is_match else [],) for is_match in expected.values()
    ]


@pytest.mark.parametrize(
    "source",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>> b",
        'a <<var;name="x">> b',
        "<<beginOptional>>a<<endOptional>>.",
    ],
)
def test_rejects_malformed_template(source):
    with pytest.raises(ValueError, match="template of harbour"):
        parse_spdx_template("harbour", source)
