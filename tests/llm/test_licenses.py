import random
import re

import pytest

from stayline.llm.license_templates import GRANTS, Template
from stayline.llm.licenses import Automaton, scan_licenses
from tests.llm.samples import assert_rows, documents, edge_case_rows

# Maps template markup to an equivalent regex, assuming every word is a single letter.
EQUIVALENT_REGEXES = {
    "a a": "aa",
    "[c] a [b [c]] d": "c?a(bc?)?d",
    "(a b|c) <x:1-3> d [a|b]": "(ab|c).{1,3}d[ab]?",
    "<x:0-1> b c <y:0-2>": ".?bc.{0,2}",
}


def test_automata_match_equivalent_regexes(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcde", k=rng.randint(0, 25))) for _ in range(150)]
    expected = {
        (doc_id, markup, start): end - start
        for doc_id, text in enumerate(texts)
        for markup, pattern in EQUIVALENT_REGEXES.items()
        for end in range(len(text) + 1)
        for start in range(end)
        if re.fullmatch(pattern, text[start:end])
    }
    docs = documents(
        spark, [(n, ", ".join(text).title()) for n, text in enumerate(texts)]
    )
    result = scan_licenses(
        docs, [Template(markup, "label", markup) for markup in EQUIVALENT_REGEXES]
    )
    matches_df = result.selectExpr("doc_id", "inline(matches)")
    assert_rows(
        matches_df.select("doc_id", "template", "first_word", "n_words"),
        [(*match, length) for match, length in expected.items()],
    )


def test_mandatory_wording_must_match_exactly(spark):
    (markup,) = (grant.markup for grant in GRANTS if grant.label == "bsd-3-clause")
    # Build a license with a fictitious copyright holder, plus modified variants.
    bsd_text = re.sub("<holder.*?>", "Example Co.", re.sub("<bullet.*?>", "1.", markup))
    cases = [
        (bsd_text, ["bsd-3-clause"]),
        (bsd_text.replace("must retain", "need not retain"), []),
        (bsd_text.replace("Example Co.", ""), []),
        ("GNU General Public License, version 3. CC BY-NC 4.0", ["cc-by-nc", "gpl-3"]),
        ("under the MIT licensed software", []),
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)]
    expected = [(n, labels, bool(labels)) for n, (_, labels) in enumerate(cases)]
    result = scan_licenses(documents(spark, rows + edge_case_rows()))
    assert_rows(
        result.selectExpr("doc_id", "labels", "score > 0 AND score < 1"),
        expected + [(doc_id, [], False) for doc_id, _ in edge_case_rows()],
    )
    assert_rows(scan_licenses(documents(spark, [])), [])


@pytest.mark.parametrize(
    "markup", ["[a", "a]", "(a]", "a|b", "[a] <x:1-2>", "a <x:2-1>", "a <x>"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton(markup, {})
