import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from compare import assert_same_rows, duckdb_over
from kosha.operators.text import clean_definitions
from kosha.plans import expected
from kosha.plans import text as jobs

JOBS = [
    ("clean_definitions", jobs.clean_definitions_job, expected.CLEAN_DEFINITIONS),
    ("extract_cross_references", jobs.extract_cross_references_job, expected.EXTRACT_CROSS_REFERENCES),
    ("lookup_by_prefix", jobs.lookup_by_prefix_job, expected.LOOKUP_BY_PREFIX),
    ("lookup_by_initial", jobs.lookup_by_initial_job, expected.LOOKUP_BY_INITIAL),
    ("lookup_by_tags", jobs.lookup_by_tags_job, expected.LOOKUP_BY_TAGS),
    ("match_tokens", jobs.match_tokens_job, expected.MATCH_TOKENS),
    ("latency_histogram", jobs.latency_histogram_job, expected.LATENCY_HISTOGRAM),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_text_job_matches_sql(spark, scale, name, job, sql):
    from conftest import data_dir

    base = data_dir(scale)
    assert_same_rows(job(spark, base), duckdb_over(base), sql)


CLEANING_CASES = [
    ("one; two.", ["one", "two"]),
    ("ಅಂಕ  word\u00a0x", ["word x"]),
    ("a\x1fb", ["a b"]),
    ("aಅb", ["ab"]),
    ("ಅ\u200cಕ b", ["\u200c b"]),
    ("ಅಂಕ 12", []),
    ("ēḷŋ", []),
    ("a; 2; .", ["a", "2", ""]),
    ("etc..", ["etc."]),
    ("end .", ["end "]),
    (" ;;a;; ", ["a"]),
    ("a; a", ["a", "a"]),
    ("x\u3000 y;\u0085z\u205f", ["x y", "z"]),
]


def test_cleaning_cases(spark):
    rows = [Row(id=i, content=c, lang="english") for i, (c, _) in enumerate(CLEANING_CASES)]
    rows.append(Row(id=99, content="ignored; text", lang="English"))
    df = spark.createDataFrame(rows + rows[:2], "id bigint, content string, lang string")
    got = {}
    for r in clean_definitions(df).collect():
        got.setdefault(r.id, []).append((r.pos, r.content))
    for i, (_, want) in enumerate(CLEANING_CASES):
        assert [c for _, c in sorted(got.get(i, []))] == want, CLEANING_CASES[i]
    assert 99 not in got


def test_flag_script(spark):
    from kosha.operators.text import flag_script

    df = spark.createDataFrame([(1, "ಪದ word"), (2, "word"), (3, "ēḷŋ")], "id bigint, content string")
    assert {r.id: r.has_script for r in flag_script(df).collect()} == {1: True, 2: False, 3: False}


# The 29 white-space characters of the cleaning rules.
WHITESPACE_CHARS = (
    [chr(c) for c in range(0x09, 0x0E)]
    + [chr(c) for c in range(0x1C, 0x21)]
    + ["\u0085", "\u00a0", "\u1680"]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)


def _model_fragments(text):
    """The cleaning rules, step by step, on one string."""
    kept = "".join(ch for ch in text if not 0x0C80 <= ord(ch) <= 0x0CFF)
    words, current = [], ""
    for ch in kept:
        if ch in WHITESPACE_CHARS:
            if current:
                words.append(current)
            current = ""
        else:
            current += ch
    if current:
        words.append(current)
    collapsed = " ".join(words)
    if not any("a" <= ch <= "z" or "A" <= ch <= "Z" for ch in collapsed):
        return []
    out = []
    for part in collapsed.split(";"):
        part = part.strip(" ")
        if part:
            out.append(part[:-1] if part.endswith(".") else part)
    return out


ALPHABET = WHITESPACE_CHARS + list("ab;.. ;Z9") + ["\u0c85", "\u0c82", "\u200c", "\u0113", "\U0001f642"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=25), min_size=1, max_size=60))
def test_cleaning_matches_the_rules(spark, texts):
    assert len(set(WHITESPACE_CHARS)) == 29
    rows = [(i, t, "english") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id bigint, content string, lang string")
    got = {}
    for r in clean_definitions(df).collect():
        got.setdefault(r.id, []).append((r.pos, r.content))
    for i, t in enumerate(texts):
        assert [c for _, c in sorted(got.get(i, []))] == _model_fragments(t), repr(t)
