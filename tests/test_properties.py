"""Property tests: Spark expressions against plain-Python versions on generated text."""

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.prices import price_amount
from quarry.functions.text import apostrophe_free_words, letter_runs, raw_tokens

# Characters that exercise the tokenizers: ASCII letters and digits, spaces,
# tabs, both apostrophes, punctuation, accented letters, a dotted capital I
# and the Kelvin sign (which lower-cases to an ASCII k).
TEXT_ALPHABET = list("abcXYZ019 \t'’.,;!-") + ["é", "ñ", "İ", "K", "ß"]
PRICE_ALPHABET = list("0123456789.$- \t")

SETTINGS = settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])


def split_like_java(line):
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def python_amount(text):
    if text is None:
        return None
    t = text.strip(" \t")
    m = re.fullmatch(r"(-?)(\$?)([0-9]+(?:\.[0-9]{1,2})?)( *\$)?", t)
    if not m or t.count("$") > 1:
        return None
    value = Decimal(m.group(1) + m.group(3)).quantize(Decimal("0.01"))
    return value if abs(value) < Decimal(10) ** 16 else None


@SETTINGS
@given(st.lists(st.text(alphabet=TEXT_ALPHABET, max_size=30), min_size=1, max_size=40))
def test_tokenizers_match_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select(
        letter_runs("line").alias("l"), apostrophe_free_words("line").alias("a"), raw_tokens("line").alias("r")
    ).collect()
    for line, row in zip(lines, got):
        assert row.l == re.findall("[A-Za-z]+", line)
        assert row.a == re.findall("[a-z]+", line.lower().replace("'", ""))
        assert row.r == split_like_java(line)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=PRICE_ALPHABET, max_size=12)), min_size=1, max_size=40))
def test_price_amount_matches_python(spark, texts):
    df = spark.createDataFrame([(x,) for x in texts], "p string")
    got = [r.a for r in df.select(price_amount("p").alias("a")).collect()]
    assert got == [python_amount(x) for x in texts]
