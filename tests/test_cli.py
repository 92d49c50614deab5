import os

from quarry.__main__ import main, parse
from quarry.operators import wordcount as wc
from quarry.sources.text import read_lines


def test_parse_jobs():
    assert parse(["wordcount-letters", "in", "out"]).job == "wordcount-letters"
    assert parse(["ratings-explore", "r.csv", "m.csv", "--user", "7"]).user == 7
    assert parse(["stream-wordcount", "in", "cp", "snap", "--seconds", "1"]).seconds == 1.0


def test_wordcount_from_the_command_line(spark, scratch, capsys):
    src = os.path.join(scratch, "in")
    os.makedirs(os.path.join(src, "sub"))
    # Made-up text files for the test.
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("Don't stop\nthe music\n")
    with open(os.path.join(src, "sub", "b.txt"), "w") as f:
        f.write("stop the THE\n")
    out = os.path.join(scratch, "out")
    assert main(["wordcount-letters", src, out], spark=spark) == 0
    assert "words written" in capsys.readouterr().out
    got = sorted(tuple(r.line.split(";")) for r in read_lines(spark, out).collect())
    expected = sorted((w, str(c)) for w, c in wc.word_counts(read_lines(spark, src)).collect())
    assert got == expected and ("the", "3") in got
