"""Ranking tables as pages write them, and the comparison of names."""

import pytest

from cadenza.functions.text import plain_name

HEAD = "<table><tr><th>No<th>Artist</tr>"


def test_plain_names_differ_in_all_but_case_space_and_form(spark):
    same = [("Ünsal ", "üNSAL"), ("ABC", " abc\n"), ("ΣΑΣ", "σας")]
    other = [("x²", "x2"), ("a™", "atm"), ("あ", "ア"), ("é", "e"), ("a b", "ab"), ("co­op", "coop")]
    rows = spark.createDataFrame(same + other, "a string, b string")
    assert [r[0] for r in rows.select(plain_name("a") == plain_name("b")).collect()] == [True] * len(same) + [False] * len(other)
