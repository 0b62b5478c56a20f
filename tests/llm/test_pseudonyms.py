"""Pseudonyms are permutations of valid values, reversible, and the same everywhere."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from wattlake.llm import pseudonyms as p

KEY = b"for tests"

# Made-up personal data, for this test only.
PRIVATE = ["ann.B-77@mail3.example.com", "4111 1111 1111 1111", "4929348385146306", "DE89 3704 0044 0532 0130 00",
           "2024-02-29", "29.02.2024", "02/29/2024", "129.38.82.176", "123-45-6789", "+1 (017) 555-7713", "+49 30 1234567"]
PUBLIC = ["4111 1111 1111 1112", "0000000000000000", "2023-02-29", "300.1.1.1", "1.2.3.4.5", "666-12-3456", "CC BY-NC 4.0.",
          "token=4929348385146306abc", "in 1999 and 2001", "DE00 3704 0044 0532 0130 00", "7 of 12", "a@b"]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutation_and_inverse(size):
    out = [p.permute(i, size, KEY, "t") for i in range(size)]
    assert sorted(out) == list(range(size)) and [p.permute(o, size, KEY, "t", True) for o in out] == list(range(size))


def test_valid_values_change_within_their_format():
    shape = lambda s: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", s)))
    text = " | ".join(PRIVATE + PUBLIC)
    new, kinds = p.replace_all(text, KEY)
    values = new.split(" | ")
    assert values[len(PRIVATE):] == PUBLIC
    assert kinds == ["email", "card", "card", "iban", "date", "date", "date", "ip_address", "social_security", "phone", "phone"]
    for old, value in zip(PRIVATE, values):
        assert value != old and (shape(value) == shape(old) or "." in old)
    y, m, d = values[4].split("-")
    assert values[5:7] == [f"{d}.{m}.{y}", f"{m}/{d}/{y}"]
    assert p.replace_all(new, KEY, back=True)[0] == text and p.replace_all(text, b"other")[0] != new


def test_one_phone_number_has_one_pseudonym():
    # Made-up numbers, for this test only.
    for ways in (["+49 30 1234567", "+49301234567", "+49 (30) 123 4567"], ["+1 212 555 0142", "+12125550142"], ["+352 621 12 34 56", "+352621123456"]):
        new = [p.replace_all(w, KEY)[0] for w in ways]
        code = {"4": 2, "1": 1, "3": 3}[ways[0][1]]
        assert len({p.only_digits(n) for n in new}) == 1 and new[0] != ways[0] and new[0][:code + 1] == ways[0][:code + 1]
        assert [p.replace_all(n, KEY, back=True)[0] for n in new] == ways


@given(st.text(alphabet="0123456789 .-/+()@aZ", max_size=60))
def test_every_text_comes_back(text):
    new, kinds = p.replace_all(text, KEY)
    assert kinds or new == text
    if len(kinds) == 1:
        assert p.replace_all(new, KEY, back=True)[0] == text


def test_rows(spark, sf0001):
    schema = "doc_id long, text string, replaced int, changed string"
    rows = [(1, PRIVATE[2], 1, "x"), (1, PRIVATE[2], 1, "x"), (None, None, None, None), (3, "", 1, "x"), (4, "1 " * 300000, 1, "x")]
    got = p.pseudonymise(spark.createDataFrame(rows, schema), KEY).collect()
    assert sorted(len(r.text or "") for r in got) == [0, 0, 16, 16, 600000] and got[0].text == got[1].text != PRIVATE[2]
    assert {r.changed for r in got} == {"x", None}
    assert p.pseudonymise(spark.createDataFrame([], schema), KEY).count() == 0
    old = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in p.pseudonymised_documents(spark, sf0001).collect():
        mails = re.findall(r"\S+@\S+\.com", old[row.doc_id] or "")
        assert not any(m in row.text for m in mails) and (row.n_replaced or row.text == old[row.doc_id])
