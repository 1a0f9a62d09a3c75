"""All personal values here are made up for the tests."""

import datetime

import pytest

from footfall.llm.pseudonyms import luhn_digit, permuted, pseudonymiser, with_pseudonyms

KEY = b"a key for tests"


@pytest.mark.parametrize("size", [2, 10, 100, 1000, 5000])
def test_permutation_is_one_to_one_and_reversible(size):
    moved = [permuted(i, size, KEY, "x") for i in range(size)]
    assert sorted(moved) == list(range(size))
    assert [permuted(m, size, KEY, "x", back=True) for m in moved] == list(range(size))
    assert size < 100 or moved != [permuted(i, size, b"other", "x") for i in range(size)]


VALID = [
    "4111111111111111", "4111 1111 1111 1111", "+1 (017) 555-7713", "233.254.104.120", "1987-02-28", "28.02.1987",
    "123-45-6789", "GB82 WEST 1234 5698 7654 32", "und.34@mail7.example.com",
]
INVALID = ["4111111111111112", "999.1.1.1", "1987-02-30", "000-12-3456", "GB83 WEST 1234 5698 7654 32", "v1.2.3", "42"]


@pytest.mark.parametrize("value", VALID)
def test_valid_values_move_within_their_form(value):
    there, back = pseudonymiser(KEY), pseudonymiser(KEY, back=True)
    new, n = there(f"see {value}, then {value}.")
    one = new[4:4 + len(value)]
    assert n == 2 and new == f"see {one}, then {one}." and one != value
    assert [c.isdigit() for c in one] == [c.isdigit() for c in value] or value.count(".") == 3
    assert back(new)[0] == f"see {value}, then {value}."


@pytest.mark.parametrize("value", INVALID)
def test_invalid_values_stay(value):
    assert pseudonymiser(KEY)(f"see {value}, then") == (f"see {value}, then", 0)


@pytest.mark.parametrize("before, value, after", [
    ("", "4111 1111 1111 1111", " 12/27"), ("7 ", "4111111111111111", ""), ("12 ", "4111 1111 1111 1111", " 123"),
    ("", "GB82 WEST 1234 5698 7654 32", " EUR"), ("on ", "12/31/1999", ""),
])
def test_values_among_other_groups_are_found(before, value, after):
    new, n = pseudonymiser(KEY)(before + value + after)
    assert n == 1 and value not in new and new.startswith(before) and new.endswith(after)
    assert pseudonymiser(KEY, back=True)(new) == (before + value + after, 1)


def test_links_survive_other_spellings():
    there = pseudonymiser(KEY)
    digits = {there(v)[0].replace(" ", "").replace("-", "") for v in (VALID[0], VALID[1], "4111-1111-1111-1111")}
    assert len(digits) == 1 and luhn_digit((one := digits.pop())[:-1]) == one[-1]
    iso, dotted = there("1987-02-28")[0], there("28.02.1987")[0]
    assert datetime.date.fromisoformat(iso) == datetime.datetime.strptime(dotted, "%d.%m.%Y").date()


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, VALID[0], "x"), (2, VALID[0] + " y" * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_replaced string")
    got = with_pseudonyms(docs, KEY, "new").select("doc_id", "n_replaced", "new.*").collect()
    assert [r[3] for r in got] == [0, 0, 1, 1] and got[0][2] is None and got[1][2] == ""
    assert got[3][2].startswith(got[2][2]) and with_pseudonyms(docs.limit(0), KEY, "new").count() == 0


@pytest.mark.parametrize("country", ["1", "49", "353"])
def test_spellings_of_a_phone_number_stay_linked(country):
    """Numbers made up for the test."""
    hide = pseudonymiser(b"key")
    spellings = [f"+{country} 151 12345678", f"+{country}15112345678", f"+{country}-151-1234-5678", f"+{country} (151) 12345678"]
    found = {"".join(filter(str.isdigit, hide(s)[0])) for s in spellings if hide(s)[1]}
    assert len(found) == 1 and found.pop().startswith(country) and hide(spellings[1])[0] != spellings[1]
