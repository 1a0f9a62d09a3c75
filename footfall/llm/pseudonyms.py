"""Personal numbers, dates and addresses replaced by pseudonyms of equal form.

A value that passes the checks of its kind is mapped by a keyed Feistel
permutation of all values of that form.  So a card number becomes another valid
card number of its length, and a date another date; equal values get equal
pseudonyms in every document, however they are spaced; and who has the key can
reverse them.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from footfall.llm.storage import table

KEY_CONF = "footfall.pseudonym.key"
ROUNDS = 10
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY

FORMS = re.compile(
    r"(?P<mail>(?<![\w.%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d))"
    r"|(?P<address>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d|[A-Za-z]))"
    r"|(?P<date>(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d([./])\d\d\5\d{4})(?![\w-]))"
    r"|(?P<insurance>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))"
    r"|(?P<account>(?<![A-Za-z0-9])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))"
    # A number in one piece or in four groups of four comes before longer runs of groups.
    r"|(?P<card>(?<![A-Za-z0-9])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|(?!\d{1,12}[ -]\d{13})\d(?:[ -]?\d){12,18})"
    r"(?![A-Za-z0-9]))"
)
# Country codes by their first digits: one digit, two digits as listed, else three.
COUNTRY_CODE = re.compile("[17]|20|27|3[0-4]|36|39|40|41|4[3-9]|5[1-8]|6[0-6]|81|82|84|86|9[0-5]|98|[0-9]{3}")
GROUP = re.compile(r"[A-Za-z0-9]+")
# Kinds whose matches may hold a value besides other groups, and the most characters of one.
GROUPED, MOST_CHARACTERS = ("date", "insurance", "account", "card"), 42


def permuted(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """``value`` moved within ``range(size)``, one to one; ``back`` undoes it.

    A balanced Feistel network permutes the next even power of two; values that
    land outside the range go through it again until they are inside.
    """
    half = max(2, ((size - 1).bit_length() + 1) // 2)
    n_bytes, mask = (half + 7) // 8, (1 << half) - 1
    rounds = range(ROUNDS)
    while True:
        left, right = value >> half, value & mask
        for i in reversed(rounds) if back else rounds:
            if back:
                left, right = right, left
            told = hashlib.shake_256(b"%d|%s|%d|%d|%d|" % (len(key), kind.encode(), size, i, right) + key)
            left ^= int.from_bytes(told.digest(n_bytes), "big") & mask
            if not back:
                left, right = right, left
        value = left << half | right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that completes ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _respaced(digits: str, like: str, kinds: str = string.digits) -> str:
    """``like`` with its characters of ``kinds`` replaced, in order."""
    new = iter(digits)
    return "".join(next(new) if c in kinds else c for c in like)


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _number(digits: str, kind: str, move: Callable[[int, int, str], int]) -> str:
    size = 10 ** len(digits)
    return str(move(int(digits), size, f"{kind}{len(digits)}")).zfill(len(digits))


def _mail(text: str, move) -> str:
    """The part before the ``@``: letters stay letters, digits stay digits."""
    name, at, host = text.partition("@")
    value, size = 0, 1
    places = [next((s for s in (string.ascii_lowercase, string.ascii_uppercase, string.digits) if c in s), "")
              for c in name]
    for c, s in zip(name, places):
        if s:
            value, size = value * len(s) + s.index(c), size * len(s)
    if size > 1:
        value = move(value, size, "mail" + host.lower())
    out = []
    for c, s in zip(reversed(name), reversed(places)):
        if s:
            value, i = divmod(value, len(s))
            c = s[i]
        out.append(c)
    return "".join(reversed(out)) + at + host


def _phone(text: str, move) -> str:
    """The country code stays, however the number is spaced."""
    digits = _digits(text)
    country = COUNTRY_CODE.match(digits)[0]
    return _respaced(country + _number(digits[len(country):], "phone" + country, move), text)


def _address(text: str, move) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = move(int.from_bytes(bytes(parts), "big"), 1 << 32, "address")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(text: str, move) -> str | None:
    """A date with the month first, told by a day past the 12th, gets another such
    day, so that it can be told again."""
    sign = text[2]
    for form in ["%Y-%m-%d"] if text[4] == "-" else [f"%d{sign}%m{sign}%Y", f"%m{sign}%d{sign}%Y"]:
        try:
            day = datetime.datetime.strptime(text, form).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if not 0 <= day < DAYS:
            return None
        while True:
            day = move(day, DAYS, "date")
            new = datetime.date.fromordinal(FIRST_DAY + day)
            if not form.startswith("%m") or new.day > 12:
                return new.strftime(form)
    return None


def _insurance(text: str, move) -> str | None:
    """Area 001 to 899 but 666, group and serial from 1."""
    area, group, serial = map(int, text.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(move(value, 898 * 99 * 9999, "insurance"), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _account(text: str, move) -> str | None:
    """International account numbers: the digits after the check digits move."""
    plain = text.replace(" ", "")

    def rest(number: str) -> int:
        return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97

    body = _digits(plain[4:])
    if rest(plain) != 1 or not body:
        return None
    letters = re.sub(r"\d", "-", plain[4:])
    moved = _respaced(_number(body, "account" + plain[:2] + letters, move), plain[4:])
    check = 98 - rest(plain[:2] + "00" + moved)
    return _respaced(f"{plain[:2]}{check:02}{moved}", text, string.ascii_uppercase + string.digits)


def _card(text: str, move) -> str | None:
    digits = _digits(text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    moved = _number(digits[:-1], "card", move)
    return _respaced(moved + luhn_digit(moved), text)


KINDS = {"mail": _mail, "phone": _phone, "address": _address, "date": _date,
         "insurance": _insurance, "account": _account, "card": _card}


def pseudonymiser(key: bytes, back: bool = False) -> Callable[[str], tuple[str, int]]:
    """A function from a text to its pseudonymised form and the number of values
    replaced; with ``back``, from there to the text.

    Where a match fails its check, the other ends of groups are tried, the longest
    first, and then the next group as a start.  Going back repeats that search, so
    a value among other groups can be missed if its pseudonym and they happen to
    pass a check together.
    """

    def move(value: int, size: int, kind: str) -> int:
        return permuted(value, size, key, kind, back)

    @lru_cache(maxsize=100_000)
    def pseudonym(kind: str, value: str) -> str | None:
        return KINDS[kind](value, move)

    def replace(text: str) -> tuple[str, int]:
        n, done, at, out = 0, 0, 0, []
        while match := FORMS.search(text, at):
            start, new = match.start(), pseudonym(match.lastgroup, match[0])
            at = match.end()
            if new is None and match.lastgroup in GROUPED:
                ends = [g.end() for g in GROUP.finditer(text, start, start + MOST_CHARACTERS + 1)]
                for end in reversed([e for e in ends if e <= start + MOST_CHARACTERS and e != match.end()]):
                    other = FORMS.fullmatch(text, start, end)
                    new = other and pseudonym(other.lastgroup, other[0])
                    if new is not None:
                        match = other
                        break
                at = ends[0] if new is None else match.end()
            if new is not None:
                n += new != match[0]
                out += [text[done:start], new]
                done = at
        return "".join([*out, text[done:]]), n

    return replace


def with_pseudonyms(docs: DataFrame, key: bytes, into: str, text_col: str = "text", back: bool = False) -> DataFrame:
    """``docs`` with a column ``into``: ``(text, n_replaced)``.

    Replaced are mail names, phone numbers with a country code, IP addresses,
    dates from 1900 to 2099, social insurance, bank account and card numbers, if
    they are valid; numbers that fail their check stay.  A null text stays null.
    """

    @arrow_udf("struct<text:string,n_replaced:bigint>")
    def replaced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        replace = pseudonymiser(key, back)
        for texts in batches:
            new, counts = [], []
            for text in texts.to_pylist():
                text, n = (None, 0) if text is None else replace(text)
                new.append(text)
                counts.append(n)
            yield pa.StructArray.from_arrays(
                [pa.array(new, pa.string()), pa.array(counts, pa.int64())], names=["text", "n_replaced"])

    return docs.withColumn(into, replaced(F.col(text_col)))


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with pseudonyms in place of personal values.

    The key is the session's ``footfall.pseudonym.key``; a deployment sets its
    own, since the default is public.
    """
    key = key or spark.conf.get(KEY_CONF, "public default").encode()
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return with_pseudonyms(docs, key, "new").select("doc_id", "new.*")
