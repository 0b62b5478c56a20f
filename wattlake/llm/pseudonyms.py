"""Pseudonyms for personal data that keep its format.

Card, account, phone and social-security numbers, IP and e-mail addresses and
dates are checked for validity (check digits, ranges, calendar) and replaced by
another valid value of the same format. The replacement is a keyed permutation
(a Feistel network) of all values of that format: equal values get equal
pseudonyms in every document, different values different ones, and whoever
holds the key can reverse it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 10
DAYS = (dt.date(1900, 1, 1).toordinal(), dt.date(2100, 1, 1).toordinal())


def permute(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """Keyed permutation of 0..size-1, or its inverse; ``tweak`` separates formats.

    The network works on the next even number of bits; values that land outside
    the range are sent through again until they fall inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def mixed(step: int, part: int) -> int:
        data = f"{tweak}|{size}|{step}|{part}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=key, digest_size=32).digest()) & mask

    while True:
        left, right = value >> half, value & mask
        if back:
            for step in reversed(range(ROUNDS)):
                left, right = right ^ mixed(step, left), left
        else:
            for step in range(ROUNDS):
                left, right = right, left ^ mixed(step, right)
        value = left << half | right
        if value < size:
            return value


def refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if c in "0123456789" else c for c in shape)


def only_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn_digit(digits: str) -> str:
    """Check digit to put after ``digits``."""
    total = sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
    return str(-total % 10)


def card(text: str, turn: Callable) -> str | None:
    digits = only_digits(text)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    while True:  # numbers of one repeated digit count as invalid, so they are no pseudonyms either
        body = str(turn(int(digits[:-1]), 10 ** (len(digits) - 1), f"card{len(digits)}")).zfill(len(digits) - 1)
        digits = body + luhn_digit(body)
        if len(set(digits)) > 1:
            return refill(text, digits)


def iban(text: str, turn: Callable) -> str | None:
    """Country, letters and their places stay; check digits are worked out anew."""
    plain = text.replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    digits = only_digits(plain[4:])
    body = refill(plain[4:], str(turn(int(digits), 10 ** len(digits), "iban" + re.sub("[0-9]", "0", plain[4:])
                                      + plain[:2])).zfill(len(digits))) if digits else plain[4:]
    check = 98 - number(body + plain[:2] + "00") % 97
    out = iter(f"{plain[:2]}{check:02d}{body}")
    return "".join(c if c == " " else next(out) for c in text)


# Country calling codes of one and two digits; all others have three.
CALLING_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}")


def phone(text: str, turn: Callable) -> str | None:
    """The country code after a plus stays. One number has one pseudonym, however its digits are grouped."""
    digits = only_digits(text)
    code = CALLING_CODE.match(digits)[0] if text.startswith("+") else ""
    number = digits[len(code):]
    if not 7 <= len(number) <= 14:
        return None
    return refill(text, code + str(turn(int(number), 10 ** len(number), f"phone{text[0] == '+'}{code}")).zfill(len(number)))


def social_security(text: str, turn: Callable) -> str | None:
    """Areas 001-899 without 666, groups 01-99 and serials 0001-9999 are valid."""
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(turn(number, 898 * 99 * 9999, "social"), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area + 1 >= 666):03d}-{group + 1:02d}-{serial + 1:04d}"


def ip_address(text: str, turn: Callable) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(str(b) for b in turn(int.from_bytes(bytes(parts)), 1 << 32, "ip").to_bytes(4))


def email(text: str, turn: Callable) -> str | None:
    """Letters and digits of the local part change within their kind; the domain stays."""
    local, domain = text.rsplit("@", 1)
    kinds = [next((k for k in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in k), c)
             for c in local]
    value = size = 0
    for c, kind in zip(local, kinds):
        value, size = value * len(kind) + kind.index(c), max(size, 1) * len(kind)
    value, out = turn(value, size, "email" + "".join(k[0] for k in kinds)), []
    for kind in reversed(kinds):
        value, at = divmod(value, len(kind))
        out.append(kind[at])
    return "".join(reversed(out)) + "@" + domain


def date(text: str, turn: Callable) -> str | None:
    """Dates from 1900 to 2099. One day has one pseudonym, however it is written."""
    sign = re.search(r"[^0-9]", text)[0]
    form = {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}[sign]
    try:
        day = dt.datetime.strptime(text, form).date().toordinal()
    except ValueError:
        return None
    if not DAYS[0] <= day < DAYS[1]:
        return None
    new = dt.date.fromordinal(turn(day - DAYS[0], DAYS[1] - DAYS[0], "date") + DAYS[0])
    return {"-": f"{new.year}-{new.month:02d}-{new.day:02d}", ".": f"{new.day:02d}.{new.month:02d}.{new.year}",
            "/": f"{new.month:02d}/{new.day:02d}/{new.year}"}[sign]


@dataclass(frozen=True)
class Kind:
    """A form to look for, and what replaces a valid value of it (None: not valid)."""
    name: str
    form: re.Pattern
    replace: Callable


def form(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.ASCII)


# Earlier kinds win where forms overlap.
KINDS = (
    Kind("email", form(r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"), email),
    Kind("iban", form(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), iban),
    Kind("card", form(r"(?<![\w.-])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|"
                      r"[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})(?![\w-])"), card),
    Kind("date", form(r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|"
                      r"[0-9]{2}/[0-9]{2}/[0-9]{4})(?![\w/-])"), date),
    Kind("ip_address", form(r"(?<![\w.-])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w-]|\.[0-9])"), ip_address),
    Kind("social_security", form(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"), social_security),
    Kind("phone", form(r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?|\([0-9]{3}\) ?)"
                       r"[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}(?![\w-])"), phone),
)


def replace_all(text: str | None, key: bytes, back: bool = False) -> tuple[str | None, list[str]]:
    """Text with its personal data replaced, and the kinds found, in order.

    With ``back``, pseudonyms are turned into the values they stand for.
    """
    if not text:
        return text, []
    turn = lambda value, size, tweak: permute(value, size, key, tweak, back)
    spans: list[tuple[int, int, str, str]] = []
    for kind in KINDS:
        if kind.name == "email" and "@" not in text:
            continue
        for m in kind.form.finditer(text):
            if all(m.end() <= s[0] or s[1] <= m.start() for s in spans):
                new = kind.replace(m[0], turn)
                if new is not None:
                    spans.append((m.start(), m.end(), new, kind.name))
    out, end = [], 0
    for start, stop, new, _ in sorted(spans):
        out += [text[end:start], new]
        end = stop
    return "".join([*out, text[end:]]), [s[3] for s in sorted(spans)]


def pseudonymise(docs: DataFrame, key: bytes, back: bool = False) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the kinds found in column ``replaced``.

    Every row and every other column stays; a column ``replaced`` is
    overwritten. A null text stays null, and an empty table stays empty. ``key``
    has up to 64 bytes.
    """
    @F.pandas_udf("text string, replaced array<string>")
    def change(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([replace_all(t, key, back) for t in text], columns=["text", "replaced"])

    both = docs.select(F.struct("*").alias("document"), change("text").alias("changed"))
    others = [F.col(f"document.`{c}`") for c in docs.columns if c not in ("text", "replaced")]
    return both.select(*others, "changed.text", "changed.replaced")


def pseudonymised_documents(spark: SparkSession, base: str, key: bytes = b"example key: pass your own") -> DataFrame:
    """All documents with pseudonyms for personal data; keep the key secret where it matters."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, key).select("doc_id", "text", "replaced", F.size("replaced").cast("long").alias("n_replaced"))
