"""Format-preserving pseudonyms for personal data in text.

Each value found is checked (card and account numbers by their check digits,
addresses and dates by their ranges), read as one number below the count of
values its format allows, and moved to another such number by a keyed Feistel
permutation.  So a card number stays a valid card number, a date a date, and
the same value gets the same pseudonym in every document.  Whoever holds the
key can reverse it; nobody else can.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import fresh, quoted

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


def permute(value: int, count: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of the numbers 0 to ``count - 1``; ``back`` undoes it.

    A Feistel network permutes the next even power of two; values that land
    outside the range go through it again until one is inside.
    """
    half = max(1, ((count - 1).bit_length() + 1) // 2)
    mask, size = (1 << half) - 1, half // 8 + 1

    def mix(x: int, turn: int) -> int:
        data = kind.encode() + b"|%d|%d|" % (count, turn) + x.to_bytes(size, "little")
        return int.from_bytes(hashlib.blake2b(data, key=key, digest_size=min(64, size + 8)).digest(), "little") & mask

    while True:
        left, right = value >> half, value & mask
        if back:
            for turn in reversed(range(ROUNDS)):
                left, right = right ^ mix(left, turn), left
        else:
            for turn in range(ROUNDS):
                left, right = right, left ^ mix(right, turn)
        value = left << half | right
        if value < count:
            return value


def _digits_like(old: str, digits: str) -> str:
    """``old`` with its digits replaced in order; everything else stays in place."""
    it = iter(digits)
    return "".join(next(it) if c.isdigit() else c for c in old)


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` plus it a valid card number."""
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


def _iban_number(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text))


def _card(value: str, move: Callable) -> str | None:
    """Valid numbers stay valid.  Sixteen digits with a wrong check digit still count, as a mistyped card."""
    digits = re.sub(r"\D", "", value)
    slip = (int(digits[-1]) - int(luhn_digit(digits[:-1]))) % 10
    if len(set(digits)) == 1 or slip and len(digits) != 16:
        return None
    body = str(move(int(digits[:-1]), 10 ** (len(digits) - 1), "card")).zfill(len(digits) - 1)
    return _digits_like(value, body + str((int(luhn_digit(body)) + slip) % 10))


def _phone(value: str, move: Callable) -> str | None:
    country = re.match(r"\+\d{1,3}(?=[ .(-])", value)
    kept = country[0] if country else "+" if value[0] == "+" else ""
    digits = re.sub(r"\D", "", value[len(kept):])
    if not 7 <= len(digits) <= 14:
        return None
    return kept + _digits_like(value[len(kept):], str(move(int(digits), 10 ** len(digits), "phone")).zfill(len(digits)))


def _ssn(value: str, move: Callable) -> str | None:
    """Area, group and serial number, each with the values that are never issued left out."""
    areas = [a for a in range(1, 900) if a != 666]
    area, group, serial = map(int, value.split("-"))
    if area not in areas or not group or not serial:
        return None
    new = move((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999, "ssn")
    return f"{areas[new // 9999 // 99]:03}-{new // 9999 % 99 + 1:02}-{new % 9999 + 1:04}"


def _iban(value: str, move: Callable) -> str | None:
    plain = value.replace(" ", "")
    if not 15 <= len(plain) <= 34 or _iban_number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    digits = re.sub(r"\D", "", plain[4:])
    body = _digits_like(plain[4:], str(move(int(digits), 10 ** len(digits), "iban")).zfill(len(digits))) if digits else plain[4:]
    new = iter(plain[:2] + f"{98 - _iban_number(body + plain[:2] + '00') % 97:02}" + body)
    return "".join(c if c == " " else next(new) for c in value)


def _ip(value: str, move: Callable) -> str | None:
    parts = list(map(int, value.split(".")))
    if max(parts) > 255:
        return None
    new = move(int.from_bytes(bytes(parts)), 1 << 32, "ip")
    return ".".join(map(str, new.to_bytes(4)))


def _date(value: str, move: Callable) -> str | None:
    first, mark, second, _, third = re.split(r"([-/.])", value)
    year_first = len(first) == 4
    year, month, day = (first, second, third) if year_first else (third, second, first)
    month_first = not year_first and mark == "/" and int(month) > 12  # 12/31/1999
    if month_first:
        month, day = day, month
    try:
        number = dt.date(int(year), int(month), int(day)).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= number <= LAST_DAY - FIRST_DAY:
        return None
    new = dt.date.fromordinal(FIRST_DAY + move(number, LAST_DAY - FIRST_DAY + 1, "date"))
    if year_first:
        return f"{new.year}{mark}{new.month:02}{mark}{new.day:02}"
    a, b = (new.month, new.day) if month_first else (new.day, new.month)
    return f"{a:02}{mark}{b:02}{mark}{new.year}"


LETTERS, DIGITS, HEX = "abcdefghijklmnopqrstuvwxyz", "0123456789", "0123456789abcdef"


LONGEST, PIECE = 128, 64  # places permuted as one number; longer strings are permuted in pieces


def _spelled(value: str, alphabets: list[str], move: Callable, kind: str) -> str:
    """Permute a string whose every place has its own alphabet, as one mixed-radix number."""
    if len(value) > LONGEST:
        last = (len(value) // PIECE - 1) * PIECE
        borders = [*range(0, last + 1, PIECE), len(value)]
        return "".join(_spelled(value[a:b], alphabets[a:b], move, kind) for a, b in zip(borders, borders[1:]))
    number, count = 0, 1
    for c, letters in zip(value, alphabets):
        number, count = number * len(letters) + letters.index(c), count * len(letters)
    number, out = move(number, count, kind), []
    for letters in reversed(alphabets):
        number, at = divmod(number, len(letters))
        out.append(letters[at])
    return "".join(reversed(out))


def _email(value: str, move: Callable) -> str | None:
    name, _, host = value.partition("@")
    at = [i for i, c in enumerate(name.lower()) if c in LETTERS or c in DIGITS]
    if not at:
        return None
    plain = "".join(name[i].lower() for i in at)
    new = _spelled(plain, [LETTERS if c in LETTERS else DIGITS for c in plain], move, "email")
    out = list(name)
    for i, c in zip(at, new):
        out[i] = c.upper() if name[i].isupper() else c
    return "".join(out) + "@" + host


def _secret(value: str, move: Callable) -> str | None:
    new = _spelled(value.lower(), [HEX] * len(value), move, "secret")
    return new if value == value.lower() else new.upper()


RULES: dict[str, tuple[str, Callable]] = {
    # The part before the @ is taken whole from where its run of letters starts, so a long run is read once.
    "email": (r"(?<![A-Za-z0-9._%+-])[._%+-]*+(?P<value>[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})", _email),
    "secret": (r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])", _secret),
    "iban": (r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])", _iban),
    "ip": (r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])", _ip),
    "date": (r"(?<![0-9./-])(?:[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4})(?![-/.]?[0-9])", _date),
    "ssn": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _ssn),
    "card": (r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9A-Za-z])", _card),
    "phone": (r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,5}(?:[ .-]?[0-9]{2,5}){1,4}"
              r"|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4})(?![0-9A-Za-z])", _phone),
}
PATTERN = {kind: re.compile(pattern) for kind, (pattern, _) in RULES.items()}
MAYBE = re.compile(r"[0-9@]")


@lru_cache(maxsize=4)
def replacer(key: bytes, back: bool = False) -> Callable[[str], tuple[str, int]]:
    """A function that returns a text with its personal values replaced, and how many there were.

    It is kept, with the values it has seen, for as long as the worker lives.
    """
    def move(value: int, count: int, kind: str) -> int:
        return permute(value, count, key, kind, back)

    @lru_cache(maxsize=100_000)
    def new_value(kind: str, value: str) -> str | None:
        return RULES[kind][1](value, move)

    def line(text: str) -> tuple[str, int]:
        taken: list[tuple[int, int, str]] = []
        used = bytearray(len(text))
        for kind, pattern in PATTERN.items():
            for m in pattern.finditer(text):
                a, b = m.span("value" if pattern.groupindex else 0)
                if used.find(1, a, b) < 0 and (new := new_value(kind, text[a:b])) is not None:
                    taken.append((a, b, new))
                    used[a:b] = b"\1" * (b - a)
        out, at = [], 0
        for a, b, new in sorted(taken):
            out += [text[at:a], new]
            at = b
        return "".join(out) + text[at:], len(taken)

    def replace(text: str) -> tuple[str, int]:
        if not MAYBE.search(text):
            return text, 0
        done = [line(x) if MAYBE.search(x) else (x, 0) for x in text.split("\n")]
        return "\n".join(x for x, _ in done), sum(n for _, n in done)

    return replace


def pseudonymise(docs: DataFrame, key: str, text: str = "text", back: bool = False) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, plus how many were (``n_pseudonyms``).

    All other columns stay as they are; if one is called ``n_pseudonyms``, the
    added one gets a trailing underscore.  Null and empty texts stay as they
    are, with a count of 0.  ``back=True`` with the same key restores the
    originals.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    secret = hashlib.sha256(key.encode()).digest()

    @F.arrow_udf("struct<text:string,n:bigint>")
    def replaced(texts: pa.Array) -> pa.Array:
        replace = replacer(secret, back)
        done = [(None, 0) if t is None else replace(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()),
                                           pa.array([n for _, n in done], pa.int64())], ["text", "n"])

    result, count = fresh(docs, "result", "n_pseudonyms")
    return (docs.withColumn(result, replaced(quoted(text)))
            .withColumns({text: F.col(result)["text"], count: F.col(result)["n"]}).drop(result))
