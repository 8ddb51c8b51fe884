"""Replace personal data by keyed pseudonyms of the same format.

Numbers and dates are found by pattern, validated (checksum, ranges, calendar)
and permuted by a Feistel network over exactly the values that their format
allows. The permutation depends on the secret key and the kind of value only:
equal values get equal pseudonyms in every document, different values get
different ones, and the key's holder can reverse them.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from functools import lru_cache
from hashlib import sha256, shake_256
from ipaddress import IPv6Address
from itertools import chain
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
DAYS = (LAST_DAY - FIRST_DAY).days + 1
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """``value`` in ``range(size)`` sent to another one, each to its own.

    A balanced Feistel network permutes the smallest square that holds the
    range; values that land outside are permuted again until they are inside.
    """
    if size < 2:
        return value
    side = isqrt(size - 1) + 1

    def mixed(step: int, half: int) -> int:
        message = step.to_bytes(1, "big") + half.to_bytes((side.bit_length() + 7) // 8, "big")
        # Enough bits to make every residue equally likely, however long the value.
        digest = shake_256(key + message).digest((side.bit_length() + 7) // 8 + 16)
        return int.from_bytes(digest, "big") % side

    while True:
        left, right = divmod(value, side)
        for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = (right - mixed(step, left)) % side, left
            else:
                left, right = right, (left + mixed(step, right)) % side
        value = left * side + right
        if value < size:
            return value


def _luhn_digit(digits: str) -> str:
    """The check digit that completes ``digits``."""
    doubled = (int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


Change = Callable[[int, int], int]
# A number next to others starts and ends at a space, or at a hyphen between digits.
CARD_SHAPES = tuple(
    re.compile(rf"(?:(?<![\d.-])|(?<=\d-))(?:{digits})(?!\d|\.\d|-(?!\d))", re.ASCII)
    for digits in (
        r"\d{13,19}",
        r"[2-9]\d{3}([ -])\d{4}\1\d{4}\1\d{4}\1\d{3}",
        r"[2-9]\d{3}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])(?:\d{6}\2\d{4,5}|\d{5}\2\d{6})|[2-9]\d{7}[ -]\d{8}",
    )
)
ANY_CARD = re.compile(r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-]|\.\d)", re.ASCII)


def _card(found: re.Match, change: Change) -> str | None:
    """Payment cards keep their first digit, length and separators, and a valid check digit."""
    digits = re.sub(r"\D", "", found[0])
    if not 13 <= len(digits) <= 19 or _luhn_digit(digits[:-1]) != digits[-1]:
        return None
    free = len(digits) - 2
    middle = str(change(int(digits[1:-1]), 10**free)).zfill(free)
    fresh = iter(digits[0] + middle + _luhn_digit(digits[0] + middle))
    return re.sub(r"\d", lambda _: next(fresh), found[0])


def _card_places(found: re.Match) -> Iterator[re.Match]:
    """Where a card number may stand in a run of numbers, the likeliest places first.

    Next to other numbers, cards are told by their usual groups of digits: any
    groups would turn many rows of plain numbers into cards.
    """
    text, start, end = found.string, *found.span()
    for shape in CARD_SHAPES:
        at = start
        while place := shape.search(text, at, end):
            yield place
            at = place.start() + 1
    yield from ANY_CARD.finditer(text, start, end)


# Lengths of account numbers by country; those of other countries end where their groups do.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18,
    "EE": 20, "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23,
    "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15,
    "PL": 28, "PT": 25, "RO": 24, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TR": 26, "UA": 29,
}


def _iban_places(found: re.Match) -> Iterator[re.Match]:
    """The account number without the groups of letters and digits that follow it."""
    size = IBAN_LENGTHS.get(found[0][:2])
    whole = size and re.compile(rf"[A-Z0-9](?: ?[A-Z0-9]){{{size - 1}}}(?![A-Za-z0-9])").match(found.string, *found.span())
    if whole or not size:
        yield whole or found


def _iban(found: re.Match, change: Change) -> str | None:
    """International bank account numbers keep their country and groups, and valid check digits."""
    number = found[0].replace(" ", "")
    country, check, account = number[:2], number[2:4], number[4:]
    left_over = lambda account, check: int("".join(str(int(c, 36)) for c in account + country + check)) % 97
    if left_over(account, check) != 1:
        return None
    account = _letters(account, change)
    fresh = iter(f"{country}{98 - left_over(account, '00'):02}{account}")
    return re.sub(r"\S", lambda _: next(fresh), found[0])


def _phone_abroad(found: re.Match, change: Change) -> str:
    """Phone numbers with a country code keep it and the digit after it."""
    digits = re.sub(r"\D", "", found["number"])
    fresh = iter(digits[0] + str(change(int(digits[1:]), 10 ** (len(digits) - 1))).zfill(len(digits) - 1))
    start = found.start("number") - found.start()
    return found[0][:start] + re.sub(r"\d", lambda _: next(fresh), found["number"])


def _phone(found: re.Match, change: Change) -> str | None:
    """Ten-digit phone numbers.

    Those whose area and exchange codes start with 2-9, as the numbering plan
    has it, are permuted among themselves, and so are all others.
    """
    digits = re.sub(r"\D", "", found["number"])
    area, exchange, line = int(digits[:3]), int(digits[3:6]), int(digits[6:])
    low_areas = 200 * 10**7
    if area >= 200 and exchange >= 200:
        value = change(((area - 200) * 800 + exchange - 200) * 10**4 + line, 800 * 800 * 10**4)
        rest, line = divmod(value, 10**4)
        area, exchange = (part + 200 for part in divmod(rest, 800))
    else:
        # First the numbers with an area code below 200, then the rest with such an exchange code.
        value = int(digits) if area < 200 else low_areas + ((area - 200) * 200 + exchange) * 10**4 + line
        value = change(value, low_areas + 800 * 200 * 10**4)
        rest, line = divmod(value if value < low_areas else value - low_areas, 10**4)
        area, exchange = divmod(rest, 1000 if value < low_areas else 200)
        area += 0 if value < low_areas else 200
    fresh = iter(f"{area:03}{exchange:03}{line:04}")
    start = found.start("number") - found.start()
    return found[0][:start] + re.sub(r"\d", lambda _: next(fresh), found["number"])


def _address(found: re.Match, change: Change) -> str | None:
    """IPv4 addresses: four numbers up to 255."""
    parts = [int(p) for p in found[0].split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, change(int.from_bytes(bytes(parts), "big"), 2**32).to_bytes(4, "big")))


def _long_address(found: re.Match, change: Change) -> str | None:
    """Public IPv6 addresses, which share their first three bits."""
    try:
        value = int(IPv6Address(found[0]))
    except ValueError:
        return None
    return str(IPv6Address((1 << 125) + change(value - (1 << 125), 1 << 125)))


def _social(found: re.Match, change: Change) -> str | None:
    """US social security numbers: area 001-899 but not 666, group 01-99, serial 0001-9999."""
    area, group, serial = (int(p) for p in found[0].split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    rank = area - 1 - (area > 666)
    value = change((rank * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999)
    rest, serial = divmod(value, 9999)
    rank, group = divmod(rest, 99)
    area = rank + 1 + (rank + 1 >= 666)
    return f"{area:03}-{group + 1:02}-{serial + 1:04}"


def _date(found: re.Match, change: Change) -> str | None:
    """Calendar dates from 1900 to 2099, in the order and with the separator and padding they had."""
    order = "ymd" if found["ymd"] else "dmy"
    numbers = list(map(int, re.findall(r"\d+", found[0])))
    if order == "dmy" and numbers[1] > 12:
        order = "mdy"
    parts = dict(zip(order, numbers))
    try:
        day = date(parts["y"], parts["m"], parts["d"])
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    fresh = FIRST_DAY + timedelta(change((day - FIRST_DAY).days, DAYS))
    width = 2 if len(found[0]) == 10 else 1
    texts = {"y": f"{fresh.year:04}", "m": f"{fresh.month:0{width}}", "d": f"{fresh.day:0{width}}"}
    return re.search(r"\D", found[0])[0].join(texts[o] for o in order)


def _letters(text: str, change: Change) -> str:
    """Each letter and digit replaced within its class, all of them permuted together."""
    classes = [next((c for c in (DIGITS, LOWER, LOWER.upper()) if x in c), x) for x in text]
    value, size = 0, 1
    for x, c in zip(text, classes):
        value, size = value * len(c) + c.index(x), size * len(c)
    value, fresh = change(value, size), []
    for c in reversed(classes):
        value, at = divmod(value, len(c))
        fresh.append(c[at])
    return "".join(reversed(fresh))


def _named(found: re.Match, change: Change) -> str:
    """The part called ``value`` changes; what introduces or follows it stays."""
    start, end = found.start("value") - found.start(), found.end("value") - found.start()
    return found[0][:start] + _letters(found["value"], change) + found[0][end:]


@dataclass(frozen=True)
class Kind:
    """A format: where it may stand, and how a valid value of it changes."""

    name: str
    pattern: str
    replace: Callable[[re.Match, Change], str | None]
    # The places to try within a match of the pattern.
    places: Callable[[re.Match], Iterable[re.Match]] = lambda found: (found,)


KINDS = (
    Kind("email", r"(?<![\w.+-])(?P<value>[A-Za-z0-9][\w.+-]*)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _named),
    Kind("access_key", r"(?:AKIA|ASIA)(?P<value>[A-Z0-9]{16})(?![A-Z0-9])", _named),
    Kind(
        "secret",
        r"(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key)\b[\"']?\s*[:=]\s*[\"']?)(?P<value>[A-Za-z0-9_+/.~-]{6,})",
        _named,
    ),
    Kind("account", r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _iban, _iban_places),
    # Country codes have one to three digits. Only Germany and China have numbers of eleven digits after them.
    Kind(
        "phone_abroad",
        r"(?<![\w+])\+(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
        r"(?:[ .-]?\(0\))?(?P<number>(?:(?<=\+49)|(?<=\+86)|(?<=\(0\)))(?:[ .-]?\d){11}|[ .-]?\(?\d(?:\)?[ .-]?\d){5,9})"
        r"(?<![ .-]\d)(?![\d-]|\.\d)",
        _phone_abroad,
    ),
    Kind("card", r"(?<![\d.-])\d(?:[ -]?\d){12,}(?![\d-]|\.\d)", _card, _card_places),
    Kind("social_security", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _social),
    Kind("long_address", r"(?<![\w:.])[23][0-9A-Fa-f]{3}:[0-9A-Fa-f:]{2,34}(?<!:)(?![\w:])", _long_address),
    Kind("address", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)", _address),
    Kind(
        "date",
        r"(?<![\d./-])(?:(?P<ymd>\d{4}(?P<a>[-/.])\d{2}(?P=a)\d{2})|(?P<dmy>\d{1,2}(?P<b>[-/.])\d{1,2}(?P=b)\d{4}))(?![\d/-]|\.\d)",
        _date,
    ),
    # After +1 or with a bracketed area code any digits are a phone number; others must keep to the numbering plan.
    Kind(
        "phone",
        r"(?<![\d.-])(?:(?:\+?1[ .-]?)?(?=\(?[2-9]\d{2}\)?[ .-]?[2-9])|\+1[ .-]?|(?:1[ .-]?)?(?=\(\d{3}\)))"
        r"(?P<number>\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4})(?![\d-]|\.\d)",
        _phone,
    ),
)
# No format can match a text without a digit, an @, an access key's start or an assigned secret.
WORTH_A_LOOK = r"[0-9@]|AKIA|ASIA|(?i:password|passwd|pwd|secret|token|api[_-]?key)"


class Pseudonymiser:
    """Changes every valid value of the known kinds in a text."""

    def __init__(self, key: str, kinds: tuple[Kind, ...] = KINDS):
        keys = {kind.name: hmac.digest(key.encode(), kind.name.encode(), sha256) for kind in kinds}
        self.kinds = [(k.name, re.compile(k.pattern, re.ASCII), k.places, k.replace, keys[k.name]) for k in kinds]

    def __call__(self, text: str) -> tuple[str, dict[str, int]]:
        """The changed text and how many values of each kind changed."""
        taken: list[tuple[int, int, str]] = []
        used = bytearray(len(text))
        counts: dict[str, int] = {}
        for name, pattern, places, replace, key in self.kinds:
            change = lambda value, size: permute(value, size, key)
            for found in chain.from_iterable(map(places, pattern.finditer(text))):
                start, end = found.span()
                if any(used[start:end]):
                    continue
                fresh = replace(found, change)
                if fresh is not None:
                    taken.append((start, end, fresh))
                    used[start:end] = b"\1" * (end - start)
                    counts[name] = counts.get(name, 0) + 1
        pieces, last = [], 0
        for start, end, fresh in sorted(taken):
            pieces += text[last:start], fresh
            last = end
        return "".join([*pieces, text[last:]]), counts


@lru_cache(maxsize=4)
def _pseudonymiser(key: str) -> Pseudonymiser:
    return Pseudonymiser(key)


def pseudonymise(df: DataFrame, key: str, text: str = "text", found: str | None = None) -> DataFrame:
    """``df`` with personal data in ``text`` replaced by pseudonyms made with the secret ``key``.

    Payment cards, bank accounts, phone and social security numbers, IP
    addresses, dates, e-mail names, access keys and assigned secrets change; numbers that fail
    their format's checks stay as they are. Null texts stay null. With
    ``found`` a map column of that name counts the changed values by kind.
    """

    @F.arrow_udf("struct<text: string, counts: map<string, long>>")
    def changed(texts: pa.Array) -> pa.Array:
        change = _pseudonymiser(key)
        results = [change(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in results], pa.string()), pa.array([list(r[1].items()) for r in results], pa.map_(pa.string(), pa.int64()))],
            ["text", "counts"],
        )

    # Texts without any of these never leave the JVM.
    look = F.col(text).rlike(WORTH_A_LOOK)
    result = df.withColumn("__changed", changed(F.when(look, F.col(text)).otherwise("")))
    result = result.withColumn(text, F.when(look, F.col("__changed.text")).otherwise(F.col(text)))
    if found:
        result = result.withColumn(found, F.col("__changed.counts"))
    return result.drop("__changed")
