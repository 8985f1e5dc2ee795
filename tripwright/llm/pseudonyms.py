"""Format-preserving pseudonyms for personal data and secrets in texts.

Values are found by pattern and validated (check digits, calendar dates,
number ranges). Each is then moved to another value of the same format by a
keyed Feistel permutation, so a pseudonym is as valid as the original, no two
values share one, and equal values stay equal in all documents.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .common import free_name, map_texts

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1), dt.date(2099, 12, 31)

_DIGITS = "0123456789"
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Kinds of values, in the order in which they are tried at a place.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+%-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "access_key": r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])",
    # After a colon, a word without quotes or digits is prose, as in "the secret: practice".
    "secret": r"(?i:\b(?:password|passwd|pwd|secret|token|api_?key)\b[\"']?[ \t]*)(?:=[ \t]*[\"']?|:[ \t]*(?:[\"']|(?=[A-Za-z+/_.-]*\d)))(?P<value>[A-Za-z0-9+/_.-]*[A-Za-z0-9+/_-])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ipv4": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?!\d|[./-]\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!\d|-\d)",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?!\d|-\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:(?! \d+[./]\d)[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\d|-\d)",
}
# Kinds written in groups, so that a number after a space may not belong to them.
GROUPED = {"iban", "card", "phone"}
_FINDERS = [(kind, re.compile(pattern)) for kind, pattern in PATTERNS.items()]
_ANY = re.compile("|".join(f"(?P<{kind}>{p.replace('?P<value>', '')})" for kind, p in PATTERNS.items()))
_POSSIBLE = re.compile(r"[0-9@=]|AKIA|ASIA|(?i:passw|pwd|secret|token|api_?key)")


class Permutation:
    """Keyed permutations of the numbers below any size, without fixed points."""

    def __init__(self, key: bytes):
        self._key = hashlib.blake2b(key, digest_size=32).digest()

    def _mix(self, tweak: bytes, step: int, half: int, size: int) -> int:
        """A keyed number below ``size``, from at least 128 more bits than it has, so that all are as likely."""
        data = b"%d|%x|%s" % (step, half, tweak)
        blocks = 1 + (size.bit_length() + 127) // 512
        digests = (hashlib.blake2b(data, key=self._key, salt=b"%d" % i if i else b"").digest() for i in range(blocks))
        return int.from_bytes(b"".join(digests), "big") % size

    def _network(self, value: int, size: int, tweak: bytes, forward: bool) -> int:
        """One pass of the Feistel network over a rectangle of at least ``size`` cells."""
        width = math.isqrt(size - 1) + 1
        height = -(-size // width)
        high, low = divmod(value, width)
        for step in range(ROUNDS) if forward else reversed(range(ROUNDS)):
            sign = 1 if forward else -1
            if step % 2:
                high = (high + sign * self._mix(tweak, step, low, height)) % height
            else:
                low = (low + sign * self._mix(tweak, step, high, width)) % width
        return high * width + low

    def __call__(self, value: int, size: int, tweak: bytes, valid: Callable[[int], bool] = lambda _: True) -> int:
        """The number that takes the place of ``value`` among the valid ones.

        All numbers lie on one keyed circle, and each moves to the next valid
        one on it, so only a format with a single valid value keeps it.
        """
        while True:
            value = self._walk(value, size, tweak, True)
            value = self._walk((value + 1) % size, size, tweak, False)
            if valid(value):
                return value

    def _walk(self, value: int, size: int, tweak: bytes, forward: bool) -> int:
        value = self._network(value, size, tweak, forward)
        while value >= size:
            value = self._network(value, size, tweak, forward)
        return value


def luhn_digit(digits: str) -> str:
    """The check digit that belongs after ``digits``."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (2 - i % 2)
        total += n - 9 * (n > 9)
    return str(-total % 10)


def iban_digits(country: str, account: str) -> str:
    """The two check digits of an IBAN."""
    number = "".join(str(int(c, 36)) for c in f"{account}{country}00")
    return f"{98 - int(number) % 97:02d}"


def _refill(form: str, characters: str) -> str:
    """``form`` with its letters and digits replaced in order."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in form)


class Pseudonyms:
    """Replaces the values of each kind; a value that isn't valid stays as it is."""

    def __init__(self, key: bytes):
        self._permute = Permutation(key)

    def _by_class(self, text: str, tweak: str, hexadecimal: bool = False) -> str:
        """Moves digits among digits and letters among letters of their case."""
        letters = slice(0, 6 if hexadecimal else 26)
        sets = [
            next((s for s in (_DIGITS, _LOWER[letters], _UPPER[letters]) if c in s), "") for c in text
        ]
        size = math.prod(len(s) for s in sets if s)
        if size < 2:
            return text
        value = 0
        for c, s in zip(text, sets):
            if s:
                value = value * len(s) + s.index(c)
        form = "".join("0" if s == _DIGITS else s[:1] or c for c, s in zip(text, sets))
        value = self._permute(value, size, f"{tweak}|{form}".encode())
        out = []
        for c, s in zip(reversed(text), reversed(sets)):
            if s:
                value, at = divmod(value, len(s))
                c = s[at]
            out.append(c)
        return "".join(reversed(out))

    def _digits(self, digits: str, tweak: str, valid: Callable[[str], bool]) -> str:
        n = len(digits)
        return f"{self._permute(int(digits), 10**n, f'{tweak}|{n}'.encode(), lambda v: valid(f'{v:0{n}d}')):0{n}d}"

    def email(self, value: str) -> str:
        name, domain = value.rsplit("@", 1)
        return f"{self._by_class(name, 'email')}@{domain}"

    def access_key(self, value: str) -> str:
        return value[:4] + self._by_class(value[4:], "access_key")

    def secret(self, value: str) -> str:
        return self._by_class(value, "secret", re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value) is not None)

    def iban(self, value: str) -> str:
        plain = value.replace(" ", "")
        country, check, account = plain[:2], plain[2:4], plain[4:]
        if not 15 <= len(plain) <= 34 or iban_digits(country, account) != check:
            return value
        account = self._by_class(account, f"iban{country}")
        return _refill(value, country + iban_digits(country, account) + account)

    def ipv4(self, value: str) -> str:
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return value
        number = self._permute(int.from_bytes(bytes(parts), "big"), 2**32, b"ipv4")
        return ".".join(map(str, number.to_bytes(4, "big")))

    def date(self, value: str) -> str:
        forms = {"-": ["%Y-%m-%d"], "/": ["%m/%d/%Y", "%d/%m/%Y"], ".": ["%d.%m.%Y"]}
        for form in forms[re.search(r"[-/.]", value)[0]]:
            try:
                day = dt.datetime.strptime(value, form).date()
            except ValueError:
                continue
            if FIRST_DAY <= day <= LAST_DAY:
                span = (LAST_DAY - FIRST_DAY).days + 1
                # A month that could be a day would change which form is read.
                clear = lambda n: form != "%d/%m/%Y" or (FIRST_DAY + dt.timedelta(n)).day > 12
                moved = self._permute((day - FIRST_DAY).days, span, form.encode(), clear)
                return (FIRST_DAY + dt.timedelta(moved)).strftime(form)
        return value

    def ssn(self, value: str) -> str:
        def valid(d: str) -> bool:
            return d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"

        digits = value.replace("-", "")
        return _refill(value, self._digits(digits, "ssn", valid)) if valid(digits) else value

    def card(self, value: str) -> str:
        digits = re.sub(r"\D", "", value)
        if len(digits) < 13 or luhn_digit(digits[:-1]) != digits[-1] or digits[0] == "0":
            return value
        body = self._digits(digits[:-1], "card", lambda d: d[0] != "0")
        return _refill(value, body + luhn_digit(body))

    def phone(self, value: str) -> str:
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d|", value)[0]
        digits = re.sub(r"\D", "", value[len(code) :])
        if not (len(digits) == 10 if code == "+1" else 6 <= len(digits) <= 14) or digits[0] == "0" and not code:
            return value
        moved = self._digits(digits, f"phone{code}", lambda d: (d[0] == "0") == (digits[0] == "0"))
        return code + _refill(value[len(code) :], moved)

    def replace(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with all values replaced, and how many of each kind were."""
        found: dict[str, int] = {}
        if not _POSSIBLE.search(text):
            return text, found
        lines = text.split("\n")  # no value reaches across lines
        return "\n".join([self._line(x, found) if _POSSIBLE.search(x) else x for x in lines]), found

    def _line(self, text: str, found: dict[str, int]) -> str:
        out, done, at = [], 0, 0
        while match := _ANY.search(text, at):
            value = self._value_at(text, match.start())
            if value:
                kind, start, at, new = value
                found[kind] = found.get(kind, 0) + 1
                out += text[done:start], new
                done = at
            else:
                # No valid value begins here, but one may begin at the next group.
                space = text.find(" ", match.start() + 1, match.end())
                at = match.end() if space < 0 else space + 1
        return "".join([*out, text[done:]])

    def _value_at(self, text: str, at: int) -> tuple[str, int, int, str] | None:
        """Kind, start, end and pseudonym of the valid value that is found at a place."""
        for kind, finder in _FINDERS:
            own = finder.match(text, at)
            if not own:
                continue
            start, end = own.span("value" if kind == "secret" else 0)
            while end > start:
                new = getattr(self, kind)(text[start:end])
                if new != text[start:end]:
                    return kind, start, end, new
                end = text.rfind(" ", start, end) if kind in GROUPED else start
        return None


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    text_column: str = "text",
    counts_column: str | None = "n_replaced",
    kinds_column: str | None = "kinds",
) -> DataFrame:
    """``docs`` with the values in its whole texts replaced, all else unchanged.

    Adds the number of replaced values and their kinds (sorted, joined by
    commas, empty if none), unless those column names are null. A null text
    stays null, a text without such values stays as it is. Who has ``key``
    can undo the permutation, so keep it as secret as the texts.
    """
    output = free_name(docs, "replaced_text")
    extra = [
        (counts_column, LongType(), lambda found: sum(found.values())),
        (kinds_column, StringType(), lambda found: ",".join(sorted(found))),
    ]
    extra = [x for x in extra if x[0]]

    def make():
        names = Pseudonyms(key)

        def compute(texts: list[str]) -> list[list]:
            results = [names.replace(t) for t in texts]
            return [[t for t, _ in results], *([f(found) for _, found in results] for _, _, f in extra)]

        return compute

    from pyspark.sql import functions as F

    added = StructType([StructField(output, StringType()), *(StructField(n, t) for n, t, _ in extra)])
    done = map_texts(docs, text_column, make, added)
    text = F.when(F.col(text_column).isNotNull(), F.col(output)).alias(text_column)
    return done.select(*(text if c == text_column else F.col(c) for c in docs.columns), *(n for n, _, _ in extra))
