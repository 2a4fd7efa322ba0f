"""Replaces personal data by pseudonyms of the same format.

A keyed Feistel network permutes all values of a format among themselves: a card number
becomes another valid card number, a date another date. The same value gets the same
pseudonym in every document, so records stay linked, and only the key leads back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import with_fields

ROUNDS = 8
DIGITS, HEX, LETTERS = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

LONGEST_PART = 128  # characters that are permuted as one number

#: What to look for, one alternative for each kind. Numbers don't begin or end inside a longer one.
PATTERN = re.compile(r"""
    (?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})
  | (?P<secret>(?i:\b(?:token|secret|password|api[_-]?key|access[_-]?key)\b["']?\s*[:=]\s*)["']?[A-Za-z0-9+/_-]{16,})
  | (?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))
  | (?P<date>(?<![\w-])\d{4}-\d\d-\d\d(?![\w-]) | (?<![\w/.])\d{1,2}[/.]\d{1,2}[/.]\d{4}(?![\w/]))
  | (?P<iban>\b[A-Z]{2}\d\d(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b)
  | (?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
  | (?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ ]?\d{3,4}[ .-]\d{3,4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)
      | (?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w))
  | (?P<number>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w]|-\d))
""", re.VERBOSE)
LIKELY = re.compile(r"[@\d]|(?i:password|secret|token|api[_-]?key|access[_-]?key)")


class Feistel:
    """Keyed permutations of range(size), a different one for each ``kind``."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def permute(self, value: int, size: int, kind: str, back: bool = False) -> int:
        """Alternating Feistel rounds on a pair of numbers; results beyond the range are
        permuted again until one falls inside, which keeps it a permutation."""
        if size < 2:
            return value
        side = 1
        while side * side < size:
            side *= 2
        while True:
            left, right = divmod(value, side)
            for n in reversed(range(ROUNDS)) if back else range(ROUNDS):
                if back:
                    left, right = (right - self.noise(left, n, kind, size, side)) % side, left
                else:
                    left, right = right, (left + self.noise(right, n, kind, size, side)) % side
            value = left * side + right
            if value < size:
                return value

    def noise(self, value: int, n: int, kind: str, size: int, side: int) -> int:
        """A number that covers all of a half, however long it is."""
        half = side.bit_length() // 8 + 1
        text = self.key + f"{kind}|{size:x}|{n}|".encode() + value.to_bytes(half, "big")
        return int.from_bytes(hashlib.shake_256(text).digest(half + 8), "big")


def luhn_digit(digits: str) -> str:
    """The check digit to append to ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_valid(text: str) -> bool:
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


class Pseudonymiser:
    def __init__(self, key: str):
        self.feistel = Feistel(key)

    def symbols(self, text: str, alphabet: str, kind: str, back: bool) -> str:
        """Permutes the strings of this length over ``alphabet``; long ones part by part."""
        if len(text) > LONGEST_PART:
            return "".join(self.symbols(text[at:at + LONGEST_PART], alphabet, f"{kind} {at}", back)
                           for at in range(0, len(text), LONGEST_PART))
        base, value = len(alphabet), 0
        for char in text:
            value = value * base + alphabet.index(char)
        value = self.feistel.permute(value, base ** len(text), kind, back)
        return "".join(alphabet[value // base ** k % base] for k in reversed(range(len(text))))

    def characters(self, text: str, kind: str, back: bool) -> str:
        """Permutes the digits among themselves and the letters, too; case and marks stay."""
        new = {}
        for name, alphabet in (("digits", DIGITS), ("letters", LETTERS)):
            at = [k for k, c in enumerate(text) if c.lower() in alphabet]
            changed = self.symbols("".join(text[k].lower() for k in at), alphabet, f"{kind} {name}", back)
            new.update(zip(at, changed, strict=True))
        return "".join((new[k].upper() if c.isupper() else new[k]) if k in new else c for k, c in enumerate(text))

    def email(self, text: str, back: bool) -> str:
        name, domain = text.rsplit("@", 1)
        host, end = domain.rsplit(".", 1)
        return f"{self.characters(name, 'name', back)}@{self.characters(host, 'host', back)}.{end}"

    def secret(self, text: str, back: bool) -> str:
        at = re.search(r"[A-Za-z0-9+/_-]+$", text).start()
        value = text[at:]
        for alphabet in (HEX, HEX.upper()):
            if all(c in alphabet for c in value):
                return text[:at] + self.symbols(value, alphabet, "secret", back)
        return text[:at] + self.characters(value, "secret", back)

    def ip(self, text: str, back: bool) -> str | None:
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        value = self.feistel.permute(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip", back)
        return ".".join(map(str, value.to_bytes(4, "big")))

    def date(self, text: str, back: bool) -> str | None:
        parts = re.split(r"[-/.]", text)
        mark = text[len(parts[0])]
        try:  # the day is first unless that can't be
            orders = [(0, 1, 2)] if mark == "-" else [(2, 1, 0), (2, 0, 1)]
            day, order = next((date(*(int(parts[k]) for k in o)), o) for o in orders if int(parts[o[1]]) <= 12)
        except (ValueError, StopIteration):
            return None
        if not FIRST_DAY <= day.toordinal() <= LAST_DAY:
            return None
        # Days up to the 12th stay among themselves, so that every spelling of a day can be read in
        # its own order again and all of them get the same new day
        value = day.toordinal() - FIRST_DAY
        while True:
            value = self.feistel.permute(value, LAST_DAY - FIRST_DAY + 1, "date", back)
            new = date.fromordinal(FIRST_DAY + value)
            if (new.day > 12) == (day.day > 12):
                break
        fields = {order[0]: new.year, order[1]: new.month, order[2]: new.day}
        return mark.join(f"{fields[k]:0{4 if k == order[0] else 2}d}" for k in range(3))

    def number(self, text: str, back: bool) -> str:
        """Card numbers (with a right check digit) stay valid; others never become valid ones."""
        digits = re.sub(r"\D", "", text)
        card = luhn_digit(digits[:-1]) == digits[-1]
        new = digits
        while True:
            if card:
                new = self.symbols(new[:-1], DIGITS, "card", back)
                new += luhn_digit(new)
                break
            new = self.symbols(new, DIGITS, "number", back)
            if luhn_digit(new[:-1]) != new[-1]:
                break
        return self.refill(text, new)

    def iban(self, text: str, back: bool) -> str | None:
        """Replaces the longest valid number that ``text`` starts with; words in capitals may follow."""
        ends = [len(text), *(k for k in reversed(range(len(text))) if text[k] == " ")]
        end = next((e for e in ends if iban_valid(text[:e])), None)
        if end is None:
            return None
        new = text[:end]
        while True:
            plain = new.replace(" ", "")
            account = self.characters(plain[4:], "iban", back)
            remainder = int("".join(str(int(c, 36)) for c in account + plain[:2] + "00")) % 97
            new = self.refill(new, f"{plain[:2]}{98 - remainder:02d}{account}")
            if not any(iban_valid(new + text[end:e]) for e in ends if e > end):  # else it would be read as longer
                return new + text[end:]

    @staticmethod
    def refill(text: str, characters: str) -> str:
        """Puts characters in the places of the letters and digits of ``text``."""
        left = iter(characters)
        return "".join(next(left) if c.isalnum() else c for c in text)

    def digits(self, kind: str) -> Callable[[str, bool], str]:
        return lambda text, back: self.refill(text, self.symbols(re.sub(r"\D", "", text), DIGITS, kind, back))

    def replace(self, text: str, back: bool = False) -> tuple[str, dict[str, int]]:
        """The text with pseudonyms, and how many there are of each kind. ``back`` restores
        the values of a text that was treated with the same key."""
        counts: dict[str, int] = {}
        if not LIKELY.search(text):
            return text, counts

        def new(match: re.Match) -> str:
            kind = match.lastgroup
            method = self.digits(kind) if kind in ("ssn", "phone") else getattr(self, kind)
            value = method(match[0], back)
            if value is None:  # has the form but fails the validation
                return match[0]
            counts[kind] = counts.get(kind, 0) + 1
            return value

        return PATTERN.sub(new, text), counts


def pseudonymise(docs: DataFrame, key: str, restore: bool = False) -> DataFrame:
    """Replaces e-mail addresses, secrets, IP addresses, dates, IBANs, social security, phone
    and card or other long numbers in the whole of every ``text``.

    Returns the input's rows and columns with the new text and ``replaced``, the number of
    values by kind (empty if there are none). Null texts stay null. IP addresses, dates and
    IBANs that fail their validation stay as they are. With ``restore`` and the same key, the
    original values come back. An input column named replaced is replaced.
    """

    @F.pandas_udf("text string, replaced map<string,int>")
    def change(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = Pseudonymiser(key)
        for texts in batches:
            done = [(None, {}) if t is None else names.replace(t, restore) for t in texts]
            yield pd.DataFrame({"text": [t for t, _ in done], "replaced": [c for _, c in done]})

    return with_fields(docs, change.asNondeterministic()(F.col("text").cast("string")), ["text", "replaced"])
