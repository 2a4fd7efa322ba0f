"""Pseudonyms of odd and long values. All personal data and secrets are made up for the tests."""

import random
import time
from datetime import date, timedelta

from starmart.llm.pseudonyms import Feistel, Pseudonymiser

NAMES = Pseudonymiser("key")


def there_and_back(text):
    new, counts = NAMES.replace(text)
    assert NAMES.replace(new, back=True)[0] == text
    return new, counts


def test_permutations_are_complete():
    for size in (1, 2, 7, 100, 1000):
        assert sorted(Feistel("k").permute(v, size, "x") for v in range(size)) == list(range(size))


def test_long_secrets_change_everywhere():
    random.seed(1)
    for length in (150, 3100, 20_000):
        secret = "".join(random.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(length))
        new, counts = there_and_back(f"token = {secret}")
        same = sum(a == b for a, b in zip(secret, new.removeprefix("token = "), strict=True))
        assert counts == {"secret": 1} and same < 0.13 * length
    name = "n" * 3700
    new, counts = there_and_back(f"write to {name}@example.org")
    assert counts == {"email": 1} and name not in new


def test_iban_before_words_in_capitals():
    for text in ("BE68 5390 0754 7034 BIC GKCCBEBB", "BE68 5390 0754 7034", "DE89370400440532013000 BANK AG",
                 "GB29 NWBK 6016 1331 9268 19 SWIFT CODE"):
        new, counts = there_and_back(f"Pay to {text} today")
        assert counts == {"iban": 1} and text[5:14] not in new
    assert NAMES.replace("BE69 5390 0754 7034")[1].get("iban") is None  # wrong check digits


def test_a_day_has_one_pseudonym_in_every_spelling():
    for k in range(1461):
        day = date(1979, 1, 1) + timedelta(k)
        iso, _ = there_and_back(f"{day:%Y-%m-%d}")
        spelt, _ = there_and_back(f"{day:%d/%m/%Y}")
        assert spelt == f"{date.fromisoformat(iso):%d/%m/%Y}"
        if day.day > 12:
            american, _ = there_and_back(f"{day:%m/%d/%Y}")
            assert american == f"{date.fromisoformat(iso):%m/%d/%Y}"


def test_long_runs_take_little_time():
    began = time.process_time()
    NAMES.replace("a1" * 100_000)
    assert time.process_time() - began < 2
