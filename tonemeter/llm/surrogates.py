"""Keyed surrogates: replace a value by another of the same format, one to one.

A value is read as a pattern (the characters that stay) and positions that change, each with the
alphabet of the character found there. All values of one pattern are numbered, and a keyed Feistel
network permutes the numbers. So equal values get equal surrogates, different ones different
surrogates, and nobody without the key can undo the step.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Sequence
from functools import lru_cache
from hashlib import blake2b

#: Alphabets whose members replace one another: digits, vowels and consonants by script and case.
ALPHABETS = tuple(
    part
    for letters in ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгдежзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
    for part in (letters, letters.upper())
) + (string.digits,)
_ALPHABET_OF = {letter: alphabet for alphabet in ALPHABETS for letter in alphabet}
_HEX = "0123456789abcdef"
#: First and last letter of scripts whose letters are too many for one block of 128.
_LARGE_SCRIPTS = (("一", "龥"), ("가", "힣"))
#: Letters from here on are of a script of their own; accented Latin ones before it stay as they are.
_OTHER_SCRIPTS = 0x370

#: Given names by script and gender. A name is replaced by another of its own list.
GIVEN_NAMES = (
    "Alice Anna Barbara Catherine Charlotte Claire Emily Emma Hannah Isabel Julia Laura Margaret Maria Martha Sarah Sophie Susan".split(),
    "Alexander Andrew Charles Daniel David Edward Frederick George Henry James John Martin Michael Peter Richard Robert Thomas William".split(),
    "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    "Αικατερίνη Άννα Βασιλική Ελένη Μαρία Σοφία".split(),
    "Αλέξανδρος Βασίλης Γιάννης Δημήτρης Κώστας Νίκος".split(),
)
_LIST_OF = {name: names for names in GIVEN_NAMES for name in names}


def _permuted(number: int, size: int, key: bytes, pattern: str) -> int:
    """A keyed permutation of 0 .. size - 1: a Feistel network, repeated until the result is in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = number >> half, number & mask
        for turn in range(6):
            seed = f"{turn}|{right}|{pattern}".encode()
            digest = blake2b(seed, key=key, digest_size=min(64, half // 8 + 8)).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        number = left << half | right
        if number < size:
            return number


def replace_positions(value: str, alphabets: Sequence[str | None], key: bytes, kind: str) -> str:
    """Permute the characters of ``value`` that have an alphabet; the others stay."""
    number, size = 0, 1
    for letter, alphabet in zip(value, alphabets, strict=True):
        if alphabet:
            number, size = number * len(alphabet) + alphabet.index(letter), size * len(alphabet)
    if size == 1:
        return value
    pattern = kind + "".join(alphabet[0] + "*" if alphabet else letter for letter, alphabet in zip(value, alphabets, strict=True))
    number = _permuted(number, size, key, pattern)
    letters = []
    for letter, alphabet in zip(reversed(value), reversed(alphabets), strict=True):
        if alphabet:
            number, place = divmod(number, len(alphabet))
            letter = alphabet[place]
        letters.append(letter)
    return "".join(reversed(letters))


@lru_cache(maxsize=1000)
def _alphabet(letter: str) -> str | None:
    """The characters that may stand for a letter: of a script without an alphabet above, all of its kind and block."""
    if letter in _ALPHABET_OF or ord(letter) < _OTHER_SCRIPTS or not letter.isalpha():
        return _ALPHABET_OF.get(letter)
    for first, last in _LARGE_SCRIPTS:
        if first <= letter <= last:
            return _range(ord(first), ord(last) + 1)
    block, kind = ord(letter) // 128 * 128, unicodedata.category(letter)
    return "".join(c for c in map(chr, range(block, block + 128)) if unicodedata.category(c) == kind)


@lru_cache(maxsize=4)
def _range(first: int, stop: int) -> str:
    return "".join(map(chr, range(first, stop)))


def _by_letter(value: str, start: int = 0, stop: int | None = None) -> list[str | None]:
    stop = len(value) if stop is None else stop
    return [_alphabet(letter) if start <= place < stop else None for place, letter in enumerate(value)]


def _check_digit(digits: str) -> int:
    """The digit that makes a card number valid after ``digits``."""
    doubled = [int(d) * (2 - place % 2) for place, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def is_card_number(value: str) -> bool:
    """True if the last digit fits the others, as in every real card number."""
    digits = "".join(filter(str.isdigit, value))
    return _check_digit(digits[:-1]) == int(digits[-1])


def _card(value: str, key: bytes) -> str:
    """Issuer digit and separators stay; the last digit fits again."""
    changed = replace_positions(value, _by_letter(value, 1, len(value) - 1), key, "card")[:-1]
    return changed + str(_check_digit("".join(filter(str.isdigit, changed))))


def _address(value: str, key: bytes) -> str:
    """Each part of a network address stays between 1 and 254, as far as it was."""
    parts = [int(part) for part in value.split(".")]
    free = [part for part in parts if 0 < part < 255]
    number = 0
    for part in free:
        number = number * 254 + part - 1
    number = _permuted(number, 254 ** len(free), key, "ip" + ",".join("*" if 0 < p < 255 else str(p) for p in parts)) if free else 0
    for place in reversed(range(4)):
        if 0 < parts[place] < 255:
            number, rest = divmod(number, 254)
            parts[place] = rest + 1
    return ".".join(map(str, parts))


def _email(value: str, key: bytes) -> str:
    """Dots, top-level domain and the reserved example domains stay."""
    lowered = value.lower()
    stop = next((len(value) - len(end) for end in (".example.com", ".example.net", ".example.org") if lowered.endswith(end)), value.rindex("."))
    return replace_positions(value, _by_letter(value, 0, stop), key, "email")


def _phone(value: str, key: bytes) -> str:
    """The country code stays, and so does the exchange 555, which has no real subscribers."""
    start = next((i for i, c in enumerate(value) if c in " (.-"), 0) if value[0] == "+" else 0
    alphabets = _by_letter(value, start)
    if (fictional := value.find("555", start)) > 0:
        alphabets[fictional : fictional + 3] = [None] * 3
    return replace_positions(value, alphabets, key, "phone")


def _secret(value: str, key: bytes) -> str:
    for digits in (_HEX, _HEX.upper()):
        if all(letter in digits for letter in value):
            return replace_positions(value, [digits] * len(value), key, "hex")
    return replace_positions(value, _by_letter(value, 4 if value.startswith("AKIA") else 0), key, "secret")


def _given_name(value: str, key: bytes) -> str:
    """Another name of the same script and gender: the next one in a keyed order of the list, so never the name itself."""
    names = _LIST_OF[value]
    order = sorted(names, key=lambda name: _permuted(names.index(name), len(names), key, "given" + names[0]))
    return order[(order.index(value) + 1) % len(order)]


def _surname(value: str, key: bytes) -> str:
    """Script, length, capitals and hyphens stay; vowels replace vowels."""
    return replace_positions(value, _by_letter(value), key, "surname")


def is_account_number(value: str) -> bool:
    """True if an international account number's check digits fit."""
    letters = value.replace(" ", "")
    return _account_rest(letters[4:] + letters[:4]) == 1


def _account_rest(letters: str) -> int:
    return int("".join(str(int(c, 36)) for c in letters)) % 97


def _account(value: str, key: bytes) -> str:
    """Country and spaces stay; the check digits fit again."""
    changed = replace_positions(value, _by_letter(value, 4), key, "account")
    letters = changed.replace(" ", "")
    return f"{changed[:2]}{98 - _account_rest(letters[4:] + letters[:2] + '00'):02d}{changed[4:]}"


def _long_address(value: str, key: bytes) -> str:
    """Colons stay; hexadecimal digits replace one another."""
    digits = _HEX.upper() if any(c in "ABCDEF" for c in value) else _HEX
    value = value.upper() if digits is not _HEX else value
    return replace_positions(value, [digits if c != ":" else None for c in value], key, "ipv6")


def longer_surrogate(kind: str, value: str, key: bytes, more: int) -> str:
    """A surrogate from a wider format, for when the usual one has no free value left: it has ``more`` characters more."""
    if kind == "ip":
        return _address(".".join(part if 0 < int(part) < 255 else "1" for part in value.split(".")), key)
    if kind == "email":
        return surrogate(kind, "a" * more + value, key)
    return surrogate(kind, value if kind in ("card", "account", "ipv6") else value + value[-1] * more, key)


_KINDS = {"account": _account, "ipv6": _long_address, "given": _given_name, "surname": _surname, "card": _card, "ip": _address, "email": _email, "phone": _phone, "secret": _secret}


@lru_cache(maxsize=10_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """The surrogate of a value of the given kind."""
    return _KINDS[kind](value, key)
