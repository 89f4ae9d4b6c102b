"""Detection patterns, validation and format-preserving permutations for each PII format.

Each format function returns the pseudonym for a value, or None if the value is invalid.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from fleetwatt.llm.feistel import Feistel

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

# Valid SSN area numbers (the first three digits).
_SSN_AREAS = [area for area in range(1, 900) if area != 666]

# Characters are replaced within their own class. Hex letters have separate classes so that hex keys remain valid hex.
_LETTER_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_KEY_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)


def card(value: str, cipher: Feistel) -> str | None:
    """Pseudonymise a Luhn-valid payment card number, preserving the first digit, which identifies the network."""
    digits = _extract_digits(value)
    if not 13 <= len(digits) <= 19 or _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_characters(digits[1:-1], cipher, "card")
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def iban(value: str, cipher: Feistel) -> str | None:
    """Pseudonymise an IBAN with valid check digits, preserving the country code."""
    compact = value.replace(" ", "")
    country, account = compact[:2], compact[4:]
    if len(compact) < 15 or _iban_check_digits(country, account) != compact[2:4]:
        return None
    account = _permute_characters(account, cipher, f"iban {country}")
    replacements = iter(country + _iban_check_digits(country, account) + account)
    return re.sub(r"\S", lambda _: next(replacements), value)


def ssn(value: str, cipher: Feistel) -> str | None:
    """Pseudonymise a US Social Security number with valid area, group and serial numbers."""
    domains = [_SSN_AREAS, range(1, 100), range(1, 10_000)]
    fields = _permute_fields(list(map(int, value.split("-"))), domains, cipher, "ssn")
    return fields and "{:03}-{:02}-{:04}".format(*fields)


def ip_address(value: str, cipher: Feistel) -> str | None:
    """Pseudonymise an IPv4 address written without leading zeros."""
    octets = _permute_fields(
        list(map(int, value.split("."))), [range(256)] * 4, cipher, "ip"
    )
    return octets and ".".join(map(str, octets))


def calendar_date(value: str, cipher: Feistel) -> str | None:
    """Pseudonymise a valid yyyy-mm-dd, dd.mm.yyyy or mm/dd/yyyy date. The mapping is the same in all three formats."""
    digits = _extract_digits(value)
    layout = {".": "ddmmyyyy", "/": "mmddyyyy"}.get(value[2], "yyyymmdd")
    try:
        day = date(
            *(
                int(digits[layout.index(field) :][: len(field)])
                for field in ("yyyy", "mm", "dd")
            )
        )
    except ValueError:
        return None
    if not FIRST_DATE <= day <= LAST_DATE:
        return None
    day = FIRST_DATE + timedelta(
        cipher.permute(
            (day - FIRST_DATE).days, (LAST_DATE - FIRST_DATE).days + 1, "date"
        )
    )
    return _replace_digits(
        value,
        day.strftime(
            layout.replace("yyyy", "%Y").replace("mm", "%m").replace("dd", "%d")
        ),
    )


def phone(value: str, cipher: Feistel) -> str | None:
    """Pseudonymise a phone number of 8 to 15 digits. The last ten map the same way with or without a country code."""
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_length = max(len(digits) - 10, value.startswith("+"))
    return _replace_digits(
        value,
        digits[:prefix_length]
        + _permute_characters(digits[prefix_length:], cipher, "phone"),
    )


def email(value: str, cipher: Feistel) -> str:
    """Pseudonymise an email address, preserving the top-level domain. Case variants still differ only in case."""
    prefix, dot, tld = value.rpartition(".")
    lowercased = prefix.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    permuted = _permute_characters(lowercased, cipher, "email")
    case_restored = (
        new.upper() if old in string.ascii_uppercase else new
        for old, new in zip(prefix, permuted, strict=True)
    )
    return "".join(case_restored) + dot + tld


def access_key(value: str, cipher: Feistel) -> str:
    """Pseudonymise an access key, preserving the four-character prefix that identifies its type."""
    return value[:4] + secret(value[4:], cipher)


def secret(value: str, cipher: Feistel) -> str:
    """Pseudonymise a value assigned to a sensitive key such as ``password``."""
    return _permute_characters(value, cipher, "secret", _KEY_CLASSES)


def _bounded_number_pattern(pattern: str) -> str:
    """Wrap a number pattern in lookarounds so it cannot match inside a longer number or at the end of a word."""
    return rf"(?<![0-9A-Za-z])(?<![0-9][-./])({pattern})(?![-./]?[0-9])"


# Each pattern captures the value in group 1. When matches overlap, the format listed first takes precedence.
FORMATS: dict[Callable[[str, Feistel], str | None], str] = {
    secret: r"""(?i:password|passwd|secret|token|api[_-]?key)["']?(?: ?= ?["']?|: ?["'])(?=([^\s"']{8,512}))""",
    email: r"(?<![\w.%+-])([\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24})",
    access_key: r"(?<![0-9A-Za-z])(AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36})",
    iban: r"\b([A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9]{1,3})?))\b",
    ip_address: _bounded_number_pattern(
        r"(?:(?:0|[1-9][0-9]{0,2})\.){3}(?:0|[1-9][0-9]{0,2})"
    ),
    calendar_date: _bounded_number_pattern(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4}"
    ),
    ssn: _bounded_number_pattern(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    phone: _bounded_number_pattern(
        r"(?:\+?1[-. ]|\+1)?(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}"
        r"|\+[1-9](?:[-. ]?\(?[0-9]\)?){6,13}[-. ]?[0-9]"
    ),
    card: _bounded_number_pattern(
        r"[0-9]{13,19}|[0-9]{4}(?:[- ][0-9]{4}){3}|[0-9]{4}[- ][0-9]{6}[- ][0-9]{4,5}"
    ),
}


def _permute_fields(
    fields: Sequence, domains: Sequence[Sequence], cipher: Feistel, tweak: str
) -> list | None:
    """Encode fields as a mixed-radix integer, permute it and decode it. Return None if a field is outside its domain."""
    number = 0
    for field, domain in zip(fields, domains, strict=True):
        if field not in domain:
            return None
        number = number * len(domain) + domain.index(field)
    number = cipher.permute(number, math.prod(map(len, domains)), tweak)
    permuted = []
    for domain in reversed(domains):
        number, index = divmod(number, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _permute_characters(
    value: str,
    cipher: Feistel,
    tweak: str,
    char_classes: Sequence[str] = _LETTER_CLASSES,
) -> str:
    domains = [
        next((char_class for char_class in char_classes if char in char_class), char)
        for char in value
    ]
    return "".join(_permute_fields(value, domains, cipher, tweak))


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: str) -> str:
    replacements = iter(digits)
    return re.sub("[0-9]", lambda _: next(replacements), value)


def _luhn_check_digit(payload: str) -> str:
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - index % 2), 10))
            for index, digit in enumerate(reversed(payload))
        )
        % 10
    )


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"
