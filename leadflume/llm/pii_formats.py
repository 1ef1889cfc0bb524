"""PII formats: detection patterns, validation and format-preserving permutation for each PII type."""

import ipaddress
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from leadflume.llm.feistel import Cipher

# Month names by language.
MONTHS = {
    "en": "january february march april may june july august september october november december".split(),
    "fr": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split(),
    "de": "januar februar märz april mai juni juli august september oktober november dezember".split(),
    "es": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split(),
}
SHORT_MONTHS = {month[:3]: number for number, month in enumerate(MONTHS["en"], 1)} | {
    "sept": 9
}
MONTH_NUMBERS = {
    month: number
    for months in MONTHS.values()
    for number, month in enumerate(months, 1)
} | SHORT_MONTHS
DATE_ORDINAL_RANGE = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

# Valid IPv4 octet values by digit count.
OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial values of a US Social Security number.
SSN_FIELD_DOMAINS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10000),
)
# Valid area code, exchange and line values of a North American phone number.
PHONE_FIELD_DOMAINS = (range(200, 1000), range(200, 1000), range(10000))

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}
IBAN_LENGTHS = {
    country: length
    for length, countries in IBAN_COUNTRIES.items()
    for country in countries.split()
}

# Typographic variants of the space and hyphen: tabs, fixed and thin spaces, short dashes and the minus sign.
TYPESET_SPACES = re.compile(r"[\t\u00a0\u2000-\u200a\u202f]")
TYPESET_DASHES = re.compile(r"[\u2010-\u2013\u2212]")

# Do not match inside a longer word or number.
LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9][.-])"
RIGHT_BOUNDARY = r"(?![0-9A-Za-z])(?![.-][0-9])"
# Strictly validated values may be joined to others by a dash, but must not match inside a decimal number.
LOOSELY_BEFORE = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
LOOSELY_AFTER = r"(?!\.?[0-9])"
NO_COUNTRY_CODE_LOOKBEHIND = r"(?<!\+[0-9] )(?<!\+[0-9]{2} )(?<!\+[0-9]{3} )"

# Credentials follow a key name. Colons also occur in prose, so a value after one must be quoted or contain a digit.
PASSWORD_NAME = "(?i:password|passwd|passphrase|pwd)"
SECRET_NAME = rf"""(?:{PASSWORD_NAME}|(?i:secret|token|(?:api|access|secret|private)[_-]?key))["']?\s*+"""
ASSIGNMENT_OPERATOR = r"(?:=>|:=|[=:])\s*+"
ASSIGNMENT_PREFIX = r"""(?:(?:=>|:?=)\s*+["']?|:\s*+(?:["']|(?=[^\s"':0-9]*+[0-9])))"""
# A quote is part of an unquoted credential if a word character follows it, unless it opens another key's value.
SECRET_CHAR = r"""(?:[^\s"']|(?<![=:>\s])["'](?=\w))"""
# API key prefixes of common services. Prefixes that also occur in ordinary text require a digit in the token.
KEY_PREFIX = r"\b(?:AKIA|AIza|gh[oprsu]_|github_pat_|[sr]k_(?:live|test)_|xox[abp]-)"
GENERIC_TOKEN_PREFIX = r"(?<![\w.~+/-])(?:sk-|glpat-|eyJ|(?i:bearer|authorization: basic) )(?=[A-Za-z_.~+/-]*+[0-9])"

# Unformatted nine- or ten-digit numbers are ambiguous, so they only match after an identifying label.
SSN_LABEL = r"\b(?i:ssn|social security(?: number| no)?)[ .:#=]{1,4}"
PHONE_LABEL = r"\b(?i:tel|(?:tele)?phone|mobile|fax)(?i: number| no)?[ .:#=]{1,4}"

IBAN = r"[A-Za-z]{2}[0-9]{2}(?:[ -]?[0-9A-Za-z]){11,30}"
PRINTED_IBAN = re.compile("(?:[0-9A-Z]{4} ?)+[0-9A-Z]{1,4}")
NORTH_AMERICAN_PHONE = r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\)[ .-]?[0-9]{3}[ .-]?|[0-9]{3}[ ./-][0-9]{3}[ .-])[0-9]{4}|\+1[0-9]{10}"
INTERNATIONAL_PHONE = (
    r"(?:\+|(?<![0-9] )00(?=[0-9]{1,3} ))[1-9](?:[ ./()-]{0,2}[0-9]){7,14}"
)
PHONE_RIGHT_BOUNDARY = rf"(?:{RIGHT_BOUNDARY}|(?=(?:x|ext\.?) ?[0-9]))"

YEAR = r"(?P<year>[0-9]{4})"
MONTH = r"(?P<month>[0-9]{1,2})"
DAY = r"(?P<day>[0-9]{1,2})"
MONTH_NAME = rf"(?P<month>(?ai:{'|'.join([*MONTHS['en'], *SHORT_MONTHS])}))"
ORDINAL_DAY = rf"{DAY}(?P<suffix>st|nd|rd|th|ST|ND|RD|TH)?"
# Logs and forms use an abbreviated month and a two-digit day.
FIXED_MONTH = rf"(?P<fixed>)(?P<month>(?ai:{'|'.join(SHORT_MONTHS)}))"
FIXED_DAY = r"(?P<day>[0-9]{2})"


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. `pattern` captures candidates in its `value` group; `permute` returns None for invalid ones.

    `lengths` gives the prefix lengths of a candidate to try, since some patterns also capture trailing words.
    """

    kind: str
    pattern: re.Pattern
    permute: Callable[[str, Cipher], str | None]
    lengths: Callable[[str], Iterable[int]]


def normalize_separators(text: str) -> str:
    """Replace typographic spaces and dashes with plain spaces and hyphens, preserving character offsets."""
    return TYPESET_DASHES.sub("-", TYPESET_SPACES.sub(" ", text))


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit for `digits`."""
    total = sum(
        sum(divmod(int(digit) * (2 - index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return str(-total % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(character, 36)) for character in account + country) + '00') % 97:02}"


def _strip_separators(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_separators(characters: Iterable[str], template: str) -> str:
    """Join `characters`, inserting the separators of `template` at their original positions."""
    remaining = iter(characters)
    return "".join(
        next(remaining) if character.isalnum() else character for character in template
    )


def _permute_fields(
    tweak: str, digits: str, domains: tuple, cipher: Cipher
) -> str | None:
    """Permute fixed-width numeric fields, or return None if any field is outside its domain."""
    widths = [len(str(domain[-1])) for domain in domains]
    values = [
        int(digits[sum(widths[:index]) :][:width]) for index, width in enumerate(widths)
    ]
    if not all(value in domain for value, domain in zip(values, domains)):
        return None
    return "".join(
        str(value).zfill(width)
        for value, width in zip(cipher.choices(tweak, values, domains), widths)
    )


def _permute_email(value: str, cipher: Cipher) -> str:
    user, _, domain = value.partition("@")
    host, _, tld = domain.rpartition(".")
    return f"{cipher.characters('user', user)}@{cipher.characters('host', host)}.{tld}"


def _permute_secret(value: str, cipher: Cipher) -> str | None:
    return cipher.characters("secret", value) if _strip_separators(value) else None


def _permute_iban(value: str, cipher: Cipher) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = _strip_separators(value[4:])
    if len(account) < 11 or iban_check_digits(country, account) != check_digits:
        return None
    account = cipher.characters(f"iban {country.upper()}", account)
    return _restore_separators(
        country + iban_check_digits(country, account) + account, value
    )


def _candidate_iban_lengths(candidate: str) -> list[int]:
    """Return word-aligned prefix lengths to try: the country's IBAN length first, then any in IBAN print format."""
    word_ends = [word.end() for word in re.finditer("[^ -]+", candidate)]
    expected_ends = [
        end
        for end in word_ends
        if len(_strip_separators(candidate[:end]))
        == IBAN_LENGTHS.get(candidate[:2].upper())
    ]
    return expected_ends + [
        end for end in reversed(word_ends) if PRINTED_IBAN.fullmatch(candidate, 0, end)
    ]


def _permute_card(value: str, cipher: Cipher) -> str | None:
    digits = _strip_separators(value)
    if luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + cipher.characters(f"card {digits[0]}", digits[1:-1])
    return _restore_separators(payload + luhn_check_digit(payload), value)


def _permute_ssn(value: str, cipher: Cipher) -> str | None:
    digits = _permute_fields("ssn", _strip_separators(value), SSN_FIELD_DOMAINS, cipher)
    return digits and _restore_separators(digits, value)


def _permute_north_american_phone(value: str, cipher: Cipher) -> str | None:
    digits = _strip_separators(value)
    national_number = _permute_fields(
        "phone", digits[-10:], PHONE_FIELD_DOMAINS, cipher
    )
    return national_number and _restore_separators(
        digits[:-10] + national_number, value
    )


def _permute_international_phone(value: str, cipher: Cipher) -> str:
    """Permute all but the first two digits, preserving the world region.

    Cycle-walk past North American numbers, which have their own permutation.
    """
    while True:
        digits = _strip_separators(value)
        value = _restore_separators(
            digits[:2] + cipher.characters(f"phone {digits[:2]}", digits[2:]), value
        )
        if not re.fullmatch("1[2-9]..[2-9].{6}", _strip_separators(value)):
            return value


def _permute_phone(value: str, cipher: Cipher) -> str | None:
    if re.match("00[1-9]", value):
        return "00" + _permute_phone(f"+{value[2:]}", cipher)[1:]
    if value.startswith("+") and not re.fullmatch(
        "1[2-9]..[2-9].{6}", _strip_separators(value)
    ):
        return _permute_international_phone(value, cipher)
    return _permute_north_american_phone(value, cipher)


def _permute_ipv6_address(value: str, cipher: Cipher) -> str | None:
    """Permute within character classes and preserve leading zeros, so equivalent notations share one pseudonym."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    domains, is_leading = [], True
    for character in value:
        alphabets = (
            "123456789" if is_leading else "0123456789",
            "abcdef",
            "ABCDEF",
            character,
        )
        domains.append(
            next(alphabet for alphabet in alphabets if character in alphabet)
        )
        is_leading = character == ":" or (is_leading and character == "0")
    return (
        "".join(cipher.choices("ip", value, domains))
        if any(map(str.isdigit, value))
        else None
    )


def _permute_ip_address(value: str, cipher: Cipher) -> str | None:
    if ":" in value:
        return _permute_ipv6_address(value, cipher)
    octets = value.split(".")
    numbers = list(map(int, octets))
    if max(numbers) > 255:
        return None
    permuted = cipher.choices(
        "ip", numbers, [OCTET_RANGES[len(str(number))] for number in numbers]
    )
    return ".".join(
        str(number).zfill(len(octet)) for number, octet in zip(permuted, octets)
    )


def _permute_date(
    layouts: Mapping[re.Pattern, str], value: str, cipher: Cipher
) -> str | None:
    """Permute a date, using the format and language of the first layout that parses `value` as a valid date.

    Cycle-walk until the result resolves to the same layout. This avoids collisions: a date that only a later layout
    parses, such as 25/12/2020, maps to another such date.
    """
    parsed = _parse_date(layouts, value)
    if parsed is None:
        return None
    match, ordinal = parsed
    while True:
        (ordinal,) = cipher.choices("date", [ordinal], [DATE_ORDINAL_RANGE])
        rendered = _render_date(
            date.fromordinal(ordinal), match, value, MONTHS[layouts[match.re]]
        )
        if _parse_date(layouts, rendered)[0].re is match.re:
            return rendered


def _parse_date(
    layouts: Iterable[re.Pattern], value: str
) -> tuple[re.Match, int] | None:
    normalized = normalize_separators(value)
    for match in filter(None, (layout.fullmatch(normalized) for layout in layouts)):
        month = MONTH_NUMBERS.get(match["month"].lower()) or int(match["month"])
        try:
            ordinal = date(int(match["year"]), month, int(match["day"])).toordinal()
        except ValueError:
            continue
        if ordinal in DATE_ORDINAL_RANGE:
            return match, ordinal
    return None


def _render_date(new_date: date, match: re.Match, text: str, months: list[str]) -> str:
    """Replace the date fields that `match` captured in `text` with those of `new_date`, preserving the format."""
    month = match["month"]
    is_fixed = "fixed" in match.groupdict()
    if month.isdigit():
        width = min(len(month), len(match["day"]))
        new_month = str(new_date.month).zfill(width)
    else:
        width = 2 if is_fixed or match["day"].startswith("0") else 1
        name = months[new_date.month - 1][
            : None if month.lower() in months and not is_fixed else 3
        ]
        new_month = (
            name.upper()
            if month.isupper()
            else name if month.islower() else name.title()
        )
    suffix = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}.get(
        new_date.day, "th"
    )
    values = {
        "year": str(new_date.year),
        "month": new_month,
        "day": str(new_date.day).zfill(width),
        "suffix": suffix,
    }
    for name in sorted(
        (name for name, captured in match.groupdict().items() if captured),
        key=match.start,
        reverse=True,
    ):
        value = values[name].upper() if match[name].isupper() else values[name]
        text = text[: match.start(name)] + value + text[match.end(name) :]
    return text


def _full_length(candidate: str) -> list[int]:
    return [len(candidate)]


def _make_format(
    kind: str,
    value: str,
    permute: Callable,
    before: str = LEFT_BOUNDARY,
    after: str = RIGHT_BOUNDARY,
    lengths: Callable = _full_length,
) -> PiiFormat:
    return PiiFormat(
        kind, re.compile(f"{before}(?P<value>{value}){after}"), permute, lengths
    )


def _make_secret_format(before: str, value: str, after: str = "") -> PiiFormat:
    return _make_format("secret", value, _permute_secret, before, after)


def _make_date_format(**patterns_by_language: list[str]) -> PiiFormat:
    layouts = {
        re.compile(pattern): language
        for language, patterns in patterns_by_language.items()
        for pattern in patterns
    }
    non_capturing_pattern = "|".join(
        re.sub(r"\?P<\w+>", "?:", layout.pattern) for layout in layouts
    )
    return _make_format(
        "date",
        non_capturing_pattern,
        partial(_permute_date, layouts),
        LOOSELY_BEFORE,
        LOOSELY_AFTER,
    )


def _month_pattern(language: str) -> str:
    return f"(?P<month>{'|'.join(f'{name}|{name.title()}|{name.upper()}' for name in MONTHS[language])})"


def _make_card_format(*group_widths: str) -> PiiFormat:
    value = "(?:[ .-]|  | - )".join(f"[0-9]{{{width}}}" for width in group_widths)
    return _make_format("card", value, _permute_card, "(?<![0-9A-Za-z])", "(?![0-9])")


# Ordered by priority: when matches overlap, the format listed first takes precedence.
PII_FORMATS = (
    _make_secret_format(
        rf"""{SECRET_NAME}{ASSIGNMENT_OPERATOR}(["'])""",
        r"(?:\\.|(?!\1).)++",
        r"(?=\1)",
    ),
    _make_secret_format(SECRET_NAME + ASSIGNMENT_PREFIX, SECRET_CHAR + "{6,}+"),
    _make_secret_format(PASSWORD_NAME + "=", SECRET_CHAR + "++"),
    _make_secret_format(KEY_PREFIX, "[0-9A-Za-z_-]{16,}"),
    _make_secret_format(GENERIC_TOKEN_PREFIX, "[0-9A-Za-z_.~+/-]{15,}[0-9A-Za-z]"),
    _make_secret_format(r"://[^\s:/@]*+:", r"""[^\s/?#"']+""", "(?=@)"),
    _make_format(
        "email",
        r"[\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,}",
        _permute_email,
        r"(?<![\w.%+-])",
        "",
    ),
    _make_format(
        "iban",
        IBAN,
        _permute_iban,
        "(?<![0-9A-Za-z])",
        "(?![0-9A-Za-z])",
        _candidate_iban_lengths,
    ),
    _make_format(
        "ip_address",
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
        _permute_ip_address,
        LOOSELY_BEFORE,
        LOOSELY_AFTER,
    ),
    _make_format(
        "ip_address",
        r"(?ai:[0-9a-f]{4}(?:::?[0-9a-f]{1,4}){1,7}(?:::)?)",
        _permute_ip_address,
        r"(?<!\w)",
        r"(?!\w)",
    ),
    _make_format(
        "phone",
        NORTH_AMERICAN_PHONE,
        _permute_north_american_phone,
        LEFT_BOUNDARY + NO_COUNTRY_CODE_LOOKBEHIND,
        PHONE_RIGHT_BOUNDARY,
    ),
    _make_format(
        "phone",
        "1?[0-9]{10}",
        _permute_north_american_phone,
        PHONE_LABEL,
        PHONE_RIGHT_BOUNDARY,
    ),
    _make_format("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", _permute_ssn),
    _make_format("ssn", "[0-9]{3}[ .]?[0-9]{2}[ .]?[0-9]{4}", _permute_ssn, SSN_LABEL),
    _make_date_format(
        en=[
            rf"{YEAR}[-/.]{MONTH}[-/.]{DAY}",
            rf"{MONTH}[-/]{DAY}[-/]{YEAR}",
            rf"{DAY}[-/.]{MONTH}[-/.]{YEAR}",
            rf"{MONTH_NAME}\.? {ORDINAL_DAY}(?:, ?| ){YEAR}",
            rf"{ORDINAL_DAY}(?: of |[ -]){MONTH_NAME}[.,]?[ -]{YEAR}",
            rf"{FIXED_DAY}/?{FIXED_MONTH}/?{YEAR}",
            rf"{YEAR}[-/]{FIXED_MONTH}[-/]{FIXED_DAY}",
        ],
        fr=[rf"{DAY} {_month_pattern('fr')} {YEAR}"],
        de=[rf"{DAY}\. ?{_month_pattern('de')} {YEAR}"],
        es=[rf"{DAY} de {_month_pattern('es')} del? {YEAR}"],
    ),
    _make_format(
        "phone", INTERNATIONAL_PHONE, _permute_phone, after=PHONE_RIGHT_BOUNDARY
    ),
    _make_format(
        "card",
        "[0-9]{13,19}",
        _permute_card,
        LOOSELY_BEFORE,
        rf"(?![A-Za-z]){LOOSELY_AFTER}",
    ),
    _make_card_format("4", "4", "4", "4"),
    _make_card_format("4", "4", "4", "4", "3"),
    _make_card_format("4", "6", "4,5"),
    _make_card_format("4", "4", "4", "3"),
)
