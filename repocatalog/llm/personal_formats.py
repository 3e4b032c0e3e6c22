"""PII formats for pseudonymization: how each is detected, validated, parsed and rendered."""

from dataclasses import dataclass
from typing import Any

from repocatalog.functions.sql import Sql, array_of, let, matches, quote

# A number must not be part of a word or a longer dotted number. A date may be followed by a time.
_NUMBER_EDGES = (r"(?=[0-9A-Z+(])(?<!\p{Alnum})(?<!\d\.)", r"(?!(?!T\d)\p{Alnum}|\.\d)")
_SYMBOL = "[0-9A-Za-z]"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# Latin, accented Latin, Greek and Cyrillic. Email letters are replaced within the same alphabet.
_ALPHABETS = (
    "abcdefghijklmnopqrstuvwxyz",
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
# Documented API key prefixes for AWS, Google, GitHub, GitLab, Slack and Stripe.
_ISSUER_PREFIX = (
    r"(?:A[KS]IA(?=[0-9A-Z]{16}(?!\p{Alnum}))|AIza|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-"
    r"|[rs]k_(?:live|test)_)"
)
# IBAN (ISO 13616) country codes, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _interleave(parts: Sql, replacements: Sql) -> Sql:
    """Rejoin a split string, inserting `replacements` between its `parts`."""
    return f"array_join(zip_with({parts}, {replacements}, (gap, fill) -> concat_ws('', gap, fill)), '')"


def _extract_symbols(text: Sql, pattern: str = _SYMBOL) -> Sql:
    return f"regexp_extract_all({text}, '{pattern}', 0)"


def _replace_symbols(symbols: Sql, pattern: str = _SYMBOL) -> Sql:
    """Replace the letters and digits in `value`, preserving its punctuation."""
    return _interleave(f"split(value, '{pattern}')", symbols)


_SYMBOL_ASCII_OFFSET = (
    "ascii(CASE WHEN symbol >= 'a' THEN 'a' WHEN symbol >= 'A' THEN 'A' ELSE '0' END)"
)
_SYMBOL_DIGITS = f"transform({_extract_symbols('value')}, symbol -> ascii(symbol) - {_SYMBOL_ASCII_OFFSET})"
_SYMBOL_RADICES = (
    f"transform({_extract_symbols('value')}, symbol -> if(symbol >= 'A', 26, 10))"
)


def _digits_to_symbols(digits: Sql) -> Sql:
    """Convert digits to symbols matching the character class and case of those in `value`."""
    return f"zip_with({_extract_symbols('value')}, {digits}, (symbol, d) -> char({_SYMBOL_ASCII_OFFSET} + d))"


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII. Formats with the same `kind` share a permutation.

    A candidate matches `prefix`, `body` and `suffix` between the two `edges`, all regexes without
    capturing groups. Only the body is replaced. The SQL expressions reference it as `value`, and
    `written` can also reference the `permuted` digits. By default, letters map to letters and
    digits to digits. Texts are prefiltered on the `telltale` patterns of all formats, so every
    valid candidate must contain a match for its own. `invariant` is an expression over `permuted`
    that must give the same result for the permuted and the original digits.
    """

    kind: str
    body: str
    prefix: str = ""
    suffix: str = ""
    edges: tuple[str, str] = _NUMBER_EDGES
    telltale: str = "[0-9@]"
    is_valid: Sql = "true"
    digits: Sql = _SYMBOL_DIGITS
    radices: Sql = _SYMBOL_RADICES
    written: Sql = _replace_symbols(_digits_to_symbols("permuted"))
    invariant: Sql | None = None

    @property
    def is_number(self) -> bool:
        """Whether a candidate is short and may overlap another starting at a later digit group."""
        return self.edges == _NUMBER_EDGES

    @property
    def shape(self) -> str:
        return f"({self.prefix})({self.body})({self.suffix})"


def _email_format() -> PiiFormat:
    """Build the email format, preserving punctuation, the TLD and letters in unsupported scripts."""
    alphabets = ("0123456789", *_ALPHABETS, *map(str.upper, _ALPHABETS))
    pattern = f"[{''.join(alphabets)}]"
    symbols = _extract_symbols("value", pattern)
    alphabet = (
        f"filter({array_of(alphabets)}, alphabet -> contains(alphabet, symbol))[0]"
    )
    new_symbols = (
        f"zip_with({symbols}, permuted, (symbol, d) -> substr({alphabet}, d + 1, 1))"
    )
    return PiiFormat(
        "email",
        r"[\p{L}\d._%+-]++@[\p{L}\d][\p{L}\d.-]{0,252}",
        suffix=r"\.[A-Za-z]{2,}+",
        edges=(r"(?<![\p{L}\d._%+-])", ""),
        digits=f"transform({symbols}, symbol -> instr({alphabet}, symbol) - 1)",
        radices=f"transform({symbols}, symbol -> length({alphabet}))",
        written=_replace_symbols(new_symbols, pattern),
    )


def _luhn_remainder(digits: Sql) -> Sql:
    terms = f"transform(reverse({digits}), (d, i) -> if(i % 2 = 0, d, 2 * d - if(d > 4, 9, 0)))"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10"


def _payment_card_format() -> PiiFormat:
    """Build the format for Luhn-valid card numbers, preserving the leading network digit."""
    n_inner_digits = f"size({_extract_symbols('value')}) - 2"
    check_digit = f"pmod(-({_luhn_remainder('array_append(head, 0)')}), 10)"
    card_digits = let(
        "head",
        "array_prepend(permuted, int(left(value, 1)))",
        f"array_append(head, {check_digit})",
    )
    return PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        is_valid=f"{_luhn_remainder(_SYMBOL_DIGITS)} = 0",
        digits=f"slice({_SYMBOL_DIGITS}, 2, {n_inner_digits})",
        radices=f"array_repeat(10, {n_inner_digits})",
        written=_replace_symbols(_digits_to_symbols(card_digits)),
    )


def _iban_remainder(iban: Sql) -> Sql:
    rotated = _extract_symbols(f"concat(substr({iban}, 5), left({iban}, 4))")
    step = "(rest * if(symbol >= 'A', 100, 10) + int(conv(symbol, 36, 10))) % 97"
    return f"aggregate({rotated}, 0, (rest, symbol) -> {step})"


def _iban_format() -> PiiFormat:
    """Build the format for IBANs that pass the mod-97 check, preserving the country code."""
    account = f"substr({_replace_symbols(_digits_to_symbols('concat(array(0, 0, 0, 0), permuted)'))}, 5)"
    check_digits = f"format_string('%02d', 98 - {_iban_remainder('draft')})"
    countries = {
        length: codes.replace(" ", "|")
        for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
    }
    patterns = (
        rf"(?:{codes})\d\d(?: ?[0-9A-Z]){{{n - 4}}}" for n, codes in countries.items()
    )
    return PiiFormat(
        "iban",
        rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(patterns)})",
        is_valid=f"{_iban_remainder('value')} = 1",
        digits=f"slice({_SYMBOL_DIGITS}, 5, length(value))",
        radices=f"slice({_SYMBOL_RADICES}, 5, length(value))",
        written=let(
            "draft",
            f"left(value, 2) || '00' || {account}",
            f"overlay(draft, {check_digits}, 3)",
        ),
    )


def _ssn_format() -> PiiFormat:
    """Build the format for valid US SSNs: no part is zero, and the area is not 666 or 9xx."""
    area, group, serial = (f"int(split(value, '-')[{part}])" for part in range(3))
    new_area = "permuted[0] + if(permuted[0] < 665, 1, 2)"
    return PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        is_valid=f"{area} BETWEEN 1 AND 899 AND {area} != 666 AND {group} > 0 AND {serial} > 0",
        digits=f"array({area} - if({area} < 666, 1, 2), {group} - 1, {serial} - 1)",
        radices="array(898, 99, 9999)",
        written=f"format_string('%03d-%02d-%04d', {new_area}, permuted[1] + 1, permuted[2] + 1)",
    )


def _ipv4_format() -> PiiFormat:
    """Build the IPv4 address format, preserving the number of digits in each octet."""
    octets = "split(value, '[.]')"
    octet_min = "array(0, 10, 100)[length(octet) - 1]"
    return PiiFormat(
        "ip",
        r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}",
        is_valid=f"forall({octets}, octet -> int(octet) < 256)",
        digits=f"transform({octets}, octet -> int(octet) - {octet_min})",
        radices=f"transform({octets}, octet -> array(10, 90, 156)[length(octet) - 1])",
        written=f"concat_ws('.', zip_with({octets}, permuted, (octet, d) -> string({octet_min} + d)))",
    )


def _date_format(body: str, date_pattern: str) -> PiiFormat:
    """Build a format for dates from 1900 to 2099, a range of 73,049 (17 * 4,297) days.

    A day of month above 12 stays above 12, since that is the only way to detect day-first order.
    """
    date = f"try_to_date(value, {quote(date_pattern)})"
    new_date = "DATE'1900-01-01' + (permuted[0] + 17 * permuted[1])"
    return PiiFormat(
        "date",
        body,
        is_valid=f"year({date}) BETWEEN 1900 AND 2099",
        digits=let(
            "n", f"datediff({date}, DATE'1900-01-01')", "array(n % 17, int(n DIV 17))"
        ),
        radices="array(17, 4297)",
        written=f"date_format({new_date}, {quote(date_pattern)})",
        invariant=f"day({new_date}) > 12",
    )


def _hex_format(kind: str, body: str, **details: Any) -> PiiFormat:
    """Build a hexadecimal format whose output is uppercase if any input digit is uppercase."""
    hex_string = _replace_symbols("transform(permuted, d -> hex(d))")
    return PiiFormat(
        kind,
        body,
        digits=f"transform({_extract_symbols('value')}, symbol -> int(conv(symbol, 16, 10)))",
        radices=f"array_repeat(16, size({_extract_symbols('value')}))",
        written=f"if({matches('value', '[A-F]')}, {hex_string}, lower({hex_string}))",
        **details,
    )


def _ipv6_format() -> PiiFormat:
    """Build the global IPv6 format (eight groups, or fewer with one `::`), keeping the first group."""
    n_groups = f"regexp_count(value, '{_SYMBOL}+')"
    return _hex_format(
        "ip",
        r"(?:::?\p{XDigit}{1,4}){2,7}",
        prefix=r"[23]\p{XDigit}{3}",
        is_valid=f"regexp_count(value, '::') = int({n_groups} < 7)",
    )


def _secret_formats() -> tuple[PiiFormat, PiiFormat, PiiFormat]:
    """Build formats for issuer-prefixed API keys and long values assigned to credential names.

    Assigned values must contain a digit. Issuer prefixes are preserved, and hex values remain hex.
    """
    api_key_format = PiiFormat(
        "secret",
        r"[\w-]{16,}+",
        prefix=_ISSUER_PREFIX,
        edges=(r"(?=[Agrsx])(?<!\p{Alnum})", ""),
        telltale=f"(?=[Agrsx]){_ISSUER_PREFIX}",
    )
    name_pattern = r"""(?i:token|secret|password|(?:api|access|secret)[_-]?key)["']? ?[=:] ?["']?"""
    assignment_options = {
        # Exclude issuer-prefixed keys so that a key gets the same pseudonym in every context.
        "prefix": f"{name_pattern}(?!{api_key_format.prefix}{api_key_format.body})",
        "edges": ("(?=[AaPpSsTt])", r"(?![\w+/-])"),
        "is_valid": matches("value", r"\d"),
    }
    hex_format = _hex_format("secret", r"\p{XDigit}{16,}+", **assignment_options)
    return (
        api_key_format,
        hex_format,
        PiiFormat("secret", r"[\w+/-]{16,}+", **assignment_options),
    )


# If two formats match at the same position, the one listed first takes precedence.
PII_FORMATS = (
    _email_format(),
    *_secret_formats(),
    _payment_card_format(),
    _iban_format(),
    _ssn_format(),
    _ipv4_format(),
    _ipv6_format(),
    PiiFormat(
        "phone", r"[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}", prefix=r"\+[17]"
    ),
    PiiFormat("phone", r"(?:\)?[ .-]?\(?\d){7,12}", prefix=r"\+[2-689]\d"),
    PiiFormat("phone", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"),
    PiiFormat("phone", r"(?:\(\d{3}\) ?|\d{3} )\d{3}[ -]\d{4}"),
    _date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    _date_format(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    _date_format(r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    _date_format(r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    _date_format(r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"),
    _date_format(r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy"),
    _date_format(r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    _date_format(r"\d\d?/\d\d?/\d{4}", "d/M/yyyy"),
    _date_format(rf"{_MONTH} [1-9]\d?, \d{{4}}", "MMMM d, yyyy"),
    _date_format(rf"[1-9]\d? {_MONTH} \d{{4}}", "d MMMM yyyy"),
)
