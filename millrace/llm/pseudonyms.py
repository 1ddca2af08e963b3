"""Format-preserving pseudonymization of personal identifiers, dates and email addresses.

Each value is matched by regex, validated, parsed into fields, and passed through a keyed Feistel
network over the exact domain of those fields. The output is another valid value in the same format,
such as a card number that passes the Luhn check or a real date. The network is a permutation, so
the mapping is consistent across documents and collision-free, without a lookup table.

Everything is implemented as column expressions, with no shuffles or Python UDFs.
"""

import string
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    flatten,
    floor,
    format_string,
    get,
    least,
    left,
    lit,
    lower,
    nvl,
    overlay,
    pmod,
    position,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_to_timestamp,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from millrace.llm.columns import wrap_rows, unwrap_rows

_FEISTEL_ROUNDS = 10

# The 73,049 days from 1900 to 2099, encoded as two mixed-radix fields.
_BASE_DATE = "1900-01-01"
_DAY_RADICES = (17, 4297)

_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
# A date is parsed with the first of these formats that round-trips it exactly.
_DATE_LAYOUTS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "MM/dd/yyyy",
    "M/d/yyyy",
    "dd/MM/yyyy",
    "d/M/yyyy",
    "dd-MM-yyyy",
    "MM-dd-yyyy",
    "MMMM d, yyyy",
    "MMMM dd, yyyy",
    "d MMMM yyyy",
    "dd MMMM yyyy",
    "MMM d, yyyy",
    "MMM dd, yyyy",
    "d MMM yyyy",
    "dd MMM yyyy",
)
# Characters in an email address are replaced by characters from the same alphabet.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüý",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
# Country codes by IBAN length, per the ISO 13616 registry.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


def permute(fields: Column, radices: Column, secret: Column) -> Column:
    """Apply a keyed permutation over arrays whose i-th field is between 0 and ``radices[i] - 1``.

    The even- and odd-indexed fields form the two halves of a Feistel network. Each round shifts one
    half, modulo its radices, by a keyed hash of the other.
    """

    def apply_round(state: Column, round_num: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: i % 2 != round_num % 2)
        message = [round_num, radices.cast("string"), fixed_half.cast("string"), secret]

        def shift_half(round_hash: Column) -> Column:
            def shift_field(field: Column, i: Column) -> Column:
                shifted = (field + pmod(xxhash64(round_hash, i), radices[i])) % radices[
                    i
                ]
                return when(i % 2 == round_num % 2, shifted).otherwise(field)

            return transform(state, shift_field)

        return _let(sha2(concat_ws("|", *message), 256), shift_half)

    rounds = sequence(lit(1), lit(_FEISTEL_ROUNDS))
    return aggregate(rounds, fields.cast("array<bigint>"), apply_round)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _extract_numbers(text: Column, pattern: str = r"\d") -> Column:
    return _extract_matches(text, pattern).cast("array<bigint>")


def _replace_matches(text: Column, pattern: str, values: Column) -> Column:
    """Replace the matches of ``pattern`` in ``text`` with ``values``, in order."""
    gaps = split(text, pattern)
    values = values.cast("array<string>")
    return array_join(
        zip_with(gaps, values, lambda gap, value: concat_ws("", gap, value)), ""
    )


def _permute_digits(digits: Column, secret: Column, kept: int) -> Column:
    """Permute all but the first ``kept`` digits, which are preserved and used as the tweak."""
    prefix = F.slice(digits, 1, kept)
    suffix = F.slice(digits, kept + 1, size(digits))
    tweaked_secret = concat(prefix.cast("string"), secret)
    return concat(
        prefix, permute(suffix, array_repeat(lit(10), size(suffix)), tweaked_secret)
    )


def _with_luhn_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        return when(i % 2 == 1, digit).otherwise(
            digit * 2 - (digit > 4).cast("int") * 9
        )

    terms = transform(reverse(payload), weight_digit)
    total = aggregate(terms, lit(0).cast("bigint"), lambda acc, term: acc + term)
    return array_append(payload, pmod(-total, 10))


def _passes_luhn(digits: Column) -> Column:
    return _with_luhn_digit(F.slice(digits, 1, size(digits) - 1)) == digits


def _split_card_numbers(text: Column) -> Column:
    """Split a sequence of four-digit groups so that each card number is a separate element.

    Groups that start a Luhn-valid number are marked, and the markers are consumed left to right.
    """

    def mark_card_starts(groups: Column) -> Column:
        def mark_group(group: Column, i: Column) -> Column:
            candidate = concat(*(get(groups, i + offset) for offset in range(4)))
            return concat_ws(
                "", when(_let(_extract_numbers(candidate), _passes_luhn), "!"), group
            )

        return array_join(transform(groups, mark_group), "")

    parts = _extract_matches(
        _let(_extract_matches(text, r"\d{4}\D?"), mark_card_starts),
        r"!\d{4}(?:\D!?\d{4}){3}|[^!]+",
    )
    return transform(parts, lambda part: replace(part, lit("!")))


def _pseudonymize_card(value: Column, secret: Column) -> Column:
    """Pseudonymize a card number of up to 19 digits, preserving the leading network digit."""

    def replace_digits(digits: Column) -> Column:
        payload = F.slice(digits, 1, size(digits) - 1)
        new_digits = _let(_permute_digits(payload, secret, kept=1), _with_luhn_digit)
        return when(
            (size(digits) <= 19) & _passes_luhn(digits),
            _replace_matches(value, r"\d", new_digits),
        )

    return _let(_extract_numbers(value), replace_digits)


def _with_iban_check_digits(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(2)), lit("00"))
    check_digits = 98 - aggregate(
        _extract_matches(rotated, r"\w"), lit(0), update_remainder
    )
    return overlay(iban, format_string("%02d", check_digits), 3)


def _pseudonymize_iban(value: Column, secret: Column) -> Column:
    """Pseudonymize an IBAN, preserving the country code and any bank code letters."""
    digits = _extract_numbers(overlay(value, lit("00"), 3))
    new_iban = _replace_matches(
        value, r"\d", _let(digits, lambda x: _permute_digits(x, secret, kept=2))
    )
    return when(
        _with_iban_check_digits(value) == value, _let(new_iban, _with_iban_check_digits)
    )


def _pseudonymize_ssn(value: Column, secret: Column) -> Column:
    """Pseudonymize a valid SSN: area 1 to 899 excluding 666, with a nonzero group and serial."""

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
    fields = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, _let(permute(fields, lit([898, 99, 9999]), secret), format_ssn)
    )


def _pseudonymize_north_american_phone(value: Column, secret: Column) -> Column:
    """Pseudonymize a North American phone number, preserving a leading country code of 1.

    Valid area and exchange codes range from 200 to 999. A mistyped number with a plus sign or
    parentheses is still clearly PII, so its codes below 200 are permuted within 0 to 199.
    """
    digits = regexp_replace(value, r"\D", "")
    area, exchange = (substring(digits, start, 3).cast("int") for start in (-10, -7))
    lower_bounds = [when(code >= 200, 200).otherwise(0) for code in (area, exchange)]
    radices = [when(code >= 200, 800).otherwise(200) for code in (area, exchange)]

    def format_phone(new_fields: Column) -> Column:
        country_code = left(digits, F.length(digits) - 10)
        codes = (
            new_fields[0] + lower_bounds[0],
            new_fields[1] + lower_bounds[1],
            new_fields[2],
        )
        return _replace_matches(
            value,
            r"\d",
            _extract_numbers(format_string("%s%03d%03d%04d", country_code, *codes)),
        )

    line_number = substring(digits, -4, 4).cast("int")
    fields = array(area - lower_bounds[0], exchange - lower_bounds[1], line_number)
    permuted = permute(fields, array(*radices, lit(10_000)), secret)
    return when(
        (least(area, exchange) >= 200) | value.rlike("[+(]"),
        _let(permuted, format_phone),
    )


def _pseudonymize_international_phone(value: Column, secret: Column) -> Column:
    """Pseudonymize an 8- to 15-digit phone number, preserving the first two (country or region)."""

    def replace_digits(digits: Column) -> Column:
        pseudonym = _replace_matches(
            value, r"\d", _permute_digits(digits, secret, kept=2)
        )
        return when(size(digits).between(8, 15), pseudonym)

    return _let(_extract_numbers(value), replace_digits)


def _pseudonymize_ipv4(value: Column, secret: Column) -> Column:
    octets = _extract_numbers(value, r"\d+")
    permuted = permute(octets, lit([256] * 4), secret)
    return when(array_max(octets) < 256, _replace_matches(value, r"\d+", permuted))


def _pseudonymize_ipv6(value: Column, secret: Column) -> Column:
    """Map every notation of a global IPv6 address to the same uncompressed global pseudonym."""

    def parse_hextets(text: Column) -> Column:
        return transform(
            _extract_matches(text, r"\w+"),
            lambda hextet: conv(hextet, 16, 10).cast("int"),
        )

    def offset_first_hextet(hextets: Column, offset: int) -> Column:
        return transform(
            hextets, lambda hextet, i: hextet + (i == 0).cast("int") * offset
        )

    parts = split(value, "::")
    n_omitted = 8 - regexp_count(value, lit(r"\w+"))
    trailing_hextets = parse_hextets(coalesce(get(parts, 1), lit("")))
    expanded = concat(
        parse_hextets(parts[0]), array_repeat(lit(0), n_omitted), trailing_hextets
    )
    permuted = offset_first_hextet(
        permute(
            offset_first_hextet(expanded, -0x2000),
            lit([0x2000] + [0x10000] * 7),
            secret,
        ),
        0x2000,
    )
    formatted = array_join(
        transform(permuted, lambda hextet: format_string("%x", hextet)), ":"
    )
    return when(size(parts) == when(n_omitted > 0, 2).otherwise(1), formatted)


def _pseudonymize_date(value: Column, secret: Column) -> Column:
    """Pseudonymize a date, mapping it to the same replacement date in every format."""
    base_date, (high_radix, low_radix) = lit(_BASE_DATE).cast("date"), _DAY_RADICES

    def matches_format(fmt: Column) -> Column:
        return call_function("date_format", try_to_timestamp(value, fmt), fmt) == value

    def replace_date(fmt: Column) -> Column:
        day_offset = datediff(try_to_timestamp(value, fmt), base_date)
        permuted = permute(
            array(floor(day_offset / low_radix), day_offset % low_radix),
            lit([high_radix, low_radix]),
            secret,
        )
        new_date = date_add(
            base_date, _let(permuted, lambda f: f[0] * low_radix + f[1]).cast("int")
        )
        formatted = call_function("date_format", new_date, fmt)
        return when(day_offset.between(0, high_radix * low_radix - 1), formatted)

    return _let(
        get(F.filter(lit(list(_DATE_LAYOUTS)), matches_format), 0), replace_date
    )


def _pseudonymize_email(value: Column, secret: Column) -> Column:
    """Pseudonymize an email address.

    Punctuation, capitalization, letters outside `_ALPHABETS` and the top-level domain are preserved.
    """
    supported_chars = "".join(_ALPHABETS)
    replaceable_pattern = rf"[{supported_chars}{supported_chars.upper()}](?=.*\.)"

    def encode_char(char: Column) -> Column:
        lowercase = lower(char)
        alphabet = F.filter(
            lit(list(_ALPHABETS)), lambda candidate: candidate.contains(lowercase)
        )[0]
        return struct(
            alphabet.alias("alphabet"),
            F.length(alphabet).alias("radix"),
            (position(lowercase, alphabet) - 1).alias("field"),
            (lowercase != char).alias("is_capital"),
        )

    def decode_char(encoded: Column, field: Column) -> Column:
        char = substr(encoded["alphabet"], (field + 1).cast("int"), lit(1))
        return when(encoded["is_capital"], upper(char)).otherwise(char)

    def permute_chars(encoded: Column) -> Column:
        return zip_with(
            encoded, permute(encoded["field"], encoded["radix"], secret), decode_char
        )

    return _replace_matches(
        value,
        replaceable_pattern,
        _let(
            transform(_extract_matches(value, replaceable_pattern), encode_char),
            permute_chars,
        ),
    )


@dataclass(frozen=True)
class _PiiType:
    """A PII regex and a function mapping (value, secret) to a pseudonym, or to null if invalid."""

    pattern: str
    pseudonym: Callable[[Column, Column], Column]


_YEAR = r"(?:19|20)\d\d"
_DATE = (
    rf"{_YEAR}[-/]\d\d[-/]\d\d|\d\d?[./]\d\d?[./]{_YEAR}|\d\d-\d\d-{_YEAR}"
    rf"|{_MONTH} \d\d?, {_YEAR}|\d\d? {_MONTH} {_YEAR}"
)
# Digit groups may be separated by any Unicode space, including a non-breaking space.
_SPACE = r"\p{Zs}"
_OTHER_CARD = (
    rf"[2-6]\d{{3}}(?:\d{{9,15}}|[{_SPACE}-]\d{{6}}[{_SPACE}-]\d{{4,5}})|\d{{16}}"
)
_HYPHENATED_CARD = r"\d{4}(?:-\d{4}){3}"
_SPACED_CARD = rf"\d{{4}}(?:{_SPACE}\d{{4}}){{3}}"
_SOCIAL_SECURITY_NUMBER = r"\d{3}-\d{2}-\d{4}"
_NATIONAL_PHONE = rf"(?:\(\d{{3}}\){_SPACE}?|\d{{3}}[.-])\d{{3}}[{_SPACE}.-]\d{{4}}"
_IPV6_ADDRESS = r"[23]\p{XDigit}{3}:\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){1,6}"
# A variable-length number ends where the next PII value begins.
_NEXT_VALUE = "|".join(
    [
        _DATE,
        _OTHER_CARD,
        _HYPHENATED_CARD,
        _SOCIAL_SECURITY_NUMBER,
        _NATIONAL_PHONE,
        _IPV6_ADDRESS,
    ]
)
_SPACED_CARD_SEQUENCE = rf"(?:{_SPACE}{_SPACED_CARD})++(?!{_SPACE}\d{{4}}\b)"
_PHONE_DIGIT = rf"\)?[{_SPACE}.-]?\(?\d"
_KNOWN_COUNTRY_IBAN = "|".join(
    rf"(?:{countries})\d\d(?:{_SPACE}?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)

PII_TYPES = {
    "email": _PiiType(
        r"(?:[\p{LC}\d_][\p{LC}\d._%+-]{0,63}+|\p{Lo})@"
        r"(?:[\p{LC}\d-]{1,63}+\.|[\p{Lo}\d-]{1,63}+\.){1,8}(?:\p{LC}{2,24}|\p{Lo}{2,24})",
        _pseudonymize_email,
    ),
    "iban": _PiiType(
        rf"(?=[A-Z]{{2}}\d\d)(?:{_KNOWN_COUNTRY_IBAN}"
        rf"|\w{{4}}(?:{_SPACE}?[A-Z\d]{{4}}){{2,7}}(?:{_SPACE}?[A-Z\d]{{1,3}})?)",
        _pseudonymize_iban,
    ),
    "north_american_phone": _PiiType(
        rf"(?:\+?1[{_SPACE}.-]?)?{_NATIONAL_PHONE}"
        rf"|\+1{_SPACE}?\d{{3}}{_SPACE}?\d{{3}}[{_SPACE}-]?\d{{4}}",
        _pseudonymize_north_american_phone,
    ),
    "international_phone": _PiiType(
        rf"\+[2-9](?:{_PHONE_DIGIT}){{7}}"
        rf"(?:(?!{_SPACE}(?:{_NEXT_VALUE})|{_SPACED_CARD_SEQUENCE}){_PHONE_DIGIT}){{0,7}}",
        _pseudonymize_international_phone,
    ),
    "card": _PiiType(
        rf"{_OTHER_CARD}|{_HYPHENATED_CARD}(?:-(?!{_DATE})\d{{4}})*"
        rf"|{_SPACED_CARD}(?:{_SPACE}(?!{_NEXT_VALUE})\d{{4}})*",
        _pseudonymize_card,
    ),
    "social_security_number": _PiiType(_SOCIAL_SECURITY_NUMBER, _pseudonymize_ssn),
    "ip_address": _PiiType(r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4),
    "ipv6_address": _PiiType(_IPV6_ADDRESS, _pseudonymize_ipv6),
    "date": _PiiType(_DATE, _pseudonymize_date),
}
# A match must not be part of a longer word or dotted number, though a time may follow a date.
# Adjacent uncased letters are allowed, since Chinese, Japanese and Thai have no spaces between words.
_LEFT_BOUNDARY = r"(?<![\p{LC}\d])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![\p{LC}\d]|\.\d)|(?=T\d\d:))"
_LONG_DIGIT_GROUP_RUN = rf"^\d{{4}}(?:[{_SPACE}-]\d{{4}}){{4,}}+$"


def pseudonymize(
    docs: DataFrame,
    key: str,
    text_col: str = "text",
    kinds: Collection[str] = tuple(PII_TYPES),
) -> DataFrame:
    """Pseudonymize valid values of the given `PII_TYPES` in a text column and add ``n_pseudonyms``.

    Anyone with the key can reverse the replacement. The key appears in the query plan, so plans and
    event logs need the same protection as the key.

    If a digit sequence contains two overlapping valid matches, the leftmost is replaced. A card
    number after a year may thus keep its last four digits, if the year also starts a valid number.

    Rows are processed independently on their full text, of any length, so duplicate rows get the
    same result. Null and empty texts, and all text outside valid values, are unchanged; values that
    fail validation are not counted. Other columns are preserved, except that an existing
    ``n_pseudonyms`` is overwritten.
    """
    if not key or not kinds or not set(kinds) <= set(PII_TYPES):
        raise ValueError(
            f"a key is needed, and some of the kinds {', '.join(PII_TYPES)}"
        )
    selected_types = {
        name: pii_type for name, pii_type in PII_TYPES.items() if name in kinds
    }
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(pii_type.pattern for pii_type in selected_types.values())}){_RIGHT_BOUNDARY}"
    original = col(text_col).cast("string")

    def pseudonymize_value(value: Column) -> Column:
        candidates = [
            when(
                value.rlike(f"^(?:{pii_type.pattern})$"),
                pii_type.pseudonym(value, lit(name + key)),
            )
            for name, pii_type in selected_types.items()
        ]
        return struct(value.alias("old"), coalesce(*candidates).alias("new"))

    def pseudonymize_match(match: Column) -> Column:
        parts = when(match.rlike(_LONG_DIGIT_GROUP_RUN), _split_card_numbers(match))
        return transform(parts.otherwise(array(match)), pseudonymize_value)

    def concat_parts(parts: Column) -> Column:
        return array_join(zip_with(parts["new"], parts["old"], nvl), "")

    def rewrite_text(matches: Column) -> Column:
        count = size(array_compact(flatten(matches)["new"]))
        new_text = _replace_matches(original, pattern, transform(matches, concat_parts))
        return when(count > 0, struct(new_text.alias("text"), count.alias("count")))

    # Most texts contain no digit or at sign, so a prefilter lets them skip the expensive regex.
    rewritten = _let(
        transform(_extract_matches(original, pattern), pseudonymize_match), rewrite_text
    )
    wrapped_df = wrap_rows(
        docs, old=original, new=when(original.rlike(r"[\d@]"), rewritten)
    )
    output_cols = {
        text_col.lower(): coalesce("new.text", "old"),
        "n_pseudonyms": zeroifnull("new.count").cast("bigint"),
    }
    return unwrap_rows(wrapped_df, **output_cols)
