"""PII format definitions: how to match, validate and convert each format to and from a mixed-radix number."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from placelink.llm.columns import let, array_sum, extract_words
from placelink.llm.feistel import digit

_ALPHANUMERIC = "[0-9A-Za-z]"

# ITU-T E.164 calling codes: match the one- and two-digit codes, then fall back to three digits.
_CALLING_CODE = r"^(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_YEAR = r"(?:19|20)\d\d"

# The years 1900 to 2099 span exactly 17 * 4,297 days.
_EPOCH_DATE = date(1900, 1, 1)
_ERAS, _ERA_DAYS = 17, 4297


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one ``kind`` of PII. ``read`` parses a value into digits; ``write`` substitutes new ones."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _with_boundaries(pattern: str, lookahead: str = r"(?!\w|[.-]\d)") -> str:
    """Wrap a pattern in lookarounds so that it does not match inside a longer word or number."""
    return rf"(?<!\w|\d[.-])(?:{pattern}){lookahead}"


def _strip_separators(value: Column) -> Column:
    return F.concat_ws("", extract_words(value, _ALPHANUMERIC))


def _replace_alphanumerics(value: Column, replacement: Column) -> Column:
    """Replace the letters and digits of a value, preserving its separators."""
    separators = F.split(value, _ALPHANUMERIC, -1)
    new_chars = extract_words(replacement, _ALPHANUMERIC)
    return F.concat_ws(
        "",
        F.zip_with(
            separators,
            new_chars,
            lambda separator, char: F.concat_ws("", separator, char),
        ),
    )


def _base_code_point(char: Column) -> Column:
    return F.when(char >= "a", ord("a")).when(char >= "A", ord("A")).otherwise(ord("0"))


def _character_format(
    kind: str,
    pattern: str,
    extract_sensitive: Callable[[Column], Column],
    rebuild: Callable[[Column, Column], Column],
    is_valid: Callable[[Column], Column] = F.isnotnull,
) -> PiiFormat:
    """Build a format whose sensitive part maps digits to digits and letters to letters of the same case."""

    def extract_chars(value: Column) -> Column:
        return extract_words(extract_sensitive(value), _ALPHANUMERIC)

    def to_digit(char: Column) -> Column:
        return digit(
            F.ascii(char) - _base_code_point(char),
            F.when(char >= "A", 26).otherwise(10),
        )

    def write(value: Column, digits: Column) -> Column:
        new_chars = F.zip_with(
            extract_chars(value),
            digits,
            lambda char, offset: F.char(_base_code_point(char) + offset),
        )
        return let(
            F.concat_ws("", new_chars), lambda replacement: rebuild(value, replacement)
        )

    return PiiFormat(
        kind,
        pattern,
        is_valid,
        lambda value: F.transform(extract_chars(value), to_digit),
        write,
    )


def _email_format() -> PiiFormat:
    """Build the email format, which replaces the local part and preserves the domain."""
    local_char = r"[\w\p{L}.%+-]"
    pattern = rf"(?<!{local_char}){local_char}{{1,64}}+@(?:[\p{{L}}0-9-]{{1,63}}\.){{1,8}}\p{{L}}{{2,24}}"

    def get_local_part(value: Column) -> Column:
        return F.substring_index(value, "@", 1)

    def rebuild(value: Column, replacement: Column) -> Column:
        return F.concat_ws(
            "@",
            _replace_alphanumerics(get_local_part(value), replacement),
            F.substring_index(value, "@", -1),
        )

    return _character_format(
        "email",
        pattern,
        get_local_part,
        rebuild,
        lambda value: get_local_part(value).rlike(_ALPHANUMERIC),
    )


def _card_format() -> PiiFormat:
    """Build the format for Luhn-valid card numbers, which preserves the first digit and recomputes the check digit."""
    pattern = r"[2-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{4,5})"

    def get_inner_digits(value: Column) -> Column:
        return F.regexp_extract(_strip_separators(value), "^.(.*).$", 1)

    def rebuild(value: Column, replacement: Column) -> Column:
        def apply_luhn_weight(char: Column, idx: Column) -> Column:
            doubled = F.translate(char, "0123456789", "0246813579")
            return F.when(idx % 2 == 0, doubled).otherwise(char).cast("int")

        payload = F.concat(F.left(value, F.lit(1)), replacement)
        check_digit = F.pmod(
            -array_sum(
                F.transform(extract_words(F.reverse(payload), "."), apply_luhn_weight)
            ),
            10,
        ).cast("int")
        return _replace_alphanumerics(
            value, F.concat(payload, check_digit.cast("string"))
        )

    return _character_format(
        "card",
        _with_boundaries(pattern),
        get_inner_digits,
        rebuild,
        lambda value: rebuild(value, get_inner_digits(value)) == value,
    )


def _iban_format() -> PiiFormat:
    """Build the format for mod-97-valid IBANs, which preserves the country code and recomputes the check digits."""
    pattern = r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}(?: (?![A-Z]+\b)[A-Z0-9]{4}){0,5}(?: \d{1,3})?)"

    def get_bban(value: Column) -> Column:
        return F.substr(_strip_separators(value), F.lit(5))

    def rebuild(value: Column, replacement: Column) -> Column:
        def update_mod97(acc: Column, char: Column) -> Column:
            return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

        country = F.left(value, F.lit(2))
        remainder = F.aggregate(
            extract_words(F.concat(replacement, country, F.lit("00")), "."),
            F.lit(0),
            update_mod97,
        )
        return _replace_alphanumerics(
            value, F.format_string("%s%02d%s", country, 98 - remainder, replacement)
        )

    return _character_format(
        "iban",
        _with_boundaries(pattern),
        get_bban,
        rebuild,
        lambda value: rebuild(value, get_bban(value)) == value,
    )


def _phone_format() -> PiiFormat:
    """Build the phone format, which preserves the calling code.

    Matches North American numbers with separators, and a plus sign followed by 8 to 15 digits.
    """
    pattern = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}|\+1(?:[ .-]?\d){10}"
    pattern += r"|\+[2-9](?:[ .()-]{0,2}\d){7,14}"

    def get_calling_code(value: Column) -> Column:
        has_code = value.startswith("+") | (F.length(_strip_separators(value)) > 10)
        return F.when(
            has_code, F.regexp_extract(_strip_separators(value), _CALLING_CODE, 1)
        ).otherwise("")

    return _character_format(
        "phone",
        _with_boundaries(pattern),
        lambda value: F.substr(
            _strip_separators(value), F.length(get_calling_code(value)) + 1
        ),
        lambda value, replacement: _replace_alphanumerics(
            value, F.concat(get_calling_code(value), replacement)
        ),
    )


def _ssn_format() -> PiiFormat:
    """Build the SSN format. A valid SSN has no all-zero part, and its area number is neither 666 nor above 899."""

    def read(value: Column) -> Column:
        area, group, serial = (F.split(value, "-")[idx].cast("int") for idx in range(3))
        return F.array(
            digit(area - 1 - (area > 666).cast("int"), 898),
            digit(group - 1, 99),
            digit(serial - 1, 9999),
        )

    def write(_: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] + 1 >= 666).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    pattern = _with_boundaries(r"\d{3}-\d{2}-\d{4}")
    return PiiFormat(
        "ssn",
        pattern,
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
        read,
        write,
    )


def _ip_address_format() -> PiiFormat:
    def parse_octets(value: Column) -> Column:
        return F.split(value, r"\.").cast("array<int>")

    return PiiFormat(
        "ip",
        r"(?<!\w|\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
        lambda value: F.array_max(parse_octets(value)) < 256,
        lambda value: F.transform(parse_octets(value), lambda octet: digit(octet, 256)),
        lambda _, octets: F.concat_ws(".", octets.cast("array<string>")),
    )


def _date_format(
    pattern: str, input_format: str, output_format: str | None = None
) -> PiiFormat:
    """Build a date format that parses with ``input_format`` and writes with an optional zero-padded ``output_format``."""

    def read(value: Column) -> Column:
        epoch_day = F.datediff(F.try_to_date(value, input_format), F.lit(_EPOCH_DATE))
        return F.array(
            digit(F.floor(epoch_day / _ERA_DAYS), _ERAS),
            digit(epoch_day % _ERA_DAYS, _ERA_DAYS),
        )

    def write(_: Column, digits: Column) -> Column:
        return F.date_format(
            F.date_add(F.lit(_EPOCH_DATE), digits[0] * _ERA_DAYS + digits[1]),
            output_format or input_format,
        )

    pattern = _with_boundaries(pattern, r"(?:(?=T\d)|(?!\w|[.-]\d))")
    return PiiFormat(
        "date",
        pattern,
        lambda value: F.try_to_date(value, input_format).isNotNull(),
        read,
        write,
    )


# Order matters: if several formats match a value, the first one that validates is used.
FORMATS = (
    _email_format(),
    _iban_format(),
    _card_format(),
    _ssn_format(),
    _ip_address_format(),
    _phone_format(),
    _date_format(rf"{_YEAR}-\d\d-\d\d", "yyyy-MM-dd"),
    _date_format(rf"\d\d?\.\d\d?\.{_YEAR}", "d.M.yyyy", "dd.MM.yyyy"),
    _date_format(rf"\d\d?/\d\d?/{_YEAR}", "M/d/yyyy", "MM/dd/yyyy"),
    _date_format(rf"\d\d?/\d\d?/{_YEAR}", "d/M/yyyy", "dd/MM/yyyy"),
    _date_format(rf"{_MONTH} \d\d?, {_YEAR}", "MMMM d, yyyy"),
    _date_format(rf"\d\d? {_MONTH} {_YEAR}", "d MMMM yyyy"),
)
