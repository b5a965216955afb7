"""Format-preserving pseudonymization of PII, in pure Spark SQL and without a shuffle.

Each value is encoded as an array of mixed-radix numbers, permuted with a keyed Feistel network,
and rendered back in its original format. A pseudonym is therefore as valid as its original, and
the mapping is one-to-one, deterministic across documents and runs, and reversible with the key.
Anyone who holds the key can recover the original values: this is not anonymization.
"""

import calendar
import hmac
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    conv,
    decode,
    expr,
    floor,
    format_string,
    get,
    greatest,
    left,
    lit,
    lpad,
    map_from_arrays,
    overlay,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    sha2,
    size,
    split,
    substr,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from accesslens.functions.arrays import bind
from accesslens.llm.columns import stash_columns, restore_columns
from accesslens.operators.tuning import with_pushdown_barrier

FEISTEL_ROUNDS = 10
YEARS = range(1900, 2100)
LEAP_YEARS = range(1904, 2100, 4)
# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

# A character is always replaced by one from the same alphabet. For a letter not listed here, the
# alphabet is the set of same-case letters in its block of 128 code points.
ALPHABETS = [
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "".join(filter(str.islower, map(chr, range(0xC0, 0x100)))),
    "".join(filter(str.isupper, map(chr, range(0xC0, 0x100)))),
]


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation, or its inverse, over arrays of mixed-radix numbers."""

    key: str
    inverse: bool = False

    def permute(self, numbers: Column, radices: Column) -> Column:
        """Permute `numbers`: each round shifts even or odd elements by a keyed hash of the rest."""

        def apply_rounds(radices: Column) -> Column:
            def apply_round(state: Column, round_num: Column) -> Column:
                def shift_element(
                    digest: Column, value: Column, index: Column
                ) -> Column:
                    step = pmod(xxhash64(digest, index), radices[index])
                    shifted = pmod(
                        value - step if self.inverse else value + step, radices[index]
                    )
                    return when((index + round_num) % 2 == 0, shifted).otherwise(value)

                fixed_half = F.filter(
                    state, lambda _, index: (index + round_num) % 2 == 1
                )
                hash_inputs = (
                    part.cast("string") for part in (round_num, radices, fixed_half)
                )
                return bind(
                    sha2(concat_ws("|", lit(self.key), *hash_inputs), 384),
                    lambda digest: transform(
                        state, lambda v, i: shift_element(digest, v, i)
                    ),
                )

            rounds = sorted(range(FEISTEL_ROUNDS), reverse=self.inverse)
            return aggregate(lit(rounds), numbers.cast("array<bigint>"), apply_round)

        return bind(radices, apply_rounds)

    def permute_text(self, text: Column, any_script: bool = False) -> Column:
        """Apply the cipher to `text`, keeping each character within its own alphabet."""

        def find_alphabet(char: Column) -> Column:
            matches = F.filter(lit(ALPHABETS), lambda chars: contains(chars, char))
            return coalesce(
                get(matches, 0), _get_alphabet(char) if any_script else char
            )

        def substitute_chars(alphabets: Column) -> Column:
            indices = zip_with(
                _split_chars(text), alphabets, lambda c, chars: position(c, chars) - 1
            )
            permuted = self.permute(
                indices, transform(alphabets, lambda chars: F.length(chars))
            )
            new_chars = zip_with(
                alphabets, permuted, lambda chars, i: _char_at(chars, i)
            )
            return array_join(new_chars, "")

        return bind(transform(_split_chars(text), find_alphabet), substitute_chars)


def _get_alphabet(char: Column) -> Column:
    """Return the same-case letters in a character's code point block, or a non-letter as is."""
    base = F.ascii(char).bitwiseAND(-128)
    codes = transform(
        sequence(base, base + 127), lambda code: lpad(F.hex(code), 8, "0")
    )
    block = decode(unhex(array_join(codes, "")), "UTF-32")
    cases = (r"\p{Ll}", r"\p{Lu}", r"\p{Lt}\p{Lm}\p{Lo}")
    alphabets = (
        when(char.rlike(f"[{c}]"), regexp_replace(block, f"[^{c}]", "")) for c in cases
    )
    return coalesce(*alphabets, char)


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _char_at(text: Column, index: Column) -> Column:
    return substr(text, index.cast("int") + 1, lit(1))


def _strip_separators(value: Column) -> Column:
    return regexp_replace(value, "[^0-9A-Z]", "")


def _restore_separators(value: Column, stripped: Column) -> Column:
    """Insert the separators of `value` into `stripped` at their original positions."""
    separators = split(value, "[0-9A-Z]")
    parts = zip_with(
        separators, _split_chars(stripped), lambda sep, char: concat_ws("", sep, char)
    )
    return array_join(parts, "")


def _luhn_checksum(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 for a valid number."""
    terms = transform(
        _split_chars(reverse(digits)).cast("array<int>"),
        lambda d, i: when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def _mod_97(text: Column) -> Column:
    """Return `text` modulo 97, interpreting it as a number with A-Z expanded to 10-35."""
    values = transform(_split_chars(text), lambda char: conv(char, 36, 10).cast("int"))
    return aggregate(
        values, lit(0), lambda acc, v: (acc * when(v < 10, 10).otherwise(100) + v) % 97
    )


def _pseudonymize_email(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize an email address, preserving the top-level domain."""
    tld = substring_index(value, ".", -1)
    prefix = left(value, F.length(value) - F.length(tld))
    return concat(cipher.permute_text(prefix, any_script=True), tld)


def _pseudonymize_iban(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    iban = _strip_separators(value)
    country = iban.substr(1, 2)
    check_digits = iban.substr(3, 2)
    account = iban.substr(5, 31)

    def compute_check_digits(bban: Column) -> Column:
        return format_string("%02d", 98 - _mod_97(concat(bban, country, lit("00"))))

    pseudonym = bind(
        cipher.permute_text(account),
        lambda bban: concat(country, compute_check_digits(bban), bban),
    )
    return when(
        check_digits == compute_check_digits(account),
        _restore_separators(value, pseudonym),
    )


def _pseudonymize_card(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize a card number, preserving its Luhn checksum.

    A 16-digit number is replaced even if its checksum is invalid, as a mistyped number is still
    sensitive. With more than four groups, the first four consecutive groups that validate are taken
    as the card. Each four-digit group keeps its own checksum, so the same groups are selected in
    the pseudonym.
    """

    def permute_groups(groups: Column) -> Column:
        def rebuild_group(permuted: Column, group: Column, index: Column) -> Column:
            payload = substr(permuted, 3 * index + 1, F.length(group) - 1)
            check_digit = pmod(
                _luhn_checksum(group) - _luhn_checksum(concat(payload, lit("0"))),
                lit(10),
            )
            return concat(payload, check_digit.cast("string"))

        payloads = transform(groups, lambda group: left(group, F.length(group) - 1))
        permuted = cipher.permute_text(array_join(payloads, ""))
        new_groups = bind(
            permuted, lambda p: transform(groups, lambda g, i: rebuild_group(p, g, i))
        )
        return array_join(new_groups, "")

    digits = _strip_separators(value)
    starts = sequence(lit(1), greatest(F.length(digits) - 15, lit(1)), lit(4))
    valid_starts = F.filter(
        starts, lambda start: _luhn_checksum(substr(digits, start, lit(16))) == 0
    )
    start = coalesce(get(valid_starts, 0), lit(1))
    has_full_groups = F.length(digits) % 4 == 0
    digit_groups = regexp_extract_all(substr(digits, start, lit(16)), lit("...."), 0)
    card = bind(
        when(has_full_groups, digit_groups).otherwise(array(digits)), permute_groups
    )
    pseudonym = _restore_separators(value, overlay(digits, card, start))
    return when(has_full_groups | (_luhn_checksum(digits) == 0), pseudonym)


def _pseudonymize_ipv4(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize an IPv4 address, preserving each octet's digit count and leading zeros."""
    parts = split(value, r"\.")
    octets = parts.cast("array<int>")
    lower_bounds = transform(
        octets, lambda o: when(o < 10, 0).when(o < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda o: when(o < 10, 10).when(o < 100, 90).otherwise(156)
    )
    permuted = cipher.permute(
        zip_with(octets, lower_bounds, lambda o, low: o - low), radices
    )
    new_octets = zip_with(
        permuted, lower_bounds, lambda o, low: (o + low).cast("string")
    )
    padded = zip_with(new_octets, parts, lambda new, old: lpad(new, F.length(old), "0"))
    return when(array_max(octets) < 256, array_join(padded, "."))


def _pseudonymize_ipv6(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize an IPv6 address, preserving character classes (digit, uppercase, lowercase)."""
    codes = transform(_split_chars(value), lambda char: F.ascii(char))

    def map_by_class(digit: int, colon: int, upper: int, lower: int) -> Column:
        def map_code(code: Column) -> Column:
            non_letter_cases = when(code < ord(":"), digit).when(
                code == ord(":"), colon
            )
            return non_letter_cases.when(code < ord("a"), upper).otherwise(lower)

        return transform(codes, map_code)

    lower_bounds = map_by_class(*b"0:Aa")
    permuted = cipher.permute(
        zip_with(codes, lower_bounds, lambda c, low: c - low), map_by_class(10, 1, 6, 6)
    )
    return array_join(
        zip_with(permuted, lower_bounds, lambda i, low: F.char(i + low)), ""
    )


def _pseudonymize_ssn(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize a valid US SSN: no part may be 0, and the area may not be 666 or above 899."""
    parts = split(value, "-").cast("array<int>")
    area = parts[0] - (parts[0] > 666).cast("int")

    def format_ssn(indices: Column) -> Column:
        area_offset = (indices[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d",
            indices[0] + 1 + area_offset,
            indices[1] + 1,
            indices[2] + 1,
        )

    permuted = cipher.permute(
        array(area - 1, parts[1] - 1, parts[2] - 1), lit([898, 99, 9999])
    )
    is_valid = (array_min(parts) > 0) & (parts[0] != 666) & (parts[0] < 900)
    return when(is_valid, bind(permuted, format_ssn))


def _day_format_groups_sql() -> str:
    """Return SQL for the days of the year, encoded as 100 * month + day and grouped by format."""
    groups = {"leap": [229]}
    for month in range(1, 13):
        for day in range(1, calendar.monthrange(YEARS.start, month)[1] + 1):
            groups.setdefault((month > 9, day > 9, day > 12), []).append(
                100 * month + day
            )
    return f"from_json('{list(groups.values())}', 'array<array<int>>')"


def _date(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize a date, mapping it to the same calendar date regardless of format.

    The digit counts of the day and month are preserved, as is whether the day is above 12. A date
    therefore keeps its length, and a slash-separated date, parsed month-first whenever possible,
    keeps its field order.
    """
    parts = split(value, "[-./]")
    separator = regexp_extract(value, "[-./]", 0)
    numbers = parts.cast("array<int>")
    # Positions of the year, month and day fields.
    field_order = when(separator == "-", lit([0, 1, 2]))
    field_order = field_order.when(
        (separator == ".") | (numbers[0] > 12), lit([2, 1, 0])
    )
    field_order = field_order.otherwise(lit([2, 0, 1]))

    def permute_date(ymd: Column) -> Column:
        year, month_day = ymd[0], 100 * ymd[1] + ymd[2]
        days = F.filter(
            expr(_day_format_groups_sql()),
            lambda group: array_contains(group, month_day),
        )[0]
        years = when(month_day == 229, _range_to_array(LEAP_YEARS)).otherwise(
            _range_to_array(YEARS)
        )

        def format_date(new_indices: Column) -> Column:
            new_month_day = days[new_indices[1].cast("int")]
            fields = array(
                years[new_indices[0].cast("int")],
                floor(new_month_day / 100),
                new_month_day % 100,
            )
            field_map = map_from_arrays(field_order, fields.cast("array<string>"))
            padded = transform(
                parts, lambda part, i: lpad(field_map[i], F.length(part), "0")
            )
            return replace(array_join(padded, " "), lit(" "), separator)

        indices = array(
            array_position(years, year) - 1, array_position(days, month_day) - 1
        )
        permuted = cipher.permute(indices, array(size(years), size(days)))
        is_valid = (
            array_join(ymd.cast("array<string>"), "-").try_cast("date").isNotNull()
        )
        return when(
            is_valid & year.between(YEARS[0], YEARS[-1]), bind(permuted, format_date)
        )

    return bind(transform(field_order, lambda i: numbers[i]), permute_date)


def _range_to_array(values: range) -> Column:
    return expr(f"sequence({values.start}, {values[-1]}, {values.step})")


def _pseudonymize_phone(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize a phone number, preserving its country code or trunk prefix.

    The country code is assumed to be 1, 7 or otherwise two digits.
    """
    digits = _strip_separators(value)
    prefix = when(value.startswith("+"), regexp_extract(digits, "^(?:[17]|..)", 0))
    prefix = prefix.when(
        value.rlike(rf"\A(?:{_NATIONAL_PHONE_PATTERN})\z"), "0"
    ).otherwise("")
    pseudonym = concat(
        prefix, cipher.permute_text(substr(digits, F.length(prefix) + 1))
    )
    return when(F.length(digits).between(8, 15), _restore_separators(value, pseudonym))


def _build_spaced_iban_pattern(length: int, countries: str) -> str:
    n_groups, remainder = divmod(length - 4, 4)
    last_group = rf" [A-Z\d]{{{remainder}}}" if remainder else ""
    return rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z\d]{{4}}){{{n_groups}}}{last_group}"


_IBAN_PATTERN = "|".join(
    [
        *map(_build_spaced_iban_pattern, IBAN_LENGTHS, IBAN_LENGTHS.values()),
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: \d{4}){1,6}(?: \d{1,3})?)",
    ]
)
# Four groups, and up to three more unless those are the start of another card or of a date.
_CARD_GROUPS_PATTERN = (
    r"\d{4}(?:[ -]\d{4}){3}(?:(?=(?:[ -]\d{4}){4})|(?:[ -]\d{4}(?!-\d\d-)){0,3})"
)
_HEXTET_PATTERN = r"\p{XDigit}{1,4}"
_NATIONAL_PHONE_PATTERN = (
    r"0\d(?:\d[ -]\d{4}[ -]\d{4}|\d\d[ -]\d{3}[ -]\d{4}|\d{3}[ -]\d{6}|(?:[ .]\d\d){4})"
)

# Maps each PII kind to its regex and its pseudonymizer, which returns null for invalid values.
# No pattern depends on a digit that changes, so a pseudonym matches the same way as its original.
PII_KINDS: dict[str, tuple[str, Callable[[FeistelCipher, Column], Column]]] = {
    "email": (
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    "iban": (rf"(?=[A-Z][A-Z]\d\d)(?:{_IBAN_PATTERN})", _pseudonymize_iban),
    "card": (
        rf"(?<!\d\.)(?:\d{{13,19}}|{_CARD_GROUPS_PATTERN}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}})",
        _pseudonymize_card,
    ),
    "ipv4": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ipv4),
    "ipv6": (
        rf"(?<!:)\p{{XDigit}}{{4}}(?:(?::{_HEXTET_PATTERN}){{7}}"
        rf"|(?::{_HEXTET_PATTERN}){{0,5}}:(?::{_HEXTET_PATTERN}){{1,6}})(?![.:]\p{{XDigit}})",
        _pseudonymize_ipv6,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "date": (r"\d{4}-\d\d-\d\d|(?<!\d[./])\d\d?(?:\.\d\d?\.|/\d\d?/)\d{4}", _date),
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:\)?[ -]?\(?\d){7,14}(?![./-]\d)"
        f"|{_NATIONAL_PHONE_PATTERN}",
        _pseudonymize_phone,
    ),
}

_ANY_PII_PATTERN = "|".join(pattern for pattern, _ in PII_KINDS.values())
# A match must not be adjacent to ASCII letters or digits, except for a time suffix after a date.
# Plain words are rejected first, which avoids trying every pattern on most of the text.
_CANDIDATE_PATTERN = rf"(?<!\p{{Alnum}})(?!\p{{Alpha}}*+ )(?:{_ANY_PII_PATTERN})(?:(?!\p{{Alnum}})|(?=T\d\d:))"


def pseudonymize(docs: DataFrame, key: str, inverse: bool = False) -> DataFrame:
    """Pseudonymize every valid PII_KINDS match in `text`, and count changed values as `n_<kind>`.

    With `inverse`, the same key restores the original text. Text length and all other content are
    preserved, including matches that fail validation. Null text stays null, with counts of 0. Rows
    are processed independently, long texts are not truncated, and empty input gives empty output.
    Other columns pass through unless their names collide with the count columns.

    Keys derived from `key` appear in the query plan, so event logs are as sensitive as the key.
    """
    if not key:
        raise ValueError("the key must not be empty")

    def detect_kind(value: Column) -> Column:
        matches = (
            when(value.rlike(rf"\A(?:{spec[0]})\z"), kind)
            for kind, spec in PII_KINDS.items()
        )
        return coalesce(*matches)

    def pseudonymize_value(value: Column, detected_kind: Column) -> Column:
        cases = [
            when(
                detected_kind == kind,
                pseudonymizer(FeistelCipher(_derive_key(key, kind), inverse), value),
            )
            for kind, (_, pseudonymizer) in PII_KINDS.items()
        ]
        return bind(
            coalesce(*cases), lambda pseudonym: when(pseudonym != value, pseudonym)
        )

    def count_replacements(kind: str) -> Column:
        is_replaced = zip_with(
            "kinds", "pseudonyms", lambda k, p: (k == kind) & p.isNotNull()
        )
        return size(array_remove(is_replaced, False)).cast("bigint")

    text = col("text")
    candidates = when(
        text.rlike(r"[\d@]"), regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0)
    )
    df = with_pushdown_barrier(
        stash_columns(docs, text=text), "values", coalesce(candidates, array())
    )
    df = with_pushdown_barrier(df, "kinds", transform("values", detect_kind))
    df = with_pushdown_barrier(
        df, "pseudonyms", zip_with("values", "kinds", pseudonymize_value)
    )
    replacements = zip_with("pseudonyms", "values", lambda new, old: coalesce(new, old))
    segments = zip_with(
        split(text, _CANDIDATE_PATTERN), replacements, lambda a, b: concat_ws("", a, b)
    )
    new_text = when(size("values") > 0, array_join(segments, "")).otherwise(text)
    counts = {f"n_{kind}": count_replacements(kind) for kind in PII_KINDS}
    return restore_columns(
        df.withColumns({"text": new_text, **counts}), "text", *counts
    )


def _derive_key(key: str, kind: str) -> str:
    return hmac.digest(key.encode(), kind.encode(), "sha256").hex()
