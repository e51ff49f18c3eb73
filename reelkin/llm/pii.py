"""Format-preserving pseudonymisation of PII in pure Spark SQL.

Each value is parsed into a mixed-radix number whose places are, for example, digits or octets. A
Feistel network keyed with a secret permutes all numbers with those radices (Black and Rogaway,
"Ciphers with Arbitrary Finite Domains", 2002). The result is rendered in the original format with
recomputed check digits. The mapping is deterministic and one-to-one, and needs no lookup table or
shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_position,
    array_repeat,
    array_size,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    element_at,
    format_string,
    get,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    sha2,
    shiftright,
    split,
    struct,
    substring,
    transform,
    when,
    year,
    zip_with,
)

from reelkin.functions.scalars import let

FEISTEL_ROUNDS = 10

# This 200-year range has exactly 17 * 4297 days, so a date encodes as two mixed-radix places.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = [17, 4297]

# English month names. The abbreviations are their first three letters.
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_MONTH = f"(?:{'|'.join(_MONTHS + _SHORT_MONTHS)})"

# Avoid matching inside a word or a longer number, such as a decimal or a version string.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<![0-9][.-])"
_RIGHT_BOUNDARY = r"(?![A-Za-z0-9])(?![.-][0-9])"


def feistel_permute(
    places: Column, radices: Column, tweak: Column, secret: str
) -> Column:
    """Apply a keyed permutation to a mixed-radix number of up to 64 places, preserving its radices.

    The even and odd positions form the two Feistel halves. Each round adds a keyed hash of one half
    to the other, modulo each radix. Different tweaks give independent permutations.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: (i + round_index) % 2 == 1).cast(
            "array<string>"
        )
        message = concat_ws(
            "|", lit(secret), tweak, array_size(state), round_index, fixed_half
        )

        def shift_place(digest: Column, value: Column, i: Column) -> Column:
            offset = conv(substring(digest, shiftright(i, 1) * 4 + 1, lit(4)), 16, 10)
            shifted = (value + offset.cast("int")) % get(radices, i)
            return when((i + round_index) % 2 == 0, shifted).otherwise(value)

        return let(
            sha2(message, 512),
            lambda digest: transform(
                state, lambda value, i: shift_place(digest, value, i)
            ),
        )

    return aggregate(sequence(lit(0), lit(FEISTEL_ROUNDS - 1)), places, apply_round)


def _extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _extract_ints(text: Column, pattern: str = "[0-9]") -> Column:
    return _extract_all(text, pattern).cast("array<int>")


def _replace_matches(template: Column, pattern: str, values: Column) -> Column:
    """Replace successive matches of ``pattern`` in ``template`` with the elements of ``values``."""
    segments = split(template, pattern)
    replacements = values.cast("array<string>")
    return array_join(
        zip_with(segments, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


def _mixed_radix(places: Column, radices: Column) -> Column:
    return struct(places.alias("places"), radices.alias("sizes"))


def _decimal_radix(digits: Column) -> Column:
    return _mixed_radix(digits, array_repeat(lit(10), array_size(digits)))


def _luhn_digit(digits: Column) -> Column:
    """Compute the Luhn check digit to append to ``digits``."""
    weighted = transform(reverse(digits), lambda digit, i: digit * (2 - i % 2))
    total = aggregate(
        weighted, lit(0), lambda acc, term: acc + term - 9 * (term > 9).cast("int")
    )
    return pmod(-total, lit(10))


# Matches every digit except the first (card network) and the last (check digit).
_CARD_ACCOUNT = "(?<!^)[0-9](?!$)"


def _parse_card(text: Column) -> Column:
    is_valid = _luhn_digit(_extract_ints(text, "[0-9](?!$)")) == substring(
        text, -1, 1
    ).cast("int")
    return when(is_valid, _decimal_radix(_extract_ints(text, _CARD_ACCOUNT)))


def _format_card(text: Column, places: Column) -> Column:
    check_digit = _luhn_digit(concat(_extract_ints(text, "^[0-9]"), places))
    return _replace_matches(text, "(?<!^)[0-9]", array_append(places, check_digit))


# Matches the digits after the country code and the two check digits.
_IBAN_ACCOUNT = "(?<=.{4})[0-9]"


def _iban_check_digits(text: Column) -> Column:
    """Compute the two ISO 7064 check digits for an IBAN."""
    rotated = concat(substring(text, 5, 64), substring(text, 1, 2), lit("00"))
    numeric = array_join(
        transform(_extract_all(rotated, "[0-9A-Z]"), lambda c: conv(c, 36, 10)), ""
    )
    remainder = aggregate(
        _extract_ints(numeric), lit(0), lambda acc, digit: (acc * 10 + digit) % 97
    )
    return lpad((98 - remainder).cast("string"), 2, "0")


def _parse_iban(text: Column) -> Column:
    is_valid = _iban_check_digits(text) == substring(text, 3, 2)
    return when(is_valid, _decimal_radix(_extract_ints(text, _IBAN_ACCOUNT)))


def _format_iban(text: Column, places: Column) -> Column:
    permuted_iban = _replace_matches(text, _IBAN_ACCOUNT, places)
    return let(permuted_iban, lambda iban: overlay(iban, _iban_check_digits(iban), 3))


def _parse_ssn(text: Column) -> Column:
    """Parse an SSN. Valid areas are 1 to 899 except 666; group and serial numbers start at 1."""
    area, group, serial = (_extract_ints(text, "[0-9]+")[i] for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    places = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return when(is_valid, _mixed_radix(places, lit([898, 99, 9999])))


def _format_ssn(_: Column, places: Column) -> Column:
    area, group, serial = (places[i] + 1 for i in range(3))
    return format_string(
        "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
    )


# Matches the digits after the country code, taken as one digit in zones 1 and 7 and two elsewhere.
_NATIONAL_DIGIT = r"(?<!\+)(?<!\+[2-689])[0-9]"


def _parse_phone(text: Column) -> Column:
    return _decimal_radix(_extract_ints(text, _NATIONAL_DIGIT))


def _format_phone(text: Column, places: Column) -> Column:
    return _replace_matches(text, _NATIONAL_DIGIT, places)


def _lookup_by_octet_width(text: Column, values: list[int]) -> Column:
    """Look up an entry in ``values`` for each octet by its digit count."""
    return transform(
        _extract_all(text, "[0-9]+"),
        lambda octet: element_at(lit(values), length(octet)),
    )


# The minimum value and the number of possible values for one-, two- and three-digit octets.
_OCTET_FLOORS = [0, 10, 100]
_OCTET_COUNTS = [10, 90, 156]


def _parse_ipv4(text: Column) -> Column:
    octets = _extract_ints(text, "[0-9]+")
    places = zip_with(
        octets, _lookup_by_octet_width(text, _OCTET_FLOORS), lambda n, floor: n - floor
    )
    is_valid = (array_max(octets) <= 255) & (array_min(places) >= 0)
    return when(
        is_valid, _mixed_radix(places, _lookup_by_octet_width(text, _OCTET_COUNTS))
    )


def _format_ipv4(text: Column, places: Column) -> Column:
    octets = zip_with(
        places, _lookup_by_octet_width(text, _OCTET_FLOORS), lambda n, floor: n + floor
    )
    return _replace_matches(text, "[0-9]+", octets)


def _reorder_date_fields(
    text: Column, fields: Column, dotted: list[int], slashed: list[int]
) -> Column:
    """Reorder date fields by the ``dotted`` or ``slashed`` indices, unless ``text`` is year-first."""
    return (
        when(text.rlike("^[0-9]{4}"), fields)
        .when(text.contains("."), array(*(fields[i] for i in dotted)))
        .otherwise(array(*(fields[i] for i in slashed)))
    )


def _month_name(text: Column) -> Column:
    """Extract the month name, or an empty string if the date is numeric."""
    return regexp_extract(text, "[A-Za-z]+", 0)


def _parse_date(text: Column) -> Column:
    numbers = _extract_all(text, "[0-9]+")
    month = array_position(lit(_SHORT_MONTHS), substring(_month_name(text), 1, 3))
    fields = when(
        month > 0, array(numbers[1], month.cast("string"), numbers[0])
    ).otherwise(
        _reorder_date_fields(text, numbers, dotted=[2, 1, 0], slashed=[2, 0, 1])
    )

    def encode_date(parsed_date: Column) -> Column:
        day_offset = datediff(parsed_date, lit(_FIRST_DAY))
        radix = _DAY_RADICES[1]
        places = array(F.floor(day_offset / radix).cast("int"), day_offset % radix)
        return when(
            parsed_date.between(_FIRST_DAY, _LAST_DAY),
            _mixed_radix(places, lit(_DAY_RADICES)),
        )

    return let(array_join(fields, "-").try_cast("date"), encode_date)


def _format_textual_date(text: Column, new_date: Column) -> Column:
    """Format ``new_date`` like ``text``, preserving month abbreviation and zero padding."""
    old_month = _month_name(text)
    new_month = element_at(lit(_MONTHS), F.month(new_date))
    new_month = when(old_month.isin(_MONTHS), new_month).otherwise(
        substring(new_month, 1, 3)
    )
    day = dayofmonth(new_date).cast("string")
    day = when(text.rlike(r"\b0"), lpad(day, 2, "0")).otherwise(day)
    numbers = array(day, year(new_date).cast("string"))
    return _replace_matches(replace(text, old_month, new_month), "[0-9]+", numbers)


def _format_date(text: Column, places: Column) -> Column:
    new_date = date_add(lit(_FIRST_DAY), places[0] * _DAY_RADICES[1] + places[1])
    fields = split(new_date.cast("string"), "-")
    fields = _reorder_date_fields(text, fields, dotted=[2, 1, 0], slashed=[1, 2, 0])
    numeric_date = when(
        _month_name(text) == "", _replace_matches(text, "[0-9]+", fields)
    )
    return numeric_date.otherwise(_format_textual_date(text, new_date))


_LOCAL_PART_CHAR = "[A-Za-z0-9](?=.*@)"


def _parse_email(text: Column) -> Column:
    values = transform(
        _extract_all(text, _LOCAL_PART_CHAR), lambda c: conv(c, 36, 10).cast("int")
    )
    places = transform(values, lambda n: when(n < 10, n).otherwise(n - 10))
    return _mixed_radix(
        places, transform(values, lambda n: when(n < 10, 10).otherwise(26))
    )


def _format_email(text: Column, places: Column) -> Column:
    def format_char(original: Column, place: Column) -> Column:
        base_code = (
            when(original >= "a", ord("a"))
            .when(original >= "A", ord("A"))
            .otherwise(ord("0"))
        )
        return char(base_code + place)

    return _replace_matches(
        text,
        _LOCAL_PART_CHAR,
        zip_with(_extract_all(text, _LOCAL_PART_CHAR), places, format_char),
    )


@dataclass(frozen=True)
class PiiFormat:
    """The pattern, parser and formatter for one PII type.

    Attributes:
        pattern: Regex that matches candidates.
        read: Parses a candidate into ``places`` and their radices (``sizes``), or null if invalid.
        write: Builds the pseudonym from a candidate and its permuted places.
    """

    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


PII_FORMATS = {
    "email": PiiFormat(
        r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _parse_email,
        _format_email,
    ),
    "card": PiiFormat(
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        + _RIGHT_BOUNDARY,
        _parse_card,
        _format_card,
    ),
    "iban": PiiFormat(
        r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
        + _RIGHT_BOUNDARY,
        _parse_iban,
        _format_iban,
    ),
    "ssn": PiiFormat(r"\d{3}-\d{2}-\d{4}" + _RIGHT_BOUNDARY, _parse_ssn, _format_ssn),
    "phone": PiiFormat(
        r"(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+1(?:[ .()-]{0,2}\d){10}|\+[2-9](?:[ .()-]{0,2}\d){8,14})"
        + _RIGHT_BOUNDARY,
        _parse_phone,
        _format_phone,
    ),
    "ipv4": PiiFormat(
        r"\d{1,3}(?:\.\d{1,3}){3}" + _RIGHT_BOUNDARY, _parse_ipv4, _format_ipv4
    ),
    "date": PiiFormat(
        r"(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}"
        rf"|(?:\d\d? {_MONTH}|{_MONTH} \d\d?),? \d{{4}})"
        rf"(?:(?=T\d)|{_RIGHT_BOUNDARY})",
        _parse_date,
        _format_date,
    ),
}

_NUMERIC_PATTERN = "|".join(
    fmt.pattern for name, fmt in PII_FORMATS.items() if name != "email"
)
_CANDIDATE_PATTERN = rf"{PII_FORMATS['email'].pattern}|(?=[0-9A-Z(+]){_LEFT_BOUNDARY}(?:{_NUMERIC_PATTERN})"


def _dispatch_by_kind(
    kind: Column, build_expr: Callable[[PiiFormat], Column]
) -> Column:
    return coalesce(
        *(when(kind == name, build_expr(fmt)) for name, fmt in PII_FORMATS.items())
    )


def _pseudonymise_candidate(candidate: Column, secret: str) -> Column:
    """Return a struct of ``kind``, ``original`` and ``pseudonym`` (null for an invalid candidate)."""

    def build_pseudonym(kind: Column, parsed: Column) -> Column:
        places = feistel_permute(parsed["places"], parsed["sizes"], kind, secret)
        formatted = let(
            places,
            lambda permuted: _dispatch_by_kind(
                kind, lambda fmt: fmt.write(candidate, permuted)
            ),
        )
        return when(parsed.isNotNull(), formatted)

    def build_finding(kind: Column) -> Column:
        parsed = _dispatch_by_kind(kind, lambda fmt: fmt.read(candidate))
        replacement = let(parsed, lambda value: build_pseudonym(kind, value))
        return struct(
            kind.alias("kind"),
            candidate.alias("original"),
            replacement.alias("pseudonym"),
        )

    kinds = (
        when(candidate.rlike(f"^(?:{fmt.pattern})$"), name)
        for name, fmt in PII_FORMATS.items()
    )
    return let(coalesce(*kinds), build_finding)


def pseudonymise(documents: DataFrame, secret: str) -> DataFrame:
    """Replace valid identifiers matching :data:`PII_FORMATS` in ``text`` with pseudonyms.

    Card numbers must pass the Luhn check and account numbers the IBAN checksum. Social security
    numbers, IPv4 addresses and dates (1900 to 2099) must be in valid ranges. Invalid candidates are
    left unchanged. Supported date formats are ``2020-12-31``, ``2020/12/31``, ``31.12.2020``,
    ``12/31/2020``, ``31 December 2020`` and ``Dec 31, 2020``. Card network digits, country codes
    and email domains are preserved. A value gets the same pseudonym regardless of formatting.

    Rows are processed independently, so duplicates are preserved. A null text stays null and has no
    pseudonyms. The secret appears in the query plan: redact it with
    ``spark.sql.redaction.string.regex`` wherever plans are logged.

    Returns:
        All input columns with ``text`` rewritten, plus ``pseudonyms``, an ordered array of each
        replacement's ``kind`` and ``pseudonym``. An existing ``pseudonyms`` column is overwritten.
    """
    if not secret:
        raise ValueError("The secret must not be empty")
    text = col("text").cast("string")
    candidates = when(
        text.rlike("[0-9@]"), _extract_all(text, _CANDIDATE_PATTERN)
    ).otherwise(array())
    findings_expr = transform(
        candidates, lambda candidate: _pseudonymise_candidate(candidate, secret)
    )
    findings = col("pseudonyms")
    replacements = transform(
        findings, lambda item: coalesce(item.pseudonym, item.original)
    )
    rewritten = when(
        array_size(findings) > 0,
        _replace_matches(text, _CANDIDATE_PATTERN, replacements),
    )
    valid_findings = F.filter(findings, lambda item: item.pseudonym.isNotNull())
    return documents.withColumn("pseudonyms", findings_expr).withColumns(
        {
            "text": rewritten.otherwise(text),
            "pseudonyms": transform(
                valid_findings, lambda item: item.dropFields("original")
            ),
        }
    )
