"""Replace PII with format-preserving pseudonyms, using only built-in DataFrame functions.

Each value that passes its format's validation is converted to digits, permuted under a secret key, and rendered in
its original layout, so card numbers and dates remain valid. The mapping is deterministic across documents, needs no
lookup table or shuffle, and is reversible with the key.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.corpus import select_keyed_texts
from ledgerlake.llm.expressions import interleave, let
from ledgerlake.llm.feistel import permute

Cipher = Callable[[Column, Column], Column]

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
# Encode the 73,049 days in that range as two mixed-radix digits.
_DAY_RADICES = (17, 4297)
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
# Supported date layouts: each Spark datetime pattern maps to the regex that matches it.
_DATE_LAYOUTS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "d MMMM yyyy": rf"[1-9]\d? (?:{_MONTHS}) \d{{4}}",
    "MMMM d, yyyy": rf"(?:{_MONTHS}) [1-9]\d?, \d{{4}}",
}
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_COUNTRY_CODE = r"^\+(?:\d{1,3}(?!\d)|\d)"


@dataclass(frozen=True)
class Format:
    """A PII ``kind``, its regex ``pattern``, and a ``rewrite`` function that returns null for invalid values."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Cipher], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<long>")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    return interleave(F.split(value, r"\d"), digits.cast("array<string>"))


def _permute_decimal(digits: Column, cipher: Cipher) -> Column:
    return let(
        digits,
        lambda plaintext: cipher(
            plaintext, F.array_repeat(F.lit(10), F.size(plaintext))
        ),
    )


def _luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum, where every second digit from the right counts as the digit sum of its double."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(digits),
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0).cast("long"), lambda acc, term: acc + term)


def _rewrite_card_number(value: Column, cipher: Cipher) -> Column:
    """Permute a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""

    def rewrite(digits: Column) -> Column:
        payload = F.concat(
            F.slice(digits, 1, 1),
            _permute_decimal(F.slice(digits, 2, F.size(digits) - 2), cipher),
        )
        new_digits = let(
            payload,
            lambda head: F.array_append(
                head, F.pmod(-_luhn_sum(F.array_append(head, 0)), F.lit(10))
            ),
        )
        return F.when(_luhn_sum(digits) % 10 == 0, _replace_digits(value, new_digits))

    return let(_extract_digits(value), rewrite)


def _rewrite_iban(value: Column, cipher: Cipher) -> Column:
    """Permute an IBAN, preserving the country code and letters and recomputing the ISO 13616 mod-97 check digits."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def build_iban(bban: Column) -> Column:
        chars = F.regexp_extract_all(
            F.concat(bban, country, F.lit("00")), F.lit(r"\w"), 0
        )
        remainder = F.aggregate(
            chars,
            F.lit(0),
            lambda acc, char: F.concat(acc, F.conv(char, 36, 10)).cast("int") % 97,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, bban)

    permuted = _replace_digits(
        account, _permute_decimal(_extract_digits(account), cipher)
    )
    return F.when(build_iban(account) == value, let(permuted, build_iban))


def _rewrite_ssn(value: Column, cipher: Cipher) -> Column:
    """Permute an SSN within the valid ranges: area 001-899 excluding 666, and a non-zero group and serial."""

    def format_ssn(parts: Column) -> Column:
        area = parts[0] + 1 + (parts[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, parts[1] + 1, parts[2] + 1)

    def rewrite(parts: Column) -> Column:
        area, group, serial = parts[0], parts[1], parts[2]
        ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
        is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
        return F.when(is_valid, let(cipher(ranks, F.lit([898, 99, 9999])), format_ssn))

    return let(F.split(value, "-").cast("array<int>"), rewrite)


def _rewrite_phone(value: Column, cipher: Cipher) -> Column:
    """Permute a phone number, preserving the country code. Valid numbers have 8 to 15 digits including that code."""
    national = F.regexp_replace(value, _COUNTRY_CODE, "")
    permuted = _replace_digits(
        national, _permute_decimal(_extract_digits(national), cipher)
    )
    return F.when(
        F.size(_extract_digits(value)).between(8, 15),
        F.concat(F.regexp_extract(value, _COUNTRY_CODE, 0), permuted),
    )


def _rewrite_ip_address(value: Column, cipher: Cipher) -> Column:
    """Permute an IPv4 address, preserving each octet's digit count (0-9, 10-99 or 100-255)."""

    def rewrite(octets: Column) -> Column:
        lower_bounds = F.transform(
            octets, lambda octet: F.lit([0, 10, 100])[F.length(octet) - 1]
        )
        radices = F.transform(
            octets, lambda octet: F.lit([10, 90, 156])[F.length(octet) - 1]
        )
        ranks = F.zip_with(
            octets, lower_bounds, lambda octet, bound: octet.cast("int") - bound
        )
        permuted = F.zip_with(
            cipher(ranks, radices),
            lower_bounds,
            lambda rank, bound: (rank + bound).cast("string"),
        )
        return F.array_join(permuted, ".")

    return let(F.split(value, r"\."), rewrite)


def _rewrite_date(value: Column, cipher: Cipher) -> Column:
    """Permute a date, preserving its layout. A given date maps to the same replacement in every layout."""
    radix = _DAY_RADICES[1]
    layout_matches = {
        layout: value.rlike(f"^{pattern}$") for layout, pattern in _DATE_LAYOUTS.items()
    }
    parsed_date = F.coalesce(
        *(
            F.when(matches, F.try_to_date(value, layout))
            for layout, matches in layout_matches.items()
        )
    )

    def format_date(parts: Column) -> Column:
        new_date = F.date_add(
            F.lit(FIRST_DAY), (parts[0] * radix + parts[1]).cast("int")
        )
        return F.coalesce(
            *(
                F.when(matches, F.date_format(new_date, layout))
                for layout, matches in layout_matches.items()
            )
        )

    def rewrite(day_offset: Column) -> Column:
        permuted = cipher(
            F.array(F.floor(day_offset / radix), day_offset % radix),
            F.lit(list(_DAY_RADICES)),
        )
        return F.when(
            day_offset.between(0, (LAST_DAY - FIRST_DAY).days),
            let(permuted, format_date),
        )

    return let(F.datediff(parsed_date, F.lit(FIRST_DAY)), rewrite)


def _rewrite_email(value: Column, cipher: Cipher) -> Column:
    """Permute an email address, preserving case, digit positions, accented letters, punctuation and the TLD."""
    char_pattern = r"[A-Za-z0-9](?=.*\.)"

    def rewrite(codes: Column) -> Column:
        base_codes = F.transform(
            codes,
            lambda code: F.when(code >= ord("a"), ord("a"))
            .when(code >= ord("A"), ord("A"))
            .otherwise(ord("0")),
        )
        radices = F.transform(
            codes, lambda code: F.when(code >= ord("A"), 26).otherwise(10)
        )
        permuted = cipher(
            F.zip_with(codes, base_codes, lambda code, base: code - base), radices
        )
        chars = F.zip_with(permuted, base_codes, lambda rank, base: F.char(rank + base))
        return interleave(F.split(value, char_pattern), chars)

    return let(
        F.transform(
            F.regexp_extract_all(value, F.lit(char_pattern), 0),
            lambda char: F.ascii(char),
        ),
        rewrite,
    )


FORMATS = (
    Format(
        "email",
        r"[A-Za-z0-9À-ɏ][\wÀ-ɏ.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _rewrite_email,
    ),
    Format(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)",
        _rewrite_iban,
    ),
    Format(
        "card",
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _rewrite_card_number,
    ),
    Format("ssn", r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
    Format("ip", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _rewrite_ip_address),
    Format("date", "|".join(_DATE_LAYOUTS.values()), _rewrite_date),
    Format(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+\d{8,15}|\+\d{1,3}(?=[ -])(?:[ -]?\d){7,12}",
        _rewrite_phone,
    ),
)


def pseudonymise(
    documents: DataFrame, secret: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymised ``text``, and ``pseudonyms`` as an array of ``kind`` and ``value``.

    All other text is unchanged, including matches that fail validation, such as a number with a wrong check digit or
    the 30th of February. Keys derived from ``secret`` appear in the query plan, so Spark's logs are as sensitive as
    the secret itself.

    Null or empty text returns an empty string and an empty array, and long text is rewritten in full. Duplicate rows
    and null ids are preserved. Other columns are ignored, and empty input returns an empty result.
    """
    return _rewrite_documents(documents, secret, formats, inverse=False)


def depseudonymise(
    documents: DataFrame, secret: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Reverse ``pseudonymise``, returning each row's ``doc_id`` and original ``text``."""
    return _rewrite_documents(documents, secret, formats, inverse=True).drop(
        "pseudonyms"
    )


def _rewrite_documents(
    documents: DataFrame, secret: str, formats: Sequence[Format], inverse: bool
) -> DataFrame:
    if not secret:
        raise ValueError("The secret must not be empty.")
    pattern = rf"(?<![A-Za-z0-9])(?:{'|'.join(fmt.pattern for fmt in formats)})(?![A-Za-z0-9])"

    def build_replacement(value: Column) -> Column:
        def apply_format(fmt: Format) -> Column:
            key = hmac.new(
                secret.encode(), fmt.kind.encode(), hashlib.sha256
            ).hexdigest()
            rewritten = fmt.rewrite(
                value, partial(permute, key=F.lit(key), inverse=inverse)
            )
            replacement = F.struct(
                F.lit(fmt.kind).alias("kind"), rewritten.alias("value")
            )
            return F.when(value.rlike(f"^(?:{fmt.pattern})$"), replacement)

        return F.coalesce(*map(apply_format, formats))

    # Prefilter on a digit or "@": every format contains one, and the check costs a tenth of the full regex.
    matches = F.when(
        F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(pattern), 0)
    )
    replacements_df = (
        select_keyed_texts(documents)
        .withColumn("values", F.coalesce(matches, F.array()))
        .withColumn("replacements", F.transform("values", build_replacement))
    )
    new_values = F.zip_with(
        "replacements", "values", lambda new, old: F.coalesce(new["value"], old)
    )
    text = F.when(
        F.size("values") > 0, interleave(F.split("text", pattern), new_values)
    ).otherwise(F.col("text"))
    pseudonyms = F.filter("replacements", lambda new: new["value"].isNotNull())
    return replacements_df.select(
        "key.doc_id", text.alias("text"), pseudonyms.alias("pseudonyms")
    )
