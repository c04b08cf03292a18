"""Replace personal data with keyed pseudonyms of the same format. Built-in functions only.

A value is replaced only if it validates, and its pseudonym validates too and has the same length. The mapping is a
permutation, so equal values stay linked across documents, different ones stay apart, and no table of values is kept.
Each row is rewritten where it lies, without a shuffle. Names and postal addresses have no format and are not found.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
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
    explode,
    floor,
    format_string,
    lit,
    month,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    year,
    zip_with,
)

from ratemill.functions.binding import let
from ratemill.llm.feistel import FeistelCipher, symbol
from ratemill.llm.frames import array_sum, unwrap, wrap

# The days from 1900 to 2099 number exactly 17 * 4297, so two symbols stand for one date.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
# A value neither continues a word or a number nor is continued by one.
_BEFORE = r"(?<![A-Za-z0-9])(?<!\d\.)"
_AFTER = r"(?![A-Za-z0-9]|\.\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


@dataclass(frozen=True)
class PiiFormat:
    """A kind of value. `rewrite` gives the pseudonym of a match of the pattern, or null if it does not validate.

    A match must hold a digit or an at sign, and the pattern must not capture groups.
    """

    kind: str
    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]


def _extract_digits(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\d"), 0).cast("array<long>")


def _fill_template(layout: Column, values: Column, slot: str = r"\d") -> Column:
    """Put values in the places of the matches of `slot`, keeping the punctuation between them."""
    return array_join(
        zip_with(
            split(layout, slot), values, lambda gap, value: concat_ws("", gap, value)
        ),
        "",
    )


def _permute_suffix(
    digits: Column, kept: Column | int, cipher: FeistelCipher, domain: str
) -> Column:
    """Keep the first digits, and permute the others."""
    tail = transform(
        F.slice(digits, kept + 1, F.size(digits)), lambda digit: symbol(digit, 0, 10)
    )
    return concat(F.slice(digits, 1, kept), cipher(tail, domain))


def _permute_characters(text: Column, cipher: FeistelCipher, domain: str) -> Column:
    """Turn digits into digits and letters into letters of the same case, and keep everything else."""

    def in_its_class(character: Column) -> Column:
        code = F.ascii(character)
        classes = (
            (ord(first), size) for first, size in (("0", 10), ("A", 26), ("a", 26))
        )
        ranged = (
            when(code.between(low, low + size - 1), symbol(code, low, size))
            for low, size in classes
        )
        return coalesce(*ranged, symbol(code, code, 1))

    codes = cipher(transform(split(text, ""), in_its_class), domain)
    return array_join(transform(codes, lambda code: char(code)), "")


def _luhn_check_digit(body: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        return when(
            place % 2 == 0, 2 * digit - when(digit > 4, 9).otherwise(0)
        ).otherwise(digit)

    return pmod(-array_sum(transform(reverse(body), weighted)), lit(10))


def _rewrite_card_number(match: Column, cipher: FeistelCipher) -> Column:
    """Keep the industry digit, and give the permuted number its own check digit."""
    digits = _extract_digits(match)
    body = F.slice(digits, 1, F.size(digits) - 1)
    number = let(
        _permute_suffix(body, 1, cipher, "card"),
        lambda new: array_append(new, _luhn_check_digit(new)),
    )
    return when(
        _luhn_check_digit(body) == element_at(digits, -1), _fill_template(match, number)
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    def carry(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    remainder = aggregate(split(concat(account, country, lit("00")), ""), lit(0), carry)
    return format_string("%02d", 98 - remainder)


def _rewrite_iban(match: Column, cipher: FeistelCipher) -> Column:
    """Keep the country, and give the permuted account its own check digits."""
    country = substring(match, 1, 2)
    account = substr(replace(match, lit(" ")), lit(5))
    permuted = _permute_characters(account, cipher, "iban")
    number = let(
        permuted, lambda new: concat(country, _iban_check_digits(country, new), new)
    )
    return when(
        _iban_check_digits(country, account) == substring(match, 3, 2),
        _fill_template(match, split(number, ""), r"\w"),
    )


def _rewrite_ssn(match: Column, cipher: FeistelCipher) -> Column:
    """Areas run from 1 to 899 without 666, and neither the group nor the serial is zero."""
    area, group, serial = (split(match, "-")[place].cast("int") for place in range(3))
    parts = array(
        symbol(area - (area > 666).cast("int"), 1, 898),
        symbol(group, 1, 99),
        symbol(serial, 1, 9999),
    )

    def written(new: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d", new[0] + (new[0] >= 666).cast("int"), new[1], new[2]
        )

    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(valid, let(cipher(parts, "ssn"), written))


def _rewrite_north_american_phone(match: Column, cipher: FeistelCipher) -> Column:
    """Permute the ten national digits. An area code or exchange that starts with 2 to 9 still does."""

    def ranged(digit: Column, place: Column) -> Column:
        leading = when(digit < 2, symbol(digit, 0, 2)).otherwise(symbol(digit, 2, 8))
        return when(place.isin(0, 3), leading).otherwise(symbol(digit, 0, 10))

    digits = _extract_digits(match)
    national = cipher(transform(F.slice(digits, -10, 10), ranged), "phone")
    return _fill_template(
        match, concat(F.slice(digits, 1, F.size(digits) - 10), national)
    )


def _rewrite_international_phone(match: Column, cipher: FeistelCipher) -> Column:
    """A number has 8 to 15 digits. The first two, which tell the country or its region, are kept."""
    digits = _extract_digits(match)
    return when(
        F.size(digits).between(8, 15),
        _fill_template(match, _permute_suffix(digits, 2, cipher, "abroad")),
    )


def _rewrite_ip_address(match: Column, cipher: FeistelCipher) -> Column:
    """Each octet keeps its number of digits."""

    def ranged(octet: Column) -> Column:
        longer = when(octet < 100, symbol(octet, 10, 90)).otherwise(
            symbol(octet, 100, 156)
        )
        return when(octet < 10, symbol(octet, 0, 10)).otherwise(longer)

    octets = transform(split(match, r"\.").cast("array<int>"), ranged)
    return array_join(cipher(octets, "ip").cast("array<string>"), ".")


def _rewrite_email(match: Column, cipher: FeistelCipher) -> Column:
    """Keep the top-level domain."""
    name, ending = (
        regexp_extract(match, r"(.*)(\.[A-Za-z]+)", group) for group in (1, 2)
    )
    return concat(_permute_characters(name, cipher, "email"), ending)


def date_format(layout: str) -> PiiFormat:
    """Real dates from 1900 to 2099 in a layout of yyyy, MM and dd. A day has the same pseudonym in every layout."""
    fewer, more = _DAY_RADICES

    def rewrite(match: Column, cipher: FeistelCipher) -> Column:
        fields = (
            substring(match, layout.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        )
        day = datediff(concat_ws("-", *fields).try_cast("date"), lit(_FIRST_DAY))
        parts = array(symbol(floor(day / more), 0, fewer), symbol(day % more, 0, more))
        new_number = let(
            cipher(parts, "date"), lambda new: (new[0] * more + new[1]).cast("int")
        )
        new_day = date_add(lit(_FIRST_DAY), new_number)
        return when(day.between(0, fewer * more - 1), let(new_day, written))

    def written(day: Column) -> Column:
        template = (
            layout.replace("dd", "%3$02d")
            .replace("MM", "%2$02d")
            .replace("yyyy", "%1$04d")
        )
        return format_string(template, year(day), month(day), dayofmonth(day))

    digits = "".join(
        r"\d" if character.isalpha() else f"[{character}]" for character in layout
    )
    return PiiFormat("date", rf"{digits}(?!\d|\.\d)", rewrite)


# The first format that matches at a place takes it.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _rewrite_email,
    ),
    PiiFormat(
        "iban",
        rf"[A-Z]{{2}}\d\d(?:[A-Z\d]{{11,30}}|(?: [A-Z\d]{{4}}){{3,7}}(?: \d{{1,3}})?){_AFTER}",
        _rewrite_iban,
    ),
    PiiFormat(
        "card",
        rf"(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}){_AFTER}",
        _rewrite_card_number,
    ),
    PiiFormat("ssn", rf"\d{{3}}-\d\d-\d{{4}}{_AFTER}", _rewrite_ssn),
    PiiFormat("ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}{_AFTER}", _rewrite_ip_address),
    PiiFormat(
        "phone",
        rf"(?:(?:\+?1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}|\+1\d{{10}}){_AFTER}",
        _rewrite_north_american_phone,
    ),
    PiiFormat(
        "phone", rf"\+[2-9](?:[ .-]?\d){{7,14}}{_AFTER}", _rewrite_international_phone
    ),
    *map(date_format, ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd.MM.yyyy")),
)


def _rewrite_documents(
    docs: DataFrame, cipher: FeistelCipher, formats: Sequence[PiiFormat]
) -> DataFrame:
    text = col("text")
    anything = f"{_BEFORE}(?:{'|'.join(each.pattern for each in formats)})"

    def replaced(match: Column) -> Column:
        def attempt(each: PiiFormat) -> Column:
            new = each.rewrite(match, cipher)
            outcome = struct(
                lit(each.kind).alias("kind"), match.alias("old"), new.alias("new")
            )
            return when(match.rlike(rf"\A(?:{each.pattern})\z"), outcome)

        return coalesce(*map(attempt, formats))

    def assembled(values: Column) -> Column:
        new_text = _fill_template(
            text,
            transform(values, lambda value: coalesce(value.new, value.old)),
            anything,
        )
        kinds = F.filter(values, lambda value: value.new.isNotNull()).kind
        return struct(
            when(F.size(kinds) > 0, new_text).alias("text"), kinds.alias("kinds")
        )

    values = transform(regexp_extract_all(text, lit(anything), 0), replaced)
    rows = wrap(
        docs, result=explode(array(when(text.rlike(r"[\d@]"), let(values, assembled))))
    )
    results = {
        "text": coalesce("result.text", "row.text"),
        "replaced_kinds": coalesce("result.kinds", array()),
    }
    return unwrap(rows, results)


def pseudonymise(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace all valid values in each `text`, and add `replaced_kinds`, which names them in the order of the text.

    Every row is returned and depends only on its own text and the secret, so repeated rows stay equal. A null text
    stays null, a text without valid values stays as it is, and a long one is rewritten whole. An empty table gives an
    empty result. Like any random permutation, this leaves a value unchanged about once in its format's range.
    """
    return _rewrite_documents(docs, FeistelCipher(secret), formats)


def restore(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Undo `pseudonymise` with the same secret and formats."""
    return _rewrite_documents(docs, FeistelCipher(secret, inverse=True), formats)
