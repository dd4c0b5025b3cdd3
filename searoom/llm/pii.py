"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

A value is read as digits that each have their own radix: 10 for a decimal digit, 26 for a letter,
156 for a three-digit octet of an IP address. A Feistel network adds to one half of the digits a
keyed hash of the other half, round after round. That permutes the valid values of each format:
equal values get equal pseudonyms in all documents, different values never do, and the key undoes
it. Check digits are left out and computed anew. All of it is one projection of built-in functions.
"""

import hashlib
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
    array_prepend,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    flatten,
    floor,
    format_string,
    greatest,
    length,
    lit,
    month,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    year,
    zip_with,
)

from searoom.llm.frames import let, with_struct_fields

ROUNDS = 10
CHUNK_DIGITS = 256

_FIRST_DAY = date(1900, 1, 1)
# The years 1900 to 2099 have 17 * 4297 days.
_DAY_RADICES = (17, 4_297)
_DATE_LAYOUTS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "dd/MM/yyyy"}
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_DOMAIN = r"(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}"
_END = r"(?![\p{L}\d])"


@dataclass(frozen=True)
class Format:
    """One kind of value. ``read`` gives its digits, and ``write`` puts others in their place."""

    name: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda value: lit(True)


def _digit_struct(value: Column, radix: Column | int) -> Column:
    return struct(value.cast("int").alias("value"), lit(radix).alias("radix"))


def _extract_characters(value: Column, pattern: str = "(?s).") -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_decimal_digits(value: Column) -> Column:
    return transform(
        _extract_characters(value, r"\d"), lambda digit: _digit_struct(digit, 10)
    )


def _interleave(gaps: Column, fillings: Column) -> Column:
    """The first gap, the first filling, the second gap and so on, as one string."""
    return concat_ws(
        "", zip_with(gaps, fillings, lambda gap, new: concat_ws("", gap, new))
    )


def _replace_decimal_digits(value: Column, digits: Column) -> Column:
    return _interleave(split(value, r"\d"), digits.cast("array<string>"))


def _luhn_check_digit(body: Column) -> Column:
    def weighted(digit: Column, at: Column) -> Column:
        return when(at % 2 == 1, digit).otherwise(
            2 * digit - when(digit > 4, 9).otherwise(0)
        )

    return pmod(-aggregate(transform(F.reverse(body), weighted), lit(0), _add), lit(10))


def _add(one: Column, other: Column) -> Column:
    return one + other


def _read_card(value: Column) -> Column:
    """All but the first digit, which names the card scheme, and the check digit."""
    return _extract_decimal_digits(value.substr(lit(2), length(value) - 2))


def _write_card(value: Column, digits: Column) -> Column:
    body = array_prepend(digits, value.substr(1, 1).cast("int"))
    return _replace_decimal_digits(value, array_append(body, _luhn_check_digit(body)))


def _write_iban(value: Column, digits: Column) -> Column:
    def shift_in(rest: Column, character: Column) -> Column:
        return concat(rest.cast("string"), conv(character, 36, 10)).cast("int") % 97

    country = value.substr(1, 2)
    account = _replace_decimal_digits(substr(value, lit(5)), digits)
    rearranged = _extract_characters(concat(account, country, lit("00")), r"\S")
    check = 98 - aggregate(rearranged, lit(0), shift_in)
    return format_string("%s%02d%s", country, check, account)


def _read_iban(value: Column) -> Column:
    return _extract_decimal_digits(substr(value, lit(5)))


def _read_ssn(value: Column) -> Column:
    """Areas run from 1 to 899 without 666, and neither group nor serial number is 0."""
    area, group, serial = (split(value, "-")[at].cast("int") for at in range(3))
    area = area - when(area > 666, 2).otherwise(1)
    return array(
        _digit_struct(area, 898),
        _digit_struct(group - 1, 99),
        _digit_struct(serial - 1, 9_999),
    )


def _write_ssn(value: Column, digits: Column) -> Column:
    area = digits[0] + when(digits[0] >= 665, 2).otherwise(1)
    return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _select_by_octet_width(octet: Column, *choices: int) -> Column:
    return element_at(lit(list(choices)), length(octet))


def _read_ipv4(value: Column) -> Column:
    def digit(octet: Column) -> Column:
        least = _select_by_octet_width(octet, 0, 10, 100)
        radix = _select_by_octet_width(octet, 10, 90, 156)
        return _digit_struct(octet.cast("int") - least, radix)

    return transform(split(value, r"\."), digit)


def _write_ipv4(value: Column, digits: Column) -> Column:
    def octet(old: Column, digit: Column) -> Column:
        return (digit + _select_by_octet_width(old, 0, 10, 100)).cast("string")

    return array_join(zip_with(split(value, r"\."), digits, octet), ".")


def _date_format(separator: str, layout: str) -> Format:
    pattern = (
        layout.replace(".", r"\.")
        .replace("dd", "[0-3][0-9]")
        .replace("MM", "[01][0-9]")
    )
    pattern = pattern.replace("yyyy", "(?:19|20)[0-9]{2}") + rf"(?![{separator}]?\d)"
    n_eras, era_days = _DAY_RADICES

    def day(value: Column) -> Column:
        parts = (
            value.substr(layout.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        )
        return datediff(concat_ws("-", *parts).try_cast("date"), lit(_FIRST_DAY))

    def read(value: Column) -> Column:
        era = floor(day(value) / era_days)
        within = day(value) % era_days
        return array(_digit_struct(era, n_eras), _digit_struct(within, era_days))

    def write(value: Column, digits: Column) -> Column:
        new = date_add(lit(_FIRST_DAY), digits[0] * era_days + digits[1])
        template = (
            layout.replace("dd", "%3$02d")
            .replace("MM", "%2$02d")
            .replace("yyyy", "%1$d")
        )
        return format_string(template, year(new), month(new), F.day(new))

    return Format("date", pattern, read, write, lambda value: day(value).isNotNull())


def _delimited_format(
    name: str,
    before: str,
    secret: str,
    after: str = "",
    alphabets: Sequence[str] = _ALPHABETS,
) -> Format:
    """Values of which only the middle changes, each character within its alphabet."""
    parts = f"^({before})({secret})({after})$"

    def alphabet(character: Column) -> Column:
        fitting = (
            when(lit(letters).contains(character), letters) for letters in alphabets
        )
        return coalesce(*fitting)

    changing = f"[{''.join(alphabets)}]"

    def read(value: Column) -> Column:
        def digit(character: Column) -> Column:
            letters = alphabet(character)
            return _digit_struct(position(character, letters) - 1, length(letters))

        return transform(
            _extract_characters(regexp_extract(value, parts, 2), changing), digit
        )

    def write(value: Column, digits: Column) -> Column:
        def character(old: Column, digit: Column) -> Column:
            return alphabet(old).substr(digit + 1, lit(1))

        head, middle, tail = (
            regexp_extract(value, parts, group) for group in (1, 2, 3)
        )
        new = zip_with(_extract_characters(middle, changing), digits, character)
        return concat(head, _interleave(split(middle, changing), new), tail)

    return Format(name, f"(?:{before})(?:{secret})(?:{after}){_END}", read, write)


def _checksum_format(
    name: str,
    pattern: str,
    read: Callable[[Column], Column],
    write: Callable[[Column, Column], Column],
) -> Format:
    """Values with check digits, which are valid if writing them back changes nothing."""
    return Format(name, pattern, read, write, lambda v: write(v, read(v)["value"]) == v)


FORMATS = (
    _delimited_format("email", "", r"[\p{L}\d._%+-]{1,64}+", f"@{_DOMAIN}"),
    _checksum_format(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)" + _END,
        _read_iban,
        _write_iban,
    ),
    _checksum_format(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})" + _END,
        _read_card,
        _write_card,
    ),
    Format(
        "ssn",
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}" + _END,
        _read_ssn,
        _write_ssn,
    ),
    Format(
        "ipv4",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
        _read_ipv4,
        _write_ipv4,
    ),
    *(_date_format(separator, layout) for separator, layout in _DATE_LAYOUTS.items()),
    _delimited_format(
        "phone", r"(?:\+1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
    ),
    _delimited_format(
        "phone", r"\+\d{1,3}[ -]|\+\d\d", r"\d{7,12}|\d{1,5}(?:[ -]\d{2,8}){1,4}"
    ),
    _delimited_format(
        "secret", "AKIA", "[A-Z2-7]{16}", alphabets=[_ALPHABETS[2] + "234567"]
    ),
    _delimited_format(
        "secret", r"(?i:password|token|secret|api_key) ?[=:] ?[\"']?", r"[\w-]{12,}"
    ),
)


def pseudonymise(
    docs: DataFrame,
    key: str,
    formats: Sequence[Format] = FORMATS,
    reverse: bool = False,
) -> DataFrame:
    """Replace every valid value of the ``formats`` in each whole ``text`` by its pseudonym.

    Adds ``pii``, in place of any column of that name: the ``kind`` and ``pseudonym`` of each value
    in order. Lengths, separators and all other text stay, as do numbers that fail their check
    digit and dates that do not exist. With ``reverse`` the pseudonyms are turned back.

    A null text stays null and has no values. Every row is handled alone, so repeated rows and nulls
    in other columns stay. A hash of ``key`` is part of the query plan: guard the event log as you
    do the key.
    """
    if not key:
        raise ValueError("the key must not be empty")
    digest = hashlib.sha256(key.encode()).hexdigest()
    anywhere = rf"(?<![\p{{L}}\d])(?:{'|'.join(form.pattern for form in formats)})"

    def choose(number: Column, result: Callable[[Format], Column]) -> Column:
        return coalesce(
            *(when(number == at, result(form)) for at, form in enumerate(formats))
        )

    def replace(value: Column) -> Column:
        def replace_as(number: Column) -> Column:
            kind = choose(number, lambda form: lit(form.name))
            digits = choose(number, lambda form: form.read(value))
            permuted = let(
                digits,
                lambda old: permute_digits(old, concat(lit(digest), kind), reverse),
            )
            written = let(
                permuted,
                lambda new: choose(number, lambda form: form.write(value, new)),
            )
            is_valid = choose(number, lambda form: form.is_valid(value))
            return when(is_valid, _finding_struct(kind, written)).otherwise(
                _finding_struct(lit(None), value)
            )

        matching = (
            when(value.rlike(f"^(?:{f.pattern})$"), at) for at, f in enumerate(formats)
        )
        return let(coalesce(*matching), replace_as)

    def rewrite(findings: Column) -> Column:
        rewritten = _interleave(split("text", anywhere), findings["pseudonym"])
        return struct(
            when(size(findings) > 0, rewritten).otherwise(col("text")).alias("text"),
            F.filter(findings, lambda finding: finding["kind"].isNotNull()).alias(
                "pii"
            ),
        )

    candidates = regexp_extract_all(coalesce("text", lit("")), lit(anywhere), 0)
    return with_struct_fields(docs, let(transform(candidates, replace), rewrite))


def permute_digits(digits: Column, key: Column, reverse: bool = False) -> Column:
    """Apply ``feistel``, whose cost is quadratic, to chunks of at most ``CHUNK_DIGITS`` digits.

    The chunks are of even size, so that none is short enough to guess, and each has its own key.
    """
    n_digits = size(digits)
    n_chunks = greatest(ceil(n_digits / CHUNK_DIGITS), lit(1))

    def permuted(chunk_no: Column) -> Column:
        start, end = (
            (at * n_digits / n_chunks).cast("int") for at in (chunk_no, chunk_no + 1)
        )
        own_key = concat_ws("/", key, when(chunk_no > 0, chunk_no.cast("string")))
        chunk = struct(
            F.slice(digits, start + 1, end - start).alias("old"), own_key.alias("key")
        )
        return let(chunk, lambda bound: feistel(bound["old"], bound["key"], reverse))

    return flatten(transform(sequence(lit(0), n_chunks - 1), permuted))


def feistel(digits: Column, key: Column, reverse: bool = False) -> Column:
    """Permute an array of ``value`` and ``radix`` under a key, and give the new values.

    The digits at even and at odd places are the two halves. Each round adds to one of them the
    SHA-256 of the key, the radices, the round, the place and the other half.
    """
    radices = digits["radix"]

    def one_round(values: Column, round_no: Column) -> Column:
        resting = F.filter(values, lambda _, at: (at + round_no) % 2 == 1)

        def stepped(value: Column, at: Column) -> Column:
            message = struct(key, radices, round_no, at, resting).cast("string")
            step = conv(sha2(message, 256).substr(1, 12), 16, 10).cast("long")
            moved = pmod(value - step if reverse else value + step, radices[at]).cast(
                "int"
            )
            return when((at + round_no) % 2 == 0, moved).otherwise(value)

        return transform(values, stepped)

    rounds = list(range(ROUNDS))
    return aggregate(
        lit(rounds[::-1] if reverse else rounds), digits["value"], one_round
    )


def _finding_struct(kind: Column, pseudonym: Column) -> Column:
    return struct(kind.cast("string").alias("kind"), pseudonym.alias("pseudonym"))
