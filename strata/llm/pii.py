"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Every value that passes its validity check is replaced by another valid value of the same
format.  The replacement is a keyed Feistel permutation, so equal values get equal
pseudonyms in every document, different values never share one, and whoever lacks the key
cannot go back.  All of it is SQL expressions.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import unused

ROUNDS = 8

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}+\.){1,126}[A-Za-z]{2,}"
ADDRESS = r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w]|\.[0-9])"
YEAR_FIRST = r"(?<![\w-])[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:(?=T[0-9]{2})|(?![\w-]))"
YEAR_LAST = r"(?<![\w./])(?:[0-9]{1,2}/[0-9]{1,2}/|[0-9]{1,2}\.[0-9]{1,2}\.)[0-9]{4}(?:(?=T[0-9]{2})|(?![\w/]|\.[0-9]))"
SOCIAL = r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
# After +1 the separators may be left out; otherwise they tell a phone number from others.
PHONE = (
    r"(?:(?<!\w)\+1[ .-]?(?:\([2-9][0-9]{2}\)|[2-9][0-9]{2})[ .-]?[2-9][0-9]{2}[ .-]?[0-9]{4}"
    r"|(?<![\w-])(?:1[ .-]|1(?=\())?(?:\([2-9][0-9]{2}\)[ .-]?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4})(?![\w-])"
)
ABROAD = r"(?<!\w)\+(?!1[ (.-])[1-9][0-9]{1,2}(?:[ .-]?\(?[0-9]{2,4}\)?){2,4}(?![\w-])"
# The first alternative that fits wins, so the more specific ones come first.
OTHERS = "|".join((EMAIL, ADDRESS, YEAR_FIRST, YEAR_LAST, SOCIAL, PHONE, ABROAD))
DIGITS = r"[0-9](?:[ -]?[0-9]){12}"  # as many as the shortest card has
# Digits grouped in any way, if no other number stands beside them.
ALONE = r"(?<![\w-])(?<![0-9] )([0-9](?:[ -]?[0-9]){12,18})(?![\w-]| [0-9])"
# Beside other numbers: from every group, the runs of each length that end with a group.
BESIDE = [
    rf"(?<![0-9A-Za-z_])(?=([0-9]{{4}}(?:[ -]?[0-9]){{{n - 4}}})(?![\w-]))" for n in (16, 15, 14, 19, 18, 17, 13)
]
CARD_GROUPS = r"^[0-9]{4,}(?:[ -][0-9]{3,})*(?:[ -][0-9]{1,2})?$"

FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # their product: the days up to 2099-12-31


def secret_key() -> str:
    """The key in the environment variable ``PSEUDONYM_KEY``, or else a new random one.

    With a random key, equal values are linked within one run only.
    """
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)


def _div(a: Column, b: Column | int) -> Column:
    """Whole-number division."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out a single time however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _permute(value: Column, left: Column, right: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the whole numbers below ``left * right``.

    The number is a pair of digits in bases ``left`` and ``right``.  Each round adds a keyed
    hash of one digit to the other, which can be undone, so no two numbers collide.
    """
    left, right = left.cast("long"), right.cast("long")

    def turn(pair: Column, i: Column) -> Column:
        odd = i % 2 == 1
        seen = F.when(odd, pair["r"]).otherwise(pair["l"])
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i, left, right, seen).cast("binary"), 256)
        added = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return F.struct(
            F.when(odd, (pair["l"] + added % left) % left).otherwise(pair["l"]).alias("l"),
            F.when(odd, pair["r"]).otherwise((pair["r"] + added % right) % right).alias("r"),
        )

    start = F.struct(_div(value, right).alias("l"), F.pmod(value, right).alias("r"))
    whole = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)
    return _once(whole, lambda pair: pair["l"] * right + pair["r"])


def _permute_digits(digits: Column, base: int, key: str, kind: str) -> Column:
    """Permute a string of digits in a base of 10 or 36 among those of its length."""
    n = F.length(digits)
    power = lambda k: F.get(F.array(*(F.lit(base**i).cast("long") for i in range(10 if base == 10 else 7))), k)
    value = F.conv(digits, base, 10).cast("long")
    half = F.floor(n / 2).cast("int")
    return F.lower(F.lpad(F.conv(_permute(value, power(half), power(n - half), key, kind).cast("string"), 10, base), n, "0"))


def _only(text: Column, kept: str) -> Column:
    return F.regexp_replace(text, f"[^{kept}]", "")


def _refill(shape: Column, characters: Column, kept: str) -> Column:
    """Put characters, in order, in the places of ``shape`` that hold one of ``kept``."""

    def fill(both: Column) -> Column:
        shape, characters = both["shape"], both["characters"]
        places = F.transform(F.sequence(F.lit(1), F.length(shape)), lambda i: F.substring(shape, i, F.lit(1)))
        rank = lambda i: F.length(_only(F.substring(shape, F.lit(1), i + 1), kept))
        put = lambda c, i: F.when(c.rlike(f"[{kept}]"), F.substring(characters, rank(i), F.lit(1))).otherwise(c)
        return F.array_join(F.transform(places, put), "")

    return _once(F.struct(shape.alias("shape"), characters.alias("characters")), fill)


def _luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a string of digits whose last is the check digit."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = _once(
        F.reverse(digits),
        lambda d: F.transform(F.sequence(F.lit(1), F.length(d)), lambda i: F.substring(d, i, F.lit(1)).cast("int")),
    )
    return F.aggregate(F.transform(each, doubled), F.lit(0), lambda a, d: a + d)


def _is_card(digits: Column) -> Column:
    return _luhn_sum(digits) % 10 == 0


def _cards(body: Column) -> Column:
    """The different cards in a text as they are written, the likelier of two readings first."""
    every = lambda pattern: F.regexp_extract_all(body, F.lit(pattern), F.lit(1))
    beside = F.filter(F.concat(*map(every, BESIDE)), lambda x: x.rlike(CARD_GROUPS))
    return F.filter(F.array_distinct(F.concat(every(ALONE), beside)), lambda x: _is_card(_only(x, "0-9")))


def _card(found: Column, key: str) -> Column:
    """Keeps the first digit, which names the network, and a right check digit."""
    digits = _only(found, "0-9")
    n = F.length(digits)
    body = F.concat(
        F.substring(digits, 1, 1), _permute_digits(F.substring(digits, F.lit(2), n - 2), 10, key, "card")
    )
    check = lambda b: (10 - _luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10
    new = _once(body, lambda b: F.concat(b, check(b).cast("string")))
    return F.when(_is_card(digits), _refill(found, new, "0-9"))


def _phone(found: Column, key: str) -> Column:
    """Area code and exchange keep their range of 200 to 999; the country code stays."""
    digits = _only(found, "0-9")
    part = lambda at, n: F.substring(F.right(digits, F.lit(10)), at, n).cast("long")
    value = ((part(1, 3) - 200) * 800 + part(4, 3) - 200) * 10_000 + part(7, 4)

    def number(mixed: Column) -> Column:
        exchange = _div(mixed, 10_000)
        return (_div(exchange, 800) + 200) * 10_000_000 + (exchange % 800 + 200) * 10_000 + mixed % 10_000

    new = _once(_permute(value, F.lit(80_000), F.lit(80_000), key, "phone"), number)
    country = F.when(F.length(digits) > 10, F.lit("1")).otherwise("")
    return _refill(found, F.concat(country, new.cast("string")), "0-9")


def _abroad(found: Column, key: str) -> Column:
    """The first two digits, which hold the country, stay."""
    digits = _only(found, "0-9")
    n = F.length(digits)
    new = F.concat(F.substring(digits, 1, 2), _permute_digits(F.substring(digits, F.lit(3), n - 2), 10, key, "abroad"))
    return F.when(n.between(8, 15), _refill(found, new, "0-9"))


def _address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda x: x.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda a, x: a * 256 + x)
    new = _permute(value, F.lit(1 << 16), F.lit(1 << 16), key, "address")
    octet = lambda n, b: F.shiftright(n, b).bitwiseAND(F.lit(255)).cast("string")
    return F.when(F.array_max(parts) < 256, _once(new, lambda n: F.concat_ws(".", *(octet(n, b) for b in (24, 16, 8, 0)))))


def _social(found: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999."""
    part = lambda at, n: F.substring(found, at, n).cast("long")
    area, group, serial = part(1, 3), part(5, 2), part(8, 4)
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    value = ((area - 1 - (area > 666).cast("long")) * 99 + group - 1) * 9_999 + serial - 1

    def number(new: Column) -> Column:
        high = _div(new, 9_999)
        place = _div(high, 99)
        return F.concat_ws(
            "-",
            F.lpad((place + 1 + (place >= 665).cast("long")).cast("string"), 3, "0"),
            F.lpad((high % 99 + 1).cast("string"), 2, "0"),
            F.lpad((new % 9_999 + 1).cast("string"), 4, "0"),
        )

    return F.when(valid, _once(_permute(value, F.lit(898 * 99), F.lit(9_999), key, "social"), number))


def _date(found: Column, key: str) -> Column:
    """Days from 1900 to 2099.  With slashes the month comes first unless only the day can.

    If a day or month is written with one digit, so are those of the pseudonym that can be.
    """
    alone = r"(?<![0-9])[0-9](?![0-9])"
    short, found = found.rlike(alone), F.regexp_replace(found, f"({alone})", "0$1")
    result = None
    for shape, form in (
        (YEAR_FIRST, "yyyy-MM-dd"),
        (r"^[0-9]{2}/", "MM/dd/yyyy"),
        (r"^[0-9]{2}/", "dd/MM/yyyy"),
        (r"^[0-9]{2}\.", "dd.MM.yyyy"),
    ):
        day = F.datediff(F.try_to_date(found, form), F.lit(FIRST_DAY).cast("date"))
        fits = found.rlike(shape) & day.between(0, DAYS[0] * DAYS[1] - 1)
        new = _permute(day.cast("long"), F.lit(DAYS[0]), F.lit(DAYS[1]), key, "date").cast("int")
        value = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), new), form)
        result = F.when(fits, value) if result is None else result.when(fits, value)
    return F.when(short, F.regexp_replace(result, r"(?<![0-9])0(?=[0-9](?![0-9]))", "")).otherwise(result)


def _email(found: Column, key: str) -> Column:
    """Letters and digits before the @ are permuted, twelve at a time; the domain stays."""
    name, domain = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    blocks = F.regexp_extract_all(F.lower(_only(name, "A-Za-z0-9")), F.lit(".{1,12}"), F.lit(0))
    new = F.array_join(F.transform(blocks, lambda b: _permute_digits(b, 36, key, "email")), "")
    return F.concat(_refill(name, new, "A-Za-z0-9"), F.lit("@"), domain)


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    pseudonym: object


KINDS = (
    Kind("email", "@", _email),
    Kind("address", f"^{ADDRESS}$", _address),
    Kind("date", f"^(?:{YEAR_FIRST}|{YEAR_LAST})$", _date),
    Kind("social", f"^{SOCIAL}$", _social),
    Kind("phone", f"^{PHONE}$", _phone),
    Kind("abroad", r"^\+", _abroad),
    Kind("card", "^[0-9]", _card),
)


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace the personal values in a text column by their pseudonyms.

    Covered are payment cards (Luhn), phone numbers, US social security numbers, IPv4
    addresses, e-mail addresses and dates from 1900 to 2099.  A value that fails its check,
    such as an impossible date, stays as it is.  A card beside other numbers is found if its
    first group has four digits or more and the others, but for the last, three.  Null texts
    stay null; all other columns and all rows are unchanged.  ``count`` names a column for the number of values replaced; a
    column that already has that name is replaced.
    """
    cards, any_, gaps, found, new = unused(docs, "cards", "any", "gaps", "found", "new")
    body = F.col(text)
    cut = docs.withColumn(cards, F.when(body.rlike(DIGITS), _cards(body)))
    # Only runs of digits that are cards are looked for, so none hides another value.
    with_cards = F.concat(F.lit(OTHERS + r"|(?<![0-9A-Za-z_])(?:"), F.array_join(cards, "|"), F.lit(r")(?![\w-])"))
    some = F.size(cards) > 0
    has = some | (body.rlike("[0-9@]") & body.rlike(OTHERS))
    cut = cut.withColumn(any_, F.when(has, F.when(some, with_cards).otherwise(OTHERS)))
    cut = cut.withColumns(
        {gaps: F.split(body, F.col(any_)), found: F.regexp_extract_all(body, F.col(any_), F.lit(0))}
    )

    def pseudonym(value: Column) -> Column:
        chosen = None
        for kind in KINDS:
            fits, result = value.rlike(kind.pattern), kind.pseudonym(value, key)
            chosen = F.when(fits, result) if chosen is None else chosen.when(fits, result)
        return chosen

    cut = cut.withColumn(new, F.transform(found, pseudonym))
    value = lambda i: F.coalesce(F.get(F.col(new), i), F.get(F.col(found), i), F.lit(""))
    # Naming the pseudonyms outside the lambda too keeps the planner from moving their
    # calculation into it, where it would run again for every gap.
    joined = F.when(
        F.size(new) > 0, F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, value(i))), "")
    )
    columns = {text: F.coalesce(joined, body)}
    if count:
        columns[count] = F.coalesce(F.size(F.array_compact(new)), F.lit(0))
    return cut.withColumns(columns).drop(cards, any_, gaps, found, new)
