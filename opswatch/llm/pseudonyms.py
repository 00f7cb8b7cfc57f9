"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A value is a row of symbols, each with its own range: a digit, a letter, a byte
of a network address, a part of a day number.  A keyed Feistel network shifts
one half of the symbols by a digest of the other half, in turns.  That permutes
all values of one format, so equal values get equal pseudonyms everywhere and
different values never the same one.  Everything is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opswatch.llm.common import fresh, let

TURNS = 8
LETTERS = "abcdefghijklmnopqrstuvwxyz"
# 400 years of days from 1800 on, 146,097 = 189 * 773, as two symbols.
FIRST_DAY, DAY_RANGES = "1800-01-01", (189, 773)
EMAIL = r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)"
YEAR, DAY = r"(?:1[89]|2[01])\d\d", r"(?:0?[1-9]|[12]\d|3[01])"
DATE = "|".join(
    [
        # A time may follow.
        rf"(?<![\w-]){YEAR}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?=[Tt]\d\d|(?![\w-]))",
        *[rf"(?<![\w./-]){DAY}{mark}{DAY}{mark}{YEAR}(?![\w/-]|\.\d)" for mark in ("/", r"\.", "-")],
    ]
)
# Where two orders are possible, the day comes first.
DATE_FORMATS = ("yyyy/MM/dd", "dd/MM/yyyy", "MM/dd/yyyy", "d/M/yyyy", "M/d/yyyy")
# What may stand between two digits of a telephone number.
GAP = r"(?: ?[(/] ?|\)[ /-]{0,3}|[ .-])?"
PHONE = "|".join(
    [
        # With a country code; some countries have numbers of one length only.
        rf"(?<!\w)(?:\+|(?<![.+-])00(?=33|34|44|49))(?:1(?:{GAP}\d){{10}}|3[34](?: ?\(0\))?(?:{GAP}\d){{9}}|44(?: ?\(0\))?(?:{GAP}\d){{9,10}}|[2-9](?:{GAP}\d){{7,13}})(?!\w)",
        # (202) 555-0143
        r"(?<![\w.+-])(?:1[ .-])?(?:\([2-9]\d\d\)[ -]?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?!\w)",
        # 01 23 45 67 89
        r"(?<![\w.+-])0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{7,9})(?!\w)",
        # 030 12345678, 020 7946 0958; not a number before a card.
        r"(?<![\w.+-])(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}(?: ?[/-] ?| ))\d(?:[ -]?\d){5,7}(?!\w)(?!(?:[ -]\d{4}){2,3}(?![ -]?\d))",
        # 912 345 678, 612 34 56 78; not a part of a longer number.
        r"(?<![\w.+-])(?<!\d )[6-9]\d\d(?:(?: \d{3}){2}|(?: \d\d){3})(?!\w)(?! \d{3}(?!\d))",
    ]
)
# What stays of a telephone number: the country code, and a zero or one before the area code.
PHONE_START = r"^(?:(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?: ?\(0\))?|1(?=[ .-])|\(?0)"
# Neighbouring numbers with 13 or more digits in all; a card may stand anywhere among them.
NUMBERS = rf"(?<![\w.+-])(?=\d(?:[ -]?\d){{12}})\d++(?![\w@])(?:[ -](?!{DATE}|{PHONE})\d++(?![\w@]))*+"
# Digits of a card, the usual length first, and how cards begin.
CARD_LENGTHS, CARD_START = (16, 15, 19, 14, 13, 18, 17), "^(?:2[2-7]|[3-689])"
# Characters of an IBAN after its check digits, for countries whose numbers are often written with spaces.
IBAN_REST = {"AT": 16, "BE": 12, "CH": 17, "DE": 18, "DK": 14, "ES": 20, "FI": 14, "FR": 23, "GB": 18, "IE": 18, "IT": 23, "LU": 16, "NL": 14, "NO": 11, "PL": 24, "PT": 21, "SE": 20}
IBAN = rf"(?=[A-Z][A-Z]\d\d)(?<!\w)(?:{'|'.join(rf'{country}\d\d(?: ?[A-Z0-9]){{{n}}}' for country, n in IBAN_REST.items())}|[A-Z]{{2}}\d\d[A-Z0-9]{{11,30}})(?!\w)"
ANY = "|".join((EMAIL, IBAN, ADDRESS, DATE, PHONE, NUMBERS))


def permuted(symbols: Column, ranges: Column, key: str) -> Column:
    """Permute an array of numbers, each below the number at its place in ``ranges``."""
    half = F.floor(F.size(ranges) / 2)

    def turn(state: Column, n: Column) -> Column:
        is_left = lambda i: (i < half) == (n % 2 == 0)
        other = F.array_join(F.filter(state, lambda x, i: ~is_left(i)).cast("array<string>"), ",")
        digest = F.sha2(F.concat_ws("|", F.lit(key), n.cast("string"), F.array_join(ranges.cast("array<string>"), ","), other), 256)
        shift = lambda d, i: F.conv(F.substring(d, (i % 16) * 4 + 1, F.lit(4)), 16, 10).cast("int")
        return let(digest, lambda d: F.transform(state, lambda x, i: F.when(is_left(i), (x + shift(d, i)) % F.get(ranges, i)).otherwise(x)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TURNS)), symbols, turn)


def characters(value: Column, key: str) -> Column:
    """Permute the digits and lower-case letters of a value within their kind; other characters stay."""
    chars = F.split(value, "")
    is_digit, is_letter = lambda c: c.between("0", "9"), lambda c: c.between("a", "z")
    number = lambda c: F.when(is_digit(c), F.ascii(c) - 48).when(is_letter(c), F.ascii(c) - 97).otherwise(0)
    range_of = lambda c: F.when(is_digit(c), 10).when(is_letter(c), 26).otherwise(1)
    back = lambda c, x: F.when(is_digit(c), x.cast("string")).when(is_letter(c), F.substring(F.lit(LETTERS), x + 1, F.lit(1))).otherwise(c)
    return let(chars, lambda cs: F.array_join(F.zip_with(cs, permuted(F.transform(cs, number), F.transform(cs, range_of), key), back), ""))


def refilled(value: Column, new: Column, kept: str) -> Column:
    """``value`` with the characters of ``new`` in order; those that match the pattern ``kept`` stay in place."""
    place = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), kept, ""))
    return let(new, lambda n: F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike(kept), c).otherwise(F.substring(n, place(i), F.lit(1)))), ""))


def telephone(value: Column, key: str) -> Column:
    """Permute the digits after the country code or leading zero, so all spellings of a number get the same new digits."""
    start = F.regexp_extract(value, PHONE_START, 0)
    rest = F.substring(value, F.length(start) + 1, F.length(value))
    return F.concat(start, let(rest, lambda r: refilled(r, characters(F.regexp_replace(r, r"\D", ""), key), r"\D")))


def remainder_97(value: Column) -> Column:
    """Checksum of an account number without spaces: its letters count as 10 to 35, its first four characters last."""
    add = lambda total, c: F.when(c.between("0", "9"), total * 10 + F.ascii(c) - 48).otherwise(total * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(F.split(F.concat(F.substring(value, F.lit(5), F.length(value)), F.substring(value, 1, 4)), ""), F.lit(0), add)


def account(value: Column, key: str) -> Column:
    """Another IBAN of the same country and spelling with valid check digits; one with a wrong checksum stays."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    body = lambda p: F.upper(characters(F.lower(F.substring(p, F.lit(5), F.length(p))), key))
    country = F.substring(value, 1, 2)
    whole = lambda b: F.concat(country, F.lpad((98 - remainder_97(F.concat(country, F.lit("00"), b))).cast("string"), 2, "0"), b)
    return let(plain, lambda p: F.when(remainder_97(p) == 1, refilled(value, let(body(p), whole), " ")).otherwise(value))


def luhn_sum(digits: Column) -> Column:
    """Checksum of a string of digits, the last one counted once."""
    doubled = lambda c, i: F.when(i % 2 == 1, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), c.cast("int") + 1)).otherwise(c.cast("int"))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), doubled), F.lit(0), lambda total, x: total + x)


def card(value: Column, key: str) -> Column:
    """Permute all digits but the last, which becomes the new check digit; the separators stay."""
    digits = F.regexp_replace(value, "[ -]", "")
    body = characters(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    whole = let(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    return refilled(value, whole, "[ -]")


def cards(value: Column, key: str) -> Column:
    """Replace the cards among neighbouring numbers: the new text and how many cards it held.

    A card is a row of whole numbers with a valid checksum.  Numbers of one or
    two digits belong to a card only if nothing else stands beside it.
    """
    rows = F.flatten(F.array(*[F.regexp_extract_all(value, F.lit(rf"(?<!\d)(?=(\d(?:[ -]?\d){{{n - 1}}})(?!\d))"), F.lit(1)) for n in CARD_LENGTHS]))
    likely = F.filter(rows, lambda c: c.rlike(CARD_START) & ~c.rlike(r"\b\d\d?\b"))
    digits = lambda c: F.regexp_replace(c, "[ -]", "")
    valid = F.filter(F.concat(likely, F.array(value)), lambda c: F.length(digits(c)).between(13, 19) & (luhn_sum(digits(c)) % 10 == 0))

    def replace(state: Column, c: Column) -> Column:
        # New digits are written as letters until the end, so no later card can overlap them.
        place = F.concat(F.lit(r"(?<!\w)"), c, F.lit(r"(?!\w)"))
        times = F.size(F.regexp_extract_all(state["text"], place, F.lit(0)))
        new = F.when(times > 0, F.regexp_replace(state["text"], place, F.translate(card(c, key), "0123456789", LETTERS[:10]))).otherwise(state["text"])
        return F.struct(new.alias("text"), (state["changed"] + times).alias("changed"))

    start = F.struct(value.alias("text"), F.lit(0).alias("changed"))
    return F.aggregate(valid, start, replace, lambda state: F.struct(F.translate(state["text"], LETTERS[:10], "0123456789").alias("text"), state["changed"].alias("changed")))


def address(value: Column, key: str) -> Column:
    return F.array_join(permuted(F.split(value, r"\.").cast("array<int>"), F.array_repeat(F.lit(256), 4), key).cast("array<string>"), ".")


def date(value: Column, key: str) -> Column:
    """Another day in the same format; null for a day that doesn't exist."""
    high, low = DAY_RANGES
    first = F.lit(FIRST_DAY).cast("date")

    def moved(form: str) -> Column:
        day = F.date_diff(F.try_to_date(F.translate(value, ".-", "//"), form), first)
        new = permuted(F.array(F.floor(day / low).cast("int"), day % low), F.array(F.lit(high), F.lit(low)), key)
        return let(new, lambda m: F.date_format(F.date_add(first, F.get(m, 0) * low + F.get(m, 1)), form))

    return F.replace(F.coalesce(*map(moved, DATE_FORMATS)), F.lit("/"), F.regexp_extract(value, "[/.-]", 0))


def pseudonym(value: Column, key: str) -> Column:
    """The new text of one found value and how many values changed in it; numbers without a valid checksum and days that don't exist stay."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    new = (
        F.when(whole(EMAIL), F.concat_ws("@", characters(F.lower(local), key), domain))
        .when(whole(IBAN), account(value, key))
        .when(whole(ADDRESS), address(value, key))
        .when(whole(DATE), F.coalesce(date(value, key), value))
        .when(whole(PHONE), telephone(value, key))
    )
    single = let(new, lambda n: F.when(n.isNotNull(), F.struct(n.alias("text"), (n != value).cast("int").alias("changed"))))
    return F.coalesce(single, cards(value, key))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal values in ``text`` by pseudonyms of the same format.

    Covers payment card numbers with a valid checksum, also beside other
    numbers; IBANs with valid check digits; telephone numbers with a country
    code, and national ones as written in English, French, German and Spanish
    texts; ISO dates, also before a time, and days, months and four-digit
    years in numbers; IPv4 addresses; and the local part of e-mail addresses.
    All spellings of a telephone number get the same new digits.  All rows and
    columns are kept, with a new column ``replaced`` that counts the changed values.  A null text stays null; a text without
    such values is returned as it is.  ``key`` is secret: whoever has it can
    undo the permutation.
    """
    text, pattern = F.col("text"), F.lit(ANY)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    count, values, row = (fresh(docs, name) for name in ("replaced", "found_values", "new_values"))
    rows = docs.withColumn(values, found).withColumn(row, F.transform(values, lambda v: pseudonym(v, key)))
    woven = F.zip_with(F.split(text, ANY, -1), F.col(row), lambda gap, new: F.concat(gap, F.coalesce(new["text"], F.lit(""))))
    changed = F.aggregate(row, F.lit(0), lambda total, new: total + new["changed"])
    return rows.select(
        *[F.when(F.size(values) > 0, F.array_join(woven, "")).otherwise(text).alias(c) if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce(changed, F.lit(0)).alias(count),
    )
