"""Replaces personal numbers, dates and addresses by pseudonyms of the same format.

A value that passes its kind's check is permuted among all valid values of that
kind with a keyed Feistel network: a card number becomes another one with a right
check digit, a date another date. The same value always gets the same pseudonym,
so records stay linked across documents, and different values never share one.

The key is a column, filled from a table when the job runs, so query plans and logs
name it but don't show it. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.staging import staged

ROUNDS = 8
FIRST_DAY = "1900-01-01"
#: 1900-01-01 to 2099-12-31 are 73,049 days, the product of these two.
DAYS = (319, 229)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What may be personal, by kind. A match starts and ends where the surrounding number or word does.
PATTERNS = {
    "email": r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@[A-Za-z\d-]++(?:\.[A-Za-z\d-]++){1,8}",
    "ip": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)",
    "date": r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w/-]|\.\d)",
    "national_id": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\w)|(?<![\w+])\+\d{8,15}(?!\w)",
    "card": r"(?<![\w.-])(?:\d{13,19}|\d{4} \d{4} \d{4} \d{4}|\d{4}-\d{4}-\d{4}-\d{4})(?![\w-])",
}
#: Contact data and card numbers in one plain form each, none next to a further ASCII letter or digit.
CONTACTS = {
    "emails": r"(?<![A-Za-z\d._+-])[A-Za-z\d._+-]++@[A-Za-z\d-]++(?:\.[A-Za-z\d-]++){0,126}\.[A-Za-z]{2,}(?![A-Za-z\d])",
    "phones": r"(?<![A-Za-z\d])\+\d{1,3} \(\d{3}\) \d{3}-\d{4}(?![A-Za-z\d])",
    "ips": rf"(?<![A-Za-z\d])(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?![A-Za-z\d]|\.\d)",
    "cards": r"(?<![A-Za-z\d])\d{16}(?![A-Za-z\d])",
}


def secret_key(spark: SparkSession, path: str | None = None) -> Column:
    """The key in a text file of one line, to add to rows as a column.

    Keep the file where only this job can read it: whoever has the key can undo
    the pseudonyms. Without a path, the job draws a key of its own and keeps it in
    the cluster's shared folder, so pseudonyms agree within one run only.
    """
    if path:
        return spark.read.text(path).scalar()
    drawn = F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
    return staged(spark.range(1).select(F.concat(drawn, drawn).alias("key")), "pseudonym_key").scalar()


def _hashed(key: Column, kind: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), half.cast("string")), 256)


def _whole(number: Column, by: Column) -> Column:
    return F.call_function("div", number, by)


def _permuted(number: Column, first: Column, second: Column, key: Column, kind: str) -> Column:
    """A keyed permutation of 0 to first * second - 1: each part is shifted by a hash of the other."""
    def shifted(part: Column, other: Column, size: Column, turn: Column) -> Column:
        shift = F.conv(F.substring(_hashed(key, kind, turn, other), 1, 15), 16, 10).cast("long")
        return (part + shift % size) % size

    def step(state: Column, turn: Column) -> Column:
        return F.when(turn % 2 == 0, F.struct(
            shifted(state["a"], state["b"], first, turn).alias("a"), state["b"].alias("b"))).otherwise(F.struct(
                state["a"].alias("a"), shifted(state["b"], state["a"], second, turn).alias("b")))

    start = F.struct(_whole(number, second).alias("a"), (number % second).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: s["a"] * second + s["b"])


def _ten_to(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def _digits_permuted(digits: Column, key: Column, kind: str) -> Column:
    """Up to 18 digits as other digits of the same number."""
    n = F.length(digits)
    half = _whole(n, F.lit(2)).cast("int")
    return F.lpad(_permuted(digits.cast("long"), _ten_to(n - half), _ten_to(half), key, kind).cast("string"), n, "0")


def _laid_out(value: Column, digits: Column) -> Column:
    """`value` with its digits replaced in turn and everything else in place."""
    def place(char: Column, i: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"\D", ""))
        return F.when(char.rlike(r"\d"), F.substring(digits, nth, F.lit(1))).otherwise(char)
    return F.array_join(F.transform(F.split(value, ""), place), "")


def _card(value: Column, key: Column, kept: int = 1) -> Column:
    """Keeps the first digit, which names the network, and closes with the right check digit."""
    digits = F.regexp_replace(value, r"\D", "")
    inner = F.substring(digits, F.lit(kept + 1), F.length(digits) - kept - 1)
    body = F.concat(F.substring(digits, 1, kept), _digits_permuted(inner, key, "card"))
    last = F.filter(F.array(*(F.lit(str(d)) for d in range(10))), lambda d: F.call_function("luhn_check", F.concat(body, d)))[0]
    return F.when(F.call_function("luhn_check", digits), _laid_out(value, F.concat(body, last)))


def _phone(value: Column, key: Column) -> Column:
    """Keeps the country code: what stands before the last ten digits, one digit at least after a plus."""
    digits = F.regexp_replace(value, r"\D", "")
    own = F.least(F.lit(10), F.length(digits) - F.when(value.startswith("+"), 1).otherwise(0))
    return _laid_out(value, F.concat(F.substring(digits, F.lit(1), F.length(digits) - own),
                                     _digits_permuted(F.right(digits, own), key, "phone")))


def _ip(value: Column, key: Column) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda n, part: n * 256 + part.cast("long"))
    other = _permuted(number, F.lit(65536), F.lit(65536), key, "ip")
    return F.concat_ws(".", *((_whole(other, F.lit(256**i)) % 256).cast("string") for i in (3, 2, 1, 0)))


def _national_id(value: Column, key: Column) -> Column:
    """Areas 001 to 899 without 666, groups 01 to 99 and serial numbers 0001 to 9999."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    place = area - 1 - (area > 666).cast("int")
    other = _permuted((place * 99 + group - 1) * 9999 + serial - 1, F.lit(898 * 99), F.lit(9999), key, "national_id")
    place = _whole(other, F.lit(99 * 9999)) + 1
    return F.concat_ws("-", F.lpad((place + (place >= 666).cast("int")).cast("string"), 3, "0"),
                       F.lpad((_whole(other, F.lit(9999)) % 99 + 1).cast("string"), 2, "0"),
                       F.lpad((other % 9999 + 1).cast("string"), 4, "0"))


def _date(value: Column, key: Column) -> Column:
    """A real day of 1900 to 2099, as year, month, day, as day.month.year or as month/day/year."""
    def written(layout: str) -> Column:
        day = F.datediff(F.try_to_date(value, layout), F.lit(FIRST_DAY).cast("date")).cast("long")
        other = _permuted(day, F.lit(DAYS[0]), F.lit(DAYS[1]), key, "date")
        return F.when((day >= 0) & (day < DAYS[0] * DAYS[1]), F.date_format(
            F.date_add(F.lit(FIRST_DAY).cast("date"), other.cast("int")), layout))
    return (F.when(value.rlike(r"^\d{4}-"), written("yyyy-MM-dd")).when(value.rlike(r"^\d{4}/"), written("yyyy/MM/dd"))
            .when(value.contains("."), written("dd.MM.yyyy")).otherwise(written("MM/dd/yyyy")))


def _rotated(text: Column, hashed: Column) -> Column:
    """Move every ASCII letter and digit on within its alphabet, each by its own part of the hash."""
    def moved(char: Column, i: Column) -> Column:
        by = F.conv(F.substring(hashed, i % 60 + 1, F.lit(4)), 16, 10).cast("int")
        out = F.when(F.lit(False), char)
        for alphabet in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
            at = F.instr(F.lit(alphabet), char) - 1
            out = out.when((char != "") & (at >= 0), F.substring(F.lit(alphabet), (at + by) % len(alphabet) + 1, F.lit(1)))
        return out.otherwise(char)
    return F.array_join(F.transform(F.split(text, ""), moved), "")


def _email(value: Column, key: Column) -> Column:
    """Keeps the domain and the layout of the name before it."""
    name = F.substring_index(value, "@", 1)
    half = _whole(F.length(name), F.lit(2)).cast("int")
    start = F.struct(F.substring(name, F.lit(1), half).alias("a"), F.substring(name, half + 1, F.length(name)).alias("b"))

    def step(state: Column, turn: Column) -> Column:
        return F.struct(state["b"].alias("a"),
                        _rotated(state["a"], _hashed(key, "email", turn, state["b"])).alias("b"))

    other = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: F.concat(s["a"], s["b"]))
    return F.concat(other, F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one match of `PATTERNS`, or null if it isn't valid for its kind."""
    def whole(kind: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[kind]})$")
    return (F.when(value.contains("@"), _email(value, key)).when(whole("ip"), _ip(value, key))
            .when(whole("date"), _date(value, key)).when(whole("national_id"), _national_id(value, key))
            .when(whole("phone"), _phone(value, key)).otherwise(_card(value, key)))


def _contact(value: Column, key: Column) -> Column:
    """The pseudonym of one match of `CONTACTS`, which keeps nothing but the layout, or null if it isn't valid.

    Mail addresses that differ in case only are one.
    """
    name = F.substring(F.sha2(F.concat_ws("|", key, F.lit("address"), F.lower(value)), 256), 1, 32)
    digits = F.regexp_replace(value, r"\D", "")
    return (F.when(value.contains("@"), F.concat(name, F.lit("@mail.invalid")))
            .when(value.startswith("+"), _laid_out(value, _digits_permuted(digits, key, "contact")))
            .when(value.contains("."), _ip(value, key)).otherwise(_card(value, key, kept=0)))


def _replaced(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    """`text` with each match for which `new` gives a value replaced by it, and the array `old` of those matches."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), F.transform(found, lambda m: F.struct(
        m.alias("old"), new(m).alias("new"))), lambda piece, m: F.struct(piece.alias("piece"), m.alias("m")))
    none = F.array().cast("array<string>")
    done = F.aggregate(
        F.array(pieces), F.struct(F.lit("").alias("text"), none.alias("old")), lambda _, all_pieces: F.struct(
            F.array_join(F.transform(all_pieces, lambda p: F.concat(p["piece"], F.coalesce(p["m"]["new"], p["m"]["old"], F.lit("")))), "").alias("text"),
            F.transform(F.filter(all_pieces, lambda p: p["m"]["new"].isNotNull()), lambda p: p["m"]["old"]).alias("old")))
    return F.when(text.rlike(r"@|\d\D{0,2}\d"), done).otherwise(F.struct(text.alias("text"), none.alias("old")))


def pseudonymised(text: Column, key: Column) -> Column:
    """A struct of the whole text with pseudonyms (`text`) and the array of what they replaced (`old`).

    Null stays null. Numbers and dates that fail their check stay as they are.
    """
    return _replaced(text, "|".join(PATTERNS.values()), lambda m: pseudonym(m, key))


def without_contacts(text: Column, key: Column) -> Column:
    """Like `pseudonymised`, for `CONTACTS` only, and with pseudonyms that keep no part of the original."""
    return _replaced(text, "|".join(CONTACTS.values()), lambda m: _contact(m, key))
