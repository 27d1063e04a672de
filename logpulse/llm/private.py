"""Pseudonyms for personal numbers and dates that keep their format.

A Feistel network permutes the values of each format under a key, so equal
values get equal pseudonyms in all documents, different values stay different,
and a pseudonym is again a valid value: a card number passes its check digit, a
date exists and is written as before.  Numbers that only look like a card, such as
times in milliseconds, stay as they are.  Phone numbers may have any digits, also
ones that no network deals out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,6}"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9])"
PHONE = r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
DATE = r"(?<![0-9-])(?:18|19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9-])"
NUMBERS_DATE = r"(?<![0-9./])(?:[0-3][0-9]/[0-3][0-9]/|[0-3][0-9]\.[01][0-9]\.)(?:18|19|20)[0-9]{2}(?![0-9/])"
CARD = r"(?<![0-9])[2-6](?:[ -]?[0-9]){12,18}(?![0-9])"

MONTHS = "January February March April May June July August September October November December".split()
MONTH = rf"(?:{'|'.join(MONTHS)})"
WORDS_DATE = rf"(?:\b{MONTH} [0-3]?[0-9], |(?<![0-9])[0-3]?[0-9] {MONTH} )(?:18|19|20)[0-9]{{2}}(?![0-9])"

ANY = "|".join([EMAIL, ADDRESS, PHONE, SOCIAL, DATE, NUMBERS_DATE, WORDS_DATE, CARD])

#: Dates move within spans of 100 years from this day on; 75 * 487 days make one span.
FIRST_DAY = "1830-01-01"


def _draw(key: str, kind: str, turn: Column, value: Column) -> Column:
    """A keyed number of 48 bits."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn, value), 256), 1, 12), 16, 10).cast("long")


def permute(left: Column, right: Column, lefts: Column, rights: Column, key: str, kind: str) -> Column:
    """Permute the pairs of ``left`` below ``lefts`` and ``right`` below ``rights``; a struct of both."""

    def turn(pair: Column, i: Column) -> Column:
        moved = F.pmod(pair.l + _draw(key, kind, i, pair.r), lefts)
        other = F.pmod(pair.r + _draw(key, kind, i, pair.l), rights)
        return F.struct(F.when(i % 2 == 0, moved).otherwise(pair.l).alias("l"), F.when(i % 2 == 1, other).otherwise(pair.r).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _number(digits: Column) -> Column:
    return F.coalesce(digits.try_cast("long"), F.lit(0).cast("long"))


def _padded(value: Column, width: Column | int) -> Column:
    return F.lpad(value.cast("string"), width, "0")


def _fill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced by ``digits`` one after the other."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("i"))

    def add(done: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(F.concat(done.out, F.when(digit, F.substr(digits, done.i, F.lit(1))).otherwise(c)).alias("out"), (done.i + digit.cast("int")).alias("i"))

    return F.aggregate(F.split(shape, ""), start, add).out


def _check_sum(digits: Column) -> Column:
    """The sum that is a multiple of ten in a valid card number."""

    def add(total: Column, i: Column) -> Column:
        d = _number(F.substr(digits, F.length(digits) - i, F.lit(1))) * (1 + i % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0).cast("long"), add)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = F.substr(digits, F.lit(2), F.length(digits) - 2)
    half = F.floor(F.length(body) / 2).cast("int")
    rest = F.length(body) - half
    new = permute(_number(F.substr(body, F.lit(1), half)), _number(F.substr(body, half + 1, rest)), F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), rest).cast("long"), key, "card")
    open_ = F.concat(F.substring(digits, 1, 1), _padded(new.l, half), _padded(new.r, rest))
    last = F.pmod(-_check_sum(F.concat(open_, F.lit("0"))), F.lit(10))
    return F.when(_check_sum(digits) % 10 == 0, _fill(value, F.concat(open_, last.cast("string")))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    ten = F.substring(_digits(value), -10, 10)
    new = permute(_number(F.substring(ten, 1, 3)), _number(F.substring(ten, 4, 7)), F.lit(1_000), F.lit(10_000_000), key, "phone")
    country = F.when(F.length(_digits(value)) == 11, "1").otherwise("")
    return _fill(value, F.concat(country, _padded(new.l, 3), _padded(new.r, 7)))


def _address(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), _number)
    new = permute(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65_536), F.lit(65_536), key, "address")
    return F.when(F.exists(part, lambda p: p > 255), value).otherwise(
        F.concat_ws(".", F.shiftright(new.l, 8), new.l % 256, F.shiftright(new.r, 8), new.r % 256)
    )


def _social(value: Column, key: str) -> Column:
    area, group, serial = (_number(p) for p in (F.substring(value, 1, 3), F.substring(value, 5, 2), F.substring(value, 8, 4)))
    new = permute(area - 1 - (area > 666).cast("int"), (group - 1) * 9_999 + serial - 1, F.lit(898), F.lit(99 * 9_999), key, "social")
    moved = new.l + 1 + (new.l >= 665).cast("int")
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, F.concat_ws("-", _padded(moved, 3), _padded(F.floor(new.r / 9_999) + 1, 2), _padded(new.r % 9_999 + 1, 4))).otherwise(value)


def _moved_day(date: Column, key: str) -> Column:
    """Another date in the same span of 100 years; null for null and for dates before the first span."""
    first = F.lit(FIRST_DAY).cast("date")
    day = F.datediff(date, first)
    within = F.pmod(day, F.lit(36_525))
    new = permute(F.floor(within / 487), within % 487, F.lit(75), F.lit(487), key, "date")
    return F.when(day >= 0, F.date_add(first, (F.floor(day / 36_525) * 36_525 + new.l * 487 + new.r).cast("int")))


def _date(value: Column, key: str) -> Column:
    return F.coalesce(_moved_day(value.try_cast("date"), key).cast("string"), value)


def _numbers_date(value: Column, key: str) -> Column:
    """Day first, or month first where only that gives a date; its pseudonym then has a day over 12 as well, so it reads alike."""
    parts = F.split(value, "[./]")
    day_first = F.concat_ws("-", parts[2], parts[1], parts[0]).try_cast("date")
    month_first = F.when(parts[1] > "12", F.concat_ws("-", parts[2], parts[0], parts[1]).try_cast("date"))

    def walk(date: Column, _: Column) -> Column:
        return F.when(F.dayofmonth(date) > 12, date).otherwise(_moved_day(date, key))

    far = F.aggregate(F.sequence(F.lit(1), F.lit(40)), _moved_day(month_first, key), walk)
    between = F.substring(value, 3, 1)
    new = F.when(day_first.isNotNull(), F.date_format(_moved_day(day_first, key), "dd/MM/yyyy")).otherwise(F.date_format(far, "MM/dd/yyyy"))
    return F.coalesce(F.replace(new, F.lit("/"), between), value)


def _words_date(value: Column, key: str) -> Column:
    """``March 14, 1988`` or ``14 March 1988``; a day keeps its leading zero only if it has two digits anyway."""
    name, numbers = F.regexp_extract(value, "[A-Z][a-z]+", 0), F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), name)
    new = _moved_day(F.concat_ws("-", numbers[1], _padded(month, 2), _padded(numbers[0], 2)).try_cast("date"), key)
    called = F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(new))
    day, year = F.dayofmonth(new).cast("string"), F.year(new).cast("string")
    written = F.when(value.contains(","), F.concat(called, F.lit(" "), day, F.lit(", "), year)).otherwise(F.concat_ws(" ", day, called, year))
    return F.coalesce(written, value)


def _email(value: Column, key: str) -> Column:
    """The name before the @: each letter and digit moves within its kind, first those at odd places, then at even ones."""
    name = F.substring_index(value, "@", 1)

    def turn(text: Column, i: Column) -> Column:
        letters = F.split(text, "")
        fixed = F.array_join(F.filter(letters, lambda c, at: at % 2 != i % 2), "")
        # One digest has two hex digits for each of the 64 characters that a name may have.
        steps = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), i, F.length(text), fixed), 512)

        def moved(steps: Column) -> Column:
            def move(c: Column, at: Column) -> Column:
                step = F.conv(F.substr(steps, at * 2 + 1, F.lit(2)), 16, 10).cast("int")

                def within(first: str, n: int) -> Column:
                    return F.chr(F.pmod(F.ascii(c) - ord(first) + step, F.lit(n)) + ord(first))

                new = F.when(c.between("a", "z"), within("a", 26)).when(c.between("A", "Z"), within("A", 26)).when(c.between("0", "9"), within("0", 10)).otherwise(c)
                return F.when(at % 2 == i % 2, new).otherwise(c)

            return F.array_join(F.transform(letters, move), "")

        return F.transform(F.array(steps), moved)[0]  # the lambda works the digest out once

    return F.concat(F.aggregate(F.sequence(F.lit(0), F.lit(3)), name, turn), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``; a value that is not valid in its format stays."""
    whole = [(EMAIL, _email), (ADDRESS, _address), (PHONE, _phone), (SOCIAL, _social), (DATE, _date), (NUMBERS_DATE, _numbers_date), (WORDS_DATE, _words_date)]
    out = F.when(F.lit(False), value)
    for pattern, change in whole:
        out = out.when(value.rlike(f"^(?:{pattern})$"), change(value, key))
    return out.otherwise(_card(value, key))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal numbers, dates and mail names in ``text`` replaced, and ``n_replaced``, how many changed.

    Keep ``key`` secret: whoever has it can undo the pseudonyms.  A null text stays
    null and an empty one empty, with ``n_replaced`` 0.  All rows and other columns
    stay; one called ``n_replaced`` is replaced.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    whole = F.col("row")[text]
    found = F.when(whole.rlike("[0-9@]"), F.regexp_extract_all(whole, F.lit(ANY), F.lit(0)))
    rows = docs.select(F.struct("*").alias("row")).select("row", found.alias("found"))
    rows = rows.select("row", "found", F.transform("found", lambda v: pseudonym(v, key)).alias("new"))
    between = F.split(whole, ANY, -1)
    joined = F.array_join(F.zip_with(between, "new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.coalesce(F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda x: x)), F.lit(0))
    new = F.when(F.size("found") > 0, joined).otherwise(whole)
    return rows.select(*[(new if c == text else F.col("row")[c]).alias(c) for c in docs.columns if c != "n_replaced"], F.greatest(changed, F.lit(0)).alias("n_replaced"))
