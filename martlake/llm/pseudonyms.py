"""Replace personal numbers and dates by pseudonyms of the same format.

A keyed Feistel network permutes the values of each format among themselves.  The same
value gets the same pseudonym in every document, so records stay linked, and whoever holds
the key can restore it.  Separators, country codes and check digits stay valid.  Long
numbers are personal only with a valid check digit; others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# A mail name starts where a run of its characters does or the match before ended (\G).  Trying every
# character of a very long word would take time with the square of its length.
EMAIL = r"(?:\G|(?<![\p{L}\p{N}_.+-]))[\p{L}\p{N}_.+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS = rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)"
DATE = r"(?<!\d)\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?!\d)"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
# Digits in groups; a card may stand anywhere between other numbers, so the whole row of groups is taken.
NUMBER = rf"(?<!\d)\d(?:\d|[ -](?!{DATE}|{ADDRESS})\d){{12,}}+"
LEAST_DIGITS, MOST_DIGITS = 13, 19
PERSONAL = "|".join((EMAIL, ADDRESS, DATE, PHONE, NUMBER))

# Dates are permuted among the 270 * 270 days from this one on; others stay as they are.
FIRST_DAY, DAY_BASE = "1900-01-01", 270


def _permuted(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str,
              restore: bool) -> Column:
    """A struct (a, b): the pair of numbers below the two sizes, permuted among all such pairs."""
    def mixed(turn: Column, value: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), turn, left_size, right_size, value), 256)
        return F.conv(F.substring(digest, 1, 14), 16, 10).cast("bigint")

    def size(turn: Column) -> Column:
        return F.when(turn % 2 == 1, left_size).otherwise(right_size)

    def step(acc: Column, turn: Column) -> Column:
        if restore:
            return F.struct(F.pmod(acc["b"] - F.pmod(mixed(turn, acc["a"]), size(turn)), size(turn)).alias("a"), acc["a"].alias("b"))
        return F.struct(acc["b"].alias("a"), F.pmod(acc["a"] + F.pmod(mixed(turn, acc["b"]), size(turn)), size(turn)).alias("b"))

    turns = F.sequence(F.lit(ROUNDS), F.lit(1), F.lit(-1)) if restore else F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(turns, F.struct(left.cast("bigint").alias("a"), right.cast("bigint").alias("b")), step)


def _digits(digits: Column, key: str, kind: str, restore: bool) -> Column:
    """A string of 2 to 18 digits, permuted among all strings of its length."""
    half = F.floor(F.char_length(digits) / 2).cast("int")
    rest = F.char_length(digits) - half
    power = [F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("bigint") for n in (half, rest)]
    pair = _permuted(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), *power, key, kind, restore)
    return F.element_at(F.transform(F.array(pair), lambda p: F.concat(
        F.lpad(p["a"].cast("string"), half, "0"), F.lpad(p["b"].cast("string"), rest, "0"))), 1)


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, from the last on; digits left over stay."""
    kept = F.char_length(F.regexp_replace(value, r"\D", "")) - F.char_length(digits)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("seen"))
    return F.aggregate(F.split(value, ""), start, lambda acc, c: F.struct(
        F.concat(acc["text"], F.when(c.rlike(r"\d") & (acc["seen"] >= kept), F.substring(digits, acc["seen"] - kept + 1, F.lit(1)))
                 .otherwise(c)).alias("text"),
        (acc["seen"] + F.when(c.rlike(r"\d"), 1).otherwise(0)).alias("seen")), lambda acc: acc["text"])


def _number(value: Column, key: str, restore: bool) -> Column:
    """A row of digit groups in which every run of groups with a valid check digit is replaced.

    The body of such a number is permuted and gets a new check digit.  The runs depend on the
    layout only and stay valid, so undoing them in reverse order restores the value.
    """
    def check_digit(body: Column) -> Column:
        return F.element_at(F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function(
            "luhn_check", F.concat(body, d.cast("string")))), 1).cast("string")

    def replaced(digits: Column, run: Column) -> Column:
        end = run["start"] + run["length"]
        body = F.substring(digits, run["start"] + 1, run["length"] - 1)
        new = F.element_at(F.transform(F.array(_digits(body, key, "number", restore)), lambda b: F.concat(b, check_digit(b))), 1)
        valid = F.call_function("luhn_check", F.substring(digits, run["start"] + 1, run["length"]))
        return F.when(valid, F.concat(F.substring(digits, F.lit(1), run["start"]), new,
                                      F.substring(digits, end + 1, F.char_length(digits)))).otherwise(digits)

    edges = F.aggregate(F.split(value, "[ -]"), F.array(F.lit(0)),
                        lambda acc, group: F.array_append(acc, F.element_at(acc, -1) + F.char_length(group)))
    runs = F.element_at(F.transform(F.array(edges), lambda e: F.flatten(F.transform(e, lambda start: F.transform(
        F.filter(e, lambda end: (end - start).between(LEAST_DIGITS, MOST_DIGITS)),
        lambda end: F.struct(start.alias("start"), (end - start).alias("length")))))), 1)
    digits = F.aggregate(F.reverse(runs) if restore else runs, F.regexp_replace(value, r"\D", ""), replaced)
    return F.element_at(F.transform(F.array(digits), lambda d: _in_format(value, d)), 1)


def _address(value: Column, key: str, restore: bool) -> Column:
    part = [F.split_part(value, F.lit("."), F.lit(i)).cast("bigint") for i in (1, 2, 3, 4)]
    size = F.lit(65536).cast("bigint")
    pair = _permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], size, size, key, "address", restore)
    return F.element_at(F.transform(F.array(pair), lambda p: F.concat_ws(
        ".", F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256)), 1)


def _date(value: Column, key: str, restore: bool) -> Column:
    first, base = F.lit(FIRST_DAY).cast("date"), F.lit(DAY_BASE).cast("bigint")
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), first)
    pair = _permuted(F.floor(day / DAY_BASE), day % DAY_BASE, base, base, key, "date", restore)
    moved = F.element_at(F.transform(F.array(pair), lambda p: F.date_add(first, (p["a"] * DAY_BASE + p["b"]).cast("int"))), 1)
    return F.when(day.between(0, DAY_BASE * DAY_BASE - 1), F.date_format(moved, "yyyy-MM-dd")).otherwise(value)


def _email(value: Column, key: str) -> Column:
    """Mail names have no fixed format: a keyed digest stands in for name and host for good."""
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat(F.lit(key), F.lower(value)), 256), 1, 12), F.lit("@example.com"))


def pseudonym(value: Column, key: str, restore: bool = False) -> Column:
    """The pseudonym of one personal value, or with ``restore`` the value of a pseudonym."""
    return (F.when(value.contains("@"), value if restore else _email(value, key))
            .when(value.rlike(f"^{ADDRESS}$"), _address(value, key, restore))
            .when(value.rlike(f"^{DATE}$"), _date(value, key, restore))
            .when(value.startswith("+"), _in_format(value, _digits(F.right(F.regexp_replace(value, r"\D", ""), F.lit(10)), key, "phone", restore)))
            .otherwise(_number(value, key, restore)))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", restore: bool = False, count: str | None = None) -> DataFrame:
    """``docs`` with every personal value of the texts replaced; all else stays.

    With ``count`` a column of that name tells how many values were replaced.  A NULL text
    stays NULL.  Mail addresses cannot be restored.
    """
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"),
                         F.regexp_extract_all(text_col, F.lit(PERSONAL), F.lit(0)).alias("values"))
    packed = packed.withColumn("new", F.transform("values", lambda v: pseudonym(v, key, restore)))
    between = F.split("text", PERSONAL)
    joined = F.array_join(F.zip_with(between, "new", lambda text, value: F.concat(text, F.coalesce(value, F.lit("")))), "")
    new = F.when(F.size("values") > 0, joined).otherwise(F.col("text")).alias(text_col)
    replaced = F.size(F.filter(F.arrays_zip("values", "new"), lambda v: v["values"] != v["new"]))
    extra = [F.greatest(replaced, F.lit(0)).alias(count)] if count else []
    return packed.select(*[new if c == text_col else F.col(f"row.`{c}`") for c in docs.columns], *extra)
