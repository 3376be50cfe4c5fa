"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Numbers that pass their format's checks are permuted within that format by a
keyed Feistel network, so equal values get equal pseudonyms in every document, a
card number stays a valid card number, and the key's owner can undo the change.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.shared import read_table

ROUNDS = 8
KEY_SETTING = "fathom.pseudonyms.key"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_DATE = r"\d{4}-\d{2}-\d{2}(?![\w-])"
_ADDRESS = rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)"
_SOCIAL = r"\d{3}-\d{2}-\d{4}(?![\w-])"
_PHONE = r"\d{3}[ .-]\d{3}[ .-]\d{4}(?!\w)"
_DAY = r"\d{1,2}(?:\.\d{1,2}\.|/\d{1,2}/|-\d{1,2}-)\d{4}(?![\w-]|[./]\d)"
_PAIRS, _TRIPLES = r"\d(?:[ .-]\d{2}){4}(?!\w)", r"\d{2}(?:[ -]\d{3}){2}(?!\w| \d{3}(?!\d))"
#: Groups of digits that may hold cards end where a number of another format starts.
_OTHER = "|".join([_DATE, _ADDRESS, _SOCIAL, _PHONE, _DAY, rf"\d{_PAIRS}", rf"\d{_TRIPLES}"])
#: Account numbers (IBAN) by length.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{names.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, names in _IBAN_COUNTRIES.items())
#: Country codes of phone numbers; all others have three digits.
_COUNTRY = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_NEXT = rf"[ .-](?!\d{{4}}[ -]\d{{4}}[ -]\d{{4}}|\d{{4}}[ -]\d{{6}}[ -]|{_DATE}|{_ADDRESS}|{_SOCIAL}|{_DAY})"
#: Formats by kind; a text is searched for all of them in one pass, the first that fits wins.
FORMATS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "iban": rf"(?<!\w)(?:{_IBAN})(?!\w)",
    "date": rf"(?<![\w-]){_DATE}",
    "address": rf"(?<![\w.]){_ADDRESS}",
    "social": rf"(?<![\w-]){_SOCIAL}",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    "abroad": rf"(?<![\w+])\+(?=\d(?:[ .()-]{{0,3}}\d){{7}})(?:\d{{8,15}}|\d{{1,3}}(?:[ .-]?\(\d{{1,4}}\))?(?:{_NEXT}\d{{1,5}})?[ .-]?\d{{5,8}}|\d{{1,3}}(?:[ .-]?\(\d{{1,4}}\) ?\d{{1,4}})?(?:{_NEXT}\d{{1,4}}(?!\w)){{1,5}})(?!\w)",
    "day": rf"(?<![\w./-]){_DAY}",
    "home": rf"(?<![\w+])(?:0{_PAIRS}|[6-9]{_TRIPLES})",
    "cards": rf"(?<!\w)(?=\d(?:[ -]?\d){{12}})\d++(?!\w)(?:[ -](?!{_OTHER})\d++(?!\w))*+",
}
PATTERN = "|".join(FORMATS.values())
#: Lengths of card numbers, the most usual first.
CARD_SIZES = (16, 15, 19, 18, 17, 14, 13)
#: Groups of digits that a card number can have, one digit each.
MOST_GROUPS = max(CARD_SIZES)
#: Steps after which a repeated permutation has all but surely come back to the values it may take.
WALK = 100
#: Dates are permuted within blocks of 270 x 270 days, counted from 1900.
DATE_ORIGIN, DATE_SIDE = "1900-01-01", 270


def round_value(key: str, half: Column, step: Column) -> Column:
    """A keyed pseudorandom number below 2^48."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), step.cast("string"), half.cast("string"), F.lit(key)), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def feistel(key: str, left: Column, right: Column, left_size: Column, right_size: Column, undo: bool = False) -> Column:
    """Permute the pairs (left, right) with left < left_size and right < right_size; returns a struct l, r."""
    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    steps = F.sequence(F.lit(0), F.lit(ROUNDS - 1))

    def shift(value: Column, other: Column, step: Column, size: Column) -> Column:
        by = round_value(key, other, step)
        return F.pmod(value - by if undo else value + by, size)

    def turn(state: Column, step: Column) -> Column:
        even = F.struct(shift(state["l"], state["r"], step, left_size.cast("long")).alias("l"), state["r"].alias("r"))
        odd = F.struct(state["l"].alias("l"), shift(state["r"], state["l"], step, right_size.cast("long")).alias("r"))
        return F.when(step % 2 == 0, even).otherwise(odd)

    return F.aggregate(F.reverse(steps) if undo else steps, start, turn)


def permute_digits(key: str, digits: Column, undo: bool = False) -> Column:
    """Permute a string of 2 to 18 digits among all strings of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = [F.pow(F.lit(10.0), n).cast("long") for n in (half, rest)]
    done = feistel(key, F.left(digits, half), F.right(digits, rest), *sizes, undo)
    return _once(done, lambda s: F.concat(F.lpad(s["l"].cast("string"), half, "0"), F.lpad(s["r"].cast("string"), rest, "0")))


def _once(value: Column, use) -> Column:
    return F.transform(F.array(value), use)[0]


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum whose last figure is 0 for valid card numbers."""

    def part(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), part), F.lit(0), lambda s, d: s + d)


def walk(start: Column, move: Callable[[Column], Column], fits: Callable[[Column], Column]) -> Column:
    """Repeat a permutation until its result fits, which permutes the values that fit."""

    def step(state: Column, _: Column) -> Column:
        return F.when(state["done"], state).otherwise(_once(move(state["v"]), lambda v: F.struct(v.alias("v"), fits(v).alias("done"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), F.struct(start.alias("v"), F.lit(False).alias("done")), step)["v"]


def permute_card(key: str, digits: Column, undo: bool = False) -> Column:
    """Permute a card number among the valid ones of its length."""
    body = permute_digits(key, F.left(digits, F.length(digits) - 1), undo)
    return _once(body, lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))


def card_at_start(groups: Column, whole: Column) -> Column:
    """The digits n and groups k of a valid card number that begins a list of digit groups, or null.

    A card is one group, starts with groups of 4-4-4 or 4-6 digits, or, if the
    list is a ``whole`` run of groups, fills all of it. Other groupings would find
    cards in most tables of numbers.
    """

    def found(ends: Column) -> Column:
        first, second, third = (F.get(ends, F.lit(k)) for k in range(3))
        usual = (first == 4) & ((second == 8) & (third == 12) | (second == 10))
        digits = F.array_join(groups, "")

        def valid(n: Column) -> Column:
            grouped = F.array_contains(ends, n) & (usual | (first == n) | whole & (n == F.element_at(ends, -1)))
            return F.when(grouped, luhn_sum(F.left(digits, n)) % 10 == 0)

        size = F.get(F.filter(F.array(*(F.lit(n) for n in CARD_SIZES)), valid), F.lit(0))
        return _once(size, lambda n: F.when(n.isNotNull(), F.struct(n.alias("n"), F.array_position(ends, n).cast("int").alias("k"))))

    first = F.length(groups[0])
    ends = F.transform(F.sequence(F.lit(1), F.size(groups)), lambda j: F.length(F.array_join(F.slice(groups, 1, j), "")))
    return F.when((first == 4) | (first >= min(CARD_SIZES)) | whole, _once(ends, found))


def find_cards(groups: Column) -> Column:
    """The card numbers in a run of digit groups, from the left: their first group ``at``, n, k and ``free``, where the card before ends.

    Whether a card begins at a group depends on the next few groups only.
    """
    card = "struct<at:int,n:int,k:int,free:int>"

    def start(i: Column) -> Column:
        whole = (i == 0) & (F.size(groups) <= MOST_GROUPS)
        return _once(card_at_start(F.slice(groups, i + 1, MOST_GROUPS), whole), lambda c: F.when(c.isNotNull(), F.struct(i.alias("at"), c["n"].alias("n"), c["k"].alias("k"))))

    def take(state: Column, c: Column) -> Column:
        new = F.struct(c["at"].alias("at"), c["n"].alias("n"), c["k"].alias("k"), state["free"].alias("free"))
        return F.when(c["at"] < state["free"], state).otherwise(F.struct((c["at"] + c["k"]).alias("free"), F.concat(state["cards"], F.array(new)).alias("cards")))

    starts = F.filter(F.transform(F.sequence(F.lit(0), F.size(groups) - 1), start), lambda c: c.isNotNull())
    return F.aggregate(starts, F.struct(F.lit(0).alias("free"), F.array().cast(f"array<{card}>").alias("cards")), take)["cards"]


def replace_card(key: str, groups: Column, card: Column, after: Column, undo: bool) -> Column:
    """The digits of a card's pseudonym, such that the card is found again at the same place.

    ``after`` is where the next card begins. Only the unchanged groups around the
    card, as far as another card could reach, take part in that check.
    """
    low = F.greatest(card["free"], card["at"] - MOST_GROUPS)
    high = F.least(after, card["at"] + card["k"] + MOST_GROUPS)
    own = F.slice(groups, card["at"] + 1, card["k"])
    before, behind = F.slice(groups, low + 1, card["at"] - low), F.slice(groups, card["at"] + card["k"] + 1, high - card["at"] - card["k"])

    def regrouped(digits: Column) -> Column:
        return F.transform(own, lambda g, j: F.substring(digits, F.length(F.array_join(F.slice(own, 1, j), "")) + 1, F.length(g)))

    def fits(digits: Column) -> Column:
        def check(around: Column) -> Column:
            def at(i: Column) -> Column:
                whole = (low + i == 0) & (high == F.size(groups)) & (high <= MOST_GROUPS)
                return card_at_start(F.slice(around, i + 1, MOST_GROUPS), whole)

            place = card["at"] - low
            return ~F.exists(F.sequence(F.lit(0), place), lambda i: F.when(i < place, at(i).isNotNull()).otherwise(~at(i)["n"].eqNullSafe(card["n"])))

        return _once(F.concat(before, regrouped(digits), behind), check)

    return walk(F.array_join(own, ""), lambda d: permute_card(key, d, undo), fits)


def replace_cards(key: str, value: Column, undo: bool = False) -> Column:
    """Permute each card number in a run of digit groups, however long; the other groups stay."""

    def change(tokens: Column) -> Column:
        def put(groups: Column) -> Column:
            def written(cards: Column) -> Column:
                def one(card: Column, j: Column) -> Column:
                    after = F.coalesce(F.get(cards, j + 1)["at"], F.size(groups))
                    shape = F.array_join(F.slice(tokens, card["at"] + 1, card["k"]), "")
                    return F.concat(F.slice(tokens, card["free"] + 1, card["at"] - card["free"]), F.array(refill(shape, replace_card(key, groups, card, after, undo))))

                last = F.element_at(cards, -1)
                rest = F.slice(tokens, last["at"] + last["k"] + 1, F.size(tokens))
                return F.when(F.size(cards) > 0, F.array_join(F.concat(F.flatten(F.transform(cards, one)), rest), "")).otherwise(value)

            return _once(find_cards(groups), written)

        return _once(F.transform(tokens, lambda t: F.translate(t, " -", "")), put)

    return _once(F.regexp_extract_all(value, F.lit("[0-9]+[ -]?"), F.lit(0)), change)


def refill(shape: Column, digits: Column) -> Column:
    """Put digits, in order, in the places of a formatted value's digits."""

    def put(state: Column, c: Column) -> Column:
        digit = c.rlike("[0-9]")
        return F.struct(
            F.concat(state["out"], F.when(digit, F.substring(digits, state["n"], F.lit(1))).otherwise(c)).alias("out"),
            (state["n"] + digit.cast("int")).alias("n"),
        )

    return F.aggregate(F.split(shape, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("n")), put)["out"]


def permute_day(key: str, day: Column, undo: bool = False) -> Column:
    """Permute a day, counted from ``DATE_ORIGIN``, within its block."""
    size = F.lit(DATE_SIDE)
    in_block = F.pmod(day, size * size)
    moved = feistel(key, F.floor(in_block / size), in_block % size, size, size, undo)
    return _once(moved, lambda s: (day - in_block + s["l"] * size + s["r"]).cast("int"))


def replace_day(key: str, value: Column, digits: Column, undo: bool = False) -> Column:
    """Permute a date that ends with its year, within its order and number of digits.

    The day comes first, unless only the second number can be a day.
    """
    parts = F.split(value, "[./-]")
    month_first = parts[1].cast("int") > 12
    day, month = F.when(month_first, parts[1]).otherwise(parts[0]), F.when(month_first, parts[0]).otherwise(parts[1])
    written = F.concat_ws("-", parts[2], F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    origin = F.lit(DATE_ORIGIN).cast("date")
    start = F.datediff(F.try_to_timestamp(written, F.lit("yyyy-MM-dd")).cast("date"), origin)

    def numbers(n: Column) -> list[Column]:
        date = F.date_add(origin, n)
        d, m = F.dayofmonth(date), F.month(date)
        return [F.when(month_first, m).otherwise(d), F.when(month_first, d).otherwise(m), F.year(date)]

    def fits(n: Column) -> Column:
        first, second, _ = numbers(n)
        short = [F.length(x.cast("string")) <= F.length(p) for x, p in ((first, parts[0]), (second, parts[1]))]
        return short[0] & short[1] & (month_first == (second > 12))

    def write(n: Column) -> Column:
        return refill(value, F.concat(*(F.lpad(x.cast("string"), F.length(parts[i]), F.lit("0")) for i, x in enumerate(numbers(n)))))

    new = _once(walk(start, lambda n: permute_day(key, n, undo), fits), write)
    return F.when(start.isNotNull(), new).otherwise(value)


def iban_check(account: Column) -> Column:
    """The two check digits that belong to an IBAN without spaces."""

    def add(rest: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)

    moved = F.concat(F.substring(account, 5, 40), F.left(account, F.lit(2)), F.lit("00"))
    return F.lpad((98 - F.aggregate(F.split(moved, ""), F.lit(0), add)).cast("string"), 2, "0")


def replace_iban(key: str, value: Column, digits: Column, undo: bool = False) -> Column:
    """Permute the last 18 digits of a valid IBAN and renew its check digits; letters stay."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    own = F.substring(digits, 3, 40)
    n = F.least(F.length(own), F.lit(18))
    moved = F.concat(F.left(own, F.length(own) - n), permute_digits(key, F.right(own, n), undo))
    new = _once(moved, lambda m: refill(value, F.concat(iban_check(refill(plain, F.concat(F.lit("00"), m))), m)))
    return F.when(F.substring(plain, 3, 2) == iban_check(plain), new).otherwise(value)


def pseudonym(value: Column, key: str, undo: bool = False) -> Column:
    """The pseudonym of one matched value; values that fail their format's checks stay as they are.

    E-mail addresses become keyed hashes at a reserved domain, which cannot be undone.
    """
    digits = F.regexp_replace(value, "[^0-9]", "")
    name = F.substring(F.sha2(F.concat_ws(":", F.lit(key), F.lower(value), F.lit(key)), 256), 1, 12)
    day = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), F.lit(DATE_ORIGIN).cast("date"))
    date = F.date_format(F.date_add(F.lit(DATE_ORIGIN).cast("date"), permute_day(key, day, undo)), "yyyy-MM-dd")
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    sides = feistel(key, octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], F.lit(65536), F.lit(65536), undo)
    address = _once(
        sides, lambda s: F.concat_ws(".", *(x.cast("int").cast("string") for h in ("l", "r") for x in (F.floor(s[h] / 256), s[h] % 256)))
    )
    country = F.length(digits) - 10
    phone = F.concat(F.left(digits, country), permute_digits(key, F.right(digits, F.lit(10)), undo))
    kept = F.when(value.startswith("+"), F.greatest(F.length(F.regexp_extract(value, _COUNTRY, 1)), F.length(digits) - 18)).otherwise(1)
    other_phone = F.concat(F.left(digits, kept), permute_digits(key, F.right(digits, F.length(digits) - kept), undo))
    whole = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in FORMATS.items()}
    return (
        F.when(whole["email"], F.concat(name, F.lit("@example.invalid")))
        .when(whole["date"], F.coalesce(date, value))
        .when(whole["address"], address)
        .when(whole["social"], refill(value, permute_digits(key, digits, undo)))
        .when(whole["phone"], refill(value, phone))
        .when(whole["iban"], replace_iban(key, value, digits, undo))
        .when(whole["day"], replace_day(key, value, digits, undo))
        .when(whole["abroad"] | whole["home"], refill(value, other_phone))
        .when(whole["cards"], replace_cards(key, value, undo))
        .otherwise(value)
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", undo: bool = False) -> DataFrame:
    """Replace personal values in whole texts and add ``n_replaced``.

    All input columns stay; a column named n_replaced is replaced. Null texts stay
    null with 0 replacements. With ``undo`` and the same key, numbers and dates
    return to their original values.
    """
    text = F.col(text_col).cast("string")
    values = F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))
    mapped = F.transform(values, lambda v: F.struct(v.alias("old"), pseudonym(v, key, undo).alias("new")))
    found = docs.withColumn("__values", F.when(text.rlike("[0-9@]"), mapped))
    gaps = F.split(text, PATTERN, -1)
    joined = F.array_join(F.flatten(F.zip_with(gaps, F.col("__values.new"), lambda g, v: F.array(g, F.coalesce(v, F.lit(""))))), "")
    changed = F.size(F.filter("__values", lambda v: v["old"] != v["new"]))
    return (
        found.withColumn("n_replaced", F.greatest(F.coalesce(changed, F.lit(0)), F.lit(0)))
        .withColumn(text_col, F.when(F.col("n_replaced") > 0, joined).otherwise(text))
        .drop("__values")
    )


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal values replaced, under the key in ``fathom.pseudonyms.key``.

    Without that setting each call draws a key of its own and forgets it: values
    are linked within the result, but nobody can undo them.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32))
