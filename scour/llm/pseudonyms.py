"""Replace personal numbers and dates by keyed pseudonyms of the same format.

Card numbers, telephone numbers, social security numbers, internet addresses and
dates are found by pattern, checked for validity, and permuted by a Feistel
network among the valid values of their format. The permutation depends only on
the key and the value, so equal values get equal pseudonyms in all documents, and
whoever has the key can undo it. The name part of an e-mail address is replaced
by a keyed hash. Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scour.llm.shared import bind

EMAIL = r"(?<![\w.+%-])[\w.+%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d/-]|\.\d)"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"
SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
#: Card numbers as they are usually grouped, each ending before the next digit.
CARD_LAYOUTS = (r"\d{4}(?:[ -]?\d{4}){3}(?!\d)", r"\d{4}[ -]?\d{6}[ -]?\d{4,5}(?!\d)", r"\d{4}(?:[ -]?\d{4}){3}[ -]?\d{1,3}(?!\d)", r"\d{13,19}(?!\d)")
#: Countries whose numbers usually have 8, 9 or 10 digits; a number after these isn't part of them.
_FIXED = "|".join(rf"(?:{countries})(?:[ .-]?\(?\d\)?){{{n}}}" for countries, n in (("45|47|65", 8), ("33|34|41|48|61|351", 9), ("1|7|44|52|90|91", 10)))
#: Elsewhere lengths vary: up to 15 digits, and none of a card number that follows.
_DIGIT = r"[ .()-]{0,3}\d"
_VARYING = rf"\d{{1,3}}[ .-]?\(?\d{{2,4}}\)?(?:(?:[ .-](?!{CARD_LAYOUTS[0]}))?\d{{2,4}}){{2,4}}(?<!\+{16 * _DIGIT}{7 * f'(?:{_DIGIT})?'})"
PHONE = rf"\+(?:{_FIXED}|{_VARYING})(?!\d)|(?<![\d-])(?:\(\d{{3}}\) ?|\d{{3}}[-.])\d{{3}}[-.]\d{{4}}(?![\d-])"
#: Digits that may hold card numbers and other numbers beside them, up to the next value of another kind.
#: Repeats are possessive: others make the matcher call itself for every digit, which ends a long run badly.
CARD = rf"(?<![\d-])\d(?:(?:[ -](?!{DATE}|{ADDRESS}|{SSN}|{PHONE}))?\d){{12,}}+"
ANY = "|".join((EMAIL, DATE, ADDRESS, SSN, PHONE, CARD))
#: What every match holds, quick to look for.
_HINT = r"@|[0-9][0-9 ./()-]{6}"
_ROUNDS = 8
_WALK = 64
#: Groups of digits and signs between them that a card number and the next digit can take.
_CARD_GROUPS = 38
#: Characters after which a rewritten match goes on in a new piece.
_PIECE = 2000
_FIRST_DAY, _DAYS = "1900-01-01", 73_049


def _feistel(value: Column, high: Column, low: Column, key: str) -> Column:
    """Keyed permutation of the pairs (a, b) with a < high and b < low."""

    def mask(i: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("/", F.lit(key), high, low, i, half), 256)
        return F.conv(F.left(digest, F.lit(14)), 16, 10).cast("long")

    def step(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, _pair((s["a"] + mask(i, s["b"])) % high, s["b"])).otherwise(_pair(s["a"], (s["b"] + mask(i, s["a"])) % low))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), value, step)


def _pair(a: Column, b: Column) -> Column:
    return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))


def _permute(value: Column, high: Column, low: Column, key: str, valid: Callable[[Column], Column]) -> Column:
    """Permute until the result is valid, so valid pairs are permuted among themselves."""

    def again(s: Column, _: Column) -> Column:
        return F.when(valid(s), s).otherwise(_feistel(s, high, low, key))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_WALK)), _feistel(value, high, low, key), again)


def _permute_digits(digits: Column, key: str, valid: Callable[[Column], Column] = lambda d: F.lit(True)) -> Column:
    """Permute a text of 2 to 18 digits among those of its length that are valid."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    value = _pair(F.left(digits, left), F.right(digits, right))

    def text(s: Column) -> Column:
        return F.concat(F.lpad(s["a"].cast("string"), left, F.lit("0")), F.lpad(s["b"].cast("string"), right, F.lit("0")))

    high, low = F.pow(F.lit(10), left).cast("long"), F.pow(F.lit(10), right).cast("long")
    return text(_permute(value, high, low, key, lambda s: valid(text(s))))


def _with_digits(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit(1).alias("n"), F.lit("").alias("text"))

    def step(s: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct((s["n"] + digit.cast("int")).alias("n"), F.concat(s["text"], F.when(digit, F.substr(digits, s["n"], F.lit(1))).otherwise(c)).alias("text"))

    return F.aggregate(F.split(shape, ""), start, step, lambda s: s["text"])


def _check_digit(payload: Column) -> Column:
    """Luhn check digit of a text of digits."""
    doubled = F.transform(
        F.split(F.reverse(payload), ""),
        lambda c, i: F.when(i % 2 == 1, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)),
    )
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + b)
    return F.pmod(-total, F.lit(10)).cast("string")


def _email(match: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws("/", F.lit(key), F.lower(match)), 256)
    return F.concat(F.left(F.translate(digest, "0123456789", "ghijklmnop"), F.lit(12)), F.lit("@"), F.substring_index(match, "@", -1))


def _date(match: Column, key: str) -> Column:
    layout = F.when(match.contains("-"), "yyyy-MM-dd").when(match.contains("/"), F.when(F.left(match, F.lit(2)) > "12", "dd/MM/yyyy").otherwise("MM/dd/yyyy")).otherwise("dd.MM.yyyy")

    def replace(layout: Column) -> Column:
        day = F.datediff(F.to_date(F.try_to_timestamp(match, layout)), F.lit(_FIRST_DAY).cast("date"))
        low = 270  # 271 * 270 is just above the number of days
        number = _permute(_pair(F.floor(day / low), day % low), F.lit(271), F.lit(low), key, lambda s: s["a"] * low + s["b"] < _DAYS)
        new = F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), (number["a"] * low + number["b"]).cast("int")), "yyyy-MM-dd")
        year, month, date = F.left(new, F.lit(4)), F.substr(new, F.lit(6), F.lit(2)), F.right(new, F.lit(2))
        written = (
            F.when(layout == "yyyy-MM-dd", new)
            .when(layout == "dd.MM.yyyy", F.concat_ws(".", date, month, year))
            .when(layout == "dd/MM/yyyy", F.concat_ws("/", date, month, year))
            .otherwise(F.concat_ws("/", month, date, year))
        )
        return F.when(day.between(0, _DAYS - 1), written).otherwise(match)

    return bind(layout, replace)


def _address(match: Column, key: str) -> Column:
    def replace(parts: Column) -> Column:
        new = _permute(_pair(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3]), F.lit(65536), F.lit(65536), key, lambda s: F.lit(True))
        octets = [F.floor(new["a"] / 256), new["a"] % 256, F.floor(new["b"] / 256), new["b"] % 256]
        return F.when(F.array_max(parts) < 256, F.concat_ws(".", *octets)).otherwise(match)

    return bind(F.split(match, r"\.").cast("array<int>"), replace)


def _ssn(match: Column, key: str) -> Column:
    def valid(d: Column) -> Column:
        return ~d.rlike("^(000|666|9)") & ~d.rlike("^...00") & ~d.rlike("0000$")

    digits = F.regexp_replace(match, "-", "")
    return F.when(valid(digits), _with_digits(match, _permute_digits(digits, key, valid))).otherwise(match)


def _phone(match: Column, key: str) -> Column:
    country = F.regexp_extract(match, r"^\+\d{1,3}", 0)
    rest = F.substr(match, F.length(country) + 1)

    def replace(digits: Column) -> Column:
        # Area codes and exchanges of ten-digit numbers start with 2 to 9.
        shape = "^[2-9]..[2-9]......$"
        return _permute_digits(digits, key, lambda d: ~digits.rlike(shape) | d.rlike(shape))

    new = bind(F.regexp_replace(rest, r"\D", ""), replace)
    return F.when(F.length(F.regexp_replace(match, r"\D", "")) <= 15, F.concat(country, _with_digits(rest, new))).otherwise(match)


def _is_card(number: Column) -> Column:
    digits = F.regexp_replace(number, r"\D", "")
    return bind(digits, lambda d: F.length(d).between(13, 19) & (_check_digit(F.left(d, F.length(d) - 1)) == F.right(d, F.lit(1))))


def _card(number: Column, key: str) -> Column:
    def replace(digits: Column) -> Column:
        n = F.length(digits)
        payload = F.concat(F.left(digits, F.lit(1)), _permute_digits(F.substr(digits, F.lit(2), n - 2), key))
        return _with_digits(number, bind(payload, lambda p: F.concat(p, _check_digit(p))))

    return bind(F.regexp_replace(number, r"\D", ""), replace)


def _cards(match: Column, key: str) -> Column:
    """``match`` with every card number in it replaced; numbers beside them stay.

    Usual groupings that start with 2 to 6 are looked for from every group of digits
    on. If there are none, the digits from the first on count, however they are grouped.
    """

    def first_valid(rest: Column) -> Column:
        found = F.array(*[F.regexp_extract(rest, f"^(?=[2-6]){layout}", 0) for layout in CARD_LAYOUTS])
        return F.coalesce(F.get(F.filter(found, lambda c: (c != "") & _is_card(c)), F.lit(0)), F.lit(""))

    def write(groups: Column) -> Column:
        def candidate(group: Column, i: Column) -> Column:
            ahead = F.array_join(F.slice(groups, i + 1, F.lit(_CARD_GROUPS)), "")
            return F.struct(group.alias("group"), F.when(group.rlike(r"\d"), first_valid(ahead)).otherwise("").alias("card"))

        def step(s: Column, c: Column) -> Column:
            """Take the next group or the card number that starts there, unless one before it took the group."""
            free = s["taken"] <= 0
            new = F.when(free & (c["card"] != ""), _card(c["card"], key)).when(free, c["group"]).otherwise("")
            taken = F.when(free, F.greatest(F.length(c["card"]), F.length(c["group"]))).otherwise(s["taken"]) - F.length(c["group"])
            full = F.length(s["text"]) > _PIECE
            return F.struct(
                F.when(full, F.concat(s["pieces"], F.array(s["text"]))).otherwise(s["pieces"]).alias("pieces"),
                F.concat(F.when(full, "").otherwise(s["text"]), new).alias("text"),
                taken.alias("taken"),
            )

        start = F.struct(F.array().cast("array<string>").alias("pieces"), F.lit("").alias("text"), F.lit(0).alias("taken"))
        return F.aggregate(F.transform(groups, candidate), start, step, lambda s: F.concat(F.array_join(s["pieces"], ""), s["text"]))

    groups = F.regexp_extract_all(match, F.lit(r"\d+|\D"), F.lit(0))
    leading = F.regexp_extract(match, r"^\d(?:[ -]?\d){12,18}(?!\d)", 0)

    def whole(leading: Column) -> Column:
        return F.when((leading != "") & _is_card(leading), F.concat(_card(leading, key), F.substr(match, F.length(leading) + 1))).otherwise(match)

    return bind(bind(groups, write), lambda new: F.when(new != match, new).otherwise(bind(leading, whole)))


def pseudonymise(text: Column, key: str) -> Column:
    """Struct of ``text`` with its personal values replaced and ``n_replaced``.

    A null text stays null with 0 replaced; numbers that fail their check (card
    numbers by check digit, addresses and dates by range) stay as they are.
    """

    def replace(match: Column) -> Column:
        kinds = ((EMAIL, _email), (DATE, _date), (ADDRESS, _address), (SSN, _ssn), (PHONE, _phone))
        new = _cards(match, key)
        for pattern, write in reversed(kinds):
            new = F.when(match.rlike(f"^(?:{pattern})$"), write(match, key)).otherwise(new)
        return F.struct(new.alias("new"), (new != match).cast("int").alias("changed"))

    def rewrite(found: Column) -> Column:
        between = F.split(text, ANY, -1)
        parts = F.zip_with(between, found, lambda gap, m: F.concat(gap, F.coalesce(m["new"], F.lit(""))))
        return F.struct(F.array_join(parts, "").alias("text"), F.aggregate(found, F.lit(0), lambda n, m: n + m["changed"]).alias("n_replaced"))

    rewritten = bind(F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), replace), rewrite)
    return F.when(text.rlike(_HINT), rewritten).otherwise(F.struct(text.alias("text"), F.lit(0).alias("n_replaced")))
