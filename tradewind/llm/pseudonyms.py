"""Keyed pseudonyms for personal numbers, dates and addresses, in the format of the original.

A Feistel network permutes the values of a format: a value is cut into two
halves, and each round adds to one half a number drawn from the key and the
other half. The result is again a value of the format, equal values get equal
pseudonyms in every document, and different values different ones. How a number
is spaced or an address capitalised doesn't matter. All steps are built-in
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.matches import parts_of

ROUNDS = 8
#: Days in 400 years, after which the calendar repeats, as a product of two halves' sizes.
CALENDAR = (189, 773)
#: Bounds and possessive repeats keep the search linear, and off the stack, in long runs without spaces.
EMAIL = r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IPV4 = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
#: Card numbers as they are mostly written: 4-4-4-4, 4-6-5, or without a break.
GROUPED = r"(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?![\dA-Za-z])"
ISSUED = f"(?=[3-6]|2[2-7]){GROUPED}"
#: A short number behind may be a card's last group or a neighbour; the Luhn test tells.
TAIL = r"(?:[ -]\d{3,4}(?![\dA-Za-z]|[/.-]\d| \d{3}))?"
#: The other forms end where a number in the usual form starts, so that a number in front isn't joined to it.
CARD = rf"(?<![\dA-Za-z])(?:{ISSUED}{TAIL}|(?!\d{{4}}[ -]{ISSUED}){GROUPED}{TAIL}|\d(?:(?:[ -](?!{GROUPED}))?\d){{12,18}}(?![\dA-Za-z]))"
#: National numbers begin with 0, or with 1 and an area; four groups of four digits are none.
NATIONAL = rf"(?<![\w.+-])(?!{GROUPED})(?:1[ .-]?\(?\d{{3}}\)?[ .-]\d{{3}}[ .-]\d{{4}}|0\d(?:[ .-]\d{{2}}){{4}}|0\d{{1,4}}[ .-]\d{{3,4}}[ .-]?\d{{3,4}}|\(0\d{{1,4}}\)[ .-]?\d{{3,4}}[ .-]?\d{{3,4}})(?![\w-]|\.\d)"
PHONE = NATIONAL + r"|(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
DATE = r"(?<![\d.-])(?:\d{4}(?:-\d{1,2}-|/\d{1,2}/)\d{1,2}|\d{1,2}(?:\.\d{1,2}\.|/\d{1,2}/)\d{4})(?![\d-])"
ANY = "|".join([EMAIL, IPV4, DATE, SOCIAL, PHONE, CARD])
#: A text without an at sign and without a digit followed by five more signs of a number has nothing to replace.
POSSIBLE = r"@|\d[\d ().+/-]{5}"


def draw(key: Column, *parts: Column) -> Column:
    """A number from 0 to 2**52 that depends on the key and on ``parts``."""
    digest = F.sha2(F.concat_ws("|", key, *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")


def permute_number(value: Column, sizes: tuple[int, int], key: Column) -> Column:
    """A keyed permutation of the whole numbers below the product of ``sizes``."""
    left, right = sizes

    def turn(so: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, F.pmod(so["a"] + draw(key, i, so["b"]), F.lit(left))).otherwise(so["a"]).cast("long").alias("a"),
            F.when(even, so["b"]).otherwise(F.pmod(so["b"] + draw(key, i, so["a"]), F.lit(right))).cast("long").alias("b"),
        )

    start = F.struct(F.floor(value / right).cast("long").alias("a"), F.pmod(value, F.lit(right)).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda so: so["a"] * right + so["b"])


def permute_text(value: Column, key: Column) -> Column:
    """A keyed permutation of texts of one format.

    Digits stay digits, small letters small and capitals capitals; other signs stay.
    """

    def add(half: Column, i: Column, other: Column) -> Column:
        def one(char: Column, at: Column) -> Column:
            number, code = draw(key, i, at, other), F.ascii(char)
            return (
                F.when(char.rlike("[0-9]"), F.char(48 + (code - 48 + number) % 10))
                .when(char.rlike("[a-z]"), F.char(97 + (code - 97 + number) % 26))
                .when(char.rlike("[A-Z]"), F.char(65 + (code - 65 + number) % 26))
                .otherwise(char)
            )

        return F.array_join(F.transform(F.split(half, ""), one), "")

    def turn(so: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, add(so["a"], i, so["b"])).otherwise(so["a"]).alias("a"),
            F.when(even, so["b"]).otherwise(add(so["b"], i, so["a"])).alias("b"),
        )

    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), middle).alias("a"), F.substring(value, middle + 1, F.length(value)).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda so: F.concat(so["a"], so["b"]))


def permute_digits(value: Column, key: Column) -> Column:
    """The value with its digits permuted as one number; the signs between them don't matter and stay."""
    digits = F.split(permute_text(digits_of(value), key), "")

    def place(so: Column, char: Column) -> Column:
        digit = char.rlike("[0-9]")
        return F.struct(F.concat(so["text"], F.when(digit, F.get(so["digits"], so["at"])).otherwise(char)).alias("text"), (so["at"] + digit.cast("int")).alias("at"), so["digits"].alias("digits"))

    # The digits are carried along, so that they are permuted once.
    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("at"), digits.alias("digits")), place, lambda so: so["text"])


def permute_letters(value: Column, key: Column) -> Column:
    """A permutation of texts whose letter case doesn't matter; capitals stay where they are."""
    return F.array_join(
        F.zip_with(F.split(value, ""), F.split(permute_text(F.lower(value), key), ""), lambda old, new: F.when(old.rlike("[A-Z]"), F.upper(new)).otherwise(new)), ""
    )


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled; a valid number's is a multiple of 10."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.cast("int").alias("d"), (i % 2).alias("odd")))
    return F.aggregate(values, F.lit(0), lambda so, v: so + F.when(v["odd"] == 0, v["d"]).otherwise(v["d"] * 2 - F.when(v["d"] > 4, 9).otherwise(0)))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def card_pseudonym(value: Column, key: Column) -> Column:
    """All digits but the last are permuted; the last makes the number valid again."""
    payload = permute_digits(F.substring(value, F.lit(1), F.length(value) - 1), key)
    return F.transform(F.array(payload), lambda p: F.concat(p, F.pmod(-luhn_sum(F.concat(digits_of(p), F.lit("0"))), F.lit(10)).cast("string")))[0]


def card_in(value: Column) -> Column:
    """The valid card number in a match: its first groups, all of it or its last ones; null if there is none."""
    numbers = F.array(F.regexp_extract(value, f"^{GROUPED}", 0), value, F.regexp_extract(value, f"(?<![0-9]){GROUPED}$", 0))
    return F.get(F.filter(numbers, lambda n: F.length(digits_of(n)).between(13, 19) & (luhn_sum(digits_of(n)) % 10 == 0)), F.lit(0))


def ip_pseudonym(value: Column, key: Column) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda so, part: so * 256 + part.cast("long"))
    octet = lambda n, shift: F.shiftright(n, shift).bitwiseAND(F.lit(255)).cast("string")
    return F.transform(F.array(permute_number(number, (1 << 16, 1 << 16), key)), lambda n: F.concat_ws(".", *(octet(n, s) for s in (24, 16, 8, 0))))[0]


def date_pseudonym(value: Column, day: Column, form: Column, key: Column) -> Column:
    """Another day of the same 400-year cycle, written in the same way."""
    days = CALENDAR[0] * CALENDAR[1]
    since = F.datediff(day, F.lit("1600-01-01").cast("date")).cast("long")
    moved = permute_number(F.pmod(since, F.lit(days)), CALENDAR, key) + F.floor(since / days) * days
    return F.call_function("date_format", F.date_add(F.lit("1600-01-01").cast("date"), moved.cast("int")), form)


def day_of(value: Column) -> tuple[Column, Column]:
    """The day that a text names, null if there is none, and the text's form."""
    short = value.rlike(r"(?<!\d)\d(?!\d)")

    def read(form: str) -> Column:
        brief = form.replace("dd", "d").replace("MM", "M")
        return F.struct(F.try_to_timestamp(value, F.lit(brief)).cast("date").alias("day"), F.when(short, F.lit(brief)).otherwise(F.lit(form)).alias("form"))

    day_first = read("dd/MM/yyyy")
    found = (
        F.when(value.rlike("^.{4}-"), read("yyyy-MM-dd"))
        .when(value.rlike("^.{4}/"), read("yyyy/MM/dd"))
        .when(value.contains("."), read("dd.MM.yyyy"))
        .when(day_first["day"].isNotNull(), day_first)
        .otherwise(read("MM/dd/yyyy"))
    )
    return found["day"], found["form"]


def pseudonym(value: Column, key: Column) -> Column:
    """A struct of the kind of a match, null if it isn't valid, and the text in its place."""
    day, form = day_of(value)
    only = lambda pattern: value.rlike(f"^(?:{pattern})$")
    as_ = lambda kind, text: F.struct(F.lit(kind).alias("kind"), text.alias("text"))
    octets_fit = ~F.exists(F.split(value, r"\."), lambda part: part.cast("int") > 255)
    n_digits = F.length(digits_of(value))
    area = F.substring(value, 1, 3)
    return (
        F.when(value.contains("@"), as_("email", permute_letters(value, key)))
        .when(only(IPV4), F.when(octets_fit, as_("ip", ip_pseudonym(value, key))).otherwise(as_(None, value)))
        .when(only(DATE), F.when(day.isNotNull(), as_("date", date_pseudonym(value, day, form, key))).otherwise(as_(None, value)))
        .when(only(SOCIAL), F.when(area.isin("000", "666") | (area >= "900"), as_(None, value)).otherwise(as_("social", permute_digits(value, key))))
        .when(only(CARD) & card_in(value).isNotNull(), as_("card", F.transform(F.array(card_in(value)), lambda card: F.replace(value, card, card_pseudonym(card, key)))[0]))
        .when(only(PHONE) & n_digits.between(7, 15), as_("phone", permute_digits(value, key)))
        .otherwise(as_(None, value))
    )


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it; Spark ignores letter case in names."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def replace_personal(docs: DataFrame, key: str, text_col: str = "text", count_into: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by pseudonyms.

    Replaced are e-mail addresses, IPv4 addresses with octets up to 255, dates
    that exist, social security numbers with an area in use, card numbers that
    pass the Luhn test (and so do their pseudonyms) and telephone numbers.
    Invalid ones stay, and so does all other text. A null text stays null.
    ``count_into`` names a column for the number of replacements. Other columns
    and repeated rows are kept as they are.

    Whoever holds ``key`` can undo the replacement; take it from a secret store. It is
    read by a subquery, so it shows in no plan and no event log.
    """
    secret, new = (unused_name(docs, name) for name in ("_key", "_replaced"))
    rows = docs.withColumn(secret, docs.sparkSession.createDataFrame([(key,)], "key string").scalar())
    key, text = F.col(secret), F.col(text_col)
    made = F.transform(
        parts_of(text, ANY),
        lambda part: F.struct(part["before"].alias("before"), F.when(part["found"].isNotNull(), pseudonym(part["found"], key)).alias("new")),
    )
    made = F.aggregate(
        made,
        F.struct(F.array().cast("array<string>").alias("texts"), F.lit(0).cast("long").alias("n")),
        lambda so, part: F.struct(
            F.concat(so["texts"], F.array(part["before"], F.coalesce(part["new"]["text"], F.lit("")))).alias("texts"),
            (so["n"] + F.when(part["new"]["kind"].isNotNull(), 1).otherwise(0)).alias("n"),
        ),
        lambda so: F.struct(F.array_join(so["texts"], "").alias("text"), so["n"].alias("n")),
    )
    unchanged = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n"))
    # The generator has the replacement worked out once for both columns.
    columns = [F.col(new)["text"].alias(c) if c == text_col else F.col(c) for c in docs.columns if c != count_into]
    if count_into:
        columns.append(F.col(new)["n"].alias(count_into))
    return rows.withColumn(new, F.explode(F.array(F.when(text.rlike(POSSIBLE), made).otherwise(unchanged)))).select(columns)
