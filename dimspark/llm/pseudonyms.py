"""Replace personal numbers, dates and secrets in texts by format-preserving pseudonyms.

A value is written as digits of mixed radix (a decimal digit has radix 10, a letter
26, an address byte 256, fixed punctuation 1) and permuted by a keyed Feistel
network: each round shifts one half of the digits by a keyed hash of the other
half.  A permutation maps equal values to equal pseudonyms, so records of one
person stay linked across documents, and different values to different ones.  The
pseudonym has the format of the original: card numbers keep a valid check digit,
addresses keep four bytes, dates stay real dates of the same century.

Found are dates in digits with the year first or last, phone numbers with a country code or
in groups of three, three and four digits, card and account numbers (IBAN) with a right check
digit, mail and network addresses, and assigned secrets.  Dates with a month's name stay.

Who knows the key can undo the pseudonyms.  It comes from the Spark setting KEY_SETTING;
without one, every run makes its own.

All work is done by column functions on the row itself, without a shuffle.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "spark.dimspark.pseudonyms.key"
ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR_FIRST = r"(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"

_YEAR_LAST = "|".join(rf"(?:0?[1-9]|[12]\d|3[01]){mark}(?:0?[1-9]|[12]\d|3[01]){mark}(?:19|20)\d\d" for mark in ("/", r"\.", "-"))

# One pattern per kind of value.  Each starts where no longer token could have started.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "key": r"(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)",
    "secret": r"""(?i:(?<!\w)(?:password|passwd|pwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}["']?[A-Za-z0-9+/_-]{8,}+)""",
    "ip": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\w)",
    "date": rf"(?<![\w-]){_YEAR_FIRST}(?![\w-])",
    "day": rf"(?<![\w/.-])(?:{_YEAR_LAST})(?![\w/-]|\.\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    "abroad": r"(?<![\w+])\+(?=(?:[ .()-]{0,2}\d){8,15}(?![ .()-]{0,2}\d))\d{1,4}(?:[ .-]?\(?\d{1,12}\)?)*+(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    # A whole row of numbers from 13 digits on, since a card may stand anywhere in it.
    "card": r"(?<!\w)(?=(?:\d[ -]?){13})\d++(?!\w)(?:[ -]\d++(?!\w))*+",
}
ANY_VALUE = "|".join(PATTERNS.values())

# First day and number of days of each century, the latter as a product of two radices.
CENTURIES = {"19": ("1900-01-01", 92, 397), "20": ("2000-01-01", 75, 487)}


def permute(digits: Column, radices: Column, key: str, kind: str) -> Column:
    """Feistel permutation of an array of digits, each below its radix."""
    half = F.floor(F.size(digits) / 2).cast("int")

    def one_round(state: Column, number: Column) -> Column:
        left_turn = number % 2 == 0
        other = F.when(left_turn, F.slice(state, half + 1, F.size(state))).otherwise(F.slice(state, F.lit(1), half))

        def shifted(digit: Column, i: Column) -> Column:
            seed = F.concat_ws("|", F.lit(key), F.lit(kind), number, i, F.array_join(other.cast("array<string>"), ","))
            shift = F.conv(F.substring(F.sha2(seed, 256), 1, 12), 16, 10).cast("long")
            moved = ((digit + shift) % F.get(radices, i)).cast("int")
            return F.when((i < half) == left_turn, moved).otherwise(digit)

        return F.transform(state, shifted)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), digits, one_round)


def _bind(value: Column, body) -> Column:
    """Evaluate `value` once and hand it to `body`."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _characters(text: Column, key: str, kind: str) -> Column:
    """Permute the letters and digits of a text within their classes."""

    def permuted(codes: Column) -> Column:
        base = F.transform(
            codes, lambda c: F.when(c.between(48, 57), 48).when(c.between(65, 90), 65).when(c.between(97, 122), 97).otherwise(c)
        )
        radices = F.transform(base, lambda b: F.when(b == 48, 10).when(b.isin(65, 97), 26).otherwise(1))
        digits = permute(F.zip_with(codes, base, lambda c, b: c - b), radices, key, kind)
        return F.array_join(F.zip_with(digits, base, lambda d, b: F.char(d + b)), "")

    return F.when(text == "", text).otherwise(_bind(F.transform(F.split(text, ""), F.ascii), permuted))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _laid_out(digits: Column, like: Column) -> Column:
    """`digits` with the punctuation of `like`, so that one number links however it is written."""

    def placed(character: Column, i: Column) -> Column:
        before = F.length(_digits(F.substring(like, F.lit(1), i + 1)))
        return F.when(character.between("0", "9"), F.substring(digits, before, F.lit(1))).otherwise(character)

    return F.array_join(F.transform(F.split(like, ""), placed), "")


def _number(value: Column, key: str, kind: str) -> Column:
    return _bind(_characters(_digits(value), key, kind), lambda moved: _laid_out(moved, value))


def _check_digit(body: Column) -> Column:
    """Luhn check digit of a number given without it."""
    digits = F.split(F.reverse(body), "").cast("array<int>")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d))
    return ((10 - F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10) % 10).cast("string")


def _is_card(value: Column) -> Column:
    """Whether a number has the length and the check digit of a card."""
    digits = _digits(value)
    body, last = F.substring(digits, F.lit(1), F.length(digits) - 1), F.right(digits, F.lit(1))
    return F.when(F.length(digits).between(13, 19), _check_digit(body) == last).otherwise(False)


def _card(value: Column, key: str) -> Column:
    """Permute all digits of a card but the last and renew that one."""
    digits = _digits(value)
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    return _bind(_characters(body, key, "card"), lambda moved: _laid_out(F.concat(moved, _check_digit(moved)), value))


def _cards(value: Column, key: str) -> Column:
    """Struct (text, n): a row of numbers with its cards renewed, and how many those are.

    A card may stand beside an expiry date, a security code or another card.  From left to
    right, the longest run of whole groups of digits with a right check digit is a card.
    """

    def searched(groups: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            runs = F.transform(F.sequence(F.least(F.size(groups) - i, F.lit(19)), F.lit(1), F.lit(-1)), lambda n: F.struct(F.array_join(F.slice(groups, i + 1, n), "").alias("run"), n.alias("n")))
            card = F.get(F.filter(runs, lambda r: _is_card(r["run"])), F.lit(0))

            def moved_on(card: Column) -> Column:
                piece = F.when(card.isNull(), F.get(groups, i)).otherwise(_card(card["run"], key))
                return F.struct(
                    F.concat(state["text"], piece).alias("text"),
                    (state["n"] + card.isNotNull().cast("long")).alias("n"),
                    (i + F.coalesce(card["n"], F.lit(1))).alias("next"),
                )

            return F.when(i < state["next"], state).otherwise(_bind(card, moved_on))

        start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("n"), F.lit(0).alias("next"))
        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1), start, step, lambda end: F.struct(end["text"].alias("text"), end["n"].alias("n")))

    return _bind(F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), F.lit(0)), searched)


def _ip(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    return F.array_join(permute(octets, F.array(*[F.lit(256)] * 4), key, "ip").cast("array<string>"), ".")


def _date(value: Column, key: str) -> Column:
    out = value
    for century, (first, high, low) in CENTURIES.items():
        days = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")), F.lit(first))
        digits = F.array(F.floor(days / low).cast("int"), (days % low).cast("int"))
        moved = permute(digits, F.array(F.lit(high), F.lit(low)), key, "date")
        shifted = F.date_add(F.lit(first).cast("date"), F.get(moved, F.lit(0)) * low + F.get(moved, F.lit(1)))
        out = F.when(value.startswith(century) & days.isNotNull(), shifted.cast("string")).otherwise(out)
    return out


def _day(value: Column, key: str) -> Column:
    """A date with the year last.  The first number is the day, unless only the second can be."""
    parts, mark = F.split(value, "[/.-]"), F.regexp_extract(value, "[/.-]", 0)
    first, second, year = (F.get(parts, F.lit(i)) for i in range(3))
    month_first = second.cast("int") > 12
    day, month = F.when(month_first, second).otherwise(first), F.when(month_first, first).otherwise(second)
    date = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))

    def written(moved: Column) -> Column:
        new = F.split(moved, "-")
        new_year, new_month, new_day = (F.get(new, F.lit(i)) for i in range(3))
        # The result is read by the same rule, so different dates stay different.
        swapped = month_first & (new_day.cast("int") > 12)
        front, back = F.when(swapped, new_month).otherwise(new_day), F.when(swapped, new_day).otherwise(new_month)
        return F.when(moved == date, value).otherwise(F.concat(front, mark, back, mark, new_year))

    return _bind(_date(date, key), written)


def _account_rest(account: Column) -> Column:
    """Remainder by 97 of an account number whose letters count from 10."""
    codes = F.transform(F.split(account, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(codes, F.lit(0), lambda rest, n: (rest * F.when(n > 9, 100).otherwise(10) + n) % 97)


def _account(value: Column, key: str) -> Column:
    """Permute an account number (IBAN) behind its country and renew its check digits; null if they are wrong."""
    plain = F.replace(value, F.lit(" "))
    country, check, number = F.left(plain, F.lit(2)), F.substring(plain, 3, 2), F.substring(plain, 5, 40)

    def checked(moved: Column) -> Column:
        digits = F.lpad((98 - _account_rest(F.concat(moved, country, F.lit("00")))).cast("string"), 2, "0")
        return F.concat(country, digits, moved)

    new = _bind(_characters(number, key, "account"), checked)
    spaced = F.when(value.contains(" "), F.regexp_replace(new, "(.{4})(?!$)", "$1 ")).otherwise(new)
    return F.when(_account_rest(F.concat(number, country, check)) == 1, spaced)


def _pseudonym(value: Column, key: str) -> Column:
    """Struct (text, n): one match with its values replaced, and how many were."""

    def is_kind(kind: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[kind]})$")

    def tail_permuted(kind: str, start: str) -> Column:
        """Keep what `start` matches, permute the rest."""
        head = F.regexp_extract(value, f"^(?:{start})", 0)
        rest = F.substring(value, F.length(head) + 1, F.length(value))
        return F.concat(head, _number(rest, key, kind) if kind == "phone" else _characters(rest, key, kind))

    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    single = (
        F.when(value.contains("@"), F.concat(_characters(name, key, "email"), F.lit("@"), domain))
        .when(is_kind("key"), tail_permuted("key", "A[KS]IA"))
        .when(is_kind("secret"), tail_permuted("secret", r"""\w+\s*[=:]\s*["']?"""))
        .when(is_kind("ip"), _ip(value, key))
        .when(is_kind("date"), _date(value, key))
        .when(is_kind("day"), _day(value, key))
        .when(is_kind("iban"), _account(value, key))
        .when(is_kind("phone"), tail_permuted("phone", r"\+\d{1,3}[ .-]?(?=\(|\d{3}[ .-])|"))
        .when(is_kind("abroad"), tail_permuted("phone", r"\+\d{1,3}(?=[ .(-])|\+\d\d"))
        .when(is_kind("ssn"), _number(value, key, "ssn"))
    )
    # What looks like an account number but isn't may hold a card.
    head = F.regexp_extract(value, r"^[A-Z]{2}\d\d ?(?=[\d ]+$)", 0)
    numbers = F.substring(value, F.length(head) + 1, F.length(value))

    def cards(found: Column) -> Column:
        return F.struct(F.concat(head, found["text"]).alias("text"), found["n"].alias("n"))

    def chosen(new: Column) -> Column:
        whole = F.struct(F.coalesce(new, value).alias("text"), F.coalesce((new != value).cast("long"), F.lit(0)).alias("n"))
        return F.when(new.isNull() & numbers.rlike(r"^[\d -]+$"), _bind(_cards(numbers, key), cards)).otherwise(whole)

    return _bind(single, chosen)


def corpus_key(spark: SparkSession) -> str:
    """The key set for this corpus, or a new random one."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised(text: Column, key: str) -> Column:
    """Struct (text, n_values): the text with each personal value replaced, and how many were.

    A null text stays null with 0 values.  Everything between the values is kept as is.
    """
    found = F.regexp_extract_all(text, F.lit(ANY_VALUE), F.lit(0))

    def rebuilt(renewed: Column) -> Column:
        between = F.split(text, ANY_VALUE, -1)
        pieces = F.zip_with(between, renewed["text"], lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
        return F.struct(
            F.array_join(pieces, "").alias("text"), F.aggregate(renewed["n"], F.lit(0).cast("long"), lambda a, n: a + n).alias("n_values")
        )

    untouched = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_values"))
    # Every kind of value holds a digit, an @ or an assignment; most texts hold none and skip the search.
    suspicious = text.rlike(r"[0-9@=:]")
    with_values = _bind(F.transform(found, lambda value: _pseudonym(value, key)), rebuilt)
    return F.when(suspicious & text.rlike(ANY_VALUE), with_values).otherwise(untouched)


def pseudonymise(docs: DataFrame, key: str | None = None) -> DataFrame:
    """`docs` with its text pseudonymised and all other columns as they were; without a key, that of `corpus_key`."""
    return docs.withColumn("text", pseudonymised(F.col("text"), key or corpus_key(docs.sparkSession))["text"])


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, the text without personal values, and n_values, how many were replaced."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", pseudonymised(F.col("text"), corpus_key(spark)).alias("p")).select("doc_id", "p.text", "p.n_values")
