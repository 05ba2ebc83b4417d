"""Format-preserving pseudonyms for personal data in texts, in Spark SQL functions only.

Card, phone, account and social security numbers, network addresses and dates are permuted within
their own format by a keyed Feistel network, so equal values get equal pseudonyms in all documents and
different values different ones, whichever way they are grouped.  Mail addresses and access tokens get
keyed digests of their own kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
"""Characters of an international bank account number -> the countries that use so many."""

MONTHS = [
    name
    for language in (
        "january february march april may june july august september october november december",
        "jan feb mar apr may jun jul aug sep oct nov dec",
        "januar februar märz april mai juni juli august september oktober november dezember",
        "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
        "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
    )
    for name in language.split()
]

# What counts as personal data; numbers with rules of their own are validated after they are found.
# All begin at a letter, digit, "+" or "(" that no letter or digit precedes, which is tested first.
END = r"(?![\p{L}\p{N}])"
MAIL = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]*+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
SECRET = r'(?<=[=:] ?")[0-9A-Fa-f]{32,64}(?=")'
IBAN = "(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:[ -]?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items()) + ")" + END
ADDRESS = r"(?<![0-9]\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\p{L}\p{N}]|\.[0-9])"
SOCIAL = "(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3} [0-9]{2} [0-9]{4})(?!-?[0-9])" + END
PHONE = (
    r"(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])"
    r"|(?:\([0-9]{3}\) ?|[2-9][0-9]{2} )[0-9]{3}[ .-]?[0-9]{4}(?![0-9])|[2-9][0-9]{9}" + END +
    r"|\+[1-9](?:[ ./-]?\(?[0-9]\)?){5,12}(?:[ ./-]?[0-9]{2}|[0-9])(?![0-9]))"
)
YEAR = "(?:19|20)[0-9]{2}"
DATE = "(?:" + "|".join(
    rf"(?<![0-9]{s})(?:{YEAR}{s}[01]?[0-9]{s}[0-3]?[0-9]|[0-3]?[0-9]{s}[0-3]?[0-9]{s}{YEAR}|[0-3][0-9]{s}[0-3][0-9]{s}[0-9]{{2}})(?!(?!T[0-9]{{2}}:)[\p{{L}}\p{{N}}]|{s}[0-9])"
    for s in ("-", "/", r"\.")
) + ")"
MONTH = "(?iu:" + "|".join(sorted({*MONTHS, "sept"}, key=len, reverse=True)) + r")\.?"
DAY = r"[0-3]?[0-9](?:st|nd|rd|th|er|\.)?"
DAY_FIRST = rf"{DAY}[ -](?:of |de )?{MONTH},?[ -](?:del? )?{YEAR}{END}"
MONTH_FIRST = rf"{MONTH} {DAY},? {YEAR}{END}"
CARD = "(?:[0-9]{13,19}|" + "|".join(f"[0-9]{{4}}{s}(?:[0-9]{{4}}{s}[0-9]{{4}}{s}[0-9]{{4}}|[0-9]{{6}}{s}[0-9]{{4,5}})" for s in " -") + ")" + END
PATTERN = rf"(?<![\p{{L}}\p{{N}}])(?:{MAIL}|{SECRET}|{IBAN}|{MONTH_FIRST}|(?=[0-9+(])(?:{ADDRESS}|{CARD}|{SOCIAL}|{PHONE}|{DATE}|{DAY_FIRST}))"

COUNTRY_CODE = "^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
LONG_YEARS, SHORT_YEARS = ("1900-01-01", 250, 292), ("1950-01-01", 75, 487)
"""First day, blocks and days in a block among which dates are permuted: the 73,000 days from 1900 on, later
ones stay, and the 100 years that years of two digits stand for."""


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def feistel(left: Column, right: Column, left_size: Column | int, right_size: Column | int, key: str, inverse: bool = False) -> Column:
    """A keyed permutation of the pairs (left, right) with left < left_size and right < right_size.

    In each round one half moves on by a digest of the other, which ``inverse`` takes back."""
    sizes = [F.lit(s).cast("long") if isinstance(s, int) else s.cast("long") for s in (left_size, right_size)]

    def step(half: Column, other: Column, size: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws("/", F.lit(key), number.cast("string"), sizes[0].cast("string"), sizes[1].cast("string"), other.cast("string")), 256)
        move = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size
        return F.pmod(half - move if inverse else half + move, size)

    def both(state: Column, number: Column) -> Column:
        a, b = state["a"], state["b"]
        odd = number % 2 == 1
        return F.struct(F.when(odd, step(a, b, sizes[0], number)).otherwise(a).alias("a"), F.when(odd, b).otherwise(step(b, a, sizes[1], number)).alias("b"))

    rounds = F.sequence(F.lit(ROUNDS), F.lit(1), F.lit(-1)) if inverse else F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(rounds, F.struct(left.cast("long").alias("a"), right.cast("long").alias("b")), both)


def permuted_digits(digits: Column, key: str, inverse: bool = False) -> Column:
    """Another string of as many digits (2 to 36)."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    joined = lambda out: F.concat(F.lpad(out["a"].cast("string"), half, "0"), F.lpad(out["b"].cast("string"), n - half, "0"))
    return bound(feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n), size(half), size(n - half), key, inverse), joined)


def luhn_sum(digits: Column) -> Column:
    """The sum whose last digit is 0 for a valid card number."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) + 1 - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(places, F.lit(0), add)


def remainder_97(text: Column) -> Column:
    """The remainder by 97 of digits and capital letters, where A counts as 10 and Z as 35."""

    def add(total: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, total * 100 + code - 55).otherwise(total * 10 + code - 48) % 97

    return F.aggregate(F.split(text, ""), F.lit(0), add)


def refilled(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced by ``digits``, one after another."""

    def put(state: Column, c: Column) -> Column:
        number = c.rlike("[0-9]")
        return F.struct(
            F.concat(state["text"], F.when(number, F.substring(digits, state["next"], F.lit(1))).otherwise(c)).alias("text"),
            (state["next"] + number.cast("int")).alias("next"),
        )

    return F.aggregate(F.split(template, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), put)["text"]


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails its validation stays."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    digest = lambda kind, n: F.substring(F.sha2(F.concat(F.lit(f"{key}/{kind}/"), F.lower(value)), 256), F.lit(1), n)

    def card(digits: Column) -> Column:
        """All digits but the last are permuted; the last makes the number valid again."""
        checked = lambda body: F.concat(body, F.pmod(-bound(F.concat(body, F.lit("0")), luhn_sum), F.lit(10)).cast("string"))
        new = bound(permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), f"{key}/card"), checked)
        return F.when(luhn_sum(digits) % 10 == 0, bound(new, lambda d: refilled(value, d)))

    def phone(digits: Column) -> Column:
        """The country code stays, and so does whether a number of ten digits begins with 0 or 1."""
        country = F.when(value.startswith("+"), F.length(F.regexp_extract(digits, COUNTRY_CODE, 0))).otherwise(0)

        def permuted(own: Column) -> Column:
            least = F.when(own >= "2", 20_000).otherwise(0)
            halves = feistel(F.substring(own, 1, 5).cast("long") - least, F.substring(own, 6, 5), F.when(own >= "2", 80_000).otherwise(20_000), 100_000, f"{key}/phone")
            ten = bound(halves, lambda out: F.concat(F.lpad((out["a"] + least).cast("string"), 5, "0"), F.lpad(out["b"].cast("string"), 5, "0")))
            return F.when(F.length(own) == 10, ten).otherwise(permuted_digits(own, f"{key}/phone"))

        new = F.concat(F.substring(digits, F.lit(1), country), bound(F.substring(digits, country + 1, F.length(digits)), permuted))
        return bound(new, lambda d: refilled(value, d))

    def social(digits: Column) -> Column:
        """Areas are 001 to 899 without 666; groups and serial numbers begin at 1."""
        area, group, serial = (F.substring(digits, at, n).cast("int") for at, n in ((1, 3), (4, 2), (6, 4)))

        def joined(out: Column) -> Column:
            numbers = (out["a"] + F.when(out["a"] >= 665, 2).otherwise(1), 3), (F.floor(out["b"] / 9999) + 1, 2), (out["b"] % 9999 + 1, 4)
            return F.concat(*(F.lpad(x.cast("string"), n, "0") for x, n in numbers))

        new = bound(feistel(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, 898, 99 * 9999, f"{key}/social"), joined)
        return F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), bound(new, lambda d: refilled(value, d)))

    def account(iban: Column) -> Column:
        """Country and letters stay, the digits are permuted and the two check digits made valid again."""
        own = F.substring(iban, F.lit(5), F.length(iban))
        digits = F.regexp_replace(own, "[^0-9]", "")
        new = permuted_digits(digits, f"{key}/account")
        checked = lambda d: bound(refilled(own, d), lambda o: F.concat(F.lpad((98 - remainder_97(F.concat(o, F.substring(iban, 1, 2), F.lit("00")))).cast("string"), 2, "0"), d))
        valid = (remainder_97(F.concat(own, F.substring(iban, 1, 4))) == 1) & (F.length(digits) > 1)
        return F.when(valid, bound(bound(new, checked), lambda d: refilled(value, d)))

    def address(parts: Column) -> Column:
        joined = lambda out: F.concat_ws(".", *(x.cast("string") for half in ("a", "b") for x in (F.floor(out[half] / 256), out[half] % 256)))
        new = bound(feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 65536, 65536, f"{key}/address"), joined)
        return F.when(F.array_max(parts) < 256, new)

    def moved(day: Column, range_: tuple[str, int, int], use: Callable[[Column], Column]) -> Column:
        """``use`` of the pseudonym of a date, NULL outside the range."""
        first, blocks, size = F.lit(range_[0]).cast("date"), *range_[1:]

        def new(n: Column) -> Column:
            back = lambda out: F.date_add(first, (out["a"] * size + out["b"]).cast("int"))
            permuted = bound(feistel(F.floor(n / size), n % size, blocks, size, f"{key}/date"), back)
            return F.when(n.between(0, blocks * size - 1), bound(permuted, use))

        return bound(F.datediff(day, first), new)

    def date(parts: Column) -> Column:
        """Days come before months unless only the other order gives a date, in old and new dates alike."""
        mark = F.regexp_extract(value, "[^0-9]", 0)
        year_first, short, padded = F.length(parts[0]) == 4, F.length(value) == 8, ~value.rlike("(?<![0-9])[0-9](?![0-9])")
        month_first = parts[1].cast("int") > 12
        day_of = lambda y, m, d: F.try_to_date(F.concat_ws("-", y, m, d), "y-M-d")
        number = lambda x: F.when(padded, F.lpad(x.cast("string"), 2, "0")).otherwise(x.cast("string"))

        def written(new: Column) -> Column:
            y, m, d = F.year(new).cast("string"), number(F.month(new)), number(F.day(new))
            last = F.when(short, F.substring(y, 3, 2)).otherwise(y)
            swap = month_first & (F.day(new) > 12)
            return F.when(year_first, F.concat(y, mark, m, mark, d)).when(swap, F.concat(m, mark, d, mark, last)).otherwise(F.concat(d, mark, m, mark, last))

        short_year = (F.when(parts[2] >= "50", 1900).otherwise(2000) + parts[2].cast("int")).cast("string")
        day, month = F.when(month_first, parts[1]).otherwise(parts[0]), F.when(month_first, parts[0]).otherwise(parts[1])
        return (
            F.when(year_first, moved(day_of(parts[0], parts[1], parts[2]), LONG_YEARS, written))
            .when(F.length(parts[2]) == 4, moved(day_of(parts[2], month, day), LONG_YEARS, written))
            .otherwise(moved(day_of(short_year, month, day), SHORT_YEARS, written))
        )

    def named_date(month: Column) -> Column:
        """The new month is named in the language of the old one."""
        names = F.array(*map(F.lit, MONTHS))
        at = F.array_position(names, F.regexp_replace(F.lower(month), "^sept$", "sep")).cast("int") - 1
        year, day = F.regexp_extract(value, YEAR + "$", 0), F.regexp_extract(value, "(?<![0-9])[0-9]{1,2}(?![0-9])", 0)

        def written(new: Column) -> Column:
            name = F.element_at(names, at - at % 12 + F.month(new))
            name = F.when(month == F.upper(month), F.upper(name)).when(month == F.lower(month), name).otherwise(F.initcap(name))
            d = F.day(new)
            ending = F.when(d.isin(1, 21, 31), "st").when(d.isin(2, 22), "nd").when(d.isin(3, 23), "rd").otherwise("th")
            text = F.regexp_replace(F.replace(value, month, F.lit("#")), F.lit(YEAR + "$"), F.year(new).cast("string"))
            text = F.regexp_replace(text, F.lit("(?<![0-9])[0-9]{1,2}(?=st|nd|rd|th)(?:..)"), F.concat(d.cast("string"), ending))
            text = F.regexp_replace(text, F.lit("(?<![0-9])[0-9]{1,2}(?![0-9]|st|nd|rd|th)"), d.cast("string"))
            return F.replace(text, F.lit("#"), name)

        return moved(F.try_to_date(F.concat_ws("-", year, (at % 12 + 1).cast("string"), day), "y-M-d"), LONG_YEARS, written)

    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(value.contains("@"), F.concat(F.lit("user."), digest("mail", F.lit(16)), F.lit("@mail.invalid")))
        .when(whole("[0-9A-Fa-f]{32,64}"), digest("secret", F.length(value)))
        .when(whole(r"([0-9]{1,3}\.){3}[0-9]{1,3}"), bound(F.split(value, r"\.").cast("array<int>"), address))
        .when(whole("[A-Z]{2}[0-9]{2}[A-Z0-9 -]+"), bound(F.regexp_replace(value, "[ -]", ""), account))
        .when(value.rlike(r"\p{L}{3}"), bound(F.regexp_extract(value, MONTH.removesuffix(r"\.?"), 0), named_date))
        .when(whole("[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}"), bound(digits, social))
        .when(whole("[0-9]{1,4}([-/.])[0-9]{1,2}\\1[0-9]{1,4}"), bound(F.split(value, "[-/.]"), date))
        .when(whole(CARD), bound(digits, card))
        .otherwise(bound(digits, phone))
    )


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced.

    Every row and column stays, and so do NULL texts and all text around the values.  The work is done row
    by row without a shuffle.  The key appears in the query plan, so keep plans as secret as the key."""
    text, found = F.col("text"), "found"
    taken = {c.lower() for c in docs.columns}
    while found in taken:
        found += "_"
    values = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)))
    new = F.transform(found, lambda v: F.coalesce(pseudonym(v, key), v))
    pieces = F.zip_with(F.split(text, PATTERN), new, lambda gap, v: F.concat(gap, F.coalesce(v, F.lit(""))))
    return docs.withColumn(found, values).withColumn("text", F.when(F.size(found) > 0, F.array_join(pieces, "")).otherwise(text)).drop(found)
