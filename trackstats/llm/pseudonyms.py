"""Format-preserving pseudonyms for personal data in texts, in Spark SQL functions only.

A keyed Feistel network permutes each value within its own format: a card number becomes another
card number with a right check digit, a date another date, an address another address. The same
value gets the same pseudonym in every text, so documents stay linked, and two values never get
the same one. Only values that pass their format's check are touched.

| Kind | Check | Permuted |
| --- | --- | --- |
| password | follows ``password=``, ``pwd:`` and the like; after a colon it holds a digit | all its letters and digits |
| email | name, @, domain | letters and digits of the name |
| ip | four octets up to 255 | all 32 bits |
| date | year-month-day, day.month.year or with slashes; a real day from 1900 to 2099 | the day within those years |
| ssn | social security number with assignable parts | area, group and serial number |
| phone | North American number with separators or +1 | area code from 200, then the seven other digits |
| abroad | + and an assigned country code, 7 to 13 more digits | the digits after the country code |
| card | 13 to 19 digits, or grouped 4-4-4-4 or 4-6-5, with a right Luhn digit | all but the check digit, which is made anew |
| iban | remainder 1 | the account's letters and digits; check digits are made anew |
| secret | cloud access keys, quoted hex tokens of 32 and more | their letters and digits |

Separators stay, and a value written with other separators keeps its pseudonym. Slashed dates are
read month first where that is a day. Two readings of slashed dates may share a pseudonym.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 17 * 4297 days reach to 2099-12-31
SSN_AREAS = 898  # 001 to 899 without 666

# Country codes of one, two and three digits.
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
# Each pattern is bounded or consumes its run of characters possessively, so no text makes it backtrack far.
NAMED = r"(?i:\b(?:password|passwort|passwd|pwd)[\"']?"
PASSWORD = NAMED + r" ?(?:= ?|: ?(?=[^\s\"'\d]{0,64}\d))[\"']?)[^\s\"']++"
EMAIL = r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IP = r"(?<![\d.])\d{1,3}+(?:\.\d{1,3}+){3}(?![\d]|\.\d)"
DATE = r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d{1,2}(?<dot>[./])\d{1,2}\k<dot>\d{4})(?![\d/-]|\.\d)"
SSN = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
PHONE = r"(?<![\d.-])(?:\+1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}(?![\d-])"
ABROAD = r"(?<![\w+])\+" + COUNTRY + r"(?: ?\(0\))?(?:[ ./()-]{0,2}\d){7,13}(?!\d)"
CARD = r"(?<![\d.-])(?:\d{4}(?<gap>[ -])(?:\d{4}\k<gap>\d{4}\k<gap>\d{4}|\d{6}\k<gap>\d{5})|\d{13,19}+)(?![\d-])"
IBAN = r"\b[A-Z]{2}\d\d(?<space> ?)[A-Z0-9]{4}(?:\k<space>[A-Z0-9]{4}){1,6}(?:\k<space>[A-Z0-9]{1,3})?\b"
SECRET = r"\bAKIA[0-9A-Z]{16}\b|(?<=[\"'])[0-9a-f]{32,}+(?=[\"'])"
PRIVATE = "|".join((PASSWORD, EMAIL, IP, DATE, SSN, PHONE, ABROAD, CARD, IBAN, SECRET))


def _noise(key: Column | str, kind: str, turn: Column, value: Column) -> Column:
    """64 hex digits that depend on the key, the kind of value, the round and the other half."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), value.cast("string")), 256)


def permute_pair(x: Column, x_size: Column, y: Column, y_size: Column, key: Column | str, kind: str) -> Column:
    """struct(x, y) permuted within 0 <= x < x_size, 0 <= y < y_size."""

    def moved(value: Column, size: Column, turn: Column, other: Column) -> Column:
        noise = F.conv(F.substring(_noise(key, kind, turn, other), 1, 15), 16, 10).cast("long")
        return F.pmod(value + F.pmod(noise, size), size)

    def step(state: Column, turn: Column) -> Column:
        return F.when(
            turn % 2 == 1, F.struct(moved(state["x"], x_size, turn, state["y"]).alias("x"), state["y"].alias("y"))
        ).otherwise(F.struct(state["x"].alias("x"), moved(state["y"], y_size, turn, state["x"]).alias("y")))

    start = F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def permute_characters(value: Column, key: Column | str, kind: str, letters: int = 26) -> Column:
    """``value`` with digits, lower-case and upper-case letters each permuted among their kind.

    ``letters`` limits both alphabets, 6 keeps hexadecimal digits hexadecimal.
    """
    half = F.floor(F.length(value) / 2).cast("int")

    def moved(text: Column, turn: Column, other: Column) -> Column:
        noise = _noise(key, kind, turn, other)

        def one(c: Column, at: Column) -> Column:
            shift = F.conv(F.substring(noise, F.pmod(at * 2, F.lit(62)) + 1, F.lit(2)), 16, 10).cast("int")
            turned = F.lit(None).cast("string")
            for first, last, size in (("A", "Z", letters), ("a", "z", letters), ("0", "9", 10)):
                code = F.pmod(F.ascii(c) - ord(first) + shift, F.lit(size)) + ord(first)
                turned = F.when(c.between(first, last), F.char(code)).otherwise(F.coalesce(turned, c))
            return turned

        return F.concat_ws("", F.transform(F.split(text, ""), one))

    def step(state: Column, turn: Column) -> Column:
        return F.when(
            turn % 2 == 1, F.struct(moved(state["x"], turn, state["y"]).alias("x"), state["y"].alias("y"))
        ).otherwise(F.struct(state["x"].alias("x"), moved(state["y"], turn, state["x"]).alias("y")))

    start = F.struct(
        F.substring(value, F.lit(1), half).alias("x"), F.substring(value, half + 1, F.length(value)).alias("y")
    )
    done = F.aggregate(F.sequence(F.lit(1), F.lit(4)), start, step)
    return F.concat(done["x"], done["y"])


def luhn_digit(payload: Column) -> Column:
    """The check digit that belongs after a string of digits."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(payload, -at, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(at % 2 == 1, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), add)
    return F.pmod(-total, F.lit(10)).cast("string")


def _padded(number: Column, width: Column) -> Column:
    return F.lpad(number.cast("string"), width, F.lit("0"))


def _refilled(value: Column, characters: Column, kept: str = r"\D") -> Column:
    """``value`` with its characters outside the class ``kept`` replaced by ``characters`` in turn."""

    def one(c: Column, at: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(value, F.lit(1), at + 1), kept, ""))
        return F.when(c.rlike(kept), c).otherwise(F.substring(characters, place, F.lit(1)))

    return F.concat_ws("", F.transform(F.split(value, ""), one))


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _card(value: Column, key: Column | str) -> Column:
    digits = F.regexp_replace(value, "[ -]", "")
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    left = F.floor(F.length(payload) / 2).cast("int")
    right = F.length(payload) - left
    ten = F.lit(10.0)
    moved = permute_pair(
        F.substring(payload, F.lit(1), left).cast("long"), F.pow(ten, left).cast("long"),
        F.substring(payload, left + 1, right).cast("long"), F.pow(ten, right).cast("long"),
        key, "card",
    )
    made = _once(moved, lambda m: F.concat(_padded(m["x"], left), _padded(m["y"], right)))
    whole = _once(made, lambda p: F.concat(p, luhn_digit(p)))
    valid = luhn_digit(payload) == F.right(digits, F.lit(1))
    return F.when(valid, _once(whole, lambda w: _refilled(value, w))).otherwise(value)


def _phone(value: Column, key: Column | str) -> Column:
    every = F.regexp_replace(value, r"\D", "")
    digits = F.right(every, F.lit(10))
    moved = permute_pair(
        F.substring(digits, 1, 3).cast("long") - 200, F.lit(800), F.substring(digits, 4, 7).cast("long"),
        F.lit(10_000_000), key, "phone",
    )
    country = F.substring(every, F.lit(1), F.length(every) - 10)
    made = _once(moved, lambda m: F.concat(country, (m["x"] + 200).cast("string"), _padded(m["y"], F.lit(7))))
    return _once(made, lambda d: _refilled(value, d))


def _abroad(value: Column, key: Column | str) -> Column:
    """The number's first digit after the country code stays zero or another digit than zero."""
    country = F.regexp_extract(value, r"^\+" + COUNTRY, 0)
    start = F.regexp_extract(value, r"^\+" + COUNTRY + r"(?: ?\(0\))?", 0)
    rest = F.substring(value, F.length(start) + 1, F.length(value))
    digits = F.regexp_replace(rest, r"\D", "")
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    tenth = F.pow(F.lit(10.0), left - 1).cast("long")
    least = F.when(digits.startswith("0"), F.lit(0)).otherwise(tenth)
    moved = permute_pair(
        F.substring(digits, F.lit(1), left).cast("long") - least, F.when(least == 0, tenth).otherwise(tenth * 9),
        F.substring(digits, left + 1, right).cast("long"), F.pow(F.lit(10.0), right).cast("long"),
        F.concat(F.lit(key), country), "abroad",
    )
    made = _once(moved, lambda m: F.concat(_padded(m["x"] + least, left), _padded(m["y"], right)))
    return F.concat(start, _once(made, lambda d: _refilled(rest, d)))


def _ssn(value: Column, key: Column | str) -> Column:
    area, group, serial = (F.substring(value, at, size).cast("long") for at, size in ((1, 3), (5, 2), (8, 4)))
    moved = permute_pair(
        area - F.when(area > 666, 2).otherwise(1), F.lit(SSN_AREAS), (group - 1) * 9999 + serial - 1, F.lit(99 * 9999), key, "ssn"
    )
    return _once(
        moved,
        lambda m: F.concat_ws(
            "-",
            _padded(m["x"] + F.when(m["x"] >= 665, 2).otherwise(1), F.lit(3)),
            _padded(F.floor(m["y"] / 9999) + 1, F.lit(2)),
            _padded(m["y"] % 9999 + 1, F.lit(4)),
        ),
    )


def iban_remainder(account: Column, start: Column) -> Column:
    """Remainder by 97 of ``account`` followed by ``start``, letters counting 10 to 35."""

    def add(total: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, total * 100 + code - 55).otherwise(total * 10 + code - 48) % 97

    characters = F.filter(F.split(F.concat(account, start), ""), lambda c: c != "")
    return F.aggregate(characters, F.lit(0), add)


def _iban(value: Column, key: Column | str) -> Column:
    """Where capitals after a grouped number were read as its last group, they stay as they are."""

    def valid(text: Column) -> Column:
        plain = F.replace(text, F.lit(" "), F.lit(""))
        return iban_remainder(F.substring(plain, F.lit(5), F.length(plain)), F.left(plain, F.lit(4))) == 1

    def made(text: Column) -> Column:
        plain = F.replace(text, F.lit(" "), F.lit(""))
        land = F.left(plain, F.lit(2))
        account = permute_characters(F.substring(plain, F.lit(5), F.length(plain)), key, "iban")
        whole = _once(
            account,
            lambda a: F.concat(land, _padded(98 - iban_remainder(a, F.concat(land, F.lit("00"))), F.lit(2)), a),
        )
        return _once(whole, lambda w: _refilled(text, w, " "))

    shorter = F.regexp_extract(value, "^(.*) ", 1)
    tail = F.substring(value, F.length(shorter) + 1, F.length(value))
    return (
        F.when(valid(value), made(value))
        .when((F.length(shorter) > 14) & valid(shorter), F.concat(made(shorter), tail))
        .otherwise(value)
    )


def _ip(value: Column, key: Column | str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    moved = permute_pair(
        octets[0] * 256 + octets[1], F.lit(65536), octets[2] * 256 + octets[3], F.lit(65536), key, "ip"
    )
    made = F.transform(
        F.array(moved),
        lambda m: F.concat_ws(
            ".", *(x.cast("string") for half in (m["x"], m["y"]) for x in (F.floor(half / 256), half % 256))
        ),
    )[0]
    return F.when(F.forall(octets, lambda x: x < 256), made).otherwise(value)


def _date(value: Column, key: Column | str) -> Column:
    parts = F.split(value, "[./-]")
    year_first = value.contains("-")
    day_first = value.contains(".") | (parts[0].cast("int") > 12)
    year = F.when(year_first, parts[0]).otherwise(parts[2])
    month = F.when(year_first | day_first, parts[1]).otherwise(parts[0])
    date = F.when(year_first, parts[2]).when(day_first, parts[0]).otherwise(parts[1])
    written = F.concat_ws("-", year, _padded(month, F.lit(2)), _padded(date, F.lit(2)))
    day = F.datediff(F.try_to_date(written, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    moved = permute_pair(
        F.floor(day / DAYS[1]), F.lit(DAYS[0]), F.pmod(day, F.lit(DAYS[1])), F.lit(DAYS[1]), key, "date"
    )
    made = _once(
        moved, lambda m: F.date_add(F.lit(FIRST_DAY).cast("date"), (m["x"] * DAYS[1] + m["y"]).cast("int")).cast("string")
    )
    short = value.rlike(r"(?:^|[./])\d[./]")

    def ordered(made_day: Column) -> Column:
        new = F.split(made_day, "-")
        month, date = (F.when(short, F.regexp_replace(x, "^0", "")).otherwise(x) for x in (new[1], new[2]))
        return (
            F.when(year_first, made_day)
            .when(value.contains("."), F.concat_ws(".", date, month, new[0]))
            .when(day_first, F.concat_ws("/", date, month, new[0]))
            .otherwise(F.concat_ws("/", month, date, new[0]))
        )

    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), _once(made, ordered)).otherwise(value)


def kind_of(value: Column) -> Column:
    """Name of the format a found value has."""
    return (
        F.when(value.rlike("^" + NAMED + " ?[=:])"), "password")
        .when(value.contains("@"), "email")
        .when(value.rlike(r"^\d+(?:\.\d+){3}$"), "ip")
        .when(value.rlike(r"^(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})$"), "date")
        .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), "ssn")
        .when(value.rlike(r"^(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5})$"), "card")
        .when(value.startswith("+") & ~F.regexp_replace(value, r"\D", "").rlike(r"^1[2-9]\d{9}$"), "abroad")
        .when(value.rlike(r"^[+(\d][\d ()./-]+$") & value.rlike(r"\D"), "phone")
        .when(value.rlike(r"^[A-Z]{2}\d\d[A-Z0-9 ]+$"), "iban")
        .otherwise("secret")
    )


def pseudonym(value: Column, key: Column | str) -> Column:
    """The pseudonym of one found value; a value that fails its format's check stays."""
    kind = kind_of(value)
    name = F.substring_index(value, "@", 1)
    introduced = F.regexp_extract(value, "^" + NAMED + " ?[=:] ?[\"']?)", 0)
    password = F.substring(value, F.length(introduced) + 1, F.length(value))
    hexadecimal = value.rlike("^[0-9a-f]+$")
    return (
        F.when(kind == "password", F.concat(introduced, permute_characters(password, key, "secret")))
        .when(kind == "email", F.concat(permute_characters(name, key, "email"), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(kind == "ip", _ip(value, key))
        .when(kind == "date", _date(value, key))
        .when(kind == "ssn", _ssn(value, key))
        .when(kind == "card", _card(value, key))
        .when(kind == "abroad", _abroad(value, key))
        .when(kind == "phone", _phone(value, key))
        .when(kind == "iban", _iban(value, key))
        .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), permute_characters(F.substring(value, 5, 16), key, "secret")))
        .when(hexadecimal, permute_characters(value, key, "secret", 6))
        .otherwise(permute_characters(value, key, "secret"))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with private values in ``text`` replaced; ``n_private`` counts the values found.

    NULL texts stay NULL with 0 values; texts without private values keep every character; repeated
    rows change alike. Other columns stay as they are, except that ``n_private`` is replaced.
    ``key`` must be kept secret and be the same wherever values are to stay linked. It reaches the
    tasks as a one-row table, since a constant would be shown in plans and event logs.
    """
    hidden, secret = "_private", "_secret"
    while {hidden, secret} & {c.lower() for c in docs.columns}:
        hidden, secret = f"_{hidden}", f"_{secret}"
    keys = docs.sparkSession.createDataFrame([(key,)], "secret string")
    pattern = F.lit(PRIVATE)
    found = F.when(F.col("text").rlike("[0-9@=]"), F.regexp_extract_all("text", pattern, F.lit(0)))
    rest = F.split(F.col("text"), PRIVATE, -1)
    made = F.transform(hidden, lambda value: pseudonym(value, F.col(secret)))
    joined = F.concat_ws("", F.flatten(F.zip_with(rest, made, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))))
    return (
        docs.withColumns({hidden: found, secret: keys.scalar()})
        .withColumn("n_private", F.coalesce(F.when(F.size(hidden) > 0, F.size(hidden)), F.lit(0)))
        .withColumn("text", F.when(F.col("n_private") > 0, joined).otherwise(F.col("text")))
        .drop(hidden, secret)
    )
