"""Format-preserving pseudonyms for personal data.

Valid card numbers, phone numbers, addresses of hosts and mailboxes, and dates
are replaced by others of the same format.  A keyed Feistel network permutes
the values of each format, so equal values get equal pseudonyms in every
document and different ones never collide, yet nobody without the key can
undo them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import read
from quotelake.llm.spans import gaps, matches

ROUNDS = 8
#: The Gregorian calendar repeats after this many days, 189 * 773.
FIRST_DAY, CYCLE = "1800-01-01", (189, 773)
#: Formats by priority; each pattern has no groups of its own.
FORMATS = {
    "mail": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "day": r"(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4})(?![\w-]|\.\d)",
    "host": r"(?<![\w.-])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w-]|\.\d)",
    "card": r"(?<![\w.-])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?![\w-]|\.\d)",
    "phone": r"(?:\+\d{1,3}[ -]?(?:\(\d{3}\) ?|\d{3}[ -])|\(\d{3}\) ?|(?<![\w.-])\d{3}[ -])\d{3}[ -]\d{4}(?![\w-]|\.\d)",
    "ssn": r"(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-]|\.\d)",
}
ANY = "|".join(FORMATS.values())


def keyed(value: Column, purpose: str, key: str) -> Column:
    """A keyed hash below 2**60."""
    return F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(f"{key}:{purpose}"), value), 256), 1, 15), 16, 10).cast("long")


def feistel(value: Column, sizes: tuple[int, int], key: str) -> Column:
    """Keyed permutation of the longs from 0 up to ``sizes[0] * sizes[1]``.

    The value is split in a left and a right part of those sizes; in turn, each
    part is shifted by a keyed hash of the other, which can be undone.
    """
    a, b = sizes

    def turn(x: Column, r: Column) -> Column:
        left = (x["left"] + keyed(F.concat_ws(":", r.cast("string"), x["right"].cast("string")), f"{a}x{b}", key)) % a
        right = (x["right"] + keyed(F.concat_ws(":", r.cast("string"), x["left"].cast("string")), f"{a}x{b}", key)) % b
        return F.when(r % 2 == 0, F.struct(left.alias("left"), x["right"].alias("right"))).otherwise(
            F.struct(x["left"].alias("left"), right.alias("right")))

    parts = F.struct(F.call_function("div", value, F.lit(b).cast("long")).alias("left"),
                     (value % F.lit(b).cast("long")).alias("right"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), parts, turn, lambda x: x["left"] * b + x["right"])


def other_number(number: Column, width: int, key: str) -> Column:
    """Another string of ``width`` digits."""
    half = width // 2
    return F.lpad(feistel(number.cast("long"), (10**half, 10 ** (width - half)), key).cast("string"), width, "0")


def luhn(number: Column, odd_places: bool) -> Column:
    """Sum of a digit string in which every second digit, from the last one
    (``odd_places``) or the last but one, counts double, less 9 above 9."""
    def count(c: Column, i: Column) -> Column:
        twice = c.cast("int") * 2
        return F.when(i % 2 == (0 if odd_places else 1), F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(c.cast("int"))

    return F.aggregate(F.transform(F.regexp_extract_all(F.reverse(number), F.lit("[0-9]"), F.lit(0)), count),
                       F.lit(0), lambda a, x: a + x)


def refilled(form: Column, number: Column) -> Column:
    """``form`` with its digits replaced by those of ``number``, in order."""
    def fill(done: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), F.struct(
            (done["at"] + 1).alias("at"), F.concat(done["out"], F.substring(number, done["at"], F.lit(1))).alias("out"))
        ).otherwise(F.struct(done["at"].alias("at"), F.concat(done["out"], c).alias("out")))

    characters = F.regexp_extract_all(form, F.lit("(?s)."), F.lit(0))
    return F.aggregate(characters, F.struct(F.lit(1).alias("at"), F.lit("").alias("out")), fill, lambda x: x["out"])


def other_card(found: Column, key: str) -> Column:
    """Another card number; a valid Luhn check digit stays valid."""
    number = F.regexp_replace(found, "[^0-9]", "")
    body = other_number(F.substring(number, 1, 15), 15, key)
    valid = F.concat(body, ((10 - luhn(body, True) % 10) % 10).cast("string"))
    return refilled(found, F.when(luhn(number, False) % 10 == 0, valid).otherwise(other_number(number, 16, key)))


def other_day(found: Column, key: str) -> Column:
    """Another date from 1800 to 2199 in the same notation; what is no such date stays."""
    iso = found.contains("-")
    day = F.when(iso, found).otherwise(F.concat_ws("-", F.substring(found, 7, 4), F.substring(found, 4, 2), F.substring(found, 1, 2)))
    first = F.lit(FIRST_DAY).cast("date")
    number = F.datediff(day.try_cast("date"), first).cast("long")
    moved = F.date_add(first, feistel(number, CYCLE, key).cast("int"))
    inside = (number >= 0) & (number < CYCLE[0] * CYCLE[1])
    return F.when(inside, F.when(iso, F.date_format(moved, "yyyy-MM-dd")).otherwise(F.date_format(moved, "dd.MM.yyyy"))).otherwise(found)


def other_host(found: Column, key: str) -> Column:
    """Another IPv4 address."""
    parts = F.split(found, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, x: a * 256 + x.cast("long"))
    moved = feistel(number, (1 << 16, 1 << 16), key)
    return F.concat_ws(".", *[(F.shiftright(moved, 24 - 8 * i) % 256).cast("string") for i in range(4)])


def other_phone(found: Column, key: str) -> Column:
    """Another phone number of ten digits after the same country code."""
    code = F.regexp_extract(found, r"^\+\d{1,3}[ -]?", 0)
    rest = F.substring(found, F.length(code) + 1, F.length(found))
    return F.concat(code, refilled(rest, other_number(F.regexp_replace(rest, "[^0-9]", ""), 10, key)))


def pseudonym(found: Column, key: str) -> Column:
    """Pseudonym of one match.  Names of mailboxes are no numbers: a keyed hash
    takes their place, and the domain stays."""
    is_a = {name: found.rlike(f"^(?:{pattern})$") for name, pattern in FORMATS.items()}
    mail = F.concat(F.lit("user"), F.lpad((keyed(F.lower(found), "mail", key) % 10**15).cast("string"), 15, "0"),
                    F.lit("@"), F.substring_index(found, "@", -1))
    return (F.when(is_a["mail"], mail).when(is_a["day"], other_day(found, key)).when(is_a["host"], other_host(found, key))
            .when(is_a["card"], other_card(found, key)).when(is_a["phone"], other_phone(found, key))
            .otherwise(refilled(found, other_number(F.regexp_replace(found, "[^0-9]", ""), 9, key))))


def pseudonymized(documents: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms for all personal data, and
    ``n_replaced``, the number of places.

    One row per input row.  A null text stays null with nothing replaced.  The
    pseudonym of a value depends on the value, its format and ``key`` alone.
    """
    found = documents.select("doc_id", "text", matches(F.col("text"), ANY).alias("found"))
    parts = found.select("doc_id", "text", "found", gaps(F.col("text"), F.col("found"), ANY).alias("gaps"))
    pairs = F.arrays_zip("gaps", F.transform("found", lambda x: pseudonym(x, key)).alias("names"))
    joined = F.array_join(F.transform(pairs, lambda x: F.concat(x["gaps"], F.coalesce(x["names"], F.lit("")))), "")
    return parts.select("doc_id", F.when(F.size("found") > 0, joined).otherwise(F.col("text")).alias("text"),
                        F.coalesce(F.greatest(F.size("found"), F.lit(0)), F.lit(0)).alias("n_replaced"))


def run_document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms, under a key that the session may set as
    ``quotelake.pseudonym.key``."""
    key = spark.conf.get("quotelake.pseudonym.key", "quotelake")
    return pseudonymized(read(spark, folder, "documents"), key)
