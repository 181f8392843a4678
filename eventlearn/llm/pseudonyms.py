"""Replaces personal data by keyed pseudonyms of the same format.

Numbers and dates are validated, then permuted within their own format by a
keyed Feistel network: a card number becomes another valid card number, an
address another valid address, a date another date. Since it is a permutation,
equal values get equal pseudonyms in every document and different values never
meet. E-mail addresses and secrets, which have no such format to permute in,
get a keyed hash instead.

Everything is built from column expressions. A text is cut at the values found
in it, each value is replaced, and the pieces are joined again; all other text
stays as it is. Null texts stay null. Numbers that fail their check (card
numbers without a valid check digit, impossible dates) are left alone.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.batches import read_table

ROUNDS = 8
KEY_SETTING = "spark.eventlearn.pseudonymKey"

# No pattern repeats a group without a bound: the matcher recurses once for each repetition.
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?=[\p{L}\p{N}-])[\p{L}\p{N}.-]*[\p{L}\p{N}-]\.\p{L}{2,}+",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z0-9_/+-]{16})(?<=(?i:token|secret|passw(?:or)?d|key)\s{0,2}[=:]\s{0,2}[\"']?)[A-Za-z0-9_/+-]{16,}+",
    "date": r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w/-])",
    "address": rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\w|\.\d)",
    "card": r"(?<![\w.+-])(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
    "insurance": r"(?<![\w.+-])\d{3}-\d\d-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\w)"
    r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\w)",
}
ANY_VALUE = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
# Country codes have one digit, two or three; these are the shorter ones.
COUNTRY_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Every value holds one of these characters or follows one; most texts have none and are passed on.
HINT = "[0-9@=:]"

# Dates are permuted among the days from 1900-01-01 to 2099-12-31: 17 x 4297 days.
FIRST_DAY, DAY_FACTORS = "1900-01-01", (17, 4297)


def permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str, domain: str) -> Column:
    """A keyed permutation of the pairs (left, right) below the two sizes, as a struct of l and r.

    Each round adds a keyed hash of one half to the other, modulo its size,
    so every round can be undone.
    """

    def mixed(half: Column, turn: Column) -> Column:
        data = F.concat_ws("|", F.lit(key), F.lit(domain), turn.cast("string"), half.cast("string"))
        return F.conv(F.substring(F.sha2(data, 256), 1, 15), 16, 10).cast("long")

    def step(state: Column, turn: Column) -> Column:
        new_left = (state["l"] + mixed(state["r"], turn) % left_size) % left_size
        new_right = (state["r"] + mixed(state["l"], turn) % right_size) % right_size
        return F.when(turn % 2 == 0, F.struct(new_left.alias("l"), state["r"].alias("r"))).otherwise(
            F.struct(state["l"].alias("l"), new_right.alias("r"))
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def permute_digits(digits: Column, key: str, domain: str) -> Column:
    """A string of 2 to 20 digits permuted among those of its length."""
    count = F.length(digits)
    half = F.floor(count / 2).cast("int")
    powers = [F.rpad(F.lit("1"), size + 1, "0").cast("long") for size in (half, count - half)]
    halves = digits.substr(F.lit(1), half), digits.substr(half + 1, count)
    mixed = permute(*halves, *powers, key, domain)
    return F.concat(
        F.lpad(mixed["l"].cast("string"), half, "0"), F.lpad(mixed["r"].cast("string"), count - half, "0")
    )


def luhn_sum(digits: Column) -> Column:
    """The checksum of a card number, 0 modulo 10 for a valid one."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, place: F.when(place % 2 == 0, digit.cast("int")).otherwise(
            digit.cast("int") * 2 - F.when(digit.cast("int") > 4, 9).otherwise(0)
        ),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, digit: total + digit)


def refill(value: Column, digits: Column) -> Column:
    """Put digits in the places of a value's own digits."""
    between = F.split(value, "[0-9]", -1)
    return F.array_join(F.zip_with(between, F.split(digits, ""), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def keyed_hash(value: Column, key: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), value), 512)


def new_card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = permute_digits(digits.substr(F.lit(1), F.length(digits) - 1), key, "card")
    check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return F.when(luhn_sum(digits) % 10 == 0, refill(value, F.concat(body, check.cast("string")))).otherwise(value)


def new_phone(value: Column, key: str) -> Column:
    """Keeps the country code; the other digits change alike in every spelling of a number."""
    country = F.regexp_extract(value, COUNTRY_CODE, 0)
    rest = value.substr(F.length(country) + 1, F.length(value))
    return F.concat(country, refill(rest, permute_digits(F.regexp_replace(rest, "[^0-9]", ""), key, "phone")))


def new_insurance_number(value: Column, key: str) -> Column:
    return refill(value, permute_digits(F.regexp_replace(value, "[^0-9]", ""), key, "insurance"))


def new_address(value: Column, key: str) -> Column:
    octet = F.transform(F.split(value, r"\."), lambda part: part.cast("long"))
    size = F.lit(65_536)
    mixed = permute(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], size, size, key, "address")
    halves = [mixed["l"], mixed["r"]]
    return F.concat_ws(".", *(part.cast("string") for half in halves for part in (F.floor(half / 256), half % 256)))


def new_date(value: Column, key: str) -> Column:
    """Dates outside the range or the calendar are left alone."""
    first, (rows, columns) = F.lit(FIRST_DAY).cast("date"), DAY_FACTORS
    result = value
    for form, mark in (("yyyy-MM-dd", "____-%"), ("dd.MM.yyyy", "%.%"), ("MM/dd/yyyy", "%/%")):
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), first)
        mixed = permute(F.floor(day / columns), day % columns, F.lit(rows), F.lit(columns), key, "date")
        moved = F.date_add(first, (mixed["l"] * columns + mixed["r"]).cast("int"))
        in_range = day.between(0, rows * columns - 1)
        result = F.when(value.like(mark) & in_range, F.date_format(moved, form)).otherwise(result)
    return result


def new_email(value: Column, key: str) -> Column:
    return F.concat(F.lit("u"), F.substring(keyed_hash(F.lower(value), key), 1, 16), F.lit("@mail.invalid"))


def new_secret(value: Column, key: str) -> Column:
    """Letters and digits as long as the value, up to 128."""
    return F.substring(keyed_hash(value, key), 1, 128).substr(F.lit(1), F.length(value))


REPLACEMENTS = {
    "email": new_email,
    "date": new_date,
    "address": new_address,
    "card": new_card,
    "insurance": new_insurance_number,
    "phone": new_phone,
}


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value, by the first format that it has as a whole."""
    result = new_secret(value, key)
    for kind, replace in reversed(REPLACEMENTS.items()):
        result = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), replace(value, key)).otherwise(result)
    return result


def replace_personal_data(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """The documents with the same columns, personal data in the text replaced."""
    text = F.col(text_column)
    between = F.split(text, ANY_VALUE, -1)
    values = F.transform(F.regexp_extract_all(text, F.lit(ANY_VALUE), 0), lambda value: pseudonym(value, key))
    joined = F.array_join(F.zip_with(between, values, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return docs.withColumn(text_column, F.when(text.rlike(HINT), joined).otherwise(text))


def pseudonym_key(spark: SparkSession) -> str:
    """The key from the session setting `spark.eventlearn.pseudonymKey`.

    Without the setting it is a fixed one, which protects nothing from readers
    of this code; a warning says so.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if key is None:
        logging.getLogger(__name__).warning("%s is not set: the pseudonyms are made with a known key", KEY_SETTING)
    return key or "not secret"


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with pseudonyms, and whether anything was replaced."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.xxhash64("text").alias("before"))
    return replace_personal_data(docs, pseudonym_key(spark)).select(
        "doc_id", "text", (F.xxhash64("text") != F.col("before")).alias("changed")
    )
