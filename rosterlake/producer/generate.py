"""Generate synthetic user records with a consistent city, state and country.

Every random value is a hash of the seed, the record index and a per-field salt. The output is
therefore independent of partitioning, and a retried task produces the same records.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    array_join,
    call_function,
    col,
    collect_set,
    concat,
    concat_ws,
    date_sub,
    datediff,
    get,
    lit,
    lower,
    lpad,
    md5,
    pmod,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from rosterlake import storage
from rosterlake.functions.records import to_single_line
from rosterlake.schemas import USER_FIELDS
from rosterlake.sources.lines import write_records

MIN_AGE = 20
MAX_AGE = 30

# Fallback for each kind of locale word, used when a country has no words of that kind.
# In a format, each # stands for a random digit.
_FALLBACK_WORDS = {
    "firstname": "Alex",
    "lastname": "Sample",
    "street": "Main Street",
    "domain": "example.org",
    "phone_format": "###-########",
    "zipcode_format": "#####",
}
_RECORDS_PER_TASK = 1_000_000
# Unicode private-use characters, one for each digit of a random long.
_DIGIT_PLACEHOLDERS = "".join(chr(0xE000 + position) for position in range(18))


def generate_files(
    count: int,
    seed: int,
    folder: str,
    cities: DataFrame,
    words: DataFrame,
    today: date,
    records_per_file: int = 0,
) -> str:
    """Overwrite the JSON-lines files in ``folder`` with ``count`` users and return their path."""
    users = generate_users(count, seed, cities, words, today)
    return write_records(users, folder, records_per_file)


def generate_users(
    count: int, seed: int, cities: DataFrame, words: DataFrame, today: date
) -> DataFrame:
    """Generate ``count`` users aged 20 to 30 as of ``today``.

    Users are distributed uniformly across countries, then across each country's cities.
    ``cities`` has ``(city, state, country)`` and ``words`` has ``(word, word_kind, country)``.
    """
    if isinstance(count, bool) or not isinstance(count, int) or count <= 0:
        raise ValueError(f"the record count must be a positive integer, not {count!r}")
    spark = cities.sparkSession
    partition_count = max(
        spark.sparkContext.defaultParallelism, count // _RECORDS_PER_TASK
    )
    records = spark.range(0, count, 1, partition_count).select(
        md5(concat_ws("/", lit(str(seed)), "id")).alias("dice")
    )
    countries = storage.materialize(
        _group_vocabulary_by_country(cities, words), "countries"
    )
    if not (country_count := countries.count()):
        raise ValueError("the city list is empty")
    return (
        records.withColumn("country_no", _random_int("country", country_count))
        .join(countries, "country_no")
        .withColumns(
            {kind: _random_choice(kind) for kind in ("place", *_FALLBACK_WORDS)}
        )
        .select("*", "place.*")
        .withColumns(_generate_fields(today))
        .select(*USER_FIELDS)
    )


def _random_int(salt: str, upper_bound: Column | int) -> Column:
    """Return a uniform integer in ``[0, upper_bound)``, deterministic per record and ``salt``."""
    return pmod(xxhash64(lit(salt), "dice"), lit(upper_bound))


def _random_choice(kind: str) -> Column:
    return get(kind, _random_int(kind, size(kind)).cast("int"))


def _group_vocabulary_by_country(cities: DataFrame, words: DataFrame) -> DataFrame:
    """Return one numbered row per country that has cities, with its locations and words by kind."""
    agg_exprs = {"place": sort_array(collect_set("place"))}
    for kind, fallback in _FALLBACK_WORDS.items():
        values = sort_array(collect_set(when(col("word_kind") == kind, col("word"))))
        agg_exprs[kind] = when(size(values) > 0, values).otherwise(lit([fallback]))
        if kind.endswith("_format"):
            agg_exprs[kind] = transform(agg_exprs[kind], _insert_digit_placeholders)
    return (
        cities.select("country", struct("city", "state").alias("place"))
        .unionByName(words, allowMissingColumns=True)
        .groupBy("country")
        .agg(*(expr.alias(kind) for kind, expr in agg_exprs.items()))
        .filter(size("place") > 0)
        .withColumn(
            "country_no", row_number().over(Window.orderBy("country")).cast("long") - 1
        )
    )


def _generate_fields(today: date) -> dict[str, Column]:
    """Return expressions for the user fields derived from a record's words and random numbers."""
    latest_dob = add_months(lit(today), -12 * MIN_AGE)
    dob_span_days = datediff(latest_dob, add_months(lit(today), -12 * (MAX_AGE + 1)))
    local_part = regexp_replace(
        lower(concat_ws(".", "firstname", "lastname")), "[^a-z.]", ""
    )
    house_no = _random_int("house", 999) + 1
    unit_no = _random_int("unit", 99) + 1
    return {
        "id": _format_uuid(col("dice")),
        "email": concat(local_part, _random_int("email", 10_000), lit("@"), "domain"),
        "phone": _fill_random_digits("phone_format"),
        "dob": date_sub(latest_dob, _random_int("dob", dob_span_days).cast("int")).cast(
            "string"
        ),
        "address": to_single_line(
            concat(house_no, lit(" "), "street", lit("\nUnit "), unit_no)
        ),
        "zipcode": _fill_random_digits("zipcode_format"),
    }


def _insert_digit_placeholders(pattern: Column) -> Column:
    """Replace successive ``#`` with distinct placeholders so that each gets its own digit."""

    def prepend_placeholder(part: Column, position: Column) -> Column:
        placeholder = substr(
            lit(_DIGIT_PLACEHOLDERS), position % len(_DIGIT_PLACEHOLDERS) + 1, lit(1)
        )
        return when(position > 0, concat(placeholder, part)).otherwise(part)

    return array_join(transform(split(pattern, "#"), prepend_placeholder), "")


def _fill_random_digits(kind: str) -> Column:
    """Replace each placeholder in the format column ``kind`` with a random digit."""
    number = _random_int(f"{kind} digits", 10 ** len(_DIGIT_PLACEHOLDERS)).cast(
        "string"
    )
    digits = lpad(number, len(_DIGIT_PLACEHOLDERS), "0")
    return call_function("translate", col(kind), lit(_DIGIT_PLACEHOLDERS), digits)


def _format_uuid(hex_digits: Column) -> Column:
    """Format 32 hexadecimal digits as a version 4 UUID."""
    return regexp_replace(
        hex_digits, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
    )
