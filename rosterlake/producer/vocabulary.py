"""A small built-in city list and word list, so that the generator runs without any input."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.schemas import CITY_SCHEMA, WORD_SCHEMA

# Some well-known cities by country and state.
_CITIES = {
    "India": {
        "Gujarat": ("Ahmedabad", "Gandhinagar", "Surat"),
        "Karnataka": ("Bengaluru", "Mysuru"),
        "Kerala": ("Kochi", "Kozhikode"),
        "Maharashtra": ("Mumbai", "Nagpur", "Pune"),
        "Tamil Nadu": ("Chennai", "Madurai"),
        "West Bengal": ("Darjeeling", "Kolkata"),
    },
    "USA": {
        "California": ("Los Angeles", "Sacramento", "San Diego"),
        "Illinois": ("Chicago", "Springfield"),
        "Missouri": ("Kansas City", "St. Louis"),
        "New York": ("Albany", "Buffalo", "New York"),
        "Texas": ("Austin", "Houston"),
        "Washington": ("Seattle", "Tacoma"),
    },
}

# Words by country and kind. The domains are reserved for examples, so no email address is real.
_WORDS = {
    "India": {
        "firstname": (
            "Aarav",
            "Ananya",
            "Divya",
            "Imran",
            "Kavya",
            "Meera",
            "Rohan",
            "Vikram",
        ),
        "lastname": (
            "Banerjee",
            "Desai",
            "Iyer",
            "Khan",
            "Nair",
            "Patel",
            "Reddy",
            "Singh",
        ),
        "street": (
            "Lake Road",
            "Market Lane",
            "Nehru Marg",
            "Station Road",
            "Temple Street",
        ),
        "domain": ("example.com", "example.net", "example.org"),
        "phone_format": ("+91 9#### #####", "08#########"),
        "zipcode_format": ("3#####", "4#####", "5#####", "6#####", "7#####"),
    },
    "USA": {
        "firstname": (
            "Ava",
            "Carlos",
            "Emily",
            "Grace",
            "James",
            "Liam",
            "Maya",
            "Noah",
        ),
        "lastname": (
            "Brown",
            "Garcia",
            "Johnson",
            "Lee",
            "Miller",
            "Nguyen",
            "O'Neil",
            "Smith",
        ),
        "street": (
            "Cedar Lane",
            "Hill Road",
            "Maple Avenue",
            "Oak Street",
            "Park Drive",
        ),
        "domain": ("example.com", "example.net", "example.org"),
        "phone_format": ("(2##) 555-01##", "+1-3##-555-01##"),
        "zipcode_format": ("#####",),
    },
}


def load_default_cities(spark: SparkSession) -> DataFrame:
    """Return the built-in ``(city, state, country)`` rows."""
    return spark.createDataFrame(_flatten_vocabulary(_CITIES), CITY_SCHEMA)


def load_default_words(spark: SparkSession) -> DataFrame:
    """Return the built-in ``(word, word_kind, country)`` rows."""
    return spark.createDataFrame(_flatten_vocabulary(_WORDS), WORD_SCHEMA)


def _flatten_vocabulary(
    vocabulary: dict[str, dict[str, tuple[str, ...]]],
) -> list[tuple[str, str, str]]:
    return [
        (entry, category, country)
        for country, entries_by_category in vocabulary.items()
        for category, entries in entries_by_category.items()
        for entry in entries
    ]
