"""Seeded synthetic attributes, generated as native column expressions.

Every draw is ``xxhash64(seed, salt, key)``: a fixed function of the seed, the
draw's name and the row's key.  It involves no random state, so the same seed and
keys give the same values on any cluster, partitioning or retry, and generation
runs inside whole-stage codegen instead of calling a Python function per row.

The word lists are invented for this library.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Two halves of an e-sports game title.
GAME_FIRST = ["Iron", "Crimson", "Silent", "Neon", "Solar", "Frozen", "Hidden", "Rapid", "Lunar", "Golden", "Savage", "Quantum"]
GAME_SECOND = ["Legends", "Tactics", "Arena", "Rally", "Siege", "Outpost", "Dominion", "Racers", "Quest", "Frontier", "Brawl", "Circuit"]

# Given and family names, used for people, artists, characters and streets.
GIVEN_NAMES = [
    "Ada", "Bruno", "Chiara", "Dmitri", "Elif", "Farah", "Goran", "Hana", "Ines", "Jonas", "Keiko", "Luca", "Maya",
    "Nils", "Olga", "Pavel", "Quinn", "Rosa", "Sami", "Tomas", "Uma", "Vera", "Wen", "Yara", "Zoltan",
]
FAMILY_NAMES = [
    "Abbott", "Brandt", "Castillo", "Dubois", "Eriksen", "Fischer", "Garcia", "Horvat", "Ivanova", "Jensen", "Kowalski",
    "Lindqvist", "Moreau", "Novak", "Okafor", "Petrov", "Quintero", "Rossi", "Silva", "Tanaka", "Urban", "Varga",
    "Weber", "Young", "Zeller",
]

# Colour names.
COLORS = ["red", "orange", "yellow", "green", "blue", "indigo", "violet", "teal", "amber", "coral", "ivory", "navy", "olive", "sage", "rust", "plum"]

# Epithets that turn a given name into a story character ("Vera the Bold").
EPITHETS = ["Bold", "Wise", "Younger", "Elder", "Brave", "Quiet", "Swift", "Grey", "Fair", "Stern"]

# Street name endings.
STREET_SUFFIXES = ["Street", "Avenue", "Road", "Lane", "Way", "Court", "Place", "Drive", "Terrace", "Row"]

# Invented city and country names; a country is drawn independently of the city.
CITIES = ["Aldmoor", "Brightwater", "Caldera", "Dunhollow", "Eastmere", "Fairhaven", "Glenrock", "Highgate", "Ironwood", "Juniper Falls", "Kingsbridge", "Lakemont"]
COUNTRIES = ["Arland", "Belmora", "Corvenia", "Dravia", "Estmark", "Farrow Isles", "Galdor", "Hesperia"]

AGE_LOW, AGE_HIGH = 18, 80  # ages drawn from [18, 80)
BUILDING_MAX = 9999


def draw(key: Column | str, seed: int, salt: str) -> Column:
    """A non-negative 63-bit integer fixed by seed, salt and key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), k), F.lit(2**62))


def pick(words: Sequence[str], key: Column | str, seed: int, salt: str) -> Column:
    """One word of ``words`` chosen by the draw."""
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (F.pmod(draw(key, seed, salt), F.lit(len(words))) + 1).cast("int"))


def between(key: Column | str, seed: int, salt: str, low: int, high: int) -> Column:
    """An integer in ``[low, high)``."""
    return (F.lit(low) + F.pmod(draw(key, seed, salt), F.lit(high - low))).cast("int")


def game(key, seed: int) -> Column:
    """An e-sports game title, two words."""
    return F.concat_ws(" ", pick(GAME_FIRST, key, seed, "game1"), pick(GAME_SECOND, key, seed, "game2"))


def artist(key, seed: int) -> Column:
    """An artist's name: given and family name."""
    return F.concat_ws(" ", pick(GIVEN_NAMES, key, seed, "artist1"), pick(FAMILY_NAMES, key, seed, "artist2"))


def color(key, seed: int) -> Column:
    """A colour name."""
    return pick(COLORS, key, seed, "color")


def character(key, seed: int) -> Column:
    """A story character: a given name and an epithet."""
    return F.concat_ws(" the ", pick(GIVEN_NAMES, key, seed, "character1"), pick(EPITHETS, key, seed, "character2"))


def full_name(key, seed: int) -> Column:
    """A person's name: given and family name joined by a space."""
    return F.concat_ws(" ", pick(GIVEN_NAMES, key, seed, "given"), pick(FAMILY_NAMES, key, seed, "family"))


def age(key, seed: int, low: int = AGE_LOW, high: int = AGE_HIGH) -> Column:
    """An age in ``[low, high)``, 18 to 79 by default."""
    return between(key, seed, "age", low, high)


def street_name(key, seed: int) -> Column:
    """A street name: a family name and a street ending."""
    return F.concat_ws(" ", pick(FAMILY_NAMES, key, seed, "street1"), pick(STREET_SUFFIXES, key, seed, "street2"))


def building_number(key, seed: int) -> Column:
    """A building number from 1 to 9999, as text."""
    return between(key, seed, "building", 1, BUILDING_MAX + 1).cast("string")


def city(key, seed: int) -> Column:
    """A city name."""
    return pick(CITIES, key, seed, "city")


def country(key, seed: int) -> Column:
    """A country name, drawn independently of the city."""
    return pick(COUNTRIES, key, seed, "country")


def preference_attributes(df: DataFrame, seed: int, key: str = "userId") -> DataFrame:
    """Add generated favourite game, artist, colour and character columns."""
    return df.withColumns(
        {
            "favoriteEsports": game(key, seed),
            "favoriteArtist": artist(key, seed),
            "favoriteColor": color(key, seed),
            "favoriteCharacter": character(key, seed),
        }
    )


def demographic_attributes(df: DataFrame, seed: int, key: str = "userId") -> DataFrame:
    """Add generated name, age, street, building number, city and country columns."""
    return df.withColumns(
        {
            "name": full_name(key, seed),
            "age": age(key, seed),
            "streetName": street_name(key, seed),
            "buildingNumber": building_number(key, seed),
            "city": city(key, seed),
            "country": country(key, seed),
        }
    )


def register_generator(spark: SparkSession, name: str, fn: Callable[[], object], return_type: T.DataType) -> Column:
    """Register a user-supplied zero-argument generator and return a call to it.

    It runs as a Python function per row (the slow path) and is marked
    non-deterministic so Spark never folds or reorders it; prefer the seeded
    column expressions above where they fit.
    """
    spark.udf.register(name, F.udf(fn, return_type).asNondeterministic())
    return F.call_function(name)
