"""Point lookups by raw or normalised address and by key.

Raw comparisons are plain column-equals-literal filters, which Catalyst pushes into the
Parquet scan. Normalised comparisons apply the same key expressions to the column and to
the literal; the literal side is folded to a constant once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglink.functions.keys import house_key, postal_text, text_key, zip_key

ENTRANCE_STREET_COLUMNS = (
    "egaid", "egid", "esid", "house_number", "postal_code", "locality", "is_official",
    "name", "abbreviation",
)


def lookup_exact(entrance: DataFrame, street: DataFrame, name: str, house: str, postal: int) -> DataFrame:
    """Entrances with their street where name, house number and postal code equal the probe."""
    e = entrance.where((F.col("house_number") == F.lit(house)) & (F.col("postal_code") == F.lit(postal)))
    s = street.where(F.col("name") == F.lit(name)).select("esid", "name", "abbreviation")
    return e.join(s, "esid").select(*ENTRANCE_STREET_COLUMNS)


def lookup_normalised(
    entrance: DataFrame, street: DataFrame, street_text: str, house: str, zip_text: str
) -> DataFrame:
    """Official entrances whose abbreviation, house and postal keys equal the typed address.

    The street name itself is not compared, and building status is ignored.
    """
    e = entrance.where(
        F.col("is_official")
        & (house_key("house_number") == house_key(F.lit(house)))
        & (postal_text("postal_code") == zip_key(F.lit(zip_text)))
    )
    s = street.where(text_key("abbreviation") == text_key(F.lit(street_text))).select(
        "esid", "name", "abbreviation"
    )
    return e.join(s, "esid").select(*ENTRANCE_STREET_COLUMNS)


def matches_for_entrance(link: DataFrame, egaid: int) -> DataFrame:
    """All link rows pointing at one entrance."""
    return link.where(F.col("egaid") == F.lit(egaid))


def lookup_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """The row with a given unique key, fetched as one row (at most)."""
    return df.where(F.col(key) == F.lit(value)).limit(1)
