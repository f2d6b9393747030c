"""Trimming and normalization of manually entered categorical values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property, as inclusive ranges.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(c) for low, high in _WHITE_SPACE_RANGES for c in range(low, high + 1)
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize(text: Column) -> Column:
    """Trim and lowercase the text, preserving accents and internal whitespace."""
    return F.lower(strip(text))


def map_lookup(key: Column, mapping: Mapping, default=None) -> Column:
    """Look up ``key`` in a small literal map, returning ``default`` if it is missing or null."""
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def canonicalize(
    text: Column, aliases: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Map normalized text to its canonical category, or to ``default`` if unmatched or null."""
    categories = {
        variant: name for name, variants in aliases.items() for variant in variants
    }
    return map_lookup(normalize(text), categories, default)
