"""Case normalization for crop names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    create_map,
    lit,
    lower,
    split,
    substr,
    substring,
    transform,
    trim,
    try_element_at,
    upper,
)

# Maps crop aliases found in source data to their canonical names.
CROP_SYNONYMS = {"Corn": "Maize"}


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest, e.g. ``Pearl millet``."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def title_case(text: Column) -> Column:
    """Convert to title case. Unlike ``initcap``, treat every non-letter as a word boundary, e.g. ``Winged-Bean``."""
    return array_join(transform(split(text, r"(?<=\P{L})(?=\p{L})"), capitalize), "")


def normalize_crop_name(name: Column) -> Column:
    """Return the canonical crop name, used as the join key across sources."""
    title_cased = title_case(trim(name))
    synonyms = create_map(
        *(lit(word) for pair in CROP_SYNONYMS.items() for word in pair)
    )
    return coalesce(try_element_at(synonyms, title_cased), title_cased)
