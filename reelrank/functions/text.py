"""Column expressions for text and for lists stored as comma-separated strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each Russian letter to its Latin transliteration.
RUSSIAN_TO_LATIN = dict(
    zip(
        "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
        "a b v g d e e zh z i j k l m n o p r s t u f h ts ch sh sch ' y ' e ju ja".split(),
        strict=True,
    )
)


def transliterate(
    text: Column, letters: Mapping[str, str] = RUSSIAN_TO_LATIN
) -> Column:
    """Lowercase ``text`` and transliterate it using the ``letters`` mapping. Unmapped characters are preserved."""
    single_char_map = {
        letter: latin for letter, latin in letters.items() if len(latin) == 1
    }
    result = F.translate(
        F.lower(text), "".join(single_char_map), "".join(single_char_map.values())
    )
    for letter, latin in letters.items():
        if letter not in single_char_map:
            result = F.replace(result, F.lit(letter), F.lit(latin))
    return result


def canonical_list(text: Column) -> Column:
    """Lowercase, deduplicate and sort a ``', '``-separated list so that equal sets compare equal."""
    return F.array_join(
        F.sort_array(F.array_distinct(F.split(F.lower(text), ", "))), ", "
    )


def list_entries(text: Column) -> Column:
    """Split a comma-separated list into its non-empty entries, stripping only the spaces after each comma."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), ", *"), "")


def entry_set(text: Column) -> Column:
    """Return the distinct non-empty entries of a comma-separated list, trimmed and lowercased."""
    trimmed = F.transform(list_entries(F.lower(text)), lambda entry: F.trim(entry))
    return F.array_distinct(F.array_remove(trimmed, ""))


def spaced_text(text: Column) -> Column:
    """Replace commas with spaces, then double spaces with single spaces. Null becomes an empty string."""
    return F.replace(
        F.translate(F.coalesce(text, F.lit("")), ",", " "), F.lit("  "), F.lit(" ")
    )


def words(text: Column) -> Column:
    """Return the sorted, distinct, lowercase words of a text or comma-separated list."""
    return F.sort_array(
        F.array_distinct(
            F.array_remove(F.split(F.lower(spaced_text(text)), r"\s+"), "")
        )
    )
