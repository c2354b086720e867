"""Text normalization for names, categories, states and payment types."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, initcap, lit, regexp_replace, when

# The characters Python's str.strip removes. Spark's trim leaves tabs, newlines and no-break spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_CASED = r"a-zA-Z\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# Matches Latin text with space-separated words and no leading or trailing spaces.
_LATIN_WORD = r"[a-zA-ZÀ-ÖØ-öø-ÿ]*+[!-@]*+"
_SIMPLE_TEXT_PATTERN = rf"\A(?! ){_LATIN_WORD}(?: {_LATIN_WORD})*+(?<! )\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Title-case ``text`` with any uncased character as a word boundary: ``tv 4k`` gives ``Tv 4K``.

    ``initcap`` only splits on spaces, so a temporary space is added after each uncased character.
    """
    padded = regexp_replace(text, f"([^{_CASED}])", "$1 ")
    return regexp_replace(initcap(padded), f"([^{_CASED}]) ", "$1")


def tidy(text: Column) -> Column:
    """Strip and title-case ``text``. Most values are simple and take the ``initcap`` fast path."""
    return when(text.rlike(_SIMPLE_TEXT_PATTERN), initcap(text)).otherwise(
        title_case(strip(text))
    )
