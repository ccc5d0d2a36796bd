"""String expressions for names and comma-separated artist credits."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, length, lit, lower, rlike, split, transform

# Unicode whitespace (the highest is the ideographic space, U+3000), plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
CREDIT_SEPARATOR = ", "


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_name(text: Column | str) -> Column:
    """Strip and lowercase a name for comparison."""
    return lower(strip(text))


def split_credits(joined: Column | str) -> Column:
    """Split on commas and strip each element. Empty elements are preserved, and null input returns null."""
    return transform(split(joined, ","), strip)


def has_credit_longer_than(joined: Column | str, max_length: int) -> Column:
    """Check whether any :func:`split_credits` element exceeds ``max_length``. Uses a regex to stay in codegen."""
    boundary = f"[^,{WHITE_SPACE}]"
    return (length(joined) > max_length) & rlike(
        joined, lit(f"{boundary}[^,]{{{max_length - 1},}}{boundary}")
    )
