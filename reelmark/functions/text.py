"""String normalization and missing-value handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that represent null in source data: the default pandas missing-value markers.
# Matching is exact and case-sensitive, so "none" and " NA" are not treated as missing.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

UNKNOWN = "Unknown"

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_missing_text(text: Column) -> Column:
    """Check whether a value is null or a missing-value token."""
    return text.isNull() | text.isin(*MISSING_TOKENS)


def missing_to_null(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def fill_unknown(text: Column) -> Column:
    """Replace null and empty values with ``Unknown`` for reporting."""
    return F.when(text != "", text).otherwise(UNKNOWN)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalize each letter sequence: ``neo-noir`` becomes ``Neo-Noir``, ``3d`` becomes ``3D``.

    ``initcap`` only splits words on spaces, so it is used only for ASCII letters and spaces.
    """

    def capitalize(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"\A\p{L}"), capitalized).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    title_cased = F.array_join(F.transform(tokens, capitalize), "")
    return F.when(text.rlike(r"\A[A-Za-z ]*+\z"), F.initcap(text)).otherwise(
        title_cased
    )


def column_name(text: Column) -> Column:
    """Normalize a header name: trim, lowercase and replace spaces with underscores."""
    return F.translate(F.lower(strip(text)), " ", "_")
