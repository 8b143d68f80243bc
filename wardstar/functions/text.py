"""Clean and normalise string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers used in source exports. They are matched exactly, before any trimming.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Titles to strip from names, matched case-insensitively.
HONORIFICS = ("mr.", "dr.")

_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_TITLE_CASE_PATTERN = r"\A\p{Lu}\p{Ll}*+(?:[ '.-]++\p{Lu}\p{Ll}*+)*+\z"
_WORD_BREAK_PATTERN = r"([^\p{LC} ])"


def is_missing(cell: Column) -> Column:
    """Check whether a raw value is null, empty or a missing-value marker."""
    return cell.isNull() | cell.isin(*MISSING_MARKERS)


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes plain spaces.

    Strings that start and end with a visible ASCII character skip the regex. That check is much
    cheaper, and nearly all values pass it.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(
        F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")
    )


def clean_text(cell: Column) -> Column:
    """Trim a value, or return null if it is missing. Whitespace-only values become empty."""
    return F.when(~cell.isin(*MISSING_MARKERS), strip_white_space(cell))


def strip_honorific(name: Column) -> Column:
    """Strip one leading "Mr." or "Dr." and the whitespace after it. "Mrs." and "Dr" are kept."""
    has_title = F.lower(F.substring(name, 1, 3)).isin(*HONORIFICS)
    return F.when(
        has_title, strip_white_space(F.ltrim(F.substr(name, F.lit(4))))
    ).otherwise(name)


def title_case(name: Column) -> Column:
    """Capitalise each run of cased letters: `o'kel-RAV` becomes `O'Kel-Rav`.

    `initcap` only treats spaces as word boundaries, so a temporary space is inserted after each
    non-space delimiter. Most names are already in title case and skip this step.
    """
    spaced = F.regexp_replace(name, _WORD_BREAK_PATTERN, "$1 ")
    title_cased = F.regexp_replace(F.initcap(spaced), _WORD_BREAK_PATTERN + " ", "$1")
    return F.when(name.rlike(_TITLE_CASE_PATTERN), name).otherwise(title_cased)


def is_blank(name: Column) -> Column:
    """Check whether a name is null, empty or all spaces, and so identifies no dimension member."""
    return name.isNull() | (F.rtrim(name) == "")


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
