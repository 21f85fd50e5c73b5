"""Column helpers: every one is a native Spark expression, so it runs inside
whole-stage codegen and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscore.schema import MISSING_LABEL, NA_TOKENS

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. No 'inf', 'nan', separators or suffixes.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The usual ones among them.
SHORT_NUMBER_PATTERN = r"^-?[0-9]{1,20}(\.[0-9]{0,20})?\z"

# Whole hours hide in the digits after the final '.', which must end the text.
HOUR_DIGITS_PATTERN = r"\.([0-9]+)\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters Python's str.strip() removes, listed for trim(): tab, newline,
# vertical tab, form feed, carriage return, space, the four information
# separators, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WS_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# A plain number with any white space around it.
SPACED_NUMBER_PATTERN = rf"^[{WS_CHARS}]*{PLAIN_NUMBER_PATTERN[1:-2]}[{WS_CHARS}]*\z"
# Text that begins and ends with visible ASCII.
TIGHT_PATTERN = r"(?s)^[!-~](.*[!-~])?\z"


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    It runs per row on every label and number column, so text that begins and ends
    with visible ASCII is left as it is; a character-set trim compares whole lists
    of characters.
    """
    c = col(c)
    return F.when(c.rlike(TIGHT_PATTERN), c).otherwise(F.trim(c, F.lit(WS_CHARS)))


def is_na_token(c: str | Column) -> Column:
    """True when the text is null or exactly one of the CSV missing-value tokens."""
    return F.coalesce(col(c), F.lit("")).isin(*NA_TOKENS)


def null_na_tokens(c: str | Column) -> Column:
    """The text, or null when it is exactly a missing-value token."""
    c = col(c)
    return F.when(~is_na_token(c), c)


def clean_label(c: str | Column, missing_label: str = MISSING_LABEL) -> Column:
    """Missing text becomes ``missing_label``; other text is stripped and lower-cased."""
    c = col(c)
    return F.when(is_na_token(c), F.lit(missing_label)).otherwise(F.lower(strip_ws(c)))


def normalize_pick(c: str | Column) -> Column:
    """A display label as typed by a user, reduced to the cleaned value it names."""
    return F.lower(strip_ws(c))


def decode_hours(c: str | Column) -> Column:
    """Digits after the final '.' that ends the text, as whole hours; else null."""
    c = col(c)
    return F.when(c.rlike(HOUR_DIGITS_PATTERN), F.substring_index(c, ".", -1).try_cast("long"))


def parse_number(c: str | Column) -> Column:
    """Plain decimal text as a double; anything else (junk, 'inf', '1,250') is null.

    Most numbers are a few digits without white space or exponent; one short match
    tells them, and only other text is matched in full and stripped. Every text is cast in
    one place: the JVM never compiles a method of more than 8000 bytes, and the code for
    all columns of a row ends up in one method.
    """
    c = col(c)
    plain = F.when(c.rlike(SHORT_NUMBER_PATTERN), c).when(c.rlike(SPACED_NUMBER_PATTERN), F.trim(c, F.lit(WS_CHARS)))
    # The remainder by infinity is the number itself, or NaN for an infinite one: 1e400 is no number either.
    return F.nanvl(plain.try_cast("double") % float("inf"), F.lit(None).cast("double"))


def is_plain_number(c: str | Column) -> Column:
    return parse_number(c).isNotNull()


def round_half_even(x: str | Column, decimals: int) -> Column:
    """Scale, round half to even, unscale: the way NumPy rounds floats."""
    scale = float(10**decimals)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def pct(part: str | Column, total: str | Column) -> Column:
    """part / total * 100, in that order of operations; null for a zero total."""
    return F.try_divide(col(part).cast("double"), col(total).cast("double")) * F.lit(100.0)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den with a zero or null divisor giving null; negative divisors are kept."""
    den = col(den)
    return F.when(den != 0, col(num) / den)


def band(c: str | Column, spec: Sequence[tuple[float, float, str]]) -> Column:
    """Label of the left-open, right-closed interval holding the value, else null."""
    c = col(c)
    out = None
    for lo, hi, label in spec:
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def band_order(label: str | Column, spec: Sequence[tuple[float, float, str]]) -> Column:
    """1-based position of a band label in its specification, null for null."""
    label = col(label)
    out = None
    for i, (_, _, name) in enumerate(spec, start=1):
        cond = label == F.lit(name)
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out


# Split before every letter that follows a non-letter.
_TITLE_SPLIT = r"(?<=\P{L})(?=\p{L})"


def title_case(c: str | Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter and
    lower-case every other letter ('same-day' -> 'Same-Day', "o'neil 3pl" ->
    "O'Neil 3Pl")."""
    pieces = F.split(col(c), _TITLE_SPLIT)
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substr(p, F.lit(2))))),
        "",
    )


def row_digest(columns: Sequence[Column]) -> Column:
    """128 bits that two rows share exactly when all ``columns`` agree, null with null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.md5(F.concat(*parts)))


def shortest_decimal(x: str | Column) -> Column:
    """The shortest text that reads back as the same double (73.3, 5.0, 12.0)."""
    return col(x).cast("double").cast("string")
