"""Text cleanup expressions and the snake-case naming rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing blanks (U+0020 only; tabs stay)."""
    return F.trim(_col(c))


def clean_code(c) -> Column:
    """Trim blanks and upper-case (Unicode rules); an empty string stays empty."""
    return F.upper(F.trim(_col(c)))


def lower_trim(c) -> Column:
    """Trim blanks and lower-case, as for e-mail addresses."""
    return F.lower(F.trim(_col(c)))


def full_name(first, last) -> Column:
    """``first || ' ' || last``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def true_or_false(predicate: Column) -> Column:
    """A flag that is never NULL: an unknown predicate counts as false."""
    return F.coalesce(predicate, F.lit(False))


def snake_case(name: str) -> str:
    """Column naming rule for schema-driven staging.

    Anything but an ASCII letter or digit separates words. A new word also
    starts at a capital that follows a lower-case letter or a digit
    (``PatID`` -> ``pat_id``), and at the last capital of an acronym that is
    followed by a lower-case letter (``NPIName`` -> ``npi_name``). Words are
    lower-cased and joined by ``_``.
    """
    words: list[str] = []
    current = ""
    for i, ch in enumerate(name):
        if not (ch.isascii() and ch.isalnum()):
            if current:
                words.append(current)
            current = ""
            continue
        prev = name[i - 1] if i > 0 else ""
        nxt = name[i + 1] if i + 1 < len(name) else ""
        starts_word = ch.isupper() and current and (
            prev.islower() or prev.isdigit() or (prev.isupper() and nxt.islower()))
        if starts_word:
            words.append(current)
            current = ""
        current += ch
    if current:
        words.append(current)
    return "_".join(w.lower() for w in words)


def standardize_zip(c) -> Column:
    """US ZIP code repair.

    ``NNNNN`` and ``NNNNN-NNNN`` are kept as they are. Anything else keeps
    its digits only, left-padded with ``0`` and cut to five characters, so
    ``501`` becomes ``00501``, ``123456789`` becomes ``12345`` and text with no
    digits becomes ``00000``. NULL stays NULL. The pattern is anchored with
    ``\\A`` and ``\\z`` so a trailing newline does not pass as valid.
    """
    c = _col(c)
    valid = c.rlike(r"\A[0-9]{5}(-[0-9]{4})?\z")
    return F.when(valid, c).otherwise(F.lpad(F.regexp_replace(c, r"[^0-9]", ""), 5, "0"))
