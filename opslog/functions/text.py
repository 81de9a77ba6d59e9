"""String expressions: LIKE helpers, ASCII case folding, PII masks, slugs, tokens."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Phone-like digit runs, then e-mail addresses; Unicode-aware word classes.
PHONE_PATTERN = r"(?U)\b(\+?\d[\d\-\s]{6,}\d)\b"
EMAIL_PATTERN = r"(?U)[\w\.-]+@[\w\.-]+\.\w+"
MASK = "****"


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character alone."""
    return F.translate(col, ASCII_UPPER, ASCII_LOWER)


def ascii_lower_text(text: str) -> str:
    return text.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER))


def contains_pattern(fragment: str) -> str:
    """'%fragment%' for LIKE: '%' and '_' stay wildcards, backslash is literal."""
    return "%" + fragment.replace("\\", "\\\\") + "%"


def like_contains(col: Column, fragment: str | None, ascii_fold: bool = False) -> Column:
    """Substring match with LIKE wildcards; an empty or null fragment keeps all."""
    if fragment is None or fragment == "":
        return F.lit(True)
    if ascii_fold:
        return ascii_lower(col).like(contains_pattern(ascii_lower_text(fragment)))
    return col.like(contains_pattern(fragment))


def literal_icontains(col: Column, keyword: str) -> Column:
    """Case-insensitive literal substring (full Unicode lower-casing)."""
    return F.contains(F.lower(col), F.lower(F.lit(keyword)))


def mask_pii(col: Column) -> Column:
    """Replace phone-like runs, then e-mail addresses, by '****'; null stays null."""
    return F.regexp_replace(F.regexp_replace(col, PHONE_PATTERN, MASK), EMAIL_PATTERN, MASK)


def py_strip(col: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, as str.strip() does."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+\z", "")


def group_slug(col: Column, style: str = "bronze") -> Column:
    """Storage slug of a group name.

    bronze: strip, runs outside [A-Za-z0-9._-] -> '-', collapse and trim '-'.
    chat:   strip, the same runs -> '_', first 64 characters.
    simple: each space -> '_'.
    """
    if style == "bronze":
        s = F.regexp_replace(py_strip(col), r"[^A-Za-z0-9._\-]+", "-")
        s = F.regexp_replace(s, r"-{2,}", "-")
        return F.regexp_replace(s, r"^-+|-+\z", "")
    if style == "chat":
        s = F.regexp_replace(py_strip(col), r"[^A-Za-z0-9._\-]+", "_")
        return F.substring(s, 1, 64)
    if style == "simple":
        return F.replace(col, F.lit(" "), F.lit("_"))
    raise ValueError(f"unknown slug style {style!r}")


def _accent_map() -> tuple[str, str]:
    """Letters with diacritics mapped to their base letter, in all scripts.

    Holds every character that Unicode decomposes into one letter and marks.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x10000):
        ch = chr(cp)
        base, *marks = unicodedata.normalize("NFD", ch)
        if marks and base.isalpha() and all(unicodedata.category(m) == "Mn" for m in marks):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_map()


def fold_text(col: Column) -> Column:
    """Lower-case and remove accents (precomposed and combining marks)."""
    lowered = F.lower(col)
    return F.regexp_replace(F.translate(lowered, ACCENTED, UNACCENTED), r"\p{M}+", "")


def _fold_tables() -> tuple[str, str, list[tuple[str, str]]]:
    """What full case folding changes beyond lower case: single characters, and those that become several."""
    one, to, many = [], [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if ch == ch.lower() != ch.casefold():
            folded = ch.casefold()
            if len(folded) == 1:
                one.append(ch)
                to.append(folded)
            else:
                many.append((ch, folded))
    return "".join(one), "".join(to), many


def case_folded(col: Column) -> Column:
    """Full Unicode case folding, as ``str.casefold`` does for a keyword."""
    one, to, many = _fold_tables()
    lowered = F.translate(F.lower(col), one, to)
    pairs = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in many))
    replaced = F.aggregate(pairs, lowered, lambda text, p: F.replace(text, p["a"], p["b"]))
    return F.when(lowered.rlike("[" + "".join(a for a, _ in many) + "]"), replaced).otherwise(lowered)


def word_tokens(col: Column) -> Column:
    """Maximal runs of Unicode letters or digits, lower-cased, accents removed."""
    return F.regexp_extract_all(fold_text(col), F.lit(r"[\p{L}\p{N}]+"), 0)
