"""Text normalisation: barcodes, shop labels, trimming, word splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens import profiles


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (tabs, no-break spaces too).

    Spark's ``trim`` removes only ASCII spaces.
    """
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def xml_text(c: Column | str) -> Column:
    """The text that XML source stands for: each entity is decoded once, unknown ones stay as written."""
    named = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}

    def decoded(part: Column) -> Column:
        name = F.substring_index(part, ";", 1)
        rest = F.substring(part, F.length(name) + 2, F.length(part))
        code = F.when(name.rlike("^#[0-9]{1,3}$"), F.substring(name, 2, 3)).when(name.rlike("^#x[0-9a-fA-F]{1,2}$"), F.conv(F.substring(name, 3, 2), 16, 10))
        code = code.cast("int")
        found = F.when(code.between(1, 127), F.char(code))
        for key, value in named.items():
            found = F.when(name == key, F.lit(value)).otherwise(found)
        return F.when(part.contains(";") & found.isNotNull(), F.concat(found, rest)).otherwise(F.concat(F.lit("&"), part))

    parts = F.split(_col(c), "&", -1)
    return F.concat(F.element_at(parts, 1), F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), decoded), ""))


def unicode_ltrim(c: Column | str) -> Column:
    """Strip leading Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+", "")


def clean_barcode_csv(c: Column | str) -> Column:
    """CSV barcodes: remove every white-space character, inside the code too."""
    return F.regexp_replace(_col(c), r"(?U)\s", "")


def clean_barcode_xml(c: Column | str) -> Column:
    """XML barcodes: remove leading and trailing white space only."""
    return unicode_trim(c)


def clean_barcode_archive(c: Column | str) -> Column:
    """Archive barcodes: the text before the first '.', trimmed (drops a '.0' suffix)."""
    return unicode_trim(F.substring_index(_col(c), ".", 1))


def is_valid_barcode(c: Column | str) -> Column:
    """True unless the cleaned barcode is NULL or a marker for a missing value."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*profiles.MISSING_MARKERS)


def cut_then_trim(c: Column | str, width: int) -> Column:
    """Keep the first ``width`` characters, then trim; NULL stays NULL."""
    return unicode_trim(F.substring(_col(c), 1, width))


def location_from_filename(c: Column | str) -> Column:
    """A readable shop label from a price-list file name.

    The base name loses its extension, everything from the first date
    (yyyy-MM-dd with '-' or '_') or run of eight digits, and runs of five or
    more digits; '-' and '_' become spaces.  Words longer than two characters
    are capitalised and the last four kept; with none, the first 60 characters
    of the cleaned text are used.
    """
    base = F.substring_index(_col(c), "/", -1)
    stem = F.regexp_replace(base, r"^(\.*[^.].*)\.[^.]*$", "$1")
    stem = F.regexp_replace(stem, r"(?U)\d{4}[-_]\d{2}[-_]\d{2}.*$", "")
    stem = F.regexp_replace(stem, r"(?U)\d{8}.*$", "")
    stem = F.regexp_replace(stem, r"(?U)\d{5,}", "")
    stem = F.regexp_replace(stem, r"[-_]+", " ")
    stem = unicode_trim(F.regexp_replace(stem, r"(?U)\s+", " "))
    words = F.filter(F.split(stem, " "), lambda w: F.char_length(w) > 2)
    words = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 20))))
    n = F.size(words)
    last_four = F.array_join(F.slice(words, F.greatest(n - 3, F.lit(1)), 4), " ")
    return F.when(n > 0, last_four).otherwise(F.substring(stem, 1, 60))


def capitalize_first(c: Column | str) -> Column:
    """First character upper-cased, the rest lower-cased (one word or phrase)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 20)))


def store_label(chain: Column | str, part: Column | str) -> Column:
    """``"<Chain> - <part>"`` as the archive and feed loads label shops."""
    return F.concat(capitalize_first(chain), F.lit(" - "), _col(part))


def word_tokens(c: Column | str) -> Column:
    """Lower-cased words of a text, split at anything but a letter or digit."""
    return F.filter(F.split(F.lower(_col(c)), r"[^\p{L}\p{Nd}]+"), lambda w: w != "")
