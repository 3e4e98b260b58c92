"""Column expressions for cleaning price-list text.

Every helper returns a :class:`~pyspark.sql.Column` built from built-in Spark
functions, so it runs inside whole-stage code generation with no Python worker.
"""

from pricelens.functions.text import (
    clean_barcode_archive,
    clean_barcode_csv,
    clean_barcode_xml,
    cut_then_trim,
    location_from_filename,
    store_label,
    unicode_trim,
    word_tokens,
)
from pricelens.functions.prices import (
    clean_price,
    effective_price,
    extract_first_number,
    quantity_from_name,
    round_cents,
)

__all__ = [
    "clean_barcode_archive",
    "clean_barcode_csv",
    "clean_barcode_xml",
    "clean_price",
    "cut_then_trim",
    "effective_price",
    "location_from_filename",
    "round_cents",
    "unicode_trim",
    "word_tokens",
]
