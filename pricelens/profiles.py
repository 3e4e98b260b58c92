"""Chain profiles: which chains exist, how they publish, how their columns are named.

These values describe the published price lists and must stay exactly as the
chains use them.  They are passed to operators as arguments, so a new chain or
a changed export layout is a configuration change.
"""

from __future__ import annotations

# The eight chains the daily service collects, in collection order.
EXPECTED_CHAINS = ["lidl", "tommy", "spar", "konzum", "kaufland", "plodine", "studenac", "zabac"]

# Days before the run date a chain's newest publication may be; chains not
# listed (such as the upload-only chain ntl) have 0.
LOOKBACK_DAYS = {
    "lidl": 1,
    "tommy": 1,
    "konzum": 1,
    "kaufland": 1,
    "spar": 0,
    "plodine": 0,
    "studenac": 2,
    "zabac": 2,
}

# Days of price history kept by the retention step.
RETENTION_DAYS = 7

# The ten standard fields, in the order the fuzzy header mapping resolves them.
STANDARD_FIELDS = [
    "name",
    "brand",
    "quantity",
    "unit",
    "regular_price",
    "sale_price",
    "lowest_30d_price",
    "anchor_price",
    "barcode",
    "category",
]

PRICE_FIELDS = ["regular_price", "sale_price", "lowest_30d_price", "anchor_price"]
TEXT_FIELDS = ["name", "brand", "category", "quantity", "unit"]

# Fuzzy header hints: a field takes the leftmost unclaimed header cell whose
# trimmed, lower-cased text contains any of its hints.
FUZZY_HINTS = {
    "name": ["naziv"],
    "brand": ["marka", "brand"],
    "quantity": ["neto", "koli", "grama"],
    "unit": ["jedinica"],
    "regular_price": ["maloprod", "mpc"],
    "sale_price": ["posebn", "poseb.oblik", "mpc poseb", "akc", "sale"],
    "lowest_30d_price": ["30 dan", "30dana", "najni"],
    "anchor_price": ["sidrena", "anchor"],
    "barcode": ["barkod", "barcode", "ean"],
    "category": ["kategorij", "category", "grupe", "robna"],
}

# Exact export layouts: header cell (trimmed, case-sensitive) -> field.
EXACT_LAYOUTS = {
    "tommy": {
        "BARKOD_ARTIKLA": "barcode",
        "SIFRA_ARTIKLA": "sku",
        "NAZIV_ARTIKLA": "name",
        "BRAND": "brand",
        "ROBNA_STRUKTURA": "category",
        "NETO_KOLICINA": "quantity",
        "JEDINICA_MJERE": "unit",
        "MPC": "regular_price",
        "MPC_POSEBNA_PRODAJA": "sale_price",
        "CIJENA_PO_JM": "price_per_unit",
    },
    "zabac": {
        "Barcode": "barcode",
        "Naziv artikla": "name",
        "Marka": "brand",
        "Naziv grupe artikala": "category",
        "Gramaža": "unit",
        "MPC": "regular_price",
    },
}

# When a tommy header has no BARKOD_ARTIKLA, the barcode is the leftmost
# unmapped cell whose upper-cased text contains one of these.
TOMMY_BARCODE_FALLBACK = ["BARKOD", "BARCODE", "EAN", "SIFRA"]

# Chains whose prices may carry a minus sign.
SIGNED_PRICE_CHAINS = ["tommy"]

# Chains whose lists never mark a sale.
NO_SALE_CHAINS = ["zabac"]

# XML item tags: each field takes the first listed tag (case-sensitive)
# holding a non-empty value.
XML_ALIASES = {
    "name": ["naziv", "Naziv", "NazivProizvoda", "name"],
    "brand": ["marka", "Marka", "MarkaProizvoda", "brand"],
    "barcode": ["barkod", "Barkod", "barcode", "ean", "EAN", "Barkod_artikla"],
    "regular_price": ["mpc", "MPC", "cijena", "price", "MaloprodajnaCijena"],
    "sale_price": ["akcijska_cijena", "akcijskaCijena", "sale_price", "MaloprodajnaCijenaAkcija"],
    "category": ["kategorija", "Kategorija", "category", "KategorijeProizvoda"],
    "quantity": ["kolicina", "Kolicina", "neto_kolicina", "NetoKolicina"],
    "unit": ["jedinica", "Jedinica", "unit", "JedinicaMjere"],
    "lowest_30d_price": ["najniza", "najniža", "najniza_cijena", "NajnizaCijena"],
    "anchor_price": ["sidrena", "sidrena_cijena", "SidrenaCijena"],
}

# Item tags of flat XML lists, tried in this order per file.
FLAT_XML_ITEM_TAGS = ["artikal", "Artikal", "item", "product"]

# Texts that stand for a missing barcode.
MISSING_MARKERS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>"]

# Dialects of chains whose CSV layout is fixed: (delimiter, encoding).
CSV_DIALECTS = {
    "konzum": (";", "cp1250"),
    "kaufland": ("\t", "utf-8-sig"),
    "tommy": (",", "utf-8"),
}

# Chains whose CSV delimiter is fixed even when the encoding is sniffed.
FIXED_DELIMITERS = {"kaufland": "\t", "tommy": ",", "zabac": ","}

# Chains that publish ZIPs of XML rather than CSV.
XML_ZIP_CHAINS = ["studenac"]

# Column widths the catalogue keeps.
NAME_MAX = 300
BRAND_MAX = 200
CATEGORY_MAX = 200
UNIT_MAX = 50
