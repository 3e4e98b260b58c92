"""pricelens: a Spark engine for published grocery price lists.

Raw price lists (CSV in mixed encodings and dialects, XML, ZIP archives and
JSON product feeds) are turned into normalised observations, a de-duplicated
product catalogue (``master_products``) and a daily price history
(``store_prices``).  On those tables the library answers shopper and analyst
questions: what a product costs today, where it is cheapest, how prices move,
which chains have not reported yet.

Every operator is a function from DataFrames to a DataFrame, expressed with
built-in Spark SQL expressions so Catalyst can prune, push down and fuse it.
Python runs inside tasks only where bytes must be decoded (CSV sniffing, XML,
ZIP); see :mod:`pricelens.sources.landed`.
"""

__all__ = ["profiles"]
