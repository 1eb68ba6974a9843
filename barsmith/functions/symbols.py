"""Column functions that decode futures contract symbols.

A raw symbol is a product root, a month code and a year digit (``NQM5``);
calendar spreads join two legs with ``-`` (``NQM5-NQU5``) and decode from
their first leg.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Futures month codes F, G, H, J, K, M, N, Q, U, V, X, Z in calendar order,
# mapped to the month names January..December.
MONTH_CODE_NAMES = {
    "F": "January", "G": "February", "H": "March", "J": "April",
    "K": "May", "M": "June", "N": "July", "Q": "August",
    "U": "September", "V": "October", "X": "November", "Z": "December",
}


def underlying(sym: Column) -> Column:
    """Product root: the first two characters."""
    return F.substring(sym, 1, 2)


def month_code(sym: Column) -> Column:
    """Third character when the symbol has at least four characters, else NULL."""
    return F.when(F.length(sym) >= 4, F.substring(sym, 3, 1))


def year_code(sym: Column, min_length: int = 5) -> Column:
    """Fourth character when the symbol has at least ``min_length`` characters, else NULL.

    The published contract dimension requires five characters, so an ordinary
    four-character symbol such as ``NQM5`` has no year code; ``min_length=4``
    gives the corrected decoding.
    """
    return F.when(F.length(sym) >= min_length, F.substring(sym, 4, 1))


def contract_type(sym: Column) -> Column:
    """``SPREAD`` when the symbol contains ``-``, else ``OUTRIGHT``."""
    return F.when(sym.contains("-"), F.lit("SPREAD")).otherwise(F.lit("OUTRIGHT"))


def month_name(sym: Column) -> Column:
    """Month name of the third character, ``Unknown`` for any other or no character."""
    names = F.create_map(*[F.lit(x) for kv in MONTH_CODE_NAMES.items() for x in kv])
    return F.coalesce(F.try_element_at(names, F.substring(sym, 3, 1)), F.lit("Unknown"))


def product(sym: Column) -> Column:
    """Product a symbol belongs to, by the same two-character rule as ``underlying``."""
    return underlying(sym)
