"""Author identity: the e-mail address without surrounding white space, lower-cased.

Exports carry the same address written in different ways (upper-cased, with a
leading space); normalising it lets all spellings count as one author.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from commitlake.functions.text import simple_lower

# White space removed around an address: ASCII space, tab, line feed,
# vertical tab, form feed and carriage return.
_EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def author_identity(email: Column | str) -> Column:
    """Trimmed, lower-cased address; null when the address is null or blank."""
    col = F.col(email) if isinstance(email, str) else email
    trimmed = simple_lower(F.regexp_replace(col, _EDGE_SPACE, ""))
    return F.when(trimmed != "", trimmed)
