"""Tag labels and version numbers.

Tag labels are written inconsistently (``v1.0.3``, ``V1.0.3``, ``1.0.3``,
``v1.0.3-rc``).  The normal form drops one leading ``v``/``V`` and is
lower-cased; the numeric parts are the leading dot-separated integers of the
part before the first hyphen, and the pre-release is the text after it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_PREFIX = "refs/tags/"
BRANCH_PREFIX = "refs/heads/"


def is_tag(ref_name: Column) -> Column:
    return ref_name.startswith(TAG_PREFIX)


def is_branch(ref_name: Column) -> Column:
    return ref_name.startswith(BRANCH_PREFIX)


def strip_prefix(ref_name: Column, prefix: str) -> Column:
    """``ref_name`` without a known leading prefix such as ``refs/tags/``."""
    return F.substring(ref_name, len(prefix) + 1, 1 << 30)


def normalized_label(raw_label: Column) -> Column:
    """One leading ``v`` or ``V`` removed, then lower-cased."""
    return F.lower(F.regexp_replace(raw_label, r"^[vV]", ""))


def version_part(label: Column, index: int) -> Column:
    """The ``index``-th (0-based) of the leading dot-separated integers of the label's core.

    The core is the label before its first hyphen.  Null when that part or one
    before it is absent or not made of ASCII digits only, or when it does not fit an int.
    """
    core = F.split(label, "-", 2).getItem(0)
    leading = rf"^(?:[0-9]+\.){{{index}}}([0-9]+)(?=\.|\z)"
    return F.when(core.rlike(leading), F.regexp_extract(core, leading, 1).try_cast("int"))


def pre_release(label: Column) -> Column:
    """Text after the first hyphen, null when the label has none."""
    return F.when(F.instr(label, "-") > 0, F.split(label, "-", 2).getItem(1))
