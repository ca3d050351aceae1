"""The loader's rule for turning a raw sheet header into a column name.

Applied in order: strip surrounding white space; lower-case; delete from the first '(' to the
last ')' when a ')' follows a '('; delete every character that is neither a word character
(Unicode letter, digit, underscore) nor white space; turn each run of white space into '_';
collapse runs of '_'. Trimming happens once, so 'Revenue (NGN)' becomes 'revenue_'.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions. White space is Unicode white space (what (?U)\s matches) plus
# the four separator controls U+001C to U+001F, which Python's str.isspace also counts.
_WS = r"\s\x1c-\x1f"
_EDGE_SPACE = rf"(?U)^[{_WS}]+|[{_WS}]+$"
_BRACKETED = r"(?s)\(.*\)"
_NOT_WORD = rf"(?U)[^\p{{L}}\p{{N}}_{_WS}]"
_SPACE_RUN = rf"(?U)[{_WS}]+"
_UNDERSCORE_RUN = r"_+"


def normalize_header(raw: Column | str) -> Column:
    """Column expression applying the header rule to a string column."""
    c = F.col(raw) if isinstance(raw, str) else raw
    c = F.regexp_replace(c, _EDGE_SPACE, "")
    c = F.lower(c)
    c = F.regexp_replace(c, _BRACKETED, "")
    c = F.regexp_replace(c, _NOT_WORD, "")
    c = F.regexp_replace(c, _SPACE_RUN, "_")
    return F.regexp_replace(c, _UNDERSCORE_RUN, "_")


_PY_BRACKETED = re.compile(r"\(.*\)", re.DOTALL)
_PY_NOT_WORD = re.compile(r"[^\w\s]")
_PY_SPACE_RUN = re.compile(r"\s+")
_PY_UNDERSCORE_RUN = re.compile(r"_+")


def normalize_header_text(raw: str) -> str:
    """The same rule on a Python string, for headers decoded inside a task."""
    text = raw.strip().lower()
    text = _PY_BRACKETED.sub("", text)
    text = _PY_NOT_WORD.sub("", text)
    text = _PY_SPACE_RUN.sub("_", text)
    return _PY_UNDERSCORE_RUN.sub("_", text)


class HeaderError(ValueError):
    """A sheet whose normalized headers are empty or repeated cannot be loaded."""


def normalized_names(headers: list[str]) -> list[str]:
    """Normalize a header row and refuse empty or colliding names."""
    names = [normalize_header_text(h if h is not None else "") for h in headers]
    seen: set[str] = set()
    for raw, name in zip(headers, names):
        if name == "":
            raise HeaderError(f"header {raw!r} normalizes to an empty name")
        if name in seen:
            raise HeaderError(f"header {raw!r} collides on {name!r}")
        seen.add(name)
    return names
