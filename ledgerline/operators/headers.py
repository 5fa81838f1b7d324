"""Header tidying: one fixed rule turns any header into a lower-case name."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_NOT_WORD = re.compile(r"[^A-Za-z0-9_]")


def tidy_name(name: str) -> str:
    """Apply the header rule to one name.

    In order: strip outer white space; replace each character other than an
    ASCII letter, digit or underscore by ``_``; replace ``__`` by ``_`` in one
    left-to-right pass; drop one leading digit; lower-case.  So ``a - b``
    gives ``a__b`` and ``2019 Sales`` gives ``019_sales``.
    """
    n = _NOT_WORD.sub("_", name.strip())
    n = n.replace("__", "_")
    if n[:1].isdigit():
        n = n[1:]
    return n.lower()


def tidy_names(names: list[str]) -> list[str]:
    """Tidy a whole header, rejecting blank or colliding results."""
    new = [tidy_name(n) for n in names]
    for old, n in zip(names, new):
        if not n:
            raise ValueError(f"header {old!r} tidies to an empty name")
    seen: dict[str, str] = {}
    for old, n in zip(names, new):
        if n in seen:
            raise ValueError(f"headers {seen[n]!r} and {old!r} both tidy to {n!r}")
        seen[n] = old
    return new


def normalize_headers(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename every column by :func:`tidy_name`, by position.

    Renaming by position means dots and spaces in names need no quoting.
    Columns listed in ``keep`` (such as hidden position columns) are left as
    they are.
    """
    names = [c for c in df.columns if c not in keep]
    new = iter(tidy_names(names))
    return df.toDF(*[c if c in keep else next(new) for c in df.columns])
