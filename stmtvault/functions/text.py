"""Column expressions over statement text: the search key, LIKE patterns and keywords."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from stmtvault.schema import QUERY_PREFIX_LENGTH

# Leading keywords that name a statement kind; anything else is 'other'.
STATEMENT_KINDS = (
    "select", "insert", "update", "delete", "with", "begin", "start", "commit",
    "rollback", "copy", "create", "vacuum", "set",
)
OTHER_KIND = "other"

# Words that open and close an explicit transaction.
TRANSACTION_START = r"(?i)^\s*(begin|start\s+transaction)(?!\p{L})"
TRANSACTION_END = r"(?i)^\s*(commit|rollback|end|abort)(?!\p{L})"
TRANSACTION_COMMIT = r"(?i)^\s*(commit|end)(?!\p{L})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Letters whose lower case depends on their place or takes two characters; each maps to one letter here.
SPECIAL_LOWER = {"Σ": "σ", "İ": "i"}


def fold_case(text: Column | str) -> Column:
    """Lower case, one character for one character, wherever it stands in the text."""
    return F.lower(reduce(lambda t, pair: F.replace(t, *map(F.lit, pair)), SPECIAL_LOWER.items(), _col(text)))


def fold_case_of(text: str) -> str:
    """`fold_case` for a Python string."""
    return text.translate(str.maketrans(SPECIAL_LOWER)).lower()


def query_prefix(query: Column | str) -> Column:
    """The search key: the statement lower-cased, cut to its first 1,000 characters."""
    return fold_case(F.substring(_col(query), 1, QUERY_PREFIX_LENGTH))


def like_pattern(text: Column | str) -> Column:
    """`lower(text)` followed by `%`, as a pattern for `Column.like`.

    `%` and `_` stay wildcards and a backslash makes the next character literal;
    a trailing backslash therefore makes the appended `%` literal. Spark rejects
    a backslash before an ordinary character, so such a pair becomes the bare
    character, which means the same thing.
    """
    pattern = F.concat(fold_case(text), F.lit("%"))
    return F.regexp_replace(pattern, r"(?s)(\\[%_\\])|\\(.)", "$1$2")


def literal_head(text: str | None) -> str | None:
    """The characters a pattern's matches must start with, up to its first wildcard.

    Used as an extra `startswith` predicate that Parquet can push down; it never
    changes which rows match.
    """
    if text is None:
        return None
    out = []
    chars = iter(fold_case_of(text))
    for ch in chars:
        if ch in "%_":
            break
        if ch == "\\":
            nxt = next(chars, None)
            if nxt is None:
                break
            out.append(nxt)
            continue
        out.append(ch)
    return "".join(out)


def statement_kind(query: Column | str) -> Column:
    """The statement's leading keyword when it is a known kind, else 'other'."""
    word = F.lower(F.regexp_extract(_col(query), r"^\s*([A-Za-z]+)", 1))
    return F.when(word.isin(*STATEMENT_KINDS), word).otherwise(F.lit(OTHER_KIND))


def starts_transaction(query: Column | str) -> Column:
    return F.coalesce(_col(query).rlike(TRANSACTION_START), F.lit(False))


def ends_transaction(query: Column | str) -> Column:
    return F.coalesce(_col(query).rlike(TRANSACTION_END), F.lit(False))


def commits(query: Column | str) -> Column:
    """Whether a statement ends a transaction and keeps its changes."""
    return F.coalesce(_col(query).rlike(TRANSACTION_COMMIT), F.lit(False))
