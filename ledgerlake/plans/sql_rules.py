"""The text-reading rules written as portable SQL, for cross-checking queries.

The reference SQL of the feed and warehouse queries (see ``feeds_sql`` and
``dashboard_sql``) is built from these fragments, so that each rule is
stated once.  They use only standard functions available in both Spark
SQL and DuckDB (``regexp_full_match`` is DuckDB's full-match function).
"""

#: Missing-value tokens of CSV catalogue files, as an SQL list.
MISSING_TOKENS_SQL = ("'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', "
                      "'<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'")

NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
INFINITY_RE = r"[+-]?(inf|infinity)"
TIMESTAMP_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"


def tok(x: str) -> str:
    """Null for a missing-value token."""
    return f"(CASE WHEN {x} IN ({MISSING_TOKENS_SQL}) THEN NULL ELSE {x} END)"


def num(x: str) -> str:
    """Number text to double, or null."""
    return (f"(CASE WHEN regexp_full_match(trim({x}), '{NUMBER_RE}') "
            f"OR regexp_full_match(lower(trim({x})), '{INFINITY_RE}') THEN TRY_CAST(trim({x}) AS DOUBLE) END)")


def qty(x: str) -> str:
    """Quantity text to bigint (cut toward zero), or null."""
    n = num(x)
    return (f"(CASE WHEN {n} >= -9223372036854775808.0 AND {n} < 9223372036854775808.0 "
            f"THEN CAST(trunc({n}) AS BIGINT) END)")


def ts(x: str) -> str:
    """Sale-time text to a zone-less timestamp, or null."""
    return f"(CASE WHEN regexp_full_match({x}, '{TIMESTAMP_RE}') THEN TRY_CAST({x} AS TIMESTAMP) END)"


def amount_dec(price: str = "price", quantity: str = "quantity") -> str:
    """Exact decimal line amount."""
    return f"(CAST({price} AS DECIMAL(27,12)) * CAST({quantity} AS DECIMAL(11,0)))"
