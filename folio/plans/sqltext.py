"""Fragments for the reference SQL that states what a query returns.

The reference SQL is plain DuckDB-dialect SQL over the input tables,
registered as views under their table names.  It is an independent
statement of each query's meaning, used to test the Spark jobs; the jobs
themselves never run it.
"""

from __future__ import annotations

from folio.schemas import Entity

# one run of white space (Unicode White_Space plus U+001C..U+001F), RE2 syntax
WS = r"[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+"

MONTH_LIST = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def squeeze(col: str) -> str:
    return f"regexp_replace(regexp_replace({col}, '^{WS}|{WS}$', '', 'g'), '{WS}', ' ', 'g')"


def num(t: str) -> str:
    """A token of ASCII digits as an integer, NULL otherwise."""
    return f"(CASE WHEN regexp_full_match(coalesce({t}, ''), '[0-9]{{1,9}}') THEN CAST({t} AS BIGINT) END)"


def feed_date(col: str) -> str:
    """Feed-date text to a timestamp, NULL when invalid."""
    toks = f"regexp_split_to_array(regexp_replace({col}, '^{WS}|{WS}$', '', 'g'), '{WS}')"
    mon = f"list_position({MONTH_LIST}, lower({toks}[2]))"
    day = num(f"{toks}[3]")
    year = num(f"{toks}[6]")
    hms = f"string_split({toks}[4], ':')"
    hh, mi, ss = num(f"{hms}[1]"), num(f"{hms}[2]"), num(f"{hms}[3]")
    ok = (
        f"(len({hms}) = 3 AND {mon} > 0 AND {year} BETWEEN 1 AND 9999 AND {hh} BETWEEN 0 AND 23 "
        f"AND {mi} BETWEEN 0 AND 59 AND {ss} BETWEEN 0 AND 59 AND {day} >= 1)"
    )
    return (
        f"(CASE WHEN coalesce({ok}, false) THEN CASE WHEN {day} <= day(last_day(make_date({year}, {mon}, 1))) "
        f"THEN make_timestamp({year}, {mon}, {day}, {hh}, {mi}, CAST({ss} AS DOUBLE)) END END)"
    )


def latest(entity: Entity, feed: str | None = None, extra_where: str = "TRUE") -> str:
    """Rows of the allow-listed feed at their id's latest time."""
    feed = feed or entity.feed_table
    k = entity.key
    src = (
        f"(SELECT * FROM {feed} WHERE suffix(landing_file, '/{entity.file_name}') AND {k} IS NOT NULL "
        f"AND record_create_timestamp IS NOT NULL AND ({extra_where}))"
    )
    return (
        f"SELECT f.* FROM {src} f JOIN (SELECT {k}, max(record_create_timestamp) AS _m FROM {src} GROUP BY {k}) m "
        f"ON f.{k} = m.{k} AND f.record_create_timestamp = m._m"
    )


def clean_exprs(entity: Entity) -> str:
    """The cleaned warehouse columns of raw feed rows, as a select list."""
    cols = []
    for c in entity.columns:
        e = c
        if c in entity.squeeze:
            e = squeeze(c)
        if c in entity.feed_dates:
            e = feed_date(c)
        if c in entity.nan_to_null:
            e = f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"
        if c == "record_create_timestamp":
            e = f"date_trunc('millisecond', {c})"
        cols.append(f"{e} AS {c}")
    return ", ".join(cols)


def clean(entity: Entity, extra_where: str = "TRUE") -> str:
    return f"SELECT {clean_exprs(entity)} FROM ({latest(entity, extra_where=extra_where)}) k"


def upsert(entity: Entity, batch_sql: str | None = None) -> str:
    batch_sql = batch_sql or clean(entity)
    cols = ", ".join(entity.columns)
    k = entity.key
    return (
        f"SELECT {cols} FROM {entity.store_table} s WHERE NOT EXISTS "
        f"(SELECT 1 FROM ({batch_sql}) b WHERE b.{k} = s.{k}) "
        f"UNION ALL SELECT {cols} FROM ({batch_sql}) b2"
    )
