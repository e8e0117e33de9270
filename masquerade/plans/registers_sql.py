"""Reference SQL (DuckDB dialect) for jobs that keep or publish tables about people, used to test them."""

from __future__ import annotations

from masquerade.plans.profiling_sql import _NORM, _PARSED, BIRTH_DATE, LOAD_DATE, STRIP_ID
from masquerade.plans.release_sql import COMPLETE_IDENTITY

_VALUES = "firstName, lastName, address, dateOfBirth, etl_date, email, phone, retailer_id"

RECORD_HISTORY_SQL = f"""
WITH d AS (SELECT * FROM customer_records QUALIFY row_number() OVER (PARTITION BY record_id, loaded_at
             ORDER BY {', '.join(c + ' NULLS FIRST' for c in (_VALUES + ', source_file').split(', '))}) = 1),
c AS (SELECT *, row({_VALUES}) AS v FROM d),
s AS (SELECT * FROM c WINDOW w AS (PARTITION BY record_id ORDER BY loaded_at)
      QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w)
SELECT record_id, CAST(row_number() OVER w AS INTEGER) AS version, {_VALUES}, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to
FROM s WINDOW w AS (PARTITION BY record_id ORDER BY loaded_at)
"""

MERCHANT_AUDIENCE_OVERLAP_SQL = f"""
WITH v AS (SELECT DISTINCT {STRIP_ID.replace('RetailerID', 'retailer_id')} AS m, firstName, lastName, address
           FROM customer_records WHERE {COMPLETE_IDENTITY} AND m IN (SELECT {STRIP_ID} FROM retailers)),
n AS (SELECT m, count(*) AS n FROM v GROUP BY m)
SELECT a.m AS left_id, b.m AS right_id, count(*) AS shared, any_value(l.n) AS left_customers, any_value(r.n) AS right_customers,
       count(*) / (any_value(l.n) + any_value(r.n) - count(*)) AS similarity
FROM v a JOIN v b ON a.firstName = b.firstName AND a.lastName = b.lastName AND a.address = b.address AND a.m < b.m
JOIN n l ON l.m = a.m JOIN n r ON r.m = b.m GROUP BY a.m, b.m
"""

#: Birth and area of each level, finest first.
_LEVELS = (("strftime(born, '%Y-%m-%d')", "zip"), ("strftime(born, '%Y-%m')", "state"), ("strftime(born, '%Y')", "state"),
           ("(year(born) // 10 * 10) || 's'", "state"), ("(year(born) // 10 * 10) || 's'", "NULL"))


def _k_anonymous_sql(k: int) -> str:
    steps = [f"""
r AS (SELECT x.*, {LOAD_DATE} AS ld, {BIRTH_DATE} AS b, {_NORM.format(c='firstName')} AS f, {_NORM.format(c='lastName')} AS l,
             row_number() OVER () AS id FROM {_PARSED} x WHERE {COMPLETE_IDENTITY}),
left0 AS (SELECT *, b AS born FROM r WHERE b <= ld AND b >= ld - INTERVAL 120 YEAR)"""]
    for i, (birth, area) in enumerate(_LEVELS, 1):
        zipped = "WHERE zip IS NOT NULL" if i < len(_LEVELS) else ""
        steps.append(f"""
shown{i} AS (SELECT *, {birth} AS birth, CAST({area} AS VARCHAR) AS area FROM left{i - 1} {zipped}),
crowd{i} AS (SELECT birth, area, count(DISTINCT CASE WHEN f != '' AND l != '' THEN [f, l] END) AS people
             FROM shown{i} GROUP BY birth, area HAVING people >= {k}),
out{i} AS (SELECT s.id, {i} AS level, s.birth, s.area, people, retailer_id, etl_date
           FROM shown{i} s JOIN crowd{i} c ON s.birth = c.birth AND s.area IS NOT DISTINCT FROM c.area),
left{i} AS (SELECT * FROM left{i - 1} WHERE id NOT IN (SELECT id FROM out{i}))""")
    outs = " UNION ALL ".join(f"SELECT * EXCLUDE (id) FROM out{i}" for i in range(1, len(_LEVELS) + 1))
    return f"WITH {','.join(steps)}\n{outs}"


K_ANONYMOUS_RELEASE_SQL = _k_anonymous_sql(5)
