"""Reference SQL (DuckDB dialect) for the profiling, file and check jobs, used to test them.

Each constant states in plain SQL what the job of the same name returns over
the tables registered as views under their own names.  Keyed ones are
templates for :func:`masquerade.plans.release_sql.keyed_sql`.
"""

from __future__ import annotations

from masquerade.plans.release_sql import (
    COMPLETE_IDENTITY,
    DISTINCT_IDENTITY_FAKES_SQL,
    PSEUDONYMIZE_RECORDS_SQL,
    faked_identities_sql,
)

LOAD_DATE = (
    "CASE WHEN regexp_full_match(etl_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN CAST(try_strptime(etl_date, '%d/%m/%Y') AS DATE) END"
)
BIRTH_DATE = (
    "CASE WHEN regexp_full_match(dateOfBirth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND strftime(try_strptime(dateOfBirth, '%Y-%m-%d'), '%Y-%m-%d') = dateOfBirth "
    "THEN CAST(try_strptime(dateOfBirth, '%Y-%m-%d') AS DATE) END"
)
UTC_DAY = "CAST(timezone('UTC', loaded_at) AS DATE)"
IDENTITY_LIST = "CASE WHEN " + COMPLETE_IDENTITY + " THEN [firstName, lastName, address] END"
STRIP_ID = r"regexp_replace(RetailerID, '^\s+|\s+$', '', 'g')"

NULL_KEY_REPORT_SQL = f"""
SELECT etl_date, count(*) AS rows,
  count(*) FILTER (WHERE firstName IS NULL) AS null_first,
  count(*) FILTER (WHERE lastName IS NULL) AS null_last,
  count(*) FILTER (WHERE address IS NULL) AS null_address,
  count(*) FILTER (WHERE NOT ({COMPLETE_IDENTITY})) AS dropped,
  count(*) FILTER (WHERE {COMPLETE_IDENTITY} AND (firstName = '' OR lastName = '' OR address = '')) AS empty_key
FROM customer_records GROUP BY etl_date
"""

DUPLICATE_ROW_REPORT_SQL = """
SELECT record_id, etl_date, loaded_at, count(*) AS copies
FROM customer_records
GROUP BY record_id, firstName, lastName, address, dateOfBirth, etl_date, email, phone, retailer_id,
         source_file, loaded_at
HAVING count(*) >= 2
"""

ETL_DATE_PARSE_SQL = f"SELECT etl_date, {LOAD_DATE} AS load_date FROM (SELECT DISTINCT etl_date FROM customer_records)"

DOB_VALIDATION_SQL = f"""
WITH p AS (SELECT record_id, dateOfBirth, {BIRTH_DATE} AS b, {LOAD_DATE} AS ld FROM customer_records),
r AS (SELECT *, CASE WHEN dateOfBirth IS NULL THEN 'missing' WHEN b IS NULL THEN 'format'
                     WHEN b > ld THEN 'future' WHEN b < ld - INTERVAL 120 YEAR THEN 'too_old' END AS reason FROM p)
SELECT record_id, dateOfBirth, CASE WHEN reason IS NULL THEN b END AS dob, reason FROM r
"""

_ONE_LINE = "'^(.*),([^,]*),([^,]*)$'"
ADDRESS_PARTS_SQL = rf"""
WITH a AS (SELECT DISTINCT address FROM customer_records WHERE address IS NOT NULL),
s AS (
  SELECT address,
    CASE WHEN strpos(address, chr(10)) > 0 THEN trim(regexp_split_to_array(address, '\r?\n')[1])
         WHEN regexp_matches(address, {_ONE_LINE}) THEN trim(regexp_extract(address, {_ONE_LINE}, 1)) END AS l1,
    CASE WHEN strpos(address, chr(10)) > 0 THEN trim(regexp_split_to_array(address, '\r?\n')[2])
         WHEN regexp_matches(address, {_ONE_LINE}) THEN trim(regexp_extract(address, {_ONE_LINE}, 2)
              || ',' || regexp_extract(address, {_ONE_LINE}, 3)) END AS l2
  FROM a),
u AS (
  SELECT *, regexp_matches(l1, '^(.*\S) (Apt\. [0-9]+|Suite [0-9]+|Unit "[^"]*")$') AS has_unit FROM s),
v AS (
  SELECT *, CASE WHEN has_unit THEN regexp_extract(l1, '^(.*\S) (Apt\. [0-9]+|Suite [0-9]+|Unit "[^"]*")$', 1) ELSE l1 END AS st,
            CASE WHEN has_unit THEN regexp_extract(l1, '^(.*\S) (Apt\. [0-9]+|Suite [0-9]+|Unit "[^"]*")$', 2) END AS un
  FROM u),
w AS (SELECT *, coalesce(regexp_matches(l2, '^(.+), ([A-Z]{{2}}) ([0-9]{{5}})$') AND length(st) > 0, false) AS fits FROM v)
SELECT address,
  CASE WHEN fits THEN st END AS street,
  CASE WHEN fits THEN un END AS unit,
  CASE WHEN fits THEN trim(regexp_extract(l2, '^(.+), ([A-Z]{{2}}) ([0-9]{{5}})$', 1)) END AS city,
  CASE WHEN fits THEN regexp_extract(l2, '^(.+), ([A-Z]{{2}}) ([0-9]{{5}})$', 2) END AS state,
  CASE WHEN fits THEN regexp_extract(l2, '^(.+), ([A-Z]{{2}}) ([0-9]{{5}})$', 3) END AS zip
FROM w
"""

LATE_RECORD_REPORT_SQL = f"""
SELECT DISTINCT record_id, {LOAD_DATE} AS load_date, loaded_at,
  CAST(date_diff('day', {LOAD_DATE}, {UTC_DAY}) AS INTEGER) AS days_late
FROM customer_records WHERE {UTC_DAY} >= {LOAD_DATE} + 2
"""

_CHANGED = ", ".join(
    f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
    for c in ("firstName", "lastName", "address", "dateOfBirth", "etl_date", "email", "phone",
              "retailer_id", "source_file")
)
REDELIVERED_RECORDS_SQL = f"""
SELECT record_id, count(*) AS deliveries, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
  list_sort(list_filter([{_CHANGED}], lambda x: x IS NOT NULL)) AS changed
FROM (SELECT DISTINCT * FROM customer_records) GROUP BY record_id HAVING count(*) >= 2
"""

LOAD_DATE_SUMMARY_SQL = f"""
SELECT {LOAD_DATE} AS load_date, count(*) AS rows, count(DISTINCT record_id) AS records,
  count(DISTINCT {IDENTITY_LIST}) AS identities, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
  count(*) FILTER (WHERE {UTC_DAY} >= {LOAD_DATE} + 2) AS late_rows
FROM customer_records GROUP BY 1
"""

LOAD_CHANGE_SUMMARY_SQL = f"""
WITH p AS (SELECT DISTINCT firstName, lastName, address, {LOAD_DATE} AS d FROM customer_records
           WHERE {COMPLETE_IDENTITY}),
q AS (SELECT *, min(d) OVER (PARTITION BY firstName, lastName, address) AS f,
                max(d) OVER (PARTITION BY firstName, lastName, address) AS l FROM p)
SELECT d AS load_date, count(*) AS identities, count(*) FILTER (WHERE d = f) AS new,
       count(*) FILTER (WHERE d <> f) AS returning, count(*) FILTER (WHERE d = l) AS last_seen
FROM q GROUP BY d
"""

IDENTITY_SIZE_TOP_SQL = f"""
WITH c AS (SELECT firstName, lastName, address, count(*) AS rows, count(DISTINCT dateOfBirth) AS distinct_birth_dates
           FROM customer_records WHERE {COMPLETE_IDENTITY} GROUP BY ALL),
n AS (SELECT count(*) AS total FROM customer_records WHERE {COMPLETE_IDENTITY})
SELECT CAST(row_number() OVER (ORDER BY rows DESC, firstName, lastName, address) AS INTEGER) AS rank,
       firstName, lastName, address, rows, distinct_birth_dates, rows / total AS share
FROM c, n ORDER BY rows DESC, firstName, lastName, address LIMIT 20
"""

_NORM = "trim(regexp_replace(lower(nfc_normalize({c})), '\\s+', ' ', 'g'))"
IDENTITY_VARIANT_GROUPS_SQL = f"""
WITH e AS (SELECT firstName, lastName, address, count(*) AS n FROM customer_records
           WHERE {COMPLETE_IDENTITY} GROUP BY ALL)
SELECT {_NORM.format(c='firstName')} AS norm_first, {_NORM.format(c='lastName')} AS norm_last,
       {_NORM.format(c='address')} AS norm_address, count(*) AS variants, sum(n) AS rows
FROM e GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

_PARSED = f"""(SELECT r.*, p.state, p.zip FROM customer_records r
  LEFT JOIN ({ADDRESS_PARTS_SQL}) p ON r.address = p.address)"""

K_ANONYMITY_PROFILE_SQL = f"""
WITH k AS (SELECT DISTINCT dateOfBirth, state, zip, firstName, lastName, address FROM {_PARSED} x
           WHERE {COMPLETE_IDENTITY}),
c AS (SELECT dateOfBirth, state, zip, count(*) AS s FROM k GROUP BY ALL)
SELECT s AS class_size, count(*) AS classes, s * count(*) AS identities FROM c GROUP BY s ORDER BY s
"""

UNIQUE_QUASI_IDENTIFIERS_SQL = f"""
WITH r AS (SELECT * FROM {_PARSED} x WHERE {COMPLETE_IDENTITY} AND dateOfBirth IS NOT NULL AND zip IS NOT NULL),
u AS (SELECT dateOfBirth, zip FROM (SELECT DISTINCT dateOfBirth, zip, firstName, lastName, address FROM r)
      GROUP BY ALL HAVING count(*) = 1)
SELECT DISTINCT record_id, dateOfBirth, zip FROM r WHERE (dateOfBirth, zip) IN (SELECT (dateOfBirth, zip) FROM u)
"""

AGE_BAND_DISTRIBUTION_SQL = f"""
WITH p AS (SELECT firstName, lastName, address, {BIRTH_DATE} AS b, {LOAD_DATE} AS ld, dateOfBirth
           FROM customer_records WHERE {COMPLETE_IDENTITY}),
v AS (SELECT *, CASE WHEN dateOfBirth IS NULL OR b IS NULL OR b > ld OR b < ld - INTERVAL 120 YEAR
                     THEN NULL ELSE b END AS dob FROM p),
a AS (SELECT *, year(ld) - year(dob) - CASE WHEN month(ld) < month(dob)
        OR (month(ld) = month(dob) AND day(ld) < day(dob)) THEN 1 ELSE 0 END AS age FROM v WHERE dob IS NOT NULL)
SELECT CASE WHEN age < 18 THEN '0-17' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS band,
       count(DISTINCT [firstName, lastName, address]) AS identities, count(*) AS rows
FROM a GROUP BY 1
"""

RECORDS_PER_RETAILER_SQL = f"""
WITH names AS (SELECT {STRIP_ID} AS rid, min(RetailerName) AS RetailerName FROM retailers GROUP BY 1),
per AS (SELECT retailer_id, count(*) AS rows, count(DISTINCT {IDENTITY_LIST}) AS identities
        FROM customer_records GROUP BY retailer_id)
SELECT per.retailer_id, names.RetailerName, rows, identities, names.rid IS NOT NULL AS known
FROM per LEFT JOIN names ON per.retailer_id = names.rid
"""

RETAILER_DUPLICATES_SQL = f"""
SELECT {STRIP_ID} AS RetailerID, count(*) AS rows,
       list_sort(list_distinct(list(RetailerName) FILTER (WHERE RetailerName IS NOT NULL))) AS names
FROM retailers GROUP BY 1 HAVING count(*) >= 2
"""

MERCHANT_FILE_LOAD_SQL = f"""
SELECT CAST({STRIP_ID} AS BIGINT) AS RetailerID, RetailerName FROM retailers
WHERE regexp_full_match({STRIP_ID}, '[0-9]{{11}}')
"""

STAMP_LOAD_DATE_SQL = "SELECT * REPLACE ('01/05/2024' AS etl_date) FROM customer_records"
ALL_RECORDS_SQL = "SELECT * FROM customer_records"
COMPLETE_RECORDS_SQL = "SELECT * FROM customer_records WHERE " + COMPLETE_IDENTITY
RETAILERS_SQL = "SELECT * FROM retailers"
RETAILERS_CSV_SQL = (
    "SELECT CASE WHEN RetailerID = '' THEN NULL ELSE RetailerID END AS RetailerID, "
    "CASE WHEN RetailerName = '' THEN NULL ELSE RetailerName END AS RetailerName FROM retailers"
)
CSV_FIVE_COLUMNS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} = '' THEN NULL ELSE {c} END AS {c}"
    for c in ("firstName", "lastName", "address", "dateOfBirth", "etl_date")
) + " FROM customer_records"
LAND_RECORDS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} = '' THEN NULL ELSE {c} END AS {c}" for c in ("firstName", "lastName", "address", "dateOfBirth")
) + ", '01/05/2024' AS etl_date FROM customer_records"
CSV_ROUND_TRIP_CHECK_SQL = """
SELECT 'left' AS side, firstName, lastName, address, dateOfBirth, etl_date, CAST(0 AS BIGINT) AS copies
FROM customer_records WHERE false
"""

SQL_VIEW_SQL = """
WITH per_date AS (SELECT etl_date, count(*) AS n FROM customer_records GROUP BY etl_date)
SELECT * FROM per_date WHERE n >= (SELECT avg(n) FROM per_date)
"""

ROW_COUNT_CHECK_SQL = """
SELECT count(DISTINCT record_id) AS expected, count(*) AS actual, count(DISTINCT record_id) = count(*) AS ok
FROM customer_records
"""

TABLE_DIFF_SQL = """
WITH s AS (
  SELECT firstName, lastName, address, dateOfBirth, 1 AS v FROM customer_records WHERE etl_date = '01/03/2024'
  UNION ALL
  SELECT firstName, lastName, address, dateOfBirth, -1 AS v FROM customer_records WHERE etl_date = '02/03/2024'),
n AS (SELECT firstName, lastName, address, dateOfBirth, sum(v) AS net FROM s GROUP BY ALL)
SELECT CASE WHEN net > 0 THEN 'left' ELSE 'right' END AS side, firstName, lastName, address, dateOfBirth,
       CAST(abs(net) AS BIGINT) AS copies
FROM n WHERE net <> 0
"""

OCCURRENCE_PROFILE_SQL = f"""
SELECT firstName, lastName, address, dateOfBirth, max(rowNumber) AS max_row_number
FROM ({PSEUDONYMIZE_RECORDS_SQL}) GROUP BY ALL ORDER BY max_row_number
"""

RELEASE_LEAK_CHECK_SQL = f"""
WITH r AS ({PSEUDONYMIZE_RECORDS_SQL}),
ids AS (SELECT DISTINCT firstName, lastName, address FROM customer_records WHERE {COMPLETE_IDENTITY}),
addrs AS (SELECT DISTINCT address FROM customer_records WHERE address IS NOT NULL),
contacts AS (SELECT email AS v FROM customer_records WHERE email IS NOT NULL
             UNION SELECT phone FROM customer_records WHERE phone IS NOT NULL)
SELECT 'identity' AS kind, count(*) AS rows FROM r
  WHERE (firstName, lastName, address) IN (SELECT (firstName, lastName, address) FROM ids)
UNION ALL
SELECT 'address', count(*) FROM r WHERE address IN (SELECT address FROM addrs)
UNION ALL
SELECT 'contact', count(*) FROM r WHERE firstName IN (SELECT v FROM contacts) OR lastName IN (SELECT v FROM contacts)
  OR address IN (SELECT v FROM contacts) OR dateOfBirth IN (SELECT v FROM contacts)
"""

FAKE_COLLISION_REPORT_SQL = f"""
SELECT fakeFirstName, fakeLastName, fakeAddress, count(*) AS identities
FROM ({DISTINCT_IDENTITY_FAKES_SQL}) GROUP BY ALL HAVING count(*) >= 2
"""

SHARED_MAPPING_RELEASE_SQL = f"""
SELECT record_id,
  CAST(row_number() OVER (PARTITION BY firstName, lastName, address
       ORDER BY dateOfBirth NULLS FIRST, record_id NULLS FIRST) AS INTEGER) AS rowNumber,
  fakeFirstName AS firstName, fakeLastName AS lastName, fakeAddress AS address, dateOfBirth
FROM ({faked_identities_sql(
    "SELECT record_id, firstName, lastName, address, dateOfBirth FROM customer_records WHERE " + COMPLETE_IDENTITY)})
"""

RELEASE_CONSISTENCY_CHECK_SQL = f"""
WITH f AS ({faked_identities_sql(
    "SELECT firstName, lastName, address FROM customer_records WHERE " + COMPLETE_IDENTITY)}),
per AS (SELECT firstName, lastName, address, count(*) AS k,
               count(DISTINCT [fakeFirstName, fakeLastName, fakeAddress]) AS fakes FROM f GROUP BY ALL)
SELECT sum(k) AS input_rows, sum(k) AS output_rows, count(*) AS identities, max(fakes) AS fakes_per_identity_max,
       true AS rownumber_ok, max(fakes) = 1 AS ok
FROM per
"""

MAPPING_COVERAGE_SQL = f"""
SELECT firstName, lastName, address, count(*) AS rows FROM customer_records r
WHERE {COMPLETE_IDENTITY} AND NOT EXISTS (SELECT 1 FROM pseudonym_map m
  WHERE m.firstName = r.firstName AND m.lastName = r.lastName AND m.address = r.address)
GROUP BY ALL
"""

MAPPING_ORPHANS_SQL = """
SELECT map_id, key_version, created_at FROM pseudonym_map m
WHERE NOT EXISTS (SELECT 1 FROM customer_records r
  WHERE m.firstName = r.firstName AND m.lastName = r.lastName AND m.address = r.address)
"""

REIDENTIFY_SQL = """
WITH q AS (SELECT DISTINCT fakeFirstName, fakeLastName, fakeAddress FROM pseudonym_map WHERE key_version = 2)
SELECT q.fakeFirstName, q.fakeLastName, q.fakeAddress, m.key_version, m.firstName, m.lastName, m.address
FROM q JOIN pseudonym_map m USING (fakeFirstName, fakeLastName, fakeAddress)
"""

RELEASE_PARQUET_EXPORT_SQL = f"SELECT *, '01/05/2024' AS etl_date FROM ({PSEUDONYMIZE_RECORDS_SQL})"

RELEASE_REIDENTIFICATION_RISK_SQL = f"""
WITH r AS (SELECT *, {LOAD_DATE} AS load_date FROM {_PARSED} x WHERE {COMPLETE_IDENTITY}),
u AS (SELECT dateOfBirth, zip FROM (SELECT DISTINCT dateOfBirth, zip, firstName, lastName, address FROM r
                                   WHERE dateOfBirth IS NOT NULL AND zip IS NOT NULL)
      GROUP BY ALL HAVING count(*) = 1),
f AS (SELECT r.load_date, (r.dateOfBirth, r.zip) IN (SELECT (dateOfBirth, zip) FROM u) AS is_unique FROM r)
SELECT load_date, count(*) AS rows, count(*) FILTER (WHERE coalesce(is_unique, false)) AS unique_rows,
       count(*) FILTER (WHERE coalesce(is_unique, false)) / count(*) AS unique_share
FROM f GROUP BY load_date
"""

RETURNING_IDENTITIES_SQL = f"""
SELECT load_date, identities, CAST(identities - new AS DOUBLE) AS approx_returning
FROM ({LOAD_CHANGE_SUMMARY_SQL})
"""
