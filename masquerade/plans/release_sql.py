"""Reference SQL (DuckDB dialect) for the release jobs, used to test them.

The fake values are restated here from their definition in
``masquerade.functions.fakes`` and ``masquerade.functions.keyed``: an
HMAC-SHA-256 of the encoded identity, cut into eight 32-bit draws, each picking
a word or a number.  Templates take the key pads as hex (``{ipad}``,
``{opad}``); :func:`keyed_sql` fills them in.
"""

from __future__ import annotations

from masquerade.functions.keyed import key_pads


def keyed_sql(template: str, key: bytes | str) -> str:
    ipad, opad = key_pads(key)
    return template.replace("{ipad}", ipad.hex()).replace("{opad}", opad.hex())


def _enc(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL THEN 'N' ELSE CAST(length({col}) AS VARCHAR) || ':' || {col} END)"


WORD_LISTS_SQL = """
SELECT list(word ORDER BY pos) FILTER (WHERE kind = 'first_name') AS first_name,
       list(word ORDER BY pos) FILTER (WHERE kind = 'last_name') AS last_name,
       list(word ORDER BY pos) FILTER (WHERE kind = 'street') AS street,
       list(word ORDER BY pos) FILTER (WHERE kind = 'street_suffix') AS street_suffix,
       list(word ORDER BY pos) FILTER (WHERE kind = 'city') AS city,
       list(word ORDER BY pos) FILTER (WHERE kind = 'state') AS state
FROM fake_vocab
"""


def identity_hmac_sql(f: str = "firstName", l: str = "lastName", a: str = "address") -> str:
    """HMAC-SHA-256 (hex) of the encoded identity under the templated key pads."""
    message = f"'identity|' || {_enc(f)} || '|' || {_enc(l)} || '|' || {_enc(a)}"
    return f"sha256(unhex('{{opad}}') || unhex(sha256(unhex('{{ipad}}') || encode({message}))))"


def faked_identities_sql(source: str, f: str = "firstName", l: str = "lastName", a: str = "address",
                         digest: str | None = None) -> str:
    """Rows of ``source`` plus fakeFirstName, fakeLastName and fakeAddress of (f, l, a).

    ``digest`` overrides the hash the fakes are cut from (by default the keyed
    identity digest); a NULL identity part still gives a NULL fake.
    """
    digest = digest or identity_hmac_sql(f, l, a)
    draws = ",\n".join(
        f"CAST('0x' || substr(h, {8 * i + 1}, 8) AS BIGINT) AS _d{i}" for i in range(8)
    )
    return f"""
WITH _v AS ({WORD_LISTS_SQL}),
_h AS (
  SELECT _s.*, {digest} AS h
  FROM ({source}) _s
),
_r AS (SELECT _h.*, {draws}, _d4 // 65536 AS _bits FROM _h)
SELECT _r.* EXCLUDE (h, _d0, _d1, _d2, _d3, _d4, _d5, _d6, _d7, _bits),
  CASE WHEN {f} IS NOT NULL THEN _v.first_name[_d0 % len(_v.first_name) + 1] END AS fakeFirstName,
  CASE WHEN {l} IS NOT NULL THEN _v.last_name[_d1 % len(_v.last_name) + 1] END AS fakeLastName,
  CASE WHEN {a} IS NOT NULL THEN
    CAST(_d2 % 99999 + 1 AS VARCHAR) || ' ' || _v.street[_d3 % len(_v.street) + 1] || ' '
    || _v.street_suffix[_d4 % len(_v.street_suffix) + 1]
    || coalesce(' ' || CASE WHEN _bits % 4 = 0 THEN
         (CASE WHEN (_bits // 4) % 2 = 0 THEN 'Apt. ' ELSE 'Suite ' END)
         || CAST((_bits // 8) % 900 + 100 AS VARCHAR) END, '')
    || chr(10) || _v.city[_d5 % len(_v.city) + 1] || ', ' || _v.state[_d6 % len(_v.state) + 1]
    || ' ' || lpad(CAST(_d7 % 100000 AS VARCHAR), 5, '0')
  END AS fakeAddress
FROM _r, _v
"""


COMPLETE_IDENTITY = "firstName IS NOT NULL AND lastName IS NOT NULL AND address IS NOT NULL"

PSEUDONYMIZE_RECORDS_SQL = f"""
SELECT CAST(row_number() OVER (PARTITION BY firstName, lastName, address
                               ORDER BY dateOfBirth NULLS FIRST) AS INTEGER) AS rowNumber,
       fakeFirstName AS firstName, fakeLastName AS lastName, fakeAddress AS address, dateOfBirth
FROM ({faked_identities_sql(
    "SELECT firstName, lastName, address, dateOfBirth FROM customer_records WHERE " + COMPLETE_IDENTITY)})
"""

PSEUDONYMIZE_KEEP_COLUMNS_SQL = f"""
SELECT record_id,
       CAST(row_number() OVER (PARTITION BY firstName, lastName, address
            ORDER BY record_id NULLS FIRST, dateOfBirth NULLS FIRST, etl_date NULLS FIRST) AS INTEGER)
         AS rowNumber,
       fakeFirstName AS firstName, fakeLastName AS lastName, fakeAddress AS address, dateOfBirth, etl_date
FROM ({faked_identities_sql(
    "SELECT firstName, lastName, address, record_id, dateOfBirth, etl_date FROM customer_records WHERE "
    + COMPLETE_IDENTITY)})
"""

DISTINCT_IDENTITY_FAKES_SQL = faked_identities_sql(
    "SELECT DISTINCT firstName, lastName, address FROM customer_records WHERE " + COMPLETE_IDENTITY
)

FAKE_FIRST_NAME_SQL = f"SELECT firstName, lastName, address, fakeFirstName FROM ({DISTINCT_IDENTITY_FAKES_SQL})"
FAKE_LAST_NAME_SQL = f"SELECT firstName, lastName, address, fakeLastName FROM ({DISTINCT_IDENTITY_FAKES_SQL})"
FAKE_ADDRESS_SQL = f"SELECT firstName, lastName, address, fakeAddress FROM ({DISTINCT_IDENTITY_FAKES_SQL})"

NUMBER_OCCURRENCES_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY firstName, lastName, address
    ORDER BY dateOfBirth NULLS FIRST, etl_date NULLS FIRST, loaded_at NULLS FIRST, record_id NULLS FIRST,
             email NULLS FIRST, phone NULLS FIRST, retailer_id NULLS FIRST, source_file NULLS FIRST)
  AS INTEGER) AS rowNumber
FROM customer_records
"""

DISTINCT_IDENTITIES_SQL = "SELECT DISTINCT firstName, lastName, address FROM customer_records WHERE " + COMPLETE_IDENTITY

RELEASE_PROJECTION_SQL = """
SELECT fakeFirstName AS firstName, fakeLastName AS lastName, fakeAddress AS address, key_version
FROM pseudonym_map
"""

APPLY_MAPPING_SQL = """
WITH newest AS (
  SELECT * FROM pseudonym_map m
  WHERE key_version = (SELECT max(key_version) FROM pseudonym_map x
                       WHERE x.firstName = m.firstName AND x.lastName = m.lastName AND x.address = m.address)
)
SELECT r.record_id, n.map_id, n.key_version, n.fakeFirstName, n.fakeLastName, n.fakeAddress, r.dateOfBirth
FROM customer_records r JOIN newest n
  ON r.firstName = n.firstName AND r.lastName = n.lastName AND r.address = n.address
"""

NEWEST_FIRST_RECORD_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, firstName NULLS FIRST,
    lastName NULLS FIRST, address NULLS FIRST, dateOfBirth NULLS FIRST, etl_date NULLS FIRST, email NULLS FIRST,
    phone NULLS FIRST, retailer_id NULLS FIRST, source_file NULLS FIRST) AS _rn
  FROM customer_records) WHERE _rn = 1
"""

DAILY_LOAD_PSEUDONYMIZE_SQL = f"""
SELECT load_date, record_id,
  CAST(row_number() OVER (PARTITION BY load_date, firstName, lastName, address
       ORDER BY record_id NULLS FIRST, dateOfBirth NULLS FIRST) AS INTEGER) AS rowNumber,
  fakeFirstName AS firstName, fakeLastName AS lastName, fakeAddress AS address, dateOfBirth
FROM ({faked_identities_sql(
    "SELECT CAST(try_strptime(etl_date, '%d/%m/%Y') AS DATE) AS load_date, record_id, firstName, lastName, "
    "address, dateOfBirth FROM customer_records WHERE " + COMPLETE_IDENTITY)})
"""


def synth_customers_sql(seed: int, as_of: str, span_days: int) -> str:
    """Fake customers 0..n-1 (n = customer_records rows) from (seed, id), birth dates counting back from as_of."""
    person = f"sha256('synth-person|{seed}|' || CAST(id AS VARCHAR) || '|0')"
    birth = f"sha256('synth-birth|{seed}|' || CAST(range AS VARCHAR) || '|0')"
    source = (
        f"SELECT range AS id, 'x' AS firstName, 'x' AS lastName, 'x' AS address, "
        f"CAST(DATE '{as_of}' - CAST(CAST('0x' || substr({birth}, 1, 8) AS BIGINT) % {span_days} AS INTEGER) AS DATE)"
        f" AS dateOfBirth FROM range((SELECT count(*) FROM customer_records))"
    )
    faked = faked_identities_sql(source, digest=person)
    return (
        f"SELECT id, fakeFirstName AS firstName, fakeLastName AS lastName, fakeAddress AS address, dateOfBirth "
        f"FROM ({faked})"
    )


def generate_dataset_sql(seed: int, as_of: str, span_days: int, etl_date: str) -> str:
    return (
        f"SELECT firstName, lastName, address, strftime(dateOfBirth, '%Y-%m-%d') AS dateOfBirth, "
        f"'{etl_date}' AS etl_date FROM ({synth_customers_sql(seed, as_of, span_days)})"
    )

STREAM_RELEASE_SQL = f"""
SELECT record_id, loaded_at, fakeFirstName AS firstName, fakeLastName AS lastName, fakeAddress AS address, dateOfBirth
FROM ({faked_identities_sql(
    "SELECT record_id, loaded_at, firstName, lastName, address, dateOfBirth FROM customer_records WHERE "
    + COMPLETE_IDENTITY)})
"""

NULL_KEY_QUARANTINE_SQL = """
SELECT record_id, loaded_at,
  list_filter([CASE WHEN firstName IS NULL THEN 'firstName' END, CASE WHEN lastName IS NULL THEN 'lastName' END,
               CASE WHEN address IS NULL THEN 'address' END], lambda x: x IS NOT NULL) AS missing
FROM customer_records WHERE firstName IS NULL OR lastName IS NULL OR address IS NULL
"""

OLDEST_FIRST_RECORD_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at ASC, firstName NULLS FIRST,
    lastName NULLS FIRST, address NULLS FIRST, dateOfBirth NULLS FIRST, etl_date NULLS FIRST, email NULLS FIRST,
    phone NULLS FIRST, retailer_id NULLS FIRST, source_file NULLS FIRST) AS _rn
  FROM customer_records) WHERE _rn = 1
"""

FIRST_SEEN_IDENTITIES_SQL = f"""
SELECT firstName, lastName, address, min(loaded_at) AS first_loaded,
       min(record_id) FILTER (WHERE loaded_at = first_at) AS first_record_id
FROM (SELECT *, min(loaded_at) OVER (PARTITION BY firstName, lastName, address) AS first_at
      FROM customer_records WHERE {COMPLETE_IDENTITY})
GROUP BY firstName, lastName, address
"""

HOT_IDENTITY_COUNTS_SQL = f"""
WITH c AS (SELECT firstName, lastName, address, count(*) AS rows, count(DISTINCT dateOfBirth) AS distinct_birth_dates
           FROM customer_records WHERE {COMPLETE_IDENTITY} GROUP BY ALL)
SELECT * FROM c WHERE rows >= 0.01 * (SELECT sum(rows) FROM c)
"""

ON_TIME_LOAD_COUNTS_SQL = f"""
WITH d AS (SELECT *, CAST(try_strptime(etl_date, '%d/%m/%Y') AS DATE) AS load_date FROM customer_records),
t AS (SELECT *, coalesce(CAST(timezone('UTC', loaded_at) AS DATE) < load_date + 3, false) AS on_time FROM d)
SELECT load_date, count(*) FILTER (WHERE on_time) AS rows,
       count(DISTINCT CASE WHEN on_time AND {COMPLETE_IDENTITY} THEN [firstName, lastName, address] END) AS identities,
       count(*) FILTER (WHERE NOT on_time) AS late_rows
FROM t GROUP BY load_date
"""
