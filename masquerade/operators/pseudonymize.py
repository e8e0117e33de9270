"""Consistent pseudonymization of customer identities.

An identity is the exact triple (firstName, lastName, address): no case
folding, trimming or Unicode normalization, and birth date is not part of it.
The replacement triple is an HMAC of the identity under a secret key, turned
into words of a vocabulary, so

* equal identities get equal fakes, in every run with the same key, on any
  partitioning, with no lookup table and no join;
* identities that share only a surname or an address get independent fakes;
* without a key, each call draws a fresh one, so runs are unrelated.

Rows keep their own birth date, so the output is pseudonymous, not anonymous:
birth dates and row counts per person survive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masquerade.functions.fakes import Vocabulary, fake_address, fake_first_name, fake_last_name
from masquerade.functions.keyed import encode_fields, hmac_hex, new_key
from masquerade.operators.numbering import each_copy, number_alike, number_rows

IDENTITY = ("firstName", "lastName", "address")
FAKES = ("fakeFirstName", "fakeLastName", "fakeAddress")
_DIGEST = "_identity_digest"


def identity_digest(key: bytes | str, cols: Sequence[str] = IDENTITY) -> Column:
    """HMAC of the encoded identity; the ``identity|`` prefix separates it from other uses of a key."""
    message = F.concat(F.lit("identity|"), encode_fields(*[F.col(c) for c in cols]))
    return hmac_hex(key, message)


def with_fakes(
    df: DataFrame,
    vocab: Vocabulary,
    key: bytes | str,
    names: Sequence[str] = FAKES,
    cols: Sequence[str] = IDENTITY,
) -> DataFrame:
    """Add fake first name, last name and address columns for the identity in ``cols``.

    A NULL identity part gives a NULL fake for that part; the other parts are
    still drawn from the whole identity, NULL included.
    """
    first, last, addr = (F.col(c) for c in cols)
    digest = F.col(_DIGEST)
    return (
        df.withColumn(_DIGEST, identity_digest(key, cols))
        .withColumn(names[0], F.when(first.isNotNull(), fake_first_name(vocab, digest)))
        .withColumn(names[1], F.when(last.isNotNull(), fake_last_name(vocab, digest)))
        .withColumn(names[2], F.when(addr.isNotNull(), fake_address(vocab, digest)))
        .drop(_DIGEST)
    )


def drop_null_identities(df: DataFrame, cols: Sequence[str] = IDENTITY) -> DataFrame:
    """Rows with a NULL in any identity part; empty strings are values and stay."""
    return df.dropna(how="any", subset=list(cols))


def distinct_identities(df: DataFrame, cols: Sequence[str] = IDENTITY) -> DataFrame:
    """One row per distinct exact identity with no NULL part, and no other column."""
    return drop_null_identities(df.select(*cols), cols).distinct()


def build_mapping(
    df: DataFrame, vocab: Vocabulary, key: bytes | str, cols: Sequence[str] = IDENTITY
) -> DataFrame:
    """Identity-to-fake mapping: one row per distinct identity with its three fakes."""
    return with_fakes(distinct_identities(df, cols), vocab, key, FAKES, cols)


def apply_mapping(
    records: DataFrame, mapping: DataFrame, cols: Sequence[str] = IDENTITY
) -> DataFrame:
    """Inner equi-join of records to per-identity mapping rows on the exact identity.

    NULL never matches, so records with a NULL identity part drop out.  Each
    record meets every mapping row of its identity, so duplicates stay
    duplicated.  The mapping grows with the data, so no broadcast is forced;
    adaptive execution broadcasts it only when its measured size allows, and
    splits a hot identity's partition when the join is skewed.
    """
    return records.join(mapping, on=list(cols), how="inner")


def release_projection(
    df: DataFrame,
    keep: Sequence[str] = (),
    fakes: Sequence[str] = FAKES,
    names: Sequence[str] = IDENTITY,
) -> DataFrame:
    """Allow-list projection: fakes under the original names, then ``keep``; nothing else."""
    return df.select(
        *[F.col(f).alias(n) for f, n in zip(fakes, names)], *[F.col(k) for k in keep]
    )


def pseudonymize(
    df: DataFrame,
    vocab: Vocabulary,
    *,
    key: bytes | str | None = None,
    keep: Sequence[str] = ("dateOfBirth",),
    null_keys: str = "drop",
    cols: Sequence[str] = IDENTITY,
    split: Column | None = None,
) -> DataFrame:
    """Replace each identity consistently and number its rows.

    Output columns: ``rowNumber`` (1..k over an identity's rows, ordered by the
    kept columns with NULLs first, so rows that tie are identical), the fake
    ``firstName``, ``lastName``, ``address``, then the ``keep`` columns with
    their own values.  Every other column is dropped.

    ``null_keys="drop"`` removes rows with a NULL identity part, as an equality
    join would; ``"keep"`` treats NULL as a value and leaves that fake NULL.

    An identity's rows that agree in the kept columns are counted, not moved.
    Where these columns tell most rows apart, as a record id does, give ``split``
    to have a frequent identity numbered by many tasks; see :func:`number_rows`.
    """
    keep = list(keep)
    clash = [k for k in keep if k in cols]
    if clash:
        raise ValueError(f"keep may not name identity columns: {clash}")
    if null_keys not in ("drop", "keep"):
        raise ValueError("null_keys must be 'drop' or 'keep'")
    key = new_key() if key is None else key
    rows = df.select(*cols, *keep)
    if null_keys == "drop":
        rows = drop_null_identities(rows, cols)
    if split is None:
        faked = each_copy(with_fakes(number_alike(rows, cols, keep), vocab, key, FAKES, cols))
    else:
        faked = with_fakes(number_rows(rows, cols, keep, split=split), vocab, key, FAKES, cols)
    return faked.select(
        "rowNumber", *[F.col(f).alias(n) for f, n in zip(FAKES, cols)], *keep
    )


def pseudonymize_with_mapping(
    df: DataFrame,
    mapping: DataFrame,
    *,
    keep: Sequence[str] = ("dateOfBirth",),
    cols: Sequence[str] = IDENTITY,
) -> DataFrame:
    """The release built by joining a saved mapping instead of hashing each row.

    Equal to :func:`pseudonymize` when ``mapping`` came from
    :func:`build_mapping` with the same key.
    """
    keep = list(keep)
    rows = drop_null_identities(df.select(*cols, *keep), cols)
    joined = each_copy(apply_mapping(number_alike(rows, cols, keep), mapping.select(*cols, *FAKES), cols))
    return joined.select(
        "rowNumber", *[F.col(f).alias(n) for f, n in zip(FAKES, cols)], *keep
    )
