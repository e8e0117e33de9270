"""The saved identity-to-fake mapping: coverage, orphans, upserts, re-keying, look-ups.

A mapping row holds a real identity, its fakes, the key version that made them,
a unique ``map_id`` and ``created_at``.  New rows are only ever appended: an
existing replacement is never rewritten, so releases made earlier stay
explainable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from masquerade.functions.fakes import Vocabulary
from masquerade.operators.materialize import checkpointed
from masquerade.operators.numbering import PARTS, number_rows
from masquerade.operators.pseudonymize import FAKES, IDENTITY, distinct_identities, with_fakes

MAPPING_COLUMNS = ("map_id", *IDENTITY, *FAKES, "key_version", "created_at")


def newest_versions(mapping: DataFrame) -> DataFrame:
    """Each identity's rows of its highest key version."""
    top = F.max("key_version").over(Window.partitionBy(*IDENTITY))
    return mapping.withColumn("_top", top).where(F.col("key_version") == F.col("_top")).drop("_top")


def unmapped_identities(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """Complete record identities with no mapping row of any version, with their row counts."""
    counts = records.dropna(subset=list(IDENTITY)).groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.join(mapping.select(*IDENTITY), on=list(IDENTITY), how="left_anti")


def orphan_rows(mapping: DataFrame, records: DataFrame) -> DataFrame:
    """Mapping rows whose exact identity occurs in no record."""
    return mapping.join(distinct_identities(records), on=list(IDENTITY), how="left_anti").select(
        "map_id", "key_version", "created_at"
    )


def reidentify(mapping: DataFrame, queries: DataFrame) -> DataFrame:
    """Real identities behind fake triples, under any key version; unmatched queries drop out."""
    return queries.select(*FAKES).join(mapping, on=list(FAKES), how="inner").select(
        *FAKES, "key_version", *IDENTITY
    )


def _new_rows(mapping: DataFrame, identities: DataFrame, vocab: Vocabulary, key: bytes | str,
              version: int) -> DataFrame:
    """Mapping rows for ``identities`` with ids above every existing ``map_id``.

    Ids follow a hash of the identity, then the identity, so a rerun over the
    same input assigns the same ids.
    """
    base = mapping.select(F.coalesce(F.max("map_id"), F.lit(0))).scalar()
    hashed = F.pmod(F.xxhash64(*IDENTITY), F.lit(PARTS)).alias("_hash")
    numbered = number_rows(identities.select(*IDENTITY, hashed), (), ("_hash", *IDENTITY), name="_n", number_type="bigint")
    faked = with_fakes(numbered, vocab, key)
    return faked.select(
        (base + F.col("_n")).cast("bigint").alias("map_id"),
        *IDENTITY,
        *FAKES,
        F.lit(int(version)).cast("int").alias("key_version"),
        F.current_timestamp().alias("created_at"),
    )


def check_version(mapping: DataFrame, version: int) -> None:
    top = mapping.agg(F.max("key_version")).first()[0]
    if top is not None and version <= top:
        raise ValueError(f"key version {version} must be above every existing version ({top})")


def mapping_additions(mapping: DataFrame, records: DataFrame, vocab: Vocabulary,
                      key: bytes | str, version: int) -> DataFrame:
    """Rows to append for record identities that have no mapping row of any version."""
    unseen = distinct_identities(records).join(
        mapping.select(*IDENTITY), on=list(IDENTITY), how="left_anti"
    )
    return _new_rows(mapping, unseen, vocab, key, version)


def rotation_additions(mapping: DataFrame, vocab: Vocabulary, key: bytes | str,
                       version: int) -> DataFrame:
    """Rows to append giving every mapped identity fakes under a new key version.

    Identities that already have a row of ``version`` get none, so a rerun
    adds nothing.
    """
    done = mapping.where(F.col("key_version") == F.lit(int(version))).select(*IDENTITY)
    todo = mapping.select(*IDENTITY).distinct().join(done, on=list(IDENTITY), how="left_anti")
    return _new_rows(mapping, todo, vocab, key, version)


def append_to_mapping(additions: DataFrame, path: str) -> int:
    """Append rows to a mapping folder without touching existing files; returns rows added."""
    staged = checkpointed(additions.select(*MAPPING_COLUMNS))
    added = staged.count()
    if added:
        staged.write.mode("append").parquet(path)
    return added
