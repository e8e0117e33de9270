"""Fake first names, last names and postal addresses as column expressions.

Words come from a vocabulary table with columns (kind, pos, word), ``pos``
being 1-based within each kind.  The table is reference data of fixed size: it
is counted before it is read, and its words enter the plan as literal arrays,
so every pick is an ``element_at`` inside whole-stage codegen, with no join and
no shuffle.

A fake identity is built from one 64-digit hex digest, which yields eight
independent 32-bit draws:

====  =====================================================
draw  use
====  =====================================================
0     first name
1     last name
2     house number, 1..99999
3     street
4     street suffix (low bits) and the optional unit (high bits)
5     city
6     state
7     ZIP, five digits
====  =====================================================

The address has the shape ``<house> <street> <suffix>[ <unit>]``, a line break,
then ``<city>, <state> <ZIP>``.  About one address in four carries a unit,
``Apt. n`` or ``Suite n``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masquerade.functions.keyed import draw

KINDS = ("first_name", "last_name", "street", "street_suffix", "city", "state")
MAX_WORDS_PER_KIND = 65_536
"""Upper bound on a word list; the vocabulary is read to the driver only below it."""


@dataclass(frozen=True)
class Vocabulary:
    """Word lists per kind, in ``pos`` order."""

    words: dict[str, tuple[str, ...]]

    @classmethod
    def from_table(cls, table: DataFrame) -> Vocabulary:
        """Read a (kind, pos, word) table after checking that its size is bounded."""
        picked = table.select("kind", "pos", "word").where(F.col("kind").isin(*KINDS))
        limit = MAX_WORDS_PER_KIND * len(KINDS)
        rows = picked.limit(limit + 1).collect()
        if len(rows) > limit:
            raise ValueError(f"vocabulary holds more than {limit} words; it must be reference data")
        grouped: dict[str, dict[int, str]] = {k: {} for k in KINDS}
        for kind, pos, word in rows:
            if pos is None or word is None:
                raise ValueError(f"vocabulary row of kind {kind!r} has no pos or word")
            if pos in grouped[kind]:
                raise ValueError(f"vocabulary position {kind}/{pos} appears twice")
            grouped[kind][pos] = word
        words = {}
        for kind, by_pos in grouped.items():
            if not by_pos:
                raise ValueError(f"vocabulary has no words of kind {kind!r}")
            if sorted(by_pos) != list(range(1, len(by_pos) + 1)):
                raise ValueError(f"positions of kind {kind!r} must run 1..n without gaps")
            words[kind] = tuple(by_pos[p] for p in range(1, len(by_pos) + 1))
        return cls(words)

    def size(self, kind: str) -> int:
        return len(self.words[kind])

    def pick(self, kind: str, number: Column) -> Column:
        """The word at ``number mod size`` (0-based) of ``kind``."""
        arr = F.array(*[F.lit(w) for w in self.words[kind]])
        return F.element_at(arr, (F.pmod(number, F.lit(self.size(kind))) + 1).cast("int"))


def fake_first_name(vocab: Vocabulary, digest: Column) -> Column:
    return vocab.pick("first_name", draw(digest, 0))


def fake_last_name(vocab: Vocabulary, digest: Column) -> Column:
    return vocab.pick("last_name", draw(digest, 1))


def fake_unit(digest: Column) -> Column:
    """Optional unit from the high 16 bits of draw 4; NULL for three addresses in four."""
    bits = F.floor(draw(digest, 4) / 65536)
    kind = F.when(F.pmod(F.floor(bits / 4), 2) == 0, F.lit("Apt. ")).otherwise(F.lit("Suite "))
    number = (F.pmod(F.floor(bits / 8), 900) + 100).cast("string")
    return F.when(F.pmod(bits, 4) == 0, F.concat(kind, number))


def fake_address(vocab: Vocabulary, digest: Column, state: Column | None = None) -> Column:
    """Fake postal address; ``state`` replaces the drawn state when given."""
    house = (F.pmod(draw(digest, 2), 99999) + 1).cast("string")
    street = vocab.pick("street", draw(digest, 3))
    suffix = vocab.pick("street_suffix", draw(digest, 4))
    city = vocab.pick("city", draw(digest, 5))
    state = vocab.pick("state", draw(digest, 6)) if state is None else state
    zip_code = F.lpad(F.pmod(draw(digest, 7), 100000).cast("string"), 5, "0")
    unit = F.coalesce(F.concat(F.lit(" "), fake_unit(digest)), F.lit(""))
    return F.concat(
        house, F.lit(" "), street, F.lit(" "), suffix, unit,
        F.lit("\n"), city, F.lit(", "), state, F.lit(" "), zip_code,
    )
