"""masquerade: consistent pseudonymization of customer data on Spark.

The library replaces each person's name and address with invented values that
stay the same across all of that person's rows, numbers each person's rows,
and provides the file, view, profiling and checking steps around that work.
Everything is expressed with DataFrame and Spark SQL operations so that it runs
on the executors and scales with the cluster.
"""

from masquerade.functions.fakes import Vocabulary
from masquerade.functions.keyed import new_key
from masquerade.operators.pseudonymize import (
    apply_mapping,
    build_mapping,
    distinct_identities,
    pseudonymize,
    release_projection,
)
from masquerade.operators.numbering import number_rows

__all__ = [
    "Vocabulary",
    "apply_mapping",
    "build_mapping",
    "distinct_identities",
    "new_key",
    "number_rows",
    "pseudonymize",
    "release_projection",
]
