"""Table-to-table operators: pseudonymization, numbering, checks, profiles, linkage."""
