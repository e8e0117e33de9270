"""What the streaming jobs, fitted customers and the release check keep, read and shuffle."""

import datetime as dt
import os

from pyspark.sql import functions as F

from masquerade.functions.fakes import Vocabulary
from masquerade.operators import checks
from masquerade.sources import synthetic

SCHEMA = "record_id long, firstName string, lastName string, address string, etl_date string, loaded_at timestamp"


def test_fitted_customers_read_the_profile_once(spark, sf001):
    read = spark.sparkContext.accumulator(0)

    def seen(state):
        read.add(1)
        return state

    vocab = Vocabulary.from_table(spark.read.parquet(os.path.join(sf001, "fake_vocab.parquet")))
    profile = spark.createDataFrame([("AL", 1950), ("TX", 1960), ("TX", None)], "state string, birth_year int")
    profile = profile.select(F.udf(seen)("state").alias("state"), "birth_year")
    nobody = spark.createDataFrame([], SCHEMA)
    first = synthetic.fitted_synth_customers(spark, vocab, profile, nobody, n=20, seed=3)
    assert read.value == 3
    taken = first.where("id < 5")
    again = synthetic.fitted_synth_customers(spark, vocab, profile, taken, n=20, seed=3)
    assert again.count() == 20 and again.join(taken, ["firstName", "lastName", "address"]).count() == 0


def test_release_check_groups_by_digests(spark, capsys):
    columns = "firstName string, lastName string, address string, fakeFirstName string, fakeLastName string, fakeAddress string, rowNumber int"
    audited = spark.createDataFrame([("A", "B", "C", "X", "Y", "Z", 1), ("A", "B", "C", "X", "Y", "W", 2), ("A", "B", "D", "X", "Y", "Z", 1)], columns)
    result = checks.release_consistency(audited, audited)
    assert tuple(result.first()) == (3, 3, 2, 2, True, False)
    result.explain()
    assert "keys=[firstName" not in capsys.readouterr().out
