"""Release of the better model: figures, decision and what scoring loads afterwards."""

import tempfile

import pytest
from pyspark.sql import functions as F
from corpusflow.plans import release
from corpusflow.sources.tables import load_stop_words, read_table


def test_without_records_the_saved_network_stays(spark, small_dir):
    out = tempfile.mkdtemp(prefix="release-")
    tables = [read_table(spark, small_dir, t) for t in ("raw_records", "saved_weights", "saved_vocabulary")]
    sw = load_stop_words(spark, small_dir)
    found = release.release_better_model(tables[0].limit(0), sw, *tables[1:], out)
    assert sorted(map(tuple, found.collect())) == [("new", 0, None, None, False), ("saved", 0, None, None, True)]
    with pytest.raises(ValueError, match="no vocabulary"):
        release.release_better_model(tables[0], sw, tables[1], tables[2].where(F.lit(False)), out)
