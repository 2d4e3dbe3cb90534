"""Every query with a SQL statement of its answer is compared with DuckDB.

Each case runs on sf0.01 and on the odd tables (nulls, repeated rows, repeated keys).
"""

import pytest
from dimspark.plans import music as mu

from .oracle import assert_same

# Queries whose key column is open (unique, values free): compared without it.
OPEN_KEY_CASES = {
    "songplay_fact": (mu.songplay_fact, mu.SONGPLAY_FACT_SQL, "songplay_id"),
    "songplay_duration_match": (mu.songplay_duration_match, mu.SONGPLAY_DURATION_MATCH_SQL, "songplay_id"),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(OPEN_KEY_CASES))
def test_matches_sql_but_open_key(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    fn, sql, key = OPEN_KEY_CASES[name]
    df = fn(spark, data_dir)
    assert df.select(key).distinct().count() == df.count()
    assert_same(df.drop(key), data_dir, sql)
