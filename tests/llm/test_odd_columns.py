"""Extra columns of any name pass through every operator that returns documents."""

import pytest
from pyspark.sql import functions as F

from riskfold.llm.exact_dedup import drop_copies
from riskfold.llm.language_id import keep_identified
from riskfold.llm.line_frequency import remove_frequent_lines
from riskfold.llm.mixing import mix_sources
from riskfold.llm.shingle_join import keep_one_of_each, near_duplicates
from tests.llm.rows import frame, prose

NAMES = ["_id", "_row", "row", "_found", "found", "away", "_key", "text_key", "own_id", "n", "key", "id", "a.b", "component"]


@pytest.mark.parametrize(
    "operator", [drop_copies, keep_identified, remove_frequent_lines, mix_sources, keep_one_of_each]
)
def test_clashing_names_pass_through(spark, operator):
    docs = frame(spark, [prose(i, 90) for i in range(6)] + [None]).withColumns({f"{n}": F.lit(n) for n in NAMES})
    got = operator(docs)
    assert [c for c in got.columns if c != "copy"] == docs.columns
    for row in got.collect():
        assert all(row[name] == name for name in NAMES)


def test_large_ids_stay_exact_beside_a_null(spark):
    rows = [(2**60 + 1, "one text of its own"), (2**60 + 3, "another text"), (None, "no id")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {2**60 + 1, 2**60 + 3, None}
