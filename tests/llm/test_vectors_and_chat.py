"""Inner product search against brute force, and conversations read back; rows are made up for the test."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brasserie.llm import chat
from brasserie.llm.top_products import top_products

VECTORS = "vec_id long, embedding array<float>"


def test_largest_products_are_exact(spark):
    x = np.random.default_rng(3).normal(size=(400, 24)).astype(np.float32)
    x[50:90] = x[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 24), (1003, [float("inf")]), (None, [1.0]), rows[7]]
    got = top_products(spark.createDataFrame(rows + odd, VECTORS), F.col("vec_id") % 20 == 0, k=5).collect()
    whole = np.floor(1024 * x.astype(float)).astype(int)
    want = []
    for i in range(0, 400, 20):
        score = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(400), -score)) if j != i][:5]
        want += [(i, n + 1, j, score[j]) for n, j in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert top_products(spark.createDataFrame([], VECTORS), F.col("vec_id") % 20 == 0).count() == 0


TEMPLATE = chat.Template()
SAID = st.text(st.sampled_from(["\\", "[", "]", "<", ">", "/", "a", "\n"]), max_size=8) | st.sampled_from(TEMPLATE.marks)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool", "", "[ROLE]"]), st.lists(SAID, max_size=4).map("".join))))
def test_any_conversation_can_be_read_back(turns):
    assert TEMPLATE.read("".join(text for text, _ in TEMPLATE.segments(turns))) == turns


def test_marks_that_could_run_together_are_refused():
    with pytest.raises(ValueError):
        chat.Template(turns={"user": ("<a<", "<b>")})


def test_learnt_text_order_and_faults(spark):
    """Turns are invented; the second conversation begins with an answer."""
    rows = [(1, 2, "assistant", "</s>"), (1, 1, "user", None), (2, 0, "assistant", "hm"), (2, None, None, "first"), (3, 0, "user", "?")]
    made = chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in made.withColumn("back", chat.read_back(F.col("segments"))).collect()}
    assert [tuple(t) for t in got[1].back.turns] == [("user", ""), ("assistant", "</s>")] and got[1].back.learnt == "</s>" and got[1].fault is None
    assert [t.role for t in got[2].back.turns] == ["", "assistant"] and got[2].fault.startswith("turn 0")
    assert got[3].fault == "no answer at the end"
