import pytest

from shelfcast.llm.jaccard_join import drop_near_copies
from shelfcast.llm.line_dedup import drop_shared_lines
from tests.llm.corpora import documents, generate_text
from tests.support import get_physical_plan


@pytest.mark.parametrize("stage", [drop_shared_lines, drop_near_copies])
def test_dedup_uses_shuffled_hash_join_even_for_small_inputs(spark, stage):
    plan = get_physical_plan(
        stage(documents(spark, [(n, generate_text(1, 60)) for n in range(6)]))
    )
    assert "ShuffledHashJoin" in plan
    assert "SortMergeJoin" not in plan
