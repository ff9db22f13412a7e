"""Results must not change after task retries or executor loss."""

from __future__ import annotations

from functools import partial

import pytest

from tests.llm.texts import to_multiset
from tests.test_failures import inject_first_attempt_failure, simulate_executor_loss
from wattshape.llm.line_dedup import remove_repeated_lines
from wattshape.llm.near_dedup import mark_near_duplicates
from wattshape.llm.substring_dedup import remove_repeated_passages
from wattshape.sources.tables import load_table


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_lines,
        mark_near_duplicates,
        partial(remove_repeated_passages, max_words=13),
    ],
)
def test_deduplication_is_unaffected_by_task_retries_and_shuffle_loss(
    spark, small, operator
):
    docs = load_table(spark, small, "documents")
    result_with_failures = operator(
        inject_first_attempt_failure(docs.repartition(2, "source"))
    )
    simulate_executor_loss(spark)
    assert to_multiset(result_with_failures, "*") == to_multiset(operator(docs), "*")
