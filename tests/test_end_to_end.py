from __future__ import annotations

import pytest

from tests.support import accuracy, to_sorted_rows
from wattshape.operators.households import deduplicate_survey
from wattshape.plans import registry


def test_deduplicate_survey_keeps_smallest_row_without_file_order(frame):
    rows = [(1, None, 1.0), (1, "a", None), (1, "a", 9.0), (1, "b", 0.0)]
    assert to_sorted_rows(
        deduplicate_survey(frame("user_id bigint, city string, area double", rows))
    ) == [(1, "a", 9.0)]
