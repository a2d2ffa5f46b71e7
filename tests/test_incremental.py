import pytest

from martwright.operators.incremental import HighWaterMark
from tests.support import to_multiset, day

ROW_SCHEMA = "load int, at timestamp_ntz"


def create_source_rows(frame, loads: list[list]):
    return frame(
        ROW_SCHEMA,
        *(
            (load_id, day_num and day(day_num))
            for load_id, days in enumerate(loads)
            for day_num in days
        ),
    )


@pytest.mark.parametrize(
    "floor, loads, kept",
    [
        (None, [[5, None], [4, 5, 6, 6, None], [6, 7]], [[5, None], [6, 6], [7]]),
        (None, [[None], [None, 3], [None, 2, 4]], [[None], [None, 3], [4]]),
        (9, [[None], [None, 3, 9], [4, 10]], [[None], [], [10]]),
        (9, [[2], [None], [3]], [[2], [], [3]]),
        (9, [[], [None, 3]], [[], [None, 3]]),
    ],
)
def test_incremental_loads_append_only_rows_above_high_water_mark(
    frame, floor, loads, kept
):
    high_water_mark = HighWaterMark("at", floor and day(floor))
    source_df = create_source_rows(frame, loads)
    expected = to_multiset(create_source_rows(frame, kept))
    assert to_multiset(high_water_mark.kept_rows(source_df, "load")) == expected

    target_rows = []
    for load_id in range(len(loads)):
        target_df = frame(ROW_SCHEMA, *target_rows) if load_id else None
        target_rows += high_water_mark.new_rows(
            target_df, source_df.filter(f"load = {load_id}")
        ).collect()
    assert to_multiset(target_rows) == expected


def test_audit_accounts_for_every_row(frame):
    audit = HighWaterMark("at").audit(
        create_source_rows(frame, [[5, None], [4, 5, 6, 6, None]]), "load"
    )
    assert to_multiset(audit) == to_multiset(
        [(0, None, 2, 2, 0, 0, 0), (1, day(5), 5, 2, 1, 1, 1)]
    )
