from random import Random

import pytest

from martwright.operators.changes import (
    apply_changes,
    compute_change_feed,
    restore_before,
)
from martwright.operators.frames import union_all
from tests.support import to_multiset

ROW_SCHEMA = "k int, v int"


def random_state(rng: Random) -> dict:
    return {key: rng.choice([None, 1, 2]) for key in range(40) if rng.random() < 0.6}


def test_change_feed_is_null_safe_and_emits_updates_as_delete_insert_pairs(frame):
    before_df = frame(ROW_SCHEMA, (1, None), (2, None), (3, 3))
    after_df = frame(ROW_SCHEMA, (1, None), (2, 0), (4, None))
    assert to_multiset(compute_change_feed(before_df, after_df, ["k"])) == to_multiset(
        [
            (2, None, "DELETE", True),
            (2, 0, "INSERT", True),
            (3, 3, "DELETE", False),
            (4, None, "INSERT", False),
        ]
    )


def test_tables_without_keys_compare_as_multisets(frame, monkeypatch):
    monkeypatch.setattr("martwright.operators.changes._RUN_COPIES", 2)
    changes_df = compute_change_feed(
        frame(ROW_SCHEMA, (1, 1), (1, 1)),
        frame(ROW_SCHEMA, (1, 1), *[(2, None)] * 5),
        [],
    )
    assert to_multiset(changes_df) == {
        (1, 1, "DELETE", False): 1,
        (2, None, "INSERT", False): 5,
    }


def test_applying_change_feed_reproduces_new_snapshot(frame):
    rng = Random(0)
    before_df, after_df = (
        frame(ROW_SCHEMA, *random_state(rng).items()) for _ in range(2)
    )
    assert to_multiset(
        apply_changes(before_df, compute_change_feed(before_df, after_df, ["k"]), ["k"])
    ) == to_multiset(after_df)


@pytest.mark.parametrize("seed", range(3))
def test_net_changes_match_sequential_replay(frame, seed):
    rng = Random(seed)
    state = random_state(rng)
    target_df = frame(ROW_SCHEMA, *state.items())
    actions = ["INSERT", "INSERT", "UPDATE", "DELETE", "insert"]
    changes = [
        (
            rng.randrange(40),
            rng.choice([None, seq_no]),
            seq_no,
            rng.choice(actions),
            seq_no % 3 == 0,
        )
        for seq_no in range(200)
    ]
    for key, value, _, action, is_update in changes:
        if action == "UPDATE" or (action == "INSERT" and is_update):
            if key in state:
                state[key] = value
        elif action == "INSERT":
            state.setdefault(key, value)
        elif action == "DELETE" and not is_update:
            state.pop(key, None)

    rng.shuffle(changes)
    change_log_df = frame(
        f"{ROW_SCHEMA}, at int, change_action string, is_update boolean", *changes
    )
    assert to_multiset(
        apply_changes(target_df, change_log_df, ["k"], ["at"])
    ) == to_multiset(state.items())


def test_restores_every_earlier_snapshot(frame):
    rng = Random(1)
    snapshots = [
        frame(ROW_SCHEMA),
        *(frame(ROW_SCHEMA, *random_state(rng).items()) for _ in range(3)),
    ]
    change_log_df = union_all(
        compute_change_feed(before_df, after_df, ["k"]).selectExpr(
            "*", f"{batch_id} AS batch_id"
        )
        for batch_id, (before_df, after_df) in enumerate(zip(snapshots, snapshots[1:]))
    )
    for batch_id, snapshot_df in enumerate(snapshots):
        assert to_multiset(
            restore_before(change_log_df, ["k"], batch_id)
        ) == to_multiset(snapshot_df)
