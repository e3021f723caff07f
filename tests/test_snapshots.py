import random

from ratewake.governance import snapshots
from tests.rows import timestamp_at, make_snapshot, table, make_experiment_run
from tests.support import collect_sorted_tuples


def test_version_history_matches_iterative_parent_traversal(spark, monkeypatch):
    # Use a small block size so the parent chains cross many block boundaries.
    monkeypatch.setattr(snapshots, "_BLOCK_VERSIONS", 8)
    rng, records, expected = random.Random(7), [], []
    for table_name in "abcdefghijkl":
        version_count = rng.randint(1, 40)
        parents = {
            n: n - 1 if rng.random() < 0.85 else rng.randint(0, version_count)
            for n in range(1, version_count + 1)
        }
        records += [
            make_snapshot(f"{n:02}", f"{parent:02}", n // 3, table_name)
            for n, parent in parents.items()
        ]
        chain, current = [], version_count
        while current in parents and current not in chain:
            chain.append(current)
            current = parents[current]
        expected += [
            (f"main.shop.{table_name}", n, chain.index(n) if n in chain else None)
            for n in parents
        ]
    history_df = snapshots.version_history(table(spark, "table_snapshots", records))
    assert (
        collect_sorted_tuples(history_df, "table_id", "version_no", "steps_back")
        == expected
    )


def test_current_version_never_expires(spark):
    records = [
        make_snapshot("s1", None, 0),
        make_snapshot("s2", "s1", 23),
        make_snapshot("s3", "s2", 24),
        make_snapshot("s4", "s3", 25),
    ]
    candidates_df = snapshots.expiry_candidates(
        table(
            spark, "table_snapshots", [*records, make_snapshot("only", None, 0, "b")]
        ),
        table(
            spark,
            "experiment_runs",
            [make_experiment_run("t1", 0.5), make_experiment_run("t2", 0.5)],
        ),
        now=timestamp_at(8 * 24),
    )
    assert [row[1:] for row in collect_sorted_tuples(candidates_df)] == [
        ("s1", 8, True),
        ("s2", 7, False),
    ]


def test_only_new_optional_columns_are_compatible(spark):
    def make_schema_snapshot(snapshot_id, *column_specs, parent_id="base"):
        column_defs = [
            spec and dict(zip(("column_name", "data_type", "is_required"), spec))
            for spec in column_specs
        ]
        return make_snapshot(
            snapshot_id, parent_id, 0, table_columns=column_defs or None
        )

    x, y = ("x", "int", False), ("y", None, None)
    records = [
        make_schema_snapshot("base", x, y, parent_id=None),
        make_schema_snapshot(
            "same",
            ("y", None, False),
            None,
            x,
            ("x", "text", True),
            (None, "int", True),
        ),
        make_schema_snapshot("optional", x, y, ("b", "int", None), ("Z", "int", False)),
        make_schema_snapshot("required", x, y, ("z", "int", True)),
        make_schema_snapshot("retyped", x, ("y", "int", False)),
        make_schema_snapshot("emptied"),
        make_schema_snapshot("orphan", parent_id="expired"),
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            snapshots.schema_changes(table(spark, "table_snapshots", records))
        )
    ] == [
        ("emptied", "", "x,y", "", "breaking"),
        ("optional", "Z,b", "", "", "compatible"),
        ("required", "z", "", "", "breaking"),
        ("retyped", "", "", "y", "breaking"),
    ]
