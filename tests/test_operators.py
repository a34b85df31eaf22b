"""Tests comparing the general-purpose operators with naive reference implementations."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import values
from unspent.functions.columns import add_columns, project, aggregate_by
from unspent.functions.hours import plan_label
from unspent.operators import checks
from unspent.operators.clamped import BLOCK_SIZE, add_clamped_running_total
from unspent.operators.markov import solve_discounted_values
from unspent.operators.membership import excluding, restricted
from unspent.operators.ordered import SLICE_COLUMN, Timeline
from unspent.operators.quantiles import compute_exact_quantiles
from unspent.operators.relational import create_small_dataframe

pytestmark = pytest.mark.side_by_side

ORDER = ["moment NULLS LAST", "id"]
REFERENCE_WINDOW = "PARTITION BY owner ORDER BY moment NULLS LAST, id"


@pytest.fixture(scope="module")
def skewed(slicing_spark):
    """Return skewed data: a third of the rows have owner 1, mostly tied on ``moment``; a third have a null owner."""
    rng = random.Random(1)
    owners = [owner for _ in range(1000) for owner in (1, None, rng.randint(2, 12))]
    rows = [
        (n, owner, rng.choice([5, 5, 5, None, n % 9]), rng.choice([None, -3, 1, 8]))
        for n, owner in enumerate(owners)
    ]
    return create_small_dataframe(
        slicing_spark, rows, "id bigint, owner bigint, moment int, amount bigint"
    )


@pytest.fixture(scope="module")
def timeline(skewed):
    return Timeline.measure(skewed, "owner", ORDER)


def test_hot_keys_are_split_into_small_slices_despite_tied_timestamps(skewed, timeline):
    assert set(timeline.hot_keys) == {1, None}
    slice_sizes = timeline.spread(skewed).groupBy("owner", SLICE_COLUMN).count()
    assert max(size for (size,) in values(slice_sizes, "count")) < 3000 / 8


def test_small_input_is_not_sliced(spark):
    assert (
        Timeline.measure(
            project(spark.range(1000), "id", owner="1"), "owner", ["id"]
        ).hot_keys
        == ()
    )


@pytest.mark.parametrize("how", ["sum", "min", "max"])
def test_sliced_running_aggregate_matches_reference_window(skewed, timeline, how):
    def add_running_aggregate(sub_timeline, df):
        return sub_timeline.running(sub_timeline.spread(df), how=how, so_far="amount")

    assert_same_rows(
        timeline.apart(add_running_aggregate, skewed),
        add_columns(skewed, so_far=f"{how}(amount) OVER ({REFERENCE_WINDOW})"),
    )


def test_sliced_ranking_matches_reference_window(skewed, timeline):
    def build_lag_lead_exprs(window):
        return {
            "behind": f"lag(id, 3) OVER ({window})",
            "ahead": f"lead(id) OVER ({window})",
        }

    non_null_df = skewed.filter("owner IS NOT NULL")
    ranking = timeline.ranking("place")
    lag_lead_df = ranking.neighbours(
        timeline.number(non_null_df, "place"),
        3,
        **build_lag_lead_exprs(ranking.window()),
    )
    actual = ranking.running(lag_lead_df, so_far="amount")
    expected = add_columns(
        non_null_df,
        place=f"count(*) OVER ({REFERENCE_WINDOW})",
        **build_lag_lead_exprs(REFERENCE_WINDOW),
        so_far=f"sum(amount) OVER ({REFERENCE_WINDOW})",
    )
    assert_same_rows(actual, expected)


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(slicing_spark):
    df = project(
        slicing_spark.range(3000), owner="least(id, 2000) DIV 10", id="least(id, 2000)"
    )
    timeline = Timeline.measure(df, "owner", ["id"])
    assert timeline.spread(df).count() == 2001


@pytest.mark.parametrize(
    ("operator", "condition"), [(restricted, "{}"), (excluding, "NOT ({})")]
)
@pytest.mark.parametrize("listed", [(1, 3, 3), (None, 4)])
def test_semi_and_anti_joins_match_filter_and_salt_hot_keys(
    skewed, operator, condition, listed
):
    keys = create_small_dataframe(skewed.sparkSession, zip(listed), "owner bigint")
    actual = operator(skewed.repartition(16, "id"), keys, "owner")
    key_predicate = " OR ".join(
        f"owner <=> {'NULL' if owner is None else owner}" for owner in listed
    )
    assert_same_rows(actual, skewed.filter(condition.format(key_predicate)))
    assert "_salt" in actual._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("spacing", [1, 5, BLOCK_SIZE * 3])
def test_clamped_running_total_matches_loop_at_any_block_depth(spark, spacing):
    rng = random.Random(spacing)
    steps = []
    expected = []
    for key in range(3):
        total = 0
        for position in range(0, 100 * spacing, spacing):
            change = rng.randint(-9, 9)
            low = rng.randint(-30, 0)
            high = rng.randint(0, 30)
            steps.append((key, position, change, low, high))
            expected.append(
                (key, position, total, total := min(high, max(low, total + change)))
            )
    df = create_small_dataframe(
        spark,
        reversed(steps),
        "key int, place bigint, change bigint, low bigint, high bigint",
    )
    actual = add_clamped_running_total(df, "key", "place", last_position=100 * spacing)
    assert values(actual, "key", "place", "total_before", "total_after") == expected


def test_exact_quantiles_match_sort_based_reference(skewed):
    df = project(skewed.filter("owner IS NOT NULL"), "owner", value="id DIV 7 * amount")
    groups = defaultdict(list)
    for owner, value in values(df.dropna()):
        groups[owner].append(value)
    probabilities = {
        "low": Fraction(1, 10),
        "high": Fraction(9, 10),
        "top": Fraction(1),
    }
    counts = aggregate_by(df.dropna(), df.columns, n_equal="count(*)")
    assert values(compute_exact_quantiles(counts, "owner", "value", probabilities)) == [
        (
            owner,
            len(group),
            *(
                group[math.ceil(probability * len(group)) - 1]
                for probability in probabilities.values()
            ),
        )
        for owner, group in groups.items()
    ]


MARKOV_CHAIN_SCHEMA = "state int, reward double, next_state int, chance double"


def test_discounted_values_satisfy_bellman_equations(spark):
    transitions = [
        (1, 10.0, 1, 0.05),
        (1, 10.0, 2, 0.5),
        (1, 10.0, None, 0.45),
        (2, 4.0, 7, 1.0),
    ]
    actual = dict(
        values(
            solve_discounted_values(
                create_small_dataframe(spark, transitions, MARKOV_CHAIN_SCHEMA), 0.5
            )
        )
    )
    assert actual == pytest.approx(
        {1: (10 + 0.5 * 0.5 * 4) / (1 - 0.5 * 0.05), 2: 4}, rel=1e-10
    )


def test_large_markov_chain_with_absorbing_state_is_solved_exactly(spark):
    transitions = [
        (0, 10.0, 0, 1.0),
        *((src, 10.0, dst, 1 / 50) for src in range(1, 61) for dst in range(50)),
    ]
    chain = create_small_dataframe(spark, transitions, MARKOV_CHAIN_SCHEMA)
    assert dict(values(solve_discounted_values(chain, 0.99))) == pytest.approx(
        dict.fromkeys(range(61), 1000), rel=1e-10
    )
    with pytest.raises(ValueError, match="more than 60 states"):
        solve_discounted_values(chain, 0.99, max_states=60)


def test_rule_evaluating_to_null_is_not_a_violation(spark):
    df = create_small_dataframe(
        spark, [(1, -1), (2, None), (3, 5), (4, -2)], "id int, amount int"
    )
    assert values(checks.find_violations(df, "amount > 0"), "id") == [(1,), (4,)]
    assert values(checks.find_violations(df, "amount > 0", where="id > 1"), "id") == [
        (4,)
    ]


def test_find_duplicate_days_returns_only_duplicates(spark):
    days = [(1, date(1969, 12, 1) + timedelta(n)) for n in range(200)] + [
        (2, date(1970, 1, 1)),
        (2, None),
    ]
    valid, invalid = (
        create_small_dataframe(spark, rows, "series int, day date")
        for rows in (days, days + days[:1])
    )
    assert values(checks.find_duplicate_days(valid, ["series"], "day")) == []
    assert values(checks.find_duplicate_days(invalid, ["series"], "day")) == [
        (1, date(1969, 12, 1), 2)
    ]


@pytest.mark.parametrize("ids", [[1, 2, 2], [1, None]])
def test_duplicate_or_null_id_is_rejected(spark, ids):
    with pytest.raises(checks.DataTestFailure):
        checks.assert_unique_not_null(
            create_small_dataframe(spark, zip(ids), "id int"), "id"
        )


def test_plan_labels_strip_only_trailing_decimal_zeros(spark):
    sizes = spark.sql(
        "SELECT CAST(col AS DECIMAL(10, 2)) AS hours FROM explode(array(-4, 0, 7.5, 100, 66000))"
    )
    assert [label for _, label in values(sizes, "hours", plan_label("hours"))] == [
        "-4",
        "0",
        "7.5",
        "100",
        "66000",
    ]
