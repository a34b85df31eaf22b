"""Finance reports: deferred revenue, earned revenue and point-in-time breakage."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from unspent.functions.columns import add_columns, project, aggregate_by, total
from unspent.functions.dates import date_literal, trunc_to_month, sunday_week_start
from unspent.functions.forecast import TOLERANCE
from unspent.functions.hours import to_dollars, to_hours, to_hundredths
from unspent.models.calendar import YEAR_OVER_YEAR_DAYS
from unspent.models.graph import Models
from unspent.models.mart import EVERY_DAY, LATEST_DAY, compute_daily_metrics
from unspent.models.usage import used_between, used_through
from unspent.operators.relational import create_small_dataframe, union_all
from unspent.params import Params
from unspent.reports.dashboard import KPI_CONTRIBUTIONS, KPIS
from unspent.sources.raw import Tables

# Dollar differences below this are rounding noise.
NEGLIGIBLE_USD = 1e-6

_FIRST_DATE = "date_add(cycle_start_date, first_day - 1)"
_LAST_DATE = "date_add(cycle_start_date, last_day - 1)"


def _value_usd_sql(hundredths: str) -> str:
    return f"{to_hours(hundredths)} * price_per_hour_usd"


def compute_revenue_rollforward(settled_cycles: DataFrame) -> DataFrame:
    """Roll forward the monthly balance of prepaid hours, valued at cycle prices: sold minus used minus expired."""
    months_spanned = f"CAST(months_between({trunc_to_month('cycle_end_date')}, {trunc_to_month('cycle_start_date')}) AS INT)"
    priced_cycles = settled_cycles.filter(
        "hours_purchased IS NOT NULL AND price_per_hour_usd IS NOT NULL"
    )
    cycle_months = add_columns(
        add_columns(priced_cycles, month_no=f"explode(sequence(0, {months_spanned}))"),
        month_start=f"add_months({trunc_to_month('cycle_start_date')}, month_no)",
        has_days=f"month_start BETWEEN {trunc_to_month(_FIRST_DATE)} AND {_LAST_DATE}",
        expires=f"is_cycle_closed AND month_start = {trunc_to_month('cycle_end_date')}",
        bought=to_hundredths("hours_purchased"),
    )
    monthly = aggregate_by(
        cycle_months.filter("month_no = 0 OR has_days OR expires"),
        ["month_start"],
        sold_usd=to_dollars(total(_value_usd_sql("IF(month_no = 0, bought, 0)"))),
        used_usd=to_dollars(
            total(_value_usd_sql(used_between("month_start", "last_day(month_start)")))
        ),
        expired_usd=to_dollars(
            total(
                _value_usd_sql(f"IF(expires, bought - {used_through('last_day')}, 0)")
            )
        ),
    )
    net_change = "(sold_usd - used_usd - expired_usd)"
    balances = add_columns(
        monthly,
        closing_usd=to_dollars(f"sum({net_change}) OVER (ORDER BY month_start)"),
    )
    opening_expr = f"{to_dollars(f'closing_usd - {net_change}')} AS opening_usd"
    return project(
        balances,
        "month_start",
        opening_expr,
        "sold_usd",
        "used_usd",
        "expired_usd",
        "closing_usd",
    )


def compute_outstanding_hours(models: Models) -> DataFrame:
    """Compute daily unused hours, their value and their predicted breakage.

    Each student is counted only on their oldest cycle covering the day, which avoids a distinct count.
    """
    ranking = models.ranking
    cycles = ranking.neighbours(
        models.paced,
        reach=1,
        previous_end=f"lag(cycle_end_date) OVER ({ranking.window()})",
    )
    daily_by_price = aggregate_by(
        compute_daily_metrics(
            models.of_known_students(cycles), EVERY_DAY, models.params
        ),
        ["date_day", "price_per_hour_usd"],
        n_rows="count(*)",
        n_oldest="count_if(previous_end IS NULL OR previous_end <= date_day)",
        owed=f"sum(greatest({to_hundredths('hours_purchased')} - used_so_far, 0))",
        predicted="sum(predicted_breakage_usd)",
    )
    return aggregate_by(
        daily_by_price,
        ["date_day"],
        n_cycles="sum(n_rows)",
        n_students="sum(n_oldest)",
        unused_hours=to_hours("sum(owed)"),
        unused_usd=to_dollars(total(_value_usd_sql("owed"))),
        predicted_breakage_usd=total("predicted"),
    )


def compute_commission_year_over_year(
    student_cycles: DataFrame, params: Params
) -> DataFrame:
    """Compare each country's weekly commission with the same week of the prior year."""
    weeks_spanned = (
        f"CAST(datediff({_LAST_DATE}, {sunday_week_start(_FIRST_DATE)}) DIV 7 AS INT)"
    )
    cycle_weeks = add_columns(
        add_columns(student_cycles, week_no=f"explode(sequence(0, {weeks_spanned}))"),
        week_start_date=f"date_add({sunday_week_start(_FIRST_DATE)}, 7 * week_no)",
        used_that_week=used_between("week_start_date", "date_add(week_start_date, 6)"),
    )
    weekly = aggregate_by(
        cycle_weeks,
        ["week_start_date", "country_code"],
        hours_used=to_hours("sum(used_that_week)"),
        commission_usd=f"CAST({total(_value_usd_sql('used_that_week'))} AS DOUBLE) * {params.commission_rate}",
    )
    prior_year_window = f"""OVER (
        PARTITION BY country_code ORDER BY unix_date(week_start_date)
        RANGE BETWEEN {YEAR_OVER_YEAR_DAYS} PRECEDING AND {YEAR_OVER_YEAR_DAYS} PRECEDING)"""
    return add_columns(
        weekly,
        prior_year_week_start_date=f"date_sub(week_start_date, {YEAR_OVER_YEAR_DAYS})",
        prior_year_commission_usd=f"max(commission_usd) {prior_year_window}",
        commission_ratio=f"try_divide(commission_usd, max(commission_usd) {prior_year_window})",
    )


def compute_lifetime_value(models: Models) -> DataFrame:
    """Compute each student's earned revenue, predicted open-cycle revenue and breakage share of earned revenue."""
    agg_exprs = {
        "n_cycles": "count(*)",
        "earned_revenue_usd": "sum(actual_total_revenue_usd)",
        "earned_breakage_usd": "sum(actual_breakage_usd)",
        "open_revenue_usd": "sum(IF(is_cycle_closed, NULL, predicted_total_revenue_usd))",
    }
    student_totals = aggregate_by(
        compute_daily_metrics(models.paced, LATEST_DAY, models.params),
        ["student_id"],
        **agg_exprs,
    )
    return project(
        models.students.join(student_totals, "student_id", "left"),
        "student_id",
        "student_status",
        **{name: f"coalesce({name}, 0)" for name in agg_exprs},
        breakage_share=f"IF(earned_revenue_usd > {TOLERANCE}, earned_breakage_usd / earned_revenue_usd, NULL)",
    )


def compute_breakage_as_of(
    raw: Tables, dates: Sequence[date], params: Params
) -> DataFrame:
    """Compute the point-in-time totals a build would report as of each date, in a single pass over the data.

    Each cycle is expanded only to the dates on which it is open and the first on which it is closed;
    a running sum carries it forward from there. All of a student's cycles that are open on a date use
    the usage history of the oldest one, because the closed cycles are exactly those that precede it.
    """
    dates = sorted(set(dates))
    models = Models(raw, replace(params, as_of=dates[-1]))
    date_literals = [date_literal(day) for day in dates if day >= params.calendar_start]
    date_array = f"CAST(array({', '.join(date_literals)}) AS ARRAY<DATE>)"
    is_closed = "valid_to <= CAST(day AS TIMESTAMP_NTZ)"
    cycle_dates = add_columns(
        models.paced.drop("is_cycle_closed").withColumnRenamed(
            "historic_avg_hours_per_day", "eventual_history"
        ),
        day=f"""explode(concat(
            filter({date_array}, day -> day >= cycle_start_date AND NOT {is_closed}),
            slice(filter({date_array}, day -> {is_closed}), 1, 1)))""",
    )
    cycle_dates = models.ranking.running(
        add_columns(cycle_dates, is_cycle_closed=is_closed),
        within=["day"],
        how="min",
        oldest_open="IF(is_cycle_closed, NULL, struct(payment_rk, eventual_history))",
    )
    cycle_dates = add_columns(
        models.of_known_students(cycle_dates),
        historic_avg_hours_per_day="oldest_open.eventual_history",
    )
    metrics = compute_daily_metrics(
        cycle_dates,
        "least(datediff(day, cycle_start_date) + 1, last_day)",
        models.params,
    )
    kpi_names = ("n_closed", "n_open", "actual_breakage_usd", "estimated_breakage_usd")
    date_totals = aggregate_by(
        metrics, ["day"], **{name: KPIS[name] for name in kpi_names}
    )
    date_spine = create_small_dataframe(
        date_totals.sparkSession, [[day] for day in dates], "day date"
    )
    return project(
        aggregate_by(
            union_all([date_totals, date_spine]),
            ["day"],
            **{name: total(name) for name in kpi_names},
        ),
        as_of_date="day",
        n_closed="sum(n_closed) OVER (ORDER BY day)",
        n_open="n_open",
        actual_breakage_usd="sum(actual_breakage_usd) OVER (ORDER BY day)",
        estimated_breakage_usd="estimated_breakage_usd",
    )


def compute_breakage_bridge(snapshot: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly breakage in USD through the month of ``as_of`` and decompose its month-over-month change.

    Breakage = cycles * hours per cycle * price per hour * unused share. The factors are substituted
    sequentially, so the volume, plan, price and usage effects sum to the change. Only cycles with
    positive hours and price are included; the change is null if the previous month has none.
    """
    cycles_to_date = snapshot.filter(f"cycle_end_month <= {date_literal(as_of)}")
    monthly = aggregate_by(
        cycles_to_date.filter("hours_purchased > 0 AND price_per_hour_usd > 0"),
        ["cycle_end_month AS breakage_month"],
        cycles="double(count(*))",
        hours="double(sum(hours_purchased))",
        value="double(sum(hours_purchased * price_per_hour_usd))",
        usd=f"sum({KPI_CONTRIBUTIONS['total_breakage_usd']})",
    )
    factors = {
        "volume": "cycles",
        "plan": "hours / cycles",
        "price": "value / hours",
        "usage": "usd / value",
    }
    fields = ", ".join(f"{factor} AS {name}" for name, factor in factors.items())
    over_clause = "OVER (ORDER BY breakage_month)"
    with_prior_month = add_columns(
        project(monthly, "breakage_month", new=f"struct(usd, {fields})"),
        old=f"IF(lag(breakage_month) {over_clause} = add_months(breakage_month, -1), lag(new) {over_clause}, NULL)",
    )
    amount_exprs = {"breakage_usd": "new.usd", "change_usd": "new.usd - old.usd"}
    names = list(factors)
    for i, name in enumerate(names):
        other_factors = [
            *(f"new.{factor}" for factor in names[:i]),
            *(f"old.{factor}" for factor in names[i + 1 :]),
        ]
        amount_exprs[f"{name}_effect_usd"] = " * ".join(
            [f"(new.{name} - old.{name})", *other_factors]
        )
    output_exprs = {
        name: f"IF(abs({expr}) < {NEGLIGIBLE_USD}, 0D, {expr})"
        for name, expr in amount_exprs.items()
    }
    return project(with_prior_month, "breakage_month", **output_exprs)


def find_restated_payments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the payments whose breakage in USD differs between two versions of the settled cycles."""

    def project_version(settled_cycles: DataFrame, alias: str) -> DataFrame:
        return project(
            settled_cycles,
            "payment_id",
            **{alias: "struct(student_id, cycle_end_date, exact_breakage_usd AS usd)"},
        )

    joined = project_version(before, "earlier").join(
        project_version(after, "later"), "payment_id", "full"
    )
    return project(
        joined.filter("NOT earlier.usd <=> later.usd"),
        "payment_id",
        student_id="coalesce(later, earlier).student_id",
        cycle_end_date="coalesce(later, earlier).cycle_end_date",
        before_usd="earlier.usd",
        after_usd="later.usd",
        delta_usd=to_dollars("coalesce(later.usd, 0) - coalesce(earlier.usd, 0)"),
    )
