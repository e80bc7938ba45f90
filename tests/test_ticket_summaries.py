import datetime as dt
import random
from bisect import bisect_left, bisect_right

from tests.builders import sales_df
from tillroll.plans.ticket_summaries import TicketSummaries


def _in_rank(value, amounts, share):
    amounts = sorted(amounts)
    return (
        bisect_left(amounts, value) <= (share + 0.005) * len(amounts)
        and bisect_right(amounts, value) >= (share - 0.005) * len(amounts)
    )


def test_quantiles_of_any_period_from_daily_summaries(spark, scratch):
    random.seed(2)
    days = [dt.date(2023, 12, 1) + dt.timedelta(k) for k in range(90)]
    # Made-up sales: a few prices are very common, and one day has most of the sales.
    rows = [(None, 1, 1, f"{random.choice([9.99, 20, random.paretovariate(1)]):.2f}", random.choice([days[40], *days])) for _ in range(20_000)]
    rows += [(None, 1, 1, f"{k / 100:.2f}", days[40]) for k in range(1, 40_000)]
    ignored = [(1, 1, 1, "-5.00", days[0]), (1, 1, 1, None, days[0]), (1, 1, 1, "5.00", None)]
    store = TicketSummaries(spark, f"{scratch}/tickets")
    assert store.quantiles().count() == 0
    for part in (rows[:15_000] + ignored, rows[15_000:30_000], rows[30_000:]):
        store.add(sales_df(spark, part))
    assert store.days().count() == 90
    periods = [(days[0], days[89]), (days[5], days[5]), (days[30], days[50]), (days[3], days[1]), (dt.date(2030, 1, 1),) * 2]
    got = store.quantiles(spark.createDataFrame(periods, "first_day date, last_day date")).collect()
    assert {(r.first_day, r.last_day) for r in got} == set(periods[:3])
    for r in [*got, *store.quantiles().collect()]:
        amounts = [float(x[3]) for x in rows if r.first_day <= x[4] <= r.last_day]
        assert r.sale_count == len(amounts)
        assert r.median_amount <= r.p90_amount <= r.p99_amount
        for value, share in ((r.median_amount, 0.5), (r.p90_amount, 0.9), (r.p99_amount, 0.99)):
            assert _in_rank(float(value), amounts, share), (r, share)
    assert sorted((r.first_day, r.last_day) for r in store.quantiles().collect()) == [
        (dt.date(2023, 1, 1), dt.date(2023, 12, 31)), (dt.date(2023, 12, 1), dt.date(2023, 12, 31)),
        (dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
        (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
    ]


def test_the_job_covers_all_valid_sales(spark, data_dir):
    from tillroll.plans import jobs
    from tillroll.plans import warehouse as w

    folder = f"{data_dir}/sf0.001"
    years = [r.sale_count for r in jobs.ticket_quantiles_job(spark, folder).where("datediff(last_day, first_day) > 40").collect()]
    assert sum(years) == w.accepted_sales(spark, folder).where("sale_date is not null").count()
