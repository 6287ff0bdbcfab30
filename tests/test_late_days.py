from datetime import date

from routebook import DayRange, RunDates
from routebook.facts.catalog import FACTS
from routebook.facts.late_days import find_late_days
from routebook.plans import run_facts
from tests.support import at, create_df, collect_sorted

RUN = RunDates.on(date(2024, 7, 18))
JUST_LATE = at("2024-07-17 07:00")
JUST_IN_TIME = at("2024-07-17 06:59:59")


def july_dates(*days):
    return [date(2024, 7, day) for day in days]


def make_document(header_id, doc_type, day, loaded_at, **fields):
    dates = {"doc_date": day and at(f"2024-07-{day:02} 12:00"), "loaded_at": loaded_at}
    return {"header_id": header_id, "doc_type": doc_type, **dates, **fields}


def test_find_late_days_uses_partition_date_of_each_fact(extracts, warehouse):
    src = extracts(
        doc_headers=[
            make_document(1, "VISIT", 1, JUST_LATE),
            make_document(2, "VISIT", 2, JUST_IN_TIME),
            make_document(3, "VISIT", None, JUST_LATE),
            make_document(4, "VISIT", 18, JUST_LATE),
            make_document(5, "INVOICE", 3, JUST_LATE, created_date=at("2024-07-04")),
            make_document(6, "TRIP", 5, JUST_IN_TIME),
            make_document(7, "UNLOAD", 6, JUST_LATE, parent_id=6),
            make_document(8, "VOUCHER", 7, JUST_LATE),
        ]
    )
    assert find_late_days(src, warehouse, RUN, FACTS.values()) == {
        "visit_details": {*july_dates(1)},
        "product_buying": {*july_dates(4)},
        "van_unload_by_reason": {*july_dates(5)},
    }
    assert not find_late_days(src, warehouse, RUN, [FACTS["recent_logins"]])


def test_skipped_runs_and_reloads_cause_no_data_loss(extracts, warehouse):
    arrivals = {2: "2024-07-14 09:00", 3: "2024-07-15 09:00", 16: "2024-07-13 09:00"}
    src = extracts(
        doc_headers=[
            make_document(n, "SERVICE_PAYMENT", n, at(time))
            for n, time in arrivals.items()
        ]
    )
    for today, reload_late in zip(july_dates(14, 15, 18), (True, False, True)):
        run = RunDates.on(today)
        options = {"only": ["service_payments"], "reload_late": reload_late}
        run_facts(src.as_of(run.cutoff), warehouse, run, **options)
    assert collect_sorted(warehouse.read("service_payments"), "business_date") == [
        *zip(july_dates(2, 3, 16))
    ]


def test_reloads_only_days_with_late_arriving_data(extracts, warehouse):
    def run_and_collect_remarks(run, *payments, **options):
        run_facts(
            extracts(doc_headers=payments),
            warehouse,
            run,
            only=["service_payments"],
            **options,
        )
        return collect_sorted(warehouse.read("service_payments"), "remarks")

    def make_payment(day, loaded_at, remarks):
        return make_document(day, "SERVICE_PAYMENT", day, loaded_at, remarks=remarks)

    run_and_collect_remarks(
        RUN.loading(DayRange(*july_dates(1, 16))),
        make_payment(9, JUST_IN_TIME, "as stored"),
    )
    updates = [
        make_payment(9, JUST_IN_TIME, "edited"),
        make_payment(2, JUST_LATE, "late"),
    ]
    assert run_and_collect_remarks(RUN, *updates) == [("as stored",)]
    assert run_and_collect_remarks(
        RUN, *updates, make_payment(17, JUST_LATE, "new"), reload_late=True
    ) == [
        ("as stored",),
        ("late",),
        ("new",),
    ]


def test_day_range_with_extra_days_excludes_gaps(spark):
    days = DayRange(*july_dates(16, 17)).plus(july_dates(2, 4, 16))
    assert [day for day in july_dates(*range(1, 20)) if day in days] == july_dates(
        2, 4, 16, 17
    )
    df = create_df(
        spark,
        "t timestamp_ntz",
        *((at(f"{day} 23:59"),) for day in july_dates(*range(1, 20))),
    )
    assert [t.day for (t,) in collect_sorted(df.filter(days.covers("t")))] == [
        2,
        4,
        16,
        17,
    ]
