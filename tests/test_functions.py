from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql.functions import col, getbit

from routebook.functions import clock, quantities, text, visit_plans
from tests.support import at, create_df


def evaluate_expression(spark, ddl, expression, values):
    df = create_df(spark, ddl, *(v if isinstance(v, tuple) else (v,) for v in values))
    return dict(zip(values, df.select(expression).toArrow().column(0).to_pylist()))


def check(spark, ddl, expression, expected):
    assert evaluate_expression(spark, ddl, expression, list(expected)) == expected


def test_parse_id_accepts_only_digits(spark):
    invalid_ids = dict.fromkeys(
        ["", " ", "+7", "-7", "7.0", "7\n", "\t7", "1 2", "٧", "9" * 19, None]
    )
    valid_ids = {"7": 7, " 007 ": 7, "0" * 30 + "7": 7}
    check(spark, "t string", text.parse_id("t"), valid_ids | invalid_ids)


def test_extract_json_field_reads_only_top_level_of_valid_objects(spark):
    expected = {'{"V": "1\\u00e9"}': "1é", '{"V": 12}': "12"}
    expected |= {'{"V": "null"}': "null", '{"V": ""}': ""}
    expected |= dict.fromkeys(
        ['{"V":"5","a":1,"a":2}', '{"a":{"b":1,"b":2},"V":"5"}'], "5"
    )
    expected |= {'{"V":"5.1","a":1,"a":2}': "5.1", f'{{"V": {"9" * 40} }}': "9" * 40}
    # Synthetic examples of malformed headers.
    invalid = ['{"V": "1"', '{"V": "1"} x', '{"V": "1"}, {}', "{'V': '1'}", "", None]
    invalid += [
        '{"V":"5"}]',
        '{"V":"5"}] junk',
        '{"V":"5","a":NaN}',
        '{"V":"5",}',
        '{"V":05}',
    ]
    absent = [
        '{"v": "1"}',
        '{"a": {"V": "1"}}',
        '[{"V": "1"}]',
        '{"V": null}',
        '{"V": 1.5}',
    ]
    check(
        spark,
        "t string",
        text.extract_json_field("t", "V"),
        expected | dict.fromkeys(invalid + absent),
    )


def test_find_first_keyword_uses_list_order_not_text_position(spark):
    expected = {"xB A": "A", "xBx": "B", "a b": None, None: None}
    check(spark, "t string", text.find_first_keyword("t", ("A", "B")), expected)


def test_timestamps_in_session_timezone_dst_gap_are_not_shifted(spark):
    berlin_dst_gap_time = at("2024-03-31 02:30:09.999999")
    schema = "t timestamp_ntz"
    check(
        spark,
        schema,
        clock.format_time("t"),
        {berlin_dst_gap_time: "02:30:09", None: None},
    )
    check(
        spark,
        schema,
        clock.truncate_to_minute("t"),
        {berlin_dst_gap_time: at("2024-03-31 02:30")},
    )
    expected = {
        berlin_dst_gap_time: "03/31/24 02:30:09 AM",
        at("2024-07-04"): "07/04/24 12:00:00 AM",
        at("2024-07-04 12:00"): "07/04/24 12:00:00 PM",
        None: None,
    }
    check(spark, schema, clock.format_datetime_12h("t"), expected)


def test_epoch_ms_to_local_time_uses_historical_timezone_rules(spark):
    expected = {
        1_625_115_600_001: at("2021-07-01 00:00:00.001"),
        1_719_810_000_000: at("2024-06-30 23:00"),
        -1: at("1969-12-31 17:59:59.999"),
    }
    check(
        spark,
        "ms bigint",
        clock.epoch_ms_to_local_time("ms", "America/Mexico_City"),
        expected,
    )


def test_converts_quantity_to_packs_and_loose_pieces(spark):
    cases = [(Decimal(-7), 3), (Decimal("0.0001"), 2), (None, 3)]
    cases += [(Decimal(7), 0), (Decimal(7), None)]
    schema = "qty decimal(18,4), size int"
    packs = evaluate_expression(
        spark, schema, quantities.in_packs("qty", "size"), cases
    )
    pieces = evaluate_expression(
        spark, schema, quantities.loose_pieces("qty", "size"), cases
    )
    assert list(packs.values()) == [Decimal("-2.3333"), Decimal("0.0001"), 0, 0, 0]
    assert list(pieces.values()) == [-1, Decimal("0.0001"), 0, 0, 0]


def test_exact_value_just_below_half_cent_is_not_rounded_up(spark):
    cases = [
        (Decimal("0.0031"), Decimal("1.6129")),
        (Decimal("-123456789012.3456"), Decimal("9876.5432")),
    ]
    value = quantities.exact_value(col("pieces"), col("price"))
    expected = {(pieces, price): pieces * price for pieces, price in cases}
    check(spark, "pieces decimal(29,4), price decimal(18,4)", value, expected)


def test_visit_plan_slots_match_calendar_dates(spark):
    march_dates = [date(2024, 3, 1) + timedelta(days) for days in range(31)]
    is_due = getbit(
        visit_plans.planned_slot_mask("plan"), visit_plans.date_to_slot("day")
    )
    plans = {"wk1,wk4;FRI,SUN": {1, 3, 22, 24, 29, 31}, "MONTHLY wk2": {11}}
    plans |= {"wk1;fri": (), None: ()}
    expected = {
        (plan, day): int(day.day in days)
        for plan, days in plans.items()
        for day in march_dates
    }
    check(spark, "plan string, day date", is_due, expected)
