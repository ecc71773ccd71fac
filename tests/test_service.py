"""Example-based tests for service desk business rules. All customers and messages are synthetic."""

from datetime import date
from decimal import Decimal

from careloom.operators.service import customers, tools
from careloom.operators.service.policies import RETURN_POLICY, get_current_policy
from careloom.plans.inputs import load_invoices
from careloom.plans.service import jobs
from careloom.sources.catalog import attach_data_dir
from careloom.sources.tables import load_table
from tests.helpers import (
    KEY_ACCOUNT,
    parse_timestamp,
    collect_by_key,
    get_query_plan,
    collect_sorted_rows,
)

POLICY = {
    "policy_id": 1,
    "policy": RETURN_POLICY,
    "last_updated": date(2024, 1, 1),
    "window_days": 10,
    "defective_window_days": 30,
    "fee_flat": Decimal("2.00"),
    "fee_pct": Decimal("5.00"),
    "max_returns": 1,
}


def make_return_row(
    interaction_id, returned_on, purchased_on, name=None, price="10.10", defective=False
):
    return {
        "interaction_id": interaction_id,
        "name": name,
        "issue_category": "Returns",
        "date_time": parse_timestamp(returned_on),
        "purchased_on": date.fromisoformat(purchased_on),
        "price": Decimal(price),
        "defective": defective,
    }


def test_return_eligibility_reports_each_decision_reason(spark, data):
    returns = [
        make_return_row(1, "2024-03-11", "2024-03-01"),
        make_return_row(2, "2024-03-12", "2024-03-01"),
        make_return_row(3, "2024-03-31", "2024-03-01", defective=True),
        make_return_row(4, "2024-03-01", "2024-03-02"),
        make_return_row(5, "2024-01-02", "2023-12-31", name="Kim"),
        make_return_row(6, "2025-01-01", "2025-01-01", name="Kim"),
        make_return_row(7, "2026-01-02", "2026-01-02", name="Kim", price="1.00"),
    ]
    decisions_df = jobs.return_eligibility(
        spark, data.put(cust_service_data=returns * 2, policies=[POLICY])
    )
    assert collect_by_key(
        decisions_df, "interaction_id", "reason", "prior_returns", "fee", "refund"
    ) == {
        1: ("eligible", 0, Decimal("2.51"), Decimal("7.59")),
        2: ("outside_window", 0, None, None),
        3: ("eligible", 0, 0, Decimal("10.10")),
        4: ("invalid_dates", 0, None, None),
        5: ("no_policy", 0, None, None),
        6: ("too_many_returns", 1, None, None),
        7: ("eligible", 0, Decimal("2.05"), 0),
    }


def test_policy_as_of_handles_far_past_and_future_dates(spark, data):
    policies = [
        POLICY | {"policy_id": year, "last_updated": date(year, 6, 1)}
        for year in (1700, 1800, 2500)
    ]
    interactions = [
        {"interaction_id": year, "date_time": parse_timestamp(f"{year}-01-01")}
        for year in (1650, 1750, 2024, 2400, 9000)
    ]
    effective_policies_df = jobs.policy_as_of(
        spark, data.put(cust_service_data=interactions, policies=policies)
    )
    assert collect_by_key(effective_policies_df, "interaction_id", "policy_id") == {
        1650: None,
        1750: 1700,
        2024: 1800,
        2400: 1800,
        9000: 2500,
    }


def test_rerun_appends_only_new_issues_to_outbox(spark, data, workspace):
    def make_issue_row(interaction_id, message):
        return {
            "interaction_id": interaction_id,
            "customer_id": "C",
            "issue_category": "Device Issue",
            "issue_description": message,
        }

    tickets = [{"ticket_id": "T", "customer_id": "C", "description": "bil222"}]
    data.put(
        cust_service_data=[make_issue_row(1, "e111 E-111 BIL-222")],
        support_tickets=tickets,
    )
    assert collect_by_key(
        jobs.issue_outbox(spark, data.dir, workspace.root), "issue_key", "n_reports"
    ) == {"C:E-111": 1}
    data.put(
        cust_service_data=[make_issue_row(1, "e111"), make_issue_row(2, "e111 e333")]
    )
    assert collect_sorted_rows(
        jobs.issue_outbox(spark, data.dir, workspace.root), "issue_key"
    ) == [("C:E-111",), ("C:E-333",)]


def test_customer_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_query_plan(
        jobs.customer_interactions(spark, sample_dir, "O'Neil"), "formatted"
    )
    assert "EqualTo(name,O'Neil)" in plan and "price" not in plan


def test_sql_tools_match_dataframe_operators(spark, sample_dir):
    namespace = attach_data_dir(spark, sample_dir, tools.TOOL_TABLES)
    for _ in range(2):
        tools.register_tools(spark, namespace)
    interactions_df, policies_df = (
        load_table(spark, sample_dir, name)
        for name in ("cust_service_data", "policies")
    )

    expected_by_call = {
        "get_latest_return()": customers.agent_view(
            customers.latest_interactions(interactions_df)
        ),
        "get_return_policy()": get_current_policy(policies_df),
        "get_invoice_details()": load_invoices(spark, sample_dir),
        f"get_order_history('{KEY_ACCOUNT}')": customers.build_order_histories(
            customers.filter_by_customer(interactions_df, KEY_ACCOUNT)
        ),
    }
    for call, expected_df in expected_by_call.items():
        sql_df = spark.sql(f"SELECT * FROM {call}")
        assert (
            collect_sorted_rows(sql_df)
            == collect_sorted_rows(expected_df, *sql_df.columns)
            != []
        )
    assert all(
        collect_by_key(tools.list_tools(spark), "name", "description")[
            call.split("(")[0]
        ]
        for call in expected_by_call
    )


def test_order_history_report_matches_sql_function_for_each_customer(spark, sample_dir):
    report_df = jobs.order_history(spark, sample_dir)
    names_df = (
        load_table(spark, sample_dir, "cust_service_data").select("name").distinct()
    )
    sql_df = spark.sql(
        "SELECT * FROM {names} JOIN LATERAL get_order_history(name)", names=names_df
    )
    assert collect_sorted_rows(sql_df, *report_df.columns) == collect_sorted_rows(
        report_df
    )


def test_quotes_in_names_do_not_allow_sql_injection(spark, data):
    customer_name = "x' OR name <> '"
    policy_name = "Tom's \\ {policy}"
    interactions = [
        {"interaction_id": 1, "name": customer_name},
        {"interaction_id": 2, "name": "other"},
    ]
    data.put(
        cust_service_data=interactions,
        policies=[POLICY, POLICY | {"policy_id": 2, "policy": policy_name}],
    )
    jobs.order_history(spark, data.dir, today=date(2025, 1, 2))
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM get_order_history(:name)", {"name": customer_name})
    ) == [(1, None, date(2025, 1, 2))]
    assert collect_sorted_rows(
        jobs.return_policy_lookup(spark, data.dir, policy_name), "policy_id"
    ) == [(2,)]


def test_run_date_defaults_to_today(spark, data):
    report_df = jobs.order_history(
        spark, data.put(cust_service_data=[{"interaction_id": 1, "name": "Kim"}])
    )
    for result_df in (report_df, spark.sql("SELECT * FROM get_order_history('Kim')")):
        assert result_df.filter("todays_date = current_date()").count() == 1


def test_customer_lookup_matches_exact_names_anywhere_in_question(spark, data):
    names = [
        "Ana",
        "Ana Lee",
        "Ana Lee",
        "Lee Jr",
        "Zoë O'Neil",
        " Padded",
        "Two  Spaces",
        "",
        None,
    ]
    expected_by_question = {
        "Ana Lee": ["Ana Lee"],
        "¿Ana? And (Ana Lee), Ana Lee!": ["Ana", "Ana Lee"],
        "for Ana Lee Jr and Zoë O'Neil's order": ["Ana Lee", "Lee Jr", "Zoë O'Neil"],
        "Ana  Lee, Two  Spaces": ["Ana", "Two  Spaces"],
        "ana, Anas, éAna, Ana2, Zoe O'Neil, a Padded": [None],
        None: [None],
    }
    data.put(
        cust_service_data=[
            {"interaction_id": i, "name": name} for i, name in enumerate(names)
        ],
        support_requests=[
            {"request_id": i, "question": text}
            for i, text in enumerate(expected_by_question)
        ],
    )
    assert collect_sorted_rows(jobs.named_customer_lookup(spark, data.dir)) == [
        (request_id, name, None, names.count(name) if name else 0)
        for request_id, expected_names in enumerate(expected_by_question.values())
        for name in expected_names
    ]
