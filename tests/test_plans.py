"""Plan shape of the main jobs: pruned scans, broadcast dimension, no pairwise or Python steps."""

import contextlib
import io

import pytest

from balancete.operators import summaries
from balancete.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


OPERATORS = {
    "validated lines": lambda v: v,
    "expense summary": summaries.expense_summary,
    "top growth": summaries.top_growth,
    "state breakdown": summaries.state_breakdown,
    "collated breakdown": lambda v: summaries.state_breakdown(v, collated=True),
    "above average": summaries.above_average,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_ledger_scan_without_pairs_or_python(spark, sf_small, name):
    text = plan_text(OPERATORS[name](jobs.validated(spark, sf_small)))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert text.count("ReadSchema: struct<source_file:") == 1


def test_statistics_read_no_ledger_line_again(spark, sf_small):
    assert "source_file" not in plan_text(jobs.overall_statistics(spark, sf_small))


def test_summary_scan_is_pruned_and_registry_broadcast(spark, sf_small):
    text = plan_text(summaries.expense_summary(jobs.validated(spark, sf_small)))
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<source_file:string,REG_ANS:string,DESCRICAO:string,VL_SALDO_FINAL:string>" in text


@pytest.mark.parametrize("job", [
    jobs.expenses_counted_once,
    jobs.duplicate_ledger_lines,
    jobs.quarter_restatements,
    jobs.latest_line_versions,
    jobs.operator_expense_ratio,
    jobs.quarter_total_development,
    jobs.opening_balance_breaks,
    jobs.account_balance_rollup,
])
def test_deliveries_move_once_and_unsorted(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    _, moved = plan.split("Exchange hashpartitioning(source_file")
    below = moved.split("FileScan")[0]
    assert "Aggregate" not in below and "Sort" not in below


@pytest.mark.parametrize("job", [
    jobs.operator_expense_ratio,
    jobs.expenses_counted_once,
    jobs.account_balance_rollup,
])
def test_closing_balances_need_no_descriptions(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    assert "VL_SALDO_FINAL" in text and "DESCRICAO" not in text and "VL_SALDO_INICIAL" not in text
