"""Plan shape: the row-wise jobs stay in one stage with no Python evaluation."""

from __future__ import annotations

import contextlib
import io
from telemetry_triage.operators.packets import parse_packets, quarantine
from telemetry_triage.plans import enrichment as EN
from telemetry_triage.plans import feed as FD
from telemetry_triage.plans.samples import read_samples
from telemetry_triage.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_enrichment_is_one_narrow_stage(spark, small_dir):
    plan = _plan(EN.enrich_scored_packets(spark, small_dir))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "WholeStageCodegen" in plan or "codegen id" in plan


def test_packet_parsing_and_quarantine_do_not_shuffle(spark, small_dir):
    lines = read_table(spark, small_dir, "packet_lines")
    for df in (parse_packets(lines, keep=["file_path", "line_no"]), quarantine(lines)):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert not any(node in plan for node in PYTHON_NODES)


def test_scan_prunes_columns_and_top_k_is_take_ordered(spark, small_dir):
    plan = _plan(FD.latest_ten_verdicts(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    plan = _plan(FD.verdict_counts_by_tier_band(spark, small_dir))
    assert "ReadSchema: struct<status:string,cvss_score:double>" in plan
