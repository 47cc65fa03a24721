"""Packet line parsing, validation and quarantine."""

from __future__ import annotations

import os

import pytest
from oracle_check import assert_same
from telemetry_triage.operators import packets as P
from telemetry_triage.plans import packets as PP
from telemetry_triage.session import setting
from telemetry_triage.sources.packets import read_packet_files

FEATS = ",".join(str(i) for i in range(1, 13))


@pytest.mark.parametrize("job,sql", [
    (PP.packet_validation_report, PP.PACKET_VALIDATION_REPORT_SQL),
    (PP.quarantine_bad_packets, PP.QUARANTINE_BAD_PACKETS_SQL),
    (PP.packet_arrival_lag, PP.PACKET_ARRIVAL_LAG_SQL),
    (PP.repeated_packet_files, PP.REPEATED_PACKET_FILES_SQL),
])
@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def _lines(spark, texts):
    rows = [("f.csv", None, i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "file_path string, file_mtime timestamp_ntz, line_no int, line string")


def test_parse_rules(spark):
    # Made-up packet lines covering each parsing rule.
    texts = [
        f"abc,{FEATS},1",                     # full row
        f"abc,{FEATS}",                       # no label: still scorable
        f'"a,b ""x""",{FEATS},0',             # quoted id with comma and quotes
        f" 00123 ,{FEATS},1.0",               # outer spaces, leading zeros, bad label
        f"id,err,,3,4,5,6,7,8,9,10,11,12,1,extra",  # text and empty features, extra field
        "short,1,2",                          # too few fields
        "",                                   # blank
    ]
    got = {r.hash: r for r in P.parse_packets(_lines(spark, texts)).collect()}
    assert set(got) == {"abc", 'a,b "x"', " 00123 ", "id"}
    assert got['a,b "x"'].label == 0 and got['a,b "x"'].f12 == 12.0
    assert got[" 00123 "].label is None and got[" 00123 "].f1 == 1.0
    assert got["id"].f1 is None and got["id"].f2 is None and got["id"].f3 == 3.0
    assert got["id"].label == 1
    rows = P.parse_packets(_lines(spark, texts)).collect()
    assert sum(r.hash == "abc" for r in rows) == 2
    bad = P.quarantine(_lines(spark, texts)).collect()
    assert [(r.line, r.n_fields) for r in bad] == [("short,1,2", 3)]
    report = {r.outcome: r for r in P.validation_report(_lines(spark, texts)).collect()}
    assert report["scorable"].n_lines == 5 and report["scorable"].n_no_label == 2
    assert report["scorable"].n_bad_feature == 1
    assert report["short"].n_lines == 1 and report["blank"].n_lines == 1


def test_read_packet_files_numbers_lines(spark, scratch):
    # Made-up landing folder: a two-row file, a file with a blank line, an empty file.
    day = os.path.join(scratch, "landing", "dt=2026-05-01")
    os.makedirs(day)
    with open(os.path.join(day, "pkt_1_0.csv"), "w") as fh:
        fh.write(f"a,{FEATS},1\nb,{FEATS},0\n")
    with open(os.path.join(day, "pkt_2_1.csv"), "w") as fh:
        fh.write(f"c,{FEATS},1\n\nshort,1\n")
    open(os.path.join(day, "pkt_3_2.csv"), "w").close()
    lines = read_packet_files(spark, scratch).collect()
    got = sorted((r.file_path, r.line_no, r.line) for r in lines)
    assert got == [
        ("landing/dt=2026-05-01/pkt_1_0.csv", 0, f"a,{FEATS},1"),
        ("landing/dt=2026-05-01/pkt_1_0.csv", 1, f"b,{FEATS},0"),
        ("landing/dt=2026-05-01/pkt_2_1.csv", 0, f"c,{FEATS},1"),
        ("landing/dt=2026-05-01/pkt_2_1.csv", 1, ""),
        ("landing/dt=2026-05-01/pkt_2_1.csv", 2, "short,1"),
    ]
    assert all(r.file_mtime is not None for r in lines)


def test_lines_of_files_read_in_blocks_are_numbered(spark, scratch):
    # Made-up lines of many lengths, with Windows line ends.
    lines = {name: [f"{name}-{i}" + "x" * (i * 7 % 90) for i in range(n)] for name, n in (("a", 900), ("b", 3), ("c", 400))}
    for name, found in lines.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w", newline="") as fh:
            fh.write("\r\n".join(found))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        got = read_packet_files(spark, scratch).collect()
    assert sorted((r.file_path, r.line_no, r.line) for r in got) == sorted(
        (f"{name}.csv", i, line) for name, found in lines.items() for i, line in enumerate(found))
