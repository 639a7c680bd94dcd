import datetime

import pytest

from pyspark.sql import functions as F

from flowsieve.operators.late_rows import late_rows
from flowsieve.schema import FLOW_COLUMNS, converted_columns, normalize_header
from flowsieve.sources.convert import convert_capture_csv, read_converted

# Exporter header names, in file order (after an empty row-index name).
EXPORTER_HEADER = [
    "Flow ID", "Src IP", "Src Port", "Dst IP", "Dst Port", "Protocol", "Timestamp", "Flow Duration",
    "Tot Fwd Pkts", "Tot Bwd Pkts", "TotLen Fwd Pkts", "TotLen Bwd Pkts", "Fwd Pkt Len Max", "Fwd Pkt Len Min",
    "Fwd Pkt Len Mean", "Fwd Pkt Len Std", "Bwd Pkt Len Max", "Bwd Pkt Len Min", "Bwd Pkt Len Mean",
    "Bwd Pkt Len Std", "Flow Byts/s", "Flow Pkts/s", "Flow IAT Mean", "Flow IAT Std", "Flow IAT Max",
    "Flow IAT Min", "Fwd IAT Tot", "Fwd IAT Mean", "Fwd IAT Std", "Fwd IAT Max", "Fwd IAT Min", "Bwd IAT Tot",
    "Bwd IAT Mean", "Bwd IAT Std", "Bwd IAT Max", "Bwd IAT Min", "Fwd Header Len", "Bwd Header Len",
    "Fwd Pkts/s", "Bwd Pkts/s", "Pkt Len Min", "Pkt Len Max", "Pkt Len Mean", "Pkt Len Std", "Pkt Len Var",
    "SYN Flag Cnt", "RST Flag Cnt", "PSH Flag Cnt", "ACK Flag Cnt", "CWE Flag Count", "ECE Flag Cnt",
    "Down/Up Ratio", "Pkt Size Avg", "Fwd Seg Size Avg", "Bwd Seg Size Avg", "Subflow Fwd Pkts",
    "Subflow Fwd Byts", "Subflow Bwd Pkts", "Subflow Bwd Byts", "Init Fwd Win Byts", "Init Bwd Win Byts",
    "Fwd Act Data Pkts", "Fwd Seg Size Min", "Active Mean", "Active Max", "Active Min", "Idle Mean",
    "Idle Std", "Idle Max", "Idle Min", "Fwd PSH Flags", "Bwd PSH Flags", "Fwd URG Flags", "Bwd URG Flags",
    "FIN Flag Cnt", "URG Flag Cnt", "Fwd Byts/b Avg", "Fwd Pkts/b Avg", "Fwd Blk Rate Avg", "Bwd Byts/b Avg",
    "Bwd Pkts/b Avg", "Bwd Blk Rate Avg", "Active Std", "Label",
]
HEADER = "," + ",".join(EXPORTER_HEADER)


def _line(idx, ts="03/03/2025 01:00:00", rate="1.5", label="ddos", quote=False):
    # A made-up flow row: index, ids, time, then the numeric columns, then the class.
    values = [str(idx), f"flow-{idx}", "10.0.0.1", "1234", "172.16.0.10", "80", "6", ts]
    for name in FLOW_COLUMNS[7:-1]:
        values.append(rate if name == "flow_byts_s" else "3")
    values.append(f'"{label}"' if quote else label)
    return ",".join(values)


def _tables(spark, files):
    reg = [(fid, f"/x/{fid}.csv", ds, datetime.date(2025, 3, 3), "s", datetime.datetime(2025, 3, 4, 1, 0)) for fid, ds, _ in files]
    reg.append(reg[0])  # the first file registered twice
    lines = [(fid, n + 1, text) for fid, _, texts in files for n, text in enumerate(texts)]
    cf = spark.createDataFrame(reg, "file_id bigint, file_name string, dataset string, capture_date date, sensor string, uploaded_at timestamp_ntz")
    ln = spark.createDataFrame(lines, "file_id bigint, line_no bigint, line string")
    return cf, ln


def test_header_names_normalize_to_flow_columns():
    assert [normalize_header(h) for h in [""] + EXPORTER_HEADER] == converted_columns()


def test_conversion_without_files(spark, tmp_path):
    cf, ln = _tables(spark, [(7, "skewed_capture", [HEADER, _line(0)])])
    assert convert_capture_csv(spark, cf, ln, "main_capture", str(tmp_path / "none")).collect() == []
    assert read_converted(spark, str(tmp_path / "none")).count() == 0


def test_late_rows_match_a_running_maximum(spark):
    stamps = ["03/03/2025 05:00:00", "03/03/2025 06:00:00", "03/03/2025 04:30:00", "bad", "03/03/2025 05:10:00", "03/03/2025 07:00:00", "03/03/2025 05:59:59"]
    texts = [HEADER] + [_line(i, ts=t) for i, t in enumerate(stamps)]
    cf, ln = _tables(spark, [(1, "main_capture", texts)])
    fmt = "%d/%m/%Y %H:%M:%S"
    expected, seen = {}, None
    for n, t in enumerate(stamps, start=2):
        try:
            ts = datetime.datetime.strptime(t, fmt)
        except ValueError:
            continue
        if seen is not None and (seen - ts).total_seconds() > 3600:
            expected[n] = int((seen - ts).total_seconds())
        seen = ts if seen is None else max(seen, ts)
    for chunk in (1_000_000, 2):
        got = {r["line_no"]: r["late_s"] for r in late_rows(cf, ln, chunk_lines=chunk).collect()}
        assert got == expected
