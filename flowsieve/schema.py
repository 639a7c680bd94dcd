"""Fixed column layout of exported flow captures.

The exporter writes 84 named columns per flow (after a 0-based row index).
The 63 feature columns are the model inputs, in the order the models use them.
"""

from __future__ import annotations

import re

# Identifier, address, port, protocol and time columns, in file order.
ID_COLUMNS = ["flow_id", "src_ip", "src_port", "dst_ip", "dst_port", "protocol", "timestamp"]

# The 63 model features, in vector order.
FEATURE_COLUMNS = [
    "flow_duration", "tot_fwd_pkts", "tot_bwd_pkts", "totlen_fwd_pkts", "totlen_bwd_pkts",
    "fwd_pkt_len_max", "fwd_pkt_len_min", "fwd_pkt_len_mean", "fwd_pkt_len_std",
    "bwd_pkt_len_max", "bwd_pkt_len_min", "bwd_pkt_len_mean", "bwd_pkt_len_std",
    "flow_byts_s", "flow_pkts_s", "flow_iat_mean", "flow_iat_std", "flow_iat_max", "flow_iat_min",
    "fwd_iat_tot", "fwd_iat_mean", "fwd_iat_std", "fwd_iat_max", "fwd_iat_min",
    "bwd_iat_tot", "bwd_iat_mean", "bwd_iat_std", "bwd_iat_max", "bwd_iat_min",
    "fwd_header_len", "bwd_header_len", "fwd_pkts_s", "bwd_pkts_s",
    "pkt_len_min", "pkt_len_max", "pkt_len_mean", "pkt_len_std", "pkt_len_var",
    "syn_flag_cnt", "rst_flag_cnt", "psh_flag_cnt", "ack_flag_cnt", "cwe_flag_count", "ece_flag_cnt",
    "down_up_ratio", "pkt_size_avg", "fwd_seg_size_avg", "bwd_seg_size_avg",
    "subflow_fwd_pkts", "subflow_fwd_byts", "subflow_bwd_pkts", "subflow_bwd_byts",
    "init_fwd_win_byts", "init_bwd_win_byts", "fwd_act_data_pkts", "fwd_seg_size_min",
    "active_mean", "active_max", "active_min", "idle_mean", "idle_std", "idle_max", "idle_min",
]

# Further meter columns written by the exporter that are not model features.
METER_COLUMNS = [
    "fwd_psh_flags", "bwd_psh_flags", "fwd_urg_flags", "bwd_urg_flags", "fin_flag_cnt", "urg_flag_cnt",
    "fwd_byts_b_avg", "fwd_pkts_b_avg", "fwd_blk_rate_avg", "bwd_byts_b_avg", "bwd_pkts_b_avg",
    "bwd_blk_rate_avg", "active_std",
]

LABEL_COLUMN = "label"

FLOW_COLUMNS = ID_COLUMNS + FEATURE_COLUMNS + METER_COLUMNS + [LABEL_COLUMN]

# Features and meters stored as doubles; every other feature and meter is a bigint.
DOUBLE_COLUMNS = {
    "fwd_pkt_len_mean", "fwd_pkt_len_std", "bwd_pkt_len_mean", "bwd_pkt_len_std",
    "flow_byts_s", "flow_pkts_s", "flow_iat_mean", "flow_iat_std",
    "fwd_iat_mean", "fwd_iat_std", "bwd_iat_mean", "bwd_iat_std", "fwd_pkts_s", "bwd_pkts_s",
    "pkt_len_mean", "pkt_len_std", "pkt_len_var", "down_up_ratio", "pkt_size_avg",
    "fwd_seg_size_avg", "bwd_seg_size_avg", "active_mean", "idle_mean", "idle_std",
    "fwd_byts_b_avg", "fwd_pkts_b_avg", "fwd_blk_rate_avg", "bwd_byts_b_avg", "bwd_pkts_b_avg",
    "bwd_blk_rate_avg", "active_std",
}

ROW_INDEX_COLUMN = "row_index"

# Number of comma-separated fields on a data line: the row index plus the 84 columns.
CSV_FIELD_COUNT = 1 + len(FLOW_COLUMNS)

# Text format of the capture timestamp column.
TIMESTAMP_FORMAT = "dd/MM/yyyy HH:mm:ss"

# Class text of the positive (attack) class; matched exactly.
POSITIVE_CLASS = "ddos"


def flow_column_type(name: str) -> str:
    """Spark SQL type of a capture column, as the flow tables store it."""
    if name in ("flow_id", "src_ip", "dst_ip", "timestamp", LABEL_COLUMN):
        return "string"
    if name in ("src_port", "dst_port", "protocol"):
        return "int"
    if name == ROW_INDEX_COLUMN:
        return "bigint"
    return "double" if name in DOUBLE_COLUMNS else "bigint"


def converted_columns() -> list[str]:
    """Column names of a converted capture file: the row index, then the 84 flow columns."""
    return [ROW_INDEX_COLUMN] + FLOW_COLUMNS


def normalize_header(name: str) -> str:
    """Column name for an exporter header field.

    Lower-cases the name and turns each run of characters other than letters and
    digits into one underscore; the empty first field becomes ``row_index``.
    """
    if name.strip() == "":
        return ROW_INDEX_COLUMN
    return re.sub(r"[^a-z0-9]+", "_", name.lower())


def quote(name: str) -> str:
    """Backtick-quote a column name so spaces, dots and slashes are taken literally."""
    return "`" + name.replace("`", "``") + "`"
