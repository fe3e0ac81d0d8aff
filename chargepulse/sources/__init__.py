"""Readers for the job inputs: captures, log lines, commits, the province list."""

from chargepulse.sources.logs import prepare_log_lines
from chargepulse.sources.province import load_province_dim, province_lines_tokens
from chargepulse.sources.tables import read_table

__all__ = ["load_province_dim", "prepare_log_lines", "province_lines_tokens", "read_table"]
